"""DataFrame size estimation for broadcast joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES = 256 * 2**20
"""Maximum memory per executor for the broadcast side of a join. Larger inputs use a shuffle join."""

_OVERHEAD_PER_VALUE = 32


def estimate_bytes(columns: Sequence[str]) -> Column:
    """Return an aggregate expression that conservatively estimates the columns' size as an in-memory hash table."""
    return F.zeroifnull(
        F.sum(
            F.octet_length(F.concat_ws("", *columns))
            + _OVERHEAD_PER_VALUE * len(columns)
        )
    )


def fits_broadcast(size: int) -> bool:
    """Return whether a size from `estimate_bytes` is within the broadcast threshold."""
    return size <= BROADCAST_BYTES


def broadcast_if_fits(df: DataFrame, size: int | None = None) -> DataFrame:
    """Add a broadcast hint if the DataFrame is small enough, running an aggregation if `size` is not given."""
    if size is None:
        (size,) = df.agg(estimate_bytes(df.columns)).first()
    return F.broadcast(df) if fits_broadcast(size) else df
