"""Replay stored rows to a streaming job in batches, for backfills or testing."""

from collections.abc import Callable
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barrelcast.session import default_settings
from barrelcast.sources.deliveries import restore_files, stream_files
from barrelcast.sources.files import Folder
from barrelcast.sources.scratch import scratch_folder

_WAITING, _LANDED = "waiting", "landed"

# Concurrent writers keep one file open per batch, so a task need not buffer and sort its rows before writing.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


class Replay:
    """Moves staged files, one batch at a time, into the landing folder that `stream` reads."""

    def __init__(self, folder: Folder, read_stream: Callable[[str], DataFrame]):
        self._folder = folder
        landing_folder = folder / _LANDED
        landing_folder.create()
        self.stream = read_stream(landing_folder.path)
        batch_names = [
            name for name in (folder / _WAITING).names() if name.startswith("batch=")
        ]
        self._waiting = sorted(int(name.removeprefix("batch=")) for name in batch_names)

    @classmethod
    def of_rows(cls, df: DataFrame, batch_no: Column) -> Self:
        """Replay rows unchanged, ordered by batch number."""
        spark = df.sparkSession
        folder = scratch_folder(spark)
        with default_settings(spark, _UNSORTED_WRITE_CONF):
            df.withColumn("batch", batch_no).write.partitionBy("batch").parquet(
                folder.path_of(_WAITING)
            )
        return cls(
            folder,
            spark.readStream.schema(df.schema)
            .option("recursiveFileLookup", True)
            .parquet,
        )

    @classmethod
    def in_order(cls, df: DataFrame, time_col: Column, num_batches: int) -> Self:
        """Replay rows in roughly equal batches, ordered by a date or timestamp with nulls first."""
        seconds = F.unix_seconds(time_col.cast("timestamp"))
        quantiles = [step / num_batches for step in range(1, num_batches + 1)]
        (bounds,) = df.agg(F.percentile_approx(seconds, quantiles, 100)).first()
        return cls.of_rows(
            df,
            sum(
                (F.when(seconds > bound, 1).otherwise(0) for bound in bounds or ()),
                F.lit(0),
            ),
        )

    @classmethod
    def shuffled(cls, df: DataFrame, num_batches: int, seed: int = 0) -> Self:
        """Replay rows in random batches, so that duplicates and related rows arrive separately."""
        return cls.of_rows(df, F.floor(F.rand(seed) * num_batches))

    @classmethod
    def of_files(cls, lines: DataFrame, num_batches: int) -> Self:
        """Replay an archived CSV delivery as whole files, in no particular order."""
        spark = lines.sparkSession
        folder = scratch_folder(spark)
        batched_lines = lines.withColumn(
            "batch", F.pmod(F.xxhash64("file_name"), F.lit(num_batches))
        )
        restore_files(batched_lines, folder.path_of(_WAITING), subfolders=("batch",))
        return cls(folder, lambda landing_path: stream_files(spark, landing_path))

    def release_next(self) -> bool:
        """Move the next batch into the landing folder. Return False if no batches remain."""
        if not self._waiting:
            return False
        batch_no = self._waiting.pop(0)
        self._folder.rename(
            f"{_WAITING}/batch={batch_no}", f"{_LANDED}/batch-{batch_no}"
        )
        return True


def run_replays(query: StreamingQuery, *replays: Replay) -> None:
    """Release and process one batch from each replay at a time until none remain, then stop the query."""
    try:
        while sum(replay.release_next() for replay in replays):
            query.processAllAvailable()
    finally:
        query.stop()
