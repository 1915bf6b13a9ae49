"""Find connected components within groups of any size, using all-pairs comparison in bounded tiles.

Each group is hash-partitioned into blocks, and a task compares two blocks (a tile) at a time. The
first pass compares every block with the group's first block, the hub. Members connected to the
hub's largest component are transitively connected and need no comparison with each other. Only
the remaining, unmatched members (`is_stray`) are then compared with every block. This keeps the
cost linear for a large group of similar members without missing any connection. Each tile emits
a spanning star per component rather than all matching pairs.
"""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barrelcast.llm.groups import shuffle_join, with_group_aggregates
from barrelcast.llm.tasks import Rows, map_rows
from barrelcast.sources.scratch import materialize

type Comparison = Callable[[Sequence[bytes]], np.ndarray]
"""Maps member payloads to a symmetric boolean adjacency matrix."""

_HUB_BLOCK = 0


def link_within_groups(
    members: DataFrame, payloads: DataFrame, compare: Comparison
) -> DataFrame:
    """Return edges (`vertex`, `root`) with the same connected components as an all-pairs comparison per group.

    `members` has `group`, `vertex`, `load` (the fraction of a block that the member occupies) and
    `group_load` (the total load of its group). `payloads` has one binary `payload` per `vertex`.
    """
    members = members.withColumn("n_blocks", F.ceil("group_load")).withColumn(
        "block", _assign_block(F.col("n_blocks"))
    )
    block = F.col("block")
    n_blocks = F.col("n_blocks")
    tiles = F.when(
        (block == _HUB_BLOCK) & (n_blocks > 1), F.sequence(F.lit(1), n_blocks - 1)
    ).otherwise(F.array(block))
    is_fully_compared = (block == _HUB_BLOCK) | (n_blocks <= 2)
    edges = materialize(
        _compare_tiles(
            shuffle_join(members, payloads, "vertex"), tiles, is_fully_compared, compare
        )
    )

    unmatched = edges.filter("is_stray").select("group", "vertex", "is_stray")
    if not unmatched.isEmpty():
        pending = materialize(
            shuffle_join(
                members.filter(~is_fully_compared),
                unmatched,
                ["group", "vertex"],
                "left",
            )
        )
        edges = edges.unionByName(_compare_unmatched(pending, payloads, compare))
    return edges.filter(F.col("vertex") != F.col("root")).select("vertex", "root")


def _assign_block(n_blocks: Column, seed: int = 0) -> Column:
    return F.pmod(F.xxhash64("group", "vertex", F.lit(seed)), n_blocks)


def _compare_unmatched(
    members: DataFrame, payloads: DataFrame, compare: Comparison
) -> DataFrame:
    """Assign each group's unmatched members to separate blocks, and compare those with every non-hub block."""
    block_count = F.ceil(F.sum(F.when(F.col("is_stray"), F.col("load"))))
    members = with_group_aggregates(
        members, "group", "vertex", n_stray_blocks=block_count
    ).filter("n_stray_blocks > 0")
    stride = F.col("n_stray_blocks")
    member_tiles = F.sequence(
        F.col("block") * stride, (F.col("block") + 1) * stride - 1
    )
    unmatched_tiles = F.sequence(
        stride + _assign_block(stride, seed=1), F.col("n_blocks") * stride - 1, stride
    )
    tiles = F.when(
        F.col("is_stray"), F.array_union(member_tiles, unmatched_tiles)
    ).otherwise(member_tiles)
    return _compare_tiles(
        shuffle_join(members, payloads, "vertex"), tiles, F.lit(True), compare
    )


def _compare_tiles(
    members: DataFrame, tiles: Column, is_fully_compared: Column, compare: Comparison
) -> DataFrame:
    exploded = members.select(
        "group",
        F.explode(tiles).alias("tile"),
        "vertex",
        is_fully_compared.alias("is_done"),
        "payload",
    )
    partitioned = exploded.repartition("group", "tile").sortWithinPartitions(
        "group", "tile", "vertex"
    )
    return map_rows(
        partitioned,
        partial(_link_tiles, compare),
        "group long, vertex long, root long, is_stray boolean",
    )


def _link_tiles(compare: Comparison, rows: Rows) -> Rows:
    for (group, _), tile in groupby(rows, itemgetter(0, 1)):
        _, _, vertices, is_done, payloads = zip(*tile, strict=True)
        adjacency = compare(payloads)
        roots = _find_component_roots(adjacency)
        is_unmatched = (
            [False] * len(roots)
            if all(is_done)
            else _find_unmatched(adjacency, roots, np.array(is_done)).tolist()
        )
        for index, root in enumerate(roots.tolist()):
            if root != index or is_unmatched[index]:
                yield group, vertices[index], vertices[root], is_unmatched[index]


def _find_unmatched(
    adjacency: np.ndarray, roots: np.ndarray, in_hub: np.ndarray
) -> np.ndarray:
    """Flag non-hub members not connected to the hub's largest component, which is the same in every tile."""
    hub_indices = np.flatnonzero(in_hub)
    if not hub_indices.size:
        return ~in_hub
    hub_root = hub_indices[
        np.bincount(
            _find_component_roots(adjacency[np.ix_(hub_indices, hub_indices)])
        ).argmax()
    ]
    return ~in_hub & (roots != roots[hub_root])


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each vertex's connected component. The diagonal of `adjacency` must be true."""
    roots = np.arange(len(adjacency))
    if np.count_nonzero(adjacency) == len(adjacency):
        return roots
    unvisited = adjacency.sum(axis=1) > 1
    while unvisited.any():
        root = unvisited.argmax()
        frontier = adjacency[root] & unvisited
        while frontier.any():
            roots[frontier], unvisited[frontier] = root, False
            frontier = adjacency[frontier].any(axis=0) & unvisited
    return roots
