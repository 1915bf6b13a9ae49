"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelcast.llm.groups import with_group_aggregates
from barrelcast.llm.tasks import stored_result
from barrelcast.sources.scratch import materialize


@stored_result
def connected_components(links: DataFrame) -> DataFrame:
    """Given (`vertex`, `root`) edges, return one row per vertex with its component's minimum vertex as `root`.

    The minimum vertex itself has no row. No step increases the edge count. The number of steps
    is typically O(log n) in the component size, and O(log^2 n) in the worst case.
    """
    oriented_edges = links.select(
        F.greatest("vertex", "root").alias("vertex"),
        F.least("vertex", "root").alias("root"),
    )
    edges = materialize(
        oriented_edges.filter(F.col("vertex") != F.col("root")).distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.unionByName(
        edges.select(F.col("root").alias("vertex"), F.col("vertex").alias("root"))
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every vertex with a smaller neighbour has degree 1."""
    stats_df = (
        _symmetrize_edges(edges)
        .groupBy("vertex")
        .agg(F.min("root").alias("least"), F.count("*").alias("degree"))
    )
    return stats_df.filter(
        (F.col("least") < F.col("vertex")) & (F.col("degree") > 1)
    ).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex's larger neighbours to the minimum of the vertex and its neighbours."""
    neighbours_df = with_group_aggregates(
        _symmetrize_edges(edges), "vertex", "root", least=F.min("root")
    )
    larger_neighbours_df = neighbours_df.filter(F.col("root") > F.col("vertex"))
    return larger_neighbours_df.select(
        F.col("root").alias("vertex"), F.least("vertex", "least").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex and its smaller neighbours to the minimum among them."""
    neighbours_df = with_group_aggregates(edges, "vertex", "root", least=F.min("root"))
    source_vertex = F.when(F.col("root") == F.col("least"), F.col("vertex")).otherwise(
        F.col("root")
    )
    return neighbours_df.select(
        source_vertex.alias("vertex"), F.col("least").alias("root")
    ).distinct()
