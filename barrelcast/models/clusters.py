"""Cluster time series by day-of-week seasonality."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from barrelcast.columns import SERIES_KEY
from barrelcast.session import map_concurrently
from barrelcast.sources.scratch import materialize

_WEEKDAYS = range(1, 8)
_N_INITIALIZATIONS = 3


def build_weekday_profiles(seasonal_indexes: DataFrame) -> DataFrame:
    """Build a `profile` array of the seven day-of-week seasonal indexes per series, dropping incomplete series."""
    weekday_indexes = seasonal_indexes.filter(
        "season_kind = 'day_of_week' AND seasonal_index IS NOT NULL"
    )
    profile = F.array(
        *(
            F.max(F.when(F.col("season_no") == day, F.col("seasonal_index")))
            for day in _WEEKDAYS
        )
    )
    profiles = weekday_indexes.groupBy(*SERIES_KEY).agg(
        profile.alias("profile"), F.count("*").alias("weekdays")
    )
    return profiles.filter(F.col("weekdays") == len(_WEEKDAYS)).drop("weekdays")


def cluster_series(
    profiles: DataFrame, n_clusters: int = 4, seed: int = 42
) -> DataFrame:
    """Return each series' k-means `cluster_no`, cluster size and Euclidean distance to the centroid."""
    profiles = materialize(profiles)
    distinct_profiles = [
        profile
        for (profile,) in profiles.select("profile").distinct().take(n_clusters + 1)
    ]
    if len(distinct_profiles) <= n_clusters:
        profile_index = (
            F.array_position(
                F.lit(sorted(distinct_profiles)).cast("array<array<double>>"),
                F.col("profile"),
            )
            - 1
        )
        assignments = profiles.withColumn("cluster_no", profile_index.cast("int"))
    else:
        assignments = _run_k_means(profiles, n_clusters, seed)

    centroid = F.array(*(F.avg(F.element_at("profile", day)) for day in _WEEKDAYS))
    cluster_stats = (
        assignments.groupBy("cluster_no")
        .agg(F.count("*").alias("size"), centroid.alias("mean"))
        .collect()
    )
    diffs = F.zip_with(
        "profile",
        _lookup_cluster_stat(cluster_stats, "mean", "array<double>"),
        Column.__sub__,
    )
    return assignments.select(
        *SERIES_KEY,
        "cluster_no",
        _lookup_cluster_stat(cluster_stats, "size", "bigint").alias("cluster_size"),
        F.sqrt(
            F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff)
        ).alias("distance"),
    )


def _run_k_means(profiles: DataFrame, n_clusters: int, seed: int) -> DataFrame:
    """Run k-means to convergence with several seeds, preferring the most non-empty clusters, then the lowest cost."""
    vectors = profiles.withColumn("vector", array_to_vector("profile"))

    def fit(seed_offset: int) -> KMeansModel:
        k_means = KMeans(
            k=n_clusters,
            initSteps=n_clusters,
            maxIter=300,
            tol=1e-6,
            seed=seed + seed_offset,
        )
        return (
            k_means.setFeaturesCol("vector").setPredictionCol("cluster_no").fit(vectors)
        )

    def score_model(model: KMeansModel) -> tuple[int, float]:
        return (
            sum(size > 0 for size in model.summary.clusterSizes),
            -model.summary.trainingCost,
        )

    models = map_concurrently(
        profiles.sparkSession, fit, range(_N_INITIALIZATIONS), _N_INITIALIZATIONS
    )
    return max(models, key=score_model).transform(vectors).drop("vector")


def _lookup_cluster_stat(
    cluster_stats: list[Row], stat_name: str, data_type: str
) -> Column:
    cases = (
        F.when(F.col("cluster_no") == cluster.cluster_no, F.lit(cluster[stat_name]))
        for cluster in cluster_stats
    )
    return F.coalesce(*cases, F.lit(None)).cast(data_type)
