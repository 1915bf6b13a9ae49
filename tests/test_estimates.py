"""Tests that approximate queries stay within their error bounds."""

import bisect
import math
from collections import defaultdict
from statistics import fmean

import pytest

from barrelcast.models.clusters import cluster_series
from barrelcast.plans import inputs
from barrelcast.plans.demand.queries import series_clusters
from barrelcast.plans.quality.queries import (
    approx_column_profile,
    approx_quantity_quantiles,
)
from barrelcast.plans.training_data.queries import approx_split_cutoffs
from tests.comparing import assert_rows_equal, query_definition


def test_column_profile(spark, data_dir):
    columns = inputs.records(spark, data_dir).toArrow().to_pydict()
    profile = approx_column_profile(spark, data_dir).collect()
    assert [row.column_name for row in profile] == list(columns)
    for name, row_count, null_count, distinct_estimate in profile:
        assert (row_count, null_count) == (
            len(columns[name]),
            columns[name].count(None),
        )
        assert distinct_estimate == pytest.approx(
            len(set(columns[name]) - {None}), rel=0.03
        )


def test_approx_cutoffs_assign_each_date_to_one_split(spark, data_dir):
    rows = approx_split_cutoffs(spark, data_dir).collect()
    non_null_dates_sql = "SELECT feature_uid, transaction_date, total_demand FROM result WHERE transaction_date IS NOT NULL"
    assert_rows_equal(
        [row[:3] for row in rows],
        query_definition("training_set", data_dir, non_null_dates_sql),
    )
    dates = sorted(row.transaction_date for row in rows)
    for quantile, splits in ((0.64, {"training"}), (0.8, {"training", "validation"})):
        cutoff = max(row.transaction_date for row in rows if row.split_name in splits)
        assert all(
            (row.split_name in splits) == (row.transaction_date <= cutoff)
            for row in rows
        )
        assert (
            bisect.bisect_left(dates, cutoff) - 1
            <= quantile * len(dates)
            <= bisect.bisect_right(dates, cutoff) + 1
        )


def test_each_series_is_assigned_to_nearest_centroid(spark, data_dir):
    complete_profiles_sql = """
        SELECT product_name, destination_city, list(seasonal_index ORDER BY season_no) FROM result
        WHERE season_kind = 'day_of_week' GROUP BY ALL HAVING count(seasonal_index) = 7
    """
    profiles = {
        row[:2]: row[2]
        for row in query_definition("seasonal_indexes", data_dir, complete_profiles_sql)
    }
    rows = series_clusters(spark, data_dir).collect()
    assert_rows_equal([row[:2] for row in rows], profiles)

    members = defaultdict(list)
    for row in rows:
        members[row.cluster_no].append(profiles[row[:2]])
    centroids = {
        cluster_no: list(map(fmean, zip(*points, strict=True)))
        for cluster_no, points in members.items()
    }
    assert sorted(centroids) == [0, 1, 2, 3]
    for row in rows:
        distances = {
            cluster_no: math.dist(profiles[row[:2]], centroid)
            for cluster_no, centroid in centroids.items()
        }
        assert row.cluster_size == len(members[row.cluster_no])
        assert row.distance == pytest.approx(distances[row.cluster_no], abs=1e-9)
        assert row.distance <= min(distances.values()) + 1e-4


def test_one_cluster_per_distinct_profile_when_fewer_than_k(spark):
    rows = [
        ("Diesel", city, [level] * 7)
        for city, level in (("Oslo", 1.0), ("Bergen", 1.0), ("Bodø", 2.0))
    ]
    profiles_df = spark.createDataFrame(
        rows, "product_name string, destination_city string, profile array<double>"
    )
    clustered_df = cluster_series(profiles_df).drop("product_name")
    assert_rows_equal(
        clustered_df, [("Oslo", 0, 2, 0.0), ("Bergen", 0, 2, 0.0), ("Bodø", 1, 1, 0.0)]
    )
