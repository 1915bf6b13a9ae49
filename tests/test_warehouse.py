"""Tests for warehouse tables, catalog views and scratch directories."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from barrelcast.jobs.table_checks import check_tables
from barrelcast.sources.scratch import materialize, scratch_folder, scratch_scope
from barrelcast.sources.table import BY_MONTH, SchemaMismatchError
from barrelcast.sources.views import publish_view
from tests.building import make_transaction, sales
from tests.comparing import assert_rows_equal


def test_overwriting_table_from_itself_preserves_reader_snapshot(spark, warehouse):
    table = warehouse.table("gold.numbers")
    snapshot_df = table.overwrite(spark.range(2))
    old_folders = table.data_folders()
    table.overwrite(snapshot_df.selectExpr("id + 10 AS shifted"))
    assert_rows_equal(warehouse.table("gold.numbers").read(), [(10,), (11,)])
    assert_rows_equal(snapshot_df, [(0,), (1,)])
    assert table.superseded_folders() == old_folders


def test_failed_overwrite_preserves_existing_rows(spark, warehouse):
    table = warehouse.table("numbers")
    table.overwrite(spark.range(1))
    with pytest.raises(Exception, match="halfway"):
        table.overwrite(
            spark.range(8).selectExpr("IF(id = 7, raise_error('halfway'), id) AS id")
        )
    assert_rows_equal(table.read(), [(0,)])


def test_partition_overwrite_preserves_other_partitions(spark, warehouse):
    table = warehouse.table("sales")
    table.overwrite(
        sales(
            spark,
            make_transaction("a", 1),
            make_transaction("b", 40),
            make_transaction("c", None),
        ),
        BY_MONTH,
    )
    assert table.parts == ["2024-01-01", "2024-02-01", "null"]
    table.replace_parts(["2024-02-01"], sales(spark, make_transaction("d", 41)))
    assert_rows_equal(
        table.read(),
        [
            make_transaction("a", 1),
            make_transaction("d", 41),
            make_transaction("c", None),
        ],
    )


def test_append_allows_new_columns_but_rejects_type_changes(spark, warehouse):
    table = warehouse.table("numbers")
    table.append(spark.range(1))
    table.append(spark.range(1, 2).selectExpr("id", "'new' AS note"))
    with pytest.raises(SchemaMismatchError, match="id"):
        table.append(spark.range(1).selectExpr("'text' AS id"))
    assert_rows_equal(table.read(), [(0, None), (1, "new")])


def test_rejects_path_traversal_in_table_name(warehouse):
    with pytest.raises(ValueError, match="not a table name"):
        warehouse.table("../elsewhere")


def test_published_view_shows_current_rows_and_description(spark, warehouse):
    table = warehouse.table("published.sales")
    table.create_if_absent(
        sales(spark).schema, BY_MONTH, {"description": "Today's sales"}
    )
    publish_view(table, "spark_catalog")
    assert spark.table("published.sales").isEmpty()

    table.append(sales(spark, make_transaction("a", 1), make_transaction("b", 40)))
    publish_view(table, "spark_catalog")
    assert_rows_equal(
        spark.sql("SELECT * FROM spark_catalog.published.sales"),
        [make_transaction("a", 1), make_transaction("b", 40)],
    )
    assert spark.catalog.getTable("published.sales").description == "Today's sales"


def test_checks_detect_empty_table_and_missing_columns(spark, warehouse):
    table = warehouse.table("numbers")
    table.overwrite(spark.range(0))
    result_df = check_tables({table: ["id", "name"]}).drop("table_name")
    expected_failures = [("has_records", 0, False), ("required_columns", 1, False)]
    assert_rows_equal(
        result_df,
        [("exists", 1, True), ("unique_column_names", 1, True), *expected_failures],
    )


def test_checks_count_primary_key_violations(spark, warehouse):
    table = warehouse.table("sales")
    sales_df = sales(
        spark,
        make_transaction("a", 1),
        make_transaction("b", 1),
        make_transaction("b", 2),
        make_transaction(None, 1),
    )
    table.overwrite(sales_df, properties={"primary_key": ["transaction_id"]})
    assert_rows_equal(
        check_tables({table: []}).filter("NOT passed"),
        [("sales", "primary_key", 3, False)],
    )


def test_scratch_scope_removes_only_directories_created_within_it(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_dir = Path(urlparse(scratch_folder(spark).uri).path)
        assert scoped_dir.is_dir()
        assert scoped_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not scoped_dir.exists()
    assert unscoped_df.count() == 3


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(cluster_session)
