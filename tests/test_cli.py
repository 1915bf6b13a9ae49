"""Tests for the CLI and its configuration file."""

import datetime as dt
from pathlib import Path

import pytest

from barrelcast.cli import main
from barrelcast.functions.dates import latest_due_run_date
from barrelcast.plans import inputs
from barrelcast.plans.catalog import all_queries
from barrelcast.sources.scratch import scratch_scope
from barrelcast.streaming.layers import SilverStream
from tests.comparing import assert_matches_definition, assert_rows_equal


@pytest.fixture
def config_option(spark, odd_dir, warehouse, tmp_path) -> str:
    path = tmp_path / "job.toml"
    path.write_text(f"""
        warehouse = "{warehouse.folder.path}"
        source_folder = "{inputs.restore_delivery_folder(spark, odd_dir)}"
        forest = {{n_estimators = 3, max_depth = 3}}
        tables = {{predictions = "reports.forecast"}}
    """)
    return f"--config={path}"


def test_default_run_date_rolls_over_at_midnight_ist():
    assert latest_due_run_date(
        dt.datetime.fromisoformat("2024-03-02 23:59+05:30")
    ) == dt.date(2024, 3, 1)
    assert latest_due_run_date(
        dt.datetime.fromisoformat("2024-03-03 00:00+05:30")
    ) == dt.date(2024, 3, 2)


def test_tasks_run_individually_and_write_queryable_tables(
    spark, config_option, warehouse, tmp_path
):
    with pytest.raises(SystemExit, match="failed"):
        main(["check", config_option])
    for command in ("prepare", "check", "train", "predict"):
        assert main([command, config_option]) == 0
    main(
        [
            "sql",
            config_option,
            "SELECT * FROM reports.forecast",
            f"--output={tmp_path}/result",
        ]
    )
    result_df = spark.read.parquet(f"{tmp_path}/result")
    assert not result_df.isEmpty()
    assert_rows_equal(result_df, warehouse.table("reports.forecast").read())

    main(["predict", config_option, "--model=challenger"])
    assert (
        warehouse.table("reports.forecast")
        .read()
        .dropna(subset="predicted_demand")
        .isEmpty()
    )
    main(["predict", config_option, "--model=1"])
    assert_rows_equal(result_df, warehouse.table("reports.forecast").read())


def test_backfill_leaves_superseded_folders_for_retention_cleanup(
    config_option, tables, capsys
):
    main(["prepare", config_option])
    original_df = tables.features.read()
    july_folders = tables.features.data_folders(["2023-07-01"])
    main(["backfill", config_option, "--first=2023-07-21", "--last=2023-07-22"])
    main(["superseded", config_option])
    assert july_folders and capsys.readouterr().out.splitlines() == july_folders
    assert_rows_equal(tables.features.read(), original_df)


def test_stream_processes_available_data_and_stops(
    spark, odd_dir, config_option, warehouse, tmp_path
):
    inputs.records(spark, odd_dir).write.parquet(f"{tmp_path}/landing")
    main(["stream", config_option, "silver", f"{tmp_path}/landing"])
    assert_matches_definition(
        SilverStream(warehouse).read(), "stream_silver_dedup", odd_dir
    )


def test_queries_are_listed_and_run_by_name(spark, odd_dir, capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )
    main(["query", "champion_current", odd_dir])
    assert "run-b" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("query", "table_name"),
    [
        ("next_day_features", "serving.next_day_features"),
        ("recursive_week_forecast", "serving.week_forecast"),
        ("replenishment_plan", "serving.replenishment_plan"),
    ],
)
def test_query_persists_tables_to_specified_warehouse(
    odd_dir, warehouse, query, table_name
):
    with scratch_scope():
        main(["query", query, odd_dir, f"--warehouse={warehouse.folder.path}"])
    assert not warehouse.table(table_name).read().isEmpty()
