"""Command-line interface with one subcommand per job. A failed job exits with a non-zero status."""

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from barrelcast.config import JobConfig
from barrelcast.functions.dates import dates_between, latest_due_run_date
from barrelcast.jobs import (
    feature_table,
    nightly,
    prediction,
    preparation,
    refresh,
    table_checks,
    training,
)
from barrelcast.plans.catalog import all_queries
from barrelcast.session import build_session
from barrelcast.sources.datasets import read_parquet
from barrelcast.streaming.launch import STREAM_NAMES, start_named_stream

_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand in the active Spark session, creating a session if needed."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    if "config" in options:
        config = JobConfig.from_file(options.config)
        options.run(_get_or_create_session(), config, options)
    else:
        options.run(options)
    return 0


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _nightly(
    spark: SparkSession, config: JobConfig, options: argparse.Namespace
) -> None:
    """Prepare the input data, train and register a random forest, and predict with the champion model."""
    nightly.run_nightly(spark, config, options.run_key).show(
        vertical=True, truncate=False
    )


def _prepare(
    spark: SparkSession, config: JobConfig, options: argparse.Namespace
) -> None:
    """Load the raw CSV files through the bronze, silver and gold layers into the feature store."""
    preparation.prepare(spark, config, options.run_key)


def _train(spark: SparkSession, config: JobConfig, options: argparse.Namespace) -> None:
    """Train a random forest on the feature store, register it and compare it with the champion model."""
    training.train(spark, config, options.run_key)


def _predict(
    spark: SparkSession, config: JobConfig, options: argparse.Namespace
) -> None:
    """Score the testing table with the configured model, or the one specified by --model."""
    if options.model:
        config = replace(
            config,
            predict_with=(
                int(options.model) if options.model.isdecimal() else options.model
            ),
        )
    prediction.predict(spark, config)


def _refresh(spark: SparkSession, config: JobConfig, _: argparse.Namespace) -> None:
    """Rebuild the layers and splits from the bronze table, and predict without training."""
    refresh.refresh_and_predict(spark, config)
    refresh.describe_tables(config.open_tables(spark)).show(truncate=False)


def _catch_up(
    spark: SparkSession, config: JobConfig, options: argparse.Namespace
) -> None:
    """Run the nightly job for each missed date, using the records ingested as of that run."""
    run_dates = dates_between(options.first, options.last)
    nightly.catch_up(read_parquet(spark, options.records), config, run_dates).show(
        vertical=True, truncate=False
    )


def _backfill(
    spark: SparkSession, config: JobConfig, options: argparse.Namespace
) -> None:
    """Rebuild a date range of the feature table from the gold features."""
    tables = config.open_tables(spark)
    feature_table.backfill(
        tables.daily_features.read(), tables.features, options.first, options.last
    )
    tables.publish_views(config.catalog)


def _check(spark: SparkSession, config: JobConfig, _: argparse.Namespace) -> None:
    """Check that the prepared tables exist, are non-empty, and have the required columns and valid primary keys."""
    results_df = table_checks.check_prepared_tables(config.open_tables(spark))
    results_df.show(_MAX_DISPLAY_ROWS, truncate=False)
    if failed_count := results_df.filter("NOT passed").count():
        raise SystemExit(f"{failed_count} check(s) failed")


def _superseded(spark: SparkSession, config: JobConfig, _: argparse.Namespace) -> None:
    """List the data folders that the nightly job's tables no longer reference, for cleanup by a retention policy."""
    for table in config.open_tables(spark).in_warehouse():
        for folder in table.superseded_folders():
            print(folder)


def _stream(
    spark: SparkSession, config: JobConfig, options: argparse.Namespace
) -> None:
    """Update a table incrementally by streaming files from a landing folder."""
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    start_named_stream(
        spark, config, options.name, options.folders, trigger
    ).awaitTermination()


def _sql(spark: SparkSession, config: JobConfig, options: argparse.Namespace) -> None:
    """Run a SQL query over the nightly job's tables."""
    catalog = config.catalog or spark.catalog.currentCatalog()
    config.open_tables(spark).publish_views(catalog)
    spark.catalog.setCurrentCatalog(catalog)
    _write_or_show(spark.sql(options.statement), options.output)


def _query(options: argparse.Namespace) -> None:
    """Run a predefined query on a folder of Parquet datasets."""
    query = all_queries()[options.name]
    query_kwargs = {"warehouse": options.warehouse} if options.warehouse else {}
    if query_kwargs and "warehouse" not in inspect.signature(query).parameters:
        raise SystemExit(f"{options.name} keeps no tables; use --output for its result")
    _write_or_show(
        query(_get_or_create_session(), options.data_dir, **query_kwargs),
        options.output,
    )


def _list(_: argparse.Namespace) -> None:
    """List the predefined queries."""
    for name, query in all_queries().items():
        print(f"{name:28} {query.__doc__.splitlines()[0]}")


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="barrelcast", description="Daily fuel demand forecasting on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[..., None], requires_config: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if requires_config:
            subparser.add_argument(
                "--config",
                required=True,
                help="a TOML file laid out like config/nightly.toml",
            )
        return subparser

    for subparser in (
        add_command("nightly", _nightly),
        add_command("prepare", _prepare),
        add_command("train", _train),
    ):
        subparser.add_argument(
            "--run-key",
            default=latest_due_run_date(dt.datetime.now(dt.UTC)).isoformat(),
            help="names the run; the same key resumes it (default: the date of the latest night)",
        )
    add_command("predict", _predict).add_argument(
        "--model", help="champion, challenger or a version number"
    )
    add_command("refresh", _refresh)

    catch_up_parser = add_command("catch-up", _catch_up)
    backfill_parser = add_command("backfill", _backfill)
    catch_up_parser.add_argument(
        "--records",
        required=True,
        help="Parquet records with their ingestion_timestamp",
    )
    for subparser in (catch_up_parser, backfill_parser):
        subparser.add_argument(
            "--first",
            required=True,
            type=dt.date.fromisoformat,
            help="the first date, yyyy-MM-dd",
        )
        subparser.add_argument(
            "--last",
            required=True,
            type=dt.date.fromisoformat,
            help="the last date, included",
        )
    add_command("check", _check)
    add_command("superseded", _superseded)

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("name", choices=STREAM_NAMES)
    stream_parser.add_argument(
        "folders",
        nargs="+",
        help="the landing folder; realised-errors takes forecasts, then labels",
    )
    stream_parser.add_argument(
        "--every",
        help="such as '5 minutes'; without it, process what has landed and stop",
    )

    sql_parser = add_command("sql", _sql)
    query_parser = add_command("query", _query, requires_config=False)
    sql_parser.add_argument("statement")
    query_parser.add_argument("name", choices=all_queries(), metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--warehouse", help="a folder in which to keep the tables that the query writes"
    )
    for subparser in (sql_parser, query_parser):
        subparser.add_argument(
            "--output",
            help="a new folder for the whole result as Parquet; else the top is printed",
        )
    add_command("list", _list, requires_config=False)
    return parser
