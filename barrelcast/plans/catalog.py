"""Discovery of the predefined queries by name."""

import importlib
import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

type Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all public `(spark, data_dir)` functions in this package's `queries` modules, keyed by name."""
    queries = {}
    for path in sorted(Path(__file__).parent.glob("*/queries.py")):
        module = importlib.import_module(f"{__package__}.{path.parent.name}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if not name.startswith("_") and list(
                inspect.signature(function).parameters
            )[:2] == ["spark", "data_dir"]:
                if function.__module__ == module.__name__:
                    queries[name] = function
    return queries
