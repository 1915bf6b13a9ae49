"""Common interface for tables stored in a warehouse folder or a Spark catalog.

A table may be partitioned, for example by month. Jobs can read and replace partitions (`parts`) by name.
"""

from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barrelcast.sources.files import Folder

type Properties = Mapping[str, Any] | None

UNPARTITIONED = "all"
NULL_PARTITION = "null"


def by_day(date: str = "transaction_date") -> str:
    """Return the SQL expression that partitions a table by day."""
    return date


def by_month(date: str = "transaction_date") -> str:
    """Return the SQL expression that partitions a table by month."""
    return f"trunc({date}, 'month')"


KEY_DATE_EXPR = "try_cast(substring_index(feature_uid, '_', 1) AS DATE)"
"""The date prefix of a feature key. In a table partitioned by it, the key alone determines the partition."""

BY_DAY = by_day()
BY_MONTH = by_month()
BY_MONTH_OF_KEY = by_month(KEY_DATE_EXPR)


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame does not have the columns or types that a table or model expects."""


def partition_name(part_by: str | None) -> Column:
    """Return a column expression for each row's partition name."""
    return (
        F.coalesce(F.expr(part_by).cast("string"), F.lit(NULL_PARTITION))
        if part_by
        else F.lit(UNPARTITIONED)
    )


class Table(ABC):
    """A named table with its own folder on shared storage. Only one job may write to it at a time."""

    def __init__(self, name: str, folder: Folder):
        self.name = name
        self.folder = folder
        self.spark = folder.spark

    @abstractmethod
    def exists(self) -> bool:
        """Return whether the table exists."""

    @property
    @abstractmethod
    def schema(self) -> StructType:
        """The table schema."""

    @property
    @abstractmethod
    def properties(self) -> dict[str, Any]:
        """Descriptions, tags and progress metadata committed with the data."""

    @property
    @abstractmethod
    def part_by(self) -> str | None:
        """The SQL partition expression, or None if the table is unpartitioned."""

    @property
    @abstractmethod
    def part_versions(self) -> dict[str, str]:
        """A version token for each non-empty partition, which changes on every write to that partition."""

    @abstractmethod
    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current rows, optionally limited to the given partitions."""

    @abstractmethod
    def create_if_absent(
        self,
        schema: StructType,
        part_by: str | None = None,
        properties: Properties = None,
    ) -> None:
        """Create an empty table if it does not already exist."""

    @abstractmethod
    def overwrite(
        self, df: DataFrame, part_by: str | None = None, properties: Properties = None
    ) -> DataFrame:
        """Create the table or replace its data and schema, and return the stored rows."""

    @abstractmethod
    def replace_parts(
        self, partitions: Collection[str], df: DataFrame, properties: Properties = None
    ) -> None:
        """Atomically drop the given partitions and append `df`. New columns are null in existing rows."""

    def append(self, df: DataFrame, properties: Properties = None) -> None:
        """Append rows, creating the table if needed."""
        self.replace_parts((), df, properties)

    @property
    def parts(self) -> list[str]:
        """The sorted names of the non-empty partitions."""
        return sorted(self.part_versions)

    def parts_of(self, df: DataFrame) -> list[str]:
        """Collect the partition names that `df` maps to. The list is small, as partitions are months, days or runs."""
        if (part_by := self.part_by) is None:
            return [UNPARTITIONED]
        return [
            partition
            for (partition,) in df.select(partition_name(part_by)).distinct().collect()
        ]

    def require_exists(self) -> None:
        """Raise `FileNotFoundError` with the table name if the table does not exist."""
        if not self.exists():
            raise FileNotFoundError(f"table {self.name} does not exist")

    def require_schema(self, df: DataFrame) -> None:
        """Raise `SchemaMismatchError` if the column names or types of `df` differ from the table's."""
        table_dtypes = {
            (column.name, column.dataType.simpleString()) for column in self.schema
        }
        mismatched = sorted({name for name, _ in table_dtypes ^ set(df.dtypes)})
        if mismatched:
            raise SchemaMismatchError(
                f"rows differ from table {self.name} in: {', '.join(mismatched)}"
            )

    def _schema_with(self, df: DataFrame) -> StructType:
        columns = {column.name.lower(): column for column in self.schema}
        for column in df.schema:
            existing = columns.setdefault(column.name.lower(), column)
            if existing.dataType.simpleString() != column.dataType.simpleString():
                raise SchemaMismatchError(
                    f"rows differ from table {self.name} in: {column.name}"
                )
        return StructType(list(columns.values()))
