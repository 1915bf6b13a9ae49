"""Named Parquet tables with atomic writes.

An in-place Parquet overwrite loses the table if the job fails midway, and cannot read from the
table it replaces. Instead, every write goes to a new folder and then commits a small, versioned
JSON manifest listing the folders that make up the table::

    <warehouse>/gold/daily_totals/_versions/00000002.json
    <warehouse>/gold/daily_totals/data/<write>/_part=2024-12-01/*.parquet

Only the affected partitions are rewritten. This module never deletes data;
`WarehouseTable.superseded_folders` lists the folders that a retention policy may remove.
"""

import json
import threading
import uuid
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field, replace
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barrelcast.session import map_concurrently
from barrelcast.sources.files import Folder
from barrelcast.sources.table import UNPARTITIONED, Properties, Table, partition_name

_PARTITION_COLUMN = "_part"


@dataclass(frozen=True)
class _Version:
    schema: dict[str, Any]
    part_by: str | None = None
    parts: dict[str, list[str]] = field(default_factory=dict)
    properties: dict[str, Any] = field(default_factory=dict)


class WarehouseTable(Table):
    """A table in a `Warehouse`. Readers see the snapshot that was current when they started."""

    def __init__(self, name: str, folder: Folder):
        super().__init__(name, folder)
        self._versions = folder / "_versions"
        self._number = 0
        self._lock = threading.RLock()

    def exists(self) -> bool:
        return self._latest_number() > 0

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self._current().schema)

    @property
    def properties(self) -> dict[str, Any]:
        return self._current().properties if self.exists() else {}

    @property
    def part_by(self) -> str | None:
        return self._current().part_by

    @property
    def part_versions(self) -> dict[str, str]:
        return (
            {
                partition: folders[-1]
                for partition, folders in self._current().parts.items()
            }
            if self.exists()
            else {}
        )

    def data_folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the current version's Parquet folders, optionally limited to the given partitions."""
        selected = (
            folders
            for name, folders in self._current().parts.items()
            if partitions is None or name in partitions
        )
        return [self.folder.path_of(name) for folders in selected for name in folders]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        schema = self.schema
        folders = self.data_folders(partitions)
        if not folders:
            # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins against it.
            return self.spark.createDataFrame([], schema.toNullable()).limit(0)
        return self.spark.read.schema(schema).parquet(*folders)

    def create_if_absent(
        self,
        schema: StructType,
        part_by: str | None = None,
        properties: Properties = None,
    ) -> None:
        with self._lock:
            if not self.exists():
                self._publish(_Version(schema.jsonValue(), part_by), properties)

    def overwrite(
        self, df: DataFrame, part_by: str | None = None, properties: Properties = None
    ) -> DataFrame:
        self._publish(
            _Version(df.schema.jsonValue(), part_by, self._write(df, part_by)),
            properties,
        )
        return self.read()

    def replace_parts(
        self, partitions: Collection[str], df: DataFrame, properties: Properties = None
    ) -> None:
        """Drop the given partitions and append `df`, without reading or rewriting other partitions."""
        self.create_if_absent(df.schema)
        written = self._write(df, self.part_by)
        with self._lock:
            current = self._current()
            retained = {
                name: folders
                for name, folders in current.parts.items()
                if name not in partitions
            }
            merged = retained | {
                name: retained.get(name, []) + folders
                for name, folders in written.items()
            }
            self._publish(
                replace(
                    current, schema=self._schema_with(df).jsonValue(), parts=merged
                ),
                properties,
            )

    def superseded_folders(self) -> list[str]:
        """Return the data folders referenced only by earlier versions."""
        versions = [self._version(name) for name in self._version_files()]
        used = {
            name
            for version in versions
            for folders in version.parts.values()
            for name in folders
        }
        return (
            sorted(
                {self.folder.path_of(name) for name in used} - set(self.data_folders())
            )
            if used
            else []
        )

    def _write(self, df: DataFrame, part_by: str | None) -> dict[str, list[str]]:
        target = f"data/{uuid.uuid4().hex}"
        if part_by is None:
            df.write.parquet(self.folder.path_of(target))
            return {UNPARTITIONED: [target]}
        # Rebalancing limits the number of files per partition while still splitting a skewed partition across tasks.
        rebalanced = df.withColumn(_PARTITION_COLUMN, partition_name(part_by)).hint(
            "rebalance", _PARTITION_COLUMN
        )
        rebalanced.write.partitionBy(_PARTITION_COLUMN).parquet(
            self.folder.path_of(target)
        )
        names = [
            name
            for name in (self.folder / target).names()
            if name.startswith(f"{_PARTITION_COLUMN}=")
        ]
        return {
            unquote(name.removeprefix(f"{_PARTITION_COLUMN}=")): [f"{target}/{name}"]
            for name in names
        }

    def _publish(self, version: _Version, properties: Properties) -> None:
        with self._lock:
            version = replace(
                version, properties={**self.properties, **(properties or {})}
            )
            self._versions.publish_text(
                f"{self._latest_number() + 1:08d}.json", json.dumps(asdict(version))
            )

    def _version_files(self) -> list[str]:
        return [name for name in self._versions.names() if name.endswith(".json")]

    def _latest_number(self) -> int:
        with self._lock:
            if not self._number:
                self._number = max(
                    (int(name.removesuffix(".json")) for name in self._version_files()),
                    default=0,
                )
            while self._versions.contains(f"{self._number + 1:08d}.json"):
                self._number += 1
            return self._number

    def _version(self, file_name: str) -> _Version:
        return _Version(**json.loads(self._versions.read_text(file_name)))

    def _current(self) -> _Version:
        version_number = self._latest_number()
        if not version_number:
            raise FileNotFoundError(
                f"table {self.name} does not exist in {self.folder.path}"
            )
        return self._version(f"{version_number:08d}.json")


def overwrite_all(df_by_table: Mapping[Table, DataFrame]) -> None:
    """Overwrite several tables concurrently. Writes are atomic per table, but not across tables."""
    spark = next(iter(df_by_table)).spark
    map_concurrently(
        spark,
        lambda table: table.overwrite(df_by_table[table]),
        df_by_table,
        len(df_by_table),
    )


class Warehouse:
    """A folder of tables, addressed by qualified names such as `gold.daily_totals`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def table(self, name: str) -> WarehouseTable:
        """Return a handle to the named table, which need not exist yet."""
        if not all(segment.isidentifier() for segment in name.split(".")):
            raise ValueError(
                f"{name!r} is not a table name: use words separated by dots"
            )
        return WarehouseTable(name, self.folder / name.replace(".", "/"))
