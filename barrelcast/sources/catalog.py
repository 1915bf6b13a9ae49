"""Session catalog tables, read and written by name through Spark's table API.

These are regular tables in the catalog's format, visible to any SQL user. Overwrite atomicity depends
on that format. A partial update rewrites the whole table but preserves its definition;
the new rows are staged first, so an interrupted write loses no data.
"""

import json
import uuid
from collections.abc import Collection
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from barrelcast.functions.names import exact_column, quoted, to_sql_literal
from barrelcast.sources.files import Folder
from barrelcast.sources.table import Properties, Table, partition_name

_METADATA_PROPERTY = "barrelcast"
"""The table property that stores job metadata as JSON."""


class CatalogTable(Table):
    """A table named `[catalog.]schema.name`. A missing schema is created on write, under `schema_root` if given."""

    def __init__(self, name: str, folder: Folder, schema_root: str | None = None):
        super().__init__(name, folder)
        *self._namespace, _ = name_parts = name.split(".")
        self._sql_name = ".".join(map(quoted, name_parts))
        self._schema_root = schema_root

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self._sql_name)

    @property
    def schema(self) -> StructType:
        return self.spark.table(self._sql_name).schema

    @property
    def properties(self) -> dict[str, Any]:
        return self._notes().get("properties", {})

    @property
    def part_by(self) -> str | None:
        return self._notes().get("part_by")

    @property
    def part_versions(self) -> dict[str, str]:
        """Return a new version for all partitions on every access, since external writes cannot be detected."""
        return (
            dict.fromkeys(self.parts_of(self.read()), uuid.uuid4().hex)
            if self.exists()
            else {}
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        self.require_exists()
        metadata = self._notes()
        df = (
            self.spark.read.parquet(metadata["pending"])
            if "pending" in metadata
            else self.spark.table(self._sql_name)
        )
        return (
            df
            if partitions is None
            else df.filter(partition_name(metadata.get("part_by")).isin(*partitions))
        )

    def create_if_absent(
        self,
        schema: StructType,
        partition_by: str | None = None,
        properties: Properties = None,
    ) -> None:
        if not self.exists():
            self.overwrite(
                self.spark.createDataFrame([], schema.toNullable()),
                partition_by,
                properties,
            )

    def overwrite(
        self,
        df: DataFrame,
        partition_by: str | None = None,
        properties: Properties = None,
    ) -> DataFrame:
        metadata = self._notes_with(partition_by, properties)
        if self.exists() and set(df.inputFiles()) & set(self.read().inputFiles()):
            self._rewrite(df, metadata)
        else:
            self._create_schema()
            df.write.saveAsTable(self._sql_name, mode="overwrite")
            self._store_notes(metadata)
        return self.read()

    def replace_parts(
        self, partitions: Collection[str], df: DataFrame, properties: Properties = None
    ) -> None:
        self.create_if_absent(df.schema)
        self._schema_with(df)
        unchanged_df = self.read().filter(
            ~partition_name(self.part_by).isin(*partitions)
        )
        self._rewrite(
            unchanged_df.unionByName(df, allowMissingColumns=True),
            self._notes_with(self.part_by, properties),
        )

    def _rewrite(self, df: DataFrame, metadata: dict[str, Any]) -> None:
        """Overwrite the table with data derived from it. `read` returns a staged copy until the write succeeds."""
        if new_columns := StructType(
            self._schema_with(df).fields[len(self.schema) :]
        ).toNullable():
            self.spark.sql(
                f"ALTER TABLE {self._sql_name} ADD COLUMNS ({new_columns.toDDL()})"
            )
        staging_folder, cleanup = self.folder.create_temporary(
            "pending", survives_exit=True
        )
        df.write.parquet(staging_folder.path_of("rows"))
        self._store_notes(metadata | {"pending": f"{staging_folder.uri}/rows"})
        self.read().select(*map(exact_column, self.schema.names)).write.insertInto(
            self._sql_name, overwrite=True
        )
        self._store_notes(metadata)
        cleanup()

    def _create_schema(self) -> None:
        if self._namespace:
            path = f"{self._schema_root}/{self._namespace[-1]}"
            location = f"LOCATION {to_sql_literal(path)}" if self._schema_root else ""
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {'.'.join(map(quoted, self._namespace))} {location}"
            )

    def _notes(self) -> dict[str, Any]:
        table_properties = (
            dict(self.spark.sql(f"SHOW TBLPROPERTIES {self._sql_name}").collect())
            if self.exists()
            else {}
        )
        return json.loads(table_properties.get(_METADATA_PROPERTY, "{}"))

    def _notes_with(
        self, partition_by: str | None, properties: Properties
    ) -> dict[str, Any]:
        return {
            "part_by": partition_by,
            "properties": {**self.properties, **(properties or {})},
        }

    def _store_notes(self, metadata: dict[str, Any]) -> None:
        self.spark.sql(
            f"ALTER TABLE {self._sql_name} SET TBLPROPERTIES ({_METADATA_PROPERTY} = {to_sql_literal(json.dumps(metadata))})"
        )
