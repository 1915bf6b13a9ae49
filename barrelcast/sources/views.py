"""Expose warehouse tables as SQL views."""

import json

from barrelcast.functions.names import quoted, to_sql_literal
from barrelcast.sources.warehouse import WarehouseTable


def publish_view(table: WarehouseTable, catalog: str) -> None:
    """Create or replace the view `<catalog>.<table name>` over the current snapshot, with its description and tags."""
    spark = table.spark
    *namespace, name = table.name.split(".")
    schema = ".".join(map(quoted, [catalog, *(namespace or ["default"])]))
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")

    properties = {"folder": table.folder.uri, **table.properties}
    description = _to_sql_literal(properties.pop("description", ""))
    tags = ", ".join(
        f"{_to_sql_literal(key)} = {_to_sql_literal(value)}"
        for key, value in properties.items()
    )
    view = f"{schema}.{quoted(name)} COMMENT {description} TBLPROPERTIES ({tags})"
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS {_current_rows_sql(table)}")


def _current_rows_sql(table: WarehouseTable) -> str:
    folders = ",".join(
        path.removeprefix(f"{table.folder.path}/") for path in table.data_folders()
    )
    if not folders:
        nulls = (
            f"CAST(NULL AS {column.dataType.simpleString()}) AS {quoted(column.name)}"
            for column in table.schema
        )
        return f"SELECT {', '.join(nulls)} LIMIT 0"
    path_glob = quoted(f"{table.folder.uri}/{{{folders}}}")
    return (
        f"SELECT {', '.join(map(quoted, table.schema.names))} FROM parquet.{path_glob}"
    )


def _to_sql_literal(value: object) -> str:
    return to_sql_literal(value if isinstance(value, str) else json.dumps(value))
