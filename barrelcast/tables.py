"""The tables that the nightly job reads and writes."""

from collections.abc import Mapping
from dataclasses import dataclass, field, fields
from typing import Any, Self

from barrelcast.sources.catalog import CatalogTable
from barrelcast.sources.table import Table
from barrelcast.sources.views import publish_view
from barrelcast.sources.warehouse import Warehouse, WarehouseTable

CATALOG_PREFIX = "catalog:"
"""Table names with this prefix resolve to the session catalog instead of the warehouse directory."""


def _table_field(default_name: str) -> Any:
    return field(metadata={"default_name": default_name})


@dataclass(frozen=True)
class Tables:
    """Pipeline tables by role, each with a default name that the configuration can override."""

    bronze: Table = _table_field("bronze.transactions")
    refused_files: Table = _table_field("quarantine.refused_files")
    silver: Table = _table_field("silver.transactions")
    daily_totals: Table = _table_field("gold.daily_totals")
    daily_features: Table = _table_field("gold.daily_features")
    labels: Table = _table_field("gold.labels")
    features: Table = _table_field("features.daily_demand")
    key_violations: Table = _table_field("quarantine.key_violations")
    training: Table = _table_field("ml.training")
    validation: Table = _table_field("ml.validation")
    testing: Table = _table_field("ml.testing")
    validation_predictions: Table = _table_field("ml.validation_predictions")
    predictions: Table = _table_field("ml.predictions")
    nightly_reports: Table = _table_field("ml.nightly_reports")
    catch_up_sets: Table = _table_field("ml.catch_up_sets")
    runs: Table = _table_field("registry.runs")
    aliases: Table = _table_field("registry.aliases")
    encoders: Table = _table_field("registry.encoders")
    forests: Table = _table_field("registry.forests")
    model_inputs: Table = _table_field("registry.model_inputs")

    @classmethod
    def names(cls, overrides: Mapping[str, str]) -> dict[str, str]:
        """Return the table name for each role, with overrides applied."""
        defaults = {role.name: role.metadata["default_name"] for role in fields(cls)}
        if unknown_roles := overrides.keys() - defaults.keys():
            raise ValueError(f"unknown table roles: {', '.join(sorted(unknown_roles))}")
        names = defaults | dict(overrides)
        if len(set(names.values())) < len(names):
            raise ValueError("two roles name the same table")
        return names

    @classmethod
    def open(
        cls,
        warehouse: Warehouse,
        overrides: Mapping[str, str] | None = None,
        schema_root: str | None = None,
    ) -> Self:
        """Resolve each table in the warehouse or the catalog. The tables need not exist yet."""

        def resolve_table(name: str) -> Table:
            if not name.startswith(CATALOG_PREFIX):
                return warehouse.table(name)
            name = name.removeprefix(CATALOG_PREFIX)
            return CatalogTable(
                name, warehouse.folder / "catalog-tables" / name, schema_root
            )

        return cls(
            **{
                role: resolve_table(name)
                for role, name in cls.names(overrides or {}).items()
            }
        )

    def in_warehouse(self) -> list[WarehouseTable]:
        """Return the tables stored in the warehouse directory."""
        return [
            table for table in vars(self).values() if isinstance(table, WarehouseTable)
        ]

    def publish_views(self, catalog: str | None) -> None:
        """Publish a view of each existing warehouse table's current rows to a Spark catalog, if one is given."""
        for table in self.in_warehouse():
            if catalog and table.exists():
                publish_view(table, catalog)
