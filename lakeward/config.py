"""A site's tables, as named in its TOML configuration. ``site.example.toml`` explains the settings."""

from __future__ import annotations

import os
import tomllib
from dataclasses import dataclass, field
from functools import cached_property
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from lakeward.entities import METADATA_COLUMNS, CHILD, PARENT, schema_of
from lakeward.functions.times import DEFAULT_ZONE
from lakeward.sources.catalog import CatalogTable
from lakeward.sources.database import Database
from lakeward.sources.jdbc import DatabaseTables
from lakeward.sources.parquet import ParquetTable
from lakeward.sources.table import TablePair

_ENTITIES_BY_ROLE = {"parents": PARENT, "children": CHILD}


def read_settings(path: str | Path) -> dict:
    return tomllib.loads(Path(path).read_text(encoding="utf-8"))


@dataclass
class Site:
    """A deployment's source tables, lake tables and state directory (quarantine tables, journals and checkpoints)."""

    spark: SparkSession
    settings: dict = field(repr=False)

    @property
    def zone(self) -> str:
        return self.settings.get("zone", DEFAULT_ZONE)

    @cached_property
    def source(self) -> TablePair:
        section = self.settings["source"]
        if "url" in section:
            options = {
                name: os.path.expandvars(str(value))
                for name, value in section.get("options", {}).items()
            }
            limits = {
                name: section[name]
                for name in ("connections", "rows_per_read")
                if name in section
            }
            database = Database(self.spark, section["url"], options, **limits)
            return DatabaseTables.open(
                database, section["parents"], section["children"]
            )
        return TablePair(
            *(
                self._table(section, role, entity.schema)
                for role, entity in _ENTITIES_BY_ROLE.items()
            )
        )

    @cached_property
    def lake(self) -> TablePair:
        section = self.settings["lake"]
        schemas = {
            role: schema_of(entity.lake_schema, **METADATA_COLUMNS)
            for role, entity in _ENTITIES_BY_ROLE.items()
        }
        return TablePair(
            *(
                self._table(section, role, schema, "archive_day")
                for role, schema in schemas.items()
            )
        )

    @cached_property
    def quarantine(self) -> TablePair:
        tables = (
            self.state_table(f"refused_{role}", entity.quarantine_schema)
            for role, entity in _ENTITIES_BY_ROLE.items()
        )
        return TablePair(*tables)

    def state_table(self, name: str, schema: StructType) -> ParquetTable:
        return ParquetTable(self.spark, self.state_path(name), schema)

    def state_path(self, name: str) -> str:
        return f"{self.settings['state'].rstrip('/')}/{name}"

    def _table(
        self,
        section: dict,
        role: str,
        schema: StructType,
        partition_by: str | None = None,
    ) -> ParquetTable | CatalogTable:
        if "path" not in section:
            return CatalogTable(self.spark, section[role])
        path = f"{section['path'].rstrip('/')}/{role}"
        if role in section:
            return ParquetTable(self.spark, path, schema, clone_of=section[role])
        return ParquetTable(self.spark, path, schema, partition_by)
