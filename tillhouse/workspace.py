"""Analysis workspaces backed by a deployment's materialized tables or a folder of extracts.

Both expose the same tables under the same names, so every report is written once and runs on either.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillhouse.audit.events import RUN_EVENTS
from tillhouse.config import Config, load_config
from tillhouse.governance.rollout import READER_GRANTS, TAG_ASSIGNMENTS
from tillhouse.plans import tables
from tillhouse.plans.bronze import ExtractBronze, StoredBronze
from tillhouse.plans.model import RetailModel
from tillhouse.plans.silver import MasterData
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources.extracts import read_extract


class ExtractWorkspace(RetailModel):
    """The retail model computed on demand from Parquet extracts. All analysis writes go to scratch storage."""

    def __init__(self, spark: SparkSession, folder: str, config: Config | None = None):
        config = config or load_config()
        super().__init__(ExtractBronze(spark, folder, config), config)
        self._spark = spark
        self._folder = folder

    def documents(self, master_data: MasterData) -> DataFrame:
        """Return the documents from all exports of a collection, including their document store IDs."""
        return self.bronze.read(master_data.feed)

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse.scratch(self._spark)

    @cached_property
    def catalog_tags(self) -> DataFrame:
        return read_extract(self._spark, self._folder, "catalog_tags")

    @cached_property
    def reader_grants(self) -> DataFrame:
        return read_extract(self._spark, self._folder, "reader_grants")

    @cached_property
    def run_events(self) -> DataFrame:
        return read_extract(self._spark, self._folder, "run_events")


class DeploymentWorkspace(RetailModel):
    """The retail model as of the last refresh. Only tables that are not materialized are computed from bronze."""

    def __init__(self, spark: SparkSession, config: Config):
        if not config.root:
            raise ValueError(
                "The configuration of a deployment must set warehouse.root."
            )
        self.warehouse = Warehouse(spark, config.root, config.catalog)
        super().__init__(StoredBronze(self.warehouse, config), config)

    def documents(self, master_data: MasterData) -> DataFrame:
        """Return the documents from all exports of a collection, not just the snapshot exposed in bronze."""
        return self.snapshot_rows(master_data)

    def stored(self, name: str) -> DataFrame | None:
        (table,) = (
            table
            for table in (*tables.SILVER_FEEDS, *tables.GOLD_FEEDS)
            if table.name == name
        )
        return self.warehouse.read(table) if self.warehouse.exists(table) else None

    @cached_property
    def catalog_tags(self) -> DataFrame:
        return self.warehouse.read(TAG_ASSIGNMENTS)

    @cached_property
    def reader_grants(self) -> DataFrame:
        return self.warehouse.read(READER_GRANTS)

    @cached_property
    def run_events(self) -> DataFrame:
        return self.warehouse.read(RUN_EVENTS)


Workspace = ExtractWorkspace | DeploymentWorkspace


def open_workspace(spark: SparkSession, path: str) -> Workspace:
    """Open ``path`` as a deployment if it is a ``.toml`` config file, otherwise as a folder of extracts."""
    return (
        DeploymentWorkspace(spark, load_config(path))
        if path.endswith(".toml")
        else ExtractWorkspace(spark, path)
    )
