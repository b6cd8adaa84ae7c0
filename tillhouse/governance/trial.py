"""Set up governance in a scratch warehouse from a directory of extracts."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tillhouse.governance.rollout import roll_out
from tillhouse.plans import gold
from tillhouse.plans.silver import CUSTOMERS
from tillhouse.plans.tables import (
    DIM_CUSTOMERS,
    DIM_STORES,
    FACT_SALES,
    SILVER_CUSTOMERS,
)
from tillhouse.session import run_in_parallel
from tillhouse.sources.lineage import INGESTED_AT
from tillhouse.workspace import ExtractWorkspace


def set_up_governed_extracts(
    spark: SparkSession, data_dir: str, everything: bool = False
) -> ExtractWorkspace:
    """Store the customer and store tables, then roll out governance using the extracts' tags and grants.

    ``everything`` adds the other protected tables: the sales fact table and the latest customer snapshot in bronze.
    """
    workspace = ExtractWorkspace(spark, data_dir)
    warehouse = workspace.warehouse

    def store_customers() -> None:
        history_df = warehouse.store(SILVER_CUSTOMERS, workspace.silver_customers)
        warehouse.publish(
            DIM_CUSTOMERS, gold.build_current_dimension(history_df, "customer_id")
        )

    def store_latest_snapshot() -> None:
        snapshots_df = workspace.snapshot_rows(CUSTOMERS)
        latest_df = snapshots_df.filter(
            F.col(INGESTED_AT) == snapshots_df.agg(F.max(INGESTED_AT)).scalar()
        )
        warehouse.publish(
            workspace.config.collections[CUSTOMERS.feed].bronze_table, latest_df
        )

    tasks = [
        store_customers,
        lambda: warehouse.publish(DIM_STORES, workspace.dim_stores),
    ]
    if everything:
        tasks += [
            store_latest_snapshot,
            lambda: warehouse.publish(FACT_SALES, workspace.fact_sales),
        ]
    run_in_parallel(spark, tasks)
    roll_out(
        warehouse,
        workspace.catalog_tags,
        workspace.reader_grants,
        workspace.config.governance,
    )
    return workspace
