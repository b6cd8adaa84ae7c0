"""Apply the configured data quality rules across all datasets."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.operators.conform import conform
from tillhouse.operators.quality import REASONS_COLUMN, Rules, count_rule_outcomes
from tillhouse.operators.unions import union_with_label
from tillhouse.plans.tables import audit_table, silver_table
from tillhouse.session import run_in_parallel
from tillhouse.sinks.table import Table
from tillhouse.sinks.validated import publish_with_quarantine
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources.lineage import INGESTED_AT

_OVERVIEW_SCHEMA = f"""record_id string, record_time timestamp, product_id string, store_id string, quantity int,
    {REASONS_COLUMN} string"""
# Source columns for the ID and timestamp of a rejected row in the overview. Each dataset has at most one of each.
_OVERVIEW_COLUMN_MAPPING = {
    **dict.fromkeys(("transaction_id", "doc_id"), "record_id"),
    **dict.fromkeys(
        ("transaction_date", "return_date", "snapshot_ts", INGESTED_AT), "record_time"
    ),
}


def valid_table(dataset: str) -> Table:
    return silver_table(f"valid_{dataset}", f"The {dataset} that pass every rule")


def rejected_table(dataset: str) -> Table:
    return audit_table(
        f"rejected_{dataset}", f"The {dataset} for which a rule is false or unknown"
    )


def compute_rule_metrics(
    datasets: Mapping[str, DataFrame], rules: Mapping[str, Rules]
) -> DataFrame:
    """Count the true, false and null results of every rule, with one pass per dataset."""
    return union_with_label(
        "dataset",
        {
            name: count_rule_outcomes(df, rules[name])
            for name, df in datasets.items()
            if rules[name]
        },
    )


def quarantine_datasets(
    warehouse: Warehouse, datasets: Mapping[str, DataFrame], rules: Mapping[str, Rules]
) -> DataFrame:
    """Write each dataset to its valid and rejected tables, and return a combined overview of the rejected rows."""
    run_in_parallel(
        warehouse.spark,
        [
            partial(
                publish_with_quarantine,
                warehouse,
                valid_table(name),
                rejected_table(name),
                df,
                rules[name],
            )
            for name, df in datasets.items()
        ],
    )
    return union_with_label(
        "dataset",
        {
            name: _build_rejected_overview(warehouse.read(rejected_table(name)))
            for name in datasets
        },
    )


def _build_rejected_overview(rejected_df: DataFrame) -> DataFrame:
    """Conform to the overview schema. Product, store and quantity describe line items, so documents get nulls."""
    projected_df = (
        rejected_df
        if "quantity" in rejected_df.columns
        else rejected_df.drop("product_id", "store_id")
    )
    return conform(
        projected_df.withColumnsRenamed(_OVERVIEW_COLUMN_MAPPING), _OVERVIEW_SCHEMA
    )
