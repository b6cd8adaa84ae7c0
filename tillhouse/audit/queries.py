"""Audit reports. ``source`` is either a directory of extracts or a deployment's TOML config file."""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.audit import feeds, master_data, quality, reconciliation, telemetry
from tillhouse.operators.unions import union_with_label
from tillhouse.plans.silver import (
    CUSTOMERS,
    BATCH_SOURCE_TYPE,
    STREAM_SOURCE_TYPE,
    PRODUCTS,
)
from tillhouse.workspace import ExtractWorkspace, Workspace, open_workspace

# Fixed reference time for summarizing the event logs in the extracts.
TELEMETRY_CLOCK = datetime(2025, 1, 15, tzinfo=UTC)

BUSINESS_DATE_COLUMNS = {
    "transactions": "transaction_date",
    "returns": "return_date",
    "orders": "transaction_date",
    "inventory": "inventory_date",
}


def run_telemetry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the latest start, final status and rows written for each job in the extracts, and return the logged rows.

    Deployments do this with the ``telemetry`` command, which uses the current time.
    """
    workspace = ExtractWorkspace(spark, data_dir)
    logged_df = telemetry.log_job_summaries(
        workspace.warehouse, workspace.run_events, clock=TELEMETRY_CLOCK
    )
    return logged_df.selectExpr(
        "job_name AS job_id",
        "task_name",
        "execution_status",
        "start_time",
        "duration_seconds",
        "records_processed",
        "records_failed",
    )


def run_history(spark: SparkSession, source: str) -> DataFrame:
    """Return the status, duration and rows written for each refresh job run."""
    return telemetry.summarize_job_runs(open_workspace(spark, source).run_events)


def bronze_row_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows in each bronze table. Collection tables contain only the latest snapshot."""
    workspace = open_workspace(spark, source)
    return union_with_label(
        "table_name",
        {
            feed.table: workspace.bronze.row_count(name)
            for name, feed in workspace.config.feeds.items()
        },
    )


def topic_offset_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Return the offset gaps in each topic partition, which ingestion silently ignores."""
    workspace = open_workspace(spark, source)
    return union_with_label(
        "topic",
        {
            name: feeds.find_offset_gaps(workspace.bronze.messages(name))
            for name in workspace.config.topics
        },
    )


def payload_field_drift(spark: SparkSession, source: str) -> DataFrame:
    """Report the payload fields and value types observed on each topic against its declared schema."""
    workspace = open_workspace(spark, source)
    topics = workspace.config.topics
    drift_by_topic = {
        name: feeds.detect_schema_drift(workspace.bronze.messages(name), feed.schema)
        for name, feed in topics.items()
    }
    return union_with_label("topic", drift_by_topic)


def parse_business_dates(spark: SparkSession, source: str) -> DataFrame:
    """Return each distinct date string in the four fact feeds, with its parsed timestamp and row count."""
    workspace = open_workspace(spark, source)
    date_profiles = {
        feed: feeds.profile_date_strings(
            workspace.bronze.read(feed), column, workspace.config.day_formats
        )
        for feed, column in BUSINESS_DATE_COLUMNS.items()
    }
    return union_with_label("feed", date_profiles)


def approx_delivery_lag(spark: SparkSession, source: str) -> DataFrame:
    """Estimate lag quantiles (business date to send time) per topic and month, to gauge when a day is complete."""
    workspace = open_workspace(spark, source)
    lag_by_topic = {
        topic: feeds.estimate_delivery_lag(
            workspace.bronze.read(topic), column, workspace.config.day_formats
        )
        for topic, column in BUSINESS_DATE_COLUMNS.items()
        if topic in workspace.config.topics
    }
    return union_with_label("topic", lag_by_topic)


def approx_hot_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find product, store and customer IDs that occur in at least 1% of raw POS lines, such as placeholder IDs."""
    lines_df = open_workspace(spark, source).bronze.read("transactions")
    return feeds.find_hot_keys(lines_df, ["product_id", "store_id", "customer_id"])


def snapshot_vanished_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find customers and products removed from their collection but still current, since history ignores deletes."""
    return _inspect_entities(open_workspace(spark, source), master_data.vanished_keys)


def snapshot_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Find customers and products with conflicting documents in a snapshot, of which history silently keeps one."""
    return _inspect_entities(
        open_workspace(spark, source), master_data.conflicting_documents
    )


def _inspect_entities(
    workspace: Workspace, check: Callable[[DataFrame, str, str], DataFrame]
) -> DataFrame:
    findings = {
        entity: check(
            workspace.snapshot_rows(entity_spec),
            f"{entity}_id",
            entity_spec.tracking.sequence,
        )
        for entity, entity_spec in (("customer", CUSTOMERS), ("product", PRODUCTS))
    }
    return union_with_label("entity", findings)


def history_change_causes(spark: SparkSession, source: str) -> DataFrame:
    """Count new versions per snapshot and tracked attribute, to detect exports that dropped or reformatted a field."""
    workspace = open_workspace(spark, source)
    changes_by_entity = {
        "customer": master_data.count_attribute_changes(
            workspace.silver_customers, CUSTOMERS.tracking
        ),
        "product": master_data.count_attribute_changes(
            workspace.silver_products, PRODUCTS.tracking
        ),
    }
    return union_with_label("entity", changes_by_entity)


def _get_datasets_to_validate(workspace: Workspace) -> dict[str, DataFrame]:
    return {
        "transactions": workspace.staged_transactions,
        "returns": workspace.staged_returns,
        "customers": workspace.documents(CUSTOMERS),
        "products": workspace.documents(PRODUCTS),
    }


def quality_rule_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows for which each configured rule evaluates to true, false or null."""
    workspace = open_workspace(spark, source)
    return quality.compute_rule_metrics(
        _get_datasets_to_validate(workspace), workspace.config.rules
    )


def quarantine_all_feeds(spark: SparkSession, source: str) -> DataFrame:
    """Quarantine and return the rows of each dataset for which any rule evaluates to false or null."""
    workspace = open_workspace(spark, source)
    return quality.quarantine_datasets(
        workspace.warehouse,
        _get_datasets_to_validate(workspace),
        workspace.config.rules,
    )


def sales_row_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Count raw sales rows by outcome: deduplicated, quarantined, dropped or loaded into the sales fact table."""
    workspace = open_workspace(spark, source)
    raw_counts = {
        BATCH_SOURCE_TYPE: workspace.bronze.row_count("transactions"),
        STREAM_SOURCE_TYPE: workspace.bronze.row_count("orders"),
    }
    return reconciliation.reconcile_sales_row_counts(
        raw_counts,
        workspace.staged_transactions,
        workspace.current_products,
        workspace.dim_stores,
        workspace.config.rules["transactions"],
    )


def orphan_dimension_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find product, store and customer IDs in silver tables that have no matching dimension row."""
    workspace = open_workspace(spark, source)
    count_key_usage = reconciliation.key_usage
    usage_by_table = {
        "silver_transactions": count_key_usage(
            workspace.silver_transactions,
            "transaction_date",
            "product",
            "store",
            "customer",
        ),
        "silver_returns": count_key_usage(
            workspace.silver_returns, "return_date", "product", "store"
        ),
        "silver_inventory": count_key_usage(
            workspace.silver_inventory, "inventory_date", "product", "store"
        ),
    }
    dimensions = {
        "product": workspace.current_products,
        "store": workspace.dim_stores,
        "customer": workspace.current_customers,
    }
    return reconciliation.find_orphan_keys(
        union_with_label("source_table", usage_by_table), dimensions
    )


def transaction_id_collisions(spark: SparkSession, source: str) -> DataFrame:
    """Find derived transaction IDs shared by distinct sales, and the units lost to deduplication."""
    return reconciliation.find_id_collisions(open_workspace(spark, source).sales_lines)


def cross_feed_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Find sales reported by both feeds, which are double-counted in the sales fact table."""
    return reconciliation.find_cross_feed_duplicates(
        open_workspace(spark, source).silver_transactions
    )
