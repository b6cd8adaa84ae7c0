"""Governed reads and governance reports.

Functions with a ``source`` parameter accept an extract directory or a deployment's TOML file. Functions with a
``data_dir`` parameter roll out governance in a scratch warehouse and accept only an extract directory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.governance import (
    access,
    lineage,
    policies,
    relations,
    rollout,
    tags,
    verification,
)
from tillhouse.governance.enforcement import apply_policies_per_reader
from tillhouse.governance.sql_access import SqlPolicies, acting_as
from tillhouse.governance.trial import set_up_governed_extracts
from tillhouse.operators.unions import union_with_label
from tillhouse.plans.tables import (
    DIM_CUSTOMERS,
    DIM_STORES,
    FACT_SALES,
    SILVER_CUSTOMERS,
)
from tillhouse.session import materialize
from tillhouse.sinks.table import Table
from tillhouse.sources.lineage import INGESTED_AT
from tillhouse.workspace import Workspace, open_workspace

# One sample reader per role, used to compare access in the reports below.
ADMINISTRATOR = "admin@example.com"
SERVICE_ACCOUNT = "etl@example.com"
COMPLIANCE_OFFICER = "compliance@example.com"
CANADIAN_ANALYST = "ca@example.com"
REGIONAL_MANAGER = "manager@example.com"
UNKNOWN_READER = "nobody@example.com"

_COUNTRY_COLUMNS = {DIM_CUSTOMERS: "customer_country", DIM_STORES: "store_country"}


def _get_tag_bindings(
    workspace: Workspace, tag_policies: Sequence[policies.Policy], *tables: Table
) -> dict[Table, list[policies.Binding]]:
    columns = {table: workspace.table(table).columns for table in tables}
    bound_columns_df = policies.resolve_bound_columns(
        workspace.catalog_tags, tag_policies
    )
    return policies.collect_table_bindings(
        bound_columns_df, workspace.config.governance.tag_catalog, columns
    )


def _get_history_mask_bindings(workspace: Workspace) -> list[policies.Binding]:
    return _get_tag_bindings(workspace, [policies.PII_MASK], SILVER_CUSTOMERS)[
        SILVER_CUSTOMERS
    ]


def _get_configured_bindings(
    workspace: Workspace, table: Table
) -> list[policies.Binding]:
    return policies.get_named_bindings(workspace.config.governance.bindings, table)


def governance_rollout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Install tags, grants, policies and views, and return every column bound to a policy."""
    return set_up_governed_extracts(spark, data_dir).warehouse.read(
        rollout.POLICY_BINDINGS
    )


def governance_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll out governance and return the result of each check for an unprivileged reader."""
    workspace = set_up_governed_extracts(spark, data_dir)
    checks = verification.verify(
        workspace.warehouse, workspace.config.governance, CANADIAN_ANALYST
    )
    return verification.checks_to_df(spark, checks)


def governed_customer_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll out governance and query current customers as an analyst through the governed SQL view."""
    warehouse = set_up_governed_extracts(spark, data_dir).warehouse
    columns = "customer_id, customer_country, customer_address, service_note"
    with acting_as(spark, CANADIAN_ANALYST):
        return materialize(
            spark.sql(
                f"SELECT {columns} FROM {rollout.governed_view_name(warehouse, DIM_CUSTOMERS)}"
            )
        )


def governed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a governed view per protected table and summarize each reader's access to the four retail tables."""
    workspace = set_up_governed_extracts(spark, data_dir, everything=True)
    return relations.summarize_reader_access(
        workspace.warehouse, workspace.config.governance, strangers=[UNKNOWN_READER]
    )


def mask_by_tag(spark: SparkSession, source: str) -> DataFrame:
    """Return the customer history as seen by an analyst and a compliance officer under tag-based PII masking."""
    workspace = open_workspace(spark, source)
    readers = [CANADIAN_ANALYST, COMPLIANCE_OFFICER]
    return apply_policies_per_reader(
        workspace.silver_customers,
        _get_history_mask_bindings(workspace),
        workspace.reader_grants,
        readers,
    ).drop(INGESTED_AT)


def masked_customer_preview(spark: SparkSession, source: str) -> DataFrame:
    """Return five arbitrary rows of the customer history, masked for an analyst."""
    workspace = open_workspace(spark, source)
    history_df = apply_policies_per_reader(
        workspace.silver_customers,
        _get_history_mask_bindings(workspace),
        workspace.reader_grants,
        [CANADIAN_ANALYST],
    )
    return history_df.select(
        "customer_id", "first_name", "last_name", "customer_address", "customer_country"
    ).limit(5)


def mask_named_columns(spark: SparkSession, source: str) -> DataFrame:
    """Return customer names as seen by three readers, and register the temporary SQL function ``mask_pii_string``."""
    workspace = open_workspace(spark, source)
    readers = [ADMINISTRATOR, SERVICE_ACCOUNT, UNKNOWN_READER]
    SqlPolicies.for_session(workspace.reader_grants).create_function(policies.NAME_MASK)
    names_df = workspace.silver_customers.select(
        "customer_id", "__start_at", "first_name", "last_name", "customer_country"
    )
    return apply_policies_per_reader(
        names_df,
        _get_configured_bindings(workspace, SILVER_CUSTOMERS),
        workspace.reader_grants,
        readers,
    )


def row_filter_by_tag(spark: SparkSession, source: str) -> DataFrame:
    """Return current customers as seen by four readers under tag-based row filters and masks."""
    workspace = open_workspace(spark, source)
    bindings = _get_tag_bindings(workspace, policies.TAG_POLICIES, DIM_CUSTOMERS)[
        DIM_CUSTOMERS
    ]
    readers = [CANADIAN_ANALYST, COMPLIANCE_OFFICER, SERVICE_ACCOUNT, UNKNOWN_READER]
    visible_df = apply_policies_per_reader(
        workspace.dim_customers, bindings, workspace.reader_grants, readers
    )
    return visible_df.select(
        "user_email",
        "customer_id",
        "customer_country",
        "customer_address",
        "service_note",
    )


def row_filter_by_region(spark: SparkSession, source: str) -> DataFrame:
    """Return the sales visible to three readers under the region filter.

    Also registers the SQL function ``rls_user_region`` and the filtered view ``dim_stores_by_region`` in the session.
    """
    workspace = open_workspace(spark, source)
    readers = [REGIONAL_MANAGER, ADMINISTRATOR, UNKNOWN_READER]
    sql_policies = SqlPolicies.for_session(workspace.reader_grants)
    sql_policies.create_function(policies.REGION_FILTER)
    workspace.dim_stores.createOrReplaceTempView("dim_stores_all_regions")
    sql_policies.create_view(
        "dim_stores_by_region",
        "dim_stores_all_regions",
        _get_configured_bindings(workspace, DIM_STORES),
    )
    sales_df = workspace.fact_sales.select(
        "transaction_id", "store_id", "data_region", "total_revenue"
    )
    return apply_policies_per_reader(
        sales_df,
        _get_configured_bindings(workspace, FACT_SALES),
        workspace.reader_grants,
        readers,
    )


def mask_leak_check(spark: SparkSession, source: str) -> DataFrame:
    """Check that every address in the customer history is masked or unmasked according to each reader's groups."""
    workspace = open_workspace(spark, source)
    return access.find_mask_leaks(
        workspace.silver_customers,
        "customer_address",
        _get_history_mask_bindings(workspace),
        workspace.reader_grants,
    )


def visible_rows_by_country(spark: SparkSession, source: str) -> DataFrame:
    """Return sorted counts of visible customer and store rows per reader and country, to verify the row filter."""
    workspace = open_workspace(spark, source)
    counts = {}
    bindings = _get_tag_bindings(
        workspace, [policies.COUNTRY_FILTER], *_COUNTRY_COLUMNS
    )
    for table, country_column in _COUNTRY_COLUMNS.items():
        visible_counts_df = access.count_visible_rows(
            workspace.table(table),
            country_column,
            bindings[table],
            workspace.reader_grants,
        )
        counts[table.name] = visible_counts_df.withColumnRenamed(
            country_column, "country"
        )
    sort_columns = ["user_email", "table_name", "country"]
    return (
        union_with_label("table_name", counts)
        .select(*sort_columns, "row_count")
        .orderBy(*sort_columns)
    )


def grant_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Compare countries and regions between the dimensions and the grants to find misspellings on either side."""
    workspace = open_workspace(spark, source)
    country_targets = [
        (workspace.table(table), policies.Binding(column, policies.COUNTRY_FILTER))
        for table, column in _COUNTRY_COLUMNS.items()
    ]
    region_target = workspace.dim_stores, policies.Binding(
        "sales_region", policies.REGION_FILTER
    )
    return access.grant_coverage(
        [*country_targets, region_target], workspace.reader_grants
    )


def access_matrix(spark: SparkSession, source: str) -> DataFrame:
    """What every reader may see: countries, tagged personal data and names."""
    return access.access_by_country(open_workspace(spark, source).reader_grants)


def governed_sales_by_reader(spark: SparkSession, source: str) -> DataFrame:
    """Return monthly sales per reader, restricted to the countries they may access."""
    workspace = open_workspace(spark, source)
    return access.monthly_sales_by_reader(workspace.fact_sales, workspace.reader_grants)


def pii_lineage_reach(spark: SparkSession, source: str) -> DataFrame:
    """Every table that personal data can reach through the jobs' flows, and from how far."""
    workspace = open_workspace(spark, source)
    return lineage.trace_pii_lineage(workspace.run_events, workspace.catalog_tags)


def tag_validation(spark: SparkSession, source: str) -> DataFrame:
    """Return governed tag assignments whose value is not allowed."""
    return tags.find_invalid_assignments(open_workspace(spark, source).catalog_tags)


def tag_inventory(spark: SparkSession, source: str) -> DataFrame:
    """Count tagged tables and columns per catalog, tag and value."""
    return tags.count_tag_usage(open_workspace(spark, source).catalog_tags)


def required_tags_audit(spark: SparkSession, source: str) -> DataFrame:
    """Return gold tables missing an owner or sensitivity tag, sorted by catalog and table."""
    return tags.find_missing_required_tags(
        open_workspace(spark, source).catalog_tags
    ).orderBy("catalog_name", "table_name")


def untagged_pii_columns(spark: SparkSession, source: str) -> DataFrame:
    """The columns that escape masking although a column of the same name is tagged as personal data."""
    tags_df = open_workspace(spark, source).catalog_tags
    return tags.find_untagged_matching_columns(
        tags_df, policies.PII_MASK.tag_name, policies.PII_MASK.tag_value
    )
