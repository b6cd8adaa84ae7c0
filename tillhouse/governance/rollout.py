"""Install tags, grants, policies and governed views in a warehouse."""

from __future__ import annotations

from collections import defaultdict
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.config import GovernanceSettings
from tillhouse.functions.columns import any_of
from tillhouse.governance import policies
from tillhouse.governance.enforcement import apply_reader_policies
from tillhouse.governance.readers import identify
from tillhouse.governance.sql_access import SqlPolicies
from tillhouse.governance.tags import ALLOWED_VALUES, find_invalid_assignments
from tillhouse.plans.tables import (
    DIM_CUSTOMERS,
    DIM_STORES,
    SILVER_CUSTOMERS,
    audit_table,
)
from tillhouse.session import run_in_parallel, create_literal_df
from tillhouse.sinks.table import Table
from tillhouse.sinks.warehouse import Warehouse

ALLOWED_TAG_VALUES = audit_table(
    "allowed_tag_values", "The values that each governed tag may take"
)
TAG_ASSIGNMENTS = audit_table("tag_assignments", "The tags on every table and column")
INVALID_ASSIGNMENTS = audit_table(
    "invalid_tag_assignments", "Assignments of a value that is not allowed"
)
READER_GRANTS = audit_table(
    "reader_grants", "The groups, countries and regions of every reader"
)
POLICIES = audit_table("policies", "The registered masks and row filters")
POLICY_BINDINGS = audit_table(
    "policy_bindings", "The columns that a tag policy binds to"
)

_POLICY_SCHEMA = "policy_name string, function string, tag_name string, tag_value string, exempt_groups array<string>"

GRANT_COLUMNS = ("user_email", "grant_kind", "grant_value")
GOVERNED_TABLES = (SILVER_CUSTOMERS, DIM_CUSTOMERS, DIM_STORES)


def roll_out(
    warehouse: Warehouse,
    tags_df: DataFrame,
    grants_df: DataFrame,
    settings: GovernanceSettings,
) -> None:
    """Replace the stored governance tables, the SQL functions of all policies and the views that apply them.

    Raises ``ValueError`` before making any changes if a grant contains a null.
    """
    if not grants_df.filter(any_of(map(F.isnull, GRANT_COLUMNS))).isEmpty():
        raise ValueError("Every grant needs a reader, a kind and a value.")
    _store_tables(warehouse, tags_df, grants_df)
    install_sql_policies(warehouse, settings)


def restore_sql_policies(warehouse: Warehouse, settings: GovernanceSettings) -> None:
    """Recreate the last rollout's functions and views if they are missing from this session's catalog."""
    mask_function = f"{warehouse.database('audit')}.{policies.PII_MASK.function}"
    if warehouse.exists(POLICY_BINDINGS) and not warehouse.spark.catalog.functionExists(
        mask_function
    ):
        install_sql_policies(warehouse, settings)


def governed_view_name(warehouse: Warehouse, table: Table) -> str:
    """Return the name of the view that readers use to query a protected table."""
    return f"{warehouse.sql_name(table)}_governed"


def install_sql_policies(warehouse: Warehouse, settings: GovernanceSettings) -> None:
    """Create the policy functions and, for each protected table, a view that applies all its policies.

    A table with an existing governed view keeps one even after its last policy is removed.
    """
    spark = warehouse.spark
    sql_policies = SqlPolicies(
        spark, warehouse.sql_name(READER_GRANTS), warehouse.database("audit")
    )
    for policy in policies.ALL_POLICIES:
        sql_policies.create_function(policy)
    view_tasks = [
        partial(
            sql_policies.create_view,
            governed_view_name(warehouse, table),
            warehouse.sql_name(table),
            bindings,
        )
        for table, bindings in load_bindings(
            warehouse, settings, *warehouse.tables()
        ).items()
        if bindings
        or table in GOVERNED_TABLES
        or spark.catalog.tableExists(governed_view_name(warehouse, table))
    ]
    run_in_parallel(spark, view_tasks)


def _store_tables(
    warehouse: Warehouse, tags_df: DataFrame, grants_df: DataFrame
) -> None:
    spark = warehouse.spark
    allowed_value_rows = [
        (name, value) for name, values in ALLOWED_VALUES.items() for value in values
    ]
    policy_rows = [
        (
            policy.name,
            policy.function,
            policy.tag_name,
            policy.tag_value,
            policy.exempt_groups,
        )
        for policy in policies.TAG_POLICIES
    ]
    dfs_by_table = {
        ALLOWED_TAG_VALUES: create_literal_df(
            spark, allowed_value_rows, "tag_name string, tag_value string"
        ),
        TAG_ASSIGNMENTS: tags_df,
        INVALID_ASSIGNMENTS: find_invalid_assignments(tags_df),
        READER_GRANTS: grants_df.select(*GRANT_COLUMNS).distinct(),
        POLICIES: create_literal_df(spark, policy_rows, _POLICY_SCHEMA),
        POLICY_BINDINGS: policies.resolve_bound_columns(tags_df),
    }
    run_in_parallel(
        spark,
        [partial(warehouse.publish, table, df) for table, df in dfs_by_table.items()],
    )


def load_bindings(
    warehouse: Warehouse, settings: GovernanceSettings, *tables: Table
) -> dict[Table, list[policies.Binding]]:
    """Return each stored table's name-based bindings, followed by the last rollout's tag-based bindings.

    Tag-based masks take precedence. A change feed or log inherits its source table's policies in addition to its own.
    """
    columns = {table: warehouse.current(table).schema.names for table in tables}
    columns_by_source = defaultdict(list)
    for table, names in columns.items():
        for source in {table, table.original}:
            columns_by_source[source] += names
    tag_bindings_by_source = policies.collect_table_bindings(
        warehouse.read(POLICY_BINDINGS), settings.tag_catalog, columns_by_source
    )

    def resolve_bindings(table: Table) -> list[policies.Binding]:
        sources = (table.original, table)
        named_bindings = [
            binding
            for source in sources
            for binding in policies.get_named_bindings(settings.bindings, source)
        ]
        tag_bindings = [
            binding for source in sources for binding in tag_bindings_by_source[source]
        ]
        return [
            binding
            for binding in dict.fromkeys(named_bindings + tag_bindings)
            if binding.column in columns[table]
        ]

    return {table: resolve_bindings(table) for table in tables}


def read_as(
    warehouse: Warehouse, settings: GovernanceSettings, table: Table, reader_email: str
) -> DataFrame:
    """Read a stored table with all its policies applied for the given reader."""
    grants_df = warehouse.read(READER_GRANTS)
    (reader,) = identify(grants_df, [reader_email], policies.ALL_POLICIES)
    return apply_reader_policies(
        warehouse.read(table),
        load_bindings(warehouse, settings, table)[table],
        grants_df,
        reader,
    )
