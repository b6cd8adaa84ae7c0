"""Column mask and row filter policies, and their column bindings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import is_in
from tillhouse.governance.tags import (
    COLUMN_KEY,
    TABLE_KEY,
    has_tag,
    find_tagged_objects,
)
from tillhouse.sinks.table import Table


@dataclass(frozen=True, kw_only=True)
class Policy:
    """An access policy, bound to columns by tag if ``tag_name`` is set and by name otherwise."""

    name: str
    function: str
    exempt_groups: tuple[str, ...]
    tag_name: str | None = None
    tag_value: str | None = None


@dataclass(frozen=True, kw_only=True)
class Mask(Policy):
    """A column mask that replaces string values (including nulls) with ``text`` and other types with null."""

    text: str


@dataclass(frozen=True, kw_only=True)
class RowFilter(Policy):
    """A row filter that keeps rows whose value matches one of the reader's ``grant_kind`` grants."""

    grant_kind: str


# Privileged groups and policy definitions, including SQL functions, replacement text and exemptions.
ADMIN = "Admin"
COMPLIANCE = "Data_Compliance"
SERVICES = "pipeline_service_principals"
PII_MASK = Mask(
    name="pii_column_mask",
    function="mask_pii_fn",
    text="***MASKED_PII***",
    exempt_groups=(ADMIN, COMPLIANCE, SERVICES),
    tag_name="classification",
    tag_value="PII",
)
COUNTRY_FILTER = RowFilter(
    name="country_row_filter",
    function="filter_by_country_fn",
    grant_kind="country",
    exempt_groups=(ADMIN, SERVICES),
    tag_name="data_country",
)
NAME_MASK = Mask(
    name="name_mask",
    function="mask_pii_string",
    text="***MASKED***",
    exempt_groups=(ADMIN, COMPLIANCE),
)
REGION_FILTER = RowFilter(
    name="region_filter",
    function="rls_user_region",
    grant_kind="region",
    exempt_groups=(ADMIN,),
)

TAG_POLICIES = (PII_MASK, COUNTRY_FILTER)
NAMED_POLICIES = (NAME_MASK, REGION_FILTER)
ALL_POLICIES = (*TAG_POLICIES, *NAMED_POLICIES)


class Binding(NamedTuple):
    """A policy bound to a column."""

    column: str
    policy: Policy


def get_named_bindings(
    binding_config: Mapping[str, str], table: Table
) -> list[Binding]:
    """Return a table's configured bindings. ``binding_config`` maps ``area.table.column`` to a policy name."""
    policies_by_name = {policy.name: policy for policy in NAMED_POLICIES}
    prefix = f"{table.area}.{table.name}."
    if unknown_policies := set(binding_config.values()) - {"", *policies_by_name}:
        raise ValueError(f"Unknown policies: {', '.join(sorted(unknown_policies))}")
    table_bindings = {
        column.removeprefix(prefix): name
        for column, name in binding_config.items()
        if column.startswith(prefix)
    }
    return [
        Binding(column, policies_by_name[name])
        for column, name in table_bindings.items()
        if name
    ]


def resolve_bound_columns(
    tags_df: DataFrame, policies: Sequence[Policy] = TAG_POLICIES
) -> DataFrame:
    """Return the columns bound to each tag-based policy. Row filters also require the tag on the table itself."""
    binding_dfs = []
    for policy in policies:
        columns_df = find_tagged_objects(
            tags_df, policy.tag_name, policy.tag_value
        ).filter("column_name IS NOT NULL")
        if isinstance(policy, RowFilter):
            tagged_tables_df = tags_df.filter(
                has_tag(policy.tag_name, policy.tag_value) & F.isnull("column_name")
            )
            columns_df = columns_df.join(
                tagged_tables_df.select(*TABLE_KEY).distinct(),
                list(TABLE_KEY),
                "left_semi",
            )
        policy_metadata = {
            "policy_name": F.lit(policy.name),
            "exempt_groups": F.lit(",".join(policy.exempt_groups)),
        }
        binding_dfs.append(columns_df.select(*COLUMN_KEY).withColumns(policy_metadata))
    return reduce(DataFrame.union, binding_dfs)


def collect_table_bindings(
    bindings_df: DataFrame,
    catalog: str,
    columns_by_table: Mapping[Table, Sequence[str]],
) -> dict[Table, list[Binding]]:
    """Collect the bindings for the given tables and columns from the output of :func:`resolve_bound_columns`.

    Tags never propagate between tables. The rows collected to the driver are limited to the given
    names, regardless of catalog size.
    """
    candidates_df = bindings_df.filter(
        (F.col("catalog_name") == catalog)
        & is_in("schema_name", (table.area for table in columns_by_table))
        & is_in("table_name", (table.name for table in columns_by_table))
        & is_in(
            "column_name",
            (
                name
                for column_names in columns_by_table.values()
                for name in column_names
            ),
        )
    )
    binding_rows = sorted(candidates_df.collect())
    policies_by_name = {policy.name: policy for policy in TAG_POLICIES}
    return {
        table: [
            Binding(row.column_name, policies_by_name[row.policy_name])
            for row in binding_rows
            if (row.schema_name, row.table_name) == (table.area, table.name)
            and row.column_name in column_names
        ]
        for table, column_names in columns_by_table.items()
    }
