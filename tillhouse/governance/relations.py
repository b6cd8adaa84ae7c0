"""Query the governed views as each reader to summarize access and audit policy enforcement."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillhouse.config import GovernanceSettings
from tillhouse.functions.columns import any_of, quoted
from tillhouse.governance.access import MASK_MARKER
from tillhouse.governance.enforcement import mask_value, expand_by_authorized_reader
from tillhouse.governance.policies import NAME_MASK, PII_MASK, Binding, Mask, RowFilter
from tillhouse.governance.readers import GROUP, is_grant
from tillhouse.governance.rollout import (
    READER_GRANTS,
    governed_view_name,
    load_bindings,
)
from tillhouse.governance.sql_access import acting_as
from tillhouse.governance.verification import CheckResult
from tillhouse.operators.joins import attach
from tillhouse.operators.unions import union_with_label
from tillhouse.plans.tables import (
    DIM_CUSTOMERS,
    DIM_STORES,
    FACT_SALES,
    SILVER_CUSTOMERS,
    audit_table,
)
from tillhouse.session import (
    run_in_parallel,
    create_literal_df,
    materialize,
    preferring,
    new_scratch_path,
)
from tillhouse.sinks.table import Table
from tillhouse.sinks.warehouse import Warehouse

ENFORCEMENT_AUDIT = audit_table(
    "enforcement_audit", "What each governed view returned to each reader, and was due"
)
_UNPRIVILEGED_READER = "(a reader without grants)"
_MASK_TEXTS = (PII_MASK.text, NAME_MASK.text)

# The protected tables of the retail model, with their country and region columns.
TERRITORY_COLUMNS = {
    SILVER_CUSTOMERS: ("customer_country", None),
    DIM_CUSTOMERS: ("customer_country", None),
    DIM_STORES: ("store_country", "sales_region"),
    FACT_SALES: ("store_country", "data_region"),
}

# A query over a governed view, given the table's bindings and the reader's grants.
_ReaderQuery = Callable[[DataFrame, Sequence[Binding], Sequence[Row]], DataFrame]


def summarize_reader_access(
    warehouse: Warehouse,
    settings: GovernanceSettings,
    territory_columns: Mapping[Table, tuple[str, str | None]] = TERRITORY_COLUMNS,
    strangers: Sequence[str] = (),
) -> DataFrame:
    """Count each reader's visible rows and masked cells by the country and region columns in ``territory_columns``.

    Covers every reader with a grant, plus the readers without grants listed in ``strangers``.
    """

    def summarize(
        country_column: str,
        region_column: str | None,
        candidate_columns: Sequence[Column],
        shown: DataFrame,
        *_: object,
    ) -> DataFrame:
        masked_counts = [
            sum(
                (F.count_if(column == mask) for column in candidate_columns),
                F.lit(0).cast("bigint"),
            )
            for mask in _MASK_TEXTS
        ]
        grouped = shown.groupBy(
            country_column,
            F.col(region_column) if region_column else F.lit(None).cast("string"),
        )
        output_columns = (
            "country",
            "region",
            "row_count",
            "pii_masked_cells",
            "name_masked_cells",
        )
        return grouped.agg(F.count("*"), *masked_counts).toDF(*output_columns)

    grants_df = _grants(warehouse, strangers)
    bindings = load_bindings(warehouse, settings, *territory_columns)
    results_by_table = {}
    for table, columns in territory_columns.items():
        query = partial(
            summarize,
            *columns,
            _find_mask_candidate_columns(warehouse.read(table), bindings[table]),
        )
        results_by_table[table.name] = _query_as_each_reader(
            warehouse, table, bindings[table], grants_df, query
        )
    return _combine_reader_results(results_by_table)


def _find_mask_candidate_columns(
    df: DataFrame, bindings: Sequence[Binding]
) -> list[Column]:
    """Find string columns that have a mask or contain mask text in one scan, so reader queries can prune the rest."""
    string_columns = {
        name: F.col(quoted(name)) for name, dtype in df.dtypes if dtype == "string"
    }
    masked_columns = {column for column, policy in bindings if isinstance(policy, Mask)}
    has_mask_text = df.agg(
        F.array(
            *(
                F.bool_or(column.isin(*_MASK_TEXTS))
                for column in string_columns.values()
            )
        )
    ).first()[0]
    return [
        column
        for (name, column), found in zip(
            string_columns.items(), has_mask_text, strict=True
        )
        if found or name in masked_columns
    ]


def audit_enforcement(
    warehouse: Warehouse,
    settings: GovernanceSettings,
    tables: Iterable[Table],
    strangers: Sequence[str] = (),
) -> DataFrame:
    """Compare what each governed view returns to each reader with what the policies allow.

    The expected count, ``rows_due``, comes from the stored table and the grants. ``rows_seen``, ``forbidden_rows``
    and ``leaked_cells`` come from querying the view by name, so a view that was replaced or altered fails the audit.
    """
    grants_df = _grants(warehouse, strangers)
    results_by_table = {}
    for table, bindings in load_bindings(warehouse, settings, *tables).items():
        filters = [
            binding for binding in bindings if isinstance(binding.policy, RowFilter)
        ]
        counts_df = (
            warehouse.read(table)
            .groupBy(*sorted({quoted(column) for column, _ in filters}))
            .count()
        )
        expected_df = (
            expand_by_authorized_reader(counts_df, filters, grants_df)
            .groupBy("user_email")
            .agg(F.sum("count").alias("due"))
        )
        actual_df = _query_as_each_reader(
            warehouse, table, bindings, grants_df, _count_violations, one_row=True
        )
        results_by_table[table.name] = actual_df.join(
            expected_df, "user_email", "left"
        ).selectExpr(
            "user_email",
            "coalesce(due, 0) AS rows_due",
            "rows_seen",
            "forbidden_rows",
            "leaked_cells",
        )
    passed = F.expr("rows_seen = rows_due AND forbidden_rows = 0 AND leaked_cells = 0")
    return _combine_reader_results(results_by_table).withColumn("passed", passed)


def check_enforcement(
    warehouse: Warehouse, settings: GovernanceSettings
) -> list[CheckResult]:
    """Audit every table that has a policy, store the full report and return one check result per table.

    Pass the results to ``require_passed`` to fail a job on any violation.
    """
    tables = [
        table
        for table, bindings in load_bindings(
            warehouse, settings, *warehouse.tables()
        ).items()
        if bindings
    ]
    if not tables:
        return []
    report_df = warehouse.store(
        ENFORCEMENT_AUDIT,
        audit_enforcement(warehouse, settings, tables, [_UNPRIVILEGED_READER]),
    )
    failure_counts = sorted(
        report_df.groupBy("table_name").agg(F.count_if(~F.col("passed"))).collect()
    )
    return [
        CheckResult(f"Enforced: {name}", not count, f"wrong for {count} readers")
        for name, count in failure_counts
    ]


def _count_violations(
    shown: DataFrame, bindings: Sequence[Binding], held: Sequence[Row]
) -> DataFrame:
    """Count visible rows, row filter violations and mask leaks in ``shown``, given the reader's grants in ``held``.

    A row filter cannot be checked against a correctly masked cell. The row count still covers that case.
    """

    def get_granted_values(kind: str) -> set[str]:
        return {grant.grant_value for grant in held if grant.grant_kind == kind}

    active_bindings = [
        binding
        for binding in bindings
        if get_granted_values(GROUP).isdisjoint(binding.policy.exempt_groups)
    ]
    masks = {
        column: policy for column, policy in active_bindings if isinstance(policy, Mask)
    }
    is_masked = {
        column: F.col(quoted(column)).eqNullSafe(
            mask_value(shown, column, masks[column])
        )
        for column in masks
    }
    is_forbidden = any_of(
        ~is_masked.get(column, F.lit(False))
        & ~F.col(quoted(column))
        .cast("string")
        .isin(sorted(get_granted_values(policy.grant_kind)))
        .eqNullSafe(True)
        for column, policy in active_bindings
        if isinstance(policy, RowFilter)
    )
    leak_counts = [
        F.count_if(~F.col(quoted(column)).cast("string").contains(MASK_MARKER))
        for column in masks
    ]
    return shown.agg(
        F.count("*").alias("rows_seen"),
        F.count_if(is_forbidden).alias("forbidden_rows"),
        sum(leak_counts, F.lit(0).cast("bigint")).alias("leaked_cells"),
    )


def _query_as_each_reader(
    warehouse: Warehouse,
    table: Table,
    bindings: Sequence[Binding],
    grants_df: DataFrame,
    query: _ReaderQuery,
    one_row: bool = False,
) -> DataFrame:
    """Run a query against a table's governed view and return each reader's result, keyed by ``user_email``.

    Readers with the same policy-relevant grants share a single query, run as one representative reader.
    With ``one_row``, skip scratch files and adaptive query execution, which would cost more than the query itself.
    """
    spark = warehouse.spark
    grant = F.struct("grant_kind", "grant_value")
    relevant_grants = F.sort_array(
        F.collect_set(F.when(any_of(map(_is_relevant_grant, bindings)), grant))
    ).alias("held")
    readers_df = grants_df.groupBy("user_email").agg(relevant_grants)
    representatives_df = materialize(
        readers_df.groupBy("held").agg(F.min("user_email").alias("speaker"))
    )
    view_df = spark.table(governed_view_name(warehouse, table))
    scratch_path = new_scratch_path(spark)

    def build_result(held: Sequence[Row], reader_email: str) -> DataFrame:
        return query(view_df, bindings, held).withColumn("speaker", F.lit(reader_email))

    def collect_result(held: Sequence[Row], reader_email: str) -> Row:
        with acting_as(spark, reader_email):
            (row,) = build_result(held, reader_email).collect()
            return row

    def write_result(index: int, held: Sequence[Row], reader_email: str) -> None:
        with acting_as(spark, reader_email):
            build_result(held, reader_email).write.parquet(f"{scratch_path}/{index}")

    representatives = representatives_df.collect()
    schema = build_result([], "").schema
    if one_row:
        with preferring(spark, "spark.sql.adaptive.enabled", "false"):
            results_df = create_literal_df(
                spark,
                run_in_parallel(
                    spark, [partial(collect_result, *row) for row in representatives]
                ),
                schema,
            )
    else:
        warehouse.files.make_folder(scratch_path)
        run_in_parallel(
            spark,
            [
                partial(write_result, index, *row)
                for index, row in enumerate(representatives)
            ],
        )
        results_df = spark.read.schema(schema).parquet(
            scratch_path, recursiveFileLookup=True
        )
    return (
        attach(readers_df, representatives_df, ["held"])
        .join(results_df, "speaker")
        .drop("held", "speaker")
    )


def _is_relevant_grant(binding: Binding) -> Column:
    is_exemption = is_grant(GROUP, *binding.policy.exempt_groups)
    return (
        is_exemption
        if isinstance(binding.policy, Mask)
        else is_exemption | (F.col("grant_kind") == binding.policy.grant_kind)
    )


def _grants(warehouse: Warehouse, strangers: Sequence[str]) -> DataFrame:
    """Return the stored grants plus an empty placeholder grant for each email in ``strangers``."""
    grants_df = warehouse.read(READER_GRANTS)
    return grants_df.union(
        create_literal_df(
            warehouse.spark, [(email, "", "") for email in strangers], grants_df.schema
        )
    )


def _combine_reader_results(results_by_table: Mapping[str, DataFrame]) -> DataFrame:
    combined_df = union_with_label("table_name", results_by_table)
    return combined_df.select("user_email", *combined_df.drop("user_email").columns)
