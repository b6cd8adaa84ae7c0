"""Tests for column masks, row filters, policy rollout and verification. All readers and addresses are synthetic."""

import pytest

from tests.compare import assert_same_rows, rows_of
from tests.frames import create_df
from tillhouse.config import load_config
from tillhouse.governance import policies, queries, relations, rollout, verification
from tillhouse.governance.enforcement import (
    apply_policies_per_reader,
    expand_by_authorized_reader,
)
from tillhouse.plans.tables import DIM_CUSTOMERS, DIM_STORES, SILVER_CUSTOMERS
from tillhouse.sources.extracts import SCHEMAS

SETTINGS = load_config().governance
MASK = "***MASKED_PII***"
CUSTOMER_SCHEMA = "customer_id int, first_name string, last_name string, customer_address string, customer_country string"
CUSTOMERS = [
    (1, "A", "B", "1 Test Row", "USA"),
    (2, "C", None, None, "Canada"),
    (3, "E", "F", "3 Test Row", None),
]
GRANTS = [
    ("admin", "group", "Admin"),
    ("etl", "group", "pipeline_service_principals"),
    ("etl", "country", "USA"),
    ("compliance", "group", "Data_Compliance"),
    ("compliance", "country", "USA"),
    *[
        ("o'neil", "country", "Canada"),
        ("o'neil", "group", "admin"),
        ("o'neil", "region", "North"),
    ]
    * 2,
]
TAGS = [
    *[
        ("retail", *column, "classification", "PII")
        for column in verification.PERSONAL_COLUMNS
    ],
    *[("retail", *column, None, None) for column in verification.AUDIT_COLUMNS],
    *[
        ("retail", "gold", "dim_customers", None, *tag)
        for tag in (("owner_team", "x"), ("data_sensitivity", "high"))
    ],
    *[
        ("retail", "gold", "dim_customers", column, "data_country", "USA")
        for column in (None, "customer_country")
    ],
    ("retail", "gold", "dim_customers", "customer_address", "classification", "PII"),
    ("retail", "gold", "dim_customers", "customer_id", "classification", "PII"),
]
EXPECTED_ROWS_BY_READER = {
    "admin": CUSTOMERS,
    "etl": CUSTOMERS,
    "compliance": CUSTOMERS[:1],
    "o'neil": [(None, "C", None, MASK, "Canada")],
    "stranger": [],
}


def create_grants(spark, rows=GRANTS):
    return create_df(spark, SCHEMAS["reader_grants"], rows)


def roll_out(warehouse, tags=TAGS, grants=GRANTS):
    tags_df = create_df(warehouse.spark, SCHEMAS["catalog_tags"], tags)
    rollout.roll_out(
        warehouse, tags_df, create_grants(warehouse.spark, grants), SETTINGS
    )


def test_row_must_satisfy_all_row_filters(spark):
    routes_df = create_df(
        spark,
        "origin string, goal string",
        [("USA", "USA"), ("USA", "Canada"), ("Canada", None)],
    )
    filters = [
        policies.Binding(column, policies.COUNTRY_FILTER)
        for column in routes_df.columns
    ]
    authorized_df = expand_by_authorized_reader(
        routes_df, filters, create_grants(spark)
    ).select("user_email", *routes_df.columns)
    assert_same_rows(
        authorized_df,
        apply_policies_per_reader(
            routes_df, filters, create_grants(spark), list(EXPECTED_ROWS_BY_READER)
        ),
    )
    assert_same_rows(
        authorized_df.groupBy("user_email").count(),
        [("admin", 3), ("etl", 3), ("compliance", 1)],
    )


def failed(checks):
    return {check.name: check.detail for check in checks if not check.passed}


def test_all_checks_fail_before_rollout(warehouse):
    assert len(failed(verification.verify(warehouse, SETTINGS))) == 8


def test_verification_report_fails_only_checks_violated_by_extracts(spark, awkward_dir):
    failed_checks_df = (
        queries.governance_verification(spark, awkward_dir)
        .filter("NOT passed")
        .select("name")
    )
    assert_same_rows(
        failed_checks_df,
        zip(["PII column tags", "Gold structural compliance", "audit_logs table"]),
    )


def test_preview_returns_five_rows_masked_for_analyst(spark, awkward_dir):
    preview_df = queries.masked_customer_preview(spark, awkward_dir)
    history_df = (
        queries.mask_by_tag(spark, awkward_dir)
        .filter("user_email = 'ca@example.com'")
        .select(*preview_df.columns)
    )
    rows = rows_of(preview_df)
    assert (
        len(rows) == 5
        and set(rows) <= set(rows_of(history_df))
        and {row[3] for row in rows} == {MASK}
    )


@pytest.mark.parametrize(
    "report", [queries.required_tags_audit, queries.visible_rows_by_country]
)
def test_reports_are_sorted(spark, awkward_dir, report):
    rows = [tuple(row) for row in report(spark, awkward_dir).collect()]
    assert rows and rows == rows_of(rows)


def test_named_policy_queries_register_session_functions(spark, awkward_dir):
    queries.mask_named_columns(spark, awkward_dir)
    queries.row_filter_by_region(spark, awkward_dir)
    assert tuple(
        spark.sql("SELECT mask_pii_string('x'), rls_user_region('North')").first()
    ) == ("***MASKED***", False)
    assert spark.table("dim_stores_by_region").isEmpty()


def test_mask_candidates_are_columns_with_mask_policy_or_masked_values(spark):
    customers_df = create_df(
        spark, CUSTOMER_SCHEMA, [*CUSTOMERS, (4, "G", "***MASKED***", None, "USA")]
    )
    candidate_columns = relations._find_mask_candidate_columns(
        customers_df, [policies.Binding("customer_address", policies.PII_MASK)]
    )
    assert customers_df.select(*candidate_columns).columns == [
        "last_name",
        "customer_address",
    ]
