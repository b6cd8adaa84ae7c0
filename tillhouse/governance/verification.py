"""Verify a rollout: tags, policies, functions, the audit table and runtime masking."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.config import GovernanceSettings
from tillhouse.governance.access import count_mask_violations
from tillhouse.governance.enforcement import apply_masks
from tillhouse.governance.policies import PII_MASK, TAG_POLICIES, Policy
from tillhouse.governance.readers import Reader, identify
from tillhouse.governance.rollout import (
    POLICIES,
    READER_GRANTS,
    TAG_ASSIGNMENTS,
    governed_view_name,
    load_bindings,
)
from tillhouse.governance.sql_access import acting_as
from tillhouse.governance.tags import has_tag, find_missing_required_tags
from tillhouse.plans.tables import SILVER_CUSTOMERS
from tillhouse.session import run_in_parallel, create_literal_df
from tillhouse.sinks.warehouse import Warehouse

# Required catalog entries as (schema, table, column): tagged PII columns and audit columns.
PERSONAL_COLUMNS = (
    ("bronze", "raw_customers", "customer_address"),
    ("silver", "silver_customers", "customer_address"),
)
AUDIT_COLUMNS = tuple(
    ("audit", "audit_logs", name)
    for name in (
        "log_id",
        "job_name",
        "execution_status",
        "start_time",
        "log_timestamp",
    )
)


class CheckResult(NamedTuple):
    """The outcome of one check. ``detail`` describes any problems found."""

    name: str
    passed: bool
    detail: str


class GovernanceError(RuntimeError):
    """At least one governance check failed."""


def verify(
    warehouse: Warehouse, settings: GovernanceSettings, reader_email: str | None = None
) -> list[CheckResult]:
    """Run all checks as the given reader or the session user. A check that fails or errors does not stop the rest."""
    validator = _GovernanceValidator(warehouse, settings)
    reader = validator.identify(reader_email)
    runtime_label = (
        "data visible to exempt user"
        if reader.is_exempt(PII_MASK)
        else "masking enforced"
    )
    checks = {
        "PII column tags": validator.untagged_personal_columns,
        "Gold structural compliance": validator.gold_tables_lacking_tags,
        **{
            f"ABAC policy: {policy.name}": partial(validator.missing_policy, policy)
            for policy in TAG_POLICIES
        },
        **{
            f"UDF: {policy.function}": partial(validator.missing_function, policy)
            for policy in TAG_POLICIES
        },
        "audit_logs table": validator.missing_audit_columns,
        f"Runtime: {runtime_label}": partial(validator.wrongly_shown_addresses, reader),
    }
    return run_in_parallel(
        warehouse.spark,
        [partial(_run_check, name, inspect) for name, inspect in checks.items()],
    )


def checks_to_df(spark: SparkSession, checks: Sequence[CheckResult]) -> DataFrame:
    """Convert check results to a DataFrame."""
    return create_literal_df(
        spark, checks, "name string, passed boolean, detail string"
    )


def require_passed(checks: Sequence[CheckResult]) -> None:
    """Raise a :class:`GovernanceError` listing the failed checks, if any."""
    if failed := [check for check in checks if not check.passed]:
        raise GovernanceError(
            "; ".join(f"{check.name}: {check.detail}" for check in failed)
        )


def _run_check(name: str, inspect: Callable[[], list[str]]) -> CheckResult:
    try:
        problems = inspect()
    except (LookupError, PySparkException) as error:
        problems = [f"could not be checked: {error}"]
    return CheckResult(name, not problems, "; ".join(problems) or "nothing is missing")


class _GovernanceValidator:
    """Governance checks that each return a list of problem messages. An empty list means the check passed."""

    def __init__(self, warehouse: Warehouse, settings: GovernanceSettings):
        self._warehouse = warehouse
        self._spark = warehouse.spark
        self._settings = settings

    def identify(self, email: str | None) -> Reader:
        email = email or self._spark.range(1).select(F.current_user()).first()[0]
        if not self._warehouse.exists(READER_GRANTS):
            return Reader(email)
        return identify(self._warehouse.read(READER_GRANTS), [email], [PII_MASK])[0]

    def untagged_personal_columns(self) -> list[str]:
        pii_tags_df = self._tags().filter(
            has_tag(PII_MASK.tag_name, PII_MASK.tag_value)
        )
        return [
            f"{column} is not tagged"
            for column in self._absent(PERSONAL_COLUMNS, pii_tags_df)
        ]

    def missing_audit_columns(self) -> list[str]:
        return [
            f"{column} is not listed"
            for column in self._absent(AUDIT_COLUMNS, self._tags())
        ]

    def gold_tables_lacking_tags(self) -> list[str]:
        problems = F.sort_array(
            F.collect_list(
                F.format_string("gold.%s lacks a required tag", "table_name")
            )
        )
        (message,) = (
            find_missing_required_tags(self._tags())
            .agg(F.array_join(problems, "; "))
            .first()
        )
        return [message] if message else []

    def missing_policy(self, policy: Policy) -> list[str]:
        is_missing = (
            self._warehouse.read(POLICIES)
            .filter(F.col("policy_name") == policy.name)
            .isEmpty()
        )
        return [f"{policy.name} is not registered"] if is_missing else []

    def missing_function(self, policy: Policy) -> list[str]:
        name = f"{self._warehouse.database('audit')}.{policy.function}"
        return (
            []
            if self._spark.catalog.functionExists(name)
            else [f"{name} is not defined"]
        )

    def wrongly_shown_addresses(self, reader: Reader) -> list[str]:
        """Check address masking in the governed view. Tag-based masks must also cover the rows it filters out."""
        is_exempt = reader.is_exempt(PII_MASK)
        history_df = self._warehouse.read(SILVER_CUSTOMERS)
        bindings = load_bindings(self._warehouse, self._settings, SILVER_CUSTOMERS)[
            SILVER_CUSTOMERS
        ]
        row_count, violation_count = count_mask_violations(
            apply_masks(history_df, [] if is_exempt else bindings),
            "customer_address",
            is_exempt,
        ).first()
        if not violation_count:
            with acting_as(self._spark, reader.email):
                view_df = self._spark.table(
                    governed_view_name(self._warehouse, SILVER_CUSTOMERS)
                )
                row_count, violation_count = count_mask_violations(
                    view_df, "customer_address", is_exempt
                ).first()
        problem = f"{violation_count} of {row_count} addresses are {'hidden from' if is_exempt else 'clear to'} {reader.email}"
        return [problem] if violation_count else []

    def _tags(self) -> DataFrame:
        return self._warehouse.read(TAG_ASSIGNMENTS).filter(
            F.col("catalog_name") == self._settings.tag_catalog
        )

    def _absent(
        self, expected_columns: Sequence[tuple[str, str, str]], tags_df: DataFrame
    ) -> list[str]:
        expected_names = [".".join(column) for column in expected_columns]
        names_df = tags_df.select(
            F.concat_ws(".", "schema_name", "table_name", "column_name").alias("name")
        )
        found_names = {
            name
            for (name,) in names_df.filter(F.col("name").isin(expected_names))
            .distinct()
            .collect()
        }
        return [name for name in expected_names if name not in found_names]
