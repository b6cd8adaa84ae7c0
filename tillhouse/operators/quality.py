"""Data quality rules: named SQL conditions used to filter, count or quarantine rows."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.functions.columns import all_of

Rules = Mapping[str, str]

REASONS_COLUMN = "quarantine_reasons"
QUARANTINED_AT_COLUMN = "quarantined_at"
DROPPED_ROWS_METRIC = "dropped_rows"


def passes_all_rules(rules: Rules) -> Column:
    """Return a condition that is true when every rule passes. A null result counts as a failure."""
    return all_of(F.expr(sql) for sql in rules.values()).eqNullSafe(True)


def build_drop_metrics(rules: Rules) -> list[Column]:
    """Build aggregates for the total ``dropped_rows`` count and a ``dropped_by_<rule>`` count per rule."""
    per_rule = [
        F.count_if(~passes_all_rules({name: sql})).alias(f"dropped_by_{name}")
        for name, sql in rules.items()
    ]
    return [F.count_if(~passes_all_rules(rules)).alias(DROPPED_ROWS_METRIC), *per_rule]


def keep_valid(
    df: DataFrame, rules: Rules, observation: Observation | None = None
) -> DataFrame:
    """Keep the rows that pass every rule.

    ``observation`` collects :func:`build_drop_metrics` during the first action on the result, avoiding a second pass.
    """
    if observation is not None:
        df = df.observe(observation, *build_drop_metrics(rules))
    return df.filter(all_of(F.expr(sql) for sql in rules.values()))


def failure_reasons(rules: Rules, *, unknown_fails: bool = True) -> Column:
    """Return a string column listing each row's failed rules in rule order, or null if none fail."""
    reasons = [
        F.when(
            ~F.coalesce(F.expr(sql), F.lit(not unknown_fails)),
            f"Failed expectation: {sql}",
        )
        for sql in rules.values()
    ]
    return F.nullif(F.concat_ws("; ", *reasons), F.lit(""))


def mark_failures(
    df: DataFrame,
    rules: Rules,
    *,
    unknown_fails: bool = True,
    at: datetime | None = None,
) -> DataFrame:
    """Add failure reasons and the run timestamp to rows that fail a rule. Both are null for all other rows."""
    run_timestamp = F.lit(at) if at else F.current_timestamp()
    with_reasons = df.withColumn(
        REASONS_COLUMN, failure_reasons(rules, unknown_fails=unknown_fails)
    )
    return with_reasons.withColumn(
        QUARANTINED_AT_COLUMN, F.when(F.isnotnull(REASONS_COLUMN), run_timestamp)
    )


def quarantine(
    df: DataFrame,
    rules: Rules,
    *,
    unknown_fails: bool = True,
    at: datetime | None = None,
) -> DataFrame:
    """Return the rows that fail a rule, with all their columns plus failure reasons and the run timestamp.

    With ``unknown_fails`` this is the exact complement of :func:`keep_valid`. Without it, a row with
    a null rule result but no false one appears in neither output.
    """
    return mark_failures(df, rules, unknown_fails=unknown_fails, at=at).filter(
        F.isnotnull(REASONS_COLUMN)
    )


def count_rule_outcomes(df: DataFrame, rules: Rules) -> DataFrame:
    """Count passed, failed and unknown (null) rows per rule in a single pass. Requires at least one rule."""
    outcomes = [
        F.struct(
            F.lit(name).alias("rule_name"),
            F.lit(sql).alias("rule_text"),
            F.count_if(F.expr(sql)).alias("passed_rows"),
            F.count_if(~F.expr(sql)).alias("failed_rows"),
            F.count_if(F.isnull(F.expr(sql))).alias("unknown_rows"),
        )
        for name, sql in rules.items()
    ]
    return df.agg(F.array(*outcomes).alias("outcomes")).select(F.inline("outcomes"))
