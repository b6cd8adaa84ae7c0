"""Apply masks and row filters to a DataFrame on behalf of readers.

This protects only readers who cannot open the files themselves; storage permissions must see to that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillhouse.functions.columns import is_in, quoted
from tillhouse.governance.policies import Binding, Mask, RowFilter
from tillhouse.governance.readers import (
    GROUP,
    Reader,
    get_granted_values,
    identify,
    is_grant,
)

_WILDCARD = "*"


def apply_masks(df: DataFrame, bindings: Sequence[Binding]) -> DataFrame:
    """Apply the masks among ``bindings``. A masked column is a constant, so it is not even read."""
    masks = [binding for binding in bindings if isinstance(binding.policy, Mask)]
    return df.withColumns(
        {column: mask_value(df, column, mask) for column, mask in masks}
    )


def mask_value(df: DataFrame, column: str, mask: Mask) -> Column:
    """What a mask shows in place of a column's cells."""
    data_type = df.schema[column].dataType
    return F.lit(mask.text if isinstance(data_type, StringType) else None).cast(
        data_type
    )


def apply_reader_policies(
    df: DataFrame, bindings: Sequence[Binding], grants: DataFrame, reader: Reader
) -> DataFrame:
    """What one reader may see. Rows are filtered on their true values, and masked afterwards."""
    in_force = [binding for binding in bindings if not reader.is_exempt(binding.policy)]
    for column, policy in in_force:
        if isinstance(policy, RowFilter):
            granted = get_granted_values(grants, reader, policy.grant_kind).toDF(
                "_granted"
            )
            df = df.join(
                granted,
                F.col(quoted(column)).cast("string") == F.col("_granted"),
                "left_semi",
            )
    return apply_masks(df, in_force)


def apply_policies_per_reader(
    df: DataFrame, bindings: Sequence[Binding], grants: DataFrame, emails: Sequence[str]
) -> DataFrame:
    """What each of a few named readers may see, with ``user_email`` in front. ``df`` is computed only once."""
    readers = identify(grants, emails, (binding.policy for binding in bindings))
    shown = df.withColumn("_readers", F.lit(list(emails)))
    for column, policy in bindings:
        if isinstance(policy, RowFilter):
            held = grants.filter(
                (F.col("grant_kind") == policy.grant_kind) & is_in("user_email", emails)
            )
            holders = (
                held.groupBy("grant_value")
                .agg(F.collect_set("user_email"))
                .toDF("_granted", "_holders")
            )
            exempt = F.lit(
                [reader.email for reader in readers if reader.is_exempt(policy)]
            ).cast("array<string>")
            allowed = F.array_intersect(
                "_readers", F.coalesce(F.concat("_holders", exempt), exempt)
            )
            shown = shown.join(
                holders,
                F.col(quoted(column)).cast("string") == F.col("_granted"),
                "left",
            )
            shown = shown.withColumn("_readers", allowed).drop("_granted", "_holders")
    shown = shown.select(
        F.explode("_readers").alias("user_email"), *map(quoted, df.columns)
    )
    for column, policy in bindings:
        if isinstance(policy, Mask):
            is_exempt = is_in(
                "user_email",
                (reader.email for reader in readers if reader.is_exempt(policy)),
            )
            value = F.when(is_exempt, F.col(quoted(column))).otherwise(
                mask_value(df, column, policy)
            )
            shown = shown.withColumn(column, value)
    return shown


def expand_by_authorized_reader(
    totals: DataFrame, filters: Sequence[Binding], grants: DataFrame
) -> DataFrame:
    """Repeat each row for every reader in ``grants`` whom the row ``filters`` let see it, adding ``user_email``.

    Aggregate by the filter columns first, so that only totals are repeated. A row offers two scopes,
    everything and its own value; an exempt reader holds the first and anyone else only values, so an
    equi-join finds each pair once.
    """
    if not filters:
        # Without a filter, every reader holds the only scope.
        everyone = grants.select(
            "user_email", F.lit(_WILDCARD).alias("_scope")
        ).distinct()
        return (
            totals.withColumn("_scope", F.explode(F.lit([_WILDCARD])))
            .join(everyone, "_scope")
            .drop("_scope")
        )
    keys = ["_scope"]
    for column, policy in filters:
        offered = F.explode(
            F.array(F.lit(_WILDCARD), F.concat(F.lit("="), quoted(column)))
        )
        totals = (
            totals.withColumn("_scope", offered)
            .join(_get_reader_scopes(grants, policy), keys)
            .drop("_scope")
        )
        keys = ["_scope", "user_email"]
    return totals


def _get_reader_scopes(grants: DataFrame, policy: RowFilter) -> DataFrame:
    exempt = (
        grants.filter(is_grant(GROUP, *policy.exempt_groups))
        .select("user_email")
        .distinct()
    )
    limited = grants.filter(F.col("grant_kind") == policy.grant_kind).join(
        exempt, "user_email", "left_anti"
    )
    values = limited.select(
        "user_email", F.concat(F.lit("="), "grant_value").alias("_scope")
    ).distinct()
    return values.union(exempt.select("user_email", F.lit(_WILDCARD)))
