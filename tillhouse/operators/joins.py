"""Joins that handle skewed keys.

Adaptive query execution (AQE) splits a skewed partition only if the join does not share its partitioning with
an upstream or downstream operator, as a plain equi-join next to an aggregation or window on the same key would.
These joins use null-safe equality, which Spark partitions differently, so skewed partitions can always be split.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import all_of
from tillhouse.operators.layout import broadcast_if_small, get_shuffle_partition_count

ROWS_PER_SALT = 256


def attach(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    only_if: Column | None = None,
    value_of: Callable[[str], Column] = F.col,
) -> DataFrame:
    """Add the non-key columns of ``lookup`` with a null-safe join on ``keys`` and the optional ``only_if`` condition.

    ``value_of`` maps a join key name to its expression in ``df``, for keys stored in a different form.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    keys_match = all_of(
        value_of(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    )
    condition = keys_match if only_if is None else keys_match & only_if
    return df.join(lookup.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def enrich(
    df: DataFrame,
    dimension: DataFrame,
    key: str,
    *attributes: str,
    required: bool = False,
    only_if: Column | None = None,
    value_of: Callable[[str], Column] = F.col,
) -> DataFrame:
    """Add attributes from a dimension that has one row per ``key``, or one per key that satisfies ``only_if``.

    Rows with a null or unmatched key are dropped if ``required`` is set, and otherwise kept with
    null attributes. The dimension is broadcast if it is small enough, and shuffled otherwise.
    """
    lookup = dimension.filter(F.isnotnull(key)).select(
        F.col(key).cast(df.schema[key].dataType), *attributes
    )
    return attach(
        df,
        broadcast_if_small(lookup),
        [key],
        "inner" if required else "left",
        only_if,
        value_of,
    )


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Perform a many-to-many join, salting hot keys to distribute their output across tasks.

    AQE detects skew only from input size, but a few thousand rows can produce millions of pairs. Each key gets a
    number of salts based on its left row count. Left rows are salted by a hash of ``spread_by``, and right rows
    are replicated for every salt.
    """
    num_partitions = get_shuffle_partition_count(left)
    salt_counts = left.groupBy(*keys).agg(
        F.least(F.ceil(F.count("*") / ROWS_PER_SALT), F.lit(num_partitions)).alias(
            "_salts"
        )
    )
    salted_left = attach(left, salt_counts, keys).withColumn(
        "_salt", F.pmod(F.xxhash64(*spread_by), "_salts")
    )
    salted_right = attach(right, salt_counts, keys).withColumn(
        "_salt", F.explode(F.expr("sequence(0L, _salts - 1)"))
    )
    salted_left, salted_right = (
        df.drop("_salts").repartition(num_partitions, *keys, "_salt")
        for df in (salted_left, salted_right)
    )
    return salted_left.join(salted_right, [*keys, "_salt"]).drop("_salt")
