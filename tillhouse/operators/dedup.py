"""Deterministic deduplication and ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from tillhouse.functions.columns import quoted
from tillhouse.operators.layout import would_broadcast

SIGN_COLUMN = "sign"


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    highest: Sequence[str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows per key, ranked from 1 in ``rank_col``.

    Rows are ordered by ``highest`` descending, then by all other columns ascending, nulls last, so the
    result never depends on input order. Null is treated as a regular key value. Spark also applies the
    ``row_number`` limit before the shuffle, so a hot key sends at most ``limit`` rows per map task.
    """
    row_number = F.row_number().over(_build_ranking_window(df, keys, highest))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], highest: Sequence[str] = ()
) -> DataFrame:
    """Keep the top-ranked row per key, using the ordering of :func:`top_per_key`."""
    return top_per_key(df, keys, highest, 1, "_rank").drop("_rank")


def compute_dedup_changes(
    existing: DataFrame, incoming: DataFrame, key: str, highest: Sequence[str] = ()
) -> DataFrame:
    """Return the changes that ``incoming`` makes to the :func:`deduplicate_by_key` result for ``existing``.

    An incoming row that becomes its key's top-ranked row gets ``sign`` 1, and the row it replaces gets -1.
    Lower-ranked rows and exact duplicates produce no output. Summing the signed rows incrementally
    maintains any total over the deduplicated data. ``key`` must be non-null.
    """
    if would_broadcast(incoming.select(key)):
        existing = existing.join(incoming.select(key), key, "left_semi")
    new_rows = incoming.unionByName(existing.limit(0), allowMissingColumns=True)
    # Each key has few existing rows, so an extra sort before the shuffle would not help.
    old_rows = (
        incoming.limit(0)
        .unionByName(existing, allowMissingColumns=True)
        .repartition(key)
    )
    top_new = deduplicate_by_key(new_rows, [key], highest)
    top_old = deduplicate_by_key(old_rows, [key], highest)
    new_key = F.col(f"_new.{quoted(key)}")
    old_key = F.col(f"_old.{quoted(key)}")
    joined_df = top_new.alias("_new").join(
        top_old.alias("_old"), new_key == old_key, "left"
    )

    def build_sort_key(prefix: str, other_prefix: str) -> Column:
        """Build a struct for comparing the rank of one side's row with the other's.

        Structs compare ascending with nulls first, so descending columns use the other side's value.
        """
        fields = [F.col(other_prefix + quoted(name)) for name in highest]
        for value in _tie_breakers(new_rows, [key, *highest], prefix):
            fields += [value.isNull(), value]
        return F.struct(
            *(field.alias(f"_{index}") for index, field in enumerate(fields))
        )

    def build_change_row(prefix: str, sign: int) -> Column:
        return F.struct(
            *(F.col(prefix + quoted(name)) for name in new_rows.columns),
            F.lit(sign).alias(SIGN_COLUMN),
        )

    upserts = joined_df.filter(
        old_key.isNull()
        | (build_sort_key("_new.", "_old.") < build_sort_key("_old.", "_new."))
    )
    added = build_change_row("_new.", 1)
    retracted = build_change_row("_old.", -1)
    return upserts.select(
        F.inline(
            F.when(old_key.isNull(), F.array(added)).otherwise(
                F.array(added, retracted)
            )
        )
    )


def _build_ranking_window(
    df: DataFrame, keys: Sequence[str], highest: Sequence[str]
) -> WindowSpec:
    sort_cols = [
        *map(F.desc_nulls_last, highest),
        *map(F.asc_nulls_last, _tie_breakers(df, [*keys, *highest])),
    ]
    return Window.partitionBy(*keys).orderBy(*(sort_cols or keys))


def _tie_breakers(
    df: DataFrame, exclude: Sequence[str], prefix: str = ""
) -> list[Column]:
    """Return the columns not in ``exclude``. Nested types compare as JSON, since they may contain unorderable maps."""
    columns = [
        (F.col(prefix + quoted(field.name)), field.dataType)
        for field in df.schema
        if field.name not in exclude
    ]
    return [
        value if isinstance(data_type, AtomicType) else F.to_json(value)
        for value, data_type in columns
    ]
