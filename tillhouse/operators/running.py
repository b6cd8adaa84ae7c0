"""Running aggregates over window partitions that may be too large for one task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Aggregate = Callable[[str], Column]


def with_running_aggregates(
    df: DataFrame,
    aggregates: Mapping[str, tuple[Aggregate, Column]],
    *,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    include_current: bool = True,
    backwards: bool = False,
) -> DataFrame:
    """Add running aggregates per key, like a window function, without loading all of a key's rows into one task.

    ``aggregates`` maps each new column to ``F.sum``, ``F.min`` or ``F.max`` and the value to aggregate.
    For a struct whose first field is the order column, the running maximum gives the previous row
    (``lag``), and the running minimum with ``backwards`` gives the next row (``lead``).

    ``block`` splits each key's rows into blocks and must be non-decreasing in ``order``, such as the date
    of a timestamp. Each block is aggregated to one row, those rows are accumulated per key, and the result
    is prepended to each block as a seed row, so the row-level window spans only one block.
    """
    direction = F.desc if backwards else F.asc
    values_df = df.withColumns(
        {"_block": block, **{name: value for name, (_, value) in aggregates.items()}}
    )
    agg_exprs = {name: agg_func(name) for name, (agg_func, _) in aggregates.items()}

    block_window = (
        Window.partitionBy(*keys)
        .orderBy(direction("_block"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seeds_df = (
        values_df.groupBy(*keys, "_block")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .withColumns(
            {
                "_seed": F.lit(True),
                **{name: expr.over(block_window) for name, expr in agg_exprs.items()},
            }
        )
    )
    row_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(F.asc_nulls_last("_seed"), *map(direction, order))
        .rowsBetween(
            Window.unboundedPreceding, Window.currentRow if include_current else -1
        )
    )
    return (
        values_df.unionByName(seeds_df, allowMissingColumns=True)
        .withColumns({name: expr.over(row_window) for name, expr in agg_exprs.items()})
        .filter("_seed IS NULL")
        .drop("_seed", "_block")
    )
