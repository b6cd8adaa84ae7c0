"""Unions by column name."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, dfs_by_name: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, adding each one's name in a leading ``label_col`` column."""
    return union_by_name(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs_by_name.items()
    )
