"""Exact co-occurrence counts of frequent item pairs for market basket analysis.

Pair generation is quadratic in basket size, so the strategy depends on the size:

- *Small* baskets are expanded into pairs directly, at a bounded cost per item.
- *Oversized* baskets are split into tiles that are paired across many tasks, so no task collects a whole basket.
- The largest oversized baskets are *bitmap-encoded* instead of counted by pairing. Each item has a bitmap (the
  ``giants`` column) of those that contain it, and a pair's count in them is the popcount of its two bitmaps ANDed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.layout import get_shuffle_partition_count
from tillhouse.session import create_literal_df, materialize

TILE_ITEMS = 64
# Maximum number of bitmap-encoded baskets: one per non-sign bit of a bigint. Other oversized baskets are tiled.
GIANTS = 63


def find_frequent_pairs(
    basket_items: DataFrame, min_baskets: int, tile_size: int = TILE_ITEMS
) -> DataFrame:
    """Find item pairs that co-occur in at least ``min_baskets`` baskets, given non-null ``basket`` and ``item``.

    Returns ``item_a`` < ``item_b``, ``pair_baskets``, ``baskets_a``, ``baskets_b`` and ``lift``.
    """
    basket_items = materialize(basket_items.select("basket", "item").distinct())
    basket_sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    is_oversized = F.col("size") > tile_size
    num_baskets, num_oversized = basket_sizes.agg(
        F.count("*"), F.count_if(is_oversized)
    ).first()
    if num_oversized:
        basket_items = basket_items.join(
            _assign_oversized_basket_bits(basket_sizes.filter(is_oversized)),
            "basket",
            "left",
        )
    else:
        basket_items = basket_items.withColumns(
            dict.fromkeys(("size", "bit"), F.lit(None).cast("bigint"))
        )

    support = basket_items.groupBy("item").agg(
        F.count("*").alias("baskets"), F.expr("nvl(bit_or(bit), 0) AS giants")
    )
    frequent_items = materialize(support.filter(F.col("baskets") >= min_baskets))
    candidates = basket_items.join(frequent_items, "item")
    pairs = _generate_small_basket_pairs(candidates.filter("size IS NULL"))
    if num_oversized:
        pairs = pairs.union(
            _generate_tiled_pairs(
                _prune_oversized_baskets(
                    candidates.filter("size IS NOT NULL"), min_baskets
                ),
                tile_size,
            )
        )

    lift = (
        F.col("pair_baskets").cast("double")
        * num_baskets
        / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    )
    return (
        pairs.groupBy("item_a", "item_b")
        .agg(F.count_if("counted").alias("outside_giants"))
        .filter(F.col("outside_giants") + num_oversized >= min_baskets)
        .join(frequent_items.toDF("item_a", "baskets_a", "giants_a"), "item_a")
        .join(frequent_items.toDF("item_b", "baskets_b", "giants_b"), "item_b")
        .withColumn(
            "pair_baskets", F.expr("outside_giants + bit_count(giants_a & giants_b)")
        )
        .filter(F.col("pair_baskets") >= min_baskets)
        .select(
            "item_a",
            "item_b",
            "pair_baskets",
            "baskets_a",
            "baskets_b",
            lift.alias("lift"),
        )
    )


def _assign_oversized_basket_bits(basket_sizes: DataFrame) -> DataFrame:
    """Assign a ``bit`` to the ``GIANTS`` largest baskets, with the lowest bit for the largest. The rest get null."""
    basket_sizes = materialize(basket_sizes)
    largest_baskets = basket_sizes.orderBy(F.desc("size"), "basket").take(GIANTS)
    bits = [(row.basket, 1 << index) for index, row in enumerate(largest_baskets)]
    schema = (
        f"basket {basket_sizes.schema['basket'].dataType.simpleString()}, bit bigint"
    )
    return materialize(
        basket_sizes.join(
            create_literal_df(basket_sizes.sparkSession, bits, schema), "basket", "left"
        )
    )


def _prune_oversized_baskets(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Prune bitmap-encoded baskets to the items needed to find pairs that co-occur only in those baskets.

    Each item is dropped from its ``min_baskets - 1`` largest bitmap-encoded baskets. A pair that shares enough
    of them is still generated from the smallest. This is prefix filtering (Chaudhuri et al., "A Primitive
    Operator for Similarity Joins", 2006).
    """
    return basket_items.filter(
        F.isnull("bit") | (F.expr("bit_count(giants & (bit - 1))") >= min_baskets - 1)
    )


def _generate_small_basket_pairs(basket_items: DataFrame) -> DataFrame:
    baskets = basket_items.groupBy("basket").agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )
    return baskets.selectExpr(
        "items", "posexplode(items) AS (position, item_a)"
    ).selectExpr(
        "item_a",
        "explode(slice(items, position + 2, size(items))) AS item_b",
        "true AS counted",
    )


def _generate_tiled_pairs(basket_items: DataFrame, tile_size: int) -> DataFrame:
    """Generate pairs by self-joining each basket's tiles, so no join key holds much more than ``tile_size`` items."""
    num_tiles = F.ceil(F.col("size") / tile_size)
    tiled_df = (
        basket_items.groupBy(
            "basket",
            "bit",
            num_tiles.alias("tiles"),
            F.pmod(F.xxhash64("item"), num_tiles).alias("own"),
        )
        .agg(F.collect_list("item").alias("items"))
        .selectExpr(
            "basket",
            "own",
            "explode(sequence(0, tiles - 1)) AS other",
            "items",
            "bit IS NULL AS counted",
        )
    )
    left = tiled_df.toDF("basket", "tile_a", "tile_b", "items_a", "counted")
    right = tiled_df.drop("counted").toDF("basket", "tile_b", "tile_a", "items_b")
    # Tiles are much smaller than the pairs they produce, so fix the partition count to prevent AQE coalescing.
    num_partitions = get_shuffle_partition_count(basket_items)
    join_keys = ["basket", "tile_a", "tile_b"]
    return (
        left.repartition(num_partitions, *join_keys)
        .join(right.repartition(num_partitions, *join_keys).hint("merge"), join_keys)
        .selectExpr("explode(items_a) AS item_a", "items_b", "counted")
        .selectExpr("item_a", "explode(items_b) AS item_b", "counted")
        .filter("item_a < item_b")
    )
