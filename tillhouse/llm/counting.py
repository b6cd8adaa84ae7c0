"""Compute corpus-wide counts of the hashed keys in each block of a corpus.

A sketch small enough to broadcast would saturate on a large corpus, so this one is partitioned by key into shards
whose number grows with the corpus. Each block pre-aggregates its keys and sends one row of sparse partial counts to
each shard. The shard merges the partial counts and returns to each block the totals for the keys it sent. Nothing is
broadcast or collected, a key costs about four bytes of shuffle, and a hot key is sent once per block.

No task receives input from more than ``FAN_IN`` senders. With more blocks than that, intermediate stages form a tree
aggregation: each combiner acts as a shard for a group of blocks and as a block for the next stage.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tillhouse.llm.corpus import CorpusBlocks
from tillhouse.llm.words import from_binary, find_group_bounds, mix64, to_binary
from tillhouse.session import materialize

BLOCKS_PER_SHARD = 2
# With this many receivers, a block still sends about a hundred keys to each, enough to amortize the per-row overhead.
FAN_IN = 8192
SKETCH_DEPTH = 4
CELLS_PER_KEY = 4
MAX_COUNT_ESTIMATE = 2**32 - 1

_KeyCounter = Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]
_PARTIAL_COUNTS_SCHEMA = "block long, shard long, keys binary, counts binary"
_TOTAL_COUNTS_SCHEMA = "block long, shard long, counts binary"


class ShuffleStage(NamedTuple):
    """An aggregation stage that merges ``fan_in`` sender groups and splits each key range into ``cuts`` subranges.

    Senders have ``ranges`` key ranges per group. Senders and receivers are both numbered by group, then by range.
    """

    fan_in: int
    ranges: int
    cuts: int

    def receivers(self, sender: int, keys: np.ndarray) -> np.ndarray:
        group = sender // self.ranges // self.fan_in
        num_ranges = self.ranges * self.cuts
        return group * num_ranges + ((keys >> 32) * num_ranges >> 32).astype(np.int64)


def plan_shuffle_stages(block_count: int) -> list[ShuffleStage]:
    """Plan the fewest stages that co-locate equal keys. Each combiner holds about as many keys as a block."""
    num_stages = next(depth for depth in count(1) if FAN_IN**depth >= block_count)
    fan_in = next(
        num_senders
        for num_senders in count(1)
        if num_senders**num_stages >= block_count
    )
    num_ranges = fan_in ** (num_stages - 1)
    final_stage = ShuffleStage(
        fan_in, num_ranges, math.ceil(block_count / num_ranges / BLOCKS_PER_SHARD)
    )
    return [
        *(
            ShuffleStage(fan_in, fan_in**level, fan_in)
            for level in range(num_stages - 1)
        ),
        final_stage,
    ]


def estimate_counts(
    blocks: CorpusBlocks, key_fn: Callable[[pa.Table], np.ndarray]
) -> DataFrame:
    """Compute count-min estimates for ``look_up_counts``. They never undercount and are equal for equal keys."""
    return _aggregate_counts(
        blocks, lambda block: np.unique(key_fn(block), return_counts=True), exact=False
    )


def compute_exact_counts(
    blocks: CorpusBlocks, weighted_key_fn: _KeyCounter, *extra_cols: Column
) -> DataFrame:
    """Compute the exact total weight of each key. Read the result with ``look_up_counts``."""
    return _aggregate_counts(
        blocks,
        lambda block: _sum_by_key(*weighted_key_fn(block)),
        *extra_cols,
        exact=True,
    )


def look_up_counts(
    keys: np.ndarray, totals: pa.Table, exact: bool = False
) -> np.ndarray:
    """Return the corpus-wide count of each key. ``keys`` must match the keys the block sent for aggregation."""
    order, sorted_keys = _sort_hashes(keys)
    run_lengths = np.diff(find_group_bounds(sorted_keys))
    counts, _ = from_binary(
        totals.sort_by("shard")["counts"].drop_null(), np.uint64 if exact else np.uint32
    )
    if len(counts) != len(run_lengths):
        raise ValueError(
            "The corpus changed between two passes over it. Store it first."
        )
    key_counts = np.empty(len(keys), counts.dtype)
    key_counts[order] = np.repeat(counts, run_lengths)
    return key_counts


def _sort_hashes(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort indices and the sorted keys.

    Packing each key's index into its low bits allows a plain sort, which is several times faster than ``argsort``.
    Keys that differ only in those bits are reordered afterwards.
    """
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    packed = keys.astype(np.uint64)
    packed &= ~index_mask
    packed |= np.arange(len(keys), dtype=np.min_scalar_type(len(keys)))
    packed.sort()
    packed &= index_mask
    order = packed.view(np.int64)
    sorted_keys = keys.take(order)
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        correction = np.argsort(sorted_keys, kind="stable")
        return order[correction], sorted_keys[correction]
    return order, sorted_keys


def _aggregate_counts(
    blocks: CorpusBlocks, count_fn: _KeyCounter, *extra_cols: Column, exact: bool
) -> DataFrame:
    merge_fn, dtype = (
        (_get_key_totals, np.uint64) if exact else (_estimate_count_min, np.uint32)
    )

    def partition_counts(
        sender: pa.Scalar,
        keys: np.ndarray,
        counts: np.ndarray,
        stages: Sequence[ShuffleStage],
    ) -> pa.Table:
        """Build one row of partial counts per receiver. Combiners need full keys to repartition by the high bits."""
        shards = stages[0].receivers(sender.as_py(), keys)
        bounds = find_group_bounds(shards)
        return pa.table(
            {
                "block": pa.repeat(sender, len(bounds) - 1),
                "shard": shards[bounds[:-1]],
                "keys": to_binary(keys if stages[1:] else keys.astype(dtype), bounds),
                "counts": to_binary(
                    (
                        counts if exact else np.minimum(counts, MAX_COUNT_ESTIMATE)
                    ).astype(dtype),
                    bounds,
                ),
            }
        )

    def pack_totals(
        partials: pa.Table, totals: np.ndarray, bounds: np.ndarray
    ) -> pa.Table:
        return partials.select(["block", "shard"]).append_column(
            "counts", to_binary(totals.astype(dtype), bounds)
        )

    def reduce_shard(partials: pa.Table) -> pa.Table:
        keys, bounds = from_binary(partials["keys"], dtype)
        return pack_totals(
            partials, merge_fn(keys, from_binary(partials["counts"], dtype)[0]), bounds
        )

    def combine(partials: pa.Table, stages: Sequence[ShuffleStage]) -> pa.Table:
        keys = from_binary(partials["keys"], np.uint64)[0]
        counts = from_binary(partials["counts"], dtype)[0]
        return partition_counts(
            partials["shard"][0], *_sum_by_key(keys, counts), stages
        )

    def propagate_totals(partials: pa.Table, totals: pa.Table) -> pa.Table:
        keys, bounds = from_binary(partials["keys"], np.uint64)
        return pack_totals(partials, look_up_counts(keys, totals, exact), bounds)

    def tree_aggregate(
        partials_df: DataFrame, stages: Sequence[ShuffleStage]
    ) -> DataFrame:
        if not stages:
            return materialize(
                partials_df.groupBy("shard").applyInArrow(
                    reduce_shard, _TOTAL_COUNTS_SCHEMA
                )
            )
        by_shard = materialize(partials_df).groupBy("shard")
        totals_df = tree_aggregate(
            by_shard.applyInArrow(
                lambda partials: combine(partials, stages), _PARTIAL_COUNTS_SCHEMA
            ),
            stages[1:],
        )
        return materialize(
            by_shard.cogroup(totals_df.groupBy("block")).applyInArrow(
                propagate_totals, _TOTAL_COUNTS_SCHEMA
            )
        )

    stages = plan_shuffle_stages(blocks.count)
    partials_df = blocks.apply(
        lambda block: partition_counts(block["block"][0], *count_fn(block), stages),
        _PARTIAL_COUNTS_SCHEMA,
        None,
        *extra_cols,
    )
    return tree_aggregate(partials_df, stages[1:])


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    return unique_keys, np.bincount(inverse, counts)


def _estimate_count_min(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return count-min estimates. Collision-free entries are already exact, so later sketch rows skip them."""
    dtype = np.uint32 if counts.sum() <= MAX_COUNT_ESTIMATE else np.uint64
    counts, estimates = counts.astype(dtype, copy=False), counts.astype(dtype)
    indices, min_counts = np.arange(len(keys), dtype=np.uint32), np.full(
        len(keys), MAX_COUNT_ESTIMATE, dtype
    )
    for multiplier in mix64(np.arange(1, SKETCH_DEPTH + 1)) | 1:
        width_bits = (CELLS_PER_KEY * len(keys)).bit_length()
        sketch_row = np.zeros(1 << width_bits, dtype)
        cells = keys * multiplier
        cells >>= 64 - width_bits
        np.add.at(sketch_row, cells.view(np.int64), counts)
        cell_counts = sketch_row.take(cells.view(np.int64))
        np.minimum(min_counts, cell_counts, out=min_counts)
        collisions = np.flatnonzero(cell_counts != counts)
        keys, counts, indices, min_counts = (
            values.take(collisions) for values in (keys, counts, indices, min_counts)
        )
    estimates[indices] = min_counts
    return estimates


def _get_key_totals(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    _, inverse = np.unique(keys, return_inverse=True)
    return np.bincount(inverse, counts)[inverse]
