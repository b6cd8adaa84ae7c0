"""Compute exact next-byte counts per context, and look up the log-odds of the bytes in each text block.

A key packs the full context into its upper seven bytes and the next byte into its lowest, so contexts never collide.
Keys are hash-partitioned by context into shards whose number grows with the corpus, and are routed through the
shuffle stages defined in ``counting``. Nothing is broadcast or collected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData

from tillhouse.llm.corpus import CorpusBlocks
from tillhouse.llm.counting import ShuffleStage, plan_shuffle_stages
from tillhouse.llm.words import find_group_bounds, mix64, sizes_to_offsets
from tillhouse.session import materialize

UNITS_PER_NAT = 12

_PRIOR_COUNT = 0.2
_MIN_OCCURRENCES = 3
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_REQUEST_SCHEMA = "block long, shard long, keys binary"
_COUNTS_SCHEMA = f"{_REQUEST_SCHEMA}, counts binary"
_RESPONSE_SCHEMA = "block long, shard long, odds binary"

_KeyCounter = Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]
_OddsLookup = tuple[DataFrame, Callable[[np.ndarray, pa.Table], np.ndarray]]


class ContextCounts:
    """Materialized totals per key, aggregated from the sorted keys and counts that ``count_fn`` returns per block."""

    def __init__(
        self, blocks: CorpusBlocks, count_fn: _KeyCounter, *extra_cols: Column
    ):
        def aggregate_and_forward(
            counts_df: DataFrame, stage: ShuffleStage
        ) -> DataFrame:
            grouped = counts_df.groupBy("shard")
            return grouped.applyInArrow(
                lambda parts: _build_requests(
                    stage, parts["shard"][0].as_py(), *_aggregate_counts(parts)
                ),
                _COUNTS_SCHEMA,
            )

        first_stage, *remaining_stages = plan_shuffle_stages(blocks.count)
        counts_df = _count_block_keys(blocks, first_stage, count_fn, *extra_cols)
        for stage in (*remaining_stages, ShuffleStage(1, 1, 1)):
            counts_df = aggregate_and_forward(counts_df, stage)
        self._table = materialize(counts_df.select("keys", "counts"))
        self._block_count = blocks.count

    def ask(
        self, blocks: CorpusBlocks, keys_fn: Callable[[pa.Table], np.ndarray]
    ) -> _OddsLookup:
        """Query each block's sorted, distinct keys. Return the responses and a function that decodes their log-odds."""
        stages = plan_shuffle_stages(max(blocks.count, self._block_count))
        shard_stage = ShuffleStage(1, 1, stages[-1].ranges * stages[-1].cuts)

        def repartition_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(len(batch)):
                    yield from _build_requests(
                        shard_stage, 0, *_aggregate_counts(batch.slice(row, 1))
                    ).to_batches()

        def query_stored_counts(requests: GroupedData) -> DataFrame:
            shards = self._table.mapInArrow(repartition_counts, _COUNTS_SCHEMA).groupBy(
                "shard"
            )
            return requests.cogroup(shards).applyInArrow(
                _respond_from_stored_counts, _RESPONSE_SCHEMA
            )

        requests_df = blocks.apply(
            lambda block: _build_requests(
                stages[0], block["block"][0].as_py(), keys_fn(block)
            ),
            _REQUEST_SCHEMA,
        )
        return _route_requests(
            requests_df, stages[1:], query_stored_counts
        ), lambda keys, responses: _look_up_odds(stages[0], keys, responses)


def count_and_query(
    blocks: CorpusBlocks, count_fn: _KeyCounter, *extra_cols: Column
) -> _OddsLookup:
    """Count and query the same keys in one pass, with the same result as ``ContextCounts.ask``. A count may be zero."""
    first_stage, *remaining_stages = plan_shuffle_stages(blocks.count)
    requests_df = _count_block_keys(blocks, first_stage, count_fn, *extra_cols)
    responses_df = _route_requests(
        requests_df,
        remaining_stages,
        lambda shards: shards.applyInArrow(
            lambda parts: _respond_from_request_counts(parts), _RESPONSE_SCHEMA
        ),
    )
    return responses_df, lambda keys, responses: _look_up_odds(
        first_stage, keys, responses
    )


def _count_block_keys(
    blocks: CorpusBlocks,
    stage: ShuffleStage,
    count_fn: _KeyCounter,
    *extra_cols: Column,
) -> DataFrame:
    return blocks.apply(
        lambda block: _build_requests(
            stage, block["block"][0].as_py(), *count_fn(block)
        ),
        _COUNTS_SCHEMA,
        None,
        *extra_cols,
    )


def _route_requests(
    requests_df: DataFrame,
    remaining_stages: Sequence[ShuffleStage],
    respond_fn: Callable[[GroupedData], DataFrame],
) -> DataFrame:
    """Route keys and any counts through the intermediate shuffle stages to the shards, and route the responses back."""
    if not remaining_stages:
        return materialize(respond_fn(requests_df.groupBy("shard")))

    def forward_requests(parts: pa.Table) -> pa.Table:
        merged = (
            _aggregate_counts(parts)
            if "counts" in parts.column_names
            else [distinct(_decode_keys(parts)[0])]
        )
        return _build_requests(remaining_stages[0], parts["shard"][0].as_py(), *merged)

    def route_responses(parts: pa.Table, responses: pa.Table) -> pa.Table:
        return _build_responses(
            parts, lambda keys, _: _look_up_odds(remaining_stages[0], keys, responses)
        )

    grouped = materialize(requests_df).groupBy("shard")
    responses_df = _route_requests(
        grouped.applyInArrow(forward_requests, requests_df.schema),
        remaining_stages[1:],
        respond_fn,
    )
    return materialize(
        grouped.cogroup(responses_df.groupBy("block")).applyInArrow(
            route_responses, _RESPONSE_SCHEMA
        )
    )


def distinct(keys: np.ndarray) -> np.ndarray:
    """Return the sorted, distinct keys. Sorting is much faster here than the hash set used by ``np.unique``."""
    keys = np.sort(keys)
    return keys[find_group_bounds(keys)[:-1]]


def distinct_keys(parts: Iterable[np.ndarray], expected: int) -> np.ndarray:
    """Return the sorted, distinct nonzero keys of all parts. A hash table drops most duplicates before the sort."""
    bits, unseen = max(expected, 1).bit_length(), []
    seen = np.zeros(1 << bits, np.uint64)
    for keys in parts:
        unseen.append(keys.compress(seen.take(_hash_to_slots(keys, bits)) != keys))
        seen[_hash_to_slots(unseen[-1], bits)] = unseen[-1]
    return distinct(_concat_arrays(unseen))


def count_keys(
    parts: Iterable[np.ndarray], expected: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct nonzero keys of all parts, and their counts.

    The first key stored in a hash slot is never evicted, and its repeats are counted there. Only the rest are sorted.
    """
    bits, unseen = max(expected, 1).bit_length(), []
    seen = np.zeros(1 << bits, np.uint64)
    hit_counts = np.zeros(1 << bits, np.int64)
    for keys in parts:
        slots = _hash_to_slots(keys, bits)
        misses = np.flatnonzero(seen.take(slots) != keys)
        unseen.append(keys[misses])
        np.add.at(hit_counts, slots, 1)
        np.add.at(hit_counts, slots[misses], -1)
        inserts = misses[seen[slots[misses]] == 0]
        seen[slots[inserts]] = keys[inserts]
    unique_keys, counts = np.unique(_concat_arrays(unseen), return_counts=True)
    slots = _hash_to_slots(unique_keys, bits)
    return unique_keys, (
        counts + hit_counts.take(slots) * (seen.take(slots) == unique_keys)
    ).astype(np.uint64)


class KeyIndex:
    """A hash index over distinct ``known`` keys. Colliding keys overflow into a smaller table at the next level."""

    def __init__(self, known: np.ndarray):
        self._known, self._tables = known, []
        remaining = np.arange(len(known), dtype=np.uint32)
        while len(remaining):
            bits = (2 * len(remaining)).bit_length()
            table = np.zeros(1 << bits, np.uint32)
            slots = _hash_to_slots(known[remaining], bits, len(self._tables))
            table[slots] = remaining
            self._tables.append((table, bits))
            remaining = remaining[table[slots] != remaining]

    def places(self, keys: np.ndarray, level: int = 0) -> np.ndarray:
        """Return the index of each key in ``known``. Every key must be present."""
        table, bits = self._tables[level]
        indices = table.take(_hash_to_slots(keys, bits, level))
        if len(misses := np.flatnonzero(self._known.take(indices) != keys)):
            indices[misses] = self.places(keys[misses], level + 1)
        return indices


def _hash_to_slots(keys: np.ndarray, bits: int, level: int = 0) -> np.ndarray:
    slots = keys * np.uint64(pow(_HASH_MULTIPLIER, level + 1, 1 << 64))
    slots >>= 64 - bits
    return slots.view(np.int64)


def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct keys and their summed counts. Fastest when the input consists of sorted runs."""
    unique_keys = distinct(keys)
    return unique_keys, np.bincount(unique_keys.searchsorted(keys), counts).astype(
        np.uint64
    )


def log_odds(keys: np.ndarray, known: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the conditional log-odds of the eight bits in each key's lowest byte, quantized to one int8 per bit."""
    prefix_sums = sizes_to_offsets(counts)
    odds = np.empty((len(keys), 8), np.int8)
    low = known.searchsorted(keys >> 8 << 8)
    high = known.searchsorted(keys | 255, "right")
    for bit, shift in enumerate(range(7, -1, -1)):
        total = prefix_sums[high] - prefix_sums[low]
        key_prefix = keys >> shift
        middle = known.searchsorted((key_prefix | 1) << shift)
        is_one = (key_prefix & 1) == 1
        low = np.where(is_one, middle, low)
        high = np.where(is_one, high, middle)
        matching = prefix_sums[high] - prefix_sums[low]
        log_ratios = np.log(
            (matching + _PRIOR_COUNT) / (total - matching + _PRIOR_COUNT)
        ) * (total >= _MIN_OCCURRENCES)
        odds[:, bit] = np.rint(log_ratios * UNITS_PER_NAT).clip(-127, 127)
    return odds.view(np.uint64).ravel()


def _partition_keys(
    stage: ShuffleStage, sender: int, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the keys by target shard, and the shard ids in that order."""
    shards = stage.receivers(sender, mix64(keys >> 8))
    order = np.argsort(shards.astype(np.min_scalar_type(shards.max())), kind="stable")
    return order, shards[order]


def _build_requests(
    stage: ShuffleStage, sender: int, keys: np.ndarray, counts: np.ndarray | None = None
) -> pa.Table:
    order, shards = _partition_keys(stage, sender, keys)
    bounds = find_group_bounds(shards)
    parts = np.split(order, bounds[1:-1])
    key_deltas = [
        _compress_integers(np.diff(keys[part], prepend=np.uint64(0))) for part in parts
    ]
    requests = pa.table(
        {
            "block": np.full(len(parts), sender),
            "shard": shards[bounds[:-1]],
            "keys": key_deltas,
        }
    )
    return (
        requests
        if counts is None
        else requests.append_column(
            "counts", pa.array([_compress_integers(counts[part]) for part in parts])
        )
    )


def _compress_integers(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress integers. Small values compress best with their bytes grouped by significance."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, 8).T.flatten(), 1)


def _decompress_integers(payload: pa.Scalar) -> np.ndarray:
    return (
        np.frombuffer(zstandard.decompress(payload.as_py()), np.uint8)
        .reshape(8, -1)
        .T.flatten()
        .view(np.uint64)
    )


def _concat_arrays(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64), *parts])


def _decode_keys(parts: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Decode the delta-encoded keys of all rows. Return the concatenated keys and the row offsets."""
    keys = [np.cumsum(_decompress_integers(payload)) for payload in parts["keys"]]
    return _concat_arrays(keys), sizes_to_offsets([len(part) for part in keys])


def _counts(parts: pa.Table | pa.RecordBatch) -> np.ndarray:
    return _concat_arrays(
        [_decompress_integers(payload) for payload in parts["counts"]]
    )


def _aggregate_counts(
    parts: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    return sum_by_key(_decode_keys(parts)[0], _counts(parts))


def _respond_from_stored_counts(parts: pa.Table, stored: pa.Table) -> pa.Table:
    return _build_responses(
        parts, lambda keys, _: log_odds(keys, *_aggregate_counts(stored))
    )


def _respond_from_request_counts(parts: pa.Table) -> pa.Table:
    return _build_responses(
        parts,
        lambda keys, indices: log_odds(
            keys, keys, np.bincount(indices, _counts(parts))
        ),
    )


def _build_responses(
    parts: pa.Table, odds_fn: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> pa.Table:
    """Build one response per request. ``odds_fn`` takes the distinct keys and each requested key's index into them."""
    keys, bounds = _decode_keys(parts)
    unique_keys = distinct(keys)
    indices = unique_keys.searchsorted(keys)
    odds = odds_fn(unique_keys, indices)
    payloads = [
        zstandard.compress(odds[indices[start:end]], 3)
        for start, end in pairwise(bounds)
    ]
    return parts.select(["block", "shard"]).append_column(
        "odds", pa.array(payloads, pa.binary())
    )


def _look_up_odds(
    stage: ShuffleStage, keys: np.ndarray, responses: pa.Table
) -> np.ndarray:
    payloads = responses.sort_by("shard")["odds"]
    received = _concat_arrays(
        [
            np.frombuffer(zstandard.decompress(payload.as_py()), np.uint64)
            for payload in payloads
        ]
    )
    if len(received) != len(keys):
        raise ValueError(
            "The corpus changed between two passes over it. Store it first."
        )
    odds = np.empty_like(received)
    odds[_partition_keys(stage, responses["block"][0].as_py(), keys)[0]] = received
    return odds
