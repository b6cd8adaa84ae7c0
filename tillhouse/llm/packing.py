"""Bin-pack document pieces into sequences by pairing large pieces, then applying best-fit decreasing to the rest."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right, insort
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.session import materialize

_PACKING_SORT_KEYS = [
    ("length", "descending"),
    ("doc_id", "ascending"),
    ("piece", "ascending"),
    ("item", "ascending"),
]


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, shard_pieces: int = 50_000
) -> DataFrame:
    """Add a ``sequence_id`` and an ``offset`` to pieces that have a ``doc_id``, a ``piece`` number and a ``length``.

    Pieces are hash-partitioned into shards of about ``shard_pieces``, so each shard reflects the corpus's length
    distribution. Only ids and lengths are shuffled to the packing tasks. Pieces are never split, and sequences have
    no gaps.

    Ties in length are broken by id. Duplicate rows are packed separately, other columns pass through, and empty
    input returns no rows. A length that is null, negative or above ``capacity`` raises an error.
    """
    is_valid_length = F.col("length").between(0, capacity)
    length = F.when(is_valid_length, F.col("length")).otherwise(
        F.raise_error(f"Piece lengths must be from 0 to {capacity}.")
    )
    indexed_pieces = materialize(
        pieces.drop("sequence_id", "offset").select(
            F.monotonically_increasing_id().alias("item"),
            length.alias("length"),
            F.struct("*").alias("given"),
        )
    )
    shard_count = max(1, math.ceil(indexed_pieces.count() / shard_pieces))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(_PACKING_SORT_KEYS)
        bins, offsets = np.array(fill_bins(shard["length"].to_pylist(), capacity)).T
        sequence_ids = bins * shard_count + shard["shard"][0].as_py()
        return pa.table(
            {"item": shard["item"], "sequence_id": sequence_ids, "offset": offsets}
        )

    items = indexed_pieces.select("item", "length", "given.doc_id", "given.piece")
    shards = items.withColumn(
        "shard", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shard_count))
    ).groupBy("shard")
    assignments = shards.applyInArrow(
        pack_shard, "item long, sequence_id long, offset long"
    )
    return indexed_pieces.join(assignments, "item").select(
        "given.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the binary ``ids`` of packed pieces per ``sequence_id``, listing ``doc_ids`` and ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    grouped = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    return grouped.select(
        "sequence_id",
        ids.alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def fill_bins(lengths: Sequence[int], capacity: int) -> list[tuple[int, int]]:
    """Return the bin and offset of each item. ``lengths`` must be sorted in descending order.

    A bin holds at most two items larger than a third of its capacity, so packing them is a matching problem. Pairing
    the longest remaining item with the longest one that fits maximizes the number of pairs. Smaller items are then
    packed using best-fit decreasing.
    """
    assignments: list[tuple[int, int]] = [(0, 0)] * len(lengths)
    bin_loads: list[int] = []

    def assign_to_bin(item: int, bin_id: int | None = None) -> int:
        if bin_id is None:
            bin_id = len(bin_loads)
            bin_loads.append(0)
        assignments[item] = bin_id, bin_loads[bin_id]
        bin_loads[bin_id] += lengths[item]
        return bin_id

    large_count = sum(3 * length > capacity for length in lengths)
    unmatched = list(reversed(range(large_count)))
    while unmatched:
        bin_id = assign_to_bin(unmatched.pop())
        if candidate_count := bisect_right(
            unmatched, capacity - bin_loads[bin_id], key=lengths.__getitem__
        ):
            assign_to_bin(unmatched.pop(candidate_count - 1), bin_id)

    free_space = sorted(
        (capacity - load, bin_id) for bin_id, load in enumerate(bin_loads)
    )
    for item in range(large_count, len(lengths)):
        best_fit = bisect_left(free_space, (lengths[item], 0))
        bin_id = assign_to_bin(
            item, free_space.pop(best_fit)[1] if best_fit < len(free_space) else None
        )
        insort(free_space, (capacity - bin_loads[bin_id], bin_id))
    return assignments
