"""Remove near-duplicate lines using a similarity join on deletion neighbourhoods.

Two lines are within k word edits only if deleting at most k words from each makes them equal (Bocek et al.,
"Fast Similarity Search in Large Dictionaries", 2007). Deletions at the same position on both sides count as one
substitution, so a join key may also encode those positions. The edit cost of a match then follows from the key
alone, and each line is compared only with the earliest lines for a key, regardless of how many lines share it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import BLOCK_BYTES, CorpusBlocks
from tillhouse.llm.counting import MAX_COUNT_ESTIMATE, estimate_counts, look_up_counts
from tillhouse.llm.words import (
    CACHED_BYTES,
    RollingHasher,
    WordSpans,
    expand_ranges,
    from_binary,
    find_group_bounds,
    mix64,
    sizes_to_offsets,
    iter_text_slices,
    to_binary,
)
from tillhouse.operators.joins import attach
from tillhouse.session import materialize


class _DeletionVariants(NamedTuple):
    """Line indices, hashes and deletion positions of the variants with the same number of deleted words."""

    lines: np.ndarray
    keys: np.ndarray
    gaps: list[np.ndarray]


def remove_similar_lines(
    docs: DataFrame,
    max_edits: int = 1,
    min_words: int = 6,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove lines within ``max_edits`` word insertions, deletions or substitutions of an earlier input line.

    Lines are ordered by ``doc_id``, then by position in the document. Lines with fewer than ``min_words`` words
    match only lines with identical words. Returns the documents with the deduplicated ``text``, ``n_lines``
    (non-blank lines) and ``n_removed``. A line of n words has about n ** ``max_edits`` variants, so values above
    one are best suited to corpora with short lines.

    Blank lines are preserved, null text becomes an empty string, and lines in duplicate rows are removed like any
    other duplicates. See the ``corpus`` module for the handling of ids, other columns and empty input.
    """
    blocks = CorpusBlocks(docs, block_bytes)
    candidates = materialize(
        _find_lines_with_shared_variants(blocks, max_edits, min_words)
    )
    distinct_lines = materialize(
        candidates.groupBy("words").agg(
            F.min(F.struct("doc_id", "place")).alias("line"),
            F.count("*").alias("copies"),
            F.any_value("estimates").alias("estimates"),
        )
    )
    near_duplicates = _find_near_duplicate_lines(distinct_lines, max_edits, min_words)
    originals = distinct_lines.join(near_duplicates, "line", "left_anti").select(
        "line.*"
    )
    removed = candidates.join(originals, ["doc_id", "place"], "left_anti").select(
        blocks.block, "place"
    )
    return blocks.rewrite(
        _remove_lines, "text string, n_lines long, n_removed long", materialize(removed)
    )


def _build_deletion_neighbourhoods(
    words: WordSpans, bounds: np.ndarray, max_edits: int, min_words: int
) -> list[_DeletionVariants]:
    """Return all variants of the lines with the given word bounds, grouped by deletion count starting at zero."""
    hasher = RollingHasher(words)
    word_counts = np.diff(bounds)
    lines = np.flatnonzero(word_counts)
    cursors = bounds[lines]
    prefix_lengths = np.zeros(len(lines), np.int64)
    prefix_hashes = np.zeros(len(lines), np.uint64)
    levels = [_DeletionVariants(lines, hasher.of(cursors, bounds[lines + 1]), [])]
    for _ in range(max_edits):
        parents, deleted = expand_ranges(
            cursors,
            np.where(word_counts[lines] >= min_words, bounds[lines + 1] - cursors, 0),
        )
        lines = lines[parents]
        cursors = cursors[parents]
        prefix_lengths = prefix_lengths[parents]
        prefix_hashes = prefix_hashes[parents] + hasher.part(
            cursors, deleted, prefix_lengths
        )
        prefix_lengths = prefix_lengths + deleted - cursors
        cursors = deleted + 1
        keys = mix64(
            prefix_hashes + hasher.part(cursors, bounds[lines + 1], prefix_lengths)
        )
        levels.append(
            _DeletionVariants(
                lines,
                keys,
                [*(gap[parents] for gap in levels[-1].gaps), prefix_lengths],
            )
        )
    return levels


def _find_lines_with_shared_variants(
    blocks: CorpusBlocks, max_edits: int, min_words: int
) -> DataFrame:
    """Return lines with a possibly duplicated variant, along with sketch count estimates for all their variants."""

    def build_variants(
        texts: pa.Array,
    ) -> tuple[WordSpans, np.ndarray, np.ndarray, np.ndarray]:
        words = WordSpans(texts)
        _, bounds = words.lines()
        lines, keys, _ = zip(
            *_build_deletion_neighbourhoods(words, bounds, max_edits, min_words),
            strict=True,
        )
        return words, bounds, np.concatenate(lines), np.concatenate(keys)

    def get_distinct_keys_per_line(block: pa.Table) -> np.ndarray:
        """Deduplicate keys per line, so that identical adjacent words do not make a line match itself."""
        parts = map(build_variants, iter_text_slices(block["text"], CACHED_BYTES))
        return np.concatenate(
            [
                keys[find_group_bounds(keys + lines.view(np.uint64))[:-1]]
                for *_, lines, keys in parts
            ]
        )

    def find_candidates(block: pa.Table, block_estimates: pa.Table) -> pa.Table:
        parts = [
            build_variants(texts)
            for texts in iter_text_slices(block["text"], CACHED_BYTES)
        ]
        estimates = look_up_counts(
            np.concatenate([keys for *_, keys in parts]), block_estimates
        )
        candidates = []
        doc_ids = block["doc_id"]
        first_line = 0
        for words, bounds, lines, _ in parts:
            candidates.append(
                _select_candidate_lines(
                    doc_ids, first_line, words, bounds, lines, estimates[: len(lines)]
                )
            )
            doc_ids = doc_ids[len(words.counts) :]
            estimates = estimates[len(lines) :]
            first_line += len(bounds) - 1
        return pa.concat_tables(candidates).combine_chunks()

    estimates = estimate_counts(blocks, get_distinct_keys_per_line)
    return blocks.apply(
        find_candidates,
        "doc_id long, place long, words binary, estimates binary",
        estimates,
    )


def _select_candidate_lines(
    doc_ids: pa.Array,
    first_line: int,
    words: WordSpans,
    bounds: np.ndarray,
    lines: np.ndarray,
    estimates: np.ndarray,
) -> pa.Table:
    """Select the lines in a block slice that have a variant with an estimated count above one."""
    is_candidate = np.bincount(lines[estimates > 1], minlength=len(bounds)) > 0
    positions = np.flatnonzero(is_candidate)
    variant_mask = is_candidate[lines]
    lines = lines[variant_mask]
    estimates = estimates[variant_mask]
    word_counts = np.diff(bounds)[positions]
    line_words = pa.ListArray.from_arrays(
        sizes_to_offsets(word_counts),
        words.take(expand_ranges(bounds[positions], word_counts)[1]),
    )
    estimates_by_line = estimates[np.argsort(lines, kind="stable")]
    return pa.table(
        {
            "doc_id": doc_ids.take(
                np.searchsorted(words.bounds, bounds[positions], "right") - 1
            ),
            "place": first_line + positions,
            "words": pc.binary_join(line_words, b" "),
            "estimates": to_binary(
                estimates_by_line, sizes_to_offsets(np.bincount(lines)[positions])
            ),
        }
    )


def _find_near_duplicate_lines(
    distinct_lines: DataFrame, max_edits: int, min_words: int
) -> DataFrame:
    """Self-join distinct lines on variant keys and return each ``line`` within ``max_edits`` of an earlier one."""

    def generate_key_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in iter_text_slices(batch["words"]):
                yield from _generate_join_keys(batch[: len(part)], max_edits, min_words)
                batch = batch[len(part) :]

    @F.arrow_udf("boolean")
    def is_near_duplicate(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(left, right, strict=True)
        return pa.array(
            [
                is_within_edit_distance(a.as_py().split(), b.as_py().split(), max_edits)
                for a, b in pairs
            ],
            pa.bool_(),
        )

    schema = (
        "key long, edits long, deletions long, line struct<doc_id: long, place: long>"
    )
    variants = materialize(distinct_lines.mapInArrow(generate_key_batches, schema))
    earliest = variants.groupBy("key", F.col("deletions").alias("insertions")).agg(
        F.min("line").alias("earlier")
    )
    join_condition = (F.col("edits") + F.col("insertions") <= max_edits) & (
        F.col("earlier") < F.col("line")
    )
    pairs = (
        attach(variants, earliest, ["key"], only_if=join_condition)
        .select("line", "earlier")
        .distinct()
    )
    pairs_with_words = attach(
        pairs.join(distinct_lines.select("line", "words"), "line"),
        distinct_lines.selectExpr("line AS earlier", "words AS earlier_words"),
        ["earlier"],
    )
    return pairs_with_words.filter(is_near_duplicate("words", "earlier_words")).select(
        "line"
    )


def _generate_join_keys(
    distinct_lines: pa.RecordBatch, max_edits: int, min_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield join keys for variants that may occur more often than their line, one per set of substituted positions."""
    words = WordSpans(distinct_lines["words"])
    estimates, read_offsets = from_binary(distinct_lines["estimates"], np.uint32)
    read_offsets = read_offsets[:-1]
    copies = np.minimum(distinct_lines["copies"].to_numpy(), MAX_COUNT_ESTIMATE - 1)
    for edits, level in enumerate(
        _build_deletion_neighbourhoods(words, words.bounds, max_edits, min_words)
    ):
        counts = np.bincount(level.lines, minlength=len(distinct_lines))
        is_shared = (
            estimates[expand_ranges(read_offsets, counts)[1]] > copies[level.lines]
        ) & (words.counts[level.lines] >= min_words)
        read_offsets = read_offsets + counts
        lines = distinct_lines["line"].take(level.lines[is_shared])
        for deletions in range(edits + 1):
            for substitutions in combinations(level.gaps, edits - deletions):
                keys = level.keys[is_shared] + sum(
                    mix64(gap[is_shared] + 1) for gap in substitutions
                )
                columns = [
                    keys.view(np.int64),
                    np.full(len(keys), edits),
                    np.full(len(keys), deletions),
                    lines,
                ]
                yield pa.record_batch(
                    columns, names=["key", "edits", "deletions", "line"]
                )


def is_within_edit_distance(left: Sequence, right: Sequence, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``max_edits``."""
    first_mismatch = next(
        (index for index, (a, b) in enumerate(zip(left, right)) if a != b), None
    )
    if first_mismatch is None:
        return abs(len(left) - len(right)) <= max_edits
    steps = ((1, 1), (1, 0), (0, 1))
    return max_edits > 0 and any(
        is_within_edit_distance(
            left[first_mismatch + a :], right[first_mismatch + b :], max_edits - 1
        )
        for a, b in steps
    )


def _remove_lines(block: pa.Table, removed: pa.Table) -> pa.Table:
    parts = []
    pending = np.sort(removed["place"].to_numpy())
    for texts in iter_text_slices(block["text"], CACHED_BYTES):
        words = WordSpans(texts)
        offsets, bounds = words.lines()
        positions, remaining = np.split(
            pending, [pending.searchsorted(len(offsets) - 1)]
        )
        first_lines = np.searchsorted(offsets, words.offsets)
        pending = remaining - (len(offsets) - 1)
        columns = {
            "text": words.texts_without(offsets[positions], offsets[positions + 1]),
            "n_lines": np.diff(sizes_to_offsets(np.diff(bounds) > 0)[first_lines]),
            "n_removed": np.diff(np.searchsorted(positions, first_lines)),
        }
        parts.append(pa.table(columns))
    return pa.concat_tables(parts).combine_chunks()
