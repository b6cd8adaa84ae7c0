"""Deduplicate repeated passages, using a count-min sketch as a prefilter."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import BLOCK_BYTES, CorpusBlocks
from tillhouse.llm.counting import estimate_counts, look_up_counts
from tillhouse.llm.words import RollingHasher, WordSpans
from tillhouse.session import materialize


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every word covered by an n-gram of ``window`` words that also occurs earlier in the input.

    Occurrences are ordered by ``doc_id``, then by starting word position. Returns the documents with the
    deduplicated ``text``, ``n_words`` and ``n_removed``. Words are removed along with their trailing whitespace.

    The first pass merges count-min sketches of all n-grams. The sketch never undercounts, so n-grams with a count of
    one are skipped. The second pass groups the rest by a 128-bit fingerprint to find each first occurrence.

    Null texts become empty, texts shorter than the window are unchanged, and duplicate rows are treated like any
    other repeated text. See the ``corpus`` module for the handling of ids, other columns and empty input.
    """
    blocks = CorpusBlocks(docs, block_bytes)

    def hash_windows(
        block: pa.Table,
    ) -> tuple[WordSpans, np.ndarray, np.ndarray, np.ndarray]:
        words = WordSpans(block["text"])
        rows, positions = words.windows(window)
        return (
            words,
            rows,
            positions,
            RollingHasher(words).of(positions, positions + window),
        )

    def find_duplicate_candidates(
        block: pa.Table, block_estimates: pa.Table
    ) -> pa.Table:
        words, rows, positions, keys = hash_windows(block)
        is_candidate = look_up_counts(keys, block_estimates) > 1
        positions = positions[is_candidate]
        return pa.table(
            {
                "high": keys[is_candidate].view(np.int64),
                "low": RollingHasher(words, seed=1)
                .of(positions, positions + window)
                .view(np.int64),
                "doc_id": block["doc_id"].take(rows[is_candidate]),
                "place": positions,
            }
        )

    def deduplicate_block(block: pa.Table, side_input: pa.Table) -> pa.Table:
        words, _, positions, keys = hash_windows(block)
        is_duplicate = np.zeros(len(words.starts), bool)
        is_duplicate[positions[look_up_counts(keys, side_input) > 1]] = True
        is_duplicate[side_input["place"].drop_null().to_numpy()] = False
        removed = words.covered(np.flatnonzero(is_duplicate), window)
        span_ends = np.minimum(
            np.append(words.starts, len(words.data))[1:],
            np.repeat(words.offsets[1:], words.counts),
        )
        text = words.texts_without(words.starts[removed], span_ends[removed])
        return pa.table(
            {
                "text": text,
                "n_words": words.counts,
                "n_removed": words.sum_by_text(removed),
            }
        )

    estimates = estimate_counts(blocks, lambda block: hash_windows(block)[-1])
    first_occurrences = materialize(
        blocks.apply(
            find_duplicate_candidates,
            "high long, low long, doc_id long, place long",
            estimates,
        )
        .groupBy("high", "low")
        .agg(F.min(F.struct("doc_id", "place")).alias("first"))
        .select("first.*")
        .select(blocks.block, "place")
    )
    side_input = estimates.unionByName(first_occurrences, allowMissingColumns=True)
    return blocks.rewrite(
        deduplicate_block, "text string, n_words long, n_removed long", side_input
    )
