"""Score texts with a bit-level context-mixing model and a unigram baseline.

The model follows Mahoney, "Adaptive Weighing of Context Models for Lossless Data Compression" (2005). Each predictor
uses counts of how often a bit followed an exact byte context, or backs off to the next lower order. A mixer sums
their log-odds with weights selected by the bit's position in its byte, and an adaptive probability map (APM) refines
the result. The mixer and APM are updated online within each document.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.contexts import (
    UNITS_PER_NAT,
    ContextCounts,
    KeyIndex,
    sum_by_key,
    count_and_query,
    count_keys,
    distinct,
    distinct_keys,
)
from tillhouse.llm.corpus import BLOCK_BYTES, CorpusBlocks, unpack_document
from tillhouse.llm.counting import compute_exact_counts, look_up_counts
from tillhouse.llm.words import (
    CACHED_BYTES,
    WordSpans,
    to_uint64_windows,
    sizes_to_offsets,
    iter_text_slices,
    texts_to_bytes,
)
from tillhouse.session import materialize

# Each predictor's context length in bytes, and its mixer weight at the start of a document.
CONTEXT_ORDERS = (1, 3, 4, 6)
INITIAL_WEIGHTS = (0.1, 0.3, 0.35, 0.25)
# Knots, in log-odds, of the piecewise linear APM applied to the mixer's output.
KNOTS = (2.0, 5.0)
MIXER_RATE, MAP_RATE = 2.0, 0.4
# The mixer and APM are updated after each chunk of a document. Chunk size doubles from FIRST_CHUNK up to LAST_CHUNK.
FIRST_CHUNK, LAST_CHUNK = 128, 2048
# A block looks up each distinct context once, so larger blocks shuffle less data per byte of text.
CONTEXT_BLOCK_BYTES = 16 << 20

# 0xFF never occurs in UTF-8. The first byte is scored as end-of-text; the rest keep contexts from crossing documents.
_END_MARKER = b"\xff" * 8
_MAX_COST = 80
_DAMPING = 200
_TEXTS_PER_BATCH = 24
_BYTES_PER_MIX = 6144
_BYTES_PER_CONTEXT = 12


class ContextMixer:
    """A context-mixing model with exact context counts, trained on ``training`` or on its rows that match ``only``.

    The counts are stored in a distributed table that grows with the corpus, and are looked up per block of
    ``block_bytes``. Text is ASCII-lowercased. Without training text, every bit has probability 0.5.

    To score a corpus against a subset of itself, select the subset with ``only`` and score the same DataFrame. Contexts
    are then counted and looked up in a single pass, and the table is not materialized until other documents are scored.
    """

    def __init__(
        self,
        training: DataFrame,
        *,
        only: Column | None = None,
        block_bytes: int = CONTEXT_BLOCK_BYTES,
    ):
        self._block_bytes = block_bytes
        self._blocks = CorpusBlocks(training, block_bytes)
        self._corpus, self._counts = None, None
        if only is None:
            self._counts = ContextCounts(
                self._blocks, lambda block: _count_context_keys(block["text"])
            )
        else:
            self._corpus = training
            self._is_learnt = F.coalesce(only, F.lit(False)).alias("learnt")

    def _ask(
        self, docs: DataFrame
    ) -> tuple[CorpusBlocks, DataFrame, Callable[[np.ndarray, pa.Table], np.ndarray]]:
        if docs is self._corpus:
            return self._blocks, *count_and_query(
                self._blocks, _count_training_keys, self._is_learnt
            )
        self._counts = self._counts or ContextCounts(
            self._blocks, _count_training_keys, self._is_learnt
        )
        blocks = CorpusBlocks(docs, self._block_bytes)
        return blocks, *self._counts.ask(
            blocks, lambda block: _get_lookup_keys(block["text"])
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the log10 probability of the text including its end marker, and ``bits_per_byte``.

        Rows are scored independently. A null or empty text is scored as just the end marker. See ``corpus`` for
        ids, other columns and empty input.
        """
        blocks, lookups_df, read_log_odds = self._ask(docs)

        def score_block(block: pa.Table, lookups: pa.Table) -> pa.Table:
            table = _build_log_odds_table(
                _get_lookup_keys(block["text"]),
                lambda keys: read_log_odds(keys, lookups),
            )
            nats = _compute_code_lengths(block["text"], *table)
            return pa.table({"text": block["text"], "score": -nats / math.log(10)})

        scored_df = blocks.rewrite(score_block, "text string, score double", lookups_df)
        num_bytes = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
        return scored_df.withColumn(
            "bits_per_byte", -F.col("score") * math.log2(10) / num_bytes
        )


def compute_unigram_scores(
    docs: DataFrame,
    is_training: Column,
    smoothing: float = 0.1,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score each text with a smoothed unigram model trained on the rows that match ``is_training``.

    Tokens are the ASCII-lowercased words plus an end token. Returns the documents without ``text``, adding
    ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` (log10). The full vocabulary is counted and stays
    distributed. A null text has only the end token, and duplicate rows each count. See ``corpus`` for other edge cases.
    """
    blocks = CorpusBlocks(docs, block_bytes)
    training_col = F.coalesce(is_training, F.lit(False)).alias("training")

    def get_weighted_words(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        words = WordSpans(pc.ascii_lower(block["text"]))
        return words.hashes(), np.repeat(block["training"].to_numpy(), words.counts)

    def compute_doc_stats(block: pa.Table, totals: pa.Table) -> pa.Table:
        words = WordSpans(pc.ascii_lower(block["text"]))
        counts = look_up_counts(words.hashes(), totals, exact=True)
        rows = np.repeat(np.arange(len(block)), words.counts)
        return pa.table(
            {
                "document": block["document"],
                "training": block["training"],
                "words": words.counts,
                "known": words.sum_by_text(counts > 0),
                "log_counts": np.bincount(
                    rows, np.log10(counts + smoothing), len(block)
                ).astype(float),
                "word_shares": np.bincount(
                    rows, 1 / np.maximum(counts, 1), len(block)
                ).astype(float),
            }
        )

    document_col = F.struct("*").dropFields("text").alias("document")
    schema = blocks.docs.select(document_col, training_col).schema
    for name, data_type in (
        ("words", "long"),
        ("known", "long"),
        ("log_counts", "double"),
        ("word_shares", "double"),
    ):
        schema.add(name, data_type)
    totals_df = compute_exact_counts(blocks, get_weighted_words, training_col)
    stats_df = materialize(
        blocks.apply(compute_doc_stats, schema, totals_df, document_col, training_col)
    )

    # Each occurrence of a word contributes 1 / count, so word_shares sums to the number of distinct words.
    num_docs, num_words, word_shares = (
        stats_df.filter("training")
        .agg(F.count("*"), F.sum("words"), F.sum("word_shares"))
        .first()
    )
    num_tokens = num_docs + (num_words or 0)
    vocab_size = (num_docs > 0) + round(word_shares or 0)
    doc_length = F.col("words") + 1
    scores = {
        "n_tokens": doc_length,
        "n_known": F.col("known") + int(num_docs > 0),
        "train_tokens": F.lit(num_tokens).cast("long"),
        "base_score": F.col("log_counts")
        + math.log10(num_docs + smoothing)
        - doc_length * math.log10(num_tokens + smoothing * (vocab_size + 1)),
    }
    return unpack_document(stats_df, scores)


def _iter_highest_order_keys(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield the highest-order context key at each scored position, in small batches of texts."""
    for batch in iter_text_slices(texts, CACHED_BYTES):
        data, offsets = texts_to_bytes(pc.ascii_lower(batch), _END_MARKER)
        windows = to_uint64_windows(
            np.concatenate([np.frombuffer(_END_MARKER[1:], np.uint8), data])
        )
        is_scored = np.ones(len(data), bool)
        is_scored[offsets[1:, None] - np.arange(1, len(_END_MARKER))] = False
        yield _encode_context_keys(windows[: len(data)].copy())[is_scored]


def _encode_context_keys(windows: np.ndarray) -> np.ndarray:
    """Pack each eight-byte window into a key holding the highest order, its context and the last byte."""
    keys = windows >> (48 - 8 * CONTEXT_ORDERS[-1])
    keys &= (256 ** CONTEXT_ORDERS[-1] - 1) << 8
    keys |= windows >> 56
    keys |= CONTEXT_ORDERS[-1] << 56
    return keys


def _to_lower_order_keys(keys: np.ndarray, predictor: int) -> np.ndarray:
    """Convert the keys of ``predictor`` to the next lower context order."""
    lower_order, order = CONTEXT_ORDERS[predictor - 1 : predictor + 1]
    return (
        lower_order << 56
        | keys << (56 - 8 * order) >> (64 - 8 * lower_order) << 8
        | keys & 255
    )


def _count_training_keys(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return _count_context_keys(
        block["text"].filter(block["learnt"]),
        block["text"].filter(pc.invert(block["learnt"])),
    )


def _count_context_keys(
    texts: pa.Array, query_texts: pa.Array | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted context keys of all orders found in either input, and their counts in ``texts`` only."""
    keys, counts = count_keys(
        _iter_highest_order_keys(texts), texts.nbytes // _BYTES_PER_CONTEXT
    )
    if query_texts is not None:
        query_keys = distinct_keys(
            _iter_highest_order_keys(query_texts),
            query_texts.nbytes // _BYTES_PER_CONTEXT,
        )
        indices = keys.searchsorted(query_keys)
        is_new = np.append(keys, np.uint64(0))[indices] != query_keys
        keys = np.insert(keys, indices[is_new], query_keys[is_new])
        counts = np.insert(counts, indices[is_new], 0)
    counts_by_order = [(keys, counts)]
    for predictor in range(len(CONTEXT_ORDERS) - 1, 0, -1):
        keys, counts = counts_by_order[0]
        counts_by_order.insert(
            0, sum_by_key(_to_lower_order_keys(keys, predictor), counts)
        )
    keys, counts = zip(*counts_by_order, strict=True)
    return np.concatenate(keys), np.concatenate(counts)


def _get_lookup_keys(texts: pa.Array) -> np.ndarray:
    """Return the same keys as ``_count_context_keys``, without the cost of counting them."""
    return _add_lower_order_keys(
        distinct_keys(
            _iter_highest_order_keys(texts), texts.nbytes // _BYTES_PER_CONTEXT
        )
    )


def _add_lower_order_keys(highest_order_keys: np.ndarray) -> np.ndarray:
    keys = [highest_order_keys]
    for predictor in range(len(CONTEXT_ORDERS) - 1, 0, -1):
        keys.insert(0, distinct(_to_lower_order_keys(keys[0], predictor)))
    return np.concatenate(keys)


def _build_log_odds_table(
    keys: np.ndarray, log_odds_fn: Callable[[np.ndarray], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-order keys and every predictor's log-odds for each. Zeros back off to the next lower order."""
    split_points = keys.searchsorted(np.uint64(CONTEXT_ORDERS[1:]) << 56)
    keys_by_order = np.split(keys, split_points)
    log_odds = np.split(log_odds_fn(keys), split_points)
    table = np.repeat(log_odds[0][:, None], len(CONTEXT_ORDERS), axis=1)
    for predictor in range(1, len(CONTEXT_ORDERS)):
        table = table.take(
            keys_by_order[predictor - 1].searchsorted(
                _to_lower_order_keys(keys_by_order[predictor], predictor)
            ),
            axis=0,
        )
        current = log_odds[predictor].view(np.int8)
        backoff = table[:, predictor - 1].copy().view(np.int8)
        table[:, predictor] = (current + backoff * (current == 0)).view(np.uint64)
    return keys_by_order[-1], table


def _compute_code_lengths(
    texts: pa.Array, highest_order_keys: np.ndarray, table: np.ndarray
) -> np.ndarray:
    """Return the code length (negative log-likelihood) of each text in nats."""
    index = KeyIndex(highest_order_keys)
    return np.concatenate(
        [_score_text_batches(batch, index, table) for batch in iter_text_slices(texts)]
    )


def _score_text_batches(
    texts: pa.Array, index: KeyIndex, table: np.ndarray
) -> np.ndarray:
    """Score texts in batches of similar length. Each text has its own mixer, updated only while input remains."""
    key_indices = np.concatenate(
        [index.places(keys) for keys in _iter_highest_order_keys(texts)]
    )
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    starts = sizes_to_offsets(sizes)[:-1]
    rows = np.argsort(-sizes)
    code_lengths = np.zeros(len(texts))
    mixer_weights = np.tile(np.float32(INITIAL_WEIGHTS), (len(rows), 8, 1, 1))
    apm_weights = np.zeros((len(rows), 1, len(KNOTS)), np.float32)
    offset, chunk_size = 0, FIRST_CHUNK
    while len(rows := rows[sizes[rows] > offset]):
        chunk_starts = starts[rows, None] + offset
        remaining = sizes[rows, None] - offset
        batch = slice(0, 0)
        while batch.stop < len(rows):
            max_remaining = remaining[batch.stop, 0]
            positions = np.arange(min(chunk_size, max_remaining))
            batch = slice(
                batch.stop,
                min(batch.stop + _BYTES_PER_MIX // len(positions), len(rows)),
            )
            log_odds = _gather_log_odds(
                key_indices.take(chunk_starts[batch] + positions, mode="clip"), table
            )
            byte_losses = _mix_predictions(
                log_odds,
                mixer_weights[batch],
                apm_weights[batch],
                learn=max_remaining > chunk_size,
            )
            code_lengths[rows[batch]] += (
                byte_losses * (positions < remaining[batch])
            ).sum(axis=1, dtype=np.float64)
        offset = offset + chunk_size
        chunk_size = min(2 * chunk_size, LAST_CHUNK)
    return code_lengths


def _gather_log_odds(key_indices: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Return the log-odds of each observed bit, indexed by (text, bit, predictor, byte)."""
    log_odds = (
        table.take(key_indices, axis=0)
        .view(np.int8)
        .reshape(*key_indices.shape, len(CONTEXT_ORDERS), 8)
    )
    return np.ascontiguousarray(log_odds.transpose(0, 3, 2, 1))


def _mix_predictions(
    log_odds: np.ndarray,
    mixer_weights: np.ndarray,
    apm_weights: np.ndarray,
    learn: bool = True,
) -> np.ndarray:
    """Return the log loss of each byte in a chunk. If ``learn`` is set, update the weights in place after scoring."""
    inputs = log_odds.astype(np.float32)
    mixed = (mixer_weights @ inputs).reshape(len(inputs), 1, -1)
    knots = np.float32(KNOTS)[:, None] * UNITS_PER_NAT
    apm_inputs = np.clip(mixed, -knots, knots)
    mixed += apm_weights @ apm_inputs
    mixed /= -UNITS_PER_NAT
    if mixed.max() > _MAX_COST:
        np.minimum(mixed, _MAX_COST, out=mixed)
    inverse_probs = np.exp(mixed, out=mixed)
    inverse_probs += 1
    if learn:
        errors = np.reciprocal(inverse_probs)
        np.subtract(1, errors, out=errors)
        apm_weights += MAP_RATE * _step(errors, apm_inputs)
        mixer_weights += MIXER_RATE * _step(
            errors.reshape(len(inputs), 8, 1, -1), inputs
        )
    return (
        np.log(inverse_probs, out=inverse_probs).reshape(len(inputs), 8, -1).sum(axis=1)
    )


def _step(errors: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """Return a gradient step damped by a curvature bound, to avoid overshooting on confident mispredictions."""
    gradient = errors @ inputs.mT / UNITS_PER_NAT
    curvature = (errors @ np.square(inputs, out=inputs).mT).sum(
        axis=-1, keepdims=True
    ) / UNITS_PER_NAT**2
    return gradient / (curvature + _DAMPING)
