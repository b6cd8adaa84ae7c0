"""Tokenize documents and split the token ids into pieces of bounded length."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tillhouse.llm.corpus import normalize_documents, cache_per_worker
from tillhouse.llm.words import (
    WordSpans,
    expand_ranges,
    sizes_to_offsets,
    iter_text_slices,
    to_binary,
)

REMEMBERED_BYTES = 64 << 20
WORDS_PER_CALL = 4096
WORDS_PER_TEXT = 64
_SEPARATOR = "^"


def get_tokenizer_path(name: str) -> Path:
    """Return the path of a vocabulary file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return Path(os.environ["TOKENIZER_DIR"], name)


def tokenize_documents(
    docs: DataFrame,
    tokenizer_path: Path | str,
    max_length: int = 2048,
    end_id: int = 0,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split the result into pieces of at most ``max_length`` tokens.

    ``tokenizer_path`` is a ``tokenizers`` file, needed only on the driver. Set ``by_word`` if the tokenizer drops
    whitespace and never merges across it. Each distinct word is then encoded only once, which is several times faster.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (little-endian uint32 values).
    A null or empty text produces only ``end_id``, and duplicate rows are tokenized separately. See the ``corpus``
    module for the handling of ids, other columns and empty input.
    """
    get_encoder = cache_per_worker(
        docs.sparkSession, _CachingEncoder, Path(tokenizer_path).read_text("utf-8")
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = get_encoder().word_by_word if by_word else get_encoder().text_by_text
        for batch in batches:
            row_offset = 0
            for texts in iter_text_slices(batch["text"], 4 << 20):
                ids, bounds = encode(texts)
                sizes = np.diff(bounds) + 1
                rows, pieces = expand_ranges(
                    np.zeros_like(sizes), -(-sizes // max_length)
                )
                lengths = np.minimum(sizes[rows] - pieces * max_length, max_length)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(row_offset + rows),
                        "piece": pieces.astype(np.int32),
                        "start": pieces * max_length,
                        "length": lengths,
                        "ids": to_binary(
                            np.insert(ids, bounds[1:], end_id),
                            sizes_to_offsets(lengths),
                        ),
                    }
                )
                row_offset += len(texts)

    texts = normalize_documents(docs).selectExpr(
        "doc_id", "make_valid_utf8(coalesce(text, '')) AS text"
    )
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


class _CachingEncoder:
    """A tokenizer wrapper that caches token ids per word."""

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def _encode(self, texts: pa.Array, words_per_text: int = 1) -> pa.Array:
        batch_size = WORDS_PER_CALL // words_per_text
        batches = (
            texts[start : start + batch_size].to_pylist()
            for start in range(0, len(texts), batch_size)
        )
        encoded = (
            self._tokenizer.encode_batch_fast(text_batch, add_special_tokens=False)
            for text_batch in batches
        )
        id_chunks = [
            pa.array([encoding.ids for encoding in batch], self._ids.type)
            for batch in encoded
        ]
        return pa.chunked_array(id_chunks, self._ids.type).combine_chunks()

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in separator-delimited groups, since per-text overhead costs as much as encoding a word.

        A group falls back to encoding each word individually if the separator id does not appear exactly once per
        word, for example when a word contains the separator.
        """
        separator_ids = self._tokenizer.encode(_SEPARATOR, add_special_tokens=False).ids
        if (
            len(separator_ids) != 1
            or not len(words)
            or self._tokenizer.truncation
            or self._tokenizer.padding
        ):
            return self._encode(words)
        bounds = np.append(np.arange(0, len(words), WORDS_PER_TEXT), len(words))
        delimited = pc.binary_join_element_wise(words, _SEPARATOR, " ")
        groups = self._encode(
            pc.binary_join(pa.ListArray.from_arrays(bounds, delimited), " "),
            WORDS_PER_TEXT,
        )
        group_indices = groups.value_parent_indices().to_numpy()[
            groups.flatten().to_numpy() == separator_ids[0]
        ]
        is_splittable = np.bincount(group_indices, minlength=len(groups)) == np.diff(
            bounds
        )
        ids = groups.filter(is_splittable).flatten().to_numpy()
        ends = np.flatnonzero(ids == separator_ids[0])
        batched_ids = pa.ListArray.from_arrays(
            np.append(0, ends - np.arange(len(ends))), np.delete(ids, ends)
        )
        needs_fallback = np.repeat(~is_splittable, np.diff(bounds))
        order = (
            np.where(
                needs_fallback,
                len(batched_ids) + np.cumsum(needs_fallback),
                np.cumsum(~needs_fallback),
            )
            - 1
        )
        return pa.concat_arrays(
            [batched_ids, self._encode(words.filter(needs_fallback))]
        ).take(order)

    def text_by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and each text's offset into them."""
        ids = self._encode(texts)
        return ids.flatten().to_numpy(), sizes_to_offsets(
            ids.value_lengths().to_numpy()
        )

    def word_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = WordSpans(texts)
        dict_encoded = words.take(np.arange(len(words.starts))).dictionary_encode()
        cache_indices = self._entries(dict_encoded.dictionary)
        ids = self._ids.take(cache_indices).take(dict_encoded.indices)
        return (
            ids.flatten().to_numpy(),
            sizes_to_offsets(ids.value_lengths().to_numpy())[words.bounds],
        )

    def _entries(self, distinct_words: pa.Array) -> np.ndarray:
        """Return each word's cache index, encoding and adding cache misses.

        When the cache is full, evict the newer half, which tends to hold the rarer words.
        """
        while self._words.nbytes + self._ids.nbytes > REMEMBERED_BYTES:
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._ids) // 2],
            )
        input_indices = pc.index_in(self._words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        ).to_numpy()
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        ids = pa.concat_arrays(
            [self._ids, self._encode_words(new_words.cast(pa.string()))]
        )
        self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return cache_indices
