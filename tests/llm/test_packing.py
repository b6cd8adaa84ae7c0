import random
from collections import defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import rows_of
from tests.frames import create_df
from tests.llm.corpora import EDGE_CASE_TEXTS, create_corpus, numbered, random_words
from tillhouse.llm import tokens
from tillhouse.llm.packing import fill_bins, pack_pieces, assemble_sequences
from tillhouse.llm.tokens import tokenize_documents, get_tokenizer_path


def assert_gapless(placements, capacity):
    """Assert that (sequence, offset, length) rows are contiguous and within capacity. Return the sequence count."""
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    assert max(end_offsets.values(), default=0) <= capacity
    return len(end_offsets)


def reference_chunks(rows, tokenizer_name, capacity):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(tokenizer_name)))
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for start in range(0, len(token_ids), capacity):
            chunk = token_ids[start : start + capacity]
            yield doc_id, start // capacity, start, len(chunk), np.array(
                chunk, "<u4"
            ).tobytes()


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    separators = [*" \n\t\x0b\x85 '.,1Σİ", "'s", "<|endoftext|>", "́", "<", "̸"]
    texts = [
        "".join(
            word + rng.choice(separators)
            for word in random_words(rng, rng.randrange(60))
        )
        for _ in range(150)
    ]
    return numbered(
        [
            *texts,
            *EDGE_CASE_TEXTS,
            "a " * 63,
            "a " * 64,
            "".join(rng.choices(separators, k=2000)),
        ]
    )


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_chunks_match_full_text_tokenization(
    spark, rows, name, by_word, monkeypatch, session_settings
):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 5000)
    with session_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}):
        chunks = tokenize_documents(
            create_corpus(spark, rows).coalesce(2),
            get_tokenizer_path(name),
            64,
            by_word=by_word,
        )
        assert rows_of(chunks) == sorted(reference_chunks(rows, name, 64))


def test_sequences_are_densely_packed_and_preserve_all_chunks(spark, rows):
    chunks = tokenize_documents(
        create_corpus(spark, rows + rows[:9]),
        get_tokenizer_path("word_bpe_49k.json"),
        64,
        by_word=True,
    )
    packed = pack_pieces(chunks, 64, shard_pieces=300)
    num_sequences = assert_gapless(
        rows_of(packed.select("sequence_id", "offset", "length")), 64
    )
    packed_rows = packed.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_rows
    )
    assert (
        len(packed_rows) == chunks.count()
        and num_sequences <= 1.02 * sum(row.length for row in packed_rows) / 64
    )


def test_fill_bins_pairs_large_items_and_uses_best_fit_for_small_items():
    assert fill_bins([70, 60, 50, 45, 38, 30, 4, 2], 100) == [
        *((0, 0), (1, 0), (2, 0), (2, 50), (1, 60)),
        *((0, 70), (2, 95), (1, 98)),
    ]


@settings(max_examples=300)
@given(st.lists(st.integers(0, 30), max_size=12))
def test_fill_bins_respects_capacity_and_packs_large_items_optimally(lengths):
    @cache
    def min_bins(items):
        remainders = [
            items[1:i] + items[i + 1 :]
            for i in range(1, len(items))
            if items[0] + items[i] <= 30
        ]
        return 1 + min(map(min_bins, [items[1:], *remainders])) if items else 0

    lengths.sort(reverse=True)
    placements = [
        (*position, length)
        for position, length in zip(fill_bins(lengths, 30), lengths, strict=True)
    ]
    assert_gapless(placements, 30)
    large_items = tuple(length for length in lengths if length > 10)
    assert len({bin_id for bin_id, _, length in placements if length > 10}) == min_bins(
        large_items
    )


def test_oversized_chunk_raises_error(spark):
    with pytest.raises(Exception, match="lengths must be from 0 to 8"):
        pack_pieces(
            create_df(spark, "doc_id long, piece int, length long", [(1, 0, 9)]), 8
        )


def test_encoder_batches_uncached_words_without_changing_token_ids(monkeypatch):
    tokenizer_json = get_tokenizer_path("word_bpe_49k.json").read_text("utf-8")
    encoder = tokens._CachingEncoder(tokenizer_json)
    batch_sizes = []
    encode = encoder._encode
    monkeypatch.setattr(
        encoder,
        "_encode",
        lambda texts, *args: batch_sizes.append(len(texts)) or encode(texts, *args),
    )
    words = [f"Word{i}," for i in range(2000)]
    text = " ".join([*words[:700], "^", "x^2", "\x85", *words[700:]])
    token_ids, _ = encoder.word_by_word(pa.array([text]))
    assert (
        token_ids.tolist()
        == Tokenizer.from_str(tokenizer_json).encode(text, add_special_tokens=False).ids
    )
    assert sum(batch_sizes) < 200
