import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_corpus,
    apply_random_edits,
    numbered,
    random_words,
    split_words,
)
from tillhouse.llm import counting
from tillhouse.llm.corpus import CorpusBlocks
from tillhouse.llm.counting import (
    estimate_counts,
    compute_exact_counts,
    look_up_counts,
    plan_shuffle_stages,
)
from tillhouse.llm.lines import remove_similar_lines
from tillhouse.llm.substrings import remove_repeated_passages
from tillhouse.llm.words import WordSpans, iter_text_slices

texts = st.lists(
    st.none()
    | st.text("ab \n\t\x00é😀", max_size=60)
    | st.text("ab", min_size=7, max_size=40)
)


@settings(max_examples=300)
@given(texts)
def test_word_spans_match_regex_split_and_hash_without_collisions(input_texts):
    words = WordSpans(pa.array(["skipped", *input_texts], pa.string())[1:])
    expected = [word.encode() for text in input_texts for word in split_words(text)]
    assert words.take(np.arange(len(expected))).to_pylist() == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in input_texts]
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )


@settings(max_examples=100)
@given(texts)
def test_slicing_keeps_texts_intact(input_texts):
    assert [
        text.as_py()
        for batch in iter_text_slices(pa.array(input_texts, pa.string()), 20)
        for text in batch
    ] == input_texts


@pytest.mark.parametrize("fan_in", [counting.FAN_IN, 3])
def test_merged_sketches_never_underestimate_and_are_mostly_exact(
    spark, monkeypatch, fan_in
):
    monkeypatch.setattr(counting, "FAN_IN", fan_in)
    rng = random.Random(2)
    rows = numbered(" ".join(["hot", *random_words(rng, 100)]) for _ in range(100))
    blocks = CorpusBlocks(create_corpus(spark, rows), block_bytes=5000)

    def get_word_estimates(block, responses):
        words = WordSpans(block["text"])
        counts = look_up_counts(words.hashes(), responses).astype(np.int64)
        return pa.table({"word": words.take(np.arange(len(counts))), "count": counts})

    responses = estimate_counts(blocks, lambda block: WordSpans(block["text"]).hashes())
    estimates = rows_of(
        blocks.apply(
            get_word_estimates, "word binary, count long", responses
        ).distinct()
    )
    true_counts = Counter(
        word.encode() for _, text in rows for word in split_words(text)
    )
    errors = [count - true_counts[word] for word, count in estimates]
    senders_per_shard = [
        count for _, count in responses.groupBy("shard").count().collect()
    ]
    assert len(senders_per_shard) > 5 and max(senders_per_shard) <= fan_in
    assert (
        len(errors) == len(true_counts)
        and min(errors) == 0
        and np.mean(np.array(errors) > 0) < 0.02
    )


def test_multi_stage_shuffle_preserves_exact_counts(spark, monkeypatch):
    monkeypatch.setattr(counting, "FAN_IN", 6)
    rng, weight = random.Random(26), 2**33 + 1
    rows = numbered(
        [
            *(" ".join(["hot", *random_words(rng, 50, 300)]) for _ in range(60)),
            *EDGE_CASE_TEXTS,
        ]
    )
    blocks = CorpusBlocks(create_corpus(spark, rows), block_bytes=3000)

    def get_weighted_keys(block):
        keys = WordSpans(block["text"]).hashes()
        return keys, np.full(len(keys), weight)

    def get_word_counts(block, responses):
        words = WordSpans(block["text"])
        counts = look_up_counts(words.hashes(), responses, exact=True).astype(np.int64)
        return pa.table({"word": words.take(np.arange(len(counts))), "count": counts})

    counts = rows_of(
        blocks.apply(
            get_word_counts,
            "word binary, count long",
            compute_exact_counts(blocks, get_weighted_keys),
        ).distinct()
    )
    true_counts = Counter(
        word.encode() for _, text in rows for word in split_words(text)
    )
    assert sorted(counts) == sorted(
        (word, count * weight) for word, count in true_counts.items()
    )


@pytest.mark.parametrize("block_count", [1, 7, 8192, 8193, 25_000_000, 8192**2 + 1])
def test_key_in_every_block_is_routed_to_one_shard_with_bounded_fan_in(block_count):
    key = np.array([0xFEDCBA9876543210], np.uint64)
    senders = {
        *range(min(block_count, 20_000)),
        *range(max(block_count - 20_000, 0), block_count),
    }
    for stage in plan_shuffle_stages(block_count):
        senders = Counter(int(stage.receivers(sender, key)[0]) for sender in senders)
        assert (
            max(senders.values()) <= counting.FAN_IN and stage.cuts <= counting.FAN_IN
        )
    assert len(senders) == 1


@pytest.mark.parametrize("shorten", [remove_repeated_passages, remove_similar_lines])
def test_multi_stage_shuffle_matches_single_stage(spark, monkeypatch, shorten):
    rng = random.Random(27)
    lines = [random_words(rng, 30) for _ in range(40)]
    input_texts = [
        "\n".join(
            " ".join(apply_random_edits(rng, line, 1)) for line in rng.sample(lines, 3)
        )
        for _ in range(50)
    ]
    docs = create_corpus(spark, numbered([*input_texts, *EDGE_CASE_TEXTS]))
    single_stage_df = shorten(docs, block_bytes=8000)
    monkeypatch.setattr(counting, "FAN_IN", 4)
    assert rows_of(shorten(docs, block_bytes=8000)) == rows_of(single_stage_df)
    assert single_stage_df.filter("n_removed > 0").count() > 3


def test_lookup_rejects_counts_for_mismatched_keys():
    with pytest.raises(ValueError, match="changed between two passes"):
        look_up_counts(np.arange(3), pa.table({"shard": [0], "counts": [bytes(8)]}))


def test_lookup_distinguishes_keys_that_differ_only_in_low_bits():
    keys = np.array([2**63 + 1, 3, 2**63, 1, 3, 2], np.uint64)
    responses = pa.table(
        {"shard": [0], "counts": [np.arange(1, 6, dtype=np.uint32).tobytes()]}
    )
    assert look_up_counts(keys, responses).tolist() == [5, 3, 4, 1, 3, 2]
