import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    create_corpus,
    numbered,
    random_words,
    split_words,
)
from tillhouse.llm import contexts, counting, language_model, queries
from tillhouse.llm.language_model import ContextMixer, compute_unigram_scores


def reference_unigram_scores(rows, is_training):
    tokenized_docs = [
        (doc_id, [*split_words(ascii_lower(text)), None]) for doc_id, text in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if is_training(doc_id)
        for token in tokens
    )
    total = counts.total()
    for doc_id, tokens in tokenized_docs:
        score = sum(
            math.log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for token in tokens
        )
        yield doc_id, len(tokens), sum(
            token in counts for token in tokens
        ), total, score


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(14)
    return create_corpus(
        spark, numbered(" ".join(random_words(rng, 200, 300)) for _ in range(200))
    )


@pytest.fixture(scope="module")
def model(training):
    return ContextMixer(training)


@pytest.fixture(scope="module")
def odds_of(training):
    counts = language_model._count_context_keys(training.toArrow()["text"])
    return lambda keys: contexts.log_odds(keys, *counts)


def choices(text):
    """Yield ``(contexts, bit)`` for each bit of the text, with one context per model order."""
    data = b"\xff" * 6 + (text or "").encode().lower() + b"\xff"
    for pos in range(6, len(data)):
        bits = f"{data[pos]:08b}"
        for bit_pos, bit in enumerate(bits):
            yield [
                (data[pos - order : pos], bits[:bit_pos])
                for order in language_model.CONTEXT_ORDERS
            ], int(bit)


def reference_score(counts, text):
    """Compute the expected score. Only valid for texts that end before the mixer's first weight update."""
    score = 0
    for bit_contexts, bit in choices(text):
        mixed_log_odds = log_odds = 0
        for context, weight in zip(
            bit_contexts, language_model.INITIAL_WEIGHTS, strict=True
        ):
            n_same = counts[context, bit]
            n_opposite = counts[context, 1 - bit]
            if n_same + n_opposite >= 3:
                log_odds = (
                    max(
                        -127,
                        min(
                            127,
                            round(12 * math.log((n_same + 0.2) / (n_opposite + 0.2))),
                        ),
                    )
                    or log_odds
                )
            mixed_log_odds += weight * log_odds / 12
        score -= math.log10(1 + math.exp(-mixed_log_odds))
    return score


def score_texts(spark, model, texts, column="bits_per_byte"):
    return [
        value
        for _, value in rows_of(
            model.score(create_corpus(spark, enumerate(texts))).select("doc_id", column)
        )
    ]


@pytest.mark.parametrize("modulus", [1, 3])
def test_unigram_scores_match_brute_force(spark, modulus):
    rng = random.Random(15)
    rows = numbered(
        [" ".join(random_words(rng, rng.randrange(50), 900)).title() for _ in range(90)]
        + EDGE_CASE_TEXTS
    )
    rows += rows[:5]
    scored_df = compute_unigram_scores(
        create_corpus(spark, rows), F.col("doc_id") % modulus != 0, block_bytes=8000
    )
    assert_same_rows(
        scored_df, reference_unigram_scores(rows, lambda doc_id: doc_id % modulus)
    )


@pytest.mark.parametrize(
    ("settings", "fan_in"), [({}, counting.FAN_IN), ({"block_bytes": 8000}, 3)]
)
def test_context_counts_do_not_collide(spark, monkeypatch, settings, fan_in):
    monkeypatch.setattr(counting, "FAN_IN", fan_in)
    rng = random.Random(19)
    # Use synthetic text of random letters so that nearly every high-order context is unique.
    texts = ["".join(rng.choices("abcdefGHIJ é", k=80)) for _ in range(240)]
    train_texts = texts[:200] * 3
    eval_texts = [*texts[180:], "", None, "\0\0\0\0\0\0a"]
    counts = Counter(
        (context, bit)
        for text in train_texts
        for bit_contexts, bit in choices(text)
        for context in bit_contexts
    )
    actual = score_texts(
        spark,
        ContextMixer(create_corpus(spark, enumerate(train_texts)), **settings),
        eval_texts,
        "score",
    )
    assert actual == pytest.approx(
        [reference_score(counts, text) for text in eval_texts], rel=1e-5
    )


def test_rows_with_duplicate_ids_are_scored_separately(spark, tmp_path):
    docs = create_corpus(
        spark, [(1, "ba ke"), (1, "ba ke"), (1, "li mo nu"), (1, None)]
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    actual = sorted(
        (row.n_tokens, row.score)
        for row in queries.language_model_scores(spark, str(tmp_path)).collect()
    )
    assert [n_tokens for n_tokens, _ in actual] == [1, 3, 3, 4] and len(
        {score for _, score in actual}
    ) == 3


def test_bits_per_byte_is_near_entropy_for_held_out_text_and_much_higher_for_noise(
    spark, model
):
    rng = random.Random(16)
    text = " ".join(random_words(rng, 3000, 300))
    entropy = 3000 * math.log2(300) / len(text.encode())
    held_out, upper_case, shuffled = score_texts(
        spark, model, [text, text.replace("b", "B"), "".join(rng.sample(text, 3000))]
    )
    assert entropy <= held_out == upper_case < 1.15 * entropy and shuffled > 3 * entropy


def test_mixer_adapts_to_out_of_distribution_document(spark, model):
    noise = "".join(random.Random(17).choices("bakelimonu ", k=20_000))
    prefix_bits_per_byte, full_bits_per_byte = score_texts(
        spark, model, [noise[:128], noise]
    )
    assert full_bits_per_byte < 0.6 * prefix_bits_per_byte


def test_next_byte_probabilities_sum_to_one(odds_of):
    data = np.array([[*b"keli bamo ke", byte] for byte in range(256)], np.uint8)
    histories = np.ascontiguousarray(data[:, -8:]).view("<u8")
    weights = np.tile(
        np.random.default_rng(18).random((8, 1, 4), np.float32), (256, 1, 1, 1)
    )
    knot_weights = np.full((256, 1, len(language_model.KNOTS)), 0.2, np.float32)
    keys = language_model._encode_context_keys(histories)
    max_order_keys, table = language_model._build_log_odds_table(
        language_model._add_lower_order_keys(keys.ravel()), odds_of
    )
    code_lengths = language_model._mix_predictions(
        language_model._gather_log_odds(max_order_keys.searchsorted(keys), table),
        weights,
        knot_weights,
    )
    assert np.exp(-code_lengths).sum() == pytest.approx(1, abs=1e-5)


def test_score_is_independent_of_batching_and_partitioning(spark, training, odds_of):
    texts = [
        " ".join(random_words(random.Random(size), size, 300))
        for size in range(0, 900, 30)
    ] + EDGE_CASE_TEXTS
    single_row_batches = [pa.array([text], pa.string()) for text in texts]
    tables = [
        language_model._build_log_odds_table(
            language_model._get_lookup_keys(batch), odds_of
        )
        for batch in single_row_batches
    ]
    single_row_scores = [
        -language_model._compute_code_lengths(batch, *table)[0]
        for batch, table in zip(single_row_batches, tables, strict=True)
    ]
    batched_scores = score_texts(
        spark, ContextMixer(training.repartition(5)), texts, "score"
    )
    assert (
        batched_scores
        == pytest.approx(np.array(single_row_scores) / math.log(10), rel=1e-5)
        and max(batched_scores) < 0
    )


def test_untrained_model_scores_eight_bits_per_byte(spark):
    assert score_texts(
        spark, ContextMixer(create_corpus(spark, [])), ["abc", "", None]
    ) == pytest.approx([8, 8, 8])


def test_distinct_keys_and_key_index_handle_hash_collisions():
    keys = np.random.default_rng(4).integers(1, 30_000, 100_000).astype(np.uint64) << 24
    unique_keys = contexts.distinct_keys(np.array_split(keys, 50), expected=100)
    assert np.array_equal(unique_keys, np.unique(keys))
    assert np.array_equal(
        contexts.KeyIndex(unique_keys).places(keys), unique_keys.searchsorted(keys)
    )


def test_count_keys_handles_hash_collisions():
    keys = np.random.default_rng(5).integers(1, 3000, 100_000).astype(np.uint64) << 24
    key_counts = contexts.count_keys(np.array_split(keys, 50), expected=1000)
    assert np.array_equal(key_counts, np.unique(keys, return_counts=True))


@pytest.mark.parametrize(
    ("modulus", "fan_in"), [(1, counting.FAN_IN), (3, counting.FAN_IN), (3, 3)]
)
def test_training_filter_matches_prefiltered_scores_and_reuses_context_lookup(
    spark, monkeypatch, modulus, fan_in
):
    rng = random.Random(20)
    rows = list(
        enumerate(
            [" ".join(random_words(rng, rng.randrange(400), 300)) for _ in range(60)]
            + EDGE_CASE_TEXTS
        )
    )
    docs = create_corpus(spark, rows + rows[:5])
    is_training = F.when(F.col("doc_id") != 7, F.col("doc_id") % modulus != 0)
    expected = rows_of(
        ContextMixer(docs.filter(is_training)).score(docs).select("doc_id", "score")
    )
    monkeypatch.setattr(counting, "FAN_IN", fan_in)
    model = ContextMixer(docs, only=is_training, block_bytes=8000)
    assert_same_rows(model.score(docs.select("*")).select("doc_id", "score"), expected)
    monkeypatch.setattr(
        contexts.ContextCounts,
        "ask",
        lambda *_: pytest.fail("The contexts were listed again."),
    )
    assert_same_rows(model.score(docs).select("doc_id", "score"), expected)


def test_mixer_updates_weights_after_every_chunk_except_the_last(odds_of, monkeypatch):
    calls, original_step = [], language_model._step
    monkeypatch.setattr(
        language_model, "_step", lambda *args: calls.append(1) or original_step(*args)
    )
    for size, expected in [
        (language_model.FIRST_CHUNK - 1, 0),
        (language_model.FIRST_CHUNK, 2),
    ]:
        text = pa.array(["a" * size])
        language_model._compute_code_lengths(
            text,
            *language_model._build_log_odds_table(
                language_model._get_lookup_keys(text), odds_of
            ),
        )
        assert len(calls) == expected
