"""Toxicity model tests. Toxic texts are synthetic: random syllables mixed with insults or an invented word stem."""

import random

import numpy as np
import pytest

from tests.compare import rows_of
from tests.frames import create_df
from tests.llm.corpora import EDGE_CASE_TEXTS, create_corpus, random_words
from tillhouse.llm.label_model import NO, UNLABELLED, YES, LabelModel, fit_logistic
from tillhouse.llm.toxicity import fit_toxicity

LABEL_SCHEMA = "doc_id long, toxic int"
ENGLISH_INSULTS = ["Idiot!", "moron", "scum,", "pathetic", "bastard"]
FOREIGN_INSULTS = [
    f"grrx{suffix}" for suffix in ("a", "en", "ös", "ung", "ito", "esque", "ard", "ul")
]


def generate_labeled_rows(num_rows, lexicons):
    """Yield (doc_id, text, label) rows. Every seventh row is toxic, and a few non-toxic rows contain one insult."""
    rng = random.Random(19)
    for doc_id in range(num_rows):
        words = random_words(rng, rng.randrange(20, 400))
        is_toxic = doc_id % 7 == 0
        for insult in rng.choices(
            rng.choice(lexicons),
            k=3 + len(words) // 60 if is_toxic else doc_id % 40 == 1,
        ):
            words.insert(rng.randrange(len(words)), insult)
        yield doc_id, " ".join(words), int(is_toxic)


def count_misclassified(model, docs, rows):
    scores = dict(rows_of(model.score(docs).select("doc_id", "score")))
    return sum((scores[doc_id] >= 0.3) != label for doc_id, _, label in rows)


def test_trains_from_seed_lexicons_without_labels(spark):
    rows = list(generate_labeled_rows(600, [ENGLISH_INSULTS]))
    docs = create_corpus(spark, [row[:2] for row in rows])
    assert count_misclassified(
        fit_toxicity(docs, create_df(spark, LABEL_SCHEMA, [])), docs, rows
    ) <= 0.03 * len(rows)


def test_learns_new_language_from_labels_without_bias_from_duplicates(spark):
    rows = list(generate_labeled_rows(1200, [ENGLISH_INSULTS, FOREIGN_INSULTS]))
    duplicates = [(2000 + i, f"{rows[7][1]} {i}", 1) for i in range(500)]
    docs = create_corpus(spark, [row[:2] for row in rows + duplicates])
    labels = [(doc_id, label) for doc_id, _, label in rows[:500] + duplicates] + [
        (700, None),
        (None, 1),
        (0, 0),
        (-5, 1),
    ]
    model = fit_toxicity(
        docs, create_df(spark, LABEL_SCHEMA, labels), max_training_rows=1000
    )
    assert count_misclassified(model, docs, rows[500:]) <= 0.01 * 700

    text_with_toxic_suffix = " ".join(
        random_words(random.Random(20), 20_000) + FOREIGN_INSULTS
    )
    clean_df = model.keep_clean(
        create_corpus(spark, enumerate([*EDGE_CASE_TEXTS, text_with_toxic_suffix])), 0.3
    )
    assert [text for _, text in rows_of(clean_df)] == EDGE_CASE_TEXTS


def test_model_trained_on_empty_corpus_keeps_non_toxic_text(spark):
    model = fit_toxicity(create_corpus(spark, []), create_df(spark, LABEL_SCHEMA, []))
    assert (
        model.keep_clean(
            create_corpus(spark, [(1, "good morning"), (2, None)]), 0.3
        ).count()
        == 2
    )


def test_label_model_estimates_accuracies_and_downweights_correlated_votes():
    rng = np.random.default_rng(21)
    y_true = rng.random(40_000) < 0.3
    accuracies = np.array([0.9, 0.85, 0.8, 0.65])
    votes = np.where(
        (rng.random((len(y_true), 4)) < accuracies) == y_true[:, None], YES, NO
    )[:, [0, 1, 2, 3, 3, 3]]
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(patterns, counts, np.full(len(counts), UNLABELLED))
    assert set(model.parents[4:]) <= {3, 4, 5}
    assert model.prior[1] == pytest.approx(0.3, abs=0.05)
    assert model.chances[0, 1, YES, YES] == pytest.approx(0.9, abs=0.06)
    assert (
        np.mean((model.posterior(votes) > 0.5) == y_true)
        > 0.92
        > np.mean(((votes == YES).sum(1) > 3) == y_true)
    )


def test_logistic_regression_recovers_weights_from_soft_labels():
    features = np.random.default_rng(22).normal(size=(5000, 3))
    assert fit_logistic(
        features, 1 / (1 + np.exp(-features @ [2, -1, 0]))
    ) == pytest.approx([2, -1, 0], abs=0.01)
