import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of
from tests.frames import create_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_corpus,
    numbered,
    random_words,
    split_words,
)
from tillhouse.llm.quality import (
    QUALITY_METRICS,
    STRONGEST_PRIOR,
    fit_beta_prior,
    evaluate_quality,
)


def brute_force(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines),
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(9)
    parts = ["a", "b", "é😀", "#", "<>", "x" * 40, *"    \n\n\r\t"]
    rows = (
        numbered(
            ["".join(rng.choices(parts, k=rng.randrange(90))) for _ in range(300)]
            + EDGE_CASE_TEXTS
        )
        * 2
    )
    metrics_df = evaluate_quality(create_corpus(spark, rows), F.lit("host")).select(
        "doc_id", *QUALITY_METRICS
    )
    assert rows_of(metrics_df) == sorted(
        (doc_id, *brute_force(text)) for doc_id, text in rows
    )


def test_drops_valid_pages_from_spam_hosts_but_not_low_volume_hosts(spark):
    valid_text = " ".join(random_words(random.Random(10), 80))
    counts = {f"site{i}.example": (40 - i % 9, i % 9) for i in range(30)}
    counts |= {"spam.example": (10, 90), "tiny.example": (1, 2), None: (1, 50)}
    pages = [
        (host, text)
        for host, (passed, failed) in counts.items()
        for text in [valid_text] * passed + ["too short"] * failed
    ]
    rows = [
        (doc_id, text, host and f"https://{host}/{doc_id}")
        for doc_id, (host, text) in enumerate(pages)
    ]
    docs = create_df(spark, "doc_id long, text string, url string", rows)
    quality_df = evaluate_quality(docs, F.try_parse_url("url", F.lit("HOST")))
    kept_by_host = dict(rows_of(quality_df.groupBy("host").agg(F.count_if("kept"))))
    assert kept_by_host == {
        host: 0 if host == "spam.example" else passed
        for host, (passed, _) in counts.items()
    }
    assert rows_of(quality_df.select("failed_rules").distinct()) == [
        ([],),
        (["too_short"],),
    ]


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(11)
    doc_counts = rng.integers(1, 60, 20_000)
    hosts = zip(
        doc_counts.tolist(),
        rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts))).tolist(),
        strict=True,
    )
    assert fit_beta_prior(
        create_df(spark, "documents long, failures long", hosts)
    ) == pytest.approx((0.2, 10), rel=0.1)


@pytest.mark.parametrize(
    ("hosts", "mean"),
    [([], 0), ([(9, 9)], 1), ([(1, 0), (1, 1)], 0.5), ([(8, 2), (4, 1)], 0.25)],
)
def test_fit_beta_prior_returns_max_strength_without_overdispersion(spark, hosts, mean):
    assert fit_beta_prior(create_df(spark, "documents long, failures long", hosts)) == (
        mean,
        STRONGEST_PRIOR,
    )
