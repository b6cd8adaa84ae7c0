"""Rule-based quality filtering at the document and host level."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import map_text_batches, normalize_documents
from tillhouse.llm.words import RollingHasher, WordSpans, hash_spans, mix64
from tillhouse.operators.joins import attach
from tillhouse.session import materialize

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

# Failure conditions, as SQL predicates over a document's metrics.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "repeated_lines": "100 * n_dup_lines > 60 * n_lines",
    "symbols": "100 * n_symbols > 25 * n_words",
    "word_length": "word_chars NOT BETWEEN 2 * n_words AND 20 * n_words",
}

# Lower and upper bounds on the prior's effective sample size, in documents.
WEAKEST_PRIOR, STRONGEST_PRIOR = 2.0, 1000.0


def evaluate_quality(
    docs: DataFrame,
    host: Column | str = "source",
    rules: Mapping[str, str] = RULES,
    min_pass_ratio: float = 0.5,
) -> DataFrame:
    """Evaluate each document against ``rules``, and each host by the fraction of its documents that fail any rule.

    The failure rate is shrunk towards a beta prior fitted to all hosts, so a small host is not rejected for a few
    bad pages. A host is rejected if its smoothed pass rate is below ``min_pass_ratio`` times the prior pass rate.
    For web pages, pass ``F.try_parse_url("url", F.lit("HOST"))`` as the host.

    Returns ``doc_id``, ``host``, the metrics, ``failed_rules``, ``host_failure_rate``, ``host_rejected`` and ``kept``
    (true if both the document and its host pass) for each row. The metrics count words, code points in words,
    ``SYMBOLS``, non-blank lines, duplicate non-blank lines, and words in trigrams that repeat within the text.

    Null text has all-zero metrics and fails as too short. A document without a host is evaluated by the rules alone.
    Duplicate rows are counted separately. See the ``corpus`` module for the handling of ids, other columns and
    empty input.
    """
    host = F.col(host) if isinstance(host, str) else host
    metrics = map_text_batches(
        _compute_text_metrics, ", ".join(f"{name} long" for name in QUALITY_METRICS)
    )
    failures = F.array(
        *(F.when(F.expr(rule), name) for name, rule in rules.items())
    ).cast("array<string>")
    evaluated_docs = materialize(
        normalize_documents(docs)
        .select("doc_id", host.cast("string").alias("host"), metrics.alias("measures"))
        .select("doc_id", "host", "measures.*")
        .withColumn("failed_rules", F.array_compact(failures))
    )
    host_stats = (
        evaluated_docs.filter(F.isnotnull("host"))
        .groupBy("host")
        .agg(
            F.count("*").alias("documents"),
            F.count_if(F.size("failed_rules") > 0).alias("failures"),
        )
    )
    prior_mean, prior_strength = fit_beta_prior(host_stats)
    smoothed_rate = (F.col("failures") + prior_mean * prior_strength) / (
        F.col("documents") + prior_strength
    )
    with_host_rates = attach(
        evaluated_docs,
        host_stats.select("host", smoothed_rate.alias("host_failure_rate")),
        ["host"],
        "left",
    )
    is_rejected = F.coalesce(
        1 - F.col("host_failure_rate") < min_pass_ratio * (1 - prior_mean), F.lit(False)
    )
    return with_host_rates.withColumns(
        {
            "host_rejected": is_rejected,
            "kept": ~is_rejected & (F.size("failed_rules") == 0),
        }
    )


def fit_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Fit a beta-binomial model to per-host ``documents`` and ``failures`` using the method of moments.

    Returns the prior's mean and strength (alpha + beta). Hosts are weighted equally, so one very large host cannot
    dominate the prior. The variance is corrected for the sampling noise of small hosts.
    """
    failure_rate = F.col("failures") / F.col("documents")
    mean, variance, mean_inverse_size = host_stats.agg(
        F.avg(failure_rate), F.var_pop(failure_rate), F.avg(1 / F.col("documents"))
    ).first()
    excess_variance = (
        variance - mean_inverse_size * mean * (1 - mean)
        if variance and mean_inverse_size < 1
        else 0
    )
    if excess_variance <= 0:
        return mean or 0.0, STRONGEST_PRIOR
    strength = mean * (1 - mean) * (1 - mean_inverse_size) / excess_variance - 1
    return mean, min(max(strength, WEAKEST_PRIOR), STRONGEST_PRIOR)


def _compute_text_metrics(texts: pa.Array) -> pa.Array:
    words = WordSpans(texts)

    def count_bytes_per_text(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), words.offsets))

    offsets, bounds = words.lines()
    lines = np.flatnonzero(np.diff(bounds))
    line_rows = np.searchsorted(words.offsets, offsets[lines], "right") - 1
    line_keys = hash_spans(words.data, offsets[lines], offsets[lines + 1]) + mix64(
        line_rows
    )
    n_lines = np.bincount(line_rows, minlength=len(texts))
    n_distinct_lines = np.bincount(
        line_rows[np.unique(line_keys, return_index=True)[1]], minlength=len(texts)
    )

    window_rows, window_starts = words.windows(REPEAT_WINDOW)
    window_keys = RollingHasher(words).of(
        window_starts, window_starts + REPEAT_WINDOW
    ) + mix64(window_rows)
    _, inverse, counts = np.unique(window_keys, return_inverse=True, return_counts=True)

    continuation_bytes = count_bytes_per_text(words.data >> 6 == 2)
    columns = [
        words.counts,
        words.sum_by_text(words.ends - words.starts) - continuation_bytes,
        count_bytes_per_text(np.isin(np.arange(256), list(SYMBOLS))[words.data]),
        n_lines,
        n_lines - n_distinct_lines,
        words.sum_by_text(
            words.covered(window_starts[counts[inverse] > 1], REPEAT_WINDOW)
        ),
    ]
    return pa.StructArray.from_arrays(columns, QUALITY_METRICS)
