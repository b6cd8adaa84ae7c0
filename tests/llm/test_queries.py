"""Compare the built-in queries and the pipeline with brute-force references on the sample tables."""

import hashlib
import math
import random
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.compare import assert_matches_sql, assert_same_rows, rows_of
from tests.frames import create_df
from tests.llm import test_jaccard, test_pii, test_quality, test_search, test_substrings
from tests.llm.corpora import random_words, split_words
from tests.llm.test_language_model import reference_unigram_scores
from tests.llm.test_mixing import reference_targets
from tests.llm.test_packing import assert_gapless, reference_chunks
from tillhouse.llm import queries, recipe
from tillhouse.session import materialize
from tillhouse.statements import build_standalone_sql


def table(data_dir, name, *columns):
    return rows_of(pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns)))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.fixture(scope="module")
def texts(medium_dir):
    return table(medium_dir, "documents", "doc_id", "text")


@pytest.mark.parametrize("report", [queries.nearest_vectors, queries.repeated_passages])
def test_query_matches_sql(spark, small_dir, report):
    assert_matches_sql(
        report(spark, small_dir), small_dir, build_standalone_sql(report.__name__)
    )


def test_nearest_vectors(spark, medium_dir):
    vectors = table(medium_dir, "embeddings", "vec_id", "embedding")
    rows = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in vectors
    ]
    expected = test_search.brute_force(
        [row for row in rows if row[0] % 50 == 0], rows, 5
    )
    assert_same_rows(queries.nearest_vectors(spark, medium_dir), expected)


def test_repeated_passages(spark, medium_dir, texts):
    expected = [
        (key, *counts, sha256(" ".join(words)))
        for key, words, *counts in test_substrings.brute_force(texts, 20)
    ]
    assert_same_rows(queries.repeated_passages(spark, medium_dir), expected)


def test_personal_data(spark, medium_dir, texts):
    def summarize_spans(spans):
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in test_pii.REFERENCE_FORMATS
        ]
        return *counts, sha256(",".join(":".join(map(str, span)) for span in spans))

    expected = [
        (doc_id, *summarize_spans(test_pii.brute_force(text))) for doc_id, text in texts
    ]
    assert_same_rows(queries.personal_data(spark, medium_dir).drop("spans"), expected)


def test_packed_pieces(spark, medium_dir, texts):
    packed = rows_of(queries.packed_pieces(spark, medium_dir))
    expected = [
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in reference_chunks(texts, "word_bpe_49k.json", 2048)
    ]
    assert [row[:5] for row in packed] == expected
    assert (
        assert_gapless([(*row[5:], row[3]) for row in packed], 2048)
        <= 1.01 * sum(row[3] for row in packed) / 2048
    )


def test_quality_verdicts(spark, medium_dir, texts):
    def summarize_metrics(words, chars, symbols, _, duplicate_lines, repeated_words):
        return (
            words,
            chars,
            symbols,
            duplicate_lines,
            repeated_words,
            words < 50 or 2 * repeated_words > words,
        )

    actual = rows_of(queries.quality_verdicts(spark, medium_dir))
    assert [row[:7] for row in actual] == [
        (key, *summarize_metrics(*test_quality.brute_force(text)))
        for key, text in texts
    ]
    outcomes = Counter(row[6:8] for row in actual)
    assert (
        not outcomes[True, True]
        and outcomes[False, False] < 0.1 * outcomes[False, True]
    )


def test_source_mix(spark, medium_dir):
    sizes, sampled, targets = Counter(), Counter(), {}
    for source, text in table(medium_dir, "documents", "source", "text"):
        sizes[source] += len(split_words(text))
    for row in queries.source_mix(spark, medium_dir).collect():
        sampled[row.source] += row.taken
        targets[row.source] = row.target
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted(sizes))}
    assert targets == pytest.approx(
        reference_targets(sizes, weights, 1.5)
    ) and sampled == pytest.approx(targets, abs=16)


def test_similar_lines(spark, medium_dir, texts):
    results = queries.similar_lines(spark, medium_dir).collect()
    lines = [
        line for row in results for line in row.text.split("\n") if split_words(line)
    ]
    assert len(results) == len(texts)
    assert (
        len(lines)
        == len(set(lines))
        == sum(row.n_lines - row.n_removed for row in results)
    )


def test_language_model_scores(spark, medium_dir, texts):
    scored = rows_of(queries.language_model_scores(spark, medium_dir))
    assert_same_rows(
        [(row[0], *row[2:6]) for row in scored],
        reference_unigram_scores(texts, lambda key: assign_fold(key, 10)),
    )
    assert all(
        held_out == (assign_fold(doc_id, 10) == 0) for doc_id, held_out, *_ in scored
    )
    held_out = sorted(row[-1] for row in scored if row[1])
    assert held_out[len(held_out) // 2] < 2.6


def test_toxicity_scores(spark, medium_dir):
    labels = dict(table(medium_dir, "labels", "doc_id", "toxic"))
    scored = queries.toxicity_scores(spark, medium_dir).collect()
    assert all(
        row.held_out == (assign_fold(row.doc_id, 4) == 2)
        and row.predicted == (row.score >= 0.3)
        for row in scored
    )
    confusion = Counter(
        (labels.get(row.doc_id), row.predicted) for row in scored if row.held_out
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[1, 0] + confusion[0, 1])
        > 0.75
    )


def test_held_out_labels_and_texts_do_not_leak_into_training(
    spark, small_dir, tmp_path
):
    def score_original_and_modified(query, target_table, column, replacement):
        data_dir = str(tmp_path / target_table)
        for name in ("documents", "labels"):
            df = recipe.read_table(spark, small_dir, name)
            (
                df.withColumn(column, replacement) if name == target_table else df
            ).write.parquet(f"{data_dir}/{name}.parquet")
        results = (
            query(spark, path).filter("NOT held_out") for path in (small_dir, data_dir)
        )
        return [result.select("doc_id", "score") for result in results]

    flipped_label = F.when(recipe.label_is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    assert_same_rows(
        *score_original_and_modified(
            queries.toxicity_scores, "labels", "toxic", flipped_label
        )
    )
    reversed_text = F.when(recipe.in_fold(0, 10), F.reverse("text")).otherwise(
        F.col("text")
    )
    assert_same_rows(
        *score_original_and_modified(
            queries.language_model_scores, "documents", "text", reversed_text
        )
    )


def test_near_duplicate_components(spark, small_dir):
    shingle_sets = {
        key: test_jaccard.shingles(text, 4)
        for key, text in table(small_dir, "documents", "doc_id", "text")
    }
    assert rows_of(
        queries.near_duplicate_components(spark, small_dir)
    ) == test_jaccard.components(shingle_sets, 85)


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    rng, data_dir = random.Random(23), str(tmp_path)
    texts = {doc_id: " ".join(random_words(rng, 200)) for doc_id in range(60)}
    # Add synthetic toxic texts, an exact duplicate, a duplicate with different line breaks, and a duplicate line.
    texts |= {
        doc_id: " ".join(random_words(rng, 99) + ["idiot", "moron", "scum", "loser"])
        for doc_id in range(100, 110)
    }
    texts |= {
        200: texts[1],
        201: texts[2].replace(" ", "\n", 1).replace(" ", "\n", 1),
        202: f"new line\n{texts[3]}",
    }
    rows = [
        (doc_id, text, "en", f"src{doc_id % 3}", len(text))
        for doc_id, text in texts.items()
    ]
    docs = create_df(
        spark,
        "doc_id long, text string, lang string, source string, n_chars long",
        rows,
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    create_df(spark, "doc_id long, toxic int", []).write.parquet(
        f"{data_dir}/labels.parquet"
    )

    results = [docs]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        results.append(materialize(stage(spark, results[-1], data_dir)))
        assert results[-1].dtypes == docs.dtypes
    _, non_toxic, line_deduped, doc_deduped, mixed = map(rows_of, results)
    retained_ids = [
        [row[0] for row in stage_rows]
        for stage_rows in (non_toxic, line_deduped, doc_deduped)
    ]
    assert retained_ids == [
        [*range(60), 200, 201, 202],
        [*range(60), 201, 202],
        [*range(60), 202],
    ]
    assert doc_deduped[-1] == (202, "new line", "en", "src1", 8)
    assert sum(len(split_words(row[1])) for row in mixed) == pytest.approx(
        1.5 * (60 * 200 + 2), abs=32
    )
    chunks = reference_chunks([row[:2] for row in mixed], "word_bpe_49k.json", 2048)
    packed = corpus_pipeline.run(spark, data_dir).drop("sequence_id", "offset")
    assert_same_rows(
        packed, [(*metadata, zlib.crc32(ids)) for *metadata, ids in chunks]
    )
