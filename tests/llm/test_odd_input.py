"""Edge-case input tests for all text operators and pipeline stages."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.compare import assert_same_rows
from tests.frames import create_df
from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns
from tillhouse.llm import recipe
from tillhouse.llm.jaccard import JaccardJoin
from tillhouse.llm.language_model import ContextMixer, compute_unigram_scores
from tillhouse.llm.lines import remove_similar_lines
from tillhouse.llm.pii import find_personal_data
from tillhouse.llm.quality import evaluate_quality
from tillhouse.llm.substrings import remove_repeated_passages
from tillhouse.session import run_in_parallel

SCHEMA = "doc_id int, text string, lang string, source string, n_chars long"
ROWS = [
    (doc_id, text, None, [None, "web"][doc_id % 2], None)
    for doc_id, text in enumerate(EDGE_CASE_TEXTS)
]
ROWS += [ROWS[3], ROWS[3], (3, "another text under the same id", "en", "web", -1)]
NULL_ID_ROWS = [(None, "no id", "en", "web", 5), (None,) * 5]

OPERATORS = {
    "passages": lambda docs, data_dir: remove_repeated_passages(docs),
    "personal data": lambda docs, data_dir: find_personal_data(docs, iterations=1),
    "quality": lambda docs, data_dir: evaluate_quality(docs),
    "mix": lambda docs, data_dir: recipe.plan_standard_mix(docs),
    "lines": lambda docs, data_dir: remove_similar_lines(docs),
    "context mixing": lambda docs, data_dir: ContextMixer(docs).score(docs),
    "unigrams": lambda docs, data_dir: compute_unigram_scores(
        docs, F.col("source") == "web"
    ),
    "toxicity": lambda docs, data_dir: recipe.train_toxicity_model(
        docs, data_dir
    ).score(docs),
    "components": lambda docs, data_dir: JaccardJoin(docs).components(),
}


def check_edge_case_inputs(spark, transform):
    """Assert that null IDs and conflicting columns have no effect and that empty input gives empty output.

    Return the baseline result.
    """
    input_dfs = [
        create_df(spark, SCHEMA, rows) for rows in (ROWS, ROWS + NULL_ID_ROWS, [])
    ]
    input_dfs[1] = with_conflicting_columns(input_dfs[1])
    baseline, dirty, empty = run_in_parallel(
        spark, [lambda docs=docs: transform(docs).toArrow() for docs in input_dfs]
    )
    assert_same_rows(dirty.select(baseline.column_names), baseline)
    assert all(
        set(column.to_pylist()) == {"mine"}
        for column in dirty.drop_columns(baseline.column_names).columns
    )
    assert empty.num_rows == 0 and empty.column_names == baseline.column_names
    return baseline


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_every_row_with_non_null_id(spark, small_dir, name):
    result = check_edge_case_inputs(
        spark, lambda docs: OPERATORS[name](docs, small_dir)
    )
    assert sorted(result["doc_id"].to_pylist()) == sorted(row[0] for row in ROWS)


@pytest.mark.parametrize(
    ("name", "gone"),
    [
        ("toxicity", []),
        ("line_dedup", [5]),
        ("ngram_jaccard_join", [4, 5]),
        ("source_mixing", [0, 1, 2]),
        ("best_fit_packing", []),
    ],
)
def test_stage_drops_only_expected_documents(spark, small_dir, name, gone):
    result = check_edge_case_inputs(
        spark, lambda docs: dict(corpus_pipeline.STAGES)[name](spark, docs, small_dir)
    )
    assert sorted({row[0] for row in ROWS} - set(result["doc_id"].to_pylist())) == gone


@pytest.mark.parametrize("rewrite", [remove_repeated_passages, remove_similar_lines])
def test_preserves_arbitrary_column_types_and_invalid_utf8(spark, rewrite):
    exprs = [
        "timestamp'2024-03-01 10:00:00'",
        "timestamp_ntz'2024-03-01 10:00:00'",
        "map('a', array(1.5))",
        "NULL",
    ]
    exprs += ["named_struct('day', date'2024-03-01', 'raw', X'00')", "INTERVAL 1 DAY"]
    columns = [f"{expr} AS other_{i}" for i, expr in enumerate(exprs)]
    docs = spark.range(1).selectExpr(
        "id AS doc_id", "string(X'61FF2062') AS text", *columns
    )
    before, after = (
        df.select(docs.columns).withColumn("text", F.hex("text"))
        for df in (docs, rewrite(docs))
    )
    assert after.dtypes == before.dtypes and after.collect() == before.collect()
