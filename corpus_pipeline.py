"""Turn raw documents into packed training sequences. Each stage's output is materialized before the next reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import recipe
from tillhouse.llm.corpus import unpack_document
from tillhouse.llm.jaccard import drop_near_duplicates
from tillhouse.llm.lines import remove_similar_lines
from tillhouse.llm.mixing import apply_mix_plan
from tillhouse.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a weakly supervised classifier flags as toxic. Null and empty texts are kept."""
    return recipe.train_toxicity_model(docs, sf_dir).keep_clean(
        docs, recipe.TOXICITY_THRESHOLD
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents whose lines are all removed.

    Documents that had no words to begin with are kept; null text becomes an empty string.
    """
    nested_df = docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("document")
    )
    deduped_df = remove_similar_lines(nested_df).filter(
        "n_removed < n_lines OR n_lines = 0"
    )
    return _recompute_char_counts(unpack_document(deduped_df, {"text": F.col("text")}))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    Documents with no words are always kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share.

    Repeated documents keep their id. Documents with no words are dropped.
    """
    return _recompute_char_counts(apply_mix_plan(docs, recipe.plan_standard_mix(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of every row, including repeated documents, into sequences."""
    return recipe.build_packing_layout(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", dedup_lines),
    ("ngram_jaccard_join", dedup_documents),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Every stage returns empty output for empty input."""
    docs = recipe.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))
