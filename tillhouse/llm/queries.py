"""Text operator queries with production settings. Each takes a SparkSession and a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import recipe
from tillhouse.llm.jaccard import JaccardJoin
from tillhouse.llm.language_model import ContextMixer, compute_unigram_scores
from tillhouse.llm.lines import remove_similar_lines
from tillhouse.llm.pii import DISCOVERED_KIND, FORMAT_PATTERNS, find_personal_data
from tillhouse.llm.quality import evaluate_quality
from tillhouse.llm.search import quantize_vector, top_inner_products
from tillhouse.llm.substrings import remove_repeated_passages
from tillhouse.session import materialize


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five neighbours by inner product for every 50th embedding, quantized to steps of 1/256."""
    embeddings = recipe.read_table(spark, folder, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize_vector("embedding", 256).alias("vector")
    )
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in previously seen 20-word passages and hash the remaining words."""
    deduplicated = remove_repeated_passages(
        _read_document_texts(spark, folder), window=20
    )
    normalized_text = F.trim(F.regexp_replace("text", r"\s{2,}|[\x09-\x0D]", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the counts and a digest of the fixed formats of personal data, and all spans found."""

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    counts = [
        F.expr(f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}")
        for kind in FORMAT_PATTERNS
    ]
    format_spans = F.filter("spans", lambda span: span.kind != DISCOVERED_KIND)
    return find_personal_data(_read_document_texts(spark, folder)).select(
        "doc_id",
        *counts,
        F.sha2(serialize_spans(format_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece when packed into 2,048-token sequences."""
    return recipe.build_packing_layout(_read_document_texts(spark, folder))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, failed rules, source-level result and whether it is kept."""
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit(["too_short", "repeated_phrases"])
    ).alias("base_failed")
    return evaluate_quality(
        recipe.read_table(spark, folder, "documents"), host="source"
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            base_failed,
            "kept",
        ),
        F.array_join("failed_rules", ",").alias("failed_rules"),
        *("host", "host_failure_rate", "host_rejected"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document for the standard mix."""
    plan = recipe.plan_standard_mix(recipe.read_table(spark, folder, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "shard"
    )


def similar_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines within one word edit of an earlier line from each document."""
    return remove_similar_lines(_read_document_texts(spark, folder)).select(
        "doc_id", "n_lines", "n_removed", "text"
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's log probability by word frequencies and by context mixing, learnt from nine tenths of them."""
    docs = _read_document_texts(spark, folder).withColumns(
        {"held_out": recipe.in_fold(0, 10), "digest": F.xxhash64("text")}
    )
    join_keys = ["doc_id", "digest"]
    scored = (
        ContextMixer(docs, only=~F.col("held_out"))
        .score(docs)
        .select(*join_keys, "score", "bits_per_byte")
    )
    mixer_scores = materialize(scored.dropDuplicates(join_keys))
    combined_scores = compute_unigram_scores(docs, ~F.col("held_out")).join(
        mixer_scores, join_keys
    )
    return combined_scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability from a model trained with 25% of the labels held out."""
    docs = _read_document_texts(spark, folder)
    scored = recipe.train_toxicity_model(docs, folder).score(docs)
    predicted = (F.col("score") >= recipe.TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        recipe.label_is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component, linking pairs with Jaccard similarity >= 0.85 on 4-word shingles."""
    return JaccardJoin(
        _read_document_texts(spark, folder), shingle_words=4, threshold=0.85
    ).components()


def _read_document_texts(spark: SparkSession, folder: str) -> DataFrame:
    return recipe.read_table(spark, folder, "documents").select("doc_id", "text")
