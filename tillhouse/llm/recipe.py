"""Production settings shared by the standalone queries and the corpus pipeline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.llm.mixing import plan_mix
from tillhouse.llm.packing import pack_pieces
from tillhouse.llm.tokens import tokenize_documents, get_tokenizer_path
from tillhouse.llm.toxicity import ToxicityModel, fit_toxicity
from tillhouse.sources.extracts import extract_path

TOXICITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = [3, 1, 2]
SEQUENCE_TOKENS = 2048
TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(extract_path(folder, name))


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a row belongs to the given fold, based on the CRC32 of its ``doc_id``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == fold


def label_is_held_out() -> Column:
    return in_fold(2, 4)


def train_toxicity_model(docs: DataFrame, folder: str) -> ToxicityModel:
    """Train on ``docs`` and the folder's ``labels`` table, excluding labels held out for evaluation."""
    return fit_toxicity(
        docs,
        read_table(docs.sparkSession, folder, "labels").filter(~label_is_held_out()),
    )


def plan_standard_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix of 150% of the corpus, capped at two epochs. Assign ``SOURCE_WEIGHTS`` round-robin by source name."""
    weight_index = (
        F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    ) % len(SOURCE_WEIGHTS)
    weights = (
        docs.select("source")
        .distinct()
        .withColumn("weight", F.lit(SOURCE_WEIGHTS)[weight_index])
    )
    return plan_mix(docs, weights, volume=1.5, max_repeats=2)


def build_packing_layout(docs: DataFrame) -> DataFrame:
    """Tokenize and pack the documents, returning each piece's position and a checksum of its token ids."""
    pieces = tokenize_documents(
        docs, get_tokenizer_path(TOKENIZER), SEQUENCE_TOKENS, end_id=0, by_word=True
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )
