"""Utilities that the text operators use to distribute a corpus across Spark tasks.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Unless an operator documents otherwise:

- null text is treated as empty, and rows with a null ``doc_id`` are dropped;
- rows with the same id are separate documents, ordered by text;
- other columns are never read, and are overwritten if their name matches an output column;
- an empty corpus produces an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.words import iter_text_slices

T = TypeVar("T")

BLOCK_BYTES = 4 << 20
_ROW_BYTES = 64
_ROW_ORDER = [("doc_id", "ascending"), ("text", "ascending")]


def normalize_documents(docs: DataFrame) -> DataFrame:
    """Drop rows with a null id, and cast ``doc_id`` and ``text`` to the types that tasks expect."""
    casts = {
        "doc_id": F.col("doc_id").cast("long"),
        "text": F.col("text").cast("string"),
    }
    return docs.where(F.isnotnull("doc_id")).withColumns(casts)


def map_text_batches(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Return a column that applies ``func`` to ``text`` in batches of a few megabytes, without a shuffle."""

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(batch) for batch in iter_text_slices(texts)])

    return F.arrow_udf(apply_in_batches, return_type)("text")


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., T], *args: object
) -> Callable[[], T]:
    """Broadcast plain, bounded-size ``args``. Return a getter that caches ``factory(*args)`` per Python worker."""
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> T:
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(*broadcast.value["arguments"])
            del broadcast.value["arguments"]
        return broadcast.value["built"]

    return get_or_create


def unpack_document(df: DataFrame, fields: Mapping[str, Column]) -> DataFrame:
    """Set ``fields`` on the ``document`` struct and flatten it. The struct isolates caller columns from internal ones."""
    document = F.col("document")
    for name, value in fields.items():
        document = document.withField(name, value)
    return df.select(document.alias("document")).select("document.*")


class CorpusBlocks:
    """A corpus hash-partitioned by id into blocks of about ``block_bytes``.

    A block has the same rows in the same order across passes and retries, regardless of input partitioning,
    so a later pass can identify a word or line by its position in the block alone. Duplicates and sources
    are distributed evenly, since neither affects block assignment.
    """

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES):
        self.docs = normalize_documents(docs)
        total_bytes = self.docs.agg(
            F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + _ROW_BYTES)
        ).first()[0]
        self.count = max(1, math.ceil((total_bytes or 0) / block_bytes))
        self.block = F.pmod(F.xxhash64("doc_id"), F.lit(self.count)).alias("block")

    def apply(
        self,
        func: Callable[..., pa.Table],
        schema: StructType | str,
        side_df: DataFrame | None = None,
        *extra_cols: Column,
    ) -> DataFrame:
        """Apply ``func`` to each block. If ``side_df`` is given, also pass its rows cogrouped by ``block``."""
        arrow_schema = to_arrow_schema(
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )

        def process_block(block: pa.Table, *side_inputs: pa.Table) -> pa.Table:
            return (
                func(block.sort_by(_ROW_ORDER), *side_inputs)
                .select(arrow_schema.names)
                .cast(arrow_schema)
            )

        grouped = self.docs.select(self.block, "doc_id", "text", *extra_cols).groupBy(
            "block"
        )
        if side_df is None:
            return grouped.applyInArrow(lambda block: process_block(block), schema)
        return grouped.cogroup(side_df.groupBy("block")).applyInArrow(
            lambda block, side_input: process_block(block, side_input), schema
        )

    def rewrite(
        self,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
        side_df: DataFrame,
    ) -> DataFrame:
        """Return the documents with all their columns, plus those that ``func`` computes for each row of a block."""
        document = F.struct("*").withField("text", F.lit("")).alias("document")
        output_schema = StructType.fromDDL(schema)
        rewritten_df = self.apply(
            lambda block, side_input: func(block, side_input).append_column(
                "document", block["document"]
            ),
            StructType([*output_schema, *self.docs.select(document).schema]),
            side_df,
            document,
        )
        return unpack_document(
            rewritten_df, {name: F.col(name) for name in output_schema.names}
        )
