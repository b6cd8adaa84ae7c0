"""Mix sources to target weights by allocating fixed-size word blocks with the Webster/Sainte-Lague method."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.corpus import normalize_documents, unpack_document
from tillhouse.llm.words import WORD_PATTERN
from tillhouse.operators.joins import attach
from tillhouse.session import materialize

SHARDS_PER_DISTRICT = 4096


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_repeats: int = 2,
    block_words: int = 16,
    shard_words: int = 1_000_000,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words to sample from each document for a mix of ``volume`` times the corpus word count.

    ``weights`` maps each ``source`` to a ``weight``. The word budget is split by weight, with each source capped at
    ``max_repeats`` times its size and any excess redistributed. Blocks of ``block_words`` are allocated to sources
    according to these targets, then to each source's shards of about ``shard_words``. Each shard orders its documents
    pseudo-randomly by ``seed`` and takes its quota of blocks, wrapping around at the end. At most one document per
    shard is truncated, each source is within about one block per shard of its target, and the result is deterministic.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``shard`` and ``taken`` (sampled words,
    including repeats) for each row. Null is treated as a regular source. Null texts and sources without a positive
    weight are not sampled. Duplicate rows are counted separately. See the ``corpus`` module for the handling of ids,
    other columns and empty input.
    """
    doc_sizes = materialize(
        normalize_documents(docs).select(
            "doc_id", _source(), _count_words().alias("size")
        )
    )
    positive_weights = (
        weights.filter("weight > 0")
        .groupBy(_source())
        .agg(F.max("weight").cast("double").alias("weight"))
    )
    sources = attach(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
        positive_weights,
        ["source"],
        "left",
    )
    targets = _compute_capped_targets(
        sources.fillna({"weight": 0.0}), volume, max_repeats
    )
    total_blocks = F.round(F.sum("target").over(Window.partitionBy()) / block_words)
    sources = materialize(
        apportion(targets, "target", total_blocks, "source").withColumnRenamed(
            "seats", "blocks"
        )
    )

    shard_count = F.greatest(F.ceil(F.col("source_size") / shard_words), F.lit(1))
    sharded_docs = attach(doc_sizes, sources, ["source"]).withColumn(
        "shard", F.pmod(F.xxhash64("doc_id"), shard_count)
    )
    shards = sharded_docs.groupBy("source", "shard", "blocks").agg(
        F.sum("size").alias("shard_size")
    )
    quotas = _allocate_shard_quotas(materialize(shards))

    sampling_window = Window.partitionBy("source", "shard").orderBy(
        F.xxhash64(F.lit(seed), "doc_id"), "doc_id", "size"
    )
    docs_with_quotas = attach(sharded_docs, quotas, ["source", "shard"]).withColumns(
        {
            "before": F.sum("size").over(
                sampling_window.rowsBetween(Window.unboundedPreceding, 0)
            )
            - F.col("size"),
            "quota": F.least(
                F.col("seats") * block_words, F.col("shard_size") * max_repeats
            ),
        }
    )
    taken_sql = "if(size = 0, 0, size * (quota DIV shard_size) + least(size, greatest(quota % shard_size - before, 0)))"
    return docs_with_quotas.selectExpr(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "shard",
        f"{taken_sql} AS taken",
    )


def apply_mix_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Emit each document once per full repeat in ``plan``, plus a prefix for any remainder, keeping its id."""
    allocations = plan.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("source", "size", "taken"))).alias("takes")
    )
    joined = (
        normalize_documents(docs)
        .select("doc_id", _source(), F.struct("*").alias("document"))
        .join(allocations, "doc_id")
    )
    size_tiebreaker = F.when(F.size("takes") > 1, _count_words("document.text"))
    duplicate_rank = F.row_number().over(
        Window.partitionBy("doc_id").orderBy("source", size_tiebreaker, "document.text")
    )
    sampled = joined.select(
        "document", F.element_at("takes", duplicate_rank).alias("take")
    ).filter("take.taken > 0")
    repeats = sampled.select(
        "*", F.explode(F.expr("sequence(take.taken, 1, -take.size)")).alias("left")
    )
    truncated_text = F.regexp_substr(
        "document.text", F.format_string(r"^(?:\s*+\S++){%d}+", "left")
    )
    text = F.when(F.col("left") < F.col("take.size"), truncated_text).otherwise(
        F.col("document.text")
    )
    return unpack_document(repeats, {"text": text})


def apportion(
    df: DataFrame,
    weight_col: str,
    total_seats: Column,
    name: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a ``seats`` column that splits ``total_seats`` among the rows of each ``within`` group by weight.

    Uses the Webster/Sainte-Lague method: seats go to the highest quotients weight / 1, weight / 3, weight / 5, etc.
    Ties are broken by ascending ``name``. With n rows, each allocation is bounded by the row's proportional shares of
    ``total_seats`` - n and ``total_seats`` + n. Only the quotients between these bounds are ranked, so the cost does
    not grow with the number of seats.
    """
    group_window = Window.partitionBy(*within)
    share = F.coalesce(
        F.try_divide(F.col(weight_col), F.sum(weight_col).over(group_window)),
        F.lit(0.0),
    )
    group_size = F.count("*").over(group_window)
    with_bounds = df.select(
        "*",
        F.floor(share * F.greatest(total_seats - group_size, F.lit(0))).alias("_sure"),
        F.ceil(share * (total_seats + group_size)).alias("_most"),
        total_seats.alias("_seats"),
    ).withColumn("_open", F.col("_seats") - F.sum("_sure").over(group_window))
    candidates = with_bounds.withColumn(
        "_held", F.explode(F.sequence("_sure", "_most"))
    )
    quotient = F.col(weight_col) / (2 * F.col("_held") + 1)
    rank = F.row_number().over(
        group_window.orderBy(quotient.desc(), F.asc_nulls_last(name))
    )
    ranked = candidates.withColumn("_won", (rank <= F.col("_open")) & (quotient > 0))
    return ranked.groupBy(*df.columns).agg(
        (F.max("_sure") + F.count_if("_won")).alias("seats")
    )


def _allocate_shard_quotas(shards: DataFrame) -> DataFrame:
    """Allocate ``blocks`` to shard groups (districts), then to shards, so no task ranks all shards of a source."""
    shards = shards.withColumn("district", F.expr(f"shard DIV {SHARDS_PER_DISTRICT}"))
    districts = shards.groupBy("source", "district", "blocks").agg(
        F.sum("shard_size").alias("district_size")
    )
    district_quotas = apportion(
        districts, "district_size", F.col("blocks"), "district", within=["source"]
    )
    group_cols = ["source", "district"]
    shards = attach(
        shards.drop("blocks"),
        district_quotas.select(*group_cols, F.col("seats").alias("blocks")),
        group_cols,
    )
    return apportion(shards, "shard_size", F.col("blocks"), "shard", group_cols).drop(
        "district", "blocks"
    )


def _compute_capped_targets(
    sources: DataFrame, volume: float, max_repeats: int
) -> DataFrame:
    """Split the word budget by weighted water-filling, capping each source at ``max_repeats`` times its size."""
    cap = F.col("source_size") * max_repeats
    global_window = Window.partitionBy()
    saturation_order = global_window.orderBy(
        F.try_divide(cap, F.col("weight")).asc_nulls_last(), "source"
    )
    cumulative_window = saturation_order.rowsBetween(Window.unboundedPreceding, 0)
    remaining_words = volume * F.sum("source_size").over(global_window) - (
        F.sum(cap).over(cumulative_window) - cap
    )
    remaining_weight = (
        F.sum("weight").over(global_window)
        - F.sum("weight").over(cumulative_window)
        + F.col("weight")
    )
    levels = sources.withColumn(
        "level",
        F.when(F.col("weight") > 0, remaining_words / remaining_weight).otherwise(0.0),
    )
    target = F.least(
        cap.cast("double"), F.max("level").over(global_window) * F.col("weight")
    )
    return levels.select("source", "source_size", target.alias("target"))


def _source() -> Column:
    return F.col("source").cast("string").alias("source")


def _count_words(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
