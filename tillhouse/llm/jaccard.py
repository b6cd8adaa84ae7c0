"""Exact Jaccard similarity join on word shingles, using a size-aware split into light and heavy sets.

Shingles are sorted by ascending frequency. Two similar sets then share at least two shingles in their *prefixes*,
which reduces the search to an overlap join (Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical
Guarantees", 2018). Small (light) sets are joined on the two-element subsets of their prefixes, large (heavy) sets scan
posting lists, and the size boundary is chosen to minimize cost. Every candidate pair is verified on the full sets.

A document's set holds the 64-bit hashes of its word n-grams of length ``shingle_words``, after ASCII lowercasing. A
shorter text yields one shingle. A null text, or one without words, has an empty set and matches nothing. Repeated rows
are treated like any other duplicate. See ``corpus`` for missing ids, other columns and empty input.
"""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.corpus import BLOCK_BYTES, CorpusBlocks, normalize_documents
from tillhouse.llm.counting import estimate_counts, look_up_counts
from tillhouse.llm.words import (
    RollingHasher,
    WordSpans,
    expand_ranges,
    sizes_to_offsets,
)
from tillhouse.operators.graph import connected_components
from tillhouse.operators.joins import attach
from tillhouse.session import materialize

LIST_SLICE = 512
# Shuffling a row costs about as much as scanning this many postings in a join.
ROW_COST = 8
# Sets above this size or prefix length always scan posting lists: even counting their subsets would be too expensive.
LARGEST_BOUNDARY, LONGEST_LIGHT_PREFIX = 1024, 32
BITMAP_WORDS = 4


class JaccardJoin:
    """Self-join that matches documents with a Jaccard similarity of at least ``threshold``.

    Shingle sets are materialized once, and identical sets are deduplicated with the smallest id as representative.
    ``boundary`` overrides the maximum size of a light set; it affects performance, never the result.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = 5,
        threshold: float = 0.8,
        boundary: int | None = None,
        block_bytes: int = BLOCK_BYTES,
    ):
        if not 0.5 < threshold <= 1:
            raise ValueError("The threshold must be above 0.5 and at most 1.")
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self._sets = materialize(
            _build_shingle_sets(
                CorpusBlocks(docs, block_bytes), shingle_words, self._threshold
            )
        )
        self._linkable = self._sets.filter("n_shared > 0")
        representatives = self._linkable.groupBy("digest").agg(
            F.min("doc_id").alias("representative")
        )
        self._classes = materialize(
            attach(self._linkable.drop("shared"), representatives, ["digest"])
        )
        self._prefixes = self._classes.filter("doc_id = representative").withColumn(
            "component", F.col("doc_id")
        )
        self.boundary = (
            _choose_size_boundary(self._prefixes, self._threshold)
            if boundary is None
            else boundary
        )

    def membership(self) -> DataFrame:
        """Return each document's ``doc_id``, ``n_shingles`` and ``representative``."""
        duplicates = self._classes.filter("doc_id != representative").select(
            "doc_id", "digest", "representative"
        )
        members = self._sets.join(duplicates.distinct(), ["doc_id", "digest"], "left")
        return members.selectExpr(
            "doc_id",
            "size AS n_shingles",
            "coalesce(representative, doc_id) AS representative",
        )

    def pairs(self) -> DataFrame:
        """Return all matching pairs of representatives: ``doc_id``, the larger ``other_id``, and ``similarity``."""
        candidates = self._across_components(self._index(self._prefixes))
        return self._verified(candidates).select("doc_id", "other_id", "similarity")

    def components(self) -> DataFrame:
        """Return each document's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its component.

        The index is joined in two passes to avoid generating every pair in a cluster of near-duplicates. The first
        compares each set only with the leaders of its posting lists. The second compares sets not yet connected.
        """
        leader_edges = self._verified(self._with_leaders(self._index(self._prefixes)))
        initial_components = connected_components(
            leader_edges.select("doc_id", "other_id")
        )
        labelled_prefixes = materialize(
            _relabel_components(self._prefixes, initial_components)
        )
        cross_edges = self._verified(
            self._across_components(self._index(labelled_prefixes))
        )
        merged_components = connected_components(
            cross_edges.select("component", "other_component")
        )
        members = self.membership().withColumnRenamed("representative", "component")
        return _relabel_components(
            _relabel_components(members, initial_components), merged_components
        ).withColumnRenamed("component", "component_id")

    def _index(self, prefixes: DataFrame) -> DataFrame:
        """Index light sets by subset. Index heavy sets, and any set large enough to match one, by shingle."""
        prefixes = prefixes.withColumn("heavy", F.col("size") > self.boundary)
        heavy_candidates = prefixes.filter(
            F.col("size") >= math.ceil(self._threshold * (self.boundary + 1))
        )
        subset_index = _build_subset_index(prefixes.filter("NOT heavy")).withColumn(
            "shingles", F.lit(2)
        )
        prefix_index = _build_prefix_index(heavy_candidates).withColumn(
            "shingles", F.lit(1)
        )
        index_cols = [
            "key",
            "shingles",
            "doc_id",
            "size",
            "heavy",
            "reach",
            "component",
            "n_shared",
            "bitmap",
        ]
        return subset_index.select(*index_cols).union(prefix_index.select(*index_cols))

    def _with_leaders(self, index: DataFrame) -> DataFrame:
        """Pair each set with its posting lists' leaders, the sets with the lowest fraction of rarer shingles."""
        leader = F.struct(
            (-F.col("reach") / F.col("size")).alias("lateness"),
            *_alias_as_other("size", "reach"),
        )
        leaders = (
            index.groupBy("key")
            .agg(F.min(leader).alias("leader"))
            .select("key", "leader.*")
        )
        is_candidate = (F.col("doc_id") != F.col("other_id")) & self._is_enough(
            F.least("reach", "other_reach")
        )
        return (
            attach(index, leaders, ["key"], only_if=is_candidate)
            .select("doc_id", "other_id")
            .distinct()
        )

    def _across_components(self, index: DataFrame) -> DataFrame:
        """Return cross-component candidate pairs that share a subset or, if either set is heavy, two posting lists.

        Only sets outside a posting list's largest component probe it, and long lists are sliced across tasks. In a
        matching pair, the key occurs early enough in the smaller set to match a set of equal size, so two late postings
        are never joined. This positional filter prunes documents that share a long passage but cannot match.
        """
        is_early = self._is_enough(F.col("reach"), other_size="size")
        postings = materialize(
            _filter_cross_component_postings(index.withColumn("early", is_early))
        )
        probe_slices = F.expr(
            "explode(sequence(0L, early_slices + if(early, late_slices, 0) - 1))"
        )
        probes = postings.filter("outsider").withColumn("slice", probe_slices)
        other_cols = _alias_as_other(
            "size", "reach", "component", "outsider", "heavy", "n_shared", "bitmap"
        )
        other_postings = postings.select("key", "slice", *other_cols)
        is_unique_pair = F.expr(
            "component != other_component AND (doc_id < other_id OR NOT other_outsider)"
        )
        max_overlap = F.least("reach", "other_reach", _bitmap_overlap_bound())
        is_candidate = F.expr("shingles = 2 OR heavy OR other_heavy") & self._is_enough(
            max_overlap
        )
        by_pair = attach(
            probes,
            other_postings,
            ["key", "slice"],
            only_if=is_unique_pair & is_candidate,
        ).groupBy(
            F.least("doc_id", "other_id").alias("doc_id"),
            F.greatest("doc_id", "other_id").alias("other_id"),
            F.least("component", "other_component").alias("component"),
            F.greatest("component", "other_component").alias("other_component"),
        )
        return (
            by_pair.agg(F.sum("shingles").alias("common"))
            .filter("common >= 2")
            .drop("common")
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        sets = self._linkable.select("doc_id", "size", "shared")
        other_sets = sets.toDF("other_id", "other_size", "other_shared")
        joined = attach(
            attach(materialize(pairs), sets, ["doc_id"]), other_sets, ["other_id"]
        )
        overlap = F.size(F.array_intersect("shared", "other_shared")).cast("long")
        similarity = overlap / (F.col("size") + F.col("other_size") - overlap)
        return joined.filter(self._is_enough(overlap)).select(
            *pairs.columns, similarity.alias("similarity")
        )

    def _is_enough(self, overlap: Column, other_size: str = "other_size") -> Column:
        union_size = F.col("size") + F.col(other_size) - overlap
        return (
            overlap * self._threshold.denominator
            >= union_size * self._threshold.numerator
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each component, breaking ties by ascending text."""
    representatives = (
        JaccardJoin(docs, shingle_words, threshold)
        .components()
        .filter("doc_id = component_id")
    )
    retained_docs = normalize_documents(docs).join(
        representatives.select("doc_id"), "doc_id", "left_semi"
    )
    row_num = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.asc_nulls_last("text"))
    )
    return (
        retained_docs.select(F.struct("*").alias("document"), row_num.alias("copy"))
        .filter("copy = 1")
        .select("document.*")
    )


def _choose_size_boundary(prefixes: DataFrame, threshold: Fraction) -> int:
    """Double the size boundary while the newly included sets are cheaper to join by subset than by scan.

    Each strategy's cost is its index rows plus the postings compared. These are counted from the data, because
    near-duplicates collide on every subset while unrelated documents do not.
    """
    boundary = 1
    while boundary < LARGEST_BOUNDARY:
        max_prefix_length = math.floor((1 - threshold) * 2 * boundary) + 2
        if max_prefix_length > LONGEST_LIGHT_PREFIX:
            break
        # A prefix of up to three shingles has no more pairs than elements, so the subset join is always preferred.
        if max_prefix_length > 3:
            size_bucket = prefixes.filter(
                F.col("size").between(boundary + 1, 2 * boundary)
            )
            scan_keys = _build_prefix_index(size_bucket).selectExpr("key", "1 AS sign")
            key_counts = (
                scan_keys.union(
                    _build_subset_index(size_bucket).selectExpr("key", "-1")
                )
                .groupBy("key", "sign")
                .count()
            )
            if (
                key_counts.selectExpr(
                    f"sum(sign * count * ({ROW_COST}D + count - 1))"
                ).first()[0]
                or 0
            ) < 0:
                break
        boundary *= 2
    return boundary


def _build_prefix_index(prefixes: DataFrame) -> DataFrame:
    """Return one row per prefix shingle. ``reach`` bounds the overlap if at most one earlier shingle is shared."""
    postings = prefixes.select("*", F.posexplode("prefix").alias("place", "key"))
    return postings.withColumn("reach", F.expr("n_shared - greatest(place - 1, 0)"))


def _build_subset_index(prefixes: DataFrame) -> DataFrame:
    """Return one row per pair of prefix shingles, with the ``reach`` of the later shingle."""
    pairs = _build_prefix_index(prefixes).withColumn(
        "earlier", F.explode(F.slice("prefix", 1, F.col("place")))
    )
    return pairs.withColumn("key", F.xxhash64("earlier", "key"))


def _filter_cross_component_postings(index: DataFrame) -> DataFrame:
    """Keep posting lists that span multiple components. ``outsider`` flags postings outside the largest component."""
    component_counts = index.groupBy("key", "component").agg(
        F.count("*").alias("count"), F.count_if("early").alias("early")
    )
    key_stats = component_counts.groupBy("key").agg(
        F.count("*").alias("components"),
        F.max(F.struct("count", "component")).alias("largest"),
        F.expr(f"ceil(sum(early) / {LIST_SLICE}) AS early_slices"),
        F.expr(f"ceil(sum(count - early) / {LIST_SLICE}) AS late_slices"),
    )
    return attach(
        index, key_stats.filter("components > 1 AND early_slices > 0"), ["key"]
    ).selectExpr(
        *index.columns,
        "early_slices",
        "late_slices",
        "component != largest.component AS outsider",
        "if(early, 0, early_slices) + pmod(xxhash64(doc_id), if(early, early_slices, late_slices)) AS slice",
    )


def _build_bitmap(shingles: np.ndarray) -> np.ndarray:
    """Build a parity bitmap in which each shingle toggles one bit."""
    num_bits = 64 * BITMAP_WORDS
    return np.packbits(np.bincount(shingles % num_bits, minlength=num_bits) & 1).view(
        np.int64
    )


def _bitmap_overlap_bound() -> Column:
    """Return an upper bound on the overlap. Each differing bitmap bit implies a shingle found in only one set."""
    hamming_distance = " + ".join(
        f"bit_count(bitmap[{word}] ^ other_bitmap[{word}])"
        for word in range(BITMAP_WORDS)
    )
    return F.expr(f"(n_shared + other_n_shared - ({hamming_distance})) DIV 2")


def _relabel_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = attach(
        rows, components.toDF("component", "smallest"), ["component"], "left"
    )
    return joined.withColumn("component", F.coalesce("smallest", "component")).drop(
        "smallest"
    )


def _alias_as_other(*names: str) -> list[Column]:
    return [
        F.col("doc_id").alias("other_id"),
        *(F.col(name).alias(f"other_{name}") for name in names),
    ]


def _build_shingle_sets(
    blocks: CorpusBlocks, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return each set's size, digest and potentially shared shingles, sorted by ascending frequency.

    The shingles are omitted if too many are unique to the document for it to reach ``threshold``.
    """

    def hash_shingles(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        words = WordSpans(pc.ascii_lower(block["text"]))
        counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
        rows, starts = expand_ranges(words.bounds[:-1], counts)
        keys = RollingHasher(words).of(
            starts, np.minimum(starts + shingle_words, words.bounds[rows + 1])
        )
        for start, end in pairwise(sizes_to_offsets(counts)):
            keys[start:end].sort()
        is_new = np.ones(len(keys), bool)
        is_new[1:] = (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1])
        return keys[is_new], sizes_to_offsets(is_new)[sizes_to_offsets(counts)]

    def build_block_sets(block: pa.Table, totals: pa.Table) -> pa.Table:
        keys, bounds = hash_shingles(block)
        frequencies = look_up_counts(keys, totals)
        digests, shared, prefixes = [], [], []
        for start, end in pairwise(bounds.tolist()):
            doc_shingles = keys[start:end].view(np.int64)
            counts = frequencies[start:end]
            shared_indices = np.flatnonzero(counts > 1)
            slack = len(shared_indices) - math.ceil(threshold * len(doc_shingles))
            order = (
                shared_indices[np.argsort(counts[shared_indices], kind="stable")]
                if slack >= 0
                else shared_indices[:0]
            )
            digests.append(xxhash.xxh3_128_digest(doc_shingles))
            shared.append(doc_shingles[order])
            prefixes.append(doc_shingles[order[: slack + 2]])
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "size": np.diff(bounds),
                "digest": digests,
                "n_shared": [len(shingles) for shingles in shared],
                "shared": shared,
                "prefix": prefixes,
                "bitmap": [_build_bitmap(shingles) for shingles in shared],
            }
        )

    schema = """doc_id long, size long, digest binary, n_shared long,
        shared array<long>, prefix array<long>, bitmap array<long>"""
    return blocks.apply(
        build_block_sets,
        schema,
        estimate_counts(blocks, lambda block: hash_shingles(block)[0]),
    )
