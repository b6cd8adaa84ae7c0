import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of
from tests.frames import create_df
from tests.llm.corpora import random_words, split_words
from tillhouse.llm import mixing
from tillhouse.llm.mixing import apportion, apply_mix_plan, plan_mix

SCHEMA = "doc_id long, text string, source string"
WEIGHTS = {"hot": 1, "small": 3, "medium": 2, None: 1, "blank": 2, "unwanted": 0}


def reference_apportionment(votes, seats):
    allocations = [0] * len(votes)
    for _ in range(seats * any(votes)):
        allocations[
            max(
                range(len(votes)),
                key=lambda party: Fraction(votes[party], 2 * allocations[party] + 1),
            )
        ] += 1
    return allocations


def reference_targets(sizes, weights, volume):
    capped, total = {}, volume * sum(sizes.values())
    while True:
        uncapped = {
            source: weights.get(source, 0) for source in sizes if source not in capped
        }
        scale = (total - sum(capped.values())) / (sum(uncapped.values()) or 1)
        newly_capped = {
            source: 2 * sizes[source]
            for source, weight in uncapped.items()
            if scale * weight > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(12)
    sources = (
        ["hot"] * 300
        + ["small"] * 10
        + ["medium"] * 200
        + [None] * 150
        + ["unwanted", "unlisted"] * 5
    )
    rows = [
        (doc_id, "\n ".join(random_words(rng, rng.randrange(60))), source)
        for doc_id, source in enumerate(sources)
    ]
    return [
        *rows,
        *rows[295:315],
        (0, "the same id", "small"),
        (-1, None, "blank"),
        (-2, None, "hot"),
    ]


def build_mix_plan(spark, docs, volume=1.5, **settings):
    weights = create_df(spark, "source string, weight long", WEIGHTS.items())
    return plan_mix(docs, weights, volume, block_words=8, shard_words=2000, **settings)


def test_apportionment_matches_sequential_sainte_lague(spark):
    rng = random.Random(13)
    cases = [
        (
            [
                rng.choice([0, 1, 3, 3, 9, rng.randrange(999)])
                for _ in range(rng.randrange(1, 9))
            ],
            rng.randrange(70),
        )
        for _ in range(300)
    ]
    party_rows = [
        (case_id, *party, seats)
        for case_id, (votes, seats) in enumerate(cases)
        for party in enumerate(votes)
    ]
    input_df = create_df(
        spark, "house long, party long, votes long, size long", party_rows
    )
    actual = rows_of(
        apportion(input_df, "votes", F.col("size"), "party", within=["house"])
    )
    assert [row[-1] for row in actual] == [
        count for case in cases for count in reference_apportionment(*case)
    ]


@pytest.mark.parametrize(
    ("volume", "district"), [(0.3, 4096), (1.5, 4096), (5, 4096), (1.5, 2)]
)
def test_source_totals_are_within_tolerance_of_capped_targets(
    spark, rows, monkeypatch, volume, district
):
    monkeypatch.setattr(mixing, "SHARDS_PER_DISTRICT", district)
    plan = build_mix_plan(spark, create_df(spark, SCHEMA, rows), volume).collect()
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    assert len(plan) == len(rows) and all(
        0 <= row.taken <= 2 * row.size for row in plan
    )
    for source, target in reference_targets(sizes, WEIGHTS, volume).items():
        source_rows = [row for row in plan if row.source == source]
        n_shards = len({row.shard for row in source_rows})
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= 8 * n_shards
        assert (
            sum(row.taken % row.size > 0 for row in source_rows if row.size) <= n_shards
        )
        assert n_shards > 3 or source != "hot"


def test_sampling_depends_on_seed_but_not_partitioning(spark, rows):
    docs = create_df(spark, SCHEMA, rows)
    plan = rows_of(build_mix_plan(spark, docs))
    assert (
        rows_of(build_mix_plan(spark, docs.repartition(7)))
        == plan
        != rows_of(build_mix_plan(spark, docs, seed=1))
    )


def test_output_word_counts_match_mix_plan(spark, rows):
    docs = create_df(spark, SCHEMA, rows)
    plan = build_mix_plan(spark, docs)
    expected = Counter()
    actual = Counter()
    for row in plan.collect():
        expected[row.doc_id, row.source] += row.taken
    texts = {(doc_id, source): text for doc_id, text, source in rows}
    for doc_id, text, source in apply_mix_plan(docs, plan).collect():
        assert texts[doc_id, source].startswith(text)
        actual[doc_id, source] += len(split_words(text))
    assert actual == +expected
