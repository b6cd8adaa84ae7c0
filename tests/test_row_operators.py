"""Tests for schema conformance, JSON parsing, deduplication, joins and data quality rules."""

import json

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.frames import utc_timestamp, create_df
from tillhouse.operators import quality
from tillhouse.operators.conform import conform
from tillhouse.operators.dedup import (
    deduplicate_by_key,
    compute_dedup_changes,
    top_per_key,
)
from tillhouse.operators.joins import attach, enrich
from tillhouse.operators.payloads import explode_json_fields, with_json

nullable_small_ints = st.none() | st.integers(0, 3)
keyed_rows = st.lists(
    st.tuples(st.integers(0, 6), nullable_small_ints, nullable_small_ints),
    min_size=5,
    max_size=20,
)
SCORED_SCHEMA = "key int, other int, score int"
RULES = {"has_id": "id IS NOT NULL", "positive": "n > 0"}


def test_string_and_typed_inputs_conform_to_same_rows(spark):
    target_schema = "id string, n int, seen timestamp, absent double"
    expected = [("7", 3, utc_timestamp("2024-03-07"), None), ("8", None, None, None)]
    string_df = create_df(
        spark,
        "seen string, N string, id string",
        [("2024-03-07", "3", "7"), ("x", "2.5", "8")],
    )
    typed_df = string_df.selectExpr(
        "try_cast(seen AS date) AS seen", "double(n) AS n", "bigint(id) AS id"
    )
    assert_same_rows(conform(string_df, target_schema), expected)
    assert_same_rows(conform(typed_df, target_schema), expected)


def test_conform_can_keep_undeclared_columns(spark):
    assert conform(
        create_df(spark, "`a.b` int, id int", []), "id string", keep_others=True
    ).columns == ["id", "a.b"]


def decode_payloads(spark, payloads):
    payloads_df = create_df(spark, "text string", [(payload,) for payload in payloads])
    parsed_df = with_json(
        payloads_df, "body", F.col("text"), "struct<s: string, n: int>"
    ).select("text", "body.*")
    return {payload: (s, n) for payload, s, n in parsed_df.collect()}


def test_type_mismatch_nulls_only_affected_field(spark):
    expected = {
        json.dumps({"n": n, "s": "x"}): ("x", None)
        for n in ("1", 1.0, True, 2**31, [1], {"n": 1}, None)
    }
    expected |= {
        '{"s":[1,{"a":true}],"n":-5}': ('[1,{"a":true}]', -5),
        '{"S":"x","other":1}': (None, None),
    }
    assert decode_payloads(spark, expected) == expected


def test_payload_parses_to_null_unless_single_valid_json_object(spark):
    # Build deliberately malformed payloads from a valid synthetic one.
    valid_json = '{"n":1,"s":"a \\" }","more":[1,{"n":2}]}'
    malformed_payloads = [valid_json[:end] for end in range(len(valid_json))] + [
        valid_json + suffix for suffix in ("}", " x", valid_json, ",1")
    ]
    malformed_payloads += [
        None,
        "{'n':1}",
        '{"n":1,}',
        '{"n":1,"x":NaN}',
        f"[{valid_json}]",
    ]
    assert set(decode_payloads(spark, malformed_payloads).values()) == {(None, None)}
    assert decode_payloads(spark, [f" {valid_json}\n"]).popitem()[1] == ('a " }', 1)


def test_json_fields_are_listed_once_with_type_of_last_value(spark):
    template = '{"a":1,"a":"1","":null,"b\\"":-1e999,"c":{"d":1,"d":2},"e":[],"f":false,"g":"true","h":"%s"}'
    payloads_df = create_df(
        spark, "text string", [(template % ("\\n\\\\" * 20_000),), ("{}",), ("[]",)]
    )
    expected_types = {
        "a": "string",
        "": "null",
        'b"': "number",
        "c": "object",
        "e": "array",
        "f": "boolean",
        "g": "string",
    }
    fields_df = explode_json_fields(payloads_df, F.col("text")).drop("text")
    assert_same_rows(
        fields_df, [*expected_types.items(), ("h", "string"), (None, "unreadable")]
    )


def reference_deduplicate(rows):
    rows_by_key = {}
    for row in sorted(
        rows,
        key=lambda row: (row[2] is None, -(row[2] or 0), row[1] is None, row[1] or 0),
    ):
        rows_by_key.setdefault(row[0], row)
    return set(rows_by_key.values())


@given(
    rows=st.lists(
        st.tuples(nullable_small_ints, nullable_small_ints, nullable_small_ints),
        max_size=30,
    ),
    partitions=st.integers(1, 4),
)
def test_deduplication_is_independent_of_order_and_partitioning(
    spark, rows, partitions
):
    shuffled_df = create_df(spark, SCORED_SCHEMA, rows).repartition(partitions)
    assert_same_rows(
        deduplicate_by_key(shuffled_df, ["key"], highest=["score"]),
        reference_deduplicate(rows),
    )


@given(known=keyed_rows, arrivals=keyed_rows)
def test_dedup_changes_match_diff_of_deduplicated_rows(spark, known, arrivals):
    arrivals = arrivals + known[:3]
    before = reference_deduplicate(known)
    after = reference_deduplicate(known + arrivals)
    changes_df = compute_dedup_changes(
        create_df(spark, SCORED_SCHEMA, known),
        create_df(spark, SCORED_SCHEMA, arrivals),
        "key",
        ["score"],
    )
    assert_same_rows(
        changes_df,
        [(*row, 1) for row in after - before] + [(*row, -1) for row in before - after],
    )


def test_ranking_preserves_non_orderable_columns(spark):
    df = spark.range(3).selectExpr("1 AS key", "map('n', id) AS attributes")
    ranked_df = top_per_key(df, ["key"], [], 2, "place")
    assert_same_rows(ranked_df.selectExpr("place", "attributes.n"), [(1, 0), (2, 1)])


def test_unmatched_rows_are_dropped_only_if_dimension_is_required(spark):
    fact_df = create_df(spark, "id int", [(1,), (1,), (2,), (None,)])
    dimension_df = create_df(
        spark, "id int, name string", [(1, "one"), (None, "nothing")]
    )
    assert_same_rows(
        enrich(fact_df, dimension_df, "id", "name", required=True), [(1, "one")] * 2
    )
    assert_same_rows(
        enrich(fact_df, dimension_df, "id", "name"),
        [(1, "one"), (1, "one"), (2, None), (None, None)],
    )
    assert_same_rows(
        attach(fact_df, dimension_df, ["id"]),
        [(1, "one"), (1, "one"), (None, "nothing")],
    )


def create_rule_test_df(spark):
    return create_df(
        spark,
        "id string, n int",
        [("ok", 1), ("zero", 0), ("unknown", None), (None, -1)],
    )


def test_rows_are_valid_or_quarantined_with_reasons_in_rule_order(spark):
    drop_metrics = Observation()
    now = utc_timestamp("2025-01-01")
    assert_same_rows(
        quality.keep_valid(create_rule_test_df(spark), RULES, drop_metrics).collect(),
        [("ok", 1)],
    )
    assert drop_metrics.get == {
        "dropped_rows": 3,
        "dropped_by_has_id": 1,
        "dropped_by_positive": 3,
    }
    assert_same_rows(
        quality.quarantine(create_rule_test_df(spark), RULES, at=now),
        [
            ("zero", 0, "Failed expectation: n > 0", now),
            ("unknown", None, "Failed expectation: n > 0", now),
            (
                None,
                -1,
                "Failed expectation: id IS NOT NULL; Failed expectation: n > 0",
                now,
            ),
        ],
    )


def test_null_rule_outcomes_can_be_excluded_from_quarantine(spark):
    quarantined_df = quality.quarantine(
        create_rule_test_df(spark), RULES, unknown_fails=False
    )
    assert_same_rows(quarantined_df.select("id"), [("zero",), (None,)])
    assert_same_rows(
        quality.count_rule_outcomes(create_rule_test_df(spark), RULES),
        [("has_id", "id IS NOT NULL", 3, 1, 0), ("positive", "n > 0", 1, 2, 1)],
    )


def test_all_rows_pass_without_rules(spark):
    assert quality.keep_valid(create_rule_test_df(spark), {}).count() == 4
    assert quality.quarantine(create_rule_test_df(spark), {}).isEmpty()
