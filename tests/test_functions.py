from datetime import date

from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.frames import utc_timestamp, create_df
from tillhouse.functions import measures
from tillhouse.functions.columns import (
    composite_key,
    find_first_column,
    sql_text,
    total,
)
from tillhouse.functions.parsing import business_time, whole_number
from tillhouse.functions.times import floor_divide, seconds_between, utc_day, utc_month


def assert_expression_results(spark, data_type, build_expr, cases):
    df = create_df(spark, f"value {data_type}", [(value,) for value in cases])
    assert_same_rows(df.select("value", build_expr(F.col("value"))), cases.items())


def test_iso_dates_are_parsed_as_utc_unless_offset_is_given(spark):
    cases = {
        "2024-03-07": utc_timestamp("2024-03-07"),
        " 2024-03-07\t\n": utc_timestamp("2024-03-07"),
        "1066-10-14": utc_timestamp("1066-10-14"),
        "2024-03-07 01:02:03\t": utc_timestamp("2024-03-07 01:02:03"),
        "2024-03-07T01:02:03.5Z": utc_timestamp("2024-03-07 01:02:03.5"),
        "2024-03-07T23:00:00.000001-06:00": utc_timestamp("2024-03-08 05:00:00.000001"),
    }
    assert_expression_results(spark, "string", business_time, cases)


def test_invalid_or_unsupported_date_strings_parse_to_null(spark):
    dates = [
        "",
        "2024",
        "2024-03",
        "2024-3-7",
        "3/7/2024",
        "2023-02-29",
        "0000-01-01",
        "today",
        "2024-03-07Z",
        None,
    ]
    times = [
        "T",
        " 01:02",
        " 24:00:00",
        " 01:02:60",
        " 01:02:03.1234567",
        " 01:02:03 UTC",
        " 01:02:03+99:00",
    ]
    assert_expression_results(
        spark,
        "string",
        business_time,
        dict.fromkeys([*dates, *(f"2024-03-07{time}" for time in times)]),
    )


def test_additional_date_formats_are_opt_in(spark):
    cases = {
        "3/7/2024": utc_timestamp("2024-03-07"),
        "2/30/2024": None,
        "3/7/2024 x": None,
        "2024-01-02": utc_timestamp("2024-01-02"),
    }
    assert_expression_results(
        spark, "string", lambda text: business_time(text, ["M/d/yyyy"]), cases
    )


def test_integer_parsing_accepts_only_signed_ascii_digits_in_int_range(spark):
    valid_cases = {
        " 3": 3,
        "+2\n": 2,
        "04": 4,
        "-2147483648": -(2**31),
        "0" * 30 + "7": 7,
    }
    invalid_cases = dict.fromkeys(
        ["2147483648", "2.5", "2.0", "1e2", "1,200", "- 1", "٣", "two", "", None]
    )
    assert_expression_results(
        spark, "string", whole_number, valid_cases | invalid_cases
    )


def test_days_and_months_are_utc_even_before_1970(spark):
    assert_expression_results(
        spark,
        "timestamp",
        utc_day,
        {utc_timestamp("1969-12-31 23:59:59.9"): date(1969, 12, 31), None: None},
    )
    assert_expression_results(
        spark,
        "timestamp",
        utc_month,
        {utc_timestamp("2024-02-29 23:59:59.999999"): date(2024, 2, 1)},
    )
    assert_expression_results(
        spark,
        "timestamp",
        lambda end: seconds_between(F.lit(utc_timestamp("2024-01-01")), end),
        {utc_timestamp("2023-12-31"): -86400.0},
    )


def test_floor_division_is_exact_for_large_and_negative_numbers(spark):
    assert_expression_results(
        spark,
        "bigint",
        lambda number: floor_divide(number, 10),
        {n: n // 10 for n in (-11, -10, 9, 2**63 - 1)},
    )


def test_composite_keys_skip_nulls(spark):
    df = create_df(spark, "a int, b int", [(1, 2), (1, None), (None, 1), (None, None)])
    assert_same_rows(
        df.select(composite_key("k", "a", "b")),
        [("k-1-2",), ("k-1",), ("k-1",), ("k",)],
    )


def test_measures_propagate_nulls_only_from_their_own_inputs(spark):
    schema = "quantity int, product_retail_price double, product_cost double"
    sales_df = create_df(spark, schema, [(4, 2.5, 3.0), (2, 1.5, None), (3, None, 0.5)])
    measures_df = sales_df.select(
        measures.revenue(), measures.profit(), measures.cost()
    )
    assert_same_rows(
        measures_df, [(10.0, -2.0, 12.0), (3.0, None, None), (None, None, 1.5)]
    )


def test_total_of_all_null_column_is_zero(spark):
    assert create_df(spark, "n int", [(None,)]).agg(total("n")).first()[0] == 0


def test_find_first_column_returns_first_matching_candidate():
    assert find_first_column(["b", "a"], "a", "b") == "a"
    assert find_first_column(["c"], "a", "b") is None


def test_sql_text_escapes_quotes_and_backslashes(spark):
    text = "it's a \\' trap \\"
    assert spark.sql(f"SELECT {sql_text(text)}").first()[0] == text
