"""Edge case tests for reports and diagnostics, using synthetic rows and hand-computed results."""

import json
from datetime import date

from tests.compare import assert_same_rows
from tests.frames import utc_timestamp, create_df
from tillhouse.audit import events, feeds, master_data, reconciliation, telemetry
from tillhouse.governance import access
from tillhouse.governance.policies import COUNTRY_FILTER, Binding
from tillhouse.operators.history import HistorySpec, build_history
from tillhouse.plans.silver import conform_pos_lines
from tillhouse.reports import customers, inventory, sales

STORE_PRODUCT_SCHEMA = "store_id string, product_id string"
SALES_SCHEMA = f"{STORE_PRODUCT_SCHEMA}, transaction_date timestamp, quantity int"
INVENTORY_SCHEMA = f"{STORE_PRODUCT_SCHEMA}, inventory_date timestamp, stock_on_hand int, data_region string"
PRODUCT_NAME_SCHEMA = "product_id string, product_name string"


def day(day_of_month):
    return utc_timestamp(f"2024-03-{day_of_month:02}")


def test_sale_without_matching_price_version_keeps_current_revenue(spark):
    price_schema = "product_id int, product_retail_price double, product_cost double"
    version_rows = [(1, 2.0, 1.0, day(2), day(4)), (1, 3.0, None, day(4), None)]
    history_df = create_df(
        spark, f"{price_schema}, __start_at timestamp, __end_at timestamp", version_rows
    )
    sales_rows = [(str(n), "1", day(n), 10) for n in (1, 2, 4)] + [
        ("undated", "1", None, 10),
        ("unknown", "9", day(3), 10),
    ]
    sales_df = create_df(
        spark,
        "transaction_id string, product_id string, transaction_date timestamp, quantity int",
        sales_rows,
    )
    assert_same_rows(
        sales.apply_historical_prices(sales_df, history_df).drop(
            "product_id", "transaction_date", "quantity"
        ),
        [
            ("1", None, None, None, 30.0),
            ("2", day(2), 20.0, 10.0, 30.0),
            ("4", day(4), 30.0, None, 30.0),
            ("undated", None, None, None, 30.0),
        ],
    )


def test_trailing_week_uses_date_range_and_excludes_sales_outside_calendar(spark):
    sales_rows = [
        (None, utc_timestamp("2024-02-29"), 1, 1.0),
        (None, day(3), 1, 100.0),
        (None, day(6), 2, 10.0),
    ]
    sales_df = create_df(
        spark,
        "data_region string, transaction_date timestamp, quantity int, total_revenue double",
        sales_rows,
    )
    days = [date(2024, 2, 29), date(2024, 3, 6), date(2024, 3, 7)]
    daily_df = sales.daily_sales(
        sales_df, create_df(spark, "calendar_date date", zip([*days, days[1], None]))
    )
    expected = [
        (days[0], 1, 1.0, 1.0, 1.0),
        (days[1], 2, 10.0, 11.0, 10.0),
        (days[2], 0, 0.0, 10.0, 10.0),
    ]
    assert_same_rows(daily_df.drop("data_region"), expected)


def test_stockout_ends_at_next_in_stock_reading(spark):
    reading_rows = [
        ("1", "2", day(n), stock)
        for n, stock in [(1, 5), (2, 0), (3, None), (6, -1), (8, 4), (9, 0)]
    ]
    readings_df = create_df(
        spark,
        "store_id string, product_id string, inventory_date timestamp, stock_on_hand int",
        reading_rows,
    )
    stockouts_df = inventory.find_stockout_periods(readings_df).drop(
        "store_id", "product_id"
    )
    assert_same_rows(
        stockouts_df,
        [(day(2), day(6), day(8), 2, 6.0), (day(9), day(9), None, 1, None)],
    )


def test_accounts_link_transitively_by_same_snapshot_address_ignoring_ascii_case(spark):
    address_rows = [
        (1, 5, "1 Elm"),
        (1, 7, " 1 ELM"),
        (2, 7, "2 Été"),
        (2, 3, "2 ÉTé"),
        (2, 8, "2 été"),
        (2, 9, "1 Elm"),
    ]
    addresses_df = create_df(
        spark, "taken int, customer_id bigint, customer_address string", address_rows
    )
    customers_df = addresses_df.selectExpr(
        "*", "'Town' AS customer_city", "'ST' AS customer_state_province"
    )
    linked_accounts_df = customers.find_linked_accounts(customers_df, "taken")
    assert_same_rows(
        linked_accounts_df, [(3, 3, 3), (5, 3, 3), (7, 3, 3), (8, 8, 1), (9, 9, 1)]
    )


def test_detects_offset_gap_across_blocks(spark):
    message_rows = [(0, 1, day(1)), (0, 2, day(2)), (0, 40, day(3)), (1, 7, day(4))]
    messages_df = create_df(
        spark,
        "msg_partition bigint, msg_offset bigint, msg_timestamp timestamp",
        message_rows,
    )
    assert_same_rows(
        feeds.find_offset_gaps(messages_df, offsets_per_block=2),
        [(0, 3, 39, 37, day(2), day(3))],
    )


def test_job_reports_last_terminal_state_while_latest_run_is_unfinished(spark):
    def make_event(sequence, count_or_state):
        if isinstance(count_or_state, int):
            event_type = events.FLOW_PROGRESS
            details = {"metrics": {"num_output_rows": count_or_state}}
        else:
            event_type = events.STATE_CHANGE
            details = {"state": count_or_state}
        return (
            sequence,
            "job",
            day(sequence),
            event_type,
            json.dumps({event_type: details}),
        )

    event_values = [100, "INITIALIZING", 20, "FAILED", "INITIALIZING", 3, "CANCELED"]
    events_df = create_df(
        spark,
        events.SCHEMA,
        [
            make_event(sequence, value)
            for sequence, value in enumerate(event_values, start=1)
        ],
    )
    summary_df = telemetry.summarize_jobs(events_df, day(9)).select(
        "execution_status", "start_time", "records_processed"
    )
    assert_same_rows(summary_df, [("FAILED", day(5), 123)])
    assert_same_rows(
        telemetry.summarize_job_runs(events_df),
        [
            ("job", 1, day(2), day(4), "FAILED", 172_800.0, 20),
            ("job", 2, day(5), None, "UNFINISHED", None, 3),
        ],
    )


def test_reports_conflicting_documents_vanished_keys_and_cleared_attributes(spark):
    document_rows = [
        (1, 1, "a", 1),
        (1, 1, "a", None),
        (2, 1, "b", 1),
        (2, 1, "b", 1),
        (1, 2, None, 2),
        (None, 3, "c", 1),
    ]
    documents_df = create_df(
        spark, "id int, taken int, name string, tier int", document_rows
    )
    assert_same_rows(
        master_data.conflicting_documents(documents_df, "id", "taken"),
        [(1, 1, 2, "tier")],
    )
    assert_same_rows(
        master_data.vanished_keys(documents_df, "id", "taken"),
        [(1, 1, 2, 1), (2, 1, 1, 2)],
    )
    history_spec = HistorySpec(("id",), "taken", ("name", "tier"))
    change_counts_df = master_data.count_attribute_changes(
        build_history(documents_df, history_spec), history_spec
    )
    assert_same_rows(change_counts_df, [(2, "name", 0, 0, 1), (2, "tier", 1, 0, 0)])


def test_reorder_alerts_use_latest_reading_and_28_day_sales_lookback(spark):
    readings = [
        ("a", day(1), 9, 0),
        ("a", day(29), 3, 1),
        ("b", day(1), 0, 1),
        ("b", day(2), 9, 0),
        ("c", day(1), -2, 1),
    ]
    reading_rows = [("1", *reading, "N", flag, "Tea") for *reading, flag in readings]
    readings_df = create_df(
        spark,
        f"{INVENTORY_SCHEMA}, reorder_flag int, product_name string",
        reading_rows,
    )
    sales_rows = [
        ("1", "a", *sale)
        for sale in [
            (utc_timestamp("2024-02-29"), 99),
            (day(1), 2),
            (day(28), 5),
            (day(29), 99),
        ]
    ]
    alerts_df = inventory.find_shelves_to_reorder(
        readings_df, create_df(spark, SALES_SCHEMA, sales_rows)
    )
    assert_same_rows(
        alerts_df.select("product_id", "units_28_days", "days_of_cover"),
        [("a", 7, 12.0), ("c", 0, None)],
    )


def test_transaction_at_reading_time_belongs_to_following_interval(spark):
    december = utc_timestamp("2024-12-01")
    reading_rows = [
        ("1", "a", *reading, "N")
        for reading in [(day(2), 10), (day(3), None), (day(5), 4), (december, 20)]
    ]
    sales_rows = [
        ("1", "a", sold_at, units)
        for sold_at, units in [
            (day(1), 9),
            (day(2), 2),
            (day(4), 3),
            (day(5), 1),
            (None, 9),
        ]
    ]
    returns_df = create_df(
        spark,
        f"{STORE_PRODUCT_SCHEMA}, return_date timestamp, returned_quantity int",
        [("1", "a", day(3), 1)],
    )
    readings_df = create_df(
        spark, INVENTORY_SCHEMA, [*reading_rows, ("1", "lone", day(2), 5, "N")]
    )
    intervals_df = inventory.reconcile_stock(
        readings_df, create_df(spark, SALES_SCHEMA, sales_rows), returns_df
    )
    expected = [
        ("N", day(2), day(5), 10, 4, 5, 1, -2),
        ("N", day(5), december, 4, 20, 1, 0, 17),
    ]
    assert_same_rows(intervals_df.drop("store_id", "product_id"), expected)


def test_time_blocks_group_multiple_readings_and_split_long_series(spark):
    readings_df = spark.range(0, 366, 3).selectExpr(
        "timestamp_seconds(id * 86400) AS inventory_date"
    )
    assert (
        4
        < readings_df.select(inventory.get_reading_time_block()).distinct().count()
        < readings_df.count() / 10
    )


def test_scorecard_previous_revenue_is_null_after_inactive_month(spark):
    measure_schema = "total_revenue double, total_profit double"
    schema = f"store_id string, customer_id string, transaction_date timestamp, {measure_schema}"
    january_sales = [
        ("1", customer, utc_timestamp("2024-01-31"), 10.0, 1.0)
        for customer in ("x", "x", None)
    ]
    sales_df = create_df(
        spark,
        schema,
        [
            *january_sales,
            ("1", "y", utc_timestamp("2024-04-01"), 5.0, None),
            ("2", "y", day(1), 7.0, 2.0),
        ],
    )
    february_returns = [("1", utc_timestamp("2024-02-01"), 4.0)]
    returns_df = create_df(
        spark,
        "store_id string, return_date timestamp, total_return_cost double",
        february_returns,
    )
    stores_df = create_df(
        spark,
        "store_id string, store_type string, total_sqft int",
        [("1", "Mall", 10), ("2", "Kiosk", 0)],
    )
    assert_same_rows(
        sales.store_scorecard(sales_df, returns_df, stores_df),
        [
            ("1", date(2024, 1, 1), "Mall", 30.0, 3.0, 0.0, 1, 3.0, None),
            ("1", date(2024, 2, 1), "Mall", 0.0, 0.0, 4.0, 0, 0.0, 30.0),
            ("1", date(2024, 4, 1), "Mall", 5.0, 0.0, 0.0, 1, 0.5, None),
            ("2", date(2024, 3, 1), "Kiosk", 7.0, 2.0, 0.0, 1, None, None),
        ],
    )


def test_return_rate_is_null_for_product_without_sales(spark):
    key_schema = "product_id string, store_country string"
    sales_df = create_df(
        spark,
        f"{key_schema}, quantity int",
        [("a", None, 3), ("a", None, 5), ("a", "USA", 1)],
    )
    return_rows = [("a", None, 1, 2.0), ("a", None, 1, None), ("a", "Canada", 2, 4.0)]
    returns_df = create_df(
        spark,
        f"{key_schema}, returned_quantity int, total_return_cost double",
        return_rows,
    )
    rates_df = sales.return_rates(
        sales_df, returns_df, create_df(spark, PRODUCT_NAME_SCHEMA, [("a", "Tea")])
    ).drop("product_id", "product_name")
    assert_same_rows(
        rates_df,
        [(None, 8, 2, 0.25, 2.0), ("USA", 1, 0, 0.0, 0.0), ("Canada", 0, 2, None, 4.0)],
    )


def test_best_sellers_break_ties_lexicographically_by_product_id(spark):
    sales_rows = [
        ("9", day(1), 2),
        ("9", day(31), 2),
        ("10", day(2), 4),
        ("7", day(2), 3),
        ("7", None, 9),
    ]
    sales_df = create_df(
        spark,
        f"{SALES_SCHEMA}, data_region string, total_revenue double",
        [("1", *row, None, 1.0) for row in sales_rows],
    )
    best_sellers_df = sales.best_sellers(
        sales_df,
        create_df(
            spark, PRODUCT_NAME_SCHEMA, [("9", "Tea"), ("10", "Jam"), ("7", "Oil")]
        ),
        limit=2,
    )
    assert_same_rows(
        best_sellers_df.drop("data_region", "sale_month"),
        [(1, "10", "Jam", 4, 1.0), (2, "9", "Tea", 4, 2.0)],
    )


def test_id_collisions_ignore_exact_duplicates_and_report_lost_units(spark):
    sales_rows = [
        ("a", "1", 2),
        ("a", "1", 2),
        ("b", "1", 5),
        ("b", "2", 3),
        ("b", "2", 3),
        ("b", None, -4),
    ]
    sales_df = create_df(
        spark, "transaction_id string, store_id string, quantity int", sales_rows
    )
    collisions_df = reconciliation.find_id_collisions(
        sales_df.selectExpr("*", "'T' AS source_type")
    )
    assert_same_rows(collisions_df, [("b", "T", 4, 3, 2, 5, 3)])


def test_grant_coverage_flags_misspelt_country_as_unreachable_and_misspelt_grant_as_unused(
    spark,
):
    stores_df = create_df(spark, "country string", zip(["USA", "USA", "usa", None]))
    grant_rows = [
        ("a", "country", "USA"),
        ("a", "country", "USA"),
        ("b", "country", "USA "),
        ("b", "region", "usa"),
    ]
    grants_df = create_df(
        spark, "user_email string, grant_kind string, grant_value string", grant_rows
    )
    coverage_df = access.grant_coverage(
        [(stores_df, Binding("country", COUNTRY_FILTER))], grants_df
    ).drop("grant_kind")
    unreachable_rows = [(country, 0, 1, "unreachable") for country in ("usa", None)]
    assert_same_rows(
        coverage_df,
        [("USA", 1, 2, "granted"), ("USA ", 1, 0, "unused"), *unreachable_rows],
    )


def test_float_and_zero_padded_ids_are_normalized_to_dimension_keys(spark):
    schema = "store_id string, customer_id double, product_id double, transaction_date string"
    conformed_df = conform_pos_lines(
        create_df(spark, schema, [("007", 1.5, 1.0, "2024-03-01")])
    )
    assert_same_rows(
        conformed_df.select(conformed_df.columns[:4]),
        [("batch-7-1-2024-03-01", None, "1", "7")],
    )
