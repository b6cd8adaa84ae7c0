"""Tests for streaming tables, checking their state between micro-batches."""

from datetime import date, timedelta

import pytest

from tests.compare import assert_same_rows
from tests.frames import ParquetStreamSource, utc_timestamp, create_df, make_message
from tillhouse.config import load_config
from tillhouse.jobs.live import compact_live_tables
from tillhouse.operators.joins import salted_join
from tillhouse.sources.topics import MESSAGE_SCHEMA
from tillhouse.streaming import alerts, orders, revenue, stock, summary
from tillhouse.streaming.updates import updates_table

CONFIG = load_config()
STORE_PRODUCT_KEY = {"store_id": 1, "product_id": 2}
JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


@pytest.fixture
def topic(spark, tmp_path):
    return ParquetStreamSource(spark, tmp_path / "topic", MESSAGE_SCHEMA)


def test_higher_quantity_correction_replaces_order_and_status(warehouse, topic):
    assert orders.maintain_orders(warehouse, topic.stream, CONFIG).isEmpty()
    steps = [
        (None, None, "dropped"),
        (0, 0, "quarantined"),
        (3, 3, "clean"),
        (1, 3, "clean"),
    ]
    for offset, (sent_quantity, expected_quantity, status) in enumerate(steps):
        topic.deliver(
            [
                make_message(
                    offset,
                    **STORE_PRODUCT_KEY,
                    transaction_date="2024-03-01",
                    quantity=sent_quantity,
                )
            ]
        )
        orders_df = orders.maintain_orders(warehouse, topic.stream, CONFIG)
        assert_same_rows(
            orders_df.select("quantity", "status"), [(expected_quantity, status)]
        )
        assert orders.read_clean_orders(warehouse).count() == (status == "clean")
        assert orders.read_quarantined_orders(warehouse).count() == (
            status == "quarantined"
        )
        for view in ("clean", "quarantined"):
            assert warehouse.spark.table(
                f"{warehouse.sql_name(orders.LIVE_ORDERS)}_{view}"
            ).count() == (status == view)


def test_same_day_orders_share_partition(warehouse, topic):
    timestamps = ["2024-03-01", "2024-03-01 10:00:00", "2024-03-01T10:00:00-06:00"]
    topic.deliver(
        make_message(
            n, customer_id=1000 + n, product_id=10, transaction_date=timestamps[n % 3]
        )
        for n in range(30)
    )
    assert (
        len(orders.maintain_orders(warehouse, topic.stream, CONFIG).inputFiles()) == 1
    )


def test_stock_batch_writes_only_affected_keys(warehouse, topic):
    for product_ids in (range(500), [7]):
        topic.deliver(
            make_message(n, store_id=1, product_id=n, inventory_date="2024-03-01")
            for n in product_ids
        )
        assert (
            stock.maintain_current_stock(warehouse, topic.stream, CONFIG).count() == 500
        )
    assert warehouse.read(updates_table(stock.CURRENT_STOCK)).count() == 501


@pytest.mark.parametrize("broadcast_bytes", ["-1", "10m"])
def test_salted_join_splits_skewed_key_across_tasks(
    spark, session_settings, broadcast_bytes
):
    input_dfs = [
        spark.range(2000).selectExpr(f"id AS {name}", "greatest(id, 1989) AS shelf")
        for name in ("sale", "alert")
    ]
    with session_settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        joined_df = salted_join(*input_dfs, ["shelf"], spread_by=["sale"]).selectExpr(
            "spark_partition_id() AS task"
        )
        rows_per_task = [
            count for _, count in joined_df.groupBy("task").count().collect()
        ]
    assert (
        sum(rows_per_task) == 1990**2 + 10
        and max(rows_per_task) < sum(rows_per_task) / 2
    )


def test_late_reading_for_older_date_does_not_overwrite_current_stock(warehouse, topic):
    def make_reading(offset, inventory_date, sent_at, on_hand):
        return make_message(
            offset,
            sent_at,
            **STORE_PRODUCT_KEY,
            inventory_date=inventory_date,
            stock_on_hand=on_hand,
        )

    topic.deliver(
        [
            make_reading(0, "2024-03-02", "2024-03-02", None),
            make_reading(1, "2024-03-02", "2024-03-02", 7),
        ]
    )
    stock.maintain_current_stock(warehouse, topic.stream, CONFIG)
    topic.deliver(
        [
            make_reading(2, "2024-03-01", "2024-03-09", 1),
            make_reading(3, "soon", "2024-03-09", 2),
        ]
    )
    stock_df = stock.maintain_current_stock(warehouse, topic.stream, CONFIG)
    assert_same_rows(
        stock_df,
        [
            (
                "1",
                "2",
                utc_timestamp("2024-03-02"),
                7,
                None,
                utc_timestamp("2024-03-02"),
                3,
            )
        ],
    )


def test_batch_replay_after_crash_is_idempotent(spark, warehouse, topic, monkeypatch):
    products_df = create_df(
        spark, "product_id string, product_retail_price double", [("2", 1.5)]
    )
    stores_df = create_df(
        spark,
        "store_id string, store_country string, sales_region string",
        [("1", "USA", "North")],
    )
    original_append_groups = revenue.append_groups

    def run_stream():
        return revenue.maintain_hourly_revenue(
            warehouse, topic.stream, products_df, stores_df, CONFIG
        )

    topic.deliver(
        [
            make_message(0, "2024-03-09 10:59:59", **STORE_PRODUCT_KEY, quantity=2),
            make_message(1, product_id=9, quantity=1),
        ]
    )
    run_stream()
    topic.deliver(
        [
            make_message(2, "2024-03-09 10:00", **STORE_PRODUCT_KEY, quantity=4),
            make_message(3, product_id=2, quantity=1),
        ]
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            revenue,
            "append_groups",
            lambda *args: (original_append_groups(*args), 1 / 0),
        )
        run_stream()
    assert_same_rows(
        run_stream(),
        [
            (utc_timestamp("2024-03-09 10:00"), "USA", 2, 6, 9.0),
            (utc_timestamp("2024-03-01"), None, 1, 1, 1.5),
        ],
    )


def test_orders_join_alerts_regardless_of_arrival_order(
    spark, warehouse, topic, tmp_path
):
    inventory_topic = ParquetStreamSource(spark, tmp_path / "inventory", MESSAGE_SCHEMA)

    def run_join():
        joined_df = alerts.maintain_orders_after_alerts(
            warehouse, topic.stream, inventory_topic.stream, CONFIG
        )
        return joined_df.select("order_offset", "alert_offset")

    timestamps = [
        "2024-02-29 23:59:59.999999",
        "2024-03-01",
        "2024-03-03 23:59:59.999999",
        "2024-03-04",
    ]
    topic.deliver(
        make_message(offset, sent_at, **STORE_PRODUCT_KEY, quantity=1)
        for offset, sent_at in enumerate(timestamps)
    )
    inventory_topic.deliver(
        [make_message(0, "2024-12-01", **STORE_PRODUCT_KEY, reorder_flag=1)]
    )
    assert run_join().isEmpty()
    inventory_topic.deliver(
        [
            make_message(1, "2024-03-01", **STORE_PRODUCT_KEY, reorder_flag=1),
            make_message(2, **STORE_PRODUCT_KEY, reorder_flag=2),
        ]
    )
    assert_same_rows(run_join(), [(1, 1), (2, 1)])
    topic.deliver(
        [
            make_message(4, "2024-12-02", **STORE_PRODUCT_KEY, quantity=1),
            make_message(5, "2024-12-02", **STORE_PRODUCT_KEY, quantity=0),
        ]
    )
    assert_same_rows(run_join(), [(1, 1), (2, 1), (4, 0)])


class SalesSummaryHarness:
    def __init__(self, warehouse, folder):
        line_schema = "transaction_date string, store_id bigint, customer_id bigint, product_id bigint, quantity string"
        price_schema = "product_id bigint, product_retail_price double, _ingestion_timestamp timestamp"
        self.warehouse = warehouse
        self.lines = ParquetStreamSource(warehouse.spark, folder / "lines", line_schema)
        self.prices = ParquetStreamSource(
            warehouse.spark, folder / "prices", price_schema
        )

    def run(self):
        return summary.maintain_sales_summary(
            self.warehouse, self.lines.stream, self.prices.stream, CONFIG
        )


def test_summary_handles_late_products_corrections_and_price_changes(
    warehouse, tmp_path
):
    harness = SalesSummaryHarness(warehouse, tmp_path)
    harness.lines.deliver([("2024-01-05", 1, 1, 7, "2"), ("2024-02-05", 1, 1, 7, "1")])
    assert harness.run().isEmpty()
    harness.prices.deliver([(7, 10.0, utc_timestamp("2024-02-01"))])
    assert_same_rows(
        harness.run(), [("7", JANUARY, 1, 2, 20.0), ("7", FEBRUARY, 1, 1, 10.0)]
    )
    harness.lines.deliver([("2024-01-05", 1, 1, 7, "5"), ("2024-02-05", 1, 1, 7, "1")])
    harness.prices.deliver([(7, 99.0, utc_timestamp("2024-01-01"))])
    assert_same_rows(
        harness.run(), [("7", JANUARY, 1, 5, 50.0), ("7", FEBRUARY, 1, 1, 10.0)]
    )
    harness.prices.deliver([(7, None, utc_timestamp("2024-03-01"))])
    assert_same_rows(
        harness.run(), [("7", JANUARY, 1, 5, None), ("7", FEBRUARY, 1, 1, None)]
    )


def test_summary_recovers_from_crash_between_table_writes(
    warehouse, tmp_path, monkeypatch
):
    harness = SalesSummaryHarness(warehouse, tmp_path)
    harness.prices.deliver([(7, 1.0, utc_timestamp("2024-01-01"))])
    harness.lines.deliver(
        [("2024-01-05", 1, 1, 7, "2"), ("2024-02-05", 1, None, 7, "1")]
    )
    harness.run()
    # The second line has no product, but replaces the February sale: it has the same ID and a higher quantity.
    harness.lines.deliver(
        [("2024-01-05", 1, 1, 7, "3"), ("2024-02-05", 1, 7, None, "9")]
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(summary, "append_updates", lambda *_: 1 / 0)
        harness.run()
    assert_same_rows(harness.run(), [("7", JANUARY, 1, 3, 3.0)])


def test_partially_written_batch_completes_after_compaction(
    warehouse, tmp_path, monkeypatch
):
    harness = SalesSummaryHarness(warehouse, tmp_path)
    harness.lines.deliver([("2024-01-05", 1, 1, 7, "2")])
    for month in (1, 2):
        harness.prices.deliver([(7, float(month), utc_timestamp(f"2024-0{month}-01"))])
        harness.run()
    harness.prices.deliver([(7, 3.0, utc_timestamp("2024-03-01"))])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(summary, "append_updates", lambda *_: 1 / 0)
        harness.run()
    assert compact_live_tables(warehouse) == {
        summary.SUMMARY.name: 0,
        summary.PRICES.name: 1,
    }
    assert_same_rows(harness.run(), [("7", JANUARY, 1, 2, 6.0)])


def test_single_day_batch_prunes_reads_and_updates_only_affected_rows(
    warehouse, tmp_path, monkeypatch
):
    harness = SalesSummaryHarness(warehouse, tmp_path)
    harness.prices.deliver(
        (product_id, 1.0, utc_timestamp("2024-01-01")) for product_id in range(10)
    )
    days = [str(JANUARY + timedelta(day_offset)) for day_offset in range(366)]
    harness.lines.deliver(
        (day, 1, 1, product_id, "1") for day in days for product_id in range(10)
    )
    assert harness.run().count() == 120

    reads_by_table = {}
    original_read_near = warehouse.read_near
    monkeypatch.setattr(
        warehouse,
        "read_near",
        lambda table, df: reads_by_table.setdefault(
            table, original_read_near(table, df)
        ),
    )
    harness.lines.deliver([("2024-06-05", 1, 1, 3, "2")])
    harness.prices.deliver(
        (product_id, 2.0 if product_id == 7 else 1.0, utc_timestamp("2024-02-01"))
        for product_id in range(10)
    )
    assert harness.run().count() == 120
    assert reads_by_table[summary.LEDGER].count() == 70
    updates_df = warehouse.read(updates_table(summary.SUMMARY)).filter("batch_id = 1")
    assert_same_rows(updates_df.groupBy("product_id").count(), [("3", 1), ("7", 12)])
