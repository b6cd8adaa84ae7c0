"""Tests for the CLI commands, using a shared shop deployment built layer by layer through the CLI."""

from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from tests.awkward import to_arrow
from tests.compare import assert_same_rows
from tests.frames import utc_timestamp
from tests.shop import INITIAL_SALES, Shop, create_shop
from tillhouse import cli
from tillhouse.audit.log import AuditLog
from tillhouse.governance.verification import AUDIT_COLUMNS, PERSONAL_COLUMNS
from tillhouse.jobs.live import LIVE_TABLES
from tillhouse.jobs.refresh import GOVERNANCE_CHECKS
from tillhouse.jobs.reports import REPORTS, report_table
from tillhouse.reports.queries import revenue_by_country_region
from tillhouse.sinks.warehouse import Warehouse


def command(shop, *args):
    with patch.object(cli, "build_session", return_value=shop.warehouse.spark):
        return cli.main(["--config", shop.config_file, *args])


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    shop = create_shop(Warehouse.scratch(spark), tmp_path_factory.mktemp("shop"))
    for job in ("infer-schemas", "bronze", "silver", "gold", "govern", "verify"):
        assert command(shop, job) == 0
    return shop


@pytest.fixture(scope="module")
def published(shop):
    assert command(shop, "report", *REPORTS) == 0
    return {name: shop.warehouse.read(report_table(name)) for name in REPORTS}


def test_gold_is_populated_and_queryable_with_sql(shop, capsys):
    assert_same_rows(shop.sales(), INITIAL_SALES)
    command(
        shop,
        "sql",
        f"SELECT sum(total_revenue) FROM {shop.warehouse.catalog}_gold.fact_sales",
    )
    assert "6.0" in capsys.readouterr().out


@pytest.mark.parametrize("table", LIVE_TABLES)
def test_live_command_refreshes_table(shop, table):
    assert command(shop, "live", table) == 0
    assert shop.runs_of(table) == [("SUCCESS", 1, 0)]


def test_compaction_is_noop_for_single_batch_tables(shop, capsys):
    assert command(shop, "live", "current_stock") == command(shop, "compact") == 0
    assert "current_stock: 0 superseded rows fewer" in capsys.readouterr().out


@pytest.mark.parametrize("name", REPORTS)
def test_every_report_is_published_from_stored_tables(shop, published, name):
    assert published[name].count() == shop.warehouse.row_count(report_table(name))


def test_diagnostics_reconcile_with_stored_rows(published):
    expected_counts = [
        ("BATCH_CSV", 3, 0, 1, 0, 1, 1, 0),
        ("KAFKA_STREAM", 1, 0, 0, 0, 0, 1, 1),
    ]
    assert_same_rows(published["sales_row_reconciliation"], expected_counts)
    quarantined_df = published["quarantine_all_feeds"].select(
        "dataset", "record_id", "record_time"
    )
    expected = [
        ("transactions", "batch-1-1-1-2024-01-06", utc_timestamp("2024-01-06")),
        ("customers", None, utc_timestamp("2024-01-01")),
    ]
    assert_same_rows(quarantined_df, expected)


def test_deployment_reports_read_gold_without_recomputing(spark, shop):
    report_df = revenue_by_country_region(spark, shop.config_file)
    assert all("/gold/fact_sales/" in path for path in report_df.inputFiles())
    assert_same_rows(
        report_df.filter("total_level = 'all'").select("sales_rows", "total_revenue"),
        [(2, 6.0)],
    )


def test_pii_lineage_is_tracked_across_warehouse_tables(published):
    tagged_tables = [
        "bronze.raw_customers",
        "silver.silver_customers",
        "silver.silver_customers_observations",
    ]
    assert_same_rows(
        published["pii_lineage_reach"].select("dataset", "hops"),
        [
            *((f"retail.{name}", 0) for name in tagged_tables),
            ("retail.gold.dim_customers", 1),
        ],
    )
    untagged_df = published["untagged_pii_columns"].select("table_name")
    assert_same_rows(untagged_df, [("dim_customers",)])


def test_preview_applies_masks_and_row_filters_for_reader(shop, capsys):
    command(shop, "preview", "silver", "silver_customers", "--reader", "a@example.com")
    command(shop, "preview", "gold", "dim_stores", "--reader", "stranger@example.com")
    output = capsys.readouterr().out
    assert (
        "***MASKED_PII***" in output
        and "1 Test Row" not in output
        and "USA" not in output
    )


def test_table_with_tagged_column_gets_governed_view(spark, shop):
    governed_df = spark.table(f"{shop.warehouse.catalog}_bronze.raw_customers_governed")
    assert_same_rows(
        governed_df.select("customer_address"), [("***MASKED_PII***",)] * 2
    )


def test_view_audit_passes_and_rescued_data_is_empty(shop, capsys):
    assert command(shop, "audit-views") == command(shop, "rescued", "transactions") == 0
    output = capsys.readouterr().out
    assert (
        "Enforced: fact_sales" in output
        and "raw_text" in output
        and "ragged_line" not in output
    )


def test_copy_fails_when_feed_has_no_initial_load(shop, tmp_path):
    with pytest.raises(LookupError, match="first load"):
        command(shop, "copy", str(tmp_path))


def test_telemetry_summarizes_own_event_log_or_one_job_from_external_log(
    spark, shop, small_dir
):
    events_path = f"{small_dir}/run_events.parquet"
    job_id = spark.read.parquet(events_path).first().job_id
    assert (
        command(shop, "telemetry")
        == command(shop, "telemetry", events_path, "--job-id", job_id)
        == 0
    )
    runs_df = AuditLog(shop.warehouse).read().filter("task_name LIKE '%_run'")
    assert_same_rows(runs_df.select("job_name"), zip(["silver", "gold", job_id]))
    gold_runs_df = runs_df.filter("job_name = 'gold'").select(
        "execution_status", "records_processed"
    )
    assert_same_rows(gold_runs_df, [("COMPLETED", 8)])


def test_expired_folders_are_listed_but_not_deleted(shop, capsys):
    for _ in range(2):
        command(shop, "report", "access_matrix")
    capsys.readouterr()
    assert command(shop, "expired", "--keep", "1") == 0
    expired_paths = capsys.readouterr().out.split()
    assert expired_paths and all(map(shop.warehouse.files.exists, expired_paths))


def test_govern_reports_all_checks_and_exits_nonzero_on_failure(shop, capsys):
    tags = [
        ("retail", *column, "classification", "PII") for column in PERSONAL_COLUMNS[1:]
    ]
    tags += [("retail", *column, None, None) for column in AUDIT_COLUMNS]
    pq.write_table(to_arrow("catalog_tags", tags), shop.folder / "export")
    shop.configure('governance.tags = "export"')
    assert command(shop, "govern") == 1
    report = capsys.readouterr().out.splitlines()
    assert (
        len(report) == 8
        and report[0].startswith("FAILED")
        and "bronze.raw_customers" in report[0]
    )
    shop.configure()
    assert command(shop, "govern") == 0
    assert_same_rows(
        shop.warehouse.read(GOVERNANCE_CHECKS).filter("NOT passed").select("name"),
        [("PII column tags",)],
    )


def test_sql_resolves_governed_views_in_fresh_catalog(shop, tmp_path, capsys):
    fresh_shop = Shop(
        Warehouse(
            shop.warehouse.spark, shop.warehouse.root, f"{shop.warehouse.catalog}_later"
        ),
        tmp_path,
    )
    command(
        fresh_shop,
        "sql",
        f"SELECT customer_address FROM {fresh_shop.warehouse.catalog}_silver.silver_customers_governed",
    )
    assert "***MASKED_PII***" in capsys.readouterr().out


@pytest.mark.parametrize("name", ["shop.toml", "shop.yaml"])
def test_config_must_be_toml_and_specify_warehouse(tmp_path, name):
    (tmp_path / name).write_text("")
    with pytest.raises(SystemExit):
        cli.main(["--config", str(tmp_path / name), "refresh"])
