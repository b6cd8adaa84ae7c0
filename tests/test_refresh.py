"""End-to-end refresh tests covering failed loads, malformed IDs and export retention."""

import pytest

from tests.compare import assert_same_rows
from tests.frames import utc_timestamp
from tests.shop import INITIAL_SALES, POS_HEADER, create_shop
from tillhouse.audit.queries import quarantine_all_feeds, run_history
from tillhouse.config import load_config
from tillhouse.jobs.retention import find_expired_folders
from tillhouse.plans import tables
from tillhouse.sinks.exports import list_exports
from tillhouse.sources.documents import EmptyCollectionError


@pytest.fixture
def shop(warehouse, tmp_path):
    return create_shop(warehouse, tmp_path)


def test_failed_load_blocks_downstream_layers_but_not_other_loads(shop):
    shop.export("products", "2024-02-01")
    with pytest.raises(EmptyCollectionError):
        shop.refresh()
    assert shop.runs_of("raw_orders") == [("SUCCESS", 1, 0)]
    assert shop.warehouse.version(tables.SILVER_TRANSACTIONS) is None


def test_malformed_ids_in_initial_load_do_not_drop_valid_sales(shop):
    csv_lines = [
        "2024-01-05,1,,1,2",
        "2024-01-05,1,,12345678901234567890,1",
        "2024-01-05,1.5,,9,1",
    ]
    shop.land("transactions/1.csv", POS_HEADER + "\n".join(csv_lines))
    shop.refresh(governance={"enabled": False})
    assert_same_rows(
        shop.sales(), [("batch-1-1-2024-01-05", "North", 4.0), INITIAL_SALES[1]]
    )
    assert shop.runs_of("transactions") == [("SUCCESS", 3, 2)]


def test_older_exports_are_retained_and_their_invalid_rows_quarantined(spark, shop):
    shop.export("customers", "2024-02-01", {"customer_id": 1})
    shop.refresh(governance={"enabled": False})
    quarantined_df = quarantine_all_feeds(spark, shop.config_file).filter(
        "dataset = 'customers'"
    )
    assert_same_rows(
        quarantined_df.select("record_time"), [(utc_timestamp("2024-01-01"),)]
    )
    exports = list_exports(
        shop.warehouse, load_config().collections["customers"].bronze_table
    )
    assert (
        len(exports) == 2
        and find_expired_folders(shop.warehouse, keep_versions=1) == []
    )
