"""Tests for customer data erasure. All addresses are synthetic."""

import shutil
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows
from tests.frames import create_df
from tests.shop import Shop
from tillhouse.config import load_config
from tillhouse.jobs.erasure import erase_customers
from tillhouse.plans.tables import DIM_CUSTOMERS, SILVER_CUSTOMERS
from tillhouse.sinks.warehouse import Warehouse

COUNTS = [
    ("raw_customers", 2, 1),
    ("silver_customers_observations", 2, 1),
    ("silver_customers", 2, 1),
    ("dim_customers", 1, 1),
    ("dim_customers_changes", 2, 1),
]


def export(shop, month):
    addresses = {
        "1" if month == 2 else 1: f"{month} Secret Row",
        2: f"{month} Open Row",
        None: "No Row",
    }
    documents = (
        {"customer_id": key, "customer_address": address}
        for key, address in addresses.items()
    )
    shop.export("customers", f"2024-0{month}-01", *documents)
    shop.refresh()


@pytest.fixture
def shop(warehouse, tmp_path):
    shop = Shop(warehouse, tmp_path)
    defaults = load_config()
    sections = ("files", "external", "topics", "collections")
    other_feeds = [
        f"{section}.{name}"
        for section in sections
        for name in getattr(defaults, section)
        if name != "customers"
    ]
    shop.configure(
        *(f"{prefix}.enabled = false" for prefix in (*other_feeds, "governance"))
    )
    for month in (2, 3):
        export(shop, month)
    return shop


def erase(shop, warehouse):
    customer_ids_df = create_df(
        warehouse.spark, "customer_id long", [(1,), (1,), (99,), (None,)]
    )
    return erase_customers(warehouse, load_config(shop.config_file), customer_ids_df)


def find_files_with_secret(shop):
    files = Path(urlparse(shop.warehouse.root).path).rglob("*.parquet")
    return [
        str(file)
        for file in files
        if "Secret" in str(pq.ParquetFile(file).read().to_pylist())
    ]


def test_rerun_completes_interrupted_erasure_and_lists_folders_for_manual_deletion(
    spark, shop, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(shop.warehouse, "rewrite_loads", lambda *_: 1 / 0)
        erase(shop, shop.warehouse)
    reopened_warehouse = Warehouse(spark, shop.warehouse.root, shop.warehouse.catalog)
    counts, leftover_folders = erase(shop, reopened_warehouse)
    assert_same_rows(counts, COUNTS)
    assert find_files_with_secret(shop)
    for folder in leftover_folders:
        shutil.rmtree(urlparse(folder).path)
    assert (
        find_files_with_secret(shop) == erase(shop, reopened_warehouse).leftovers == []
    )
    export(shop, 4)
    assert_same_rows(
        shop.warehouse.read(DIM_CUSTOMERS).select("customer_address"), [("4 Open Row",)]
    )
