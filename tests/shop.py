"""Test harness for a small synthetic shop, with all nine source feeds, a config file and a warehouse."""

import json

import pyarrow.parquet as pq

from tests.awkward import to_arrow
from tests.frames import ParquetStreamSource, make_message
from tillhouse.audit.log import AuditLog
from tillhouse.config import load_config
from tillhouse.jobs.refresh import refresh
from tillhouse.plans import tables
from tillhouse.sources.topics import MESSAGE_SCHEMA

POS_HEADER = "transaction_date,store_id,customer_id,product_id,quantity\n"
INITIAL_SALES = [
    ("batch-1-1-1-2024-01-05", "North", 4.0),
    ("stream-1-1-2024-01-05", None, 2.0),
]


class Shop:
    def __init__(self, warehouse, folder):
        self.warehouse = warehouse
        self.folder = folder
        self.config_file = str(folder / "shop.toml")
        self.orders = ParquetStreamSource(
            warehouse.spark, folder / "orders", MESSAGE_SCHEMA
        )
        self.inventory = ParquetStreamSource(
            warehouse.spark, folder / "inventory", MESSAGE_SCHEMA
        )
        self.configure()

    def configure(self, *lines):
        path_settings = [
            f'warehouse.root = "{self.warehouse.root}"',
            f'landing.root = "{self.folder}"',
        ]
        self.land(
            "shop.toml",
            "\n".join(
                [
                    *path_settings,
                    f'warehouse.catalog = "{self.warehouse.catalog}"',
                    *lines,
                ]
            ),
        )

    def land(self, relative_path, content):
        (self.folder / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (self.folder / relative_path).write_text(content)

    def export(self, collection, export_date, *documents):
        self.land(
            f"{collection}/{export_date}/part.json",
            "\n".join(map(json.dumps, documents)),
        )

    def refresh(self, **overrides):
        return refresh(self.warehouse, load_config(self.config_file, **overrides))

    def sales(self):
        return self.warehouse.read(tables.FACT_SALES).select(
            "transaction_id", "data_region", "total_revenue"
        )

    def runs_of(self, task_name):
        runs = (
            AuditLog(self.warehouse)
            .numbered()
            .filter(f"task_name = '{task_name}'")
            .orderBy("run_no")
        )
        return [
            (run.execution_status, run.records_processed, run.records_failed)
            for run in runs.collect()
        ]


def create_shop(warehouse, folder):
    """Create a test shop and write the initial batch for each source feed."""
    shop = Shop(warehouse, folder)
    shop.land(
        "transactions/1.csv",
        POS_HEADER + "2024-01-05,1,1,1,2\n2024-01-05,1,1,9,1\n2024-01-06,1,1,1,0\n",
    )
    shop.land("stores/1.csv", "store_id,region_id,store_country\n1,1,USA\n")
    shop.land(
        "regions/1.csv",
        "region_id,sales_region,sales_district\n1,North,Docks\n1,North,Docks\n",
    )
    shop.land("calendar/1.csv", "calendar_date\n2024-01-05\n")
    shop.land(
        "returns/1.csv", "return_date,product_id,store_id,quantity\n2024-01-07,1,1,1\n"
    )
    shared_keys = {"store_id": 2, "product_id": 1}
    shop.orders.deliver(
        [
            make_message(
                0,
                **shared_keys,
                transaction_date="2024-01-05",
                customer_id=1,
                quantity=1,
            )
        ]
    )
    shop.inventory.deliver(
        [make_message(0, **shared_keys, inventory_date="2024-01-05", reorder_flag=1)]
    )
    shop.export(
        "products",
        "2024-01-01",
        {"product_id": 1, "product_retail_price": 2, "product_cost": 1},
    )
    shop.export(
        "customers",
        "2024-01-01",
        {"customer_id": 1, "customer_address": "1 Test Row"},
        {"first_name": "X"},
    )
    pq.write_table(
        to_arrow("reader_grants", [("a@example.com", "country", "USA")]),
        folder / "reader_grants",
    )
    return shop
