"""Table definitions for the retail model, including descriptions, keys and storage layout."""

from __future__ import annotations

from typing import Any

from tillhouse.operators.history import START_AT_COLUMN
from tillhouse.sinks.table import Table

SHELF_KEY = ("store_id", "product_id")


def silver_table(name: str, comment: str, **layout: Any) -> Table:
    return Table("silver", name, comment, {"quality": "silver"}, **layout)


def gold_table(
    name: str, comment: str, sensitivity: str, owner: str = "Analytics", **layout: Any
) -> Table:
    return Table(
        "gold",
        name,
        comment,
        {"owner_team": owner, "data_sensitivity": sensitivity},
        **layout,
    )


def audit_table(name: str, comment: str, **layout: Any) -> Table:
    return Table("audit", name, comment, {"quality": "audit"}, **layout)


SILVER_TRANSACTIONS = silver_table(
    "silver_transactions",
    "Till lines and live orders that meet every rule",
    key=("transaction_id",),
)
QUARANTINE_TRANSACTIONS = audit_table(
    "quarantine_transactions",
    "Transactions that break a rule, with the reasons",
    key=("transaction_id",),
)
SILVER_STORES = silver_table(
    "silver_stores",
    "One row per store, with its region and district",
    key=("store_id",),
)
SILVER_RETURNS = silver_table("silver_returns", "Distinct returns that meet every rule")
SILVER_INVENTORY = silver_table(
    "silver_inventory",
    "One stock reading per store, product and date",
    key=(*SHELF_KEY, "inventory_date"),
)
SILVER_CUSTOMERS = silver_table(
    "silver_customers",
    "Every version of every customer",
    key=("customer_id", START_AT_COLUMN),
)
SILVER_PRODUCTS = silver_table(
    "silver_products",
    "Every price and cost of every product",
    key=("product_id", START_AT_COLUMN),
)

DIM_CUSTOMERS = gold_table(
    "dim_customers",
    "The current version of every customer",
    "high",
    key=("customer_id",),
)
DIM_PRODUCTS = gold_table(
    "dim_products", "The current version of every product", "low", key=("product_id",)
)
DIM_STORES = gold_table(
    "dim_stores", "Stores with their region and district", "low", key=("store_id",)
)
DIM_CALENDAR = gold_table(
    "dim_calendar", "The calendar as it was landed", "low", owner="DataEngineering"
)
FACT_SALES = gold_table(
    "fact_sales",
    "Revenue and profit per sale, at current prices",
    "medium",
    key=("transaction_id",),
    cluster_by=SHELF_KEY,
)
FACT_RETURNS = gold_table(
    "fact_returns",
    "Returned units and their current cost",
    "medium",
    key=("return_date", *SHELF_KEY, "returned_quantity"),
    cluster_by=SHELF_KEY,
)
FACT_INVENTORY = gold_table(
    "fact_inventory_snapshot",
    "Every stock reading",
    "medium",
    key=(*SHELF_KEY, "inventory_date"),
    cluster_by=SHELF_KEY,
)

# Source feeds required by each table. A table is omitted from deployments that lack any of its feeds.
_SALES_FEEDS = frozenset({"transactions", "orders"})
_STORE_FEEDS = frozenset({"stores", "regions"})
SILVER_FEEDS = {
    SILVER_TRANSACTIONS: _SALES_FEEDS,
    QUARANTINE_TRANSACTIONS: _SALES_FEEDS,
    SILVER_STORES: _STORE_FEEDS,
    SILVER_RETURNS: {"returns"},
    SILVER_INVENTORY: {"inventory"},
    SILVER_CUSTOMERS: {"customers"},
    SILVER_PRODUCTS: {"products"},
}
GOLD_FEEDS = {
    DIM_CUSTOMERS: {"customers"},
    DIM_PRODUCTS: {"products"},
    DIM_STORES: _STORE_FEEDS,
    DIM_CALENDAR: {"calendar"},
    FACT_SALES: _SALES_FEEDS | _STORE_FEEDS | {"products"},
    FACT_RETURNS: _STORE_FEEDS | {"returns", "products"},
    FACT_INVENTORY: _STORE_FEEDS | {"inventory", "products"},
}
