"""Monetary measures for the star schema. Results are not rounded, and null inputs produce null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def revenue(quantity: str = "quantity", price: str = "product_retail_price") -> Column:
    """Return quantity multiplied by retail price."""
    return F.col(quantity) * F.col(price)


def cost(quantity: str = "quantity", unit_cost: str = "product_cost") -> Column:
    """Return quantity multiplied by unit cost."""
    return F.col(quantity) * F.col(unit_cost)


def profit(
    quantity: str = "quantity",
    price: str = "product_retail_price",
    unit_cost: str = "product_cost",
) -> Column:
    """Return revenue minus cost. The result may be negative."""
    return revenue(quantity, price) - cost(quantity, unit_cost)
