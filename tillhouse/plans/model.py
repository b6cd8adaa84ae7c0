"""The whole retail model as lazy DataFrames, for analysis that does not need the tables stored."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, wraps

from pyspark.sql import DataFrame

from tillhouse.config import Config
from tillhouse.operators.history import (
    END_AT_COLUMN,
    START_AT_COLUMN,
    build_history,
    get_latest_records,
)
from tillhouse.operators.layout import project_dimension
from tillhouse.operators.quality import keep_valid
from tillhouse.plans import gold, silver
from tillhouse.plans.bronze import Bronze
from tillhouse.sinks.table import Table


def _table(compute: Callable[[RetailModel], DataFrame]) -> cached_property[DataFrame]:
    """Make an attribute of a table's definition, which is used only if the model has no stored copy of it."""

    @wraps(compute)
    def stored_or_computed(model: RetailModel) -> DataFrame:
        stored = model.stored(compute.__name__)
        return compute(model) if stored is None else stored

    return cached_property(stored_or_computed)


class RetailModel:
    """Each attribute is the table of that name. Spark plans a query through all layers and reads only what it uses."""

    def __init__(self, bronze: Bronze, config: Config):
        self.bronze = bronze
        self.config = config

    def stored(self, name: str) -> DataFrame | None:
        """The stored copy of a silver or gold table. A model that is not backed by a warehouse has none."""
        return None

    def table(self, table: Table) -> DataFrame:
        return getattr(self, table.name)

    @cached_property
    def sales_lines(self) -> DataFrame:
        """Till lines and live orders under one schema, repeats included."""
        return silver.sales_lines(
            self.bronze.read("transactions"),
            self.bronze.read("orders"),
            self.config.day_formats,
        )

    @cached_property
    def staged_transactions(self) -> DataFrame:
        """One line per transaction, before any rule."""
        return silver.deduplicate_transactions(self.sales_lines)

    @_table
    def silver_transactions(self) -> DataFrame:
        return keep_valid(self.staged_transactions, self.config.rules["transactions"])

    @cached_property
    def staged_returns(self) -> DataFrame:
        """The distinct returns, before any rule."""
        return silver.deduplicate_returns(
            self.bronze.read("returns"), self.config.day_formats
        )

    @_table
    def silver_returns(self) -> DataFrame:
        return keep_valid(self.staged_returns, self.config.rules["returns"])

    @_table
    def silver_inventory(self) -> DataFrame:
        return silver.get_latest_stock_readings(
            self.bronze.read("inventory"), day_formats=self.config.day_formats
        )

    @_table
    def silver_stores(self) -> DataFrame:
        return silver.join_stores_with_regions(
            self.bronze.read("stores"), self.bronze.read("regions")
        )

    @_table
    def silver_customers(self) -> DataFrame:
        return self._history(silver.CUSTOMERS)

    @_table
    def silver_products(self) -> DataFrame:
        return self._history(silver.PRODUCTS)

    @_table
    def dim_customers(self) -> DataFrame:
        return gold.build_current_dimension(self.silver_customers, "customer_id")

    @_table
    def dim_products(self) -> DataFrame:
        return gold.build_current_dimension(self.silver_products, "product_id")

    @_table
    def dim_stores(self) -> DataFrame:
        return self.silver_stores

    @_table
    def dim_calendar(self) -> DataFrame:
        return gold.build_calendar_dimension(self.bronze.read("calendar"))

    @_table
    def fact_sales(self) -> DataFrame:
        return gold.build_sales_fact(
            self.silver_transactions, self.current_prices, self.dim_stores
        )

    @_table
    def fact_returns(self) -> DataFrame:
        return gold.build_returns_fact(
            self.silver_returns, self.current_prices, self.dim_stores
        )

    @_table
    def fact_inventory_snapshot(self) -> DataFrame:
        return gold.build_inventory_fact(
            self.silver_inventory, self.current_products, self.dim_stores
        )

    @cached_property
    def current_customers(self) -> DataFrame:
        """The attributes of ``dim_customers``, for lookups that do not need to know since when they hold."""
        return self._current(silver.CUSTOMERS, "dim_customers")

    @cached_property
    def current_products(self) -> DataFrame:
        """The attributes of ``dim_products``, for lookups that do not need to know since when they hold."""
        return self._current(silver.PRODUCTS, "dim_products")

    @cached_property
    def current_prices(self) -> DataFrame:
        """Each product's price and cost. With large snapshots they are computed at once, to learn their size."""
        return project_dimension(
            self.current_products, "product_id", *gold.PRICE_COLUMNS
        )

    def snapshot_rows(self, master: silver.MasterData) -> DataFrame:
        """Every document of every snapshot of a collection, before any rule or deduplication."""
        return master.conform(*self.bronze.loads(master.feed).snapshots)

    def _valid_rows(self, master: silver.MasterData) -> DataFrame:
        return keep_valid(self.snapshot_rows(master), self.config.rules[master.feed])

    def _history(self, master: silver.MasterData) -> DataFrame:
        return build_history(self._valid_rows(master), master.tracking)

    def _current(self, master: silver.MasterData, dimension: str) -> DataFrame:
        if (stored := self.stored(dimension)) is not None:
            return stored.drop(START_AT_COLUMN, END_AT_COLUMN)
        return gold.with_string_key(
            get_latest_records(self._valid_rows(master), master.tracking),
            *master.tracking.keys,
        )
