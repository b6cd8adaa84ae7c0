"""Generate a catalog export from warehouse table and column metadata, for deployments without one."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillhouse.governance.tags import REQUIRED_TAGS, SCHEMA
from tillhouse.session import create_literal_df
from tillhouse.sinks.warehouse import Warehouse


def describe_warehouse(
    warehouse: Warehouse, catalog: str, assignments: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Return one row per tag for every stored table and column. Untagged objects get one row with a null tag.

    ``assignments`` maps ``area.table`` and ``area.table.column`` to tags. A table's owner and sensitivity
    come from its table properties unless an assignment overrides them.
    """
    rows = []
    for table in warehouse.tables():
        version, name = warehouse.current(table), f"{table.area}.{table.name}"
        property_tags = {
            tag: value
            for tag, value in version.properties.items()
            if tag in REQUIRED_TAGS
        }
        tags_by_column = {None: {**property_tags, **assignments.get(name, {})}}
        tags_by_column |= {
            column: assignments.get(f"{name}.{column}", {})
            for column in version.schema.names
        }
        for column, tags in tags_by_column.items():
            rows += [
                (catalog, table.area, table.name, column, *tag)
                for tag in tags.items() or [(None, None)]
            ]
    return create_literal_df(warehouse.spark, rows, SCHEMA)
