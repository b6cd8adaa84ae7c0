"""Find data that no table needs any more. The storage owner is responsible for deleting it between runs."""

from __future__ import annotations

from tillhouse.plans.tables import GOLD_FEEDS
from tillhouse.sinks.change_feed import unrecorded_versions
from tillhouse.sinks.exports import list_exports
from tillhouse.sinks.warehouse import Warehouse


def find_expired_folders(warehouse: Warehouse, keep_versions: int = 2) -> list[str]:
    """List the folders of expired versions and failed writes.

    Versions with changes not yet recorded in the change feed are retained. So is one load of every
    collection snapshot, since it may be the only copy.
    """
    if keep_versions < 1:
        raise ValueError("At least the current version of each table must be kept.")
    expired_folders = []
    for table in warehouse.tables():
        retained_folders = [export.folder for export in list_exports(warehouse, table)]
        if table in GOLD_FEEDS:
            retained_folders += [
                warehouse.version(table, version - 1).folder
                for version in unrecorded_versions(warehouse, table)
            ]
        expired_folders += warehouse.superseded_folders(
            table, keep_versions, retained_folders
        )
    return expired_folders
