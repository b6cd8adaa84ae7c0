"""Table definitions and version metadata."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql.types import StructType

LAYERS = ("bronze", "silver", "gold", "audit")

# Suffixes of companion tables that hold copies of a table's rows and therefore need the same data protection.
CHANGES, OBSERVATIONS, UPDATES = ROW_COPIES = ("changes", "observations", "updates")


@dataclass(frozen=True)
class Table:
    """The definition of a stored table, identified by its layer (``area``) and ``name``.

    ``key`` lists the columns that identify a row, and ``cluster_by`` the columns that data files are sorted by.
    Appends are partitioned by ``partition_by``, a SQL expression that must evaluate to a non-null integer.
    """

    area: str
    name: str
    comment: str = field(default="", compare=False)
    properties: Mapping[str, str] = field(default_factory=dict, compare=False)
    key: tuple[str, ...] = field(default=(), compare=False)
    cluster_by: tuple[str, ...] = field(default=(), compare=False)
    partition_by: str | None = field(default=None, compare=False)

    def companion(self, suffix: str, comment: str, **layout: Any) -> Table:
        """Define a companion table in the same layer, with the same owner and sensitivity."""
        return Table(
            self.area, f"{self.name}_{suffix}", comment, self.properties, **layout
        )

    @property
    def original(self) -> Table:
        """The base table whose rows this table copies, or this table if it is not a copy."""
        base_name, _, suffix = self.name.rpartition("_")
        return (
            Table(self.area, base_name) if base_name and suffix in ROW_COPIES else self
        )


@dataclass(frozen=True)
class TableVersion:
    """A committed version of a table.

    ``folder`` is the data folder relative to the table path, or ``None`` for a linked table or view.
    ``notes`` holds commit metadata supplied by the writer.
    """

    number: int
    schema: StructType
    folder: str | None
    comment: str
    properties: Mapping[str, str]
    notes: Mapping[str, Any]

    def only_moved_from(self, other: TableVersion) -> bool:
        """Return whether both versions have a data folder and share the same schema, comment and properties."""
        unchanged = (self.schema, self.comment, self.properties) == (
            other.schema,
            other.comment,
            other.properties,
        )
        return unchanged and None not in (self.folder, other.folder)

    def to_json(self) -> str:
        return json.dumps({**vars(self), "schema": self.schema.jsonValue()}, indent=1)

    @classmethod
    def from_json(cls, text: str) -> TableVersion:
        values = json.loads(text)
        return cls(**{**values, "schema": StructType.fromJson(values["schema"])})
