"""Deployment configuration: feeds, schemas, rules and paths. See ``defaults.toml`` for a description of each key."""

from __future__ import annotations

import posixpath
import re
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, datetime
from importlib import resources
from pathlib import Path
from typing import Any

from tillhouse.operators.quality import Rules
from tillhouse.sinks.table import Table


@dataclass(frozen=True, kw_only=True)
class Feed:
    """An input source with its landing path and target bronze table."""

    name: str
    path: str
    table: str

    @property
    def bronze_table(self) -> Table:
        return Table(
            "bronze",
            self.table,
            f"The {self.name} feed as it arrived",
            {"quality": "bronze"},
        )


@dataclass(frozen=True, kw_only=True)
class CsvFeed(Feed):
    """CSV files with a header row. ``types`` declares column types as DDL; undeclared types are inferred.

    Files can be split across tasks only when ``multiline`` is disabled.
    """

    types: str = ""
    multiline: bool = True
    files_per_batch: int = 10_000


@dataclass(frozen=True, kw_only=True)
class ExternalFeed(CsvFeed):
    """CSV files that are queried in place."""


@dataclass(frozen=True, kw_only=True)
class FileFeed(CsvFeed):
    """CSV files that are appended to a table as they arrive."""

    on_drift: str = "adapt"

    def __post_init__(self) -> None:
        if self.on_drift not in ("adapt", "fail", "rescue"):
            raise ValueError(
                f"on_drift of {self.name} must be 'adapt', 'fail' or 'rescue', not {self.on_drift!r}."
            )
        if self.on_drift == "rescue" and self.multiline:
            raise ValueError(
                f"To rescue lines, {self.name} must set multiline = false."
            )


@dataclass(frozen=True, kw_only=True)
class TopicFeed(Feed):
    """A topic of JSON messages. ``schema`` is the DDL schema of the payload fields to keep."""

    topic: str
    schema: str


@dataclass(frozen=True, kw_only=True)
class CollectionFeed(Feed):
    """A document collection loaded as a full snapshot. ``label`` identifies the source in the loaded rows."""

    collection: str
    label: str


@dataclass(frozen=True)
class Endpoint:
    """Connection settings for a message broker or document store: a Spark source format and its options."""

    format: str
    options: Mapping[str, Any] = field(default_factory=dict, repr=False)
    user: str = ""
    password: str = field(default="", repr=False)


@dataclass(frozen=True)
class GovernanceSettings:
    """Tag and grant sources, named policy bindings, and the reader identity used for verification."""

    tags: str
    grants: str
    tag_catalog: str
    verify_as: str
    assignments: Mapping[str, Mapping[str, str]]
    bindings: Mapping[str, str]
    enabled: bool = True


@dataclass(frozen=True)
class ModelSettings:
    """Training and test periods for the models."""

    trading_year: int
    forecast_from: date
    score_from: datetime


@dataclass(frozen=True)
class Config:
    """All deployment settings, with paths resolved and disabled feeds excluded."""

    root: str
    catalog: str
    feed_first_load: bool
    spark: Mapping[str, Any] = field(repr=False)
    day_formats: tuple[str, ...]
    files: Mapping[str, FileFeed]
    external: Mapping[str, ExternalFeed]
    topics: Mapping[str, TopicFeed]
    collections: Mapping[str, CollectionFeed]
    broker: Endpoint
    document_store: Endpoint
    rules: Mapping[str, Rules]
    governance: GovernanceSettings
    models: ModelSettings

    def __post_init__(self) -> None:
        for name in (self.catalog, *(feed.table for feed in self.feeds.values())):
            if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII):
                raise ValueError(
                    f"{name!r} cannot be a SQL name; use letters, digits and underscores."
                )

    @property
    def feeds(self) -> dict[str, Feed]:
        """All enabled feeds by name."""
        return {**self.files, **self.external, **self.topics, **self.collections}


def load_config(
    path: str | Path | None = None, **overrides: Mapping[str, Any]
) -> Config:
    """Merge the defaults, the TOML file at ``path`` and ``overrides`` (keyed by section), in that order."""
    defaults = tomllib.loads(
        resources.files(__package__).joinpath("defaults.toml").read_text("utf-8")
    )
    values = _merge_config(
        _merge_config(
            defaults, tomllib.loads(Path(path).read_text("utf-8")) if path else {}
        ),
        overrides,
    )
    unknown_keys = [name for name in values if name not in defaults]
    for section in ("warehouse", "landing", "rules"):
        unknown_keys += [
            f"{section}.{key}" for key in values[section].keys() - defaults[section]
        ]
    if unknown_keys:
        raise ValueError(f"Unknown settings: {', '.join(unknown_keys)}")

    def resolve_path(location: str) -> str:
        return (
            location
            if not location or ":/" in location
            else posixpath.join(values["landing"]["root"], location)
        )

    def build_feeds(section: str, feed_cls: type[Feed]) -> dict[str, Any]:
        return {
            name: feed_cls(
                **{
                    **settings,
                    "name": name,
                    "path": resolve_path(settings.get("path", name)),
                }
            )
            for name, settings in values[section].items()
            if settings.pop("enabled", True)
        }

    governance = values["governance"] | {
        key: resolve_path(values["governance"][key]) for key in ("tags", "grants")
    }
    return Config(
        root=values["warehouse"]["root"],
        catalog=values["warehouse"]["catalog"],
        feed_first_load=values["warehouse"]["feed_first_load"],
        spark=values["spark"],
        day_formats=tuple(values["landing"]["day_formats"]),
        files=build_feeds("files", FileFeed),
        external=build_feeds("external", ExternalFeed),
        topics=build_feeds("topics", TopicFeed),
        collections=build_feeds("collections", CollectionFeed),
        broker=Endpoint(**values["broker"]),
        document_store=Endpoint(**values["document_store"]),
        rules=values["rules"],
        governance=GovernanceSettings(**governance),
        models=ModelSettings(**values["models"]),
    )


def _merge_config(
    base: Mapping[str, Any], overrides: Mapping[str, Any]
) -> dict[str, Any]:
    merged = dict(base)
    for key, value in overrides.items():
        merged[key] = (
            _merge_config(base.get(key, {}), value)
            if isinstance(value, Mapping)
            else value
        )
    return merged
