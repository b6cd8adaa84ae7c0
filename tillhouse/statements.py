"""DuckDB SQL reference implementations of the tables and reports, run on the extracts for parity tests.

Each package keeps its statements in its ``sql`` directory. A ``-- uses:`` line declares a statement's dependencies.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def build_standalone_sql(name: str, *extra_roots: Path) -> str:
    """Return the named statement with its transitive dependencies prepended as common table expressions."""
    roots = (Path(__file__).parent, *extra_roots)
    paths = {path.stem: path for root in roots for path in root.glob("*/sql/*.sql")}
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = paths[cte_name].read_text("utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
