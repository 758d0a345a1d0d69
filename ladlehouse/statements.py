"""DuckDB reference queries for validating job output on small datasets.

Each statement is a file in a `sql` folder next to the code it describes. It reads the input tables as views of the
same name, and declares dependencies on other statements in its `-- uses:` line.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def statement_files() -> dict[str, Path]:
    """Map each statement name to its SQL file."""
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_statement(name: str) -> str:
    """Load the named statement as a self-contained query."""
    return prepend_ctes(_text(name))


def prepend_ctes(sql: str) -> str:
    """Prepend the direct and transitive dependencies of `sql` as common table expressions."""
    ctes = ",\n".join(
        f"{name} AS (\n{_text(name)})"
        for name in dict.fromkeys(_resolve_dependencies(sql))
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql}\n)" if ctes else sql


def _text(name: str) -> str:
    return statement_files()[name].read_text(encoding="utf-8")


def _resolve_dependencies(sql: str) -> list[str]:
    direct_deps = [
        name
        for line in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE)
        for name in line.split(", ")
    ]
    return [
        name
        for dep in direct_deps
        for name in (*_resolve_dependencies(_text(dep)), dep)
    ]
