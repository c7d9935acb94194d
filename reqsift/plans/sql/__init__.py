"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<name>.sql`` file computes the result of the query ``name`` from the
raw tables, registered as views under their table names.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
