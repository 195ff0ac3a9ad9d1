"""Reference SQL for queries whose result plain SQL can state exactly.

Each ``sql/<query>.sql`` file is written for DuckDB over the raw tables registered as views
under their own names; tests compare the Spark query with it row for row.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


PUBLISHED = "{published}"


def reference_sql() -> dict[str, str]:
    """Query name to DuckDB SQL. ``_published.sql`` holds shared CTEs of the published tables
    (current state, dimensions, risk, the fact); a query opening with ``WITH {published}``
    gets them spliced in."""
    shared = "\n".join(
        line for line in (SQL_DIR / "_published.sql").read_text().splitlines() if not line.startswith("--")
    )
    out = {}
    for p in sorted(SQL_DIR.glob("*.sql")):
        if p.stem.startswith("_"):
            continue
        out[p.stem] = p.read_text().replace(PUBLISHED, shared)
    return out
