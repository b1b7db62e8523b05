"""Reference SQL, one file per query, stating what the query returns.

Each ``<query>.sql`` runs on DuckDB over the input tables registered as
views under their own names. The tests compare every query with its file.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Query name -> reference SQL text."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(_HERE.glob("*.sql"))}
