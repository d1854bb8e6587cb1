"""Reference SQL of the named queries, written for DuckDB over the same tables registered as views.

Each ``sql/<query>.sql`` states what its query returns in plain SQL (often as a naive self-join or correlated
subquery that is fine on a sample but would not scale); the Spark jobs must return the same rows.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL text."""
    folder = resources.files("facetry.plans") / "sql"
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }
