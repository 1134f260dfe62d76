"""Reference SQL for the queries whose result SQL can state exactly.

Each query's DuckDB SQL sits beside its transform as ``<query>.sql`` in
:mod:`coinsight.operators`; it reads the landed tables as views named
``catalog_responses``, ``quote_responses`` and ``quote_history``.  The test
suite runs it with DuckDB and compares the rows with the Spark query.
"""

from __future__ import annotations

from importlib import resources


def reference_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL text."""
    folder = resources.files("coinsight.operators")
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
