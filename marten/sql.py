"""Reference SQL of the queries whose results plain SQL can state.

Each statement is DuckDB SQL over the raw tables registered as views under
their own names, kept as a ``.sql`` file beside the query code in
``marten/plans/sql``; the tests compare the Spark queries with them.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Reference SQL by query name."""
    folder = resources.files("marten.plans") / "sql"
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }
