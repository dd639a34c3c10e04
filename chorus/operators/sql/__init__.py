"""Reference SQL (DuckDB dialect) stating what the queries return.

Each file computes one query from the raw tables, registered as views under
their table names, with plain unions and joins; the tests run it next to the
Spark plan and compare the two results.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The reference SQL of one query, from its file or a module."""
    path = resources.files(__package__).joinpath(f"{name}.sql")
    if path.is_file():
        return path.read_text()
    from chorus.operators.sql import enrichment, metrics, statuses

    if name == "monitor_discussions":
        return enrichment.monitor_discussions()
    return {**statuses.QUERIES, **enrichment.QUERIES, **metrics.QUERIES}[name]


def available() -> list[str]:
    from chorus.operators.sql import enrichment, metrics, statuses

    files = [p.name[:-4] for p in resources.files(__package__).iterdir()
             if p.name.endswith(".sql")]
    return sorted(set(files) | set(statuses.QUERIES) | set(enrichment.QUERIES)
                  | set(metrics.QUERIES))
