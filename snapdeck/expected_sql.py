"""Expected results of the queries as DuckDB SQL, for tests that compare a Spark result with DuckDB.

Each ``.sql`` file sits in a ``sql`` folder beside the module of its query and
is written for DuckDB with every source table registered as a view under its
own name.  The SQL states what a query returns; the Spark code computes it.
"""

from __future__ import annotations

from importlib import resources

SQL_PACKAGES = ("snapdeck.operators", "snapdeck.plans", "snapdeck.streaming")


def expected_sql() -> dict[str, str]:
    """Query name to DuckDB SQL, for every query that has one."""
    out: dict[str, str] = {}
    for package in SQL_PACKAGES:
        folder = resources.files(package).joinpath("sql")
        if not folder.is_dir():
            continue
        for item in sorted(folder.iterdir(), key=lambda p: p.name):
            if item.name.endswith(".sql"):
                out[item.name[:-4]] = item.read_text(encoding="utf-8")
    return out
