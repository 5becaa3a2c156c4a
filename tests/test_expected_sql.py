"""Every query with expected SQL gives the same rows as DuckDB over the test tables."""

from __future__ import annotations

import os

import pytest

from snapdeck import queries
from snapdeck.expected_sql import expected_sql
from tests.frames import compare, duckdb_over

SQL = expected_sql()
NAMES = sorted(n for n in SQL if hasattr(queries, n))
FOLDERS = ("sf0.01", "odd")


@pytest.fixture(scope="module")
def connections(data_dir):
    return {f: duckdb_over(os.path.join(data_dir, f)) for f in FOLDERS
            if os.path.isdir(os.path.join(data_dir, f))}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_expected_sql(spark, data_dir, connections, folder, name):
    if folder not in connections:
        pytest.skip(f"no {folder} tables")
    root = os.path.join(data_dir, folder)
    result = getattr(queries, name)(spark, root)
    assert compare(result, connections[folder], SQL[name]) is None
