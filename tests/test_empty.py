"""Every query runs on empty tables; the gate of an empty batch is open."""

from __future__ import annotations

import inspect
import os

import pytest

from snapdeck import queries, spec

SCHEMAS = {
    "competitions": spec.COMPETITION_SCHEMA,
    "standings_payloads": spec.PAYLOAD_SCHEMA,
    "raw_standings": spec.RAW_SCHEMA,
    "snapshot_manifest": spec.MANIFEST_SCHEMA,
    "validation_log": spec.LOG_SCHEMA,
    "standings_fact": spec.FACT_SCHEMA,
    "team_codes": spec.TEAM_CODE_SCHEMA,
    "logo_assets": spec.LOGO_ASSET_SCHEMA,
}
NAMES = sorted(n for n, f in vars(queries).items()
               if inspect.isfunction(f) and f.__module__ == queries.__name__
               and not n.startswith("_") and n != "default_load_time")


@pytest.fixture(scope="module")
def empty_root(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty"))
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(os.path.join(root, name))
    return root


@pytest.mark.parametrize("name", NAMES)
def test_query_runs_on_empty_tables(spark, empty_root, name):
    df = getattr(queries, name)(spark, empty_root)
    rows = df.collect()
    if name == "batch_gate":
        assert [tuple(r) for r in rows] == [(0, 0, 0, True)]
    elif name == "freshness":
        assert [tuple(r) for r in rows] == [(None, None)]
    elif name != "missing_snapshot_dates":
        assert rows == []
