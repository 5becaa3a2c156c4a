"""Snapshot names: the Spark expressions agree with a plain-Python reading of the rule."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from snapdeck.functions.names import competition_code, name_date, snapshot_name

PREFIX = "raw_standings_"
EDGE = ["raw_standings_x", "raw_standings__20260501", "raw_standings_bsb-00604_20260509_backup",
        "raw_standings_aa_20260231", "other_aa_20260501", "raw_standings_aa_2026050",
        "raw_standings_aa_202605011", "raw_standings_aa_20260501", "raw_standings_", "",
        "Raw_standings_aa_20260501", "raw_standings_a_b_c_20261231"]


def python_code(name: str):
    m = re.match("^" + re.escape(PREFIX) + "(.*)_([^_]*)$", name)
    return m.group(1) if m else None


def python_date(name: str):
    m = re.match("^" + re.escape(PREFIX) + "(.*)_([0-9]{8})$", name)
    if not m:
        return None
    try:
        return dt.datetime.strptime(m.group(2), "%Y%m%d").date()
    except ValueError:
        return None


@settings(max_examples=1, deadline=None)
@given(st.lists(st.builds(lambda a, b: a + b, st.sampled_from(["", PREFIX, "raw_", "x_"]),
                          st.text(alphabet="ab_0123456789", max_size=14)),
                min_size=60, max_size=60))
def test_names_agree_with_python(spark, names):
    names = EDGE + names
    df = spark.createDataFrame([(n,) for n in names], "snapshot_name string")
    got = df.select("snapshot_name", competition_code("snapshot_name").alias("code"),
                    name_date("snapshot_name").alias("d")).collect()
    for r in got:
        assert r["code"] == python_code(r["snapshot_name"]), r["snapshot_name"]
        assert r["d"] == python_date(r["snapshot_name"]), r["snapshot_name"]


def test_names_round_trip(spark):
    df = spark.createDataFrame([("bsb-00604", dt.date(2026, 5, 9))], "code string, day date")
    name = df.select(snapshot_name("code", "day").alias("n")).first()["n"]
    assert name == "raw_standings_bsb-00604_20260509"
    back = spark.createDataFrame([(name,)], "n string").select(
        competition_code("n").alias("c"), name_date("n").alias("d")).first()
    assert (back["c"], back["d"]) == ("bsb-00604", dt.date(2026, 5, 9))
