"""Logo encoding and the team dimension's completeness checks."""

from __future__ import annotations

import string

from hypothesis import given, settings
from hypothesis import strategies as st

from snapdeck import spec
from snapdeck.operators import dimension as DM
from tests.builders import competitions

EXAMPLE = '<svg  a="b#c"> x+y ~*% é</svg>'
EXAMPLE_URI = "data:image/svg+xml;utf8,%3Csvg a=%22b%23c%22%3E x%2By ~%2A%25 %C3%A9%3C/svg%3E"


def assets(spark, rows):
    return spark.createDataFrame(rows, spec.LOGO_ASSET_SCHEMA)


def codes(spark, rows):
    return spark.createDataFrame(rows, spec.TEAM_CODE_SCHEMA)


KEPT_BYTES = frozenset(string.ascii_letters.encode() + string.digits.encode() + b" _.-~=:/;,()")


def python_uri(text: str) -> str:
    """The encoding byte by byte: kept characters stay, every other byte becomes %XX."""
    return "data:image/svg+xml;utf8," + "".join(
        chr(byte) if byte in KEPT_BYTES else f"%{byte:02X}" for byte in " ".join(text.split()).encode())


def test_example_encoding(spark):
    uri = DM.logo_data_uris(assets(spark, [("lg/light/aa_l.svg", EXAMPLE)])).first()
    assert uri["uri"] == EXAMPLE_URI
    assert uri["uri_length"] == len(EXAMPLE_URI)


@settings(max_examples=1, deadline=None)
@given(st.lists(st.text(alphabet=st.characters(codec="utf-8", exclude_categories=("Cs",)),
                        max_size=40), min_size=40, max_size=40))
def test_encoding_agrees_with_the_standard_library(spark, texts):
    extra = ["a\tb\r\nc\x1cd\x1fe f g　h", "  lead and trail  ", "\x85x y",
             "+%*~=:/;,()_.-#&?'\"<>[]{}|^`!$@", "%28 %2B + %20", "\u2028\u00e9\u00a0\u00fc"]
    rows = [(f"lg/light/c{i}_l.svg", t) for i, t in enumerate(texts + extra)]
    got = {r["code"]: r["uri"] for r in DM.logo_data_uris(assets(spark, rows)).collect()}
    for i, t in enumerate(texts + extra):
        assert got[f"c{i}"] == python_uri(t)


def test_path_rules(spark):
    rows = [("lg/light/aa_l.svg", "<svg/>"), ("lg/dark/aa_d.svg", "<svg/>"),
            ("lg/dark/bb_l.svg", "<svg/>"), ("lg/mono/aa_m.svg", "<svg/>"),
            ("lg/README.txt", "notes"), ("lg/light/a_b_l.svg", "<svg/>"),
            ("lg/light/aa_l.svg", "<svg/>")]
    got = sorted(tuple(r) for r in DM.logo_asset_index(assets(spark, rows))
                 .select("competition_code", "code", "variant").collect())
    assert got == [("lg", "a_b", "light"), ("lg", "aa", "dark"), ("lg", "aa", "light")]


def test_uri_length_boundary(spark):
    prefix = len("data:image/svg+xml;utf8,")
    ok = "a" * (spec.MAX_URI_LENGTH - prefix)
    rows = [("lg/light/ok_l.svg", ok), ("lg/light/no_l.svg", ok + "b")]
    got = [(r["code"], r["uri_length"]) for r in DM.oversized_logo_uris(assets(spark, rows)).collect()]
    assert got == [("no", spec.MAX_URI_LENGTH + 1)]


def _complete(spark):
    comps = competitions(spark, (("lg", 2), ("mm", 2)))
    mapping = [("lg", "Alpha", "al"), ("lg", "Beta", "BE"), ("mm", "Gamma", "ga"),
               ("mm", "Delta", "de")]
    files = [("lg/light/al_l.svg", "<svg>a</svg>"), ("lg/dark/al_d.svg", "<svg>A</svg>"),
             ("lg/light/be_l.svg", "<svg>b</svg>"), ("lg/dark/be_d.svg", "<svg>B</svg>"),
             ("mm/light/ga_l.svg", "<svg>g</svg>"), ("mm/dark/ga_d.svg", "<svg>G</svg>"),
             ("mm/light/de_l.svg", "<svg>d</svg>")]
    return comps, mapping, files


def test_dimension_accepts_only_complete_competitions(spark):
    comps, mapping, files = _complete(spark)
    rows, rejected = DM.build_team_dimension(codes(spark, mapping), assets(spark, files), comps)
    got = sorted((r["competition_code"], r["Team"], r["TeamCode"], r["LogoUrl"], r["LogoUrlDark"])
                 for r in rows.collect())
    assert got == [("lg", "Alpha", "AL", python_uri("<svg>a</svg>"), python_uri("<svg>A</svg>")),
                   ("lg", "Beta", "BE", python_uri("<svg>b</svg>"), python_uri("<svg>B</svg>"))]
    assert {r["competition_code"]: r["failed_checks"] for r in rejected.collect()} == {
        "mm": ["missing_logo"]}
    missing = DM.missing_logo_variants(codes(spark, mapping), assets(spark, files)).collect()
    assert [(r["Team"], r["variant"]) for r in missing] == [("Delta", "dark")]


def test_dimension_rejects_teams_mapped_twice(spark):
    comps, mapping, files = _complete(spark)
    mapping = mapping + [("lg", "Alpha", "ax")]
    rows, rejected = DM.build_team_dimension(codes(spark, mapping), assets(spark, files), comps)
    reasons = {r["competition_code"]: r["failed_checks"] for r in rejected.collect()}
    assert reasons["lg"] == ["team_mapped_twice", "missing_logo"]
    viol = {r["competition_code"]: (r["mapped_teams"], r["repeated_teams"])
            for r in DM.team_code_violations(codes(spark, mapping), comps).collect()}
    assert viol == {"lg": (2, 1)}
