"""Exact copies and similar documents, against plain comparisons of small tables."""

from __future__ import annotations

import hashlib
import random

import pytest

from snapdeck.llm import exact_dedup, jaccard_join
from snapdeck.llm.components import connected_components

SCHEMA = "doc_id bigint, text string, keep string, digest string, family string"


def documents(spark, rows):
    """Rows of (doc_id, text), with extra columns named like the operators' own."""
    return spark.createDataFrame([(i, t, "k", "d", "f") for i, t in rows], SCHEMA)


def test_the_greatest_id_stays_once(spark):
    rows = [(1, "Same"), (5, "same"), (5, "same"), (2, "É"), (3, "é"), (None, None), (7, ""), (8, "x" * 300_000)]
    found = exact_dedup.copy_groups(documents(spark, rows)).collect()
    assert sorted((r.doc_id or 0, r.keep_id, r.group_size) for r in found) == [
        (0, 7, 2), (1, 5, 3), (2, 2, 1), (3, 3, 1), (5, 5, 3), (5, 5, 3), (7, 7, 2), (8, 8, 1)]
    assert sum(r.kept for r in found) == 5
    assert {r.text_sha256 for r in found if r.doc_id == 1} == {hashlib.sha256(b"same").hexdigest()}
    kept = exact_dedup.drop_copies(documents(spark, rows))
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 5, 7, 8]
    assert kept.columns == ["doc_id", "text", "keep", "digest", "family"]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a bigint, b bigint")
    found = {r.node: r.root for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, 101: 100}


def brute_force(rows, size, percent):
    sets = []
    for _, text in rows:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    component = [i for i, _ in rows]
    for _ in rows:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= percent * len(x | y):
                    component[a] = component[b] = min(component[a], component[b])
    return sorted((i, len(s), c) for (i, _), s, c in zip(rows, sets, component))


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_links_are_those_of_all_pairs(spark, size, percent):
    random.seed(3)
    rows = [(100, None), (101, " \n "), (102, "one two"), (103, "One  two"), (104, "two one")]
    for group in range(6):
        base = [f"w{random.randrange(500)}" for _ in range(random.choice((12, 40, 150)))]
        for copy in range(8):
            changed = [f"new{random.random()}" if random.random() < copy / 250 else word for word in base]
            rows.append((group * 10 + copy, " ".join(changed)))
    found = jaccard_join.join_similar(documents(spark, rows), size, percent).collect()
    assert sorted(map(tuple, found)) == brute_force(rows, size, percent)


def test_empty_tables(spark):
    empty = documents(spark, [])
    assert exact_dedup.copy_groups(empty).collect() == []
    assert jaccard_join.join_similar(empty).collect() == []
    assert jaccard_join.keep_one_of_each(empty).columns == empty.columns
