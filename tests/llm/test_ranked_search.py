"""Ranked search, against scores of all pairs of queries and documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from snapdeck.llm import ranked_search

SCHEMA = "doc_id bigint, text string, rank int, score string, query int, block int"


def documents(spark, rows):
    """Rows of (doc_id, text), with extra columns named like the operator's own."""
    return spark.createDataFrame([(i, t, 1, "s", 2, 3) for i, t in rows], SCHEMA)


def terms(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def brute_force(docs, items, k):
    bags = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    count = sum(bool(bag) for _, bag in bags)
    length = sum(bag.total() for _, bag in bags)
    holding = Counter(term for _, bag in bags for term in bag)
    found = []
    for item_id, text in items:
        scores = []
        for doc_id, bag in bags:
            score = 0
            for term in terms(text):
                if bag[term]:
                    weight = math.floor(1000 * math.log((2 * count + 2) / (2 * holding[term] + 1)))
                    m = 75 + 25 * bag.total() * count // length
                    score += weight * (10**9 * bag[term] // (1000 * bag[term] + 12 * m))
            if score:
                scores.append((-score, doc_id))
        found += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


def corpus(seed):
    random.seed(seed)
    languages = [[f"{letter}{i}" for i in range(150)] for letter in ("a", "É", "ñ")]
    weights = [1 / (i + 1) for i in range(150)]
    docs = [(i, " ".join(random.choices(languages[i % 3], weights, k=random.randrange(1, 120)))) for i in range(400)]
    docs += [(i + 400, text) for i, text in docs[:60]]  # equal scores
    docs += [(900, None), (901, ""), (902, " .,! "), (903, "A1 a1,A1-a2\x7fa3 " * 3000)]
    items = [(i, " ".join(random.choices(languages[i % 3], k=random.randrange(1, 30)))) for i in range(70)]
    return docs, items + [(70, None), (71, "..."), (72, "unknownword"), (73, "A1 a1 A2")]


def test_ranks_are_those_of_all_pairs(spark):
    docs, items = corpus(1)
    queries = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    found = ranked_search.best_documents(documents(spark, docs).repartition(3), queries, 5).collect()
    assert sorted(map(tuple, found)) == brute_force(docs, items, 5)


def test_queries_in_several_passes_and_trees(spark, monkeypatch):
    docs, items = corpus(2)
    monkeypatch.setattr(ranked_search, "PASS_CHARS", 1500)
    monkeypatch.setattr(ranked_search, "TREE_TERMS", 200)
    queries = spark.createDataFrame(items, "item_id long, text string")
    assert len(ranked_search.tree_ranges(ranked_search.Queries.build([text for _, text in items]))) > 3
    found = ranked_search.best_documents(documents(spark, docs), queries, 20).collect()
    assert sorted(map(tuple, found)) == brute_force(docs, items, 20)


def test_pairs_of_batches_are_skipped(monkeypatch):
    """Unlike batches are never scored: each document matches one query only."""
    count = 512
    queries = ranked_search.Queries.build([f"w{i // 8}" for i in range(count)])
    search = ranked_search.Search(queries, (0, count), np.full(len(queries.terms), 7), 1)
    scored = []
    keep = ranked_search.Search.keep
    monkeypatch.setattr(ranked_search.Search, "keep",
                        lambda self, mine, ids, scores: (scored.append(scores.size), keep(self, mine, ids, scores)))
    search.add(np.arange(64), np.arange(64), np.arange(64), np.full(64, 3))
    assert (search.scores == 21).all()
    assert sum(scored) < count * 64 / 3


def test_empty_tables_and_rows_without_ids(spark):
    queries = spark.createDataFrame([(1, "one two")], "item_id long, text string")
    assert ranked_search.best_documents(documents(spark, []), queries).collect() == []
    docs = documents(spark, [(None, "one"), (4, "one"), (4, "one"), (5, None)])
    assert ranked_search.best_documents(docs, queries.limit(0)).collect() == []
    found = ranked_search.best_documents(docs, queries).collect()
    assert sorted((row.rank, row.doc_id) for row in found) == [(1, 4), (2, 4), (3, None)]
