"""Secrets against Python's regular expressions; all texts and credentials are made up."""

from __future__ import annotations

import random
import re
import time

from snapdeck.llm.secrets import BASE_RULES, MORE_RULES, SecretRule, find_secrets, trigram_query

PIECES = ["password", "PassWd", "api_key", "apikey", "token", "secret", "\"", "'", " ", ":", "=", "abc12", "x", "\n", "é", "\U0001f642",
          "AKIA", "Z9" * 9, "0af3" * 5, "beef", "ghp_", "gho", "a1B2" * 10, "-----BEGIN PRIVATE KEY-----"]


def plain_spans(text):
    found = []
    for rank, rule in enumerate(BASE_RULES + MORE_RULES):
        for match in re.finditer(rule.expression, text or "", re.IGNORECASE | re.ASCII if rule.any_case else 0):
            if len(match[match.re.groups]) >= rule.least:
                found.append((match.start(), rank, rule.kind, match.end()))
    return sorted(found)


def test_spans_are_those_of_a_plain_search(spark):
    random.seed(3)
    texts = ["".join(random.choices(PIECES, k=random.randrange(60))) for _ in range(400)] + [None, "", "f" * 24, "f" * 23]
    rows = [(i, text, "kind", 1) for i, text in enumerate(texts)] + [(0, texts[0], "kind", 1), (None, texts[1], None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kinds string, candidate int")
    found = find_secrets(docs).collect()
    assert len(found) == len(rows)
    known = {i: text for i, text, _, _ in rows}
    assert sum(len(r.spans) for r in found) > 500
    assert [r.doc_id for r in found if [tuple(span) for span in r.spans] != plain_spans(known[r.doc_id])] == []
    assert find_secrets(docs.limit(0)).count() == 0


def test_time_grows_with_the_matches(spark):
    text = ("0123456789abcdef" * 2 + " ") * 100_000
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    started = time.monotonic()
    spans = find_secrets(docs).first().spans
    assert [(s.start, s.end) for s in spans] == [(33 * i, 33 * i + 32) for i in range(100_000)]
    assert time.monotonic() - started < 60


def test_trigram_queries_come_from_the_expressions():
    assert trigram_query("[0-9a-f]{24,}") == [] == trigram_query("ab|c+")
    assert trigram_query("AKIA[A-Z0-9]{16,}") == [[{"aki", "kia"}]]
    assert trigram_query("(foo|ba_?r)['\"]?x*long") == [[{"ba_", "a_r"}, {"bar"}, {"foo"}], [{"lon", "ong"}]]


def test_a_rule_of_ones_own(spark):
    # A made-up token format.
    docs = spark.createDataFrame([(1, "my key_ab-77 and key_zz-1"), (2, "key_")], "doc_id long, text string")
    found = find_secrets(docs, (SecretRule("own", "key_[a-z]+-([0-9]+)", least=2),)).collect()
    assert {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in found} == {1: [("own", 3, 12)], 2: []}
