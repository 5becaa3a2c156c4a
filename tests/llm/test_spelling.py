"""Spelling variants, against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

from snapdeck.llm import spelling

SCHEMA = "doc_id bigint, text string, word string, n int, form string, branch int"


def documents(spark, rows):
    """Rows of (doc_id, text), with extra columns named like the operator's own."""
    return spark.createDataFrame([(i, t, "w", 1, "f", 2) for i, t in rows], SCHEMA)


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def counted(rows, every):
    words = Counter()
    for doc_id, text in rows:
        for run in re.findall("[a-zÀ-ÿ]+", lowered(text)):
            code = zlib.crc32(f"{doc_id}:{run}".encode())
            if every and code % every == 0:
                run = run[:code % len(run)] + run[code % len(run) + 1:]
            words[run] += 1
    return {word: n for word, n in words.items() if len(word) >= 5 and n >= 3}


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def brute_force(rows, every=None):
    words = counted(rows, every)
    near = {word: [other for other in words if one_apart(word, other)] for word in words}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-words[other], other), default=None)
        forms[word] = best if best and words[best] >= 2 * words[word] else None
    found = []
    for word, n in words.items():
        root = word
        while forms[root]:
            root = forms[root]
        found.append((word, forms[word], root, n, len(near[word]), words.get(forms[word])))
    return sorted(found)


def test_variants_are_those_of_all_pairs(spark):
    random.seed(11)
    syllables = ["the", "re", "ing", "an", "ción", "ß", "er", "st", "o", "ñe"]
    bases = ["".join(random.choices(syllables, k=random.randrange(2, 5))) for _ in range(90)]
    texts = [" ".join(random.choices(bases, weights=range(90), k=400)) for _ in range(60)]
    for i, text in enumerate(texts):
        letters = list(text)
        for _ in range(60):
            letters[random.randrange(len(letters))] = random.choice(["a", "e", "", "rr", "É", "x"])
        texts[i] = "".join(letters)
    rows = list(enumerate(texts)) + [(100, None), (101, ""), (102, "THEING Theing, theing;theing"), (103, "z" * 9000),
                                     (104, "z" * 9000), (105, "z" * 9000 + " " + "z" * 9001), (106, "z" * 9001),
                                     (107, "z" * 9001), (108, "lantern " * 12 + "lanterm " * 6 + "lantorm " * 3)]
    for every in (None, 7):
        found = spelling.group_spellings(documents(spark, rows), every=every).collect()
        expected = brute_force(rows, every)
        assert sorted(map(tuple, found)) == expected
        assert sum(row[1] is not None for row in expected) > 50
        assert any(row[1] != row[2] and row[1] for row in expected)


def test_long_texts_are_cut_between_words(monkeypatch):
    monkeypatch.setattr(spelling, "SLICE_BYTES", 10)
    text = "some wórds, and somewhatlongerwords there; " * 20
    assert "".join(spelling.text_pieces(text)) == text
    assert [run for piece in spelling.text_pieces(text) for run in spelling.RUN.findall(piece)] == spelling.RUN.findall(text)


def test_empty_tables_and_rows_without_ids(spark):
    assert spelling.group_spellings(documents(spark, [])).collect() == []
    found = spelling.group_spellings(documents(spark, [(None, "words words words")]), every=97).collect()
    assert [tuple(row) for row in found] == [("words", None, "words", 3, 0, None)]
