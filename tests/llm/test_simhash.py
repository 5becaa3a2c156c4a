"""SimHash links, against a comparison of all fingerprints."""

from __future__ import annotations

import random

import xxhash

from snapdeck.llm import simhash

SCHEMA = "doc_id bigint, text string, fingerprint string, size int, root int, low string"


def documents(spark, rows):
    """Rows of (doc_id, text), with extra columns named like the operator's own."""
    return spark.createDataFrame([(i, t, "f", 1, 2, "l") for i, t in rows], SCHEMA)


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(values):
    """For every place the first place that can be reached over at most two differing bits."""
    found = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for a, x in enumerate(values):
            for b, y in enumerate(values):
                if found[b] < found[a] and (x ^ y).bit_count() <= 2:
                    found[a], changed = found[b], True
    return found


def test_fingerprints_and_links_are_those_of_all_pairs(spark):
    random.seed(5)
    rows = [(0, None), (1, " \n\t"), (2, "one two"), (3, "ONE  two"), (4, "two one"), (5, "É x y"), (6, "é x y")]
    for _ in range(6):
        base = [f"w{random.randrange(900)}" for _ in range(600)]
        for copy in range(9):
            changed = [f"new{random.random()}" if random.random() < copy / 2000 else word for word in base]
            rows.append((len(rows), " ".join(changed)))
    found = {r.doc_id: r for r in simhash.link_fingerprints(documents(spark, rows)).collect()}
    values = [plain_fingerprint(text) for _, text in rows]
    assert [found[i].fingerprint % 2**64 for i, _ in rows] == values
    expected = components(values)
    assert [found[i].component_id for i, _ in rows] == expected
    assert len(set(expected)) > 6  # not all in one


def test_every_pair_of_two_bits_is_found(spark):
    pairs = [(1 << a) ^ (1 << b) for a in range(64) for b in range(a)]
    chosen = random.Random(1).sample(pairs, 200)
    bases = [random.Random(i).getrandbits(64) for i in range(200)]
    signed = [v - 2**64 if v >= 2**63 else v for base, flip in zip(bases, chosen) for v in (base, base ^ flip)]
    links = simhash.near_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint bigint")).collect()
    assert {frozenset((r.a, r.b)) for r in links} == {frozenset(signed[i:i + 2]) for i in range(0, 400, 2)}


def test_long_texts_are_hashed_in_slices(monkeypatch):
    text = " ".join(f"w{i % 97}" for i in range(5000)).encode()
    whole = simhash.fingerprint(text, 3, 42)
    monkeypatch.setattr(simhash, "SLICE_BYTES", 100)
    assert simhash.fingerprint(text, 3, 42) == whole
    assert whole % 2**64 == plain_fingerprint(text.decode())


def test_rows_without_ids_and_empty_tables(spark):
    rows = [(None, "a b c d"), (None, "x y z"), (9, "a b c d"), (9, "a b c d")]
    found = simhash.link_fingerprints(documents(spark, rows)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 9), (9, 9), (9, 9)]
    assert simhash.link_fingerprints(documents(spark, [])).collect() == []
