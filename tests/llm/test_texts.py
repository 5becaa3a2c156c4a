"""Tokens, secrets, benchmark passages, URLs, pages and toxicity on small made-up rows."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa

from snapdeck.llm import byte_bpe, html_text, secrets, tiling, token_counts, toxicity, url_filter

ODD_TEXTS = ["", None, "a<|endoftext|>b", "x\x1cy \x1c\x1d  z", "  \n\n a  ", "don't they'll²³ c\xa0\xa0d", "日本語 \U0001f642",
             "a" * 2000, "-" * 500 + "x", "word " * 50_000]


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


def test_token_counts_are_the_librarys(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    found = token_counts.count_tokens(documents(spark, ODD_TEXTS), path, 1024).collect()
    expected = [len(library.encode(t or "", add_special_tokens=False)) for t in ODD_TEXTS]
    assert [r.n_tokens for r in sorted(found)] == expected
    assert [r.over_limit for r in sorted(found)] == [n > 1024 for n in expected]


def test_encoding_round_trip_and_edits(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    found = sorted(byte_bpe.encode_texts(documents(spark, ODD_TEXTS), path).collect())
    assert [bytes(r.decoded) for r in found] == [(t or "").encode() for t in ODD_TEXTS]
    with open(path, "rb") as file:
        vocabulary = byte_bpe.Vocabulary(file.read())
    table = byte_bpe.PrefixTable(vocabulary, b"measurement")
    table.append(b"s of it")
    table.replace(3, 7, b"ningful")
    assert table.ids() == byte_bpe.PrefixTable(vocabulary, table.data).ids()


def test_secrets_with_their_places(spark):
    # Made-up credentials.
    texts = ["\U0001f642 Password: \"abc123\" token=abc", "secret=token: abcdef123", "AKIA" + "Z" * 16, "f" * 24 + "g", None]
    found = {r.doc_id: r.spans for r in secrets.secret_report(documents(spark, texts)).collect()}
    assert found == {0: "assign:2:19", 1: "", 2: "access:0:20", 3: "hex:0:24", 4: ""}


def test_shuffled_benchmark_passages(spark):
    parts = ["the quick brown fox jumps over", "a lazy dog that sleeps all day", "while seven birds sing in trees"]
    items = spark.createDataFrame([(1, " ".join(parts)), (2, None)], "item_id bigint, text string")
    docs = documents(spark, ["Intro. " + ", ".join(reversed(parts)).upper() + " end", parts[0], "", None])
    found = tiling.find_passages(docs, items).collect()
    assert [(r.doc_id, r.item_id, r.coverage, len(r.tiles)) for r in found] == [(0, 1, 1.0, 3)]
    assert sorted(r.doc_id for r in tiling.drop_leaks(docs, items).collect()) == [1, 2, 3]


def test_longest_url_rule_wins(spark):
    urls = ["http://a.Example.NET/en/x?q", "https://example.net/fr", "http://net", "ftp://x.org/", "nothing", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    found = url_filter.judge_urls(pages, [("block", "net/"), ("allow", "example.net/en/")]).collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in sorted(found, key=lambda r: r.page_id)] == [
        ("a.example.net", "/en/x", "example.net/en/", "allow"), ("example.net", "/fr", "net/", "block"),
        ("net", "", None, "allow"), ("x.org", "/", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow")]


def test_cascade_corrects_false_positives(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "FIRST_HASHES", 3)
    monkeypatch.setattr(url_filter, "NEXT_HASHES", 3)
    universe = spark.range(3000).selectExpr("concat('k', id) key")
    levels = url_filter.build_cascade(universe, universe.where("key like 'k1%'"))
    assert len(levels) > 2
    wrong = universe.where(url_filter.is_listed(levels, universe.key) != universe.key.startswith("k1"))
    assert wrong.count() == 0


def test_long_rule_lists_are_dealt_over_several_filters(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "MOST_FILTER_BYTES", 1000)
    monkeypatch.setattr(url_filter, "FIRST_HASHES", 5)
    universe = spark.range(4000).selectExpr("concat('k', id) key")
    levels = url_filter.build_cascade(universe, universe.where("key like 'k1%'"))
    assert len(levels[0].filters) == 2 and len(levels) > 1
    assert all(len(words) * 8 <= 1008 for level in levels for words in level.filters)
    assert universe.where(url_filter.is_listed(levels, universe.key) != universe.key.startswith("k1")).count() == 0


def test_article_without_template(spark):
    page = ("<nav><a>Menu</a></nav><article><h1>T&amp;t</h1><p><b>One<br><p>two\n three</p>"
            "<div class='comments'>me too</div></article><footer>end")
    plain = "<div id=a><p>{} text</p></div><div id=b>Our slogan</div>"
    rows = [(1, "http://x/1", page), (2, "http://x/2", None)] + [(i, f"http://y/{i}", plain.format(i)) for i in range(3, 9)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = {r.page_id: r.text for r in html_text.extract_text(pages).collect()}
    assert found == {1: "T&t One two three", 2: "", **{i: f"{i} text" for i in range(3, 9)}}


def test_toxic_documents_are_recognised_when_held_out():
    # Made-up insults among made-up words.
    random.seed(5)
    words = ["".join(random.choice("aeioulnrst") for _ in range(random.randrange(2, 9))) for _ in range(400)]
    texts, toxic = [], []
    for i in range(400):
        text = random.choices(words, k=60)
        if i % 4 == 0:
            text[random.randrange(60)], text[random.randrange(60)] = random.sample(["dumkopf", "blockhead", "fathead"], 2)
        texts.append(" ".join(text))
        toxic.append(int(i % 4 == 0))
    model = toxicity.train(pa.array(texts[:300], pa.large_string()), np.array(toxic[:300]))
    scores = model.scores(pa.array([*texts[300:], ""], pa.large_string()))
    assert np.mean((scores[:-1] >= 0.5) == np.array(toxic[300:])) > 0.95
    assert scores[-1] < 0.5
