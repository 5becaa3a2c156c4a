"""The corpus pipeline on small tables: each stage drops what it is there for, clean documents stay."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_stage_takes_its_own_share(spark, scratch):
    # Made-up insults among made-up words.
    random.seed(11)
    words = ["".join(random.choice("aeioulnrst") for _ in range(random.randrange(2, 9))) for _ in range(400)]
    texts = {i: random.choices(words, k=60) for i in range(400)}
    toxic = set(range(0, 400, 4))
    for i in toxic:
        texts[i][random.randrange(20)], texts[i][random.randrange(20, 60)] = "dumkopf", "blockhead"
    texts[1001] = [word.upper() for word in texts[1]]  # an exact copy but for case; the greatest id stays
    texts[1002] = [*texts[2], "addition"]  # a near copy; the smallest id stays
    item = random.choices(words, k=40)
    texts[1003] = [*texts[3][:15], *item[20:], *item[:20]]  # a benchmark item with its halves swapped
    rows = [(i, " ".join(text), "en", "web", len(" ".join(text))) for i, text in texts.items()]
    rows += [(1004, None, None, None, None), (1005, "short text", "en", "web", 10), (None, "no id here", "en", "web", 10)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 3, int(i in toxic)) for i in range(400)], "doc_id long, quality int, toxic int").write.parquet(
        f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, " ".join(item)), (2, None)], "item_id long, text string").write.parquet(
        f"{scratch}/benchmark.parquet")

    found = corpus_pipeline.run(spark, scratch).collect()
    kept = {row.doc_id for row in found}
    assert len(found) == len(kept)
    clean = set(range(400)) - toxic
    assert kept == (clean - {1}) | {1001, 1004, 1005, None}
    assert all(row.n_tokens > 0 for row in found if row.doc_id != 1004)
