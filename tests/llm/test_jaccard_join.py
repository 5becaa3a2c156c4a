"""Similar documents: tables of short texts, and signatures of unrelated sets."""

import numpy as np

from snapdeck.llm.jaccard_join import JaccardRule, join_similar


def test_texts_of_a_few_words_alone(spark):
    texts = ["good morning", "thanks a lot for that", "Good  morning", "", None, "thanks a lot for this"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    for words, percent in ((3, 90), (5, 80)):
        found = {r.doc_id: r.component_id for r in join_similar(docs, words, percent).collect()}
        assert found == {0: 0, 1: 1, 2: 0, 3: 3, 4: 4, 5: 5}


def test_unrelated_sets_share_no_signature():
    # Random sets of many sizes that have one shingle in common.
    random = np.random.default_rng(7)
    rule = JaccardRule(5, 80)
    found = np.concatenate([
        np.unique(rule.signatures(np.unique(np.append(random.integers(1, 2**63, size, dtype=np.uint64), np.uint64(2**40)))))
        for size in range(100, 400)])
    assert len(np.unique(found)) == len(found)
