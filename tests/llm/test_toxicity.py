"""Toxicity scores where there is nothing to learn from."""

from __future__ import annotations

import pytest

from snapdeck.llm import toxicity


@pytest.mark.parametrize("labels", [[], [(2, 1), (3, 1)], [(2, 0)], [(2, None), (3, 7)]])
def test_without_labels_of_both_classes_nothing_is_toxic(spark, labels):
    docs = spark.createDataFrame([(1, None), (2, "a text"), (3, "another text")], "doc_id long, text string")
    labelled = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs, labelled)
    assert {row.predicted for row in toxicity.score_texts(docs, model).collect()} == {0}
    assert toxicity.drop_toxic(docs, model).count() == 3
