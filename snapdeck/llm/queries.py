"""Corpus queries over a folder of source tables; each takes ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdeck.llm import (
    byte_bpe,
    exact_dedup,
    html_text,
    jaccard_join,
    licenses,
    ranked_search,
    secrets,
    simhash,
    spelling,
    tiling,
    token_counts,
    toxicity,
    url_filter,
)

URL_RULES = (
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
)


#: Tokens that fit into one training sequence.
SEQUENCE_TOKENS = 1024


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts, and which row of each group stays."""
    return exact_dedup.copy_groups(read_table(spark, folder, "documents"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page allowed or blocked by the rule that fits its URL best."""
    return url_filter.judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, access keys and other secrets in every document."""
    return secrets.secret_report(read_table(spark, folder, "documents"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that documents name or quote."""
    return licenses.find_licenses(read_table(spark, folder, "documents"))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold most of a benchmark item, also with its passages in another order."""
    return tiling.find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, by the vocabulary in the folder that TOKENIZER_DIR names."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts.count_tokens(read_table(spark, folder, "documents"), tokenizer, SEQUENCE_TOKENS)


def encode_documents(docs: DataFrame) -> DataFrame:
    """Per document: number of tokens, and digests of its ids and of the text they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return byte_bpe.encode_texts(docs, ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded with the vocabulary in the folder that TOKENIZER_DIR names, and decoded again."""
    return encode_documents(read_table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share nine tenths of their three-word shingles."""
    return jaccard_join.join_similar(read_table(spark, folder, "documents"), words=3, percent=90)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, and components of those that differ in at most two bits."""
    linked = simhash.link_fingerprints(read_table(spark, folder, "documents"), words=3)
    return linked.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Words and the more frequent spellings near them; one in 97 words of a document is misprinted first."""
    return spelling.group_spellings(read_table(spark, folder, "documents"), every=97)


def best_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranked_search.best_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page, without the site's template."""
    texts = html_text.extract_text(read_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled ones that aren't held out."""
    docs = read_table(spark, folder, "documents")
    return toxicity.score_texts(docs, toxicity.learn_toxicity(docs, read_table(spark, folder, "labels")))
