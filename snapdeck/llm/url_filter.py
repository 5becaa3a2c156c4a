"""URL rules in a cascade of Bloom filters.

A rule is a host and a path prefix, written together (``example.net/en/``).  The
keys that could match a URL are its host and parent domains, each with the
beginnings of its path that are as long as some rule's path.  These keys, taken
over all URLs of the corpus, are the complete universe of lookups.  The first
filter holds the listed keys.  Universe keys that pass it by chance go into a second
filter, listed keys that pass the second into a third, and so on until nothing
is left to correct; within the universe, membership is then exact.  Every URL is
judged inside its own row, without a join.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Hash functions of the first filter: about one key in 2**20 passes it by chance.
FIRST_HASHES = 20
#: Hash functions of the correcting filters.
NEXT_HASHES = 8
#: Greatest size of one filter; the keys of longer lists are dealt over several.
MOST_FILTER_BYTES = 16 * 2**20


@dataclass(frozen=True)
class BloomLevel:
    """One level of a cascade: the bits of its filters in 64-bit words, and the numbers of its hash functions.

    A level has one filter, or several for a long list; a key belongs to one of them by its hash.
    Every level has functions of its own, or keys that collide once would collide in all levels.
    """

    filters: list[list[int]]
    hashes: range

    def passes(self, key: Column) -> Column:
        passed = self.passes_filter(key, self.filters[0])
        for number, words in enumerate(self.filters[1:], 1):
            passed = F.when(filter_number(key, len(self.filters)) == number, self.passes_filter(key, words)).otherwise(passed)
        return passed

    def passes_filter(self, key: Column, filled: list[int]) -> Column:
        # A JSON text is folded into one array literal when the query is planned.
        words = F.from_json(F.lit(json.dumps(filled)), "array<bigint>")
        bits = len(filled) * 64

        def is_set(i: Column) -> Column:
            at = bit_position(key, i, bits)
            return F.getbit(F.element_at(words, (F.floor(at / 64) + 1).cast("int")), (at % 64).cast("int")) == 1

        return F.forall(F.sequence(F.lit(self.hashes[0]), F.lit(self.hashes[-1])), is_set)


def filter_number(key: Column, filters: int) -> Column:
    return F.pmod(F.xxhash64(F.lit("filter"), key), F.lit(filters))


def bit_position(key: Column, i: Column, bits: int) -> Column:
    return F.pmod(F.xxhash64(key, i), F.lit(bits))


def fill_level(keys: DataFrame, hashes: range) -> BloomLevel:
    """A level that every row of ``keys`` (column ``key``) passes."""
    total = keys.count() * len(hashes) / math.log(2) / 64
    filters = max(1, math.ceil(total * 8 / MOST_FILTER_BYTES))
    words = max(1, math.ceil(total / filters))
    at = F.explode(F.transform(F.sequence(F.lit(hashes[0]), F.lit(hashes[-1])),
                               lambda i: bit_position(F.col("key"), i, words * 64)))

    def fill(keys: DataFrame) -> list[int]:
        filled = (keys.select(at.alias("at"))
                  .groupBy(F.floor(F.col("at") / 64).alias("word"))
                  .agg(F.expr("bit_or(shiftleft(1L, cast(at % 64 as int)))").alias("bits")))
        found = {row["word"]: row["bits"] for row in filled.collect()}
        return [found.get(i, 0) for i in range(words)]

    if filters == 1:
        return BloomLevel([fill(keys)], hashes)
    return BloomLevel([fill(keys.where(filter_number(F.col("key"), filters) == number)) for number in range(filters)], hashes)


def build_cascade(universe: DataFrame, listed: DataFrame) -> list[BloomLevel]:
    """Filters that tell the keys of ``listed`` from all other keys of ``universe``, without error.

    Both tables have one column, ``key``; repeated and NULL keys are harmless.
    """
    listed = listed.where("key is not null").distinct()
    levels = [fill_level(listed, range(FIRST_HASHES))]
    inside = listed
    wrong = (universe.where(levels[0].passes(F.col("key"))).distinct()
             .join(listed, "key", "left_anti").checkpoint())
    while not wrong.isEmpty():
        used = levels[-1].hashes.stop
        levels.append(fill_level(wrong, range(used, used + NEXT_HASHES)))
        inside, wrong = wrong, inside.where(levels[-1].passes(F.col("key"))).checkpoint()
    return levels


def is_listed(levels: list[BloomLevel], key: Column) -> Column:
    """Whether a key of the universe is listed."""
    verdict = F.lit(len(levels) % 2 == 1)
    for depth in reversed(range(len(levels))):
        verdict = F.when(levels[depth].passes(key), verdict).otherwise(F.lit(depth % 2 == 1))
    return verdict


def split_url(url: Column) -> tuple[Column, Column]:
    """Host and path.  Both are empty for a NULL URL or one without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, "(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), UPPER, UPPER.lower()), part(2)


def candidate_keys(host: Column, path: Column, lengths: list[int]) -> Column:
    """The rules that could fit a URL: parent domains with beginnings of its path."""
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.transform(F.filter(F.array(*map(F.lit, lengths)), lambda n: n <= F.length(path)),
                         lambda n: F.substring(path, F.lit(1), n))
    return F.flatten(F.transform(domains, lambda d: F.transform(starts, lambda s: F.concat(d, s))))


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]]) -> DataFrame:
    """Allow or block every page by the longest rule that fits its URL.

    ``rules`` are pairs of a verdict (``block`` or ``allow``) and a rule such as
    ``net/``.  A rule fits its host and all subdomains when the URL's path starts
    with the rule's path; if an allowing and a blocking rule of one length fit, the
    blocking one wins.  URLs that no rule fits are on no list and are allowed,
    with a NULL rule.  Returns page_id, host, path, rule and verdict for every row
    of ``pages``, repeated rows included; other columns are not read.
    """
    rules = list(rules)
    spark = pages.sparkSession
    lengths = sorted({len(rule) - len(rule.split("/")[0]) for _, rule in rules})
    host, path = split_url(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    if not rules:
        return parts.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit("allow")})
    keyed = parts.withColumn("keys", candidate_keys(F.col("host"), F.col("path"), lengths))
    universe = keyed.select(F.explode("keys").alias("key"))

    def fitting(verdict: str) -> Column:
        listed = spark.createDataFrame([(rule,) for v, rule in rules if v == verdict], "key string")
        levels = build_cascade(universe, listed)
        return F.transform(F.filter("keys", lambda key: is_listed(levels, key)), lambda key: F.struct(
            F.length(key).alias("length"), F.lit(verdict).alias("verdict"), key.alias("rule")))

    best = F.array_max(F.concat(fitting("allow"), fitting("block")))
    return (keyed.select("page_id", "host", "path", best.alias("best"))
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit("allow")).alias("verdict")))
