"""License notices and license texts in documents.

Templates are cut into short pieces that overlap, so that every shingle of a
template lies in one piece.  Documents are read through overlapping windows that
are a little longer, so that every piece found in a document lies whole in one
window.  Windows and pieces get MinHash signatures over their word pairs; a piece
is compared with the windows that agree with it in at least one band, and the
comparison itself is exact: it counts the shingles of the piece in the window.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words in a shingle; a shorter template is one shingle.
SHINGLE = 5
#: Words in a piece of a template, and from one piece to the next.
PIECE, PIECE_STEP = 8, 4
#: Words from one window to the next, and in a window: any piece fits into one.
WINDOW_STEP = 3
WINDOW = PIECE + WINDOW_STEP - 1
#: Each hash function gives two bands of one row: the smallest hash and the greatest.
#: The shortest notice has three of the nine word pairs of a window that holds it,
#: so it agrees in at least one of 20 bands with probability 1 - (2/3)^20 = 0.9997.
HASH_FUNCTIONS = 10


@dataclass(frozen=True)
class LicenseTemplate:
    """Wording that stands for a license; ``share`` of its shingles must occur in a document.

    With a share of 1 they must follow each other without a gap.  ``extends`` names a license
    whose passages this one has too: in a document with both, they don't count for that license.
    """

    license: str
    text: str
    share: float = 1.0
    extends: str = ""


NOTICES = (
    LicenseTemplate("Apache-2.0", "under the Apache License, Version 2.0"),
    LicenseTemplate("MIT", "under the MIT License"),
    LicenseTemplate("BSD-2-Clause", "under the BSD 2-Clause License"),
    LicenseTemplate("BSD-3-Clause", "under the BSD 3-Clause License"),
    LicenseTemplate("GPL-2.0", "GNU General Public License, version 2"),
    LicenseTemplate("GPL-3.0", "GNU General Public License, version 3"),
    LicenseTemplate("LGPL-2.1", "GNU Lesser General Public License, version 2.1"),
    LicenseTemplate("LGPL-3.0", "GNU Lesser General Public License, version 3"),
    LicenseTemplate("AGPL-3.0", "GNU Affero General Public License, version 3"),
    LicenseTemplate("MPL-2.0", "Mozilla Public License, version 2.0"),
    LicenseTemplate("CC0-1.0", "under CC0 1.0"),
    LicenseTemplate("CC-BY-4.0", "under CC BY 4.0"),
    LicenseTemplate("CC-BY-SA-4.0", "under CC BY-SA 4.0"),
    LicenseTemplate("CC-BY-NC-4.0", "under CC BY-NC 4.0"),
    LicenseTemplate("CC-BY-ND-4.0", "under CC BY-ND 4.0"),
)
#: The headers of source files under the GNU licenses, with and without "or any later version".
HEADERS = tuple(
    LicenseTemplate(license, f"GNU {name} as published by the Free Software Foundation, {either}version {version}")
    for license, name, version in (
        ("GPL-2.0", "General Public License", "2"), ("GPL-3.0", "General Public License", "3"),
        ("LGPL-2.0", "Library General Public License", "2"), ("LGPL-2.1", "Lesser General Public License", "2.1"),
        ("LGPL-3.0", "Lesser General Public License", "3"), ("AGPL-3.0", "Affero General Public License", "3"))
    for either in ("either ", ""))
#: Passages of the licenses themselves, which may be changed a little.
PASSAGES = (
    LicenseTemplate("MIT", (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
        "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
        "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so"),
        share=0.8),
    LicenseTemplate("BSD-2-Clause", (
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this "
        "list of conditions and the following disclaimer in the documentation and/or other materials provided "
        "with the distribution."), share=0.8),
    LicenseTemplate("BSD-3-Clause", (
        "used to endorse or promote products derived from this software without specific prior written permission"),
        share=0.8, extends="BSD-2-Clause"),
    LicenseTemplate("ISC", (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all "
        "copies."), share=0.8),
)


def named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also when ``use`` reads it in a loop."""
    return F.transform(F.array(value), use)[0]


def split_words(text: Column) -> Column:
    """Runs of letters and digits, in lower case."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def word_pairs(words: Column) -> Column:
    """The hash of every two neighbouring words."""
    return F.transform(F.slice(words, F.lit(2), F.size(words)), lambda word, i: F.xxhash64(F.get(words, i), word))


def min_hash_bands(pairs: Column) -> Column:
    """For each hash function, the smallest and the greatest hash of the pairs."""
    def ends(seed: Column) -> Column:
        return named(F.transform(pairs, lambda pair: F.xxhash64(pair, seed)),
                     lambda hashes: F.array(F.array_min(hashes), F.array_max(hashes)))

    return F.flatten(F.transform(F.array(*map(F.lit, range(HASH_FUNCTIONS))), ends))


def signed_windows(text: Column, size: int, step: int, known: Column | None = None) -> Column:
    """Windows of ``size`` words, one every ``step`` words: structs of start, words and MinHash bands.

    With ``known``, windows without any of these word pairs are left out: they
    can't agree in a band with a text made of them.
    """
    def cut(words: Column, pairs: Column, wanted: Column | None) -> Column:
        inside = lambda start: F.slice(pairs, start + 1, F.lit(size - 1))
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - 2, F.lit(0)), F.lit(step))
        if wanted is not None:
            starts = F.filter(starts, lambda start: F.arrays_overlap(inside(start), wanted))
        return F.transform(starts, lambda start: F.struct(
            start.alias("start"), F.slice(words, start + 1, F.lit(size)).alias("words"),
            named(inside(start), min_hash_bands).alias("bands")))

    def with_pairs(words: Column, pairs: Column) -> Column:
        if known is None:
            return cut(words, pairs, None)
        return named(F.array_intersect(pairs, known), lambda wanted: F.when(
            F.size(wanted) > 0, cut(words, pairs, wanted)))

    return named(split_words(text), lambda words: named(word_pairs(words), lambda pairs: with_pairs(words, pairs)))


def shingles(words: Column, size: Column) -> Column:
    """Every run of ``size`` words."""
    return F.when(F.size(words) >= size, F.transform(
        F.sequence(F.lit(1), F.size(words) - size + 1), lambda i: F.array_join(F.slice(words, i, size), " ")))


def template_table(spark: SparkSession, templates: tuple[LicenseTemplate, ...]) -> DataFrame:
    """The templates as literals, so that Spark knows how small this side of a join is."""
    rows = F.array(*(F.struct(F.lit(number).alias("template"), F.lit(t.license).alias("license"),
                              F.lit(t.text).alias("wording"), F.lit(t.share).alias("share"),
                              F.lit(t.extends).alias("extends"))
                     for number, t in enumerate(templates)))
    return spark.range(1).select(F.inline(rows))


def template_pieces(table: DataFrame) -> DataFrame:
    """One row for each band of each piece of each template."""
    length = F.size(split_words(F.col("wording")))
    pieces = table.select(
        "template", "license", "share", "extends", F.least(length, F.lit(SHINGLE)).alias("shingle"),
        F.greatest(length - SHINGLE + 1, F.lit(1)).alias("wanted"),
        F.explode(signed_windows(F.col("wording"), PIECE, PIECE_STEP)).alias("piece"))
    held = pieces.withColumn("piece_shingles", shingles(F.col("piece.words"), F.col("shingle")))
    return held.where(F.col("piece_shingles").isNotNull()).select(
        "template", "license", "share", "extends", "shingle", "wanted", F.col("piece.start").alias("piece"), "piece_shingles",
        F.posexplode("piece.bands").alias("band", "value"))


def find_licenses(docs: DataFrame, templates: tuple[LicenseTemplate, ...] = NOTICES + HEADERS + PASSAGES) -> DataFrame:
    """The licenses that each document names or quotes: doc_id, license, share and first_word.

    ``share`` is the greatest part of a template of that license that the document
    holds, ``first_word`` the number of words before the first match.  Documents
    without a license, and NULL or empty texts, have no row.  Rows with the same
    doc_id count as one document, as do those with a NULL id.  Only doc_id and text
    are read.  Templates are a short list in memory, of two words or more each; Spark
    broadcasts their bands as long as they are below its size limit.
    """
    table = template_table(docs.sparkSession, templates)
    known = table.agg(F.array_distinct(F.flatten(F.collect_list(
        named(split_words(F.col("wording")), word_pairs))))).scalar()
    windows = docs.select("doc_id", "text", known.alias("known")).select("doc_id", F.explode(
        signed_windows(F.col("text"), WINDOW, WINDOW_STEP, F.col("known"))).alias("window"))
    banded = windows.select("doc_id", F.col("window.start").alias("start"), F.col("window.words").alias("words"),
                            F.posexplode("window.bands").alias("band", "value"))
    candidates = banded.join(template_pieces(table), ["band", "value"])
    matched = candidates.withColumn("window_shingles", shingles(F.col("words"), F.col("shingle"))).withColumn(
        "common", F.array_intersect("window_shingles", "piece_shingles")).where(F.size("common") > 0)
    # A shingle that a piece repeats counts once in `common`, so it is looked up again.
    found = F.size(F.filter("piece_shingles", lambda s: F.array_contains("common", s)))
    first = F.col("start") + F.array_position("window_shingles", F.col("common")[0]) - 1
    # Where the template would begin: the pieces of an exact one must agree in it.
    begin = F.when(F.col("share") == 1, first - F.col("piece") - F.array_position(
        "piece_shingles", F.col("common")[0]) + 1)
    template = ["doc_id", "template", "license", "share", "extends", "wanted", "begin"]
    pieces = matched.withColumn("begin", begin).select(
        *template, "piece", found.alias("found"), first.alias("first_word"))
    best = pieces.groupBy(*template, "piece").agg(
        F.max("found").alias("found"), F.min("first_word").alias("first_word"))
    whole = best.groupBy(*template).agg(
        (F.sum("found") / F.col("wanted")).alias("held"), F.min("first_word").alias("first_word"))
    held = whole.where(F.col("held") >= F.col("share")).groupBy("doc_id", "license").agg(
        F.max("held").alias("share"), F.min("first_word").alias("first_word"),
        F.max(F.col("share") == 1).alias("named"), F.max("extends").alias("extends"))
    return held.groupBy("doc_id").agg(
        F.collect_list(F.struct("license", "share", "first_word", "named", "extends")).alias("all")).select(
        "doc_id", F.inline(F.filter("all", lambda one: one["named"] | ~F.exists(
            "all", lambda other: other["extends"] == one["license"])))).drop("named", "extends")
