"""Secrets in texts, found through a trigram index.

A rule is a regular expression.  Literal characters that every match of it must hold, such as the
words of an alternation, give a Boolean query over trigrams: for each literal part, any of its
spellings, all their pieces.  The index lists, for each trigram that the rules ask
for, the documents that hold it; intersecting these postings leaves the few documents
on which the expression must run.  A rule without a literal part of three
letters has no query and runs on every document.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from re import _constants as node
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdeck.llm.licenses import named

#: A literal part with more spellings than this is split into several parts.
MOST_SPELLINGS = 100
#: Matches of a text are summed up in blocks of this size.
BLOCK = 256


def spellings(parsed: list) -> set[str] | None:
    """All texts that a parsed expression can match; None if they are too many."""
    texts = {""}
    for kind, value in parsed:
        if kind is node.LITERAL:
            more = {chr(value)}
        elif kind is node.IN and all(item is node.LITERAL for item, _ in value):
            more = {chr(code) for _, code in value}
        elif kind is node.SUBPATTERN:
            more = spellings(value[-1])
        elif kind is node.BRANCH:
            branches = [spellings(branch) for branch in value[1]]
            more = None if None in branches else set().union(*branches)
        elif kind is node.MAX_REPEAT and value[:2] == (0, 1) and (once := spellings(value[2])) is not None:
            more = once | {""}
        else:
            more = None
        if more is None or len(texts) * len(more) > MOST_SPELLINGS:
            return None
        texts = {text + end for text in texts for end in more}
    return texts


def trigram_query(expression: str) -> list[list[set[str]]]:
    """Conditions on every match: of each, one alternative holds, a set of trigrams that all occur.

    Trigrams are in lower case.  Without conditions every text must be scanned.
    """
    conditions, part = [], []
    for item in [*regex_parser.parse(expression), None]:
        if item and spellings([*part, item]):
            part.append(item)
            continue
        pieces = [{text[i:i + 3].lower() for i in range(len(text) - 2)} for text in sorted(spellings(part))]
        if all(pieces):
            conditions.append([p for i, p in enumerate(pieces) if not any(q < p for q in pieces) and p not in pieces[:i]])
        part = [item] if item and spellings([item]) else []
    return conditions


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret, given by a regular expression.

    The expression's last group, if it has any, is the secret value, and matches whose
    value is shorter than ``least`` characters are dropped.  ``any_case`` lets letters
    match in either case.
    """

    kind: str
    expression: str
    least: int = 0
    any_case: bool = False

    @property
    def pattern(self) -> str:
        return f"{'(?i)' if self.any_case else ''}(?:{self.expression})"


BASE_RULES = (
    SecretRule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               least=6, any_case=True),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)
#: Well-known public token formats beside the base rules.
MORE_RULES = (
    SecretRule("private_key", "PRIVATE KEY-----"),
    SecretRule("github", "gh[pousr]_[A-Za-z0-9]{36,}"),
)


def trigram_index(docs: DataFrame, trigrams: set[str]) -> DataFrame:
    """Postings (trigram, doc_id) of every whole text, letters in lower case, for the given trigrams."""
    folded = docs.select("doc_id", F.lower("text").alias("folded"))
    held = F.array_compact(F.array(*(
        F.when(F.contains("folded", F.lit(t)), F.lit(t)) for t in sorted(trigrams))))
    return folded.select(F.explode(held).alias("trigram"), "doc_id")


def search_index(index: DataFrame, rules: tuple[SecretRule, ...]) -> DataFrame:
    """The documents whose postings satisfy a rule's query: doc_id and the rules' kinds."""
    held = index.groupBy("doc_id").agg(F.collect_set("trigram").alias("held"))
    kinds = []
    for rule in rules:
        fits = F.lit(True)
        for alternatives in trigram_query(rule.expression):
            one = F.lit(False)
            for wanted in alternatives:
                one = one | (F.size(F.array_intersect("held", F.array(*map(F.lit, sorted(wanted))))) == len(wanted))
            fits = fits & one
        kinds.append(F.when(fits, F.lit(rule.kind)))
    return (held.select("doc_id", F.array_compact(F.array(*kinds)).alias("kinds"))
            .where(F.size("kinds") > 0))


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda done, value: done + value)


def running_totals(values: Column) -> Column:
    """For each number of an array, the sum up to it.

    Sums start anew in each block, so the work grows with the array and not with its square.
    """
    def within(blocks: Column, totals: Column) -> Column:
        return F.flatten(F.transform(blocks, lambda block, number: named(
            total(F.slice(totals, F.lit(1), number)),
            lambda before: F.transform(block, lambda _, i: before + total(F.slice(block, F.lit(1), i + 1))))))

    def cut(values: Column) -> Column:
        last = F.floor(F.greatest(F.size(values) - 1, F.lit(0)) / BLOCK).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda number: F.slice(values, number * BLOCK + 1, F.lit(BLOCK)))

    return named(values, lambda values: named(cut(values), lambda blocks: named(
        F.transform(blocks, total), lambda totals: within(blocks, totals))))


def rule_spans(text: Column, rule: SecretRule, rank: int) -> Column:
    r"""Leftmost non-overlapping matches as structs of start, rank, kind and end, in code points.

    Spark returns matched texts, not positions, so each match is taken together
    with the text since the match before it.  ``\G`` ties a match to the end of
    the last one; without it the rest of a text would be searched again from
    every position.
    """
    # The groups: what comes before, the match, and those of the expression, the value last.
    pattern = F.lit(rf"(?s)\G(.*?)({rule.pattern})")
    lengths = lambda group: F.transform(F.regexp_extract_all(text, pattern, F.lit(group)), F.length)
    matches = F.arrays_zip(running_totals(lengths(0)).alias("end"), lengths(2).alias("hit"),
                           lengths(2 + re.compile(rule.expression).groups).alias("value"))
    return F.transform(F.filter(matches, lambda x: x["value"] >= rule.least), lambda x: F.struct(
        (x["end"] - x["hit"]).alias("start"), F.lit(rank).alias("rank"),
        F.lit(rule.kind).alias("kind"), x["end"].alias("end")))


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """All secrets of every document: doc_id and ``spans``, an array ordered by start and rule.

    Spans count code points, ends exclusive.  NULL texts count as empty; a document
    without secrets has an empty array; repeated rows and rows with a NULL id are
    each searched.  Only doc_id and text are read.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    queries = {rule: trigram_query(rule.expression) for rule in rules}
    indexed = tuple(rule for rule in rules if queries[rule])
    index = trigram_index(texts, {t for query in queries.values() for part in query for wanted in part for t in wanted})
    candidates = search_index(index, indexed).withColumnRenamed("doc_id", "candidate")
    joined = texts.join(candidates, F.col("doc_id").eqNullSafe(F.col("candidate")), "left")
    none = "array<struct<start:int,rank:int,kind:string,end:int>>"
    found = []
    for rank, rule in enumerate(rules):
        asked = F.array_contains("kinds", rule.kind) if queries[rule] else F.col("text").rlike(rule.pattern)
        found.append(F.when(asked, rule_spans(F.col("text"), rule, rank)).otherwise(F.array().cast(none)))
    return joined.select("doc_id", F.array_sort(F.concat(*found)).alias("spans"))


def written_spans(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: how many secrets of each base kind, a digest of their spans, and all spans as text."""
    found = find_secrets(docs)
    base = F.filter("spans", lambda s: s["rank"] < len(BASE_RULES))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *(count(rule.kind) for rule in BASE_RULES), F.sha2(written_spans(base), 256).alias("base_sha256"),
                        written_spans(F.col("spans")).alias("spans"))
