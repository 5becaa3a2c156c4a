"""Main text of web pages, by a style tree of each site.

The pages of one host are merged into a tree of their branches, with the texts found
there as leaves.  A text that many pages of the host have in the same branch carries
little information: it belongs to the template, also inside an article.  Importance is
the information of a text, and for a branch the mean over its texts, their entropy.
Texts that are rare on the host stay, whatever else their branch holds.

A heading inside an article stays with the text below it: recipes may all have "Ingredients".

Menus, adverts, comments and the like often differ from page to page as much as articles do,
so branches named as such are removed by their name.  The name of an article is a prior
only: it takes more pages to show that a text inside is not part of it.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdeck.llm.words import whole_texts
from snapdeck.session import work_folder

#: Roles of a branch; a heading is one inside an article.
HEADING, ARTICLE, OPEN, TEMPLATE = 3, 2, 1, 0

#: Elements that never hold article text.
TEMPLATE_TAGS = frozenset("""aside button dialog footer form head iframe menu nav noscript object script select style
    svg template textarea title""".split())
ARTICLE_TAGS = frozenset(("article", "main"))
HEADING_TAGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
#: Elements around the whole page; their names say nothing about its parts.
PAGE_TAGS = frozenset(("html", "body"))
#: Words in a class, id or role that name something other than the article.
TEMPLATE_NAMES = frozenset("""ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter
    notice popup promo related search share sharing sidebar social sponsored subscribe toolbar""".split())
#: Words that may follow those: "comment-list" holds comments, but "related-work" is no related link.
LAYOUT_WORDS = frozenset("""area articles bar block body bottom box button buttons center col column container content
    form group header icons inner item items left link links list outer panel posts region right row section slot stories
    text top unit widget wrap wrapper""".split())
#: Elements without an end tag.
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a line of text; all others start a new block.
INLINE_TAGS = frozenset("""a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp
    small span strike strong sub sup time tt u var wbr img""".split())
#: Blocks that end where the next one of their kind starts.
SELF_CLOSING = frozenset("p li dt dd option tr td th".split())

#: Classes such as has-sidebar or no-ads tell what is elsewhere on the page.
ELSEWHERE = re.compile(r"(?:has|have|hide|no|show|with|without)[-_]")

#: Texts below this importance are removed.
LEAST_IMPORTANCE = 0.3
#: Pages with texts of their own that an article is taken to have besides those seen.
ARTICLE_PRIOR = 10


def names_template(named: str) -> bool:
    """Whether a class, id or role names something other than the article.

    The last part of a compound name says what it is, apart from words of layout.
    """
    parts = [part for part in re.split(r"[^a-z]+", named) if len(part) > 1]
    while len(parts) > 1 and parts[-1] in LAYOUT_WORDS:
        parts.pop()
    return bool(parts) and parts[-1] in TEMPLATE_NAMES


class PageTree(HTMLParser):
    """The text blocks of a page: the branch that holds each, its role and its text.

    A branch is the path of block elements with their classes, as a hash of it.  Unclosed elements end
    with the element around them.
    """

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, int]] = [("", 0, OPEN)]
        self.blocks: list[tuple[int, int, str]] = []
        self.held: list[str] = []
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        text = " ".join("".join(self.held).split())
        self.held = []
        if text:
            _, branch, role = self.open[-1]
            self.blocks.append((branch, role, text))

    def role_of(self, tag: str, names: list[str], outer: int) -> int:
        if outer == TEMPLATE or tag in TEMPLATE_TAGS or any(map(names_template, names)):
            return TEMPLATE
        if tag == "header" and outer < ARTICLE:  # a header inside an article holds its title
            return TEMPLATE
        if tag in HEADING_TAGS and outer == ARTICLE:
            return HEADING
        if tag in ARTICLE_TAGS or (outer == HEADING and tag not in INLINE_TAGS):
            return ARTICLE
        return outer

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE_TAGS:
            self.end_block()
        if tag in VOID_TAGS:
            return
        if tag in SELF_CLOSING:
            for depth in range(len(self.open) - 1, 0, -1):
                if self.open[depth][0] == tag:
                    del self.open[depth:]
                    break
                if self.open[depth][0] not in INLINE_TAGS:
                    break
        named = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role")).lower()
        _, branch, outer = self.open[-1]
        own = [name for name in named.split() if not ELSEWHERE.match(name)]
        role = outer if tag in PAGE_TAGS else self.role_of(tag, own, outer)
        if tag not in INLINE_TAGS:
            branch = digest(branch, tag, *named.split())
        elif role == TEMPLATE != outer:
            self.end_block()
        self.open.append((tag, branch, role))

    def handle_endtag(self, tag: str) -> None:
        if tag == "p" and all(name != "p" for name, _, _ in self.open):
            self.end_block()
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] == tag:
                if tag not in INLINE_TAGS or self.open[depth][2] != self.open[depth - 1][2]:
                    self.end_block()
                del self.open[depth:]
                return
            if tag in INLINE_TAGS and self.open[depth][0] not in INLINE_TAGS:
                return

    def handle_data(self, data: str) -> None:
        self.held.append(data)


def digest(*parts: object) -> int:
    return int.from_bytes(blake2b("\n".join(map(str, parts)).encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def site_leaves(pages: DataFrame) -> DataFrame:
    """The style tree's leaves on each page: host, branch, whether it is in an article, leaf and page.

    ``page`` is equal for pages that are copies of one text.  Each branch of a page also has a
    row without a leaf.
    """
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: dict[str, list] = {name: [] for name in ("host", "branch", "article", "leaf", "page")}
            for host, html in zip(batch["host"].to_pylist(), whole_texts(batch["html"])):
                blocks = [block for block in PageTree(html.as_py()).blocks if block[1] != TEMPLATE]
                leaves: dict[tuple[int, bool], set[int | None]] = defaultdict(lambda: {None})
                for branch, role, text in blocks:
                    leaves[branch, role >= ARTICLE].add(digest(branch, text))
                page = digest(*(text for _, _, text in blocks))
                for (branch, article), found in leaves.items():
                    rows["host"] += [host] * len(found)
                    rows["branch"] += [branch] * len(found)
                    rows["article"] += [article] * len(found)
                    rows["leaf"] += found
                    rows["page"] += [page] * len(found)
            yield pa.RecordBatch.from_pydict(rows, pa.schema([
                ("host", pa.string()), ("branch", pa.int64()), ("article", pa.bool_()), ("leaf", pa.int64()),
                ("page", pa.int64())]))

    return pages.select("host", "html").mapInArrow(
        walk, "host string, branch bigint, article boolean, leaf bigint, page bigint")


def template_leaves(leaves: DataFrame) -> DataFrame:
    """host and leaf of the texts that belong to the template of their host; copies of a page count once.

    These are the common texts of branches that say little as a whole, such as a menu with a few
    variants, and the texts that most pages with a branch have, whatever else the branch holds.
    """
    node = ["host", "branch", "article"]
    counts = leaves.distinct().groupBy(*node, "leaf").agg(F.count("*").alias("n")).checkpoint()
    held = F.col("leaf").isNotNull()
    totals = counts.groupBy(*node).agg(
        F.max(F.when(~held, F.col("n"))).alias("pages"),
        (F.sum(F.when(held, F.col("n") * F.log("n"))) / F.sum(F.when(held, F.col("n")))).alias("known"))
    pages = F.col("pages") + F.when(F.col("article"), ARTICLE_PRIOR).otherwise(0)
    importance = lambda known: 1 - known / F.log(pages)
    return counts.where(held & (F.col("n") > 1)).join(totals, node).where(
        (importance(F.log("n")) < LEAST_IMPORTANCE)
        & ((importance(F.col("known")) < LEAST_IMPORTANCE) | (2 * F.col("n") > pages))).select("host", "leaf")


def page_text(html: str, template: set[int]) -> str:
    """The texts of a page that aren't in ``template``, and the headings of those in articles."""
    kept, below = [], False  # whether the text below a heading stays
    for branch, role, text in reversed(PageTree(html).blocks):
        if role == TEMPLATE:
            continue
        stays = not template or digest(branch, text) not in template
        if stays or (role == HEADING and below):
            kept.append(text)
        if role != HEADING:
            below = stays
    return " ".join(reversed(kept))


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url and the main text of every row of ``pages``.

    Character references are decoded, white space inside a block becomes one space, and
    blocks are joined by one space in page order.  A page without article text, an empty
    and a NULL page have the empty text.  Pages without a host in their URL are taken as one site.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"))
    # Spark knows the size of a written table: a small one is broadcast, and pages aren't shuffled by host.
    path = work_folder(pages.sparkSession, "page-templates")
    (template_leaves(site_leaves(pages)).groupBy("host").agg(F.collect_set("leaf").alias("template"))
     .write.parquet(path))
    template = pages.sparkSession.read.schema("host string, template array<bigint>").parquet(path)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [page_text(html.as_py(), set(template or ()))
                     for html, template in zip(whole_texts(batch["html"]), batch["template"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    return (pages.join(template, "host", "left")
            .select(F.col("page_id").cast("bigint"), "url", "html", "template")
            .mapInArrow(extract, "page_id bigint, url string, text string"))
