"""Main text of web pages by a site style tree.

Pages of one host share their template. Their element trees are merged into one tree
for the host, and every branch gets an importance: the entropy, over the host's pages,
of its presentation (the elements directly in it) and of its content (the text below
it). A branch that looks and reads the same on nearly all pages is template and is
removed from each of them.

Tags and class names such as ``form`` or ``widget`` only raise a doubt: a branch in
doubt is left out unless it holds most of the text, on the page or on all of the site's
pages that have it. So a page wrapped in a form keeps its article, and sites with few
pages come out clean too. Where a name leaves little doubt, as ``footer`` or ``comments``
do, the branch counts only if no other text stands beside it: comments are often longer
than the article.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from html.parser import HTMLParser
from typing import NamedTuple
from urllib.parse import urlsplit

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickpress.llm.frames import broadcast_up_to, map_slices, own_columns
from tickpress.session import cut_lineage

# Branches below this importance (0: the same everywhere, 1: different on every page) are removed.
LEAST_IMPORTANCE = 0.1
# Importance is taken as if so many more pages had been seen, unlike all others: few pages say
# little about a template, so the fewer a site has, the better they must agree.
UNSEEN_PAGES = 0.5
# Removed branches of all hosts that are broadcast at most, 8 bytes each.
BROADCAST_BRANCHES = 2_000_000

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
          "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
          "time", "tt", "u", "var", "wbr"}
# Elements whose content is not shown as text of the page.
HIDDEN = {"datalist", "iframe", "script", "select", "style", "svg", "template", "textarea", "title"}
# Elements that seldom hold article text.
OTHER = {"aside", "button", "canvas", "dialog", "footer", "form", "menu", "nav", "noscript", "object"}
# The same for elements with one of these words in their class, id or role ...
OTHER_WORDS = {"ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment",
               "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "menu",
               "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "replies",
               "respond", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget"}
# ... unless the name only says what the element has, as in "has-comments".
ABOUT_WORDS = {"has", "no", "with", "without"}
# Those of both that leave little doubt, however much text the element holds ...
SURELY_OTHER = {"aside", "button", "dialog", "footer", "menu", "nav"}
SURELY_OTHER_WORDS = {"ad", "ads", "advert", "advertisement", "adverts", "breadcrumb", "breadcrumbs", "comment", "comments",
                      "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "menu", "nav", "navbar",
                      "navigation", "replies", "respond", "sidebar"}
# ... unless the name is that of a frame around several parts, as in "content-sidebar-wrap".
FRAME_WORDS = {"content", "layout", "main", "page", "wrap", "wrapper"}
# A letter outside links counts as much as so many inside: menus are long, but all links.
LINK_LETTERS = 10
MAIN = {"article", "main"}
# An element that ends when another of its kind, or of the kinds given, begins.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
            "th": {"td", "th", "tr"}, "option": {"option"}}
# The elements within which such an end is looked for.
BOUNDS = {"article", "main", "section", "div", "body", "ul", "ol", "dl", "table"}


class Element(NamedTuple):
    """An open element; all but the tag also tell of the elements around it."""

    tag: str = ""
    branch: int = 0
    doubt: int = 0  # the innermost branch in doubt that it is in, if any
    hidden: bool = False
    link: bool = False
    main: bool = False


class Block(NamedTuple):
    branch: int
    text: str
    doubt: int
    weight: int
    main: bool


def telling_words(names: list[str], harmless: set[str] = ABOUT_WORDS) -> set[str]:
    """Words in class names, ids and roles that speak against article text; names with a ``harmless`` word tell nothing."""
    parts = [set(name.lower().replace("_", "-").split("-")) for name in names]
    return {word for words in parts if words.isdisjoint(harmless) for word in words & OTHER_WORDS}


class PageParser(HTMLParser):
    """Collects a page's blocks of text and the branches of styled elements that they are in.

    Branches are numbered as they appear, each with the number of the one around it, so that
    the work grows with the page however deep it is nested. Branch 0 is the page.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [Element()]
        self.tags: Counter[str] = Counter()
        self.blocks: list[Block] = []
        self.numbers: dict[tuple[int, str], int] = {}
        self.parents = [0]
        self.outer_doubt: dict[int, int] = {}  # for each branch in doubt, the next one around it
        self.surely_other: set[int] = set()  # branches that leave little doubt
        self.children: dict[int, list[str]] = defaultdict(list)
        self.text: list[str] = []
        self.weight = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            at = self.open[-1]
            self.blocks.append(Block(at.branch, text, at.doubt, self.weight, at.main))
        self.text, self.weight = [], 0

    def _close(self, tag: str, ends: set[str] | None = None) -> None:
        if not self.tags[tag]:
            return
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag == tag:
                if self.open[-1].branch != self.open[at - 1].branch:
                    self.end_block()
                self.tags.subtract(element.tag for element in self.open[at:])
                del self.open[at:]
                return
            if ends is not None and self.open[at].tag in ends:
                return

    def _branch(self, around: int, style: str) -> int:
        number = self.numbers.setdefault((around, style), len(self.parents))
        if number == len(self.parents):
            self.parents.append(around)
        return number

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE and tag != "br":
            self.end_block()
            self._close("p", BOUNDS)
            for kind, enders in ENDED_BY.items():
                if tag in enders:
                    self._close(kind, BOUNDS)
        if tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        values = {k: v.split() for k, v in attrs if v and k in ("class", "id", "role")}
        around = self.open[-1]
        main = around.main or tag in MAIN
        names = [] if tag in ("html", "body") else sum(values.values(), [])
        words = telling_words(names)
        doubt = bool(words) or tag in OTHER or tag == "header" and not main
        hidden = around.hidden or tag in HIDDEN
        branch, in_doubt = around.branch, around.doubt
        if doubt or tag not in INLINE:
            self.end_block()
            style = tag + "".join("." + c for c in sorted(values.get("class", []))) + "".join("#" + w for w in sorted(words))
            if not hidden:
                self.children[branch].append(style)
            branch = self._branch(branch, style)
        if doubt:
            self.outer_doubt[branch] = in_doubt
            in_doubt = branch
            if tag in SURELY_OTHER or telling_words(names, ABOUT_WORDS | FRAME_WORDS) & SURELY_OTHER_WORDS:
                self.surely_other.add(branch)
        self.tags[tag] += 1
        self.open.append(Element(tag, branch, in_doubt, hidden, around.link or tag == "a", main))

    def handle_endtag(self, tag):
        self._close(tag)

    def handle_data(self, data):
        if not self.open[-1].hidden:
            self.text.append(data)
            self.weight += sum(map(len, data.split())) * (1 if self.open[-1].link else LINK_LETTERS)


class Page(NamedTuple):
    """What a page tells about its text and its site's template."""

    blocks: list[tuple[int, str, int]]  # branch, text and the key of the branch in doubt that it is in, or 0
    branches: list[tuple[int, int, int, int]]  # key, number of the branch around, and presentation and content as hashes
    doubts: list[tuple[int, int]]  # key of each branch in doubt and the weight of its text that may be the article
    weight: int  # of all text
    story: int  # hash of the text that tells this page from others


def _hash(*parts: str | int) -> int:
    """63 bits of the parts in order."""
    state = xxhash.xxh64()
    for part in parts:
        state.update(part.to_bytes(8, "little") if isinstance(part, int) else part.encode("utf-8", "replace") + b"\n")
    return state.intdigest() >> 1


def read_page(html: str | None) -> Page:
    """All text of a page by branches. A page that isn't HTML is one block.

    A branch that holds most of the page's text is in doubt no more, unless its name leaves
    little doubt and other text stands beside it, or more text marked as article does.
    """
    parser = PageParser()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    blocks, parents = parser.blocks, parser.parents
    keys = [0]  # the same for the same nesting of styles on every page
    for around, style in parser.numbers:
        keys.append(_hash(keys[around], style))
    held, below = [0] * len(parents), [[] for _ in parents]
    for block in blocks:
        held[block.branch] += block.weight
        below[block.branch].append(block.text)
    contents = [0] * len(parents)
    for branch in range(len(parents) - 1, -1, -1):  # inner branches have higher numbers
        contents[branch] = _hash(*below[branch])
        if branch and (below[branch] or held[branch]):
            held[parents[branch]] += held[branch]
            below[parents[branch]].append(contents[branch])
    marked_text = Counter()  # weight of the text marked as article, by the branch in doubt that it is in
    for block in blocks:
        marked_text[block.doubt] += block.weight * block.main
    places = {block.doubt for block in blocks}
    possible = {branch: 0 if branch in parser.surely_other and around in places else held[branch]
                for branch, around in parser.outer_doubt.items()}

    def in_doubt(branch: int) -> bool:
        return 2 * possible[branch] <= held[0] or marked_text[branch] < marked_text[parser.outer_doubt[branch]]

    doubt = [keys[block.doubt] if block.doubt and in_doubt(block.doubt) else 0 for block in blocks]
    sure = [block for block, key in zip(blocks, doubt, strict=True) if not key]
    marked = [block for block in sure if block.main]
    if 2 * sum(block.weight for block in marked) > sum(block.weight for block in sure):
        sure = marked
    return Page(
        [(block.branch, block.text, key) for block, key in zip(blocks, doubt, strict=True)],
        [(keys[n], around, _hash(*dict.fromkeys(parser.children[n])) if held[n] else -1, contents[n]) for n, around in enumerate(parents)],
        [(keys[n], weight) for n, weight in possible.items() if held[n]], held[0], _hash(*(block.text for block in sure)))


def parse_page(html: str | None) -> tuple[list[tuple[int, str]], list[tuple[int, int, int, int]]]:
    """(branch, text) of each block that the page alone leaves no doubt about, and all its branches."""
    page = read_page(html)
    return [(branch, text) for branch, text, doubt in page.blocks if not doubt], page.branches


def host_of(url: str | None) -> str | None:
    """Host name of an address; null without one."""
    try:
        return urlsplit(url or "").hostname
    except ValueError:
        return None


# Parallel lists, which cost less than lists of records: of blocks, of branches and of branches in doubt.
LISTS = {"at": pa.int32(), "text": pa.string(), "doubt": pa.int64(), "key": pa.int64(), "around": pa.int32(),
         "presentation": pa.int64(), "content": pa.int64(), "doubted": pa.int64(), "held": pa.int64()}


def _parsed(pages: DataFrame) -> DataFrame:
    def parse(rows: pd.DataFrame) -> pd.DataFrame:
        found = [read_page(html) for html in rows.pop("html")]
        lists = {name: pd.Series([[record[i] for record in getattr(page, part)] for page in found], rows.index, object)
                 for part, names in (("blocks", ("at", "text", "doubt")), ("branches", ("key", "around", "presentation", "content")),
                                     ("doubts", ("doubted", "held"))) for i, name in enumerate(names)}
        return rows.assign(host=[host_of(url) for url in rows["url"]], weight=[page.weight for page in found],
                           story=[page.story for page in found], **lists)

    return map_slices(pages, parse, page_id=pa.int64(), url=pa.string(), host=pa.string(), weight=pa.int64(), story=pa.int64(),
                      **{name: pa.list_(kind) for name, kind in LISTS.items()})


def branch_importance(parsed: DataFrame) -> DataFrame:
    """``host``, ``key`` and ``importance`` of every branch of the merged trees.

    Pages of one host with the same story count once, so that copies of an article
    don't pass for a template. Each entropy is relative to that of as many different values.
    """
    lists = F.arrays_zip("key", "presentation", "content")
    pages = parsed.where("host is not null").groupBy("host", "story").agg(F.min_by(lists, F.xxhash64("content")).alias("branches"))
    # Branches without text (a presentation of -1) have nothing to remove.
    branches = pages.select("host", F.inline("branches")).where("presentation >= 0")

    def entropy(kind: str) -> DataFrame:
        each = branches.groupBy("host", "key", kind).agg(F.count(F.lit(1)).alias("n"))
        total = F.sum("n") + UNSEEN_PAGES
        spread = F.log(total) - (F.sum(F.col("n") * F.log("n")) + UNSEEN_PAGES * math.log(UNSEEN_PAGES)) / total
        return each.groupBy("host", "key").agg((spread / F.log(total)).alias(kind))

    return entropy("content").join(entropy("presentation"), ["host", "key"]).select(
        "host", "key", ((F.col("content") + F.col("presentation")) / 2).alias("importance"))


def full_branches(parsed: DataFrame) -> DataFrame:
    """``host`` and ``key`` of branches in doubt that hold most of the text of the pages, at least two, that have them."""
    return (parsed.where("host is not null").select("host", "weight", "story", F.inline(F.arrays_zip("doubted", "held")))
            .groupBy("host", F.col("doubted").alias("key"))
            .agg(F.sum("held").alias("held"), F.sum("weight").alias("weight"), F.min("story").alias("first"), F.max("story").alias("last"))
            .where("2 * held > weight and first < last").select("host", "key"))


def _without_template(rows: pd.DataFrame) -> pd.DataFrame:
    """Joins the blocks of each page that are in no branch of the template and in no branch in doubt."""
    texts = []
    for row in rows.itertuples():
        template, full = (set() if keys is None else set(keys.tolist()) for keys in (row.template, row.full))
        gone = np.zeros(len(row.key), bool)
        if template:
            for branch, (key, around) in enumerate(zip(row.key.tolist(), row.around.tolist(), strict=True)):
                gone[branch] = gone[around] or key in template
        texts.append(" ".join(text for at, text, doubt in zip(row.at, row.text, row.doubt, strict=True)
                              if not gone[at] and (not doubt or doubt in full)))
    return rows[["page_id", "url"]].assign(text=pd.Series(texts, rows.index, object))


def main_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """One row per page: ``page_id``, ``url`` and ``text``, the article without the site's template.

    Character references are decoded, white space inside a block becomes one space, and
    blocks are joined by one space in page order. A page without text, or with null html,
    has an empty text. Pages without a host are judged by themselves only. Repeated
    pages each get their row.
    """
    parsed = cut_lineage(_parsed(own_columns(pages, page_id=page_id, url=url, html=html)))
    template = branch_importance(parsed).where(F.col("importance") < LEAST_IMPORTANCE)
    nothing = F.lit(None).cast("long")
    site = cut_lineage(
        template.select("host", F.col("key").alias("template"), nothing.alias("full"))
        .unionByName(full_branches(parsed).select("host", nothing.alias("template"), F.col("key").alias("full")))
        .groupBy("host").agg(F.collect_list("template").alias("template"), F.collect_list("full").alias("full"))
        .withColumn("all", F.concat("template", "full")))
    joined = parsed.join(broadcast_up_to(site, BROADCAST_BRANCHES, "all"), "host", "left")
    return map_slices(joined.select("page_id", "url", "at", "text", "doubt", "key", "around", "template", "full"), _without_template,
                      page_id=pa.int64(), url=pa.string(), text=pa.string())
