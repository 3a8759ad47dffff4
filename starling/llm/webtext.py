"""The main text of web pages, by the style tree of each site.

All pages of a host are merged into one tree: elements at the same place with
the same tag and class are one node.  For every node Spark counts how often
the pages agree on its presentation (the elements directly inside it) and on
its content (the text inside it).  A node's importance is the normalised
entropy of these counts: near 1 if every page has its own, 0 if all pages
show the same.  Branches of low importance are the site's furniture and are
removed from every page, inside articles too.

Names settle what counts cannot.  A node whose tag, class or role says that it
is a menu, an advert, a footer or the like has importance 0 even if its text
changes from page to page, and one that says it holds the article has
importance 1; what lies outside it is then not part of the article, and what
lies inside it is judged by the counts.  A form or a box named as furniture that
holds most of the page's text is a wrapper around the page, not furniture.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm.common import map_batches, pick, store
from starling.llm.tokens import texts_of

PRESENTATION_WEIGHT = 0.1  # of a node's importance; the rest is content
LEAST_IMPORTANCE = 0.3
LEAST_PAGES = 8  # a node on fewer pages of its host is never judged by counts

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*)>|<[!?][^>]*>", re.S)
ATTRIBUTE = re.compile(r"([a-zA-Z-]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))")
RAW_TEXT = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "svg"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that begin and end a block of text; all others run within one.
BLOCKS = {"html", "body", "head", "article", "main", "section", "div", "p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol",
          "li", "dl", "dt", "dd", "table", "thead", "tbody", "tfoot", "tr", "td", "th", "caption", "blockquote", "pre",
          "figure", "figcaption", "nav", "header", "footer", "aside", "form", "fieldset", "address", "details", "summary",
          "hr", "dialog", "menu", "center"}
# An opening tag on the left ends an open element on the right.
CLOSED_BY = {tag: {"p"} for tag in BLOCKS - {"html", "body", "head"}} | {
    "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
    "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "body": {"head"}}
# Elements that an implied end does not reach out of.
SCOPES = {"ul", "ol", "dl", "table", "div", "section", "article", "main", "body", "aside", "nav", "form", "blockquote"}

FURNITURE_TAGS = {"head", "nav", "footer", "aside", "form", "menu", "dialog", "button", "select", "label"}
FURNITURE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alert", "menu"}
FURNITURE_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment",
                   "comments", "consent", "cookie", "cookies", "disqus", "footer", "login", "menu", "modal", "nav", "navbar",
                   "navigation", "newsletter", "notice", "popup", "promo", "related", "reply", "respond", "share", "sharing",
                   "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
# A class name is furniture if it has such a word and otherwise only words of these: 'site-footer', but not 'with-sidebar'.
PLAIN_WORDS = {"area", "bar", "block", "body", "bottom", "box", "button", "buttons", "container", "content", "form", "global", "icons",
               "inner", "item", "left", "link", "links", "list", "main", "page", "post", "posts", "primary", "right", "secondary",
               "section", "site", "text", "top", "wrap", "wrapper"}
# What these hold is never the page's article, however long it is.
OTHER_TEXTS = {"ad", "ads", "advert", "adverts", "advertisement", "comment", "comments", "disqus", "promo", "related", "reply",
               "respond", "sponsor", "sponsored"}
# Above an article these are the site's; inside it they head the text.
OUTER_FURNITURE = {"header", "masthead"}
ARTICLE_TAGS, ARTICLE_ROLES = {"article", "main"}, {"main", "article"}

# Text that is WRAPPED lies in furniture which may turn out to hold the page.
FURNITURE, WRAPPED, OPEN, ARTICLE = 0, 1, 2, 3


@dataclass
class Element:
    tag: str
    node: int  # its place in the style tree
    kind: int
    inside: list[str] = field(default_factory=list)  # tags directly inside, for its presentation
    wrapper: int = 0  # where its tag begins, if it may be a wrapper around the page


@dataclass
class Block:
    text: str
    kind: int
    branch: tuple[int, ...]  # style tree nodes from the root down
    inner: tuple[int, ...]  # those below the element that says it holds the article; all without one


def _furniture_words(names: str) -> set[str]:
    """The words that make one of the class names, or the id, furniture."""
    found = set()
    for name in names.lower().split():
        words = set(re.findall(r"[a-z]+", name))
        if words <= FURNITURE_WORDS | OUTER_FURNITURE | PLAIN_WORDS:
            found |= words - PLAIN_WORDS
    return found


def _kind(tag: str, attributes: str, outer: int, wraps_page: bool = False) -> int:
    """Whether the element's names make it furniture, an article, or neither."""
    if outer == FURNITURE or tag in FURNITURE_TAGS - {"form"}:
        return FURNITURE
    given = {name.lower(): a or b or c for name, a, b, c in ATTRIBUTE.findall(attributes)} if attributes else {}
    role = given.get("role", "").lower()
    words = _furniture_words(f"{given.get('class', '')} {given.get('id', '')}")
    if tag in ARTICLE_TAGS or role in ARTICLE_ROLES:
        if not words & FURNITURE_WORDS or wraps_page:
            return ARTICLE
        return FURNITURE if words & OTHER_TEXTS else WRAPPED
    if wraps_page or tag in {"html", "body"}:
        return outer
    if words & OTHER_TEXTS:
        return FURNITURE
    if tag == "form" or role in FURNITURE_ROLES or words & FURNITURE_WORDS:
        return WRAPPED
    if outer != ARTICLE and (tag in OUTER_FURNITURE or words & OUTER_FURNITURE):
        return WRAPPED
    return outer


def read_page(page: str, wrappers: frozenset[int] = frozenset()) -> tuple[list[Block], dict[int, tuple[int, int]]]:
    """The page's blocks of text in order, and per style tree node its presentation and content as hashes.

    Text inside furniture is left out.  Tags may be missing or wrongly nested:
    an end tag without a beginning is skipped, and open elements end with the
    page.  `wrappers` are the places of tags that wrap the page; they are found
    by a first reading.
    """
    blocks: list[Block] = []
    wrapped: dict[int, int] = {}  # by place of the tag: characters inside
    total = 0
    stack = [Element("", 0, OPEN)]
    looks: dict[int, list[str]] = {}
    content: dict[int, list[str]] = {}
    pieces: list[str] = []

    def take(text: str) -> None:
        nonlocal total
        kind = stack[-1].kind
        if kind == FURNITURE:
            return
        if kind != WRAPPED:
            pieces.append(text)
        size = len(text.strip())
        if size and not wrappers:
            total += size
            for element in stack:
                if element.wrapper:
                    wrapped[element.wrapper] = wrapped.get(element.wrapper, 0) + size

    def end_block() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            nested = [e for e in stack if e.node]
            branch = tuple(e.node for e in nested)
            below = next((n for n, e in enumerate(nested, 1) if e.kind == ARTICLE), 0)
            blocks.append(Block(text, nested[-1].kind if nested else OPEN, branch, branch[below:]))
            for node in branch:
                content.setdefault(node, []).append(text)

    def close(depth: int) -> None:
        for element in stack[depth:]:
            if element.node:
                looks.setdefault(element.node, []).append(" ".join(element.inside))
        del stack[depth:]

    place = 0
    while found := TOKEN.search(page, place):
        take(page[place:found.start()])
        place = found.end()
        ending, tag, attributes = found.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if ending:
            depth = _opened(stack, tag)
            if depth:
                if tag in BLOCKS:
                    end_block()
                close(depth)
        elif tag in RAW_TEXT:
            if not attributes.endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}[^>]*>", re.I).search(page, place)
                place = end.end() if end else len(page)
        elif tag in BLOCKS:
            end_block()
            close(_implied_end(stack, tag))
            if tag not in VOID:
                named = next((a or b or c for name, a, b, c in ATTRIBUTE.findall(attributes) if name.lower() == "class"), "")
                stack[-1].inside.append(tag)
                node = xxhash.xxh64_intdigest(f"{stack[-1].node}/{tag}.{named}") >> 1 or 1
                kind = _kind(tag, attributes, stack[-1].kind, place in wrappers)
                stack.append(Element(tag, node, kind, wrapper=place if kind == WRAPPED else 0))
        elif tag == "br":
            take(" ")
        elif tag not in VOID and not attributes.endswith("/"):
            stack.append(Element(tag, 0, FURNITURE if tag in FURNITURE_TAGS else stack[-1].kind))
    take(page[place:])
    end_block()
    close(1)
    around = frozenset(start for start, size in wrapped.items() if 2 * size > total)
    if around:
        return read_page(page, around)
    digest = lambda parts: xxhash.xxh64_intdigest("\n".join(parts)) >> 1
    return blocks, {node: (digest(looks[node]), digest(content[node])) for node in content}


def _opened(stack: list[Element], tag: str) -> int:
    """Where the element that `</tag>` ends stands in the stack, or 0; one within a line does not reach out of its block."""
    for depth in range(len(stack) - 1, 0, -1):
        if stack[depth].tag == tag:
            return depth
        if tag not in BLOCKS and stack[depth].node:
            return 0
    return 0


def _implied_end(stack: list[Element], tag: str) -> int:
    """How much of the stack stays open when `<tag>` begins."""
    kept = len(stack)
    for depth in range(len(stack) - 1, 0, -1):
        if stack[depth].tag in CLOSED_BY.get(tag, ()):
            kept = depth
        elif stack[depth].tag in SCOPES:
            break
    return kept


def _with_host(pages: DataFrame, id_col: str, url_col: str, html_col: str) -> DataFrame:
    rows = pick(pages, id=id_col, url=url_col, html=html_col)
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return rows.withColumns({"host": F.coalesce(host, F.lit("")), "page": F.xxhash64("html")})


def page_nodes(rows: DataFrame) -> DataFrame:
    """(host, page, nodes) of every different page of a host: its style tree nodes with their presentation and content."""
    def run(batch: pa.RecordBatch) -> dict:
        found = [[{"node": node, "presentation": presentation, "content": content}
                  for node, (presentation, content) in read_page(page)[1].items()] for page in texts_of(batch.column("html"))]
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("node", "presentation", "content")]))
        return {"host": batch.column("host"), "page": batch.column("page"), "nodes": pa.array(found, kind)}

    made = map_batches(rows.select("host", "page", "html"), run,
                       "host string, page bigint, nodes array<struct<node:bigint,presentation:bigint,content:bigint>>")
    return made.dropDuplicates(["host", "page"])


def node_importance(nodes: DataFrame) -> DataFrame:
    """(host, node, pages, importance) of every node of every host's style tree, from the nodes of its pages.

    With p the share of each variant among a node's m pages, its entropy is
    the sum of -p log_m p, 1 for a single page.
    """
    seen = nodes.select("host", F.inline("nodes"))
    variants = seen.select("host", "node", F.explode(F.array(
        F.struct(F.lit(PRESENTATION_WEIGHT).alias("weight"), F.col("presentation").alias("variant")),
        F.struct(F.lit(1 - PRESENTATION_WEIGHT).alias("weight"), F.col("content").alias("variant")))).alias("v"))
    counted = variants.groupBy("host", "node", "v").agg(F.count("*").cast("double").alias("n"))
    entropies = counted.groupBy("host", "node", "v.weight").agg(F.sum("n").alias("m"), F.sum(F.col("n") * F.log("n")).alias("spread"))
    entropy = F.when(F.col("m") > 1, 1 - F.col("spread") / F.col("m") / F.log("m")).otherwise(1.0)
    return entropies.groupBy("host", "node").agg(F.max("m").cast("long").alias("pages"), F.sum(F.col("weight") * entropy).alias("importance"))


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(id, url, text) of every page: its article as blocks joined by an empty line.

    Character references are decoded and white space within a block becomes
    one space.  The text is '' for null or empty HTML and for a page without
    an article.  Pages without a readable host share one style tree.  Repeated
    rows stay repeated.
    """
    rows = _with_host(pages, id_col, url_col, html_col)
    nodes = store(page_nodes(rows), "page-nodes")
    low = node_importance(nodes).filter((F.col("importance") < LEAST_IMPORTANCE) & (F.col("pages") >= LEAST_PAGES)).select("host", "node")
    furniture = nodes.select("host", "page", F.explode("nodes.node").alias("node")).join(low, ["host", "node"])
    furniture = furniture.groupBy("host", "page").agg(F.collect_set("node").alias("furniture"))
    rows = rows.join(furniture, ["host", "page"], "left").select("id", "url", "html", "furniture")

    def run(batch: pa.RecordBatch) -> dict:
        made = [article(page, frozenset(removed or ())) for page, removed
                in zip(texts_of(batch.column("html")), batch.column("furniture").to_pylist(), strict=True)]
        return {"id": batch.column("id"), "url": batch.column("url"), "text": made}

    return map_batches(rows, run, f"id {dict(rows.dtypes)['id']}, url string, text string")


def article(page: str, furniture: frozenset[int] = frozenset()) -> str:
    """The page's main text, without the branches named in `furniture`.

    If some element says that it holds the article, only such elements count.
    One in which every branch is furniture is a text that the site shows on
    many pages, and stays whole.
    """
    blocks, _ = read_page(page)
    named = [b for b in blocks if b.kind == ARTICLE]
    kept = [b for b in named or blocks if furniture.isdisjoint(b.inner)]
    return "\n\n".join(b.text for b in kept or named)
