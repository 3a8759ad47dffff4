"""Stored bookshop pages to rows.

Each page is parsed once with the standard library's `html.parser` inside
`mapInArrow`, which tolerates unclosed tags; the result is one row per page
with its title, side-menu links, product cards and "next" link as arrays.
Only a few pages at a time are held as Python objects.
Everything after that (exploding, cleaning, de-duplication) is Spark
columns and joins.
"""

from __future__ import annotations

import logging
from html.parser import HTMLParser
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame

from starling.session import ship_code

log = logging.getLogger(__name__)

# Elements that never have an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}

PAGE_SCHEMA = (
    "page_id long, url string, fetched_at timestamp_ntz, title string, next_url string, "
    "links array<struct<link_pos:int, text:string, href:string>>, "
    "cards array<struct<card_pos:int, title:string, price:string, rating:string, availability:string, "
    "product_href:string, image_src:string>>"
)

TEXT_FIELDS = ("title", "price", "rating", "availability", "product_href", "image_src")
LINKS = pa.list_(pa.struct([("link_pos", pa.int32()), ("text", pa.string()), ("href", pa.string())]))
CARDS = pa.list_(pa.struct([("card_pos", pa.int32()), *((field, pa.string()) for field in TEXT_FIELDS)]))
PAGES_AT_ONCE = 32


class _PageParser(HTMLParser):
    """Collects the parts of a listing page the catalogue needs."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.title, self.next_href = [], None
        self.links, self.cards = [], []
        self._in_title = False
        self._open = []              # names of the open elements
        self._side = None            # how many were open around div.side_categories
        self._link = None            # side-menu anchor being read
        self._card = None            # product card being read
        self._field = None           # card field whose text is being read
        self._in_h3 = False
        self._in_next = False

    def _menu_level(self) -> int:
        """How many lists of the side menu are open here; 0 outside the menu."""
        return 0 if self._side is None else self._open[self._side:].count("ul")

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        classes = (a.get("class") or "").split()
        if tag not in VOID:
            self._open.append(tag)
        if tag == "title":
            self._in_title = True
        elif tag == "div" and "side_categories" in classes and self._side is None:
            self._side = len(self._open) - 1
        elif tag == "a" and self._menu_level() == 2:
            self._link = {"href": a.get("href"), "text": []}
        elif tag == "article" and "product_pod" in classes:
            self._card = {"title_attr": None, "link_text": [], "href": None, "price": [], "rating": None,
                          "availability": [], "image": "", "has_link": False}
        elif self._card is not None:
            if tag == "h3":
                self._in_h3 = True
            elif tag == "a" and self._in_h3 and not self._card["has_link"]:
                self._card.update(has_link=True, href=a.get("href") or "", title_attr=a.get("title"))
                self._field = "link_text"
            elif tag == "img" and not self._card["image"]:
                self._card["image"] = a.get("src") or ""
            elif tag == "p" and "price_color" in classes:
                self._field = "price"
            elif tag == "p" and "availability" in classes:
                self._field = "availability"
            elif tag == "p" and "star-rating" in classes and self._card["rating"] is None:
                self._card["rating"] = classes[1] if len(classes) > 1 else ""
        if tag == "li" and "next" in classes:
            self._in_next = True
        elif tag == "a" and self._in_next and self.next_href is None:
            self.next_href = a.get("href")

    def handle_endtag(self, tag):
        if tag == "title":
            self._in_title = False
        elif tag == "a" and self._link is not None:
            self.links.append(self._link)
            self._link = None
        elif tag == "li":
            self._in_next = False
        if self._card is not None:
            if tag == "h3":
                self._in_h3 = False
            if tag in ("a", "p"):
                self._field = None
            if tag == "article":
                if self._card["has_link"]:
                    self.cards.append(self._card)
                self._card, self._field, self._in_h3 = None, None, False
        if tag in self._open:  # also closes the elements left open inside it
            while self._open.pop() != tag:
                pass
            if self._side is not None and len(self._open) <= self._side:
                self._side = None

    def handle_data(self, data):
        if self._in_title:
            self.title.append(data)
        if self._link is not None:
            self._link["text"].append(data)
        if self._card is not None and self._field:
            self._card[self._field].append(data)


def _ws(text: str) -> str:
    return " ".join(text.split())


def parse_page(url: str, html: str) -> dict:
    """Title, links, cards and next link of one page (URLs resolved against `url`)."""
    p = _PageParser()
    try:
        p.feed(html or "")
        p.close()
    except AssertionError as fault:  # the parser's own fault on a malformed tail; what came before it is kept
        log.warning("page %s is parsed only in part: %s", url, fault)
    links = [{"link_pos": i + 1, "text": _ws("".join(lk["text"])),
              "href": urljoin(url, lk["href"]) if lk["href"] else None}
             for i, lk in enumerate(p.links)]
    cards = []
    for i, c in enumerate(p.cards):
        title = c["title_attr"] or "".join(c["link_text"])
        cards.append({
            "card_pos": i + 1, "title": _ws(title), "price": _ws("".join(c["price"])), "rating": c["rating"] or "",
            "availability": _ws("".join(c["availability"])),
            "product_href": urljoin(url, c["href"]) if c["href"] else "",
            "image_src": urljoin(url, c["image"]) if c["image"] else ""})
    next_url = urljoin(url, p.next_href) if p.next_href else None
    return {"title": _ws("".join(p.title)), "next_href": next_url, "links": links, "cards": cards}


def _parse_batches(batches):
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            page_id, url, html, fetched_at = batch.slice(start, PAGES_AT_ONCE).columns
            parsed = [parse_page(u.as_py(), h.as_py()) for u, h in zip(url, html)]
            made = {"title": pa.string(), "next_href": pa.string(), "links": LINKS, "cards": CARDS}
            yield pa.RecordBatch.from_arrays(
                [page_id, url, fetched_at, *(pa.array([x[part] for x in parsed], kind) for part, kind in made.items())],
                names=["page_id", "url", "fetched_at", "title", "next_url", "links", "cards"])


def parse_pages(pages: DataFrame) -> DataFrame:
    """One row per stored page with its parsed parts (see PAGE_SCHEMA)."""
    ship_code(pages.sparkSession)
    return pages.select("page_id", "url", "html", "fetched_at").mapInArrow(_parse_batches, PAGE_SCHEMA)
