"""Catalogue jobs against straightforward Python over the same pages."""

import datetime as dt

import duckdb
import pyarrow as pa
import pytest

from starling.operators import catalog as C
from starling.plans import catalog as K
from starling.session import shared_path
from starling.sources import html as pages_html
from starling.sources.html import parse_page
from tests.conftest import data_root


def pages(base_dir):
    return duckdb.connect().execute(
        f"SELECT page_id, url, html, fetched_at FROM '{base_dir}/catalog_pages.parquet'").fetchall()


def brute_walk(rows, max_pages=0):
    latest = {}
    for pid, url, html, at in rows:
        if url not in latest or (at, pid) > latest[url][0]:
            latest[url] = ((at, pid), parse_page(url, html)["next_href"])
    out = set()
    for seed in latest:
        if not (seed.endswith("/index.html") and "/catalogue/category/" in seed):
            continue
        seen, url, n = set(), seed, 1
        while url in latest and url not in seen and (not max_pages or n <= max_pages):
            seen.add(url)
            out.add((seed, n, url))
            url, n = latest[url][1], n + 1
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_follow_pagination_matches_walk(spark, folder):
    base = f"{data_root()}/{folder}"
    got = {tuple(r) for r in K.follow_pagination(spark, base).collect()}
    assert got == brute_walk(pages(base))


def test_walk_stops_on_cycles(spark):
    # Made-up link graph: a -> b -> c -> a cycles, d -> e -> missing page.
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("d", "e"), ("e", None)],
                                  "url string, next_url string")
    seeds = spark.createDataFrame([("a",), ("b",), ("d",)], "seed_url string")
    got = {tuple(r) for r in C.walk_chains(seeds, edges).collect()}
    assert got == {("a", 1, "a"), ("a", 2, "b"), ("a", 3, "c"), ("b", 1, "b"), ("b", 2, "c"), ("b", 3, "a"),
                   ("d", 1, "d"), ("d", 2, "e")}
    capped = {tuple(r) for r in C.walk_chains(seeds, edges, max_pages=2).collect()}
    assert capped == {t for t in got if t[1] <= 2}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_keeps_first_valid_card_per_url(spark, folder):
    base = f"{data_root()}/{folder}"
    cards = []
    for pid, url, html, at in pages(base):
        p = parse_page(url, html)
        category = " ".join(p["title"].split("|")[0].split())
        for c in p["cards"]:
            cards.append(((at, pid, c["card_pos"]), c, category))
    cards.sort(key=lambda x: x[0])
    words = {"One": 1, "Two": 2, "Three": 3, "Four": 4, "Five": 5}
    import re
    expected = {}
    for _, c, category in cards:
        m = re.search(r"\d+(?:\.\d+)?", c["price"].replace(",", ""))
        ok = c["title"] and c["product_href"] and category and m and c["rating"] in words
        if ok and c["product_href"] not in expected:
            expected[c["product_href"]] = (c["title"], float(m.group(0)), words[c["rating"]], category)
    got = {r["product_url"]: (r["title"], r["price"], r["rating"], r["category"])
           for r in K.ingest_catalog(spark, base, dt.datetime(2018, 10, 1)).collect()}
    assert got == expected


def test_parser_tolerates_broken_markup():
    # Made-up page: unclosed <br>, a card without title attribute and one without a rating word.
    html = """<html><head><title> Poetry | Shop </title></head><body>
    <div class="side_categories"><ul><li><a href="books_1/index.html">Books</a><ul>
    <li><a href="poetry_2/index.html">  Poetry
       </a></li><li><a href="">Empty</a></li></ul></li></ul></div>
    <article class="product_pod"><img src="../img/1.jpg"><p class="star-rating Two"></p>
    <h3><a href="../a_1/index.html">A   title<br></a></h3><p class="price_color">£1,051.77</p>
    <p class="instock availability"> In stock (22 available) </p></article>
    <article class="product_pod"><p class="star-rating"></p><h3><a href="../b_2/index.html" title="B">B</a></h3>
    <p class="price_color"></p></article>
    <ul class="pager"><li class="next"><a href="page-2.html">next</a></li></ul>"""
    p = parse_page("http://shop.example/catalogue/category/index.html", html)
    assert [(lk["text"], lk["href"]) for lk in p["links"]] == [
        ("Poetry", "http://shop.example/catalogue/category/poetry_2/index.html"), ("Empty", None)]
    assert p["cards"][0]["title"] == "A title" and p["cards"][0]["price"] == "£1,051.77"
    assert p["cards"][0]["rating"] == "Two" and p["cards"][1]["rating"] == ""
    assert p["next_href"] == "http://shop.example/catalogue/category/page-2.html"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clean_listings_and_links_match_python(spark, folder):
    import re
    base = f"{data_root()}/{folder}"
    words = {"One": 1, "Two": 2, "Three": 3, "Four": 4, "Five": 5}
    expected, links = set(), set()
    for pid, url, html, _ in pages(base):
        p = parse_page(url, html)
        category = " ".join(p["title"].split("|")[0].split())
        for lk in p["links"]:
            if lk["href"]:
                links.add((pid, lk["link_pos"], lk["text"], lk["href"]))
        for c in p["cards"]:
            m = re.search(r"\d+(?:\.\d+)?", c["price"].replace(",", ""))
            rating = words.get(c["rating"])
            avail = c["availability"]
            avail = "In stock" if "In stock" in avail else "Out of stock" if "Out of stock" in avail else avail
            if not (c["title"] and c["product_href"] and category):
                reason = "missing_required"
            elif not m:
                reason = "bad_price"
            elif rating is None:
                reason = "bad_rating"
            else:
                reason = None
            expected.add((pid, c["card_pos"], c["title"], float(m.group(0)) if m else None, rating, avail, category,
                           c["product_href"], reason))
    got = {tuple(r) for r in K.clean_listings(spark, base).collect()}
    assert got == expected
    assert {tuple(r) for r in K.extract_category_links(spark, base).collect()} == links


def test_upserting_the_same_batch_changes_only_the_stamp(spark):
    parsed = K.parsed_pages(spark, f"{data_root()}/sf0.01")
    first = K.build_catalog(parsed, dt.datetime(2018, 10, 1))
    second = K.build_catalog(parsed, dt.datetime(2018, 10, 2), catalog=first)
    def strip(df):
        return sorted(tuple(r) for r in df.drop("scraped_at").collect())
    assert strip(first) == strip(second)
    assert {r[0] for r in second.select("scraped_at").distinct().collect()} == {dt.datetime(2018, 10, 2)}


def test_menu_ends_with_its_division_whatever_is_left_open():
    # Made-up page: list items without end tags, a self-closed break, and links in the footer.
    html = """<div class="side_categories"><ul><li><a href="all">Books</a><ul><li><a href="x">X</a><br/><li><a href="y">Y</a>
    </ul></ul></div><ul><li><ul><li><a href="help">Help</a></li></ul></li></ul>
    <article class="product_pod"><h3><a href="b" title="">Text</a></h3></article>"""
    page = parse_page("http://shop.example/", html)
    assert [link["text"] for link in page["links"]] == ["X", "Y"] and page["cards"][0]["title"] == "Text"


def test_a_second_crawl_updates_the_stored_catalogue(spark):
    # Made-up pages: the second crawl changes one price, breaks one card and brings a new book.
    card = '<article class="product_pod"><p class="star-rating One"></p><h3><a href="{}">{}</a></h3><p class="price_color">{}</p></article>'
    page = lambda *books: "<title>Art | Shop</title>" + "".join(card.format(b[0], b[0], b[1]) for b in books)
    crawl = lambda day, html: spark.createDataFrame(
        [(day, "http://shop.example/", html, dt.datetime(2020, 1, day))], "page_id long, url string, html string, fetched_at timestamp_ntz")
    out, days = shared_path(spark, "catalog"), [dt.datetime(2020, 1, n) for n in (1, 2)]
    K.ingest_pages(crawl(1, page(("a", "1"), ("b", "2"), ("c", "3"))), days[0], out)
    for _ in range(2):  # repeating a run changes nothing
        stored = K.ingest_pages(crawl(2, page(("a", "5"), ("b", "none"), ("d", "4"))), days[1], out)
        assert sorted((r["title"], r["price"], r["scraped_at"]) for r in stored.collect()) == [
            ("a", 5.0, days[1]), ("b", 2.0, days[0]), ("c", 3.0, days[0]), ("d", 4.0, days[1])]


def test_pages_are_parsed_a_few_at_a_time():
    """Made-up pages: one large batch comes back in small parts, every page once and in order."""
    count = 3 * pages_html.PAGES_AT_ONCE + 1
    page = "<title>T</title><li class=next><a href=b.html>next</a></li>"
    batch = pa.RecordBatch.from_pydict({
        "page_id": list(range(count)), "url": ["http://shop.example/a.html"] * count, "html": [page] * (count - 1) + [None],
        "fetched_at": pa.nulls(count, pa.timestamp("us"))})
    made = list(pages_html._parse_batches([batch]))
    assert max(part.num_rows for part in made) == pages_html.PAGES_AT_ONCE
    rows = [row for part in made for row in part.to_pylist()]
    assert [row["page_id"] for row in rows] == list(range(count))
    assert [row["next_url"] for row in rows] == ["http://shop.example/b.html"] * (count - 1) + [None]
