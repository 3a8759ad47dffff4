"""Catalogue extraction, cleaning, upsert and queries over parsed pages.

Parsing happens once per page (`starling.sources.html`); from there every
step is a column expression, a window on the product URL, or a join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.functions.columns import collapse_ws

# Star-rating words and their values.
RATING_WORDS = {"One": 1, "Two": 2, "Three": 3, "Four": 4, "Five": 5}
STOCK_STATES = ("In stock", "Out of stock")   # checked in this order
REASONS = ("missing_required", "bad_price", "bad_rating")
MAX_PAGE_SIZE = 200


def category_links(parsed: DataFrame) -> DataFrame:
    """(page_id, link_pos, category, url) per side-menu anchor with an href."""
    links = parsed.select("page_id", F.explode("links").alias("l"))
    return links.filter(F.col("l.href").isNotNull() & (F.col("l.href") != "")).select(
        "page_id", F.col("l.link_pos").alias("link_pos"), collapse_ws("l.text").alias("category"),
        F.col("l.href").alias("url"))


def raw_cards(parsed: DataFrame) -> DataFrame:
    """One row per product card, with the page's category and crawl position."""
    category = collapse_ws(F.substring_index(F.col("title"), "|", 1))
    cards = parsed.select("page_id", "fetched_at", category.alias("category"), F.explode("cards").alias("c"))
    return cards.select(
        "page_id", "fetched_at", F.col("c.card_pos").alias("card_pos"), collapse_ws("c.title").alias("title"),
        collapse_ws("c.price").alias("price_text"), collapse_ws("c.rating").alias("rating_text"),
        collapse_ws("c.availability").alias("availability"), "category",
        collapse_ws("c.product_href").alias("product_url"), collapse_ws("c.image_src").alias("image_url"))


def clean_listings(raw: DataFrame) -> DataFrame:
    """Typed listings with the first failing reason, NULL for valid rows.

    Price is the first unsigned decimal once commas are removed; the rating
    word must match exactly; availability is reduced to its stock
    state when it mentions one.
    """
    price_txt = F.regexp_extract(F.regexp_replace("price_text", ",", ""), r"(\d+(?:\.\d+)?)", 1)
    price = F.when(price_txt != "", price_txt.cast("double"))
    words = F.create_map(*[F.lit(x) for kv in RATING_WORDS.items() for x in kv])
    rating = F.try_element_at(words, F.col("rating_text")).cast("int")
    avail = F.col("availability")
    availability = (F.when(avail.contains(STOCK_STATES[0]), F.lit(STOCK_STATES[0]))
                    .when(avail.contains(STOCK_STATES[1]), F.lit(STOCK_STATES[1])).otherwise(avail))
    missing = (F.coalesce(F.col("title"), F.lit("")) == "") | (F.coalesce(F.col("product_url"), F.lit("")) == "") | (
        F.coalesce(F.col("category"), F.lit("")) == "")
    reason = (F.when(missing, REASONS[0]).when(price.isNull(), REASONS[1]).when(rating.isNull(), REASONS[2]))
    return raw.select("page_id", "card_pos", "fetched_at", "title", price.alias("price"), rating.alias("rating"),
                      availability.alias("availability"), "category", "product_url", "image_url",
                      reason.alias("reason"))


def listing_id(url) -> F.Column:
    """First 16 lower-case hex digits of SHA-1 of the URL's UTF-8 bytes."""
    return F.substring(F.sha1(F.encode(F.col(url) if isinstance(url, str) else url, "UTF-8")), 1, 16)


def first_valid_per_url(listings: DataFrame) -> DataFrame:
    """The first valid row per product URL in crawl order (fetched_at, page_id, card_pos)."""
    valid = listings.filter(F.col("reason").isNull())
    w = Window.partitionBy("product_url").orderBy("fetched_at", "page_id", "card_pos")
    return valid.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def _runs(sightings: DataFrame, *key: str) -> DataFrame:
    """Neighbouring sightings of a listing with the same price and availability become one row, numbered by `run`."""
    offer = F.struct("price", "availability")
    in_order = Window.partitionBy(*key).orderBy("place", "price", "availability")
    marked = sightings.withColumn("starts", (~offer.eqNullSafe(F.lag(offer).over(in_order))).cast("int"))
    return marked.withColumn("run", F.sum("starts").over(in_order)).groupBy(*key, "run", "price", "availability").agg(
        F.min("place").alias("place"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
        F.sum("sightings").alias("sightings"))


def price_history(listings: DataFrame) -> DataFrame:
    """Every price and availability that a listing had, in crawl order, with the price before.

    Rejected cards do not count.  Sightings are first joined into runs per day
    and then per listing, so a listing found on most pages is spread over as
    many tasks as there are days.
    """
    seen = listings.filter(F.col("reason").isNull()).select(
        "product_url", "price", "availability", F.to_date("fetched_at").alias("day"),
        F.struct("fetched_at", "page_id", "card_pos").alias("place"), F.col("fetched_at").alias("first_seen"),
        F.col("fetched_at").alias("last_seen"), F.lit(1).cast("bigint").alias("sightings"))
    versions = _runs(_runs(seen, "product_url", "day").drop("run"), "product_url")
    return versions.select(
        "product_url", F.col("run").cast("int").alias("version"), "price", "availability",
        F.lag("price").over(Window.partitionBy("product_url").orderBy("run")).alias("previous_price"),
        "first_seen", "last_seen", "sightings")


CATALOG_SCHEMA = ("id string, title string, price double, rating int, availability string, category string, "
                  "product_url string, image_url string, scraped_at timestamp_ntz")


def catalog_rows(batch: DataFrame, run_ts: dt.datetime) -> DataFrame:
    return batch.select(listing_id("product_url").alias("id"), "title", "price", "rating", "availability",
                        "category", "product_url", "image_url",
                        F.lit(run_ts).cast("timestamp_ntz").alias("scraped_at"))


def upsert_catalog(catalog: DataFrame, batch: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Catalogue after upserting the batch by product URL.

    A listing of the batch replaces all values of the stored one; stored
    listings that the batch lacks stay as they are.
    """
    rows = catalog_rows(batch, run_ts)
    return catalog.join(rows.select("product_url"), "product_url", "left_anti").select(rows.columns).unionByName(rows)


def ingest_summary(listings: DataFrame, stored: DataFrame) -> DataFrame:
    """(metric, value): scraped, cleaned, error and stored counts of one ingest."""
    counts = listings.agg(F.count(F.lit(1)).alias("scraped"), F.count_if(F.col("reason").isNull()).alias("cleaned"),
                          F.count_if(F.col("reason").isNotNull()).alias("errors"))
    counts = counts.selectExpr("stack(3, 'scraped', scraped, 'cleaned', cleaned, 'errors', errors) as (metric, value)")
    return counts.unionByName(stored.agg(F.count(F.lit(1)).alias("value")).select(
        F.lit("stored").alias("metric"), "value"))


def catalog_page(catalog: DataFrame, category: str | None = None, min_rating: int | None = None, page: int = 1,
                 size: int = 20) -> DataFrame:
    """One page of listings, newest first then title then id, each with the filtered total."""
    if not 1 <= size <= MAX_PAGE_SIZE or page < 1:
        raise ValueError(f"page must be >= 1 and size within 1..{MAX_PAGE_SIZE}")
    df = catalog
    if category is not None:
        df = df.filter(F.col("category") == category)
    if min_rating is not None:
        df = df.filter(F.col("rating") >= min_rating)
    # The total is one row; it meets the page (at most `size` rows) on a constant key.
    total = df.agg(F.count(F.lit(1)).alias("total")).withColumn("_one", F.lit(1))
    rows = df.orderBy(F.col("scraped_at").desc(), F.col("title").asc(), F.col("id").asc()).offset(
        (page - 1) * size).limit(size)
    rows = rows.select("id", "title", "price", "rating", "category", "scraped_at").withColumn("_one", F.lit(1))
    return rows.join(F.broadcast(total), "_one").drop("_one")


def fetch_by_keys(catalog: DataFrame, keys: DataFrame, key: str = "id") -> DataFrame:
    """One row per requested id with a found flag and the listing's title and price."""
    k = keys.select(F.col(key).alias("id")).distinct()
    c = catalog.select("id", "title", "price", F.lit(True).alias("_f"))
    return k.join(c, "id", "left").select("id", F.coalesce("_f", F.lit(False)).alias("found"), "title", "price")


def category_counts(catalog: DataFrame) -> DataFrame:
    return catalog.groupBy("category").agg(F.count(F.lit(1)).alias("listings")).orderBy(
        F.col("listings").desc(), F.col("category").asc())


def rating_counts(catalog: DataFrame) -> DataFrame:
    return catalog.filter(F.col("rating").between(1, 5)).groupBy("rating").agg(
        F.count(F.lit(1)).alias("listings")).orderBy(F.col("rating").desc())


def walk_chains(seeds: DataFrame, edges: DataFrame, max_pages: int = 0) -> DataFrame:
    """Follow `next` links from every seed, each URL at most once per seed.

    `edges` holds (url, next_url) for stored pages, next_url NULL when the
    page has no link or the link leads to no stored page.  The walk uses
    pointer doubling: after step k every seed knows the first 2^k pages of
    its path, and a page's 2^k-th successor comes from joining the jump table
    with itself, so a chain of length L takes log2(L) rounds, not L.  A
    seed's path is cut at the first page it has already visited, which ends
    cycles.  Returns (seed_url, page_number, url); max_pages 0 means no cap.
    """
    spark = seeds.sparkSession
    jump = edges.select("url", F.col("next_url").alias("to"))
    paths = seeds.select(F.col("seed_url"), F.col("seed_url").alias("url"), F.lit(0).cast("long").alias("d"))
    step = 1
    known = -1
    while True:
        moved = paths.join(jump, "url").filter(F.col("to").isNotNull()).select(
            "seed_url", F.col("to").alias("url"), (F.col("d") + step).alias("d"))
        paths = _cut_at_repeat(paths.unionByName(moved))
        if max_pages:
            paths = paths.filter(F.col("d") < max_pages)
        paths = paths.checkpoint(eager=True)
        size = paths.count()
        if size == known:
            break
        known = size
        nxt = jump.alias("a").join(jump.alias("b"), F.col("a.to") == F.col("b.url")).select(
            F.col("a.url").alias("url"), F.col("b.to").alias("to"))
        jump = nxt.checkpoint(eager=True)
        step *= 2
    return paths.select("seed_url", (F.col("d") + 1).cast("int").alias("page_number"), "url")


def _cut_at_repeat(paths: DataFrame) -> DataFrame:
    """Keep each seed's pages before the first distance whose page was seen earlier."""
    paths = paths.dropDuplicates(["seed_url", "d"])
    first = Window.partitionBy("seed_url", "url")
    marked = paths.withColumn("_first", F.min("d").over(first))
    repeat = marked.filter(F.col("d") > F.col("_first")).groupBy("seed_url").agg(F.min("d").alias("_stop"))
    kept = marked.join(repeat, "seed_url", "left")
    return kept.filter(F.col("_stop").isNull() | (F.col("d") < F.col("_stop"))).select("seed_url", "url", "d")
