"""Bookshop catalogue jobs over stored pages (`catalog_pages`)."""

from __future__ import annotations

import datetime as dt
import logging
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.operators import catalog as C
from starling.session import shared_path
from starling.sources.html import parse_pages
from starling.sources.tables import read_if_written, read_table, spread

log = logging.getLogger(__name__)

INGEST_RUN_TS = dt.datetime(2018, 10, 1)
SEED_PATTERN = r"/catalogue/category/(.*/)?index\.html$"


def parsed_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_pages(spread(read_table(spark, base_dir, "catalog_pages"), "page_id"))


def listings(parsed: DataFrame) -> DataFrame:
    return C.clean_listings(C.raw_cards(parsed))


def extract_category_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category names and absolute URLs from each page's side menu."""
    return C.category_links(parsed_pages(spark, base_dir))


def clean_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every product card, typed, with the reason it is rejected (NULL when valid)."""
    rows = listings(parsed_pages(spark, base_dir))
    return rows.select("page_id", "card_pos", "title", "price", "rating", "availability", "category", "product_url",
                       "reason")


def listing_price_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every change of price or availability of each listing over all stored crawls."""
    return C.price_history(listings(parsed_pages(spark, base_dir)))


def build_catalog(parsed: DataFrame, run_ts: dt.datetime, catalog: DataFrame | None = None) -> DataFrame:
    """Catalogue after upserting the first valid card of each product URL."""
    batch = C.first_valid_per_url(listings(parsed))
    return C.catalog_rows(batch, run_ts) if catalog is None else C.upsert_catalog(catalog, batch, run_ts)


def ingest_catalog(spark: SparkSession, base_dir: str, run_ts: dt.datetime = INGEST_RUN_TS,
                   out: str | None = None) -> DataFrame:
    """Extract, clean, de-duplicate and upsert the catalogue; rejects and counts are written (see `ingest_pages`)."""
    pages = spread(read_table(spark, base_dir, "catalog_pages"), "page_id")
    return ingest_pages(pages, run_ts, out or shared_path(spark, "catalog_ingest"))


def ingest_pages(pages: DataFrame, run_ts: dt.datetime, out: str) -> DataFrame:
    """Bring the listings of stored pages into the catalogue stored under `out`; return the catalogue.

    Every run appends one folder, named by its start, to each of `listings/`
    (all cards, with the reason a card is rejected), `rejects/`, `catalog/` (the
    whole catalogue after the run) and `summary/` (scraped, cleaned, error and
    stored counts).  `runs/` lists the finished runs; an interrupted run is not
    among them, and the next one starts from the last finished catalogue.  Pages
    are parsed once.
    """
    spark = pages.sparkSession
    runs = read_if_written(spark, f"{out}/runs")
    last = None if runs is None else runs.agg(F.max("run")).first()[0]
    stored = (spark.createDataFrame([], C.CATALOG_SCHEMA) if last is None
              else spark.read.parquet(f"{out}/catalog/{last}"))
    run = f"{time.time_ns():020d}"
    listings(parse_pages(pages)).write.parquet(f"{out}/listings/{run}")
    rows = spark.read.parquet(f"{out}/listings/{run}")
    rows.filter(F.col("reason").isNotNull()).drop("fetched_at").write.parquet(f"{out}/rejects/{run}")
    C.upsert_catalog(stored, C.first_valid_per_url(rows), run_ts).write.parquet(f"{out}/catalog/{run}")
    catalog = spark.read.parquet(f"{out}/catalog/{run}")
    C.ingest_summary(rows, catalog).write.parquet(f"{out}/summary/{run}")
    for r in spark.read.parquet(f"{out}/summary/{run}").collect():
        log.info("catalogue ingest %s: %d", r["metric"], r["value"])
    spark.createDataFrame([(run,)], "run string").coalesce(1).write.mode("append").parquet(f"{out}/runs")
    return catalog


def _catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_catalog(parsed_pages(spark, base_dir), INGEST_RUN_TS)


def catalog_category_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogue listings per category, most first."""
    return C.category_counts(_catalog(spark, base_dir))


def catalog_rating_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogue listings per star rating, highest first."""
    return C.rating_counts(_catalog(spark, base_dir))


def chain_edges(parsed: DataFrame) -> DataFrame:
    """(url, next_url) from the latest fetch of each stored URL; NULL when the link leads nowhere stored."""
    latest = parsed.withColumn("_rn", F.row_number().over(
        Window.partitionBy("url").orderBy(F.col("fetched_at").desc(), F.col("page_id").desc()))).filter("_rn = 1")
    stored = parsed.select(F.col("url").alias("_stored")).distinct()
    e = latest.join(stored, latest["next_url"] == stored["_stored"], "left")
    return e.select("url", F.when(F.col("_stored").isNotNull(), F.col("next_url")).alias("next_url"))


def follow_pagination(spark: SparkSession, base_dir: str, max_pages: int = 0) -> DataFrame:
    """Pages reached from each category's first page by 'next' links, numbered from 1."""
    parsed = parsed_pages(spark, base_dir).select("page_id", "url", "fetched_at", "next_url").checkpoint(eager=True)
    seeds = parsed.select(F.col("url").alias("seed_url")).distinct().filter(F.col("seed_url").rlike(SEED_PATTERN))
    return C.walk_chains(seeds, chain_edges(parsed), max_pages)
