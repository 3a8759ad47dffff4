"""Versions of a listing's price and availability, against a plain walk over its sightings."""

import datetime as dt

from starling.operators.catalog import price_history
from starling.plans.catalog import listing_price_history, listings, parsed_pages

SCHEMA = "product_url string, price double, availability string, fetched_at timestamp_ntz, page_id long, card_pos int, reason string"


def walk(rows):
    """The versions of every listing, one sighting after another."""
    made, last = [], {}
    for r in sorted((r for r in rows if r["reason"] is None), key=lambda r: (r["fetched_at"], r["page_id"], r["card_pos"])):
        url, before = r["product_url"], last.get(r["product_url"])
        if before is None or (before[2], before[3]) != (r["price"], r["availability"]):
            last[url] = [url, before[1] + 1 if before else 1, r["price"], r["availability"], before and before[2], r["fetched_at"], None, 0]
            made.append(last[url])
        last[url][6:] = [r["fetched_at"], last[url][7] + 1]
    return sorted(map(tuple, made))


def test_history_of_stored_crawls(spark, sf_dir):
    rows = listings(parsed_pages(spark, sf_dir)).collect()
    made = sorted(map(tuple, listing_price_history(spark, sf_dir).collect()))
    assert made == walk(rows) and sum(r[7] for r in made) == sum(r["reason"] is None for r in rows)


def test_returns_to_a_price_and_runs_over_days(spark):
    day = lambda d, h=0: dt.datetime(2024, 1, d, h)
    seen = [("a", 5.0, "In stock", day(1), 1, 1, None), ("a", 5.0, "In stock", day(2), 2, 1, None), ("a", 6.0, "In stock", day(2), 2, 2, None),
            ("a", 1.0, "In stock", day(2, 5), 3, 1, "bad_rating"), ("a", 5.0, "In stock", day(2, 6), 4, 1, None), ("a", 5.0, None, day(3), 5, 1, None),
            ("a", 5.0, None, day(9), 6, 1, None), ("b", 2.0, None, day(1), 1, 2, None)]
    frame = spark.createDataFrame(seen, SCHEMA)
    made = sorted(map(tuple, price_history(frame).collect()))
    assert made == walk(frame.collect())
    assert [(r[0], r[1], r[2], r[4], r[7]) for r in made] == [
        ("a", 1, 5.0, None, 2), ("a", 2, 6.0, 5.0, 1), ("a", 3, 5.0, 6.0, 1), ("a", 4, 5.0, 5.0, 2), ("b", 1, 2.0, None, 1)]
    assert price_history(frame.limit(0)).count() == 0
