"""Rolling figures from daily summaries against counting the orders themselves, whole and in two increments."""

import datetime as dt
import tempfile
from collections import defaultdict

import pytest

from starling.plans import rolling
from starling.sources.tables import read_tables
from tests.conftest import duck

ORDERS_SQL = """
SELECT o.order_id, o.order_purchase_timestamp::DATE, c.customer_unique_id,
       list(i.price) FILTER (i.price IS NOT NULL)
FROM mkt_orders o JOIN mkt_customers c USING (customer_id)
LEFT JOIN (SELECT DISTINCT order_id, order_item_id, price FROM mkt_order_items) i ON i.order_id = o.order_id GROUP BY ALL
"""


@pytest.fixture(scope="module")
def by_day(sf_dir):
    days = defaultdict(list)
    for _, day, buyer, prices in duck(sf_dir).execute(ORDERS_SQL).fetchall():
        days[day].append((buyer, prices or []))
    return days


@pytest.mark.parametrize("split", [None, "2018-02-10 12:00:00"])
def test_periods_equal_counting_orders(spark, sf_dir, by_day, split):
    src, root = read_tables(spark, sf_dir), tempfile.mkdtemp(prefix="daily-")
    parts = {"all": "true"} if split is None else {
        "first": f"order_purchase_timestamp < '{split}'", "second": f"order_purchase_timestamp >= '{split}'"}
    for name, part in [*parts.items(), *parts.items()]:  # storing a batch twice changes nothing
        rolling.add_summaries(rolling.summarise_orders(src["orders"].filter(part), src["customers"], src["order_items"]), root, name)
    made = {r["day"]: r for r in rolling.over_days(spark.read.parquet(root), 28).collect()}
    last, seen = max(by_day), 0
    day = min(by_day)
    while day <= last:
        held = [order for back in range(28) for order in by_day.get(day - dt.timedelta(back), [])]
        assert (day in made) == bool(held)
        if held:
            seen += 1
            buyers, prices = len({buyer for buyer, _ in held}), sorted(p for _, some in held for p in some)
            row = made[day]
            assert row["orders"] == len(held) and abs(row["active_buyers"] - buyers) <= 0.05 * buyers
            if prices:
                typical = row["typical_price"]
                assert typical in prices
                assert sum(p < typical for p in prices) <= 0.52 * len(prices) and sum(p > typical for p in prices) <= 0.52 * len(prices)
            else:
                assert row["typical_price"] is None
        day += dt.timedelta(1)
    assert seen == len(made)
