"""Approximate reports within their error bounds; dimensions whose key values are free."""


from starling.plans import reports, star
from tests.conftest import duck, rows_of


def test_distinct_buyers_within_five_percent(spark, sf_dir):
    exact = dict(((y, m), (o, c)) for y, m, o, c in duck(sf_dir).execute("""
        SELECT year(o.order_purchase_timestamp), month(o.order_purchase_timestamp), count(*),
               count(DISTINCT c.customer_unique_id)
        FROM mkt_orders o JOIN mkt_customers c ON c.customer_id = o.customer_id GROUP BY 1, 2""").fetchall())
    got = {(r["year"], r["month"]): (r["orders"], r["approx_customers"])
           for r in reports.approx_distinct_customers_monthly(spark, sf_dir).collect()}
    assert set(got) == set(exact)
    for k, (orders, approx) in got.items():
        assert orders == exact[k][0]
        assert abs(approx - exact[k][1]) <= 0.05 * exact[k][1]


def test_delivery_percentiles_within_one_percent_of_rank(spark, sf_dir):
    rows = duck(sf_dir).execute("""
        SELECT c.customer_state, date_diff('day', o.order_purchase_timestamp::DATE, o.order_delivered_customer_date::DATE)
        FROM mkt_orders o JOIN mkt_customers c ON c.customer_id = o.customer_id
        WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL""").fetchall()
    per = {}
    for s, d in rows:
        per.setdefault(s, []).append(d)
    for r in reports.delivery_days_percentiles(spark, sf_dir).collect():
        values = sorted(per[r["state"]])
        n = len(values)
        assert r["delivered_orders"] == n
        for q, got in ((0.5, r["p50_days"]), (0.9, r["p90_days"])):
            target = max(1, -(-int(q * n * 1000) // 1000))          # nearest-rank position
            lo = sum(v < got for v in values) + 1
            hi = sum(v <= got for v in values)
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_keyed_dimensions(spark, sf_dir):
    con = duck(sf_dir)
    loc = star.dim_location(spark, sf_dir)
    assert loc.select("location_key").distinct().count() == loc.count()
    expected = con.execute("""
        SELECT DISTINCT zip, CASE lower(trim(city)) WHEN 'sao aurelio' THEN 'São Aurélio'
            WHEN 'sao tobias' THEN 'São Tobias' WHEN 'ribeirao dos cravos' THEN 'Ribeirão dos Cravos'
            WHEN 'aguas de joana' THEN 'Águas de Joana' ELSE trim(city) END, state
        FROM (SELECT customer_zip_code_prefix zip, customer_city city, customer_state state FROM mkt_customers
              UNION ALL SELECT seller_zip_code_prefix, seller_city, seller_state FROM mkt_sellers)""").fetchall()
    assert rows_of(loc.drop("location_key")) == sorted(expected, key=repr)
    com = star.dim_review_comment(spark, sf_dir)
    assert com.select("comment_key").distinct().count() == com.count()
    pairs = con.execute("SELECT count(*) FROM (SELECT DISTINCT review_comment_title, review_comment_message "
                        "FROM mkt_reviews)").fetchone()[0]
    assert com.count() == pairs
    pay = {r["payment_type_code"]: (r["payment_type_key"], r["payment_type_desc"])
           for r in star.dim_payment_type(spark, sf_dir).collect()}
    assert pay["UNKNOWN"][0] == -1 and pay["credit_card"][1] == "Credit Card"
    assert len({k for k, _ in pay.values()}) == len(pay)


def test_location_lookup_is_consistent(spark, sf_dir):
    cities = {}
    for zip_, city in duck(sf_dir).execute(
            "SELECT customer_zip_code_prefix, trim(customer_city) FROM mkt_customers UNION "
            "SELECT seller_zip_code_prefix, trim(seller_city) FROM mkt_sellers").fetchall():
        cities.setdefault(zip_, set()).add(city.lower())
    chosen = {}
    for r in star.lookup_location_by_zip(spark, sf_dir).collect():
        for z, c in ((r["customer_zip"], r["customer_city"]), (r["seller_zip"], r["seller_city"])):
            assert c.lower() in {x.lower() for x in cities[z]} or c in ("São Aurélio", "São Tobias",
                                                                         "Ribeirão dos Cravos", "Águas de Joana")
            assert chosen.setdefault(z, c) == c
