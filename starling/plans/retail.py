"""Retail star schema: full refresh of versioned dimensions, an order-line
sales fact in local and base currency, and a daily stock snapshot.

Inputs are the retail source tables as DataFrames in a dict:
`currencies(currency_id, currency_code, currency_name, exchange_rate)`,
`brands(brand_id, brand_name, country_of_origin)`,
`branches(branch_id, branch_name, city)`,
`categories(category_id, category_name, parent_category_id)`,
`users(user_id, full_name, email, preferred_currency_id)`,
`products(product_id, brand_id, category_id, product_name, purchase_price, sale_price, stock_quantity,
min_stock_level)`, `payment_methods(method_id, method_name, is_active)`,
`orders(order_id, user_id, branch_id, currency_id, order_date, subtotal, tax_amount, total_amount, status)`,
`payments(payment_id, order_id, method_id, amount_paid)` and
`order_items(order_item_id, order_id, product_id, quantity, unit_sale_price, unit_purchase_price)`.

Money is decimal throughout.  Dimensions are small and keyed in the plan
(`assign_keys`), so facts resolve keys by joins instead of reading keys back
from a database.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.functions.columns import UNKNOWN_KEY, date_key, money_quotient, nearest_whole
from starling.operators.maintenance import assign_keys, with_unknown_member
from starling.session import checkpoint_root, shared_path
from starling.sources.tables import read_table

MONEY = "decimal(28,2)"
CANCELLED = "cancelled"
UNKNOWN_METHOD = "Unknown / No Payment"


def _versioned(df: DataFrame, run_ts: dt.datetime) -> DataFrame:
    return df.withColumn("valid_from", F.lit(run_ts).cast("timestamp_ntz")).withColumn(
        "valid_to", F.lit(None).cast("timestamp_ntz"))


def dim_currency(currencies: DataFrame) -> DataFrame:
    d = assign_keys(None, currencies.select("currency_id", "currency_code", "currency_name", "exchange_rate"),
                    "currency_id", "currency_key")
    return with_unknown_member(d, "currency_key", "currency_code")


def dim_payment_method(methods: DataFrame) -> DataFrame:
    """Methods with an inactive -1 member 'Unknown / No Payment' for unpaid orders."""
    d = assign_keys(None, methods.select("method_id", "method_name", "is_active"), "method_id", "method_key")
    d = with_unknown_member(d, "method_key", "method_name", UNKNOWN_METHOD)
    return d.withColumn("is_active", F.when(F.col("method_key") == UNKNOWN_KEY, F.lit(False))
                        .otherwise(F.col("is_active")))


def dim_customer_versioned(users: DataFrame, currencies: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Users with their preferred currency code, opened at run_ts, end NULL."""
    c = currencies.select(F.col("currency_id").alias("preferred_currency_id"),
                          F.col("currency_code").alias("preferred_currency"))
    u = users.select("user_id", "full_name", "email", "preferred_currency_id").join(c, "preferred_currency_id", "left")
    d = assign_keys(None, _versioned(u.drop("preferred_currency_id"), run_ts), "user_id", "customer_key")
    return with_unknown_member(d, "customer_key", "full_name")


def dim_branch(branches: DataFrame, run_ts: dt.datetime) -> DataFrame:
    d = assign_keys(None, _versioned(branches.select("branch_id", "branch_name", "city"), run_ts), "branch_id",
                    "branch_key")
    return with_unknown_member(d, "branch_key", "branch_name")


def dim_product_flat(products: DataFrame, brands: DataFrame, categories: DataFrame,
                     run_ts: dt.datetime) -> DataFrame:
    """Products with brand, country, category and the category's immediate parent."""
    cat = categories.select("category_id", "category_name", "parent_category_id")
    parent = categories.select(F.col("category_id").alias("parent_category_id"),
                               F.col("category_name").alias("parent_category"))
    b = brands.select("brand_id", "brand_name", "country_of_origin")
    p = (products.select("product_id", "product_name", "brand_id", "category_id").join(b, "brand_id", "left")
         .join(cat, "category_id", "left").join(parent, "parent_category_id", "left"))
    p = p.select("product_id", "product_name", "brand_name", "country_of_origin", "category_name", "parent_category")
    d = assign_keys(None, _versioned(p, run_ts), "product_id", "product_key")
    return with_unknown_member(d, "product_key", "product_name")


def build_dimensions(src: dict, run_ts: dt.datetime) -> dict[str, DataFrame]:
    return {
        "dim_currency": dim_currency(src["currencies"]),
        "dim_payment_method": dim_payment_method(src["payment_methods"]),
        "dim_customer": dim_customer_versioned(src["users"], src["currencies"], run_ts),
        "dim_branch": dim_branch(src["branches"], run_ts),
        "dim_product": dim_product_flat(src["products"], src["brands"], src["categories"], run_ts),
    }


def with_is_current(dim: DataFrame) -> DataFrame:
    """The view of a versioned dimension with `is_current` (end is NULL)."""
    return dim.withColumn("is_current", F.col("valid_to").isNull())


def allocate_tax(lines: DataFrame, sales: str = "line_sales", subtotal: str = "subtotal",
                 tax: str = "tax_amount") -> DataFrame:
    """Line tax = line sales / order subtotal × order tax; 0 unless the subtotal is positive.

    Rounded once to cents; the rounding remainder is not redistributed.
    """
    cents = [(F.col(c) * 100).cast(f"decimal({digits},0)") for c, digits in ((sales, 20), (tax, 16), (subtotal, 28))]
    share = nearest_whole(cents[0] * cents[1], cents[2]).cast("decimal(26,0)") * F.lit("0.01").cast("decimal(2,2)")
    return lines.withColumn("tax_allocated", F.when(F.col(subtotal) > 0, share).otherwise(F.lit(0)).cast(MONEY))


def convert_currency(lines: DataFrame, rate: str = "exchange_rate", cols=("line_sales", "line_cost", "line_profit"),
                     convention: str = "divide") -> DataFrame:
    """Amounts in the base currency: local divided by the rate (or multiplied)."""
    out = lines
    for c in cols:
        local = F.col(c).cast("decimal(28,2)")
        r = F.col(rate).cast("decimal(18,4)")
        base = money_quotient(local, r) if convention == "divide" else F.round(local * r, 2)
        out = out.withColumn(f"{c}_base", base.cast(MONEY))
    return out


def order_lines(src: dict) -> DataFrame:
    """Order lines with local sales, cost and profit and the order's money fields."""
    o = src["orders"].select("order_id", "user_id", "branch_id", "currency_id", "order_date", "subtotal",
                             "tax_amount", "status")
    i = src["order_items"].select("order_item_id", "order_id", "product_id", "quantity", "unit_sale_price",
                                  "unit_purchase_price")
    lines = i.join(o, "order_id")
    sales = (F.col("quantity") * F.col("unit_sale_price")).cast(MONEY)
    cost = (F.col("quantity") * F.col("unit_purchase_price")).cast(MONEY)
    return lines.withColumn("line_sales", sales).withColumn("line_cost", cost).withColumn(
        "line_profit", (sales - cost).cast(MONEY))


def first_payment(payments: DataFrame) -> DataFrame:
    """One payment per order, the lowest payment_id, so a second payment cannot duplicate lines."""
    w = Window.partitionBy("order_id").orderBy("payment_id")
    return payments.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").select("order_id", "method_id")


def fact_retail_sales(src: dict, dims: dict, convention: str = "divide") -> DataFrame:
    """Order-line fact: keys of the current dimension versions, local and base amounts, tax share.

    Cancelled orders stay; unpaid orders get the -1 payment method.
    """
    lines = order_lines(src)
    lines = allocate_tax(lines)
    rates = src["currencies"].select("currency_id", "exchange_rate")
    lines = convert_currency(lines.join(rates, "currency_id", "left"), convention=convention)
    lines = lines.join(first_payment(src["payments"]), "order_id", "left")

    def current(dim, natural, key):
        d = dims[dim].filter(F.col(key) != UNKNOWN_KEY)
        if "valid_to" in d.columns:
            d = d.filter(F.col("valid_to").isNull())
        return d.select(F.col(natural).alias(f"_{natural}"), F.col(key))

    for dim, natural, key in (("dim_customer", "user_id", "customer_key"), ("dim_branch", "branch_id", "branch_key"),
                              ("dim_product", "product_id", "product_key"),
                              ("dim_currency", "currency_id", "currency_key"),
                              ("dim_payment_method", "method_id", "method_key")):
        d = current(dim, natural, key)
        lines = lines.join(d, lines[natural] == d[f"_{natural}"], "left").drop(f"_{natural}")
        lines = lines.withColumn(key, F.coalesce(F.col(key), F.lit(UNKNOWN_KEY)).cast("long"))
    return lines.select(
        "order_item_id", "order_id", date_key("order_date").cast("int").alias("date_key"), "customer_key",
        "branch_key", "product_key", "currency_key", "method_key", "status", "quantity", "line_sales", "line_cost",
        "line_profit", "tax_allocated", "line_sales_base", "line_cost_base", "line_profit_base")


def inventory_snapshot(products: DataFrame, dim_product: DataFrame, run_date: dt.date) -> DataFrame:
    """Stock per current product for the day; equality with the minimum counts as below."""
    d = dim_product.filter((F.col("product_key") != UNKNOWN_KEY) & F.col("valid_to").isNull()).select(
        "product_id", "product_key")
    p = products.select("product_id", "stock_quantity", "min_stock_level").join(d, "product_id")
    return p.select(F.lit(int(run_date.strftime("%Y%m%d"))).alias("date_key"), "product_key", "stock_quantity",
                    "min_stock_level", (F.col("stock_quantity") <= F.col("min_stock_level")).alias(
                        "is_below_min_stock"))


def order_profit(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Sales, cost and profit per non-cancelled order, from source lines in local currency."""
    o = orders.filter(F.col("status") != CANCELLED).select("order_id", "order_date")
    i = items.select("order_id", (F.col("quantity") * F.col("unit_sale_price")).alias("_s"),
                     (F.col("quantity") * F.col("unit_purchase_price")).alias("_c"))
    g = i.join(o, "order_id").groupBy("order_id", "order_date").agg(
        F.sum("_s").cast(MONEY).alias("sales"), F.sum("_c").cast(MONEY).alias("cost"))
    return g.withColumn("profit", (F.col("sales") - F.col("cost")).cast(MONEY))


def order_profit_base(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per non-cancelled order from the star: date, base-currency sales, cost and profit, and tax.

    Tax stays in the order's local currency, as the star stores it.
    """
    f = fact.filter(F.col("status") != CANCELLED)
    g = f.groupBy("order_id", "date_key").agg(
        F.sum("line_sales_base").cast(MONEY).alias("sales_base"), F.sum("line_cost_base").cast(MONEY).alias(
            "cost_base"), F.sum("line_profit_base").cast(MONEY).alias("profit_base"),
        F.sum("tax_allocated").cast(MONEY).alias("tax_local"))
    cal = calendar.select("date_key", F.col("full_date").alias("order_date"))
    return g.join(cal, "date_key", "left").select("order_id", "order_date", "sales_base", "cost_base",
                                                  "profit_base", "tax_local")


def low_stock_alerts(snapshot: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Flagged snapshot rows of current products: date, product, category, stock, minimum."""
    d = dim_product.filter(F.col("valid_to").isNull() & (F.col("product_key") != UNKNOWN_KEY)).select(
        "product_key", "product_id", "product_name", "category_name")
    return snapshot.filter("is_below_min_stock").join(d, "product_key").select(
        "date_key", "product_id", "product_name", "category_name", "stock_quantity", "min_stock_level")


def load_retail(spark: SparkSession, src: dict, root: str, run_ts: dt.datetime, calendar: DataFrame) -> DataFrame:
    """Full refresh: dimensions and the sales fact are rewritten; the snapshot
    replaces only the run day's partition, keeping earlier days.

    Returns (table_name, row_count) for every table written.
    """
    dims = build_dimensions(src, run_ts)
    written = {}
    for name, df in dims.items():
        df.write.mode("overwrite").parquet(f"{root}/{name}")
        written[name] = spark.read.parquet(f"{root}/{name}")
    calendar.write.mode("overwrite").parquet(f"{root}/dim_date")
    written["dim_date"] = spark.read.parquet(f"{root}/dim_date")
    fact_retail_sales(src, written).write.mode("overwrite").parquet(f"{root}/fact_sales")
    written["fact_sales"] = spark.read.parquet(f"{root}/fact_sales")
    snap = inventory_snapshot(src["products"], written["dim_product"], run_ts.date())
    (snap.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date_key")
     .parquet(f"{root}/fact_inventory_snapshot"))
    written["fact_inventory_snapshot"] = spark.read.parquet(f"{root}/fact_inventory_snapshot")
    frames = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
              for n, df in written.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _rate() -> Column:
    """Local amount per unit of the base currency; NULL when there is no usable rate."""
    return F.when(F.col("exchange_rate") != 0, F.col("exchange_rate"))


def retail_profit_by_branch(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Sales, cost and profit in the base currency per branch and month.

    Writes the branch and currency dimensions and the sales lines under `root`
    and reports from there.  Cancelled orders do not count.  Lines whose
    currency has no rate are counted and enter no sum.
    """
    root = root or shared_path(spark, "branch_profit")
    master = read_table(spark, base_dir, "retail_master")
    orders = read_table(spark, base_dir, "retail_orders").filter("status <> 'cancelled'")
    tables = {
        "dim_branch": master.filter("record_type = 'branch'").select(
            F.col("record_id").alias("branch_id"), F.col("record_name").alias("branch_name"), "city"),
        "dim_currency": master.filter("record_type = 'currency'").select(F.col("record_id").alias("currency_id"), "exchange_rate"),
        "fact_sales": read_table(spark, base_dir, "retail_order_items").join(orders, "order_id").select(
            "order_item_id", "order_id", "branch_id", "currency_id", "order_date",
            (F.col("quantity") * F.col("unit_sale_price")).alias("sales"),
            (F.col("quantity") * F.col("unit_purchase_price")).alias("cost")),
    }
    for name, table in tables.items():
        table.write.parquet(f"{root}/{name}")
        tables[name] = spark.read.parquet(f"{root}/{name}")
    lines = tables["fact_sales"].join(tables["dim_currency"], "currency_id", "left").withColumn("profit", F.col("sales") - F.col("cost"))
    amounts = ("sales", "cost", "profit")
    monthly = lines.withColumns({n: money_quotient(F.col(n), _rate()) for n in amounts}).groupBy(
        "branch_id", F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(
        F.count_distinct("order_id").alias("orders"),
        *[F.coalesce(F.sum(n), F.lit(0)).cast("decimal(28,2)").alias(n) for n in amounts],
        F.count_if(_rate().isNull()).alias("unconverted_lines"))
    return monthly.join(tables["dim_branch"], "branch_id", "left").select(
        "branch_id", "year", "month", "branch_name", "city", "orders", *amounts, "unconverted_lines")


DEFAULT_MIN_STOCK = 5  # of a product without a minimum of its own


def daily_stock_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock of every product at the end of each day, as runs of days with equal stock.

    Worked back from today's stock: what was sold on later days was still
    there.  Only the days on which a product sold are kept per product, never
    a row for each day.
    """
    products = read_table(spark, base_dir, "retail_master").filter("record_type = 'product'").select(
        F.col("record_id").alias("product_id"), F.coalesce("stock_quantity", F.lit(0)).cast("bigint").alias("last_stock"),
        F.coalesce("min_stock_level", F.lit(DEFAULT_MIN_STOCK)).alias("min_stock"))
    orders = read_table(spark, base_dir, "retail_orders").select("order_id", "status", F.to_date("order_date").alias("day"))
    first_day, last_day = orders.agg(F.min("day"), F.max("day")).first()
    counted = orders.filter(~F.col("status").eqNullSafe("cancelled"))
    sold = read_table(spark, base_dir, "retail_order_items").join(counted, "order_id").groupBy(
        "product_id", "day").agg(F.sum("quantity").alias("sold")).filter("sold <> 0")
    # The first day of all begins a run whether or not anything was sold on it.
    starts = products.filter(F.lit(first_day is not None)).select("product_id", F.lit(first_day).cast("date").alias("day"), F.lit(0).alias("sold"))
    runs = starts.unionByName(sold).groupBy("product_id", "day").agg(F.sum("sold").alias("sold"))
    later = Window.partitionBy("product_id").orderBy("day")
    runs = runs.withColumns({
        "next_day": F.lead("day").over(later),
        "sold_later": F.coalesce(F.sum("sold").over(later.rowsBetween(1, Window.unboundedFollowing)), F.lit(0))})
    stock = F.col("last_stock") + F.col("sold_later")
    return runs.join(products, "product_id").select(
        "product_id", F.col("day").alias("valid_from"), F.coalesce(F.date_sub("next_day", 1), F.lit(last_day).cast("date")).alias("valid_to"),
        stock.alias("stock"), (stock <= F.col("min_stock")).alias("is_below_min_stock"))


DAILY_STOCK_LEVELS_SQL = """
WITH days AS (SELECT CAST(unnest(generate_series(min(order_date)::DATE, max(order_date)::DATE, INTERVAL 1 DAY)) AS DATE) AS day FROM retail_orders),
sold AS (SELECT product_id, order_date::DATE AS day, sum(quantity) AS n FROM retail_order_items JOIN retail_orders USING (order_id)
         WHERE status IS DISTINCT FROM 'cancelled' GROUP BY ALL),
daily AS (SELECT p.record_id AS product_id, d.day, coalesce(p.min_stock_level, 5) AS least, coalesce(p.stock_quantity, 0) + coalesce(sum(s.n) OVER (
              PARTITION BY p.record_id ORDER BY d.day ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0) AS stock
          FROM retail_master p CROSS JOIN days d LEFT JOIN sold s ON s.product_id = p.record_id AND s.day = d.day WHERE p.record_type = 'product'),
marked AS (SELECT *, CASE WHEN lag(stock) OVER w IS DISTINCT FROM stock THEN 1 ELSE 0 END AS starts FROM daily WINDOW w AS (PARTITION BY product_id ORDER BY day)),
runs AS (SELECT *, sum(starts) OVER (PARTITION BY product_id ORDER BY day) AS run FROM marked)
SELECT product_id, min(day), max(day), any_value(stock)::BIGINT, any_value(stock) <= any_value(least) FROM runs GROUP BY product_id, run
"""


def categories_above(categories: DataFrame) -> DataFrame:
    """(category_id, above): each category with itself and every one above it, once each, also in a cycle.

    Paths are doubled in every step, so a tree of depth d takes log2(d) joins.
    """
    links = categories.join(categories.select(F.col("category_id").alias("above")), F.col("parent_id") == F.col("above"))
    own = categories.select("category_id", F.col("category_id").alias("above"))
    found, known = own.unionByName(links.select("category_id", "above")).distinct().checkpoint(), -1
    while (size := found.count()) != known:
        known = size
        onward = found.select(F.col("category_id").alias("above"), F.col("above").alias("top"))
        found = found.join(onward, "above").select("category_id", F.col("top").alias("above")).distinct().checkpoint()
    return found


def category_tree_profit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales and profit in the base currency of each category with everything below it.

    Cancelled orders and lines whose currency has no rate do not count.  Lines
    without a known category are summed in one row without id and name.
    """
    checkpoint_root(spark)
    master = read_table(spark, base_dir, "retail_master")
    currencies = master.filter("record_type = 'currency'").select(F.col("record_id").alias("currency_id"), "exchange_rate")
    categories = master.filter("record_type = 'category'").select(
        F.col("record_id").alias("category_id"), F.col("record_name").alias("category_name"), "parent_id")
    products = master.filter("record_type = 'product'").select(
        F.col("record_id").alias("product_id"), F.col("parent_id").alias("category_id"))
    orders = read_table(spark, base_dir, "retail_orders").filter("status <> 'cancelled'").select("order_id", "currency_id")
    sales = F.col("quantity") * F.col("unit_sale_price")
    profit = sales - F.col("quantity") * F.col("unit_purchase_price")
    lines = read_table(spark, base_dir, "retail_order_items").join(orders, "order_id").join(currencies, "currency_id")
    sums = [F.sum(n).cast(MONEY).alias(n) for n in ("sales", "profit")] + [F.sum("lines").alias("lines")]
    by_product = lines.filter(_rate().isNotNull()).select(
        "product_id", money_quotient(sales, _rate()).alias("sales"), money_quotient(profit, _rate()).alias("profit"),
        F.lit(1).alias("lines")).groupBy("product_id").agg(*sums)
    placed = products.join(categories.select("category_id"), "category_id")
    direct = by_product.join(placed, "product_id", "left").groupBy("category_id").agg(*sums)
    total = direct.join(categories_above(categories), "category_id").groupBy(F.col("above").alias("category_id")).agg(*sums)
    zero = lambda c, kind=MONEY: F.coalesce(c, F.lit(0)).cast(kind)
    known = categories.join(direct.select("category_id", F.col("sales").alias("own_sales")), "category_id", "left").join(
        total, "category_id", "left").select(
        "category_id", "category_name", zero("own_sales").alias("own_sales"), zero("sales").alias("total_sales"),
        zero("profit").alias("total_profit"), zero("lines", "bigint").alias("lines"))
    return known.unionByName(direct.filter("category_id IS NULL").select(
        "category_id", F.lit(None).cast("string").alias("category_name"), F.col("sales").alias("own_sales"),
        F.col("sales").alias("total_sales"), F.col("profit").alias("total_profit"), "lines"))


CATEGORY_TREE_PROFIT_SQL = """
WITH RECURSIVE category AS (SELECT record_id AS id, record_name AS name, parent_id FROM retail_master WHERE record_type = 'category'),
up AS (SELECT id, id AS above FROM category
       UNION SELECT up.id, c.parent_id FROM up JOIN category c ON c.id = up.above WHERE c.parent_id IN (SELECT id FROM category)),
lines AS (
    SELECT k.id AS category, round((i.quantity * i.unit_sale_price)::DOUBLE / c.exchange_rate, 2)::DECIMAL(28,2) AS sales,
           round((i.quantity * (i.unit_sale_price - i.unit_purchase_price))::DOUBLE / c.exchange_rate, 2)::DECIMAL(28,2) AS profit
    FROM retail_order_items i JOIN retail_orders o USING (order_id)
    JOIN retail_master c ON c.record_id = o.currency_id AND c.record_type = 'currency' AND c.exchange_rate <> 0
    LEFT JOIN retail_master p ON p.record_id = i.product_id AND p.record_type = 'product'
    LEFT JOIN category k ON k.id = p.parent_id
    WHERE o.status <> 'cancelled')
SELECT c.id, c.name, coalesce(sum(l.sales) FILTER (l.category = c.id), 0)::DECIMAL(28,2), coalesce(sum(l.sales), 0)::DECIMAL(28,2),
       coalesce(sum(l.profit), 0)::DECIMAL(28,2), count(l.category)
FROM category c JOIN up ON up.above = c.id LEFT JOIN lines l ON l.category = up.id GROUP BY c.id, c.name
UNION ALL
SELECT NULL, NULL, sum(sales)::DECIMAL(28,2), sum(sales)::DECIMAL(28,2), sum(profit)::DECIMAL(28,2), count(*)
FROM lines WHERE category IS NULL HAVING count(*) > 0
"""

RETAIL_PROFIT_BY_BRANCH_SQL = """
WITH lines AS (
    SELECT o.branch_id, year(o.order_date) AS year, month(o.order_date) AS month, o.order_id, nullif(c.exchange_rate, 0) AS rate,
           i.quantity * i.unit_sale_price AS sales, i.quantity * i.unit_purchase_price AS cost
    FROM retail_order_items i JOIN retail_orders o USING (order_id)
    LEFT JOIN retail_master c ON c.record_id = o.currency_id AND c.record_type = 'currency'
    WHERE o.status <> 'cancelled')
SELECT l.branch_id, l.year, l.month, any_value(b.record_name), any_value(b.city), count(DISTINCT l.order_id),
       coalesce(sum(round(sales::DOUBLE / rate, 2)), 0)::DECIMAL(28,2), coalesce(sum(round(cost::DOUBLE / rate, 2)), 0)::DECIMAL(28,2),
       coalesce(sum(round((sales - cost)::DOUBLE / rate, 2)), 0)::DECIMAL(28,2), count(*) FILTER (rate IS NULL)
FROM lines l LEFT JOIN retail_master b ON b.record_id = l.branch_id AND b.record_type = 'branch'
GROUP BY l.branch_id, l.year, l.month
"""
