"""Reading the source tables.

Every table is one Parquet dataset `<base_dir>/<name>.parquet`.  Reads are
lazy: Spark prunes columns and pushes filters into the scan, so a job that
needs two columns of a wide table reads only those.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

MARKETPLACE_TABLES = (
    "mkt_customers", "mkt_sellers", "mkt_products", "mkt_category_names", "mkt_orders",
    "mkt_order_items", "mkt_payments", "mkt_reviews", "mkt_leads_qualified", "mkt_leads_closed",
)


# Declared schemas of the source tables; reading with them skips schema
# inference and pins the types the jobs rely on.
SCHEMAS = {
    "mkt_customers": "customer_id string, customer_unique_id string, customer_zip_code_prefix int, "
                     "customer_city string, customer_state string",
    "mkt_sellers": "seller_id string, seller_zip_code_prefix int, seller_city string, seller_state string",
    "mkt_products": "product_id string, product_category_name string, product_name_lenght double, "
                    "product_description_lenght double, product_photos_qty double, product_weight_g double, "
                    "product_length_cm double, product_height_cm double, product_width_cm double",
    "mkt_category_names": "product_category_name string, product_category_name_english string",
    "mkt_orders": "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, "
                  "order_approved_at timestamp_ntz, order_delivered_carrier_date timestamp_ntz, "
                  "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz",
    "mkt_order_items": "order_id string, order_item_id int, product_id string, seller_id string, "
                       "price decimal(18,2), freight_value decimal(18,2)",
    "mkt_payments": "order_id string, payment_sequential int, payment_type string, payment_installments int, "
                    "payment_value decimal(18,2)",
    "mkt_reviews": "review_id string, order_id string, review_score int, review_comment_title string, "
                   "review_comment_message string, review_creation_date timestamp_ntz, "
                   "review_answer_timestamp timestamp_ntz",
    "mkt_leads_qualified": "mql_id string, first_contact_date date, landing_page_id string, origin string",
    "mkt_leads_closed": "mql_id string, seller_id string, won_date timestamp_ntz, business_segment string, "
                        "lead_type string, lead_behaviour_profile string, has_company int, has_gtin int, "
                        "average_stock string, business_type string, declared_product_catalog_size double, "
                        "declared_monthly_revenue double",
    "pos_sales_raw": "transaction_id string, item string, quantity string, price_per_unit string, "
                     "total_spent string, payment_method string, location string, transaction_date string",
    "catalog_pages": "page_id bigint, url string, html string, fetched_at timestamp_ntz",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string",
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One source table, with its declared schema when it has one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(base_dir, name))


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet table, or None if nothing has been written to `path` yet; any other fault is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in {"PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"}:
            return None
        raise


class Tables(dict):
    """Source tables opened on first use, by full name or without `mkt_`.

    Opening a Parquet table reads its footers, so jobs open only the tables
    they touch.
    """

    def __init__(self, spark: SparkSession, base_dir: str, names=MARKETPLACE_TABLES):
        super().__init__()
        self.spark, self.base_dir = spark, base_dir
        self.aliases = {n.removeprefix("mkt_"): n for n in names}

    def __missing__(self, key: str) -> DataFrame:
        name = self.aliases.get(key, key)
        df = read_table(self.spark, self.base_dir, name)
        self[key] = df
        return df


def read_tables(spark: SparkSession, base_dir: str, names=MARKETPLACE_TABLES) -> Tables:
    """Named source tables, opened lazily (see `Tables`)."""
    return Tables(spark, base_dir, names)


def spread(df: DataFrame, key: str, min_partitions: int | None = None) -> DataFrame:
    """Hash-distribute `df` on `key` when its scan yields fewer tasks than cores.

    CPU-heavy per-row work (tokenizing, HTML parsing) then uses every core.
    A scan of many files already has enough tasks and is left as it is, so
    the extra shuffle is paid only where it buys parallelism.  Hashing on a
    key (rather than round-robin) needs no sort to stay deterministic.
    """
    spark = df.sparkSession
    want = min_partitions or spark.sparkContext.defaultParallelism
    return df.repartition(want, key) if df.rdd.getNumPartitions() < want else df
