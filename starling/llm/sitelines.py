"""Boilerplate lines by how many of a site's pages carry them.

For every host, the share of its pages that contain a line is compared with a
ratio; lines above it are dropped from all pages of that host.  Equal pages
and near copies of a page count as one, so the copies of an article do not
make its lines boilerplate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.llm.common import pick, store
from starling.llm.simhash import near_duplicates

# Pages written apart share a quotation or a refrain, which a site has on a handful of them.  One page in fifty is beyond
# that on a large site; on a small one `LEAST_PAGES` allows for it.
RATIO = 0.02
LEAST_PAGES = 5


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.lower(F.trim(line)))


def boilerplate_lines(docs: DataFrame, host_col: str = "source", text_col: str = "text", ratio: float = RATIO,
                      least_pages: int = LEAST_PAGES) -> DataFrame:
    """(host, line, pages, host_pages): lines on more than `ratio` of the host's pages and on `least_pages` at least.

    `line` is a hash of the line in lower case without outer spaces.  A host
    has at most (mean lines a page / ratio) such lines.
    """
    pages = pick(docs, host=host_col, text=text_col).filter("text is not null").select(
        F.coalesce("host", F.lit("")).alias("host"), F.xxhash64("text").alias("page"), "text")
    copies = near_duplicates(pages, "page", "text").filter("id <> component").select(F.col("id").alias("page"), "component").distinct()
    copies = store(copies, "page-copies")
    lines = F.transform(F.split("text", "\n"), lambda line: F.when(F.trim(line) != "", _line_key(line)))
    # One class of near copies is one page of every host that has any of them.
    classes = pages.select("host", "page", F.array_distinct(lines).alias("lines")).join(copies, "page", "left").select(
        "host", F.coalesce("component", "page").alias("page"), "lines")
    totals = classes.select("host", "page").distinct().groupBy("host").agg(F.count("*").alias("host_pages"))
    carried = classes.select("host", "page", F.explode("lines").alias("line")).filter("line is not null").distinct()
    counted = carried.groupBy("host", "line").agg(F.count("*").alias("pages")).filter(F.col("pages") >= least_pages)
    return counted.join(totals, "host").filter(F.col("pages") > ratio * F.col("host_pages"))


def drop_boilerplate(docs: DataFrame, id_col: str = "doc_id", host_col: str = "source", text_col: str = "text",
                     ratio: float = RATIO, least_pages: int = LEAST_PAGES, carry: Sequence[str] = ()) -> DataFrame:
    """(id, text, lines, dropped) of every row: its text without the boilerplate lines of its host.

    `lines` and `dropped` count lines.  Null and empty texts stay as they are,
    blank lines are kept, a null host is the host '', and repeated rows stay
    repeated.  Columns named in `carry` are returned unchanged in a struct
    `carried`.
    """
    found = boilerplate_lines(docs, host_col, text_col, ratio, least_pages).groupBy("host").agg(
        F.collect_set("line").alias("boilerplate"))
    # Read back from files, the short lists are broadcast if they are small, and else leave Spark free to split a large host.
    found = store(found, "boilerplate")
    rows = pick(docs, carry, id=id_col, host=host_col, text=text_col).withColumn("host", F.coalesce("host", F.lit("")))
    joined = rows.join(found, "host", "left").withColumn("all_lines", F.split("text", "\n"))
    kept = F.when(F.col("boilerplate").isNull(), F.col("all_lines")).otherwise(
        F.filter("all_lines", lambda line: ~F.array_contains("boilerplate", _line_key(line))))
    return joined.withColumn("kept", kept).select(
        "id", F.array_join("kept", "\n").alias("text"), F.coalesce(F.size("all_lines"), F.lit(0)).alias("lines"),
        F.coalesce(F.size("all_lines") - F.size("kept"), F.lit(0)).alias("dropped"), *(["carried"] if carry else []))
