"""Document fingerprints: the k smallest hashes of a text's word shingles.

Such a bottom-k sketch is a fair sample of the set of shingles.  Two sketches
estimate how much their texts resemble or contain each other, one estimates
how many distinct shingles its text has, and the sketch of a text in parts is
the k smallest hashes of the parts' sketches.

Everything here is a DataFrame expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.llm.common import pick

SHINGLE_WORDS = 5
SIZE = 256
HASHES = 2.0 ** 64


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with the value computed once, however often `use` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def sketch(text: Column, size: int = SIZE, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The text's sketch, an ascending array of longs; empty if the text has no words.

    Case and the kind of white space do not matter.  A text with fewer words
    than a shingle is one shingle.
    """
    def hashes(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - shingle_words, F.lit(0)))
        return F.transform(starts, lambda at: F.xxhash64(*[F.get(words, at + n) for n in range(shingle_words)]))

    words = F.array_remove(F.split(F.lower(text), r"[ \t-\r]+"), "")
    return let(words, lambda w: F.when(F.size(w) > 0, smallest(hashes(w), size)).otherwise(F.array().cast("array<bigint>")))


def smallest(hashes: Column, size: int = SIZE) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def merge(*sketches: Column, size: int = SIZE) -> Column:
    """The sketch of all the sketched texts' shingles together."""
    return smallest(F.concat(*sketches), size)


def merge_groups(sketched: DataFrame, by: list[str], sketch_col: str = "sketch", size: int = SIZE) -> DataFrame:
    """One merged sketch per group of rows; at most `size` hashes per task and group are shuffled at a time."""
    hashes = sketched.select(*by, F.explode(sketch_col).alias("hash")).distinct()
    from pyspark.sql import Window
    ranked = hashes.withColumn("place", F.row_number().over(Window.partitionBy(*by).orderBy("hash"))).filter(F.col("place") <= size)
    return ranked.groupBy(*by).agg(F.sort_array(F.collect_list("hash")).alias(sketch_col))


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of common shingles among all shingles of the two texts; 1 for two texts without words."""
    both = F.array_intersect(a, b)
    return let(merge(a, b, size=size), lambda sample: F.when(F.size(sample) == 0, 1.0).otherwise(
        F.size(F.array_intersect(sample, both)) / F.size(sample)))


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below `size`."""
    spread = (F.element_at(a, -1).cast("double") + HASHES / 2) / HASHES
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / spread)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has; 1 if the first has none."""
    common = resemblance(a, b, size) * distinct_shingles(merge(a, b, size=size), size)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, size)))


def as_text(a: Column) -> Column:
    """The sketch as a string: the first 8 hex digits of each hash."""
    return F.array_join(F.transform(a, lambda h: F.substring(F.lpad(F.hex(h), 16, "0"), 1, 8)), "")


def with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ranges: int | None = None) -> DataFrame:
    """(id, text, next_text): every text with the one that follows it in descending id; the first follows the last.

    The ids are cut into ranges of about equal size, each sorted by its own
    task.  A range also gets a copy of the row that follows its last one, so
    no row needs another range.  A null text counts as empty, null ids come
    last, and equal ids follow each other by text.
    """
    spark = docs.sparkSession
    ranges = ranges or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = pick(docs, id=id_col, text=text_col).withColumn("text", F.coalesce("text", F.lit("")))
    shares = [n / ranges for n in range(1, ranges)]
    cuts = sorted(set(rows.agg(F.percentile_approx("id", shares, 10 * ranges)).first()[0] or []))
    placed = rows.withColumn("range", _count_below(F.col("id"), cuts))
    heads = {r["range"]: r["head"] for r in placed.groupBy("range").agg(F.max("id").alias("head")).collect()}
    order = sorted(heads, reverse=True)
    follows = [(heads[n], before) for before, n in zip([order[-1], *order[:-1]], order, strict=True)] if order else []
    kind = dict(rows.dtypes)["id"]
    guests = rows.join(F.broadcast(spark.createDataFrame(follows, f"head {kind}, range int")), F.col("id").eqNullSafe(F.col("head")))
    every = placed.select("range", "id", "text", F.lit(False).alias("guest")).unionByName(
        guests.select("range", "id", "text", F.lit(True).alias("guest")))
    from pyspark.sql import Window
    order_in = Window.partitionBy("range").orderBy("guest", F.col("id").desc_nulls_last(), "text")
    return every.withColumn("next_text", F.lead("text").over(order_in)).filter("not guest").select("id", "text", "next_text")


def _count_below(value: Column, cuts: list) -> Column:
    """How many of the ascending `cuts` are below the value, by halving; 0 for null."""
    if not cuts:
        return F.lit(0)
    steps = [1 << n for n in reversed(range(len(cuts).bit_length()))]
    table = F.array(*[F.lit(cut) for cut in cuts])
    return F.aggregate(F.array(*[F.lit(s) for s in steps]), F.lit(0), lambda found, step: F.when(
        (found + step <= len(cuts)) & (F.get(table, found + step - 1) < value), found + step).otherwise(found))


def compare_edited(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SIZE) -> DataFrame:
    """Every document's sketch beside those of an edited copy and of the next document.

    In the edited copy the last third of the characters is replaced by as many
    from the start of the next document in descending id, or all it has.
    Columns: id, text, edited, sketch, edited_sketch, near_edited, near_next.
    """
    rows = with_next(docs, id_col, text_col)
    third = F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - third), F.substring("next_text", F.lit(1), third))
    made = rows.withColumn("edited", edited).withColumns({
        "sketch": sketch(F.col("text"), size), "edited_sketch": sketch(F.col("edited"), size), "next_sketch": sketch(F.col("next_text"), size)})
    return made.select("id", "text", "edited", "sketch", "edited_sketch",
                       resemblance(F.col("sketch"), F.col("edited_sketch"), size).alias("near_edited"),
                       resemblance(F.col("sketch"), F.col("next_sketch"), size).alias("near_next"))
