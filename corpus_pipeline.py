"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, folder of tables).  All but the last
return the columns of `documents`: doc_id, text, lang, source, n_chars.  `run`
writes each stage's result under the shared folder and reads it again, so a
lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm import langid, passages, simhash, sitelines
from starling.llm.common import store
from starling.llm.queries import learned_languages, pack_documents
from starling.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
CARRIED = ["doc_id", "lang", "source"]
LEAST_LANGUAGE_SCORE = 0.35


def _documents(changed: DataFrame) -> DataFrame:
    """Documents with the changed texts of an operator that carried the other columns; those left without any text go."""
    row = changed.filter(F.trim("text") != "").select("carried.*", "text", F.length("text").cast("bigint").alias("n_chars"))
    return row.select(COLUMNS)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those that fit none of the learned languages.

    If no language can be learned, every document with letters stays.  A
    document without an id gets one from its text, above all usual ids.
    """
    model = learned_languages(docs)
    own_id = F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    docs = docs.withColumn("doc_id", F.coalesce("doc_id", own_id))
    if model is None:
        return docs.filter(F.col("text").rlike(r"\p{L}")).select(COLUMNS)
    found = langid.identify(docs.select(F.struct(*COLUMNS).alias("row"), "text"), model, "row")
    return found.filter((F.col("language") != langid.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE)).select("id.*")


def drop_site_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take the boilerplate lines of each source out of its documents."""
    return _documents(sitelines.drop_boilerplate(docs, carry=CARRIED))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates keep the document with the smallest id, once if its row is repeated."""
    # Rows may share an id and differ in their texts.
    keyed = docs.withColumn("key", F.struct("doc_id", F.xxhash64("text").alias("digest")))
    found = simhash.near_duplicates(keyed, "key").filter("id = component").groupBy("id").agg(F.count("*").alias("copies"))
    first = store(found.select(F.col("id").alias("key"), "copies"), "kept-documents")
    once = keyed.join(first.filter("copies = 1"), "key", "left_semi").select(COLUMNS)
    repeated = keyed.join(first.filter("copies > 1"), "key", "left_semi").select(COLUMNS)
    return once.unionByName(repeated.dropDuplicates(["doc_id", "text"]))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out passages that an earlier document has."""
    return _documents(passages.remove_repeats(docs, carry=CARRIED))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 4096 tokens."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("site lines", drop_site_lines),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the `documents` table; the pieces of the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), "corpus")
    return docs
