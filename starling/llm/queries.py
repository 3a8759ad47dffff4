"""Each text operator applied to a whole table, as functions of (spark, folder of tables).

Results carry digests (SHA-256, CRC-32) of long outputs; the operators
themselves return the texts, ids and spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm import (bpe, filteraudit, langid, packing, passages, pii, resampling, simhash, sitelines, sketches, suffixes, topk,
                          webtext)
from starling.llm.common import hex64
from starling.llm.tokens import tokenizer_file
from starling.sources.tables import read_table

WORD_TOKENIZER, WORD_END_ID = "word_bpe_49k.json", 2
BYTE_TOKENIZER = "byte_bpe_50k.json"
HELD_OUT = 2  # of the four parts into which a checksum of the id deals the documents


def _documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "documents")


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's SimHash and its group of near-duplicates, named by the smallest id."""
    found = simhash.near_duplicates(_documents(spark, base_dir))
    return found.select(F.col("id").alias("doc_id"), hex64(F.col("fingerprint")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's sketch, and how alike it is to an edited copy and to the next document."""
    made = sketches.compare_edited(_documents(spark, base_dir))
    return made.select(
        F.col("id").alias("doc_id"), F.length("text").cast("bigint").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        sketches.as_text(F.col("sketch")).alias("fingerprint"), sketches.as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        "near_edited", "near_next")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector with all others."""
    vectors = topk.integer_vectors(read_table(spark, base_dir, "embeddings"))
    found = topk.search(vectors, topk.every_nth(vectors, 50), 5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has, and where they stood."""
    return passages.remove_repeats(_documents(spark, base_dir)).withColumnRenamed("id", "doc_id")


def documents_without_boilerplate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the lines that many pages of its source carry."""
    return sitelines.drop_boilerplate(_documents(spark, base_dir)).withColumnRenamed("id", "doc_id")


def long_repeats_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document lies in strings of 400 bytes that occur elsewhere, and a digest of the rest."""
    made = suffixes.remove_long_repeats(_documents(spark, base_dir))
    return made.select(
        F.col("id").alias("doc_id"), F.col("size").alias("n_bytes"), (F.col("size") - F.length("kept")).cast("bigint").alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"), "removed")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents as token ids, packed into sequences of 4096."""
    return pack_documents(_documents(spark, base_dir))


def pack_documents(docs: DataFrame) -> DataFrame:
    """The pieces of (doc_id, text) rows in their sequences, with a checksum of each piece's ids."""
    made = packing.pack(docs, tokenizer_file(WORD_TOKENIZER), WORD_END_ID)
    return made.select(F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                       "sequence_id", "offset")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's language by a network that learned from three quarters of the labelled ones."""
    docs = _documents(spark, base_dir)
    held_out = F.coalesce(F.crc32(F.col("id").cast("string").cast("binary")) % 4 == HELD_OUT, F.lit(False))
    found = langid.identify(docs, learned_languages(docs))
    return found.select(F.col("id").alias("doc_id"), held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score")


def learned_languages(docs: DataFrame) -> langid.LanguageModel | None:
    """A language model from a bounded sample of the labelled documents that are not held out; None without any."""
    samples = langid.labelled_samples(docs.filter(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 != HELD_OUT))
    return langid.train(samples) if samples else None


def token_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document encoded to token ids and decoded again."""
    made = bpe.round_trip(_documents(spark, base_dir), tokenizer_file(BYTE_TOKENIZER))
    return made.select(F.col("id").alias("doc_id"), (F.length("ids") / 4).cast("bigint").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def page_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every stored web page."""
    made = webtext.main_text(read_table(spark, base_dir, "pages"))
    return made.select(F.col("id").alias("page_id"), "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each of five document filters removes per source, in all 120 orders, and how many good and toxic documents go with it."""
    labels = read_table(spark, base_dir, "labels").groupBy(F.col("doc_id").alias("id")).agg(
        F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    failed = filteraudit.failed_filters(_documents(spark, base_dir)).join(labels, "id", "left")
    return filteraudit.audit(failed, marks=["good", "toxic"])


def documents_like_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's weight by how much its words are like the benchmark's, and the quarter drawn by it."""
    made = resampling.resample(_documents(spark, base_dir), read_table(spark, base_dir, "benchmark"))
    return made.select(F.col("id").alias("doc_id"), "n_features", "weight", "score", "rank")


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every document holds personal data, with counts of the kinds that need no context."""
    found = pii.personal_data(_documents(spark, base_dir))
    base = F.filter("spans", lambda s: s["kind"].isin(pii.BASE_KINDS))
    kinds = F.col("spans.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}") for kind in pii.BASE_KINDS]
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
