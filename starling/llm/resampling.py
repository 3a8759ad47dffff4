"""Documents drawn so that their words resemble a target text collection.

Every word and every pair of neighbouring words is a feature, dealt to one of
10,000 buckets by its CRC-32.  A bucket's gain is the log ratio of its share in
the target and in the corpus, a document's weight the mean gain of its
features, and the draw takes the highest weights plus Gumbel noise, which
equals sampling without replacement in proportion to exp(weight).

Words follow a steep frequency curve.  The frequent ones, a vocabulary of
bounded size, are sent to every task, which works out their CRC states and the
buckets of all pairs of the most frequent ones once.  A rarer word or pair takes
its CRC directly.  Both ways give the same buckets, so the totals are exact
whatever the vocabulary holds.
"""

from __future__ import annotations

import math
from array import array
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.llm.common import pick, store
from starling.operators.ranking import global_row_number
from starling.session import ship_code

BUCKETS = 10_000
HEAD_WORDS = 50_000  # most words of the vocabulary sent to tasks
PAIRED_WORDS = 1_000  # the most frequent of them, whose pairs have their buckets in a table
LEAST_COUNT = 200  # a word that comes up less often in a task is no candidate for the vocabulary
KEPT_WORDS = 500_000  # different words whose CRC a task remembers; it forgets all but the vocabulary beyond
CHUNK_WORDS = 1 << 19  # words handled at once
JOINED_BYTES = 48  # longer words are joined to the one before by reading them again

# Letters and digits of ASCII, capitals made small, and all bytes of other characters; the rest separates words.
_LETTERS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def words_of(text: bytes | None) -> list[bytes]:
    """The lower-case words of a UTF-8 text; null has none."""
    return text.translate(_LETTERS).split() if text else []


def _shifts() -> np.ndarray:
    """What a CRC becomes when bytes follow it: table[size, k, v] for `size` bytes after a CRC whose k-th byte is v.

    The CRC of a text and its continuation is the XOR of these four entries and the CRC of the continuation.
    """
    zeros = [bytes(size) for size in range(JOINED_BYTES + 1)]
    return np.array([[[crc32(z, v << 8 * k) ^ crc32(z) for v in range(256)] for k in range(4)] for z in zeros], np.uint32)


class _Numbered(dict):
    """Numbers for words; a new one gets the next number and is learned."""

    def __init__(self, learn):
        super().__init__()
        self._learn = learn

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        self._learn(word)
        return number


class Features:
    """Buckets of the words and pairs of many texts at once."""

    def __init__(self, frequent: list[bytes]):
        self._frequent, self._shifts = frequent, _shifts()
        self._restart()
        paired = np.arange(min(len(frequent), PAIRED_WORDS))
        crcs, spaced, sizes = self._learned()
        sizes = np.minimum(sizes, JOINED_BYTES)
        self._pairs = (self._join(spaced[paired][:, None], crcs[paired], sizes[paired]) % BUCKETS).astype(np.uint16)

    def _restart(self) -> None:
        self._crcs, self._spaced, self._sizes = array("I"), array("I"), array("I")
        self._numbers = _Numbered(self._learn)
        for word in self._frequent:
            self._numbers[word]

    def _learn(self, word: bytes) -> None:
        crc = crc32(word)
        self._crcs.append(crc)
        self._spaced.append(crc32(b" ", crc))
        self._sizes.append(len(word))

    def _learned(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return np.array(self._crcs, np.uint32), np.array(self._spaced, np.uint32), np.array(self._sizes, np.int64)

    def _join(self, before: np.ndarray, crcs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        joined = crcs
        for k in range(4):
            joined = joined ^ self._shifts[sizes, k, before >> np.uint32(8 * k) & np.uint32(255)]
        return joined

    def buckets(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Buckets of all words, the text each is in, buckets of all pairs of neighbours, and the text of those."""
        if len(self._numbers) > KEPT_WORDS:
            self._restart()
        words = [word for text in texts for word in text]
        numbers = np.fromiter(map(self._numbers.__getitem__, words), np.int64, len(words))
        owner = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
        crcs, spaced, sizes = self._learned()
        at = np.flatnonzero(owner[1:] == owner[:-1])
        first, second = numbers[at], numbers[at + 1]
        pairs = np.empty(len(at), np.int64)
        known = (first < len(self._pairs)) & (second < len(self._pairs)) & (sizes[second] <= JOINED_BYTES)
        pairs[known] = self._pairs[first[known], second[known]]
        rare = np.flatnonzero(~known)
        second = second[rare]
        joined = self._join(spaced[first[rare]], crcs[second], np.minimum(sizes[second], JOINED_BYTES))
        for k in np.flatnonzero(sizes[second] > JOINED_BYTES).tolist():
            joined[k] = crc32(words[at[rare[k]] + 1], int(spaced[first[rare[k]]]))
        pairs[rare] = joined % BUCKETS
        return crcs[numbers] % BUCKETS, owner, pairs, owner[at]


def _chunks(texts: list[bytes | None]) -> Iterator[list[list[bytes]]]:
    """The words of the texts, some texts at a time."""
    chunk, size = [], 0
    for text in texts:
        chunk.append(words_of(text))
        size += len(chunk[-1])
        if size > CHUNK_WORDS:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def frequent_words(docs: DataFrame, text_col: str = "text") -> list[bytes]:
    """The corpus's most frequent words, at most `HEAD_WORDS`, most frequent first."""
    ship_code(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                counts.update(words_of(text))
            if len(counts) > 2 * KEPT_WORDS:
                counts = Counter(dict(counts.most_common(KEPT_WORDS)))
        found = {word: n for word, n in counts.items() if n >= LEAST_COUNT}
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], names=["word", "n"])

    texts = docs.select(F.col(text_col).cast("binary").alias("text"))
    counted = texts.mapInArrow(run, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return [bytes(r["word"]) for r in counted.orderBy(F.desc("n"), "word").limit(HEAD_WORDS).collect()]


def bucket_totals(docs: DataFrame, frequent: Broadcast, text_col: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    ship_code(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, totals = Features(frequent.value), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for chunk in _chunks(batch.column("text").to_pylist()):
                words, _, pairs, _ = features.buckets(chunk)
                totals += np.bincount(words, minlength=BUCKETS) + np.bincount(pairs, minlength=BUCKETS)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], names=["bucket", "n"])

    texts = docs.select(F.col(text_col).cast("binary").alias("text"))
    totals = np.zeros(BUCKETS, np.int64)
    for row in texts.mapInArrow(run, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row["bucket"]] = row["n"]
    return totals


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the log ratio of its smoothed share in the target and in the corpus, rounded down."""
    all_corpus, all_target = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def noise(key: Column) -> Column:
    """Gumbel noise times 1000, rounded down, drawn from the SHA-256 of a text."""
    drawn = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))


def weigh(docs: DataFrame, target: DataFrame, seed: int = 7, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, n_features, weight, score) of every row: how much its words are like the target's.

    `target` has a column `text`.  Null texts and texts without words have no
    features and weight 0.  A row without an id has the noise of an empty one.
    """
    spark = docs.sparkSession
    frequent = spark.sparkContext.broadcast(frequent_words(docs, text_col))
    gain = gains(bucket_totals(docs, frequent, text_col), bucket_totals(target, frequent))
    rows = pick(docs, id=id_col, text=text_col).withColumn("text", F.col("text").cast("binary"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features(frequent.value)
        for batch in batches:
            n_words, weighed = [], []
            for chunk in _chunks(batch.column("text").to_pylist()):
                words, owner, pairs, pair_owner = features.buckets(chunk)
                n_words.append(np.array([len(text) for text in chunk], np.int64))
                # Sums of whole numbers far below 2^53 are exact.
                weighed.append(np.bincount(owner, gain[words], len(chunk)) + np.bincount(pair_owner, gain[pairs], len(chunk)))
            if n_words:
                n = np.concatenate(n_words)
                n_features = np.maximum(2 * n - 1, 0)
                weight = np.concatenate(weighed).astype(np.int64) // np.maximum(n_features, 1)
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(n), pa.array(n_features), pa.array(weight)],
                                                 names=["id", "n_words", "n_features", "weight"])

    made = rows.mapInArrow(run, f"id {dict(rows.dtypes)['id']}, n_words bigint, n_features bigint, weight bigint")
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    return made.withColumn("score", F.col("weight") + noise(key))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """`weigh`, and the rank of the rows drawn: `percent` of those with `least_words` words, by highest score.

    Ties go to the smaller id, rows without an id last.  Rows not drawn have a
    null rank.  Repeated rows are drawn one by one.
    """
    weighed = store(weigh(docs, target, seed, id_col, text_col), "weighed-documents")
    fit = F.col("n_words") >= least_words
    drawn = percent * weighed.filter(fit).count() // 100
    ranked = global_row_number(weighed, [F.desc(fit), F.desc("score"), F.asc_nulls_last("id")], "place")
    return ranked.select("id", "n_words", "n_features", "weight", "score",
                         F.when(fit & (F.col("place") <= drawn), F.col("place")).alias("rank"))
