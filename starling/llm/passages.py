"""Passages that repeat across documents, removed by hashing short runs of their words.

Runs of `WINDOW_WORDS` words are hashed at places that the words themselves
choose, so a passage gives the same hashes wherever it is pasted, also in the
middle of a sentence: of every `GAP_WORDS` neighbouring runs the one with the
smallest hash is taken, and so are the runs that begin or end at the end of a
sentence or line.  The hashes are grouped over the whole corpus.  The
occurrence ranked first, by document id and then by place, is kept.  The
others are removed where they cover enough words in a row to be a passage, and
their places in the original text are reported.

A repeated passage that begins and ends with a sentence or line goes whole.
At an end in the middle of a sentence up to `GAP_WORDS` - 1 of its words stay.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm.common import map_batches, pick, store
from starling.llm.tokens import texts_of

WINDOW_WORDS = 12
GAP_WORDS = 8  # a power of two
PASSAGE_WORDS = 20
SENTENCE_ENDS = (".", "!", "?")
WORD = re.compile(r"\S+")

_FACTOR = np.uint64(0x9E3779B97F4A7C17)


def windows(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of the words at which the text's hashed runs begin, in order, and the hashes."""
    words, borders = [], [0]
    for line in text.lower().split("\n"):
        words += line.split()
        borders.append(len(words))
    count = len(words) - WINDOW_WORDS + 1
    if count < 1:
        return np.empty(0, np.int32), np.empty(0, np.int64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    digests = np.zeros(count, np.uint64)
    for place in range(WINDOW_WORDS):
        digests = digests * _FACTOR + hashes[place:place + count]
    chosen = np.zeros(count, bool)
    if count >= GAP_WORDS:
        least = np.pad(_sliding(np.minimum, digests), GAP_WORDS - 1)
        chosen = digests == _sliding(np.maximum, least)
    ends = np.flatnonzero(np.fromiter((w.endswith(SENTENCE_ENDS) for w in words), bool, len(words))) + 1
    edges = np.concatenate([np.array(borders), ends])
    edges = np.concatenate([edges, edges - WINDOW_WORDS])
    chosen[edges[(edges >= 0) & (edges < count)]] = True
    places = np.flatnonzero(chosen)
    return places.astype(np.int32), digests[places].view(np.int64)


def _sliding(least_or_most: np.ufunc, values: np.ndarray) -> np.ndarray:
    """The least or largest of every `GAP_WORDS` neighbouring values."""
    step = 1
    while step < GAP_WORDS:
        values = least_or_most(values[:-step], values[step:])
        step *= 2
    return values


def repeated_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, place, digest, since) of every hashed run of words that has an earlier occurrence.

    `since` is the first word that may go: where a text repeats itself without
    a gap, the words of the first occurrence stay.
    """
    rows = pick(docs, id=id_col, text=text_col).filter("text is not null")
    kind = dict(rows.dtypes)["id"]

    def run(batch: pa.RecordBatch) -> dict:
        found = [windows(text) for text in texts_of(batch.column("text"))]
        owner = np.repeat(np.arange(len(found)), [len(places) for places, _ in found])
        return {"id": batch.column("id").take(pa.array(owner)), "place": np.concatenate([places for places, _ in found]),
                "digest": np.concatenate([digests for _, digests in found])}

    every = map_batches(rows, run, f"id {kind}, place int, digest bigint")
    # Documents without an id rank last.
    rank = F.struct(F.col("id").isNull().alias("nameless"), "id", "place")
    first = every.groupBy("digest").agg(F.min(rank).alias("first"), F.count("*").alias("n")).filter("n > 1")
    # Read back from files, it leaves Spark free to split a run of words that very many documents have.
    first = store(first.select("digest", "first"), "repeated-windows")
    since = F.when(F.col("id").eqNullSafe(F.col("first.id")), F.col("first.place") + WINDOW_WORDS).otherwise(0)
    return every.join(first, "digest").filter(rank != F.col("first")).select("id", "place", "digest", since.alias("since"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", passage_words: int = PASSAGE_WORDS,
                   carry: Sequence[str] = ()) -> DataFrame:
    """(id, text, removed) of every row: what is kept, and the removed spans (start, end) of the original text.

    Offsets count characters.  Repeated stretches with fewer than
    `passage_words` words stay.  Null texts stay null.  Rows that repeat an id
    with the same text count as one document.  Columns named in `carry` are
    returned unchanged in a struct `carried`.
    """
    repeated = repeated_windows(docs, id_col, text_col)
    places = repeated.groupBy("id").agg(F.collect_set(F.struct("place", "digest", "since")).alias("found"))
    places = places.select(F.col("id").alias("key"), "found")
    rows = pick(docs, carry, id=id_col, text=text_col)
    rows = rows.join(places, F.col("id").eqNullSafe(F.col("key")), "left").drop("key")

    def run(batch: pa.RecordBatch) -> dict:
        kept, removed = [], []
        for text, null, found in zip(texts_of(batch.column("text")), batch.column("text").is_null().to_pylist(),
                                     batch.column("found"), strict=True):
            spans = passages(text, found.values, passage_words) if found.is_valid else []
            edges = [0, *[place for span in spans for place in span], len(text)]
            kept.append(None if null else "".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            removed.append([{"start": a, "end": b} for a, b in spans])
        place = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        carried = {"carried": batch.column("carried")} if carry else {}
        return {"id": batch.column("id"), "text": pa.array(kept, pa.string()), "removed": pa.array(removed, pa.list_(place)), **carried}

    kinds = dict(rows.dtypes)
    return map_batches(rows, run, f"id {kinds['id']}, text string, removed array<struct<start:int,end:int>>" + (
        f", carried {kinds['carried']}" if carry else ""))


def passages(text: str, found: pa.StructArray, passage_words: int = PASSAGE_WORDS) -> list[tuple[int, int]]:
    """Spans of the text in which repeated runs of words cover `passage_words` words in a row."""
    place, digest, since = (found.field(n).to_numpy(zero_copy_only=False) for n in ("place", "digest", "since"))
    # Another text with the same id may have given some of them.
    own_places, own_digests = windows(text)
    if not len(own_places):
        return []
    at = np.minimum(np.searchsorted(own_places, place), len(own_places) - 1)
    own = (own_places[at] == place) & (own_digests[at] == digest)
    starts, ends = np.maximum(place, since)[own], place[own] + WINDOW_WORDS
    starts, ends = starts[starts < ends], ends[starts < ends]
    step = np.zeros(int(own_places[-1]) + WINDOW_WORDS + 2, np.int64)
    np.add.at(step, starts + 1, 1)
    np.add.at(step, ends + 1, -1)
    edges = np.flatnonzero(np.diff(np.cumsum(step) > 0)).reshape(-1, 2)
    edges = edges[edges[:, 1] - edges[:, 0] >= passage_words].tolist()
    if not edges:
        return []
    words = [found.span() for found in WORD.finditer(text)]
    return [_span(text, words, first, after) for first, after in edges]


def _span(text: str, words: list[tuple[int, int]], first: int, after: int) -> tuple[int, int]:
    """The place of some words with the white space that has no use without them."""
    before = words[first - 1][1] if first else 0
    if first and "\n" not in text[before:words[first][0]]:
        return before, words[after - 1][1]
    return words[first][0], words[after][0] if after < len(words) else len(text)
