"""Long repeated passages, found with a family of suffix indexes.

A byte is removed if a string of `MATCH` bytes covers it that also starts
anywhere else, in the same document or another.

Not every suffix needs to be stored.  Each string of `MATCH` bytes contains
one anchor, the place of its smallest hashed 8-byte word, and two equal
strings have it at the same place.  Strings whose anchor lies equally far
along, give or take `CELL` bytes, form a cell.  A cell is a suffix with a
core, which all its strings share, and an outline, which covers them all:

* if the core occurs once, none of the cell's strings repeats;
* if the outline occurs again, all of them do;
* otherwise its strings are compared one by one with those of the same core.

An index level is the table of the distinct cores of some batches of documents
with their counts.  New documents get a level of their own, and levels of
similar size are merged, so that n batches leave about log n levels and each
suffix is merged about log n times.  Matches are found by scanning all levels
together with the documents' cells, core by core.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm.common import map_batches, pick, store

MATCH = 400
CELL = 200
WORD = 8
SLICE = 1 << 16  # bytes searched for anchors at a time, few enough for a processor cache
COMPARED = 4096  # cells compared at a time, or all of one core
LARGE = 20_000  # different outlines of one core; a larger group is spread over tasks string by string


def anchors(data: np.ndarray) -> np.ndarray:
    """For each string of MATCH bytes in `data`, the place of its anchor; the first of equal words wins."""
    words = np.ndarray(len(data) - WORD + 1, "<u8", data, strides=(1,)) * np.uint64(0x9E3779B97F4A7C15)
    words ^= words >> np.uint64(29)
    words *= np.uint64(0xBF58476D1CE4E5B9)
    least = (words >> np.uint64(24) << np.uint64(24)) | np.arange(len(words), dtype=np.uint64)
    window, covered = MATCH - WORD + 1, 1
    while covered < window:
        step = min(covered, window - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    return (least & np.uint64((1 << 24) - 1)).astype(np.int64)


def cells(texts: list[bytes]) -> np.ndarray:
    """Text number, start of the core and distance from there to the anchor of every cell of every text: three rows."""
    found: list[np.ndarray] = [np.empty((3, 0), np.int64)]
    part: list[tuple[int, int, bytes]] = []
    size = 0
    for number, text in enumerate(texts):
        for start in range(0, max(0, len(text) - MATCH + 1), SLICE):
            piece = text[start:start + SLICE + MATCH - 1]
            part.append((number, start, piece))
            size += len(piece)
            if size >= SLICE:
                found.append(_cells_of(part))
                part, size = [], 0
    if part:
        found.append(_cells_of(part))
    every = np.concatenate(found, axis=1)
    again = (every[:, 1:] == every[:, :-1]).all(axis=0)  # cut apart by a slice
    return every[:, np.r_[True, ~again][:every.shape[1]]]


def _cells_of(part: list[tuple[int, int, bytes]]) -> np.ndarray:
    lengths = np.array([len(piece) for _, _, piece in part])
    first = np.cumsum(lengths) - lengths
    anchor = anchors(np.frombuffer(b"".join([piece for _, _, piece in part]), np.uint8))
    owner = np.repeat(np.arange(len(part)), lengths)[:len(anchor)]
    place = np.arange(len(anchor))
    inside = place + MATCH <= (first + lengths)[owner]
    owner, place, anchor = owner[inside], place[inside], anchor[inside]
    shift = (anchor - place) // CELL
    new = np.r_[True, (anchor[1:] != anchor[:-1]) | (shift[1:] != shift[:-1])]
    owner, anchor, shift = owner[new], anchor[new], shift[new] * CELL
    numbers, starts = np.array([n for n, _, _ in part]), np.array([s for _, s, _ in part])
    return np.stack([numbers[owner], anchor - first[owner] + starts[owner] - shift, shift])


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def suffix_cells(docs: DataFrame, outlines: bool = True) -> DataFrame:
    """The cells of all texts of (doc, text binary): the hash of each core and, if asked for, its place and outline."""
    schema = "core bigint" + ", doc bigint, start int, shift int, outline bigint, outline2 bigint" * outlines

    def run(batch: pa.RecordBatch) -> dict:
        texts = batch.column("text").to_pylist()
        found = cells(texts)
        number, start, shift = found
        out = {"core": _longs([xxhash.xxh3_64_digest(texts[n][s:s + MATCH - CELL + 1], seed) for n, s, seed in found.T.tolist()])}
        if outlines:
            left = np.maximum(0, start - CELL + 1)
            edges = np.stack([number, left, start + MATCH, shift + (start - left << 16)], axis=1).tolist()
            digests = _longs([xxhash.xxh3_128_digest(texts[n][a:b], seed) for n, a, b, seed in edges])
            out |= {"doc": batch.column("doc").take(pa.array(number)), "start": start.astype(np.int32), "shift": shift.astype(np.int32),
                    "outline": digests[::2], "outline2": digests[1::2]}
        return out

    return map_batches(docs, run, schema)


def _longs(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), ">i8").astype(np.int64)


def _halves(digest: int) -> tuple[int, int]:
    return _signed(digest >> 64), _signed(digest & (1 << 64) - 1)


def _columns(rows: list[tuple], schema: str) -> dict:
    types = {"bigint": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "boolean": pa.bool_()}
    fields = [part.split() for part in schema.split(",")]
    columns = list(zip(*rows, strict=True)) or [()] * len(fields)
    return {name: pa.array(column, types[kind]) for (name, kind), column in zip(fields, columns, strict=True)}


class SuffixIndex:
    """Index levels over batches of documents, each a table of distinct suffix cores in the shared folder."""

    def __init__(self) -> None:
        self.levels: list[tuple[int, DataFrame]] = []  # rows and table, largest first

    def add(self, docs: DataFrame) -> None:
        """Index a batch of (doc, text); merge levels while the one before is not twice as large."""
        table = self._store(suffix_cells(docs, outlines=False).withColumn("n", F.lit(1).cast("bigint")))
        size = table.count()
        while self.levels and self.levels[-1][0] < 2 * size:
            _, other = self.levels.pop()
            table = self._store(other.unionByName(table))
            size = table.count()
        self.levels.append((size, table))

    @staticmethod
    def _store(rows: DataFrame) -> DataFrame:
        return store(rows.groupBy("core").agg(F.sum("n").alias("n")), "suffixes")

    def repeated(self) -> DataFrame:
        """The cores that occur more than once in all levels together."""
        every = self.levels[0][1]
        for _, table in self.levels[1:]:
            every = every.unionByName(table)
        return every.groupBy("core").agg(F.sum("n").alias("n")).filter("n > 1").select("core")


def repeated_strings(docs: DataFrame, batches: int = 3) -> DataFrame:
    """(doc, low, high): in document `doc` the strings starting at low..high all occur elsewhere.

    `docs` has the columns doc (a long that tells documents apart) and text
    (binary).  It is indexed in `batches` parts by `doc`.
    """
    index = SuffixIndex()
    for part in range(batches):
        index.add(docs.filter(F.pmod("doc", F.lit(batches)) == part))
    # Read back from files, the repeated cores leave Spark free to split a core that very many cells have.
    repeated = store(index.repeated(), "repeated-cores")
    found = store(suffix_cells(docs).join(repeated, "core"), "repeated-suffixes")
    outline = ["core", "outline", "outline2"]
    # One cell stands for all that share its outline; only an outline that occurs once leaves its cell open.
    outlines = store(found.groupBy(*outline).agg(
        F.count("*").alias("n"), *[F.first(c).alias(c) for c in ("doc", "start", "shift")]), "outlines")
    settled = found.join(outlines.filter("n > 1").select(*outline), outline).select(
        "doc", (F.col("start") - CELL + 1).alias("low"), F.col("start").alias("high"))
    several = outlines.groupBy("core").agg(F.count("*").alias("outlines"), F.min("n").alias("least")).filter("outlines > 1 and least = 1")
    unclear = outlines.join(several.select("core", (F.col("outlines") > LARGE).alias("large")), "core").select(
        "doc", "start", "shift", (F.col("n") == 1).alias("open"), "large")
    flanked = store(_flanks(docs, unclear), "flanks")
    return settled.unionByName(_compare(flanked.filter("not large"))).unionByName(_spread(flanked.filter("large")))


def packed(docs: DataFrame) -> DataFrame:
    """The rows with `text` compressed, for shuffles that carry whole texts."""
    others = [field for field in docs.schema if field.name != "text"]

    def run(batch: pa.RecordBatch) -> dict:
        press = zstandard.ZstdCompressor(level=1)
        return {f.name: batch.column(f.name) for f in others} | {"text": [press.compress(t) for t in batch.column("text").to_pylist()]}

    return map_batches(docs, run, ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in others] + ["text binary"]))


def unpacked(batch: pa.RecordBatch) -> Iterator[bytes]:
    press = zstandard.ZstdDecompressor()
    return (press.decompress(text.as_py()) for text in batch.column("text"))


def _flanks(docs: DataFrame, unclear: DataFrame) -> DataFrame:
    """The bytes before and after the core of each given cell, as far as its strings reach."""
    wanted = unclear.groupBy("doc").agg(F.collect_list(F.struct("start", "shift", "open", "large")).alias("cells"))
    schema = "core bigint, core2 bigint, doc bigint, start int, before binary, after binary, open boolean, large boolean"

    def run(batch: pa.RecordBatch) -> dict:
        out = []
        for doc, text, given in zip(batch.column("doc").to_pylist(), unpacked(batch), batch.column("cells").to_pylist(), strict=True):
            for cell in given:
                start = cell["start"]
                end = start + MATCH - CELL + 1
                digest = xxhash.xxh3_128_intdigest(text[start:end], cell["shift"])
                out.append((*_halves(digest), doc, start, text[max(0, start - CELL + 1):start], text[end:end + CELL - 1],
                            cell["open"], cell["large"]))
        return _columns(out, schema)

    return map_batches(packed(docs).join(wanted, "doc"), run, schema)


def _compare(flanked: DataFrame) -> DataFrame:
    """The repeated strings of open cells, found core by core."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[batch.column(n).to_pylist() for n in names], strict=True))
        cells: list[tuple] = []
        for number, (_, group) in enumerate(groupby(rows, key=lambda row: row[:2])):
            cells += [(number, *row[2:]) for row in group]
            if len(cells) >= COMPARED:
                yield pa.RecordBatch.from_pydict(_columns(_repeated_in(cells), schema))
                cells = []
        yield pa.RecordBatch.from_pydict(_columns(_repeated_in(cells), schema))

    names, schema = ["core", "core2", "doc", "start", "before", "after", "open"], "doc bigint, low int, high int"
    return flanked.select(*names).repartition("core", "core2").sortWithinPartitions("core", "core2").mapInArrow(run, schema)


def _repeated_in(cells: list[tuple]) -> list[tuple[int, int, int]]:
    """(doc, low, high) of the strings that open cells (core's number, doc, start, before, after, open) share with others of their core."""
    if not cells:
        return []
    cores, docs, starts, before, after, is_open = zip(*cells, strict=True)
    left, right = _Sorted(cores, [flank[::-1] for flank in before]), _Sorted(cores, after)
    repeated = np.zeros((CELL + 2, len(cells)), bool)  # by bytes before the core, with an empty row at either end
    for back in range(CELL):
        ahead = CELL - 1 - back
        whole = np.flatnonzero((left.lengths >= back) & (right.lengths >= ahead))
        same = left.groups(back)[whole] * len(cells) + right.groups(ahead)[whole]
        order = np.argsort(same)
        equal = np.flatnonzero(same[order[1:]] == same[order[:-1]])
        repeated[back + 1, whole[order[equal]]] = repeated[back + 1, whole[order[equal + 1]]] = True
    repeated &= np.array(is_open)
    cell, edge = np.nonzero((repeated[1:] != repeated[:-1]).T)  # where a run of repeated strings begins and where it has ended
    runs = sorted([(docs[c], starts[c] - end + 1, starts[c] - begin + 1)
                   for c, begin, end in zip(cell[::2].tolist(), edge[::2].tolist(), edge[1::2].tolist(), strict=True)])
    return [(doc, low, end - 1) for doc, own in groupby(runs, key=lambda run: run[0]) for low, end in _joined([run[1:] for run in own])]


class _Sorted:
    """The flanks of cells in order, core by core; those that begin alike are neighbours."""

    def __init__(self, cores: Sequence[int], flanks: Sequence[bytes]):
        self.lengths = np.array([len(flank) for flank in flanks])
        padded = b"".join([core.to_bytes(8) + flank.ljust(CELL, b"\0") for core, flank in zip(cores, flanks, strict=True)])
        texts = np.frombuffer(padded, f"S{CELL + 8}")
        self.order = np.argsort(texts, kind="stable")
        letters = texts[self.order].view(np.uint8).reshape(len(texts), -1)
        differ = letters[1:] != letters[:-1]
        self.shared = np.where(differ.any(axis=1), differ.argmax(axis=1) - 8, CELL)  # with the one before; negative for another core

    def groups(self, length: int) -> np.ndarray:
        """A number per cell, equal for cells of one core whose flanks have the same first `length` bytes."""
        numbers = np.zeros(len(self.order), np.int64)
        numbers[self.order[1:]] = np.cumsum(self.shared < length)
        return numbers


def _spread(flanked: DataFrame) -> DataFrame:
    """The same for very large groups: every string is a row and finds its equals in a shuffle."""
    rows = flanked.withColumn("back", F.explode(F.sequence(F.lit(0), F.lit(CELL - 1))))
    rows = rows.filter(f"length(before) >= back and length(after) >= {CELL - 1} - back")
    parts = ["core", "core2", "back", F.expr("substring(before, length(before) - back + 1, back)"), F.expr(f"substring(after, 1, {CELL - 1} - back)")]
    strings = rows.select("doc", (F.col("start") - F.col("back")).alias("low"), "open",
                          F.xxhash64(*parts).alias("key"), F.xxhash64(F.lit(1), *parts).alias("key2"))
    repeated = strings.groupBy("key", "key2").count().filter("count > 1").select("key", "key2")
    return strings.filter("open").join(repeated, ["key", "key2"]).select("doc", "low", F.col("low").alias("high"))


def remove_long_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, size, kept, removed) of every row: the bytes kept, and the removed spans (start, end) of the original.

    Offsets and `size` count the bytes of the UTF-8 text; a null text is
    empty.  Every occurrence of a repeated string is removed, the first as
    well.  Repeated rows repeat each other's text.  An empty table gives an
    empty result.
    """
    rows = pick(docs, id=id_col, text=text_col).withColumn("text", F.coalesce("text", F.lit("")).cast("binary"))
    keyed = rows.withColumn("doc", F.xxhash64("id", "text"))
    found = repeated_strings(keyed.select("doc", "text")).groupBy("doc").agg(
        F.collect_set(F.struct("low", "high")).alias("found"))
    joined = packed(keyed).join(found, "doc", "left").select("id", "text", "found")

    def run(batch: pa.RecordBatch) -> dict:
        sizes, kept, removed = [], [], []
        for text, strings in zip(unpacked(batch), batch.column("found").to_pylist(), strict=True):
            spans = _joined([(max(0, s["low"]), min(len(text), s["high"] + MATCH)) for s in strings or []])
            edges = [0, *[place for span in spans for place in span], len(text)]
            sizes.append(len(text))
            kept.append(b"".join([text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)]))
            removed.append([{"start": a, "end": b} for a, b in spans])
        place = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        return {"id": batch.column("id"), "size": pa.array(sizes, pa.int64()), "kept": pa.array(kept, pa.binary()),
                "removed": pa.array(removed, pa.list_(place))}

    return map_batches(joined, run, f"id {dict(rows.dtypes)['id']}, size bigint, kept binary, removed array<struct<start:int,end:int>>")


def _joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((start, end))
    return out
