"""Packing documents into training sequences of a fixed number of tokens.

Each task packs its own documents online by the sum-of-squares rule.  A
window is a sequence being filled; `level` counts the partly filled windows
per fill.  A document goes to the fill, an empty window included, that
leaves the smallest sum of squared counts, which keeps windows of many
different fills at hand.  Documents longer than a window first fill whole
windows of their own.

At the end of a task, and whenever too many windows are open, the emptiest
windows are cut up to fill the fullest, so only one partly filled window
remains.  It is cut into sequences whose lengths are powers of two, which
need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from starling.llm.common import parts, pick
from starling.llm.tokens import spaced_encoder, texts_of
from starling.session import ship_code

OPEN_WINDOWS = 1024  # windows a task keeps open, at most 16 MB of ids at 4096 tokens each
BATCH_IDS = 1 << 20  # ids per batch handed back to Spark

Piece = tuple[int, int, np.ndarray]  # row number, ids of its document before it, ids


class Packer:
    """Packs one stream of documents; `take` gives the finished sequences as lists of pieces."""

    def __init__(self, length: int = 4096, open_windows: int = OPEN_WINDOWS):
        self.length, self.open_windows = length, open_windows
        self.level = np.zeros(length + 1, np.int64)
        self.windows: dict[int, list[list[Piece]]] = {}
        self.done: list[list[Piece]] = []

    def add(self, row: int, ids: np.ndarray) -> None:
        start = 0
        while len(ids) - start >= self.length:
            self.done.append([(row, start, ids[start:start + self.length])])
            start += self.length
        if start == len(ids):
            return
        piece = (row, start, ids[start:].copy())
        fill = self._best_fill(len(piece[2]))
        window = self.windows[fill].pop() if fill else []
        if fill:
            self.level[fill] -= 1
        window.append(piece)
        fill += len(piece[2])
        if fill == self.length:
            self.done.append(window)
        else:
            self.windows.setdefault(fill, []).append(window)
            self.level[fill] += 1
            if self.level.sum() > self.open_windows:
                self.close()

    def _best_fill(self, size: int) -> int:
        """The fill whose window takes `size` more ids at the least sum of squares; ties go to the fullest."""
        fits = self.length - size + 1
        after = 2 * self.level[size:] + 1
        after[-1] = 0  # a full window counts no more
        change = after - 2 * self.level[:fits] + 1
        change[self.level[:fits] == 0] = np.iinfo(np.int64).max
        change[0] = after[0]
        return fits - 1 - int(np.argmin(change[::-1]))

    def close(self) -> None:
        """Finish every open window, cutting the emptiest to fill the fullest."""
        left = [window for fill in sorted(self.windows, reverse=True) for window in self.windows[fill]]
        self.windows, self.level[:] = {}, 0
        first, last = 0, len(left) - 1
        while first < last:
            gap = self.length - sum(len(ids) for _, _, ids in left[first])
            while gap and first < last:
                row, start, ids = left[last].pop()
                left[first].append((row, start, ids[:gap]))
                if len(ids) > gap:
                    left[last].append((row, start + gap, ids[gap:]))
                gap -= min(gap, len(ids))
                if not left[last]:
                    last -= 1
            if not gap:
                self.done.append(left[first])
                first += 1
        if first == last:
            self._cut_to_powers(left[first])

    def _cut_to_powers(self, pieces: list[Piece]) -> None:
        pieces = pieces[::-1]
        rest = sum(len(ids) for _, _, ids in pieces)
        while rest:
            gap = 1 << (rest.bit_length() - 1)
            rest -= gap
            sequence: list[Piece] = []
            while gap:
                row, start, ids = pieces.pop()
                sequence.append((row, start, ids[:gap]))
                if len(ids) > gap:
                    pieces.append((row, start + gap, ids[gap:]))
                gap -= min(gap, len(ids))
            self.done.append(sequence)

    def take(self) -> list[list[Piece]]:
        done, self.done = self.done, []
        return done


def pack(docs: DataFrame, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
         length: int = 4096) -> DataFrame:
    """The pieces of all documents: which sequence each lies in, where, and its token ids.

    `tokenizer` is the text of a tokenizer file (see `tokens.tokenizer_file`)
    that never joins characters across a space.  A document's ids are those of
    its whole text followed by `end_id`; a null or empty text has that id
    alone.  Columns: id, start (its document's ids before the piece), length,
    ids (little-endian unsigned 32-bit), doc_tokens, sequence_id, offset.  Every
    id lies in one piece, and a sequence has `length` ids or a power of two.
    Repeated rows and ids are packed once per row.
    """
    ship_code(docs.sparkSession)
    rows = pick(docs, id=id_col, text=text_col)
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = spaced_encoder(tokenizer), Packer(length)
        end = end_id.to_bytes(4, "little")
        sequence = TaskContext.get().partitionId() << 40
        held: dict[int, tuple] = {}  # row number: id, tokens, tokens not handed back yet
        number, waiting, id_type = 0, 0, None
        for batch in chain.from_iterable(map(parts, batches)):
            id_type = batch.column("id").type
            encoded = encoder.encode_all(texts_of(batch.column("text")))
            for key, packed in zip(batch.column("id").to_pylist(), encoded, strict=True):
                ids = np.frombuffer(packed + end, np.uint32)
                held[number] = (key, len(ids), len(ids))
                packer.add(number, ids)
                number += 1
                waiting += len(ids)
                if waiting > BATCH_IDS:
                    made = packer.take()
                    if made:
                        yield _piece_rows(made, held, sequence, id_type)
                    sequence, waiting = sequence + len(made), 0
        packer.close()
        made = packer.take()
        if made:
            yield _piece_rows(made, held, sequence, id_type)

    return rows.mapInArrow(run, schema)


def _piece_rows(sequences: list[list[Piece]], held: dict, sequence: int, id_type: pa.DataType) -> pa.RecordBatch:
    out: list[tuple] = []
    for number, pieces in enumerate(sequences, sequence):
        offset = 0
        for row, start, ids in pieces:
            key, tokens, left = held.pop(row)
            if left > len(ids):
                held[row] = (key, tokens, left - len(ids))
            out.append((key, start, len(ids), ids.tobytes(), tokens, number, offset))
            offset += len(ids)
    columns = list(zip(*out, strict=True))
    types = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    names = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)
