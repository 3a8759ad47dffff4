"""What each filter of a chain removes, in whatever order the filters are applied.

Filters that overlap take the blame from one another: a document that fails
two of them is removed by the one that comes first.  The sets of filters
already applied form a lattice.  A step of an order is an edge of it, from the
set before a filter to the set with it, and every order is a path from the
empty set to the full one.  What an edge removes depends on its two ends
alone, so the 120 orders of five filters share 80 edges.

Two sweeps over the lattice count the orders that reach each set and those
that lead on from it.  Their product says how many orders use an edge, which
weights the edge's removals for the filter's Shapley value.  The steps of each
order are read from the same edges.

Spark only has to count documents per part and set of failed filters, at most
2^n rows a part for n filters.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import blake2b
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm.common import map_batches, pick, store

FEW_WORDS, DISTINCT_PERCENT, CAPITAL_PERCENT = 50, 65, 5
MARKS = b"#$%&*|"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
CONTINUATION = bytes(range(0x80, 0xC0))  # bytes of UTF-8 that begin no character
TEXT_FILTERS = "ABCDE"
LATER_COPY = 1 << TEXT_FILTERS.index("E")


def path_counts(filters: int) -> tuple[np.ndarray, np.ndarray]:
    """For each set of applied filters, as a bit mask: the orders that reach it, and those that lead on to the full set."""
    reaching, leaving = np.zeros(1 << filters, np.int64), np.zeros(1 << filters, np.int64)
    reaching[0] = leaving[-1] = 1
    for state in range(1 << filters):
        for after in _next_states(state, filters):
            reaching[after] += reaching[state]
    for state in reversed(range(1 << filters)):
        for after in _next_states(state, filters):
            leaving[state] += leaving[after]
    return reaching, leaving


def _next_states(state: int, filters: int) -> list[int]:
    return [state | 1 << f for f in range(filters) if not state >> f & 1]


class Lattice:
    """The sets of applied filters, the edges between them, and which documents each edge removes."""

    def __init__(self, names: str):
        self.names = names
        n = len(names)
        reaching, leaving = path_counts(n)
        edges = [(state, after) for state in range(1 << n) for after in _next_states(state, n)]
        before, after = np.array(edges).T
        self.filter_of = np.log2(after - before).astype(int)
        self.uses = reaching[before] * leaving[after]
        failed = np.arange(1 << n)
        # Row: edge or set.  Column: the filters that a document fails.
        self.removes = ((failed & before[:, None] == 0) & (failed & (after - before)[:, None] != 0)).astype(np.int64)
        self.keeps = (failed & failed[:, None] == 0).astype(np.int64)
        number = {edge: k for k, edge in enumerate(edges)}
        self.orders = ["".join(order) for order in permutations(names)]
        steps = []
        for order in self.orders:
            state = 0
            for name in order:
                steps.append(number[state, state | 1 << names.index(name)])
                state |= 1 << names.index(name)
        self.steps = np.array(steps)  # the edges of all orders, one order after the other
        self.reached = after[self.steps]

    def report(self, counts: np.ndarray) -> dict[str, np.ndarray]:
        """Figures of every step of every order; `counts` has a row per set of failed filters: all documents, then each mark's."""
        removed = self.removes @ counts
        shapley = np.bincount(self.filter_of, removed[:, 0] * self.uses, len(self.names)).astype(np.int64)
        failing = np.array([counts[np.arange(len(counts)) >> f & 1 == 1, 0].sum() for f in range(len(self.names))])
        only = counts[1 << np.arange(len(self.names)), 0]
        at = self.filter_of[self.steps]
        here = removed[self.steps]
        return {"kept": (self.keeps @ counts[:, 0])[self.reached], "removed": here[:, 0], "redundant": failing[at] - here[:, 0],
                "unique_fails": only[at], "lost": here[:, 1:], "shapley": shapley[at]}


def audit(failed: DataFrame, filters: str = TEXT_FILTERS, marks: Sequence[str] = ()) -> DataFrame:
    """Every step of every order of `filters`, per part.

    `failed` has a row per document: part, failed (a bit mask; bit k stands for
    the k-th letter of `filters`) and a boolean column for each of `marks`.
    Columns: part, filter_order, step (from 1), kept after the step, removed in
    it, redundant (failing, but removed before), unique_fails (failing nothing
    else), <mark>_lost (removed in it with that mark), shapley (the filter's
    removals summed over all orders).  A null part is the part ''; a null mark
    is none.  Without documents there are no rows.
    """
    cells = failed.groupBy(F.coalesce("part", F.lit("")).alias("part"), "failed").agg(
        F.count("*").alias("n"), *[F.count_if(m).alias(m) for m in marks])
    # One short list per part: as many entries as there are sets of filters.
    parts = cells.groupBy("part").agg(F.collect_list(F.struct("failed", F.array("n", *marks).alias("counts"))).alias("cells"))
    lost = [f"{m}_lost" for m in marks]

    def run(batch: pa.RecordBatch) -> dict:
        lattice = Lattice(filters)
        steps = len(lattice.steps)
        reports = []
        for cells in batch.column("cells").to_pylist():
            counts = np.zeros((1 << len(filters), 1 + len(marks)), np.int64)
            for cell in cells:
                counts[cell["failed"]] = cell["counts"]
            reports.append(lattice.report(counts))
        joined = {name: np.concatenate([r[name] for r in reports]) for name in reports[0]}
        parts_of_steps = np.repeat(np.arange(len(reports)), steps)
        order = pa.array(lattice.orders).take(pa.array(np.tile(np.repeat(np.arange(len(lattice.orders)), len(filters)), len(reports))))
        step = np.tile(np.arange(1, len(filters) + 1, dtype=np.int32), steps // len(filters) * len(reports))
        marked = {name: np.ascontiguousarray(joined["lost"][:, k]) for k, name in enumerate(lost)}
        return {"part": batch.column("part").take(pa.array(parts_of_steps)), "filter_order": order, "step": step,
                **{n: joined[n] for n in ("kept", "removed", "redundant", "unique_fails")}, **marked, "shapley": joined["shapley"]}

    figures = ["kept", "removed", "redundant", "unique_fails", *lost, "shapley"]
    return map_batches(parts, run, "part string, filter_order string, step int, " + ", ".join(f"{n} bigint" for n in figures))


def text_failures(data: bytes) -> int:
    """Which of the filters A to D the text fails, as a bit mask: few words, few different words, capitals, marks."""
    words = data.split()
    characters = len(data.translate(None, CONTINUATION))
    capitals = len(data) - len(data.translate(None, CAPITALS))
    fails = (len(words) < FEW_WORDS, 100 * len(set(words)) < DISTINCT_PERCENT * len(words),
             100 * capitals > CAPITAL_PERCENT * characters, len(data.translate(None, MARKS)) < len(data))
    return sum(1 << k for k, fail in enumerate(fails) if fail)


def failed_filters(docs: DataFrame, id_col: str = "doc_id", part_col: str = "source", text_col: str = "text") -> DataFrame:
    """(id, part, failed) of every row: the text filters that it fails, as a bit mask.

    A: under 50 words.  B: under 65% of them different.  C: over 5% capitals.
    D: any of #$%&*|.  E: the text of a row with a smaller id.  A null text is
    an empty one.  A row without an id never fails E, nor do repeated rows
    make each other fail it.
    """
    rows = pick(docs, id=id_col, part=part_col, text=text_col)
    rows = rows.withColumn("text", F.coalesce(F.col("text").cast("binary"), F.lit(b"")))

    def run(batch: pa.RecordBatch) -> dict:
        texts = batch.column("text").to_pylist()
        return {"id": batch.column("id"), "part": batch.column("part"), "failed": np.array([text_failures(t) for t in texts], np.int32),
                "digest": pa.array([blake2b(t, digest_size=16).digest() for t in texts], pa.binary())}

    kinds = dict(rows.dtypes)
    measured = store(map_batches(rows, run, f"id {kinds['id']}, part {kinds['part']}, failed int, digest binary"), "failed-filters")
    first = measured.groupBy("digest").agg(F.min("id").alias("id")).withColumn("is_first", F.lit(True))
    # Joined by id as well, so the copies of one text are spread over all tasks.
    later = F.col("id").isNotNull() & F.col("is_first").isNull()
    return measured.join(first, ["id", "digest"], "left").select(
        "id", "part", F.when(later, F.col("failed") + LATER_COPY).otherwise(F.col("failed")).alias("failed"))
