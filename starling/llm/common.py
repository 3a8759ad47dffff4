"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.session import shared_path, ship_code


def pick(df: DataFrame, carry: Sequence[str] = (), **columns: str) -> DataFrame:
    """Only the named columns, under the names the operators use, and those of `carry` in a struct `carried`.

    Other columns of the input, whatever they are called, can then not clash
    with the ones an operator adds.
    """
    carried = [F.struct(*[df[c] for c in carry]).alias("carried")] if carry else []
    return df.select(*[df[source].alias(name) for name, source in columns.items()], *carried)


def store(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once under the shared folder and read it back.

    Later jobs then read finished files, which survive a lost executor, and
    Spark knows their real size when it chooses a join.
    """
    path = shared_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


PART_BYTES = 1 << 22


def parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows of about 4 MB, so that few texts at a time are held as Python objects."""
    rows = max(1, batch.num_rows * PART_BYTES // max(batch.nbytes, 1))
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], dict], schema: str) -> DataFrame:
    """Apply `function` (batch -> columns by name, in the order of `schema`) to all rows of `df`, some MB at a time."""
    ship_code(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chain.from_iterable(map(parts, batches)):
            made = function(part)
            yield pa.RecordBatch.from_arrays([_array(values) for values in made.values()], names=list(made))

    return df.mapInArrow(run, schema)


def _array(values):
    return values if isinstance(values, (pa.Array, pa.ChunkedArray)) else pa.array(values)


def hex64(column: Column) -> Column:
    """A long as 16 lower-case hex digits."""
    return F.lower(F.lpad(F.hex(column), 16, "0"))
