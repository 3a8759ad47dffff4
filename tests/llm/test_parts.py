"""Batches are worked on in parts that lose, double and reorder nothing."""

import pyarrow as pa

from starling.llm.common import PART_BYTES, parts


def test_parts_cover_every_row_once():
    texts = ["a", None, "", "b" * (PART_BYTES + 1), *["c" * 1000] * 9000]
    batch = pa.RecordBatch.from_pydict({"id": list(range(len(texts))), "text": texts})
    made = list(parts(batch))
    assert len(made) > 2 and all(part.num_rows for part in made)
    assert pa.Table.from_batches(made).to_pydict() == batch.to_pydict()


def test_small_and_empty_batches():
    batch = pa.RecordBatch.from_pydict({"text": pa.array([None, "x"], pa.string())})
    assert [part.num_rows for part in parts(batch)] == [2]
    assert list(parts(batch.slice(0, 0))) == []
    assert [part.num_rows for part in parts(pa.RecordBatch.from_pydict({"text": ["d" * (2 * PART_BYTES)]}))] == [1]
