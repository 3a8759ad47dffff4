"""Near-duplicate documents by SimHash and a self-join of a binary trie.

A document's fingerprint has one bit per position of its shingles' 64-bit
hashes: set if more than half of the hashes have it set.  Two documents are
linked when their fingerprints differ in few bits.

The distinct fingerprints form a binary trie.  All links are found by walking
pairs of its nodes together from the top: each step compares one more bit, a
pair whose branches differ pays for that bit, and pairs that exceed the
allowed distance are dropped with everything below them.

To spread the walk over tasks, the 64 bits are cut into (distance + 1)
blocks.  Two fingerprints within the distance agree on at least one whole
block, so each fingerprint goes to one task group per block, rotated so that
this block forms the top of the trie, and the walk starts below it.  A group
above `TASK_SIZE` fingerprints is cut further down: its members go to tasks
for each pair of deeper nodes that the distance still allows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm.common import map_batches, pick, store
from starling.llm.components import connected_components
from starling.session import ship_code

SEED = 42
TASK_SIZE = 1 << 15  # fingerprints that one walk starts from, before its group is cut further
CUT_BITS = 12  # at most so many further bits; 4096 nodes
DENSE_PAIRS = 64  # node pairs with at most so many member pairs are compared directly
FRONTIER = 1 << 18  # node pairs held at a time

_BIT_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_OFFSET = np.arange(8) * 256


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """The fingerprint of one UTF-8 text as an unsigned integer; 0 for a text without words.

    A-Z are lower-cased, words are split at ASCII white space, and repeated
    shingles count each time.  A text with fewer words is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        hashes = [xxhash.xxh64_intdigest(joined, SEED)]
    else:
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths + 1) - 1
        starts = (ends - lengths)[:len(words) - shingle_words + 1].tolist()
        digest = xxhash.xxh64_intdigest
        hashes = [digest(joined[a:b], SEED) for a, b in zip(starts, ends[shingle_words - 1:].tolist(), strict=True)]
    counts = np.zeros((8, 256), np.int64)
    for start in range(0, len(hashes), 1 << 18):
        octets = np.array(hashes[start:start + (1 << 18)], np.uint64).view(np.uint8).reshape(-1, 8)
        counts += np.bincount((octets + _BYTE_OFFSET).ravel(), minlength=2048).reshape(8, 256)
    majority = 2 * (counts @ _BIT_OF_BYTE).ravel() > len(hashes)
    return int(np.packbits(majority, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """(id, fingerprint long) of every row; a null text counts as empty and has fingerprint 0."""
    rows = pick(docs, id=id_col, text=text_col).select("id", F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    kind = dict(rows.dtypes)["id"]

    def run(batch: pa.RecordBatch) -> dict:
        made = np.array([simhash(t.as_py(), shingle_words) for t in batch.column("text")], np.uint64)
        return {"id": batch.column("id"), "fingerprint": made.view(np.int64)}

    return map_batches(rows, run, f"id {kind}, fingerprint bigint")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                    max_distance: int = 3) -> DataFrame:
    """(id, fingerprint, component): documents reachable over links of at most `max_distance` differing bits.

    One row per input row.  `component` is the smallest id in the connected
    group, the document's own if it has no neighbour.  Documents with equal
    fingerprints, empty and null texts included, are linked; repeated rows
    stay repeated.  A null id is never the smallest unless the whole group has
    null ids.  An empty table gives an empty result.
    """
    marked = store(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    classes = store(marked.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "fingerprint-classes")
    groups = connected_components(fingerprint_links(classes, max_distance))
    rooted = classes.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component"))
    labels = store(rooted.join(smallest, "root").select("fingerprint", "component"), "fingerprint-labels")
    return marked.join(labels, "fingerprint").select("id", "fingerprint", "component")


def fingerprint_links(classes: DataFrame, max_distance: int = 3) -> DataFrame:
    """(src, dst) edges that connect exactly the distinct fingerprints linked within `max_distance` bits.

    Within one task the links found are reduced to a star around one member of
    each connected group, so a dense group gives one edge per member.
    """
    spark = classes.sparkSession
    ship_code(spark)
    blocks = max_distance + 1
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    turned = []
    for start, end in zip(cuts, cuts[1:], strict=False):
        turn = F.col("fingerprint") if not start else F.shiftleft("fingerprint", start).bitwiseOR(
            F.shiftrightunsigned("fingerprint", 64 - start))
        turned.append(F.struct(F.lit(start).alias("turn"), turn.alias("word"),
                               F.shiftrightunsigned(turn, 64 - (end - start)).alias("top"),
                               F.lit(end - start).alias("width")))
    placed = classes.select(F.explode(F.array(*turned)).alias("p")).select("p.*")
    large = placed.groupBy("turn", "top").count().filter(F.col("count") > TASK_SIZE).select(
        "turn", "top", F.least(F.lit(CUT_BITS), F.ceil(F.log2(F.col("count") / TASK_SIZE))).cast("int").alias("cut"))
    masks = F.array(*[F.lit(m) for m in range(1 << CUT_BITS) if m.bit_count() <= max_distance])
    node = F.expr("cast(shiftrightunsigned(shiftleft(word, width), 64 - cut) as int)")
    tasks = (
        placed.join(large, ["turn", "top"], "left").fillna(0, ["cut"])
        .withColumn("node", F.when(F.col("cut") > 0, node).otherwise(0))
        .withColumn("other", F.explode(F.filter(masks, lambda m: m < F.expr("shiftleft(1, cut)"))))
        .withColumn("other", F.col("node").bitwiseXOR(F.col("other")))
        .select("turn", "width", "top", F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b"), "word")
    )
    task = ["turn", "top", "a", "b"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_tasks(batches):
            for turn in np.unique(rows["turn"]):
                of_turn = {k: v[rows["turn"] == turn] for k, v in rows.items()}
                src, dst = _linked(of_turn["task"], of_turn["word"].view(np.uint64), int(of_turn["width"][0]), max_distance)
                if len(src):
                    yield pa.RecordBatch.from_arrays([pa.array(_turn_back(x, int(turn))) for x in (src, dst)], names=["src", "dst"])

    spread = tasks.repartition(*task).sortWithinPartitions(*task, "word")
    return spread.mapInArrow(run, "src bigint, dst bigint")


def _whole_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Rows as arrays, cut only between tasks; holds one batch and one unfinished task."""
    held = None
    for batch in batches:
        rows = {n: batch.column(n).to_numpy(zero_copy_only=False) for n in batch.schema.names}
        if held is not None:
            rows = {n: np.concatenate([held[n], rows[n]]) for n in rows}
        if not len(rows["word"]):
            continue
        new = np.zeros(len(rows["word"]), bool)
        for n in ("turn", "top", "a", "b"):
            new[1:] |= rows[n][1:] != rows[n][:-1]
        last = int(np.flatnonzero(new)[-1]) if new.any() else 0
        held = {n: v[last:] for n, v in rows.items()}
        if last:
            yield {n: v[:last] for n, v in rows.items()} | {"task": np.cumsum(new[:last])}
    if held is not None and len(held["word"]):
        yield held | {"task": np.zeros(len(held["word"]), np.int64)}


def _turn_back(words: np.ndarray, turn: int) -> np.ndarray:
    if turn:
        words = (words >> np.uint64(turn)) | (words << np.uint64(64 - turn))
    return words.view(np.int64)


def _linked(task: np.ndarray, words: np.ndarray, depth: int, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """Star edges of the groups linked within each task; `words` are sorted inside a task."""
    starts = np.flatnonzero(np.r_[True, task[1:] != task[:-1]])
    ends = np.r_[starts[1:], len(task)]
    ones: dict[int, np.ndarray] = {}  # by depth: set bits before each position
    label = np.arange(len(words))
    todo = [(depth, np.stack([starts, ends, starts, ends, np.zeros(len(starts), np.int64)]))]
    while todo:
        depth, pairs = todo.pop()
        if pairs.shape[1] > FRONTIER:
            todo += [(depth, pairs[:, i:i + FRONTIER]) for i in range(0, pairs.shape[1], FRONTIER)]
            continue
        work = (pairs[1] - pairs[0]) * (pairs[3] - pairs[2])
        small = (work <= DENSE_PAIRS) | (depth == 64)
        left, right = _members(pairs[:, small])
        near = np.bitwise_count(words[left] ^ words[right]) <= budget
        label = _merge(label, left[near], right[near])
        pairs = pairs[:, ~small]
        if pairs.shape[1]:
            if depth not in ones:
                ones[depth] = np.r_[0, np.cumsum((words >> np.uint64(63 - depth)) & np.uint64(1)).astype(np.int64)]
            todo.append((depth + 1, _below(pairs, ones[depth], budget)))
    moved = np.flatnonzero(label != np.arange(len(words)))
    return words[moved], words[label[moved]]


def _below(pairs: np.ndarray, ones: np.ndarray, budget: int) -> np.ndarray:
    """The child pairs of node pairs (start, end, start, end, bits differing so far) within the budget."""
    a, b, c, d, used = pairs
    middle, other = b - (ones[b] - ones[a]), d - (ones[d] - ones[c])
    same = a == c
    made = np.concatenate([
        np.stack([a, middle, c, other, used]), np.stack([middle, b, other, d, used]),
        np.stack([a, middle, other, d, used + 1]), np.stack([middle, b, c, other, used + 1])[:, ~same]], axis=1)
    return made[:, (made[0] < made[1]) & (made[2] < made[3]) & (made[4] <= budget)]


def _members(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all member pairs of the node pairs, each unordered pair once."""
    a, b, c, d, _ = pairs
    wide = d - c
    count = (b - a) * wide
    pair = np.repeat(np.arange(len(count)), count)
    offset = np.arange(len(pair)) - np.repeat(np.cumsum(count) - count, count)
    left, right = a[pair] + offset // wide[pair], c[pair] + offset % wide[pair]
    once = left < right
    return left[once], right[once]


def _merge(label: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Labels after linking positions; each label is the smallest position of its group."""
    while len(left):
        a, b = label[left], label[right]
        apart = a != b
        if not apart.any():
            break
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label[label] != label).any():
            label = label[label]
    return label
