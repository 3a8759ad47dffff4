"""Exact search for the vectors with the largest inner products.

Candidates are grouped by length, so each group knows the longest vector it
holds.  A query looks through the groups from the longest on.  To beat its
k-th best product so far, a vector of the group needs at least a certain
cosine with the query, the group's local threshold:

* above 1 no vector of this group or a later one can get in;
* when high, the vector must agree with the query on the query's largest
  coordinates, and only vectors within those ranges are multiplied (coordinate
  pruning);
* otherwise the vectors long enough are multiplied (length pruning).

All products that decide are computed in whole numbers.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.llm.common import pick, store
from starling.session import ship_code

GROUP = 1024  # vectors that share one local threshold
TASK_VECTORS = 50_000
TASK_QUERIES = 2_000
SEEDS = 2_000  # longest vectors, which give every query a first k-th best product
HIGH_COSINE = 0.8
COORDINATES = 4
SLACK = 1e-6  # bounds are in floating point, and never prune what is this close


def scaled(vector_col: str, factor: int = 256):
    """floor(factor * x) of every component, in double precision."""
    return F.transform(vector_col, lambda x: F.floor(F.lit(float(factor)) * x.cast("double")))


def finite(vector_col: str):
    """False for a vector that is null or has a null, NaN or infinite component."""
    bound = F.lit(float("inf"))
    good = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < bound))
    return F.col(vector_col).isNotNull() & F.coalesce(good, F.lit(False))


def search(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, id, score): for each query the k largest inner products, equal ones by smaller id.

    Both tables have the columns id (long) and vector (array of longs).  A
    vector with a query's id is never its result.  Only vectors of the same
    dimension are compared.  Rows without id take no part, equal rows count
    once, and an id with several queries is asked with the smallest of them.
    """
    ship_code(vectors.sparkSession)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    known = store(vectors.filter("id is not null").select("id", "vector").distinct().withColumns(
        {"length": length, "dimension": F.size("vector")}), "vectors")
    asked = queries.filter("id is not null").groupBy("id").agg(F.min("vector").alias("vector")).withColumn("dimension", F.size("vector"))
    seeds = known.orderBy(F.desc("length"), "id").limit(SEEDS).toPandas()
    bounds = store(_first_bounds(asked, seeds, k), "queries")
    query_parts = max(1, -(-bounds.count() // TASK_QUERIES))
    # A length that very many vectors share still fills only tasks of the usual size, since vectors are dealt out by hash.
    parts = max(1, -(-known.count() // TASK_VECTORS))
    spread = known.withColumns({"part": F.pmod(F.xxhash64("id", "vector"), F.lit(parts)).cast("int"),
                                "block": F.explode(F.sequence(F.lit(0), F.lit(query_parts - 1)))})
    blocks = bounds.withColumns({"block": F.pmod(F.xxhash64("id"), F.lit(query_parts)).cast("int"),
                                 "part": F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))})
    key = ["dimension", "part", "block"]

    def run(of_queries: pd.DataFrame, of_vectors: pd.DataFrame) -> pd.DataFrame:
        return best_products(of_queries, of_vectors, k)

    found = blocks.groupBy(*key).cogroup(spread.groupBy(*key)).applyInPandas(run, "query_id bigint, id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def _first_bounds(asked: DataFrame, seeds: pd.DataFrame, k: int) -> DataFrame:
    """Each query with the k-th best product among `seeds` as its `bound`, null if there are fewer."""
    def run(batches):
        for queries in batches:
            found = pd.concat([best_products(group.assign(bound=np.nan), seeds[seeds["dimension"] == dimension], k)
                               for dimension, group in queries.groupby("dimension")] or [pd.DataFrame({"query_id": [], "score": []})])
            last = found.groupby("query_id")["score"].agg(["size", "min"])
            full = last["min"].where(last["size"] == k).astype("float64")
            yield queries.assign(bound=queries["id"].map(full))

    return asked.mapInPandas(run, "id bigint, vector array<bigint>, dimension int, bound double")


def best_products(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """(query_id, id, score): up to k best products of each query among `vectors` that reach its bound."""
    none = pd.DataFrame({"query_id": pd.Series(dtype="int64"), "id": pd.Series(dtype="int64"), "score": pd.Series(dtype="int64")})
    if queries.empty or vectors.empty:
        return none
    vectors = vectors.sort_values(["length", "id"], ascending=[False, True])
    ids, lengths = vectors["id"].to_numpy(), vectors["length"].to_numpy()
    asked, given = (_matrix(t["vector"]) for t in (queries, vectors))
    query_ids, query_lengths = queries["id"].to_numpy(), np.sqrt((asked.astype(float) ** 2).sum(1))
    bound = queries["bound"].fillna(-np.inf).to_numpy(float).copy()
    exact = float(query_lengths.max()) * float(lengths[0]) < 2.0 ** 52  # then doubles hold every sum
    asked, given = (x.astype(float) if exact else x for x in (asked, given))
    best = np.empty((0, 3), np.int64)  # query number, id, score
    for start in range(0, len(ids), GROUP):
        group = slice(start, start + GROUP)
        reach = query_lengths * lengths[start]
        with np.errstate(divide="ignore", invalid="ignore"):
            local = np.where(bound == -np.inf, -1.0, np.where(reach > 0, bound / reach, np.where(bound > 0, 2.0, -1.0)))
        alive = local <= 1 + SLACK
        if not alive.any():
            break
        high = alive & (local >= HIGH_COSINE)
        made = [_long_enough(np.flatnonzero(alive & ~high), asked, given[group], lengths[group], query_lengths, bound)]
        made += [_agreeing(q, local[q], asked, given[group], lengths[group], query_lengths) for q in np.flatnonzero(high)]
        number, place, score = (np.concatenate(c) for c in zip(*made, strict=True))
        hit = (score >= bound[number]) & (ids[group][place] != query_ids[number])
        if not hit.any():
            continue
        best = np.concatenate([best, np.stack([number[hit], ids[group][place[hit]], score[hit].astype(np.int64)], axis=1)])
        best = best[np.lexsort((best[:, 1], -best[:, 2], best[:, 0]))]
        rank = np.arange(len(best)) - np.searchsorted(best[:, 0], best[:, 0])
        best, rank = best[rank < k], rank[rank < k]
        last = best[rank == k - 1]
        bound[last[:, 0]] = np.maximum(bound[last[:, 0]], last[:, 2])
    return pd.DataFrame({"query_id": query_ids[best[:, 0]], "id": best[:, 1], "score": best[:, 2]}) if len(best) else none


def _matrix(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist(), np.int64).reshape(len(column), -1)


def _long_enough(number, asked, given, lengths, query_lengths, bound):
    """Products of queries with all vectors of a group that are long enough for at least one of them."""
    if not len(number):
        return np.empty(0, int), np.empty(0, int), np.empty(0)
    with np.errstate(divide="ignore", invalid="ignore"):
        least = np.where((bound[number] > 0) & (query_lengths[number] > 0), bound[number] / query_lengths[number], 0).min()
    count = np.searchsorted(-lengths, -least * (1 - SLACK), side="right")
    score = asked[number] @ given[:count].T
    row, place = np.nonzero(score >= bound[number][:, None])
    return number[row], place, score[row, place]


def _agreeing(query, cosine, asked, given, lengths, query_lengths):
    """Products of one query with the vectors whose direction can have the cosine, by its largest coordinates.

    If two unit vectors have cosine c or more, then on a coordinate where the
    first is x, the other lies within c x -/+ sqrt(1 - c^2) sqrt(1 - x^2), or
    beyond c x in the direction of x.
    """
    cosine, unit = min(1.0, cosine), asked[query] / max(query_lengths[query], 1e-300)
    near = np.ones(len(given), bool)
    for n in np.argsort(-np.abs(unit))[:COORDINATES]:
        x, own = abs(unit[n]), np.sign(unit[n]) * given[:, n] / np.maximum(lengths, 1e-300)
        side = np.sqrt(max(0.0, 1 - cosine ** 2) * max(0.0, 1 - x ** 2))
        near &= own >= cosine * x - side - SLACK
        if cosine > x:
            near &= own <= cosine * x + side + SLACK
    place = np.flatnonzero(near)
    return np.full(len(place), query), place, given[place] @ asked[query]


def every_nth(vectors: DataFrame, step: int) -> DataFrame:
    """Rows whose id is a multiple of `step`, as queries."""
    return vectors.filter(F.pmod("id", F.lit(step)) == 0)


def integer_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, vector) of the finite vectors of a table, scaled to whole numbers."""
    rows = pick(table, id=id_col, vector=vector_col)
    return rows.filter(finite("vector")).select("id", scaled("vector").alias("vector"))
