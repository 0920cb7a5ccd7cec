"""Approximate nearest neighbours by a permutation index.

Every vector is represented by its nearest pivots in order. An index part
posts its vectors in one list per pivot, with the pivot's place in the
vector's order. A query walks the lists of its own nearest pivots, which adds
up to the footrule distance between both orders, and the vectors with the
smallest footrule distance are compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART_ROWS = 8_000  # vectors in an index part, on average
QUERY_ROWS = 2_000  # queries that meet a part at a time, on average
_FOUND = "query_id bigint, vec_id bigint, score double"


def usable(vector: Column) -> Column:
    """Neither null nor zero, all components finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)


def _nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, length: int) -> np.ndarray:
    distance = (pivots ** 2).sum(1) - 2 * vectors @ pivots.T
    return np.argsort(distance, axis=1, kind="stable")[:, :length]


def nearest(vectors: DataFrame, queries: Column, k: int = 10, pivots: int = 512, length: int = 48,
            rerank: float = 0.2, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The k nearest other vectors, by Euclidean distance, of each row for which `queries` holds.

    Returns query_id, rank (from 1), vec_id and score (the exact distance),
    ties to the smaller vec_id. `pivots` vectors are drawn from the table by
    hash; `length` of them order each vector; the share `rerank` of each
    index part is compared exactly. More of each raises recall and cost.
    Vectors that are null, zero or not finite take no part, nor do those whose
    size differs from the pivots'. Rows that share the query's id count as the
    query itself and are never among its nearest.
    """
    rows = vectors.select(F.col(id_col).cast("bigint").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"),
                          F.coalesce(queries, F.lit(False)).alias("asks")).where(usable(F.col("vector")))
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).select("vector").collect()  # bounded by `pivots`
    if not sample:
        return rows.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    size = len(sample[0]["vector"])
    at = np.array([r["vector"] for r in sample if len(r["vector"]) == size])
    rows = rows.where(F.size("vector") == size)
    length = min(length, len(at))
    counts = rows.agg(F.count("*").alias("all"), F.count_if("asks").alias("asking")).first()
    parts, blocks = counts["all"] // PART_ROWS + 1, counts["asking"] // QUERY_ROWS + 1

    def search(table: pa.Table, asking: pa.Table) -> pa.Table:
        if not len(table) or not len(asking):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                             "score": pa.array([], pa.float64())})
        table = table.sort_by("vec_id")
        ids, own = table["vec_id"].to_numpy(), _matrix(table["vector"])
        near = _nearest_pivots(own, at, length)
        # Inverted file: for each pivot, the vectors that have it among their nearest, and at which place.
        by_pivot = np.argsort(near, axis=None, kind="stable")
        lists = np.searchsorted(near.ravel()[by_pivot], np.arange(len(at) + 1))
        posted, place = by_pivot // length, (by_pivot % length).astype(np.int32)
        asked = _matrix(asking["vector"])
        depth = min(len(ids), max(4 * k, int(np.ceil(rerank * len(ids)))))
        found = []
        for query_id, vector, order in zip(asking["vec_id"].to_pylist(), asked, _nearest_pivots(asked, at, length)):
            # A pivot missing from an order counts as if it stood behind the last place.
            agreement = np.zeros(len(ids), dtype=np.int32)
            for i, pivot in enumerate(order):
                entries = slice(lists[pivot], lists[pivot + 1])
                where, other = posted[entries], place[entries]
                agreement[where] += 2 * (length - np.maximum(i, other))
            first = np.argsort(-agreement, kind="stable")[:depth]
            first = first[ids[first] != query_id]
            score = np.sqrt(((own[first] - vector) ** 2).sum(1))
            best = np.lexsort((ids[first], score))[:k]
            found.append((np.full(len(best), query_id), ids[first][best], score[best]))
        return pa.table({name: np.concatenate(x) for name, x in zip(("query_id", "vec_id", "score"), zip(*found))})

    split = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(int(n) - 1)))
    index = rows.select("vec_id", "vector", split(parts).alias("part")).withColumn("block", every(blocks))
    asking = rows.where("asks").select("vec_id", "vector", split(blocks).alias("block")).withColumn("part", every(parts))
    found = (index.groupBy("part", "block").cogroup(asking.groupBy("part", "block")).applyInArrow(search, _FOUND))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))
