"""Exact top-k search by inner product, with bounds from segment statistics.

Vectors are cut into segments. From the mean and the deviation of each segment
alone follows the largest inner product that two vectors can have, that is, the
least distance. Bounds are taken from one segment, then 4, then 16; only pairs
whose bound reaches the best scores known so far go on, and what is left at the
end is computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEVELS = (1, 4, 16)
QUERY_BLOCK = 1024
VECTOR_BLOCK = 4096
FOUND = "query_id long, vec_id long, score long"


def _packed(block_rows: int):
    """A function that packs rows of vec_id and vector into blocks of rows."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, block_rows):
                some = batch.slice(at, block_rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([c.to_pylist()], t) for c, t in zip(some.columns, (pa.list_(pa.int64()), pa.list_(pa.list_(pa.int64()))))],
                    ["ids", "vectors"],
                )

    return pack


def _matrix(vectors: list[list[int]], width: int) -> np.ndarray:
    return np.array([v + [0] * (width - len(v)) for v in vectors], np.int64).reshape(len(vectors), width)


def _statistics(matrix: np.ndarray, segments: int) -> np.ndarray:
    """Rows whose products bound the inner products: per segment the mean and
    the deviation, both times the root of its length."""
    parts = np.array_split(matrix.astype(np.float64), min(segments, max(1, matrix.shape[1])), axis=1)
    root = [np.sqrt(max(1, p.shape[1])) for p in parts]
    means = [p.sum(axis=1) / r for p, r in zip(parts, root)]
    deviations = [np.sqrt(((p - p.sum(axis=1, keepdims=True) / r**2) ** 2).sum(axis=1)) for p, r in zip(parts, root)]
    return np.column_stack([*means, *deviations])


def _exact(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of paired rows; Python's integers where int64 could overflow."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(1, a.shape[1])
    if largest < 2**62:
        return np.einsum("ij,ij->i", a, b)
    sums = (a.astype(object) * b.astype(object)).sum(axis=1)
    return np.array([max(-(2**63), min(2**63 - 1, s)) for s in sums], np.int64)


def best_matches(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """The k best of a block of vectors for each of a block of queries.

    Ties at the k-th place go to the smaller id.
    """
    statistics = [(_statistics(queries, n), _statistics(vectors, n)) for n in LEVELS]
    slack = 1e-9 * (1 + np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1)) * np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1).max(initial=0)))
    out = []
    for q, query in enumerate(queries):
        left = np.flatnonzero(ids != query_ids[q])
        bound = statistics[0][1][left] @ statistics[0][0][q]
        # Exact scores of the k most promising set what all others have to reach.
        first = left[np.argpartition(-bound, min(k, len(left) - 1))[:k]] if len(left) else left
        scores = _exact(vectors[first], np.broadcast_to(query, (len(first), len(query))))
        least = scores.min() - slack[q] if len(first) == k else -np.inf
        left = left[bound >= least]
        for own, other in statistics[1:]:
            left = left[other[left] @ own[q] >= least]
        scores = _exact(vectors[left], np.broadcast_to(query, (len(left), len(query))))
        order = np.lexsort((ids[left], -scores))[:k]
        out += zip([int(query_ids[q])] * len(order), ids[left][order].tolist(), scores[order].tolist())
    return out


def _search(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                width = max(map(len, row["vectors"] + row["query_vectors"]))
                queries, vectors = _matrix(row["query_vectors"], width), _matrix(row["vectors"], width)
                found = best_matches(queries, np.array(row["query_ids"]), vectors, np.array(row["ids"]), k)
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["query_id", "vec_id", "score"])

    return search


def top_k(vectors: DataFrame, is_query, k: int = 10, groups: int | None = None) -> DataFrame:
    """For each row where ``is_query`` holds, the k rows of highest inner product.

    ``vectors`` has vec_id and vector, an array of long without nulls; shorter
    vectors count as filled up with zeros. A row is no match for its own id; ties
    go to the smaller id. Returns query_id, rank from 1, vec_id and score.

    Both sides are packed into blocks. Blocks of vectors are dealt out to
    ``groups`` groups, each of which gets every block of queries, so that no task
    needs all of either side.
    """
    vectors = vectors.select("vec_id", "vector")
    groups = groups or vectors.sparkSession.sparkContext.defaultParallelism * 2
    blocks = vectors.mapInArrow(_packed(VECTOR_BLOCK), "ids array<long>, vectors array<array<long>>")
    asked = vectors.where(is_query).mapInArrow(_packed(QUERY_BLOCK), "ids array<long>, vectors array<array<long>>")
    asked = asked.select(F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))
    dealt = blocks.withColumn("group", F.pmod(F.xxhash64(F.col("ids")[0]), F.lit(groups)).cast("int"))
    # With their number given, the groups stay apart however few bytes they have.
    dealt, asked = dealt.repartition(groups, "group"), asked.repartition(groups, "group")
    found = dealt.join(asked, "group").drop("group").mapInArrow(_search(k), FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
