"""Exact nearest vectors by inner product.

The table's partitions are the shards. Each builds ball trees over its rows and searches them
for a whole block of queries. A first pass over one row in sixteen gives every query a score
that its k-th best row reaches at least; all shards start from it and so prune early.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from resalekit.llm.ball_tree import NO_SCORE, BallTree, Best, halves
from resalekit.llm.common import in_blocks, read_table, stored

LEAF = 128
#: Bytes of the vectors in one tree, and of the queries searched for at a time.
TREE_BYTES = 1 << 23
BLOCK_BYTES = 1 << 24
#: One row in so many is searched first.
FIRST_PASS = 16
#: Components count as no larger than this, the end of whole numbers in a double.
_LARGEST = 2.0**53


def whole_vectors(column: pa.Array, scale: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of vector: the rows that have it, and floor(``scale`` * x) of their components.

    Vectors that are null, or hold a null or a value that is not finite, are left out.
    """
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    values = np.floor(column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False) * scale)
    odd = np.concatenate([[0], np.cumsum(~np.isfinite(values))])
    ends = np.cumsum(sizes)
    fine = column.is_valid().to_numpy(zero_copy_only=False) & (odd[ends] == odd[ends - sizes])
    for size in np.unique(sizes[fine]):
        rows = np.flatnonzero(fine & (sizes == size))
        yield rows, np.clip(values[(ends[rows] - size)[:, None] + np.arange(size)], -_LARGEST, _LARGEST)


class VectorTree(BallTree):
    """A ball tree over vectors of one length. Components that a query lacks or has in addition count as 0."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, asked: np.ndarray, asked_ids: np.ndarray) -> None:
        by_id = np.argsort(ids, kind="stable")
        order, levels = halves(vectors[by_id], LEAF)
        self.ids, self.vectors = ids[by_id][order], vectors[by_id][order]
        self.edges = levels[-1]
        self.first_ids = np.minimum.reduceat(self.ids, self.edges[:-1])
        self.centres, self.balls = [], []
        for edges in levels:
            rows = np.diff(edges)
            centres = np.add.reduceat(self.vectors, edges[:-1], axis=0) / rows[:, None]
            away = np.sqrt(((self.vectors - np.repeat(centres, rows, axis=0)) ** 2).sum(1))
            self.centres.append(centres)
            self.balls.append((np.maximum.reduceat(away, edges[:-1]), np.sqrt((centres**2).sum(1))))
        size = vectors.shape[1]
        self.asked = np.pad(asked[:, :size], [(0, 0), (0, max(0, size - asked.shape[1]))])
        self.asked_ids = asked_ids

    def products(self, level: int, queries: np.ndarray) -> np.ndarray:
        return self.asked[queries] @ self.centres[level].T

    def leaf_scores(self, leaf: int, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self.edges[leaf], self.edges[leaf + 1])
        scores = np.clip(self.asked[queries] @ self.vectors[part].T, -9e18, 9e18).astype(np.int64)
        scores[self.asked_ids[queries][:, None] == self.ids[part]] = NO_SCORE
        return scores, self.ids[part]


def _trees(batches: Iterator[pa.RecordBatch], scale: int, asked: np.ndarray, asked_ids: np.ndarray) -> Iterator[VectorTree]:
    held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
    n_bytes = 0

    def grown() -> Iterator[VectorTree]:
        for parts in held.values():
            ids, vectors = zip(*parts)
            yield VectorTree(np.concatenate(ids), np.concatenate(vectors), asked, asked_ids)
        held.clear()

    for batch in batches:
        ids = batch.column("id").to_numpy(zero_copy_only=False)
        for rows, vectors in whole_vectors(batch.column("vector"), scale):
            step = max(2, TREE_BYTES // max(8, vectors.shape[1] * 8))
            for a in range(0, len(rows), step):
                held.setdefault(vectors.shape[1], []).append((ids[rows[a : a + step]], vectors[a : a + step]))
                n_bytes += vectors[a : a + step].nbytes
                if n_bytes >= TREE_BYTES:
                    yield from grown()
                    n_bytes = 0
    yield from grown()


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int = 5, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner products with each row of ``queries``.

    Components count as floor(``scale`` * x), so scores are whole numbers, exact up to 2^53 in
    size. Returns ``query_id``, ``rank`` (from 1, equal scores by ascending id), ``vec_id`` and
    ``score``; fewer than ``k`` rows if there are no more. A row with the query's own id is not
    a result. Rows without an id take no part, nor do vectors that are null or hold a null or a
    value that is not finite. Missing components of a shorter vector count as 0. Queries are
    taken in blocks of a fixed size, each searched for in all rows.
    """
    queries, vectors = (t.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).where("id is not null") for t in (queries, vectors))
    spark = vectors.sparkSession
    results = [spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")]
    for block in in_blocks(queries, F.size("vector").cast("long") * 8 + 8, BLOCK_BYTES):
        parts = [(part["id"].to_numpy()[rows], found) for part in block.to_batches() for rows, found in whole_vectors(part["vector"], scale)]
        if not parts:
            continue
        width = max(found.shape[1] for _, found in parts)
        asked_ids = np.concatenate([ids for ids, _ in parts])
        asked = np.concatenate([np.pad(found, [(0, 0), (0, width - found.shape[1])]) for _, found in parts])
        results.append(_search_all(vectors, asked_ids, asked, k, scale))
    return reduce(DataFrame.union, results)


def _search_all(vectors: DataFrame, asked_ids: np.ndarray, asked: np.ndarray, k: int, scale: int) -> DataFrame:
    spark = vectors.sparkSession
    best_first = Window.partitionBy("query").orderBy(F.desc("score"), "id")

    def ranked(rows: DataFrame, least: np.ndarray) -> DataFrame:
        sent = spark.sparkContext.broadcast((asked_ids, asked, np.sqrt((asked**2).sum(1)), least))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, wanted, lengths, least = sent.value
            best = Best(least, k)
            for tree in _trees(batches, scale, wanted, ids):
                tree.search(best, lengths)
            query, found, scores = best.found()
            yield pa.record_batch([pa.array(x) for x in (query, ids[query], found, scores)], ["query", "query_id", "id", "score"])

        found = rows.mapInArrow(run, "query long, query_id long, id long, score long")
        return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)

    least = np.full(len(asked), NO_SCORE)
    first = ranked(vectors.where(F.pmod(F.xxhash64("id"), F.lit(FIRST_PASS)) == 0), least).where(F.col("rank") == k).select("query", "score").toArrow()
    least[first["query"].to_numpy()] = first["score"].to_numpy()
    return stored(ranked(vectors, least).select("query_id", "rank", F.col("id").alias("vec_id"), "score"), "nearest-vectors")


def nearest_embeddings_job(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest ``embeddings`` of every fiftieth one."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_vectors(vectors.where("vec_id % 50 = 0"), vectors)
