"""Ranked lexical search: the documents that share the most telling terms with each query text.

A document is a sparse vector of how strongly it holds each term, a query one of how often it
asks for a term times the term's weight, and the score is their inner product in whole numbers.
Every task builds sparse ball trees over its documents and searches them best-first.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from resalekit.llm.ball_tree import BallTree, Best, halves
from resalekit.llm.common import in_blocks, read_table, stored

LEAF = 64
TREE_ROWS = 4096
#: Bytes of query texts searched for at a time; this bounds their terms, too.
BLOCK_BYTES = 1 << 18
#: Bytes of a text that are split into terms at a time.
_STRETCH = 1 << 20
#: Lower case for A-Z, a space for ASCII characters other than letters and digits.
_TERMS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
_DIRECTIONS = 16


def term_counts(text: bytes | None) -> Counter[bytes]:
    """How often each term occurs: runs of ASCII letters, digits and characters beyond ASCII, A-Z as a-z."""
    text = (text or b"").translate(_TERMS)
    counts: Counter[bytes] = Counter()
    at = 0
    while at < len(text):
        end = text.find(b" ", at + _STRETCH)
        end = len(text) if end < 0 else end
        counts.update(text[at:end].split())
        at = end
    return counts


def term_vectors(docs: DataFrame, terms: list[bytes]) -> DataFrame:
    """``id``, number of terms ``n``, and the positions in ``terms`` of those that a text holds, with their counts."""
    sent = docs.sparkSession.sparkContext.broadcast({term: i for i, term in enumerate(terms)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = sent.value
        for batch in batches:
            sizes, held, times, ends = [], [], [], [0]
            for text in batch.column("text").cast(pa.large_binary()):
                counts = term_counts(text.as_py())
                known = counts.keys() & place.keys()
                sizes.append(sum(counts.values()))
                held += [place[term] for term in known]
                times += [counts[term] for term in known]
                ends.append(len(held))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, kind)) for x, kind in ((held, pa.int32()), (times, pa.int64()))]
            yield pa.record_batch([batch.column("id"), pa.array(sizes, pa.int64()), *lists], ["id", "n", "terms", "times"])

    return docs.mapInArrow(count, "id long, n long, terms array<int>, times array<long>")


class TermQueries:
    """Query texts as sparse vectors: the terms of each, how often it has them, and their weights."""

    def __init__(self, counts: list[Counter[bytes]], terms: list[bytes], weights: np.ndarray) -> None:
        place = {term: i for i, term in enumerate(terms)}
        self.ends = np.cumsum([0, *map(len, counts)])
        self.terms = np.array([place[term] for query in counts for term in query], np.int64)
        self.times = np.array([n for query in counts for n in query.values()], np.int64)
        self.weights = weights
        self.wanted = self.times * weights[self.terms]
        self.lengths = np.sqrt(np.add.reduceat(self.times.astype(float) ** 2, self.ends[:-1]))

    def sums(self, queries: np.ndarray, table: np.ndarray, factors: np.ndarray) -> np.ndarray:
        """For each query, the sum over its terms of the term's row in ``table`` times the query's factor for it."""
        sizes = self.ends[queries + 1] - self.ends[queries]
        first = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) + np.repeat(self.ends[queries] - first, sizes)
        return np.add.reduceat(table[self.terms[at]] * factors[at, None], first, axis=0)


class TermTree(BallTree):
    """A ball tree over sparse document vectors.

    Balls lie in a space where the weights belong to the documents, so that common terms, in which
    documents differ most, count little in their size. Scores are the same in either space.
    """

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, held: np.ndarray, queries: TermQueries) -> None:
        weights = queries.weights
        doc = np.repeat(np.arange(len(ids)), sizes)
        pull = (weights[terms] * held).astype(float)
        signs = np.random.default_rng(7).choice([-1.0, 1.0], (len(weights), _DIRECTIONS))
        sketch = np.stack([np.bincount(doc, pull * signs[terms, i], len(ids)) for i in range(_DIRECTIONS)], axis=1)
        order, levels = halves(sketch, LEAF)
        self.queries, self.ids, self.edges = queries, ids[order], levels[-1]
        self.first_ids = np.minimum.reduceat(self.ids, self.edges[:-1])
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        entries = np.argsort(place[doc], kind="stable")
        self.row, self.terms, self.held, pull = place[doc][entries], terms[entries], held[entries], pull[entries]
        squares = np.bincount(self.row, pull**2, len(ids))
        self.centres, self.balls = [], []
        for edges in levels:
            nodes, rows = len(edges) - 1, np.diff(edges)
            node = np.repeat(np.arange(nodes), rows)
            cell = self.terms * nodes + node[self.row]
            centres = np.bincount(cell, pull, len(weights) * nodes).reshape(-1, nodes) / rows
            own = (centres**2).sum(0)
            away = squares - 2 * np.bincount(self.row, pull * centres.ravel()[cell], len(ids)) + own[node]
            away = np.sqrt(np.maximum(away, 0) + 1e-11 * (squares + own[node]))  # the difference above rounds
            self.centres.append(centres)
            self.balls.append((np.maximum.reduceat(away, edges[:-1]), np.sqrt(own)))
        self.table = np.zeros((len(weights), LEAF), np.int64)
        self.starts = np.searchsorted(self.row, self.edges)

    def products(self, level: int, queries: np.ndarray) -> np.ndarray:
        return self.queries.sums(queries, self.centres[level], self.queries.times)

    def leaf_scores(self, leaf: int, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        part, first, end = slice(self.starts[leaf], self.starts[leaf + 1]), self.edges[leaf], self.edges[leaf + 1]
        cells = self.terms[part], self.row[part] - first
        self.table[cells] = self.held[part]
        scores = self.queries.sums(queries, self.table[:, : end - first], self.queries.wanted)
        self.table[cells] = 0
        return scores, self.ids[first:end]


def lexical_search(docs: DataFrame, items: DataFrame, k: int = 20, id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """The ``k`` documents that score highest for each row of ``items``.

    A term's weight is floor(1000 * ln((2N + 2) / (2df + 1))) for N documents with terms, of which
    df hold it. A document with n terms, where all have L, has m = 75 + 25nN div L, and scores for
    each asked occurrence of a term that it holds tf times its weight * (10^9 tf div (1000 tf + 12m)).

    Returns ``item_id``, ``rank`` (from 1, equal scores by ascending id), ``doc_id`` and ``score``,
    which is above 0. Null texts have no terms. Rows of ``docs`` without an id count in N, L and df
    but are not found. Each row of ``items`` gets its own ranks, also where ids repeat. Items are
    taken in blocks of a fixed size, each searched for in all documents.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    items = items.select(F.col(item_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).where("text is not null")
    results = [docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")]
    for block in in_blocks(items, F.octet_length("text").cast("long"), BLOCK_BYTES):
        asked = [(i, counts) for i, text in zip(block["id"].to_pylist(), block["text"].to_pylist()) if (counts := term_counts(text.encode()))]
        if asked:
            results.append(_search_all(docs, *map(list, zip(*asked)), k))
    return reduce(DataFrame.union, results)


def _search_all(docs: DataFrame, item_ids: list[int | None], asked: list[Counter[bytes]], k: int) -> DataFrame:
    context = docs.sparkSession.sparkContext
    terms = sorted(set().union(*asked))
    vectors = stored(term_vectors(docs, terms), "term-vectors")
    whole = vectors.where("n > 0").agg(F.count("*").alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    holders = np.zeros(len(terms), np.int64)
    for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # at most one row per asked term
        holders[row.term] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * whole.docs + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
    sent = context.broadcast(TermQueries(asked, terms, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = sent.value
        best = Best(np.ones(len(asked), np.int64), k)
        for batch in batches:
            for a in range(0, len(batch), TREE_ROWS):
                part = batch.slice(a, TREE_ROWS)
                sizes = part["terms"].value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
                held, times = (part[name].flatten().to_numpy(zero_copy_only=False).astype(np.int64) for name in ("terms", "times"))
                m = np.array([75 + 25 * n * whole.docs // whole.terms for n in part["n"].to_pylist()], np.int64)
                strength = 10**9 * times // (1000 * times + 12 * np.repeat(m, sizes))
                TermTree(part["id"].to_numpy(), sizes, held, strength, queries).search(best, queries.lengths)
        query, found, scores = best.found()
        names = pa.array([item_ids[i] for i in query.tolist()], pa.int64())
        yield pa.record_batch([pa.array(query), names, pa.array(found), pa.array(scores)], ["query", "item_id", "doc_id", "score"])

    found = vectors.where("id is not null and size(terms) > 0").select("id", "n", "terms", "times").mapInArrow(run, "query long, item_id long, doc_id long, score long")
    best_first = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    found = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return stored(found.select("item_id", "rank", "doc_id", "score"), "lexical-search")


def benchmark_matches_job(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty ``documents`` that rank highest for each item of ``benchmark``."""
    return lexical_search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
