"""Near-duplicate groups of documents by an LSH forest over MinHash sketches.

1. Every text becomes a set of word-run hashes and a short MinHash sketch. Texts
   with equal sets collapse to their smallest id, however many copies there are.
2. The sketches are sorted in several orders, each starting at another position.
   Rows next to each other share the longest common prefix with one another, so a
   sparse region compares short prefixes and a dense one long prefixes. Neighbours
   whose sketches agree well enough join a loose cluster.
3. Inside each loose cluster the full sets are compared, and documents at or above
   the similarity are linked. Clusters too large for one task are cut into blocks:
   each block is compared in itself and with the cluster's hub, the document with the
   most neighbours; only documents that the hub does not cover meet the other blocks.
4. Linked documents form groups; the smallest id stands for its group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resalekit.llm.common import read_table, stored, task_count, text_bytes, texts_only
from resalekit.llm.components import connected_components
from resalekit.llm.words import mix, run_hashes, word_hashes

SKETCH = 64
ORDERS = 16
NEIGHBOURS = 3
#: Sketch positions that must agree, of SKETCH, for a pair to share a loose cluster: well below 0.8.
AGREE = 38
BLOCK_ROWS, BLOCK_RUNS = 1000, 1_000_000
_SEEDS = np.random.default_rng(7).integers(1, 2**63, SKETCH, dtype=np.uint64) | np.uint64(1)


def run_set(raw: np.ndarray, run_words: int) -> np.ndarray:
    """The distinct word runs of a text, as sorted hashes."""
    return np.unique(run_hashes(word_hashes(raw), run_words))


def min_hashes(runs: np.ndarray) -> np.ndarray:
    """One byte of the smallest value under each of the SKETCH hash functions."""
    low = np.full(SKETCH, 2**64 - 1, np.uint64)
    for a in range(0, len(runs), 4096):
        low = np.minimum(low, (runs[None, a : a + 4096] * _SEEDS[:, None]).min(1))
    return (low >> np.uint64(16)).astype(np.uint8)


def set_key(runs: np.ndarray) -> np.ndarray:
    """A 64-bit key of a whole run set."""
    return mix(mix(runs).sum(keepdims=True, dtype=np.uint64) + np.uint64(len(runs))).view(np.int64)


def sketches(docs: DataFrame, run_words: int) -> DataFrame:
    """Per document: size of its run set, a key of the set, and its sketch."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(runs), set_key(runs)[0], min_hashes(runs).tobytes()) for runs in (run_set(raw, run_words) for raw in text_bytes(batch.column("text")))]
            sizes, keys, lows = zip(*sets) if sets else ((), (), ())
            yield pa.record_batch([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(lows, pa.binary())], ["doc_id", "n_shingles", "set_key", "sketch"])

    return docs.mapInArrow(sketch, "doc_id long, n_shingles long, set_key long, sketch binary")


def forest_neighbours(sets: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of sets that are neighbours in one of the sorted orders and agree in AGREE positions.

    The orders are cut into ranges. The ends of all ranges, a few rows each, are compared once
    more in a row, so neighbours also meet across ranges, however short these are.
    """
    step = SKETCH // ORDERS
    turns = [F.struct(F.lit(t).alias("turn"), F.expr(f"concat(substring(sketch, {t * step + 1}, {SKETCH}), substring(sketch, 1, {t * step}))").alias("key")) for t in range(ORDERS)]
    orders = sets.select("node", F.explode(F.array(*turns)).alias("x")).select("x.turn", "x.key", "node")
    orders = orders.repartitionByRange(task_count(sets.sparkSession), "turn", "key").sortWithinPartitions("turn", "key", "node")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, nodes = np.zeros((0, SKETCH), np.uint8), np.zeros(0, np.int64)
        end_keys, end_nodes = keys, nodes
        for batch in batches:
            new = np.concatenate([np.zeros(0, np.uint8), *text_bytes(batch.column("key"))]).reshape(-1, SKETCH)
            new_nodes = batch.column("node").to_numpy()
            keys, nodes = np.concatenate([keys[-NEIGHBOURS:], new]), np.concatenate([nodes[-NEIGHBOURS:], new_nodes])
            end_keys, end_nodes = np.concatenate([end_keys, new]), np.concatenate([end_nodes, new_nodes])
            if len(end_nodes) > 2 * NEIGHBOURS:
                ends = np.r_[:NEIGHBOURS, -NEIGHBOURS:0]
                end_keys, end_nodes = end_keys[ends], end_nodes[ends]
            found = []
            for gap in range(1, NEIGHBOURS + 1):
                near = np.flatnonzero((keys[gap:] == keys[:-gap]).sum(1) >= AGREE)
                found.append(np.stack([nodes[near], nodes[near + gap]], 1))
            pairs = np.unique(np.sort(np.concatenate(found), 1), axis=0)
            none = pa.nulls(len(pairs))
            yield pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1]), none.cast(pa.int64()), none.cast(pa.binary())], ["a", "b", "place", "key"])
        n = len(end_nodes)
        place = TaskContext.get().partitionId() * 2 * NEIGHBOURS + np.arange(n)
        yield pa.record_batch([pa.array(end_nodes), pa.nulls(n, pa.int64()), pa.array(place), pa.array([k.tobytes() for k in end_keys], pa.binary())], ["a", "b", "place", "key"])

    schema = "a long, b long, place long, key binary"
    found = stored(orders.mapInArrow(compare, schema), "range-neighbours")
    ends = found.where("place is not null").select("place", "key", F.col("a").alias("node")).repartition(1).sortWithinPartitions("place")
    return found.union(ends.mapInArrow(compare, schema)).where("place is null").select("a", "b").distinct()


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs of sets have at least ``percent`` of their union in common, by exact counts."""
    n = np.array([len(s) for s in sets])
    values, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), n)
    shared = uses[column] > 1
    row, column = row[shared], np.cumsum(uses > 1)[column[shared]] - 1
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [first, first + width])
        here = np.zeros((len(sets), width), np.float32)
        here[row[a:b], column[a:b] - first] = 1
        common += here @ here.T
    link = 100 * common >= percent * (n[:, None] + n[None, :] - common)
    np.fill_diagonal(link, True)
    return link


def smallest_reached(link: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id that each row reaches over ``link``."""
    low, before = ids.copy(), None
    while before is None or (low != before).any():
        before = low
        low = np.where(link, low[None, :], np.iinfo(np.int64).max).min(1)
    return low


def _grouped(frame: DataFrame, keys: list[str], check, schema: str) -> DataFrame:
    """Call ``check`` with the rows of each group (dicts of columns), read one after another from sorted partitions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        out: list[tuple] = []
        names = [x.split()[0] for x in schema.split(", ")]

        def flush(tables: list[pa.Table]) -> None:
            if tables:
                out.extend(check(pa.concat_tables(tables).combine_chunks()))

        last = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            key = np.stack([table.column(k).to_numpy() for k in keys], 1)
            cuts = np.flatnonzero((key[1:] != key[:-1]).any(1)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(key)]):
                if b > a:
                    if last is not None and tuple(key[a]) != last:
                        flush(held)
                        held = []
                    held.append(table.slice(a, b - a))
                    last = tuple(key[a])
            if len(out) > 10_000:
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*out)], names)
                out = []
        flush(held)
        if out:
            yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*out)], names)

    return frame.repartition(task_count(frame.sparkSession), *keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def exact_links(clusters: DataFrame, docs: DataFrame, run_words: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between sets of one cluster that are similar enough in full.

    ``clusters`` has ``node``, ``doc_id`` (a document with that set), ``n_shingles``, ``cluster``
    and ``degree``. The links connect the same sets as all similar pairs would, but a group of n
    gets about n links.
    """
    sizes = clusters.groupBy("cluster").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("runs"), F.max_by("node", F.struct("degree", "node")).alias("hub"))
    sizes = sizes.withColumn("blocks", F.ceil(F.greatest(F.col("n") / BLOCK_ROWS, F.col("runs") / BLOCK_RUNS)))
    members = clusters.join(sizes, "cluster").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    members = stored(members.join(docs, "doc_id").select("cluster", "blocks", "hub", "block", "node", "text"), "members")
    every_block = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    hubs = members.where("blocks > 1 and node = hub").withColumn("block", every_block)

    def links(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """The sets of a group of rows, once each, and which of them are linked."""
        sets = {}
        for node, raw in zip(group.column("node").to_pylist(), text_bytes(group.column("text").chunk(0))):
            runs = run_set(raw, run_words)
            if set_key(runs)[0] == node:  # an id may come with several texts
                sets[node] = runs
        return np.array(list(sets), np.int64), linked(list(sets.values()), percent)

    def within(group: pa.Table) -> list[tuple]:
        nodes, link = links(group)
        covered = np.ones(len(nodes), bool)
        if group.column("blocks")[0].as_py() > 1:
            covered = link[:, nodes == group.column("hub")[0].as_py()].any(1)
        return list(zip(nodes.tolist(), smallest_reached(link, nodes).tolist(), covered.astype(int).tolist()))

    def across(group: pa.Table) -> list[tuple]:
        nodes, link = links(group)
        return list(zip(nodes.tolist(), smallest_reached(link, nodes).tolist()))

    inside = stored(_grouped(members.union(hubs), ["cluster", "block"], within, "a long, b long, covered long"), "inside")
    large = members.where("blocks > 1")
    left = large.join(inside.where("covered = 0").select(F.col("a").alias("node")).distinct(), "node").withColumn("other", every_block)
    right = large.withColumnRenamed("block", "other").join(left.select("cluster", "block", "other").distinct(), ["cluster", "other"])
    columns = ["cluster", "block", "other", "node", "text"]
    between = _grouped(left.select(columns).union(right.select(columns)), ["cluster", "block", "other"], across, "a long, b long")
    return inside.select("a", "b").union(between)


def near_duplicates(docs: DataFrame, run_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``run_words``-word runs share ``percent`` of their union.

    Returns ``doc_id``, ``n_shingles`` (size of the set), ``component_id`` (smallest id
    reachable over links) and ``kept`` (true for that id), one row per input row. Null
    and wordless texts have an empty set and stay alone. A text shorter than a run counts
    as one run. Rows without an id neither link nor go: their group is null and they are
    kept. Rows that repeat an id are one document, linked through any of their texts.
    """
    docs = texts_only(docs)
    sketched = stored(sketches(docs, run_words), "sketches")
    with_words = sketched.where("n_shingles > 0 and doc_id is not null")
    sets = stored(with_words.groupBy(F.col("set_key").alias("node"), "n_shingles", "sketch").agg(F.min("doc_id").alias("doc_id")), "sets")
    near = stored(forest_neighbours(sets), "neighbours")
    degree = near.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("degree"))
    clusters = sets.drop("sketch").join(degree, "node").join(connected_components(near), "node", "left").withColumn("cluster", F.coalesce("component", "node"))
    same_id = with_words.groupBy("doc_id").agg(F.min("set_key").alias("a"), F.max("set_key").alias("z")).where("a <> z")
    same_id = with_words.join(same_id, "doc_id").select("a", F.col("set_key").alias("b"))
    groups = connected_components(exact_links(clusters, docs, run_words, percent).union(same_id))
    groups = stored(sets.join(groups, "node", "left").select("node", "doc_id", F.coalesce("component", "node").alias("root")), "groups")
    smallest = groups.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    groups = groups.join(smallest, "root").select(F.col("node").alias("set_key"), "component_id")
    found = sketched.join(groups, "set_key", "left").withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, run_words: int = 5, percent: int = 80) -> DataFrame:
    """One row of ``docs`` per near-duplicate group, the one with the smallest id, with all its columns.

    Repeated rows of that id go too. Rows without an id stay.
    """
    gone = near_duplicates(docs, run_words, percent).where("not kept").select("doc_id")
    return docs.where("doc_id is not null").join(gone, "doc_id", "left_anti").dropDuplicates(["doc_id"]).select(docs.columns).union(docs.where("doc_id is null"))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all ``documents`` at 80 % shared two-word runs."""
    return near_duplicates(read_table(spark, folder, "documents"), run_words=2)
