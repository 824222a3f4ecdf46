"""Toxicity scores from boosted trees over a few dense features of each text.

A lexicon is learned first: words, and beginnings of words, that labelled toxic texts use far
more often than others. Features are how many and how dense its hits are, how near they
stand to words like "you", and rates of capitals, punctuation and disguised spelling. An isotonic fit
turns the trees' output into probabilities. The lexicon, the trees and the calibration learn from
separate labelled rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import functions as M
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from resalekit.llm.common import read_table, stored, text_bytes, texts_only
from resalekit.llm.words import word_hashes, word_spans

#: At most so many labelled rows are learned from, the first by a hash of their ids.
SAMPLE = 40_000
LEXICON = 4_000
#: Lengths in bytes of the word beginnings that may enter the lexicon; 0 is the whole word.
BEGINNINGS = (0, 4, 5, 6)
SECOND_PERSON = "you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos usted ustedes tú ti tus vosotros".split()
FEATURES = ["length", "hits", "density", "strongest", "top_three", "near_you", "capitals", "shouted", "exclamations", "punctuation", "disguised", "stretched"]


def _flags(characters: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(characters)] = True
    return out


_CAPITAL, _LETTER, _DIGIT = _flags(bytes(range(65, 91))), _flags(bytes([*range(65, 91), *range(97, 123), *range(128, 256)])), _flags(b"0123456789")
_PUNCTUATION = _flags(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")
_YOU = np.array([word_hashes(np.frombuffer(w.encode(), np.uint8))[0] for w in SECOND_PERSON])


def word_terms(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word without outer punctuation, and per word a hash for each of BEGINNINGS."""
    left, right = (edge.copy() for edge in word_spans(raw))
    while (cut := (left < right - 1) & _PUNCTUATION[raw[np.minimum(left, len(raw) - 1)]]).any():
        left += cut
    while (cut := (left < right - 1) & _PUNCTUATION[raw[right - 1]]).any():
        right -= cut
    terms = np.zeros((len(left), len(BEGINNINGS)), np.uint64)
    for i, size in enumerate(BEGINNINGS):
        ends = np.minimum(right, left + size) if size else right
        terms[:, i] = (word_hashes(raw, spans=(left, ends)) ^ np.uint64(i)) * (right - left >= size)
    return left, right, terms


def features(raw: np.ndarray, lexicon: np.ndarray, weights: np.ndarray) -> list[float]:
    """The FEATURES of a text. ``lexicon`` holds sorted term hashes, ``weights`` their log-odds."""
    left, right, terms = word_terms(raw)
    n = len(left)
    if not n:
        return [0.0] * len(FEATURES)
    weight = np.zeros(n)
    if len(lexicon):
        place = np.minimum(np.searchsorted(lexicon, terms), len(lexicon) - 1)
        weight = np.where(lexicon[place] == terms, weights[place], 0).max(1)
    hit = weight > 0
    you = np.concatenate([[0], np.cumsum(np.isin(terms[:, 0], _YOU))])
    at = np.flatnonzero(hit)
    near = you[np.minimum(at + 6, n)] > you[np.maximum(at - 5, 0)]
    letters, capitals = _LETTER[raw], _CAPITAL[raw]
    count = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[np.stack([left, right])], axis=0)[0]
    word_letters = count(letters)
    mixed = (word_letters > 1) & (count(_DIGIT[raw] | _PUNCTUATION[raw]) > 0)
    same = np.count_nonzero((raw[2:] == raw[1:-1]) & (raw[1:-1] == raw[:-2]) & letters[2:])
    strong = np.sort(weight)[::-1]
    return [
        float(np.log1p(n)), float(hit.sum()), 100 * hit.sum() / n, float(strong[0]), float(strong[:3].sum()), float(near.sum()),
        capitals.sum() / max(1, letters.sum()), np.mean((count(capitals) == word_letters) & (word_letters > 2)),
        np.count_nonzero(raw == 33) / n, np.count_nonzero(_PUNCTUATION[raw]) / n, mixed.mean(), same / n,
    ]


def learn_lexicon(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The LEXICON terms with the highest log-odds of toxic texts, with these, sorted by hash.

    ``labelled`` has ``text`` and ``toxic``. A term counts once a text and needs five texts.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(word_terms(raw)[2]) for raw in text_bytes(batch.column("text"))]
            terms, place = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_inverse=True)
            toxic = np.repeat(batch.column("toxic").to_numpy(), [len(x) for x in found])
            yield pa.record_batch([pa.array(terms.view(np.int64)), pa.array(np.bincount(place, minlength=len(terms))), pa.array(np.bincount(place, toxic, len(terms)).astype(np.int64))], ["term", "n", "bad"])

    total, bad = labelled.agg(F.count("*"), F.sum("toxic")).first()
    rate = (bad or 0) / max(1, total)
    terms = labelled.select("text", "toxic").mapInArrow(count, "term long, n long, bad long").where("term <> 0").groupBy("term").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    share = (F.col("bad") + 2 * rate) / (F.col("n") + 2)
    odds = F.log(share / (1 - share)) - F.log(F.lit(max(rate, 1e-6) / max(1 - rate, 1e-6)))
    best = terms.where("n >= 5").withColumn("odds", odds).where("odds > 1.5").orderBy(F.desc(F.col("odds") * F.sqrt("bad")), "term").limit(LEXICON).collect()
    best = sorted((np.int64(row.term).view(np.uint64), row.odds) for row in best)
    return np.array([t for t, _ in best], np.uint64), np.array([w for _, w in best], float)


def with_features(docs: DataFrame, lexicon: np.ndarray, weights: np.ndarray, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` and the text's features as the vector ``features``."""
    known = docs.sparkSession.sparkContext.broadcast((lexicon, weights))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([features(raw, *known.value) for raw in text_bytes(batch.column("text"))], float).reshape(-1, len(FEATURES))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1) * len(FEATURES), pa.int32()), pa.array(found.ravel()))
            yield pa.record_batch([*(batch.column(c) for c in keep), lists], [*keep, "x"])

    schema = T.StructType([*(docs.schema[c] for c in keep), T.StructField("x", T.ArrayType(T.DoubleType()))])
    measured = docs.select(*keep, "text").mapInArrow(measure, schema)
    return measured.select(*keep, M.array_to_vector("x").alias("features"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of all learning: a fifth of the ids, by CRC-32."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learn_scorer(docs: DataFrame, labels: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Learn from ``labels`` (``doc_id``, ``toxic``) of ``docs`` that are not held out.

    The result takes a table with ``row`` and ``text`` and gives ``row`` and ``score``. With too few
    labels of one kind every score is the labels' mean; without labels, 0.
    """
    usable = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null and toxic is not null")
    usable = usable.where(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(20))
    sample = stored(texts_only(docs).join(F.broadcast(chosen), "doc_id").withColumn("part", part), "labelled")
    lexicon, weights = learn_lexicon(sample.where("part < 10"))
    rows = stored(with_features(sample.where("part >= 10").withColumn("label", F.col("toxic").cast("double")), lexicon, weights, ["part", "label"]), "features")
    kinds = {(late, label): n for late, label, n in rows.groupBy((F.col("part") >= 17).alias("late"), "label").count().collect()}
    if min(kinds.get((late, label), 0) for late in (False, True) for label in (0.0, 1.0)) == 0:
        mean = float(sample.agg(F.avg("toxic")).first()[0] or 0)
        return lambda table: table.select("row", F.lit(mean).alias("score"))
    trees = GBTClassifier(maxDepth=4, maxIter=30, stepSize=0.2, minInstancesPerNode=5, subsamplingRate=0.8, seed=5)
    trees = trees.fit(rows.where("part < 17").coalesce(4)).setPredictionCol("").setRawPredictionCol("")
    raw = M.vector_to_array("probability")[1].alias("raw")
    calibrated = IsotonicRegression(featuresCol="raw").fit(trees.transform(rows.where("part >= 17")).select("label", raw))
    score = 0.98 * F.col("prediction") + 0.02 * F.col("raw")  # the trees' own output orders equal probabilities

    def scorer(table: DataFrame) -> DataFrame:
        measured = trees.transform(with_features(table, lexicon, weights, ["row"])).select("row", raw)
        return calibrated.transform(measured).select("row", F.least(F.greatest(score, F.lit(0.0)), F.lit(1.0)).alias("score"))

    return scorer


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every whole text: ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on).

    One row per input row. Null and empty texts are scored as texts without words.
    """
    scored = learn_scorer(docs, labels)(texts_only(docs).select(F.col("doc_id").alias("row"), "text"))
    scored = scored.select(F.col("row").alias("doc_id"), held_out(F.col("row")).alias("held_out"), "score")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def remove_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score below 0.5, with all their columns."""
    rows = docs.select(F.struct("*").alias("row"), F.col("text").cast("string").alias("text"))
    return learn_scorer(docs, labels)(rows).where("score < 0.5").select("row.*")


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all ``documents``, learned from ``labels``."""
    return toxicity_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
