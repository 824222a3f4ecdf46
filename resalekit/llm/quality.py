"""Quality rules: text statistics, and how much a text reads like trusted text.

Byte n-grams hash into a fixed number of buckets. Two multinomials over the buckets, one of
trusted documents and one of the whole corpus, give each n-gram the logarithm of how much
more likely it is in trusted text; the mean over a text's n-grams is its score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resalekit.llm.common import read_table, stored, text_bytes, texts_only
from resalekit.llm.words import run_hashes, word_hashes, word_spans

BUCKETS = 1 << 16
#: Texts that score below this read unlike trusted text.
LEAST_SCORE = -0.25
#: Counts added to both sides, so that rare n-grams say little.
PRIOR = 5.0
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_STRIDE = 1 << 22


def _buckets(raw: np.ndarray) -> np.ndarray:
    wide = raw.astype(np.uint32)
    run = wide[:-3] | wide[1:-2] << 8 | wide[2:-1] << 16 | wide[3:] << 24
    return (run * np.uint32(2654435761)) >> np.uint32(16)


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all texts of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for raw in text_bytes(batch.column("text")):
                for a in range(0, max(0, len(raw) - 3), _STRIDE):
                    found = _buckets(raw[a : a + _STRIDE + 3])
                    if len(found) > BUCKETS:
                        total += np.bincount(found, minlength=BUCKETS)
                    else:
                        np.add.at(total, found, 1)
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen), pa.array(total[seen])], ["bucket", "times"])

    out = np.zeros(BUCKETS)
    for row in docs.select("text").mapInArrow(count, "bucket long, times long").groupBy("bucket").agg(F.sum("times").alias("times")).collect():  # at most BUCKETS rows
        out[row.bucket] = row.times
    return out


def likely_rows(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` with an id in ``ids``, and few others, found where they are read.

    A bitmap of hashed ids is broadcast; it has a fixed size of at most 2^20 words.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(64 << 20))
    word, bit = F.shiftright(slot, 6), F.expr("shiftleft(1L, cast(pmod(xxhash64(doc_id), 64) as int))")
    bitmap = ids.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    marked = docs.withColumns({"word": word, "bit": bit}).join(F.broadcast(bitmap), "word")
    return marked.where(F.col("bits").bitwiseAND(F.col("bit")) != 0).select(docs.columns)


def trusted_counts(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """The bucket counts of the rows of ``docs`` whose id is in ``trusted``.

    Likely rows are counted in place, and those that only seemed to belong there are taken off again.
    So no texts move between machines but those few.
    """
    ids = trusted.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    likely = likely_rows(docs, ids)
    wrong = stored(likely.select("doc_id").join(ids, "doc_id", "left_anti").distinct(), "not-trusted")
    return bucket_counts(likely) - bucket_counts(likely_rows(docs, wrong).join(wrong, "doc_id"))


def trusted_weights(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """The log-likelihood ratio of each bucket between ``trusted`` documents and all of ``docs``.

    ``trusted`` has a column ``doc_id``. Every document is counted; the result has a fixed size.
    """
    every, good = bucket_counts(docs), trusted_counts(docs, trusted)
    expected = every * (good.sum() / max(1.0, every.sum()))
    return np.log((good + PRIOR) / (expected + PRIOR))


def text_statistics(raw: np.ndarray) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines, and words in repeated 5-word windows."""
    spans = word_spans(raw)
    n = len(spans[0])
    characters = int(np.count_nonzero((raw & 0xC0) != 0x80)) - (len(raw) - int((spans[1] - spans[0]).sum()))
    lines = [line for line in raw.tobytes().split(b"\n") if line and not line.isspace()]
    repeated = 0
    if n > 5:
        windows = run_hashes(word_hashes(raw, fold_case=False, spans=spans), 5)
        _, place, times = np.unique(windows, return_inverse=True, return_counts=True)
        first = np.flatnonzero(times[place] > 1)
        edges = np.zeros(n + 1, np.int64)
        np.add.at(edges, first, 1)
        np.add.at(edges, first + 5, -1)
        repeated = int(np.count_nonzero(np.cumsum(edges) > 0))
    return n, characters, int(np.count_nonzero(_SYMBOL[raw])), len(lines) - len(set(lines)), repeated


def judge_quality(docs: DataFrame, trusted: DataFrame, least: float = LEAST_SCORE) -> DataFrame:
    """Statistics, score and verdict for every whole text.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (under 10 words, or over a fifth of them in repeated
    windows), ``kept`` and ``score``, one row per input row. Null texts count as empty, score 0
    and fail. Without trusted documents all scores are 0.
    """
    docs = texts_only(docs)
    weights = docs.sparkSession.sparkContext.broadcast(trusted_weights(docs, trusted))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for raw in text_bytes(batch.column("text")):
                total = sum(float(weights.value[_buckets(raw[a : a + _STRIDE + 3])].sum()) for a in range(0, max(0, len(raw) - 3), _STRIDE))
                score = total / max(1, len(raw) - 3)
                n, *rest, repeated = text_statistics(raw)
                failed = n < 10 or 100 * repeated > 20 * n
                rows.append((n, *rest, repeated, failed, not failed and score >= least, score))
            columns = list(zip(*rows)) or [()] * 8
            kinds = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.float64()]
            names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score"]
            yield pa.record_batch([batch.column("doc_id"), *map(pa.array, columns, kinds)], names)

    return docs.mapInArrow(judge, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, score double")


def judge_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all ``documents``, with those that ``labels`` call good as trusted text."""
    return judge_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels").where("quality = 1"))
