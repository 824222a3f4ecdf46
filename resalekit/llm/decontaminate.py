"""Finding benchmark questions in documents, also when their numbers and names were changed.

Numbers, units and names become typed placeholders. Windows of these template words are
joined by hash between documents and benchmark items. A document holds an item if enough of
the item's windows occur in it and the placeholders were filled consistently: what stood in
one slot of the question always became the same value.

A capitalised word that opens a sentence may be a name or not, so windows around it are cut
both ways: with a placeholder, and with the word itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resalekit.llm.common import read_table, stored, text_bytes, texts_only
from resalekit.llm.words import run_hashes, word_hashes, word_spans

WINDOW = 5
#: Size of the bitmap of benchmark windows that goes to every task: 8 MB, however many there are.
BITS = 1 << 26
UNITS = "% cm m mm km g kg mg t l ml s sec min h hours minutes seconds days weeks months years euros dollars pounds cents miles feet inches degrees percent eur usd".split()


def _flags(characters: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(characters)] = True
    return out


_DIGIT, _CAPITAL, _STOP = _flags(b"0123456789"), _flags(bytes(range(65, 91))), _flags(b".!?:;\n")
_EDGE = _flags(b"""!"'()*,-./:;<=>?[]_`{|}~""")
_UNIT_HASHES = np.array([word_hashes(np.frombuffer(u.encode(), np.uint8))[0] for u in UNITS])
_NUMBER, _UNIT, _NAME = np.uint64(1), np.uint64(2), np.uint64(3)


def template(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per word its template hash, the hash of what a placeholder stands for (0 for plain words), and whether it is a name that opens a sentence."""
    starts, ends = word_spans(raw)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, bool)
    opens = np.concatenate([[True], _STOP[raw[ends[:-1] - 1]] | (raw[starts[1:] - 1] == 10)])  # a sentence may start here
    left, right = starts.copy(), ends.copy()
    while (cut := (left < right - 1) & _EDGE[raw[left]]).any():
        left += cut
    while (cut := (left < right - 1) & _EDGE[raw[right - 1]]).any():
        right -= cut
    value = word_hashes(raw, spans=(left, right))
    digits = np.concatenate([[0], np.cumsum(_DIGIT[raw])])
    number = digits[right] > digits[left]
    unit = np.concatenate([[False], number[:-1]]) & np.isin(value, _UNIT_HASHES)
    name = _CAPITAL[raw[left]] & ~number & ~unit
    kind = np.select([number, unit, name], [_NUMBER, _UNIT, _NAME], np.uint64(0))
    return np.where(kind > 0, kind, value), np.where(kind > 0, value, np.uint64(0)), name & opens


def _windows(words: np.ndarray, values: np.ndarray, is_plain: np.ndarray) -> np.ndarray:
    """A hash per window of template ``words``; where none of them is plain, of what the placeholders stand for."""
    windows = run_hashes(words, WINDOW)
    plain_before = np.concatenate([[0], np.cumsum(is_plain)])
    bare = plain_before[WINDOW:] == plain_before[:-WINDOW] if len(words) >= WINDOW else np.ones(len(windows), bool)
    return np.where(bare, run_hashes(np.where(values > 0, values, words), WINDOW), windows) if bare.any() else windows


def template_windows(texts: DataFrame, wanted: np.ndarray | None = None) -> DataFrame:
    """``id``, ``at`` (first word), ``window`` (hash), ``slots`` (what its placeholders hold) and ``named`` for each window.

    A place has a second window if a capitalised word in it opens a sentence: there it is a
    plain word. ``named`` is the hash with placeholders for such words, the same for both.
    Windows of placeholders alone say nothing about a question: they are hashed with the numbers
    and names themselves. A text under WINDOW words is one such window as a whole.
    ``texts`` has ``id`` and ``text``. With ``wanted``, a bitmap of window hashes, other windows
    are left out.
    """
    bits = texts.sparkSession.sparkContext.broadcast(wanted)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, raw in zip(batch.column("id"), text_bytes(batch.column("text"))):
                words, values, openers = template(raw)
                if not len(words):
                    continue
                named = _windows(words, values, values == 0)
                plain = _windows(np.where(openers, values, words), values, (values == 0) | openers)
                if len(words) < WINDOW:
                    values, openers = (np.pad(x, (0, WINDOW - len(words))) for x in (values, openers))
                for windows, held, at in ((named, values, np.arange(len(named))), (plain, np.where(openers, np.uint64(0), values), np.flatnonzero(plain != named))):
                    if bits.value is not None:
                        place = windows[at] & np.uint64(BITS - 1)
                        at = at[(bits.value[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)]
                    if len(at):
                        slots = held[at[:, None] + np.arange(WINDOW)].view(np.int64)
                        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1) * WINDOW, pa.int32()), pa.array(slots.ravel()))
                        yield pa.record_batch([pa.array([key.as_py()] * len(at), pa.int64()), pa.array(at), pa.array(windows[at].view(np.int64)), lists, pa.array(named[at].view(np.int64))], ["id", "at", "window", "slots", "named"])

    return texts.mapInArrow(cut, "id long, at long, window long, slots array<long>, named long")


def _bitmap(windows: DataFrame) -> np.ndarray:
    """Which window hashes occur, by their low bits; at most BITS / 8 bytes reach the driver."""
    place = windows.select((F.col("window").bitwiseAND(F.lit(BITS - 1)) + 1).alias("p"))
    parts = place.groupBy(F.bitmap_bucket_number("p").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("p")).alias("bits"))
    out = np.zeros(BITS // 8, np.uint8)
    for bucket, bits in parts.collect():  # buckets count from 1 and hold 4096 bytes
        out[(bucket - 1) * 4096 : bucket * 4096] = np.frombuffer(bits, np.uint8)
    return out


def contaminated(docs: DataFrame, benchmark: DataFrame, least: float = 0.8) -> DataFrame:
    """The pairs of documents and benchmark items they hold: ``doc_id``, ``item_id``, ``covered``.

    ``covered`` is the share of the item's distinct windows found in the document, at least
    ``least``. Items without plain words count only with their own numbers and names. Items under
    WINDOW words cannot be told from ordinary text, and are found where they are the whole document.
    Null texts, and rows without an id, give no pairs. Repeated rows count once.
    """
    docs = texts_only(docs).where("doc_id is not null").withColumnRenamed("doc_id", "id")
    items = template_windows(texts_only(benchmark, "item_id").where("doc_id is not null").withColumnRenamed("doc_id", "id"))
    items = items.select(F.col("id").alias("item_id"), F.col("at").alias("item_at"), "window", F.col("slots").alias("asked"), "named")
    sizes = items.groupBy("item_id").agg(F.countDistinct("named").alias("n_windows"))
    hits = template_windows(docs, _bitmap(items)).drop("named").join(items, "window").withColumn("shift", F.col("at") - F.col("item_at"))
    hits = stored(hits, "template-hits")  # read twice below; the texts are cut into windows once
    place = ["id", "item_id", "shift"]
    filled = hits.select(*place, F.explode(F.arrays_zip("asked", "slots")).alias("x")).where("x.asked <> 0")
    filled = filled.groupBy(*place, "x.asked").agg(F.min("x.slots").alias("low"), F.max("x.slots").alias("high"))
    mixed = filled.groupBy(*place).agg(F.avg((F.col("low") != F.col("high")).cast("int")).alias("mixed")).where(F.col("mixed") > 1 - least).select(*place)
    found = hits.join(mixed, place, "left_anti").groupBy("id", "item_id").agg(F.countDistinct("named").alias("n"))
    found = found.join(sizes, "item_id").withColumn("covered", F.col("n") / F.col("n_windows"))
    return found.where(F.col("covered") >= least).select(F.col("id").alias("doc_id"), "item_id", "covered")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, least: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns."""
    return docs.join(contaminated(docs, benchmark, least).select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def contaminated_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ``benchmark`` items that ``documents`` hold."""
    return contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
