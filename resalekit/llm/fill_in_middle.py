"""Fill-in-the-middle training texts: a text is cut in three, and its middle moves to the end.

All texts of a batch are moved together. Difference arrays hold where the distance between a
byte's old and new place changes; their running sum is the distance of every byte, and one
scatter builds all outputs. Restoring finds the markers and gathers the bytes back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resalekit.llm.common import read_table, text_bytes

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
_MARK = len(PREFIX)
#: Bytes that are moved at a time; longer texts pass in several steps.
_WINDOW = 1 << 20
#: Bytes of the texts that one output batch is made of; a longer text is a batch of its own.
_BATCH = 1 << 24
FIELDS = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


def _moved(n: int, starts: np.ndarray, targets: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """For windows of ``n`` bytes: the window, and the new place of each byte in it.

    The bytes from each of the ascending ``starts`` on go to the matching target and the places after it.
    """
    change = np.diff(targets - starts, prepend=0)
    distance = 0
    for a in range(0, n, _WINDOW):
        b = min(n, a + _WINDOW)
        steps = np.zeros(b - a, np.int64)
        i, j = np.searchsorted(starts, [a, b])
        np.add.at(steps, starts[i:j] - a, change[i:j])
        steps[0] += distance
        distances = np.cumsum(steps)
        distance = distances[-1]
        yield slice(a, b), distances + np.arange(a, b)


def _characters(raw: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """For windows of the bytes: the first byte, the characters before it, and where characters start behind it."""
    before = 0
    for a in range(0, len(raw), _WINDOW):
        first = np.flatnonzero((raw[a : a + _WINDOW] & 0xC0) != 0x80)
        yield a, before, first
        before += len(first)


def characters_before(raw: np.ndarray, places: np.ndarray) -> np.ndarray:
    """How many characters start before each of the ascending byte ``places``."""
    out, total = np.zeros(len(places), np.int64), 0
    for a, before, first in _characters(raw):
        i, j = np.searchsorted(places, [a, a + _WINDOW])
        out[i:j] = before + np.searchsorted(first, places[i:j] - a)
        total = before + len(first)
    out[np.searchsorted(places, len(raw)) :] = total
    return out


def character_starts(raw: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """The byte at which each character of the ascending ``numbers`` starts; the end for one beyond the last."""
    out = np.full(len(numbers), len(raw), np.int64)
    for a, before, first in _characters(raw):
        i, j = np.searchsorted(numbers, [before, before + len(first)])
        out[i:j] = a + first[numbers[i:j] - before]
    return out


def _draws(doc_id: int | None, seed: int) -> list[int]:
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


def _parts(batch: pa.RecordBatch, name: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of a batch of limited size, with all bytes of the texts in ``name`` and the bounds of each text in them."""
    texts = text_bytes(batch.column(name))
    edges = np.cumsum([0, *map(len, texts)])
    a = 0
    while a < len(batch):
        b = max(a + 1, int(np.searchsorted(edges, edges[a] + _BATCH, side="right")) - 1)
        yield batch.slice(a, b - a), np.concatenate(texts[a:b]), edges[a : b + 1] - edges[a]
        a = b


def _strings(raw: np.ndarray, edges: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(raw)).cast(pa.string())


def _rearrange(part: pa.RecordBatch, raw: np.ndarray, edges: np.ndarray, plain_share: float, suffix_first: float, seed: int) -> pa.RecordBatch:
    places = characters_before(raw, edges)
    n = np.diff(places)
    h = np.array([_draws(i, seed) for i in part.column("doc_id").to_pylist()], np.int64).reshape(-1, 4)
    marked = [pc.fill_null(pc.match_substring(part.column("text"), mark.decode()), False).to_numpy(zero_copy_only=False) for mark in (PREFIX, SUFFIX, MIDDLE)]
    plain = (n == 0) | np.any(marked, axis=0) | (h[:, 2] % 100 >= 100 - round(100 * plain_share))
    spm = ~plain & (h[:, 3] % 100 < round(100 * suffix_first))
    cuts = np.sort(h[:, :2] % (n[:, None] + 1), axis=1)
    cuts[plain] = 0
    one, two = character_starts(raw, (places[:-1, None] + cuts).ravel()).reshape(-1, 2).T
    begin, end = edges[:-1], edges[1:]
    grown = np.concatenate([[0], np.cumsum(np.where(plain, 0, 3 * _MARK))])
    new = edges + grown
    tail = end - two
    to_prefix = new[:-1] + np.where(plain, 0, _MARK) + np.where(spm, _MARK + tail, 0)
    to_suffix = np.where(spm, new[:-1] + _MARK, to_prefix + (one - begin) + _MARK)
    to_middle = new[1:] - (two - one)
    to_suffix, to_middle = np.where(plain, to_prefix, to_suffix), np.where(plain, to_prefix, to_middle)
    starts = np.stack([begin, one, two], axis=1)
    targets = np.stack([to_prefix, to_middle, to_suffix], axis=1)
    sizes = np.stack([one - begin, two - one, tail], axis=1)
    out = np.empty(new[-1], np.uint8)
    for window, to in _moved(len(raw), starts[sizes > 0], targets[sizes > 0]):
        out[to] = raw[window]
    for mark, places_of in ((PREFIX, to_prefix), (SUFFIX, to_suffix), (MIDDLE, to_middle)):
        at = places_of[~plain] - _MARK
        out[at[:, None] + np.arange(_MARK)] = np.frombuffer(mark, np.uint8)
    form = pa.array(np.where(plain, "plain", np.where(spm, "spm", "psm")), pa.string())
    chars = [pa.array(x, pa.int64(), mask=plain) for x in (cuts[:, 0], cuts[:, 1] - cuts[:, 0])]
    return pa.record_batch([part.column("doc_id"), pa.array(n), form, *chars, _strings(out, new)], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def fill_in_middle(docs: DataFrame, plain_share: float = 0.1, suffix_first: float = 0.2, seed: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each text with its middle at the end, behind the markers ``<P>``, ``<S>`` and ``<M>``.

    Two cuts are drawn from a hash of ``seed`` and the id. Returns ``doc_id``, ``n`` (characters),
    ``form``, ``prefix_chars``, ``middle_chars`` and ``output``, one row per input row. Form psm has
    prefix, suffix, middle; spm (a share of ``suffix_first``) has the suffix first. A share of
    ``plain_share``, empty texts and texts that hold a marker stay plain, with null lengths. Null
    texts count as empty, and null ids are hashed as empty.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, raw, edges in _parts(batch, "text"):
                yield _rearrange(part, raw, edges, plain_share, suffix_first, seed)

    return docs.mapInArrow(run, FIELDS)


def _restored(raw: np.ndarray, edges: np.ndarray, form: np.ndarray) -> pa.Array:
    """The texts that outputs of the given forms were made from."""
    begin, end = edges[:-1], edges[1:]
    cut = form != "plain"
    marks = {}
    view = raw.tobytes()
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marks[mark] = np.array([view.find(mark, a, b) if c else a for a, b, c in zip(begin.tolist(), end.tolist(), cut.tolist())], np.int64).reshape(-1)
    p, s, m = (marks[x] + np.where(cut, _MARK, 0) for x in (PREFIX, SUFFIX, MIDDLE))
    spm = form == "spm"
    p_end = np.where(cut, np.where(spm, m, s) - _MARK, end)
    s_end = np.where(cut, np.where(spm, p, m) - _MARK, s)
    m = np.where(cut, m, end)
    sizes = np.stack([p_end - p, end - m, s_end - s], axis=1)
    starts = np.cumsum(np.concatenate([[0], sizes.ravel()]))
    keep = sizes.ravel() > 0
    text = np.empty(starts[-1], np.uint8)
    for window, source in _moved(len(text), starts[:-1][keep], np.stack([p, m, s], axis=1).ravel()[keep]):
        text[window] = raw[source]
    return _strings(text, starts[::3])


def restore(rearranged: DataFrame) -> DataFrame:
    """``rearranged`` with the column ``restored``: the text rebuilt from ``output`` and ``form`` alone."""
    rearranged = rearranged.drop("restored")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, raw, edges in _parts(batch, "output"):
                form = part.column("form").to_numpy(zero_copy_only=False)
                yield pa.record_batch([*part.columns, _restored(raw, edges, form)], [*part.schema.names, "restored"])

    return rearranged.mapInArrow(run, f"{', '.join(f'`{name}` {kind}' for name, kind in rearranged.dtypes)}, restored string")


def fill_in_middle_job(spark: SparkSession, folder: str) -> DataFrame:
    """How each of the ``documents`` is rearranged, with digests of the output and of the text restored from it."""
    found = restore(fill_in_middle(read_table(spark, folder, "documents")))
    digests = [F.sha2(F.col(name).cast("binary"), 256).alias(f"{name}_sha256") for name in ("output", "restored")]
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
