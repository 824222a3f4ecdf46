"""Exact token counts of texts and of every prefix of them."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from resalekit.llm.bpe import PrefixEncoder
from resalekit.llm.byte_text import byte_characters, chunks, text_groups
from resalekit.llm.common import read_table, text_bytes, texts_only

#: How byte-level tokenizers of this family cut text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class PrefixCounter:
    """Token counts under a byte-level BPE tokenizer file, kept per distinct word."""

    def __init__(self, path: str, remembered: int = 800_000):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        shown = str.maketrans(byte_characters())
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        order = {(a.translate(shown), b.translate(shown)): i for i, (a, b) in enumerate(merges)}
        self.special = tuple(t["content"] for t in spec["added_tokens"])
        self.encoder = PrefixEncoder([a + b for a, b in order], lambda a, b: order.get((a, b)))
        self.cut = regex.compile(PATTERN)
        self.remembered = remembered
        self.counts: dict[str, int] = dict.fromkeys(self.special, 1)

    def _learn(self, new: set[str]) -> None:
        if len(self.counts) + len(new) > self.remembered:
            self.counts = dict.fromkeys(self.special, 1)
        parts = {chunk: [p.encode().decode("latin-1") for p in self.cut.findall(chunk)] for chunk in new}
        size = {word: count[-1] for word, _, count in self.encoder.walk(p for ps in parts.values() for p in ps)}
        self.counts.update({chunk: sum(map(size.__getitem__, ps)) for chunk, ps in parts.items()})

    def chunk_counts(self, texts: list[str]) -> Iterator[tuple[list[str], np.ndarray]]:
        """For each text, its independent chunks and the tokens up to the end of each."""
        cuts = [chunks(text, self.special) for text in texts]
        if new := set().union(*cuts).difference(self.counts):
            self._learn(new)
        for i, cut in enumerate(cuts):
            try:
                found = list(map(self.counts.__getitem__, cut))
            except KeyError:  # forgotten to make room
                self._learn(set().union(*cuts[i:]).difference(self.counts))
                found = list(map(self.counts.__getitem__, cut))
            yield cut, np.cumsum(found, dtype=np.int64)

    def inside(self, chunk: str) -> np.ndarray:
        """Tokens of every byte prefix of one chunk, from the empty one on."""
        if chunk in self.special:
            raise ValueError("a special token has no prefixes of its own")
        total, out = 0, [np.zeros(1, np.int64)]
        for part in self.cut.findall(chunk):
            _, _, count = next(self.encoder.walk([part.encode().decode("latin-1")]))
            out.append(np.array(count[1:]) + total)
            total += count[-1]
        return np.concatenate(out)

    def longest_prefix(self, text: str, limit: int) -> int:
        """Bytes of the longest prefix of whole characters with at most ``limit`` tokens."""
        cut, ends = next(self.chunk_counts([text]))
        return self._fitting(cut, ends, limit)

    def _fitting(self, cut: list[str], ends: np.ndarray, limit: int) -> int:
        if not len(ends) or ends[-1] <= limit:
            return sum(len(c.encode()) for c in cut)
        k = int(np.searchsorted(ends, limit, side="right"))
        before = int(ends[k - 1]) if k else 0
        size = len("".join(cut[:k]).encode())
        if cut[k] in self.special:
            return size
        raw = cut[k].encode()
        inside = self.inside(cut[k]) + before
        return size + max(i for i in range(len(raw)) if inside[i] <= limit and raw[i] & 0xC0 != 0x80)


@lru_cache(maxsize=1)
def prefix_counter(path: str) -> PrefixCounter:
    """One counter per worker process, which keeps the words it has learned from task to task."""
    return PrefixCounter(path)


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """Token counts of whole texts, and where to cut each text to stay within ``limit``.

    Returns ``doc_id``, ``n_bytes``, ``n_tokens``, ``over_limit`` and ``fitting_bytes``: the
    length of the longest prefix of whole characters that has at most ``limit`` tokens. A null
    text counts as empty; each input row gives one row, rows without an id too.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = prefix_counter(tokenizer)
        for batch in batches:
            rows, sizes = [], iter(map(len, text_bytes(batch.column("text"))))
            for texts in text_groups(text or "" for text in batch.column("text").to_pylist()):
                for (cut, ends), size in zip(counter.chunk_counts(texts), sizes):
                    total = int(ends[-1]) if len(ends) else 0
                    rows.append((size, total, total > limit, counter._fitting(cut, ends, limit) if total > limit else size))
            columns = list(zip(*rows)) or [()] * 4
            kinds = (pa.int64(), pa.int64(), pa.bool_(), pa.int64())
            yield pa.record_batch([batch.column("doc_id"), *map(pa.array, columns, kinds)], ["doc_id", "n_bytes", "n_tokens", "over_limit", "fitting_bytes"])

    return texts_only(docs).mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean, fitting_bytes long")


def token_counts_job(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts of all ``documents``; the tokenizer file defaults to one in TOKENIZER_DIR."""
    return token_counts(read_table(spark, folder, "documents"), tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
