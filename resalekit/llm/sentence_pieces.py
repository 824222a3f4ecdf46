"""SentencePiece encoding and decoding of whole corpora.

Texts are cut into words that start with the space mark. The distinct words of a group of
texts are sorted, which lays them out as a trie in depth-first order, and one forward pass
encodes them: a word starts from the forward state of the prefix it shares with the word
before it. For a unigram model the forward state would be a best score; the models read
here merge pairs, so the state is the one last piece that fits each prefix.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from resalekit.llm.bpe import PrefixEncoder
from resalekit.llm.byte_text import text_groups
from resalekit.llm.common import read_table, texts_only

MARK = "▁"
_WORDS = re.compile(f"{MARK}+[^{MARK}]*|[^{MARK}]+")


class PieceCodec:
    """Encodes and decodes under a pair-merging SentencePiece model with byte fallback."""

    def __init__(self, model: str, remembered: int = 500_000):
        self.library = sentencepiece.SentencePieceProcessor(model_file=model)
        pieces = [self.library.id_to_piece(i) for i in range(self.library.vocab_size())]
        plain = [i for i in range(len(pieces)) if not (self.library.is_byte(i) or self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_unused(i))]
        if any(MARK in pieces[i].lstrip(MARK) for i in plain):
            raise ValueError("the model has pieces that span words")
        self.byte = {i: int(pieces[i][3:5], 16) for i in range(len(pieces)) if self.library.is_byte(i)}
        byte_ids = {b: i for i, b in self.byte.items()}
        self.byte_ids = [byte_ids.get(b, self.library.unk_id()) for b in range(256)]
        self.ids = {pieces[i]: i for i in plain}
        order = {pieces[i]: -self.library.get_score(i) for i in plain}
        self.encoder = PrefixEncoder(self.ids, lambda a, b: order.get(a + b))
        self.shown = np.array([chr(self.byte[i]) if i in self.byte else p.replace(MARK, " ") for i, p in enumerate(pieces)], object)
        self.high = np.array([self.byte.get(i, 0) > 127 for i in range(len(pieces))])  # part of a longer character
        self.remembered = remembered
        self.words: dict[str, bytes] = {}

    def _cut(self, text: str) -> list[str]:
        if not text:
            return []
        if "  " in text or "\0" in text or MARK in text or text[0] == " " or self.library.normalize(text[:64]) != MARK + text[:64].replace(" ", MARK):
            return _WORDS.findall(self.library.normalize(text))
        return (MARK + text.replace(" ", "\0" + MARK)).split("\0")

    def _learn(self, new: set[str]) -> None:
        if len(self.words) + len(new) > self.remembered:
            self.words = {}
        runs = {w for w in new if w.startswith(MARK * 2)}  # runs of marks merge last, from the left
        self.words.update({w: np.array(self.library.encode(w[1:].replace(MARK, " ")), np.int32).tobytes() for w in runs})
        for word, last, _ in self.encoder.walk(new - runs):
            ids = []
            for piece in self.encoder.split(word, last):
                found = self.ids.get(piece)
                ids += [found] if found is not None else [self.byte_ids[b] for b in piece.encode()]
            self.words[word] = array("i", ids).tobytes()

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The piece ids of each text, without begin or end tokens."""
        cuts = [self._cut(text) for text in texts]
        if new := set().union(*cuts).difference(self.words):
            self._learn(new)
        for i, cut in enumerate(cuts):
            try:
                ids = b"".join(map(self.words.__getitem__, cut))
            except KeyError:  # forgotten to make room
                self._learn(set().union(*cuts[i:]).difference(self.words))
                ids = b"".join(map(self.words.__getitem__, cut))
            yield np.frombuffer(ids, np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids; bytes that are no valid UTF-8 become U+FFFD."""
        if not self.high[ids].any():
            text = "".join(self.shown[ids])
        else:
            raw = b"".join(self.shown[i].encode() if i not in self.byte else bytes([self.byte[i]]) for i in ids.tolist())
            text = raw.decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


@lru_cache(maxsize=1)
def piece_codec(model: str) -> PieceCodec:
    """One codec per worker process, which keeps the words it has learned from task to task."""
    return PieceCodec(model)


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """Piece ids of every whole text, checked by decoding them again.

    Returns ``doc_id``, ``n_pieces``, ``pieces`` and ``exact`` (whether decoding gives the text
    back), one row per input row. A null text counts as empty and has no pieces.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(model)
        for batch in batches:
            done = 0
            for texts in text_groups((text or "" for text in batch.column("text").to_pylist()), 4_000_000):
                ids = list(codec.encode(texts))
                exact = [codec.decode(x) == text for x, text in zip(ids, texts)]
                size = np.array([len(x) for x in ids], np.int64)
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(size)]), pa.int32()), pa.array(np.concatenate(ids)))
                yield pa.record_batch([batch.column("doc_id").slice(done, len(texts)), pa.array(size), lists, pa.array(exact)], ["doc_id", "n_pieces", "pieces", "exact"])
                done += len(texts)

    return texts_only(docs).mapInArrow(encode, "doc_id long, n_pieces long, pieces array<int>, exact boolean")


def encode_pieces_job(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Piece ids of all ``documents``; the model defaults to one in TOKENIZER_DIR."""
    return encode_pieces(read_table(spark, folder, "documents"), model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
