"""Token ids of a corpus as Arrow files of equal-length sequences.

The ids of all documents form one stream in ascending order of ``doc_id``, each document
closed by an end id. Every file holds a stretch of that stream in rows of a fixed number of
ids with a mask of the same length, so that row ``i`` of a file can be read in place, without
copying or parsing what is before it. Only the last row of a file is padded.
"""

from __future__ import annotations

import os
import uuid
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tokenizers
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from resalekit.llm.byte_text import byte_characters, chunks, text_groups, word_parts
from resalekit.llm.common import read_table, shared_folder, stored, task_count, texts_only

LENGTH = 2048
ROWS = 256


class Remembered(dict):
    """Results of ``work`` by its argument; about ``most`` are kept."""

    def __init__(self, work: Callable[[str], bytes], most: int):
        self.work, self.most = work, most

    def __missing__(self, key: str) -> bytes:
        found = self.work(key)
        if len(self) >= self.most:
            self.clear()
        self[key] = found
        return found


class ChunkEncoder:
    """Token ids under a byte-level tokenizer file; each distinct word is encoded once."""

    def __init__(self, path: str, remembered: int = 1_000_000):
        self.library = tokenizers.Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.special = tuple(t.content for t in self.library.get_added_tokens_decoder().values())
        self.kind = np.dtype(np.uint16 if self.library.get_vocab_size() <= 2**16 else np.uint32)
        cut = self.library.pre_tokenizer
        self.parted = isinstance(cut, ByteLevel) and cut.use_regex and not cut.add_prefix_space and self.library.normalizer is None
        self.model = self.library.model
        self.shown = str.maketrans({byte: shown for shown, byte in byte_characters().items()})
        self.ids = Remembered(self._chunk, remembered)

    def _chunk(self, chunk: str) -> bytes:
        parts = word_parts(chunk) if self.parted and chunk not in self.special else []
        if len(parts) > 1:
            return b"".join(map(self.ids.__getitem__, parts))
        if parts:  # the tokenizer would not cut it either, so it can go straight to the model
            ids = [token.id for token in self.model.tokenize(chunk.encode().decode("latin-1").translate(self.shown))]
        else:
            ids = self.library.encode(chunk, add_special_tokens=False).ids
        return array(self.kind.char, ids).tobytes()

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text; a chunk that several of them share is looked up once."""
        cuts = [chunks(text, self.special) for text in texts]
        coded = pa.array(list(chain.from_iterable(cuts)), pa.string()).dictionary_encode()
        found, at = list(map(self.ids.__getitem__, coded.dictionary.to_pylist())), coded.indices.to_numpy()
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // self.kind.itemsize
        ends = np.concatenate([[0], np.cumsum(sizes[at])])
        shift = (np.cumsum(sizes) - sizes)[at] - ends[:-1]
        ids = np.frombuffer(b"".join(found), self.kind)[np.repeat(shift, sizes[at]) + np.arange(ends[-1])]
        bounds = ends[np.cumsum([0, *map(len, cuts)])]
        return (ids[x:y] for x, y in zip(bounds, bounds[1:]))


@lru_cache(maxsize=1)
def chunk_encoder(path: str) -> ChunkEncoder:
    """One encoder per worker process, which keeps the words it has learned from task to task."""
    return ChunkEncoder(path)


class SequenceWriter:
    """Packs documents into rows of ``length`` ids and writes them as batches of one Arrow file."""

    def __init__(self, path: str, kind: pa.DataType, length: int):
        system, place = fs.FileSystem.from_uri(path)
        system.create_dir(os.path.dirname(place), recursive=True)
        self.kind, self.length = kind, length
        self.schema = pa.schema([("ids", pa.list_(kind, length)), ("mask", pa.list_(pa.bool_(), length)), ("ends", pa.list_(pa.struct([("at", pa.int32()), ("doc_id", pa.int64())])))])
        self.sink = system.open_output_stream(place)
        self.file = pa.ipc.new_file(self.sink, self.schema)
        self.held: list[np.ndarray] = []
        self.ends: list[tuple[int, int | None]] = []
        self.size = self.written = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.held.append(ids)
        self.size += len(ids)
        self.ends.append((self.size - 1, doc_id))
        if self.size >= self.length * ROWS:
            self._write(self.size - self.size % self.length)

    def _write(self, upto: int) -> None:
        flat = np.concatenate(self.held)
        rows = -(-upto // self.length)
        ids = np.zeros(rows * self.length, self.kind.to_pandas_dtype())
        used = min(upto, len(flat))
        ids[:used] = flat[:used]
        at = np.array([a for a, _ in self.ends], np.int64)
        inside = int(np.searchsorted(at, used))
        places = pa.StructArray.from_arrays([pa.array(at[:inside] % self.length, pa.int32()), pa.array([d for _, d in self.ends[:inside]], pa.int64())], ["at", "doc_id"])
        first = np.searchsorted(at[:inside] // self.length, np.arange(rows + 1))
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(ids), self.length),
            pa.FixedSizeListArray.from_arrays(pa.array(np.arange(len(ids)) < used), self.length),
            pa.ListArray.from_arrays(pa.array(first, pa.int32()), places),
        ]
        whole = pa.record_batch(columns, schema=self.schema)
        for a in range(0, rows, ROWS):
            self.file.write_batch(whole.slice(a, ROWS))
        self.written += used
        self.held, self.size = [flat[used:]], self.size - used
        self.ends = [(a - used, d) for a, d in self.ends[inside:]]

    def close(self) -> int:
        """Write what is left; the number of ids in the file."""
        if self.size:
            self._write(self.size)
        self.file.close()
        self.sink.close()
        return self.written


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 0, length: int = LENGTH) -> DataFrame:
    """Encode every whole text and write the files to ``folder``, a path or URI that all machines reach.

    Returns a stored table with a row per file: ``part`` (its place in the stream), ``file``,
    ``n_ids`` and ``start`` (ids in the files before it). A repeated task writes a file of its
    own, and only files named in this table count. A null text counts as empty; documents
    without an id come first.
    """
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{os.path.abspath(folder)}"
    folder = folder.replace("file:/", "file:///") if folder.startswith("file:/") and not folder.startswith("file://") else folder

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, part = chunk_encoder(tokenizer), None, 0
        for batch in batches:
            doc_ids = iter(batch.column("doc_id").to_pylist())
            for texts in text_groups(text or "" for text in batch.column("text").to_pylist()):
                for ids in encoder.encode(texts):
                    if writer is None:
                        part = batch.column("part")[0].as_py()
                        path = f"{folder}/part-{part:05d}-{uuid.uuid4().hex}.arrow"
                        writer = SequenceWriter(path, pa.from_numpy_dtype(encoder.kind), length)
                    writer.add(next(doc_ids), np.append(ids, encoder.kind.type(end_id)))
        if writer:
            yield pa.record_batch([pa.array([part]), pa.array([path]), pa.array([writer.close()])], ["part", "file", "n_ids"])

    ordered = texts_only(docs).repartitionByRange(task_count(docs.sparkSession), "doc_id").sortWithinPartitions("doc_id")
    files = ordered.withColumn("part", F.spark_partition_id().cast("long")).mapInArrow(write, "part long, file string, n_ids long")
    files = stored(files, "token-files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0).cast("long")))


def read_documents(path: str) -> Iterator[tuple[int | None, np.ndarray]]:
    """The documents of one file in order: id and token ids, the end id included."""
    system, place = fs.FileSystem.from_uri(path)
    with system.open_input_file(place) as source, pa.ipc.open_file(source) as file:
        open_end: list[np.ndarray] = []
        for i in range(file.num_record_batches):
            batch = file.get_batch(i)
            ids, ends = batch.column("ids"), batch.column("ends")
            flat = ids.flatten().to_numpy()[: batch.column("mask").flatten().true_count]
            row = np.repeat(np.arange(len(ends)), ends.value_lengths().to_numpy())
            places = ends.flatten()
            stops = row * ids.type.list_size + places.field("at").to_numpy() + 1
            start = 0
            for stop, doc_id in zip(stops, places.field("doc_id").to_pylist()):
                yield doc_id, np.concatenate([*open_end, flat[start:stop]])
                open_end, start = [], stop
            open_end.append(flat[start:])


def token_file_digests(files: DataFrame) -> DataFrame:
    """Read written files back: ``doc_id``, ``start`` in the whole stream, ``n_tokens`` and the CRC-32 of its ids as 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
                rows = []
                for doc_id, ids in read_documents(file):
                    rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    start += len(ids)
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)], ["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = files.select("file", "start").repartition(task_count(files.sparkSession), "file")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files_job(spark: SparkSession, folder: str, tokenizer: str | None = None, out: str | None = None) -> DataFrame:
    """Write the ids of all ``documents`` to ``out`` (else to the shared folder) and digest what the files hold."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_file_digests(write_token_files(read_table(spark, folder, "documents"), tokenizer, out or shared_folder(spark, "sequences")))
