"""Finding secrets in texts: known forms, and random strings that a tokenizer cannot shorten.

A token vocabulary learned from ordinary text spends few tokens on words and many on random
characters, so the characters per token of a string tell keys from names.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resalekit.llm.common import read_table, texts_only
from resalekit.llm.token_counts import PATTERN

KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")

#: Strings worth a token test: unbroken, with room for a key.
_STRING = re.compile(r"(?<![\w+/=-])[A-Za-z0-9+/_=-]{16,}(?![\w+/=-])", re.ASCII)
#: Published digests (MD5, SHA-1, SHA-2) and identifiers that only look random.
_KNOWN = re.compile(r"(?i)(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9+/_=-]+|(?-i:[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{4}){2,7}[A-Z0-9]{0,3}))")
#: Where a string that is no key as a whole is cut, so that words around a key do not hide it.
_PARTS = (re.compile(r"[^/=]{16,}"), re.compile(r"[^/=-]{16,}"))
_MIXED = re.compile("[a-z][A-Z]")
CHARACTERS_PER_TOKEN = 2.2


def byte_vocabulary(path: str) -> tiktoken.Encoding:
    """The vocabulary of a rank file."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def looks_random(string: str, vocabulary: tiktoken.Encoding, limit: float = CHARACTERS_PER_TOKEN) -> bool:
    """Whether a string is mixed and takes at least one token per ``limit`` characters.

    Mixed strings hold letters and digits, or capitals after small letters. Letters of one case are
    words of some language: rare ones take as many tokens as random letters do.
    """
    if not (_MIXED.search(string) or any(c.isdigit() for c in string) and any(c.isalpha() for c in string)) or _KNOWN.fullmatch(string):
        return False
    return len(string) <= limit * len(vocabulary.encode_ordinary(string))


def secret_spans(text: str, vocabulary: tiktoken.Encoding) -> list[tuple[int, int, int]]:
    """Spans as (start, kind as a place in KINDS, end), in code points, sorted.

    ``assign`` is a named value of 6 characters or more, ``access`` an access key id and
    ``hex`` a run of 24 or more hexadecimal digits; ``random`` are strings, or parts of them
    between ``/``, ``=`` and ``-``, that fail the token test and touch none of these.
    """
    spans = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    starts, ends = [], []  # of the known spans, overlapping ones as one
    for start, _, end in sorted(spans):
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)

    def known(start: int, end: int) -> bool:
        before = bisect_left(starts, end)
        return before > 0 and ends[before - 1] > start

    def search(start: int, end: int, cuts: tuple[re.Pattern, ...]) -> None:
        string = text[start:end] if cuts is _PARTS else text[start:end].replace("-", "")  # dates in a path are full of hyphens
        if not known(start, end) and looks_random(string, vocabulary):
            spans.append((start, 3, end))
        elif cuts:
            for part in cuts[0].finditer(text, start, end):
                search(*part.span(), cuts[1:])

    for m in _STRING.finditer(text):
        search(*m.span(), _PARTS)
    return sorted(spans)


def find_secrets(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id`` and ``found``, an array of spans (``kind``, ``start``, ``end``), for each row.

    A null or empty text has an empty array. ``vocabulary`` is the path of a rank file.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_vocabulary(vocabulary)
        for batch in batches:
            found = [[{"kind": KINDS[kind], "start": a, "end": b} for a, kind, b in secret_spans(text.as_py() or "", encoding)] for text in batch.column("text")]
            yield pa.record_batch([batch.column("doc_id"), pa.array(found, pa.list_(span))], ["doc_id", "found"])

    return texts_only(docs).mapInArrow(scan, "doc_id long, found array<struct<kind string, start int, end int>>")


def redact_secrets(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``[SECRET]``; all rows and columns stay.

    Overlapping spans are replaced as one. Null texts stay null.
    """

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_vocabulary(vocabulary)
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = [None if t is None else _without(t, secret_spans(t, encoding)) for t in batch.column(at).to_pylist()]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(redact, docs.schema)


def _without(text: str, spans: list[tuple[int, int, int]]) -> str:
    out, done = [], 0
    for start, _, end in spans:
        if start >= done:
            out += [text[done:start], "[SECRET]"]
        done = max(done, end)
    return "".join(out) + text[done:]


def secret_digests(found: DataFrame) -> DataFrame:
    """Counts per kind, a SHA-256 over the spans of known form, and all spans as text."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("found", lambda s: s["kind"] != "random")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"), count("random"))


def find_secrets_job(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Secrets in all ``documents``; the rank file defaults to one in TOKENIZER_DIR."""
    return secret_digests(find_secrets(read_table(spark, folder, "documents"), vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))
