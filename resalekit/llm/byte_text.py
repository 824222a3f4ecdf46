"""Cutting texts where a byte-level tokenizer is bound to cut them too.

The tokenizer attaches one space to the word behind it and never merges across such a
boundary, so each space-led word can be encoded by itself, once for all its occurrences.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

_SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_RUN = re.compile(f" [{_SPACES}]| $")
_PIECES = re.compile(f" ?[^{_SPACES}]+|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+")

_LETTERS, _MARKS = r"A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u024f", r"!-&(-/:-@\[-`{-~"
_PLAIN = re.compile(f" ?[{_LETTERS}0-9{_MARKS}][{_LETTERS}0-9{_MARKS}\n]*")
_PARTS = re.compile(rf" ?[{_LETTERS}]+| ?[0-9]+| ?[{_MARKS}]+|\n+(?![^\n])|\n")


def chunks(text: str, special: tuple[str, ...] = ()) -> list[str]:
    """Parts of ``text`` that encode independently; strings in ``special`` are parts of their own."""
    if not text:
        return []
    if "\0" not in text and not _RUN.search(text) and not any(s in text for s in special):
        return [x for x in text.replace(" ", "\0 ").split("\0") if x] if text[0] == " " else text.replace(" ", "\0 ").split("\0")
    if not special:
        return _PIECES.findall(text)
    out = []
    for part in re.split("(" + "|".join(map(re.escape, special)) + ")", text):
        out += [part] if part in special else _PIECES.findall(part)
    return out


def word_parts(chunk: str) -> list[str]:
    """The words, numbers and runs of marks in a chunk, as the usual pattern of byte-level tokenizers parts them.

    Empty for chunks with an apostrophe or with characters beyond Latin letters, which take more rules.
    """
    if chunk.isascii() and chunk.removeprefix(" ").isalpha():
        return [chunk]
    return _PARTS.findall(chunk) if _PLAIN.fullmatch(chunk) else []


def byte_characters() -> dict[str, str]:
    """The printable characters that vocabulary files write for bytes, and the bytes as characters 0 to 255."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): chr(b) for b in shown} | {chr(256 + i): chr(b) for i, b in enumerate(hidden)}


def text_groups(texts: Iterable[str], size: int = 8_000_000) -> Iterator[list[str]]:
    """Runs of texts of about ``size`` characters, so that their words can be learned together."""
    held, length = [], 0
    for text in texts:
        held.append(text)
        length += len(text)
        if length >= size:
            yield held
            held, length = [], 0
    if held:
        yield held
