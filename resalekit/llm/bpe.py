"""Exact byte-pair encoding of every prefix of a word, by dynamic programming.

In a byte-pair encoding, a row of tokens is what the merges yield if and only if that
holds for each two neighbours in it. So a prefix has exactly one last token that fits the
encoding of the prefix before it, and one pass over a word encodes all its prefixes.
Words that start alike share that work when they come in sorted order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

_NEVER = float("inf")


class PrefixEncoder:
    """Encodes all prefixes of words under a merge order.

    ``tokens`` holds the known tokens; ``rank(left, right)`` gives the order of merging two
    neighbours, or None if they don't merge. Any single character is a token of its own.
    """

    def __init__(self, tokens: Iterable[str], rank: Callable[[str, str], float | None]):
        self.rank = rank
        self.edges: dict[str, tuple[list, list, bool]] = {}
        self.known: dict[tuple[str, str], bool] = {}
        self.tokens = frozenset(t for t in tokens if len(t) == 1 or self._edges(t)[2])
        lengths: dict[str, set[int]] = {}
        for token in self.tokens:
            lengths.setdefault(token[-1], set()).add(len(token))
        self.lengths = {last: sorted(n | {1}, reverse=True) for last, n in lengths.items()}

    def _edges(self, token: str) -> tuple[list, list, bool]:
        """What stands at the left and at the right edge while the token is merged, as
        (part, rank it arose at, rank it went at), and whether the merges yield the token."""
        if token in self.edges:
            return self.edges[token]
        parts = list(token)
        left, right = [(parts[0], -1.0)], [(parts[-1], -1.0)]
        while len(parts) > 1:
            best = min(((r, i) for i in range(len(parts) - 1) if (r := self.rank(parts[i], parts[i + 1])) is not None), default=None)
            if best is None:
                break
            r, i = best
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            if i == 0:
                left.append((parts[0], r))
            if i == len(parts) - 1:
                right.append((parts[-1], r))
        spans = [[(part, born, edge[k + 1][1] if k + 1 < len(edge) else _NEVER) for k, (part, born) in enumerate(edge)] for edge in (left, right)]
        self.edges[token] = found = (spans[0], spans[1], len(parts) == 1)
        return found

    def fits(self, a: str, b: str) -> bool:
        """Whether ``b`` can follow ``a``: no merge ever crosses the seam between them."""
        if len(self.known) > 1_000_000:
            self.known.clear()
        self.known[a, b] = apart = not any(
            x_born <= y_gone and y_born < x_gone and (r := self.rank(x, y)) is not None and r < x_gone and r <= y_gone
            for x, x_born, x_gone in self._edges(a)[1]
            for y, y_born, y_gone in self._edges(b)[0]
        )
        return apart

    def walk(self, words: Iterable[str]) -> Iterator[tuple[str, list[str], list[int]]]:
        """For each distinct word, in sorted order: the word, the last token of each of its
        prefixes, and the number of tokens of each, from the empty prefix on.

        The lists are reused for the next word.
        """
        last, count, before = [""], [0], ""
        tokens, lengths, known, single = self.tokens, self.lengths, self.known, [1]
        for word in sorted(set(words)):
            same, most = 0, min(len(before), len(word))
            while same < most and before[same] == word[same]:
                same += 1
            del last[same + 1 :], count[same + 1 :]
            for end in range(same + 1, len(word) + 1):
                for length in lengths.get(word[end - 1], single):
                    start = end - length
                    if start < 0:
                        continue
                    token = word[start:end]
                    if token not in tokens and length > 1:
                        continue
                    if start:
                        seam = known.get((last[start], token))
                        if not (self.fits(last[start], token) if seam is None else seam):
                            continue
                    last.append(token)
                    count.append(count[start] + 1)
                    break
            before = word
            yield word, last, count

    def split(self, word: str, last: list[str]) -> list[str]:
        """The tokens of a word, read back from the last tokens of its prefixes."""
        out, end = [], len(word)
        while end:
            out.append(last[end])
            end -= len(last[end])
        return out[::-1]
