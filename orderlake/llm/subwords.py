"""Character n-grams of words, hashed into buckets for whole lists of words at once."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

_MIX = np.uint64(0x9E3779B97F4A7C15)


def subwords(
    words: list[str], sizes: tuple[int, ...], bits: int
) -> tuple[np.ndarray, Iterator[tuple[np.ndarray, np.ndarray]]]:
    """Start of each word among the characters of ``<word>`` put side by side, and the n-grams.

    For each size n the iterator gives, for every character, the bucket of the n
    characters from there on and whether they lie inside one word.
    """
    joined = "".join(f"<{word}>" for word in words)
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.uint64)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    ends = np.cumsum(lengths)
    to_end = np.repeat(ends, lengths) - np.arange(len(codes))

    def grams() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        mixed = np.zeros_like(codes)
        for n in range(1, max(sizes) + 1):
            ahead = np.zeros_like(codes)
            ahead[: len(codes) - n + 1] = codes[n - 1 :]
            mixed = (mixed ^ ahead) * _MIX
            mixed ^= mixed >> np.uint64(32)
            if n in sizes:
                yield (mixed & np.uint64((1 << bits) - 1)).astype(np.int64), to_end >= n

    return ends - lengths, grams()


class WordTable:
    """Values of the words met so far; new words of a list are computed together.

    Forgets all words when more than ``keep`` are held, so memory stays bounded.
    """

    def __init__(
        self, compute: Callable[[list[str]], np.ndarray], width: int, keep: int = 1 << 18, kind: type = np.float32
    ):
        self._compute, self._keep = compute, keep
        self._none = np.empty((0, width), kind)
        self._rows: dict[str, int] = {}
        self.values = self._none

    def rows(self, words: list[str]) -> np.ndarray:
        """Row of each word in ``values``."""
        new = set(words).difference(self._rows)
        if len(self._rows) + len(new) > self._keep:
            self._rows, self.values = {}, self._none
            new = set(words)
        if new:
            found = sorted(new)
            self._rows.update(zip(found, range(len(self._rows), len(self._rows) + len(found)), strict=True))
            self.values = np.concatenate([self.values, self._compute(found).astype(self._none.dtype)])
        return np.fromiter(map(self._rows.__getitem__, words), np.int64, len(words))
