"""Byte-pair vocabularies: reading them, merging bytes into tokens, and which tokens can be neighbours."""

from __future__ import annotations

import base64
import heapq
import json

import numpy as np

# The split pattern of the byte-level vocabularies; each match is encoded by itself.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from the lines 'base64 rank' of a rank file."""
    return {
        base64.b64decode(token): int(rank)
        for token, rank in (line.split() for line in content.splitlines() if line)
    }


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabularies kept as JSON."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    letters = {chr(b): b for b in printable}
    letters.update({chr(256 + i): b for i, b in enumerate(others)})
    return letters


def read_json_vocabulary(content: bytes) -> tuple[dict[bytes, int], list[str]]:
    """Ranks by merge order, and the special strings, of a byte-level JSON tokenizer.

    Single bytes rank before all merges, so comparing ranks gives merge order.
    """
    described = json.loads(content)
    letters = _byte_letters()

    def raw(token: str) -> bytes:
        return bytes(letters[c] for c in token)

    ranks = {bytes([b]): b for b in range(256)}
    for i, merge in enumerate(described["model"]["merges"]):
        left, right = merge.split(" ") if isinstance(merge, str) else merge
        ranks.setdefault(raw(left) + raw(right), 256 + i)
    return ranks, [t["content"] for t in described.get("added_tokens", [])]


def merge_bytes(data: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Tokens of ``data``: always merge the neighbours of lowest rank, the leftmost first."""
    return _merge_few(data, ranks) if len(data) <= 32 else _merge_many(data, ranks)


def _merge_few(data: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    tokens = [data[i : i + 1] for i in range(len(data))]
    none = len(ranks) + 256
    order = [ranks.get(data[i : i + 2], none) for i in range(len(data) - 1)]
    while order and (lowest := min(order)) < none:
        i = order.index(lowest)
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
        del order[i]
        if i:
            order[i - 1] = ranks.get(tokens[i - 1] + tokens[i], none)
        if i < len(order):
            order[i] = ranks.get(tokens[i] + tokens[i + 1], none)
    return tokens


def _merge_many(data: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """The same with a heap of pairs, for time near to linear in the length."""
    n = len(data)
    token: list[bytes | None] = [data[i : i + 1] for i in range(n)]
    after = list(range(1, n + 1))
    before = list(range(-1, n - 1))
    waiting = [(r, i) for i in range(n - 1) if (r := ranks.get(data[i : i + 2])) is not None]
    heapq.heapify(waiting)
    while waiting:
        rank, i = heapq.heappop(waiting)
        j = after[i]
        if token[i] is None or j >= n or ranks.get(token[i] + token[j]) != rank:
            continue
        token[i], token[j] = token[i] + token[j], None
        after[i] = after[j]
        if after[j] < n:
            before[after[j]] = i
        for k in (before[i], i):
            if k >= 0 and after[k] < n:
                new = ranks.get(token[k] + token[after[k]])
                if new is not None:
                    heapq.heappush(waiting, (new, k))
    return [t for t in token if t is not None]


class ShortMerger:
    """Merges many short pieces side by side, one merge of each at a time."""

    def __init__(self, ranks: dict[bytes, int]):
        size = max(ranks.values(), default=0) + 1
        self._size, self._none = size, size
        self._bytes = np.array([ranks.get(bytes([b]), 0) for b in range(256)])
        keys = {
            ranks[token[:i]] * size + ranks[token[i:]]: rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        }
        self._keys = np.array([*sorted(keys), np.iinfo(np.int64).max])
        self._merged = np.array([*(keys[key] for key in self._keys[:-1].tolist()), size])

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self._size + right
        at = np.searchsorted(self._keys, key)
        return np.where(self._keys[at] == key, self._merged[at], self._none)

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces (none empty) one after the other, and how many each has."""
        token = self._bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        piece = np.repeat(np.arange(len(pieces)), np.fromiter(map(len, pieces), np.int64, len(pieces)))
        place = np.arange(len(token))
        pair = np.full(len(token), self._none)
        inner = np.flatnonzero(piece[:-1] == piece[1:])
        pair[inner] = self._rank(token[inner], token[inner + 1])
        done: list[tuple[np.ndarray, ...]] = []
        while len(token):
            starts = np.flatnonzero(np.diff(piece, prepend=-1))
            many = np.diff(starts, append=len(token))
            least = np.repeat(np.minimum.reduceat(pair, starts), many)
            going = least < self._none
            done.append((place[~going], piece[~going], token[~going]))
            token, piece, place, pair, least = (x[going] for x in (token, piece, place, pair, least))
            at = np.flatnonzero(pair == least)
            at = at[np.diff(piece[at], prepend=-1) != 0]
            token[at] = least[at]
            kept = np.ones(len(token), bool)
            kept[at + 1] = False
            at -= np.arange(len(at))  # one token of each piece before is gone
            token, piece, place, pair = (x[kept] for x in (token, piece, place, pair))
            for left in (at, at - 1):
                right = np.minimum(left + 1, len(token) - 1)
                inside = (left >= 0) & (piece[left] == piece[right]) & (left != right)
                known = left >= 0
                new = np.where(inside, self._rank(token[left], token[right]), self._none)
                pair[left[known]] = new[known]
        order = np.argsort(np.concatenate([x[0] for x in done]), kind="stable") if done else np.empty(0, int)
        of_piece, tokens = (np.concatenate([x[i] for x in done] or [order]) for i in (1, 2))
        return tokens[order], np.bincount(of_piece, minlength=len(pieces))


class Neighbours:
    """Tells which two tokens can stand side by side in an encoding.

    While a token is merged from its bytes, the part at its edge grows at known
    ranks. Two tokens stay apart if no pair of such parts, while both are there,
    has a merge that comes before either grows. A sequence of tokens is the
    encoding of its bytes exactly if each two neighbours in it stay apart.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._last = len(ranks) + 256
        self._edges: dict[tuple[bytes, int], list[tuple[bytes, int]]] = {}

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """The parts that stand at the first (0) or last (-1) place, each with the rank that ends it."""
        parts = [token[i : i + 1] for i in range(len(token))]
        edge, part = [], parts[side]
        while len(parts) > 1:
            order = [self._ranks.get(a + b, self._last) for a, b in zip(parts, parts[1:], strict=False)]
            i = order.index(rank := min(order))
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            if parts[side] != part:
                edge.append((part, rank))
                part = parts[side]
        return [*edge, (part, self._last)]

    def apart(self, left: bytes, right: bytes) -> bool:
        """Whether encoding ``left + right`` gives these two tokens again."""
        ends = self._edges.get((left, -1)) or self._edges.setdefault((left, -1), self._edge(left, -1))
        starts = self._edges.get((right, 0)) or self._edges.setdefault((right, 0), self._edge(right, 0))
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = ends[i], starts[j]
            rank = self._ranks.get(a + b)
            if rank is not None and rank < a_ends and rank <= b_ends:
                return False
            if a_ends == b_ends == self._last:
                return True
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1
