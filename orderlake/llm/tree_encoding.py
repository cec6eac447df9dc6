"""Byte-level BPE encoding and decoding by tree reduction.

Encodings of neighbouring texts form a monoid. A text is cut into halves until
the parts are short, the parts are encoded, and neighbours are joined on the way
up. There are two such trees, as each match of the split pattern (a piece) is
encoded by itself.

The upper tree joins the pieces of two texts. It splits a window around the
boundary again and widens it until a new piece begins where an old one did. The
pattern never looks back, so all pieces behind that place stay.

The lower tree joins the tokens of two parts of a piece. It encodes a window around
the boundary again and widens it until the window's outer tokens come out as they
were. Each neighbouring pair of tokens then stands in some valid encoding, which
makes the whole sequence the encoding of the joined part, so the tokens outside
cannot change. Pieces met before are looked up, and short ones are single leaves.

Decoding joins the tokens' bytes up a tree of halves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.arrow_text import list_array, text_slices, texts
from orderlake.llm.byte_pair import SPLIT_PATTERN, Neighbours, ShortMerger, merge_bytes, read_ranks
from orderlake.llm.subwords import WordTable

# Sizes up to which a text, a piece and a list of tokens are not cut further.
_LEAF_CHARS = 512
_LEAF_BYTES = 32
_LEAF_TOKENS = 1024
# Characters behind its end that can decide where a match of the split pattern ends.
_AHEAD = 3
_SLICE = 2 << 20


class TreeEncoder:
    """Encodes and decodes with one vocabulary of byte-pair ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._pieces = regex.compile(SPLIT_PATTERN).findall
        self._apart = Neighbours(ranks).apart
        self._leaves = ShortMerger(ranks)
        # Where the ids of each piece met before stand in ``_ids``, and how many they are.
        self._known = WordTable(self._encode_pieces, 2, kind=np.int64)
        self._ids = np.empty(0, np.int32)

    def encode(self, batch: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts one after the other, and how many each text has.

        Each match of the split pattern is encoded by itself.
        """
        split = list(map(self._split, batch))
        rows = self._known.rows(list(chain.from_iterable(split)))
        starts, many = self._known.values[rows].T
        ends = np.cumsum(many)
        ids = self._ids[np.repeat(starts - ends + many, many) + np.arange(many.sum())]
        return ids, np.diff(np.concatenate([[0], ends])[np.cumsum([0, *map(len, split)])])

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for, joined up a tree of halves."""
        if len(ids) <= _LEAF_TOKENS:
            return b"".join(map(self.tokens.__getitem__, ids.tolist()))
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])

    def _split(self, text: str) -> list[str]:
        """The matches of the split pattern in a text, which cover it."""
        if len(text) <= _LEAF_CHARS:
            return self._pieces(text)
        half = len(text) // 2
        left, right = self._split(text[:half]), self._split(text[half:])
        kept, tail = len(left), 0
        while kept and tail < _AHEAD:
            kept -= 1
            tail += len(left[kept])
        reach = 4
        while True:
            # Where the pieces of the right half begin in the window.
            begins = list(accumulate(map(len, right[:reach]), initial=tail))
            window = self._pieces("".join(left[kept:] + right[:reach]))
            if reach >= len(right):
                return left[:kept] + window
            settled = begins[-1] - _AHEAD
            for i, end in enumerate(accumulate(map(len, window)), 1):
                if tail <= end <= settled and end in begins:
                    return left[:kept] + window[:i] + right[begins.index(end) :]
            reach *= 2

    def _encode_pieces(self, pieces: list[str]) -> np.ndarray:
        """Start and number of the ids of new pieces, which are added to the known ones."""
        if not len(self._known.values):
            self._ids = self._ids[:0]
        data = [piece.encode() for piece in pieces]
        # A piece that is a token stays whole; other short ones are single leaves.
        long = {i: self._reduce(x) for i, x in enumerate(data) if len(x) > _LEAF_BYTES and x not in self.ranks}
        flat, many = self._leaves.merge([b" " if i in long else x for i, x in enumerate(data)])
        parts = np.split(flat, np.cumsum(many)[sorted(long)]) if long else [flat]
        for i, part in zip(sorted(long), range(len(parts)), strict=False):
            many[i] = len(long[i])
            parts[part] = np.concatenate([parts[part][:-1], [self.ranks[token] for token in long[i]]])
        starts = len(self._ids) + np.cumsum(many) - many
        self._ids = np.concatenate([self._ids, *parts]).astype(np.int32)
        return np.stack([starts, many], axis=1)

    def _reduce(self, data: bytes) -> list[bytes]:
        if len(data) <= _LEAF_BYTES:
            return merge_bytes(data, self.ranks)
        half = len(data) // 2
        return self._join(self._reduce(data[:half]), self._reduce(data[half:]))

    def _join(self, left: list[bytes], right: list[bytes]) -> list[bytes]:
        if self._apart(left[-1], right[0]):
            return left + right
        reach = 2
        while True:
            kept, rest = max(0, len(left) - reach), min(reach, len(right))
            window = merge_bytes(b"".join(left[kept:] + right[:rest]), self.ranks)
            settled_left = kept == 0 or window[0] == left[kept]
            settled_right = rest == len(right) or window[-1] == right[rest - 1]
            if settled_left and settled_right:
                return left[:kept] + window + right[rest:]
            reach *= 2


def _by_batch(encoder: Callable[[], TreeEncoder], work) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder()
        for batch in batches:
            yield from work(own, batch)

    return run


def encode_texts(
    docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Token ids of every text: the id column and ``token_ids`` (array of int).

    Null counts as the empty text, which has no tokens. Repeated rows are encoded
    each, an empty table gives an empty result, and other columns are ignored.
    ``rank_file`` is read where this is called; its size is that of a vocabulary.
    """
    encoder = _shared_encoder(docs, rank_file)

    def work(own: TreeEncoder, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for part in text_slices(iter([batch]), limit=_SLICE):
            lists = list_array(*own.encode(texts(part)), pa.int32())
            yield pa.RecordBatch.from_arrays([part.column("id"), lists], ["id", "token_ids"])

    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = named.schema["id"].dataType.simpleString()
    return named.mapInArrow(
        _by_batch(encoder, work), f"id {kind}, token_ids array<int>"
    ).withColumnRenamed("id", id_col)


def decode_tokens(
    encoded: DataFrame, rank_file: str, id_col: str = "doc_id", tokens_col: str = "token_ids"
) -> DataFrame:
    """The id column, ``token_ids``, and ``decoded``, the bytes the ids stand for.

    Null lists decode to no bytes. An id outside the vocabulary raises KeyError.
    """
    encoder = _shared_encoder(encoded, rank_file)

    def work(own: TreeEncoder, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        lists = batch.column("token_ids")
        flat = lists.values.to_numpy(False)
        ends = lists.offsets.to_numpy(False)
        data = [own.decode(flat[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), lists, pa.array(data, pa.binary())], ["id", "token_ids", "decoded"]
        )

    named = encoded.select(
        F.col(id_col).alias("id"),
        F.coalesce(tokens_col, F.array().cast("array<int>")).alias("token_ids"),
    )
    kind = named.schema["id"].dataType.simpleString()
    return named.mapInArrow(
        _by_batch(encoder, work), f"id {kind}, token_ids array<int>, decoded binary"
    ).withColumnRenamed("id", id_col)


def _shared_encoder(df: DataFrame, rank_file: str) -> Callable[[], TreeEncoder]:
    with open(rank_file, "rb") as file:
        content = df.sparkSession.sparkContext.broadcast(file.read())
    return lambda: TreeEncoder(read_ranks(content.value))
