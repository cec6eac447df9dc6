"""Token counts from a tokenizer compiled to a deterministic transducer.

The transducer reads a piece of text byte by byte. Its state is all that later
merges can depend on: the places where a longer token may still begin, each with
the last token before it and the token count there, relative to the present one. A transition carries the number of tokens that
reading the byte adds (it can be negative, when tokens merge). States and
transitions are compiled when a text first needs them.

A piece, which is a match of the split pattern, is cut into chunks of a few bytes
wherever they fall. A chunk has a state map: from the state in which it is entered
to the state in which it is left and the tokens counted between. Maps of
neighbours are composed up a tree, and the map of the whole piece gives its count.

Pieces are counted by themselves, so each leads back to the start state. There the
maps' composition only adds up counts: a prefix sum over the pieces of a batch gives
the count of each text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.arrow_text import text_slices, texts
from orderlake.llm.byte_pair import (
    SPLIT_PATTERN,
    Neighbours,
    read_json_vocabulary,
)
from orderlake.llm.subwords import WordTable

_KEPT_STATES = 1 << 18
_CHUNK_BYTES = 16

# A state: each place where a longer token may begin, with the bytes read since,
# the last token before it (None at the start) and the relative token count.
State = tuple[tuple[bytes, bytes | None, int], ...]
START: State = ((b"", None, 0),)

# From the number of the state on entry to that on leaving, and the tokens counted.
StateMap = Callable[[int], tuple[int, int]]


def compose(maps: Sequence[StateMap]) -> StateMap:
    """The state map of neighbouring chunks, composed by halves."""
    if len(maps) == 1:
        return maps[0]
    first, second = compose(maps[: len(maps) // 2]), compose(maps[len(maps) // 2 :])

    def both(entry: int) -> tuple[int, int]:
        between, before = first(entry)
        left, after = second(between)
        return left, before + after

    return both


class CountingTransducer:
    """Counts the byte-pair tokens of pieces of text by state transitions."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.beginnings = {token[:i] for token in ranks for i in range(1, len(token))}
        self._fits = lru_cache(1 << 17)(Neighbours(ranks).apart)
        self._clear()

    def _clear(self) -> None:
        self.known: dict[State, int] = {START: 0}
        self.states: list[State] = [START]
        self.moves: list[dict[int, tuple[int, int]]] = [{}]

    def count(self, piece: bytes, chunk_bytes: int = _CHUNK_BYTES) -> int:
        """Number of tokens of one piece, wherever it is cut into chunks."""
        if len(self.states) > _KEPT_STATES:
            self._clear()
        if len(piece) <= chunk_bytes:
            return self._read(piece)
        chunks = [piece[i : i + chunk_bytes] for i in range(0, len(piece), chunk_bytes)]
        return compose([self.state_map(chunk) for chunk in chunks])(0)[1]

    def _read(self, piece: bytes) -> int:
        """Tokens of a piece that is one chunk."""
        state = total = 0
        for byte in piece:
            move = self.moves[state].get(byte) or self._compile(state, byte)
            state = move[0]
            total += move[1]
        return total

    def state_map(self, chunk: bytes) -> StateMap:
        """Where a chunk leads from each state; valid until the next call of ``count``.

        The chunk is read once from the start state. From another state it is read only
        until both ways meet in one state, which is mostly after a few bytes.
        """
        way = list(accumulate(chunk, self._step, initial=(0, 0)))

        def leads(entry: int) -> tuple[int, int]:
            at = entry, 0
            for byte, (state, total) in zip(chunk, way, strict=False):
                if at[0] == state:
                    return way[-1][0], at[1] + way[-1][1] - total
                at = self._step(at, byte)
            return at

        return leads

    def _step(self, at: tuple[int, int], byte: int) -> tuple[int, int]:
        move = self.moves[at[0]].get(byte) or self._compile(at[0], byte)
        return move[0], at[1] + move[1]

    def _compile(self, number: int, byte: int) -> tuple[int, int]:
        places = [(read + bytes([byte]), last, n) for read, last, n in self.states[number]]
        # The text's last token is now the one that fits behind the last token before it.
        token, emitted = next(
            (read, n + 1)
            for read, last, n in places
            if read in self.ranks and (last is None or self._fits(last, read))
        )
        state = (
            *((read, last, n - emitted) for read, last, n in places if read in self.beginnings),
            (b"", token, 0),
        )
        if state not in self.known:
            self.known[state] = len(self.states)
            self.states.append(state)
            self.moves.append({})
        move = self.moves[number][byte] = self.known[state], emitted
        return move


class TokenCounter:
    """Counts tokens of whole texts as a byte-level JSON tokenizer gives them."""

    def __init__(self, tokenizer: bytes):
        ranks, special = read_json_vocabulary(tokenizer)
        self._transducer = CountingTransducer(ranks)
        self._pieces = regex.compile(SPLIT_PATTERN).findall
        self._special = re.compile("|".join(map(re.escape, special)) or "(?!)")
        self._known = WordTable(self._count_chunks, 1, kind=np.int64)

    def _count_chunks(self, chunks: list[str]) -> np.ndarray:
        return np.array([[self._transducer.count(chunk.encode())] for chunk in chunks])

    def counts(self, batch: list[str]) -> np.ndarray:
        """Tokens of each text; a special string inside a text is one token."""
        special = np.zeros(len(batch), np.int64)
        chunks: list[str] = []
        ends = [0]
        for i, text in enumerate(batch):
            parts = self._special.split(text)
            special[i] = len(parts) - 1
            for part in parts:
                chunks.extend(self._pieces(part))
            ends.append(len(chunks))
        rows = self._known.rows(chunks)
        emitted = self._known.values[rows, 0]
        return special + np.diff(np.concatenate([[0], np.cumsum(emitted)])[ends])


def count_tokens(
    docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Size of every text: the id column, ``n_bytes`` (UTF-8) and ``n_tokens``.

    Null counts as the empty text: no bytes, no tokens. Repeated rows are counted
    each, an empty table gives an empty result, and other columns are ignored.
    ``tokenizer_file`` is a byte-level BPE in JSON, read where this is called.
    """
    with open(tokenizer_file, "rb") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(content.value)
        for part in text_slices(batches):
            counted = pa.array(counter.counts(texts(part)), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("n_bytes"), counted], ["id", "n_bytes", "n_tokens"]
            )

    named = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
        F.col(text_col).alias("text"),
    )
    kind = named.schema["id"].dataType.simpleString()
    return named.mapInArrow(run, f"id {kind}, n_bytes long, n_tokens long").withColumnRenamed(
        "id", id_col
    )
