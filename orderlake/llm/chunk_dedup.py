"""Passages that repeat across documents, found by content-defined chunks.

A gear rolling hash runs over each text's bytes. A chunk begins at a word where
the hash of the bytes before is the smallest among nearby words. The choice looks
only at nearby text, so a passage is cut the same way wherever it stands, and an
insertion moves no cut beyond its surroundings. Neighbouring chunks are digested
together as soon as they make up a passage of some length, so what counts as a copy
stands in one piece elsewhere. The first copy stays, and later ones are cut out of their
documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.arrow_text import text_slices

_GEAR_STEPS = 4  # the rolling hash covers 2 ** 4 bytes
_NEAR = 16  # among so many words in a row at least one begins a chunk
_RANDOM = np.random.default_rng(7)
_GEAR = _RANDOM.integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_DIGEST = _RANDOM.integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_CHECK = _RANDOM.integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_SLICE = 1 << 20


def _powers(base: int, number: int) -> np.ndarray:
    powers = np.full(number, base & (1 << 64) - 1, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


class Chunker:
    """Cuts texts into chunks of words and digests passages of at least ``min_words``."""

    def __init__(self, min_words: int) -> None:
        self._min_words = min_words
        # Tables that all batches use.
        self._up = self._down = np.empty(0, np.uint64)

    def passages(self, batch: pa.Array) -> tuple[np.ndarray, ...]:
        """Of each passage: row in the batch, first word, number of words, digest and a second one.

        One passage begins with every chunk and takes as few more as it needs. Another
        ends with each text, so that nothing is left of a text that is all copied.
        """
        gap = b"\n" * (1 << _GEAR_STEPS)
        raw = pc.fill_null(batch, "").cast(pa.binary()).to_pylist()
        data = np.frombuffer(gap + gap.join(raw) + gap, np.uint8)
        row_starts = np.cumsum([len(gap), *(len(x) + len(gap) for x in raw[:-1])])
        space = _SPACE[data]
        starts = np.flatnonzero(~space[1:] & space[:-1]) + 1
        ends = np.flatnonzero(space[1:] & ~space[:-1]) + 1
        if not len(starts):
            return (np.empty(0, np.int64),) * 5
        rows = np.searchsorted(row_starts, starts, side="right") - 1
        rolling = _GEAR[data]
        for step in range(_GEAR_STEPS):
            rolling[1 << step :] += rolling[: -(1 << step)] << np.uint64(1 << step)
        cut = self._least_nearby(rolling[starts - 1] * np.uint64(_BASE), rows)
        cut[np.flatnonzero(np.diff(rows, prepend=-1))] = True
        first = np.flatnonzero(cut)
        end = np.append(first[1:], len(starts))
        row = rows[first]
        last = np.searchsorted(end, first + self._min_words)
        begins = np.flatnonzero(last < len(end))
        begins = begins[row[last[begins]] == row[begins]]
        of_text = np.flatnonzero(np.diff(row, append=-1))
        back = np.searchsorted(first, end[of_text] - self._min_words, side="right") - 1
        fits = (back >= 0) & (row[back] == row[of_text])
        back, of_text = back[fits], of_text[fits]
        more = last[back] != of_text
        begin = np.concatenate([begins, back[more]])
        stop = np.concatenate([last[begins], of_text[more]])
        first, end, row = first[begin], end[stop], row[begin]
        digests, checks = self._digests(data, starts[first], ends[end - 1])
        # Copies are cut into as many chunks; where they are not, their surroundings differ.
        checks = checks ^ (stop - begin).astype(np.int32)
        return row, first - np.searchsorted(rows, row), end - first, digests, checks

    @staticmethod
    def _least_nearby(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Whether a word has the smallest value of some ``_NEAR`` words in a row of its text.

        Of equal values the first counts as smallest, so any such words hold a cut.
        """
        reach = np.ones(len(values), np.int64)
        for side, less in ((1, np.less_equal), (-1, np.less)):
            own, text = values[::side], rows[::side]
            count, smaller = np.zeros(len(values), np.int64), np.ones(len(values), bool)
            for away in range(1, _NEAR):
                smaller[-away:] = False
                smaller[:-away] &= less(own[:-away], own[away:]) & (text[:-away] == text[away:])
                count += smaller
            reach += count[::side]
        return reach >= _NEAR

    def _digests(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Digests of 64 and 32 bits of each byte range, from differences of running sums."""
        if len(self._up) <= len(data):
            self._up = _powers(_BASE, 2 * len(data))
            self._down = _powers(pow(_BASE, -1, 1 << 64), 2 * len(data))
        found = []
        for table in (_DIGEST, _CHECK):
            running = np.concatenate([[np.uint64(0)], np.cumsum(table[data] * self._up[: len(data)])])
            digests = (running[ends] - running[starts]) * self._down[starts]
            found.append(digests ^ digests >> np.uint64(31))
        return found[0].view(np.int64), (found[1] >> np.uint64(32)).astype(np.uint32).view(np.int32)


def passages_of(docs: DataFrame, min_words: int) -> DataFrame:
    """``id``, ``edition``, ``first_word``, ``words``, ``digest`` and ``check`` of each passage.

    ``docs`` has ``id``, ``edition`` and ``text``. The two digests have 96 bits in all.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunker = Chunker(min_words)
        for part in text_slices(batches, limit=_SLICE):
            row, first, number, digests, checks = chunker.passages(part.column("text"))
            at = pa.array(row, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [part.column("id").take(at), part.column("edition").take(at),
                 *(pa.array(x.astype(np.int32)) for x in (first, number)), pa.array(digests, pa.int64()), pa.array(checks, pa.int32())],
                ["id", "edition", "first_word", "words", "digest", "check"],
            )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(
        run, f"id {kind}, edition long, first_word int, words int, digest long, check int"
    )


def _later_copies(docs: DataFrame, min_words: int) -> DataFrame:
    """``id``, ``edition`` and ``copies``: passages that stand elsewhere before, in text order."""
    passages = passages_of(docs, min_words)
    place = F.struct("id", "edition", "first_word")
    first = (
        passages.groupBy("digest", "check")
        .agg(F.min(place).alias("kept"), F.count("*").alias("number"))
        .filter("number > 1")
        .drop("number")
    )
    later = passages.join(first, ["digest", "check"]).filter(~place.eqNullSafe(F.col("kept")))
    copy = F.struct("first_word", "words", F.col("kept.id").alias("kept_in"))
    return later.groupBy("id", "edition").agg(F.array_sort(F.collect_set(copy)).alias("copies"))


def _runs(copies: list[dict]) -> list[tuple[int, int, set]]:
    """Word ranges that copies cover together, with the ids that keep them."""
    runs: list[tuple[int, int, set]] = []
    for copy in copies:
        start, end, ids = copy["first_word"], copy["first_word"] + copy["words"], {copy["kept_in"]}
        if runs and runs[-1][1] >= start:
            start, last, others = runs.pop()
            end, ids = max(end, last), ids | others
        runs.append((start, end, ids))
    return runs


def _without(text: str, runs: list[tuple[int, int, set]]) -> str:
    """The text without the given ranges of words and the white space after them."""
    data = text.encode()
    space = _SPACE[np.frombuffer(b"\n" + data, np.uint8)]
    starts = [*np.flatnonzero(~space[1:] & space[:-1]).tolist(), len(data)]
    kept, at = [], 0
    for first, end, _ in runs:
        kept.append(data[at : starts[first]])
        at = starts[end]
    return b"".join([*kept, data[at:]]).decode().rstrip()


def _unused(name: str, docs: DataFrame) -> str:
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return name


def _with_cuts(docs: DataFrame, min_words: int, id_col: str, text_col: str) -> tuple[DataFrame, str]:
    """``docs`` with one more column: the new text, number of words cut, and ids of kept copies."""
    edition = F.xxhash64(F.col(text_col))
    named = docs.select(F.col(id_col).alias("id"), edition.alias("edition"), F.col(text_col).alias("text"))
    cut = _unused("cut", docs)
    copies = _later_copies(named, min_words).toDF(*(_unused(name, docs) for name in ("id", "edition", "copies")))
    own_id, own_edition, own_copies = copies.columns
    kind = docs.schema[id_col].dataType.simpleString()

    @F.pandas_udf(f"text string, words int, kept_in array<{kind}>")
    def shorten(text: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = []
        for old, parts in zip(text, found, strict=True):
            runs = _runs(parts) if parts is not None else []
            kept_in = sorted({i for *_, ids in runs for i in ids if i is not None})
            rows.append((_without(old, runs) if runs else old, sum(b - a for a, b, _ in runs), kept_in))
        return pd.DataFrame(rows, columns=["text", "words", "kept_in"])

    same = F.col(id_col).eqNullSafe(F.col(own_id)) & (edition == F.col(own_edition))
    joined = docs.join(copies, same, "left")
    return joined.withColumn(cut, shorten(F.col(text_col), F.col(own_copies))).drop(*copies.columns), cut


def find_repeats(
    docs: DataFrame, min_words: int = 15, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every row's id, its ``text`` without repeated passages, and what was cut.

    ``words_cut`` counts the words cut and ``kept_in`` lists the ids of documents
    that keep them. Of equal passages the one in the smallest id stays, the first in
    a text before later ones. Chunks are cut where at least ``min_words`` words in a row
    stand in one other place; a copied passage of 50 words nearly always holds such chunks. Null texts stay null,
    and a text of nothing but copies becomes empty. Rows with equal id and text
    count as one document and are treated alike; a null id comes before others.
    """
    cut, name = _with_cuts(docs.select(id_col, text_col), min_words, id_col, text_col)
    return cut.select(
        id_col, F.col(f"{name}.text").alias("text"), F.col(f"{name}.words").alias("words_cut"),
        F.col(f"{name}.kept_in").alias("kept_in"),
    )


def cut_repeats(
    docs: DataFrame, min_words: int = 15, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The rows of ``docs``, with all columns, their texts without repeated passages."""
    cut, name = _with_cuts(docs, min_words, id_col, text_col)
    return cut.withColumn(text_col, F.col(f"{name}.text")).select(docs.columns)
