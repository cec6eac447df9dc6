"""Benchmark items inside documents, found by exact pieces and verified by edit distance.

An item may differ from its copy in a document by some edits, its error budget.
Cut into one piece more than the budget, it must have a piece without an edit. An
automaton finds all pieces of all items in one pass over a text, and where one
occurs, Myers's bit-parallel algorithm computes the item's least distance there.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from orderlake.llm.arrow_text import text_slices, texts

_BLOCK_CHARS = 4_000_000  # item text that one pass over the documents looks for


def plain(text: str) -> str:
    """Lower-case text with single spaces, in which copies are sought."""
    return " ".join(text.lower().split())


def edit_distance_within(item: str, text: str) -> tuple[int, int]:
    """Least edit distance between the item and any part of the text, and where that part ends."""
    places: dict[str, int] = {}
    for i, letter in enumerate(item):
        places[letter] = places.get(letter, 0) | 1 << i
    size = len(item)
    whole, last = (1 << size) - 1, 1 << size - 1
    more, less, distance = whole, 0, size
    best, end = size, 0
    for j, letter in enumerate(text, 1):
        equal = places.get(letter, 0)
        across = (((equal & more) + more) ^ more) | equal | less
        up = less | ~(across | more) & whole
        down = more & across
        distance += bool(up & last) - bool(down & last)
        up, down = up << 1 & whole, down << 1 & whole
        upright = equal | less
        more = (down | ~(upright | up)) & whole
        less = up & upright
        if distance < best:
            best, end = distance, j
    return best, end


class ItemFinder:
    """Finds copies of items that differ by at most ``error_rate`` edits a character."""

    def __init__(self, items: list[tuple[object, str]], error_rate: float):
        self._items = [(key, text, int(len(text) * error_rate)) for key, text in items if text]
        self._pieces = ahocorasick.Automaton()
        owners: dict[str, list[tuple[int, int]]] = {}
        for number, (_, text, budget) in enumerate(self._items):
            cuts = np.linspace(0, len(text), budget + 2).astype(int)
            for start, end in zip(cuts[:-1], cuts[1:], strict=True):
                owners.setdefault(text[start:end], []).append((number, int(end)))
        for piece, found in owners.items():
            self._pieces.add_word(piece, found)
        self._pieces.make_automaton()

    def find(self, text: str) -> dict[int, tuple[int, int]]:
        """For each item found in a plain text: least distance and where that copy ends."""
        found: dict[int, tuple[int, int]] = {}
        if not self._items:
            return found
        tried = set()
        for at, owners in self._pieces.iter(text):
            for number, end in owners:
                _, item, budget = self._items[number]
                start = at + 1 - end  # where the item would begin without edits
                if (number, start) in tried or found.get(number, (1,))[0] == 0:
                    continue
                tried.add((number, start))
                low = max(0, start - budget)
                distance, stop = edit_distance_within(item, text[low : start + len(item) + budget])
                if distance <= budget and distance < found.get(number, (budget + 1,))[0]:
                    found[number] = distance, low + stop
        return found

    def key(self, number: int) -> object:
        return self._items[number][0]


def _blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[object, str]]]:
    """The items in groups of bounded text size, each small enough to send to all tasks."""
    named = items.select(F.col(id_col).alias("key"), F.col(text_col).alias("text")).dropna().distinct()
    total = named.agg(F.sum(F.length("text"))).first()[0] or 0
    number = total // _BLOCK_CHARS + 1
    for block in range(number):
        own = named.filter(F.pmod(F.xxhash64("key", "text"), F.lit(number)) == block)
        yield [(row["key"], plain(row["text"])) for row in own.orderBy("key", "text").collect()]


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    error_rate: float = 0.08,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """One row for each document and item that it holds a copy of.

    Columns: both ids, ``distance`` (edits between the item and its closest copy)
    and ``copy_end`` (character at which that copy ends in the lower-case text with
    single spaces). Null and empty texts and items match nothing. Repeated
    documents each give their rows, and other columns are ignored.
    """
    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kinds = named.schema["id"].dataType.simpleString(), items.schema[item_id_col].dataType.simpleString()
    schema = f"id {kinds[0]}, item {kinds[1]}, distance int, copy_end long"
    item_type = to_arrow_type(items.schema[item_id_col].dataType)
    found = None
    for block in _blocks(items, item_id_col, item_text_col):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            finder = ItemFinder(shared.value, error_rate)
            for part in text_slices(batches):
                rows = [
                    (i, finder.key(n), distance, end)
                    for i, text in enumerate(texts(part))
                    for n, (distance, end) in sorted(finder.find(plain(text)).items())
                ]
                at, keys, distances, ends = map(list, zip(*rows, strict=True)) if rows else ([], [], [], [])
                ids = part.column("id").take(pa.array(at, pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(keys, item_type), pa.array(distances, pa.int32()), pa.array(ends, pa.int64())],
                    ["id", "item", "distance", "copy_end"],
                )

        leaks = named.mapInArrow(run, schema)
        found = leaks if found is None else found.unionByName(leaks)
    return found.withColumnsRenamed({"id": id_col, "item": item_id_col})


def _is_clean(shared: Broadcast, error_rate: float):
    """A column function from text to whether it holds none of the shared items."""

    @F.pandas_udf("boolean")
    def clean(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = ItemFinder(shared.value, error_rate)
        for batch in series:
            yield batch.map(lambda text: not (text and finder.find(plain(text)))).astype(bool)

    return clean


def drop_leaks(
    docs: DataFrame, items: DataFrame, error_rate: float = 0.08, text_col: str = "text"
) -> DataFrame:
    """The rows of ``docs``, with all columns, whose text holds no copy of an item."""
    for block in _blocks(items, "item_id", "text"):
        shared = docs.sparkSession.sparkContext.broadcast(block)
        docs = docs.filter(_is_clean(shared, error_rate)(F.col(text_col)))
    return docs
