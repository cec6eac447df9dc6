"""The documents that match a text best, by how often they hold its words.

Documents are read once, into one short row each: their length and the occurrences of the
words that are searched for. Statistics of the whole corpus follow from these rows. The
ranking then works through them shard by shard. A shard keeps a posting list for each
word and cuts it into blocks of similar documents. A block's summary is, word by word, the
greatest weight that any of its documents reaches, so no document of the block can score
more than the summary does. A block is left out only if that bound is below the score of
the last place; all other documents are scored in full. Weights are whole numbers, hence
results do not depend on shards or blocks.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from orderlake.llm.arrow_text import list_array, text_slices
from orderlake.llm.plain_words import DIGITS, LETTERS, word_table, words
from orderlake.sources.storage import reliable_checkpoint

_TABLE = word_table(LETTERS | DIGITS)
_ITEM_CHARS = 1 << 20  # texts searched for in one pass over the documents
_SHARD_CELLS = 1 << 22  # documents times words of a shard
_BLOCK_DOCS = 32
_DIRECTIONS = 16
_NO_ID = np.iinfo(np.int64).max


@dataclass
class Queries:
    """Searched texts by number: their words as numbers, and how often each stands there."""

    terms: list[np.ndarray]
    repeats: list[np.ndarray]
    words: dict[bytes, int]


def _queries(texts: list[str]) -> Queries:
    known: dict[bytes, int] = {}
    terms, repeats = [], []
    for text in texts:
        counts = Counter(words(text, _TABLE))
        terms.append(np.array([known.setdefault(w, len(known)) for w in counts], np.int64))
        repeats.append(np.array(list(counts.values()), np.float64))
    return Queries(terms, repeats, known)


def _reader(known: dict[bytes, int]):
    """A function that turns texts into their length in words and the counts of known ones."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            lengths, sizes, terms, times = [], [], [], []
            for text in part.column("text").to_pylist():
                found = words(text, _TABLE)
                counts = Counter(found)
                own = [w for w in counts if w in known] if len(counts) < len(known) else [w for w in known if w in counts]
                lengths.append(len(found))
                sizes.append(len(own))
                terms += [known[w] for w in own]
                times += [counts[w] for w in own]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id"), pa.array(lengths, pa.int64()),
                    list_array(np.array(terms, np.int32), np.array(sizes), pa.int32()),
                    list_array(np.array(times, np.int32), np.array(sizes), pa.int32()),
                ],
                ["id", "n", "terms", "times"],
            )

    return read


def term_weight(documents: int, holding: int) -> int:
    """Weight of a word that ``holding`` of all documents have: the rarer, the more."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def occurrence_weights(times: np.ndarray, lengths: np.ndarray, documents: int, words_in_all: int) -> np.ndarray:
    """Weight of ``times`` occurrences in documents of these lengths; repeats count ever less."""
    # Python integers where a very long document would overflow 64 bits.
    big = len(lengths) and int(lengths.max()) * 75 * documents >= 2**63
    lengths = lengths.astype(object) if big else lengths
    norm = (100 - 75 + 75 * lengths * documents // max(words_in_all, 1)).astype(np.int64)
    return 1_000_000_000 * times.astype(np.int64) // (1000 * times.astype(np.int64) + 8 * norm)


class Shard:
    """Posting lists of some documents, in blocks of similar ones with a summary each."""

    def __init__(self, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, documents: int, words: int):
        # Weights stay below a million and are exact in single precision.
        self.weights = np.zeros((documents, words), np.float32)
        self.weights[rows, terms] = weights
        # Directions of documents in a few fixed random dimensions, to tell which are alike.
        spread = np.random.default_rng(0).standard_normal((words, _DIRECTIONS), np.float32)
        points = self.weights @ spread
        points /= np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1e-9)
        order = np.argsort(terms, kind="stable")
        held, starts = np.unique(terms[order], return_index=True)
        self.blocks: list[np.ndarray] = []
        self.of_term: dict[int, range] = {}
        for term, own in zip(held.tolist(), np.split(rows[order], starts[1:]), strict=True):
            first = len(self.blocks)
            self.blocks += _alike(own, points)
            self.of_term[term] = range(first, len(self.blocks))
        self.summaries = np.empty((len(self.blocks), words), np.float32)
        for summary, block in zip(self.summaries, self.blocks, strict=True):
            self.weights[block].max(0, out=summary)

    def search(self, terms: np.ndarray, weights: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Documents that can score ``least`` or more for a query, and their scores."""
        numbers = [b for term in terms.tolist() for b in self.of_term.get(term, ())]
        if not numbers:
            return np.zeros(0, np.int64), np.zeros(0)
        bounds = self.summaries[np.ix_(numbers, terms)].astype(np.float64) @ weights
        open_blocks = [self.blocks[numbers[i]] for i in np.flatnonzero(bounds >= least)]
        found = np.unique(np.concatenate(open_blocks)) if open_blocks else np.zeros(0, np.int64)
        # Sums of whole numbers below 2^53 are exact.
        return found, self.weights[np.ix_(found, terms)].astype(np.float64) @ weights


def _alike(own: np.ndarray, points: np.ndarray) -> list[np.ndarray]:
    """A posting list in blocks: every document joins the nearest of evenly taken ones."""
    if len(own) <= _BLOCK_DOCS:
        return [own]
    centres = own[:: _BLOCK_DOCS]
    nearest = np.argmax(points[own] @ points[centres].T, axis=1)
    order = np.argsort(nearest, kind="stable")
    return np.split(own[order], np.flatnonzero(np.diff(nearest[order])) + 1)


def _ranker(queries: Queries, weight_of: np.ndarray, documents: int, words_in_all: int, top: int):
    """A function from document rows to the best ones of its task for every query."""
    weights = [weight_of[t] * r for t, r in zip(queries.terms, queries.repeats, strict=True)]

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = [np.zeros(0, np.int64)] * len(weights)
        scores = [np.zeros(0)] * len(weights)
        size = max(1, _SHARD_CELLS // max(len(queries.words), 1))
        for batch in batches:
            for part in (batch.slice(at, size) for at in range(0, batch.num_rows, size)):
                lists = part.column("terms")
                sizes = np.diff(lists.offsets.to_numpy())
                if not sizes.sum():
                    continue
                rows = np.repeat(np.arange(part.num_rows), sizes)
                lengths = part.column("n").to_numpy()[rows]
                times = part.column("times").flatten().to_numpy()
                own = part.column("id").fill_null(_NO_ID).to_numpy()
                value = occurrence_weights(times, lengths, documents, words_in_all)
                shard = Shard(rows, lists.flatten().to_numpy(), value, part.num_rows, len(queries.words))
                for number, (terms, weight) in enumerate(zip(queries.terms, weights, strict=True)):
                    least = scores[number][-1] if len(scores[number]) == top else 1
                    found, score = shard.search(terms, weight, least)
                    found, score = found[score >= max(least, 1)], score[score >= max(least, 1)]
                    if len(found):
                        id_of = np.concatenate([ids[number], own[found]])
                        score = np.concatenate([scores[number], score])
                        best = np.lexsort([id_of, -score])[:top]
                        ids[number], scores[number] = id_of[best], score[best]
        number = np.repeat(np.arange(len(ids), dtype=np.int32), [len(i) for i in ids])
        flat = np.concatenate([np.zeros(0, np.int64), *ids])
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(number), pa.array(flat, mask=flat == _NO_ID),
                pa.array(np.concatenate([np.zeros(0), *scores]).astype(np.int64)),
            ],
            ["item", "id", "score"],
        )

    return rank


def _blocks(items: DataFrame) -> Iterator[list]:
    """Searched rows in groups of bounded text size."""
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    number = total // _ITEM_CHARS + 1
    for block in range(number):
        yield items.filter(F.pmod(F.xxhash64("key", "text"), F.lit(number)) == block).collect()


def search(
    docs: DataFrame,
    items: DataFrame,
    top: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """The ``top`` documents for the text of every item, best first.

    Columns: the item's id, ``rank`` from 1, the document's id (a long) and ``score``. Only
    scores above 0 count; equal ones go by ascending id, null ids last. Words are runs of
    digits, letters and other non-ASCII characters, A-Z lower-cased. Null and empty texts
    and items match nothing. Repeated documents each take a place; a repeated item with
    its text is searched for once. Other columns are ignored.
    """
    spark = docs.sparkSession
    named = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    wanted = items.select(F.col(item_id_col).alias("key"), F.col(item_text_col).alias("text")).dropna(subset="text").distinct()
    key_type = to_arrow_type(wanted.schema["key"].dataType)
    found = None
    for block in _blocks(wanted):
        queries = _queries([row["text"] for row in block])
        rows = named.mapInArrow(_reader(queries.words), "id long, n long, terms array<int>, times array<int>")
        rows = reliable_checkpoint(rows.filter("n > 0"))
        documents, words_in_all = rows.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        holding = rows.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
        weight_of = np.zeros(max(len(queries.words), 1))
        for term, count in holding:
            weight_of[term] = term_weight(documents, count)
        rank = _ranker(queries, weight_of, documents, words_in_all, top)
        best = rows.mapInArrow(rank, "item int, id long, score long")
        places = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
        best = best.withColumn("rank", F.row_number().over(places)).filter(F.col("rank") <= top)
        keys = pa.table({"item": pa.array(range(len(block)), pa.int32()), "key": pa.array([r["key"] for r in block], key_type)})
        # As many rows as the block has items.
        best = best.join(F.broadcast(spark.createDataFrame(keys)), "item")
        best = best.select(F.col("key").alias(item_id_col), "rank", F.col("id").alias(id_col), "score")
        found = best if found is None else found.unionByName(best)
    return found
