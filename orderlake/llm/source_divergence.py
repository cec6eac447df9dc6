"""How the sources of a language differ in the words they use.

Each source's share of a word is smoothed, and two shares p and q differ by
``(p - q)^2 / q`` in whole numbers, so results are exact however the work is split.

A share depends on the word's count alone. Terms are dealt into chunks, and within a
chunk every (source, count) has a bitmap of the terms with that count. The AND of two
bitmaps and its population count tell how many terms two sources share at a pair of
counts; the difference of the shares is worked out once for all of these. Terms that
a source lacks are the complement of all its bitmaps.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.arrow_text import text_slices
from orderlake.llm.plain_words import LETTERS, word_table, words
from orderlake.sources.storage import reliable_checkpoint

SCALE = 1_000_000_000
_HELD_TERMS = 400_000  # counted terms that a task holds before it passes them on
_TABLE = word_table(LETTERS)
_COUNTED = pa.schema(
    [("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()), ("docs", pa.int64())]
)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source, summed within a task."""
    seen: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

    def summed() -> Iterator[pa.RecordBatch]:
        for (lang, source), (times, docs) in seen.items():
            terms = list(times)
            columns = [
                pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()),
                pa.array(terms, pa.binary()).cast(pa.string()), pa.array(list(times.values()), pa.int64()),
                pa.array([docs[t] for t in terms], pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, schema=_COUNTED)
        seen.clear()

    held = 0
    for part in text_slices(batches):
        keys = zip(part.column("lang").to_pylist(), part.column("source").to_pylist(), strict=True)
        for key, text in zip(keys, part.column("text").to_pylist(), strict=True):
            found = words(text, _TABLE)
            times, docs = seen[key]
            before = len(times)
            times.update(found)
            docs.update(set(found))
            held += len(times) - before
        if held > _HELD_TERMS:
            yield from summed()
            held = 0
    yield from summed()


def _shares(counts: np.ndarray, total: int, terms: int) -> np.ndarray:
    """Smoothed shares in billionths; Python integers where 64 bits might not do."""
    counts = np.asarray(counts, np.int64)
    if len(counts) and counts.max() >= 2**33:
        counts = counts.astype(object)
    return 1 + SCALE * (counts + 1) // (total + terms)


def _distance(p, q):
    return (p - q) * (p - q) // q


class CountBitmaps:
    """The terms of one source in a chunk: a bitmap of term numbers for every count."""

    def __init__(self, numbers: np.ndarray, counts: np.ndarray, terms: int):
        self.count_of = np.zeros(terms, np.int64)
        self.count_of[numbers] = counts
        self.levels: dict[int, int] = {}
        order = np.argsort(counts, kind="stable")
        values, starts = np.unique(counts[order], return_index=True)
        for value, own in zip(values.tolist(), np.split(numbers[order], starts[1:]), strict=True):
            marks = np.zeros(terms, bool)
            marks[own] = True
            self.levels[value] = int.from_bytes(np.packbits(marks, bitorder="little").tobytes(), "little")
        self.any = 0
        for level in self.levels.values():
            self.any |= level


def joint_counts(a: CountBitmaps, b: CountBitmaps, terms: int) -> Iterator[tuple[int, int, int]]:
    """Pairs of counts that terms have in two sources, with the number of such terms."""
    for count, level in a.levels.items():
        shared = level & b.any
        if lacking := level.bit_count() - shared.bit_count():
            yield count, 0, lacking
        while shared:
            # The lowest term left names the next count that occurs in b.
            other = int(b.count_of[(shared & -shared).bit_length() - 1])
            both = shared & b.levels[other]
            yield count, other, both.bit_count()
            shared ^= both
    for other, level in b.levels.items():
        if lacking := (level & ~a.any).bit_count():
            yield 0, other, lacking
    if lacking := terms - (a.any | b.any).bit_count():
        yield 0, 0, lacking


def _compare_chunk(top: int):
    """A function that compares all sources of a language over one chunk of its terms."""

    def compare(key: tuple, counted: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        number, names = pd.factorize(counted["term"])
        terms = len(names)
        kept, lang_total = int(members["kept"].iloc[0]), int(members["lang_total"].iloc[0])
        totals = dict(zip(members["source"], members["total"].tolist(), strict=True))
        rows = []
        bitmaps, share = {}, {}
        where = counted.groupby("source", sort=False).indices
        for source, total in totals.items():
            at = where.get(source, np.zeros(0, np.int64))
            counts = counted["n"].to_numpy()[at]
            bitmaps[source] = CountBitmaps(number[at], counts, terms)
            levels = [0, *bitmaps[source].levels]
            share[source] = dict(zip(levels, map(int, _shares(np.array(levels), total, kept)), strict=True))
            p = _shares(counts, total, kept)
            q = _shares(counted["lang_n"].to_numpy()[at], lang_total, kept)
            more = np.flatnonzero(p > q)
            value = _distance(p[more], q[more])
            # Equal values at the end of the list are all kept here; the names decide later.
            if len(more) > top:
                least = np.sort(value)[-top]
                more, value = more[value >= least], value[value >= least]
            best = sorted(zip((-value).tolist(), (names[i].encode() for i in number[at[more]]), strict=True))[:top]
            rows += [(source, "term", term.decode(), -negative) for negative, term in best]
        sources = list(totals)
        for i, first in enumerate(sources):
            for second in sources[i + 1 :]:
                forth = back = 0
                p, q = share[first], share[second]
                for a, b, n in joint_counts(bitmaps[first], bitmaps[second], terms):
                    forth += n * _distance(p[a], q[b])
                    back += n * _distance(q[b], p[a])
                rows += [(first, "pair", second, forth), (second, "pair", first, back)]
        out = pd.DataFrame(rows, columns=["source", "part", "item", "value"])
        out.insert(0, "lang", key[0])
        return out

    return compare


def audit_sources(docs: DataFrame, least_docs: int = 3, top: int = 200, chunk_terms: int = 1 << 15) -> DataFrame:
    """How far each source is from the others of its language, and the terms it overuses.

    Rows with ``part`` 'pair' give the distance to every other source (``item``) over all
    terms that at least ``least_docs`` documents of the language hold; rows with 'term' give
    the ``top`` terms that the source uses most beyond its language. ``rank`` orders the rows
    of a source and part by descending ``value``, then by ``item``.

    Terms are runs of letters and other non-ASCII characters, A-Z lower-cased. Null text,
    language and source count as empty text; a source without terms is compared like any
    other; repeated rows count as often as they stand. Other columns are ignored.
    """
    texts = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    by_term = Window.partitionBy("lang", "term").orderBy("source")
    whole_term = by_term.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    schema = "lang string, source string, term string, n long, docs long"
    counted = (
        # The sums of one term stay together from here on, so this is the only shuffle of terms.
        texts.mapInArrow(_count_terms, schema).repartition("lang", "term")
        .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .withColumn("lang_docs", F.sum("docs").over(whole_term))
        .withColumn("lang_n", F.sum("n").over(whole_term))
        .withColumn("first", F.row_number().over(by_term) == 1)
        .filter(F.col("lang_docs") >= least_docs)
        .select("lang", "source", "term", "n", "lang_n", "first")
    )
    counted = reliable_checkpoint(counted)
    sizes = counted.groupBy("lang").agg(F.count_if("first").alias("kept"), F.sum("n").alias("lang_total"))
    sizes = sizes.withColumn("chunks", F.ceil(F.col("kept") / chunk_terms))
    totals = counted.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = reliable_checkpoint(
        texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").fillna(0, ["total"])
    )
    members = groups.join(sizes, "lang").withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    chunked = counted.join(sizes.select("lang", "chunks"), "lang").withColumn(
        "chunk", F.pmod(F.xxhash64("term"), F.col("chunks"))
    )
    parts = reliable_checkpoint(
        chunked.select("lang", "chunk", "term", "source", "n", "lang_n").groupBy("lang", "chunk")
        .cogroup(members.select("lang", "chunk", "source", "total", "kept", "lang_total").groupBy("lang", "chunk"))
        .applyInPandas(_compare_chunk(top), "lang string, source string, part string, item string, value long")
    )
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.select("lang", "source").join(others, "lang").filter("source <> item")
    sums = parts.filter("part = 'pair'").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = pairs.join(sums, ["lang", "source", "item"], "left").fillna(0, ["value"]).withColumn("part", F.lit("pair"))
    ranked = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    found = pairs.unionByName(parts.filter("part = 'term'")).withColumn("rank", F.row_number().over(ranked))
    return found.filter((F.col("part") == "pair") | (F.col("rank") <= top)).select(
        "lang", "source", "part", "item", "value", "rank"
    )
