"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints are cut into blocks. Two that differ in at most d bits agree in all
but d blocks, so they share a key made of the other blocks. Joining on these keys
finds every close pair, and counting differing bits keeps the true ones. Equal
fingerprints are one node throughout, however many documents have them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from orderlake.llm.arrow_text import text_slices, texts
from orderlake.llm.components import connected_components
from orderlake.sources.storage import reliable_checkpoint

SEED = 42
_BLOCKS = 4
_FEW = 32  # members up to which the pairs of a key are compared one by one
_PART = 1 << 17


def fingerprint(text: str, shingle_words: int) -> int:
    """Bit i is 1 if set in over half of the text's shingle hashes.

    Words are what white space (ASCII) parts, with A-Z in lower case. A text of
    fewer words is one shingle; a text without words has fingerprint 0.
    """
    data = text.encode().lower().split()
    if not data:
        return 0
    shingles = map(b" ".join, zip(*(data[i:] for i in range(shingle_words)), strict=False))
    if len(data) < shingle_words:
        shingles = iter([b" ".join(data)])
    number = max(1, len(data) - shingle_words + 1)
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, number)
    ones = np.zeros(64, np.int64)
    for start in range(0, number, _PART):
        octets = hashes[start : start + _PART].astype(">u8").view(np.uint8)
        ones += np.unpackbits(octets).reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > number).view(">i8")[0])


def fingerprints(
    docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The id column and ``fingerprint`` (64 bits as long) of every row; null counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = pa.array([fingerprint(t, shingle_words) for t in texts(part)], pa.int64())
            yield pa.RecordBatch.from_arrays([part.column("id"), found], ["id", "fingerprint"])

    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = named.schema["id"].dataType.simpleString()
    return named.mapInArrow(run, f"id {kind}, fingerprint long").withColumnRenamed("id", id_col)


def _keys(fingerprint: str) -> Column:
    """One key for each way to leave out two of four blocks of 16 bits."""
    masks = []
    for chosen in combinations(range(_BLOCKS), 2):
        mask = sum(0xFFFF << 16 * block for block in chosen)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    kept = [F.struct(F.lit(i).alias("blocks"), F.col(fingerprint).bitwiseAND(F.lit(m).cast("long")).alias("bits"))
            for i, m in enumerate(masks)]
    return F.array(*kept)


def close_fingerprints(distinct: DataFrame, max_bits: int = 2) -> DataFrame:
    """Edges ``a``, ``b`` that connect all fingerprints of at most ``max_bits`` (0 to 2) bits' difference.

    Every edge joins two fingerprints that close. Keys of few members give all
    their close pairs. In a key of many members the pairs could be as many as the
    square of their number; there, fingerprints that have a neighbour in common
    (one bit away from both) are each linked to the smallest of them instead, which
    connects the same fingerprints.
    """
    if not 0 <= max_bits <= _BLOCKS - 2:
        raise ValueError("fingerprints can be linked at 0, 1 or 2 differing bits")
    keyed = distinct.select("fingerprint", F.explode(_keys("fingerprint")).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("members")).filter("members > 1")
    shared = keyed.join(sizes, "key")
    few = shared.filter(F.col("members") <= _FEW)
    pairs = few.select("key", F.col("fingerprint").alias("a")).join(
        few.select("key", F.col("fingerprint").alias("b")), "key"
    )
    close = pairs.filter((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
    many = shared.filter(F.col("members") > _FEW).select("fingerprint").distinct()
    bits = F.expr("transform(sequence(0, 63), i -> shiftleft(1L, i))")
    if max_bits == 2:
        near = F.expr("array_append(transform(bits, x -> struct(0L as bit, fingerprint ^ x as rest)), struct(0L as bit, fingerprint as rest))")
    else:
        near = F.expr("transform(bits, x -> struct(x as bit, fingerprint & ~x as rest))")
    around = many.select("fingerprint", bits.alias("bits")).select("fingerprint", F.explode(near).alias("near"))
    least = around.groupBy("near").agg(F.min("fingerprint").alias("a"), F.count("*").alias("n")).filter("n > 1")
    stars = around.join(least, "near").select("a", F.col("fingerprint").alias("b")).filter("a != b")
    return (close.select("a", "b").unionByName(stars) if max_bits else close.select("a", "b")).distinct()


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_bits: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The id column, ``fingerprint`` (long) and ``component_id`` of every row.

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest id that links reach. Null and empty texts have
    fingerprint 0 and are linked like others. Repeated rows each appear; a null id
    is never a component's id unless the component has no other.
    """
    marked = reliable_checkpoint(fingerprints(docs, shingle_words, id_col, text_col))
    distinct = marked.groupBy("fingerprint").agg(F.min(id_col).alias("least_id"))
    found = connected_components(close_fingerprints(distinct.select("fingerprint"), max_bits))
    placed = reliable_checkpoint(
        distinct.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
            "fingerprint", "least_id", F.coalesce("component", "fingerprint").alias("component")
        )
    )
    least = placed.groupBy("component").agg(F.min("least_id").alias("component_id"))
    ids = placed.join(least, "component").select("fingerprint", "component_id")
    return marked.join(ids, "fingerprint").select(id_col, "fingerprint", "component_id")


def keep_one_of_each(
    docs: DataFrame,
    shingle_words: int = 3,
    max_bits: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row of every component, with all columns of ``docs``.

    It is the row with the smallest id; rows without an id stay only in components
    that have no other. Of different texts with that id the one with the smallest
    digest stays, and of rows equal in id and text any one.
    """
    key = F.struct(
        F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), F.sha2(F.col(text_col), 256).alias("digest")
    )
    keyed = docs.select(key.alias("key"), F.col(text_col).alias("text"))
    members = near_duplicates(keyed, shingle_words, max_bits, "key", "text")
    kept = members.filter(F.col("key") == F.col("component_id")).groupBy(F.col("key").alias("kept_key"))
    kept = reliable_checkpoint(kept.agg(F.count("*").alias("kept_rows")))
    same = key == kept["kept_key"]
    single = docs.join(kept.filter("kept_rows = 1"), same, "left_semi")
    if kept.filter("kept_rows > 1").isEmpty():
        return single
    repeated = docs.join(kept.filter("kept_rows > 1"), same, "left_semi")
    return single.unionByName(repeated.dropDuplicates([id_col, text_col]))
