"""Nearest neighbours from a permutation index over pivots.

A vector is represented by the order of its nearest pivots. Inverted files list,
for each pivot, the vectors that have it among their nearest and at which rank.
A query reads the files of its own pivots, ranks vectors by footrule distance (how
far the ranks differ in all), and the best of them are compared exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.sources.storage import reliable_checkpoint

_BLOCK_ROWS = 16_384  # vectors that share one set of inverted files
_QUERY_ROWS = 4_096  # queries that visit a block together


def usable(vector: str):
    """Whether a vector can be compared: not null or empty, all finite, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


class PivotFiles:
    """Inverted files of one block of vectors (rows of a matrix of unit vectors)."""

    def __init__(self, units: np.ndarray, pivots: np.ndarray, length: int):
        self._pivots, self._length = pivots, min(length, len(pivots))
        nearest = self.nearest(units)
        row, rank = np.indices(nearest.shape, np.int32)
        order = np.argsort(nearest, axis=None, kind="stable")
        self._rows, self._ranks = row.ravel()[order], rank.ravel()[order]
        self._ends = np.searchsorted(nearest.ravel()[order], np.arange(len(pivots) + 1))
        self._size = len(units)

    def nearest(self, units: np.ndarray) -> np.ndarray:
        """The pivots nearest to each vector, nearest first."""
        return np.argsort(-(units @ self._pivots.T), axis=1, kind="stable")[:, : self._length]

    def closest(self, pivots: np.ndarray, number: int) -> np.ndarray:
        """Rows of least footrule distance to a query with these nearest pivots."""
        if number >= self._size:
            return np.arange(self._size)
        agreement = np.zeros(self._size, np.int32)
        for rank, pivot in enumerate(pivots):
            own = slice(self._ends[pivot], self._ends[pivot + 1])
            # A missing pivot counts as one place behind the last.
            agreement[self._rows[own]] += 2 * self._length - rank - self._ranks[own] - abs(rank - self._ranks[own])
        return np.argpartition(-agreement, number)[:number]


def _search(
    vectors: pd.DataFrame, queries: pd.DataFrame, pivots: np.ndarray, top: int, length: int, share: float
) -> pd.DataFrame:
    """The nearest of a block's vectors for each query; ``ids`` are those of equal vectors."""
    found = []
    data, asked = np.stack(vectors["vector"]), np.stack(queries["vector"])
    files = PivotFiles(data / np.linalg.norm(data, axis=1, keepdims=True), pivots, length)
    nearest = files.nearest(asked / np.linalg.norm(asked, axis=1, keepdims=True))
    ids = vectors["ids"].to_list()
    number = max(4 * top, int(np.ceil(share * len(data))))
    for query, vector, own in zip(queries["query_id"], asked, nearest, strict=True):
        rows = files.closest(own, number)
        scores = data[rows] @ vector
        kept = min(top + 1, len(rows))
        least = np.partition(scores, len(rows) - kept)[len(rows) - kept]
        best = np.flatnonzero(scores >= least)
        for row in rows[best]:
            score = float(np.dot(data[row], vector))
            found.extend((query, i, score) for i in ids[row] if i != query)
    return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    top: int = 20,
    pivots: int = 128,
    length: int = 32,
    share: float = 0.3,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``top`` vectors of largest inner product with each query, found by the index.

    Columns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the
    smaller id, and a query does not find its own id. ``pivots`` vectors chosen by a
    hash of their ids are the sample that the index is fitted on; every vector is
    indexed. In each block of vectors the ``share`` with the least footrule distance
    is compared exactly. Rows whose id is null, or whose vector is null, empty, all
    zero or not finite, take no part. Equal vectors are indexed once with their
    smallest ids, as many as can be among the nearest; repeated rows count once.
    """
    spark = vectors.sparkSession
    exact = F.col("raw").cast("array<double>")

    def clean(df: DataFrame) -> DataFrame:
        named = df.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("raw"))
        return named.withColumn("vector", exact).filter(F.col("vec_id").isNotNull() & usable("vector")).drop("raw")

    rows = clean(vectors).dropDuplicates(["vec_id"])
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).toPandas()
    if sample.empty:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    chosen = np.stack(sample["vector"])
    chosen = chosen / np.linalg.norm(chosen, axis=1, keepdims=True)
    few = rows.withColumn(
        "copy", F.expr("row_number() over (partition by vector order by vec_id)")
    ).filter(F.col("copy") <= top + 1)
    distinct = reliable_checkpoint(few.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    blocks = max(1, -(-distinct.count() // _BLOCK_ROWS))
    asked = reliable_checkpoint(clean(queries).dropDuplicates(["vec_id"]).withColumnRenamed("vec_id", "query_id"))
    groups = max(1, -(-asked.count() // _QUERY_ROWS))
    # Every group of queries visits every block of vectors.
    placed = distinct.withColumn("block", F.pmod(F.xxhash64(F.col("ids")[0]), F.lit(blocks))).withColumn(
        "queries", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long")))
    )
    visiting = asked.withColumn("queries", F.pmod(F.xxhash64("query_id"), F.lit(groups))).withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    )

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return _search(left, right, chosen, top, length, share)

    found = (
        placed.groupBy("block", "queries")
        .cogroup(visiting.groupBy("block", "queries"))
        .applyInPandas(search, "query_id long, vec_id long, score double")
    )
    order = "row_number() over (partition by query_id order by score desc, vec_id)"
    return found.withColumn("rank", F.expr(order)).filter(F.col("rank") <= top).select(
        "query_id", "rank", "vec_id", "score"
    )
