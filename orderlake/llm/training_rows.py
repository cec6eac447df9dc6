"""Choosing the labelled rows that a model is fitted on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document belongs to the fold that no model learns from.

    A null id counts as the empty text.
    """
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % FOLDS == 0


def hash_cut(rows: int, wanted: int) -> int:
    """The 64-bit hash below which about ``wanted`` of so many rows fall."""
    return min((1 << 64) * wanted // max(rows, wanted, 1), (1 << 64) - 1) - (1 << 63)


def sample_by_class(rows: DataFrame, class_col: str, id_col: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each class (all, if it has no more), the same on every run.

    Rows are taken by a hash of their id up to a cut-off that follows from the
    class's size, so neither the order nor the partitioning of rows matters.
    """
    taken = F.lit(False)
    for size in rows.groupBy(class_col).count().collect():
        cut = F.lit(hash_cut(size["count"], per_class)).cast("long")
        taken = F.when(F.col(class_col) == size[class_col], F.xxhash64(F.col(id_col)) <= cut).otherwise(taken)
    return rows.filter(taken)
