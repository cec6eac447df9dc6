"""Odd rows that every text operator must take, and access to the corpus tables."""

from __future__ import annotations

import os
from pathlib import Path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, cut string, id string"
PROSE = "the quick brown fox jumps over the lazy dog while seven grey cats watch from a warm wall"


def odd_documents(spark):
    """Nulls, empty and very long texts, repeated rows, and columns with clashing names."""
    rows = [
        (1, PROSE, "en", "a", 1, "x", "y"),
        (1, PROSE, "en", "a", 1, "x", "y"),
        (2, None, None, None, None, None, None),
        (3, "", "en", "a", 0, "x", "y"),
        (None, "a text without an id", "en", "a", 1, "x", "y"),
        (4, " \n\t ", "en", "a", 1, "x", "y"),
        (5, "word " * 60_000, "en", "a", 1, "x", "y"),
        (6, "x" * 50_000, "en", "a", 1, "x", "y"),
        (7, "漢字 é \x00 \U0001f600 1234 !!!", "en", "a", 1, "x", "y"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def folder(scale: str = "sf0.01") -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)
