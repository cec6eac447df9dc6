"""Splitting texts into words quickly: whole texts as bytes, with one table for all others."""

from __future__ import annotations

LETTERS = frozenset([*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])
DIGITS = frozenset(range(0x30, 0x3A))


def word_table(kept: frozenset[int]) -> bytes:
    """A translation table that lower-cases A-Z and turns every byte not ``kept`` into a space.

    Bytes from 0x80 on only stand in characters beyond ASCII, which stay whole.
    """
    return bytes(b if b in kept else 0x20 for b in range(256)).lower()


def words(text: str | None, table: bytes) -> list[bytes]:
    """The words of a text in UTF-8; null has none."""
    return text.encode().translate(table).split() if text else []
