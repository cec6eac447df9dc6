"""Reference statements of the queries in DuckDB SQL, for testing.

Each query with a reference statement has a ``<name>.sql`` file in the
``sql`` folder beside the operator modules. The statement is a final SELECT
over the CTEs of ``silver_tables.sql``, which restate the typing, validity,
survivor and join rules in SQL. The raw feeds are expected as views named
``orders_header``, ``orders_detail``, ``customers`` and ``products``.
"""

from __future__ import annotations

import re
from pathlib import Path

from orderlake.functions.parsing import DATE_SHAPE, DOUBLE_SHAPE, INT_SHAPE

SQL_DIR = Path(__file__).with_name("sql")


def _trimmed(col: str) -> str:
    return f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"


def _parse(kind: str, col: str) -> str:
    t = _trimmed(col)
    if kind == "date":
        return (
            f"(CASE WHEN regexp_full_match({col}, '{DATE_SHAPE}') "
            f"THEN CAST(try_strptime(substr({t}, 1, 10), '%Y-%m-%d') AS DATE) END)"
        )
    if kind == "int":
        return f"(CASE WHEN regexp_full_match({col}, '{INT_SHAPE}') THEN TRY_CAST({t} AS INTEGER) END)"
    if kind == "double":
        return f"(CASE WHEN regexp_full_match({col}, '{DOUBLE_SHAPE}') THEN TRY_CAST({t} AS DOUBLE) END)"
    raise ValueError(kind)


def _expand(text: str) -> str:
    text = re.sub(
        r"\{include:(\w+)\}", lambda m: _expand((SQL_DIR / f"{m.group(1)}.sql").read_text()), text
    )
    return re.sub(r"\{(date|int|double):(\w+)\}", lambda m: _parse(m.group(1), m.group(2)), text)


def silver_ctes() -> str:
    """The shared CTE chain, with the parsing rules expanded."""
    return _expand((SQL_DIR / "silver_tables.sql").read_text())


def names() -> list[str]:
    """Queries that have a reference statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "silver_tables" and not p.stem.startswith("_"))


def statement(name: str) -> str:
    """Complete reference statement of one query."""
    body = _expand((SQL_DIR / f"{name}.sql").read_text())
    return silver_ctes() + "\n" + body
