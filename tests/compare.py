"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from orderlake.plans import medallion
from orderlake.sources.feeds import FEEDS

FEED_TABLES = ("orders_header", "orders_detail", "customers", "products")


def duck_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, f"{round(v, 2):.2f}"))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if isinstance(a, float) and math.isinf(a) or isinstance(b, float) and math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_matches(result: DataFrame, source_dir: str, sql: str) -> int:
    cols, expected = duck_rows(source_dir, sql)
    missing = [c for c in cols if c not in result.columns]
    assert not missing, f"result lacks columns {missing}"
    got = [tuple(_norm(v) for v in r) for r in result.select(*cols).collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    got.sort(key=_sort_key)
    exp.sort(key=_sort_key)
    for g, e in zip(got, exp):
        if not all(_close(a, b) for a, b in zip(g, e)):
            raise AssertionError(f"row differs:\n got {g}\n exp {e}")
    return len(got)


def table_rows(spark, warehouse) -> dict[str, list[str]]:
    """Rows of all nine stored tables, without the time they were landed."""
    names = [(medallion.BRONZE, feed) for feed in FEEDS]
    names += [(medallion.SILVER, table) for table in medallion.SILVER_TABLES] + [(medallion.GOLD, "dim_features")]
    out = {}
    for layer, name in names:
        df = warehouse.read(spark, layer, name).drop("ingestion_timestamp", medallion.FIRST_MONTH)
        out[name] = sorted(map(str, df.select(sorted(df.columns)).collect()))
    return out


def rows_as_frame(result: DataFrame) -> pd.DataFrame:
    return result.toPandas()
