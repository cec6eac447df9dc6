"""The full refresh from CSV export files, end to end, on a small hand-made fixture."""

from __future__ import annotations

import datetime as dt
import tempfile
from pathlib import Path

import pytest

from orderlake.operators import analytics, modeling
from orderlake.plans import incremental, medallion, reporting
from orderlake.plans.layers import Layers
from orderlake.sources.feeds import FEEDS, read_feed_csv
from orderlake.sources.storage import Warehouse, reliable_checkpoint
from tests.compare import table_rows

# Export files made up for the test; every row pins down one rule.
FILES = {
    "orders_header_20240603_001.csv": """order_id,customer_id,order_date,canal,flag_promo_pedido,order_net_amount,order_gross_amount
O01,C1,2024-01-10,tradicional,0,100,119
O02,C1,2024-02-29,tradicional,1,50,59.5
O03,C1,2024-03-01,tradicional,1,200,238
O04,C1,2024-05-20,tradicional,0,100,119
O05,C2,2023-12-01,tradicional,0,80,95.2
O06,C3,2024-05-31,moderno,0,500,595
""",
    "orders_header_20240610_001.csv": """order_id,customer_id,order_date,canal,flag_promo_pedido,order_net_amount,order_gross_amount
O03,C1,2024-03-01,tradicional,1,200,238
O04,C1,2024-05-20,tradicional,0,0,0
O07,C4,2024-04-15,tradicional,,60,71.4
O08,C4,2024-04-15,tradicional,2,40,47.6
O09,C5,2024-06-30,tradicional,0,-10,-11.9
O10,C6,2024-05-01,Tradicional,0,30,35.7
O11,C7,,tradicional,0,20,23.8
""",
    "orders_detail_20240610_001.csv": """order_id,line_id,product_id,product_category,qty_units,unit_price,discount_amount,promo_flag,line_net_amount,order_net_amount_replicated
O01,1,P4,sauces,1,100,0,0,100,100
O02,1,P4,sauces,1,60,10,1,50,50
O03,1,P1,pasta,2,60,0,0,120,200
O03,2,P2,cookies,1,90,10,1,80,200
O03,2,P2,cookies,1,90,10,1,80,200
O04,1,P1,pasta,1,60,0,0,60,100
O04,2,P5,,1,40,0,0,40,100
O05,1,P1,pasta,1,80,0,0,80,80
O06,1,P3,drinks,5,100,0,0,500,500
O07,1,P2,cookies,0,60,0,0,0,60
O08,1,P3,drinks,1,40,0,0,40,40
O09,1,P1,pasta,1,10,20,0,-10,-10
O10,1,P1,pasta,1,30,0,0,30,30
O11,1,P1,pasta,1,20,0,0,20,20
O99,1,P1,pasta,1,10,0,0,10,10
""",
    "customers_20240610.csv": """customer_id,customer_name
C1,Shop 1
C1,Shop 1
C2,Shop 2
C8,Shop 8
""",
    "products_20240610.csv": """product_id,product_name
P1,Spaghetti
P1,Spaghetti
P2,Wafer
""",
}

D = dt.date
EXPECTED = {
    "C1": (300.0, 2, 150.0, 0.5, D(2024, 5, 20), 11, 131 / 3, 2),
    "C2": (0.0, 0, 0.0, 0.0, D(2023, 12, 1), 182, 0.0, 0),
    "C4": (40.0, 2, 20.0, 0.5, D(2024, 4, 15), 46, 0.0, 1),
    "C7": (0.0, 0, 0.0, 0.0, None, None, 0.0, 0),
}


@pytest.fixture()
def exports():
    folder = Path(tempfile.mkdtemp(prefix="orderlake-exports-"))
    for name, text in FILES.items():
        (folder / name).write_text(text)
    return str(folder)


@pytest.fixture()
def fresh_root(spark):
    before = spark.conf.get("spark.orderlake.warehouse", None)
    root = tempfile.mkdtemp(prefix="orderlake-wh-")
    spark.conf.set("spark.orderlake.warehouse", root)
    yield root
    if before:
        spark.conf.set("spark.orderlake.warehouse", before)


def test_full_refresh_from_csv_gives_the_expected_features(spark, exports, fresh_root):
    rows = medallion.full_refresh(spark, exports, fmt="csv").collect()
    got = {r.customer_id: tuple(r)[1:] for r in rows}
    assert set(got) == set(EXPECTED)
    for k, exp in EXPECTED.items():
        for a, b in zip(got[k], exp):
            assert a == pytest.approx(b) if isinstance(b, float) else a == b
    counts = {r.table_name: r.row_count for r in medallion.silver_from_bronze(spark).collect()}
    assert counts == {"fact_order_line": 12, "dim_customer": 3, "dim_product": 2, "dim_date": 183}


def test_rerun_leaves_every_layer_with_the_same_rows(spark, exports, fresh_root):
    wh = Warehouse(fresh_root)
    tables = [("bronze", t) for t in ("orders_header", "orders_detail", "customers", "products")]
    tables += [("silver", t) for t in medallion.SILVER_TABLES] + [("gold", "dim_features")]

    def snapshot():
        out = {}
        for layer, t in tables:
            df = wh.read(spark, layer, t)
            cols = [c for c in df.columns if c != "ingestion_timestamp"]
            out[(layer, t)] = sorted(map(str, df.select(*cols).collect()))
        return out

    medallion.full_refresh(spark, exports, fmt="csv").collect()
    first = snapshot()
    medallion.full_refresh(spark, exports, fmt="csv").collect()
    assert snapshot() == first


def test_a_missing_feed_fails_before_anything_is_written(spark, exports, fresh_root):
    empty = tempfile.mkdtemp(prefix="orderlake-empty-")
    (Path(empty) / "orders_header_20240603_001.csv").write_text(FILES["orders_header_20240603_001.csv"])
    with pytest.raises(Exception):
        medallion.bronze_ingest(spark, empty, fmt="csv")
    assert not Warehouse(fresh_root).exists(spark, "bronze", "orders_header")


def test_exports_are_read_by_column_name(spark):
    folder = Path(tempfile.mkdtemp(prefix="orderlake-layouts-"))
    # Exports made up for the test: reordered, with a new column, and lacking one.
    (folder / "customers_20240101.csv").write_text("customer_id,customer_name\nC1,Shop\n")
    (folder / "customers_20240108.csv").write_text('"customer_name",region,customer_id\nShop,north,C1\n,,C2\n')
    (folder / "customers_2024 0115.csv").write_text("\ufeffcustomer_id\nC3\n")
    rows = read_feed_csv(spark, str(folder), "customers")
    assert rows.columns == ["customer_id", "customer_name", "feed_file", "region"]
    assert {tuple(r)[:2] + (r.region,) for r in rows.collect()} == {
        ("C1", "Shop", None), ("C1", "Shop", "north"), ("C2", None, None), ("C3", None, None)
    }
    (folder / "customers_20240122.csv").write_text("customer_name\nShop\n")
    with pytest.raises(ValueError):
        read_feed_csv(spark, str(folder), "customers")


def test_new_export_columns_reach_every_layer(spark, exports, fresh_root):
    # A later week of exports made up for the test, with columns that no job knows.
    later = {
        "orders_header_20240617_001.csv": "branch,order_id,customer_id,order_date,canal,flag_promo_pedido,"
        "order_net_amount,order_gross_amount\n001,O01,C1,2024-01-10,tradicional,0,90,107\n",
        "orders_detail_20240617_001.csv": "branch,warehouse,order_id,line_id,product_id,product_category,qty_units,"
        "unit_price,discount_amount,promo_flag,line_net_amount,order_net_amount_replicated\n"
        "007,W1,O06,1,P3,drinks,5,100,0,0,500,500\n",
        "customers_20240617.csv": "region,customer_name,customer_id\nnorth,Shop 9,C9\n",
        "products_20240617.csv": "product_id,brand,product_name\nP9,Sol,Soap\n",
    }
    whole = Warehouse(f"{fresh_root}/whole")
    grown = Warehouse(f"{fresh_root}/grown")
    medallion.full_refresh(spark, exports, "csv", grown)
    week = Path(tempfile.mkdtemp(prefix="orderlake-week-"))
    for name, text in later.items():
        (week / name).write_text(text)
        (Path(exports) / name).write_text(text)
    medallion.full_refresh(spark, exports, "csv", whole)
    incremental.refresh_with_new_files(spark, grown, {f: read_feed_csv(spark, str(week), f) for f in FEEDS})
    for wh in (whole, grown):
        fact = {(r.order_id, r.line_id): r for r in medallion.read_fact(spark, wh).collect()}
        assert (fact["O01", "1"].branch, fact["O01", "1"].warehouse, fact["O01", "1"].order_net_amount) == ("001", None, 90)
        assert (fact["O06", "1"].branch, fact["O06", "1"].line_branch, fact["O06", "1"].warehouse) == (None, "007", "W1")
        assert {r.customer_id: r.region for r in wh.read(spark, "silver", "dim_customer").collect()}["C9"] == "north"
        assert {r.product_id: r.brand for r in wh.read(spark, "silver", "dim_product").collect()}["P9"] == "Sol"
    assert table_rows(spark, grown) == table_rows(spark, whole)


def test_an_empty_feed_fails_the_ingest(spark, exports, fresh_root):
    (Path(exports) / "products_20240610.csv").write_text("product_id,product_name\n")
    with pytest.raises(ValueError):
        medallion.bronze_ingest(spark, exports, fmt="csv")


def test_analytics_read_the_stored_fact_instead_of_the_feeds(spark, exports, fresh_root):
    medallion.full_refresh(spark, exports, fmt="csv")
    stored = modeling.order_grain(medallion.read_fact(spark, Warehouse.of(spark)))
    fresh = Layers(spark, exports, fmt="csv").grain
    got, expected = (analytics.monthly_customer_activity(grain) for grain in (stored, fresh))
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))
    assert got.inputFiles() and all("/silver/fact_order_line/" in file for file in got.inputFiles())


def test_reports_are_published_together_from_stored_silver(spark, exports, fresh_root, monkeypatch):
    wh = Warehouse.of(spark)
    with pytest.raises(ValueError):
        reporting.publish_reports(spark)
    medallion.full_refresh(spark, exports, fmt="csv")
    counts = {r.table_name: r.row_count for r in reporting.publish_reports(spark).collect()}
    assert set(counts) == set(reporting.REPORTS) and counts["dim_features"] == len(EXPECTED)
    fact = Layers(spark, exports, fmt="csv").fact
    expected = reporting.build_reports(fact, modeling.order_grain(fact), modeling.dim_date(fact))

    def published():
        return {name: sorted(map(str, reporting.read_report(spark, wh, name).collect())) for name in reporting.REPORTS}

    before = published()
    assert before == {name: sorted(map(str, table.collect())) for name, table in expected.items()}
    # One order less in silver, and a run that fails after some tables.
    medallion.write_fact(wh, reliable_checkpoint(medallion.read_fact(spark, wh).filter("order_id <> 'O08'")))
    write = Warehouse.write

    def fails(self, table, layer, name, **options):
        if name == "top_products_per_category":
            raise OSError("no space left")
        return write(self, table, layer, name, **options)

    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "write", fails)
        with pytest.raises(OSError):
            reporting.publish_reports(spark)
    assert published() == before
    for _ in range(2):
        reporting.publish_reports(spark)
        assert published() != before
