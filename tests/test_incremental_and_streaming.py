"""Merges and streams on small hand-made batches: order of arrival never changes the result."""

from __future__ import annotations

import datetime as dt
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from orderlake.functions import exact_sums
from orderlake.operators import cleaning, modeling
from orderlake.plans import incremental, medallion
from orderlake.sources.feeds import FEEDS, land
from orderlake.sources.storage import Warehouse, stored_table
from orderlake.streaming import feeds as streams
from tests.compare import table_rows

AT = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)

# Order rows made up for the test, by export file.
HEADERS = {
    "orders_header_20240304_001.csv": [
        ("O1", "C1", "2024-03-01", "tradicional", "0", "100", "119"),
        ("O2", "C1", "2024-03-02", "tradicional", "1", "50", "59"),
        ("O4", "C3", "2024-03-10", "tradicional", "0", "NaN", "0"),      # NaN amount, valid
    ],
    "orders_header_20240311_001.csv": [
        ("O1", "C1", "2024-03-01", "tradicional", "0", "0", "0"),        # voided re-send: ignored
        ("O2", "C1", "2024-03-05", "moderno", "1", "55", "65"),          # correction: new date and channel
        ("O3", "C2", "2024-03-09", "tradicional", "0", "70", "83"),      # header after its lines
        ("O4", "C3", "2024-03-10", "tradicional", "0", "12", "14"),      # NaN corrected
    ],
}
LINES = {
    "orders_detail_20240304_001.csv": [
        ("O1", "1", "P1", "pasta", "1", "100", "0", "0", "100", "100"),
        ("O3", "1", "P2", "salsas", "2", "35", "0", "0", "70", "70"),    # line before its header
    ],
    "orders_detail_20240311_001.csv": [
        ("O2", "1", "P1", "pasta", "1", "55", "0", "0", "55", "55"),
        ("O1", "1", "P1", "pasta", "0", "100", "0", "0", "0", "100"),    # invalid re-send
    ],
}


def _rows(spark, feed, files):
    data = [r + (f,) for f, rows in files.items() for r in rows]
    return spark.createDataFrame(data, FEEDS[feed].schema)


def _batch(spark, k):
    h = dict([sorted(HEADERS.items())[k]])
    d = dict([sorted(LINES.items())[k]])
    return _rows(spark, "orders_header", h), _rows(spark, "orders_detail", d)


def _fact_rows(df):
    cols = [c for c in modeling.FACT_COLUMNS if c != "ingestion_timestamp"]
    return sorted(tuple(map(str, r)) for r in df.select(*cols).collect())


@pytest.fixture()
def wh():
    return Warehouse(tempfile.mkdtemp(prefix="orderlake-inc-"))


def test_merged_fact_equals_rebuilt_fact_and_batches_are_idempotent(spark, wh):
    for k in (0, 1, 1):
        incremental.merge_order_batch(spark, wh, *_batch(spark, k))
    merged = medallion.read_fact(spark, wh)
    h = land(_rows(spark, "orders_header", HEADERS), AT)
    d = land(_rows(spark, "orders_detail", LINES), AT)
    rebuilt = modeling.fact_order_line(cleaning.dedup_order_headers(h), cleaning.dedup_order_lines(d))
    assert _fact_rows(merged) == _fact_rows(rebuilt)
    got = {r.order_id: (r.order_net_amount, r.canal, r.line_id) for r in merged.collect()}
    assert got == {
        "O1": (100.0, "tradicional", "1"),
        "O2": (55.0, "moderno", "1"),
        "O3": (70.0, "tradicional", "1"),
        "O4": (12.0, "tradicional", None),
    }


def test_landing_by_file_resumes_after_a_stop_without_loss_or_duplication(spark, wh):
    h = _rows(spark, "orders_header", HEADERS)
    # A run stopped after committing its first file; the next run is offered both again.
    first = h.filter(F.col("feed_file") == "orders_header_20240304_001.csv")
    incremental.land_new_files(spark, wh, "orders_header", first)
    incremental.land_new_files(spark, wh, "orders_header", h)
    incremental.land_new_files(spark, wh, "orders_header", h)
    counts = {r.feed_file: r.rows for r in medallion.landed_file_counts(spark, wh, ["orders_header"]).collect()}
    assert counts == {"orders_header_20240304_001.csv": 3, "orders_header_20240311_001.csv": 4}


def test_landing_completes_a_file_that_a_stopped_run_left_half_written(spark, wh):
    h = _rows(spark, "orders_header", HEADERS)
    h = h.unionByName(h.filter("order_id = 'O1'"))  # repeated rows are landed as often as they came
    part = h.filter("order_id = 'O2' or feed_file like '%0304%' and order_id = 'O1'").limit(2)
    land(part, AT).write.parquet(wh.path("bronze", "orders_header"))
    for _ in range(2):
        incremental.land_new_files(spark, wh, "orders_header", h)
    landed = wh.read(spark, "bronze", "orders_header")
    assert sorted(map(str, landed.select(h.columns).collect())) == sorted(map(str, h.collect()))


def test_rows_of_new_files_are_landed_without_a_shuffle(spark, wh, monkeypatch):
    plans = []

    def landed(rows, at):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return land(rows, at)

    monkeypatch.setattr(incremental, "land", landed)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # As with feeds that are too large to be sent to every task.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for k in (0, 1):
            incremental.land_new_files(spark, wh, "orders_header", _batch(spark, k)[0])
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert len(plans) == 2 and not any("hashpartitioning" in plan for plan in plans)
    assert wh.read(spark, medallion.BRONZE, "orders_header").count() == sum(map(len, HEADERS.values()))


def test_merging_later_files_after_a_full_refresh_equals_one_full_refresh(spark, wh):
    raw = {"orders_header": _rows(spark, "orders_header", HEADERS), "orders_detail": _rows(spark, "orders_detail", LINES)}
    # Customer and product rows made up for the test.
    for feed, rows in {
        "customers": [("C1", "Ana"), ("C2", "Luz")], "products": [("P1", "Fideos"), ("P2", "Salsa")],
    }.items():
        data = [(k, n, f"{feed}_20240304_001.csv") for k, n in rows] + [(rows[0][0], "Renamed", f"{feed}_20240311_001.csv")]
        raw[feed] = spark.createDataFrame(data, FEEDS[feed].schema)
    early = {f: df.filter("feed_file like '%20240304%'") for f, df in raw.items()}
    late = {f: df.filter("feed_file like '%20240311%'") for f, df in raw.items()}
    whole = Warehouse(f"{wh.root}/whole")
    grown = Warehouse(f"{wh.root}/grown")
    for target, feeds in ((whole, raw), (grown, early)):
        for feed, df in feeds.items():
            df.write.parquet(f"{target.root}/in/{feed}.parquet")
        medallion.bronze_ingest(spark, f"{target.root}/in", warehouse=target)
        medallion.silver_from_bronze(spark, target)
        medallion.gold_from_silver(spark, target)
    for _ in range(2):
        incremental.merge_order_batch(spark, grown, late["orders_header"], late["orders_detail"])
        for feed in incremental.DIMENSIONS:
            incremental.merge_dimension_batch(spark, grown, feed, late[feed])
        medallion.gold_from_silver(spark, grown)
    assert table_rows(spark, grown) == table_rows(spark, whole)


def test_a_run_stopped_after_any_step_is_made_good_by_the_next_week(spark, wh, monkeypatch):
    files = ["20240304", "20240311", "20240318"]
    # A third week made up for the test: one new order, one late line.
    headers = {**HEADERS, "orders_header_20240318_001.csv": [("O5", "C1", "2024-03-12", "tradicional", "0", "5", "6")]}
    lines = {**LINES, "orders_detail_20240318_001.csv": [("O4", "1", "P9", "te", "1", "12", "0", "0", "12", "12")]}
    raw = {
        "orders_header": _rows(spark, "orders_header", headers),
        "orders_detail": _rows(spark, "orders_detail", lines),
        "customers": spark.createDataFrame([(f"C{d}", "Ana", f"customers_{d}.csv") for d in files], FEEDS["customers"].schema),
        "products": spark.createDataFrame([("P1", "Te", "products_20240304.csv")], FEEDS["products"].schema),
    }
    for feed, df in raw.items():
        df.write.parquet(f"{wh.root}/in/{feed}.parquet")
    whole = Warehouse(f"{wh.root}/whole")
    medallion.full_refresh(spark, f"{wh.root}/in", warehouse=whole)
    expected = table_rows(spark, whole)

    def week(k):
        new = {feed: df.filter(F.col("feed_file").contains(files[k])) for feed, df in raw.items()}
        return {feed: df for feed, df in new.items() if not df.isEmpty()}

    class Stop(Exception):
        pass

    def stop(*_):
        raise Stop

    steps = [
        (incremental, "merge_landed_orders"),      # landed, nothing merged
        (incremental, "_write_partitions"),        # the fact is being replaced
        (medallion, "store_calendar"),             # the fact is new, the calendar is not
    ]
    for number, (module, step) in enumerate(steps):
        grown = Warehouse(f"{wh.root}/stopped-{number}")
        incremental.refresh_with_new_files(spark, grown, week(0))
        with monkeypatch.context() as patch:
            patch.setattr(module, step, stop)
            with pytest.raises(Stop):
                incremental.refresh_with_new_files(spark, grown, week(1))
        incremental.refresh_with_new_files(spark, grown, week(2))
        assert table_rows(spark, grown) == expected, step


def test_a_merge_reads_neither_older_landed_files_nor_other_months(spark, wh, monkeypatch):
    def rows(feed, drop, data):
        return spark.createDataFrame([r + (f"{feed}_{drop}_001.csv",) for r in data], FEEDS[feed].schema)

    def header(order, day):
        return (order, "C1", day, "tradicional", "0", "10", "12")

    def line(order, number):
        return (order, number, "P1", "te", "1", "10", "0", "0", "10", "10")

    first = [header("A", "2024-01-05"), header("B", "2024-02-05")]
    incremental.merge_order_batch(
        spark, wh, rows("orders_header", "20240212", first),
        rows("orders_detail", "20240212", [line("A", "1"), line("B", "1"), line("C", "1")]),
    )
    late = rows("orders_header", "20240219", [header("D", "2024-02-15")]), rows("orders_detail", "20240219", [])
    incremental.merge_order_batch(spark, wh, *late)  # lists the stored orders in the index
    # What later merges must not read is made unreadable, its file lengths and schemas kept.
    unread = [*Path(wh.path("bronze", "orders_detail")).glob("*.parquet"), *Path(wh.path("bronze", "orders_header")).glob("*.parquet")]
    unread += Path(wh.path("silver", "fact_order_line")).glob("first_month=202401/*.parquet")
    for file in unread:
        data = file.read_bytes()
        footer = int.from_bytes(data[-8:-4], "little") + 8
        file.write_bytes(b"PAR1" + bytes(len(data) - footer - 4) + data[-footer:])
        Path(f"{file.parent}/.{file.name}.crc").unlink()
    monkeypatch.setattr(medallion, "store_calendar", lambda *_: None)  # reads the dates of all months
    incremental.merge_order_batch(
        spark, wh, rows("orders_header", "20240226", [header("C", "2024-02-20"), header("B", "2024-02-06")]),
        rows("orders_detail", "20240226", [line("B", "2")]),
    )
    got = stored_table(spark, wh.path("silver", "fact_order_line")).filter("first_month = 202402")
    assert {(r.order_id, r.line_id, str(r.order_date)) for r in got.collect()} == {
        ("B", "1", "2024-02-06"), ("B", "2", "2024-02-06"), ("C", "1", "2024-02-20"), ("D", None, "2024-02-15")
    }


@pytest.mark.parametrize("short_list", [0, 1000])
def test_only_lines_without_a_header_wait(spark, wh, monkeypatch, short_list):
    monkeypatch.setattr(incremental, "SHORT_LIST", short_list)

    def rows(feed, drop, data):
        return spark.createDataFrame([r + (f"{feed}_{drop}_001.csv",) for r in data], FEEDS[feed].schema)

    def header(order, amount):
        return (order, "C1", "2024-01-05", "tradicional", "0", amount, "12")

    def line(order, amount):
        return (order, "1", "P1", "te", "1", amount, "0", "0", amount, amount)

    # Orders made up for the test: C never gets a header, and older copies of A come late.
    incremental.merge_order_batch(
        spark, wh, rows("orders_header", "20240212", [header("A", "12345678901.25")]),
        rows("orders_detail", "20240212", [line("A", "1e-7"), line("C", "10")]),
    )
    incremental.merge_order_batch(
        spark, wh, rows("orders_header", "20240205", [header("A", "5"), header("D", "7")]),
        rows("orders_detail", "20240205", [line("A", "5"), line("D", "7"), line("E", "3")]),
    )
    waiting = wh.read(spark, medallion.SILVER, incremental.WAITING_LINES)
    assert sorted(r.order_id for r in waiting.collect()) == ["C", "E"]
    fact = medallion.read_fact(spark, wh).select("order_id", "order_net_amount", "line_net_amount")
    assert sorted(map(tuple, fact.collect())) == [("A", 12345678901.25, 1e-7), ("D", 7.0, 7.0)]


def test_a_batch_leaves_the_files_of_other_months_alone(spark, wh):
    def headers(rows, drop):
        return spark.createDataFrame(
            [(i, "C1", day, "tradicional", "0", "10", "12", f"orders_header_{drop}_001.csv") for i, day in rows],
            FEEDS["orders_header"].schema,
        )

    def files():
        root = Path(wh.path("silver", "fact_order_line"))
        return {m: {f.name for f in root.glob(f"first_month={m}/*.parquet")} for m in (202401, 202402, 202403)}

    none = _rows(spark, "orders_detail", {})
    first = [("A", "2024-01-05"), ("B", "2024-02-05"), ("C", "2024-03-05"), (None, "2024-03-06")]
    incremental.merge_order_batch(spark, wh, headers(first, "20240311"), none)
    before = files()
    # B's date is corrected to another month; it stays where it was first stored.
    incremental.merge_order_batch(spark, wh, headers([("B", "2024-03-07"), ("D", "2024-02-08")], "20240318"), none)
    after = files()
    assert after[202401] == before[202401] and after[202403] == before[202403] and after[202402] != before[202402]
    got = {(r.order_id, str(r.order_date)) for r in medallion.read_fact(spark, wh).collect()}
    assert got == {("A", "2024-01-05"), ("B", "2024-03-07"), ("C", "2024-03-05"), (None, "2024-03-06"), ("D", "2024-02-08")}


def test_a_merge_sets_aside_only_the_orders_that_it_brings(spark, wh, monkeypatch):
    file = "orders_header_20240304_001.csv"
    # Orders of one month, made up for the test.
    many = [(f"O{i}", "C1", "2024-03-01", "tradicional", "0", "100", "119") for i in range(50)]
    no_lines = _rows(spark, "orders_detail", LINES).limit(0)
    incremental.merge_order_batch(spark, wh, _rows(spark, "orders_header", {file: many}), no_lines)
    sizes = []

    def counted(df, store=incremental.reliable_checkpoint):
        kept = store(df)
        sizes.append(kept.count())
        return kept

    monkeypatch.setattr(incremental, "reliable_checkpoint", counted)
    late = {"orders_header_20240311_001.csv": [("O7", "C1", "2024-03-01", "tradicional", "0", "90", "107")]}
    incremental.merge_order_batch(spark, wh, _rows(spark, "orders_header", late), no_lines)
    amounts = {r.order_id: r.order_net_amount for r in medallion.read_fact(spark, wh).collect()}
    assert amounts == {f"O{i}": 90.0 if i == 7 else 100.0 for i in range(50)}
    assert max(sizes) == 1


def test_survivors_of_a_stream_replace_their_buckets_without_a_copy(spark, wh, monkeypatch):
    def never(df):
        raise AssertionError("the buckets were stored twice")

    monkeypatch.setattr(incremental, "reliable_checkpoint", never)
    table = incremental.SurvivorTable(wh, "orders_header", "survivors", "order_id", buckets=2)
    for file, rows in sorted(HEADERS.items()):
        table.merge(spark, land(_rows(spark, "orders_header", {file: rows}), AT))
    amounts = {r.order_id: r.order_net_amount for r in table.read(spark).collect()}
    assert amounts == {"O1": "0", "O2": "55", "O3": "70", "O4": "12"}


def test_a_repeated_micro_batch_lands_its_rows_once(spark, wh):
    path = wh.path("bronze", "orders_header")
    rows = land(_rows(spark, "orders_header", HEADERS), AT)
    rows.limit(3).write.parquet(path)
    streams._append_once(path)(rows, 0)
    assert wh.read(spark, "bronze", "orders_header").count() == 7


def test_streamed_landing_and_daily_sales_survive_a_restart(spark, wh):
    incoming = f"{wh.root}/incoming"
    raw = {f: spark.createDataFrame([r + (f,) for r in rows], FEEDS["orders_header"].schema)
           for f, rows in sorted(HEADERS.items())}
    files = list(raw)
    raw[files[0]].write.mode("append").parquet(incoming)
    land_q = streams.start_landing(spark, "orders_header", incoming, wh, f"{wh.root}/ck1")
    land_q.awaitTermination()
    agg_q = streams.start_daily_channel_sales(spark, incoming, wh, "state", "daily", f"{wh.root}/ck2")
    agg_q.awaitTermination()
    raw[files[1]].write.mode("append").parquet(incoming)
    for q in (
        streams.start_landing(spark, "orders_header", incoming, wh, f"{wh.root}/ck1"),
        streams.start_daily_channel_sales(spark, incoming, wh, "state", "daily", f"{wh.root}/ck2"),
    ):
        q.awaitTermination()
    landed = wh.read(spark, "bronze", "orders_header")
    assert landed.count() == 7 and landed.select("feed_file", "order_id").distinct().count() == 7
    daily = {
        (str(r.order_date), r.canal): (r.orders, r.net_sales)
        for r in streams.daily_sales_net(streams.read_daily_totals(spark, wh.path("gold", "daily"))).collect()
    }
    assert daily == {
        ("2024-03-01", "tradicional"): (1, 100.0),
        ("2024-03-05", "moderno"): (1, 55.0),
        ("2024-03-09", "tradicional"): (1, 70.0),
        ("2024-03-10", "tradicional"): (1, 12.0),
    }


def test_streamed_customer_features_follow_corrections(spark, wh):
    incoming = f"{wh.root}/incoming"
    for f, rows in sorted(HEADERS.items()):
        spark.createDataFrame([r + (f,) for r in rows], FEEDS["orders_header"].schema).write.mode(
            "append"
        ).parquet(incoming)
        streams.start_customer_running_features(
            spark, incoming, wh, "state", "days", f"{wh.root}/ck", buckets=4
        ).awaitTermination()
    got = {
        r.customer_id: (r.order_count, r.net_sales, str(r.first_order_date), str(r.last_order_date))
        for r in streams.running_features_from_days(wh.read(spark, "gold", "days")).collect()
    }
    # O2 moved to the other channel and O4's NaN amount was corrected.
    assert got == {
        "C1": (1, 100.0, "2024-03-01", "2024-03-01"),
        "C2": (1, 70.0, "2024-03-09", "2024-03-09"),
        "C3": (1, 12.0, "2024-03-10", "2024-03-10"),
    }


def test_running_totals_forget_a_corrected_amount(spark, wh):
    # A huge amount made up for the test, sent by mistake and then corrected.
    batches = [
        [("O1", "1000.25", "20240304"), ("O2", "1e20", "20240304"), ("O3", "0.1", "20240304")],
        [("O2", "10", "20240311"), ("O3", "0.2", "20240311")],
    ]
    for batch in batches:
        rows = [(o, "C1", "2024-03-01", "tradicional", "0", net, net, f"orders_header_{drop}_001.csv") for o, net, drop in batch]
        spark.createDataFrame(rows, FEEDS["orders_header"].schema).write.mode("append").parquet(f"{wh.root}/incoming")
        streams.start_daily_channel_sales(spark, f"{wh.root}/incoming", wh, "s1", "daily", f"{wh.root}/ck1").awaitTermination()
        streams.start_customer_running_features(
            spark, f"{wh.root}/incoming", wh, "s2", "days", f"{wh.root}/ck2", buckets=2
        ).awaitTermination()
    daily = streams.daily_sales_net(streams.read_daily_totals(spark, wh.path("gold", "daily"))).collect()
    assert [(r.orders, r.net_sales) for r in daily] == [(3, 1010.45)]
    customer = streams.running_features_from_days(wh.read(spark, "gold", "days")).collect()
    assert [(r.order_count, r.net_sales) for r in customer] == [(3, 1010.45)]


def test_digits_of_doubles_add_up_to_them(spark):
    amounts = [0.1, -0.1, 1e20, 123456789.01, 2.0**53 + 2, 1e-7, 3e200, 1e-270, 0.0, 2.0**32, -(2.0**64), 5e307]
    rows = spark.createDataFrame([(i, a) for i, a in enumerate(amounts)], "i int, amount double")
    parts = rows.select("i", F.explode_outer(exact_sums.digits(F.col("amount"))).alias("p")).select("i", "p.*")
    found = parts.groupBy("i").agg(exact_sums.total(F.col("place"), F.col("digit")).alias("sum")).orderBy("i")
    assert [r.sum for r in found.collect()] == amounts


def test_daily_sales_go_on_after_a_first_batch_without_a_valid_header(spark, wh):
    incoming = f"{wh.root}/incoming"
    voided = [("O9", "C9", "2024-03-01", "tradicional", "0", "0", "0", "orders_header_20240226_001.csv")]
    batches = [voided, [r + (f,) for f, rows in sorted(HEADERS.items()) for r in rows]]
    for rows in batches:
        spark.createDataFrame(rows, FEEDS["orders_header"].schema).write.mode("append").parquet(incoming)
        streams.start_daily_channel_sales(spark, incoming, wh, "state", "daily", f"{wh.root}/ck").awaitTermination()
    daily = streams.read_daily_totals(spark, wh.path("gold", "daily"))
    assert daily.agg(F.sum("orders")).first()[0] == 4


def test_an_unreadable_table_is_not_taken_for_a_missing_one(spark, wh):
    assert stored_table(spark, wh.path("gold", "absent")) is None
    path = Path(wh.path("gold", "broken"))
    path.mkdir(parents=True)
    (path / "part-0.parquet").write_bytes(b"not a table")
    with pytest.raises(Exception):
        stored_table(spark, str(path)).count()
    assert (path / "part-0.parquet").read_bytes() == b"not a table"
