"""Physical plans of the core queries: no cross products, no Python in the hot path."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from orderlake.plans import queries

CORE = [
    "customer_features_unsaved",
    "dim_features_all_channels",
    "daily_channel_sales",
    "customer_order_history",
    "order_gaps",
    "category_pair_affinity",
    "orders_with_customer_as_of",
    "monthly_customer_activity",
    "sales_rollup_channel_month_category",
]


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", CORE)
def test_no_cross_product_and_no_python_evaluation(spark, sf0001, name):
    plan = _plan(getattr(queries, name)(spark, sf0001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, f"{name} plans {bad}"


def test_feature_table_reads_each_feed_once(spark, sf0001):
    # The survivor rule breaks ties on every remaining column, so the scans
    # keep all raw columns; each feed is still read only once.
    plan = _plan(queries.customer_features_unsaved(spark, sf0001))
    main = plan.split("===== Subqueries =====")[0]
    assert len(re.findall(r"^\(\d+\) Scan parquet", main, flags=re.M)) == 2


def test_aggregates_prune_unused_feed_columns(spark, sf0001):
    plan = _plan(queries.channel_value_audit(spark, sf0001))
    schemas = re.findall(r"^ReadSchema: (.*)$", plan, flags=re.M)
    assert any(s == "struct<canal:string>" for s in schemas)


def test_feature_table_has_no_window_over_customers(spark, sf0001):
    plan = _plan(queries.customer_features_unsaved(spark, sf0001))
    blocks = re.findall(r"^\(\d+\) Window\n(?:.*\n)*?Arguments: (.*)$", plan, flags=re.M)
    assert blocks
    for args in blocks:
        assert not re.search(r"\], \[customer_id#\d+\], \[", args)


@pytest.mark.parametrize("name", ["dedup_order_lines", "dedup_order_headers"])
def test_survivor_dedup_limits_each_key_before_the_shuffle(spark, sf0001, name):
    plan = _plan(getattr(queries, name)(spark, sf0001))
    assert "row_number(), 1, Partial" in plan


@pytest.mark.parametrize(("name", "feed"), [("orders_without_lines", "line"), ("orphan_order_lines", "header")])
def test_key_checks_choose_survivors_of_one_feed_only(spark, sf0001, name, feed):
    plan = _plan(getattr(queries, name)(spark, sf0001))
    assert len(re.findall(r"^\(\d+\) Window\b", plan, flags=re.M)) == 1, f"{name} also chooses a {feed}'s survivor"


def test_quality_summary_chooses_no_survivors(spark, sf0001):
    assert "row_number()" not in _plan(queries.feed_quality_summary(spark, sf0001))


@pytest.mark.parametrize("name", ["category_pair_affinity", "approx_top_products"])
def test_totals_come_from_stored_counts(spark, sf0001, name):
    assert "Scan parquet" not in _plan(getattr(queries, name)(spark, sf0001))
