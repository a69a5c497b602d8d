"""Reports read and shuffle only what they need, and equal values are counted before they are ranked."""

from __future__ import annotations

import re

import numpy as np
import pytest

from tierline.operators import calibration as ca
from tierline.operators.metrics import movement_and_brand_metrics
from tierline.plans import jobs, profile
from tierline.sources import erp
from tierline.sources.tables import ErpTables

from .builders import SALE, movement, movements_df


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_revenue_reads_and_shuffles_its_own_columns(spark, sf0001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = _plan(jobs.revenue_12m(spark, sf0001))
    (columns,) = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    wanted = {"movement_id", "customer_code", "event", "direction", "cancelled", "moved_at", "final_amount"}
    assert {c.split(":")[0] for c in columns.split(",")} == wanted
    for keys in re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan):
        assert {k.split("#")[0].strip() for k in keys.split(",") if "#" in k} <= wanted


@pytest.mark.parametrize("report", [jobs.purchase_span, jobs.current_cycle, jobs.purchase_cycles])
def test_copies_do_not_matter_to_spans(spark, sf0001, report):
    """One exchange, by customer: nothing is deduplicated."""
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", _plan(report(spark, sf0001)))
    assert len(exchanges) == 1 and exchanges[0].startswith("customer_code#")


def test_copies_are_compared_after_the_shuffle(spark, sf0001):
    """A task never holds the rows of a whole file: nothing is grouped before the only exchange."""
    plan = _plan(ErpTables(spark, sf0001).distinct_movements)
    assert plan.count("Exchange ") == 1
    assert "HashAggregate" not in plan[plan.index("Exchange ") :]


def test_profile_metrics_shuffle_figures_and_not_texts(spark):
    """Copies count once, and equal movements with their own ids count each."""
    sale = lambda mid: movement(mid, "c", SALE, "S", False, 1_750_000_000, final=5.0, qty=2.0, brand="X")
    metrics = movement_and_brand_metrics(erp.type_movements(movements_df(spark, [sale("m1"), sale("m1"), sale("m2")])))
    shuffled = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", _plan(metrics))
    assert any("movement_id#" in keys for keys in shuffled)
    assert not any(text in keys for keys in shuffled for text in ("event#", "plain_amount#", "gross_amount#"))
    (row,) = metrics.collect()
    assert (row["revenue_sales"], row["units_bought"]) == (10, 4)
    assert [tuple(b) for b in row["brand_values"]] == [("X", 10)]


def test_brand_lists_are_collected_after_the_last_shuffle(spark, sf0001):
    plan = _plan(movement_and_brand_metrics(ErpTables(spark, sf0001).movements))
    assert "collect_list" in plan
    assert "collect_list" not in plan[plan.index("Exchange hashpartitioning(customer_code#") :]


def test_large_tables_are_compared_in_more_partitions(spark, monkeypatch):
    monkeypatch.setattr(erp, "COMPARED_ROWS", 10)
    rows = [movement(f"m{k % 150}", "c", SALE, "S", False, k % 150) for k in range(200)]
    raw = movements_df(spark, rows)
    assert erp.movement_partitions(raw.limit(80)) is None  # the session has 8
    found = erp.conform_movements(raw, erp.movement_partitions(raw))
    assert found.rdd.getNumPartitions() == 20 and found.count() == 150


def test_many_requested_codes_meet_metrics_and_not_movements(spark, sf0001, monkeypatch):
    tables = ErpTables(spark, sf0001)
    codes = tables.customers.select("customer_code").where("customer_code is not null").limit(20)
    build = lambda: profile.build_profiles(tables.customers, tables.movements, tables.receivables, codes=codes).select("customer_code", "revenue_net", "entries")
    few = build()
    monkeypatch.setattr(profile, "BROADCAST_CODES_LIMIT", 0)
    many = build()
    plan = many._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("LeftSemi") < plan.index("Aggregate")
    assert sorted(many.collect()) == sorted(few.collect()) != []


def test_percentiles_of_a_common_value(spark):
    """Nine in ten values are equal; they are one counted row, and the percentiles stay exact."""
    values = np.concatenate([np.full(9_000, 5.0), np.random.default_rng(1).normal(5, 3, 1_000)])
    df = spark.createDataFrame([("a", float(v)) for v in values] + [("b", 1.0), ("b", None)], "g string, v double")
    assert ca.counted_values(df, "v", "g").filter("v = 5.0").count() == 1
    probs = [0, 5, 25, 50, 90, 99, 100]
    got = ca.exact_percentiles(df, "v", {"a": probs, "b": [50], "c": [50]}, group="g")
    want = {("a", p): np.percentile(values, p) for p in probs} | {("b", 50): 1.0}
    assert got == pytest.approx(want)
