"""Cohorts, monthly sales, churn and past profiles against plain Python on the same movements."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tierline.operators import retention as re
from tierline.plans import churn
from tierline.sources.erp import type_movements

from .builders import RETURN, SALE, UTC, epoch, movement, movements_df

AS_OF = dt.datetime(2025, 4, 10, tzinfo=UTC)


def test_cohorts_with_empty_months(spark):
    rows = [
        movement("1", "A", SALE, "S", False, epoch(2024, 12, 31, 23, 59, 59), 10.0),
        movement("2", "A", SALE, "S", False, epoch(2025, 3, 1), 5.5),
        movement("2", "A", SALE, "S", False, epoch(2025, 3, 1), 5.5),  # delivered twice
        movement("3", "B", SALE, "S", False, epoch(2024, 12, 1), None),
        movement("4", "a", SALE, "S", False, epoch(2025, 3, 31), 7.0),
        movement("5", "A", SALE, "S", False, epoch(2025, 4, 1), 99.0),  # in the reference month
        movement("6", "C", SALE, "S", True, epoch(2025, 1, 1), 99.0),
        movement("7", "D", RETURN, "E", False, epoch(2025, 1, 1), 99.0),
        movement("8", "E", SALE, "S", False, None, 99.0),
        movement("9", "", SALE, "S", False, epoch(2025, 1, 1), 99.0),
    ]
    got = sorted(tuple(r) for r in re.cohort_retention(type_movements(movements_df(spark, rows)), AS_OF).collect())
    assert [(m, s, c, a, p, float(v)) for m, s, c, a, p, v in got] == [
        ("2024-12", 0, 2, 2, 100.0, 10.0),
        ("2024-12", 1, 2, 0, 0.0, 0.0),
        ("2024-12", 2, 2, 0, 0.0, 0.0),
        ("2024-12", 3, 2, 1, 50.0, 5.5),
        ("2025-03", 0, 1, 1, 100.0, 7.0),
    ]
    assert re.cohort_retention(type_movements(movements_df(spark, [])), AS_OF).count() == 0


def test_months_beside_the_year_before(spark):
    rows = [
        movement("1", "A", SALE, "S", False, epoch(2024, 3, 5), 100.0, qty=4.0, brand="X"),
        movement("2", "B", SALE, "S", False, epoch(2025, 3, 5), 150.0, qty=3.0, brand="X"),
        movement("3", "B", RETURN, "E", False, epoch(2025, 3, 6), 30.0, qty=1.0, brand="X"),
        movement("4", None, SALE, "S", False, epoch(2025, 3, 7), 1.0, qty=None, brand=None),
    ]
    got = {(r["month"], r["brand"]): r for r in re.monthly_sales(type_movements(movements_df(spark, rows)), AS_OF).collect()}
    assert set(got) == {("2024-03", "X"), ("2024-03", None), ("2025-03", "X"), ("2025-03", None), ("2025-03", "INDEFINIDO")}
    x, every = got["2025-03", "X"], got["2025-03", None]
    assert [float(x[c]) for c in ("sales", "returns", "net_sales", "units_net", "buyers", "net_year_ago", "growth_pct")] == [150, 30, 120, 2, 1, 100, 20]
    assert [float(every[c]) for c in ("sales", "net_sales", "buyers", "net_year_ago")] == [151, 121, 1, 100]
    assert got["2024-03", "X"]["growth_pct"] is None


def test_the_risk_foresees_who_stops(spark, sf001, tmp_path):
    """On the 90 days after the reference time, which the model has not seen."""
    risks = {r["customer_code"]: r["risk"] for r in churn.churn_risk(spark, sf001).collect()}
    start = int(churn.DEFAULT_AS_OF.timestamp())
    movements = type_movements(spark.read.parquet(f"{sf001}/movements.parquet"))
    sales = re.effective_sales(movements, start + 90 * 86400).select("customer_code", F.unix_seconds("moved_at").alias("t")).collect()
    assert set(risks) == {r["customer_code"] for r in sales if start - 365 * 86400 <= r["t"] < start}
    back = {r["customer_code"] for r in sales if r["t"] >= start}
    stopped, bought = [v for c, v in risks.items() if c not in back], [v for c, v in risks.items() if c in back]
    ahead = sum((s > b) + (s == b) / 2 for s in stopped for b in bought) / (len(stopped) * len(bought))
    assert ahead >= 0.8
    assert abs(sum(risks.values()) / len(risks) - len(stopped) / len(risks)) < 0.1
    quality = churn.churn_risk_quality(spark, sf001).first()
    assert quality["auc"] >= 0.8 and quality["customers"] > 0


def test_without_a_past_the_risk_is_even(spark, tmp_path):
    rows = [movement("1", "A", SALE, "S", False, epoch(2025, 4, 1), 1.0)]
    movements_df(spark, rows).write.parquet(str(tmp_path / "movements.parquet"))
    assert [tuple(r) for r in churn.churn_risk(spark, str(tmp_path)).collect()] == [("A", 0.5)]
