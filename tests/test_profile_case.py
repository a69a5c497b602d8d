"""One customer's movements and ledger, worked out by hand, through the whole profile."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from tierline.operators import metrics as me
from tierline.operators import receivables as rc
from tierline.plans.profile import build_profiles, flat_profiles, scored_profiles
from tierline.sources.erp import conform_allowlist, conform_parties, conform_receivables, type_movements

from .builders import OTHER, RETURN, SALE, epoch, movement, movements_df, parties_df, receivable, receivables_df

AS_OF = dt.datetime(2025, 4, 21, 12, 0, 0, tzinfo=dt.timezone.utc)
C = "0000000042"


@pytest.fixture(scope="module")
def movements(spark):
    rows = [
        movement("m01", C, SALE, "S", False, epoch(2024, 4, 21, 11, 59, 59), 1000.0, None, 10.0, "X"),
        movement("m02", C, SALE, "S", False, epoch(2024, 4, 21, 12), 2000.0, None, 20.0, "X"),
        movement("m03", C, SALE, "S", False, epoch(2024, 10, 2), 3000.0, None, 30.0, "Y"),
        movement("m04", C, SALE, "S", False, epoch(2024, 12, 15), 500.0, None, 5.0, ""),
        movement("m05", C, SALE, "S", False, epoch(2025, 3, 31, 23, 59, 59), 0.0, 250.0, 5.0, "null"),
        movement("m06", C, SALE, "S", False, epoch(2025, 4, 1), 400.0, None, 4.0, "Y"),
        movement("m07", C, SALE, "S", True, epoch(2025, 2, 10), 9000.0, None, 90.0, "Z"),
        movement("m08", C, RETURN, "E", False, epoch(2025, 1, 10), 600.0, None, 6.0, "X"),
        movement("m09", C, RETURN, "E", False, epoch(2025, 1, 11), 100.0, None, 1.0, "W"),
        movement("m10", C, OTHER, "S", False, epoch(2025, 1, 12), 7777.0, None, 77.0, "X"),
        # an exact re-delivered copy counts once
        movement("m06", C, SALE, "S", False, epoch(2025, 4, 1), 400.0, None, 4.0, "Y"),
        # rows that belong to nobody
        movement("m11", None, SALE, "S", False, epoch(2025, 4, 1), 50.0, None, 1.0, "Y"),
        movement("m12", "", SALE, "S", False, epoch(2025, 4, 1), 50.0, None, 1.0, "Y"),
    ]
    return type_movements(movements_df(spark, rows))


@pytest.fixture(scope="module")
def receivables(spark):
    rows = [
        receivable("r1", C, epoch(2025, 3, 1), paid_at=str(epoch(2025, 3, 3))),
        receivable("r2", C, epoch(2025, 3, 4), paid_at=str(epoch(2025, 3, 5, 0, 0, 1))),
        receivable("r3", C, epoch(2025, 3, 10), paid_at=f"{epoch(2025, 3, 25)}.0"),
        receivable("r4", C, epoch(2025, 2, 10), paid_at=str(epoch(2025, 3, 12))),
        receivable("r5", C, epoch(2025, 2, 10), paid_at=str(epoch(2025, 3, 13))),
        receivable("r6", C, epoch(2025, 3, 10), settled=True),
        receivable("r7", C, epoch(2025, 4, 18), net=None, initial=300.0),
        # net text "0" is a present amount: it gives 0 and does not fall back to the initial amount
        receivable("x5", "0000000043", epoch(2025, 4, 18), net="0", initial=300.0),
        receivable("r8", C, epoch(2025, 4, 10), net="150.50"),
        receivable("r9", C, None),
        # not eligible: payable, replaced, not a title, other method
        receivable("x1", C, epoch(2025, 4, 10), net="99", entry_type="P"),
        receivable("x2", C, epoch(2025, 4, 10), net="99", replaced=True),
        receivable("x3", C, epoch(2025, 4, 10), net="99", is_title=None),
        receivable("x4", C, epoch(2025, 4, 10), net="99", method="boleto"),
    ]
    return conform_receivables(receivables_df(spark, rows))


def test_movement_metrics(movements):
    m = me.movement_metrics(movements, AS_OF).filter(F.col("customer_code") == C)
    rev = me.revenue_12m(m).first()
    assert (rev["revenue_sales"], rev["revenue_returns"], rev["revenue_net"]) == (Decimal("5900.00"), Decimal("700.00"), Decimal("5200.00"))
    cyc = me.purchase_cycles(m, AS_OF).first()
    assert cyc["purchase_months"] == ["2024-12", "2025-03"] and cyc["cycles"] == 2
    assert me.current_cycle(m).first()["current_cycle"] is True
    units = me.units_net(m).first()
    assert (units["units_bought"], units["units_returned"], units["units_net"]) == (Decimal("74"), Decimal("7"), Decimal("67"))
    span = me.purchase_span(m).first()
    assert (span["first_purchase_date"], span["last_purchase_date"]) == ("2024-04-21", "2025-04-01")


def test_receivable_figures(receivables):
    aged = {r["entry_id"]: r for r in rc.aged_receivables(receivables, AS_OF).collect()}
    assert set(aged) == {f"r{i}" for i in range(1, 10)} | {"x5"}
    assert [aged[f"r{i}"]["bucket"] for i in range(1, 7)] == ["on_time", "late_7", "late_15", "late_30", "late_over_30", None]
    assert (aged["r7"]["status"], aged["r8"]["status"], aged["r9"]["status"]) == ("upcoming", "overdue", None)
    metrics = rc.payment_metrics(receivables, AS_OF)
    m = metrics.filter(F.col("customer_code") == C).first()
    assert metrics.filter(F.col("customer_code") == "0000000043").first()["upcoming_amount"] == Decimal("0.00")
    s = rc.receivable_summary(metrics).filter(F.col("customer_code") == C).first()
    assert (s["entries"], s["paid"], s["paid_pct"], s["upcoming_pct"], s["overdue_pct"]) == (9, 6, 66.67, 11.11, 11.11)
    assert (m["delinquent"], m["days_overdue"], m["overdue_amount"], m["upcoming_amount"]) == (True, 11, Decimal("150.50"), Decimal("300.00"))
    p = rc.payment_punctuality(metrics).filter(F.col("customer_code") == C).first()
    assert [p[f"{b}_pct"] for b in rc.BUCKETS] == [16.67] * 5


def test_profile_and_score(spark, movements, receivables):
    parties = conform_parties(parties_df(spark, [("a" * 24, C, "Loja Ávila", epoch(2020, 1, 1), 1000.0, 5.0)]))
    allow = conform_allowlist(spark.createDataFrame([(1, [C, None], dt.datetime(2025, 1, 1))], "list_id long, codes array<string>, updated_at timestamp"))
    detailed = build_profiles(parties, movements, receivables, allow, AS_OF)
    flat = flat_profiles(detailed).first()
    assert flat["credit_used"] == Decimal("450.50")
    assert flat["punctuality_pct"] == 33.34
    scored = scored_profiles(detailed).first()
    got = [scored[f"{c}_points"] for c in ("revenue", "frequency", "punctuality", "volume", "diversity")]
    assert got == [4, 4, 2, 4, 8]
    assert (scored["score"], scored["tier"]) == (4.10, "Bronze")


def test_empty_allowlist_keeps_nobody(spark, movements, receivables):
    parties = conform_parties(parties_df(spark, [("a" * 24, C, None, None, None, None)]))
    allow = conform_allowlist(spark.createDataFrame([(1, [None], dt.datetime(2025, 1, 1))], "list_id long, codes array<string>, updated_at timestamp"))
    assert build_profiles(parties, movements, receivables, allow, AS_OF).count() == 0
    assert build_profiles(parties, movements, receivables, None, AS_OF).count() == 1
