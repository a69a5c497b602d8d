"""Scores and tiers of hand-worked profiles, including every tier edge."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tierline.config import ScoringConfig, Weights
from tierline.operators.scoring import criteria_rows, score_profiles, summarize_tiers, with_playbook

CASES = [
    # revenue, cycles, on time %, 7-day %, units, brands, points, score, tier
    ("35000", 5, 90, 0, 250, 5, (8, 8, 8, 8, 8), 8.00, "Ouro"),
    ("35000", 5, 90, 5, 250, 5, (8, 8, 10, 8, 8), 8.30, "Ouro"),
    ("34875.45", 5, 88.9, 0, 323, 12, (8, 8, 8, 8, 10), 8.20, "Ouro"),
    ("0", 0, 0, 0, 0, 0, (2, 0, 2, 2, 0), 1.30, "Bronze"),
    ("50000", 6, 95, 0, 500, 6, (10, 10, 10, 10, 10), 10.00, "Diamante"),
    ("50000", 5, 95, 0, 201, 4, (10, 8, 10, 8, 8), 9.10, "Diamante"),
    ("30001", 4, 85, 0, 201, 4, (8, 6, 8, 8, 8), 7.50, "Ouro"),
    ("15001", 2, 60, 0, 50, 2, (6, 4, 4, 4, 6), 5.00, "Prata"),
    ("30000.99", 7, 59.99, 0, 49, 1, (6, 0, 2, 2, 4), 3.30, "Bronze"),
]


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (f"c{i}", Decimal(r), c, float(o) + float(s), Decimal(u), b, [])
        for i, (r, c, o, s, u, b, *_rest) in enumerate(CASES)
    ]
    # a profile with nothing known at all
    rows.append(("c_null", None, None, None, None, None, None))
    return spark.createDataFrame(
        rows, "customer_code string, revenue_net decimal(18,2), cycles int, punctuality_pct double, units_net decimal(18,4), brand_count int, brands array<string>"
    )


def test_points_score_and_tier(profiles):
    out = {r["customer_code"]: r for r in score_profiles(profiles).collect()}
    for i, (*_v, points, score, tier) in enumerate(CASES):
        r = out[f"c{i}"]
        got = (r["revenue_points"], r["frequency_points"], r["punctuality_points"], r["volume_points"], r["diversity_points"])
        assert got == points, i
        assert r["score"] == score, i
        assert r["tier"] == tier, i
    assert (out["c_null"]["score"], out["c_null"]["tier"]) == (1.30, "Bronze")


def test_brand_list_length_replaces_zero_count(spark):
    df = spark.createDataFrame([("a", 0, ["X", "Y", "Z", "W"])], "customer_code string, brand_count int, brands array<string>")
    df = df.selectExpr("*", "CAST(0 AS DECIMAL(18,2)) AS revenue_net", "0 AS cycles", "0.0 AS punctuality_pct", "CAST(0 AS DECIMAL(18,4)) AS units_net")
    r = score_profiles(df).first()
    assert (r["diversity_value"], r["diversity_points"]) == (4, 8)


def test_weights_are_not_normalised(profiles):
    cfg = ScoringConfig(weights=Weights(Decimal("1"), Decimal("1"), Decimal("1"), Decimal("1"), Decimal("1")))
    r = score_profiles(profiles, cfg).filter("customer_code = 'c4'").first()
    assert r["score"] == 50.0


def test_breakdown_sums_to_score(profiles):
    scored = score_profiles(profiles)
    rows = criteria_rows(scored).collect()
    scores = {r["customer_code"]: r["score"] for r in scored.collect()}
    totals = {}
    for r in rows:
        totals[r["customer_code"]] = totals.get(r["customer_code"], Decimal(0)) + Decimal(str(r["weighted"]))
    for code, t in totals.items():
        assert float(t.quantize(Decimal("0.01"))) == scores[code]
    assert len(rows) == 5 * profiles.count()


def test_playbook_and_summary(profiles):
    scored = score_profiles(profiles)
    book = {r["tier"]: r for r in with_playbook(scored).collect()}
    assert {t: len(r["actions"]) for t, r in book.items()} == {"Ouro": 5, "Bronze": 4, "Diamante": 5, "Prata": 4}
    summary = {r["tier"]: r for r in summarize_tiers(scored).collect()}
    assert sum(r["customers"] for r in summary.values()) == profiles.count()
    assert summary["Prata"]["customers"] == 1 and summary["Prata"]["share_pct"] == 10.0
