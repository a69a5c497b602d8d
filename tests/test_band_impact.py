"""Tier moves under proposed bands, checked against a plain-Python scorer over generated profiles."""

from __future__ import annotations

import random
from collections import Counter
from decimal import ROUND_HALF_EVEN, Decimal

from tierline.config import Bands, ScoringConfig
from tierline.operators.scoring import tier_transitions

CURRENT = ScoringConfig()
PROPOSED = ScoringConfig(
    revenue=Bands.of(40000, 20000, 9000, 3000),
    volume=Bands.of(300, 150, 60, 10),
    punctuality=Bands.of(90, 80, 70, 50),
)


def _band(value: Decimal, bands: Bands) -> int:
    for cut, pts in zip(bands.cuts, (10, 8, 6, 4)):
        if value >= cut:
            return pts
    return bands.floor_points


def _tier(p: dict, cfg: ScoringConfig) -> str:
    rev = p["revenue_net"] if p["revenue_net"] is not None else Decimal(0)
    cyc = p["cycles"] or 0
    pun = Decimal(str(p["punctuality_pct"])) if p["punctuality_pct"] is not None else Decimal(0)
    vol = p["units_net"] if p["units_net"] is not None else Decimal(0)
    div = p["brand_count"] or 0
    if div == 0:
        div = len(p["brands"] or [])
    freq = dict(cfg.frequency_points).get(cyc, 0)
    if div >= 6:
        dpts = 10
    elif div >= 4:
        dpts = 8
    elif div >= 2:
        dpts = 6
    elif div == 1:
        dpts = 4
    else:
        dpts = 0
    w = cfg.weights
    score = (
        Decimal(str(w.revenue)) * _band(rev, cfg.revenue)
        + Decimal(str(w.frequency)) * freq
        + Decimal(str(w.punctuality)) * _band(pun, cfg.punctuality)
        + Decimal(str(w.volume)) * _band(vol, cfg.volume)
        + Decimal(str(w.diversity)) * dpts
    ).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN)
    t = cfg.tiers
    if score >= t.diamond_min:
        return t.diamond
    if score >= t.gold_min:
        return t.gold
    if score >= t.silver_min:
        return t.silver
    return t.bronze


def _profiles(n: int = 400) -> list[dict]:
    rnd = random.Random(7)
    out = []
    for i in range(n):
        out.append({
            "customer_code": f"{i:010d}",
            "revenue_net": None if i % 37 == 0 else Decimal(rnd.choice([-500, 0, 2999, 3000, 5001, 9000, 20000, 30001, 40000, 50000, rnd.randint(0, 80000)])),
            "cycles": rnd.choice([None, 0, 1, 2, 3, 4, 5, 6, 7]),
            "punctuality_pct": rnd.choice([None, 0.0, 49.99, 50.0, 60.0, 70.0, 85.0, 90.0, 95.0, 100.0]),
            "units_net": rnd.choice([None, Decimal("-3"), Decimal("0.5"), Decimal(10), Decimal(50), Decimal(150), Decimal(300), Decimal(500)]),
            "brand_count": rnd.choice([None, 0, 1, 3, 5, 8]),
            "brands": rnd.choice([None, [], ["A"], ["A", "B", "C"]]),
        })
    return out


def test_transitions_match_plain_scorer(spark):
    rows = _profiles()
    df = spark.createDataFrame(
        [tuple(r.values()) for r in rows],
        "customer_code string, revenue_net decimal(18,2), cycles int, punctuality_pct double, "
        "units_net decimal(18,4), brand_count int, brands array<string>",
    ).repartition(5)
    got = {(r["from_tier"], r["to_tier"]): (r["customers"], r["share_pct"]) for r in tier_transitions(df, CURRENT, PROPOSED).collect()}
    want = Counter((_tier(r, CURRENT), _tier(r, PROPOSED)) for r in rows)
    assert {k: v[0] for k, v in got.items()} == dict(want)
    assert sum(v[0] for v in got.values()) == len(rows)
    for k, (n, share) in got.items():
        assert share == float((Decimal(n * 100) / len(rows)).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN))


def test_same_bands_move_nobody(spark):
    rows = _profiles(60)
    df = spark.createDataFrame(
        [tuple(r.values()) for r in rows],
        "customer_code string, revenue_net decimal(18,2), cycles int, punctuality_pct double, "
        "units_net decimal(18,4), brand_count int, brands array<string>",
    )
    out = tier_transitions(df, CURRENT, CURRENT).collect()
    assert all(r["from_tier"] == r["to_tier"] for r in out)
    assert sum(r["customers"] for r in out) == 60
