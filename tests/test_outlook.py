"""The payment forecast and the brands a customer may buy next, against plain Python and what then happened."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tierline.operators import adoption as ad
from tierline.operators import forecast as fo
from tierline.plans import outlook
from tierline.sources.erp import conform_receivables, type_movements

from .builders import SALE, UTC, epoch, movement, movements_df, receivable, receivables_df

AS_OF = dt.datetime(2025, 4, 2, tzinfo=UTC)
DAY = 86400


def forecast(spark, rows, weeks=2):
    days = fo.payment_days(conform_receivables(receivables_df(spark, rows)), AS_OF)
    return [(r["week"], float(r["due_amount"]), r["expected_amount"]) for r in fo.expected_payments(days, AS_OF, weeks).orderBy("week").collect()]


def test_half_pay_on_time_and_half_never(spark):
    start, due = epoch(2025, 4, 2), epoch(2024, 3, 5, 12)
    past = [receivable(f"p{i}", "A", due, paid_at=str(due - 60), paid_amount=80.0, initial=100.0) for i in range(5)]
    past += [receivable(f"n{i}", "A", due, initial=100.0) for i in range(5)]
    past += [receivable("paid", "A", due, settled=True, initial=1e6), receivable("payable", "A", due, initial=1e6, entry_type="P")]
    soon = [receivable("s", "A", start + 8 * DAY + 3600, initial=1000.0, net="600")]
    # Of what is open, half is paid on the due day, at 80 of 100.
    got = forecast(spark, past + soon)
    assert [(w, d) for w, d, _ in got] == [(1, 0.0), (2, 600.0)]
    assert got[0][2] == pytest.approx(0, abs=1e-6) and got[1][2] == pytest.approx(1000 * 0.5 * 0.8)


def test_nothing_to_learn_from(spark):
    assert forecast(spark, []) == [(1, 0.0, 0.0), (2, 0.0, 0.0)]
    assert forecast(spark, [receivable("s", "A", None, initial=5.0), receivable("t", "A", epoch(2025, 4, 3), initial=5.0)]) == [(1, 5.0, 0.0), (2, 0.0, 0.0)]


def test_the_forecast_foresees_payments_and_reads_none_of_them(spark, data_dir, tmp_path):
    """At sf0.1, the 12 weeks after the reference time."""
    folder = f"{data_dir}/sf0.1"
    got = {r["week"]: tuple(r) for r in outlook.collections_forecast(spark, folder).collect()}
    start = int(AS_OF.timestamp())
    ledger = spark.read.parquet(f"{folder}/receivables.parquet")
    paid = defaultdict(float)
    titles = ledger.filter("entry_type = 'R' and not replaced and is_title").withColumn("t", F.col("paid_at").try_cast("double")).filter(F.col("t") >= start)
    for r in titles.select("t", "paid_amount").collect():
        paid[int((r["t"] - start) // (7 * DAY)) + 1] += r["paid_amount"] or 0
    total = sum(paid[w] for w in range(1, 13))
    assert set(got) == set(range(1, 13)) and abs(sum(r[3] for r in got.values()) - total) < 0.15 * total
    assert sum(abs(got[w][3] - paid[w]) for w in got) < 0.2 * total

    later = F.coalesce(F.col("paid_at").try_cast("double") >= start, F.lit(False))
    for column in ("settled", "paid_amount", "paid_at"):
        ledger = ledger.withColumn(column, F.when(~later, F.col(column)))
    ledger.write.parquet(str(tmp_path / "receivables.parquet"))
    blind = {r["week"]: tuple(r) for r in outlook.collections_forecast(spark, str(tmp_path)).collect()}
    assert all(blind[w][:3] == got[w][:3] and blind[w][3] == pytest.approx(got[w][3]) for w in got) and len(blind) == 12


def test_brands_that_customers_lack(spark):
    old, new = epoch(2023, 1, 1), epoch(2025, 3, 1)
    rows = [
        movement("1", "A", SALE, "S", False, old, brand="X"),
        movement("2", "B", SALE, "S", False, old, brand=" x "),
        movement("3", "B", SALE, "S", False, new, brand="Y"),  # y is gaining customers
        movement("4", "C", SALE, "S", False, old, brand="Z"),
        movement("5", "D", SALE, "S", False, new, brand="null"),
        movement("6", "A", SALE, "S", False, epoch(2025, 4, 2), brand="Z"),  # too late to count
        movement("7", "E", SALE, "S", True, old, brand="W"),
    ]
    first = ad.first_purchases(type_movements(movements_df(spark, rows)), int(AS_OF.timestamp()))
    got = sorted(tuple(r) for r in ad.offered_brands(first, ad.ranked_brands(first, AS_OF), AS_OF, 2).collect())
    assert got == [("A", 1, "Y"), ("A", 2, "Z"), ("B", 1, "Z"), ("C", 1, "Y"), ("C", 2, "X"), ("D", 1, "Y"), ("D", 2, "X")]
    assert ad.offered_brands(first.limit(0), ad.ranked_brands(first.limit(0), AS_OF), AS_OF).count() == 0


def test_offers_name_what_is_bought(spark, data_dir):
    """On the 90 days after the reference time, against offering the brands that most customers have."""
    folder = f"{data_dir}/sf0.1"
    offers = defaultdict(list)
    for r in sorted(outlook.next_brands(spark, folder).collect()):
        offers[r["customer_code"]].append(r["brand"])
    start = int(AS_OF.timestamp())
    first = ad.first_purchases(type_movements(spark.read.parquet(f"{folder}/movements.parquet")), start + 90 * DAY).collect()
    owned, bought, owners = defaultdict(set), defaultdict(set), defaultdict(int)
    for code, brand, t in first:
        (owned if t < start else bought)[code].add(brand)
        owners[brand] += t < start and brand is not None
    known = [b for b in sorted(owners, key=lambda b: (-owners[b], b or "")) if owners[b]]
    named = popular = 0
    assert set(offers) == set(owned)
    for code, brands in offers.items():
        lacking = [b for b in known if b not in owned[code]]
        assert len(set(brands)) == len(brands) == min(3, len(lacking)) and set(brands) <= set(lacking)
        named += len(bought[code] & set(brands))
        popular += len(bought[code] & set(lacking[:3]))
    assert named >= 0.9 * popular > 0
