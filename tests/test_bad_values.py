"""Odd single values neither stop a job nor change the rows around them. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from tierline.operators import receivables as rc
from tierline.operators.calibration import kmeans_cuts
from tierline.plans import stored
from tierline.sources import profiles as sp
from tierline.sources.erp import conform_receivables
from tierline.streaming.movements import STATE_STORE, StreamLayout, movement_stream, run_ingest


def test_payment_times_of_any_precision(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/receivables.parquet").limit(1).drop("paid_at")
    texts = ["1700000000.1234567", "1700000000123456", "99999999999999999999999999", "1700000000.5"]
    rows = conform_receivables(raw.crossJoin(spark.createDataFrame([(t,) for t in texts], "paid_at string")))
    got = {r.paid_at: r.t for r in rows.select("paid_at", F.unix_micros("paid_time").alias("t")).collect()}
    assert got == {texts[0]: 1700000000123457, texts[1]: None, texts[2]: None, texts[3]: 1700000000500000}


def test_half_a_second_late_is_late(spark):
    row = spark.createDataFrame([(1000,)], "rolled_due_epoch long").withColumn("paid_time", F.timestamp_micros(F.lit(1000_500_000)))
    assert row.select(rc.delay_bucket(rc.delay_days())).first()[0] == "late_7"


def test_an_amount_too_large_counts_as_unreadable(spark):
    row = spark.createDataFrame([("9" * 30, 5.0)], "net_amount string, initial_amount double")
    assert row.select(rc.open_amount()).first()[0] == 0


@pytest.mark.parametrize("body, ok", [('\n\t{"a": 1}', True), ("{}", True), ("[1]", False), ('"{"', False), ("{", False), (None, False)])
def test_only_objects_are_documents(spark, body, ok):
    assert sp.parse_documents(spark.createDataFrame([(body,)], "body string")).select("ok").first()[0] is ok


def test_a_huge_cycle_count_is_scored(spark):
    body = '{"customer_code": "1", "cycles": 99999999999, "revenue": {"net": 5}}'
    store = spark.createDataFrame([("a", "1", body, "f", dt.datetime(2025, 1, 1))], "doc_id string, customer_code string, body string, source_file string, imported_at timestamp")
    assert stored.rescore_documents(store).count() == 1
    assert stored.rescore_documents(store).select("score").first()[0] is not None


def test_times_without_a_zone_are_utc(spark):
    epoch = lambda t: spark.range(1).select(F.unix_seconds(stored.utc_literal(t))).first()[0]
    assert epoch(dt.datetime(2025, 7, 1)) == epoch(stored.DEFAULT_IMPORT_TIME) == 1751328000


def test_the_stream_reads_a_folder_of_parts(spark, sf0001, tmp_path):
    movements = spark.read.parquet(f"{sf0001}/movements.parquet")
    movements.repartition(3).write.parquet(str(tmp_path / "in" / "movements.parquet"))
    query = movement_stream(spark, str(tmp_path / "in")).writeStream.format("parquet").option("path", str(tmp_path / "out")).option("checkpointLocation", str(tmp_path / "c")).trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.read.parquet(str(tmp_path / "out")).count() == movements.count()


def test_small_files_share_a_batch(spark, sf0001, tmp_path):
    movements = spark.read.parquet(f"{sf0001}/movements.parquet")
    movements.repartition(6).write.parquet(str(tmp_path / "in" / "movements.parquet"))
    layout = StreamLayout(str(tmp_path / "stream"))
    run_ingest(spark, str(tmp_path / "in"), layout)
    assert [n for n in os.listdir(f"{layout.checkpoint('clean')}/commits") if n.isdigit()] == ["0"]
    assert spark.conf.get(STATE_STORE, None) is None


@pytest.mark.parametrize("draw", [lambda r: (r.pareto(1.5, 9_000) + 1) * 1e4, lambda r: np.exp(r.normal(10, 2, 9_000))])
def test_cuts_of_a_heavy_tail(spark, draw):
    """Against the exact partition of more values than there are blocks."""
    values = np.sort(draw(np.random.default_rng(5)))
    n = len(values)
    total, square = np.concatenate([[0], np.cumsum(values)]), np.concatenate([[0], np.cumsum(values**2)])
    best = np.concatenate([[0.0], np.full(n, np.inf)])
    starts = []
    for _ in range(5):
        now, start = np.full(n + 1, np.inf), np.zeros(n + 1, int)
        for j in range(1, n + 1):
            i = np.arange(j)
            error = best[:j] + square[j] - square[i] - (total[j] - total[i]) ** 2 / (j - i)
            start[j] = np.argmin(error)
            now[j] = error[start[j]]
        best = now
        starts.append(start)
    centres, j = [], n
    for start in reversed(starts):
        i = start[j]
        centres.append((total[j] - total[i]) / (j - i))
        j = i
    got = kmeans_cuts(spark.createDataFrame([(float(v),) for v in values], "v double"), "v")
    assert got == pytest.approx(centres[:4], rel=0.01)
