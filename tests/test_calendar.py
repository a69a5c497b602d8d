"""Business days: Easter-based holidays, rolling over a new year, and the calendar table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tierline.functions.calendar import calendar_table, easter_sunday, is_holiday, roll_to_business_day


def test_easter_and_movable_holidays(spark):
    df = spark.createDataFrame([(y,) for y in (2000, 2019, 2024, 2025, 2038)], "y int")
    got = {r["y"]: r["e"] for r in df.select("y", easter_sunday(F.col("y")).alias("e")).collect()}
    assert got == {
        2000: dt.date(2000, 4, 23), 2019: dt.date(2019, 4, 21), 2024: dt.date(2024, 3, 31),
        2025: dt.date(2025, 4, 20), 2038: dt.date(2038, 4, 25),
    }
    days = spark.range(0, 731).select(F.date_add(F.lit(dt.date(2024, 1, 1)), F.col("id").cast("int")).alias("d"))
    hol = [r["d"] for r in days.filter(is_holiday(F.col("d"))).orderBy("d").collect()]
    movable = [d for d in hol if (d.month, d.day) not in {(1, 1), (4, 21), (5, 1), (9, 7), (10, 12), (11, 2), (11, 15), (12, 25)}]
    assert [d.isoformat()[5:] for d in movable] == ["02-13", "03-29", "03-31", "05-30", "03-04", "04-18", "04-20", "06-19"]


def test_roll_across_new_year_and_double_holiday(spark):
    cal = calendar_table(spark, first_day=10900, last_day=20200)
    days = [dt.date(2023, 12, 30), dt.date(2025, 3, 1), dt.date(2025, 3, 3), dt.date(2025, 4, 18), None]
    df = spark.createDataFrame([(d,) for d in days], "d date").withColumn("day", F.unix_date("d"))
    out = roll_to_business_day(df, "day", "rolled", cal).select("d", F.date_from_unix_date("rolled").alias("r")).collect()
    got = {r["d"]: r["r"] for r in out}
    assert got == {
        dt.date(2023, 12, 30): dt.date(2024, 1, 2),
        dt.date(2025, 3, 1): dt.date(2025, 3, 3),
        dt.date(2025, 3, 3): dt.date(2025, 3, 3),
        dt.date(2025, 4, 18): dt.date(2025, 4, 22),
        None: None,
    }
    # 2000-04-21 is both a fixed holiday and Good Friday: still one row
    assert cal.filter(F.col("day") == F.unix_date(F.lit(dt.date(2000, 4, 21)))).count() == 1


def test_outside_calendar_span_uses_expression(spark):
    cal = calendar_table(spark, first_day=19000, last_day=19010)
    df = spark.createDataFrame([(dt.date(2023, 12, 30),)], "d date").withColumn("day", F.unix_date("d"))
    r = roll_to_business_day(df, "day", "rolled", cal).select(F.date_from_unix_date("rolled").alias("r")).first()
    assert r["r"] == dt.date(2024, 1, 2)
