"""Business-day rules as pure column expressions.

A date is a business day when it is neither a Saturday or Sunday nor a
national holiday. Holidays are a fixed list of month-days plus four days
placed relative to Gregorian Easter Sunday, which is computed per row with
the anonymous Gregorian (Meeus/Butcher) algorithm in integer arithmetic.

The flags are expressions, so a date's holidays are always those of its own
year: a Saturday 30 December rolls past the following New Year's Day.
Rolling many dates uses `calendar_table`, a fixed-span table of days with
their rolled business day, joined by broadcast on the day number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import EASTER_OFFSETS, FIXED_HOLIDAYS

# The longest run of consecutive non-business days under these rules is four
# (a Thursday 21 April before Good Friday and the weekend). Looking up to
# fourteen days ahead therefore always finds the next business day.
LOOKAHEAD_DAYS = 14

# Span of the precomputed calendar table: 1900-01-01 to 2199-12-31 as days
# since 1970-01-01, about 110,000 rows. Dates outside it are rolled by the
# expression form.
CALENDAR_FIRST_DAY = -25567
CALENDAR_LAST_DAY = 84005


def _div(a: Column, b: int) -> Column:
    """Floor division of a non-negative integer column by a positive constant."""
    return F.floor(a / F.lit(b)).cast("int")


def easter_sunday(year: Column) -> Column:
    """Date of Gregorian Easter Sunday of an integer year column."""
    y = year.cast("int")
    a = F.pmod(y, F.lit(19))
    b = _div(y, 100)
    c = F.pmod(y, F.lit(100))
    d = _div(b, 4)
    e = F.pmod(b, F.lit(4))
    f = _div(b + 8, 25)
    g = _div(b - f + 1, 3)
    h = F.pmod(a * 19 + b - d - g + 15, F.lit(30))
    i = _div(c, 4)
    k = F.pmod(c, F.lit(4))
    l_ = F.pmod(e * 2 + i * 2 - h - k + 32, F.lit(7))
    m = _div(a + h * 11 + l_ * 22, 451)
    month = _div(h + l_ - m * 7 + 114, 31)
    day = F.pmod(h + l_ - m * 7 + 114, F.lit(31)) + 1
    return F.make_date(y, month, day)


def is_weekend(d: Column) -> Column:
    """Saturday or Sunday (`weekday` counts Monday as 0)."""
    return F.weekday(d) >= 5


def is_holiday(
    d: Column,
    fixed: tuple[tuple[int, int], ...] = FIXED_HOLIDAYS,
    easter_offsets: tuple[int, ...] = EASTER_OFFSETS,
) -> Column:
    """National holiday: a fixed month-day, or a day at a set offset from Easter."""
    md = F.month(d) * 100 + F.dayofmonth(d)
    fixed_hit = md.isin([m * 100 + dd for m, dd in fixed])
    offset = F.datediff(d, easter_sunday(F.year(d)))
    return fixed_hit | offset.isin(list(easter_offsets))


def is_business_day(d: Column) -> Column:
    return ~is_weekend(d) & ~is_holiday(d)


def next_business_day(d: Column) -> Column:
    """The date itself when it is a business day, else the first later one; null stays null.

    Expression form (a filter over the next days), used for dates outside the
    calendar table's span.
    """
    ahead = F.filter(
        F.sequence(F.date_add(d, 1), F.date_add(d, LOOKAHEAD_DAYS)),
        lambda x: is_business_day(x),
    )
    return F.when(d.isNull(), F.lit(None).cast("date")).when(is_business_day(d), d).otherwise(
        F.element_at(ahead, 1)
    )


def calendar_table(spark: SparkSession, first_day: int = CALENDAR_FIRST_DAY, last_day: int = CALENDAR_LAST_DAY) -> DataFrame:
    """One row per day: `day` (days since 1970-01-01), the flags, and `rolled_day`.

    `rolled_day` is the day itself on a business day, else the next business
    day. It is a running minimum over the next `LOOKAHEAD_DAYS` rows in day
    order; the table has a fixed size set by its span (about 110,000 rows
    by default), so it is cheap to build and safe to broadcast.
    """
    days = spark.range(first_day, last_day + LOOKAHEAD_DAYS + 1, numPartitions=1)
    d = F.date_from_unix_date(F.col("id").cast("int"))
    flagged = days.select(
        F.col("id").cast("int").alias("day"),
        is_weekend(d).alias("weekend"),
        is_holiday(d).alias("holiday"),
    ).withColumn("business_day", ~F.col("weekend") & ~F.col("holiday"))
    ahead = Window.orderBy("day").rowsBetween(0, LOOKAHEAD_DAYS)
    rolled = F.min(F.when(F.col("business_day"), F.col("day"))).over(ahead)
    return flagged.withColumn("rolled_day", rolled).filter(F.col("day") <= last_day)


def roll_to_business_day(df: DataFrame, day: str, out: str, calendar: DataFrame | None = None) -> DataFrame:
    """Adds `out`: the business day on or after the integer day column `day`.

    A broadcast equi-join on the day against the calendar table (its size is
    fixed by its span, not by the data); days outside the span fall back to
    the expression form. A null day gives null.
    """
    cal = calendar if calendar is not None else calendar_table(df.sparkSession)
    cal = F.broadcast(cal.select(F.col("day").alias("_cal_day"), F.col("rolled_day").alias("_cal_rolled")))
    j = df.join(cal, F.col(day) == F.col("_cal_day"), "left")
    fallback = F.unix_date(next_business_day(F.date_from_unix_date(F.col(day))))
    return j.withColumn(
        out, F.when(F.col(day).isNull(), F.lit(None).cast("int")).otherwise(F.coalesce(F.col("_cal_rolled"), fallback))
    ).drop("_cal_day", "_cal_rolled")
