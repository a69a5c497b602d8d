"""Column expressions shared by the operators.

All helpers return plain `Column` objects built from Spark's built-in
functions, so they stay inside whole-stage code generation and can be fused
into any projection or aggregate. Dates are derived from epoch arithmetic in
UTC, which makes every result independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)
QUANTITY = DecimalType(18, 4)
# Wide decimal used while parsing text amounts, before rounding to money.
_PARSE = DecimalType(38, 10)
# Epoch seconds of the first moment of year 1 and the last second of year 9999.
EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def non_empty(c: str | Column) -> Column:
    """True when a text value is present and not the empty string."""
    c = col(c)
    return c.isNotNull() & (c != F.lit(""))


def is_false(c: str | Column) -> Column:
    """True only for an explicit false; null is not false."""
    return F.coalesce(col(c) == F.lit(False), F.lit(False))


def is_true(c: str | Column) -> Column:
    """True only for an explicit true; null is not true."""
    return F.coalesce(col(c) == F.lit(True), F.lit(False))


def epoch_seconds(c: str | Column) -> Column:
    """Epoch seconds (long) of a timestamp column."""
    return F.unix_seconds(col(c))


def to_timestamp_utc(epoch: str | Column) -> Column:
    """Timestamp of an epoch-seconds value; the instant does not depend on the zone.

    Values outside the years 1 to 9999, such as milliseconds taken for seconds, give null.
    """
    return F.when(col(epoch).between(*EPOCH_RANGE), F.timestamp_seconds(col(epoch)))


def utc_day(epoch: str | Column) -> Column:
    """Days since 1970-01-01 (int) of an epoch-seconds value, in UTC."""
    return F.floor(col(epoch) / F.lit(86400)).cast("int")


def utc_date(epoch: str | Column) -> Column:
    """UTC calendar date of an epoch-seconds value."""
    return F.date_from_unix_date(utc_day(epoch))


def date_text(d: str | Column) -> Column:
    """`yyyy-MM-dd` text of a date."""
    return F.date_format(col(d), "yyyy-MM-dd")


def epoch_date_text(epoch: str | Column) -> Column:
    """`yyyy-MM-dd` text of an epoch-seconds value in UTC; null stays null."""
    return date_text(utc_date(epoch))


def money(c: str | Column) -> Column:
    return col(c).cast(MONEY)


def parse_decimal_text(c: str | Column) -> Column:
    """Value of numeric text with '.' as the decimal separator, else null.

    Words, comma decimals and the empty string give null.
    """
    return col(c).try_cast(_PARSE)


def half_even_pct(count: str | Column, total: str | Column) -> Column:
    """`count / total * 100` rounded half to even to two places, as a double.

    Exact integer arithmetic: the quotient and remainder of
    `count * 10000 / total` decide the rounding, so ties such as 1 of 32
    (3.125) go to the even neighbour (3.12) and no float noise leaks in.
    A zero or null total gives 0.
    """
    k = col(count).cast("long")
    total_l = col(total).cast("long")
    # A safe divisor keeps ANSI mode from raising on a zero total; that case is
    # answered by the outer `when`.
    n = F.when(total_l.isNull() | (total_l == 0), F.lit(1).cast("long")).otherwise(total_l)
    num = k * F.lit(10000)
    r = F.pmod(num, n)
    q = ((num - r) / n).cast("long")
    twice = r * F.lit(2)
    rounded = (
        F.when(twice > n, q + 1)
        .when((twice == n) & (F.pmod(q, F.lit(2)) == 1), q + 1)
        .otherwise(q)
    )
    return F.when(total_l.isNull() | (total_l == 0), F.lit(0.0)).otherwise(rounded / F.lit(100.0))


def bround_money(c: str | Column) -> Column:
    """Round half to even to two places and type as money."""
    return F.bround(col(c), 2).cast(MONEY)
