"""Looks ahead: money that will come in, and brands that customers will take up.

Both learn from what happened before the reference time only. Each has a
quality report, which repeats the forecast as of an earlier time and compares
it with what then happened.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import SECONDS_PER_DAY, as_of_epoch
from ..operators import adoption as ad
from ..operators import forecast as fo
from ..operators.retention import HORIZON
from ..sources.tables import ErpTables
from .outputs import write_table

DEFAULT_AS_OF = _dt.datetime(2025, 4, 2, tzinfo=_dt.timezone.utc)


def _expected(receivables: DataFrame, as_of, weeks: int) -> DataFrame:
    days = write_table(fo.payment_days(receivables, as_of), "payment_days", partitions=1)
    return fo.expected_payments(days, as_of, weeks)


def collections_forecast(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, weeks: int = 12) -> DataFrame:
    """Per week from `as_of`, the open amount falling due and the amount that customers are expected to pay.

    The written table `collections_forecast_quality` holds the report of that name.
    """
    write_table(collections_forecast_quality(spark, root, as_of, weeks), "collections_forecast_quality", partitions=1)
    return _expected(ErpTables(spark, root).receivables, as_of, weeks)


def collections_forecast_quality(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, weeks: int = 12) -> DataFrame:
    """The last weeks before `as_of` as they would have been forecast, beside what was paid in them."""
    start = as_of_epoch(as_of) - weeks * fo.WEEK * SECONDS_PER_DAY
    receivables = ErpTables(spark, root).receivables
    paid = fo.received_payments(receivables, start, weeks)
    return _expected(receivables, start, weeks).join(paid, "week", "left").select(
        "week", "week_start", "expected_amount", F.coalesce("paid_amount", F.lit(0.0)).alias("paid_amount")
    )


def _first_purchases(spark: SparkSession, root: str, as_of) -> DataFrame:
    return write_table(ad.first_purchases(ErpTables(spark, root).movements, as_of_epoch(as_of)), "first_purchases")


def _offers_quality(first: DataFrame, as_of) -> DataFrame:
    start = as_of_epoch(as_of) - HORIZON * SECONDS_PER_DAY
    known = first.filter(F.col("t") < start).select("customer_code").distinct()
    bought = first.filter((F.col("t") >= start) & F.col("brand").isNotNull()).join(known, "customer_code", "left_semi")
    for name, by_owners in (("named", False), ("named_by_popularity", True)):
        offers = ad.offered_brands(first, ad.ranked_brands(first, start, by_owners), start)
        bought = bought.join(offers.select("customer_code", "brand", F.lit(1).alias(name)), ["customer_code", "brand"], "left")
    return bought.agg(F.count(F.lit(1)).alias("first_purchases"), F.count("named").alias("named"), F.count("named_by_popularity").alias("named_by_popularity"))


def next_brands(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, n: int = 3) -> DataFrame:
    """Per customer, the n brands it is likeliest to buy for the first time in the next 90 days.

    The written table `next_brands_quality` holds the report of that name.
    """
    first = _first_purchases(spark, root, as_of)
    write_table(_offers_quality(first, as_of), "next_brands_quality")
    return ad.offered_brands(first, ad.ranked_brands(first, as_of), as_of, n)


def next_brands_quality(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """First purchases in the 90 days before `as_of`, and how many of them three offers a customer would have named."""
    return _offers_quality(_first_purchases(spark, root, as_of), as_of)
