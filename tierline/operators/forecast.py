"""What customers will pay on open receivables, week by week.

Past payments say how likely an entry that is still open a given number of days
before or after its due time is to be paid on each later day. The ledger is
read once and reduced to one row per such day; all else works on that table,
whose size does not depend on the ledger's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import SECONDS_PER_DAY, as_of_epoch
from ..functions.columns import MONEY, to_timestamp_utc
from . import receivables as rc

#: Days from the due time that are told apart; anything earlier or later counts as the first or last of them.
REACH = 720
WEEK = 7


def _days_from_due(epoch: Column) -> Column:
    """Whole days from the rolled due time, rounded up: 0 is the day that ends with it."""
    days = -F.floor((F.col("rolled_due_epoch") - epoch) / F.lit(SECONDS_PER_DAY))
    return F.greatest(F.lit(-REACH), F.least(F.lit(REACH), days)).cast("int")


def _paid_epoch() -> Column:
    return F.floor(F.unix_micros("paid_time") / F.lit(1_000_000))


def payment_days(receivables: DataFrame, as_of=None) -> DataFrame:
    """One row per day from the due time: what was paid on it, and what is open on it at `as_of`.

    `paid`, `billed` and `received` are the number, original and paid amounts
    of the entries paid that day; `open`, `outstanding` and `open_amount` describe
    those that no payment before `as_of` has closed. Entries without a due
    time are left out, as are payments without a time.
    """
    then = rc.with_rolled_due(rc.unpaid_from(receivables.filter(rc.is_title()), as_of)).filter("rolled_due_epoch is not null")
    is_open = ~rc.is_paid()
    rows = then.withColumn("is_open", is_open).filter("is_open or paid_time is not null").withColumn("open_amount", rc.open_amount())
    at = F.when(F.col("is_open"), F.lit(as_of_epoch(as_of))).otherwise(_paid_epoch())
    billed = F.when(F.col("initial_amount") > 0, F.col("initial_amount")).otherwise(F.col("open_amount")).cast("double")
    now, before = F.col("is_open"), ~F.col("is_open")
    return rows.groupBy(_days_from_due(at).alias("day")).agg(
        F.count(F.when(before, 1)).alias("paid"),
        F.sum(F.when(before, billed)).alias("billed"),
        F.sum(F.when(before, F.greatest(F.col("paid_amount").cast("double"), F.lit(0.0)))).alias("received"),
        F.count(F.when(now, 1)).alias("open"),
        F.sum(F.when(now, billed)).alias("outstanding"),
        F.sum(F.when(now, F.col("open_amount"))).alias("open_amount"),
    )


def unpaid_share(days: DataFrame, weeks: int) -> DataFrame:
    """`day` and `log_unpaid`, the logarithm of the share of entries that are still unpaid when the day begins.

    An entry that is open at the reference time counts up to the day it has
    reached, so recent entries are not taken for bad payers.
    """
    every = days.sparkSession.range(-REACH, REACH + WEEK * weeks + 1, numPartitions=1).select(F.col("id").cast("int").alias("day"))
    later = Window.orderBy("day").rowsBetween(0, Window.unboundedFollowing)
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    counts = every.join(days, "day", "left").select("day", F.coalesce("paid", F.lit(0)).alias("paid"), F.coalesce("open", F.lit(0)).alias("open"))
    chance = F.col("paid") / F.greatest(F.sum(F.col("paid") + F.col("open")).over(later), F.lit(1))
    stay = F.log(F.greatest(1 - F.col("chance"), F.lit(1e-9)))
    return counts.withColumn("chance", chance).select("day", F.coalesce(F.sum(stay).over(earlier), F.lit(0.0)).alias("log_unpaid"))


def expected_payments(days: DataFrame, as_of=None, weeks: int = 12) -> DataFrame:
    """Per week from `as_of`: the open amount that falls due, and the amount that is expected to be paid.

    `days` is the table of `payment_days` at the same time. Without any past
    payment nothing is expected.
    """
    share = unpaid_share(days, weeks)
    still_open = days.filter("open > 0")
    turns = still_open.select("day", "outstanding", F.explode(F.sequence(F.lit(0), F.lit(weeks))).alias("week"))
    reached = turns.withColumn("then", F.col("day") + WEEK * F.col("week")).join(share.toDF("then", "log_then"), "then")
    unpaid = reached.join(share, "day").groupBy("week").agg(F.sum(F.col("outstanding") * F.exp(F.col("log_then") - F.col("log_unpaid"))).alias("unpaid"))
    # What is paid in a week is what was unpaid at its start and no longer is at its end.
    paid = unpaid.union(unpaid.select(F.col("week") + 1, -F.col("unpaid"))).groupBy("week").agg((-F.sum("unpaid")).alias("paid"))
    per_unit = days.agg(F.coalesce(F.sum("received") / F.nullif(F.sum("billed"), F.lit(0.0)), F.lit(0.0)).alias("per_unit"))
    due = still_open.groupBy((F.floor(-F.col("day") / WEEK) + 1).cast("int").alias("week")).agg(F.sum("open_amount").alias("due_amount"))
    start = F.lit(as_of_epoch(as_of)) + (F.col("week") - 1) * WEEK * SECONDS_PER_DAY
    calendar = days.sparkSession.range(1, weeks + 1, numPartitions=1).select(F.col("id").cast("int").alias("week"))
    return calendar.join(due, "week", "left").join(paid, "week", "left").join(F.broadcast(per_unit)).select(
        "week",
        to_timestamp_utc(start).alias("week_start"),
        F.coalesce("due_amount", F.lit(0)).cast(MONEY).alias("due_amount"),
        F.greatest(F.coalesce(F.col("paid") * F.col("per_unit"), F.lit(0.0)), F.lit(0.0)).alias("expected_amount"),
    )


def received_payments(receivables: DataFrame, as_of=None, weeks: int = 12) -> DataFrame:
    """`week` from `as_of` and the amount paid in it, for the weeks with payments."""
    week = F.floor((_paid_epoch() - F.lit(as_of_epoch(as_of))) / F.lit(WEEK * SECONDS_PER_DAY)) + 1
    rows = receivables.filter(rc.is_title()).select(week.cast("int").alias("week"), "paid_amount").filter(F.col("week").between(1, weeks))
    return rows.groupBy("week").agg(F.sum(F.col("paid_amount").cast("double")).alias("paid_amount"))
