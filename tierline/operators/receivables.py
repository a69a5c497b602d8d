"""Receivables: eligibility, attribution, ageing and payment behaviour.

Entries are attributed to customers through any of five alternative key
fields. An `OR` of five equalities would plan as a nested-loop join, so the
keys are exploded instead: each entry yields one row per distinct non-empty
key, which then joins or groups on a single equality.

All per-customer payment figures come from one grouped aggregate of
declarative functions (counts, sums, max, boolean or), so the hot customer
is combined on the map side before the shuffle.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_RECEIVABLE_RULES, SECONDS_PER_DAY, ReceivableRules, as_of_epoch
from ..functions.calendar import is_business_day, is_holiday, is_weekend, roll_to_business_day
from ..functions.columns import (
    MONEY,
    bround_money,
    epoch_seconds,
    half_even_pct,
    is_false,
    is_true,
    non_empty,
    parse_decimal_text,
    utc_date,
    utc_day,
)
from ..sources.erp import KEY_COLUMNS

PAID = "paid"
UPCOMING = "upcoming"
OVERDUE = "overdue"
BUCKETS = ("on_time", "late_7", "late_15", "late_30", "late_over_30")


def is_title(rules: ReceivableRules = DEFAULT_RECEIVABLE_RULES) -> Column:
    """Receivable titles that were not replaced, whatever their payment method."""
    return (F.col("entry_type") == F.lit(rules.entry_type)) & is_false("replaced") & is_true("is_title")


def eligible(rules: ReceivableRules = DEFAULT_RECEIVABLE_RULES) -> Column:
    """Receivable titles, not replaced, paid by one of the bank-slip methods."""
    return is_title(rules) & F.col("method").isin(list(rules.methods))


def eligible_receivables(receivables: DataFrame, rules: ReceivableRules = DEFAULT_RECEIVABLE_RULES) -> DataFrame:
    return receivables.filter(eligible(rules))


def open_amount() -> Column:
    """Open amount: net text when present and non-empty (0 if unreadable), else a non-zero initial amount, else 0.

    An amount too large for money counts as unreadable.
    """
    net = F.col("net_amount")
    init = F.col("initial_amount")
    amount = F.bround(
        F.when(non_empty(net), F.coalesce(parse_decimal_text(net), F.lit(0)))
        .when(init.isNotNull() & (init != 0), init)
        .otherwise(F.lit(0)),
        2,
    )
    return F.coalesce(amount.try_cast(MONEY), F.lit(0).cast(MONEY))


def attributed_codes() -> Column:
    """Distinct non-empty values of the five key fields, in ascending order."""
    keys = F.array(*[F.col(k) for k in KEY_COLUMNS])
    return F.array_sort(F.array_distinct(F.filter(keys, lambda k: k.isNotNull() & (k != F.lit("")))))


def attribute_receivables(receivables: DataFrame) -> DataFrame:
    """One row per entry and distinct customer it names; entries naming none drop out."""
    return receivables.select("*", F.explode(attributed_codes()).alias("customer_code"))


def key_conflicts(receivables: DataFrame) -> DataFrame:
    """Entries naming no customer (`no_key`) or two or more (`conflict`)."""
    codes = attributed_codes()
    return (
        receivables.select("entry_id", codes.alias("codes"))
        .filter(F.size("codes") != 1)
        .select("entry_id", F.when(F.size("codes") == 0, F.lit("no_key")).otherwise(F.lit("conflict")).alias("kind"), "codes")
    )


# ---------------------------------------------------------------------------
# Due dates and status


def with_rolled_due(receivables: DataFrame) -> DataFrame:
    """Adds `rolled_due_epoch` (long): the due time moved to the next business day at the same UTC time of day."""
    due = epoch_seconds("due_at")
    df = receivables.withColumn("_due_day", utc_day(due))
    df = roll_to_business_day(df, "_due_day", "_rolled_day")
    tod = due - F.col("_due_day").cast("long") * SECONDS_PER_DAY
    return df.withColumn("rolled_due_epoch", F.col("_rolled_day").cast("long") * SECONDS_PER_DAY + tod).drop(
        "_due_day", "_rolled_day"
    )


def is_paid() -> Column:
    """A present paid amount (0 included) or payment field, or the settled flag."""
    return F.col("paid_amount").isNotNull() | F.col("has_paid_at") | is_true("settled")


def unpaid_from(receivables: DataFrame, as_of=None) -> DataFrame:
    """The typed ledger as it stood at `as_of`: entries paid at or after that time are not paid yet."""
    later = F.coalesce(F.unix_micros("paid_time") >= F.lit(as_of_epoch(as_of) * 1_000_000), F.lit(False))
    payment = ("paid_at", "paid_time", "paid_amount", "settled")
    return receivables.withColumn("_later", later).withColumns(
        {c: F.when(~F.col("_later"), F.col(c)) for c in payment} | {"has_paid_at": F.col("has_paid_at") & ~F.col("_later")}
    ).drop("_later")


def status(as_of=None) -> Column:
    t = F.lit(as_of_epoch(as_of))
    due = F.col("rolled_due_epoch")
    return (
        F.when(is_paid(), F.lit(PAID))
        .when(t < due, F.lit(UPCOMING))
        .when(t > due, F.lit(OVERDUE))
    )


def delay_days() -> Column:
    """(payment time - rolled due) in fractional days, to the microsecond; null if either is missing."""
    return (F.unix_micros("paid_time") / F.lit(1e6) - F.col("rolled_due_epoch")) / F.lit(float(SECONDS_PER_DAY))


def delay_bucket(delay: Column) -> Column:
    return (
        F.when(delay <= 0, F.lit("on_time"))
        .when(delay <= 7, F.lit("late_7"))
        .when(delay <= 15, F.lit("late_15"))
        .when(delay <= 30, F.lit("late_30"))
        .when(delay > 30, F.lit("late_over_30"))
    )


def aged_receivables(
    receivables: DataFrame, as_of=None, rules: ReceivableRules = DEFAULT_RECEIVABLE_RULES
) -> DataFrame:
    """Eligible entries with rolled due time, status, delay, bucket and open amount."""
    df = with_rolled_due(eligible_receivables(receivables, rules))
    st = status(as_of)
    d = F.when(st == PAID, delay_days())
    return df.withColumns({
        "status": st,
        "delay_days": d,
        "bucket": delay_bucket(d),
        "open_amount": open_amount(),
    })


# ---------------------------------------------------------------------------
# Per-customer payment behaviour


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def payment_metrics(
    receivables: DataFrame,
    as_of=None,
    rules: ReceivableRules = DEFAULT_RECEIVABLE_RULES,
    codes: DataFrame | None = None,
) -> DataFrame:
    """One row per attributed code with every payment figure of the profile.

    `codes`, when given, is a small broadcast table of the only codes wanted;
    it is applied right after the key explode, as an equi semi-join.
    """
    t = as_of_epoch(as_of)
    aged = attribute_receivables(aged_receivables(receivables, as_of, rules))
    if codes is not None:
        aged = aged.join(codes, "customer_code", "left_semi")
    st = F.col("status")
    slip = F.lit(rules.bank_slip_text.lower())
    mentions = (
        F.coalesce(F.lower(F.col("method_code")).contains(slip), F.lit(False))
        | F.coalesce(F.lower(F.col("method")).contains(slip), F.lit(False))
    )
    return aged.groupBy("customer_code").agg(
        F.count(F.lit(1)).alias("entries"),
        _count_if(st == PAID).alias("paid"),
        _count_if(st == UPCOMING).alias("upcoming"),
        _count_if(st == OVERDUE).alias("overdue"),
        *[_count_if(F.col("bucket") == b).alias(b) for b in BUCKETS],
        F.max(F.when(st == OVERDUE, F.lit(t) - F.col("rolled_due_epoch"))).alias("_worst_overdue_secs"),
        F.sum(F.when(st == OVERDUE, F.col("open_amount"))).alias("_overdue_amount"),
        F.sum(F.when(st == UPCOMING, F.col("open_amount"))).alias("_upcoming_amount"),
        F.bool_or(mentions).alias("uses_bank_slip"),
    ).select(
        "customer_code",
        "entries",
        "paid",
        "upcoming",
        "overdue",
        *BUCKETS,
        (F.col("overdue") > 0).alias("delinquent"),
        F.coalesce(F.floor(F.col("_worst_overdue_secs") / F.lit(SECONDS_PER_DAY)), F.lit(0)).cast("long").alias("days_overdue"),
        bround_money(F.coalesce(F.col("_overdue_amount"), F.lit(0))).alias("overdue_amount"),
        bround_money(F.coalesce(F.col("_upcoming_amount"), F.lit(0))).alias("upcoming_amount"),
        "uses_bank_slip",
    )


def monthly_punctuality(
    receivables: DataFrame, as_of=None, rules: ReceivableRules = DEFAULT_RECEIVABLE_RULES
) -> DataFrame:
    """Per attributed code and month of the rolled due time (`yyyy-MM`, UTC): paid eligible entries.

    Counts the entries paid on time and those paid up to 7 days late, with
    their shares of the month's paid entries: the same buckets the
    punctuality score reads, spread over time so a slide shows before the
    lifetime figure moves. Entries without a due time have no month and are
    left out. One grouped aggregate on (code, month), combined map-side.
    """
    aged = attribute_receivables(aged_receivables(receivables, as_of, rules)).filter(
        (F.col("status") == PAID) & F.col("rolled_due_epoch").isNotNull()
    )
    month = F.date_format(utc_date("rolled_due_epoch"), "yyyy-MM")
    counts = aged.groupBy("customer_code", month.alias("month")).agg(
        F.count(F.lit(1)).alias("paid"),
        _count_if(F.col("bucket") == "on_time").alias("on_time"),
        _count_if(F.col("bucket") == "late_7").alias("late_7"),
    )
    return counts.select(
        "customer_code",
        "month",
        "paid",
        "on_time",
        "late_7",
        half_even_pct("on_time", "paid").alias("on_time_pct"),
        half_even_pct(F.col("on_time") + F.col("late_7"), "paid").alias("within_7_pct"),
    )


def receivable_summary(metrics: DataFrame) -> DataFrame:
    return metrics.select(
        "customer_code", "entries", "paid", "upcoming", "overdue",
        half_even_pct("paid", "entries").alias("paid_pct"),
        half_even_pct("upcoming", "entries").alias("upcoming_pct"),
        half_even_pct("overdue", "entries").alias("overdue_pct"),
    )


def payment_punctuality(metrics: DataFrame) -> DataFrame:
    return metrics.select(
        "customer_code", "paid", *BUCKETS,
        *[half_even_pct(b, "paid").alias(f"{b}_pct") for b in BUCKETS],
    )


def delinquency(metrics: DataFrame) -> DataFrame:
    return metrics.select("customer_code", "delinquent", "days_overdue", "overdue_amount")


def bank_slip_usage(metrics: DataFrame) -> DataFrame:
    return metrics.select("customer_code", "uses_bank_slip")


def credit_exposure(chosen_parties: DataFrame, metrics: DataFrame) -> DataFrame:
    """Per coded party: credit limit (0 when unknown), upcoming amount, credit used.

    `chosen_parties` holds one party per code (see `customers.choose_party`).
    """
    m = metrics.select("customer_code", "upcoming_amount", "overdue_amount")
    j = chosen_parties.join(m, "customer_code", "left")
    up = F.coalesce(F.col("upcoming_amount"), F.lit(0).cast(MONEY))
    od = F.coalesce(F.col("overdue_amount"), F.lit(0).cast(MONEY))
    return j.select(
        "customer_code",
        F.coalesce(F.col("credit_limit"), F.lit(0)).cast(MONEY).alias("credit_limit"),
        up.cast(MONEY).alias("upcoming_amount"),
        (up + od).cast(MONEY).alias("credit_used"),
    )


def credit_headroom(chosen_parties: DataFrame, metrics: DataFrame, near: Decimal = Decimal("0.8")) -> DataFrame:
    """Coded parties that use at least the share `near` of their credit limit, with what is left of it.

    `status` is `over` once more than the limit is used, else `near`. Any use
    without a limit is over it, and then there is no `used_pct`. The overdue
    part of the credit used comes along; `headroom` is negative when over.
    """
    limit, used = F.col("credit_limit"), F.col("credit_used")
    close = credit_exposure(chosen_parties, metrics).filter((used > 0) & (used >= F.lit(near) * limit))
    return close.join(chosen_parties.select("customer_code", "customer_id", "name"), "customer_code").select(
        "customer_code",
        "customer_id",
        F.coalesce("name", F.lit("")).alias("name"),
        F.when(used > limit, F.lit("over")).otherwise(F.lit("near")).alias("status"),
        "credit_limit",
        "credit_used",
        (used - F.col("upcoming_amount")).cast(MONEY).alias("overdue_amount"),
        (limit - used).cast(MONEY).alias("headroom"),
        F.when(limit > 0, used.cast("double") / limit.cast("double") * 100).alias("used_pct"),
    )


def code_links(receivables: DataFrame) -> DataFrame:
    """`a` and `b`: codes that one entry names together, each with the entry's first."""
    codes = receivables.select(attributed_codes().alias("codes")).filter(F.size("codes") > 1)
    return codes.select(F.col("codes")[0].alias("a"), F.explode(F.slice("codes", 2, len(KEY_COLUMNS))).alias("b"))


def group_exposure(groups: DataFrame, chosen_parties: DataFrame, receivables: DataFrame, as_of=None) -> DataFrame:
    """Joint credit limit and use of groups of codes (see `linking.linked_groups`), one row per code.

    All codes of an entry are in one group, so its first code finds the group
    and the entry counts once.
    """
    aged = aged_receivables(receivables, as_of).filter(F.col("status").isin(UPCOMING, OVERDUE))
    owed = aged.withColumn("customer_code", F.try_element_at(attributed_codes(), F.lit(1))).groupBy("customer_code").agg(
        F.sum("open_amount").alias("used"), F.sum(F.when(F.col("status") == OVERDUE, F.col("open_amount"))).alias("overdue")
    )
    members = groups.join(chosen_parties.select("customer_code", "credit_limit"), "customer_code", "left").join(owed, "customer_code", "left")
    total = lambda c: bround_money(F.coalesce(F.sum(c), F.lit(0)))
    joint = members.groupBy("group_code").agg(total("credit_limit").alias("group_limit"), total("used").alias("group_used"), total("overdue").alias("group_overdue"))
    return groups.join(joint, "group_code").select("customer_code", "group_code", "group_size", "group_limit", "group_used", "group_overdue")


# ---------------------------------------------------------------------------
# The whole ledger


def open_titles(receivables: DataFrame, rules: ReceivableRules = DEFAULT_RECEIVABLE_RULES) -> DataFrame:
    """Unpaid receivable titles of every payment method, with rolled due time and open amount."""
    return with_rolled_due(receivables.filter(is_title(rules) & ~is_paid())).withColumn("open_amount", open_amount())


def aging(receivables: DataFrame, as_of=None) -> DataFrame:
    """Number and open amount of unpaid titles per payment method and age.

    Each entry counts once, whether or not it names a customer. Ages:
    upcoming, overdue by up to 7, 15 or 30 days or by more, and `none` without
    a due time or due at this very moment.
    """
    late = (F.lit(as_of_epoch(as_of)) - F.col("rolled_due_epoch")) / F.lit(float(SECONDS_PER_DAY))
    age = (
        F.when(late < 0, F.lit(UPCOMING))
        .when(late == 0, F.lit("none"))
        .when(late <= 7, F.lit("overdue_7"))
        .when(late <= 15, F.lit("overdue_15"))
        .when(late <= 30, F.lit("overdue_30"))
        .when(late > 30, F.lit("overdue_over_30"))
        .otherwise(F.lit("none"))
    )
    return open_titles(receivables).groupBy("method", age.alias("age")).agg(
        F.count(F.lit(1)).alias("entries"), F.sum("open_amount").cast(MONEY).alias("open_amount")
    )


# ---------------------------------------------------------------------------
# Business calendar as a table


def business_calendar(spark: SparkSession, first_day: int, last_day: int, partitions: int | None = None) -> DataFrame:
    """One row per date from `first_day` to `last_day` (days since 1970-01-01), distributed."""
    n = partitions or max(1, min(64, (last_day - first_day + 1) // 4096 + 1))
    days = spark.range(first_day, last_day + 1, numPartitions=n)
    d = F.date_from_unix_date(F.col("id").cast("int"))
    return days.select(d.alias("date")).select(
        "date",
        is_weekend(F.col("date")).alias("weekend"),
        is_holiday(F.col("date")).alias("holiday"),
        is_business_day(F.col("date")).alias("business_day"),
    )


def due_day_range(receivables: DataFrame, margin_days: int = 15) -> tuple[int, int] | None:
    """First and last UTC day of the non-null due times, the last extended by a margin."""
    row = receivables.select(
        F.min(utc_day(epoch_seconds("due_at"))).alias("lo"),
        F.max(utc_day(epoch_seconds("due_at"))).alias("hi"),
    ).first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"]) + margin_days
