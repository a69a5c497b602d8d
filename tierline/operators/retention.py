"""How long customers stay: cohorts by first purchase, sales per month, and the risk of losing a customer.

The movements are first reduced to one row per customer and month or day, with
partial sums on the map side, so a customer with a tenth of all movements
weighs no more than any other in what follows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_MOVEMENT_RULES, SECONDS_PER_DAY, MovementRules, as_of_epoch, month_start_epoch
from ..functions.columns import MONEY, QUANTITY, non_empty, utc_date
from ..sources.erp import distinct_movements
from . import movements as mv

#: Days ahead that the risk looks, and days back in which an active customer has bought.
HORIZON = 90
ACTIVE = 365
#: Past periods of `HORIZON` days that the risk is learned from.
PERIODS = 4


def month_number(epoch: Column) -> Column:
    """Months since year 0 of an epoch-seconds value, in UTC."""
    day = utc_date(epoch)
    return (F.year(day) * 12 + F.month(day) - 1).cast("int")


def month_text(number: str) -> Column:
    """`yyyy-MM` of a month number."""
    return F.format_string("%04d-%02d", F.floor(F.col(number) / 12).cast("int"), (F.col(number) % 12 + 1).cast("int"))


def _reference_month(as_of) -> int:
    month = _dt.datetime.fromtimestamp(month_start_epoch(as_of), tz=_dt.timezone.utc)
    return month.year * 12 + month.month - 1


def effective_sales(movements: DataFrame, before: int, rules: MovementRules = DEFAULT_MOVEMENT_RULES) -> DataFrame:
    """Effective sales of named customers before a time (epoch seconds), copies included."""
    return movements.filter(non_empty("customer_code") & mv.effective_sale(rules) & (mv.moved_epoch() < F.lit(before)))


def cohort_retention(movements: DataFrame, as_of=None, rules: MovementRules = DEFAULT_MOVEMENT_RULES) -> DataFrame:
    """Customers by the month of their first purchase, and how many buy in each later month.

    One row per cohort and month up to the one before the reference month,
    months in which nobody bought included.
    """
    end = _reference_month(as_of)
    sales = effective_sales(movements, month_start_epoch(as_of), rules)
    rows = distinct_movements(sales.select("movement_id", "customer_code", "moved_at", "final_amount"))
    months = rows.groupBy("customer_code", month_number(mv.moved_epoch()).alias("month")).agg(F.sum("final_amount").alias("sales"))
    first = F.min("month").over(Window.partitionBy("customer_code"))
    active = (
        months.withColumn("cohort", first)
        .groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active"), F.sum("sales").alias("sales"))
    )
    grid = active.filter("months_since = 0").select(
        "cohort", F.col("active").alias("customers"), F.explode(F.sequence(F.lit(0), F.lit(end - 1) - F.col("cohort"))).alias("months_since")
    )
    bought = F.coalesce("active", F.lit(0)).cast("long")
    return grid.join(active, ["cohort", "months_since"], "left").select(
        month_text("cohort").alias("cohort_month"),
        "months_since",
        "customers",
        bought.alias("active"),
        (bought / F.col("customers") * 100).alias("retention_pct"),
        F.coalesce("sales", F.lit(0)).cast(MONEY).alias("revenue_sales"),
    )


def monthly_sales(movements: DataFrame, as_of=None, rules: MovementRules = DEFAULT_MOVEMENT_RULES) -> DataFrame:
    """Sales, returns, units and buyers per month and brand, and for all brands together (brand null).

    Each row stands beside the net sales of the same month a year earlier. A
    brand has a row in every month in which it moved then or a year before.
    """
    end = _reference_month(as_of)
    sale, back = mv.effective_sale(rules), mv.effective_return(rules)
    rows = movements.filter((sale | back) & (mv.moved_epoch() < F.lit(month_start_epoch(as_of))))
    used = ("customer_code", *mv.EFFECTIVE_COLUMNS, "moved_at", "brand", "final_amount", "quantity")
    rows = distinct_movements(rows.select("movement_id", *used))
    figures = ("sales", "returns", "bought", "returned")
    # One row per month, brand and customer; then buyers are counted without gathering their movements.
    parts = rows.groupBy(month_number(mv.moved_epoch()).alias("month"), mv.brand_label(rules).alias("brand"), "customer_code").agg(
        F.sum(F.when(sale, F.col("final_amount"))).alias("sales"),
        F.sum(F.when(back, F.col("final_amount"))).alias("returns"),
        F.sum(F.when(sale, F.col("quantity"))).alias("bought"),
        F.sum(F.when(back, F.col("quantity"))).alias("returned"),
        F.bool_or(sale).alias("buys"),
    )
    totals = [F.sum(f).alias(f) for f in figures]
    buyers = F.count(F.when(F.col("buys") & non_empty("customer_code"), F.lit(1))).alias("buyers")
    by_brand = parts.groupBy("month", "brand").agg(*totals, buyers)
    overall = parts.groupBy("month", "customer_code").agg(*totals, F.bool_or("buys").alias("buys")).groupBy("month").agg(*totals, buyers)
    now = by_brand.unionByName(overall.withColumn("brand", F.lit(None).cast("string")))
    zero = {f: F.coalesce(f, F.lit(0)) for f in figures}
    now = now.withColumns(zero).withColumn("net", (F.col("sales") - F.col("returns")).cast(MONEY))
    a_year_on = now.select((F.col("month") + 12).alias("month"), "brand", F.col("net").alias("net_year_ago")).filter(F.col("month") < end)
    both = now.unionByName(a_year_on, allowMissingColumns=True).groupBy("month", "brand").agg(
        *[F.max(c).alias(c) for c in (*figures, "net", "buyers", "net_year_ago")]
    )
    ago = F.coalesce("net_year_ago", F.lit(0)).cast(MONEY)
    net = F.coalesce("net", F.lit(0)).cast(MONEY)
    return both.select(
        month_text("month").alias("month"),
        "brand",
        F.coalesce("sales", F.lit(0)).cast(MONEY).alias("sales"),
        F.coalesce("returns", F.lit(0)).cast(MONEY).alias("returns"),
        net.alias("net_sales"),
        (F.coalesce("bought", F.lit(0)) - F.coalesce("returned", F.lit(0))).cast(QUANTITY).alias("units_net"),
        F.coalesce("buyers", F.lit(0)).cast("long").alias("buyers"),
        ago.alias("net_year_ago"),
        F.when(ago > 0, (net - ago).cast("double") / ago.cast("double") * 100).alias("growth_pct"),
    )


# ---------------------------------------------------------------------------
# Risk of losing a customer

FEATURES = ("since_last", "since_first", "pace", "days_30", "days_90", "days_180", "days_365")


def purchase_habits(movements: DataFrame, as_of=None, periods: int = PERIODS, rules: MovementRules = DEFAULT_MOVEMENT_RULES) -> DataFrame:
    """How each active customer had been buying at several cut times, and whether they then stopped.

    Cut 0 is the reference time, whose outcome is unknown (`stopped` null); cut
    k lies k periods earlier, and its outcome is what happened until the next.
    Customers count as active if they bought in the year before the cut.
    Features are logarithms of the days since the last and first purchase, of
    the time since the last one in units of the usual gap, and of the purchase
    days in recent spans.
    """
    end = as_of_epoch(as_of)
    days = effective_sales(movements, end, rules).select("customer_code", mv.moved_epoch().alias("t"))
    # Whole days counted back from the reference time: 0 is the last day before it.
    days = days.select("customer_code", F.floor((F.lit(end - 1) - F.col("t")) / SECONDS_PER_DAY).cast("int").alias("ago")).distinct()
    cut = days.select("customer_code", "ago", F.explode(F.sequence(F.lit(0), F.lit(periods))).alias("cut"))
    ago = F.col("ago") - F.col("cut") * HORIZON  # negative: after the cut
    past = ago >= 0
    rows = cut.filter(ago >= -HORIZON).groupBy("customer_code", "cut").agg(
        F.min(F.when(past, ago)).alias("last"),
        F.max(F.when(past, ago)).alias("first"),
        F.count(F.when(past, 1)).alias("n"),
        *[F.count(F.when(past & (ago < d), 1)).alias(f"n_{d}") for d in (30, 90, 180, 365)],
        F.bool_or(~past).alias("came_back"),
    ).filter(F.col("last") < ACTIVE)
    gap = F.greatest((F.col("first") - F.col("last")) / F.greatest(F.col("n") - 1, F.lit(1)), F.lit(1.0))
    return rows.select(
        "customer_code",
        "cut",
        F.log1p("last").alias("since_last"),
        F.log1p("first").alias("since_first"),
        F.log1p(F.col("last") / gap).alias("pace"),
        *[F.log1p(f"n_{d}").alias(f"days_{d}") for d in (30, 90, 180, 365)],
        F.when(F.col("cut") > 0, (~F.col("came_back")).cast("double")).alias("stopped"),
    )
