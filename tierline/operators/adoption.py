"""Which brands a customer is likely to buy for the first time.

A brand's pull is the share of the customers without it who bought it within
the next 90 days, over several past periods. Customers are offered the brands
that they lack in the order of pull. Work grows with the number of brands that
customers own, never with customers times brands.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_MOVEMENT_RULES, SECONDS_PER_DAY, MovementRules, as_of_epoch
from . import movements as mv
from .retention import HORIZON, PERIODS, effective_sales

#: Customers without a brand that are added to those seen, so that a few purchases don't put it first.
UNSEEN = 20


def first_purchases(movements: DataFrame, before: int, rules: MovementRules = DEFAULT_MOVEMENT_RULES) -> DataFrame:
    """`customer_code`, `brand` and the time `t` of the first purchase of it before a time.

    Labels that differ only in case or outer spaces are one brand. Purchases
    without a brand keep their customers, with a null brand.
    """
    label = F.upper(F.trim("brand"))
    brand = F.when(~label.isin("", "NULL"), label).alias("brand")
    return effective_sales(movements, before, rules).groupBy("customer_code", brand).agg(F.min(mv.moved_epoch()).alias("t"))


def ranked_brands(first: DataFrame, as_of=None, by_owners: bool = False) -> DataFrame:
    """`brand` and its `place`, 1 for the greatest pull; ties go to the brand with more customers.

    Learns only from purchases before `as_of`. `by_owners` orders by the number
    of customers instead, as a yardstick.
    """
    end = as_of_epoch(as_of)
    cuts = [end - k * HORIZON * SECONDS_PER_DAY for k in range(PERIODS + 1)]
    past = first.filter(F.col("t") < end)
    joined = past.withColumn("joined", F.min("t").over(Window.partitionBy("customer_code")))
    periods = list(zip(cuts[1:], cuts))
    brands = joined.filter("brand is not null").groupBy("brand").agg(
        F.count(F.lit(1)).alias("owners"),
        reduce(add, [F.count(F.when(F.col("t") < a, 1)) for a, _ in periods]).alias("had"),
        reduce(add, [F.count(F.when((F.col("joined") < a) & (F.col("t") >= a) & (F.col("t") < b), 1)) for a, b in periods]).alias("gained"),
    )
    customers = past.groupBy("customer_code").agg(F.min("t").alias("joined"))
    seen = customers.agg(reduce(add, [F.count(F.when(F.col("joined") < a, 1)) for a, _ in periods]).alias("seen"))
    pull = F.lit(0.0) if by_owners else F.col("gained") / (F.col("seen") - F.col("had") + UNSEEN)
    # One row per brand is left, so one task can put them in order.
    order = Window.orderBy(pull.desc(), F.desc("owners"), "brand")
    return brands.join(F.broadcast(seen)).select("brand", F.row_number().over(order).alias("place"))


def offered_brands(first: DataFrame, ranked: DataFrame, as_of=None, n: int = 3) -> DataFrame:
    """`customer_code`, `rank` and `brand`: the n first of the ranked brands that each customer lacks at `as_of`."""
    past = first.filter(F.col("t") < as_of_epoch(as_of))
    owned = past.join(ranked, "brand", "left").groupBy("customer_code").agg(F.collect_list("place").alias("owned"))
    # Of the first n + k places, a customer with k brands lacks at least n.
    lacking = F.slice(F.array_except(F.sequence(F.lit(1), F.size("owned") + n), "owned"), 1, n)
    places = owned.select("customer_code", F.posexplode(lacking).alias("at", "place"))
    return places.join(ranked, "place").select("customer_code", (F.col("at") + 1).alias("rank"), "brand")
