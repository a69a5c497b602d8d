"""The customer profile: one record per active customer.

Plan shape, whatever the data size:

* movements: filter (pushed into the scan) -> deduplicate by movement id
  (an even shuffle) -> aggregate per (code, brand) with map-side combining
  -> merge per code. Two small shuffles after the dedup, none skewed.
* receivables: filter eligible (pushed) -> explode the key fields -> one
  aggregate per code, combined map-side.
* parties: lowest id per code, one aggregate.
* the per-code tables are all hash-partitioned by code, so the joins that
  assemble the profile need no further exchange of the large inputs.

Nothing is collected to the driver and the job count does not grow with
the number of customers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ..config import (
    DEFAULT_MOVEMENT_RULES,
    DEFAULT_RECEIVABLE_RULES,
    DEFAULT_SCORING,
    MovementRules,
    ReceivableRules,
    ScoringConfig,
)
from ..functions.columns import MONEY, QUANTITY, epoch_date_text, epoch_seconds, half_even_pct
from ..operators import customers as cu
from ..operators.metrics import months_from_mask, movement_and_brand_metrics
from ..operators.receivables import BUCKETS, payment_metrics
from ..operators.scoring import classification_struct, score_profiles

# Largest number of requested codes that is broadcast into the fact scans;
# beyond it the request table is joined to the metrics of all codes.
BROADCAST_CODES_LIMIT = 200_000

# Columns of the flat profile table, in order.
PROFILE_COLUMNS = [
    "customer_code", "customer_id", "name", "registered_date", "first_purchase_date", "last_purchase_date",
    "credit_limit", "credit_used", "revenue_sales", "revenue_returns", "revenue_net", "cycles",
    "current_cycle", "purchase_months", "units_bought", "units_returned", "units_net", "entries",
    "paid_pct", "on_time_pct", "late_7_pct", "punctuality_pct", "delinquent", "days_overdue",
    "overdue_amount", "upcoming_amount", "uses_bank_slip", "brand_count", "brands",
]

# Columns of a scored run result.
RUN_COLUMNS = [
    "customer_code", "customer_id", "name", "revenue_net", "cycles", "units_net",
    "punctuality_pct", "brand_count", "score", "tier",
]


def _zero(c: str, dtype) -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast(dtype)


def _false(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(False))


def can_broadcast(df: DataFrame, limit: int | None = None) -> bool:
    """Whether `df` has at most `limit` rows (`BROADCAST_CODES_LIMIT` by default).

    The count is one small job over an already small table; it is what
    makes a broadcast safe whatever the caller passes in.
    """
    limit = BROADCAST_CODES_LIMIT if limit is None else limit
    return df.limit(limit + 1).count() <= limit


def assemble_profiles(
    active_metrics: DataFrame,
    parties: DataFrame,
    payments: DataFrame,
    as_of=None,
    rules: MovementRules = DEFAULT_MOVEMENT_RULES,
) -> DataFrame:
    """Join parties and payments onto the metrics of the active codes and shape the detailed profile.

    `active_metrics` holds one metrics row per code to profile; codes
    without a party drop out. Returns every column of `PROFILE_COLUMNS`
    plus the details a published document carries (epochs, brand values,
    payment counts).
    """
    j = (
        active_metrics
        .join(parties, "customer_code", "inner")
        .join(payments, "customer_code", "left")
    )
    sales = F.coalesce(F.col("revenue_sales"), F.lit(0))
    has_rev = sales != 0
    bought = F.coalesce(F.col("units_bought"), F.lit(0))
    has_units = bought != 0
    zero_m = F.lit(0).cast(MONEY)
    zero_q = F.lit(0).cast(QUANTITY)
    rev_sales = F.when(has_rev, sales).otherwise(0).cast(MONEY)
    rev_returns = F.when(has_rev, F.coalesce(F.col("revenue_returns"), F.lit(0))).otherwise(0).cast(MONEY)
    u_bought = F.when(has_units, bought).otherwise(0).cast(QUANTITY)
    u_returned = F.when(has_units, F.coalesce(F.col("units_returned"), F.lit(0))).otherwise(0).cast(QUANTITY)
    entries = _zero("entries", "long")
    paid = _zero("paid", "long")
    on_time_pct = half_even_pct(_zero("on_time", "long"), paid)
    late_7_pct = half_even_pct(_zero("late_7", "long"), paid)
    punct = (on_time_pct.cast(DecimalType(10, 2)) + late_7_pct.cast(DecimalType(10, 2))).cast("double")
    upcoming_amount = F.coalesce(F.col("upcoming_amount"), zero_m)
    overdue_amount = F.coalesce(F.col("overdue_amount"), zero_m)
    brand_values = F.coalesce(F.col("brand_values"), F.array().cast("array<struct<brand:string,net_value:decimal(18,2)>>"))
    reg_epoch = epoch_seconds("registered_at")
    mask = F.coalesce(F.col("month_mask"), F.lit(0).cast("long"))
    return j.select(
        "customer_code",
        "customer_id",
        F.coalesce(F.col("name"), F.lit("")).alias("name"),
        epoch_date_text(reg_epoch).alias("registered_date"),
        epoch_date_text("first_epoch").alias("first_purchase_date"),
        epoch_date_text("last_epoch").alias("last_purchase_date"),
        F.coalesce(F.col("credit_limit"), zero_m).cast(MONEY).alias("credit_limit"),
        (upcoming_amount + overdue_amount).cast(MONEY).alias("credit_used"),
        rev_sales.alias("revenue_sales"),
        rev_returns.alias("revenue_returns"),
        (rev_sales - rev_returns).cast(MONEY).alias("revenue_net"),
        F.bit_count(mask).cast("int").alias("cycles"),
        _false("current_cycle").alias("current_cycle"),
        months_from_mask(as_of, rules).alias("purchase_months"),
        u_bought.alias("units_bought"),
        u_returned.alias("units_returned"),
        (u_bought - u_returned).cast(QUANTITY).alias("units_net"),
        entries.alias("entries"),
        half_even_pct(paid, entries).alias("paid_pct"),
        on_time_pct.alias("on_time_pct"),
        late_7_pct.alias("late_7_pct"),
        punct.alias("punctuality_pct"),
        _false("delinquent").alias("delinquent"),
        _zero("days_overdue", "long").alias("days_overdue"),
        overdue_amount.cast(MONEY).alias("overdue_amount"),
        upcoming_amount.cast(MONEY).alias("upcoming_amount"),
        _false("uses_bank_slip").alias("uses_bank_slip"),
        F.size(brand_values).cast("int").alias("brand_count"),
        F.transform(brand_values, lambda e: e["brand"]).alias("brands"),
        # details of the published document
        reg_epoch.alias("registered_epoch"),
        F.col("first_epoch").cast("long").alias("first_purchase_epoch"),
        F.col("last_epoch").cast("long").alias("last_purchase_epoch"),
        paid.alias("paid"),
        _zero("upcoming", "long").alias("upcoming"),
        _zero("overdue", "long").alias("overdue"),
        *[_zero(b, "long").alias(b) for b in BUCKETS],
        brand_values.alias("brand_values"),
    )


def build_profiles(
    customers: DataFrame,
    movements: DataFrame,
    receivables: DataFrame,
    allowlist: DataFrame | None = None,
    as_of=None,
    codes: DataFrame | None = None,
    movement_rules: MovementRules = DEFAULT_MOVEMENT_RULES,
    receivable_rules: ReceivableRules = DEFAULT_RECEIVABLE_RULES,
) -> DataFrame:
    """Detailed profiles of active customers from typed tables.

    Active: a non-empty code with at least one sale movement, on the
    allowlist when one is given (`None` means no limit), held by a party.
    `codes`, when given, is a table of requested codes. Up to
    `BROADCAST_CODES_LIMIT` distinct codes are broadcast into the fact scans
    so only those customers are aggregated. A longer list is joined to the
    aggregated metrics, one row per code, so a busy customer's movements are
    never gathered by their code.
    """
    few = None
    if codes is not None:
        codes = codes.select("customer_code").distinct()
        if can_broadcast(codes):
            few = F.broadcast(codes)
            movements = movements.join(few, "customer_code", "left_semi")
            customers = customers.join(few, "customer_code", "left_semi")
    mm = movement_and_brand_metrics(movements, as_of, movement_rules)
    if codes is not None and few is None:
        mm = mm.join(codes, "customer_code", "left_semi")
    return profiles_from_metrics(mm, customers, receivables, allowlist, as_of, few, movement_rules, receivable_rules)


def profiles_from_metrics(
    movement_metrics: DataFrame,
    customers: DataFrame,
    receivables: DataFrame,
    allowlist: DataFrame | None = None,
    as_of=None,
    codes: DataFrame | None = None,
    movement_rules: MovementRules = DEFAULT_MOVEMENT_RULES,
    receivable_rules: ReceivableRules = DEFAULT_RECEIVABLE_RULES,
) -> DataFrame:
    """Detailed profiles from per-code movement metrics (`movement_and_brand_metrics`).

    A run that commits the metrics first builds its profiles and its report
    of skipped customers from the same table, so the movements are scanned
    and aggregated once. `codes` is an already bounded table of wanted codes.
    """
    # The active codes are filtered out of the one metrics table rather than
    # joined back to it, so the movements are scanned and aggregated once.
    active = cu.active_codes(movement_metrics.filter(F.col("has_sale")), allowlist)
    parties = cu.choose_party(customers)
    payments = payment_metrics(receivables, as_of, receivable_rules, codes=codes)
    return assemble_profiles(active, parties, payments, as_of, movement_rules)


def flat_profiles(detailed: DataFrame) -> DataFrame:
    return detailed.select(*PROFILE_COLUMNS)


def scored_profiles(detailed: DataFrame, config: ScoringConfig = DEFAULT_SCORING) -> DataFrame:
    """Detailed profiles with criterion points, score, tier and the nested classification."""
    scored = score_profiles(detailed, config)
    return scored.withColumn("classification", classification_struct(config))
