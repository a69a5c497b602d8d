"""Reports over one ERP snapshot, each a function of (spark, root folder).

Every job reads the raw exports under `root`, types them, and returns a
DataFrame without collecting it. Parameters other than the folder are
keyword arguments with the defaults of a standard run.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_SCORING, ScoringConfig
from ..functions.columns import QUANTITY, epoch_date_text
from ..operators import brands as br
from ..operators import customers as cu
from ..operators import linking as li
from ..operators import metrics as me
from ..operators import movements as mv
from ..operators import receivables as rc
from ..operators import retention as re
from ..operators.scoring import brand_mix_by_tier, criteria_rows, score_profiles, summarize_tiers, with_playbook
from ..sources.erp import distinct_movements
from ..sources.tables import ErpTables
from .outputs import write_table
from .profile import RUN_COLUMNS, build_profiles, flat_profiles


def _t(spark: SparkSession, root: str) -> ErpTables:
    return ErpTables(spark, root)


# --- ingest ---------------------------------------------------------------


def parties_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed customer table, one row per party, written as a Parquet table."""
    return write_table(_t(spark, root).customers, "parties")


def movements_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed movement table, one row per movement id, text amounts unresolved, written as a Parquet table."""
    return write_table(_t(spark, root).distinct_movements, "movements")


def receivables_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed ledger with raw payment text, a present-payment flag and the parsed payment time, written as a Parquet table."""
    return write_table(_t(spark, root).receivables, "receivables")


def allowlist_ingest(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct eligible code of all lists."""
    return _t(spark, root).allowlist


# --- customers -----------------------------------------------------------


def customer_codes(spark: SparkSession, root: str) -> DataFrame:
    return cu.customer_codes(_t(spark, root).customers)


def customer_names(spark: SparkSession, root: str) -> DataFrame:
    return cu.customer_names(_t(spark, root).customers)


def duplicate_party_codes(spark: SparkSession, root: str) -> DataFrame:
    return cu.duplicate_codes(_t(spark, root).customers)


def customers_with_sales(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return cu.customers_with_sales(t.customers, t.movements)


def active_customer_codes(spark: SparkSession, root: str, use_allowlist: bool = True) -> DataFrame:
    t = _t(spark, root)
    return cu.active_codes(cu.sale_codes(t.movements), t.allowlist if use_allowlist else None)


def skipped_customers(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return cu.skipped_customers(t.customers, cu.sale_codes(t.movements), t.allowlist)


def customer_metric_report(spark: SparkSession, root: str, metric: str = "revenue_12m", as_of=None) -> DataFrame:
    """A metric per coded party (each party of a shared code), with id and name.

    Customers with nothing to report are left out: no sales for revenue, no
    purchase months for cycles, no units bought for units.
    """
    t = _t(spark, root)
    if metric == "revenue_12m":
        values = revenue_12m(spark, root, as_of).filter(F.col("revenue_sales") > 0).select("customer_code", F.col("revenue_net").alias("value"))
    elif metric == "purchase_cycles":
        values = purchase_cycles(spark, root, as_of).filter(F.col("cycles") > 0).select("customer_code", F.col("cycles").alias("value"))
    elif metric == "units_net":
        values = units_net(spark, root).filter(F.col("units_bought") > 0).select("customer_code", F.col("units_net").alias("value"))
    else:
        raise ValueError(f"unknown metric {metric!r}")
    parties = cu.customer_codes(t.customers)
    return parties.join(values, "customer_code", "inner").select(
        "customer_id", "customer_code", "name", F.col("value").cast(QUANTITY).alias("value")
    )


# --- movements -----------------------------------------------------------


def _movements(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """One row per movement id, holding only the columns that a report reads."""
    return distinct_movements(_t(spark, root).movements.select("movement_id", *columns))


def movement_classify(spark: SparkSession, root: str) -> DataFrame:
    return mv.classify_movements(_movements(spark, root, *mv.EFFECTIVE_COLUMNS))


def movement_periods(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return mv.tag_periods(_movements(spark, root, "moved_at"), as_of)


def brand_normalize(spark: SparkSession, root: str) -> DataFrame:
    return mv.normalize_brands(_movements(spark, root, "brand"))


def movement_amount(spark: SparkSession, root: str) -> DataFrame:
    return mv.resolve_amounts(_movements(spark, root, *mv.AMOUNT_COLUMNS))


def movement_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Sets aside movements that cannot count: writes their rows with the reason, returns id and reason."""
    t = _t(spark, root)
    written = write_table(mv.quarantine_movements(t.distinct_movements, t.customers), "movement_quarantine")
    return written.select("movement_id", "reason")


def purchase_span(spark: SparkSession, root: str) -> DataFrame:
    return me.purchase_span(me.movement_metrics(_t(spark, root).movements, figures=me.SPAN_FIGURES))


def revenue_12m(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    rows = _t(spark, root).movements
    return me.revenue_12m(me.movement_metrics(rows, as_of, figures=me.REVENUE_FIGURES, where=mv.in_revenue_period(as_of)))


def purchase_cycles(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    rows = _t(spark, root).movements
    return me.purchase_cycles(me.movement_metrics(rows, as_of, figures=me.CYCLE_FIGURES, where=mv.in_cycle_period(as_of)), as_of)


def current_cycle(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return me.current_cycle(me.movement_metrics(_t(spark, root).movements, as_of, figures=me.CURRENT_FIGURES))


def units_net(spark: SparkSession, root: str) -> DataFrame:
    return me.units_net(me.movement_metrics(_t(spark, root).movements, figures=me.UNIT_FIGURES))


def brand_net_value(spark: SparkSession, root: str) -> DataFrame:
    return br.brand_values(_t(spark, root).movements)


def brand_ranking(spark: SparkSession, root: str) -> DataFrame:
    return br.rank_brands(br.brand_values(_t(spark, root).movements))


def brand_diversity(spark: SparkSession, root: str) -> DataFrame:
    return br.brand_diversity(br.brand_values(_t(spark, root).movements))


def cohort_retention(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return re.cohort_retention(_t(spark, root).movements, as_of)


def monthly_sales_report(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return re.monthly_sales(_t(spark, root).movements, as_of)


# --- receivables ---------------------------------------------------------


def receivables_eligible(spark: SparkSession, root: str) -> DataFrame:
    raw = _t(spark, root).raw("receivables")
    return rc.eligible_receivables(raw).select("entry_id", "method", "due_at", "paid_at")


def receivable_amount(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root).receivables.select("entry_id", rc.open_amount().alias("open_amount"))


def receivables_by_customer(spark: SparkSession, root: str) -> DataFrame:
    return rc.attribute_receivables(_t(spark, root).receivables).select("entry_id", "customer_code")


def receivable_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return rc.key_conflicts(_t(spark, root).receivables)


def due_date_roll(spark: SparkSession, root: str) -> DataFrame:
    r = rc.with_rolled_due(_t(spark, root).receivables)
    return r.select("entry_id", F.timestamp_seconds("rolled_due_epoch").alias("rolled_due"))


def business_calendar(spark: SparkSession, root: str, margin_days: int = 15) -> DataFrame:
    """Every date from the first due date to `margin_days` after the last, marked."""
    t = _t(spark, root)
    span = rc.due_day_range(t.receivables, margin_days)
    if span is None:
        return rc.business_calendar(spark, 0, -1, partitions=1)
    return rc.business_calendar(spark, span[0], span[1])


def receivable_status(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return rc.aged_receivables(_t(spark, root).receivables, as_of).select("entry_id", "status")


def payment_delay_bucket(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    aged = rc.aged_receivables(_t(spark, root).receivables, as_of)
    return aged.filter(F.col("status") == rc.PAID).select("entry_id", "delay_days", "bucket")


def _payments(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return rc.payment_metrics(_t(spark, root).receivables, as_of)


def payment_trend(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per customer and due month: paid entries, on time and up to 7 days late, with shares."""
    return rc.monthly_punctuality(_t(spark, root).receivables, as_of)


def receivable_summary(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return rc.receivable_summary(_payments(spark, root, as_of))


def payment_punctuality(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return rc.payment_punctuality(_payments(spark, root, as_of))


def delinquency(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return rc.delinquency(_payments(spark, root, as_of))


def bank_slip_usage(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return rc.bank_slip_usage(_payments(spark, root, as_of))


def credit_exposure(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t = _t(spark, root)
    return rc.credit_exposure(cu.choose_party(t.customers), rc.payment_metrics(t.receivables, as_of))


def credit_headroom_alerts(spark: SparkSession, root: str, as_of=None, near: Decimal = Decimal("0.8")) -> DataFrame:
    """Customers who use at least the share `near` of their credit limit."""
    t = _t(spark, root)
    return rc.credit_headroom(cu.choose_party(t.customers), rc.payment_metrics(t.receivables, as_of), near)


def linked_customer_exposure(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Customers tied together by shared ledger entries, with their group's joint credit limit and use."""
    t = _t(spark, root)
    groups = write_table(li.linked_groups(rc.code_links(t.receivables), lambda df: write_table(df, "code_links")), "code_groups")
    return rc.group_exposure(groups, cu.choose_party(t.customers), t.receivables, as_of)


def receivables_aging(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return rc.aging(_t(spark, root).receivables, as_of)


def customer_full_report(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Purchase dates, payment behaviour and brand values of every coded party that has bought, owes or paid.

    Parties that share a code each get a row. What a party has no records of is null.
    """
    t = _t(spark, root)
    bought = me.movement_and_brand_metrics(t.movements, as_of, figures=me.SPAN_FIGURES).filter("has_sale")
    purchases = bought.select(
        "customer_code",
        epoch_date_text("first_epoch").alias("first_purchase_date"),
        epoch_date_text("last_epoch").alias("last_purchase_date"),
        F.size("brand_values").cast("int").alias("brand_count"),
        F.col("brand_values.brand").alias("brands"),
        F.col("brand_values.net_value").alias("brand_values"),
        F.lit(True).alias("_known"),
    )
    payments = rc.payment_metrics(t.receivables, as_of)
    rows = cu.customer_codes(t.customers).filter("customer_code <> ''").join(purchases, "customer_code", "left").join(payments, "customer_code", "left")
    return rows.filter("_known or entries is not null").select(
        "customer_id", "customer_code", "name", "first_purchase_date", "last_purchase_date",
        "entries", "paid", "upcoming", "overdue", *rc.BUCKETS, "days_overdue", "overdue_amount", "upcoming_amount",
        "brand_count", "brands", "brand_values",
    )


# --- profiles and scores --------------------------------------------------


def detailed_profiles(spark: SparkSession, root: str, as_of=None, use_allowlist: bool = True) -> DataFrame:
    t = _t(spark, root)
    return build_profiles(t.customers, t.movements, t.receivables, t.allowlist if use_allowlist else None, as_of)


def customer_profile(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Flagship: one flat profile per active customer."""
    return flat_profiles(detailed_profiles(spark, root, as_of))


def scored(spark: SparkSession, root: str, as_of=None, config: ScoringConfig = DEFAULT_SCORING) -> DataFrame:
    return score_profiles(customer_profile(spark, root, as_of), config)


def score_revenue(spark: SparkSession, root: str) -> DataFrame:
    s = scored(spark, root)
    return s.select("customer_code", F.col("revenue_value").alias("value"), F.col("revenue_points").alias("points"))


def score_frequency(spark: SparkSession, root: str) -> DataFrame:
    s = scored(spark, root)
    return s.select("customer_code", F.col("frequency_value").cast("int").alias("value"), F.col("frequency_points").alias("points"))


def score_punctuality(spark: SparkSession, root: str) -> DataFrame:
    s = scored(spark, root)
    return s.select("customer_code", F.col("punctuality_value").cast("double").alias("value"), F.col("punctuality_points").alias("points"))


def score_volume(spark: SparkSession, root: str) -> DataFrame:
    s = scored(spark, root)
    return s.select("customer_code", F.col("volume_value").alias("value"), F.col("volume_points").alias("points"))


def score_diversity(spark: SparkSession, root: str) -> DataFrame:
    s = scored(spark, root)
    return s.select("customer_code", F.col("diversity_value").cast("int").alias("value"), F.col("diversity_points").alias("points"))


def score_weighted(spark: SparkSession, root: str) -> DataFrame:
    return scored(spark, root).select("customer_code", "score")


def customer_tier(spark: SparkSession, root: str) -> DataFrame:
    return scored(spark, root).select("customer_code", "score", "tier")


def score_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return criteria_rows(scored(spark, root))


def tier_playbook(spark: SparkSession, root: str) -> DataFrame:
    return with_playbook(scored(spark, root)).select("customer_code", "tier", "description", "actions")


def tier_summary(spark: SparkSession, root: str, config: ScoringConfig = DEFAULT_SCORING) -> DataFrame:
    """Customers, share and net revenue per tier; all four tiers appear."""
    return summarize_tiers(scored(spark, root, config=config), config.tiers)


def brand_tier_mix(spark: SparkSession, root: str, config: ScoringConfig = DEFAULT_SCORING) -> DataFrame:
    """Net brand value per tier, from the brand lists of the scored profiles (one movement pass)."""
    return brand_mix_by_tier(score_profiles(detailed_profiles(spark, root), config))
