"""Row-level rules for sales movements.

Each rule is a Column expression so that stand-alone reports and the fused
per-customer aggregates evaluate the very same logic. The DataFrame-level
functions below wrap them for typed movement tables (see
`tierline.sources.erp.conform_movements`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_MOVEMENT_RULES, SECONDS_PER_DAY, MovementRules, as_of_epoch, month_start_epoch
from ..functions.columns import MONEY, col, epoch_seconds, is_false, non_empty, parse_decimal_text

SALE = "sale"
RETURN = "return"
OTHER = "other"

# Columns that decide whether a movement counts, and those that may hold its value.
EFFECTIVE_COLUMNS = ("event", "cancelled", "direction")
AMOUNT_COLUMNS = ("final_amount", "gross_amount", "total_amount", "plain_amount")


def is_sale(rules: MovementRules = DEFAULT_MOVEMENT_RULES) -> Column:
    """Event is exactly one of the sale names (null events are not)."""
    return F.coalesce(F.col("event").isin(list(rules.sale_events)), F.lit(False))


def is_return(rules: MovementRules = DEFAULT_MOVEMENT_RULES) -> Column:
    return F.coalesce(F.col("event").isin(list(rules.return_events)), F.lit(False))


def is_sale_or_return(rules: MovementRules = DEFAULT_MOVEMENT_RULES) -> Column:
    """Filter form, written as one `IN` list so the Parquet scan can push it down."""
    return F.col("event").isin(list(rules.sale_events) + list(rules.return_events))


def kind(rules: MovementRules = DEFAULT_MOVEMENT_RULES) -> Column:
    return F.when(is_sale(rules), F.lit(SALE)).when(is_return(rules), F.lit(RETURN)).otherwise(F.lit(OTHER))


def effective_sale(rules: MovementRules = DEFAULT_MOVEMENT_RULES) -> Column:
    """A sale that was not cancelled (null is not false) and sent goods out."""
    return is_sale(rules) & is_false("cancelled") & F.coalesce(F.col("direction") == F.lit("S"), F.lit(False))


def effective_return(rules: MovementRules = DEFAULT_MOVEMENT_RULES) -> Column:
    """A return that was not cancelled and brought goods in."""
    return is_return(rules) & is_false("cancelled") & F.coalesce(F.col("direction") == F.lit("E"), F.lit(False))


def moved_epoch() -> Column:
    return epoch_seconds("moved_at")


def in_revenue_period(as_of=None, rules: MovementRules = DEFAULT_MOVEMENT_RULES) -> Column:
    """On or after `as_of - revenue_days`; no upper limit. Null time is outside."""
    start = as_of_epoch(as_of) - rules.revenue_days * SECONDS_PER_DAY
    return F.coalesce(moved_epoch() >= F.lit(start), F.lit(False))


def in_cycle_period(as_of=None, rules: MovementRules = DEFAULT_MOVEMENT_RULES) -> Column:
    """From `month_start - cycle_days` up to, not including, the month start."""
    ms = month_start_epoch(as_of)
    start = ms - rules.cycle_days * SECONDS_PER_DAY
    t = moved_epoch()
    return F.coalesce((t >= F.lit(start)) & (t < F.lit(ms)), F.lit(False))


def in_current_period(as_of=None) -> Column:
    """From the start of the reference month on, without upper limit."""
    return F.coalesce(moved_epoch() >= F.lit(month_start_epoch(as_of)), F.lit(False))


def brand_label(rules: MovementRules = DEFAULT_MOVEMENT_RULES) -> Column:
    """`INDEFINIDO` for null, empty or the text `null`; any other label unchanged."""
    b = F.col("brand")
    return F.when(b.isNull() | b.isin(list(rules.missing_brand_texts)), F.lit(rules.undefined_brand)).otherwise(b)


def resolved_amount() -> Column:
    """Legacy value of a movement: first usable of final, gross, total, plain amount.

    A number is usable when present and non-zero. The plain text field is
    usable when present and non-empty, and then it is chosen even if it does
    not read as a number (it then gives 0). Nothing usable gives 0.
    """
    def usable(c: str) -> Column:
        return F.col(c).isNotNull() & (F.col(c) != 0)

    plain = F.col("plain_amount")
    return F.bround(
        F.when(usable("final_amount"), F.col("final_amount"))
        .when(usable("gross_amount"), F.col("gross_amount"))
        .when(usable("total_amount"), F.col("total_amount"))
        .when(non_empty(plain), F.coalesce(parse_decimal_text(plain), F.lit(0)))
        .otherwise(F.lit(0)),
        2,
    ).cast(MONEY)


# ---------------------------------------------------------------------------
# DataFrame operators over a typed, deduplicated movement table


def classify_movements(movements: DataFrame, rules: MovementRules = DEFAULT_MOVEMENT_RULES) -> DataFrame:
    """movement_id, kind (sale/return/other), effective."""
    return movements.select(
        "movement_id",
        kind(rules).alias("kind"),
        (effective_sale(rules) | effective_return(rules)).alias("effective"),
    )


def tag_periods(movements: DataFrame, as_of=None, rules: MovementRules = DEFAULT_MOVEMENT_RULES) -> DataFrame:
    """movement_id with the revenue, cycle and current period flags."""
    return movements.select(
        "movement_id",
        in_revenue_period(as_of, rules).alias("in_revenue"),
        in_cycle_period(as_of, rules).alias("in_cycle"),
        in_current_period(as_of).alias("in_current"),
    )


def normalize_brands(movements: DataFrame, rules: MovementRules = DEFAULT_MOVEMENT_RULES) -> DataFrame:
    return movements.select("movement_id", brand_label(rules).alias("brand_label"))


def resolve_amounts(movements: DataFrame) -> DataFrame:
    return movements.select("movement_id", resolved_amount().alias("amount"))


def _canonical_event(c: Column) -> Column:
    """Trimmed, single-spaced, upper-case event text (for near-miss detection)."""
    return F.upper(F.regexp_replace(F.trim(c), " +", " "))


def quarantine_movements(
    movements: DataFrame,
    customers: DataFrame,
    rules: MovementRules = DEFAULT_MOVEMENT_RULES,
) -> DataFrame:
    """Movements that cannot count toward any customer metric: their rows plus the first failing reason.

    Reasons, in order: no_code, unknown_code (no party holds the exact code),
    no_time, unknown_event (a near miss of a sale or return name),
    direction_mismatch (a sale not going out or a return not coming in).
    The codes that no party holds are found first, among the distinct codes
    of the movements. Only those are joined back, so a busy customer's rows
    are not gathered by their code.
    """
    names = list(rules.sale_events) + list(rules.return_events)
    canonical = sorted({" ".join(n.strip().split()).upper() for n in names})
    used = movements.select(F.col("customer_code").alias("_unknown")).filter(non_empty("_unknown")).distinct()
    unknown = used.join(customers.select(F.col("customer_code").alias("_unknown")), "_unknown", "left_anti")
    m = movements.join(unknown, F.col("customer_code") == F.col("_unknown"), "left")
    ev = F.col("event")
    sale = is_sale(rules)
    ret = is_return(rules)
    reason = (
        F.when(~non_empty("customer_code"), F.lit("no_code"))
        .when(F.col("_unknown").isNotNull(), F.lit("unknown_code"))
        .when(F.col("moved_at").isNull(), F.lit("no_time"))
        .when(~sale & ~ret & F.coalesce(_canonical_event(ev).isin(canonical), F.lit(False)), F.lit("unknown_event"))
        .when(sale & ~F.coalesce(F.col("direction") == F.lit("S"), F.lit(False)), F.lit("direction_mismatch"))
        .when(ret & ~F.coalesce(F.col("direction") == F.lit("E"), F.lit(False)), F.lit("direction_mismatch"))
    )
    return m.select(*movements.columns, reason.alias("reason")).filter(F.col("reason").isNotNull())


__all__ = [
    "SALE", "RETURN", "OTHER", "is_sale", "is_return", "is_sale_or_return", "kind",
    "effective_sale", "effective_return", "in_revenue_period", "in_cycle_period",
    "in_current_period", "brand_label", "resolved_amount", "classify_movements",
    "tag_periods", "normalize_brands", "resolve_amounts", "quarantine_movements", "col",
]
