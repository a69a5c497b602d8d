"""Per-customer movement metrics.

Every metric is declared once as an `AggSpec`: a row-level expression and an
aggregate kind whose partial results can be merged again (sum, min, max,
bitwise or, boolean or). `aggregate_specs` evaluates a list of specs either
directly per customer, or in two levels: first per (customer, brand), where
the brand values are also computed, then rolled up per customer. The fused
form gives the full profile from one pass over the movements, and every
aggregate is a declarative one, so Spark combines rows on the map side before
the shuffle: a customer code holding a third of all rows still sends one
partial row per map task.

Purchase months are a bit mask: month k before the reference month sets bit
k, so the distinct months of the cycle period need no set collection.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_MOVEMENT_RULES, MovementRules, month_start_epoch
from ..functions.columns import MONEY, QUANTITY, epoch_date_text, non_empty, utc_date
from ..sources.erp import distinct_movements
from . import movements as mv

_KINDS: dict[str, Callable[[Column], Column]] = {
    "sum": F.sum,
    "min": F.min,
    "max": F.max,
    "bit_or": F.bit_or,
    "bool_or": F.bool_or,
}


@dataclass(frozen=True)
class AggSpec:
    """A per-customer figure: row-level expression, aggregate kind and the movement columns it reads."""

    name: str
    expr: Column
    kind: str
    columns: tuple[str, ...]

    def first(self) -> Column:
        return _KINDS[self.kind](self.expr).alias(self.name)

    def rollup(self) -> Column:
        return _KINDS[self.kind](F.col(self.name)).alias(self.name)


def cycle_months(as_of=None, rules: MovementRules = DEFAULT_MOVEMENT_RULES) -> list[tuple[int, str]]:
    """(months back, `yyyy-MM`) of every calendar month the cycle period touches, oldest first."""
    ms = _dt.datetime.fromtimestamp(month_start_epoch(as_of), tz=_dt.timezone.utc)
    first = ms - _dt.timedelta(days=rules.cycle_days)
    back = (ms.year - first.year) * 12 + (ms.month - first.month)
    if back > 62:
        raise ValueError("cycle periods longer than 62 months are not supported")
    out = []
    for k in range(back, 0, -1):
        idx = ms.year * 12 + ms.month - 1 - k
        out.append((k, f"{idx // 12:04d}-{idx % 12 + 1:02d}"))
    return out


def _months_back() -> Column:
    """Calendar months between a movement's UTC month and the reference month (filled in later)."""
    d = utc_date(mv.moved_epoch())
    return F.year(d) * 12 + F.month(d) - 1


def movement_specs(as_of=None, rules: MovementRules = DEFAULT_MOVEMENT_RULES) -> list[AggSpec]:
    """Specs of every per-customer movement metric of the profile."""
    ms = _dt.datetime.fromtimestamp(month_start_epoch(as_of), tz=_dt.timezone.utc)
    ms_index = ms.year * 12 + ms.month - 1
    sale = mv.is_sale(rules)
    eff_sale = mv.effective_sale(rules)
    eff_ret = mv.effective_return(rules)
    in_rev = mv.in_revenue_period(as_of, rules)
    in_cyc = mv.in_cycle_period(as_of, rules)
    t = mv.moved_epoch()
    back = F.lit(ms_index) - _months_back()
    timed = (*mv.EFFECTIVE_COLUMNS, "moved_at")
    return [
        AggSpec("has_sale", sale, "bool_or", ("event",)),
        AggSpec("first_epoch", F.when(sale, t), "min", ("event", "moved_at")),
        AggSpec("last_epoch", F.when(sale, t), "max", ("event", "moved_at")),
        AggSpec("revenue_sales", F.when(eff_sale & in_rev, F.col("final_amount")), "sum", (*timed, "final_amount")),
        AggSpec("revenue_returns", F.when(eff_ret & in_rev, F.col("final_amount")), "sum", (*timed, "final_amount")),
        AggSpec("month_mask", F.when(eff_sale & in_cyc, F.pow(F.lit(2), back).cast("long")), "bit_or", timed),
        AggSpec("current_cycle", eff_sale & mv.in_current_period(as_of), "bool_or", timed),
        AggSpec("units_bought", F.when(eff_sale, F.col("quantity")), "sum", (*mv.EFFECTIVE_COLUMNS, "quantity")),
        AggSpec("units_returned", F.when(eff_ret, F.col("quantity")), "sum", (*mv.EFFECTIVE_COLUMNS, "quantity")),
    ]


# Figures that each stand-alone report reads.
SPAN_FIGURES = ("has_sale", "first_epoch", "last_epoch")
REVENUE_FIGURES = ("revenue_sales", "revenue_returns")
CYCLE_FIGURES = ("month_mask",)
CURRENT_FIGURES = ("has_sale", "current_cycle")
UNIT_FIGURES = ("units_bought", "units_returned")


def brand_specs(rules: MovementRules = DEFAULT_MOVEMENT_RULES) -> list[AggSpec]:
    """Specs of the per-(customer, brand) value; cancelled and direction are ignored."""
    amount = mv.resolved_amount()
    return [
        AggSpec("brand_sold", F.when(mv.is_sale(rules), amount), "sum", ("event", "brand", *mv.AMOUNT_COLUMNS)),
        AggSpec("brand_returned", F.when(mv.is_return(rules), amount), "sum", ("event", "brand", *mv.AMOUNT_COLUMNS)),
        AggSpec("brand_has_sale", mv.is_sale(rules), "bool_or", ("event", "brand")),
    ]


def relevant_movements(
    movements: DataFrame, specs: list[AggSpec], rules: MovementRules = DEFAULT_MOVEMENT_RULES, where: Column | None = None
) -> DataFrame:
    """Sale and return rows with a non-empty code, reduced to the columns that `specs` read.

    Only sums count a re-delivered copy twice, so rows are deduplicated only
    when a spec is a sum. Filters and the column choice come first: the scan
    reads and the shuffle carries nothing else. `where` limits the rows
    further, for reports that look at one period. A table without
    `movement_id` is taken to hold no copies.
    """
    rows = movements.filter(non_empty("customer_code") & mv.is_sale_or_return(rules))
    if where is not None:
        rows = rows.filter(where)
    used = sorted({c for s in specs for c in s.columns})
    if "movement_id" not in movements.columns or not any(s.kind == "sum" for s in specs):
        return rows.select("customer_code", *used)
    return distinct_movements(rows.select("movement_id", "customer_code", *used))


def relevant_figures(movements: DataFrame, specs: list[AggSpec], rules: MovementRules = DEFAULT_MOVEMENT_RULES) -> DataFrame:
    """Code, brand label and the row-level figures of `specs`, one row per sale or return.

    The figures are worked out before copies are removed, so the shuffle
    carries them instead of the event and amount texts they come from.
    """
    rows = movements.filter(non_empty("customer_code") & mv.is_sale_or_return(rules))
    id_column = ["movement_id"] if "movement_id" in movements.columns else []
    figures = rows.select(*id_column, "customer_code", mv.brand_label(rules).alias("brand"), *[s.expr.alias(s.name) for s in specs])
    return distinct_movements(figures) if id_column else figures


def aggregate_specs(df: DataFrame, keys: list[str], specs: list[AggSpec]) -> DataFrame:
    return df.groupBy(*keys).agg(*[s.first() for s in specs])


def months_from_mask(as_of=None, rules: MovementRules = DEFAULT_MOVEMENT_RULES, mask: str = "month_mask") -> Column:
    """Ascending `yyyy-MM` list of the bits set in a month mask."""
    months = cycle_months(as_of, rules)
    if not months:
        return F.array().cast("array<string>")
    m = F.coalesce(F.col(mask), F.lit(0).cast("long"))
    items = [F.when(F.shiftright(m, k).bitwiseAND(F.lit(1)) == 1, F.lit(text)) for k, text in months]
    return F.filter(F.array(*items), lambda x: x.isNotNull())


def movement_metrics(
    movements: DataFrame,
    as_of=None,
    rules: MovementRules = DEFAULT_MOVEMENT_RULES,
    figures: tuple[str, ...] | None = None,
    where: Column | None = None,
) -> DataFrame:
    """The chosen `figures` (all by default) per non-empty code with a sale or return among the rows.

    `movements` is a typed movement table (duplicates allowed; they never count twice).
    """
    specs = [s for s in movement_specs(as_of, rules) if figures is None or s.name in figures]
    return aggregate_specs(relevant_movements(movements, specs, rules, where), ["customer_code"], specs)


def movement_and_brand_metrics(
    movements: DataFrame,
    as_of=None,
    rules: MovementRules = DEFAULT_MOVEMENT_RULES,
    figures: tuple[str, ...] | None = None,
) -> DataFrame:
    """Fused per-customer metrics (the chosen `figures`, all by default) plus the ranked brand list, from one pass.

    Level one groups by (code, brand label) and evaluates the movement specs
    and the brand value; level two merges the partial metrics per code and
    collects the brands that had a sale as `brand_values`, an array of
    (brand, net_value) ordered by value descending, then label ascending.
    A code has one row per brand by then, so these are brought together
    first: collecting lists before the shuffle would combine next to nothing.
    """
    mspecs = [s for s in movement_specs(as_of, rules) if figures is None or s.name in figures]
    specs = mspecs + brand_specs(rules)
    level1 = relevant_figures(movements, specs, rules).groupBy("customer_code", "brand").agg(*[s.rollup() for s in specs])
    net = F.bround(
        F.coalesce(F.col("brand_sold"), F.lit(0)) - F.coalesce(F.col("brand_returned"), F.lit(0)), 2
    ).cast(MONEY)
    entry = F.when(F.col("brand_has_sale"), F.struct((-net).alias("neg"), F.col("brand").alias("brand"), net.alias("net_value")))
    level2 = level1.repartition("customer_code").groupBy("customer_code").agg(
        *[s.rollup() for s in mspecs],
        F.collect_list(entry).alias("_brands"),
    )
    ranked = F.transform(
        F.sort_array(F.col("_brands")),
        lambda e: F.struct(e["brand"].alias("brand"), e["net_value"].alias("net_value")),
    )
    return level2.withColumn("brand_values", ranked).drop("_brands")


# ---------------------------------------------------------------------------
# Stand-alone reports, each a projection of the per-code metrics


def purchase_span(metrics: DataFrame) -> DataFrame:
    return metrics.filter(F.col("has_sale")).select(
        "customer_code",
        F.col("first_epoch").cast("long").alias("first_epoch"),
        F.col("last_epoch").cast("long").alias("last_epoch"),
        epoch_date_text("first_epoch").alias("first_purchase_date"),
        epoch_date_text("last_epoch").alias("last_purchase_date"),
    )


def revenue_12m(metrics: DataFrame) -> DataFrame:
    sales = F.coalesce(F.col("revenue_sales"), F.lit(0))
    returns = F.coalesce(F.col("revenue_returns"), F.lit(0))
    return metrics.filter(sales != 0).select(
        "customer_code",
        sales.cast(MONEY).alias("revenue_sales"),
        returns.cast(MONEY).alias("revenue_returns"),
        (sales - returns).cast(MONEY).alias("revenue_net"),
    )


def purchase_cycles(metrics: DataFrame, as_of=None, rules: MovementRules = DEFAULT_MOVEMENT_RULES) -> DataFrame:
    mask = F.coalesce(F.col("month_mask"), F.lit(0).cast("long"))
    return metrics.filter(mask != 0).select(
        "customer_code",
        F.bit_count(mask).cast("int").alias("cycles"),
        months_from_mask(as_of, rules).alias("purchase_months"),
    )


def current_cycle(metrics: DataFrame) -> DataFrame:
    return metrics.filter(F.col("has_sale")).select(
        "customer_code", F.coalesce(F.col("current_cycle"), F.lit(False)).alias("current_cycle")
    )


def units_net(metrics: DataFrame) -> DataFrame:
    bought = F.coalesce(F.col("units_bought"), F.lit(0))
    returned = F.coalesce(F.col("units_returned"), F.lit(0))
    return metrics.filter(bought != 0).select(
        "customer_code",
        bought.cast(QUANTITY).alias("units_bought"),
        returned.cast(QUANTITY).alias("units_returned"),
        (bought - returned).cast(QUANTITY).alias("units_net"),
    )

