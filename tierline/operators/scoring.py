"""Customer scoring: five banded criteria, a weighted 0-10 score and a tier.

Scoring is a projection: every function adds columns to a profile table and
never groups, joins or shuffles. Weighted sums are computed in decimals and
rounded half to even, so scores such as 8.30 or 9.10 land exactly on the tier
limits instead of one float step below them.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ..config import DEFAULT_SCORING, Bands, DiversityRanges, ScoringConfig, Tiers
from ..functions.columns import MONEY, half_even_pct

CRITERIA = ("revenue", "frequency", "punctuality", "volume", "diversity")
_W = DecimalType(10, 4)


def band_points(value: Column, bands: Bands) -> Column:
    """10, 8, 6 or 4 points from descending lower limits, else the floor points (null included)."""
    c10, c8, c6, c4 = (F.lit(c) for c in bands.cuts)
    return (
        F.when(value >= c10, F.lit(10))
        .when(value >= c8, F.lit(8))
        .when(value >= c6, F.lit(6))
        .when(value >= c4, F.lit(4))
        .otherwise(F.lit(bands.floor_points))
    )


def frequency_points(cycles: Column, config: ScoringConfig = DEFAULT_SCORING) -> Column:
    """Points by exact month count; any other count (7 included) earns 0."""
    out = None
    for n, pts in config.frequency_points:
        out = (F.when(cycles == n, F.lit(pts)) if out is None else out.when(cycles == n, F.lit(pts)))
    return out.otherwise(F.lit(0)) if out is not None else F.lit(0)


def diversity_value(brand_count: Column, brands: Column | None) -> Column:
    """Brand count, or the length of the brand list when the count is 0 or missing."""
    n = F.coalesce(brand_count.cast("int"), F.lit(0))
    if brands is None:
        return n
    return F.when(n == 0, F.coalesce(F.size(brands), F.lit(0))).otherwise(n).cast("int")


def diversity_points(value: Column, ranges: DiversityRanges) -> Column:
    out = None
    for pts, (lo, hi) in zip((10, 8, 6, 4), ranges.ranges):
        cond = (value >= lo) if hi is None else value.between(lo, hi)
        out = F.when(cond, F.lit(pts)) if out is None else out.when(cond, F.lit(pts))
    return out.otherwise(F.lit(ranges.floor_points))


def tier_of(score: Column, tiers: Tiers = DEFAULT_SCORING.tiers) -> Column:
    return (
        F.when(score >= F.lit(tiers.diamond_min), F.lit(tiers.diamond))
        .when(score >= F.lit(tiers.gold_min), F.lit(tiers.gold))
        .when(score >= F.lit(tiers.silver_min), F.lit(tiers.silver))
        .otherwise(F.lit(tiers.bronze))
    )


def _weight(w: Decimal) -> Column:
    return F.lit(w).cast(_W)


def score_profiles(
    profiles: DataFrame,
    config: ScoringConfig = DEFAULT_SCORING,
    revenue: str = "revenue_net",
    cycles: str = "cycles",
    punctuality: str = "punctuality_pct",
    units: str = "units_net",
    brand_count: str = "brand_count",
    brands: str | None = "brands",
) -> DataFrame:
    """Adds criterion values and points, `score` (double) and `tier`.

    Missing inputs count as 0. Columns added: revenue_value, frequency_value,
    punctuality_value, volume_value, diversity_value and the matching
    `*_points`, then score and tier.
    """
    rev = F.coalesce(F.col(revenue).cast(DecimalType(18, 2)), F.lit(0).cast(DecimalType(18, 2)))
    cyc = F.coalesce(F.col(cycles).cast("int"), F.lit(0))
    pun = F.coalesce(F.col(punctuality).cast(DecimalType(12, 2)), F.lit(0).cast(DecimalType(12, 2)))
    vol = F.coalesce(F.col(units).cast(DecimalType(18, 4)), F.lit(0).cast(DecimalType(18, 4)))
    div = diversity_value(F.col(brand_count), F.col(brands) if brands else None)
    df = profiles.withColumns({
        "revenue_value": rev,
        "frequency_value": cyc,
        "punctuality_value": pun,
        "volume_value": vol,
        "diversity_value": div,
    })
    df = df.withColumns({
        "revenue_points": band_points(F.col("revenue_value"), config.revenue),
        "frequency_points": frequency_points(F.col("frequency_value"), config),
        "punctuality_points": band_points(F.col("punctuality_value"), config.punctuality),
        "volume_points": band_points(F.col("volume_value"), config.volume),
        "diversity_points": diversity_points(F.col("diversity_value"), config.diversity),
    })
    w = config.weights
    exact = (
        _weight(w.revenue) * F.col("revenue_points")
        + _weight(w.frequency) * F.col("frequency_points")
        + _weight(w.punctuality) * F.col("punctuality_points")
        + _weight(w.volume) * F.col("volume_points")
        + _weight(w.diversity) * F.col("diversity_points")
    )
    rounded = F.bround(exact, 2)
    return df.withColumns({"score": rounded.cast("double"), "tier": tier_of(rounded, config.tiers)})


def criteria_rows(scored: DataFrame, config: ScoringConfig = DEFAULT_SCORING, key: str = "customer_code") -> DataFrame:
    """One row per profile and criterion: value, points, weight and weighted points."""
    w = config.weights
    weights = {
        "revenue": w.revenue, "frequency": w.frequency, "punctuality": w.punctuality,
        "volume": w.volume, "diversity": w.diversity,
    }
    items = [
        F.struct(
            F.lit(c).alias("criterion"),
            F.col(f"{c}_value").cast("double").alias("value"),
            F.col(f"{c}_points").cast("int").alias("points"),
            F.lit(float(weights[c])).alias("weight"),
            (_weight(weights[c]) * F.col(f"{c}_points")).cast("double").alias("weighted"),
        )
        for c in CRITERIA
    ]
    return scored.select(key, F.inline(F.array(*items)))


def classification_struct(config: ScoringConfig = DEFAULT_SCORING, error: Column | None = None) -> Column:
    """Nested classification of a scored profile: score, tier, per-criterion detail, error."""
    w = config.weights
    weights = {
        "revenue": w.revenue, "frequency": w.frequency, "punctuality": w.punctuality,
        "volume": w.volume, "diversity": w.diversity,
    }
    criteria = F.struct(*[
        F.struct(
            F.col(f"{c}_value").cast("double").alias("value"),
            F.col(f"{c}_points").cast("int").alias("points"),
            F.lit(float(weights[c])).alias("weight"),
            (_weight(weights[c]) * F.col(f"{c}_points")).cast("double").alias("weighted"),
        ).alias(c)
        for c in CRITERIA
    ])
    err = error if error is not None else F.lit(None).cast("string")
    return F.struct(F.col("score").alias("score"), F.col("tier").alias("tier"), criteria.alias("criteria"), err.alias("error"))


# Description and suggested actions per tier (our own wording).
PLAYBOOK: dict[str, tuple[str, tuple[str, ...]]] = {
    "Diamante": (
        "Top customers: high revenue, steady monthly purchases, prompt payment and a broad brand mix.",
        (
            "Assign a dedicated account manager",
            "Offer early access to new collections",
            "Extend credit terms and limits",
            "Invite to exclusive events and previews",
            "Review the relationship every quarter",
        ),
    ),
    "Ouro": (
        "Strong customers with good revenue and regular purchases who can grow into the top tier.",
        (
            "Propose brands they do not buy yet",
            "Offer volume discounts on repeat orders",
            "Schedule a visit every collection launch",
            "Reward on-time payment with better terms",
            "Track monthly purchase frequency",
        ),
    ),
    "Prata": (
        "Score from the middle of the scale: one or two criteria hold the customer back.",
        (
            "Send targeted campaigns for best-selling brands",
            "Encourage smaller, more frequent orders",
            "Follow up on late payments early",
            "Offer a starter kit of a new brand",
        ),
    ),
    "Bronze": (
        "Low points on most criteria, whether from few purchases, little volume or late payments.",
        (
            "Re-engage with a reactivation offer",
            "Check credit use before new orders",
            "Agree a payment plan for overdue titles",
            "Present the best-selling products",
        ),
    ),
}

DEFAULT_PLAY: tuple[str, tuple[str, ...]] = (
    "Tier not recognised: review the customer's profile manually.",
    ("Review the profile data", "Recompute the classification"),
)


def with_playbook(scored: DataFrame, playbook: dict[str, tuple[str, tuple[str, ...]]] = PLAYBOOK, tier: str = "tier") -> DataFrame:
    """Adds `description` and `actions` for each tier, with defaults for unknown ones.

    The playbook is a literal map folded into the projection, so attaching it
    needs no join.
    """
    entries = []
    for name, (desc, actions) in playbook.items():
        entries += [F.lit(name), F.struct(F.lit(desc).alias("d"), F.array(*[F.lit(a) for a in actions]).alias("a"))]
    book = F.create_map(*entries)
    default = F.struct(F.lit(DEFAULT_PLAY[0]).alias("d"), F.array(*[F.lit(a) for a in DEFAULT_PLAY[1]]).alias("a"))
    play = F.coalesce(F.try_element_at(book, F.col(tier)), default)
    return scored.withColumns({"description": play["d"], "actions": play["a"]})


def summarize_tiers(scored: DataFrame, tiers: Tiers = DEFAULT_SCORING.tiers, revenue: str = "revenue_net") -> DataFrame:
    """Customers, share of all profiles and total net revenue per tier.

    All four tiers appear, empty ones with zeros. The grouped result has at
    most one row per tier, so the share is taken over that tiny table.
    """
    spark = scored.sparkSession
    labels = spark.createDataFrame([(t, i) for i, t in enumerate(tiers.labels())], "tier string, _order int")
    counts = scored.groupBy("tier").agg(F.count(F.lit(1)).alias("_n"), F.sum(revenue).alias("_rev"))
    j = F.broadcast(labels).join(counts, "tier", "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    total = F.sum(n).over(Window.partitionBy(F.lit(0)))
    return j.select(
        "tier",
        n.alias("customers"),
        half_even_pct(n, total).alias("share_pct"),
        F.coalesce(F.col("_rev"), F.lit(0)).cast(MONEY).alias("revenue_net"),
        "_order",
    ).orderBy("_order").drop("_order")


def tier_transitions(
    profiles: DataFrame,
    current: ScoringConfig,
    proposed: ScoringConfig,
    key: str = "customer_code",
) -> DataFrame:
    """How many profiles would move between tiers if `proposed` replaced `current`.

    Both scorings are projections of the same rows, applied one after the
    other, so the profiles are read once. One row per (from_tier, to_tier)
    pair that occurs, with the number of profiles and their share of all
    profiles (percent, half to even to 2 places).
    """
    first = score_profiles(profiles, current).select(*profiles.columns, F.col("tier").alias("from_tier"))
    second = score_profiles(first, proposed).select(key, "from_tier", F.col("tier").alias("to_tier"))
    counts = second.groupBy("from_tier", "to_tier").agg(F.count(F.lit(1)).alias("customers"))
    total = F.sum("customers").over(Window.partitionBy(F.lit(0)))
    return counts.select(
        "from_tier", "to_tier", "customers", half_even_pct(F.col("customers"), total).alias("share_pct")
    )


def brand_mix_by_tier(scored: DataFrame) -> DataFrame:
    """Net brand value per tier: which brands the customers of each tier buy.

    `scored` holds one row per customer with `tier` and `brand_values`
    (brand, net_value) of the brands the customer bought. One row per
    (tier, brand) with the number of customers, their summed net value and
    its share of the tier's total net value (percent, half to even to 2
    places; 0 when the total is 0). A customer adds one entry per brand, so
    the explode is bounded by the number of brand labels, and the share
    window holds one tier's brand rows.
    """
    items = scored.select("tier", F.explode("brand_values").alias("b"))
    agg = items.groupBy("tier", F.col("b.brand").alias("brand")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("b.net_value").alias("_net"),
    )
    total = F.sum("_net").over(Window.partitionBy("tier"))
    share = F.when(total == 0, F.lit(0).cast("decimal(9,2)")).otherwise(
        F.bround(F.col("_net") * F.lit(100) / total, 2).cast("decimal(9,2)")
    )
    return agg.select(
        "tier", "brand", "customers", F.col("_net").cast(MONEY).alias("net_value"), share.alias("share_pct")
    )
