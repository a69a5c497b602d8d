"""Threshold calibration over a population of profiles.

Percentiles are exact and linearly interpolated between order statistics,
computed without gathering a population into one task. Equal values are
counted before anything is ordered, so a value that most profiles share is one
row. The counted values are range-partitioned and sorted across the cluster,
each partition reports how many profiles it stands for, and only the
partitions that hold a wanted rank are searched for it. The driver only
sees per-partition counts and a handful of values. `approx_percentiles`
offers the single-pass sketch (`percentile_approx`) for very large
populations.

Histograms use equal-width bins whose edges and bin assignment follow the
common half-open convention (the last bin also holds the maximum); counts
are one grouped aggregate, and every bin is present.
"""

from __future__ import annotations

import math
from decimal import ROUND_HALF_EVEN, Decimal

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

def counted_values(df: DataFrame, value: str, group: str | None = None) -> DataFrame:
    """(g, v, n): how often each non-null value occurs in each group, combined on the map side."""
    g = F.col(group) if group else F.lit(None).cast("string")
    rows = df.select(g.alias("g"), F.col(value).alias("v")).filter(F.col("v").isNotNull())
    return rows.groupBy("g", "v").agg(F.count(F.lit(1)).alias("n"))


def _ordered(counts: DataFrame) -> DataFrame:
    """Counted values sorted across partitions by (group, value), with their partition number `part`."""
    partitions = max(1, int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))
    rows = counts.repartitionByRange(partitions, "g", "v").withColumn("part", F.spark_partition_id())
    return rows.persist(StorageLevel.MEMORY_AND_DISK)


def order_statistics(ordered: DataFrame, sizes: list, ranks: dict) -> dict:
    """Values at 0-based ranks of each group's ascending order.

    `ordered` comes from `_ordered`; `sizes` holds its (part, g, n) totals and
    `ranks` maps a group (None without groups) to the ranks wanted. Returns
    {(group, rank): value}. Running totals are taken inside the partitions
    that hold a wanted rank, at most one per rank.
    """
    seen: dict = {}
    wanted: dict[tuple, list[tuple[int, int]]] = {}  # (part, group): (rank, rank within the partition)
    for part, group, n in sorted(sizes, key=lambda r: r[0]):
        start = seen.get(group, 0)
        inside = [(k, k - start) for k in ranks.get(group, []) if start <= k < start + n]
        if inside:
            wanted[part, group] = inside
        seen[group] = start + n
    if not wanted:
        return {}
    upto = F.sum("n").over(Window.partitionBy("part", "g").orderBy("v"))
    rows = ordered.filter(F.col("part").isin(sorted({part for part, _ in wanted}))).withColumn("upto", upto)
    hit = F.lit(False)
    for (part, group), inside in wanted.items():
        for _, k in inside:
            here = (F.col("part") == part) & F.col("g").eqNullSafe(F.lit(group))
            hit = hit | (here & (F.col("upto") > k) & (F.col("upto") - F.col("n") <= k))
    out = {}
    for r in rows.filter(hit).collect():
        for rank, k in wanted[r["part"], r["g"]]:
            if r["upto"] - r["n"] <= k < r["upto"]:
                out[r["g"], rank] = r["v"]
    return out


def _lerp(a: float, b: float, t: float) -> float:
    """Linear interpolation as numerical libraries do it, stable near both ends."""
    d = b - a
    return b - d * (1 - t) if t >= 0.5 else a + d * t


def exact_percentiles(df: DataFrame, value: str, probs: dict, group: str | None = None) -> dict:
    """Linearly interpolated percentiles: position (n - 1) * p / 100 between neighbours.

    `probs` maps a group to its percentiles (0-100). Returns {(group, p): float}.
    Empty groups give no entry.
    """
    return _percentiles_of_counts(counted_values(df, value, group), probs)


def _percentiles_of_counts(counts: DataFrame, probs: dict) -> dict:
    ordered = _ordered(counts)
    try:
        sizes = [(r["part"], r["g"], int(r["n"])) for r in ordered.groupBy("part", "g").agg(F.sum("n").alias("n")).collect()]
        total: dict = {}
        for _, g, n in sizes:
            total[g] = total.get(g, 0) + n
        need: dict = {}
        plan = []
        for gv, ps in probs.items():
            n = total.get(gv, 0)
            if n == 0:
                continue
            for p in ps:
                pos = (n - 1) * p / 100.0
                lo = int(math.floor(pos))
                hi = min(lo + 1, n - 1)
                need.setdefault(gv, set()).update({lo, hi})
                plan.append((gv, p, lo, hi, pos - lo))
        stats = order_statistics(ordered, sizes, need)
    finally:
        ordered.unpersist()
    out = {}
    for gv, p, lo, hi, t in plan:
        a = float(stats[(gv, lo)])
        b = float(stats[(gv, hi)])
        out[(gv, p)] = a if lo == hi else _lerp(a, b, t)
    return out


def approx_percentiles(df: DataFrame, value: str, probs: dict, group: str | None = None, accuracy: int = 10000) -> dict:
    """Percentiles from Spark's mergeable quantile sketch, one pass; values are population members.

    The rank error is at most n / accuracy, far inside 1% of n at the default.
    """
    g = F.col(group) if group else F.lit(None).cast("string")
    all_ps = sorted({p for ps in probs.values() for p in ps})
    rows = (
        df.filter(F.col(value).isNotNull())
        .groupBy(g.alias("_g"))
        .agg(F.percentile_approx(F.col(value).cast("double"), [p / 100.0 for p in all_ps], accuracy).alias("_q"))
        .collect()
    )
    out = {}
    for r in rows:
        qs = dict(zip(all_ps, r["_q"]))
        for p in probs.get(r["_g"], []):
            out[(r["_g"], p)] = float(qs[p])
    return out


def truncate_cut(x: float) -> int:
    """Round to 6 places (drops float noise such as 1439.9999999999998), then truncate toward zero."""
    return int(Decimal(repr(x)).quantize(Decimal("0.000001"), rounding=ROUND_HALF_EVEN).to_integral_value(rounding="ROUND_DOWN"))


def round_cut(x: float) -> int:
    """Round to 6 places, then to an integer half to even."""
    d = Decimal(repr(x)).quantize(Decimal("0.000001"), rounding=ROUND_HALF_EVEN)
    return int(d.quantize(Decimal("1"), rounding=ROUND_HALF_EVEN))


def _rows(spark: SparkSession, rows: list, schema: StructType) -> DataFrame:
    return spark.createDataFrame(rows, schema)


BAND_SCHEMA = StructType([StructField("points", IntegerType()), StructField("cut", LongType())])


def percentile_bands(
    df: DataFrame, value: str, probs: tuple, rounding: str = "truncate", floor_points: bool = False
) -> DataFrame:
    """Cuts for 10, 8, 6, 4 (and 2) points from the given percentiles, highest first.

    `floor_points` adds the 0-point row with cut 0. An empty population gives no rows.
    """
    spark = df.sparkSession
    pct = exact_percentiles(df, value, {None: list(probs)})
    if not pct:
        return _rows(spark, [], BAND_SCHEMA)
    conv = truncate_cut if rounding == "truncate" else round_cut
    points = [10, 8, 6, 4, 2][: len(probs)]
    rows = [(pts, conv(pct[(None, p)])) for pts, p in zip(points, probs)]
    if floor_points:
        rows.append((0, 0))
    return _rows(spark, rows, BAND_SCHEMA)


def _value_blocks(x: DataFrame, blocks: int) -> list[tuple[int, float, float]]:
    """(count, mean, within-block squared error) of up to twice `blocks` value ranges, in value order.

    Half of the edges are approximate quantiles, so dense ranges are cut
    finely. The others are evenly spaced in magnitude, so a long tail of few
    large values, which holds most of the squared error, gets blocks of its
    own. One sketch pass and two aggregates; the driver receives no more than
    the blocks, whatever the population size.
    """
    from pyspark.ml.feature import Bucketizer

    probs = [i / blocks for i in range(1, blocks)]
    edges = sorted(set(x.stat.approxQuantile("x", probs, 1.0 / (4 * blocks))))
    low, high = x.agg(F.min("x"), F.max("x")).first()
    low, high = math.asinh(low), math.asinh(high)
    edges = sorted({*edges, *(math.sinh(low + (high - low) * i / blocks) for i in range(1, blocks))})
    splits = [-math.inf] + edges + [math.inf]
    binned = Bucketizer(splits=splits, inputCol="x", outputCol="block").transform(x)
    rows = (
        binned.groupBy("block")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("x").alias("mean"),
            (F.var_pop("x") * F.count(F.lit(1))).alias("sse"),
        )
        .collect()
    )
    return [(r["n"], r["mean"], r["sse"]) for r in sorted(rows, key=lambda r: r["mean"])]


def _optimal_runs(blocks: list[tuple[int, float, float]], k: int) -> list[float] | None:
    """Means of the k runs of consecutive blocks with the least total squared error.

    Exact dynamic programme over prefix sums (one-dimensional k-means: an
    optimal partition of sorted values is a set of runs). None when there
    are fewer than k blocks.
    """
    import numpy as np

    b = len(blocks)
    if b < k:
        return None
    n = np.array([r[0] for r in blocks], dtype=float)
    mean = np.array([r[1] for r in blocks], dtype=float)
    sse = np.array([r[2] for r in blocks], dtype=float)
    cn = np.concatenate([[0.0], np.cumsum(n)])
    cs = np.concatenate([[0.0], np.cumsum(n * mean)])
    cq = np.concatenate([[0.0], np.cumsum(n * mean * mean)])
    ce = np.concatenate([[0.0], np.cumsum(sse)])

    def cost(i, j):  # squared error of blocks [i, j), vectorised over i
        m = cn[j] - cn[i]
        return ce[j] - ce[i] + (cq[j] - cq[i]) - (cs[j] - cs[i]) ** 2 / m

    best = np.full((k + 1, b + 1), np.inf)
    start = np.zeros((k + 1, b + 1), dtype=int)
    best[0, 0] = 0.0
    for c in range(1, k + 1):
        for j in range(c, b - (k - c) + 1):
            i = np.arange(c - 1, j)
            total = best[c - 1, i] + cost(i, j)
            t = int(np.argmin(total))
            best[c, j], start[c, j] = total[t], i[t]
    means, j = [], b
    for c in range(k, 0, -1):
        i = start[c, j]
        means.append((cs[j] - cs[i]) / (cn[j] - cn[i]))
        j = i
    return sorted(means)


def _nearest(x: Column, centres: list[float]) -> Column:
    """Index of the nearest of the sorted `centres`; a value half way goes to the lower one."""
    mids = [(a + b) / 2 for a, b in zip(centres, centres[1:])]
    return sum((F.when(x > F.lit(m), 1).otherwise(0) for m in mids), F.lit(0))


def kmeans_cuts(df: DataFrame, value: str, k: int = 5, blocks: int = 2048) -> list[int]:
    """Four highest of k one-dimensional cluster centres, truncated; [] if fewer than k.

    The centres are those of the partition of the values into k clusters
    with the least within-cluster squared distance. The values are first
    summarised into ranges (see `_value_blocks`) and the optimal
    partition of those ranges is solved exactly; Lloyd iterations over the
    full population then move the boundaries to their exact place. Each
    iteration is one grouped aggregate whose centres are literals, so it is
    combined on the map side and no value reaches the driver.
    """
    x = df.select(F.col(value).cast("double").alias("x")).filter(F.col("x").isNotNull() & ~F.isnan("x"))
    x = x.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if x.limit(k).count() < k:
            return []
        centres = _optimal_runs(_value_blocks(x, blocks), k)
        if centres is None:
            return []
        sizes = None
        while True:  # each step lowers the squared error, so it ends
            rows = (
                x.groupBy(_nearest(F.col("x"), centres).alias("c"))
                .agg(F.count(F.lit(1)).alias("n"), F.avg("x").alias("mean"))
                .collect()
            )
            # Clusters are runs of the sorted values, so equal sizes mean the
            # same partition: the centres are final.
            now = sorted((r["c"], r["n"]) for r in rows)
            moved = list(centres)
            for r in rows:
                moved[r["c"]] = r["mean"]
            centres = sorted(moved)
            if now == sizes:
                break
            sizes = now
    finally:
        x.unpersist()
    if len(set(centres)) < k:
        return []
    return [int(c) for c in sorted(centres, reverse=True)[:4]]


HIST_SCHEMA = StructType([
    StructField("bin", IntegerType()),
    StructField("lower", DoubleType()),
    StructField("upper", DoubleType()),
    StructField("count", LongType()),
])


def histogram_edges(lo: float, hi: float, bins: int) -> list[float]:
    """Equal-width edges from lo to hi; a flat range is widened by 0.5 each way."""
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    step = (hi - lo) / bins
    edges = [i * step + lo for i in range(bins)] + [hi]
    return edges


def histogram(df: DataFrame, value: str, edges: list[float]) -> DataFrame:
    """Counts per bin for the given edges; bins are [lower, upper) except the last, which is closed.

    Values are expected inside [edges[0], edges[-1]] (clip or cap first).
    Every bin appears; the bin table is one row per bin and is broadcast.
    """
    spark = df.sparkSession
    bins = len(edges) - 1
    lo, hi = edges[0], edges[-1]
    norm = bins / (hi - lo)
    e = F.array(*[F.lit(float(x)) for x in edges])
    v = F.col(value).cast("double")
    i0 = F.least(F.floor((v - F.lit(lo)) * F.lit(norm)).cast("int"), F.lit(bins - 1))
    # correct the first guess against the exact edges (0-based bin index)
    i1 = F.when(v < F.element_at(e, i0 + 1), i0 - 1).otherwise(i0)
    i2 = F.when((v >= F.element_at(e, i1 + 2)) & (i1 != bins - 1), i1 + 1).otherwise(i1)
    counts = df.select((i2 + 1).alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("_c"))
    table = _rows(
        spark,
        [(i + 1, float(edges[i]), float(edges[i + 1])) for i in range(bins)],
        StructType([StructField("bin", IntegerType()), StructField("lower", DoubleType()), StructField("upper", DoubleType())]),
    )
    return (
        F.broadcast(table)
        .join(counts, "bin", "left")
        .select("bin", "lower", "upper", F.coalesce(F.col("_c"), F.lit(0)).cast("long").alias("count"))
        .orderBy("bin")
    )


def value_range(df: DataFrame, value: str) -> tuple[float, float, int] | None:
    r = df.select(F.min(value).alias("lo"), F.max(value).alias("hi"), F.count(value).alias("n")).first()
    if r is None or r["n"] == 0:
        return None
    return float(r["lo"]), float(r["hi"]), int(r["n"])


def frequency_table(df: DataFrame, value: str, name: str, count_name: str = "customers") -> DataFrame:
    """Rows per distinct value, ascending, with their share of the population (unrounded %).

    The grouped result has one row per distinct value, so the share is taken
    over that small table.
    """
    counts = df.groupBy(F.col(value).alias(name)).agg(F.count(F.lit(1)).alias(count_name))
    total = F.sum(count_name).over(Window.partitionBy(F.lit(0)))
    return counts.select(name, count_name, (F.col(count_name) * 100.0 / total).alias("share_pct")).orderBy(name)


SUMMARY_SCHEMA = StructType([
    StructField("metric", StringType()),
    StructField("count", LongType()),
    StructField("min", DoubleType()),
    StructField("max", DoubleType()),
    StructField("mean", DoubleType()),
    StructField("median", DoubleType()),
])


def summarize(long_df: DataFrame, order: list[str]) -> DataFrame:
    """Count, min, max, mean and median per metric of a (metric, value) table."""
    counts = counted_values(long_df, "value", "metric").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = F.sum("n")
        agg = {
            r["g"]: r
            for r in counts.groupBy("g")
            .agg(n.alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"), (F.sum(F.col("v") * F.col("n")) / n).alias("mean"))
            .collect()
        }
        med = _percentiles_of_counts(counts, {m: [50] for m in agg})
    finally:
        counts.unpersist()
    rows = [
        (m, int(agg[m]["n"]), float(agg[m]["lo"]), float(agg[m]["hi"]), float(agg[m]["mean"]), med[(m, 50)])
        for m in order
        if m in agg
    ]
    return _rows(long_df.sparkSession, rows, SUMMARY_SCHEMA)
