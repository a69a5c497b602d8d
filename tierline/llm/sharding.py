"""Balanced shards of whole groups: a minimax contiguous partition.

Documents with equal texts form one group, which is never split. The groups
stand in the order of a hash of their text. `smallest_capacity` searches the
least shard size for which cutting greedily in that order needs no more than
the given number of shards, and the cuts are made there.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import documents, written

SHARDS = 24
#: Bytes that each document takes besides its text.
OVERHEAD = 8
#: Spans that running totals are first summed over; each is then summed on its own.
CELLS = 1 << 14
#: Group ends that the driver looks at in one step of the search.
POINTS = 1 << 15


@dataclass
class Ends:
    """What the driver knows of the running totals at group ends: for each span (from, to], the least and largest in it."""

    spans: list[tuple[int, int, int, int]]  # from, to, least, largest; ordered

    def last_end(self, limit: int) -> tuple[int, int]:
        """Bounds of the largest group end up to `limit`; equal once it is known."""
        k = bisect_right(self.spans, limit, key=lambda s: s[2]) - 1  # last span with an end up to the limit
        if k < 0:
            return 0, 0
        _, _, least, largest = self.spans[k]
        return (largest, largest) if largest <= limit else (least, limit)

    def cuts(self, capacity: int, shards: int) -> list[tuple[int, int]]:
        """Bounds of each greedy cut for this capacity."""
        low = high = 0
        out = []
        for _ in range(shards):
            low, high = self.last_end(low + capacity)[0], self.last_end(high + capacity)[1]
            out.append((low, high))
        return out


def _spans(ends: DataFrame, windows: list[tuple[int, int]], points: int) -> list[tuple[int, int, int, int]]:
    """Least and largest group end in each of about `points` equal steps of the windows; bounded by `points`, whatever the data."""
    share = max(1, points // max(1, len(windows)))
    steps = [(a, b, max(1, -(-(b - a) // share))) for a, b in windows]
    which = F.lit(None).cast("struct<a:bigint, k:bigint, step:bigint>")
    for a, b, step in steps:
        inside = F.struct(F.lit(a).cast("bigint").alias("a"), F.expr(f"(total - {a} - 1) div {step}").cast("bigint").alias("k"), F.lit(step).cast("bigint").alias("step"))
        which = F.when((F.col("total") > a) & (F.col("total") <= b), inside).otherwise(which)
    rows = ends.select("total", which.alias("w")).where("w IS NOT NULL").groupBy("w").agg(F.min("total").alias("least"), F.max("total").alias("largest")).collect()
    return sorted((r.w.a + r.w.k * r.w.step, r.w.a + (r.w.k + 1) * r.w.step, r.least, r.largest) for r in rows)


def _merged(windows: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(windows):
        if out and a <= out[-1][1]:
            out[-1] = out[-1][0], max(b, out[-1][1])
        else:
            out.append((a, b))
    return out


def smallest_capacity(ends: DataFrame, largest: int, total: int, shards: int, points: int = POINTS) -> tuple[int, list[int]]:
    """The least feasible capacity, and the running total at the end of each shard.

    `ends` holds the running total (`total`) at the end of each group. The
    driver binary-searches the capacity on a summary of the ends, which bounds
    the answer; the ends between those bounds are then summed up more finely,
    until the answer is exact. Each step is one aggregation over `ends`.
    """
    if not total:
        return 0, [0] * shards
    low, high = max(largest, -(-total // shards)), largest - (-total // shards)  # the upper bound always suffices
    known = Ends(_spans(ends, [(0, total)], points))
    while True:
        # No capacity under `low` can do, and `high` surely does.
        low = _first(low, high, lambda c: known.cuts(c, shards)[-1][1] >= total)
        high = _first(low, high, lambda c: known.cuts(c, shards)[-1][0] >= total)
        cuts = known.cuts(low, shards)
        if low == high and all(a == b for a, b in cuts):
            return low, [a for a, _ in cuts]
        unknown = [(a - 1, b) for (a, _), (_, b) in zip(cuts, known.cuts(high, shards)) if b > a]
        windows = _merged(unknown)
        kept = [s for s in known.spans if not any(a < s[3] and s[2] <= b for a, b in windows)]
        known = Ends(sorted(kept + _spans(ends, _widened(windows, known.spans), points), key=lambda s: s[2]))


def _widened(windows: list[tuple[int, int]], spans: list[tuple[int, int, int, int]]) -> list[tuple[int, int]]:
    """The windows, stretched to the ends of the spans that they cut."""
    out = []
    for a, b in windows:
        cut = [s for s in spans if a < s[3] and s[2] <= b]
        out.append((min([a, *(s[2] - 1 for s in cut)]), max([b, *(s[3] for s in cut)])))
    return _merged(out)


def _first(low: int, high: int, enough) -> int:
    """The least capacity in low..high that is enough; `high` is."""
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if enough(middle) else (middle + 1, high)
    return low


def _running_totals(groups: DataFrame) -> DataFrame:
    """`total`: the sum of `size` up to and with each group, in the order of `key`.

    The keys are hashes, so spans of the key range hold equal shares of the
    groups: each is summed on its own, after the sums of the spans before it.
    """
    cell = F.shiftrightunsigned(F.col("key").bitwiseXOR(F.lit(-(1 << 63)).cast("long")), 64 - (CELLS.bit_length() - 1))
    groups = groups.withColumn("cell", cell)
    cells = groups.groupBy("cell").agg(F.sum("size").alias("in_cell"))
    before = Window.orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.select("cell", F.coalesce(F.sum("in_cell").over(before), F.lit(0)).alias("before"))  # at most CELLS rows
    within = Window.partitionBy("cell").orderBy("key")
    return groups.join(F.broadcast(cells), "cell").select("key", "size", (F.col("before") + F.sum("size").over(within)).alias("total"))


def shard_of(groups: DataFrame, shards: int) -> Column:
    """An expression of `key` that gives the shard of its group, from one row (key, size) per group.

    A group above an equal share of what is left gets a shard of its own; the
    other groups share the remaining shards in key order.
    """
    total = groups.agg(F.sum("size")).first()[0] or 0
    alone: list[int] = []
    for g in groups.orderBy(F.desc("size"), "key").limit(shards).collect():
        left = shards - len(alone)
        if left < 2 or g["size"] * left <= total:
            break
        alone.append(g.key)
        total -= g["size"]
    rest = groups.where(~F.col("key").isin(alone)) if alone else groups
    left = shards - len(alone)
    ends = written(_running_totals(rest), "group-ends")
    largest = ends.agg(F.max("size")).first()[0] or 0
    _, cuts = smallest_capacity(ends, largest, total, left)
    last_keys = {r.total: r.key for r in ends.where(F.col("total").isin(sorted(set(cuts)))).collect()} if total else {}
    out = F.lit(left - 1)
    for k, cut in reversed(list(enumerate(cuts[:-1]))):
        if cut in last_keys:
            out = F.when(F.col("key") <= last_keys[cut], F.lit(k)).otherwise(out)
    for k, key in enumerate(alone):
        out = F.when(F.col("key") == key, F.lit(left + k)).otherwise(out)
    return out.cast("int")


def balanced_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Shard and slot of every row, with sizes in bytes as equal as whole groups allow.

    Returns doc_id, size, text_crc32, key (the group), shard and slot. A null
    text counts as an empty one, and repeated rows each get a slot. Slots run
    from 0 without gaps in each shard. Extra columns of `docs` are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = written(
        docs.select(
            F.col("doc_id").cast("long"),
            (F.octet_length(text) + OVERHEAD).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("key"),
        ),
        "document-sizes",
    )
    placed = rows.withColumn("shard", shard_of(rows.groupBy("key").agg(F.sum("size").alias("size")), shards))
    placed = placed.withColumn("cell", F.pmod(F.xxhash64("doc_id"), F.lit(CELLS // 4)))
    cells = placed.groupBy("shard", "cell").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.select("shard", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))  # at most shards * CELLS / 4 rows
    within = Window.partitionBy("shard", "cell").orderBy("doc_id", "key")
    slot = F.col("before") + F.row_number().over(within) - 1
    return placed.join(F.broadcast(cells), ["shard", "cell"]).select("doc_id", "size", "text_crc32", "key", "shard", slot.cast("long").alias("slot"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, with copies of a text kept together."""
    placed = balanced_shards(documents(spark, folder), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
