"""Global ordering without a single-partition window.

`with_global_rank` numbers rows 0, 1, 2, ... in the order of some columns:
rows are range-partitioned and sorted across the cluster, each partition's
size is counted, and the partition offsets (one number per partition) are
folded back in as a literal map. Nothing but the per-partition counts
reaches the driver, and no task ever holds more than its own partition, so
a key that holds a third of all rows is spread over many partitions.

`previous_in_order` builds the "value of the previous row of the same
group" (a lag) on top of it: the row ranked r - 1 is joined to the row
ranked r. The join key is the rank, which is unique and evenly spread, so
even a huge group never lands in one task, unlike a window partitioned by
the group.

The ranked rows are checkpointed to the session's checkpoint folder, which
fixes the numbering: a lost executor can not renumber rows behind the
driver's back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root

_ID_BITS = 33
_LOW_MASK = (1 << _ID_BITS) - 1


def with_global_rank(df: DataFrame, order: list[str], rank: str = "rank", partitions: int | None = None) -> DataFrame:
    """Adds a 0-based `rank` by the ascending `order` columns.

    The order should be unique (add a tie-breaking column otherwise), so the
    numbering does not depend on how ties happen to be stored.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ordered = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = sorted(
        (int(r["_pid"]), int(r["_n"]))
        for r in ordered.groupBy(F.shiftright("_mid", _ID_BITS).alias("_pid")).agg(F.count(F.lit(1)).alias("_n")).collect()
    )
    offsets, total = [], 0
    for pid, c in counts:
        offsets += [F.lit(pid), F.lit(total)]
        total += c
    offset = F.element_at(F.create_map(*offsets), F.shiftright("_mid", _ID_BITS)) if offsets else F.lit(0)
    return ordered.withColumn(rank, (offset + F.col("_mid").bitwiseAND(F.lit(_LOW_MASK))).cast("long")).drop("_mid")


def previous_in_order(df: DataFrame, group: list[str], order: list[str], values: list[str], prefix: str = "prev_") -> DataFrame:
    """Adds `prev_<value>` columns: the values of the previous row of the same group.

    Rows are ordered by `group` then `order`; the first row of a group gets
    nulls and `has_prev` false.
    """
    ranked = with_global_rank(df, group + order, rank="_r")
    prev = ranked.select(
        (F.col("_r") + 1).alias("_r"),
        *[F.col(g).alias(f"_pg_{g}") for g in group],
        *[F.col(v).alias(f"{prefix}{v}") for v in values],
    )
    j = ranked.join(prev, "_r", "left")
    same: Column = F.lit(True)
    for g in group:
        same = same & F.col(g).eqNullSafe(F.col(f"_pg_{g}"))
    same = F.coalesce(same, F.lit(False))
    out = j.select(
        *[F.col(c) for c in df.columns],
        *[F.when(same, F.col(f"{prefix}{v}")).alias(f"{prefix}{v}") for v in values],
        same.alias("has_prev"),
    )
    return out
