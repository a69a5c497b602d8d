"""Groups of customers tied together by links.

The graph is contracted until no link is left: in each pass every code follows
the neighbour that comes first in a fresh random order, and only links between
different leaders go on. A pass leaves a part of the codes, so long chains take
few passes, and a code with very many links only ever contributes minima.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def linked_groups(links: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """`customer_code`, `group_code` (lowest code of the group) and `group_size` of every linked code.

    `links` has the columns a and b; their order, repeats and links of a code to
    itself do not matter. `keep` stores the rows of a pass and returns them.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    left = keep(both.filter("a <> b").distinct())
    passes: list[DataFrame] = []
    while not left.isEmpty():
        def drawn(code: str, turn: int = len(passes)) -> Column:
            return F.struct(F.xxhash64(F.lit(turn), code).alias("draw"), F.col(code).alias("code"))

        first = left.groupBy("a").agg(F.min(drawn("b")).alias("first"))
        leaders = keep(first.select(F.col("a").alias("code"), F.least("first", drawn("a"))["code"].alias("leader")))
        passes.append(leaders)
        ends = left.join(leaders.toDF("a", "leader_a"), "a").join(leaders.toDF("b", "leader_b"), "b")
        left = keep(ends.select(F.col("leader_a").alias("a"), F.col("leader_b").alias("b")).filter("a <> b").distinct())
    if not passes:
        return left.select(F.col("a").alias("customer_code"), F.col("b").alias("group_code"), F.lit(0).cast("long").alias("group_size"))
    found = passes.pop()
    while passes:
        further = found.toDF("leader", "last")
        found = keep(passes.pop().join(further, "leader", "left").select("code", F.coalesce("last", "leader").alias("leader")))
    groups = found.groupBy("leader").agg(F.min("code").alias("group_code"), F.count(F.lit(1)).alias("group_size"))
    return found.join(groups, "leader").select(F.col("code").alias("customer_code"), "group_code", "group_size")
