"""Mixing sources to target shares by weighted fair queueing.

Every source queues its documents in a shuffled order, as often as its target
needs. A document's virtual finish time is the number of its source's words up
to its end, divided by the source's target, so at any time all sources have
handed out the same share of their targets. The queues are merged by one global
sort on that time, and the mix ends where its words reach the total budget.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import documents, written
from .words import IN_WORD

#: How often a document may be taken.
MOST = 3
#: Weights of the sources in order of their names, over and over.
WEIGHTS = (5, 2, 1)


def word_count(text: Column) -> Column:
    """Number of words (runs of bytes that are no white space); 0 for null."""

    @F.arrow_udf("long")
    def run(texts: pa.Array) -> pa.Array:
        sizes = []
        for t in texts:
            inside = IN_WORD[np.frombuffer(t.as_buffer(), np.uint8)] if t.is_valid else np.empty(0, bool)
            sizes.append(np.count_nonzero(inside[1:] & ~inside[:-1]) + int(len(inside) > 0 and inside[0]))
        return pa.array(sizes, pa.int64())

    return run(text.cast("binary"))


def repeated_weights(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """(source, weight): the weights in turn, by source name in binary order, null last. One row per source."""
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    turn = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    return sources.select("source").distinct().select("source", turn.cast("double").alias("weight"))


def targets(sizes: DataFrame, weights: DataFrame, budget: int | None = None, most: int = MOST) -> DataFrame:
    """(source, source_size, target) for rows of (source, size).

    The budget (all words by default) is shared by weight. No target exceeds
    `most` times its source; what that leaves over goes to the others, again by
    weight. A source without a weight gets nothing. Each step is one sum
    over the sources and settles at least one more of them.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    w = weights.select(F.col("source").alias("w_source"), "weight")
    rows = written(totals.join(w, F.col("source").eqNullSafe(F.col("w_source")), "left").select("source", "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight")), "source-sizes")
    total = rows.agg(F.sum("source_size")).first()[0] or 0
    budget = total if budget is None else budget
    cap = F.col("source_size") * most
    rate, capped = 0.0, -1
    while True:
        full = cap <= rate * F.col("weight")
        n, taken, weight = rows.agg(F.count_if(full), F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight")))).first()
        if n == capped or not weight:
            break
        rate, capped = max(0, budget - (taken or 0)) / weight, n
    target = F.when(full, cap.cast("double")).otherwise(rate * F.col("weight"))
    return rows.select("source", "source_size", target.alias("target"))


def queued(docs: DataFrame, weights: DataFrame, budget: int | None = None, most: int = MOST) -> DataFrame:
    """Every row with `size` (words), `queue` (of its source), `source_size`, `target` and `finish`, when its first copy is done.

    Copy k of a document (from 0) finishes `k * source_size / target` later. Rows
    without words, or of a source that has no target, never finish (null). The order within a
    source follows a hash of the row, so it is the same every time. Running
    sums are taken in pieces of about the square root of all rows, so no
    source is gathered in one task, however large.
    """
    sizes = written(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("doc_id", "text").alias("turn")), "word-sizes")
    pieces = max(1, int(sizes.count() ** 0.5))
    goal = written(targets(sizes, weights, budget, most).withColumn("queue", F.xxhash64("source", F.col("source").isNull())), "source-targets")
    rows = sizes.withColumns({"queue": F.xxhash64("source", F.col("source").isNull()), "piece": F.pmod("turn", F.lit(pieces))})
    sums = rows.groupBy("queue", "piece").agg(F.sum("size").alias("words"))
    ahead = F.sum("words").over(Window.partitionBy("queue").orderBy("piece")) - F.col("words")
    sums = sums.select("queue", "piece", ahead.alias("ahead"))
    within = F.sum("size").over(Window.partitionBy("queue", "piece").orderBy("turn", "doc_id").rowsBetween(Window.unboundedPreceding, 0))
    place = rows.withColumn("within", within).join(sums, ["queue", "piece"]).join(goal.drop("source"), "queue")
    finish = F.when((F.col("target") > 0) & (F.col("size") > 0), (F.col("ahead") + F.col("within")) / F.col("target"))
    return place.select("doc_id", "source", "queue", "size", "source_size", "target", finish.alias("finish"))


def mixed(queue: DataFrame, most: int = MOST) -> tuple[DataFrame, float]:
    """All copies of queued documents in the order of the mix, and the time at which it ends.

    Returns (doc_id, source, size, copy, finish), sorted over all partitions; the mix is
    what has `finish` up to the end. Only the partition in which
    the budget runs out is summed up row by row.
    """
    sources = queue.groupBy("queue").agg(F.max("target").alias("target"), F.max("size").alias("longest"))
    total, longest = sources.agg(F.sum("target"), F.sum("longest")).first()
    budget = round(total or 0)
    # At any time each source is short of its share by less than a document, so the mix ends soon after all targets are due.
    last = 1 + (longest or 0) / max(1, budget)
    lap = F.try_divide("source_size", "target")
    copies = F.when(F.col("finish").isNotNull(), F.sequence(F.lit(0), F.lit(most - 1)))
    rows = queue.select("doc_id", "source", "size", F.explode(copies).alias("copy"), "finish", lap.alias("lap"))
    rows = rows.select("doc_id", "source", "size", "copy", (F.col("finish") + F.col("copy") * F.col("lap")).alias("finish")).where(F.col("finish") <= last)
    order = ["finish", "source", "doc_id"]
    ordered = written(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id()), "mix")
    words = 0
    for r in ordered.groupBy("part").agg(F.sum("size").alias("n")).orderBy("part").collect():  # a row per partition
        if words + r["n"] > budget:
            upto = F.sum("size").over(Window.orderBy("finish"))
            fits = ordered.where(F.col("part") == r["part"]).select("finish", upto.alias("upto")).where(F.col("upto") + words <= budget)
            before = ordered.where(F.col("part") < r["part"]).agg(F.max("finish")).first()[0]
            return ordered.drop("part"), fits.agg(F.max("finish")).first()[0] or before or 0.0
        words += r["n"]
    return ordered.drop("part"), float("inf")


def taken(queue: DataFrame, end: float, most: int = MOST) -> DataFrame:
    """Adds `taken`: the words that a mix ending at `end` takes of each row, repeats counted."""
    lap = F.try_divide("source_size", "target")
    times = sum(((F.col("finish") + k * lap) <= end).cast("long") for k in range(most))
    return queue.withColumn("taken", F.coalesce(times * F.col("size"), F.lit(0).cast("long")))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of the `documents` table takes of each document, with sources weighing 5, 2, 1 in turn."""
    docs = documents(spark, folder)
    queue = written(queued(docs, repeated_weights(docs)), "queue")
    _, end = mixed(queue)
    return taken(queue, end).select("doc_id", "size", "source_size", "target", "taken")
