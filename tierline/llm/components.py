"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import written


def _toward_smallest(links: DataFrame) -> DataFrame:
    """Link each larger neighbour of a node to the smallest node near it."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _among_smaller(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them. Expects a > b."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    rest = links.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return rest.union(least.select("a", F.col("least").alias("b")))


def components(links: DataFrame) -> DataFrame:
    """`key` and `root` of every linked node but the roots; the root is the smallest key that can be reached.

    `links` has the columns a and b; order, repeats and self-links do not
    matter. Two steps alternate until every component is a star around its
    root. Each takes only minima per node, so a node with very many links is
    never gathered in one place.
    """
    state = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    now = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = state(now)
    while before[0]:
        now = written(_among_smaller(_toward_smallest(now).distinct()).distinct(), "links")
        after = state(now)
        if after == before:
            break
        before = after
    return now.select(F.col("a").alias("key"), F.col("b").alias("root"))


def joined(roots: DataFrame | None, links: DataFrame) -> DataFrame:
    """The `components` of all links so far, from those of the earlier ones and new links.

    Only what the new links say about earlier roots is searched, so links
    inside a component cost no more than a lookup.
    """
    if roots is None:
        return components(links)
    of = lambda side: roots.select(F.col("key").alias(side), F.col("root").alias(f"root_{side}"))
    ends = links.join(of("a"), "a", "left").join(of("b"), "b", "left")
    new = components(ends.select(F.coalesce("root_a", "a").alias("a"), F.coalesce("root_b", "b").alias("b")))
    moved = roots.join(new.select(F.col("key").alias("root"), F.col("root").alias("new_root")), "root", "left")
    return written(moved.select("key", F.coalesce("new_root", "root").alias("root")).union(new.select("key", "root")), "components")
