"""A Merkle tree over all documents, with one proof for many leaves at a time.

Each language has its own tree, whose leaves stand in the order of their ids;
the roots of these trees are the leaves of one more. Neighbours are hashed in
pairs, and a last one without a neighbour on its own, until one is left.

Leaves are proved in blocks of neighbours. A block first works out which nodes it
cannot derive from its own leaves (`missing`), over all of them and without
repeats, fetches these once, and derives what its leaves share. Single proofs
are then read off without further lookups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from .tables import documents, written

#: Levels of a tree within a block; it has at most 2 ** LEVELS leaves.
LEVELS = 12
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

Node = tuple[int, int]  # level (leaves: 0) and place from the left


def digest(*nodes: str) -> str:
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def leaf(**changed: Column) -> Column:
    """SHA-256 (hex) of a row's fields, each as its length in bytes and its value; changed ones replace the row's."""
    parts = []
    for name in FIELDS:
        value = changed.get(name, F.col(name)).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def height(leaves: int) -> int:
    """Levels above the leaves."""
    return max(leaves - 1, 0).bit_length()


#: The same from a column `leaves`.
HEIGHT = "if(leaves > 1, length(bin(leaves - 1)), 0)"


def width(leaves: int, level: int) -> int:
    """Nodes at a level."""
    return -(-leaves >> level) if level else leaves


def missing(places: np.ndarray, leaves: int, upto: int | None = None) -> list[Node]:
    """The fewest nodes that, with the leaves at `places` (in order), give all of their proofs up to a level (the root by default)."""
    out: list[Node] = []
    for level in range(height(leaves) if upto is None else upto):
        beside = places ^ 1
        wanted = beside[(beside < width(leaves, level)) & ~np.isin(beside, places, assume_unique=True)]
        out += [(level, int(k)) for k in wanted]
        places = np.unique(places >> 1)
    return out


def derived(known: dict[Node, str], places: list[int], leaves: int, upto: int | None = None) -> dict[Node, str]:
    """All nodes on the paths of the leaves at `places`, and beside them, from these leaves and the `missing` nodes."""
    nodes = dict(known)
    for level in range(height(leaves) if upto is None else upto):
        parents = sorted({k >> 1 for k in places})
        last = width(leaves, level)
        for p in parents:
            left = nodes[level, 2 * p]
            nodes[level + 1, p] = digest(left, nodes[level, 2 * p + 1]) if 2 * p + 1 < last else digest(left)
        places = parents
    return nodes


def siblings(nodes: dict[Node, str], place: int, leaves: int) -> list[tuple[str | None, bool]]:
    """What stands beside a leaf's path at each level (None: nothing), and whether to its left."""
    return [(nodes.get((level, (place >> level) ^ 1)), bool(place >> level & 1)) for level in range(height(leaves))]


def folded(start: str, proof: list[tuple[str | None, bool]]) -> str:
    """The root that a leaf and its proof lead to."""
    for beside, left in proof:
        start = digest(start) if beside is None else digest(beside, start) if left else digest(start, beside)
    return start


def _placed(rows: DataFrame) -> DataFrame:
    """Adds `tree` (a number for each language), `place` (from 0 in the order of ids) and `leaves` (of the tree).

    The rows are ordered across all tasks. Each numbers its own, after the
    rows of the same tree in the tasks before it.
    """
    trees = rows.groupBy("lang").agg(F.count("*").alias("leaves"))
    trees = written(trees.withColumn("tree", F.row_number().over(Window.orderBy(F.asc_nulls_first("lang"))) - 1), "trees")  # a row per language
    rows = rows.join(F.broadcast(trees.withColumnRenamed("lang", "l")), F.col("lang").eqNullSafe(F.col("l"))).drop("l", "lang")

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, seen = None, 0
        for batch in batches:
            tree = batch.column("tree").to_numpy()
            starts = np.flatnonzero(np.diff(tree, prepend=-1))
            run = np.arange(len(tree)) - np.repeat(starts, np.diff(np.append(starts, len(tree))))
            if len(tree):
                if tree[0] == last:
                    run[: starts[1] if len(starts) > 1 else None] += seen
                last, seen = tree[-1], run[-1] + 1
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(run)], names=[*batch.schema.names, "run"])

    order = ["tree", "doc_id", "leaf", "tampered"]
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id())
    numbered = written(ranged.mapInArrow(number, StructType([*ranged.schema.fields, StructField("run", LongType())])), "numbered-leaves")
    counts = numbered.groupBy("tree", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("tree").orderBy("part")) - F.col("n")
    parts = counts.select("tree", "part", before.alias("before"))  # at most a row per task and per tree
    return numbered.join(F.broadcast(parts), ["tree", "part"]).withColumn("place", F.col("before") + F.col("run")).drop("part", "run", "before")


def _hashed(nodes: DataFrame) -> DataFrame:
    """The nodes LEVELS above the given ones (tree, leaves, level, place, node), and all between.

    A tree that ends earlier ends with its root.
    """

    def run(keys: tuple, table: pa.Table) -> pa.Table:
        place, node = table["place"].to_pylist(), table["node"].to_pylist()
        tree, leaves, base = table["tree"][0].as_py(), table["leaves"][0].as_py(), table["level"][0].as_py()
        upto = min(LEVELS, height(leaves) - base)
        all_nodes = derived({(0, k): n for k, n in zip(place, node)}, place, width(leaves, base), upto)
        rows = [(tree, leaves, base + level, k, n) for (level, k), n in all_nodes.items() if level]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names) if rows else pa.table([pa.array([], t) for t in types], names=names)

    names = ["tree", "leaves", "level", "place", "node"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
    block = F.shiftright("place", LEVELS)
    return nodes.groupBy("tree", block.alias("block")).applyInArrow(run, "tree long, leaves long, level long, place long, node string")


def _upper_nodes(leaves: DataFrame) -> DataFrame:
    """Every node from LEVELS up, and the root of each smaller tree."""
    base = leaves.select(F.col("tree").cast("long"), "leaves", F.lit(0).cast("long").alias("level"), "place", F.col("leaf").alias("node"))
    levels = height(base.agg(F.max("leaves")).first()[0] or 0)
    top = F.least(F.lit(LEVELS), F.expr(HEIGHT))
    found = written(_hashed(base).where(F.col("level") == top).union(base.where("leaves = 1")), "block-roots")
    out = found
    for level in range(LEVELS, levels, LEVELS):
        found = written(_hashed(found.where(F.col("level") == level)), "upper-nodes")
        out = out.union(found)
    return out


def _requests(leaves: DataFrame) -> DataFrame:
    """(tree, block, level, place) of the nodes that each block of leaves has to fetch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (tree, block, level, place)
                for tree, block, n in zip(*(c.to_pylist() for c in batch.columns))
                for level, place in missing(np.arange(block << LEVELS, min(n, (block + 1) << LEVELS)), n)
            ]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 4)], names=["tree", "block", "level", "place"])

    blocks = leaves.select(F.col("tree").cast("long"), F.shiftright("place", LEVELS).alias("block"), "leaves").distinct()
    return blocks.mapInArrow(run, "tree long, block long, level long, place long")


def manifest(docs: DataFrame, tampered: Column) -> DataFrame:
    """Leaf, root and proof of every row, and whether the proof still holds for rows as `tampered` finds them.

    `tampered` is the leaf (see `leaf`) of a row that has changed since, and null
    for the others. Returns doc_id, leaf, subroot (of the row's language), root,
    proof_sha256 (of all nodes beside its path, upwards), folded_root (what
    the changed leaf and the old proof lead to) and verified (that is the root).
    Null ids come first, rows that repeat an id are ordered by their leaf, and
    each has its own. Extra columns of `docs` are ignored. Every task proves a
    block of 4,096 neighbours; only one row per language comes together in one task.
    """
    hashed = written(docs.select("lang", F.col("doc_id").cast("long"), leaf().alias("leaf"), tampered.alias("tampered")), "leaf-hashes")
    leaves = written(_placed(hashed), "leaves")
    nodes = _upper_nodes(leaves)
    roots = nodes.where(F.col("level") == F.expr(HEIGHT)).select("tree", F.col("node").alias("subroot"))
    fetched = _requests(leaves).join(nodes.select("tree", "level", "place", "node"), ["tree", "level", "place"])

    def top(table: pa.Table) -> pa.Table:
        """The tree of all languages: each one's proof in it."""
        table = table.sort_by("tree")
        n, subroots = len(table), table["subroot"].to_pylist()
        all_nodes = derived({(0, k): s for k, s in enumerate(subroots)}, list(range(n)), n)
        proofs = [[{"node": s, "left": left} for s, left in siblings(all_nodes, k, n)] for k in range(n)]
        return pa.table([table["tree"], table["subroot"], pa.array([all_nodes[height(n), 0]] * n), pa.array(proofs, proof_type)], names=["tree", "subroot", "root", "proof"])

    proof_type = pa.list_(pa.struct([("node", pa.string()), ("left", pa.bool_())]))
    trees = written(roots.groupBy().applyInArrow(top, "tree long, subroot string, root string, proof array<struct<node:string, left:boolean>>"), "roots")

    def prove(keys: tuple, rows: pa.Table, beside: pa.Table) -> pa.Table:
        n = rows["leaves"][0].as_py()
        root = rows["root"][0].as_py()
        above = [(s["node"], s["left"]) for s in rows["proof"][0].as_py()]
        places, own, changed = (rows[c].to_pylist() for c in ("place", "leaf", "tampered"))
        known = {(0, k): s for k, s in zip(places, own)} | {(a, b): s for a, b, s in zip(*(beside[c].to_pylist() for c in ("level", "place", "node")))}
        all_nodes = derived(known, places, n)
        proofs, found = [], []
        for place, start, other in zip(places, own, changed):
            proof = siblings(all_nodes, place, n) + above
            proofs.append(digest(*(s for s, _ in proof if s)))
            found.append(folded(other or start, proof))
        columns = [rows["doc_id"], rows["leaf"], rows["subroot"], rows["root"], pa.array(proofs), pa.array(found), pa.array([f == root for f in found])]
        return pa.table(columns, names=names)

    names = ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    schema = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    block = F.shiftright("place", LEVELS)
    blocks = leaves.withColumn("tree", F.col("tree").cast("long")).join(F.broadcast(trees), "tree").groupBy("tree", block.alias("block"))
    return blocks.cogroup(fetched.groupBy("tree", "block")).applyInArrow(prove, schema)


def verified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of the `documents` table, checked after one more character was claimed for a seventh of its rows."""
    touched = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    return manifest(documents(spark, folder), F.when(touched, leaf(n_chars=F.col("n_chars") + 1)))
