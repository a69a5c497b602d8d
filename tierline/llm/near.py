"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its word shingles. In each of several independent
trees it follows a path chosen by the smallest of its shingles under a new
random order at each step, so similar documents tend to stay together. Nodes
that are still crowded branch further; in small nodes all documents are
compared. Candidates are confirmed on the full sets.

Only components of linked documents are asked for. So each document is first
linked to its best match in one tree. In the other trees, only the best match
between two components is looked up. Then every pair of a node that is still in
different components is compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import joined
from .tables import documents, written
from .words import window_hashes, word_hashes

WIDTH = 5
#: Least similarity in percent: shared shingles per shingle of either document.
PERCENT = 80
#: Independent trees. A pair at the least similarity stays together for three steps in half of them.
TREES = 16
#: Steps to a node, and to its children if it is crowded.
DEPTHS = (3, 6)
#: Distinct documents in a node that branches further.
CROWDED = 64
#: Smallest shingles kept of each document, in as many random orders.
ORDERS = 256
#: Standard deviations that an estimate may fall short of the least similarity.
SLACK = 3.0
#: Documents of one node that a task compares at a time.
BLOCK = 2048
#: Nearest members of a node that the first round looks at.
REACH = 32

SKETCH = "n_shingles long, key long, signature binary, nodes array<struct<near:bigint, far:bigint>>"

_RANDOM = np.random.default_rng(31_337)
_FLIP = _RANDOM.integers(0, 1 << 63, ORDERS, dtype=np.uint64)
_FACTOR = _RANDOM.integers(0, 1 << 63, ORDERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: bytes, width: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of `width` words, in lower case (A-Z); a shorter text is one run."""
    words = word_hashes(text.lower())
    return np.unique(window_hashes(words, min(width, len(words)))) if len(words) else words


def smallest(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of a set in each random order."""
    out = np.full(ORDERS, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(hashes), 128):
        part = hashes[at : at + 128, None] ^ _FLIP
        part *= _FACTOR
        np.minimum(out, part.min(axis=0), out=out)
    return out


def _paths(least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of one document in each tree, at both depths."""
    steps = least[: TREES * DEPTHS[1]].reshape(TREES, DEPTHS[1])
    return _node(steps[:, : DEPTHS[0]]), _node(steps)


def _node(steps: np.ndarray) -> np.ndarray:
    """One number for the steps taken in each tree."""
    total = np.arange(1, len(steps) + 1, dtype=np.uint64)  # the tree
    for column in steps.T:
        total = (total ^ column) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return total.view(np.int64)


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, version (a hash of the text) and the sketch of each row's shingle set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, keys, signatures, nears, fars = [], [], [], [], []
            for t in batch.column(2):
                s = shingles(t.as_buffer().to_pybytes() if t.is_valid else b"", width)
                counts.append(len(s))
                keys.append(int.from_bytes(hashlib.blake2b(s.tobytes(), digest_size=8).digest(), "little", signed=True))
                least = smallest(s)
                signatures.append(least.astype(np.uint8).tobytes())
                near, far = _paths(least)
                nears.append(near)
                fars.append(far)
            flat = [pa.array(np.concatenate(x) if x else np.empty(0, np.int64)) for x in (nears, fars)]
            nodes = pa.ListArray.from_arrays(pa.array(np.arange(len(counts) + 1, dtype=np.int32) * TREES), pa.StructArray.from_arrays(flat, names=["near", "far"]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts, pa.int64()), pa.array(keys, pa.int64()), pa.array(signatures, pa.binary()), nodes],
                names=["doc_id", "version", "n_shingles", "key", "signature", "nodes"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, version long, " + SKETCH)


def _tree_nodes(sets: DataFrame) -> DataFrame:
    """`node`, `tree`, `size` and `key` of the distinct sets in every node that holds more than one."""
    rows = sets.select("key", F.posexplode("nodes").alias("tree", "n")).select("key", "tree", "n.near", "n.far")
    first = rows.groupBy("near").agg(F.count("*").alias("size")).where("size > 1")
    rows = rows.join(first, "near")
    small = rows.where(F.col("size") <= CROWDED).select(F.col("near").alias("node"), "tree", "size", "key")
    crowded = rows.where(F.col("size") > CROWDED).select(F.col("far").alias("node"), "tree", "key")
    second = crowded.groupBy("node").agg(F.count("*").alias("size")).where("size > 1")
    return small.union(crowded.join(second, "node").select("node", "tree", "size", "key"))


def _pairs_within(starts: np.ndarray, ends: np.ndarray, reach: int | None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs inside each run of rows, or of those up to `reach` apart."""
    sizes = ends - starts
    row_end = np.repeat(ends, sizes)
    at = np.arange(len(row_end))
    for apart in range(1, min(int(sizes.max()), (reach or int(sizes.max())) + 1)):
        at = at[at + apart < row_end[at]]
        yield at, at + apart


def _compared(rows: dict[str, np.ndarray], percent: int, reach: int | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions and matches of the pairs in each group that may be similar and lie in different components.

    One of a pair has to be a probe. With a reach, only the best later match of
    each component in a group is returned. Without one, a pair that already met in an earlier
    tree is left to that tree.
    """
    group, component, probe, signature, tree, far = (rows[c] for c in ("group", "component", "probe", "signature", "tree", "far"))
    edges = np.flatnonzero(np.diff(group)) + 1
    starts, ends = np.concatenate([[0], edges]), np.concatenate([edges, [len(group)]])
    least = percent / 100
    cut = ORDERS * (least - SLACK * (least * (1 - least) / ORDERS) ** 0.5)
    found = []
    for a, b in _pairs_within(starts, ends, reach):
        other = (component[a] != component[b]) & (probe[a] | probe[b])
        a, b = a[other], b[other]
        for at in range(0, len(a), 1 << 16):
            x, y = a[at : at + (1 << 16)], b[at : at + (1 << 16)]
            same = (signature[x] == signature[y]).sum(axis=1)
            near = same >= cut
            if not reach:
                x, y, same = x[near], y[near], same[near]
                near = ~((far[x] == far[y]) & (np.arange(TREES) < tree[x, None])).any(axis=1)
            found.append(np.stack([x[near], y[near], same[near]]))
    if not found:
        return (np.empty(0, np.int64),) * 3
    a, b, same = np.concatenate(found, axis=1)
    if reach:
        from_group = np.searchsorted(starts, a, side="right")
        order = np.lexsort((-same, component[a], from_group))
        a, b, same = a[order], b[order], same[order]
        run = np.stack([from_group[order], component[a]])
        first = np.concatenate([[True], (run[:, 1:] != run[:, :-1]).any(axis=0)]) if len(a) else np.empty(0, bool)
        a, b, same = a[first], b[first], same[first]
    return a, b, same


def _by_group(members: DataFrame, compare: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """What `compare` makes of the rows of whole groups, sorted by group and key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
            group = table["group"].to_numpy()
            last = int(np.searchsorted(group, group[-1])) if len(group) else 0  # the last group may go on in the next batch
            rest = table.slice(last)
            if last:
                yield from compare(table.slice(0, last).combine_chunks()).to_batches()
        if rest is not None and len(rest):
            yield from compare(rest.combine_chunks()).to_batches()

    return members.repartition("group").sortWithinPartitions("group", "key").mapInArrow(run, schema)


def _matches(table: pa.Table, percent: int, reach: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """`_compared` for rows of (group, tree, key, component, probe, signature, far)."""
    rows = {c: table[c].to_numpy() for c in ("group", "component", "probe", "tree")}
    rows["signature"] = np.frombuffer(b"".join(table["signature"].to_pylist()), dtype=np.uint8).reshape(-1, ORDERS)
    rows["far"] = table["far"].combine_chunks().flatten().to_numpy().reshape(-1, TREES)
    return _compared(rows, percent, reach)


def _best_matches(members: DataFrame, percent: int) -> DataFrame:
    """Pairs a < b of keys that may be similar: the best match of each component in a group."""

    def compare(table: pa.Table) -> pa.Table:
        a, b, _ = _matches(table, percent, REACH)
        key = table["key"].to_numpy()
        return pa.table({"a": np.minimum(key[a], key[b]), "b": np.maximum(key[a], key[b])})

    return _by_group(members, compare, "a long, b long").distinct()


def _matched(members: DataFrame, percent: int) -> DataFrame:
    """The rows that may be similar to another one of their group."""

    def compare(table: pa.Table) -> pa.Table:
        a, b, _ = _matches(table, percent)
        return table.select(["group", "tree", "key", "component", "probe"]).take(np.union1d(a, b).astype(np.int64))

    return _by_group(members, compare, "group long, tree int, key long, component long, probe boolean")


def _links_within(members: DataFrame, width: int, percent: int) -> DataFrame:
    """Links a, b that join all similar members of each group, found on their full `text` (binary).

    Members that earlier links of the group already join are not compared
    again. So there are fewer links than members, also where very many pairs
    are nearly similar enough.
    """

    def compare(table: pa.Table) -> pa.Table:
        a, b, same = _matches(table, percent)
        key, text, sets = table["key"].to_numpy(), table["text"], _Sets(width)
        root = list(range(len(key)))

        def find(x: int) -> int:
            while root[x] != x:
                root[x] = x = root[root[x]]
            return x

        links = []
        for at in np.lexsort((b, a, -same)):  # the likeliest first
            x, y = int(a[at]), int(b[at])
            if find(x) != find(y) and _alike(sets[text[x].as_py()], sets[text[y].as_py()], percent):
                root[find(x)] = find(y)
                links.append((x, y))
        found = np.array(links, dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": key[found[:, 0]], "b": key[found[:, 1]]})

    return _by_group(members, compare, "a long, b long")


def _alike(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two shingle sets are as similar as asked."""
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


class _Sets(dict):
    """Shingle sets of the texts met last, up to a number of bytes."""

    def __init__(self, width: int, most: int = 32 << 20):
        super().__init__()
        self.width, self.most, self.size = width, most, 0

    def __missing__(self, text: bytes) -> np.ndarray:
        found = shingles(text, self.width)
        self.size += len(text) + found.nbytes
        if self.size > self.most:
            self.clear()
            self.size = len(text) + found.nbytes
        self[text] = found
        return found


def similar(width: int, percent: int) -> Column:
    """Whether the full shingle sets of `text_a` and `text_b` are as similar as asked."""

    @F.arrow_udf("boolean")
    def run(first: pa.Array, second: pa.Array) -> pa.Array:
        sets = _Sets(width)
        out = []
        for a, b in zip(first, second):
            out.append(_alike(sets[a.as_py()], sets[b.as_py()], percent))
        return pa.array(out, pa.bool_())

    return run(F.col("text_a"), F.col("text_b"))


def _confirmed(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose full sets are similar; `texts` has one text (binary) per key."""
    first = texts.select(F.col("key").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("key").alias("b"), F.col("text").alias("text_b"))
    return pairs.select("a", "b").join(first, "a").join(second, "b").where(similar(width, percent)).select("a", "b")


def near_copies(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """The component of similar documents of every row, and whether the row stays.

    A document's set holds its distinct runs of `width` words in lower case
    (A-Z), or all its words as one run if it has fewer. Documents are linked if
    at least `percent` in a hundred of their joint shingles are shared. Returns
    doc_id, n_shingles, component_id (the smallest doc_id that links lead to)
    and kept (doc_id is component_id). Texts that are null or have no word are
    linked with nothing. Repeated rows each get their result, and extra columns
    of `docs` are ignored.
    """
    rows = written(sketches(docs, width), "sketches")
    sets = written(rows.where("n_shingles > 0").dropDuplicates(["key"]), "sets")
    nodes = written(_tree_nodes(sets), "tree-nodes")
    signed = sets.select("key", "signature", F.col("nodes.far").alias("far"))

    # The best matches: of each document in the first tree, then between what is still apart in the others.
    roots = None
    for trees in (F.col("tree") == 0, F.col("tree") > 0):
        left = _apart(nodes.where(trees), roots)
        block = F.pmod(F.xxhash64("key", "node"), F.ceil(F.col("size") / BLOCK))
        members = left.select(F.xxhash64("node", block).alias("group"), "tree", "key", "component", F.lit(True).alias("probe"))
        best = written(_best_matches(members.join(signed, "key"), percent), "best-matches")
        used = best.select(F.explode(F.array("a", "b")).alias("key")).distinct()
        roots = joined(roots, written(_confirmed(best, _texts(docs, sets, used), width, percent), "confirmed"))

    # All pairs of a node that are still in different components.
    left = written(_apart(nodes, roots), "unlinked")
    blocks = F.ceil(F.col("size") / BLOCK)
    # Rows outside a node's main component meet all of its blocks; the others stay in their own.
    spread = F.when(F.col("probe"), F.sequence(F.lit(0).cast("long"), blocks - 1)).otherwise(F.array(F.pmod(F.xxhash64("key", "node"), blocks)))
    members = left.select("node", "tree", F.explode(spread).alias("block"), "key", "component", "probe")
    members = members.select(F.xxhash64("node", "block").alias("group"), "tree", "key", "component", "probe")
    rest = written(_matched(members.join(signed, "key"), percent), "other-matches")
    if not rest.isEmpty():
        texts = _texts(docs, sets, rest.select("key").distinct())
        roots = joined(roots, written(_links_within(rest.join(signed, "key").join(texts, "key"), width, percent), "confirmed"))

    return _labelled(rows.select("doc_id", "n_shingles", "key"), roots)


def _apart(nodes: DataFrame, roots: DataFrame | None) -> DataFrame:
    """The rows of nodes that hold several components, with their `component` and whether it is not the node's main one (`probe`)."""
    if roots is None:
        return nodes.withColumn("component", F.col("key"))
    labelled = nodes.join(roots, "key", "left").select("node", "tree", "size", "key", F.coalesce("root", "key").alias("component"))
    parts = labelled.groupBy("node", "component").agg(F.count("*").alias("n"))
    mixed = parts.groupBy("node").agg(F.max(F.struct("n", "component")).alias("main"), F.count("*").alias("parts")).where("parts > 1")
    return labelled.join(mixed.select("node", F.col("main.component").alias("main")), "node").withColumn("probe", F.col("component") != F.col("main")).drop("main")


def _texts(docs: DataFrame, sets: DataFrame, used: DataFrame) -> DataFrame:
    """One text (binary) for each key in `used`."""
    wanted = sets.join(used, "key", "left_semi").select("doc_id", "version", "key")
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), F.col("text").cast("binary").alias("text"))
    return rows.join(wanted, ["doc_id", "version"]).select("key", "text")


def _labelled(rows: DataFrame, roots: DataFrame) -> DataFrame:
    linked = rows.where("n_shingles > 0").join(roots, "key", "left").select("doc_id", "n_shingles", F.coalesce("root", "key").alias("root"))
    least = linked.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    alone = rows.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    out = linked.join(least, "root").select("doc_id", "n_shingles", "component_id").union(alone)
    return out.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of the `documents` table that share four in five of their four-word shingles."""
    return near_copies(documents(spark, folder), width=4)
