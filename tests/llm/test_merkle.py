"""The Merkle manifest against a plain tree built list by list. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
from itertools import groupby
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from tierline.llm import merkle

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, leaf string"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(doc_id, text, lang, source, n_chars):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def plain_tree(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([h(*last[k : k + 2]) for k in range(0, len(last), 2)])
    return levels


def plain_proof(levels, place):
    out = []
    for level in levels[:-1]:
        pair = level[place & ~1 : (place & ~1) + 2]
        out.append((pair, place & 1))
        place >>= 1
    return out


def plain_manifest(rows):
    order = sorted(rows, key=lambda r: (r[2] is not None, (r[2] or "").encode(), r[0] is not None, r[0] or 0, plain_leaf(*r[:5])))
    trees = [list(g) for _, g in groupby(order, key=lambda r: r[2])]
    levels = [plain_tree([plain_leaf(*r[:5]) for r in t]) for t in trees]
    top = plain_tree([l[-1][0] for l in levels])
    for k, (tree, own) in enumerate(zip(trees, levels)):
        for place, (doc_id, text, lang, source, n_chars, _) in enumerate(tree):
            proof = plain_proof(own, place) + plain_proof(top, k)
            changed = doc_id is not None and crc32(str(doc_id).encode()) % 7 == 0 and n_chars is not None
            node = plain_leaf(doc_id, text, lang, source, n_chars + changed if n_chars is not None else None)
            for pair, right in proof:
                node = h(*(node if side == right else other for side, other in enumerate(pair)))
            beside = [other for pair, right in proof for side, other in enumerate(pair) if side != right]
            yield doc_id, own[0][place], own[-1][0], top[-1][0], h(*beside), node, node == top[-1][0]


@pytest.mark.parametrize("levels", [2, 12])
def test_every_proof(spark, monkeypatch, levels):
    """Also with blocks of four leaves, so that trees have several tiers of blocks."""
    monkeypatch.setattr(merkle, "LEVELS", levels)
    rows = [(k * 7 % 101, f"text {k}", lang, None if k % 5 == 0 else "web", None if k % 11 == 0 else k, "x") for lang, n in (("en", 67), ("é", 16), ("zh", 1), (None, 5), ("a", 17)) for k in range(n)]
    rows += [(None, None, "en", "", 3, "x"), (3, "", "en", "a:1", 0, "x"), (3, "", "en", "a:1", 0, "x"), (5, "ünï", "en", "-", 2, "x")]
    df = spark.createDataFrame(rows, SCHEMA).repartition(7).drop("leaf").withColumn("place", F.lit("clashing"))
    touched = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    got = merkle.manifest(df, F.when(touched, merkle.leaf(n_chars=F.col("n_chars") + 1))).collect()
    key = lambda r: tuple(map(str, r))
    assert sorted(map(tuple, got), key=key) == sorted(plain_manifest(rows), key=key)
    assert {r["verified"] for r in got} == {True, False}


def test_an_empty_table(spark):
    assert merkle.manifest(spark.createDataFrame([], SCHEMA).drop("leaf"), F.lit(None).cast("string")).count() == 0


@pytest.mark.parametrize("leaves", [1, 2, 5, 8, 13])
def test_few_nodes_prove_many_leaves(leaves):
    """For every subset of leaves: the fetched nodes suffice, and none can be left out."""
    levels = plain_tree([str(k) for k in range(leaves)])
    for mask in range(1, 1 << leaves):
        places = [k for k in range(leaves) if mask >> k & 1]
        wanted = merkle.missing(np.array(places), leaves)
        known = {(0, k): levels[0][k] for k in places} | {(a, b): levels[a][b] for a, b in wanted}
        nodes = merkle.derived(known, places, leaves)
        for place in places:
            assert merkle.folded(levels[0][place], merkle.siblings(nodes, place, leaves)) == levels[-1][0]
        for node in wanted:
            with pytest.raises(KeyError):
                merkle.derived({k: v for k, v in known.items() if k != node}, places, leaves)
