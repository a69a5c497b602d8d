"""Mixing sources against a plain version of the same queues. All rows are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from tierline.llm import mixing

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_targets(sizes, weights, budget, most=3):
    """Share by weight, settle every source that is full, and share the rest again."""
    out, open_sources = {}, set(sizes)
    while open_sources:
        left = budget - sum(out.values())
        share = {s: left * weights[s] / sum(weights[x] for x in open_sources) for s in open_sources}
        full = {s for s in open_sources if share[s] >= most * sizes[s]}
        if not full:
            return out | share
        out |= {s: most * sizes[s] for s in full}
        open_sources -= full
    return out


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(4)
    sizes = {"b": 900, "a": 300, "Z": 40, "é": 8, None: 60, "": 3}
    texts = [(s, " \t".join(["wörd x"] * draw.choice([1, 3, 40, 90]))) for s, n in sizes.items() for _ in range(n)]
    texts += [("a", None), ("a", ""), ("a", " \n"), ("quiet", None), ("b", "x\x0by\x1fz " * 900)]
    draw.shuffle(texts)
    return [(k, t, s, 7) for k, (s, t) in enumerate(texts)]


def test_sources_come_near_their_targets(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, size int").repartition(9)
    queue = mixing.queued(df, mixing.repeated_weights(df)).cache()
    mix, end = mixing.mixed(queue)
    got = {r["doc_id"]: r for r in mixing.taken(queue, end).collect()}
    size = {k: len(WORD.findall(t or "")) for k, t, _, _ in rows}
    assert {k: r["size"] for k, r in got.items()} == size

    by_source = defaultdict(list)
    for k, _, s, _ in rows:
        by_source[s].append(k)
    names = sorted(by_source, key=lambda s: (s is None, s or ""))
    totals = {s: sum(size[k] for k in ks) for s, ks in by_source.items()}
    want = plain_targets(totals, {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}, sum(totals.values()))
    assert any(want[s] == 3 * totals[s] for s in want if totals[s]) and any(want[s] < totals[s] for s in want)
    for s, ks in by_source.items():
        assert {got[k]["source_size"] for k in ks} == {totals[s]}
        assert [got[k]["target"] for k in ks] == pytest.approx([want[s]] * len(ks))
        assert abs(sum(got[k]["taken"] for k in ks) - want[s]) <= max(size[k] for k in ks)
    assert all(r["taken"] in (0, r["size"], 2 * r["size"], 3 * r["size"]) for r in got.values())
    total = sum(size.values())
    assert total - max(size.values()) <= sum(r["taken"] for r in got.values()) <= total

    # The sorted mix holds exactly these copies, and its start is mixed like the whole.
    order = [r for r in mix.collect() if r["finish"] <= end]
    copies = defaultdict(int)
    for r in order:
        copies[r["doc_id"]] += r["size"]
    assert {k: r["taken"] for k, r in got.items() if r["taken"]} == copies
    assert [r["finish"] for r in order] == sorted(r["finish"] for r in order)
    half = defaultdict(int)
    for r in order:
        if r["finish"] <= end / 2:
            half[r["source"]] += r["size"]
    assert all(abs(half[s] - want[s] / 2) <= 2 * max(size[k] for k in ks) for s, ks in by_source.items())

    again = mixing.queued(df.repartition(2), mixing.repeated_weights(df))
    assert {r["doc_id"]: r["finish"] for r in again.collect()} == {k: r["finish"] for k, r in got.items()}


@pytest.mark.parametrize("texts", [[], [None, ""], ["one two three"]])
def test_small_tables(spark, texts):
    df = spark.createDataFrame([(k, t, "a") for k, t in enumerate(texts)], "doc_id long, text string, source string")
    queue = mixing.queued(df, mixing.repeated_weights(df))
    rows = mixing.taken(queue, mixing.mixed(queue)[1]).collect()
    assert [(r["taken"], r["target"]) for r in rows] == [(r["size"], r["source_size"]) for r in rows]
    assert len(rows) == len(texts)
