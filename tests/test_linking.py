"""Groups of linked customers against a plain search, and their joint exposure on a few entries."""

from __future__ import annotations

import random

from tierline.operators import customers as cu
from tierline.operators import linking as li
from tierline.operators import receivables as rc
from tierline.plans.outputs import write_table
from tierline.sources.erp import conform_parties, conform_receivables

from .builders import epoch, parties_df, receivable, receivables_df


def grouped(links):
    near = {}
    for a, b in links:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    rows, seen = set(), set()
    for start in near:
        if start in seen:
            continue
        group, todo = {start}, [start]
        while todo:
            new = near[todo.pop()] - group
            group |= new
            todo.extend(new)
        seen |= group
        rows |= {(c, min(group), len(group)) for c in group}
    return rows


def groups_of(spark, links):
    rows = li.linked_groups(spark.createDataFrame(links, "a string, b string"), lambda df: write_table(df, "links")).collect()
    assert len(rows) == len(set(rows))
    return {tuple(r) for r in rows}


def test_chains_hubs_and_loose_pairs(spark):
    draw = random.Random(3)
    links = [(f"c{i:03}", f"c{i + 1:03}") for i in range(200)]  # a chain in order
    links += [("hub", f"h{i}") for i in range(100)] + [("x", "x"), ("y", "z"), ("z", "y"), ("y", "z")]
    links += [(f"r{draw.randrange(150)}", f"r{draw.randrange(150)}") for _ in range(90)]
    assert groups_of(spark, links) == grouped(links)


def test_no_links(spark):
    assert groups_of(spark, []) == set() == groups_of(spark, [("a", "a")])


def test_a_shared_entry_counts_once(spark):
    late, ahead = epoch(2025, 6, 2), epoch(2025, 7, 10)
    ledger = [
        receivable("1", None, late, net="100.00", keys=("A", "B", "A", None, "")),
        receivable("2", None, ahead, net="40.00", keys=(None, "C", None, None, "B")),
        receivable("3", "C", ahead, net="7.50"),
        receivable("4", "A", late, net="5.00", paid_amount=0.0),  # paid
        receivable("5", None, late, net="9.00", method="PIX", keys=("D", "E", None, None, None)),  # links, but does not count
        receivable("6", "F", late, net="1.00"),  # in no group
    ]
    parties = [("p1", "A", "a", 0, 1000.0, None), ("p2", "A", "a too", 0, 9.0, None), ("p3", "B", "b", 0, None, None), ("p4", "D", "d", 0, 10.0, None)]
    receivables = conform_receivables(receivables_df(spark, ledger))
    groups = li.linked_groups(rc.code_links(receivables), lambda df: write_table(df, "links"))
    rows = rc.group_exposure(groups, cu.choose_party(conform_parties(parties_df(spark, parties))), receivables).collect()
    assert {(r[0], r[1], r[2], *map(float, r[3:])) for r in rows} == {
        *((c, "A", 3, 1000.0, 147.5, 100.0) for c in "ABC"),
        *((c, "D", 2, 10.0, 0.0, 0.0) for c in "DE"),
    }
