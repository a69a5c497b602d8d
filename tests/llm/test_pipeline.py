"""Every stage of the corpus pipeline on small odd tables. All texts and addresses are made up for the tests."""

from __future__ import annotations

import pytest

import corpus_pipeline as cp

ENGLISH = "the quick brown fox jumps over the lazy dog while the children watch from the old garden wall and laugh about it"
GERMAN = "der schnelle braune Fuchs springt über den faulen Hund und die Kinder schauen von der alten Mauer im Garten aus zu"
NEAR = ENGLISH.replace("lazy", "sleepy") + " " + " ".join(f"word{k}" for k in range(40))
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, version string, found string, row int"


def _table(spark, rows):
    return spark.createDataFrame([(k, t, lang, None, len(t or ""), "v", "f", 1) for k, t, lang in rows], SCHEMA).repartition(3)


def _ids(df):
    return sorted((r["doc_id"] for r in df.collect()), key=lambda k: (k is None, k))


def _stage(name):
    return dict(cp.STAGES)[name]


def test_language(spark):
    train = [(k, f"{t} {k}", lang) for k, (t, lang) in enumerate([(ENGLISH, "en"), (GERMAN, "de")] * 20)]
    odd = [(100, None, "en"), (101, "", None), (102, "½ ① 12", "en"), (103, ENGLISH, None), (103, ENGLISH, None), (None, GERMAN, None)]
    out = _stage("language identification")(spark, _table(spark, train + odd), "")
    got = [(r["doc_id"], r["lang"]) for r in out.collect() if r["doc_id"] is None or r["doc_id"] >= 100]
    assert sorted(got, key=str) == [(103, "en"), (103, "en"), (None, "de")]


@pytest.mark.parametrize("name", ["exact deduplication", "near deduplication"])
def test_one_of_each_group_stays(spark, name):
    rows = [(1, ENGLISH, "en"), (2, ENGLISH.upper(), "en"), (2, ENGLISH.upper(), "en"), (3, GERMAN, "de"), (3, GERMAN, "de"), (None, GERMAN, None), (None, None, None), (7, NEAR, "en"), (8, NEAR + " more", "en")]
    out = _stage(name)(spark, _table(spark, rows), "")
    assert out.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    first = 2 if name == "exact deduplication" else 1
    assert _ids(out) == [first, 3, 7, *([8] if name == "exact deduplication" else []), None, None]


def test_personal_data(spark):
    rows = [(1, "write to ann@example.org now", "en"), (1, "write to ann@example.org now", "en"), (None, "from 10.0.0.1", None), (3, None, None), (4, "", "en")]
    out = _stage("personal data")(spark, _table(spark, rows), "")
    got = sorted(((r["doc_id"], r["text"], r["n_chars"]) for r in out.collect()), key=str)
    assert got == [(1, "write to <email> now", 20)] * 2 + [(3, None, None), (4, "", 0), (None, "from <ip>", 9)]


def test_packing(spark):
    out = _stage("packing")(spark, _table(spark, [(1, ENGLISH, "en"), (1, ENGLISH, "en"), (None, None, None)]), "").collect()
    assert sorted((r["doc_id"], r["length"]) for r in out if r["doc_id"]) == [(1, out[0]["doc_tokens"] if out[0]["doc_id"] else out[-1]["doc_tokens"])] * 2
    assert [r["length"] for r in out if r["doc_id"] is None] == [1]


@pytest.mark.parametrize("name", [name for name, _ in cp.STAGES])
def test_an_empty_table(spark, name):
    assert _stage(name)(spark, _table(spark, []), "").count() == 0


def test_identifiers_are_found_through_a_chain_of_patterns(spark):
    """Each new identifier makes the next one's surroundings known, for more steps than any fixed number of rounds."""
    from tierline.llm.private import _known_instances

    steps = 7
    rows = [("p0", f"seed{k}", 1) for k in range(20)]
    rows += [(f"p{k}", f"v{k}-{j}", 0) for k in range(steps) for j in range(2)]
    rows += [(f"p{k + 1}", f"v{k}-{j}", 0) for k in range(steps) for j in range(2)]
    rows += [(f"p{k + 1}", f"seed{j}", 1) for k in range(steps) for j in range(6)]
    rows += [("other", f"stranger{k}", 0) for k in range(5)]
    got = {r["value"] for r in _known_instances(spark.createDataFrame(rows, "pattern string, value string, seed int")).collect()}
    assert got == {f"v{k}-{j}" for k in range(steps) for j in range(2)}
