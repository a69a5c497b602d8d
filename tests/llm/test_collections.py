"""Operators on whole tables, against brute force. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from tierline.llm import exact, near, passages, sharding

WORD = re.compile("[^\x20\x09-\x0d]+")


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Groups of exact copies and of copies with a few new words, short texts, and odd ones."""
    rng = random.Random(9)
    words = [f"w{i}" for i in range(400)]
    out: list[str | None] = [None, "", " \n", "one", "One", "one two three", "one two three four five"]
    for _ in range(25):
        base = [rng.choice(words) for _ in range(rng.randint(30, 120))]
        out.append(" ".join(base))
        for _ in range(rng.choice([0, 0, 1, 3, 12])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 2, 3, 4])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            out.append(" ".join(copy).upper() if rng.random() < 0.2 else " ".join(copy))
    return dict(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, "z", 1) for k, t in texts.items()]
    return spark.createDataFrame([*rows, rows[5]], "doc_id long, text string, version string, key long")


def _lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("width", [4, 5])
def test_near_copies_equal_all_pairs(docs, texts, width):
    sets = {}
    for k, t in texts.items():
        w = WORD.findall(_lower(t))
        sets[k] = {tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()
    root = {k: k for k in texts}

    def find(k):
        return k if root[k] == k else find(root[k])

    for a in texts:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    got = near.near_copies(docs, width).collect()
    assert len(got) == len(texts) + 1
    for r in got:
        assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), find(r.doc_id), find(r.doc_id) == r.doc_id)
    assert near.near_copies(docs.where("false"), width).count() == 0


def test_documents_just_below_the_limit_are_not_paired_up(spark, monkeypatch):
    rng = random.Random(4)
    base = [f"w{i}" for i in range(300)]
    texts, sets = [], []
    while len(texts) < 100:  # copies of one text with four new words each, all a little too different from each other
        copy = list(base)
        for at in rng.sample(range(5, 295), 4):
            copy[at] = f"n{len(texts)}-{at}"
        own = {tuple(copy[i : i + 5]) for i in range(296)}
        if all(100 * len(own & s) < 80 * len(own | s) for s in sets):
            texts.append(" ".join(copy))
            sets.append(own)
    texts.append(texts[0].replace("w0 ", "first "))
    counts, write = [], near.written

    def counted(df, name):
        out = write(df, name)
        counts.append(out.count())
        return out

    monkeypatch.setattr(near, "written", counted)
    got = near.near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {k: k for k in range(100)} | {100: 0}
    assert max(counts) <= near.TREES * len(texts)


def test_exact_copies_equal_grouping(docs, texts, monkeypatch):
    monkeypatch.setattr(exact, "COMPARED", 16)
    groups: dict[str, list[int]] = {}
    for k in [*texts, 5]:
        groups.setdefault(_lower(texts[k]), []).append(k)
    for r in exact.copies(docs).collect():
        group = groups[_lower(texts[r.doc_id])]
        assert (r.keep_id, r.group_size, r.kept) == (max(group), len(group), r.doc_id == max(group))
    assert exact.copies(docs.where("false")).count() == 0


def test_fingerprints_combine():
    text = bytes(random.Random(1).randrange(256) for _ in range(3 * exact.CHUNK // 2))
    whole = exact.combined(exact.chunk_hashes(text[:1000]), exact.chunk_hashes(text[1000:9000]), 8000)
    assert whole == exact.chunk_hashes(text[:9000])
    assert exact.fingerprint(text) != exact.fingerprint(text[:-1])


def test_shards_hold_whole_groups_and_are_even(docs, texts):
    got = sharding.balanced_shards(docs, 4).toPandas()
    assert len(got) == len(texts) + 1
    assert got.groupby("key").shard.nunique().max() == 1
    for _, shard in got.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    largest = got.groupby("key")["size"].sum().max()
    assert got.groupby("shard")["size"].sum().max() <= got["size"].sum() / 4 + largest
    assert sharding.balanced_shards(docs.where("false"), 4).count() == 0


def test_smallest_capacity_is_the_least(spark):
    rng = random.Random(3)
    sizes = [rng.randint(1, 50) for _ in range(300)]
    ends = [sum(sizes[: i + 1]) for i in range(len(sizes))]

    def shards_needed(capacity):
        n, room = 1, capacity
        for s in sizes:
            if s > room:
                n, room = n + 1, capacity
            room -= s
        return n

    least = next(c for c in range(max(sizes), sum(sizes) + 1) if shards_needed(c) <= 7)
    frame = spark.createDataFrame([(e,) for e in ends], "total long")
    assert sharding.smallest_capacity(frame, max(sizes), ends[-1], 7, points=40)[0] == least


def test_repeated_passages_go_and_offsets_fit(spark):
    passage = "This passage of many words was written once and then copied into several texts. " * 2
    texts = {0: None, 1: "", 2: f"First text.\n{passage}\nIts end.", 3: f"Second one. {passage.upper()} Other end.", 4: "A short phrase. It ends.", 5: "A short phrase. It goes on.", 6: "é🙂 start. " + passage + "x"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("hash", F.lit(1))
    got = {r.doc_id: r for r in passages.without_repeats(docs).collect()}
    assert {k: got[k].text for k in (0, 1, 4, 5)} == {k: texts[k] for k in (0, 1, 4, 5)}
    assert got[3].text == "Second one. Other end." and got[6].text == "é🙂 start. x"
    assert got[2].text == texts[2]  # its second sentence repeats the first, but is too short alone
    for k, r in got.items():
        kept, at = "", 0
        for s in r.removed:
            assert s.first_doc_id == 2
            kept, at = kept + texts[k][at : s.start], s.end
        assert k == 0 or kept + texts[k][at:] == r.text
    assert passages.without_repeats(docs.where("false")).count() == 0


def test_repeated_paragraphs_go_whatever_their_length(spark):
    texts = {
        1: "Menu\nYes. No.\n\nOne text.",
        2: "menu \n Yes.  No.\n \n Another text.\nMenu\nIts end.",  # the second "Menu" stands among lines of its own
        3: "Third. Yes. Menu",
        4: "Menu\n\nOne text.\n\nMenu\r\n\r\nOne\ntext.",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.text, r.n_removed) for r in passages.without_repeats(docs).collect()}
    assert got == {1: (texts[1], 0), 2: ("Another text.\nMenu\nIts end.", 1), 3: (texts[3], 0), 4: ("Menu\n\nOne\ntext.", 1)}


def _without_repeats(texts: dict[int, str | None], min_words: int) -> dict[int, str | None]:
    """Repeated paragraphs and long runs of repeated units taken out in plain Python."""
    seen, out = set(), dict(texts)

    def again(*what) -> bool:
        return what in seen or bool(seen.add(what))

    for k, text in sorted(texts.items()):
        starts, words, paragraphs, end = [], [], [], 0
        for m in WORD.finditer(text or ""):
            breaks = text.count("\n", end, m.start()) if starts else 2
            if breaks > 1:
                paragraphs.append([])
            if breaks or words[-1][-1][-1] in ".!?":
                paragraphs[-1].append(len(starts))
                starts.append(m.start())
                words.append([])
            words[-1].append(_lower(m[0]))
            end = m.end()
        repeated = {n for n, w in enumerate(words) if again("unit", *w)}
        whole = {n for p in paragraphs if again("paragraph", *(tuple(words[n]) for n in p)) for n in p}
        run, gone = [], set(whole)
        for n in range(len(starts) + 1):
            if n in repeated | whole:
                run.append(n)
            else:
                gone |= set(run) if sum(len(words[i]) for i in run) >= min_words else set()
                run = []
        if starts:
            ends = [*starts[1:], len(text)]
            out[k] = text[: starts[0]] + "".join(text[a:b] for n, (a, b) in enumerate(zip(starts, ends)) if n not in gone)
    return out


def test_repeats_equal_plain_python(spark):
    rng = random.Random(4)
    sentences = [" ".join(rng.choice(["red", "Blue", "é", "x1", "sea"]) + str(rng.randrange(9)) for _ in range(rng.randint(1, 9))) + rng.choice([".", "!", ""]) for _ in range(60)]
    texts: dict[int, str | None] = {k: "".join(rng.choice(sentences) + rng.choice([" ", "\n", "\n\n"]) for _ in range(rng.randint(0, 12))) for k in range(120)}
    texts |= {200: None, 201: " \n", 202: "long text. " * 4_000, 203: "one two\n" * 2_000 + "x" * 300_000}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.text for r in passages.without_repeats(docs).collect()}
    assert got == _without_repeats(texts, passages.MIN_WORDS)
