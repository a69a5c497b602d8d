"""Operators on single texts, against plain Python, public tokenizers and round trips. All texts are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from tierline.llm import attention, bpe, langid, packing, private, quality, scoring

WORD = re.compile("[^\x20\x09-\x0d]+")
FOLDER = os.environ["TOKENIZER_DIR"]
PARTS = ["a", "The ", "b.c", "@", "x-1", ".", "25", "255", "256", "0001", "4111111111111111", "4111 1111 1111 1111", " ", "  ", "+1 (555) 010-2030", "é", "🙂", "\n", "a@b.c", "1.2.3.4", ".5.6.7.8", "don't", "\r\n", "　", "日本", "<|endoftext|>", "%#"]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(5)
    out: dict[int, str | None] = {k: "".join(rng.choice(PARTS) for _ in range(rng.randint(0, 40))) for k in range(300)}
    return out | {300: None, 301: "", 302: "word " * 30_000, 303: "x" * 50_000, 304: out[7]}


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts beside extra columns whose names the operators use themselves, and one repeated row."""
    rows = [(k, t, "z", k) for k, t in texts.items()]
    return spark.createDataFrame([*rows, rows[3]], "doc_id long, text string, version string, size long")


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("false")


def test_byte_bpe_equals_the_public_library(docs, none, texts):
    path = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    library = tiktoken.Encoding("test", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    got = bpe.encoded_documents(docs, path).collect()
    assert len(got) == len(texts) + 1
    for r in got:
        text = texts[r.doc_id] or ""
        ids = np.array(library.encode_ordinary(text), dtype="<u4").tobytes()
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(text.encode()).hexdigest())
    assert bpe.encoded_documents(none, path).count() == 0


def test_packed_pieces_hold_every_id_once(docs, none, texts):
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    rows = packing.packed_documents(docs.distinct(), path).toPandas()
    for doc_id, pieces in rows.sort_values("start").groupby("doc_id"):
        ids = np.array([*library.encode(texts[doc_id] or "", add_special_tokens=False).ids, 1], dtype="<u4")
        assert list(pieces.start) == [0, *np.cumsum(pieces.length)[:-1]] and pieces.length.sum() == len(ids)
        assert [zlib.crc32(ids[a : a + n].tobytes()) for a, n in zip(pieces.start, pieces.length)] == list(pieces.ids_crc32)
    rows = rows.sort_values(["sequence_id", "offset"])
    assert set(rows.doc_id) == set(texts)
    assert (rows.groupby("sequence_id").length.cumsum() - rows.length == rows.offset).all()
    assert rows.groupby("sequence_id").length.sum().max() <= 2048
    assert packing.packed_documents(none, path).count() == 0


@pytest.mark.parametrize("text", ["Hello, WORLD. aBc", "Kelvin \u212a K", "İstanbul क़लम É. e\u0301", "it's 's DON'T", "a\0b \0 c", "a\tb\r\nc", "supercalifragilistic" * 30])
def test_word_ids_equal_the_library(text):
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    ids = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert packing.word_tokenizer(path).encode(text) == np.array(ids, dtype="<u4").tobytes()


def test_plain_latin_words_need_only_their_merges(monkeypatch):
    text = "Über ÉCOLE, (naïve) señor!! x### ... #!ß &&& plain"
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    ids = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    words = packing.WordTokenizer(path)
    monkeypatch.setattr(words, "tokenizer", None)
    assert words.encode(text) == np.array(ids, dtype="<u4").tobytes()


def test_differencing_balances_and_keeps_capacity():
    sizes = np.random.default_rng(2).integers(1, 512, 400)
    place = packing.shared_out(sizes)
    sums = np.bincount(place, weights=sizes)
    assert sums.max() <= 2048 and sums.sum() / 2048 / len(sums) > 0.97
    assert list(packing.shared_out(np.array([], int))) == []


def test_text_statistics_by_hand(docs, texts):
    for r in quality.text_statistics(docs).collect():
        text = texts[r.doc_id] or ""
        words = WORD.findall(text)
        places: dict[tuple, list[int]] = {}
        for i in range(len(words) - 7):
            places.setdefault(tuple(words[i : i + 8]), []).append(i)
        repeated = {j for at in places.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))


def test_rules_find_a_planted_conjunction():
    rng = np.random.default_rng(1)
    x = {"a": rng.random(3000), "b": rng.random(3000), "c": rng.random(3000)}
    bad = (x["a"] > 0.7) & (x["b"] <= 0.4)
    rules = quality.learn_rules(x, bad)
    found = np.logical_or.reduce([r.holds(x) for r in rules])
    assert (found == bad).mean() > 0.98
    assert quality.learn_rules(x, np.zeros(3000, bool)) == []


def test_languages_of_held_out_texts(spark, sf001, docs, none):
    table = spark.read.parquet(f"{sf001}/documents.parquet")
    got = langid.languages(table).join(table.select("doc_id", "lang"), "doc_id").where("held_out").toPandas()
    assert (got.lang == got.lang_pred).mean() > 0.95
    plain = docs.selectExpr("*", "cast(null as string) lang")
    assert {r.lang_pred for r in langid.languages(plain).collect()} == {"und"}
    assert langid.languages(none.selectExpr("*", "'en' lang")).count() == 0


def test_every_language_keeps_its_sample(spark):
    rows = [(k, f"word{chr(97 + k % 26)} text", f"l{k:03}") for k in range(230)] + [(900, "same text", "l000")] * 300
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert len(langid.fit_dictionaries(labelled, max_texts=1)) == 230
    assert langid.fit_dictionaries(labelled, max_texts=2)["l000"] == b"worda text same text"


def _spans(text: str) -> list[tuple[int, int, int, str]]:
    patterns = (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
        ("card", r"[0-9]([\x20-]?[0-9])+"),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]"),
    )
    out = []
    for k, (kind, pattern) in enumerate(patterns):
        for m in re.finditer(pattern, text):
            digits = [int(d) for d in re.sub("[^0-9]", "", m[0])]
            check = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits)))
            fits = {"email": True, "card": 12 <= len(digits) <= 19 and check % 10 == 0, "phone": 9 <= len(digits) <= 15}
            if fits[kind] if kind != "ip" else all(int(p) <= 255 for p in m[0].split(".")):
                out.append((m.start(), k, m.end(), kind))
    return sorted(out)


def test_personal_data_by_form(docs, none, texts):
    got = private.personal_data(docs).collect()
    assert len(got) == len(texts) + 1
    for r in got:
        if r.doc_id != 303:  # slow in plain Python
            spans = _spans(texts[r.doc_id] or "")
            assert r.base_sha256 == hashlib.sha256(",".join(f"{kind}:{a}:{b}" for a, _, b, kind in spans).encode()).hexdigest()
            assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[3] == k for s in spans) for k in private.KINDS]
    assert private.personal_data(none).count() == 0


def test_identifiers_are_learned_from_their_context(spark):
    known = [f"write to user{i}@mail.example today" for i in range(30)]
    new = ["write to member-77120 today", "we sold 77120-items in member-99999 stores"]
    docs = spark.createDataFrame(list(enumerate(known + new)), "doc_id long, text string")
    masked = {r.doc_id: r.text for r in private.masked(docs).collect()}
    assert masked[0] == "write to <email> today"
    assert masked[30] == "write to <id> today"
    assert masked[31] == new[1]


def test_scores_against_counts_and_a_better_model(spark, docs, none, texts):
    path = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
    got = scoring.score_documents(docs.distinct(), path).toPandas()
    held = lambda k: zlib.crc32(str(k).encode()) % 7 == 2
    tokens = {k: [*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for k, t in texts.items()}
    count: dict = {}
    for k, words in tokens.items():
        for w in () if held(k) else words:
            count[w] = count.get(w, 0) + 1
    total = sum(count.values())
    for r in got.itertuples():
        words = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens, r.held_out) == (len(words), sum(w in count for w in words), total, held(r.doc_id))
        assert r.base_score == pytest.approx(sum(np.log10((count.get(w, 0) + 1) / (total + len(count) + 1)) for w in words))
    assert np.isfinite(got.score).all() and (got.score < 0).all()
    assert scoring.score_documents(none, path).count() == 0


def test_the_model_learns_from_whole_texts(spark):
    path = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
    subwords = scoring.Subwords(path)
    text = "early " * 2000 + "plain " * 2000 + "later " * 2000
    docs = spark.createDataFrame([(k, text) for k in range(12)], "doc_id long, text string")
    model = scoring.fit(docs, path)
    early, later, absent = (model.subwords[subwords.ids(w)[0]].max() for w in (b"early", b"later", b"zebra"))
    assert min(early, later) > 0.1 > absent
    counts = scoring.summed(docs, path, model)[:, : attention.MIXTURE].sum(axis=1)
    assert [round(counts[i]) for i in (subwords.ids(b"early")[0], subwords.ids(b"later")[0], subwords.end)] == [24000, 24000, 12]
