"""Alignment of two tokenizers against a plain version that lists every link. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tierline.llm.alignment import Tokenizers, align
from tierline.llm.minimal_hash import MinimalHash

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = Tokenizers(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), os.path.join(FOLDER, "piece_bpe_32k.model"))


def _byte_characters() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others as characters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class Plain:
    def __init__(self):
        self.a = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=FILES.pieces)
        self.bytes = _byte_characters()

    def tokens(self, text):
        a = [(i, bytes(self.bytes[c] for c in self.a.id_to_token(i))) for i in self.a.encode(" " + text, add_special_tokens=False).ids]
        b = []
        for i in self.b.encode(text):
            piece = self.b.id_to_piece(i)
            b.append((i, bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()))
        whole = (" " + text).encode()
        same = all(b"".join(t for _, t in side) == whole for side in (a, b))
        return (a, b) if text and same else ([], [])

    def groups(self, text):
        a, b = self.tokens(text)
        ends = [np.cumsum([len(t) for _, t in side]).tolist() for side in (a, b)]
        out, start = [], 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            out.append(tuple([i for (i, _), e in zip(side, es) if start < e <= end] for side, es in zip((a, b), ends)))
            start = end
        return out

    def rows(self, texts):
        groups = [self.groups(t or "") for t in texts]
        links = [[(x, y) for a, b in g for x in a for y in b] for g in groups]
        count = Counter(p for l in links for p in set(l))
        best = {}
        for (x, _), n in count.items():
            best[x] = max(best.get(x, 0), n)
        for k, (g, l) in enumerate(zip(groups, links)):
            spelled = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
            yield (
                k, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(l), sum(count[p] == best[p[0]] for p in l),
                sum(count[p] for p in l), hashlib.sha256(spelled.encode()).hexdigest() if spelled else "",
            )


COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


@pytest.mark.parametrize("most", [4_000_000, 300])
def test_every_link_is_counted(spark, most):
    """Also with far more pairs than are held at a time."""
    draw = random.Random(3)
    words = "the and naïve résumé 数据 данные tokenization aaaaaaaaaaaa 12345678 <|endoftext|> <s> don't ▁   é \U0001f600 x\n\ty  ".split(" ") + [""]
    texts = [" ".join(draw.choices(words, k=draw.randint(0, 25))) for _ in range(150)]
    texts += [None, "", " ", "  two  spaces ", "same text", "same text", "▁", "".join(chr(draw.randint(0x4E00, 0x9FFF)) for _ in range(800)), "-=" * 3000, "word " * 5000]
    df = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, a int").repartition(5)
    got = sorted(tuple(r[c] for c in COLUMNS) for r in align(df, FILES, most).collect())
    assert got == list(Plain().rows(texts))


def test_an_empty_table(spark):
    assert align(spark.createDataFrame([], "doc_id long, text string"), FILES).count() == 0


@pytest.mark.parametrize("n", [0, 1, 2, 100_000])
def test_every_key_has_its_own_number(n):
    keys = np.unique(np.random.default_rng(n).integers(0, 1 << 40, n))
    place = MinimalHash(keys)
    assert sorted(place.numbers(keys)) == list(range(len(keys)))
    assert (place.numbers(keys + (1 << 41)) < len(keys)).all()
