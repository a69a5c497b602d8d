"""Byte-level BPE in linear time, from longest matches and backtracking.

An Aho-Corasick automaton over the vocabulary, with bytes mapped to Latin-1
characters, finds the tokens that start at each byte. The encoder takes the
longest, checks that it can stand beside the token before it, and steps back
to shorter ones where it cannot. The check is a small merge of two tokens and
is remembered, so the result is the one that merging by rank gives.
"""

from __future__ import annotations

import base64
import hashlib
import os

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .caches import Memory
from .tables import documents

#: How a text is split before merging; no token crosses these borders.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE = r"\t-\r \u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

ENCODED = StructType().add("n_tokens", "long").add("ids_sha256", "string").add("decoded_sha256", "string")


class Encoder:
    """Encoder and decoder for one rank file (lines of a token in base64 and its rank)."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            pairs = [line.split() for line in lines if line.strip()]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.automaton = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self.automaton.add_word(token.decode("latin-1"), (len(token), rank))
        self.automaton.make_automaton()
        self.compatible: dict[tuple[int, int], bool] = {}
        self.split = regex.compile(SPLIT)
        self.runs = regex.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
        self.ends_in_space = regex.compile(f"[{SPACE}]\\Z")
        self.words = Memory(self._word)
        self.chunks = Memory(self._chunk, 50_000)

    def merged(self, piece: bytes) -> list[int]:
        """Ids of a short piece by merging the neighbours of lowest rank until none merge."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, len(self.ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def can_follow(self, first: int, second: int) -> bool:
        """Whether two tokens stay as they are when their joined bytes are encoded."""
        pair = first, second
        known = self.compatible.get(pair)
        if known is None:
            if len(self.compatible) > 1_000_000:
                self.compatible.clear()
            known = self.compatible[pair] = self.merged(self.tokens[first] + self.tokens[second]) == [first, second]
        return known

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one piece of the split."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        starting: list[list[tuple[int, int]]] = [[] for _ in piece]  # tokens at each byte, shortest first
        for last, (length, rank) in self.automaton.iter(piece.decode("latin-1")):
            starting[last - length + 1].append((length, rank))
        usable = [True] * (len(piece) + 1)  # whether the rest can be encoded from there
        ids: list[int] = []
        path: list[tuple[int, int]] = []  # start of each token taken, and which of those starting there it is
        at, choice = 0, len(starting[0]) - 1
        while at < len(piece):
            while choice >= 0:
                length, rank = starting[at][choice]
                if usable[at + length] and (not ids or self.can_follow(ids[-1], rank)):
                    break
                choice -= 1
            if choice >= 0:
                ids.append(rank)
                path.append((at, choice))
                at += length
                choice = len(starting[at]) - 1 if at < len(piece) else 0
            else:
                usable[at] = False
                ids.pop()
                at, choice = path.pop()
        return ids

    def _chunk(self, chunk: str) -> bytes:
        ids = [i for piece in self.split.findall(chunk) for i in self.encode_piece(piece.encode())]
        return np.array(ids, dtype="<u4").tobytes()

    def _word(self, word: str) -> bytes:
        if not word or self.ends_in_space.search(word):
            raise LookupError(word)  # white space that may belong to the next word's
        return self._chunk(" " + word)

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit numbers.

        The split never crosses from a character into white space, so words are
        encoded once and remembered with the space before them. Texts with
        longer white space are cut at the start of each run of it.
        """
        try:
            first, *rest = text.split(" ")
            if not first or self.ends_in_space.search(first):
                raise LookupError(first)
            return self.chunks[first] + b"".join(map(self.words.__getitem__, rest))
        except LookupError:
            return b"".join(map(self.chunks.__getitem__, self.runs.findall(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))

    def shrink(self) -> None:
        self.words.shrink()
        self.chunks.shrink()


_ENCODERS: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The worker's encoder for this file; its memory serves later tasks too."""
    if path not in _ENCODERS:
        _ENCODERS[path] = Encoder(path)
    return _ENCODERS[path]


def round_trip(text: Column, ranks: str) -> Column:
    """Number of tokens and digests of the ids and of the decoded bytes of each text; null counts as empty."""

    @F.arrow_udf(ENCODED)
    def run(texts: pa.Array) -> pa.Array:
        e = encoder(ranks)
        rows = []
        for t in texts:
            ids = e.encode(t.as_py() or "")
            rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(e.decode(ids)).hexdigest()))
        e.shrink()
        n, ids_sha, decoded_sha = zip(*rows) if rows else ([], [], [])
        return pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(ids_sha, pa.string()), pa.array(decoded_sha, pa.string())], names=ENCODED.names)

    return run(text)


def encoded_documents(docs: DataFrame, ranks: str) -> DataFrame:
    """doc_id, n_tokens, ids_sha256 and decoded_sha256 of every row. Extra columns of `docs` are ignored."""
    return docs.select("doc_id", round_trip(F.col("text"), ranks).alias("e")).select("doc_id", "e.*")


def encode_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The `documents` table encoded and decoded; `tokenizers` is the folder of the rank file, TOKENIZER_DIR by default."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return encoded_documents(documents(spark, folder), path)
