"""Which tokens of two tokenizers stand for the same text, and how often over a whole corpus.

Both tokenizers cut a text into runs of bytes. Where both end a token, the text
is cut into groups, and every token of one in a group is linked with every
token of the other. Three passes over the stored token ids follow. The first
gathers the distinct pairs of linked ids. A minimal perfect hash turns these into
places in a dense vector; in the second pass each task counts the documents of
each pair in its own vector, and the vectors are added up in a tree. The third
looks the counts up, comparing the key stored at each place.

Pairs beyond `SLICE` are handled in several rounds, each with all pairs of
some ids of the first tokenizer, so what is broadcast has a bound.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .bpe import SPLIT
from .caches import Memory
from .minimal_hash import MinimalHash
from .tables import documents, written

#: Most pairs whose counts are held at a time: 24 bytes each in a worker.
SLICE = 4_000_000
#: Links of one group that are listed one by one; larger groups are reduced to distinct ids first.
GROUP = 4096
#: Texts that are aligned at a time.
ROWS = 256
#: Counts in one row of the tables that add vectors up.
BLOCK = 1 << 16
#: Task vectors that are first added to each other.
BRANCHES = 32

ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, a binary, b binary"


@dataclass(frozen=True)
class Tokenizers:
    """Files of a byte-level BPE (lines of a token in base64 and its rank) and of a sentencepiece model."""

    ranks: str
    pieces: str


class Aligner:
    """Encodes texts with both tokenizers and knows the bytes of every token."""

    def __init__(self, files: Tokenizers):
        with open(files.ranks, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.first = tiktoken.Encoding("first", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_file=files.pieces)
        pieces = [self.second.id_to_piece(i) for i in range(self.second.vocab_size())]
        self.bytes_b = [bytes([int(p[1:-1], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.lengths_a = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        for token, rank in ranks.items():
            self.lengths_a[rank] = len(token)
        self.lengths_b = np.array([len(p) for p in self.bytes_b], dtype=np.int64)
        # A piece never goes on after a word into the next space, so words are encoded once and remembered.
        self.by_word = not any("▁" in p.lstrip("▁") for p in pieces)
        self.words = Memory(lambda word: np.array(self.second.encode(word), dtype="<u4").tobytes())

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a space and the text; none if the tokens of the second tokenizer do not spell that out."""
        words = text.split(" ")
        if self.by_word and all(words):
            b = np.frombuffer(b"".join(map(self.words.__getitem__, words)), dtype="<u4")
        else:
            b = np.array(self.second.encode(text), dtype="<u4")
        text = " " + text
        if len(text) == 1 or b"".join(map(self.bytes_b.__getitem__, b.tolist())) != text.encode():
            return np.empty(0, "<u4"), np.empty(0, "<u4")
        return np.array(self.first.encode_ordinary(text), dtype="<u4"), b


@dataclass
class Groups:
    """The token ids of some texts, and where each group of them ends; a text's end always ends a group."""

    a: np.ndarray
    b: np.ndarray
    ends_a: np.ndarray
    ends_b: np.ndarray
    texts: np.ndarray  # groups up to and with each text

    @staticmethod
    def of(a: list[np.ndarray], b: list[np.ndarray], lengths_a: np.ndarray, lengths_b: np.ndarray) -> "Groups":
        flat_a, flat_b = (np.concatenate(x).astype(np.int64) if x else np.empty(0, np.int64) for x in (a, b))
        at_a, at_b = np.cumsum(lengths_a[flat_a]), np.cumsum(lengths_b[flat_b])
        shared = at_a[np.isin(at_a, at_b, assume_unique=True)]
        ends_a, ends_b = np.searchsorted(at_a, shared) + 1, np.searchsorted(at_b, shared) + 1
        texts = np.searchsorted(ends_a, np.cumsum([len(x) for x in a]), side="right")
        return Groups(flat_a, flat_b, ends_a, ends_b, texts)

    def sizes(self) -> tuple[np.ndarray, np.ndarray]:
        return np.diff(self.ends_a, prepend=0), np.diff(self.ends_b, prepend=0)

    def text_of_group(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.texts)), np.diff(self.texts, prepend=0))

    def links(self) -> np.ndarray:
        """Number of links of each text."""
        n_a, n_b = self.sizes()
        total = np.concatenate([[0], np.cumsum(n_a * n_b)])
        return np.diff(total[self.texts], prepend=0)

    def pairs(self, base: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, pair (first id * base + second id) and number of links, one row per pair of each text, in order of text."""
        n_a, n_b = self.sizes()
        text = self.text_of_group()
        small = n_a * n_b <= GROUP
        if small.all():
            return _distinct(*self._listed(n_a, n_b, text, base))
        crowded = np.unique(text[~small])
        parts = [_distinct(*self._listed(np.where(np.isin(text, crowded), 0, n_a), n_b, text, base))]
        for t in crowded:
            parts.append(self._of_one(t, text, base))
        found = [np.concatenate(x) for x in zip(*parts)]
        order = np.argsort(found[0], kind="stable")
        return tuple(x[order] for x in found)

    def _listed(self, n_a: np.ndarray, n_b: np.ndarray, text: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray]:
        """Every link of the groups, leaving out those with an `n_a` of 0."""
        group = np.repeat(np.arange(len(n_a)), n_a)  # of each first token
        first = self.a if len(group) == len(self.a) else self.a[np.repeat(n_a > 0, np.diff(self.ends_a, prepend=0))]
        times = n_b[group]
        run = np.cumsum(times)
        second = np.arange(run[-1] if len(run) else 0) - np.repeat(run - times - (self.ends_b - n_b)[group], times)
        return np.repeat(text[group], times), np.repeat(first, times) * base + self.b[second]

    def _of_one(self, t: int, text: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The pairs of a text that has a large group, from the distinct ids of each group."""
        keys, times = np.empty(0, np.int64), np.empty(0, np.int64)
        for g in np.flatnonzero(text == t):
            a, n_a = np.unique(self.a[self.ends_a[g - 1] if g else 0 : self.ends_a[g]], return_counts=True)
            b, n_b = np.unique(self.b[self.ends_b[g - 1] if g else 0 : self.ends_b[g]], return_counts=True)
            keys = np.concatenate([keys, (a[:, None] * base + b).ravel()])
            times = np.concatenate([times, np.outer(n_a, n_b).ravel()])
            if len(keys) > GROUP * 256:
                keys, times = _summed(keys, times)
        keys, times = _summed(keys, times)
        return np.full(len(keys), t), keys, times

    def written_out(self) -> list[bytes]:
        """`a1,a2|b1;a3|b2,b3` of each text, groups in order."""
        n_a, n_b = self.sizes()
        group_a, group_b = np.repeat(np.arange(len(n_a)), n_a), np.repeat(np.arange(len(n_b)), n_b)
        code = np.empty(len(self.a) + len(self.b), dtype=np.int64)
        place_a = np.arange(len(self.a)) + (self.ends_b - n_b)[group_a]
        place_b = np.arange(len(self.b)) + self.ends_a[group_b]
        code[place_a], code[place_b] = self.a * 3, self.b * 3
        if len(n_a):
            code[place_a[self.ends_a - 1]] += 1
            code[place_b[self.ends_b - 1]] += 2
        tokens = list(map(_WRITTEN.__getitem__, code.tolist()))
        ends = (np.concatenate([[0], self.ends_a + self.ends_b])[self.texts]).tolist()
        return [b"".join(tokens[start:end])[:-1] for start, end in zip([0, *ends], ends)]


class _Written(dict):
    """Decimal ids with what follows them: a comma, a bar or a semicolon."""

    def __missing__(self, code: int) -> bytes:
        self[code] = out = b"%d%c" % (code // 3, b",|;"[code % 3])
        return out


_WRITTEN = _Written()


def _distinct(text: np.ndarray, pair: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    both, times = np.unique((text << 40) | pair, return_counts=True)
    return both >> 40, both & ((1 << 40) - 1), times


def _summed(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys, which = np.unique(keys, return_inverse=True)
    out = np.zeros(len(keys), dtype=np.int64)
    np.add.at(out, which, times)
    return keys, out


def _per_text(values: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """Sums of values by text; `text` is in order."""
    total = np.concatenate([[0], np.cumsum(values)])
    ends = np.searchsorted(text, np.arange(texts), side="right")
    return np.diff(total[ends], prepend=0)


_ALIGNERS: dict[Tokenizers, Aligner] = {}


def aligner(files: Tokenizers) -> Aligner:
    """The worker's aligner for these files; its memory serves later tasks too."""
    if files not in _ALIGNERS:
        _ALIGNERS[files] = Aligner(files)
    return _ALIGNERS[files]


def aligned(docs: DataFrame, files: Tokenizers) -> DataFrame:
    """Tokens, groups and links of every text, with the ids of both tokenizers in the smallest width that holds them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = aligner(files)
        widths = [np.min_scalar_type(len(x)) for x in (tokens.lengths_a, tokens.lengths_b)]
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.slice(at, ROWS)
                a, b = zip(*(tokens.encode(t.as_py() or "") for t in part.column(1)))
                groups = Groups.of(list(a), list(b), tokens.lengths_a, tokens.lengths_b)
                digests = [hashlib.sha256(w).hexdigest() if w else "" for w in groups.written_out()]
                counts = [np.fromiter(map(len, a), np.int64, len(a)), np.fromiter(map(len, b), np.int64, len(b)), np.diff(groups.texts, prepend=0), groups.links()]
                ids = [pa.array([x.astype(w).tobytes() for x in side], pa.binary()) for side, w in zip((a, b), widths)]
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, counts), pa.array(digests, pa.string()), *ids], names=names)
            tokens.words.shrink()

    names = [c.split()[0] for c in ALIGNED.split(", ")]
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, ALIGNED)


def _groups(batch: pa.RecordBatch, files: Tokenizers) -> Iterator[tuple[int, Groups]]:
    """Groups of the stored ids (columns a and b), some texts at a time, with where these begin."""
    tokens = aligner(files)
    widths = [np.min_scalar_type(len(x)) for x in (tokens.lengths_a, tokens.lengths_b)]
    for at in range(0, len(batch), ROWS):
        part = batch.slice(at, ROWS)
        a, b = ([np.frombuffer(x.as_buffer(), dtype=w) for x in part.column(c)] for c, w in zip(("a", "b"), widths))
        yield at, Groups.of(a, b, tokens.lengths_a, tokens.lengths_b)


def distinct_pairs(rows: DataFrame, files: Tokenizers, base: int) -> DataFrame:
    """`pair`: every pair of linked ids, once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, new, size = np.empty(0, np.int64), [], 0
        for batch in batches:
            for _, groups in _groups(batch, files):
                new.append(np.unique(groups.pairs(base)[1]))
                size += len(new[-1])
                if size > SLICE // 4:
                    known, new, size = np.unique(np.concatenate([known, *new])), [], 0
                    if len(known) > SLICE:
                        yield pa.RecordBatch.from_arrays([pa.array(known)], names=["pair"])
                        known = np.empty(0, np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.unique(np.concatenate([known, *new])))], names=["pair"])

    return rows.select("a", "b").mapInArrow(run, "pair long").distinct()


@dataclass
class Counts:
    """Documents of each pair, at the place that the hash gives it."""

    place: MinimalHash
    keys: np.ndarray
    documents: np.ndarray | None = None
    best: np.ndarray | None = None  # whether no pair of the same first id has more

    @staticmethod
    def over(pairs: np.ndarray) -> "Counts":
        place = MinimalHash(pairs)
        keys = np.empty(len(pairs), dtype=np.int64)
        keys[place.numbers(pairs)] = pairs
        return Counts(place, keys)

    def find(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the pairs that are among the keys, and which pairs these are."""
        at = self.place.numbers(pairs)
        known = np.flatnonzero((at >= 0) & (self.keys[np.maximum(at, 0)] == pairs)) if len(self.keys) else np.empty(0, np.int64)
        return at[known], known

    def judge(self, documents: np.ndarray, base: int) -> None:
        self.documents = documents
        first = self.keys // base
        most = np.zeros(int(first.max()) + 1 if len(first) else 0, dtype=np.int64)
        np.maximum.at(most, first, documents)
        self.best = documents == most[first]


def counted(rows: DataFrame, files: Tokenizers, base: int, counts) -> np.ndarray:
    """Documents of each pair: every task counts its own in a dense vector, then the vectors are added up in two steps."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = counts.value
        vector = np.zeros(len(known.keys), dtype=np.int64)
        for batch in batches:
            for _, groups in _groups(batch, files):
                at, _ = known.find(groups.pairs(base)[1])
                vector += np.bincount(at, minlength=len(vector))
        yield from blocks({k: vector[k * BLOCK : (k + 1) * BLOCK] for k in range(-(-len(vector) // BLOCK))})

    def blocks(parts: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for k, part in parts.items():
            if part.any():
                yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([part.tobytes()], pa.binary())], names=["block", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, part in zip(batch.column(0).to_pylist(), batch.column(1)):
                part = np.frombuffer(part.as_buffer(), dtype=np.int64)
                total[k] = total[k] + part if k in total else part
        yield from blocks(total)

    schema = "block int, counts binary"
    parts = rows.select("a", "b").mapInArrow(run, schema).withColumn("branch", F.pmod(F.spark_partition_id(), F.lit(BRANCHES)))
    sums = parts.repartition("block", "branch").select("block", "counts").mapInArrow(add, schema).repartition("block").mapInArrow(add, schema)
    out = np.zeros(len(counts.value.keys), dtype=np.int64)
    for r in sums.collect():  # one row per block: as many numbers as there are keys
        out[r["block"] * BLOCK : (r["block"] + 1) * BLOCK] = np.frombuffer(r["counts"], dtype=np.int64)
    return out


def looked_up(rows: DataFrame, files: Tokenizers, base: int, counts, columns: list[str]) -> DataFrame:
    """The chosen columns, with what the links of each text count added to `count_sum`, and those that no other of their first id beats to `n_best`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = counts.value
        for batch in batches:
            best, total = (batch.column(c).to_numpy().copy() for c in ("n_best", "count_sum"))
            for first, groups in _groups(batch, files):
                text, pair, times = groups.pairs(base)
                at, which = known.find(pair)
                text, times, here = text[which], times[which], slice(first, first + len(groups.texts))
                best[here] += _per_text(times * known.best[at], text, len(groups.texts))
                total[here] += _per_text(times * known.documents[at], text, len(groups.texts))
            found = {"n_best": pa.array(best), "count_sum": pa.array(total)}
            yield pa.RecordBatch.from_pydict({c: found.get(c, batch.column(c)) for c in columns})

    return rows.mapInArrow(run, rows.select(columns).schema)


def align(docs: DataFrame, files: Tokenizers, most: int = SLICE) -> DataFrame:
    """How every text's tokens group between both tokenizers, and how common their links are in all texts.

    A row has doc_id, n_a, n_b, n_groups, n_links, groups_sha256, n_best and
    count_sum; `aligned` gives the token ids themselves. Texts that are null or
    empty, or that the tokens do not spell out exactly, have no tokens: zeros
    and an empty digest. Repeated rows each count as a document, and extra
    columns of `docs` are ignored. At most `most` pairs are counted at a time.
    """
    sc = docs.sparkSession.sparkContext
    base = len(aligner(files).lengths_b)
    zero = F.lit(0).cast("long")
    rows = written(aligned(docs, files), "aligned").withColumns({"n_best": zero, "count_sum": zero})
    results = [c for c in rows.columns if c not in ("a", "b")]
    pairs = written(distinct_pairs(rows, files, base), "token-pairs")
    slices = -(-pairs.count() // most)
    for k in range(slices):
        mine = pairs.where(F.pmod(F.xxhash64(F.expr(f"pair div {base}")), F.lit(slices)) == k)
        keys = Counts.over(mine.toArrow().column(0).to_numpy())
        bare = sc.broadcast(keys)
        keys.judge(counted(rows, files, base, bare), base)
        bare.destroy()
        full = sc.broadcast(keys)
        rows = written(looked_up(rows, files, base, full, results if k == slices - 1 else rows.columns), "counted-links")
        full.destroy()
    return rows.select(results)


def aligned_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The `documents` table aligned between two public vocabularies; `tokenizers` is their folder, TOKENIZER_DIR by default."""
    path = tokenizers or os.environ["TOKENIZER_DIR"]
    files = Tokenizers(os.path.join(path, "byte_bpe_50k.tiktoken"), os.path.join(path, "piece_bpe_32k.model"))
    return align(documents(spark, folder), files).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
