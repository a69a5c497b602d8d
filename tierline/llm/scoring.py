"""Probability of whole texts under an attention model and corpus-wide word counts.

Words are counted over all training texts, and a small causal self-attention
model of subword ids is trained on them: it starts from excerpts of some and
goes on with the whole of each. A word's probability is a
mixture of its share of the corpus and its probability under the model, so
unseen words are spelled out and frequent ones are known by heart.
"""

from __future__ import annotations

import base64
import math
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .attention import ROW, Model, Sums, Training
from .bpe import SPLIT
from .tables import documents, in_holdout, sampled, written
from .words import word_hashes

#: Texts from which the attention model starts, about, and characters taken from each.
MAX_TEXTS = 4000
EXCERPT = 3000
#: Steps over whole texts. Each takes its share of them, so that every text counts once.
ROUNDS = 6
RATE = 0.003
#: Words whose sums one task makes, about, where the texts hold more than one such share for each core.
TASK_WORDS = 200_000_000
#: Parts in which the sums of all tasks are added up.
BLOCKS = 64
#: Most frequent words whose counts every task holds. The counts of all others are joined.
FREQUENT = 100_000
#: Words that a Python worker remembers before it starts afresh.
REMEMBERED = 1_500_000
#: Weight of a word's share of the corpus in its probability; the attention model has the rest.
SHARE = 0.25

PARTIAL = "doc_id long, version long, n_tokens long, n_known long, base double, score double, rare array<struct<word:bigint, log_p:float>>"


class Subwords:
    """Subword ids of words, each with the space before it; the id after the last rank ends a text."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.end = len(ranks)
        self.begins = np.zeros(self.end + 1, dtype=np.float32)
        self.begins[[rank for token, rank in ranks.items() if token[:1] == b" "] + [self.end]] = 1
        self.encoding = tiktoken.Encoding("subwords", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def ids(self, word: bytes) -> list[int]:
        return self.encoding.encode_ordinary(" " + word.decode())


class Lexicon(dict):
    """A number for each word met so far, with its subword ids, hash and count."""

    def __init__(self, subwords: Subwords, frequent: tuple[np.ndarray, np.ndarray]):
        super().__init__()
        self.subwords = subwords
        self.frequent = frequent
        self.new: list[bytes] = []
        self.flat = np.array([subwords.end], dtype=np.int32)  # word 0 is the end of a text
        self.starts, self.sizes = np.zeros(1, np.int64), np.ones(1, np.int64)
        self.hashes, self.counts = np.zeros(1, np.int64), np.zeros(1, np.int64)

    def __missing__(self, word: bytes) -> int:
        self.new.append(word)
        self[word] = n = len(self) + 1
        return n

    def numbers(self, text: bytes) -> list[int]:
        return [*map(self.__getitem__, text.lower().split()), 0]

    def spelled(self, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Subword ids of a run of word numbers, how many each word has, and where it begins."""
        sizes = self.sizes[word]
        first = np.cumsum(sizes) - sizes
        return self.flat[np.arange(int(sizes.sum())) + np.repeat(self.starts[word] - first, sizes)], sizes, first

    def learn(self) -> None:
        """Look up the words that were new in this batch."""
        if not self.new:
            return
        ids = [self.subwords.ids(w) for w in self.new]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        hashes = word_hashes(b" ".join(self.new)).view(np.int64)
        self.starts = np.concatenate([self.starts, len(self.flat) + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.flat = np.concatenate([self.flat, np.fromiter((i for x in ids for i in x), np.int32, int(sizes.sum()))])
        known, counts = self.frequent
        at = np.minimum(np.searchsorted(known, hashes), max(0, len(known) - 1))
        self.counts = np.concatenate([self.counts, np.where(known[at] == hashes, counts[at], 0) if len(known) else np.zeros(len(hashes), np.int64)])
        self.hashes = np.concatenate([self.hashes, hashes])
        self.new = []


def word_counts(docs: DataFrame) -> DataFrame:
    """`word` (a hash) and `n` over all texts, in lower case (A-Z)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [word_hashes(t.as_buffer().to_pybytes().lower()) for t in batch.column(0) if t.is_valid]
            words, n = np.unique(np.concatenate(hashes) if hashes else np.empty(0, np.uint64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n.astype(np.int64))], names=["word", "n"])

    return docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def most_frequent(counts: DataFrame, at_most: int = FREQUENT) -> tuple[np.ndarray, np.ndarray]:
    """Words and counts of at most `at_most` words, ordered by word: all whose count is above some limit."""
    step = F.floor(16 * F.log2("n"))
    sizes = counts.groupBy(step.alias("step")).agg(F.count("*").alias("words"), F.min("n").alias("least")).orderBy(F.desc("step")).collect()
    least, words = None, 0
    for r in sizes:
        words += r.words
        if words > at_most:
            break
        least = r.least
    if least is None:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    top = counts.where(F.col("n") >= least).toPandas().sort_values("word")
    return top["word"].to_numpy(np.int64), top["n"].to_numpy(np.int64)


def started(docs: DataFrame, subwords: Subwords, max_texts: int = MAX_TEXTS) -> Training:
    """Training begun on the middle of about `max_texts` texts, chosen by a hash of their id."""
    excerpt = F.expr(f"substring(text, greatest(1, length(text) div 2 - {EXCERPT // 2}), {EXCERPT})").alias("text")
    rows = sorted(sampled(docs.where("text IS NOT NULL"), "doc_id", max_texts).select("doc_id", excerpt).collect())
    ids = array("q")
    for r in rows:
        for word in r.text.encode().lower().split():
            ids.extend(subwords.ids(word))
        ids.append(subwords.end)
    following = np.array(ids or [subwords.end])
    training = Training(np.bincount(following, minlength=subwords.end + 1), subwords.begins)
    training.start(following, subwords.end)
    return training


def summed(docs: DataFrame, ranks: str, model: Model, words: int = 0) -> np.ndarray:
    """The table of `Sums` over all texts, which hold about `words` words.

    Tasks add up their own texts, then each block of rows is added up by one task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = lexicon = None
        for batch in batches:
            if sums is None:
                subwords, sums = Subwords(ranks), Sums(shared.value)
            if lexicon is None or len(lexicon) > REMEMBERED:
                lexicon = Lexicon(subwords, (np.empty(0, np.int64),) * 2)
            for at in range(0, len(batch), 256):
                lists = [lexicon.numbers(t.as_buffer().to_pybytes()) for t in batch.column(0).slice(at, 256)]
                lexicon.learn()
                n_words = np.fromiter(map(len, lists), np.int64, len(lists))
                following, sizes, _ = lexicon.spelled(np.fromiter((w for x in lists for w in x), np.int64, int(n_words.sum())))
                sums.add(following, np.add.reduceat(sizes, np.cumsum(n_words) - n_words), subwords.end)
        if sums is not None:
            used = np.flatnonzero(sums.table.any(axis=1))
            yield from blocks({k: (used[used % BLOCKS == k], sums.table[used[used % BLOCKS == k]]) for k in range(BLOCKS)})

    def blocks(parts: dict[int, tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for k, (rows, values) in parts.items():
            yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([rows.astype(np.int32).tobytes()]), pa.array([values.astype(np.float32).tobytes()])], names=["block", "rows", "sums"])

    def read(rows: bytes, values: bytes) -> tuple[np.ndarray, np.ndarray]:
        return np.frombuffer(rows, np.int32), np.frombuffer(values, np.float32).reshape(-1, ROW)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, *part in zip(*(c.to_pylist() for c in batch.columns)):
                rows, values = read(*part)
                if k not in totals:
                    totals[k] = np.zeros((height // BLOCKS + 1, ROW))
                totals[k][rows // BLOCKS] += values
        yield from blocks({k: (np.arange(len(t)) * BLOCKS + k, t) for k, t in totals.items()})

    height = len(Sums(model).table)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = "block int, rows binary, sums binary"
    table = np.zeros(((height // BLOCKS + 1) * BLOCKS, ROW))
    # Few tasks, as each sends a table that hardly grows with its texts, but none so long that losing it costs hours.
    tasks = max(docs.sparkSession.sparkContext.defaultParallelism, words // TASK_WORDS)
    texts = docs.where("text IS NOT NULL").select(F.col("text").cast("binary").alias("text")).coalesce(tasks)
    for r in texts.mapInArrow(run, schema).repartition("block").mapInArrow(add, schema).collect():
        rows, values = read(r.rows, r.sums)
        table[rows] = values
    shared.destroy()
    return table[:height]


def fit(docs: DataFrame, ranks: str, words: int = 0) -> Model:
    """Train on all texts, which hold `words` words. After its start, every step follows from sums over its share of the whole texts."""
    training = started(docs, Subwords(ranks))
    for k in range(ROUNDS):
        share = docs.where(F.pmod(F.xxhash64("doc_id", F.lit(2)), F.lit(ROUNDS)) == k)
        training.go_on(summed(share, ranks, training.model, words // ROUNDS), RATE * (1 - k / ROUNDS))
    return training.model


def score_documents(docs: DataFrame, ranks: str) -> DataFrame:
    """log10 probability of every text, under the model and under word counts alone.

    Learns from the rows that are not held out. A text is its words in lower
    case (A-Z) and one end; null counts as empty. Returns doc_id, held_out,
    n_tokens, n_known (tokens that the training texts hold), train_tokens,
    base_score (word counts plus one) and score. Rows that repeat a doc_id with
    the same text give one row; extra columns of `docs` are ignored.
    """
    held_out = in_holdout("doc_id", 7, 2)
    training = docs.where(~held_out)
    counts = written(word_counts(training), "word-counts")
    words, vocabulary = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    ends = training.count()
    total, vocabulary = words + ends, vocabulary + (ends > 0)
    model = fit(training, ranks, words)
    shared = docs.sparkSession.sparkContext.broadcast((model, most_frequent(counts)))
    below = float(np.log10(total + vocabulary + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, frequent = shared.value
        subwords = Subwords(ranks)
        lexicon = Lexicon(subwords, frequent)
        for batch in batches:
            for at in range(0, len(batch), 256):
                yield measured(batch.slice(at, 256), lexicon, model)
            if len(lexicon) > REMEMBERED:
                lexicon = Lexicon(subwords, frequent)

    def measured(batch: pa.RecordBatch, lexicon: Lexicon, model: Model) -> pa.RecordBatch:
        lists = [lexicon.numbers(t.as_buffer().to_pybytes() if t.is_valid else b"") for t in batch.column(2)]
        lexicon.learn()
        n_words = np.fromiter(map(len, lists), np.int64, len(lists))
        word = np.fromiter((w for x in lists for w in x), np.int64, int(n_words.sum()))
        following, sizes, first = lexicon.spelled(word)
        docs_at = np.cumsum(n_words) - n_words
        p, begins = model.score(following, np.add.reduceat(sizes, docs_at), subwords_end)
        # A word ends where the next one begins, so that words have proper probabilities.
        opened = np.log(begins[first])
        closed = np.append(opened[1:], np.float32(0))
        ended = word == 0
        closed[ended] = 0
        log_p = np.add.reduceat(np.log(p), first) - opened + closed
        n = lexicon.counts[word]
        n[ended] = ends
        known = (n > 0) | ended
        base = np.where(known, np.log10(n + 1.0) - below, 0.0)
        score = np.where(known, np.log10(SHARE * np.maximum(n, 1) / max(total, 1) + (1 - SHARE) * np.exp(log_p.astype(float))), 0.0)
        rare = np.flatnonzero(~known)
        offsets = np.searchsorted(rare, np.append(docs_at, len(word))).astype(np.int32)
        pairs = pa.StructArray.from_arrays([pa.array(lexicon.hashes[word[rare]]), pa.array(log_p[rare].astype(np.float32))], names=["word", "log_p"])
        sums = [np.add.reduceat(x, docs_at) for x in ((n > 0).astype(np.int64), base, score)]
        return pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(n_words), *map(pa.array, sums), pa.ListArray.from_arrays(pa.array(offsets), pairs)], names=names)

    names = ["doc_id", "version", "n_tokens", "n_known", "base", "score", "rare"]
    subwords_end = model.embedding.shape[0] - 1
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), F.col("text").cast("binary").alias("text"))
    partial = written(texts.mapInArrow(run, PARTIAL), "partial-scores")
    shared.destroy()

    # Rare words get their counts by a join; their terms are then added to each text's.
    rare = partial.select("doc_id", "version", F.posexplode("rare").alias("place", "r")).select("doc_id", "version", "place", "r.word", "r.log_p")
    terms = rare.join(counts, "word", "left").withColumn("n", F.coalesce("n", F.lit(0))).select(
        "doc_id",
        "version",
        F.lit(0).cast("long").alias("rows"),
        F.lit(0).cast("long").alias("n_tokens"),
        (F.col("n") > 0).cast("long").alias("n_known"),
        (F.log10(F.col("n") + 1.0) - below).alias("base"),
        F.when(F.col("n") > 0, F.log10(SHARE * F.col("n") / max(total, 1) + (1 - SHARE) * F.exp("log_p")))
        .otherwise(F.col("log_p") / math.log(10) + math.log10(1 - SHARE))  # a long word's probability may be too small for a double
        .alias("score"),
    )
    whole = partial.select("doc_id", "version", F.lit(1).cast("long").alias("rows"), "n_tokens", "n_known", "base", "score")
    sums = whole.union(terms).groupBy("doc_id", "version").agg(*[F.sum(c).alias(c) for c in ("rows", "n_tokens", "n_known", "base", "score")])
    return sums.select(
        "doc_id",
        in_holdout("doc_id", 7, 2).alias("held_out"),
        F.expr("n_tokens div rows").alias("n_tokens"),
        F.expr("n_known div rows").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") / F.col("rows")).alias("base_score"),
        (F.col("score") / F.col("rows")).alias("score"),
    )


def text_scores(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Scores of the `documents` table; `tokenizers` is the folder of the rank file, TOKENIZER_DIR by default."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return score_documents(documents(spark, folder), path)
