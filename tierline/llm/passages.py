"""Removal of passages that repeat across documents, by hashing their units.

A unit is a line, or a sentence where a line holds several. Units and whole
paragraphs (lines up to an empty one) are compared in lower case (A-Z) and by
their words only. Of equal ones the one in the smallest doc_id, and there the
first, stays. Other whole paragraphs are removed whatever their length, other
units where they form a passage of some length, so a short line or sentence that
many documents share inside text of their own stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import documents, written
from .words import IN_WORD, RADIX, mix, word_hashes

#: Words of neighbouring repeated units that make a passage, if they are not whole paragraphs.
MIN_WORDS = 16
#: Share of all units that makes one very common. No more than its inverse can be.
COMMON = 1e-4

CLEANED = "doc_id long, text string, n_removed long, removed array<struct<start:bigint, end:bigint, first_doc_id:bigint>>"


def _joined(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One hash for each run of hashes, and the length of the run."""
    sizes = np.diff(np.append(first, len(hashes)))
    place = np.arange(len(hashes)) - np.repeat(first, sizes)
    power = np.cumprod(np.full(int(sizes.max()), RADIX, dtype=np.uint64))
    return mix(np.add.reduceat(hashes * power[place], first)), sizes


def units(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First byte, number of words and paragraph of each unit that has a word, and the hashes: of all units, then of all paragraphs."""
    hashes = word_hashes(text.lower())
    if not len(hashes):
        return (np.empty(0, np.int64),) * 4
    b = np.frombuffer(text, dtype=np.uint8)
    word = IN_WORD[b]
    starts = np.flatnonzero(word[1:] & ~word[:-1]) + 1
    starts = np.concatenate([[0], starts]) if word[0] else starts
    stops = np.zeros(len(b), dtype=bool)
    for mark in b".!?":
        stops |= b == mark
    last = np.flatnonzero(word[:-1] & ~word[1:])[: len(starts) - 1]
    breaks = np.diff(np.searchsorted(np.flatnonzero(b == 10), starts), prepend=-2)  # line ends before each word
    first = np.flatnonzero((breaks > 0) | np.concatenate([[True], stops[last]]))
    opens = breaks[first] > 1
    each, sizes = _joined(hashes, first)
    paragraphs, _ = _joined(each, np.flatnonzero(opens))
    return starts[first], sizes, np.cumsum(opens) - 1, np.concatenate([each, paragraphs]).view(np.int64)


def _unit_rows(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            hashes = [units(t.as_buffer().to_pybytes())[3] if t.is_valid else np.empty(0, np.int64) for t in batch.column(1)]
            sizes = np.array([len(h) for h in hashes], dtype=np.int64)
            place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            flat = np.concatenate(hashes) if hashes else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(flat), pa.array(np.repeat(ids, sizes)), pa.array(place.astype(np.int32))], names=["hash", "doc_id", "unit"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInArrow(run, "hash long, doc_id long, unit int")


def _runs(numbers: np.ndarray) -> list[np.ndarray]:
    """Ascending numbers, cut where one is left out."""
    return np.split(numbers, np.flatnonzero(np.diff(numbers) > 1) + 1) if len(numbers) else []


def without_units(text: bytes, repeated: dict[int, tuple[int, int]], min_words: int) -> tuple[str, list[dict]]:
    """The text without its repeated passages, and where they were (in characters).

    `repeated` has the hash and the first document of each repeated unit by its
    number in the text; paragraphs are numbered after the last unit.
    """
    starts, words, paragraph, hashes = units(text)
    found = np.zeros(len(hashes), dtype=bool)
    for k, (value, _) in repeated.items():
        found[k : k + 1] = hashes[k : k + 1] == value
    whole = found[len(starts) :][paragraph]  # units of repeated paragraphs
    runs: list[np.ndarray] = []
    for run in _runs(np.flatnonzero(found[: len(starts)] | whole)):
        runs += [run] if words[run].sum() >= min_words else _runs(run[whole[run]])
    kept, removed, at, characters = [], [], 0, 0
    for run in runs:
        start, end = int(starts[run[0]]), int(starts[run[-1] + 1]) if run[-1] + 1 < len(starts) else len(text)
        before, gone = text[at:start].decode(), text[start:end].decode()
        characters += len(before)
        longest = max(run, key=lambda k: words[k])
        removed.append({"start": characters, "end": characters + len(gone), "first_doc_id": repeated[len(starts) + paragraph[longest] if whole[longest] else longest][1]})
        characters += len(gone)
        kept.append(before)
        at = end
    return "".join(kept) + text[at:].decode(), removed


def without_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Every row's text without the passages that an earlier document, or the text itself, already holds.

    Returns doc_id, text, n_removed and removed: start, end and the first
    document of each passage taken out, in characters of the original text. A
    null text stays null. Rows that repeat a doc_id with the same text are
    treated alike, and extra columns of `docs` are ignored.
    """
    rows = written(_unit_rows(docs), "units")
    repeated = written(rows.groupBy("hash").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "unit")).alias("first")).where("n > 1"), "repeated-units")
    # Very common units are few, so every task can hold them; in a shuffle, all rows of one would meet in one task.
    limit = rows.count() * COMMON
    common = F.broadcast(repeated.where(F.col("n") > limit))
    others = rows.join(common.select("hash"), "hash", "left_anti").join(repeated.where(F.col("n") <= limit), "hash")
    later = rows.join(common, "hash").unionByName(others).where("doc_id <> first.doc_id OR unit <> first.unit")
    found = later.groupBy("doc_id").agg(F.collect_set(F.struct("unit", "hash", F.col("first.doc_id").alias("first"))).alias("repeated"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed = [], []
            for t, r in zip(batch.column(1), batch.column(2)):
                if t.is_valid and r.is_valid:
                    text, spans = without_units(t.as_buffer().to_pybytes(), {x["unit"]: (x["hash"], x["first"]) for x in r.as_py()}, min_words)
                else:
                    text, spans = t.as_buffer().to_pybytes().decode() if t.is_valid else None, []
                texts.append(text)
                removed.append(spans)
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("first_doc_id", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.string()), pa.array([len(x) for x in removed], pa.int64()), pa.array(removed, kind)], names=["doc_id", "text", "n_removed", "removed"]
            )

    text = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return text.join(found, "doc_id", "left").mapInArrow(run, CLEANED)


def remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """The `documents` table without the passages that repeat across its documents."""
    return without_repeats(documents(spark, folder))
