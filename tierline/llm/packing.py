"""Packing documents into token windows by multiway differencing.

Documents are encoded and cut into pieces: whole windows first, then the rest
in shorter pieces. Blocks of such pieces are shared out over windows by the
largest differencing method of Karmarkar and Karp: the two most uneven partial
partitions are merged so that the fullest windows of one meet the emptiest of
the other. If a window comes out too full, the block gets more windows.
"""

from __future__ import annotations

import heapq
import os
import re
import zlib
from array import array

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .caches import Memory
from .tables import documents, written

WINDOW = 2048
END_ID = 1
#: Longest piece of what is left of a document after its whole windows.
PIECE = 512
#: Words above which a Python worker forgets all but the oldest: during a task, and at its end.
REMEMBERED = 300_000
BETWEEN_TASKS = 80_000
#: Pieces that are packed together, about.
BLOCK = 2048

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
PACKED = PIECES + ", sequence_id long, offset long"

#: Words of Latin letters between ASCII marks. An apostrophe is left out, as it can start a piece of its own.
_MARKS = r"""[!-&(-/:-@\[-`{-~]*"""
PLAIN = re.compile(f"({_MARKS})([A-Za-zÀ-ÖØ-öø-ÿ]*)({_MARKS})")
#: The characters that stand for the UTF-8 bytes of the lower-case letters beyond ASCII; the vocabulary is written in them.
_HIDDEN = [*range(33), *range(127, 161), 173]  # bytes that have no visible character of their own
BYTE_LETTERS = {
    letter: "".join(chr(256 + _HIDDEN.index(b) if b in _HIDDEN else b) for b in chr(letter).encode()) for letter in range(0xDF, 0x100)
}


class WordTokenizer:
    """Ids of whole texts from a tokenizer that treats the words between spaces on their own."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.merges = self.tokenizer.model
        self.words = Memory(self._word, REMEMBERED)
        self.stems = Memory(self._merged, REMEMBERED)

    def _merged(self, text: str) -> bytes:
        """The ids of lower-case letters or of marks: normalising leaves them as they are, so merging is all that is left to do."""
        return array("I", [token.id for token in self.merges.tokenize(text if text.isascii() else text.translate(BYTE_LETTERS))]).tobytes()

    def _word(self, word: str) -> bytes:
        plain = PLAIN.fullmatch(word)
        if plain:  # the tokenizer encodes letters and marks apart as well
            before, letters, after = plain.groups()
            return self.stems[before] + self.stems[letters.lower()] + self.stems[after]
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))

    def shrink(self, most: int | None = None) -> None:
        self.words.shrink(most)
        self.stems.shrink(most)


_TOKENIZERS: dict[str, WordTokenizer] = {}


def word_tokenizer(path: str) -> WordTokenizer:
    """The worker's tokenizer for this file; its memory serves later tasks too."""
    if path not in _TOKENIZERS:
        _TOKENIZERS[path] = WordTokenizer(path)
    return _TOKENIZERS[path]


def cuts(tokens: int, window: int = WINDOW, piece: int = PIECE) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document: whole windows, then nearly equal pieces of the rest."""
    whole = tokens // window
    out = [(k * window, window) for k in range(whole)]
    rest, at = tokens - whole * window, whole * window
    parts = -(-rest // piece)
    for k in range(parts):
        length = rest // parts + (k < rest % parts)
        out.append((at, length))
        at += length
    return out


def pieces(docs: DataFrame, tokenizer: str, window: int = WINDOW, piece: int = PIECE) -> DataFrame:
    """The pieces of every document with their position and the CRC-32 of their ids."""
    end = np.array([END_ID], dtype="<u4").tobytes()

    def run(batches):
        t = word_tokenizer(tokenizer)
        for batch in batches:
            out: list[list[int]] = [[], [], [], [], []]
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = t.encode(text.as_py() or "") + end
                view = memoryview(ids)
                for start, length in cuts(len(ids) // 4, window, piece):
                    for column, value in zip(out, (doc_id, start, length, zlib.crc32(view[4 * start : 4 * (start + length)]), len(ids) // 4)):
                        column.append(value)
                t.shrink()
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in out], names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])
        t.shrink(BETWEEN_TASKS)  # the worker goes on to other work, which needs the memory

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)


def differencing(sizes: np.ndarray, windows: int) -> np.ndarray:
    """The window of each size, by Karmarkar-Karp multiway differencing.

    A partial partition is its window sums in falling order. Merging two adds
    the falling sums of one to the rising sums of the other. The merges are
    then undone from the last to the first to find each size's window.
    """
    n = len(sizes)
    if windows <= 1 or n <= 1:
        return np.zeros(n, dtype=np.int64)
    sums: dict[int, np.ndarray] = {}
    heap = []
    for i, s in enumerate(sizes):
        sums[i] = np.zeros(windows, dtype=np.int64)
        sums[i][0] = s
        heap.append((-int(s), i))
    heapq.heapify(heap)
    merges = []
    for made in range(n, 2 * n - 1):
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        total = sums.pop(a) + sums.pop(b)[::-1]
        order = np.argsort(-total, kind="stable")
        sums[made] = total[order]
        merges.append((a, b, order))
        heapq.heappush(heap, (-int(sums[made][0] - sums[made][-1]), made))
    place = {2 * n - 2: np.arange(windows)}  # window of each position of a partial partition
    for made in range(2 * n - 2, n - 1, -1):
        a, b, order = merges[made - n]
        at = np.empty(windows, dtype=np.int64)
        at[order] = place.pop(made)
        place[a], place[b] = at, at[::-1]
    return np.array([place[i][0] for i in range(n)], dtype=np.int64)


def shared_out(sizes: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Window of each size, with no window above its capacity and as few windows as differencing allows."""
    windows = max(1, -(-int(sizes.sum()) // window))
    while True:
        place = differencing(sizes, windows)
        if not len(sizes) or np.bincount(place, weights=sizes).max() <= window:
            return place
        windows += 1 + windows // 200


def pack(rows: DataFrame, window: int = WINDOW, block: int = BLOCK) -> DataFrame:
    """Sequence and offset of every piece. Pieces meet in blocks by a hash of their document, so no block outgrows a task."""
    blocks = max(1, round(rows.where(F.col("length") < window).count() / block))

    def run(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["length", "doc_id", "start"], ascending=[False, True, True], kind="stable", ignore_index=True)
        whole = int((part["length"] >= window).sum())
        place = np.concatenate([np.arange(whole), whole + shared_out(part["length"].to_numpy()[whole:], window)])
        part["sequence_id"] = part["block"].astype("int64") * (1 << 32) + place
        part["offset"] = part.groupby("sequence_id")["length"].cumsum() - part["length"]
        return part.drop(columns="block")

    dealt = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "start"), F.lit(blocks)))
    return dealt.groupBy("block").applyInPandas(run, PACKED)


def packed_documents(docs: DataFrame, tokenizer: str, window: int = WINDOW) -> DataFrame:
    """All tokens of all documents in sequences of at most `window` ids.

    One row per piece: its document, start, length, CRC-32 of its ids, tokens
    of the document with the end id, sequence and offset there. A null or empty
    text is its end id alone, repeated rows are packed again, and extra columns
    of `docs` are ignored.
    """
    return pack(written(pieces(docs, tokenizer, window), "pieces"), window)


def pack_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The `documents` table packed for training; `tokenizers` is the folder of the vocabulary, TOKENIZER_DIR by default."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packed_documents(documents(spark, folder), path)
