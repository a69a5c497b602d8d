"""Exact deduplication by composable polynomial fingerprints.

A fingerprint is the polynomial hash of a text's bytes under two primes. The
hashes of neighbouring chunks combine by shifting the first by the length of
the second, so a huge text is hashed chunk by chunk. Texts with equal
fingerprints and lengths are then compared chunk by chunk.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .tables import documents, written

PRIMES = (2_147_483_647, 2_147_483_629)
RADICES = (1_000_003, 998_244_353)
#: Bytes hashed at a time. A sum of so many products under 2**39 is exact in a double.
CHUNK = 1 << 14
#: Characters compared at a time.
COMPARED = 1 << 16
IDENTITY = StructType().add("length", "long").add("fingerprint", "long").add("sha256", "string")


def _powers(radix: int, prime: int) -> np.ndarray:
    out = [1]
    for _ in range(CHUNK - 1):
        out.append(out[-1] * radix % prime)
    return np.array(out[::-1], dtype=np.float64)


POWERS = np.stack([_powers(r, p) for r, p in zip(RADICES, PRIMES)], axis=1)


def chunk_hashes(chunk: bytes) -> tuple[int, int]:
    """Polynomial hashes of up to CHUNK bytes. Each byte counts as its value plus one, so that no leading byte is lost."""
    values = np.frombuffer(chunk, dtype=np.uint8).astype(np.float64) + 1.0
    a, b = values @ POWERS[CHUNK - len(chunk) :]
    return int(a) % PRIMES[0], int(b) % PRIMES[1]


def combined(first: tuple[int, int], second: tuple[int, int], second_length: int) -> tuple[int, int]:
    """The hashes of two neighbouring pieces as one."""
    return tuple((a * pow(r, second_length, p) + b) % p for a, b, r, p in zip(first, second, RADICES, PRIMES))


def fingerprint(text: bytes) -> int:
    """Both hashes of a whole text in one 62-bit number."""
    total = (0, 0)
    for at in range(0, len(text), CHUNK):
        chunk = text[at : at + CHUNK]
        total = combined(total, chunk_hashes(chunk), len(chunk))
    return total[0] << 31 | total[1]


@F.arrow_udf(IDENTITY)
def text_identity(texts: pa.Array) -> pa.Array:
    """Length, fingerprint and SHA-256 of each text in lower case (A-Z only). A null text counts as empty."""
    rows = []
    for t in texts:
        text = t.as_buffer().to_pybytes().lower() if t.is_valid else b""
        rows.append((len(text), fingerprint(text), hashlib.sha256(text).hexdigest()))
    length, prints, sha = zip(*rows) if rows else ([], [], [])
    return pa.StructArray.from_arrays([pa.array(length, pa.int64()), pa.array(prints, pa.int64()), pa.array(sha, pa.string())], names=["length", "fingerprint", "sha256"])


def folded(text: Column) -> Column:
    """A text with only A-Z made lower case; null becomes empty."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.coalesce(text, F.lit("")), upper, upper.lower())


def _unequal(docs: DataFrame, prints: DataFrame) -> DataFrame:
    """Fingerprints shared by texts that differ in some chunk.

    Only texts whose fingerprint occurs more than once are compared. Copies of
    one chunk merge before the shuffle, so a large group sends each chunk once
    from each task.
    """
    shared = prints.groupBy("length", "fingerprint").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    members = prints.join(shared, ["length", "fingerprint"], "left_semi").select("doc_id", "length", "fingerprint").distinct()
    text = docs.select("doc_id", folded(F.col("text")).alias("text")).join(members, "doc_id")
    pieces = F.expr(f"sequence(0, greatest(length(text) - 1, 0) div {COMPARED})")
    chunks = text.select("length", "fingerprint", "text", F.explode(pieces).alias("piece")).select(
        "length", "fingerprint", "piece", F.expr(f"substring(text, piece * {COMPARED} + 1, {COMPARED})").alias("chunk")
    )
    different = chunks.groupBy("length", "fingerprint", "piece", "chunk").agg(F.lit(1).alias("one"))
    return different.groupBy("length", "fingerprint", "piece").agg(F.count("*").alias("n")).where("n > 1").select("length", "fingerprint").distinct()


def copies(docs: DataFrame) -> DataFrame:
    """The group of equal texts of every row, and the row that stays.

    Texts are equal when they match after A-Z is lower-cased; null counts as
    empty. Returns doc_id, keep_id (the largest doc_id of the group),
    group_size, kept and text_sha256. Of repeated rows with the same doc_id,
    each is marked as kept. Extra columns of `docs` are ignored.
    """
    prints = written(
        docs.select(F.col("doc_id").cast("long"), text_identity(F.col("text").cast("binary")).alias("t")).select("doc_id", "t.length", "t.fingerprint", "t.sha256"),
        "fingerprints",
    )
    # Texts that differ under one fingerprint are told apart by their digest.
    clash = written(_unequal(docs, prints), "unequal").withColumn("clash", F.lit(True))
    prints = prints.join(clash, ["length", "fingerprint"], "left").withColumn("part", F.when(F.col("clash"), F.col("sha256")).otherwise(""))
    key = ["length", "fingerprint", "part"]
    groups = prints.groupBy(*key).agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return prints.join(groups, key).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), F.col("sha256").alias("text_sha256")
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts over the `documents` table."""
    return copies(documents(spark, folder))
