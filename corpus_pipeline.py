"""Preparation of the `documents` table for training, from raw texts to packed token windows.

Each stage works on all that the one before it kept. Stages take (spark, docs,
folder) and return the columns of `documents`; the last returns the packed
pieces. `run` writes each stage's rows to the shared checkpoint folder, so a
lost executor never sends the work back to the start.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm import exact, langid, near, packing, private
from tierline.llm.tables import documents, written


def in_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without letters and those whose language is not clear; fill in missing languages."""
    # Used by a filter and by a column: as it is not called deterministic, Spark runs it once for both.
    found = langid.language_of(langid.fit_dictionaries(docs)).asNondeterministic()("text")
    rows = docs.select(F.struct("*").alias("row"), found.alias("found")).where("found.accepted")
    return rows.select(F.col("row").withField("lang", F.coalesce("row.lang", "found.lang")).alias("row")).select("row.*")


def _kept(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The documents that stay, each once. Rows without a doc_id cannot be judged and all stay."""
    stay = docs.join(verdicts.where("kept").select("doc_id"), "doc_id", "left_semi").select(docs.columns)
    ids = docs.select("doc_id").where("doc_id IS NOT NULL")
    repeated = ids.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id")
    if not repeated.isEmpty():
        once = stay.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"])
        stay = stay.join(repeated, "doc_id", "left_anti").select(docs.columns).union(once)
    return stay.union(docs.where("doc_id IS NULL"))


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of all documents with the same text, and one row of each document."""
    return _kept(docs, exact.copies(docs))


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each component of documents that share four in five of their five-word shingles."""
    return _kept(docs, near.near_copies(docs))


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the kind of each piece of personal data in its place."""
    out = private.masked(docs)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the texts and pack them into windows."""
    return packing.packed_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language identification", in_known_language),
    ("exact deduplication", without_copies),
    ("near deduplication", without_near_copies),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the `documents` table of a folder."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
