"""Input columns and written intermediate tables of the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """`df` written once under the shared checkpoint folder and read back.

    Later jobs read the committed files, so a lost executor never causes the
    work before this point to be repeated.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def in_holdout(doc_id, modulus: int, remainder: int):
    """Whether a document is held out of training: by the CRC-32 of its id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % modulus == remainder


def sampled(df: DataFrame, column: str, about: int) -> DataFrame:
    """About `about` rows, chosen by a hash of `column`; never more than twice as many.

    The choice needs no order over all rows, so tasks send the driver no more
    than their share of the sample.
    """
    rows = df.count()
    if rows <= about:
        return df
    return df.where(F.pmod(F.xxhash64(column, F.lit(1)), F.lit(rows)) < about).limit(2 * about)
