"""Folders of result files written by earlier runs or other tools.

A file holds one profile (a JSON object) or a list of them. Spark's JSON reader
splits lists into one row per profile. The fields that calibration reads arrive
as `VARIANT`, so a number written as text, a null or a missing field is told
apart later, by the same rules as for stored documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import profiles as sp

BROKEN = "_broken"
FIELDS = ("customer_code", "revenue", "units", "payments", "brand_count", "brands")


def read_result_folder(spark: SparkSession, folder: str) -> DataFrame:
    """One row per profile of all files under a folder, subfolders included.

    Columns: `file_name`, `readable` and the variant columns of `FIELDS`. A file
    that is not valid JSON gives one row with `readable` false and no fields.
    A file is read by one task, so a single one should stay well below 2 GB.
    """
    schema = ", ".join([*(f"{f} variant" for f in FIELDS), f"{BROKEN} string"])
    rows = spark.read.schema(schema).options(multiLine=True, recursiveFileLookup=True, columnNameOfCorruptRecord=BROKEN).json(folder)
    return rows.select(F.col("_metadata.file_path").alias("file_name"), F.col(BROKEN).isNull().alias("readable"), *FIELDS)


def field(path: str, dtype: str) -> Column:
    """Value at a path of a profile row (`$.column.rest`) read as `dtype`, else null."""
    column, _, rest = path.removeprefix("$.").partition(".")
    return F.try_variant_get(F.col(column), f"$.{rest}" if rest else "$", dtype)


def metric_values(profiles: DataFrame) -> DataFrame:
    """(metric, value) of every metric above 0 of the profiles read."""
    return sp.positive_values(profiles, field=field)
