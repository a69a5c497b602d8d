"""Reading and typing the ERP exports.

The raw exports keep times as epoch seconds, money as doubles, and a few
legacy fields as free text. `conform_*` turns each raw DataFrame into the
typed table the operators read: timestamps for times, decimals for money and
quantities, raw text kept where the legacy fallback rules need to see it.
They accept any DataFrame with the raw columns, so a connector, a stream or a
test can feed them as well as a Parquet folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    FloatType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from ..functions.columns import EPOCH_RANGE, MONEY, QUANTITY, non_empty, parse_decimal_text, to_timestamp_utc

RAW_PARTIES = StructType([
    StructField("party_id", StringType()),
    StructField("party_code", StringType()),
    StructField("legal_name", StringType()),
    StructField("registered_at", LongType()),
    StructField("credit_limit", DoubleType()),
    StructField("credit_used", DoubleType()),
])

RAW_MOVEMENTS = StructType([
    StructField("movement_id", StringType()),
    StructField("customer_code", StringType()),
    StructField("event", StringType()),
    StructField("direction", StringType()),
    StructField("cancelled", BooleanType()),
    StructField("moved_at", LongType()),
    StructField("quantity", DoubleType()),
    StructField("brand", StringType()),
    StructField("final_amount", DoubleType()),
    StructField("gross_amount", DoubleType()),
    StructField("total_amount", DoubleType()),
    StructField("plain_amount", StringType()),
])

RAW_RECEIVABLES = StructType([
    StructField("entry_id", StringType()),
    StructField("key_0", StringType()),
    StructField("key_1", StringType()),
    StructField("key_2", StringType()),
    StructField("key_3", StringType()),
    StructField("key_4", StringType()),
    StructField("document_number", LongType()),
    StructField("entry_type", StringType()),
    StructField("replaced", BooleanType()),
    StructField("is_title", BooleanType()),
    StructField("settled", BooleanType()),
    StructField("method_code", StringType()),
    StructField("method", StringType()),
    StructField("due_at", LongType()),
    StructField("paid_at", StringType()),
    StructField("paid_amount", DoubleType()),
    StructField("net_amount", StringType()),
    StructField("initial_amount", DoubleType()),
])

RAW_ALLOWLISTS = StructType([
    StructField("list_id", LongType()),
    StructField("codes", ArrayType(StringType())),
    StructField("updated_at", TimestampType()),
])

RAW_PROFILE_STORE = StructType([
    StructField("doc_id", StringType()),
    StructField("customer_code", StringType()),
    StructField("body", StringType()),
    StructField("source_file", StringType()),
    StructField("imported_at", TimestampType()),
])

RAW_SCHEMAS = {
    "parties": RAW_PARTIES,
    "movements": RAW_MOVEMENTS,
    "receivables": RAW_RECEIVABLES,
    "allowlists": RAW_ALLOWLISTS,
    "profile_store": RAW_PROFILE_STORE,
}

#: Whole movement rows that one task compares at most, about; it holds them all in memory.
COMPARED_ROWS = 500_000

KEY_COLUMNS = ("key_0", "key_1", "key_2", "key_3", "key_4")


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw export (`<root>/<name>.parquet`) with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(os.path.join(root, f"{name}.parquet"))


def conform_parties(raw: DataFrame) -> DataFrame:
    """Typed customer table: one row per party; registration 0 or null is unknown.

    Columns: customer_id, customer_code, name, registered_at (timestamp),
    credit_limit (money). The stored credit use is stale and not loaded.
    """
    reg = F.col("registered_at")
    return raw.select(
        F.col("party_id").alias("customer_id"),
        F.col("party_code").alias("customer_code"),
        F.col("legal_name").alias("name"),
        F.when(reg.isNull() | (reg == 0), F.lit(None).cast("timestamp"))
        .otherwise(to_timestamp_utc(reg))
        .alias("registered_at"),
        F.col("credit_limit").try_cast(MONEY).alias("credit_limit"),
    )


def movement_partitions(raw: DataFrame) -> int | None:
    """Partitions in which to compare all rows of a stored table; None if the session's number is enough.

    Counting a Parquet table reads no column of it.
    """
    needed = -(-raw.count() // COMPARED_ROWS)
    return needed if needed > int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def distinct_movements(movements: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per movement id.

    Re-delivered copies are exact, whole-row copies, so a whole-row `distinct`
    keeps one row per movement id. It plans as a plain hash aggregate over
    the row (code-generated), where deduplicating by the id alone would need a
    sort-based `first` per column. Copies are rare, so rows are shuffled before
    any are compared: a task then holds one partition's rows, not all of a
    large file's. The shuffle hashes every column but floating-point ones (0.0
    and -0.0 are equal), so it spreads evenly however skewed the customer codes
    are; apply filters and projections first so fewer rows and columns cross it.
    `partitions` is for whole rows of large tables (see `movement_partitions`).
    """
    hashed = [f.name for f in movements.schema.fields if not isinstance(f.dataType, (DoubleType, FloatType))]
    return movements.repartition(*([partitions] if partitions else []), *hashed).distinct()


def type_movements(raw: DataFrame) -> DataFrame:
    """Cast raw movement columns to their typed form, row by row (no deduplication).

    A time, amount or quantity too large for its type becomes null; the row stays.
    """
    return raw.select(
        "movement_id",
        "customer_code",
        "event",
        "direction",
        "cancelled",
        to_timestamp_utc("moved_at").alias("moved_at"),
        F.col("quantity").try_cast(QUANTITY).alias("quantity"),
        "brand",
        F.col("final_amount").try_cast(MONEY).alias("final_amount"),
        F.col("gross_amount").try_cast(MONEY).alias("gross_amount"),
        F.col("total_amount").try_cast(MONEY).alias("total_amount"),
        "plain_amount",
    )


def conform_movements(raw: DataFrame, partitions: int | None = None) -> DataFrame:
    """Typed movement table: one row per movement id, text amounts left unresolved."""
    return type_movements(distinct_movements(raw, partitions))


def conform_receivables(raw: DataFrame) -> DataFrame:
    """Typed ledger: due time as a timestamp, raw payment text kept and parsed.

    `has_paid_at` marks a present payment field even when its text is empty or
    unreadable (it still means paid); `paid_time` is the parsed instant, null
    for empty, zero or non-numeric text. Flags keep their nulls.
    """
    paid_num = parse_decimal_text("paid_at")
    paid_secs = F.when((paid_num != 0) & paid_num.between(*EPOCH_RANGE), F.round(paid_num, 6))
    return raw.select(
        "entry_id",
        *KEY_COLUMNS,
        "document_number",
        "entry_type",
        "replaced",
        "is_title",
        "settled",
        "method_code",
        "method",
        to_timestamp_utc("due_at").alias("due_at"),
        "paid_at",
        F.col("paid_at").isNotNull().alias("has_paid_at"),
        F.timestamp_seconds(paid_secs).alias("paid_time"),
        F.col("paid_amount").try_cast(MONEY).alias("paid_amount"),
        "net_amount",
        F.col("initial_amount").try_cast(MONEY).alias("initial_amount"),
    )


def conform_allowlist(raw: DataFrame) -> DataFrame:
    """One row per distinct eligible code over all lists; codes kept exactly."""
    return (
        raw.select(F.explode("codes").alias("customer_code"))
        .filter(F.col("customer_code").isNotNull())
        .distinct()
    )
