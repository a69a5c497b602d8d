"""Structured Streaming ingest of movement exports.

Movement files land in a folder; a file stream picks them up in arrival
order. Two streaming queries share the source:

* **clean**: rows with a non-empty customer code and a movement time,
  deduplicated by `movement_id` in the state store (a re-delivered copy is
  dropped however late it arrives), appended to a Parquet table.
* **quarantine**: the other rows with the first failing reason (`no_code`,
  then `no_time`), appended to their own Parquet table.

Both sinks are the exactly-once file sink: with the source offsets and the
deduplication state in the checkpoint, restarting from the checkpoint after
a failure replays nothing twice and loses nothing, so the final tables are
the same however often the stream is stopped and resumed.

A batch takes as many files as fit into `BATCH_BYTES`, so the number of
batches follows the size of the exports and not the number of their files.
The ids seen so far are kept in RocksDB on local disk, unless the session
names another state store.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import non_empty, to_timestamp_utc
from ..sources.erp import RAW_MOVEMENTS

MOVEMENT_STREAM_COLUMNS = [f.name for f in RAW_MOVEMENTS.fields]

#: Size of the files that one batch reads, about.
BATCH_BYTES = 1 << 30

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass(frozen=True)
class StreamLayout:
    folder: str

    @property
    def clean(self) -> str:
        return f"{self.folder}/clean"

    @property
    def quarantine(self) -> str:
        return f"{self.folder}/quarantine"

    def checkpoint(self, name: str) -> str:
        return f"{self.folder}/checkpoints/{name}"


def movement_stream(spark: SparkSession, folder: str, pattern: str = "movements*.parquet", files_per_trigger: int | None = None) -> DataFrame:
    """Raw movements of the Parquet files, or folders of part files, in `folder` whose names match `pattern`, as a stream.

    A batch reads `files_per_trigger` files when given, else files of about `BATCH_BYTES`.
    """
    limit = ("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(RAW_MOVEMENTS).option(*limit).parquet(f"{folder.rstrip('/')}/{pattern}")


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams that start inside keep their state in RocksDB, unless the session names a state store."""
    if spark.conf.get(STATE_STORE, None):
        yield
        return
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE)


def quarantine_reason() -> Column:
    return F.when(~non_empty("customer_code"), F.lit("no_code")).when(F.col("moved_at").isNull(), F.lit("no_time"))


def clean_movements(raw: DataFrame) -> DataFrame:
    """Attributable rows, one per movement id, `moved_at` as a timestamp."""
    return (
        raw.filter(quarantine_reason().isNull())
        .dropDuplicates(["movement_id"])
        .select(*[to_timestamp_utc("moved_at").alias("moved_at") if c == "moved_at" else F.col(c) for c in MOVEMENT_STREAM_COLUMNS])
    )


def quarantined_movements(raw: DataFrame) -> DataFrame:
    return raw.withColumn("reason", quarantine_reason()).filter(F.col("reason").isNotNull()).select(
        "movement_id", "reason", *[c for c in MOVEMENT_STREAM_COLUMNS if c != "movement_id"]
    )


def start_ingest(raw: DataFrame, layout: StreamLayout, available_now: bool = True):
    """Start the clean and quarantine queries; returns both handles."""
    def sink(df: DataFrame, path: str, name: str):
        w = df.writeStream.format("parquet").option("checkpointLocation", layout.checkpoint(name)).outputMode("append")
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
        return w.start(path)

    with state_on_disk(raw.sparkSession):
        return sink(clean_movements(raw), layout.clean, "clean"), sink(quarantined_movements(raw), layout.quarantine, "quarantine")


def run_ingest(spark: SparkSession, source_folder: str, layout: StreamLayout, pattern: str = "movements*.parquet") -> DataFrame:
    """Process every file available now (resuming from the checkpoint) and return the clean table."""
    for q in start_ingest(movement_stream(spark, source_folder, pattern), layout):
        q.awaitTermination()
    return spark.read.schema(clean_schema()).parquet(layout.clean)


def clean_schema():
    from pyspark.sql.types import StructField, StructType, TimestampType

    return StructType([
        StructField("moved_at", TimestampType()) if f.name == "moved_at" else f for f in RAW_MOVEMENTS.fields
    ])
