"""Streaming jobs over one snapshot folder."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from ..session import work_root
from ..streaming.movements import StreamLayout, run_ingest


def movement_stream_ingest(spark: SparkSession, root: str, stream_dir: str | None = None) -> DataFrame:
    """Stream the movement exports of `root` into a clean movement table and a quarantine.

    The stream's folder (tables and checkpoints) is derived from `root`, so
    calling this again resumes from the checkpoint and returns the same table.
    """
    folder = stream_dir or f"{work_root(spark)}/streams/movements-{hashlib.sha256(root.encode()).hexdigest()[:12]}"
    return run_ingest(spark, root, StreamLayout(folder))
