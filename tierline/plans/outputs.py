"""Writing job outputs as committed Parquet tables.

Each call writes a new folder under the session's output folder (see
`tierline.session.work_root`), so a rerun never overwrites a table another
reader may hold, and reads the committed table back: callers continue from
the stored rows, which also cuts the lineage of what came before.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from ..session import work_root


def table_folder(df: DataFrame, name: str) -> str:
    return f"{work_root(df.sparkSession)}/tables/{name}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, name: str, partitions: int | None = None) -> DataFrame:
    """Write `df` as a new Parquet table named `name` and return the written rows.

    `partitions`, when given, coalesces the output to at most that many files
    (for small report tables); large tables keep the plan's partitioning.
    """
    out = df.coalesce(partitions) if partitions else df
    path = table_folder(df, name)
    out.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
