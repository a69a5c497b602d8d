"""Session settings that suit these jobs."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # The movement stream remembers every movement id it has seen, so its
    # state grows with the data: keep it in RocksDB on local disk (snapshotted
    # to the checkpoint) rather than on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "tierline", conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings; `conf` overrides them."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    A cluster must name one, since checkpoints and written intermediate
    tables have to survive the loss of any executor. Only a local session
    without the setting (a test or a laptop run) gets a new private folder,
    which is then set so every later checkpoint of the session lands there.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        current = jdir.get() if jdir.isDefined() else None
    if not current:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        current = tempfile.mkdtemp(prefix="tierline-ckpt-")
        spark.conf.set("spark.checkpoint.dir", current)
    spark.sparkContext.setCheckpointDir(current)
    return current


def work_root(spark: SparkSession) -> str:
    """Folder for job outputs: `spark.tierline.outputDir`, else a `tierline` folder under the checkpoint root."""
    out = spark.conf.get("spark.tierline.outputDir", None)
    if out:
        return out
    return checkpoint_root(spark).rstrip("/") + "/tierline"
