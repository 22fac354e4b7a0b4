"""Spark session settings and shared storage locations."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"

# Settings every job relies on: UTC rendering of timestamps, adaptive query
# execution (partition coalescing and skew-join splitting at run time), and
# streaming state on disk, since some streams remember every play.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "winprob", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables, stream checkpoints and run artifacts below
    it, so it must be storage every executor can reach (HDFS, S3, ...). When
    it is unset, the SQL warehouse folder (where managed tables live) is used.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir")
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/winprob/{name}-{uuid.uuid4().hex[:12]}"


def job_table(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where a job keeps its table for a data folder; every run has the same place."""
    return f"{shared_dir(spark)}/winprob/tables/{uuid.uuid5(uuid.NAMESPACE_URL, data_dir.rstrip('/')).hex}/{name}"


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """The table's location for a file stream.

    File streams take a folder or a pattern. Written as a pattern, the path
    fits a table stored as one file as well as one stored as a folder of files.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"
