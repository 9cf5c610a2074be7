"""Session settings the library relies on.

Timestamps in the lake carry no zone (``TIMESTAMP_NTZ``); a few Spark functions
(``date_trunc``, ``from_unixtime``) still consult the session zone, so jobs pin
it to UTC.  Adaptive execution re-plans joins and coalesces shuffle partitions
at run time, and its skew-join handling splits hot keys such as the shared id
of the mobile fleet.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Readings take some fifteen times their shuffled size in memory; larger shares would be sorted on disk.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # Tables partitioned by day are written without sorting whole rows by day first.
    "spark.sql.maxConcurrentOutputFileWriters": "64",
    # Many small files are looked up by few tasks; by default that takes up to 10,000.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # Older lakes have stamps in nanoseconds, which Spark reads as numbers only.
    "spark.sql.legacy.parquet.nanosAsLong": "true",
}

INITIAL_SHARES = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
SHARE_BYTES = 4 * 1024 * 1024


def build_session(master: str | None = None, app_name: str = "hazelens",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or fetch) a session with the settings the library expects."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    # Python workers import this package; on a cluster it is installed or sent with --py-files.
    conf["spark.executorEnv.PYTHONPATH"] = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_session_conf(spark)
    return spark


def apply_session_conf(spark: SparkSession) -> None:
    """Set the runtime SQL options the jobs rely on (idempotent)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def deal_by_size(spark: SparkSession, *tables: str) -> None:
    """Start shuffles with a share for every ``SHARE_BYTES`` of the stored tables, and no fewer than the session has.

    Adaptive execution puts small shares together, but one that is too large stays whole and is sorted on disk.
    """
    stored = 0
    for table in tables:
        store, path = _file_system(spark, table)
        if store.exists(path):
            stored += store.getContentSummary(path).getLength()
    spark.conf.set(INITIAL_SHARES, str(max(int(spark.conf.get("spark.sql.shuffle.partitions")), stored // SHARE_BYTES)))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``.  Where the session has none, it is a folder in
    the warehouse, which all executors share as well.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        context.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or f"{warehouse}/_scratch")
    return context.getCheckpointDir().rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def _file_system(spark: SparkSession, uri: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def path_exists(spark: SparkSession, uri: str) -> bool:
    """Whether a path exists, through Hadoop's file system (works for any scheme)."""
    store, path = _file_system(spark, uri)
    return bool(store.exists(path))


def is_file(spark: SparkSession, uri: str) -> bool:
    """Whether a path is a single file rather than a folder."""
    store, path = _file_system(spark, uri)
    return bool(store.getFileStatus(path).isFile())


__all__ = ["build_session", "apply_session_conf", "checkpoint_root", "deal_by_size", "fresh_folder", "is_file", "path_exists",
           "RECOMMENDED_CONF"]
