"""Session construction and the shared working folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "wordstream",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with UTC time, AQE and a RocksDB state store.

    ``shuffle_partitions`` should be sized so one shuffle partition stays in the
    low hundreds of megabytes at the target scale; AQE coalesces small ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Checkpoints, sink tables and lineage cuts of the jobs live below it, so
    they survive the loss of any executor.  The setting must be present.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return path


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A sub-folder of the shared folder for one job's outputs and checkpoints."""
    return os.path.join(shared_dir(spark), *parts)


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder below the shared folder for one run of ``job``."""
    return job_dir(spark, "runs", f"{job}-{uuid.uuid4().hex}")


def _hadoop_path(spark: SparkSession, path: str):
    """``path`` and its file system, as Hadoop objects."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of folder ``path`` on any Hadoop file system."""
    folder, fs = _hadoop_path(spark, path)
    if not fs.exists(folder):
        return []
    return [status.getPath().getName() for status in fs.listStatus(folder)]


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is there, on any Hadoop file system."""
    target, fs = _hadoop_path(spark, path)
    return fs.exists(target)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder ``path`` where it is missing, so that a stream can watch it."""
    target, fs = _hadoop_path(spark, path)
    fs.mkdirs(target)


def store_once(df: DataFrame, path: str, partition_by=(), rows_per_file: int = 0) -> None:
    """Write ``df`` as the folder ``path``, unless that folder is there already.

    ``rows_per_file`` limits the rows of one file; 0 sets no limit.

    The rows are written to a hidden folder next to it, which then takes the
    name ``path``.  So the folder appears whole or not at all, and a batch that
    is run again after a crash adds no files: neither readers of the parent
    folder nor streams over it see a row twice.
    """
    spark = df.sparkSession
    target, fs = _hadoop_path(spark, path)
    if fs.exists(target):
        return
    attempt = os.path.join(os.path.dirname(path), f"_attempt-{uuid.uuid4().hex}")
    df.write.partitionBy(*partition_by).option("maxRecordsPerFile", rows_per_file).parquet(attempt)
    if not fs.rename(_hadoop_path(spark, attempt)[0], target):
        raise RuntimeError(f"could not move {attempt} to {path}")
