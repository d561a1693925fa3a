"""Broker records: one row per delivered record, Kafka's record layout.

Only ``value`` and ``timestamp`` feed the statistics; the other columns
identify a record.  A record is named by (topic, partition, offset); a
re-delivered batch repeats rows, which the operators count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordstream.sources.tables import RECORD_SCHEMA, stream_parquet

RECORD_KEY = ["topic", "partition", "offset"]
# Up to this many repeated records, their keys are broadcast (some 50 MB).
MAX_BROADCAST_KEYS = 500_000


def _only_topics(records: DataFrame, topics) -> DataFrame:
    if topics:
        return records.where(F.col("topic").isin(list(topics)))
    return records


def read_topics(spark: SparkSession, path: str, topics=None) -> DataFrame:
    """All retained records of ``topics`` (default all) from a record table.

    This is the replay form: it starts from the earliest record and a gap in
    the offsets is no error.  The topic filter reaches the Parquet scan.
    """
    records = spark.read.schema(RECORD_SCHEMA).parquet(path)
    return _only_topics(records, topics)


def read_topics_once(spark: SparkSession, path: str, topics=None,
                     max_broadcast_keys: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """Like :func:`read_topics`, but a record whose row repeats comes once.

    Few records repeat, so payloads are not shuffled to find them: a pass over
    the keys alone counts the repeated ones and names one place (file and row) for
    each.  Of these records, only the row at that place is read.  With more than
    ``max_broadcast_keys`` repeated records, whole rows are compared instead.
    """
    records = read_topics(spark, path, topics)
    # A number for every place; only copies of the same record are told apart by it.
    placed = records.withColumn("__place", F.xxhash64("_metadata.file_path", "_metadata.row_index"))
    repeated = placed.groupBy(*RECORD_KEY).agg(F.min("__place").alias("__kept"), F.count(F.lit(1)).alias("__copies")) \
        .where("__copies > 1").drop("__copies")
    found = repeated.count()
    if found == 0:
        return records
    if found > max_broadcast_keys:
        return records.dropDuplicates()
    return placed.join(F.broadcast(repeated), RECORD_KEY, "left") \
        .where("__kept IS NULL OR __kept = __place").select(records.columns)


def stream_topics(spark: SparkSession, path: str, topics=None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Records of ``topics`` as a stream over a landing folder of record files."""
    records = stream_parquet(spark, path, RECORD_SCHEMA, max_files_per_trigger)
    return _only_topics(records, topics)


def kafka_topics(spark: SparkSession, servers: str, topics, *, stream: bool = True,
                 starting_offsets: str = "latest", max_offsets_per_trigger: int | None = None,
                 min_partitions: int | None = None) -> DataFrame:
    """Records of ``topics`` straight from Kafka, as a stream or a batch.

    Starts at ``starting_offsets`` (``latest`` for live counting, ``earliest``
    to replay) and tolerates offsets lost to retention.  Needs the Kafka
    connector on the classpath.
    """
    source = spark.readStream if stream else spark.read
    reader = (source.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", "false"))
    if max_offsets_per_trigger and stream:
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", int(min_partitions))
    return reader.load().select("key", "value", "topic", "partition", "offset",
                                "timestamp", "timestampType")
