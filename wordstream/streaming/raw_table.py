"""Landing broker records in a raw table, each record once.

A re-delivered batch repeats rows with the same (topic, partition, offset).
The table itself is the memory of what was seen: a micro-batch is
de-duplicated in itself and anti-joined with the rows landed before.  Rows lie
in folders by topic partition and range of offsets, and only the folders that
the batch has offsets in are read, so the look-up stays as small as the batch
while the table grows.

Within a folder, files hold stretches of rising offsets.  After each batch the
times that its files cover are noted, so that :func:`replay_from` can read the
records from a chosen time on and leave older files alone.

Counting and mail jobs stream from this table (:func:`stream_raw`) and need no
memory of records of their own.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordstream.session import exists, list_names, make_folder, store_once
from wordstream.sources.tables import RECORD_SCHEMA
from wordstream.sources.topics import RECORD_KEY
from wordstream.streaming.runner import QueryGroup, trigger_options

# Offsets of a topic partition that share a folder.
OFFSET_RANGE = 1 << 20
FOLDERS = ["log", "offsets"]
# Records in a file at most: the stretch of offsets whose times are noted together.
STRETCH = 1 << 16
TIMES_SCHEMA = ("topic string, partition int, path string, first_offset bigint, last_offset bigint, "
                "first_time timestamp, last_time timestamp")
DAY_MICROS = 86_400_000_000


def _with_folders(records: DataFrame) -> DataFrame:
    return records.withColumn("log", F.concat_ws("-", "topic", "partition")) \
                  .withColumn("offsets", F.floor(F.col("offset") / OFFSET_RANGE).cast("long"))


def landed_keys(batch: DataFrame, raw_dir: str) -> DataFrame | None:
    """Keys of the landed rows in the folders that ``batch`` has offsets in.

    The list of folders holds one entry per million offsets of the batch.
    """
    spark = batch.sparkSession
    if not any(name.startswith("batch=") for name in list_names(spark, raw_dir)):
        return None
    ranges = _with_folders(batch.select(*RECORD_KEY)).groupBy("log").agg(F.collect_set("offsets").alias("offsets"))
    touched = [(F.col("log") == row.log) & F.col("offsets").isin(row.offsets) for row in ranges.collect()]
    rows = spark.read.schema(f"{RECORD_SCHEMA}, batch bigint, log string, offsets bigint").parquet(raw_dir)
    return rows.where(reduce(lambda a, b: a | b, touched, F.lit(False))).select(*RECORD_KEY)


def new_records(batch: DataFrame, landed: DataFrame | None) -> DataFrame:
    """Rows of ``batch``, each record once, whose key is not among ``landed``."""
    fresh = batch.dropDuplicates(RECORD_KEY)
    return fresh if landed is None else fresh.join(landed, RECORD_KEY, "left_anti")


def start_raw_landing(records: DataFrame, raw_dir: str, checkpoint_dir: str, available_now: bool = False,
                      interval_seconds: float | None = None, stretch: int = STRETCH,
                      on_landed: Callable[[DataFrame, DataFrame, int], None] | None = None) -> QueryGroup:
    """Append each new record of the stream to the raw table at ``raw_dir``.

    ``on_landed`` is called with the rows read, the records landed and the batch's
    number after every batch, and again if the batch is repeated after a crash.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        target = os.path.join(raw_dir, f"batch={batch_id}")
        if not exists(spark, target):
            rows = _with_folders(new_records(batch, landed_keys(batch, raw_dir)))
            store_once(rows.repartition(*FOLDERS).sortWithinPartitions(*FOLDERS, "offset"), target, FOLDERS, stretch)
        note_times(spark, raw_dir)
        if on_landed:
            on_landed(batch, read_raw(spark, target), batch_id)

    make_folder(records.sparkSession, raw_dir)
    group = QueryGroup(records.sparkSession)
    group.add(records.writeStream.queryName("raw_landing").option("checkpointLocation", checkpoint_dir)
              .foreachBatch(handle).trigger(**trigger_options(available_now, interval_seconds)).start())
    return group


def _reader(reader):
    return reader.schema(RECORD_SCHEMA).option("recursiveFileLookup", True)


def read_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The raw table: one row per record, the seven broker columns."""
    return _reader(spark.read).parquet(raw_dir)


def stream_raw(spark: SparkSession, raw_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw table as a stream of records, each of them once."""
    reader = _reader(spark.readStream)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(raw_dir)


def _times_dir(raw_dir: str) -> str:
    # Readers of the raw table pass over folders that begin with an underscore.
    return os.path.join(raw_dir, "_times", "files")


def note_times(spark: SparkSession, raw_dir: str) -> None:
    """Note the offsets and times of every file in the batches that have no such note yet."""
    noted = set(list_names(spark, _times_dir(raw_dir)))
    for name in list_names(spark, raw_dir):
        if name.startswith("batch=") and name not in noted:
            files = read_raw(spark, os.path.join(raw_dir, name)) \
                .groupBy("topic", "partition", F.col("_metadata.file_path").alias("path")) \
                .agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
                     F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"))
            store_once(files.coalesce(1), os.path.join(_times_dir(raw_dir), name))


def file_times(spark: SparkSession, raw_dir: str, topics=None) -> DataFrame:
    """One row per file of the raw table, with the offsets and times it covers."""
    note_times(spark, raw_dir)
    make_folder(spark, _times_dir(raw_dir))
    files = spark.read.schema(TIMES_SCHEMA).option("recursiveFileLookup", True).parquet(_times_dir(raw_dir))
    return files.where(F.col("topic").isin(list(topics))) if topics else files


def last_day(spark: SparkSession, raw_dir: str, topics=None) -> Column:
    """00:00 UTC on the day of the newest record, from the noted times; null without records."""
    newest = file_times(spark, raw_dir, topics).agg(F.max(F.unix_micros("last_time"))).first()[0]
    return F.timestamp_micros(F.lit(None if newest is None else newest // DAY_MICROS * DAY_MICROS).cast("long"))


def replay_from(spark: SparkSession, raw_dir: str, start, topics=None) -> DataFrame:
    """The records of ``topics`` (default all) with a time at or after ``start``, late ones included.

    Files whose records are all older stay unread; the driver holds the names of
    the others.  ``start_offset`` is the smallest offset among a topic partition's
    rows, where a reader of the broker must start to miss none of them.
    """
    files = file_times(spark, raw_dir, topics).where(F.col("last_time") >= start).select("path").collect()
    if not files:
        records = spark.createDataFrame([], RECORD_SCHEMA)
    else:
        records = spark.read.schema(RECORD_SCHEMA).parquet(*[row.path for row in files]).where(F.col("timestamp") >= start)
    first = records.groupBy("topic", "partition").agg(F.min("offset").alias("start_offset"))
    return records.join(first, ["topic", "partition"])
