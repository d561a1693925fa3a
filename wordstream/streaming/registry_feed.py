"""Applying the registry's change feed: to the registry table, and as a stream.

The stream keeps the last change of every id, deletes as tombstones, so the table
is the same however the feed was cut into batches.  ``change_seq`` alone decides
which change is the last; one that arrives late alters nothing.  Every batch also
stores a checksum of the whole table, worked out from the rows it changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordstream.operators.registry import FIELDS, RECORD_COLUMNS, distinct_changes, last_changes
from wordstream.session import store_once
from wordstream.sources.tables import REGISTRY_SCHEMA
from wordstream.streaming.change_table import ChangeTable
from wordstream.streaming.runner import QueryGroup, trigger_options

FEED_SCHEMA = "id bigint, tombstone boolean, nome string, email string, resumo string, change_seq bigint"
# Ids that share a part of a registry table.
ID_RANGE = 1 << 20


def registry_table(spark: SparkSession, path: str, schema: str = REGISTRY_SCHEMA, ids: int = ID_RANGE) -> ChangeTable:
    """A registry stored by ranges of ``ids`` ids."""
    return ChangeTable(spark, path, schema, ["id"], F.floor(F.col("id") / ids))


def merge_feed(table: ChangeTable, changes: DataFrame, batch: int) -> list[int]:
    """Upsert and delete ``changes`` as number ``batch``; writes, and returns, only the id ranges they touch."""
    last = last_changes(distinct_changes(changes))
    table.add(batch, last.select(*RECORD_COLUMNS, (F.col("op") == "delete").alias("deleted")))
    return table.merge(batch)


def with_tombstones(changes: DataFrame) -> DataFrame:
    """The last change of every id; a deleted one is a tombstone without fields."""
    last, gone = last_changes(distinct_changes(changes)), F.col("op") == "delete"
    return last.select("id", gone.alias("tombstone"), *[F.when(~gone, F.col(f)).alias(f) for f in FIELDS], "change_seq")


def checksum(rows: DataFrame) -> tuple[int, int]:
    """Number of rows and a digest that does not depend on their order."""
    columns = sorted(rows.columns)
    # Nulls do not enter a hash, so that their places are hashed as well.
    digest = F.bit_xor(F.xxhash64(*columns, *[F.col(c).isNull() for c in columns]))
    return tuple(rows.agg(F.count(F.lit(1)), F.coalesce(digest, F.lit(0))).first())


class ChangeFeed:
    """The stream's table and its checksums, below one folder."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark, self.out_dir = spark, out_dir
        self.table = registry_table(spark, f"{out_dir}/table", FEED_SCHEMA)

    def apply(self, changes: DataFrame, batch: int) -> None:
        """Apply a micro-batch; running it again changes nothing."""
        new = with_tombstones(changes)
        parts = [r.part for r in new.select(self.table.part.alias("part")).distinct().collect()]
        old = self.table.read(batch - 1, parts)
        later = new.join(old.select("id", F.col("change_seq").alias("known")), "id", "left") \
                   .where("known IS NULL OR change_seq > known").drop("known")
        self.table.add(batch, later)
        written = self.table.added(batch)
        rows, digest = self.stored_checksum(batch - 1)
        (added, come), (replaced, gone) = checksum(written), checksum(old.join(written.select("id"), "id", "left_semi"))
        total = self.spark.createDataFrame([(rows + added - replaced, digest ^ come ^ gone)], "n bigint, digest bigint")
        store_once(total.coalesce(1), f"{self.out_dir}/checksums/batch={batch}")

    def stored_checksum(self, batch: int) -> tuple[int, int]:
        """The table's checksum as batches kept it up to ``batch``."""
        if batch < 0:
            return 0, 0
        return tuple(self.spark.read.schema("n bigint, digest bigint")
                     .parquet(f"{self.out_dir}/checksums/batch={batch}").select("n", "digest").first())

    def verify(self, changes: DataFrame | None = None) -> None:
        """Raise an error unless the table, the stored checksum and, where given,
        the result of all ``changes`` read so far agree."""
        expected = self.stored_checksum(self.table.last_batch())
        if checksum(self.table.read()) != expected:
            raise RuntimeError(f"{self.out_dir}: rows of the table differ from those the batches wrote")
        if changes is not None and checksum(with_tombstones(changes)) != expected:
            raise RuntimeError(f"{self.out_dir}: the table differs from the result of all changes")


def start_change_feed(changes: DataFrame, out_dir: str, checkpoint_dir: str, merge_every: int = 32,
                      available_now: bool = False, interval_seconds: float | None = None) -> QueryGroup:
    """Apply the feed's micro-batches to the table below ``out_dir``."""
    feed = ChangeFeed(changes.sparkSession, out_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        feed.apply(batch, batch_id)
        if (batch_id + 1) % merge_every == 0:
            feed.table.merge(batch_id)

    group = QueryGroup(changes.sparkSession)
    group.add(changes.writeStream.queryName("registry_changes").option("checkpointLocation", checkpoint_dir)
              .foreachBatch(handle).trigger(**trigger_options(available_now, interval_seconds)).start())
    return group


def read_registry(spark: SparkSession, out_dir: str) -> DataFrame:
    """The registry the landed changes describe: id, fields and deciding change_seq."""
    return ChangeFeed(spark, out_dir).table.read().where("NOT tombstone").drop("tombstone")
