"""Running word counts whose windows become daily ones once their day is past.

A table of hourly counts grows by a vocabulary every hour.  Few readers need
hours of days long gone, so this job keeps windows for the newest days only and
adds up those of earlier days.  The newest day is that of the largest time seen so
far, so what the table ends up with doesn't depend on how the input is cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordstream.operators.counts import windowed_counts
from wordstream.operators.records import with_summary
from wordstream.operators.tokens import explode_tokens
from wordstream.session import store_once
from wordstream.streaming.change_table import ChangeTable
from wordstream.streaming.runner import QueryGroup, trigger_options

COUNT_SCHEMA = "window_start timestamp, window_end timestamp, token string, n bigint"
KEYS = ["window_start", "window_end", "token"]
DAY = 86_400_000_000  # microseconds


def day_number(time: str) -> Column:
    """Days since 1970, in UTC."""
    return F.floor(F.unix_micros(time) / DAY)


class RolledCounts:
    """The counts below one folder: windows of ``size`` seconds for ``recent_days`` days, daily ones before."""

    def __init__(self, spark: SparkSession, out_dir: str, size: int = 3600, recent_days: int = 2):
        if 86_400 % size:
            raise ValueError("windows must divide a day")
        self.spark, self.out_dir, self.size, self.recent_days = spark, out_dir, size, recent_days
        self.table = ChangeTable(spark, f"{out_dir}/counts", COUNT_SCHEMA, KEYS, day_number("window_start"))

    def _first_recent(self, batch: int) -> int | None:
        """The first day that still has its windows after a batch; None before any record."""
        if batch < 0:
            return None
        newest = self.spark.read.schema("newest bigint").parquet(f"{self.out_dir}/days/batch={batch}").first().newest
        return None if newest is None else newest - self.recent_days + 1

    def run_batch(self, records: DataFrame, batch: int) -> None:
        """Count a micro-batch, and merge the windows of days that it makes past ones.

        Everything is made from the batch and the state after the one before, and
        the changes appear at once, so a batch that was cut short can run again.
        """
        if self.table.has(batch):
            return
        before = self._first_recent(batch - 1)
        newest = F.greatest(F.max(day_number("timestamp")), F.lit(None if before is None else before + self.recent_days - 1))
        store_once(records.agg(newest.cast("bigint").alias("newest")), f"{self.out_dir}/days/batch={batch}")
        recent = self._first_recent(batch)
        new = windowed_counts(explode_tokens(with_summary(records), keep=["timestamp"]), "words", self.size,
                              value_name="token").persist()
        days = {r.day for r in new.select(day_number("window_start").alias("day")).distinct().collect()}
        if before is not None and before < recent:
            days |= {day for day in self.table.part_numbers(batch - 1) if before <= day < recent}
        self.table.add(batch, self._changed(self.table.read(batch - 1, sorted(days)), new, recent))
        new.unpersist()

    def _changed(self, old: DataFrame, new: DataFrame, recent: int | None) -> DataFrame:
        """The counts that differ once ``new`` ones are added and past days merged."""
        day = day_number("window_start")
        past = day < F.lit(recent)
        start = F.when(past, F.timestamp_micros(day * DAY)).otherwise(F.col("window_start"))
        end = F.when(past, F.timestamp_micros((day + 1) * DAY)).otherwise(F.col("window_end"))
        moved = (start != F.col("window_start")) | (end != F.col("window_end"))
        old, new = old.withColumn("__changes", moved), new.withColumn("__changes", F.lit(True))
        totals = old.unionByName(new).groupBy(start.alias("window_start"), end.alias("window_end"), "token").agg(
            F.sum("n").alias("n"), F.max("__changes").alias("__changes"))
        gone = old.where("__changes").withColumn("deleted", F.lit(True))
        kept = totals.where("__changes").withColumn("deleted", F.lit(False))
        return kept.unionByName(gone).drop("__changes")


def start_rolled_counts(records: DataFrame, out_dir: str, checkpoint_dir: str, size: int = 3600, recent_days: int = 2,
                        merge_every: int = 32, available_now: bool = False,
                        interval_seconds: float | None = None) -> QueryGroup:
    """Count a stream that holds each record once, as the raw table's does."""
    job = RolledCounts(records.sparkSession, out_dir, size, recent_days)

    def handle(batch: DataFrame, batch_id: int) -> None:
        job.run_batch(batch, batch_id)
        if (batch_id + 1) % merge_every == 0:
            job.table.merge(batch_id)

    group = QueryGroup(records.sparkSession)
    group.add(records.writeStream.queryName("rolled_counts").option("checkpointLocation", checkpoint_dir)
              .foreachBatch(handle).trigger(**trigger_options(available_now, interval_seconds)).start())
    return group
