"""Word counts per window without late records, judged by topic partition.

A record is late when it trails the largest time among lower offsets of its
topic partition by more than a window.  Spark's own watermark is one time for
the whole stream and moves between micro-batches, so what it drops depends on how
the input is cut.  Here every micro-batch stores one time per topic partition,
and its records are judged in offset order from there on.  The result is the
same however the input is cut.

Counts of a window can still grow until every topic partition is more than a
window past its end.  Then the window is closed and its counts are appended, once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordstream.operators.counts import windowed_counts
from wordstream.operators.records import with_summary
from wordstream.operators.sequences import with_running_max_before
from wordstream.operators.tokens import explode_tokens
from wordstream.session import exists, list_names, store_once
from wordstream.streaming.change_table import ChangeTable
from wordstream.streaming.runner import QueryGroup, trigger_options

PARTITION = ["topic", "partition"]
PROGRESS_SCHEMA = "topic string, partition int, reached timestamp"
COUNT_SCHEMA = "window_start timestamp, window_end timestamp, token string, n bigint"
# Offsets of a topic partition whose running maximum one task works out.
OFFSETS = 1 << 20


class OnTimeCounts:
    """The counts, closed windows and progress of the job, below one folder."""

    def __init__(self, spark: SparkSession, out_dir: str, size: int = 3600):
        self.spark, self.out_dir, self.size = spark, out_dir, size
        self.delay = F.expr(f"INTERVAL {int(size)} SECONDS")
        self.counts = ChangeTable(spark, f"{out_dir}/counts", COUNT_SCHEMA, ["window_start", "token"], self._day("window_start"))

    @staticmethod
    def _day(time: str) -> Column:
        return F.floor(F.unix_micros(time) / 86_400_000_000)

    def _progress(self, batch: int) -> DataFrame:
        """The largest time of every topic partition after a batch; null where it has no record yet."""
        return self.spark.read.schema(PROGRESS_SCHEMA).parquet(f"{self.out_dir}/progress/batch={batch}")

    def start(self, partitions: DataFrame) -> None:
        """Begin with the topic partitions that exist, so that windows wait for those without records too."""
        store_once(partitions.select(*PARTITION).distinct().withColumn("reached", F.lit(None).cast("timestamp")),
                   f"{self.out_dir}/progress/batch=-1")

    def run_batch(self, records: DataFrame, batch: int) -> None:
        """Count a micro-batch; each partition's offsets must be above those of earlier batches.

        Every output is a folder of the batch, made from the batch and the
        folders of the one before, so a batch that was cut short can run again.
        """
        if exists(self.spark, f"{self.out_dir}/closed/batch={batch}"):
            return
        before = self._progress(batch - 1)
        reached = records.groupBy(*PARTITION).agg(F.max("timestamp").alias("__now"))
        after = before.join(reached, PARTITION, "full").select(*PARTITION, F.greatest("reached", "__now").alias("reached"))
        store_once(after.coalesce(1), f"{self.out_dir}/progress/batch={batch}")
        self._count(records, before, batch)
        self._close(batch, self._passed(batch - 1), self._passed(batch))

    def _count(self, records: DataFrame, before: DataFrame, batch: int) -> None:
        rows = with_running_max_before(with_summary(records), PARTITION, "offset", "timestamp", OFFSETS, "__ahead")
        rows = rows.join(F.broadcast(before), PARTITION, "left")
        ahead = F.greatest("__ahead", "reached")
        on_time = rows.where(ahead.isNull() | (F.col("timestamp") >= ahead - self.delay))
        new = windowed_counts(explode_tokens(on_time, keep=["timestamp"]), "words", self.size, value_name="token")
        windows = records.select(F.window("timestamp", f"{self.size} seconds")["start"].alias("start")).distinct()
        days = [r.day for r in windows.select(self._day("start").alias("day")).distinct().collect()]
        old = self.counts.read(batch - 1, days).select("window_start", "token", F.col("n").alias("__old"))
        totals = new.join(old, ["window_start", "token"], "left").withColumn("n", F.col("n") + F.coalesce("__old", F.lit(0)))
        self.counts.add(batch, totals)

    def _passed(self, batch: int):
        """The time that no on-time record of any partition can be before, or None while one has no record."""
        row = self._progress(batch).agg(F.count_if(F.col("reached").isNull()).alias("silent"),
                                        (F.min("reached") - self.delay).alias("passed")).first()
        return None if row.silent else row.passed

    def _close(self, batch: int, earlier, now, counted: int | None = None) -> None:
        """Append the counts of the windows that ended after ``earlier`` and up to ``now``."""
        ended = F.lit(False) if now is None else F.col("window_end") <= F.lit(now)
        if earlier is not None:
            ended &= F.col("window_end") > F.lit(earlier)
        store_once(self.counts.read(batch if counted is None else counted).where(ended), f"{self.out_dir}/closed/batch={batch}")

    def end_of_input(self) -> None:
        """Close the windows that end a window before the largest time of all, when no more records will come."""
        done = max(int(n[6:]) for n in list_names(self.spark, f"{self.out_dir}/progress") if n.startswith("batch="))
        last = self._progress(done).agg(F.max("reached") - self.delay).first()[0]
        self._close(-1, self._passed(done), last, done)

    def closed(self) -> DataFrame:
        """The counts of all closed windows."""
        return self.spark.read.schema(COUNT_SCHEMA).parquet(f"{self.out_dir}/closed").drop("batch")


def start_on_time_counts(records: DataFrame, partitions: DataFrame, out_dir: str, checkpoint_dir: str, size: int = 3600,
                         merge_every: int = 32, available_now: bool = False,
                         interval_seconds: float | None = None) -> QueryGroup:
    """Count a stream that holds each record once, as the raw table's does.

    ``partitions`` lists the topic partitions of the subscribed topics.
    """
    job = OnTimeCounts(records.sparkSession, out_dir, size)
    job.start(partitions)

    def handle(batch: DataFrame, batch_id: int) -> None:
        job.run_batch(batch, batch_id)
        if (batch_id + 1) % merge_every == 0:
            job.counts.merge(batch_id)

    group = QueryGroup(records.sparkSession)
    group.add(records.writeStream.queryName("on_time_counts").option("checkpointLocation", checkpoint_dir)
              .foreachBatch(handle).trigger(**trigger_options(available_now, interval_seconds)).start())
    return group
