"""The per-batch statistics job over received text lines.

Each micro-batch is counted on its own inside ``foreachBatch``: a streaming
aggregate would carry counts from batch to batch.  A micro-batch writes its
counts to its own folder, replaced if the batch is retried, and prints a
ten-row preview per statistic and batch.  A batch interval that straddles two
micro-batches leaves partial counts in both folders; :func:`read_line_stats`
adds them up, so the result is the same however the input was cut.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordstream.plans.lines import line_statistics, preview
from wordstream.streaming.runner import QueryGroup, trigger_options

COUNT_SCHEMA = "statistic string, batch_start timestamp, key string, n bigint"


def print_preview(counts: DataFrame, k: int = 10) -> None:
    """Print each statistic and batch's first ``k`` rows with the batch time.

    Rows come one partition at a time, so a backlog never fills the driver.
    """
    rows = preview(counts, k).orderBy("statistic", "batch_start", "rank").toLocalIterator()
    current = None
    for row in rows:
        if (row.statistic, row.batch_start) != current:
            current = (row.statistic, row.batch_start)
            print(f"-------------------------------------------\n"
                  f"Time: {row.batch_start}  ({row.statistic})\n"
                  f"-------------------------------------------")
        print(f"({row.key!r}, {row.n})")


def start_line_stats(lines: DataFrame, out_dir: str, checkpoint_dir: str, seconds: int = 10,
                     show_preview: bool = True, available_now: bool = False,
                     interval_seconds: float | None = 10) -> QueryGroup:
    """Start the per-batch job; each micro-batch lands in ``out_dir/micro_batch=<id>``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = line_statistics(batch, seconds).persist()
        counts.write.mode("overwrite").parquet(os.path.join(out_dir, f"micro_batch={batch_id}"))
        if show_preview:
            print_preview(counts)
        counts.unpersist()

    group = QueryGroup(lines.sparkSession)
    writer = (lines.writeStream.queryName("line_stats").option("checkpointLocation", checkpoint_dir)
              .foreachBatch(handle).trigger(**trigger_options(available_now, interval_seconds)))
    group.add(writer.start())
    return group


def read_line_stats(spark, out_dir: str) -> DataFrame:
    """Counts per statistic, batch and key, summed over the micro-batch folders."""
    parts = spark.read.schema(COUNT_SCHEMA).parquet(out_dir)
    return parts.groupBy("statistic", "batch_start", "key").agg(F.sum("n").cast("long").alias("n"))
