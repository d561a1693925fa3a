"""The windowed statistics job over broker records.

Reads records from a stream that holds each of them once (the raw table that
``streaming/raw_table.py`` lands), so state holds counts and no texts.  Decodes
the payload with an explicit one-field schema, and keeps word, initial and length counts per event-time
window as three separately named streaming queries with one checkpoint
each.  In complete mode late rows are still counted and no state is evicted, so
for a job that runs for months prefer ``update`` mode with the watermark.  In both,
a trigger writes only the counts that it changed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordstream.functions.windows import seconds as duration
from wordstream.operators.counts import STATISTICS, windowed_counts
from wordstream.operators.records import with_summary
from wordstream.operators.tokens import explode_tokens
from wordstream.streaming.change_table import ChangeTable
from wordstream.streaming.runner import QueryGroup, trigger_options

RESULT_SCHEMA = "window_start timestamp, window_end timestamp, value string, n bigint"


def statistic_stream(records: DataFrame, statistic: str, size: int = 3600, drop_late: bool = True) -> DataFrame:
    """Windowed counts of one statistic over a record stream (value as text)."""
    tokens = explode_tokens(with_summary(records), keep=["timestamp"])
    if drop_late:
        tokens = tokens.withWatermark("timestamp", duration(size))
    return windowed_counts(tokens, statistic, size, value_name="value")


def result_table(spark: SparkSession, out_dir: str, statistic: str) -> ChangeTable:
    """The current counts of a statistic, stored by day."""
    day = F.floor(F.unix_micros("window_start") / 86_400_000_000)
    return ChangeTable(spark, os.path.join(out_dir, statistic), RESULT_SCHEMA, ["window_start", "value"], day)


def start_text_stats(records: DataFrame, out_dir: str, checkpoint_dir: str, size: int = 3600,
                     statistics=STATISTICS, output_mode: str = "complete", merge_every: int = 32, available_now: bool = False,
                     interval_seconds: float | None = None) -> QueryGroup:
    """Start one query per statistic, each writing ``out_dir/<statistic>``.

    ``output_mode`` ``complete`` keeps a table of all counts, to which each trigger
    adds those it changed; :func:`read_text_stats` reads it whole at any time.
    ``update`` appends each trigger's changed rows under
    ``out_dir/<statistic>/batch=<id>`` and lets the watermark evict closed windows.
    """
    spark = records.sparkSession
    group = QueryGroup(spark)
    for statistic in statistics:
        complete = output_mode == "complete"
        counts = statistic_stream(records, statistic, size, drop_late=not complete)
        target = os.path.join(out_dir, statistic)
        if complete:
            def sink(batch, batch_id, table=result_table(spark, out_dir, statistic)):
                table.add(batch_id, batch)
                if (batch_id + 1) % merge_every == 0:
                    table.merge(batch_id)
        else:
            def sink(batch, batch_id, target=target):
                batch.write.mode("overwrite").parquet(os.path.join(target, f"batch={batch_id}"))
        writer = (counts.writeStream.queryName(f"text_stats_{statistic}").outputMode("update")
                  .option("checkpointLocation", os.path.join(checkpoint_dir, statistic))
                  .foreachBatch(sink).trigger(**trigger_options(available_now, interval_seconds)))
        group.add(writer.start())
    return group


def read_text_stats(spark, out_dir: str, statistics=STATISTICS) -> DataFrame:
    """The current result tables of the statistics, stacked with their name."""
    tables = [result_table(spark, out_dir, s).read().select(F.lit(s).alias("statistic"), "*") for s in statistics]
    out = tables[0]
    for table in tables[1:]:
        out = out.unionByName(table)
    return out
