"""Comparing the counts in the statistics job's checkpoints with its result tables.

The state in a checkpoint decides what the job counts on from after a restart, and
readers see the result tables.  Both should hold the same counts.  A count that only
one side has, or that differs, was lost or doubled on the way.

Run the comparison while the job is stopped or idle: between a trigger's result
and the commit of its state, the table is one trigger ahead.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordstream.operators.counts import STATISTICS
from wordstream.streaming.text_stats import read_text_stats

COUNT_KEY = ["statistic", "window_start", "value"]


def checkpoint_counts(spark: SparkSession, checkpoint_dir: str, statistics=STATISTICS) -> DataFrame:
    """The counts that the job's last committed triggers left in state."""
    out = None
    for statistic in statistics:
        state = spark.read.format("statestore").load(os.path.join(checkpoint_dir, statistic))
        rows = state.select(F.lit(statistic).alias("statistic"), F.col("key.window.start").alias("window_start"),
                            F.col("key.value").alias("value"), F.col("value.count").alias("n"))
        out = rows if out is None else out.unionByName(rows)
    return out


def compared_counts(state: DataFrame, table: DataFrame) -> DataFrame:
    """Every value on either side with its counts ``state_n`` and ``table_n``; null where a side lacks it."""
    sides = state.select(*COUNT_KEY, F.col("n").alias("state_n"), F.lit(None).cast("long").alias("table_n")).unionByName(
        table.select(*COUNT_KEY, F.lit(None).cast("long").alias("state_n"), F.col("n").alias("table_n")))
    return sides.groupBy(*COUNT_KEY).agg(F.sum("state_n").alias("state_n"), F.sum("table_n").alias("table_n"))


def differing_counts(compared: DataFrame) -> DataFrame:
    """The values whose counts differ or that only one side holds."""
    return compared.where(~F.col("state_n").eqNullSafe(F.col("table_n")))


def audit_windows(compared: DataFrame) -> DataFrame:
    """Values and totals of both sides per statistic and window, and how many values differ."""
    def total(column):
        return F.coalesce(F.sum(column), F.lit(0))
    return compared.groupBy("statistic", "window_start").agg(
        F.count("state_n").alias("state_values"), total("state_n").alias("state_total"),
        F.count("table_n").alias("table_values"), total("table_n").alias("table_total"),
        F.count_if(~F.col("state_n").eqNullSafe(F.col("table_n"))).alias("differing"))


def audit_text_stats(spark: SparkSession, out_dir: str, checkpoint_dir: str, statistics=STATISTICS) -> DataFrame:
    """One row per statistic and window; ``differing`` is 0 everywhere after a sound run."""
    return audit_windows(compared_counts(checkpoint_counts(spark, checkpoint_dir, statistics),
                                         read_text_stats(spark, out_dir, statistics)))
