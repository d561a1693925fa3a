"""Share-of-total reports: the numbers behind a pie chart, ready to print."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordstream.functions.labels import date_label, share, share_label
from wordstream.operators.sequences import top_k_per_group
from wordstream.session import exists

SLICES_PER_TASK = 1_000_000


def share_of_total(slices: DataFrame, group: str, amount: str = "amount") -> DataFrame:
    """Add ``total``, ``share`` and ``share_label`` per ``group``.

    The total sums the non-NULL amounts of the group; a NULL amount or a zero
    total gives a NULL share and label.  Totals are aggregated and joined, so a
    window's whole vocabulary never meets in one task.
    """
    totals = slices.groupBy(F.col(group).alias("__group")).agg(F.sum(amount).alias("total"))
    out = slices.join(totals, F.col(group).eqNullSafe(F.col("__group")), "left").drop("__group")
    return out.withColumn("share", share(F.col(amount), F.col("total"))) \
              .withColumn("share_label", share_label(F.col(amount), F.col("total")))


def report_slices(slices: DataFrame) -> DataFrame:
    """Per slice of a report: its share of the report total, labels and date."""
    distinct = slices.dropDuplicates()
    shared = share_of_total(distinct, "report_id")
    return shared.select("report_id", "slice_no", "title", date_label(F.col("requested_on")).alias("date_label"),
                         "label", "amount", "share", "share_label")


def balanced_labels(slices: DataFrame) -> DataFrame:
    """Per slice, a percentage label; the labels of a report add up to exactly 100.0 %.

    Every slice first gets its share rounded down to a tenth of a percent.  The
    tenths that are missing go to the slices that lost most, equal ones by slice
    number.  At most 1000 can be missing, so only that many candidates of a report
    are ever ranked in one task.  Amounts below zero count as missing ones.
    """
    rows = slices.select("report_id", "slice_no", "label", "amount").dropDuplicates(["report_id", "slice_no"])
    rows = rows.withColumn("__part", F.when(F.col("amount") >= 0, F.col("amount").cast("decimal(38,0)") * 1000))
    totals = rows.groupBy("report_id").agg((F.sum("__part") / 1000).cast("decimal(38,0)").alias("__total"))
    rows = rows.join(totals.where("__total > 0"), "report_id", "left")
    rows = rows.withColumn("__lost", F.expr("__part % __total")).withColumn("__tenths", F.expr("__part div __total"))
    missing = rows.groupBy("report_id").agg((1000 - F.sum("__tenths")).alias("__missing"))
    ranked = top_k_per_group(rows.where("__lost > 0").select("report_id", "slice_no", "__lost"), ["report_id"],
                             [F.desc("__lost"), "slice_no"], 1000, "__place", salt_on="slice_no")
    raised = ranked.join(missing, "report_id").where("__place <= __missing").select("report_id", "slice_no", F.lit(1).alias("__more"))
    rows = rows.join(raised, ["report_id", "slice_no"], "left")
    tenths = F.col("__tenths") + F.coalesce("__more", F.lit(0))
    label = F.concat(F.floor(tenths / 10).cast("string"), F.lit("."), (tenths % 10).cast("string"), F.lit("%"))
    return rows.select("report_id", "slice_no", "label", "amount", label.alias("share_label"))


def new_report_id() -> str:
    """A random 32-digit hex id naming one report run."""
    return uuid.uuid4().hex


def write_reports(reports: DataFrame, path: str) -> None:
    """Write report rows partitioned by report_id, replacing only the reports written.

    A folder and a file per report cost far more than their few rows.  So reports are
    dealt over all shuffle partitions, however few bytes they hold, and each is written
    by one task; only a report with more than ``SLICES_PER_TASK`` slices takes several.
    Replacing moves every report's folder once more, one by one, so a new ``path`` does without.
    """
    spark = reports.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = reports.repartition(tasks, "report_id", F.floor(F.col("slice_no") / SLICES_PER_TASK))
    writer = dealt.write.partitionBy("report_id")
    if exists(spark, path):
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def read_reports(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Reports written by ``write_reports``.

    Spark lists up to 10,000 folders in a task each; here a task lists many of them.
    """
    listing = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(listing)
    spark.conf.set(listing, spark.conf.get("spark.sql.shuffle.partitions"))
    try:
        return spark.read.schema(schema).parquet(path)
    finally:
        spark.conf.set(listing, before)
