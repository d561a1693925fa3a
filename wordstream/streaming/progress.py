"""What each trigger of the statistics job read, skipped and counted.

The landing step reads the source, so it sees repeated rows and knows which
records are new.  One row per trigger is stored in a folder of its own, built from
the trigger's rows and the row of the trigger before.  A trigger that is repeated
after a crash finds its folder or writes it anew, so none is lost or doubled.
The figures are counted from stored rows rather than observed on the way, because
observed ones count a task twice when its executor is lost.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordstream.functions.text import split_tokens
from wordstream.operators.records import with_summary
from wordstream.session import exists, make_folder, store_once

METRICS = "trigger_no bigint, rows_read bigint, records bigint, no_summary bigint, tokens bigint, backlog bigint"
STORED = f"{METRICS}, read_so_far bigint"


@dataclass
class TriggerMetrics:
    """The table of metrics at ``path``; ``available`` gives the number of rows the source holds by now.

    Pass :meth:`record` to the landing job as ``on_landed``, from its first trigger on.
    """

    path: str
    available: Callable[[], int]

    def record(self, batch: DataFrame, landed: DataFrame, batch_id: int) -> None:
        """Store the row of a trigger: ``batch`` as read, and the new records that ``landed``."""
        spark = batch.sparkSession
        target = f"{self.path}/batch={batch_id}"
        if exists(spark, target):
            return
        number, so_far = 0, 0
        if batch_id > 0:
            last = spark.read.schema(STORED).parquet(f"{self.path}/batch={batch_id - 1}").first()
            number, so_far = last.trigger_no, last.read_so_far
        rows = batch.count()
        found = with_summary(landed).agg(
            F.count(F.lit(1)).alias("records"), F.count_if(F.col("summary").isNull()).alias("no_summary"),
            F.coalesce(F.sum(F.when(F.col("summary").isNotNull(), F.size(split_tokens(F.col("summary"))))),
                       F.lit(0)).alias("tokens")).first()
        so_far += rows
        row = (number + (rows > 0), rows, found.records, found.no_summary, found.tokens, self.available() - so_far, so_far)
        store_once(spark.createDataFrame([row], STORED).coalesce(1), target)


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    """One row per trigger that read rows, numbered from 1."""
    make_folder(spark, path)
    rows = spark.read.schema(STORED).option("recursiveFileLookup", True).parquet(path)
    return rows.where("rows_read > 0").drop("read_so_far")
