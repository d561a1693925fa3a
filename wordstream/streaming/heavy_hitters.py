"""The most frequent tokens of an endless stream, in memory of fixed size.

Every micro-batch is reduced to one frequent-items summary and merged with the
summary of the batch before.  The summary's size follows from the allowed error
alone.  The result is stored under the batch's id, so a batch that is run again
is not merged twice.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordstream.operators.records import with_summary
from wordstream.operators.tokens import explode_tokens
from wordstream.session import exists, list_names, store_once
from wordstream.streaming.runner import QueryGroup, trigger_options


def summary_items(eps: float) -> int:
    """Items a summary needs to be off by less than half of ``eps`` of all tokens.

    A summary of M items is off by at most 3.5/M.
    """
    return 1 << math.ceil(math.log2(7 / eps))


def most_hitters(phi: float, eps: float) -> int:
    """How many tokens can make up ``phi`` less ``eps`` of all tokens each."""
    return math.ceil(1 / (phi - eps))


def frequent(top: Column, total: Column, phi: float, eps: float) -> Column:
    """The items of ``top`` whose estimated count is at least ``phi`` of ``total``, or off by less than the error."""
    return F.filter(top, lambda x: x["count"] >= F.lit(phi - eps / 2) * total)


def start_heavy_hitters(records: DataFrame, out_dir: str, checkpoint_dir: str, eps: float = 0.0001,
                        available_now: bool = False, interval_seconds: float | None = None) -> QueryGroup:
    """Keep a token summary of a stream that holds each record once."""
    items = summary_items(eps)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = explode_tokens(with_summary(batch), keep=[]).agg(
            F.count(F.lit(1)).alias("total"), F.expr(f"approx_top_k_accumulate(token, {items})").alias("summary"))
        before = os.path.join(out_dir, f"batch={batch_id - 1}")
        if exists(spark, before):
            new = new.unionByName(spark.read.parquet(before)).agg(
                F.sum("total").alias("total"), F.expr(f"approx_top_k_combine(summary, {items})").alias("summary"))
        store_once(new, os.path.join(out_dir, f"batch={batch_id}"))

    group = QueryGroup(records.sparkSession)
    group.add(records.writeStream.queryName("heavy_hitters").option("checkpointLocation", checkpoint_dir)
              .foreachBatch(handle).trigger(**trigger_options(available_now, interval_seconds)).start())
    return group


def read_heavy_hitters(spark, out_dir: str, phi: float = 0.001, eps: float = 0.0001) -> DataFrame:
    """Tokens making up at least ``phi`` of all tokens so far, with estimated counts."""
    last = max(int(name.split("=")[1]) for name in list_names(spark, out_dir) if name.startswith("batch="))
    top = F.expr(f"approx_top_k_estimate(summary, {most_hitters(phi, eps)})")
    found = spark.read.parquet(os.path.join(out_dir, f"batch={last}")).select("total", top.alias("top"))
    hits = found.select(F.inline(frequent(F.col("top"), F.col("total"), phi, eps)))
    return hits.select(F.col("item").alias("token"), F.col("count").cast("double").alias("count_estimate"))
