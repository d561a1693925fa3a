"""Publishing windowed statistics as JSON messages to a results topic.

One streaming aggregate keeps all three statistics; in update mode every
trigger emits the rows that changed, each encoded as a JSON message keyed
by its statistic name.  Messages go to Kafka when a broker is given, else to
a folder per micro-batch in the broker record layout (replaced if the batch
is retried).  The checkpoint holds the aggregate's state and the offsets.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordstream.functions.codecs import encode_window_result
from wordstream.functions.windows import seconds as duration
from wordstream.operators.counts import windowed_statistics
from wordstream.operators.records import with_summary
from wordstream.operators.tokens import explode_tokens
from wordstream.streaming.runner import QueryGroup, trigger_options


def result_messages(records: DataFrame, size: int = 3600) -> DataFrame:
    """Windowed statistics of a record stream as (key, value) message pairs.

    The stream holds each record once, as the raw table does.
    """
    tokens = explode_tokens(with_summary(records), keep=["timestamp"]).withWatermark("timestamp", duration(size))
    stats = windowed_statistics(tokens, size)
    return stats.select(F.col("statistic").alias("key"),
                        encode_window_result(F.col("window_start"), F.col("window_end"),
                                             F.col("value"), F.col("n")).alias("value"))


def start_result_publisher(records: DataFrame, checkpoint_dir: str, size: int = 3600,
                           out_dir: str | None = None, servers: str | None = None,
                           topic: str = "results", available_now: bool = False,
                           interval_seconds: float | None = None) -> QueryGroup:
    """Publish changed result rows after every trigger."""
    messages = result_messages(records, size)
    writer = messages.writeStream.queryName("publish_results").outputMode("update") \
        .option("checkpointLocation", checkpoint_dir).trigger(**trigger_options(available_now, interval_seconds))
    if servers:
        writer = writer.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic)
    else:
        # Every task writes a topic partition of its own and numbers its rows below
        # 2^33, so no two messages of any batches share partition and offset.
        row = F.monotonically_increasing_id()

        def handle(batch: DataFrame, batch_id: int) -> None:
            batch.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
                         F.lit(topic).alias("topic"), F.spark_partition_id().alias("partition"),
                         (F.lit(batch_id << 33) + row.bitwiseAND(F.lit((1 << 33) - 1))).alias("offset"),
                         F.current_timestamp().alias("timestamp"), F.lit(1).alias("timestampType")) \
                 .write.mode("overwrite").parquet(os.path.join(out_dir, f"batch={batch_id}"))
        writer = writer.foreachBatch(handle)
    group = QueryGroup(records.sparkSession)
    group.add(writer.start())
    return group
