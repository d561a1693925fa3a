"""Text lines as received on a socket, one row per line without its newline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordstream.sources.tables import LINE_SCHEMA, stream_parquet


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Received lines (seq, received_at, line) from a line table."""
    return spark.read.schema(LINE_SCHEMA).parquet(path)


def stream_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Received lines as a stream over a landing folder of line files."""
    return stream_parquet(spark, path, LINE_SCHEMA, max_files_per_trigger)


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines straight from a TCP socket, stamped with their arrival time.

    The socket source keeps no offsets and cannot replay after a failure; use
    it for demonstrations and land lines in files for recoverable jobs.
    """
    raw = (spark.readStream.format("socket").option("host", host).option("port", int(port))
           .option("includeTimestamp", "true").load())
    return raw.select(F.lit(None).cast("bigint").alias("seq"),
                      F.col("timestamp").alias("received_at"), F.col("value").alias("line"))
