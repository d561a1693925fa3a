"""Per-batch statistics over received text lines.

A batch is an epoch-aligned interval of ``seconds`` of arrival time; every
batch is counted on its own and nothing carries over.  A line holds no
newline, so lines split only at spaces; an empty line is one empty token.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordstream.functions.text import split_tokens
from wordstream.functions.windows import bucket_start
from wordstream.operators.counts import batch_counts, stacked_statistics
from wordstream.operators.sequences import top_k_per_group
from wordstream.sources.lines import read_lines
from wordstream.sources.tables import table_path


def line_tokens(lines: DataFrame, seconds: int = 10) -> DataFrame:
    """One row per token of every line, tagged with its batch start."""
    return lines.select(bucket_start(F.col("received_at"), seconds).alias("batch_start"),
                        F.explode(split_tokens(F.col("line"))).alias("token"))


def line_statistics(lines: DataFrame, seconds: int = 10) -> DataFrame:
    """All three statistics per batch in one aggregate: statistic, batch_start, key, n."""
    rows = stacked_statistics(line_tokens(lines, seconds))
    return rows.groupBy("statistic", "batch_start", F.col("value").alias("key")) \
               .agg(F.count(F.lit(1)).alias("n"))


def _tokens(spark, folder, seconds):
    return line_tokens(read_lines(spark, table_path(folder, "socket_lines")), seconds)


def batch_word_counts(spark: SparkSession, folder: str, seconds: int = 10) -> DataFrame:
    """Tokens per word within each batch of received lines."""
    return batch_counts(_tokens(spark, folder, seconds), "words", value_name="word",
                        batch_col=F.col("batch_start"))


def batch_initial_counts(spark: SparkSession, folder: str, seconds: int = 10) -> DataFrame:
    """Tokens per accepted initial (S, P, R) within each batch."""
    return batch_counts(_tokens(spark, folder, seconds), "initials", value_name="initial",
                        batch_col=F.col("batch_start"))


def batch_length_counts(spark: SparkSession, folder: str, seconds: int = 10) -> DataFrame:
    """Tokens per accepted length (6, 8, 11; an integer) within each batch."""
    return batch_counts(_tokens(spark, folder, seconds), "lengths", value_name="length",
                        batch_col=F.col("batch_start"))


def preview(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` smallest keys of each statistic and batch, numbered by rank.

    Words and initials sort by code point (Spark compares strings by their
    UTF-8 bytes, which is code-point order); lengths sort as numbers.
    """
    numeric = F.when(F.col("statistic") == "lengths", F.col("key").cast("int"))
    ordered = counts.withColumn("__num", numeric)
    top = top_k_per_group(ordered, ["statistic", "batch_start"],
                          [F.col("__num").asc_nulls_last(), F.col("key").asc()], k, salt_on="key")
    return top.select("statistic", "batch_start", F.col("rank").cast("int"), "key", "n")


def batch_preview(spark: SparkSession, folder: str, seconds: int = 10, k: int = 10) -> DataFrame:
    """Per statistic and batch, the first ``k`` count rows in key order."""
    lines = read_lines(spark, table_path(folder, "socket_lines"))
    return preview(line_statistics(lines, seconds), k)
