"""Helpers shared by the training-data operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordstream.session import job_dir
from wordstream.sources.tables import table_path


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Table ``table`` of ``folder``."""
    return spark.read.parquet(table_path(folder, table))


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back.

    Cuts lineage: what follows reads finished files, so a lost executor costs
    a re-read and not a recomputation, and later steps see the same rows.
    """
    path = job_dir(df.sparkSession, "llm", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty(text: str = "text") -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(F.col(text), F.lit(""))


def numbered(rows: DataFrame, keys: list[str], order: list[str], name: str,
             slice_rows: int = 50_000) -> DataFrame:
    """Number the rows of each key 0, 1, 2, ... without gaps, as column ``name``.

    A key's rows are dealt into slices by a hash of ``order`` and numbered
    inside each slice; slice offsets come from a table of slice sizes.  A key
    that holds most rows is thus numbered by many tasks.  ``rows`` must be a
    stored table, ``keys`` must not be null, and ``order`` should tell rows
    apart.
    """
    slices = max(8, -(-rows.count() // slice_rows))
    rows = rows.withColumn("__slice", F.pmod(F.xxhash64(*order), F.lit(slices)).cast("int"))
    earlier = Window.partitionBy(*keys).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy(*keys, "__slice").agg(F.count(F.lit(1)).alias("__n"))
               .select(*keys, "__slice", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__first")))
    place = F.row_number().over(Window.partitionBy(*keys, "__slice").orderBy(*order))
    return (rows.withColumn("__place", place).join(offsets, [*keys, "__slice"])
            .withColumn(name, F.col("__first") + F.col("__place") - 1)
            .drop("__slice", "__first", "__place"))
