"""Order-dependent steps (previous row, running maximum, sessions) at scale.

A plain window over ``partitionBy(key).orderBy(x)`` sends every row of a key
to one task, so a hot key (a busy topic partition or producer) becomes one
huge task.  These helpers cut each key's sequence into buckets of the order
column, do the row-level work inside each bucket, and stitch buckets together
through a small table with one row per non-empty bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucket(order: Column, width: int) -> Column:
    return F.floor(order / F.lit(width)).cast("long")


def with_previous(df: DataFrame, keys, order: str, width: int, prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<order>``: the previous ``order`` value within each key.

    ``order`` is a numeric column, unique within a key; ``width`` is the bucket
    width in its units.
    """
    keys = list(keys)
    b = "__bucket"
    rows = df.withColumn(b, _bucket(F.col(order), width))
    inside = Window.partitionBy(*keys, b).orderBy(order)
    rows = rows.withColumn(f"{prefix}{order}", F.lag(order).over(inside))
    # Last value of every non-empty bucket, and the bucket before it.
    ends = rows.groupBy(*keys, b).agg(F.max(order).alias("__end"))
    chain = Window.partitionBy(*keys).orderBy(b)
    ends = ends.select(*keys, b, F.lag("__end").over(chain).alias("__before"))
    rows = rows.join(ends, [*keys, b], "left")
    return rows.withColumn(f"{prefix}{order}", F.coalesce(F.col(f"{prefix}{order}"), F.col("__before"))) \
               .drop(b, "__before")


def with_running_max_before(df: DataFrame, keys, order: str, value: str, width: int,
                            name: str = "max_before") -> DataFrame:
    """Add ``name``: the largest ``value`` among rows of the key with lower ``order``."""
    keys = list(keys)
    b = "__bucket"
    rows = df.withColumn(b, _bucket(F.col(order), width))
    inside = Window.partitionBy(*keys, b).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("__inside", F.max(value).over(inside))
    tops = rows.groupBy(*keys, b).agg(F.max(value).alias("__top"))
    chain = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    tops = tops.select(*keys, b, F.max("__top").over(chain).alias("__earlier"))
    rows = rows.join(tops, [*keys, b], "left")
    best = F.when(F.col("__inside").isNull(), F.col("__earlier")) \
            .when(F.col("__earlier").isNull(), F.col("__inside")) \
            .otherwise(F.greatest("__inside", "__earlier"))
    return rows.withColumn(name, best).drop(b, "__inside", "__earlier")


def _linked_buckets(df: DataFrame, keys: list[str], ts: str, gap_seconds: float, *aggs: Column):
    """Rows with their time bucket, and the buckets of each key with their session.

    Buckets are as wide as the gap, so rows in one bucket always belong
    together, and only its first and last time decide whether the next bucket
    goes on with the session.  A key has one row per bucket here, however many
    rows it has.
    """
    gap_us = int(round(gap_seconds * 1_000_000))
    rows = df.withColumn("__us", F.unix_micros(F.col(ts))).withColumn("__bucket", _bucket(F.col("__us"), max(gap_us, 1)))
    buckets = rows.groupBy(*keys, "__bucket").agg(F.min("__us").alias("__start"), F.max("__us").alias("__end"), *aggs)
    chain = Window.partitionBy(*keys).orderBy("__bucket")
    opens = F.coalesce(F.col("__start") - F.lag("__end").over(chain) > gap_us, F.lit(True))
    buckets = buckets.withColumn("__opens", opens.cast("int"))
    return rows, buckets.withColumn("__session", F.sum("__opens").over(chain.rowsBetween(Window.unboundedPreceding, 0)))


def session_spans(df: DataFrame, keys, ts: str, gap_seconds: float) -> DataFrame:
    """Sessions of each key: rows, sorted by ``ts``, stay in one session while
    each is at most ``gap_seconds`` after the one before.

    Returns ``*keys, session_start, session_end, records``.
    """
    keys = list(keys)
    _, buckets = _linked_buckets(df, keys, ts, gap_seconds, F.count(F.lit(1)).alias("__n"))
    return buckets.groupBy(*keys, "__session").agg(
        F.timestamp_micros(F.min("__start")).alias("session_start"),
        F.timestamp_micros(F.max("__end")).alias("session_end"), F.sum("__n").alias("records")).drop("__session")


def gap_sessions(df: DataFrame, keys, ts: str, gap_seconds: float, tie: str) -> DataFrame:
    """Label each row with its session, as :func:`session_spans` cuts them.

    Adds ``session_start`` (time of the session's first row) and
    ``session_first`` (``tie`` of that row, the smallest of equal times).
    """
    keys = list(keys)
    rows, buckets = _linked_buckets(df, keys, ts, gap_seconds,
                                    F.min(F.struct(F.col("__us"), F.col(tie).alias("tie"))).alias("__first"))
    first = F.min("__first").over(Window.partitionBy(*keys, "__session"))
    heads = buckets.withColumn("__head", first).select(
        *keys, "__bucket", F.timestamp_micros("__head.__us").alias("session_start"),
        F.col("__head.tie").alias("session_first"))
    return rows.join(heads, [*keys, "__bucket"]).drop("__us", "__bucket")


def top_k_per_group(df: DataFrame, groups, order, k: int, rank: str = "rank", salt_buckets: int = 16,
                    salt_on: str | None = None) -> DataFrame:
    """Keep the first ``k`` rows of each group under ``order``, numbered 1..k.

    The rows of a group are first cut into ``salt_buckets`` slices by a hash
    of ``salt_on``; each slice keeps its own top k, and only those candidates
    meet in the group's final ranking.
    """
    groups = list(groups)
    if salt_on is not None and salt_buckets > 1:
        salt = F.pmod(F.xxhash64(salt_on), F.lit(salt_buckets))
        first = Window.partitionBy(*groups, salt).orderBy(*order)
        df = df.withColumn("__r", F.row_number().over(first)).where(F.col("__r") <= k).drop("__r")
    final = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(final)).where(F.col(rank) <= k)


def dense_ids(df: DataFrame, order, start: Column | int = 0, name: str = "id",
              partitions: int | None = None) -> DataFrame:
    """Number rows 1, 2, ... in ``order`` and add ``start``: ids without gaps.

    The rows are range-partitioned (balanced by sampling, so a busy stretch
    is split) and sorted; each row's place is its index inside its partition
    plus the rows of all earlier partitions, summed on a table with one row
    per partition.  The sorted rows are checkpointed to the shared folder so
    the numbering stays fixed when a task is retried.  ``order`` must be a
    total order for the ids to be reproducible.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("__mid", F.monotonically_increasing_id()))
    tagged = tagged.checkpoint(eager=True)
    part = F.shiftright(F.col("__mid"), 33)
    index = F.col("__mid").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = tagged.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__size"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__part", F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = tagged.withColumn("__part", part).join(F.broadcast(offsets), "__part")
    return numbered.withColumn(name, (start_col + F.col("__offset") + index + 1).cast("long")) \
                   .drop("__mid", "__part", "__offset")


def with_running_sum(df: DataFrame, keys, order: str, value: str, width: int,
                     name: str = "running_sum") -> DataFrame:
    """Add ``name``: the sum of ``value`` over rows of the key with ``order`` up
    to and including this row's (``order`` unique within a key)."""
    keys = list(keys)
    b = "__bucket"
    rows = df.withColumn(b, _bucket(F.col(order), width))
    inside = Window.partitionBy(*keys, b).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("__inside", F.sum(value).over(inside))
    sums = rows.groupBy(*keys, b).agg(F.sum(value).alias("__sum"))
    chain = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(*keys, b, F.coalesce(F.sum("__sum").over(chain), F.lit(0)).alias("__earlier"))
    rows = rows.join(sums, [*keys, b], "left")
    return rows.withColumn(name, F.col("__inside") + F.col("__earlier")).drop(b, "__inside", "__earlier")
