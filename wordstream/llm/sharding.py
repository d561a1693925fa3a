"""Shards of near-equal size that keep equal texts together."""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordstream.llm.common import numbered, read, saved, text_or_empty

GROUPS = 1 << 16


def _shards_needed(ends: list[int], first: int, last: int, capacity: int, most: int) -> list[int] | None:
    """Greedy cuts of groups ``first..last-1`` under ``capacity``, or None if
    more than ``most`` shards would be needed."""
    cuts, at = [], first
    while at < last:
        done = ends[at - 1] if at else 0
        at = min(last, bisect_right(ends, done + capacity, at))
        cuts.append(at)
        if len(cuts) > most:
            return None
    return cuts


def smallest_capacity(ends: list[int], first: int, last: int, shards: int) -> tuple[int, list[int]]:
    """The smallest capacity with which ``shards`` contiguous shards hold groups
    ``first..last-1``, and where they end.  ``ends`` are running sizes."""
    start = ends[first - 1] if first else 0
    total = ends[last - 1] - start
    low = max(max(ends[i] - (ends[i - 1] if i else 0) for i in range(first, last)), -(-total // shards))
    high = low + total
    while low < high:
        middle = (low + high) // 2
        if _shards_needed(ends, first, last, middle, shards):
            high = middle
        else:
            low = middle + 1
    return low, _shards_needed(ends, first, last, low, shards)


def contiguous_cuts(sizes: list[int], shards: int) -> list[int]:
    """Group numbers at which shards end, for the smallest largest shard.

    The capacity is the smallest for all groups together.  A group larger than
    an even share would let its neighbours fill up to it, so where the capacity
    allows, it gets a shard of its own and the groups before and after it are
    cut by themselves, with shards by their sizes.
    """
    ends = list(accumulate(sizes))
    capacity = smallest_capacity(ends, 0, len(sizes), shards)[0]

    def least(first: int, last: int) -> int:
        return len(_shards_needed(ends, first, last, capacity, last - first))

    def cut(first: int, last: int, shards: int) -> list[int]:
        if first >= last or shards < 1:
            return []
        start = ends[first - 1] if first else 0
        total = ends[last - 1] - start
        big = max(range(first, last), key=lambda i: sizes[i])
        if shards == 1 or sizes[big] * shards <= total:
            return smallest_capacity(ends, first, last, shards)[1]
        left, right = (ends[big - 1] if big else 0) - start, ends[last - 1] - ends[big]
        fewest = least(first, big) if left else 0
        most = shards - 1 - (least(big + 1, last) if right else 0)
        if fewest > most:
            return smallest_capacity(ends, first, last, shards)[1]
        n_left = min(max(round((shards - 1) * left / max(left + right, 1)), fewest), most)
        before = cut(first, big, n_left) if left else []
        after = cut(big + 1, last, shards - 1 - n_left) if right else []
        return before + [big + 1 if right else last] + after

    return cut(0, len(sizes), shards)


def shard_by_size(docs: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text",
                  overhead: int = 8) -> DataFrame:
    """Put every document into one of ``shards`` shards of near-equal bytes.

    Returns ``id``, ``size`` (UTF-8 bytes plus ``overhead``), ``text_crc32``,
    ``shard`` and ``slot`` (gapless from 0 in each shard).  The atomic groups
    are ranges of a text hash, in hash order: equal texts always share one, and
    their number is fixed, so the search for the capacity works on one small
    array at any input size.  A null text counts as empty.
    """
    body = text_or_empty(text)
    rows = saved(docs.select(
        F.col(doc_id).alias("id"), (F.octet_length(body) + F.lit(overhead)).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(body), F.lit(GROUPS)).cast("int").alias("__group")), "sizes")
    sizes = [0] * GROUPS
    for group, size in rows.groupBy("__group").agg(F.sum("size")).collect():
        sizes[group] = size
    shard = F.lit(0)
    if any(sizes):
        for cut in contiguous_cuts(sizes, shards)[:-1]:
            shard = shard + (F.col("__group") >= cut).cast("int")
    placed = rows.withColumn("shard", shard).drop("__group")
    return numbered(placed, ["shard"], ["id", "text_crc32"], "slot")


def document_shards(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """All documents in 24 shards of near-equal bytes, equal texts together."""
    placed = shard_by_size(read(spark, folder, "documents"), shards)
    return placed.select(F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"),
                         F.col("shard").cast("int").alias("shard"), F.col("slot").cast("long").alias("slot"),
                         F.lit(None).cast("int").alias("grown_shard"))
