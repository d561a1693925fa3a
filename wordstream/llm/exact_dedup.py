"""Exact duplicates, found by refining groups: length, prefix hash, full hash."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordstream.llm.common import read, saved, text_or_empty

PREFIX_CHARS = 64
SLOTS = 1 << 18


def _may_repeat(rows: DataFrame, key: Column, flag: str) -> DataFrame:
    """Add ``flag``: false only where no other row can have the same ``key``.

    Keys that occur more than once are marked in a table of at most ``SLOTS``
    hash slots, small enough to broadcast at any input size.  A slot shared by
    chance only means that a unique text is hashed in full.
    """
    hashed = rows.withColumn("__key", key)
    slot = F.pmod(F.col("__key"), F.lit(SLOTS)).cast("int")
    marked = (hashed.groupBy("__key").agg(F.count(F.lit(1)).alias("__n")).where("__n > 1")
              .select(slot.alias("__slot")).distinct().withColumn(flag, F.lit(True)))
    return (hashed.withColumn("__slot", slot).join(F.broadcast(marked), "__slot", "left")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))).drop("__key", "__slot"))


def text_digests(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 digest_unique: bool = False) -> DataFrame:
    """One row per document: ``id``, ``suspect`` and ``digest`` (SHA-256, binary).

    Texts of a length, then of a length and prefix, that no other text has
    are unique, so their content is not read in full: their digest is null,
    unless ``digest_unique`` asks for it.  A null text counts as empty.
    """
    rows = docs.select(F.col(doc_id).alias("id"), text_or_empty(text).alias("text"))
    by_length = _may_repeat(rows, F.xxhash64(F.octet_length("text")), "same_length")
    prefix = F.xxhash64(F.octet_length("text"), F.substring("text", 1, PREFIX_CHARS))
    # Rows of a unique length take no part; they hash to their own null key.
    by_prefix = _may_repeat(by_length, F.when(F.col("same_length"), prefix), "same_prefix")
    suspect = F.col("same_length") & F.col("same_prefix")
    full = F.unhex(F.sha2(F.col("text").cast("binary"), 256))
    return by_prefix.select("id", suspect.alias("suspect"),
                            (full if digest_unique else F.when(suspect, full)).alias("digest"))


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     digest_unique: bool = False) -> DataFrame:
    """For every document, the one of its equal texts that stays.

    Returns ``id``, ``keep_id`` (largest id among equal texts), ``group_size``
    and ``digest``.  Texts are equal when identical, without any change.  Rows
    that repeat both id and text get the same answer; a null id is kept only
    where no equal text has an id.  An empty table gives an empty result.
    """
    rows = saved(text_digests(docs, doc_id, text, digest_unique), "digests")
    groups = saved(rows.where("suspect").groupBy("digest")
                   .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
                   .where("group_size > 1"), "duplicate-groups")
    # Both sides are plain scans, so Spark can split the rows of a hot digest.
    return rows.join(groups, "digest", "left").select(
        "id", F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"), "digest")


def exact_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with the document kept for their text and its SHA-256."""
    found = exact_duplicates(read(spark, folder, "documents"), digest_unique=True)
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size",
                        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
                        F.lower(F.hex("digest")).alias("text_sha256"))
