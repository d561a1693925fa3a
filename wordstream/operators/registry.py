"""The sign-up registry: snapshot, change feed, deletes, appends and versions.

The registry is a table ``(id, nome, email, resumo)``.  Changes are
``insert`` or ``delete`` rows ordered by ``change_seq``; for each id the last
change decides whether, and with which values, it is present.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from wordstream.operators.sequences import dense_ids, with_previous
from wordstream.session import exists, store_once

FIELDS = ["nome", "email", "resumo"]
RECORD_COLUMNS = ["id", *FIELDS]
APPENDED_SCHEMA = "id bigint, request_id bigint, nome string, email string, resumo string"
# Width, in change_seq units, of the buckets used to walk an id's changes.
CHANGE_BUCKET = 1 << 20


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per change; rows sharing a change_seq are whole copies."""
    return changes.dropDuplicates()


def last_changes(changes: DataFrame) -> DataFrame:
    """The deciding (highest change_seq) change of every id.

    Returns ``id, op, nome, email, resumo, change_seq``.  When two changes of
    an id share the highest change_seq a delete wins.
    """
    ranked = changes.select("id", F.struct(
        F.col("change_seq"), (F.col("op") == "delete").alias("is_delete"),
        F.col("op"), *[F.col(f) for f in FIELDS]).alias("c"))
    best = ranked.groupBy("id").agg(F.max("c").alias("c"))
    return best.select("id", "c.op", *[F.col(f"c.{f}").alias(f) for f in FIELDS], "c.change_seq")


def apply_changes(changes: DataFrame) -> DataFrame:
    """Registry built from the change feed alone, starting empty."""
    last = last_changes(distinct_changes(changes))
    return last.where(F.col("op") == "insert").select(*RECORD_COLUMNS, "change_seq")


def merge_changes(registry: DataFrame, changes: DataFrame) -> DataFrame:
    """Registry after upserting and deleting ``changes`` into ``registry``.

    Ids without changes keep their row; merging the same changes again gives
    the same table.
    """
    last = last_changes(distinct_changes(changes))
    untouched = registry.join(last.select("id"), "id", "left_anti")
    inserted = last.where(F.col("op") == "insert").select(*RECORD_COLUMNS)
    return untouched.select(*RECORD_COLUMNS).unionByName(inserted)


def as_of(registry: DataFrame, changes: DataFrame, moment) -> DataFrame:
    """Registry as it stood at ``moment``: changes with changed_at <= moment."""
    return merge_changes(registry, changes.where(F.col("changed_at") <= F.lit(moment).cast("timestamp")))


def history(changes: DataFrame) -> DataFrame:
    """One row per inserted version: when it opened and what closed it."""
    c = distinct_changes(changes).withColumn("__neg", -F.col("change_seq"))
    linked = with_previous(c, ["id"], "__neg", CHANGE_BUCKET)
    linked = linked.withColumn("to_seq", -F.col("prev___neg"))
    closers = c.select("id", F.col("change_seq").alias("to_seq"), F.col("changed_at").alias("valid_to"),
                       F.col("op").alias("closed_by"))
    versions = linked.where(F.col("op") == "insert").join(closers, ["id", "to_seq"], "left")
    return versions.select("id", F.col("change_seq").alias("from_seq"), "to_seq",
                           F.col("changed_at").alias("valid_from"), "valid_to", "closed_by", *FIELDS)


def id_reuse(changes: DataFrame) -> DataFrame:
    """Ids inserted again after an earlier delete of the same id."""
    c = distinct_changes(changes)
    first_delete = c.where(F.col("op") == "delete").groupBy("id") \
                    .agg(F.min("change_seq").alias("first_delete"))
    tagged = c.join(first_delete, "id", "left")
    is_reuse = (F.col("op") == "insert") & (F.col("change_seq") > F.col("first_delete"))
    per_id = tagged.groupBy("id").agg(
        F.count_if(F.col("op") == "insert").alias("inserts"),
        F.count_if(F.col("op") == "delete").alias("deletes"),
        F.count_if(is_reuse).alias("reuses"),
        F.min(F.when(is_reuse, F.col("change_seq"))).alias("first_reuse_seq"))
    return per_id.where(F.col("reuses") > 0)


def delete_by_text(registry: DataFrame, targets: DataFrame) -> DataFrame:
    """Registry without the records whose id a delete names (``target_id``)."""
    named = targets.where(F.col("target_id").isNotNull()).select(F.col("target_id").alias("id"))
    return registry.join(named, "id", "left_anti")


def recovered_registry(users: DataFrame, deletes: DataFrame) -> DataFrame:
    """The registry as its published messages and the delete requests tell it.

    ``users`` are decoded sign-up messages with an ``id``; the latest one of an id
    decides, whole.  ``deletes`` name a ``target_id``; one at or after that
    message's time removes the record.
    """
    order = ["timestamp", "partition", "offset"]
    last = users.groupBy("id").agg(F.max(F.struct(*order, *FIELDS)).alias("m")).select("id", "m.*")
    gone = deletes.groupBy(F.col("target_id").alias("id")).agg(F.max("received_at").alias("__gone"))
    return last.join(gone, "id", "left").where("__gone IS NULL OR __gone < timestamp").select(
        *RECORD_COLUMNS, F.col("timestamp").alias("registered_at"))


def number_signups(registry: DataFrame, signups: DataFrame, order=("received_at", "request_id")) -> DataFrame:
    """Sign-ups as registry records, with ids following the largest id, in ``order``."""
    top = registry.agg(F.coalesce(F.max("id"), F.lit(0)).alias("__m"))
    numbered = dense_ids(signups.crossJoin(F.broadcast(top)), [F.col(c) for c in order],
                         start=F.col("__m"), name="id")
    return numbered.select("id", "request_id", *FIELDS)


def append(registry: DataFrame, signups: DataFrame, order=("received_at", "request_id")) -> DataFrame:
    """Append sign-ups with ids following the largest id, in ``order``.

    The k-th sign-up gets id ``M + k`` with ``M`` the registry's largest id
    (0 when empty); ids come out the same when the batch is retried.
    """
    return with_request(registry).unionByName(number_signups(registry, signups, order))


def with_request(registry: DataFrame) -> DataFrame:
    """Registry records in the layout of appended ones, without a request."""
    return registry.select("id", F.lit(None).cast("bigint").alias("request_id"), *FIELDS)


def append_batch(spark: SparkSession, table_dir: str, signups: DataFrame, batch: int) -> None:
    """Append a batch of sign-ups to the registry table at ``table_dir``.

    The table holds a folder per batch, in rising order of their numbers.  Ids
    follow the largest one of the earlier batches, so a batch that is run again
    gets the ids it had; if it was stored, it stays as it is.
    """
    target = os.path.join(table_dir, f"batch={batch}")
    if not exists(spark, target):
        earlier = read_appended(spark, table_dir).where(F.col("batch") < batch)
        store_once(number_signups(earlier, signups), target)


def read_appended(spark: SparkSession, table_dir: str) -> DataFrame:
    """All records of a registry table that grows by batches."""
    return spark.read.schema(f"{APPENDED_SCHEMA}, batch bigint").parquet(table_dir)

