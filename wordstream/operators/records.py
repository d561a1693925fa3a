"""Broker records: de-duplication, decoding, summaries and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordstream.functions.codecs import SUMMARY_FIELD, payload_text, with_json_object
from wordstream.sources.topics import RECORD_KEY


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record (topic, partition, offset); repeated rows collapse.

    Rows that share a record key are whole copies, so de-duplicating on every
    column is the same as on the key, and keeps the aggregate hash-based (no
    sort) with copies combined on the map side before the one shuffle.  Not for
    streams, whose state would keep every record: they read the raw table.
    """
    return records.dropDuplicates()


def with_summary(records: DataFrame, field: str = SUMMARY_FIELD) -> DataFrame:
    """Every row reduced to (record key, timestamp, summary)."""
    parsed = with_json_object(records.select(*RECORD_KEY, "timestamp", "value"),
                              payload_text(F.col("value")), f"`{field}`: string", "obj")
    return parsed.select(*RECORD_KEY, "timestamp", F.col("obj")[field].alias("summary"))


def summarized(records: DataFrame, field: str = SUMMARY_FIELD) -> DataFrame:
    """Distinct records reduced to (record key, timestamp, summary).

    The payload is parsed before the de-duplicating shuffle, so the shuffle
    carries the summary text instead of the raw payload bytes.
    """
    return distinct_records(with_summary(records, field))


def extract_summaries(records: DataFrame, field: str = SUMMARY_FIELD) -> DataFrame:
    """Each distinct record with its summary text (NULL when it has none)."""
    return summarized(records, field).select(*RECORD_KEY, "timestamp", "summary")


def decode_payloads(records: DataFrame) -> DataFrame:
    """Each distinct record with its key and payload read as UTF-8 text."""
    return distinct_records(records.select(*RECORD_KEY, "timestamp", "key", "value")).select(
        *RECORD_KEY, "timestamp",
        F.col("key").cast("string").alias("key_text"),
        payload_text(F.col("value")).alias("payload"))


def quarantine_reason(value, obj, field: str = SUMMARY_FIELD):
    """Why a payload yields no summary, or NULL when it yields one.

    ``obj`` is the payload parsed with :func:`with_json_object`.
    """
    return (F.when(value.isNull(), F.lit("null_value"))
            .when(F.length(value) == 0, F.lit("empty"))
            .when(obj.isNull(), F.lit("not_object"))
            .when(obj[field].isNull(), F.lit("no_summary")))


def quarantine_malformed(records: DataFrame, field: str = SUMMARY_FIELD) -> DataFrame:
    """Distinct records whose payload yields no summary, with the reason."""
    parsed = with_json_object(distinct_records(records.select(*RECORD_KEY, "timestamp", "value")),
                              payload_text(F.col("value")), f"`{field}`: string", "obj")
    tagged = parsed.select(*RECORD_KEY, "timestamp",
                           quarantine_reason(F.col("value"), F.col("obj"), field).alias("reason"),
                           payload_text(F.col("value")).alias("payload"))
    return tagged.where(F.col("reason").isNotNull())


def repaired_summaries(quarantine: DataFrame, field: str = SUMMARY_FIELD) -> DataFrame:
    """Quarantined records with the ``summary`` that a plain fault hid, else NULL.

    Two faults are mended: text after a complete object, or after an array that
    holds just one, and a member name in another letter case.  The object must
    have exactly one such member that is not null.
    """
    member = "map<string,string>"
    several = F.from_json("payload", f"array<{member}>")
    found = F.coalesce(F.from_json("payload", member), F.when(F.size(several) == 1, F.get(several, 0)))
    named = F.filter(F.map_entries(found), lambda e: (F.lower(e["key"]) == field.lower()) & e["value"].isNotNull())
    return quarantine.withColumn("summary", F.when(F.size(named) == 1, F.get(named, 0)["value"]))
