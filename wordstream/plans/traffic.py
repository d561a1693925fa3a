"""Stream monitoring over broker records: traffic, lateness, gaps, sessions,
skew, producer retries and a traffic forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordstream.functions.codecs import member_types, payload_text, with_json_object
from wordstream.functions.text import split_tokens
from wordstream.functions.windows import bucket_start, time_window
from wordstream.operators.records import distinct_records, summarized
from wordstream.operators.sequences import session_spans, with_previous, with_running_max_before, with_running_sum
from wordstream.sources.tables import table_path
from wordstream.sources.topics import RECORD_KEY, read_topics, read_topics_once

# Offsets per bucket when walking a topic partition in offset order.
OFFSET_BUCKET = 1 << 16
# Delays, in microseconds, that are counted together before the delays of a topic are summed up.
DELAY_BUCKET = 60_000_000


def _records(spark, folder, topics=None):
    return read_topics(spark, table_path(folder, "topic_records"), topics)


def _token_count(summary):
    return F.when(summary.isNotNull(), F.size(split_tokens(summary))).cast("long")


def summary_length_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic: records, records with a summary, and tokens per summary."""
    recs = summarized(_records(spark, folder)).withColumn("k", _token_count(F.col("summary")))
    return recs.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("summary").alias("with_summary"),
        F.coalesce(F.sum("k"), F.lit(0)).cast("long").alias("tokens"),
        F.min("k").alias("min_tokens"), F.max("k").alias("max_tokens"),
        F.avg("k").alias("avg_tokens"))


def topic_traffic_per_window(spark: SparkSession, folder: str, seconds: int = 3600) -> DataFrame:
    """Per topic and window: records, payload bytes, records without summary, tokens."""
    raw = _records(spark, folder).select(*RECORD_KEY, "timestamp", "value")
    parsed = with_json_object(raw, payload_text(F.col("value")), "`resumo`: string", "obj")
    slim = parsed.select(*RECORD_KEY, "timestamp",
                         F.coalesce(F.length("value"), F.lit(0)).cast("long").alias("bytes"),
                         F.col("obj")["resumo"].alias("summary"))
    recs = distinct_records(slim).withColumn("k", _token_count(F.col("summary")))
    agg = recs.groupBy("topic", time_window(F.col("timestamp"), seconds).alias("w")).agg(
        F.count(F.lit(1)).alias("records"), F.sum("bytes").alias("bytes"),
        F.count_if(F.col("summary").isNull()).alias("no_summary"),
        F.coalesce(F.sum("k"), F.lit(0)).cast("long").alias("tokens"))
    return agg.select("topic", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "records", "bytes", "no_summary", "tokens")


def partition_offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Missing offset ranges between neighbouring offsets of each topic partition."""
    offsets = _records(spark, folder).select("topic", "partition", "offset").distinct()
    linked = with_previous(offsets, ["topic", "partition"], "offset", OFFSET_BUCKET)
    gaps = linked.where(F.col("offset") - F.col("prev_offset") > 1)
    return gaps.select("topic", "partition", (F.col("prev_offset") + 1).alias("gap_start"),
                       (F.col("offset") - 1).alias("gap_end"),
                       (F.col("offset") - F.col("prev_offset") - 1).alias("missing"))


def with_delay(records: DataFrame) -> DataFrame:
    """Distinct records with ``delay_us``: how far, in microseconds, a record's time
    trails the largest time among lower offsets of its topic partition.

    Negative when it is ahead of them, NULL when there are none.
    """
    recs = distinct_records(records).withColumn("__us", F.unix_micros("timestamp"))
    recs = with_running_max_before(recs, ["topic", "partition"], "offset", "__us", OFFSET_BUCKET, name="__max_before")
    return recs.withColumn("delay_us", F.col("__max_before") - F.col("__us")).drop("__us", "__max_before")


def late_flags(records: DataFrame, seconds: int) -> DataFrame:
    """Distinct records with ``late`` and ``delay_seconds``.

    A record is late when its time trails the largest time among lower
    offsets of its topic partition by more than ``seconds``, which is what a
    consumer reading the partition in order with that watermark delay sees.
    """
    delay = F.col("delay_us") / F.lit(1_000_000.0)
    return with_delay(records).withColumn("late", F.coalesce(delay > seconds, F.lit(False))) \
        .withColumn("delay_seconds", F.when(F.col("late"), delay)).drop("delay_us")


def late_record_counts(spark: SparkSession, folder: str, seconds: int = 3600) -> DataFrame:
    """Per topic and window: records, late records and the worst delay."""
    recs = late_flags(_records(spark, folder).select(*RECORD_KEY, "timestamp"), seconds)
    agg = recs.groupBy("topic", time_window(F.col("timestamp"), seconds).alias("w")).agg(
        F.count(F.lit(1)).alias("records"), F.count_if("late").alias("late"),
        F.max("delay_seconds").alias("max_delay_seconds"))
    return agg.select("topic", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "records", "late", "max_delay_seconds")


def watermark_delay_choice(spark: SparkSession, folder: str, allowed_per_mille=(0, 1, 10, 50)) -> DataFrame:
    """The watermark delay each topic needs to lose no more than a share of its records.

    For every allowed loss, in records per thousand, the smallest delay that
    keeps to it, and what it loses.  Records are counted by delay first; the
    sums over a topic's delays then run by minutes of delay, so that no task
    gets all delays of a topic.
    """
    recs = with_delay(_records(spark, folder).select(*RECORD_KEY, "timestamp"))
    delay = F.greatest(F.coalesce("delay_us", F.lit(0)), F.lit(0))
    counts = recs.groupBy("topic", (-delay).alias("less")).agg(F.count(F.lit(1)).alias("n"))
    upto = with_running_sum(counts, ["topic"], "less", "n", DELAY_BUCKET, name="upto")
    rows = upto.join(counts.groupBy("topic").agg(F.sum("n").alias("records")), "topic") \
        .select("topic", "records", (-F.col("less")).alias("delay"), (F.col("upto") - F.col("n")).alias("lost"))
    best = [F.min(F.when(1000 * F.col("lost") <= allowed * F.col("records"), F.struct("delay", "lost")))
            .alias(f"at_{i}") for i, allowed in enumerate(allowed_per_mille)]
    choices = F.array(*[F.struct(F.lit(allowed).cast("int").alias("allowed_per_mille"), F.col(f"at_{i}").alias("best"))
                        for i, allowed in enumerate(allowed_per_mille)])
    chosen = rows.groupBy("topic", "records").agg(*best).select("topic", "records", F.inline(choices))
    return chosen.select("topic", "allowed_per_mille", "records", (F.col("best.delay") / 1_000_000).alias("delay_seconds"),
                         "best.lost")


def payload_schema_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The members of each topic's payloads by type: how many records have them, and since when.

    Every object adds a row without a member, so one pass also counts the objects.
    """
    parsed = with_json_object(read_topics_once(spark, table_path(folder, "topic_records")),
                              payload_text(F.col("value")), "`resumo`: string", "obj").where("obj IS NOT NULL")
    none = F.array(F.struct(F.lit(None).cast("string").alias("member"), F.lit(None).cast("string").alias("type")))
    found = parsed.select("topic", "timestamp", F.inline(F.concat(none, member_types(payload_text(F.col("value"))))))
    counts = found.groupBy("topic", "member", "type").agg(
        F.count(F.lit(1)).alias("records"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
    objects = counts.where("member IS NULL").select("topic", F.col("records").alias("objects"))
    return counts.where("member IS NOT NULL").join(objects, "topic").select(
        "topic", "member", "type", "records", (F.col("records") / F.col("objects")).alias("share"), "first_seen", "last_seen")


def producer_sessions(spark: SparkSession, folder: str, gap_seconds: int = 600) -> DataFrame:
    """Bursts of records per producer key, split at idle gaps over ``gap_seconds``."""
    recs = distinct_records(_records(spark, folder).select(*RECORD_KEY, "timestamp", "key")) \
        .where(F.col("key").isNotNull()) \
        .select(F.col("key").cast("string").alias("key_text"), "timestamp")
    return session_spans(recs, ["key_text"], "timestamp", gap_seconds)


def hot_key_share(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` producer keys with the most records and their share of all records."""
    recs = distinct_records(_records(spark, folder).select(*RECORD_KEY, "key"))
    per_key = recs.groupBy(F.col("key").cast("string").alias("key_text")) \
                  .agg(F.count(F.lit(1)).alias("records"))
    total = per_key.agg(F.sum("records").alias("total"))
    top = per_key.orderBy(F.col("records").desc(), F.col("key_text").asc_nulls_last()).limit(k)
    ranked = top.crossJoin(F.broadcast(total)).withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("records").desc(),
                                                   F.col("key_text").asc_nulls_last())).cast("int"))
    return ranked.select("rank", "key_text", "records",
                         (F.col("records") / F.col("total")).cast("double").alias("share"))


def duplicate_payloads(spark: SparkSession, folder: str, seconds: float = 5, topics=None) -> DataFrame:
    """Producer retries: a record repeating the key and payload of a lower offset
    of its topic partition within ``seconds``; reports the lowest such offset.

    Payloads are compared by a SHA-256 taken in the scan, so none is shuffled.
    A record looks for the lowest offset in a time frame around it; frames are
    taken within stretches of time, so a payload sent all week is spread over
    many tasks, and records close to a stretch's edge are seen from both sides.
    """
    width = int(max(1, round(seconds * 1_000_000)))
    digest = F.unhex(F.sha2(F.concat(F.sha2("value", 256), F.coalesce(F.sha2("key", 256), F.lit(""))), 256))
    recs = distinct_records(_records(spark, folder, topics).where(F.col("value").isNotNull()).select(
        *RECORD_KEY, F.unix_micros("timestamp").alias("us"), digest.alias("digest")))
    stretch = lambda us: F.floor(us / F.lit(60 * width)).cast("long")
    seen = recs.withColumn("own", stretch(F.col("us"))).withColumn("stretch", F.explode(F.array_distinct(F.array(
        stretch(F.col("us") - width), stretch(F.col("us")), stretch(F.col("us") + width)))))
    near = Window.partitionBy("topic", "partition", "digest", "stretch").orderBy("us").rangeBetween(-width, width)
    found = seen.withColumn("original_offset", F.min("offset").over(near))
    return found.where((F.col("stretch") == F.col("own")) & (F.col("original_offset") < F.col("offset"))) \
                .select(*RECORD_KEY, "original_offset")


def traffic_forecast(spark: SparkSession, folder: str, history_hours: int = 24, days: int = 7) -> DataFrame:
    """One-step-ahead forecast of hourly record counts per topic.

    For every hour after a topic's first, and for the hour after its last,
    the forecast blends the mean of the previous ``history_hours`` hours
    (level) with the mean of the same hour on up to ``days`` earlier days
    (daily season); hours without records count as zero.  ``records`` is the
    actual count, NULL for the hour still to come, so the table doubles as a
    back-test of the method.
    """
    recs = distinct_records(_records(spark, folder).select(*RECORD_KEY, "timestamp"))
    hourly = recs.groupBy("topic", bucket_start(F.col("timestamp"), 3600).alias("hour_start")) \
                 .agg(F.count(F.lit(1)).alias("records"))
    span = hourly.groupBy("topic").agg(F.min("hour_start").alias("lo"), F.max("hour_start").alias("hi"))
    grid = span.select("topic", F.explode(F.sequence("lo", F.col("hi") + F.expr("INTERVAL 1 HOUR"),
                                                     F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    series = grid.join(hourly, ["topic", "hour_start"], "left").withColumn(
        "y", F.coalesce("records", F.lit(0)).cast("double"))
    t = F.unix_seconds("hour_start")
    recent = Window.partitionBy("topic").orderBy(t).rangeBetween(-history_hours * 3600, -3600)
    season = Window.partitionBy("topic", F.hour("hour_start")).orderBy(t).rangeBetween(-days * 86400, -86400)
    level = F.avg("y").over(recent)
    seasonal = F.avg("y").over(season)
    forecast = F.when(seasonal.isNull(), level).otherwise(0.5 * level + 0.5 * seasonal)
    last = F.max("hour_start").over(Window.partitionBy("topic"))
    out = series.withColumn("forecast", forecast).withColumn("is_next", F.col("hour_start") == last)
    return out.where(F.col("forecast").isNotNull()).select(
        "topic", "hour_start",
        F.when(~F.col("is_next"), F.coalesce(F.col("records"), F.lit(0)).cast("long")).alias("records"),
        F.round("forecast", 3).alias("forecast"))
