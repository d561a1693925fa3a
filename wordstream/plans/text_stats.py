"""Text statistics over broker records: windowed word, initial and length counts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordstream.operators.counts import newest_first, windowed_counts, windowed_statistics
from wordstream.operators.records import decode_payloads, extract_summaries as summaries_of
from wordstream.operators.records import distinct_records, quarantine_malformed, repaired_summaries, with_summary
from wordstream.operators.tokens import explode_tokens, token_stream as tokens_of, tokens_of_distinct
from wordstream.plans.traffic import late_flags
from wordstream.session import run_dir, store_once
from wordstream.sources.tables import table_path
from wordstream.sources.topics import RECORD_KEY, read_topics, read_topics_once


def _records(spark: SparkSession, folder: str, topics=None) -> DataFrame:
    return read_topics(spark, table_path(folder, "topic_records"), topics)


def distinct_tokens(spark: SparkSession, folder: str, topics=None, keep=("topic", "timestamp")) -> DataFrame:
    """Tokens of the record table, each record once, without a shuffle of texts."""
    return tokens_of_distinct(read_topics_once(spark, table_path(folder, "topic_records"), topics), keep=keep)


def windowed_word_counts(spark: SparkSession, folder: str, seconds: int = 3600, topics=None) -> DataFrame:
    """How often each token was used in each window, newest window first."""
    tokens = distinct_tokens(spark, folder, topics)
    return newest_first(windowed_counts(tokens, "words", seconds, value_name="token"), "token")


def windowed_initial_counts(spark: SparkSession, folder: str, seconds: int = 3600, topics=None) -> DataFrame:
    """Tokens per window starting with upper-case S, P or R, newest window first."""
    tokens = distinct_tokens(spark, folder, topics)
    return newest_first(windowed_counts(tokens, "initials", seconds, value_name="initial"), "initial")


def windowed_length_counts(spark: SparkSession, folder: str, seconds: int = 3600, topics=None) -> DataFrame:
    """Tokens per window of 6, 8 or 11 code points (length as text), newest first."""
    tokens = distinct_tokens(spark, folder, topics)
    return newest_first(windowed_counts(tokens, "lengths", seconds, value_name="length"), "length")


def windowed_statistics_table(spark: SparkSession, folder: str, seconds: int = 3600, topics=None) -> DataFrame:
    """All three windowed statistics in one table: statistic, window, value, n."""
    return windowed_statistics(distinct_tokens(spark, folder, topics), seconds)


def topic_word_counts(spark: SparkSession, folder: str, seconds: int = 3600, topics=None) -> DataFrame:
    """Windowed word counts kept apart per topic."""
    tokens = distinct_tokens(spark, folder, topics)
    counts = windowed_counts(tokens, "words", seconds, value_name="token", by=("topic",))
    return counts.select("topic", "window_start", "window_end", "token", "n")


def sliding_window_word_counts(spark: SparkSession, folder: str, seconds: int = 3600,
                               slide: int = 900, topics=None) -> DataFrame:
    """Word counts over overlapping windows of ``seconds`` every ``slide`` seconds."""
    if seconds % slide:
        raise ValueError("the window size must be a multiple of the slide")
    tokens = distinct_tokens(spark, folder, topics)
    return windowed_counts(tokens, "words", seconds, slide, value_name="token")


def token_stream(spark: SparkSession, folder: str, topics=None) -> DataFrame:
    """One row per token of each distinct record, with position, initial and length."""
    return tokens_of(_records(spark, folder, topics))


def extract_summaries(spark: SparkSession, folder: str, topics=None) -> DataFrame:
    """Each distinct record's summary text (NULL when none) with its time."""
    return summaries_of(_records(spark, folder, topics))


def topic_replay_decode(spark: SparkSession, folder: str, topics=None) -> DataFrame:
    """Replay of chosen topics from the earliest record, payloads as text."""
    return decode_payloads(_records(spark, folder, topics))


def malformed_message_quarantine(spark: SparkSession, folder: str, topics=None) -> DataFrame:
    """Write records whose payload yields no summary to a quarantine table, with
    the reason and payload text; the table."""
    table = os.path.join(run_dir(spark, "quarantine"), "quarantine")
    found = quarantine_malformed(_records(spark, folder, topics))
    store_once(found, table)
    return spark.read.schema(found.schema).parquet(table)


def quarantine_repair_job(spark: SparkSession, folder: str, seconds: int = 3600) -> DataFrame:
    """Recover the summaries of quarantined records whose fault is plain.

    Repaired records go to one table and their windowed statistics, ready to be
    added to the counts, to another; the rest stays in a quarantine table.
    Returns the repaired records.
    """
    run = run_dir(spark, "repair")
    checked = repaired_summaries(malformed_message_quarantine(spark, folder))
    repaired = checked.where("summary IS NOT NULL").select(*RECORD_KEY, "timestamp", "summary")
    store_once(repaired, os.path.join(run, "repaired"))
    store_once(checked.where("summary IS NULL").drop("summary"), os.path.join(run, "quarantine"))
    repaired = spark.read.schema(repaired.schema).parquet(os.path.join(run, "repaired"))
    store_once(windowed_statistics(explode_tokens(repaired, keep=["timestamp"]), seconds), os.path.join(run, "counts"))
    return repaired


def word_length_histogram(spark: SparkSession, folder: str, topics=None) -> DataFrame:
    """Token count per topic and token length, every length included."""
    tokens = distinct_tokens(spark, folder, topics, keep=("topic",))
    return (tokens.groupBy("topic", F.length("token").alias("length"))
            .agg(F.count(F.lit(1)).alias("n")))


def _on_time_counts(spark, folder, seconds):
    """Windowed word counts of the records that are not late by more than ``seconds``.

    Late records are found on key and time alone.  They leave before copies are
    dropped, so the texts are shuffled once for both.
    """
    records = _records(spark, folder)
    late = late_flags(records.select(*RECORD_KEY, "timestamp"), seconds).where("late").select(*RECORD_KEY)
    on_time = distinct_records(with_summary(records).join(late, RECORD_KEY, "left_anti"))
    return windowed_counts(explode_tokens(on_time, keep=["timestamp"]), "words", seconds, value_name="token")


def _closed(spark, folder, counts, seconds):
    """Rows of the windows that end at or before the largest record time minus ``seconds``."""
    top = _records(spark, folder).agg(F.max("timestamp").alias("__top"))
    closed = F.col("window_end") <= F.col("__top") - F.expr(f"INTERVAL {int(seconds)} SECONDS")
    return counts.crossJoin(F.broadcast(top)).where(closed).drop("__top")


def late_data_update_mode(spark: SparkSession, folder: str, seconds: int = 3600) -> DataFrame:
    """Final windowed word counts when rows later than one window are dropped.

    A record is late when it trails the largest time among lower offsets of
    its topic partition by more than ``seconds``; late records count nothing.
    """
    return _on_time_counts(spark, folder, seconds)


def closed_window_counts(spark: SparkSession, folder: str, seconds: int = 3600) -> DataFrame:
    """Word counts of the windows a watermark of ``seconds`` has closed at the
    end of the input: window_end at most the largest record time minus ``seconds``."""
    return _closed(spark, folder, _on_time_counts(spark, folder, seconds), seconds)


def late_window_corrections(spark: SparkSession, folder: str, seconds: int = 3600) -> DataFrame:
    """What late records change in the counts already emitted for closed windows.

    One row per closed window and token whose final count is above the emitted
    one.  Only the late records' own tokens are looked up among the emitted
    counts, and no other row can differ.
    """
    records = _records(spark, folder)
    late = late_flags(records.select(*RECORD_KEY, "timestamp"), seconds).where("late").select(*RECORD_KEY)
    missed = distinct_records(with_summary(records).join(late, RECORD_KEY, "left_semi"))
    missed = windowed_counts(explode_tokens(missed, keep=["timestamp"]), "words", seconds, value_name="token")
    emitted = _on_time_counts(spark, folder, seconds).select("window_start", "token", F.col("n").alias("n_emitted"))
    both = _closed(spark, folder, missed, seconds).join(emitted, ["window_start", "token"], "left")
    n_emitted = F.coalesce("n_emitted", F.lit(0).cast("long"))
    return both.select("window_start", "window_end", "token", n_emitted.alias("n_emitted"),
                       (n_emitted + F.col("n")).alias("n_final"))


def apply_corrections(emitted: DataFrame, corrections: DataFrame) -> DataFrame:
    """Emitted window counts with corrections put in; doing it again changes nothing."""
    fixed = corrections.select("window_start", "window_end", "token", F.col("n_final").alias("n"))
    return emitted.join(fixed, ["window_start", "token"], "left_anti").select(*fixed.columns).unionByName(fixed)


def publish_window_results(spark: SparkSession, folder: str, seconds: int = 3600) -> DataFrame:
    """Every windowed statistic row as a JSON result message keyed by statistic."""
    from wordstream.functions.codecs import encode_window_result
    stats = windowed_statistics_table(spark, folder, seconds)
    return stats.select("statistic", "window_start", "window_end", F.col("value").alias("item"), "n",
                        encode_window_result(F.col("window_start"), F.col("window_end"),
                                             F.col("value"), F.col("n")).alias("value"))


def write_results_topic(messages: DataFrame, path: str) -> None:
    """Write result messages as broker records (key = statistic) to ``path``."""
    records = messages.select(F.col("statistic").cast("binary").alias("key"),
                              F.col("value").cast("binary").alias("value"),
                              F.lit("results").alias("topic"), F.lit(0).alias("partition"),
                              F.monotonically_increasing_id().alias("offset"),
                              F.current_timestamp().alias("timestamp"), F.lit(1).alias("timestampType"))
    records.write.mode("errorifexists").parquet(path)


def report_from_results(results: DataFrame, statistic: str = "initials") -> DataFrame:
    """Per window of one statistic, each item's share of the window total.

    A streaming publisher sends an item again whenever its count changes; the
    message with the highest offset is the latest.
    """
    from wordstream.functions.codecs import decode_window_result
    from wordstream.operators.report import share_of_total
    msgs = results.where(F.col("key").cast("string") == statistic).select(
        decode_window_result(F.col("value").cast("string")).alias("m"), "offset")
    rows = msgs.groupBy(F.col("m.start").alias("report_window"), F.col("m.value").alias("item")).agg(
        F.max_by("m.count", "offset").alias("n"))
    shared = share_of_total(rows, "report_window", amount="n")
    return shared.select("report_window", "item", "n", "share", "share_label")


def read_results_report(spark: SparkSession, folder: str, statistic: str = "initials",
                        seconds: int = 3600) -> DataFrame:
    """Publish the windowed results to a results topic folder, read it back from
    the beginning, and turn one statistic into per-window share reports written
    per window."""
    from wordstream.sources.topics import read_topics as replay
    run = run_dir(spark, "results")
    write_results_topic(publish_window_results(spark, folder, seconds), os.path.join(run, "topic"))
    report = report_from_results(replay(spark, os.path.join(run, "topic"), ["results"]), statistic)
    report.write.partitionBy("report_window").parquet(os.path.join(run, "reports"))
    return report
