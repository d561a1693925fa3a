"""Queries answered by running a streaming job to the end of its input.

Each call runs the job with an ``availableNow`` trigger in a fresh folder
under the session's shared folder (``spark.checkpoint.dir``), waits for it,
and returns what the job wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordstream.functions.codecs import payload_text
from wordstream.session import run_dir
from wordstream.sources.lines import stream_lines
from wordstream.sources.tables import CHANGE_SCHEMA, REQUEST_SCHEMA, read_table, stream_parquet, table_path
from wordstream.sources.topics import read_topics, stream_topics
from wordstream.streaming.heavy_hitters import read_heavy_hitters, start_heavy_hitters
from wordstream.streaming.late_data import OnTimeCounts, start_on_time_counts
from wordstream.streaming.line_stats import read_line_stats, start_line_stats
from wordstream.streaming.outbox import read_outbox, start_outbox
from wordstream.streaming.progress import TriggerMetrics, read_metrics
from wordstream.streaming.raw_table import file_times, last_day, read_raw, replay_from, start_raw_landing, stream_raw
from wordstream.streaming.registry_feed import ChangeFeed, start_change_feed
from wordstream.streaming.rollup import RolledCounts, start_rolled_counts
from wordstream.streaming.signup_flow import SignupFlow, start_signup_flow
from wordstream.streaming.state_audit import audit_text_stats
from wordstream.streaming.text_stats import read_text_stats, start_text_stats


def _land(spark: SparkSession, folder: str, run: str, topics=None, on_landed=None) -> str:
    """Land the records of ``topics`` once each; the raw table's folder."""
    raw = os.path.join(run, "raw")
    records = stream_topics(spark, table_path(folder, "topic_records"), topics)
    start_raw_landing(records, raw, os.path.join(run, "landing"), available_now=True, on_landed=on_landed).wait()
    return raw


def text_stats_job(spark: SparkSession, folder: str, seconds: int = 3600, topics=None) -> DataFrame:
    """Land the record table and run the windowed statistics job over it; its result tables."""
    run = run_dir(spark, "text_stats")
    start_text_stats(stream_raw(spark, _land(spark, folder, run, topics)), os.path.join(run, "out"), os.path.join(run, "checkpoints"), seconds,
                     available_now=True).wait()
    out = read_text_stats(spark, os.path.join(run, "out"))
    return out.select("statistic", "window_start", "window_end", "value", "n")


def stream_progress_metrics(spark: SparkSession, folder: str, seconds: int = 3600, topics=None) -> DataFrame:
    """Run the windowed statistics job; what each trigger read, skipped and counted, and what still waited."""
    run = run_dir(spark, "progress")
    source = table_path(folder, "topic_records")
    metrics = TriggerMetrics(os.path.join(run, "metrics"), lambda: read_topics(spark, source, topics).count())
    raw = _land(spark, folder, run, topics, metrics.record)
    start_text_stats(stream_raw(spark, raw), os.path.join(run, "out"), os.path.join(run, "checkpoints"), seconds,
                     available_now=True).wait()
    return read_metrics(spark, metrics.path)


def checkpoint_state_audit(spark: SparkSession, folder: str, seconds: int = 3600) -> DataFrame:
    """Stop the windowed statistics job midway, restart it, and compare its state with its result tables."""
    run = run_dir(spark, "state_audit")
    raw = _land(spark, folder, run)
    out, checkpoints = os.path.join(run, "out"), os.path.join(run, "checkpoints")
    half = max(1, file_times(spark, raw).count() // 2)
    first = start_text_stats(stream_raw(spark, raw, half), out, checkpoints, seconds)
    first.wait_for_trigger()
    first.stop()
    start_text_stats(stream_raw(spark, raw), out, checkpoints, seconds, available_now=True).wait()
    return audit_text_stats(spark, out, checkpoints)


def replay_from_time(spark: SparkSession, folder: str, start=None, topics=None) -> DataFrame:
    """Land the record table and read it again from ``start`` on (default: the newest record's day, UTC)."""
    raw = _land(spark, folder, run_dir(spark, "replay"))
    records = replay_from(spark, raw, last_day(spark, raw, topics) if start is None else start, topics)
    return records.select("topic", "partition", "offset", "timestamp", payload_text(F.col("value")).alias("payload"),
                          "start_offset")


def line_stats_job(spark: SparkSession, folder: str, seconds: int = 10, show_preview: bool = False) -> DataFrame:
    """Run the per-batch line job over the line table; counts per statistic and batch."""
    run = run_dir(spark, "line_stats")
    lines = stream_lines(spark, table_path(folder, "socket_lines"))
    start_line_stats(lines, os.path.join(run, "out"), os.path.join(run, "checkpoint"), seconds,
                     show_preview=show_preview, available_now=True).wait()
    return read_line_stats(spark, os.path.join(run, "out"))


def mail_outbox(spark: SparkSession, folder: str, sender: str = "noreply@example.com") -> DataFrame:
    """Run the outbox job over topic ``user``; the mails it wrote."""
    run = run_dir(spark, "outbox")
    start_outbox(stream_raw(spark, _land(spark, folder, run, ["user"])), os.path.join(run, "outbox"), os.path.join(run, "quarantine"),
                 os.path.join(run, "checkpoint"), sender, available_now=True).wait()
    return read_outbox(spark, os.path.join(run, "outbox")).select(
        "partition", "offset", "sender", "recipient", "subject", "text")


def dedupe_topic_records(spark: SparkSession, folder: str) -> DataFrame:
    """Land every record of the record table once in a raw table; the raw table."""
    return read_raw(spark, _land(spark, folder, run_dir(spark, "raw")))


def approx_heavy_hitters_stream(spark: SparkSession, folder: str, phi: float = 0.001, eps: float = 0.0001) -> DataFrame:
    """Keep the most frequent tokens of the record stream in a summary of fixed size."""
    run = run_dir(spark, "heavy_hitters")
    start_heavy_hitters(stream_raw(spark, _land(spark, folder, run)), os.path.join(run, "summaries"),
                        os.path.join(run, "checkpoint"), eps, available_now=True).wait()
    return read_heavy_hitters(spark, os.path.join(run, "summaries"), phi, eps)


def registry_changes_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the change feed as a stream; the last change of every id, deletes as tombstones.

    Fails if the table differs from the result of the whole feed at once.
    """
    run = run_dir(spark, "registry_changes")
    start_change_feed(stream_parquet(spark, table_path(folder, "registry_changes"), CHANGE_SCHEMA),
                      os.path.join(run, "sink"), os.path.join(run, "checkpoint"), available_now=True).wait()
    feed = ChangeFeed(spark, os.path.join(run, "sink"))
    feed.verify(read_table(spark, folder, "registry_changes"))
    return feed.table.read().withColumnRenamed("tombstone", "deleted")


def signup_flow_job(spark: SparkSession, folder: str, seconds: int = 3600) -> DataFrame:
    """Run the whole sign-up service over the gateway's requests; its report on initials per window."""
    run = run_dir(spark, "signup_flow")
    requests = stream_parquet(spark, table_path(folder, "gateway_requests"), REQUEST_SCHEMA)
    start_signup_flow(requests, read_table(spark, folder, "registry_users"), os.path.join(run, "out"),
                      os.path.join(run, "checkpoint"), seconds, available_now=True).wait()
    return SignupFlow(spark, os.path.join(run, "out"), seconds).read("report")


def _on_time_counts(spark: SparkSession, folder: str, seconds: int) -> OnTimeCounts:
    """Count the landed records that are not late, to the end of the input."""
    run = run_dir(spark, "on_time")
    raw = _land(spark, folder, run)
    start_on_time_counts(stream_raw(spark, raw), read_raw(spark, raw), os.path.join(run, "out"),
                         os.path.join(run, "checkpoint"), seconds, available_now=True).wait()
    return OnTimeCounts(spark, os.path.join(run, "out"), seconds)


def late_data_update_mode(spark: SparkSession, folder: str, seconds: int = 3600) -> DataFrame:
    """Windowed word counts as a stream that drops late records leaves them."""
    return _on_time_counts(spark, folder, seconds).counts.read()


def closed_window_counts(spark: SparkSession, folder: str, seconds: int = 3600) -> DataFrame:
    """Word counts of closed windows, each appended once to a table by the stream."""
    job = _on_time_counts(spark, folder, seconds)
    job.end_of_input()
    return job.closed()


def result_table_rollup(spark: SparkSession, folder: str, seconds: int = 3600, recent_days: int = 2) -> DataFrame:
    """Running word counts per window, with the windows of past days merged into daily ones."""
    run = run_dir(spark, "rollup")
    start_rolled_counts(stream_raw(spark, _land(spark, folder, run)), os.path.join(run, "out"),
                        os.path.join(run, "checkpoint"), seconds, recent_days, available_now=True).wait()
    return RolledCounts(spark, os.path.join(run, "out"), seconds, recent_days).table.read()
