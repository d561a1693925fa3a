"""Replays from a time, metrics per trigger, and checkpoints compared with result tables."""

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import records_frame, utc
from wordstream.operators.counts import windowed_statistics
from wordstream.operators.tokens import record_tokens
from wordstream.plans import jobs, traffic
from wordstream.sources.tables import RECORD_SCHEMA
from wordstream.streaming.progress import TriggerMetrics, read_metrics
from wordstream.streaming.raw_table import file_times, last_day, note_times, read_raw, replay_from, start_raw_landing, stream_raw
from wordstream.streaming.runner import QueryGroup
from wordstream.streaming.state_audit import audit_text_stats, checkpoint_counts, compared_counts, differing_counts
from wordstream.streaming.text_stats import read_text_stats, result_table, start_text_stats


def _source(spark, folder, batches):
    """A folder with one file per batch of records, and a stream that takes one file at a time."""
    for rows in batches:
        records_frame(spark, rows).coalesce(1).write.mode("append").parquet(folder)
    return spark.readStream.schema(RECORD_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)


def _hours(first, count, topic="chat", partition=0):
    """One record an hour, made up for the test; every tenth one comes a day late."""
    return [(utc(2024, 3, 1 + (first + i) // 24 - ((first + i) % 10 == 9), (first + i) % 24), '{"resumo":"a b"}',
             topic, partition, first + i) for i in range(count)]


def test_replay_finds_every_record_from_a_time_on_and_leaves_old_files_unread(spark, tmp_path):
    raw = f"{tmp_path}/raw"
    rows = _hours(30, 60) + _hours(30, 25, "user", 3)
    stream = _source(spark, f"{tmp_path}/in", [rows[:40], rows[20:70], rows[70:]])
    start_raw_landing(stream, raw, f"{tmp_path}/ck", available_now=True, stretch=8).wait()
    everything = {(r[2], r[3], r[4]): r[0].replace(tzinfo=None) for r in rows}
    assert read_raw(spark, raw).count() == len(everything)
    for start in (utc(2024, 3, 1), utc(2024, 3, 3, 5), utc(2024, 3, 4, 12), utc(2025, 1, 1)):
        found = replay_from(spark, raw, start)
        want = {key for key, time in everything.items() if time >= start.replace(tzinfo=None)}
        got = found.collect()
        assert sorted((r.topic, r.partition, r.offset) for r in got) == sorted(want)
        for r in got:
            assert r.start_offset == min(o for t, p, o in want if (t, p) == (r.topic, r.partition))
    files = file_times(spark, raw)
    assert files.count() >= len(everything) // 8
    recent = replay_from(spark, raw, utc(2024, 3, 4, 12))
    assert 0 < len(recent.inputFiles()) < files.count() / 2
    only = replay_from(spark, raw, last_day(spark, raw, ["user"]), ["user"])
    assert {r.topic for r in only.collect()} == {"user"}


def test_times_of_batches_landed_without_notes_are_added(spark, tmp_path):
    raw = f"{tmp_path}/raw"
    records_frame(spark, _hours(0, 5)).write.parquet(f"{raw}/batch=0")
    note_times(spark, raw)
    note_times(spark, raw)
    assert os.listdir(f"{raw}/_times/files") == ["batch=0"]
    assert replay_from(spark, raw, utc(2024, 3, 1, 2)).count() == 3


def test_replay_of_an_empty_table_has_no_rows(spark, tmp_path):
    os.mkdir(f"{tmp_path}/raw")
    assert replay_from(spark, f"{tmp_path}/raw", last_day(spark, f"{tmp_path}/raw")).count() == 0


def test_metrics_have_a_row_per_trigger_across_restarts_and_repeats(spark, tmp_path):
    source, raw = f"{tmp_path}/in", f"{tmp_path}/raw"
    metrics = TriggerMetrics(f"{tmp_path}/metrics", lambda: spark.read.schema(RECORD_SCHEMA).parquet(source).count())
    rows = [(utc(2024, 3, 1), text, "chat", 0, i) for i, text in enumerate(['{"resumo":"a b"}', None, "{}", '{"resumo":""}'])]

    def land(batches):
        start_raw_landing(_source(spark, source, batches), raw, f"{tmp_path}/ck", available_now=True,
                          on_landed=metrics.record).wait()
        return [tuple(r) for r in read_metrics(spark, metrics.path).orderBy("trigger_no").collect()]

    # A record that comes again in a later file is read, but counts once.
    assert land([rows[:2], rows[1:3]]) == [(1, 2, 2, 1, 2, 2), (2, 2, 1, 1, 0, 0)]
    assert land([rows[2:] + rows[:1]])[2:] == [(3, 3, 1, 0, 1, 0)]
    metrics.record(spark.createDataFrame([], RECORD_SCHEMA), spark.createDataFrame([], RECORD_SCHEMA), 2)
    assert read_metrics(spark, metrics.path).count() == 3


def test_metrics_add_up_to_the_totals_of_the_records(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    got = jobs.stream_progress_metrics(spark, folder).agg(
        F.sum("rows_read"), F.sum("records"), F.sum(F.col("records") - F.col("no_summary")), F.sum("tokens"), F.min("backlog")).first()
    rows = spark.read.parquet(os.path.join(folder, "topic_records.parquet")).count()
    want = traffic.summary_length_stats(spark, folder).agg(F.sum("records"), F.sum("with_summary"), F.sum("tokens")).first()
    assert tuple(got) == (rows, *want, 0)


def test_a_changed_result_row_shows_in_its_window_alone(spark, tmp_path):
    raw, out, checkpoints = (f"{tmp_path}/{name}" for name in ("raw", "out", "ck"))
    records_frame(spark, _hours(0, 6)).write.parquet(f"{raw}/batch=0")
    start_text_stats(stream_raw(spark, raw), out, checkpoints, statistics=["words"], available_now=True).wait()
    sound = audit_text_stats(spark, out, checkpoints, ["words"]).collect()
    assert [(r.state_values, r.state_total, r.table_values, r.table_total, r.differing) for r in sound] == [(2, 2, 2, 2, 0)] * 6
    table = result_table(spark, out, "words")
    row = table.read().where("value = 'a'").orderBy("window_start").limit(1)
    changes = {"removed": row.withColumn("deleted", F.lit(True)), "altered": row.withColumn("n", F.lit(7).cast("long")),
               "added": row.withColumn("value", F.lit("new"))}
    for batch, (change, rows) in enumerate(changes.items(), start=1):
        # Each change is made to the sound table: the row before is put back first.
        rows = rows if "deleted" in rows.columns else rows.withColumn("deleted", F.lit(False))
        if change == "added":
            rows = rows.unionByName(row.withColumn("deleted", F.lit(False)))
        table.add(batch, spark.createDataFrame(rows.collect(), rows.schema))
        audit = audit_text_stats(spark, out, checkpoints, ["words"]).where("differing > 0").collect()
        assert [(r.window_start, r.differing) for r in audit] == [(sound_start(sound), 1)], change
    values = differing_counts(compared_counts(checkpoint_counts(spark, checkpoints, ["words"]), read_text_stats(spark, out, ["words"])))
    assert [(r.value, r.state_n, r.table_n) for r in values.collect()] == [("new", None, 1)]


def sound_start(rows):
    return min(r.window_start for r in rows)


def test_state_and_tables_agree_after_a_stop_and_a_restart(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    audit = jobs.checkpoint_state_audit(spark, folder)
    assert audit.where("differing > 0 OR state_total != table_total").count() == 0
    counts = windowed_statistics(record_tokens(spark.read.schema(RECORD_SCHEMA).parquet(f"{folder}/topic_records.parquet")))
    want = counts.groupBy("statistic", "window_start").agg(F.count("*"), F.sum("n"))
    assert sorted(map(tuple, audit.select("statistic", "window_start", "state_values", "state_total").collect())) == \
        sorted(map(tuple, want.collect()))


def test_one_failure_stops_the_whole_group(spark, tmp_path):
    stream = _source(spark, f"{tmp_path}/in", [_hours(0, 2)])

    def fail(batch, batch_id):
        raise ValueError("made-up failure")

    group = QueryGroup(spark)
    sound = group.add(stream.writeStream.foreachBatch(lambda batch, batch_id: None)
                      .option("checkpointLocation", f"{tmp_path}/a").start())
    group.add(stream.writeStream.foreachBatch(fail).option("checkpointLocation", f"{tmp_path}/b").start())
    with pytest.raises(RuntimeError, match="made-up failure"):
        group.wait()
    assert not sound.isActive


def test_a_job_without_an_interval_runs_until_stopped(spark, tmp_path):
    group = start_raw_landing(_source(spark, f"{tmp_path}/in", [_hours(0, 2)]), f"{tmp_path}/raw", f"{tmp_path}/ck")
    group.wait_for_trigger(60)
    assert group.queries[0].isActive
    group.stop()
    assert read_raw(spark, f"{tmp_path}/raw").count() == 2
