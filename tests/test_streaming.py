import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from tests.conftest import records_frame, utc
from wordstream.operators.counts import windowed_statistics
from wordstream.operators.tokens import record_tokens
from wordstream.plans.lines import line_statistics
from wordstream.session import store_once
from wordstream.sources.lines import stream_lines
from wordstream.sources.tables import LINE_SCHEMA, RECORD_SCHEMA, stream_parquet
from wordstream.streaming.line_stats import read_line_stats, start_line_stats
from wordstream.streaming.outbox import read_outbox, start_outbox
from wordstream.streaming.raw_table import read_raw, start_raw_landing, stream_raw
from wordstream.streaming.text_stats import read_text_stats, start_text_stats


def _land(df, folder, name):
    """Write one landing file and give it a later modification time than the last."""
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "_" + name))
    part = [f for f in os.listdir(os.path.join(folder, "_" + name)) if f.endswith(".parquet")][0]
    target = os.path.join(folder, f"{name}.parquet")
    os.link(os.path.join(folder, "_" + name, part), target)
    stamp = time.time() + len(os.listdir(folder))
    os.utime(target, (stamp, stamp))


def _landed(spark, records, run):
    """The stream's records, once each, as a stream over the raw table in ``run``."""
    start_raw_landing(records, os.path.join(run, "raw"), os.path.join(run, "landing"), available_now=True).wait()
    return stream_raw(spark, os.path.join(run, "raw"))


def _late_batches(spark, folder):
    for i, sec in enumerate([1, 45, 46, 2, 59]):
        _land(records_frame(spark, [(utc(2024, 1, 1, 0, 0, sec), '{"resumo":"x"}', "user", 0, i)]),
              folder, f"b{i}")


def test_late_rows_complete_versus_update(spark):
    land = tempfile.mkdtemp(prefix="land-", dir="/tmp")
    _late_batches(spark, land)
    runs = {}
    for mode in ("complete", "update"):
        run = tempfile.mkdtemp(prefix=f"run-{mode}-", dir="/tmp")
        records = spark.readStream.schema(RECORD_SCHEMA).option("maxFilesPerTrigger", 1) \
            .option("pathGlobFilter", "*.parquet").parquet(land)
        start_text_stats(records, os.path.join(run, "out"), os.path.join(run, "ck"), size=10,
                         statistics=["words"], output_mode=mode, available_now=True).wait()
        runs[mode] = os.path.join(run, "out")
    complete = {r.window_start.second: r.n for r in read_text_stats(spark, runs["complete"], ["words"]).collect()}
    assert complete == {50: 1, 40: 2, 0: 2}
    # A trigger writes the counts it changed, and no others.
    assert [spark.read.parquet(f"{runs['complete']}/words/changes/batch={i}").count() for i in range(5)] == [1] * 5
    updates = spark.read.parquet(os.path.join(runs["update"], "words"))
    latest = {}
    for r in updates.orderBy("batch").collect():
        latest[r.window_start.second] = r.n
    assert latest == {50: 1, 40: 2, 0: 1}


def test_stream_equals_batch_and_restart_keeps_counts(spark, data_dir):
    path = os.path.join(data_dir, "sf0.001", "topic_records.parquet")
    run = tempfile.mkdtemp(prefix="run-stats-", dir="/tmp")
    for _ in range(2):
        records = _landed(spark, stream_parquet(spark, path, RECORD_SCHEMA), run)
        start_text_stats(records, os.path.join(run, "out"), os.path.join(run, "ck"), available_now=True).wait()
    streamed = read_text_stats(spark, os.path.join(run, "out"))
    batch = windowed_statistics(record_tokens(spark.read.schema(RECORD_SCHEMA).parquet(path)), 3600)
    cols = ["statistic", "window_start", "value", "n"]
    assert streamed.select(cols).exceptAll(batch.select(cols)).count() == 0
    assert batch.select(cols).exceptAll(streamed.select(cols)).count() == 0


def test_line_job_over_many_micro_batches_equals_batch(spark):
    land = tempfile.mkdtemp(prefix="land-lines-", dir="/tmp")
    rows = [(i, utc(2024, 1, 1, 0, 0, i * 3), line) for i, line in
            enumerate(["Spark Python", "", "  Spark", "Rápido\tPP", "Spark Spark", "Sol", "x y z"])]
    for i in range(0, len(rows), 2):
        _land(spark.createDataFrame(rows[i:i + 2], LINE_SCHEMA), land, f"l{i}")
    run = tempfile.mkdtemp(prefix="run-lines-", dir="/tmp")
    lines = spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", 1) \
        .option("pathGlobFilter", "*.parquet").parquet(land)
    start_line_stats(lines, os.path.join(run, "out"), os.path.join(run, "ck"), show_preview=False,
                     available_now=True).wait()
    got = sorted(map(tuple, read_line_stats(spark, os.path.join(run, "out")).collect()))
    want = sorted(map(tuple, line_statistics(spark.createDataFrame(rows, LINE_SCHEMA)).collect()))
    assert got == want


def test_outbox_restart_sends_no_mail_twice(spark):
    land = tempfile.mkdtemp(prefix="land-user-", dir="/tmp")
    run = tempfile.mkdtemp(prefix="run-outbox-", dir="/tmp")
    # Made-up sign-up records for the test.
    first = [(utc(2024, 1, 1, 0, 0, 1), '{"id":1,"nome":"Ana","email":"ana@example.com"}', "user", 0, 0),
             (utc(2024, 1, 1, 0, 0, 2), 'not json', "user", 0, 1)]
    second = [(utc(2024, 1, 1, 0, 0, 1), '{"id":1,"nome":"Ana","email":"ana@example.com"}', "user", 0, 0),
              (utc(2024, 1, 1, 0, 0, 3), '{"id":2,"email":"bo@example.com"}', "user", 0, 2)]

    def run_once():
        records = spark.readStream.schema(RECORD_SCHEMA).option("pathGlobFilter", "*.parquet").parquet(land)
        start_outbox(_landed(spark, records, run), os.path.join(run, "outbox"), os.path.join(run, "q"), os.path.join(run, "ck"),
                     available_now=True).wait()

    _land(records_frame(spark, first), land, "a")
    run_once()
    _land(records_frame(spark, second), land, "b")
    run_once()
    mails = read_outbox(spark, os.path.join(run, "outbox")).orderBy("offset").collect()
    assert [(m.offset, m.recipient) for m in mails] == [(0, "ana@example.com"), (2, "bo@example.com")]
    assert mails[1].text.startswith("Ola , você")
    assert [bytes(r.value) for r in spark.read.parquet(os.path.join(run, "q")).collect()] == [b"not json"]


def test_redelivered_records_land_and_count_once_across_restarts(spark):
    land = tempfile.mkdtemp(prefix="land-again-", dir="/tmp")
    run = tempfile.mkdtemp(prefix="run-again-", dir="/tmp")
    far = 5 << 20  # in another range of offsets
    rows = [(utc(2024, 1, 1, 0, 0, 1), '{"resumo":"a b"}', "chat", 0, 1), (utc(2024, 1, 1, 0, 0, 2), '{"resumo":"a"}', "chat", 0, far),
            (utc(2024, 1, 1, 0, 0, 3), '{"resumo":"a"}', "chat", 1, 1), (utc(2023, 1, 1), '{"resumo":"late"}', "chat", 1, 2)]
    for name, batch in {"a": rows[:2], "b": [rows[0], rows[2], rows[2]], "c": [rows[1], rows[3], rows[2]]}.items():
        _land(records_frame(spark, batch), land, name)
        records = spark.readStream.schema(RECORD_SCHEMA).option("pathGlobFilter", "*.parquet").parquet(land)
        start_text_stats(_landed(spark, records, run), os.path.join(run, "out"), os.path.join(run, "ck"), size=60,
                         statistics=["words"], available_now=True).wait()
    assert sorted((r.partition, r.offset) for r in read_raw(spark, os.path.join(run, "raw")).collect()) == [
        (0, 1), (0, far), (1, 1), (1, 2)]
    counts = read_text_stats(spark, os.path.join(run, "out"), ["words"]).collect()
    assert {(r.value, r.n) for r in counts} == {("a", 3), ("b", 1), ("late", 1)}


def test_jobs_can_start_before_anything_landed(spark, tmp_path):
    os.mkdir(f"{tmp_path}/land")
    records = spark.readStream.schema(RECORD_SCHEMA).parquet(f"{tmp_path}/land")
    assert _landed(spark, records, str(tmp_path)).isStreaming
    assert read_raw(spark, f"{tmp_path}/raw").count() == 0


def test_a_batch_run_again_writes_no_files(spark, tmp_path):
    target = f"{tmp_path}/batch=0"
    store_once(spark.range(3), target)
    before = sorted(os.listdir(target))
    store_once(spark.range(5), target)
    assert sorted(os.listdir(target)) == before and os.listdir(tmp_path) == ["batch=0"]


def test_change_feed_stream_equals_batch(spark, data_dir):
    from wordstream.operators.registry import apply_changes
    from wordstream.sources.tables import CHANGE_SCHEMA
    from wordstream.streaming.registry_feed import ChangeFeed, checksum, read_registry, start_change_feed, with_tombstones
    changes = spark.read.schema(CHANGE_SCHEMA).parquet(os.path.join(data_dir, "sf0.001", "registry_changes.parquet"))
    land = tempfile.mkdtemp(prefix="land-changes-", dir="/tmp")
    parts = [part.cache() for part in changes.randomSplit([1.0, 1.0, 1.0], seed=3)]
    for i, part in enumerate(parts):
        _land(part, land, f"c{i}")
    run = tempfile.mkdtemp(prefix="run-changes-", dir="/tmp")
    stream = spark.readStream.schema(CHANGE_SCHEMA).option("maxFilesPerTrigger", 1) \
        .option("pathGlobFilter", "*.parquet").parquet(land)
    start_change_feed(stream, os.path.join(run, "out"), os.path.join(run, "ck"), available_now=True).wait()
    feed = ChangeFeed(spark, os.path.join(run, "out"))
    assert feed.table.read().where("tombstone").count() > 0
    # After every trigger, the checksum kept from changed rows is that of all rows read so far.
    for i, upto in enumerate([parts[0], parts[0].union(parts[1]), changes]):
        assert feed.stored_checksum(i) == checksum(with_tombstones(upto)) == checksum(feed.table.read(i))
    feed.verify(changes)
    with pytest.raises(RuntimeError):
        feed.verify(changes.where(F.col("change_seq") < changes.agg(F.max("change_seq")).first()[0]))
    feed.table.add(3, feed.table.read().limit(1).withColumn("nome", F.lit("altered")))
    store_once(spark.read.parquet(f"{run}/out/checksums/batch=2"), f"{run}/out/checksums/batch=3")
    with pytest.raises(RuntimeError):
        feed.verify()
    got = sorted(map(tuple, read_registry(spark, os.path.join(run, "out")).collect()))
    assert got == sorted(map(tuple, apply_changes(changes).collect()))


def test_result_publisher_messages_decode_to_batch_counts(spark, data_dir):
    from wordstream.functions.codecs import decode_window_result
    from wordstream.streaming.results import start_result_publisher
    path = os.path.join(data_dir, "sf0.001", "topic_records.parquet")
    run = tempfile.mkdtemp(prefix="run-results-", dir="/tmp")
    start_result_publisher(_landed(spark, stream_parquet(spark, path, RECORD_SCHEMA), run), os.path.join(run, "ck"),
                           out_dir=os.path.join(run, "topic"), available_now=True).wait()
    msgs = spark.read.parquet(os.path.join(run, "topic")).select(
        F.col("key").cast("string").alias("statistic"),
        decode_window_result(F.col("value").cast("string")).alias("m"))
    got = msgs.select("statistic", F.col("m.start").alias("window_start"), F.col("m.value").alias("value"),
                      F.col("m.count").alias("n"))
    batch = windowed_statistics(record_tokens(spark.read.schema(RECORD_SCHEMA).parquet(path)), 3600) \
        .select("statistic", "window_start", "value", "n")
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0
