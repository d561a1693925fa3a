"""Ready queries over a few rows made up for the test, with results worked out by hand."""

import math

import pytest
from pyspark.sql import functions as F

from tests.conftest import records_frame, utc
from wordstream.operators.records import repaired_summaries
from wordstream.operators.registry import append_batch, read_appended, with_request
from wordstream.plans import  jobs, registry, text_stats, traffic
from wordstream.session import store_once
from wordstream.sources.tables import CHANGE_SCHEMA, REGISTRY_SCHEMA
from wordstream.streaming.registry_feed import merge_feed, registry_table


def at(hour, minute=0, day=4):
    return utc(2026, 5, day, hour, minute)


def said(text):
    return f'{{"resumo":"{text}"}}'


# The third record trails the second by over an hour, the fourth does not; the second came twice.
TALK = [(at(1, 10), said("Sol Pa a"), "chat", 0, 1, "k"), (at(3, 30), said("Sol Sol Ro"), "chat", 0, 2),
        (at(3, 30), said("Sol Sol Ro"), "chat", 0, 2), (at(1, 20), said("Sol"), "chat", 0, 3),
        (at(2, 40), said("x"), "chat", 0, 4), (at(5), said("end"), "user", 0, 1)]
CHANGES = [(1, at(9), "insert", 1, "Ana", "a@x.org", "r"), (2, at(10), "insert", 2, None, " ", "r"),
           (3, at(8, 0, 5), "delete", 1, None, None, None), (3, at(8, 0, 5), "delete", 1, None, None, None),
           (4, at(9, 0, 6), "insert", 1, "Bo", "b@x.org", None), (5, at(9, 0, 6), "delete", 9, None, None, None)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    records_frame(spark, TALK).write.parquet(f"{path}/topic_records.parquet")
    spark.createDataFrame(CHANGES, CHANGE_SCHEMA).write.parquet(f"{path}/registry_changes.parquet")
    spark.createDataFrame([(9, "Old", "o@x.org", "r")], REGISTRY_SCHEMA).write.parquet(f"{path}/registry_users.parquet")
    return path


def counts(df, *columns):
    return {(r.window_start.hour, r.token): tuple(r[c] for c in columns) for r in df.collect()}


def test_late_records_and_their_corrections(spark, folder):
    closed = {(1, "Sol"): (1,), (1, "Pa"): (1,), (1, "a"): (1,), (2, "x"): (1,), (3, "Sol"): (2,), (3, "Ro"): (1,)}
    assert counts(text_stats.late_data_update_mode(spark, folder), "n") == closed | {(5, "end"): (1,)}
    emitted = text_stats.closed_window_counts(spark, folder)
    assert counts(emitted, "n") == closed
    late = text_stats.late_window_corrections(spark, folder)
    assert counts(late, "n_emitted", "n_final") == {(1, "Sol"): (1, 2)}
    once = text_stats.apply_corrections(emitted, late)
    assert counts(once, "n") == closed | {(1, "Sol"): (2,)}
    assert counts(text_stats.apply_corrections(once, late), "n") == counts(once, "n")


def test_corrected_closed_windows_equal_final_counts(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    emitted = text_stats.closed_window_counts(spark, folder)
    fixed = text_stats.apply_corrections(emitted, text_stats.late_window_corrections(spark, folder))
    end = fixed.agg(F.max("window_end")).first()[0]
    final = text_stats.windowed_word_counts(spark, folder).where(F.col("window_end") <= F.lit(end))
    assert fixed.count() > 0 and fixed.exceptAll(final).isEmpty() and final.exceptAll(fixed).isEmpty()


def test_replayed_and_landed_records_come_once(spark, folder):
    found = {(r.topic, r.offset): (r.key_text, r.payload) for r in text_stats.topic_replay_decode(spark, folder).collect()}
    assert len(found) == 5 and found["chat", 1] == ("k", said("Sol Pa a"))
    assert sorted((r.topic, r.offset) for r in jobs.dedupe_topic_records(spark, folder).collect()) == sorted(found)


def test_traffic_and_forecast(spark, folder):
    rows = traffic.topic_traffic_per_window(spark, folder).collect()
    sizes = len(said("Sol Pa a")) + len(said("Sol"))
    assert [tuple(r)[3:] for r in rows if (r.topic, r.window_start.hour) == ("chat", 1)] == [(2, sizes, 0, 4)]
    rows = traffic.traffic_forecast(spark, folder).where("topic = 'chat'").collect()
    assert {r.hour_start.hour: (r.records, r.forecast) for r in rows} == {2: (1, 2.0), 3: (1, 1.5), 4: (None, 1.333)}


def test_plain_faults_are_repaired(spark, tmp_path):
    # Deliberately corrupted payloads, made up for the test.
    texts = {'{"resumo":"x"}]}': "x", ' {"Resumo":{"b": [1]},"RESUMO":null} tail': '{"b":[1]}', '[{"resumo":"x"}] z': "x",
             '[{"resumo":"x"},{"a":1}]': None, '{"resumo":"x"': None, "{'RESUMO':'x'} q": "x", "plain": None, "": None,
             '{"Resumo":"x","RESUMO":"y"}': None, "{}": None, '[1]': None, '{"a":{"resumo":"x"}}': None}
    rows = spark.createDataFrame([(t,) for t in texts] + [(None,)], "payload string")
    assert {r.payload: r.summary for r in repaired_summaries(rows).collect()} == texts | {None: None}
    records_frame(spark, [(at(1), t) for t in texts] + [(at(1), said("fine"))]).write.parquet(f"{tmp_path}/topic_records.parquet")
    assert text_stats.quarantine_repair_job(spark, str(tmp_path)).count() == 4


def test_streamed_changes_leave_tombstones(spark, folder):
    rows = jobs.registry_changes_stream(spark, folder).collect()
    assert sorted((r.id, r.deleted, r.nome, r.change_seq) for r in rows) == [
        (1, False, "Bo", 4), (2, False, None, 2), (9, True, None, 5)]


def test_merging_twice_gives_the_same_table(spark, folder, tmp_path):
    changes = spark.createDataFrame(CHANGES, CHANGE_SCHEMA)
    table = registry_table(spark, f"{tmp_path}/registry", ids=1)
    table.start(spark.read.parquet(f"{folder}/registry_users.parquet"))
    for batch in (0, 1):
        assert merge_feed(table, changes, batch) == [1, 2, 9]
        assert sorted((r.id, r.nome) for r in table.read().collect()) == [(1, "Bo"), (2, None)]


def test_a_batch_appended_again_keeps_its_ids(spark, folder, tmp_path):
    table = f"{tmp_path}/registry"
    store_once(with_request(spark.read.parquet(f"{folder}/registry_users.parquet")), f"{table}/batch=0")
    schema = "request_id bigint, received_at timestamp, nome string, email string, resumo string"
    first = spark.createDataFrame([(2, at(1), "b", "", ""), (1, at(2), "c", "", ""), (3, at(0), "a", "", "")], schema)
    second = spark.createDataFrame([(4, at(3), "d", "", "")], schema)
    for batch, rows in ((1, first), (2, second), (1, first), (2, second)):
        append_batch(spark, table, rows, batch)
    assert sorted((r.id, r.request_id) for r in read_appended(spark, table).collect()) == [(9, None), (10, 3), (11, 2), (12, 1), (13, 4)]
