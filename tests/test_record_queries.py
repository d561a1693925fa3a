"""Phrases, payload members, recovery, exports and rolled-up counts over rows made up for the test."""

import math

import pytest
from pyspark.sql import functions as F

from tests.conftest import records_frame, utc
from wordstream.functions.codecs import member_types
from wordstream.plans import jobs, registry, text_stats, traffic
from wordstream.sources.tables import CHANGE_SCHEMA, REGISTRY_SCHEMA, REQUEST_SCHEMA
from wordstream.streaming.rollup import RolledCounts


def at(day, hour=0, minute=0, second=0):
    return utc(2026, 5, day, hour, minute, second)


def said(text):
    return f'{{"resumo":"{text}"}}'


def test_members_of_objects(spark):
    texts = {
        '{"a":1,"b":"1","c":null,"d":true,"e":[1],"f":{}}': "a number, b string, c null, d boolean, e array, f object",
        "{'a':'q','\\u0061':2.5, 'A':-1e3}": "a string, a number, A number", '{"a":1,"a":2}': "a number", "{}": "",
        # A repeated name below the top level.
        '{"d":{"x":1,"x":2},"t":"{\\"x\\":1}","n":"7","m":7,"u":"true","v":false,"z":null,"l":[{"y":1,"y":2}]}':
            "d object, t string, n string, m number, u string, v boolean, z null, l array"}
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", member_types(F.col("text")).alias("m"))
    assert {r.text: ", ".join(f"{m.member} {m.type}" for m in r.m) for r in rows.collect()} == texts


def test_payload_members_by_topic(spark, tmp_path):
    rows = [(at(1), '{"a":1}', "chat", 0, 1), (at(2), '{"a":2,"b":""}', "chat", 0, 2), (at(2), '{"a":2,"b":""}', "chat", 0, 2),
            (at(3), "{}", "chat", 0, 3), (at(3), '{"a":"x"} ', "chat", 0, 4), (at(3), '{"a":1} x', "chat", 0, 5), (at(3), None, "chat", 0, 6),
            (at(3), "{}", "user", 0, 1)]
    records_frame(spark, rows).write.parquet(f"{tmp_path}/topic_records.parquet")
    found = {(r.topic, r.member, r.type): (r.records, r.share, r.first_seen.day, r.last_seen.day)
             for r in traffic.payload_schema_profile(spark, str(tmp_path)).collect()}
    assert found == {("chat", "a", "number"): (2, 0.5, 1, 2), ("chat", "b", "string"): (1, 0.25, 2, 2),
                     ("chat", "a", "string"): (1, 0.25, 3, 3)}


@pytest.fixture(scope="module")
def service(spark, tmp_path_factory):
    """Tables of a sign-up service; all people and addresses are made up."""
    path = str(tmp_path_factory.mktemp("service"))
    user = lambda time, text, offset: (time, text, "user", 0, offset)
    old, new = '{"id":1,"nome":"Ana","email":"ana@x.org"}', '{"id":1,"nome":null,"email":" ANA@x.org"}'
    records_frame(spark, [
        user(at(4), old, 1), user(at(4, 1), new, 2), user(at(4, 1), new, 2), user(at(4), '{"id":2,"email":"b@x.org"}', 3),
        user(at(4, 5), '{"id":3,"email":"c@x.org"}', 4), user(at(4), "broken", 5), user(at(4), '{"nome":"no id"}', 6),
        # The same message again within seconds is a retry, not a newer sign-up.
        user(at(4, 6), '{"id":4,"email":"d@x.org"}', 7), user(at(4, 6, 0, 3), '{"id":4,"email":"d@x.org"}', 8),
        (at(4), '{"id":5,"email":"e@x.org"}', "chat", 0, 1)]).write.parquet(f"{path}/topic_records.parquet")
    call = lambda i, time, method, path, body=None: (i, time, method, path, "application/json", body)
    spark.createDataFrame([
        call(1, at(4), "DELETE", "/users/2.0"), call(2, at(4, 4), "DELETE", "/users/3"), call(3, at(4, 6, 0, 1), "DELETE", "/users/4"),
        call(4, at(4), "POST", "/users", '{"email":"Ana@X.org\\t","nome":"A"}'), call(5, at(4), "POST", "/users", "{"),
        call(6, at(4), "POST", "/users", '{"email":"  "}')], REQUEST_SCHEMA).write.parquet(f"{path}/gateway_requests.parquet")
    spark.createDataFrame([(1, "Ana", "ana@x.org", "r"), (2, "B", None, "r")], REGISTRY_SCHEMA).write.parquet(f"{path}/registry_users.parquet")
    change = (7, at(4), "insert", 1, "Ana", "ANA@x.org", "r")
    spark.createDataFrame([change, change, (8, at(5), "delete", 1, None, None, None)], CHANGE_SCHEMA).write.parquet(f"{path}/registry_changes.parquet")
    return path


def rolled(spark, folder, recent_days):
    """The expected table: hourly counts, with those of past days added up."""
    counts = text_stats.windowed_word_counts(spark, folder)
    newest = spark.read.parquet(f"{folder}/topic_records.parquet").agg(F.max("timestamp")).first()[0]
    day = F.date_trunc("day", "window_start")
    past = day < F.date_sub(F.lit(newest).cast("date"), recent_days - 1)
    rows = counts.groupBy(F.when(past, day).otherwise(F.col("window_start")).alias("start"), "token", past.alias("past")).agg(F.sum("n").alias("n"))
    return {(r.start, r.token): (24 if r.past else 1, r.n) for r in rows.collect()}


def as_counts(table):
    rows = table.collect()
    found = {(r.window_start, r.token): ((r.window_end - r.window_start).total_seconds() / 3600, r.n) for r in rows}
    assert len(found) == len(rows)
    return found


def test_windows_of_past_days_are_merged(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    found = as_counts(jobs.result_table_rollup(spark, folder))
    assert found == rolled(spark, folder, 2) and {hours for hours, _ in found.values()} == {1, 24}


def test_rolled_counts_do_not_depend_on_batches(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    records = spark.read.parquet(f"{folder}/topic_records.parquet").dropDuplicates(["topic", "partition", "offset"])
    # By time, with every ninth record late by up to the whole week.
    piece = F.when(F.xxhash64("offset", "topic") % 9 == 0, 3).otherwise(F.dayofmonth("timestamp") % 4)
    job = RolledCounts(spark, f"{tmp_path}/out", recent_days=3)
    for batch in range(4):
        job.run_batch(records.where(piece == batch), batch)
        job.run_batch(records.where(piece == batch), batch)  # as after a restart
        if batch == 1:
            job.table.merge(batch)
    assert as_counts(job.table.read()) == rolled(spark, folder, 3)
    touched = job.table.merge()
    assert touched and as_counts(job.table.read()) == rolled(spark, folder, 3)
