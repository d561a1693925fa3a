"""The sign-up service as one stream, and the replay and tables it is made of."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import utc
from tests.test_registry import REG, REQ, _brute, _delete, _post
from wordstream.streaming import change_table, signup_flow
from wordstream.streaming.change_table import ChangeTable
from wordstream.streaming.signup_flow import SignupFlow

REGISTRY = [(1, "a", "a@example.com", "s"), (2, "b", "b@example.com", "s")]


def _log(seed, n, deletes=0.5, reach=4):
    """Made-up requests whose deletes mostly name one of the largest ids."""
    rng, state, out = random.Random(seed), {1, 2}, []
    timed = lambda i, request: (i, utc(2026, 5, 4) + dt.timedelta(seconds=i), *request[2:])
    for i in range(1, n + 1):
        if rng.random() < deletes and state:
            target = max(max(state) - rng.randrange(reach), 0)
            state.discard(target)
            out.append(timed(i, _delete(0, str(target))))
        else:
            state.add(max(state, default=0) + 1)
            out.append(timed(i, _post(0, f"p{i}")))
    return out


def _report(messages, size=3600):
    """Counts per window and initial, straight from the sign-ups."""
    out = {}
    for at, text in messages:
        for token in text.split(" "):
            if token[:1] in ("S", "P", "R"):
                key = (at // size * size, token[0])
                out[key] = out.get(key, 0) + 1
    return out


@pytest.fixture
def service(spark):
    """Three batches of made-up requests, and what the gateway would do with them one by one."""
    requests = [(*r[:5], r[5].replace('"s"', f'"Sol Pa {"Ra" * (r[0] % 2)}"') if r[5] else None) for r in _log(3, 45)]
    return [requests[:15], requests[15:30], requests[30:]], *_brute(REGISTRY, requests), requests


def _check(flow, state, published, requests):
    assert {r.id: (r.nome, r.email, r.resumo) for r in flow.read("registry").collect()} == state
    assert sorted((r.offset, r.value.decode().split(",")[0]) for r in flow.messages().collect()) == \
        sorted((request, f'{{"id":{i}') for request, i in published.items())
    assert sorted(r.offset for r in flow.mails().collect()) == sorted(published)
    signed = [(r[1].timestamp(), f'Sol Pa {"Ra" * (r[0] % 2)}') for r in requests if r[0] in published]
    report = flow.read("report").collect()
    assert {(r.window_start.timestamp(), r.initial): r.n for r in
            flow.read("report").withColumn("window_start", F.col("window_start")).collect()} == _report(signed, flow.size)
    totals = {}
    for r in report:
        totals[r.window_start] = totals.get(r.window_start, 0) + r.share
    assert all(abs(t - 100) < 1e-9 for t in totals.values())


def test_a_stop_between_any_two_outputs_repeats_nothing(spark, service, tmp_path, monkeypatch):
    batches, state, published, requests = service
    flow = SignupFlow(spark, str(tmp_path), size=20)
    flow.registry.start(spark.createDataFrame(REGISTRY, REG))
    writes = {"left": None}

    def failing(df, path, *args, store=change_table.store_once):
        if os.path.exists(path):
            return
        if writes["left"] == 0:
            raise OSError("stopped")
        writes["left"] = None if writes["left"] is None else writes["left"] - 1
        store(df, path, *args)

    for module in (change_table, signup_flow):
        monkeypatch.setattr(module, "store_once", failing)
    for number, batch in enumerate(batches):
        requests_df = spark.createDataFrame(batch, REQ)
        # Six outputs; the middle batch stops before each of them in turn, one further every time.
        for done in range(6) if number == 1 else []:
            writes["left"] = min(done, 1)
            before = flow.closed()
            with pytest.raises(OSError):
                flow.run_batch(requests_df, number)
            assert flow.closed() == before
        writes["left"] = None
        flow.run_batch(requests_df, number)
        flow.run_batch(requests_df, number)
        if number == 1:
            flow.merge()
    _check(flow, state, published, requests)


def test_service_as_a_stream_restarts_where_it_stopped(spark, service, tmp_path):
    batches, state, published, requests = service
    registry = spark.createDataFrame(REGISTRY, REG)
    for number, batch in enumerate(batches):
        spark.createDataFrame(batch, REQ).coalesce(1).write.mode("append").parquet(f"{tmp_path}/land")
        stream = spark.readStream.schema(REQ).parquet(f"{tmp_path}/land")
        signup_flow.start_signup_flow(stream, registry, f"{tmp_path}/out", f"{tmp_path}/ck", 20, merge_every=2,
                                      available_now=True).wait()
    _check(SignupFlow(spark, f"{tmp_path}/out", 20), state, published, requests)


def _files(path):
    return {os.path.join(folder, f) for folder, _, files in os.walk(path) for f in files if f.endswith(".parquet")}


def test_a_merge_writes_only_the_parts_that_changed(spark, tmp_path):
    table = ChangeTable(spark, str(tmp_path), "id bigint, v string", ["id"], F.floor(F.col("id") / 10))
    table.start(spark.range(1000).selectExpr("id", "'old' AS v"))
    before = _files(f"{tmp_path}/parts")
    table.add(0, spark.createDataFrame([(555, "new", False), (556, None, True)], "id bigint, v string, deleted boolean"))
    table.add(1, spark.createDataFrame([(555, "newer", False)], "id bigint, v string, deleted boolean"))
    rows = lambda df: {r.id: r.v for r in df.collect()}
    expected = {i: "old" for i in range(1000) if i != 556} | {555: "newer"}
    assert rows(table.read()) == expected
    assert rows(table.read(0))[555] == "new" and rows(table.read(-1))[556] == "old"
    reading = table.read()
    assert table.merge() == [55]
    assert len(_files(f"{tmp_path}/parts") - before) == 1
    # A reader that began before the merge still sees its files.
    assert rows(reading) == rows(table.read()) == expected
    table.add(2, spark.createDataFrame([(i, None, True) for i in range(550, 560)], "id bigint, v string, deleted boolean"))
    assert table.merge() == [55] and table.merge() == []
    assert table.read().count() == 990
