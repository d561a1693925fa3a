import json
import random

from pyspark.sql import functions as F

from tests.conftest import utc
from wordstream.operators import registry as reg

REQ = "request_id bigint, received_at timestamp, method string, path string, content_type string, body string"
REG = "id bigint, nome string, email string, resumo string"
CHG = "change_seq bigint, changed_at timestamp, op string, id bigint, nome string, email string, resumo string"


def _post(i, name):
    """A made-up sign-up request for the test."""
    return (i, utc(2026, 5, 4, 0, 0, i), "POST", "/users", "application/json",
            json.dumps({"nome": name, "email": f"{name}@example.com", "resumo": "s"}))


def _delete(i, text):
    return (i, utc(2026, 5, 4, 0, 0, i), "DELETE", f"/users/{text}", None, None)


def _brute(registry, requests):
    state = {r[0]: r[1:] for r in registry}
    published = {}
    for rid, _, method, path, _, body in sorted(requests, key=lambda r: (r[1], r[0])):
        if method == "POST":
            new = (max(state) if state else 0) + 1
            b = json.loads(body)
            state[new] = (b["nome"], b["email"], b["resumo"])
            published[rid] = new
        elif method == "DELETE":
            try:
                target = int(float(path.split("/users/")[1]))
            except ValueError:
                continue
            state.pop(target, None)
    return state, published


def test_append_ids_are_contiguous_after_largest(spark):
    registry = spark.createDataFrame([(5, "a", "a@example.com", "s"), (9, None, None, None)], REG)
    posts = spark.createDataFrame([(3, utc(2026, 5, 4, 0, 0, 2), "x", None, "s"),
                                   (1, utc(2026, 5, 4, 0, 0, 2), "y", None, "s"),
                                   (2, utc(2026, 5, 4, 0, 0, 1), "y", None, "s")],
                                  "request_id bigint, received_at timestamp, nome string, email string, resumo string")
    assert sorted(r.id for r in reg.append(registry, posts).collect()) == [5, 9, 10, 11, 12]
    assert {r.request_id: r.id for r in reg.append(registry, posts).where("request_id is not null").collect()} \
        == {2: 10, 1: 11, 3: 12}


def test_change_feed_operators(spark):
    changes = spark.createDataFrame([
        (1, utc(2026, 5, 4, 1), "insert", 10, "a", "a@example.com", "s"),
        (2, utc(2026, 5, 4, 2), "delete", 10, None, None, None),
        (3, utc(2026, 5, 5, 1), "insert", 10, "a2", "a@example.com", "s"),
        (4, utc(2026, 5, 4, 3), "delete", 99, None, None, None),
        (5, utc(2026, 5, 5, 2), "insert", 11, "b", None, None),
        (5, utc(2026, 5, 5, 2), "insert", 11, "b", None, None),
        (6, utc(2026, 5, 6, 1), "delete", 1, None, None, None)], CHG)
    snapshot = spark.createDataFrame([(1, "old", None, None), (2, "keep", None, None)], REG)
    applied = {r.id: (r.nome, r.change_seq) for r in reg.apply_changes(changes).collect()}
    assert applied == {10: ("a2", 3), 11: ("b", 5)}
    merged = reg.merge_changes(snapshot, changes)
    assert sorted((r.id, r.nome) for r in merged.collect()) == [(2, "keep"), (10, "a2"), (11, "b")]
    twice = reg.merge_changes(merged, changes)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, merged.collect()))
    early = reg.as_of(snapshot, changes, utc(2026, 5, 4, 23))
    assert sorted(r.id for r in early.collect()) == [1, 2]
    hist = {(r.id, r.from_seq): (r.to_seq, r.closed_by) for r in reg.history(changes).collect()}
    assert hist == {(10, 1): (2, "delete"), (10, 3): (None, None), (11, 5): (None, None)}
    reuse = [tuple(r) for r in reg.id_reuse(changes).collect()]
    assert reuse == [(10, 2, 1, 1, 3)]
