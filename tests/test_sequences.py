import random

from pyspark.sql import functions as F

from wordstream.operators.sequences import (dense_ids, gap_sessions, top_k_per_group, with_previous,
                                             with_running_max_before, with_running_sum)


def _rows(seed=7, n=400):
    rng = random.Random(seed)
    out, used = [], set()
    while len(out) < n:
        key = rng.choice(["hot", "hot", "hot", "a", "b"])
        order = rng.randrange(0, 5000)
        if (key, order) in used:
            continue
        used.add((key, order))
        out.append((key, order, rng.randrange(0, 1000)))
    return out


def test_previous_and_running_values_match_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, o bigint, v bigint")
    prev = {(r.k, r.o): r.prev_o for r in with_previous(df, ["k"], "o", 64).collect()}
    mx = {(r.k, r.o): r.max_before for r in with_running_max_before(df, ["k"], "o", "v", 64).collect()}
    sm = {(r.k, r.o): r.running_sum for r in with_running_sum(df, ["k"], "o", "v", 64).collect()}
    for k, o, _ in rows:
        earlier = [(oo, vv) for kk, oo, vv in rows if kk == k and oo < o]
        assert prev[(k, o)] == (max(oo for oo, _ in earlier) if earlier else None)
        assert mx[(k, o)] == (max(vv for _, vv in earlier) if earlier else None)
        assert sm[(k, o)] == sum(vv for _, vv in earlier) + dict((oo, vv) for kk, oo, vv in rows if kk == k)[o]


def test_gap_sessions_match_brute_force(spark):
    rows = [(k, o * 1_000_000, f"{k}{o}") for k, o, _ in _rows(seed=3)]
    df = spark.createDataFrame(rows, "k string, us bigint, tie string").withColumn("ts", F.timestamp_micros("us"))
    got = {r.tie: r.session_first for r in gap_sessions(df, ["k"], "ts", 30, "tie").collect()}
    for key in {r[0] for r in rows}:
        seq = sorted((us, tie) for k, us, tie in rows if k == key)
        first, last = None, None
        for us, tie in seq:
            if last is None or us - last > 30_000_000:
                first = tie
            assert got[tie] == first
            last = us


def test_top_k_with_salting(spark):
    rows = [(g, f"t{i}", (i * 37) % 11) for g in ("x", "y") for i in range(50)]
    df = spark.createDataFrame(rows, "g string, t string, n bigint")
    got = top_k_per_group(df, ["g"], [F.col("n").desc(), F.col("t").asc()], 5, salt_on="t").collect()
    for g in ("x", "y"):
        want = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:5]
        have = sorted([r for r in got if r.g == g], key=lambda r: r.rank)
        assert [(r.t, r.n) for r in have] == [(w[1], w[2]) for w in want]


def test_dense_ids_are_contiguous_and_ordered(spark):
    rng = random.Random(1)
    rows = [(rng.randrange(0, 50), i) for i in range(300)]
    df = spark.createDataFrame(rows, "a bigint, b bigint")
    got = dense_ids(df, [F.col("a"), F.col("b")], start=100, partitions=7).collect()
    ranked = sorted(rows)
    assert sorted((r.id, r.a, r.b) for r in got) == [(101 + i, a, b) for i, (a, b) in enumerate(ranked)]
