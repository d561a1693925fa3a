from pyspark.sql import functions as F

from tests.conftest import records_frame, utc
from wordstream.operators.counts import newest_first, windowed_counts, windowed_statistics
from wordstream.operators.tokens import record_tokens
from wordstream.plans.lines import line_statistics, preview

# Made-up messages for the test; the last one is deliberately not JSON.
GOLDEN = [
    (utc(2024, 1, 1, 0, 0, 1), '{"id":2,"resumo":"Spark Python stream Spark"}'),
    (utc(2024, 1, 1, 0, 0, 9, 999000), '{"id":3,"resumo":"Registry  spark"}'),
    (utc(2024, 1, 1, 0, 0, 10), '{"id":4,"resumo":"Partitioned Spark,"}'),
    (utc(2024, 1, 1, 0, 0, 11), '{"id":5}'),
    (utc(2024, 1, 1, 0, 0, 12), 'not json'),
]


def _by_window(rows, key):
    out = {}
    for r in rows:
        out.setdefault(r.window_start.second, {})[r[key]] = r.n
    return out


def test_golden_stream_words_initials_lengths(spark):
    tokens = record_tokens(records_frame(spark, GOLDEN))
    words = newest_first(windowed_counts(tokens, "words", 10, value_name="token"), "token").collect()
    assert words[0].window_start.second == 10
    assert _by_window(words, "token") == {
        10: {"Partitioned": 1, "Spark,": 1},
        0: {"Spark": 2, "Python": 1, "stream": 1, "Registry": 1, "spark": 1, "": 1}}
    initials = windowed_counts(tokens, "initials", 10, value_name="initial").collect()
    assert _by_window(initials, "initial") == {10: {"P": 1, "S": 1}, 0: {"P": 1, "R": 1, "S": 2}}
    lengths = windowed_counts(tokens, "lengths", 10, value_name="length").collect()
    assert _by_window(lengths, "length") == {10: {"11": 1, "6": 1}, 0: {"6": 2, "8": 1}}


def test_initials_and_lengths_derive_from_words(spark):
    tokens = record_tokens(records_frame(spark, GOLDEN))
    stats = windowed_statistics(tokens, 10)
    words = stats.where("statistic = 'words'")
    derived_initials = (words.where(F.substring("value", 1, 1).isin("S", "P", "R"))
                        .groupBy("window_start", F.substring("value", 1, 1).alias("value"))
                        .agg(F.sum("n").alias("n")))
    got = stats.where("statistic = 'initials'").select("window_start", "value", "n")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, derived_initials.collect()))
    total = tokens.count()
    assert words.agg(F.sum("n")).first()[0] == total


def test_sliding_equals_tumbling_when_slide_is_size(spark):
    tokens = record_tokens(records_frame(spark, GOLDEN))
    a = windowed_counts(tokens, "words", 10, value_name="token")
    b = windowed_counts(tokens, "words", 10, 10, value_name="token")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    slid = windowed_counts(tokens, "words", 10, 5, value_name="token")
    assert slid.agg(F.sum("n")).first()[0] == 2 * tokens.count()


def test_independent_batches(spark):
    lines = spark.createDataFrame([
        (1, utc(2024, 1, 1, 0, 0, 1), "Spark Python"), (2, utc(2024, 1, 1, 0, 0, 2), "Spark"),
        (3, utc(2024, 1, 1, 0, 0, 11), "Spark"), (4, utc(2024, 1, 1, 0, 0, 12), "")],
        "seq bigint, received_at timestamp, line string")
    got = {(r.statistic, r.batch_start.second, r.key): r.n for r in line_statistics(lines, 10).collect()}
    assert got == {("words", 0, "Spark"): 2, ("words", 0, "Python"): 1, ("initials", 0, "S"): 2,
                   ("initials", 0, "P"): 1, ("lengths", 0, "6"): 1,
                   ("words", 10, "Spark"): 1, ("words", 10, ""): 1, ("initials", 10, "S"): 1}


def test_preview_orders_keys(spark):
    counts = spark.createDataFrame(
        [("lengths", utc(2024, 1, 1), str(v), 1) for v in (11, 6, 8)]
        + [("words", utc(2024, 1, 1), w, 1) for w in ["b", "B", "é", "a", ""] + [f"w{i:02d}" for i in range(12)]],
        "statistic string, batch_start timestamp, key string, n bigint")
    rows = preview(counts, 10).orderBy("statistic", "rank").collect()
    assert [r.key for r in rows if r.statistic == "lengths"] == ["6", "8", "11"]
    words = [r.key for r in rows if r.statistic == "words"]
    assert words == ["", "B", "a", "b", "w00", "w01", "w02", "w03", "w04", "w05"]


def test_repeated_records_are_read_once_without_a_shuffle_of_texts(spark, tmp_path):
    from wordstream.operators.tokens import tokens_of_distinct
    from wordstream.sources.topics import read_topics, read_topics_once
    rows = [(utc(2024, 1, 1), text, topic, 0, i) for topic in ("chat", "user")
            for i, text in enumerate(['{"resumo":"a"}', None, '{"resumo":"b c"}', ""])]
    # The same records come again in the same file and in later ones.
    for part in (rows + rows[:3], rows[2:5], rows[:1]):
        records_frame(spark, part).select(*records_frame(spark, part).columns).coalesce(1).write.mode("append").parquet(f"{tmp_path}/t")
    want = sorted(read_topics(spark, f"{tmp_path}/t").dropDuplicates().collect(), key=repr)
    assert len(want) == len(rows)
    for limit in (100, 1):
        got = read_topics_once(spark, f"{tmp_path}/t", max_broadcast_keys=limit)
        assert sorted(got.collect(), key=repr) == want
    chat = read_topics_once(spark, f"{tmp_path}/t", ["chat"])
    assert {r.topic for r in chat.collect()} == {"chat"} and chat.count() == 4
    plan = tokens_of_distinct(chat)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning(topic" in plan
    assert not any("value#" in line for line in plan.splitlines() if "Exchange" in line)


def test_shares_of_a_group_without_a_name_use_its_total(spark):
    from wordstream.operators.report import share_of_total
    slices = spark.createDataFrame([(None, 1), (None, 3), ("a", 5), ("a", None), ("z", 0)], "report string, amount long")
    got = sorted((str(r.report), str(r.amount), r.total, r.share_label) for r in share_of_total(slices, "report").collect())
    assert [(g[0], g[1], g[2]) for g in got] == [("None", "1", 4), ("None", "3", 4), ("a", "5", 5), ("a", "None", 5), ("z", "0", 0)]
    assert got[-1][3] is None and got[3][3] is None
