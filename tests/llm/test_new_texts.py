"""Runs of repeated words, ranking by shared terms and language-model scores, against direct versions."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from wordstream.llm import class_lm, lexical_rank, word_runs


def direct_runs(words, min_length, min_exponent):
    """Every maximal stretch of every period, straight from the definition."""
    n, found = len(words), []
    for period in range(1, n // min_exponent + 1):
        at = period
        while at < n:
            end = at
            while end < n and words[end] == words[end - period]:
                end += 1
            start, length = at - period, end - at + period
            shorter = any(words[start + p:start + length] == words[start:start + length - p] for p in range(1, period))
            if end > at and length >= max(min_length, min_exponent * period) and not shorter:
                found.append((start, length, period))
            at = max(end, at + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("min_length, min_exponent", [(24, 3), (6, 3), (2, 2), (12, 4)])
def test_runs_equal_those_of_the_definition(min_length, min_exponent):
    pick = random.Random(min_length)
    for _ in range(400):
        letters = pick.choice([1, 2, 3, 6])
        words = [pick.randrange(letters) for _ in range(pick.randrange(40))]
        block = [pick.randrange(letters) for _ in range(pick.randrange(1, 9))]
        words = words + block * pick.randrange(6) + words[:pick.randrange(9)]
        expected = direct_runs(words, min_length, min_exponent)
        assert sorted(word_runs.find_runs(words, min_length, min_exponent), key=lambda r: (r[0], r[2])) == expected
        assert word_runs.text_runs(" ".join(map(str, words)), min_length, min_exponent)[0] == expected


def test_one_word_repeated_many_times_is_one_run():
    assert word_runs.find_runs([7] * 20_000, 24, 3) == [(0, 20_000, 1)]


def test_collapsed_texts_keep_first_periods_and_odd_rows(spark):
    again = "a b c " * 9
    docs = spark.createDataFrame([(1, f"x {again}y", 0), (2, None, 0), (3, "", 0), (None, "one\ttwo", 0), (1, "z", 0)],
                                 "doc_id long, text string, runs int")
    got = {(r.doc_id, r.collapsed): r.runs for r in word_runs.collapse_runs(docs).collect()}
    assert set(got) == {(1, "x a b c y"), (2, ""), (3, ""), (None, "one two"), (1, "z")}
    assert [tuple(r) for r in got[(1, "x a b c y")]] == [(1, 27, 3)]
    assert word_runs.run_report(docs.limit(0)).count() == 0
    report = {r.doc_id: r for r in word_runs.run_report(docs.where("doc_id < 3 AND text IS NULL OR length(text) > 9")).collect()}
    assert (report[1].n_runs, report[1].exponent_milli, report[2].start) == (1, 9000, None)


def test_the_most_repeated_run_is_compared_exactly(spark):
    runs = spark.sql("SELECT array(named_struct('start', 0L, 'length', 30L, 'period', 9L), "
                     "named_struct('start', 5L, 'length', 40L, 'period', 12L), "
                     "named_struct('start', 9L, 'length', 10L, 'period', 3L)) AS runs")
    assert runs.select(word_runs.most_repeated(F.col("runs")).alias("r")).first().r.start == 0


WORDS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def direct_ranking(docs, items, k):
    count = lambda text: Counter(WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
    docs = [(i, count(t)) for i, t in docs]
    n = sum(1 for _, c in docs if c)
    size = sum(c.total() for _, c in docs)
    frequency = Counter(t for _, c in docs for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in docs:
            norm = 10 + 90 * c.total() * n // size if c else 0
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * frequency[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * norm)) for t in count(text) if c[t])
            if score > 0 and i is not None:
                scores.append((-score, i))
        out += [(item, place + 1, i, -score) for place, (score, i) in enumerate(sorted(scores)[:k])]
    return sorted(out, key=str)


def test_ranking_equals_scoring_every_document(spark, monkeypatch):
    pick = random.Random(5)
    word = lambda: f"w{int(pick.paretovariate(0.7)) % 400}"
    docs = [(i, " ".join(word() for _ in range(pick.randrange(1, 60)))) for i in range(900)]
    docs += [(900 + i, "W1 w2, w3") for i in range(80)] + [(7, "Été w1-w2"), (None, "w1 w2"), (990, None), (991, "")]
    items = [(i, " ".join(word() for _ in range(12))) for i in range(20)] + [(20, "été, W2"), (21, None), (22, "zzz"), (3, "w3")]
    left = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit(1))
    right = spark.createDataFrame(items, "item_id long, text string").withColumn("row", F.lit("x"))
    expected = direct_ranking(docs, items, 4)
    assert sorted(map(tuple, lexical_rank.best_documents(left, right, 4).collect()), key=str) == expected
    # Several blocks of items, and so several passes over the documents, give the same.
    assert sorted(map(tuple, lexical_rank.best_documents(left, right, 4, block_bytes=400).collect()), key=str) == expected
    assert lexical_rank.best_documents(left.limit(0), right).count() == 0
    assert lexical_rank.best_documents(left, right.limit(0)).count() == 0


def tiny_model(docs, train=None):
    train = F.col("train") if train is None else train
    return class_lm.score_texts(docs, train, classes=6, core=8, endings=3, lexicon=16, rounds=6)


# Made-up sentences: an animal does something, then a colour is named.
ANIMALS, DEEDS, COLOURS = ["Cat", "dog", "cow", "hen", "pig"], ["ran", "sat", "ate", "hid"], ["red", "blue", "green"]


def sentences(spark, n=600):
    pick = random.Random(3)
    text = lambda: " ".join(f"{pick.choice(ANIMALS)} {pick.choice(DEEDS)} {pick.choice(COLOURS)}" for _ in range(4))
    return [(i, text(), i % 5 > 0) for i in range(n)]


def test_class_model_beats_word_counts_on_held_out_texts(spark):
    rows = sentences(spark) + [(None, None, True), (700, "", None), (701, "never seen words", False), (1, "Cat", False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, train boolean").withColumn("score", F.lit("x"))
    got = tiny_model(docs).collect()
    counts = Counter(w for _, t, train in rows if train for w in class_lm.tokens(t))
    n, v = counts.total(), len(counts)
    assert len(got) == len(rows)
    for r in got:
        words = class_lm.tokens(r.text)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words))
        assert r.score < 0
    held_out = [r for r in got if r.doc_id is not None and r.doc_id < 600 and not r.train and len(r.text) > 9]
    # Word order leaves 5, 4 or 3 choices for each word instead of 12.
    assert sum(r.score for r in held_out) > 0.75 * sum(r.base_score for r in held_out)


def test_probabilities_of_all_next_words_sum_to_one(spark):
    known = sorted({w for _, t, train in sentences(spark) if train for w in class_lm.tokens(t)} - {b""})
    texts = [(i, w.decode(), False) for i, w in enumerate(known)] + [(-1, "", False)]
    rows = sentences(spark) + [(1000 + i, t, m) for i, t, m in texts]
    scored = {r.text: r.score for r in tiny_model(spark.createDataFrame(rows, "doc_id long, text string, train boolean")).collect()}
    # The empty text is the end alone; each one-word text is that word and then the end.
    assert 10 ** scored[""] + sum(10 ** scored[w.decode()] for w in known) < 1


def test_model_without_texts_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in tiny_model(docs, F.lit(False)).collect()}
    assert (got[1].n_known, got[1].train_tokens, got[1].base_score) == (0, 0, 0.0)
    assert math.isfinite(got[1].score) and math.isfinite(got[2].score)
    assert tiny_model(docs.limit(0), F.lit(True)).count() == 0
