"""A class-based n-gram language model, learned from the corpus and scoring it.

Exchange clustering puts words that keep the same company into one class.  The
model then predicts the next class from the two before, and the word from its
class.  Word counts cover the whole corpus; what every task must hold (the
frequent words, classes and their transitions) has a fixed size.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordstream.llm.common import read, saved

# Bytes that make up the ending of a word, and distinct words counted before they are handed on.
ENDING, FLUSH = 3, 1 << 20
END = b""


def tokens(text: str | None) -> list[bytes]:
    """Words between white space, only A-Z lower-cased, and the end of the text."""
    return [*(text or "").encode().lower().split(), END]


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def counted(found):
        return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())],
                                          ["word", "n"])

    found: Counter[bytes] = Counter()
    for batch in batches:
        for text in batch.column(0):
            found.update(tokens(text.as_py()))
            if len(found) > FLUSH:
                yield counted(found)
                found.clear()
    yield counted(found)


@dataclass
class Lexicon:
    """The most frequent words, numbered by falling count, and the endings of the others.

    The first ``core`` words and each ending are *units*, which get a class.  The
    last ending stands for all that are not listed.
    """

    words: list[bytes]
    counts: np.ndarray
    core: int
    endings: list[bytes]
    ending_tokens: np.ndarray
    ending_types: np.ndarray

    def __post_init__(self):
        ending = {e: i for i, e in enumerate(self.endings)}
        self.units = self.core + len(self.endings) + 1
        others = [self.core + ending.get(w[-ENDING:], len(ending)) for w in self.words[self.core:]]
        # Unit of every number: words first, then the endings of words without a number.
        self.unit = np.concatenate([np.arange(self.core), np.array(others, np.int64),
                                    np.arange(self.core, self.units)]).astype(np.int64)


def build_lexicon(vocabulary: DataFrame, size: int, core: int, endings: int) -> Lexicon:
    """The lexicon of a vocabulary (``word``, ``n``); the end of a text is always its first word."""
    top = vocabulary.orderBy((F.col("word") != F.lit(END)), F.desc("n"), "word").limit(size).toArrow()
    words, counts = top["word"].to_pylist(), top["n"].to_numpy()
    if not words or words[0] != END:
        words, counts = [END, *words], np.concatenate([[0], counts])
    core = min(core, len(words))
    listed = vocabulary.sparkSession.createDataFrame([(w,) for w in words[:core]], "word binary")
    rest = vocabulary.join(F.broadcast(listed), "word", "left_anti")
    grouped = rest.groupBy(F.substring("word", -ENDING, ENDING).alias("ending")).agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("types"))
    total = grouped.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("types"), F.lit(0))).first()
    best = grouped.orderBy(F.desc("n"), "ending").limit(endings).toArrow()
    with_rest = lambda name, whole: np.append(best[name].to_numpy(), whole - (best[name].to_numpy().sum() if len(best) else 0))
    return Lexicon(words, counts.astype(np.int64), core, best["ending"].to_pylist(),
                   with_rest("n", total[0]).astype(np.int64), with_rest("types", total[1]).astype(np.int64))


def _numbered(batches: Iterator[pa.RecordBatch], lexicon: Lexicon) -> Iterator[pa.RecordBatch]:
    """Texts as numbers of the lexicon, and the words that have none."""
    number = {w: i for i, w in enumerate(lexicon.words)}
    ending = {e: len(number) + i for i, e in enumerate(lexicon.endings)}
    other = len(number) + len(ending)
    for batch in batches:
        for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
            numbers, rare = [], []
            for text in part.column("text").to_pylist():
                words = tokens(text)
                found = [number.get(w, -1) for w in words]
                unlisted = [i for i, n in enumerate(found) if n < 0]
                for i in unlisted:
                    found[i] = ending.get(words[i][-ENDING:], other)
                numbers.append(np.array(found, np.int32))
                rare.append([{"word": words[i], "ending": found[i] - len(number)} for i in unlisted])
            yield pa.RecordBatch.from_arrays(
                [part.column("row"), part.column("train"), pa.array(numbers, pa.list_(pa.int32())),
                 pa.array(rare, pa.list_(pa.struct([("word", pa.binary()), ("ending", pa.int32())])))],
                ["row", "train", "numbers", "rare"])


def _flat(batch: pa.RecordBatch) -> np.ndarray:
    """The numbers of all texts of a batch in one row; each text ends with 0."""
    return batch.column("numbers").flatten().to_numpy(zero_copy_only=False)


def _history(classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The classes one and two places before each; before a text there are only ends."""
    one = np.concatenate([[0], classes[:-1]])
    two = np.concatenate([[0], one[:-1]])
    return one, np.where(one == 0, 0, two)


def _cells(numbered: DataFrame, cell, names: list[str], width: int) -> DataFrame:
    """How often each cell occurs; ``cell`` maps a batch's numbers to one code each, in base ``width``."""
    def count(batches):
        def summed(held):
            codes, n = np.unique(np.concatenate(held), return_counts=True)
            digits = [codes // width ** i % width for i in reversed(range(len(names)))]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in [*digits, n]], [*names, "n"])

        held, size = [], 0
        for batch in batches:
            held.append(cell(_flat(batch)))
            size += len(held[-1])
            if size > 1 << 23:
                yield summed(held)
                held, size = [], 0
        if size:
            yield summed(held)

    counted = numbered.select("numbers").mapInArrow(count, ", ".join(f"{c} long" for c in [*names, "n"]))
    return counted.groupBy(*names).agg(F.sum("n").alias("n"))


def _entropy(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _best_class(unit: int, after: np.ndarray, before: np.ndarray, own: int, classes: np.ndarray,
                pairs: np.ndarray) -> int:
    """The class in which ``unit`` makes the class pairs of the corpus likeliest.

    ``after`` and ``before`` count the classes of the unit's neighbours without
    itself, ``own`` its pairs with itself, ``pairs`` all class pairs.
    """
    at, pairs = classes[unit], pairs.copy()
    pairs[at] -= after
    pairs[:, at] -= before
    pairs[at, at] -= own
    first, second = pairs.sum(1), pairs.sum(0)
    gain = (_entropy(pairs + after) - _entropy(pairs)).sum(1) + (_entropy(pairs.T + before) - _entropy(pairs.T)).sum(1)
    same = pairs.diagonal()
    gain += _entropy(same + after + before + own) - _entropy(same + after) - _entropy(same + before) + _entropy(same)
    gain -= _entropy(first + after.sum() + own) - _entropy(first) + _entropy(second + before.sum() + own) - _entropy(second)
    gain[0] = -np.inf
    best = int(np.argmax(gain))
    return best if gain[best] > gain[at] + 1e-6 else int(at)


def _neighbour_classes(batch: pa.RecordBatch, classes: np.ndarray,
                       width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, int]]:
    """Each unit with the counts of the classes after and before it, without its
    pairs with itself, and the number of those."""
    ends = batch.column("others").offsets.to_numpy()
    others, n, second = (batch.column(c).values.to_numpy(zero_copy_only=False) for c in ("others", "n", "second"))
    for unit, start, end in zip(batch.column("unit").to_pylist(), ends, ends[1:]):
        near, times, before = others[start:end], n[start:end], second[start:end]
        itself = near == unit
        side = lambda mask: np.bincount(classes[near[mask]], times[mask], width).astype(np.int64)
        yield unit, side(~before & ~itself), side(before & ~itself), int(times[itself & ~before].sum())


def exchange_classes(pairs: DataFrame, units: int, classes: int, rounds: int) -> np.ndarray:
    """A class for every unit, by exchange clustering of its neighbours.

    ``pairs`` counts neighbouring units (``left``, ``right``, ``n``).  In every round
    one half of the units, each with all of its neighbours in one row, moves to
    the class that suits it best, given the class pairs of the round before.
    Unit 0, the end of a text, keeps class 0 for itself.
    """
    both = pairs.select(F.col("left").alias("unit"), F.col("right").alias("other"), "n", F.lit(False).alias("second")) \
        .unionByName(pairs.select(F.col("right").alias("unit"), F.col("left").alias("other"), "n", F.lit(True).alias("second")))
    listed = F.collect_list(F.struct("other", "n", "second"))
    rows = saved(both.groupBy("unit").agg(listed.alias("all")).select(
        "unit", F.col("all.other").alias("others"), F.col("all.n").alias("n"), F.col("all.second").alias("second")), "neighbours")
    assigned = np.where(np.arange(units) == 0, 0, 1 + np.arange(units) % (classes - 1))

    def class_pairs() -> np.ndarray:
        now, out = assigned, np.zeros((classes, classes), np.int64)

        def count(batches):
            total = np.zeros((classes, classes), np.int64)
            for batch in batches:
                for unit, after, _, own in _neighbour_classes(batch, now, classes):
                    total[now[unit]] += after
                    total[now[unit], now[unit]] += own
            a, b = np.nonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(total[a, b])], ["a", "b", "n"])

        found = rows.mapInArrow(count, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n")).toArrow()
        out[found["a"].to_numpy(), found["b"].to_numpy()] = found["n"].to_numpy()
        return out

    for turn in range(rounds):
        now, table = assigned, class_pairs()

        def move(batches):
            for batch in batches:
                best = [(unit, _best_class(unit, *near, now, table))
                        for unit, *near in _neighbour_classes(batch, now, classes) if unit]
                yield pa.RecordBatch.from_arrays([pa.array([b[i] for b in best], pa.int64()) for i in (0, 1)],
                                                 ["unit", "class"])

        half = F.pmod(F.xxhash64("unit", F.lit(turn // 2)), F.lit(2)) == turn % 2
        moved = rows.where(half).mapInArrow(move, "unit long, class long").toArrow()
        assigned = assigned.copy()
        assigned[moved["unit"].to_numpy()] = moved["class"].to_numpy()
    return assigned


def _transitions(counts: np.ndarray) -> np.ndarray:
    """log10 of the probability of a class after two others.

    Each order keeps a share for unseen classes that grows with the number of
    different ones seen, and deals it out by the next shorter history.
    """
    width = len(counts)
    likely = np.full(width, 1 / width)
    for seen in (counts.sum((0, 1)), counts.sum(0), counts):
        kinds = (seen > 0).sum(-1, keepdims=True)
        likely = (seen + np.maximum(kinds, 1) * likely) / (seen.sum(-1, keepdims=True) + np.maximum(kinds, 1))
    return np.log10(likely)


def score_texts(docs: DataFrame, train: Column, text: str = "text", classes: int = 64, core: int = 8192,
                endings: int = 2048, lexicon: int = 1 << 18, rounds: int = 12) -> DataFrame:
    """``docs`` with the log10 probability of every text under a model of those that ``train`` marks.

    Adds ``n_tokens``, ``n_known`` (tokens that training texts hold), ``train_tokens``,
    ``base_score`` (by word counts alone, one added to each) and ``score`` (by the
    class model).  The end of a text is a token.  A null text counts as empty, a
    null mark as false.  Rows are scored one by one: repeated rows and null ids
    stay, an empty table gives an empty result, and without training texts every
    word is an unknown one.

    Exchange clustering takes the ``core`` most frequent words, and all others by
    their endings (the ``endings`` most frequent ones apart, the rest together).
    Every word keeps its own probability within its class; words that training
    texts lack share what is set aside for their ending.  Tasks hold the ``lexicon``
    most frequent words; counts of others are joined.
    """
    docs = saved(docs.withColumn("__row", F.monotonically_increasing_id()), "texts")
    texts = docs.select(F.col("__row").alias("row"), F.coalesce(train, F.lit(False)).alias("train"),
                        F.col(text).cast("string").alias("text"))
    vocabulary = saved(texts.where("train").select("text").mapInArrow(_word_counts, "word binary, n long")
                       .groupBy("word").agg(F.sum("n").alias("n")), "vocabulary")
    n, v, once, twice = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1)), F.count_if(F.col("n") == 1),
                                       F.count_if(F.col("n") == 2)).first()
    words = build_lexicon(vocabulary, lexicon, core, endings)
    numbered = saved(texts.mapInArrow(
        lambda batches: _numbered(batches, words),
        "row long, train boolean, numbers array<int>, rare array<struct<word:binary,ending:int>>"), "numbered")
    trained, unit = numbered.where("train"), words.unit

    def unit_pairs(numbers):
        units = unit[numbers]
        return _history(units)[0] * len(unit) + units

    of_unit = exchange_classes(_cells(trained, unit_pairs, ["left", "right"], len(unit)), words.units, classes, rounds)
    of_number = of_unit[unit]

    def class_triples(numbers):
        now = of_number[numbers]
        one, two = _history(now)
        return (two * classes + one) * classes + now

    found = _cells(trained, class_triples, ["a", "b", "c"], classes).toArrow()
    seen = np.zeros((classes,) * 3)
    seen[tuple(found[c].to_numpy() for c in "abc")] = found["n"].to_numpy()
    after = _transitions(seen).ravel()

    # Within its ending, a word gives up a part of its count to unknown words, which count as one more.
    given = min(max(once / (once + 2 * twice), 0.1), 0.9) if once else 0.5
    in_ending = words.ending_tokens + 1
    in_unit = np.concatenate([np.maximum(words.counts[:words.core], 0.5), in_ending])
    of_class = np.log10(in_unit / np.bincount(of_unit, in_unit, classes)[of_unit])
    emitted = of_class[unit]
    own = slice(words.core, len(words.words))
    emitted[own] += np.log10((words.counts[own] - given) / in_ending[unit[own] - words.core])
    unknown = np.log10((given * words.ending_types + 1) / in_ending)
    base = np.zeros(len(unit))
    base[:len(words.words)] = np.log10((words.counts + 1) / (n + v + 1))
    known = np.concatenate([words.counts > 0, np.zeros(len(unit) - len(words.words), bool)]).astype(np.int64)

    def add_up(batches):
        for batch in batches:
            numbers = _flat(batch)
            sizes = np.diff(batch.column("numbers").offsets.to_numpy())
            starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
            total = lambda values: pa.array(np.add.reduceat(values, starts) if len(starts) else values)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(sizes, pa.int64()), total(known[numbers]), total(base[numbers]),
                 total(after[class_triples(numbers)] + emitted[numbers])], ["row", "size", "known", "base", "score"])

    listed = numbered.select("row", "numbers").mapInArrow(add_up, "row long, size long, known long, base double, score double")
    spark = docs.sparkSession
    by_ending = spark.createDataFrame([(i, float(np.log10(m)), float(u)) for i, (m, u) in enumerate(zip(in_ending, unknown))],
                                      "ending int, in_ending double, unknown double")
    rare = numbered.select("row", F.inline("rare")).join(vocabulary, "word", "left").join(F.broadcast(by_ending), "ending")
    seen_word = F.log10(F.col("n") - F.lit(given)) - F.col("in_ending")
    rare = rare.groupBy("row").agg(
        F.count("n").alias("rare_known"),
        F.sum(F.log10((F.coalesce("n", F.lit(0)) + 1) / F.lit(float(n + v + 1)))).alias("rare_base"),
        F.sum(F.coalesce(seen_word, "unknown")).alias("rare_score"))
    plus = lambda a, b: F.col(a) + F.coalesce(F.col(b), F.lit(0))
    scores = listed.join(rare, "row", "left").select(
        F.col("row").alias("__row"), F.col("size").alias("n_tokens"), plus("known", "rare_known").alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"), plus("base", "rare_base").alias("base_score"),
        plus("score", "rare_score").alias("score"))
    added = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return docs.drop(*added).join(scores, "__row").drop("__row")


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability; one in seven is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    docs = read(spark, folder, "documents").select("doc_id", "text", held_out.alias("held_out"))
    return score_texts(docs, ~F.col("held_out")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
