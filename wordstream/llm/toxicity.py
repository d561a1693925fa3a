"""Toxicity scores from a weighted lexicon that is learned from labelled texts."""

from __future__ import annotations

import math
import string
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordstream.llm.common import read, saved, text_or_empty

#: Letters of other scripts that look like Latin ones, and digits used for letters.
LOOKALIKES = {"а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t",
              "у": "y", "х": "x", "і": "i", "ѕ": "s", "ј": "j", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v",
              "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "0": "o", "1": "i", "3": "e", "4": "a", "5": "s",
              "7": "t", "8": "b"}
FOLD = str.maketrans(LOOKALIKES | {c: " " for c in string.punctuation + string.whitespace + "«»“”„‘’…–—¿¡\xa0"})
#: Harmless phrases; a lexicon entry inside one does not count.
EXCEPTIONS = ("trash can", "trash bag", "clown fish", "pond scum", "idiot proof", "loser bracket")

MIN_PREFIX, MAX_PREFIX = 4, 10
SAMPLE = 10_000       # labelled documents the lexicon and the scale are fitted on, about
CANDIDATES = 5_000    # strongest word beginnings looked at for the lexicon
ENTRIES = 400         # largest lexicon
HELD = 50_000         # word beginnings a task counts before it hands them on
MIN_DOCS = 3          # toxic documents an entry must occur in
MIN_RATIO = 4.0       # how much more often it must occur in toxic text


def fold(text: str) -> str:
    """Lower case, lookalikes as Latin letters, everything between words a space."""
    return f" {text.lower().translate(FOLD)} "


def entries(word: str) -> list[str]:
    """What a word can be found by: its beginnings, or the whole word and a space where it is shorter."""
    if len(word) < MIN_PREFIX:
        return [f"{word} "]
    return [word[:n] for n in range(MIN_PREFIX, min(len(word), MAX_PREFIX) + 1)]


class Lexicon:
    """Word beginnings and short words with weights, and phrases in which they do not count."""

    def __init__(self, weights: dict[str, float], exceptions: tuple[str, ...] = EXCEPTIONS):
        self.automaton = ahocorasick.Automaton()
        for word, weight in weights.items():
            self.automaton.add_word(" " + word, (len(word), weight))
        for phrase in exceptions:
            self.automaton.add_word(f" {phrase}", (len(phrase), None))
        self.automaton.make_automaton()

    def features(self, text: str) -> tuple[float, float]:
        """Weight of all hits, and the same per hundred words, both as log(1 + x)."""
        folded = fold(text)
        hits, starts, ends = [], [], []
        for end, (length, weight) in self.automaton.iter(folded):
            if weight is None:
                starts.append(end - length)
                ends.append(end)
            else:
                hits.append((end - length, end - (folded[end] == " "), weight))
        # Phrases come by rising end: the earliest start among those that end no sooner than a hit decides.
        for i in range(len(starts) - 2, -1, -1):
            starts[i] = min(starts[i], starts[i + 1])
        starts.append(len(folded))
        total = sum(w for start, end, w in hits if starts[bisect_left(ends, end)] > start)
        return (math.log1p(total), math.log1p(100 * total / max(len(folded.split()), 1))) if total else (0.0, 0.0)


def word_beginnings(rows: DataFrame) -> DataFrame:
    """Per word beginning or short word: documents with it and uses of it, by label.

    ``rows`` has ``text`` and ``label`` (0 or 1).  The beginning ``""`` counts
    the documents and words of each label.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, list[int]] = defaultdict(lambda: [0, 0, 0, 0])
        hand_on = lambda: pd.DataFrame([(k, *v) for k, v in found.items()],
                                       columns=["key", "clean_docs", "toxic_docs", "clean_uses", "toxic_uses"])
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                own: dict[str, int] = defaultdict(int)
                words = fold(text).split()
                own[""] = len(words)
                for word in words:
                    for entry in entries(word):
                        own[entry] += 1
                for key, uses in own.items():
                    entry = found[key]
                    entry[label] += 1
                    entry[2 + label] += uses
                if len(found) > HELD:
                    yield hand_on()
                    found.clear()
        yield hand_on()

    counted = rows.mapInPandas(count, "key string, clean_docs long, toxic_docs long, clean_uses long, toxic_uses long")
    return counted.groupBy("key").agg(*[F.sum(c).alias(c) for c in counted.columns[1:]])


def learn_weights(rows: DataFrame) -> dict[str, float]:
    """Word beginnings that tell toxic text from clean, with their weights.

    The weight is the log of how much more often the beginning is used in
    toxic text.  Of beginnings that extend each other, the strongest stays.
    """
    counts = saved(word_beginnings(rows), "word-beginnings")
    totals = counts.where("key = ''").first()
    if totals is None or not totals.toxic_uses or not totals.clean_uses:
        return {}
    ratio = ((F.col("toxic_uses") + 0.5) / F.lit(float(totals.toxic_uses))
             / ((F.col("clean_uses") + 0.5) / F.lit(float(totals.clean_uses))))
    strong = (counts.where((F.col("key") != "") & (F.col("toxic_docs") >= MIN_DOCS)).withColumn("ratio", ratio)
              .where(F.col("ratio") >= MIN_RATIO).select("key", F.log("ratio").alias("weight"), "toxic_docs")
              .orderBy(F.desc(F.col("weight") * F.col("toxic_docs")), F.desc(F.length("key")), "key")
              .limit(CANDIDATES).collect())
    chosen: dict[str, float] = {}
    begun: set[str] = set()
    for key, weight, _ in strong:
        if len(chosen) < ENTRIES and key not in begun and not any(key[:n] in chosen for n in range(1, len(key))):
            chosen[key] = weight
            begun.update(key[:n] for n in range(1, len(key) + 1))
    return chosen


def fit_scale(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0, steps: int = 30) -> np.ndarray:
    """Logistic regression by Newton steps: intercept first, then one factor per feature."""
    x = np.column_stack([np.ones(len(features)), features])
    factors = np.zeros(x.shape[1])
    penalty = ridge * np.eye(x.shape[1])
    penalty[0, 0] = 1e-3
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ factors, -30, 30)))
        slope = x.T @ (labels - p) - penalty @ factors
        factors = factors + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, slope)
    return factors


def lexicon_features(rows: DataFrame, lexicon: dict[str, float], keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``rows`` with ``total`` and ``density`` of its ``text``."""
    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = Lexicon(lexicon)
        for batch in batches:
            both = np.array([words.features(t) for t in batch["text"]]).reshape(-1, 2)
            yield batch[keep].assign(total=both[:, 0], density=both[:, 1])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*keep).schema)
    return rows.select(*keep, "text").mapInPandas(look, f"{schema}, total double, density double")


def toxicity_scores(docs: DataFrame, labelled: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    key: str | None = None) -> DataFrame:
    """``id`` and ``score`` (0 to 1) of every document; ``id`` is the column
    ``key``, or ``doc_id``.

    ``labelled`` has ``doc_id`` and ``label`` (0 or 1) of the documents to
    learn from.  About ``SAMPLE`` of them are used, chosen by a hash of their
    id.  Texts
    without any lexicon entry, empty and null ones too, get the same low score.
    With no labels of both kinds, every score is 0.
    """
    labels = labelled.where("doc_id IS NOT NULL AND label IN (0, 1)").groupBy("doc_id").agg(
        F.max("label").cast("int").alias("label"))
    share = min(1.0, SAMPLE / max(labels.count(), 1))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    source = docs.select(F.col(doc_id).alias("doc_id"), text_or_empty(text).alias("text"))
    # About SAMPLE short rows, whatever the size of the tables.
    sample = saved(source.join(F.broadcast(chosen), "doc_id").select("text", "label"), "labelled-texts")
    lexicon = learn_weights(sample)
    rows = docs.select(F.col(key or doc_id).alias("id"), text_or_empty(text).alias("text"))
    if not lexicon:
        return rows.select("id", F.lit(0.0).alias("score"))
    known = lexicon_features(sample, lexicon, ["label"]).toPandas()
    factors = [float(f) for f in fit_scale(known[["total", "density"]].to_numpy(), known["label"].to_numpy())]
    line = F.lit(factors[0]) + F.lit(factors[1]) * F.col("total") + F.lit(factors[2]) * F.col("density")
    return lexicon_features(rows, lexicon, ["id"]).select("id", (1 / (1 + F.exp(-line))).alias("score"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: a fifth, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learning_labels(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id`` and ``label`` of the labelled documents that are not held out."""
    return read(spark, folder, "labels").where(~held_out(F.col("doc_id"))).select(
        "doc_id", F.col("toxic").alias("label"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with their toxicity score and the label it predicts."""
    scored = toxicity_scores(read(spark, folder, "documents"), learning_labels(spark, folder))
    return scored.select(F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
