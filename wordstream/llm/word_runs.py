"""Stretches of text that repeat the same words over and over.

A run is a stretch of words with a smallest period: words one period apart are
equal, and no word before or after the stretch carries that on.  Generated and
scraped texts are full of them, and a model trained on them learns to loop.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUNS = "array<struct<start:long,length:long,period:long>>"
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


class LastEnds:
    """Suffix automaton of the words so far that knows where each state's words last ended.

    The suffix links form a tree.  Appending a word makes every state between the
    new one and the root end at the new word.  A link-cut tree keeps the states
    that share a last end as one path, in a splay tree ordered by length whose
    root holds that end, so an appended word recolours whole segments of paths.
    """

    def __init__(self):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.up, self.shorter, self.longer = [-1], [-1], [-1]
        self.end = [-1]
        self.tail = 0

    def _state(self, following: dict[int, int], length: int, link: int, end: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        self.up.append(link)
        self.shorter.append(-1)
        self.longer.append(-1)
        self.end.append(end)
        return len(self.link) - 1

    def _rotate(self, x: int, p: int) -> None:
        """Lift ``x`` over its parent ``p``; keeps the order of lengths."""
        up, shorter, longer = self.up, self.shorter, self.longer
        g = up[p]
        if shorter[p] == x:
            child = shorter[p] = longer[x]
            longer[x] = p
        else:
            child = longer[p] = shorter[x]
            shorter[x] = p
        if child >= 0:
            up[child] = p
        if g >= 0:
            if shorter[g] == p:
                shorter[g] = x
            elif longer[g] == p:
                longer[g] = x
        up[p], up[x] = x, g

    def _splay(self, x: int) -> None:
        """Make ``x`` the root of its path's tree."""
        up, shorter, longer, end = self.up, self.shorter, self.longer, self.end
        while True:
            p = up[x]
            if p < 0 or (shorter[p] != x and longer[p] != x):
                return
            g = up[p]
            if g < 0 or (shorter[g] != p and longer[g] != p):
                end[x] = end[p]
                self._rotate(x, p)
                return
            end[x] = end[g]
            if (shorter[g] == p) == (shorter[p] == x):
                self._rotate(p, g)
                self._rotate(x, p)
            else:
                self._rotate(x, p)
                self._rotate(x, g)

    def _split(self, state: int, following: int, length: int) -> int:
        """A copy of ``state`` for its shorter words, placed above it in the tree."""
        self._splay(state)
        upper, above = self.shorter[state], self.link[state]
        if upper >= 0:
            self.shorter[state] = -1
            self.up[upper], self.end[upper] = self.up[state], self.end[state]
        copy = self._state(self.next[state].copy(), length, above, self.end[state])
        self.up[state] = self.link[state] = copy
        return copy

    def append(self, word: int, at: int) -> list[tuple[int, int]]:
        """Append ``word`` as number ``at``.

        Returns ``(length, end)`` of path segments, longest first: the longest
        words that end here and last ended at word ``end`` before.
        """
        following, link, length = self.next, self.link, self.length
        new = self._state({}, at + 1, 0, at)
        state = self.tail
        self.tail = new
        while state >= 0 and word not in following[state]:
            following[state][word] = new
            state = link[state]
        if state >= 0:
            target = following[state][word]
            if length[target] != length[state] + 1:
                full, target = target, self._split(target, word, length[state] + 1)
                while state >= 0 and following[state].get(word) == full:
                    following[state][word] = target
                    state = link[state]
            link[new] = self.up[new] = target
        return self._recolour(new, at)

    def _recolour(self, new: int, at: int) -> list[tuple[int, int]]:
        up, longer, end, length = self.up, self.longer, self.end, self.length
        segments, last_end, below, state = [], -1, new, up[new]
        while state >= 0:
            self._splay(state)
            if end[state] != last_end:
                last_end = end[state]
                segments.append((length[state], last_end))
            cut = longer[state]
            if cut >= 0:
                end[cut] = last_end
            longer[state] = below
            below, state = state, up[state]
        end[below] = at
        self._splay(new)
        return segments


def find_runs(words: list[int], min_length: int, min_exponent: int) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run of at least ``min_length`` words
    and ``min_exponent`` (2 or more) periods.

    Words that end here and last ended d words ago are a repeat at distance d;
    they overlap or touch where d is at most their length, which makes a square.
    The longest such words reach back to the first word of the run.  Its last
    word is the one whose successor breaks the period.
    """
    ends, found, n = LastEnds(), [], len(words)
    for at, word in enumerate(words):
        for length, end in ends.append(word, at):
            period = at - end
            if length + period >= max(min_length, min_exponent * period) \
                    and (at + 1 == n or words[at + 1] != words[at + 1 - period]):
                found.append((at + 1 - length - period, length + period, period))
    return found


def repeating_stretches(words: list, min_length: int, min_exponent: int) -> list[tuple[int, int]]:
    """``(start, end)`` of the stretches outside which no run can lie.

    All groups of ``width`` neighbouring words inside a run occur again within
    one period.  So a stretch needs groups that do, without a break, and no
    period longer than its own length over ``min_exponent``.  Groups are compared
    by hash: a collision can only add a stretch.
    """
    width = min(16, min_length * (min_exponent - 2) // min_exponent + 1)
    n = len(words)
    if n < max(min_length, width):
        return []
    hashes = np.fromiter(map(hash, words), np.int64, n).view(np.uint64)
    groups = hashes[:n - width + 1].copy()
    for i in range(1, width):
        groups *= np.uint64(0x9E3779B97F4A7C15)
        groups += hashes[i:n - width + 1 + i]
    ordered = np.sort(groups)
    if not (ordered[1:] == ordered[:-1]).any():
        return []
    order = np.argsort(groups, kind="stable")
    same = groups[order[1:]] == groups[order[:-1]]
    apart = np.where(same, order[1:] - order[:-1], n)
    gap = np.full(len(groups), n)
    gap[order[1:]] = apart
    gap[order[:-1]] = np.minimum(gap[order[:-1]], apart)
    open_, found = [(0, len(groups), n)], []
    while open_:
        start, end, most = open_.pop()
        # Runs in here have at most this period.
        period = min(most, (end - start + width - 1) // min_exponent)
        near = np.flatnonzero(np.diff(np.concatenate(([False], gap[start:end] <= period, [False]))))
        pieces = [(start + int(a), start + int(b)) for a, b in zip(near[::2], near[1::2])]
        for a, b in pieces:
            if b - a + width - 1 < min_length:
                continue
            if (a, b) == (start, end):
                found.append((a, b + width - 1))
            else:
                open_.append((a, b, period))
    return found


def text_runs(text: str, min_length: int, min_exponent: int) -> tuple[list[tuple[int, int, int]], str]:
    """The runs of a text by start and period, and the text without their repeats.

    Words are what white space (U+0020 and U+0009 to U+000D) separates.  Without
    repeats, a run keeps its first period, and one space separates the words.
    """
    words = text.encode().split()
    runs = []
    for start, end in repeating_stretches(words, min_length, min_exponent):
        numbers: dict[bytes, int] = {}
        stretch = [numbers.setdefault(word, len(numbers)) for word in words[start:end]]
        runs += [(start + s, length, period) for s, length, period in find_runs(stretch, min_length, min_exponent)]
    if runs:
        runs.sort(key=lambda run: (run[0], run[2]))
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(keep)]
    return runs, b" ".join(words).decode()


def collapse_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", min_length: int = 24,
                  min_exponent: int = 3) -> DataFrame:
    """Each document's ``runs`` and its text without their repeats, as ``collapsed``.

    A run has at least ``min_length`` words and ``min_exponent`` periods.  Returns
    ``key``, ``runs`` (start, length and period in words, ordered by start and
    period) and ``collapsed``.  A null or empty text has no runs and an empty
    ``collapsed``.  Rows are taken one by one: repeated rows and null keys stay,
    other columns are not read, and an empty table gives an empty result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                results = [text_runs(t or "", min_length, min_exponent) for t in part.column(1).to_pylist()]
                runs = [[dict(zip(("start", "length", "period"), r)) for r in found] for found, _ in results]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(runs, _RUNS), pa.array([left for _, left in results], pa.string())],
                    ["key", "runs", "collapsed"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, runs {RUNS}, collapsed string").withColumnRenamed("key", key)


def most_repeated(runs: Column) -> Column:
    """The run with the most periods, compared exactly; the first of equal ones, or null."""
    return F.reduce(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the most repeated one, and digests of all runs and of the collapsed text."""
    found = collapse_runs(docs).withColumn("top", most_repeated(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.floor(F.lit(1000) * F.col("top.length") / F.col("top.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
