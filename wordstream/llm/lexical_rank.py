"""The documents that match each query text best by shared terms, exactly.

Rare terms weigh more, repeats of a term count less and less, and long documents
need more of them.  All scores are whole numbers, so that they come out the same
on every machine and in every order.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordstream.llm.common import read, saved

# Documents of a leaf, most documents of a tree, and most cells (documents by terms) of its matrix.
LEAF, TREE, CELLS = 16, 2048, 1 << 23
# ASCII letters in lower case, digits and all bytes of other characters; the rest separates terms.
_FOLD = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters; only A-Z are lower-cased."""
    return (text or "").encode().translate(_FOLD).split()


def _counted(batches: Iterator[pa.RecordBatch], numbers: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Each document's number of terms, and its counts of the numbered ones."""
    for batch in batches:
        for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
            size, found = [], []
            for text in part.column(1).to_pylist():
                words = terms(text)
                size.append(len(words))
                found.append([n for n in map(numbers.get, words) if n is not None])
            rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
            keys = rows * len(numbers) + np.array([n for f in found for n in f], np.int64)
            keys, counts = np.unique(keys, return_counts=True)
            ends = np.searchsorted(keys, np.arange(len(found) + 1) * len(numbers)).astype(np.int32)
            lists = lambda values: pa.ListArray.from_arrays(pa.array(ends), pa.array(values, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(size, pa.int64()), lists(keys % max(len(numbers), 1)), lists(counts)],
                ["doc_id", "size", "terms", "counts"])


class TermTree:
    """Documents as paths of a prefix tree, most frequent terms first.

    ``vectors`` are the documents' ``(terms, counts)``, terms rising.  Documents
    that share their frequent terms share a path.  Every node keeps the largest
    count of each term, the smallest length norm and the lowest id below it:
    no document below can score more than one that has all of these.
    """

    def __init__(self, ids: np.ndarray, norms: np.ndarray, vectors: list[tuple[np.ndarray, np.ndarray]], width: int):
        paths = [v.tolist() for v, _ in vectors]
        order = sorted(range(len(paths)), key=paths.__getitem__)
        self.ids, self.norms = ids[order], norms[order]
        self.counts = np.zeros((len(order), width), np.int64 if max(c.max(initial=0) for _, c in vectors) >> 31 else np.int32)
        for row, i in enumerate(order):
            self.counts[row, vectors[i][0]] = vectors[i][1]
        self.spans: list[tuple[int, int]] = []
        self.children: list[list[int]] = []
        self._grow([paths[i] for i in order])
        self.most = np.stack([self.counts[a:b].max(0) for a, b in self.spans])
        self.least = np.array([self.norms[a:b].min() for a, b in self.spans])
        self.first = [int(self.ids[a:b].min()) for a, b in self.spans]

    def _grow(self, paths: list[list[int]]) -> None:
        """Split each node's documents where their common path ends; small neighbours share a leaf."""
        self.spans.append((0, len(paths)))
        self.children.append([])
        todo = [0]
        while todo:
            node = todo.pop()
            start, end = self.spans[node]
            first, last = paths[start], paths[end - 1]
            if end - start <= LEAF or first == last:
                continue
            depth = next((i for i, (a, b) in enumerate(zip(first, last)) if a != b), len(first))
            at = opened = start
            while at < end:
                path = paths[at]
                after = at + 1 if len(path) <= depth else bisect_left(paths, path[:depth] + [path[depth] + 1], at, end)
                large = after - at > LEAF
                if opened < at and (large or after - opened > LEAF):
                    self._add(node, opened, at)
                    opened = at
                if large:
                    # Only documents that share a longer path are split again.
                    todo.append(self._add(node, at, after))
                    opened = after
                at = after
            if opened < end:
                self._add(node, opened, end)

    def _add(self, parent: int, start: int, end: int) -> int:
        self.children[parent].append(len(self.spans))
        self.spans.append((start, end))
        self.children.append([])
        return len(self.spans) - 1

    def search(self, query: np.ndarray, weights: np.ndarray, k: int, best: list[tuple[int, int]]) -> None:
        """Put the documents that belong among the ``k`` best into ``best``, a heap of ``(score, -id)``.

        Goes down the most promising child first and leaves out every subtree
        that cannot reach the k-th score found so far.
        """
        bounds = score(self.most[:, query], self.least, weights).tolist()
        stack = [0]
        while stack:
            node = stack.pop()
            most = bounds[node]
            if most <= 0 or len(best) == k and (most, -self.first[node]) <= best[0]:
                continue
            if self.children[node]:
                stack += sorted(self.children[node], key=bounds.__getitem__)
                continue
            start, end = self.spans[node]
            scores = score(self.counts[start:end, query], self.norms[start:end], weights)
            for item in zip(scores.tolist(), (-self.ids[start:end]).tolist()):
                if item[0] > 0:
                    if len(best) < k:
                        heapq.heappush(best, item)
                    elif item > best[0]:
                        heapq.heapreplace(best, item)


def score(counts: np.ndarray, norms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weighted sum of each row's saturated counts; grows with counts and falls with the norm."""
    counts = counts.astype(np.int64)
    return (1_000_000_000 * counts) // (1000 * counts + 8 * norms[:, None]) @ weights


def _searched(batches: Iterator[pa.RecordBatch], queries: list[tuple[int, np.ndarray]], rank: np.ndarray,
              weights: np.ndarray, n_docs: int, n_terms: int, k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` best documents of a partition for every query.

    One tree after the other; each starts with the k-th scores of those before.
    """
    best: list[list[tuple[int, int]]] = [[] for _ in queries]
    size = min(TREE, CELLS // max(len(rank), 1) + 1)
    for batch in batches:
        for part in (batch.slice(i, size) for i in range(0, batch.num_rows, size)):
            ids, sizes = (part.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            vectors = []
            for numbers, counts in zip(*(part.column(i).to_numpy(zero_copy_only=False) for i in (2, 3))):
                path = rank[numbers]
                order = np.argsort(path)
                vectors.append((path[order], counts[order]))
            norms = np.array([10 + 90 * int(n) * n_docs // n_terms for n in sizes], np.int64)
            tree = TermTree(ids, norms, vectors, len(rank))
            for (_, query), found in zip(queries, best):
                tree.search(query, weights[query], k, found)
    rows = [(row, -i, s) for (row, _), found in zip(queries, best) for s, i in found]
    yield pa.RecordBatch.from_pylist([dict(zip(("row", "doc_id", "score"), r)) for r in rows],
                                     pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())]))


def _ranked_block(docs: DataFrame, items: list, k: int) -> DataFrame:
    """``row``, ``doc_id`` and ``score`` of each partition's best documents for a block of queries."""
    wanted = [(item.row, set(terms(item.text))) for item in items]
    numbers = {term: i for i, term in enumerate(sorted(set().union(*(t for _, t in wanted))))}
    vectors = saved(docs.mapInArrow(lambda batches: _counted(batches, numbers),
                                    "doc_id long, size long, terms array<long>, counts array<long>"), "terms")
    n_docs, n_terms = vectors.where("size > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    frequency = np.zeros(len(numbers), np.int64)
    for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        frequency[term] = n
    rank = np.empty(len(numbers), np.int64)
    rank[np.argsort(-frequency, kind="stable")] = np.arange(len(numbers))
    weights = np.zeros(len(numbers), np.int64)
    weights[rank] = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in frequency.tolist()]
    queries = [(row, np.array(sorted(rank[numbers[t]] for t in found), np.int64)) for row, found in wanted if found]
    return vectors.where("size(terms) > 0 AND doc_id IS NOT NULL").mapInArrow(
        lambda batches: _searched(batches, queries, rank, weights, n_docs, n_terms, k),
        "row long, doc_id long, score long")


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10, block_bytes: int = 1 << 18) -> DataFrame:
    """The ``k`` documents with the highest score above 0 for every item.

    ``docs`` has ``doc_id`` (long) and ``text``, ``items`` has ``item_id`` and ``text``;
    other columns are not read.  Returns ``item_id``, ``rank`` (from 1), ``doc_id``
    and ``score``; equal scores go by ascending ``doc_id``.  Null and empty texts have
    no terms and are never found.  Repeated rows of either table count and are
    ranked one by one; documents without an id count, but take no place.  An empty
    table on either side gives an empty result.

    Items are taken in blocks of about ``block_bytes`` of text.  For each block the
    documents are read once and cut down to the terms of its items; the driver
    holds one block and a count for each of its terms.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = saved(items.select(F.monotonically_increasing_id().alias("row"), "item_id", "text"), "items")
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("row"), F.lit(blocks)) == block).select("row", "text").collect()
        ranked = _ranked_block(docs, part, k)
        found = ranked if found is None else found.unionByName(ranked)
    order = Window.partitionBy("row").orderBy(F.desc("score"), "doc_id")
    top = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return top.join(items.select("row", "item_id"), "row").select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents nearest to every benchmark item by shared terms."""
    return best_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
