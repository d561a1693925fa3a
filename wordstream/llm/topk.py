"""Exact nearest vectors by inner product, with a KD-tree in every shard."""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordstream.llm.common import read, saved

LEAF = 128
LARGEST = 2 ** 63 - 1


class BoxTree:
    """Median splits on the widest side; every node keeps its tight box, its
    lowest id, and either two children or a run of rows."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        self.order = np.arange(len(ids))
        self.ids, self.points = ids, points
        self.low, self.high, self.first_id, self.nodes = [], [], [], []
        self._build(0, len(ids))
        self.low, self.high = np.stack(self.low), np.stack(self.high)

    def _build(self, start: int, end: int) -> int:
        rows = self.order[start:end]
        box = self.points[rows]
        low, high = box.min(0), box.max(0)
        node = len(self.nodes)
        self.low.append(low)
        self.high.append(high)
        self.first_id.append(int(self.ids[rows].min()))
        self.nodes.append((start, end))
        if end - start > LEAF:
            middle = (end - start) // 2
            # Split by position, not value: many equal vectors still halve.
            self.order[start:end] = rows[np.argpartition(box[:, int(np.argmax(high - low))], middle)]
            children = self._build(start, start + middle), self._build(start + middle, end)
            self.nodes[node] = children + (None,)
        return node

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The largest inner product any point of each node's box can have."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T

    def search(self, query: np.ndarray, own: int, bound: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The k best ``(score, -id)``, best nodes first, until no box can
        beat the kth; equal scores go to the lower id."""
        best: list[tuple[int, int]] = []
        queue = [(-bound[0], self.first_id[0], 0)]
        while queue:
            most, first_id, node = heapq.heappop(queue)
            if len(best) == k and (-most, -first_id) <= best[0]:
                if -most < best[0][0]:
                    break
                continue
            entry = self.nodes[node]
            if len(entry) == 3:
                for child in entry[:2]:
                    heapq.heappush(queue, (-bound[child], self.first_id[child], child))
                continue
            rows = self.order[entry[0]:entry[1]]
            scores, ids = self.points[rows] @ query, self.ids[rows]
            near = ids != own
            if len(best) == k:
                near &= scores >= best[0][0]
            scores, ids = scores[near], ids[near]
            for pick in np.lexsort((ids, -scores))[:k]:
                item = (scores[pick], -int(ids[pick]))
                if len(best) < k:
                    heapq.heappush(best, item)
                elif item > best[0]:
                    heapq.heapreplace(best, item)
        return sorted(best, reverse=True)


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Whole numbers as doubles; shorter vectors end in zeros."""
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def _exact(points: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both as doubles where every product is exact in them, else as 64-bit or Python's whole numbers."""
    most = np.abs(points).max(initial=0) * np.abs(queries).max(initial=0) * max(points.shape[1], 1)
    if most < 2.0 ** 53:
        return points, queries
    if most < 2.0 ** 62:
        return points.astype(np.int64), queries.astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    return whole(points), whole(queries)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, shard_rows: int = 8192,
            query_rows: int = 4096) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product per query.

    Both have ``id`` (long) and ``vector`` (array of whole-numbered doubles,
    none null).  Returns ``query_id``, ``rank``, ``id``, ``score``; a query's own
    id is left out and ties go to the smaller id.  Ids may repeat: every query
    row gets ``k`` rows of its own, every row of ``vectors`` can take a place,
    and all rows with the query's id are left out.  A score beyond 64 bits counts
    as the largest (or smallest) one.

    Vectors are dealt into shards and queries into blocks of bounded size, and
    each pair is one group: its task builds the shard's tree and searches the
    block in it.  Only the k best of every shard meet in the last ranking.
    """
    # Stored, so that a query row has the same number in every shard.
    queries = saved(queries.select("id", "vector", F.monotonically_increasing_id().alias("row")), "queries")
    shards = max(1, -(-vectors.count() // shard_rows))
    blocks = max(1, -(-queries.count() // query_rows))
    deal = lambda key, n: F.pmod(F.xxhash64(key), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.select("row", "id", "vector", deal("row", blocks).alias("block"), every(shards).alias("shard"))
    right = vectors.select("id", "vector", deal("id", shards).alias("shard"), every(blocks).alias("block"))

    def search(block: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(block) and len(shard):
            width = max(block["vector"].str.len().max(), shard["vector"].str.len().max())
            asked, points = _matrix(block["vector"], width), _matrix(shard["vector"], width)
            points, asked = _exact(points, asked)
            tree = BoxTree(shard["id"].to_numpy(), points)
            for query, row, own, bound in zip(asked, block["row"], block["id"], tree.bounds(asked)):
                found += [(row, own, -i, max(min(int(s), LARGEST), -LARGEST)) for s, i in tree.search(query, own, bound, k)]
        return pd.DataFrame(found, columns=["row", "query_id", "id", "score"]).astype("int64")

    found = (left.groupBy("block", "shard").cogroup(right.groupBy("block", "shard"))
             .applyInPandas(search, "row long, query_id long, id long, score long"))
    order = Window.partitionBy("row").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
                .select("query_id", "rank", "id", "score")


def whole_vectors(rows: DataFrame, vec_id: str, vector: str, scale: int) -> DataFrame:
    """``id`` and ``vector`` with each component as ``floor(scale * x)``.

    Vectors that are null, or hold a null or a non-finite component, and rows
    without an id, are left out.
    """
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return rows.where(F.col(vec_id).isNotNull() & F.col(vector).isNotNull()).where(fine).select(
        F.col(vec_id).cast("long").alias("id"),
        F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("double")).alias("vector"))


def nearest_embeddings(spark: SparkSession, folder: str, every: int = 50) -> DataFrame:
    """The five nearest embeddings of every vector whose id ``every`` divides."""
    vectors = saved(whole_vectors(read(spark, folder, "embeddings"), "vec_id", "embedding", 256), "vectors")
    found = nearest(vectors, vectors.where(F.col("id") % every == 0))
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("vec_id"), "score")
