"""Mixtures of sources in given proportions, dealt over output shards."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordstream.llm.common import read, saved, text_or_empty

BLOCKS = 1 << 16
WORD = r"[^\x20\x09-\x0D]+"


def mixture_targets(sizes: list[int], weights: list[float], share: float, most: float) -> list[float]:
    """Words to take per source: ``share`` of all words by weight, no source more
    than ``most`` times its size, what is over shared again by weight."""
    total, capped = share * sum(sizes), set()
    while True:
        free = [i for i in range(len(sizes)) if i not in capped]
        left = total - sum(most * sizes[i] for i in capped)
        by_weight = sum(weights[i] for i in free)
        over = {i for i in free if left * weights[i] / by_weight > most * sizes[i]}
        if not over:
            return [float(most * sizes[i]) if i in capped else left * weights[i] / by_weight
                    for i in range(len(sizes))]
        capped |= over


def split_quotas(quotas: np.ndarray, shards: int, random: np.random.Generator) -> list[np.ndarray]:
    """Deal each source's blocks over shards: every node of a binary tree gives
    its left half a multivariate hypergeometric draw, so totals stay exact."""
    if shards == 1:
        return [quotas]
    left = shards // 2
    drawn = random.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return split_quotas(drawn, left, random) + split_quotas(quotas - drawn, shards - left, random)


def plan_mixture(blocks: list[tuple], weights: list[float], share: float, most: float, shards: int,
                 seed: int) -> list[tuple]:
    """What to take of every block.

    ``blocks`` are ``(source, block, words)``.  Returns ``(source, block,
    source_size, target, shards, rest, rest_shard)``: the output shards that
    get the whole block, and for the block where a source's target ends, how
    many more words of it go to ``rest_shard``.
    """
    random = np.random.default_rng(seed)
    names = sorted({s for s, _, _ in blocks if s is not None}) + [None] * any(s is None for s, _, _ in blocks)
    own = {name: sorted((b, w) for s, b, w in blocks if s == name) for name in names}
    sizes = [sum(w for _, w in own[name]) for name in names]
    targets = mixture_targets(sizes, [weights[i % len(weights)] for i in range(len(names))], share, most)
    draws = []  # per source: blocks in drawing order, and the words taken of the last
    for name, size, target in zip(names, sizes, targets):
        taken, rest, left = [], None, target
        while left > 0 and size:
            for i in random.permutation(len(own[name])):
                block, words = own[name][i]
                taken.append(block)
                if words >= left:
                    left, rest = 0, left
                    break
                left -= words
        draws.append((taken, rest))
    dealt = split_quotas(np.array([len(taken) for taken, _ in draws], np.int64), shards, random) if names else []
    plan = []
    for i, name in enumerate(names):
        taken, rest = draws[i]
        shard_of = np.repeat(np.arange(shards), [int(quota[i]) for quota in dealt])
        whole: dict[int, list[int]] = {}
        last = None
        for n, block in enumerate(taken):
            if rest is not None and n == len(taken) - 1:
                last = (block, float(rest), int(shard_of[n]))
            else:
                whole.setdefault(block, []).append(int(shard_of[n]))
        for block, _ in own[name]:
            tail = last[1:] if last and last[0] == block else (None, None)
            plan.append((name, block, sizes[i], targets[i], whole.get(block, []), *tail))
    return plan


def mix_sources(docs: DataFrame, weights: list[float], share: float, most: float, shards: int = 32, seed: int = 7,
                doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Choose documents so that each source's words come near its target.

    Returns ``id``, ``source``, ``size`` (words), ``source_size``, ``target``
    and ``shards``: one output shard for every time the document is taken, so
    it may be empty or repeat.  Sources take ``weights`` in turn, in the order
    of their names' code points, null last.

    Each source is dealt by a hash into blocks, at most ``BLOCKS`` in all; only
    their sizes reach the driver, which draws whole blocks.  In the one block
    where a target ends, documents are taken up to it.  A null text has no
    words; a source without words has the target 0.
    """
    kept = saved(docs.select(
        F.col(doc_id).alias("id"), F.col(source).alias("source"),
        F.regexp_count(text_or_empty(text), F.lit(WORD)).cast("long").alias("size")), "word-counts")
    each = max(1, BLOCKS // max(kept.select("source").distinct().count(), 1))
    rows = kept.withColumn("draw", F.xxhash64(F.lit(seed), "id")) \
               .withColumn("block", F.pmod("draw", F.lit(each)).cast("int"))
    blocks = [tuple(r) for r in rows.groupBy("source", "block").agg(F.sum("size")).collect()]
    plan = docs.sparkSession.createDataFrame(
        plan_mixture(blocks, weights, share, most, shards, seed),
        "of string, part int, source_size long, target double, shards array<int>, rest double, rest_shard int")
    # At most BLOCKS rows, whatever the input size.
    dealt = rows.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("part")))
    so_far = Window.partitionBy("source", "block").orderBy("draw", "id", "size") \
                   .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = dealt.where("rest IS NOT NULL").withColumn("middle", F.sum("size").over(so_far) - F.col("size") / 2)
    last = last.withColumn("shards", F.when(F.col("middle") <= F.col("rest"),
                                            F.array_append("shards", F.col("rest_shard"))).otherwise(F.col("shards")))
    columns = ["id", "source", "size", "source_size", "target", "shards"]
    return dealt.where("rest IS NULL").select(*columns).unionByName(last.select(*columns))


#: The standing recipe: weights in turn, 150 % of the words, no source more than twice.
RECIPE = {"weights": [5.0, 2.0, 1.0], "share": 1.5, "most": 2.0}


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with the words the standing recipe takes of each."""
    mixed = mix_sources(read(spark, folder, "documents"), **RECIPE)
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                        (F.size("shards") * F.col("size")).alias("taken"), "source", "shards")
