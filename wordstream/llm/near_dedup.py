"""Exact Jaccard join of documents on their word shingles.

A document can only be similar to another if nearly all its shingles occur
elsewhere.  So shingles are counted over all documents first, which leaves few
documents with candidates; those that share one of their rarest shingles form
clusters, and each cluster's overlaps are counted as a sparse matrix product
of documents by shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordstream.llm.common import read, saved, text_or_empty
from wordstream.llm.components import components

BATCH = 250               # documents whose shingles are sent together
PART_BYTES = 16_000_000   # bytes of text whose shingles one task counts
LEAST_PARTS = 32          # so that small inputs are counted by many tasks too
BLOCK = 4_096             # documents of a cluster that one task compares with as many others,
BLOCK_BYTES = 16_000_000  # or fewer, when their texts are longer than this together
SLOTS = 1 << 18
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63)


def shingles(text: str, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct runs of ``words`` words.

    Words are what ASCII white space separates, with A-Z in lower case.  A
    shorter text is one shingle; a text without words has none.
    """
    split = text.encode("utf-8", "replace").lower().split()
    if not split:
        return np.zeros(0, np.uint64)
    own = np.fromiter(map(xxhash.xxh3_64_intdigest, split), np.uint64, len(split))
    width = min(words, len(own))
    mixed = np.full(len(own) - width + 1, width, np.uint64)
    for i in range(width):
        mixed = (mixed ^ own[i:len(own) - width + 1 + i]) * np.uint64(MULTIPLIERS[i % len(MULTIPLIERS)])
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def shingle_parts(rows: DataFrame, words: int, parts: int) -> DataFrame:
    """All shingles, dealt into ``parts`` by their hash.

    Each row holds, for up to ``BATCH`` documents, their ids (``ids``), the
    number of each one's shingles in this part (``counts``) and those shingles'
    low 32 bits (``low``).  Part -1 holds one row per batch with the documents'
    set sizes (``counts``) and two hashes of each whole set (``sets``).
    """
    schema = pa.schema([("part", pa.int32()), ("ids", pa.list_(pa.int64())), ("counts", pa.list_(pa.int32())),
                        ("sets", pa.list_(pa.int64())), ("low", pa.list_(pa.int32()))])

    def row_batch(part, ends, ids, counts, value_ends, name, values) -> pa.RecordBatch:
        lists = lambda at, flat, kind: pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(flat, kind))
        columns = {"part": pa.array(part, pa.int32()), "ids": lists(ends, ids, pa.int64()),
                   "counts": lists(ends, counts, pa.int32()), name: lists(value_ends, values, schema.field(name).type.value_type)}
        return pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(len(part), f.type)) for f in schema], schema=schema)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                few = batch.slice(at, BATCH)
                ids = few["id"].to_numpy()
                sets = [shingles(t, words) for t in few["text"].to_pylist()]
                sizes = np.array([len(s) for s in sets])
                digests = b"".join(xxhash.xxh3_128_digest(s.tobytes()) for s in sets)
                flat = np.concatenate(sets)
                yield row_batch([-1], [0, len(ids)], ids, sizes, [0, 2 * len(ids)], "sets", np.frombuffer(digests, np.int64))
                part = ((flat >> np.uint64(32)) % np.uint64(parts)).astype(np.int32)
                order = np.argsort(part, kind="stable")
                part, owner = part[order], np.repeat(np.arange(len(sets)), sizes)[order]
                if len(part):
                    # Where a part begins, and where a document's shingles of a part begin.
                    new_part = np.r_[True, part[1:] != part[:-1]]
                    begins = np.flatnonzero(new_part)
                    own = np.flatnonzero(new_part | np.r_[True, owner[1:] != owner[:-1]])
                    yield row_batch(part[begins], np.r_[np.searchsorted(own, begins), len(own)], ids[owner[own]],
                                    np.diff(np.r_[own, len(part)]), np.r_[begins, len(part)], "low",
                                    flat[order].astype(np.uint32).view(np.int32))

    return rows.mapInArrow(send, "part int, ids array<long>, counts array<int>, sets array<long>, low array<int>")


def _shared(part: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The shingles of one part that several documents have: ``ids`` of all
    documents, then owner (a place in ``ids``), low bits and document count of each."""
    flat = lambda name: part[name].combine_chunks().flatten().to_numpy()
    counts = flat("counts")
    keys = flat("low").view(np.uint32).astype(np.uint64) << np.uint64(32)
    keys |= np.repeat(np.arange(len(counts), dtype=np.uint32), counts)
    keys.sort()
    low = (keys >> np.uint64(32)).astype(np.uint32)
    again = low[1:] == low[:-1]
    shared = np.r_[again, False] | np.r_[False, again]
    low, owner = low[shared], (keys[shared] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    df = np.diff(np.r_[np.flatnonzero(np.r_[True, low[1:] != low[:-1]]), len(low)]) if len(low) else np.zeros(0, int)
    return flat("ids"), owner, low, np.repeat(df, df)


def shared_counts(parts: DataFrame) -> DataFrame:
    """``id`` and ``shared``: how many of a document's shingles another one has too."""
    def count(part: pa.Table) -> pa.Table:
        ids, owner, _, _ = _shared(part)
        shared = np.bincount(owner, minlength=len(ids))
        return pa.table({"id": ids[shared > 0], "shared": shared[shared > 0]})

    return (parts.groupBy("part").applyInArrow(count, "id long, shared long")
            .groupBy("id").agg(F.sum("shared").alias("shared")))


def shared_shingles(parts: DataFrame) -> DataFrame:
    """Per document and part, the shingles that other documents have too:
    ``id``, ``df`` (documents with each) and ``shingle``."""
    def find(part: pa.Table) -> pa.Table:
        ids, owner, low, df = _shared(part)
        order = np.argsort(owner, kind="stable")
        which, at = np.unique(owner[order], return_index=True)
        ends = pa.array(np.r_[at, len(order)].astype(np.int32))
        shingle = (low[order].astype(np.int64) << 24) | part["part"][0].as_py()
        return pa.table({"id": ids[which], "df": pa.ListArray.from_arrays(ends, pa.array(df[order].astype(np.int32))),
                         "shingle": pa.ListArray.from_arrays(ends, pa.array(shingle))})

    return parts.groupBy("part").applyInArrow(find, "id long, df array<int>, shingle array<long>")


def linked_in_block(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the number of the first set in its connected group.

    Overlaps are accumulated column by column: a row of the product of the
    document-by-shingle matrix with its transpose at a time, for later
    documents only.  Pairs whose sizes alone rule them out are not counted.
    """
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    flat, column = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes[order])
    by_column = np.argsort(column, kind="stable")
    posting, ends = owner[by_column], np.searchsorted(column[by_column], np.arange(len(flat) + 1))
    first = np.r_[0, np.cumsum(sizes[order])]
    group, ordered = np.arange(len(sets)), sizes[order]
    for i in range(len(sets) - 1):
        top = np.searchsorted(ordered, 100 * ordered[i] // percent, "right")
        if top <= i + 1:
            continue
        own = column[first[i]:first[i + 1]]
        rows = np.concatenate([posting[ends[c]:ends[c + 1]] for c in own])
        overlap = np.bincount(rows, minlength=len(sets))[i + 1:top]
        near = i + 1 + np.flatnonzero(100 * overlap >= percent * (ordered[i] + ordered[i + 1:top] - overlap))
        if len(near):
            joined = np.unique(np.r_[group[i], group[near]])
            if len(joined) > 1:
                group[np.isin(group, joined)] = joined[0]
    out = np.empty(len(sets), np.int64)
    out[order] = order[group]
    return out


def compare_clusters(members: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` that connect the similar documents of each cluster.

    ``members`` has ``cluster``, ``size`` (its documents), ``bytes`` (of their
    texts), ``id`` and ``text``.  A cluster of more than ``BLOCK`` documents or
    ``BLOCK_BYTES`` is cut into blocks, and every two blocks are compared by a
    task of their own.
    """
    blocks = F.greatest(F.ceil(F.col("size") / BLOCK), F.ceil(F.col("bytes") / BLOCK_BYTES), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    dealt = members.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))).withColumn("own", own)
    dealt = dealt.select("cluster", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                         "id", "text")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        ids = group["id"].to_numpy()
        first = linked_in_block([shingles(t, words) for t in group["text"]], percent)
        linked = first != np.arange(len(ids))
        return pd.DataFrame({"a": ids[linked], "b": ids[first[linked]]})

    return dealt.groupBy("cluster", "i", "j").applyInPandas(compare, "a long, b long")


def _parts(rows: DataFrame) -> int:
    """How many parts the shingles of these texts need, for a few million in each."""
    return max(LEAST_PARTS, -(-(rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES))


def _only(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows with a wanted ``id``.  Most others are left out before any text
    is shuffled, by a table of at most ``SLOTS`` hash slots."""
    slot = F.pmod(F.xxhash64("id"), F.lit(SLOTS)).cast("int")
    slots = wanted.select(slot.alias("slot")).distinct()
    near = rows.withColumn("slot", slot).join(F.broadcast(slots), "slot", "left_semi")
    return near.join(wanted, "id", "left_semi")


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80, doc_id: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Groups of documents connected by a Jaccard similarity of ``percent`` or more.

    Returns ``id``, ``n_shingles`` and ``component_id``, the smallest id that
    links reach.  A text without words (or null) is linked with nothing; rows
    with a null id too, and their component is null.  Rows that share an id
    count as one document with several texts.

    The result is exact but for chance collisions of 64-bit hashes.  All
    shingles are shuffled once, in four bytes each.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), text_or_empty(text).alias("text"))
    sent = saved(shingle_parts(rows.where("id IS NOT NULL"), words, _parts(rows)), "shingles")

    # Equal sets are one document from here on, stood for by the smallest id.
    sets = saved(sent.where("part = -1").select(F.posexplode("ids").alias("n", "id"), "counts", "sets").select(
        "id", F.get("counts", F.col("n")).alias("n_shingles"), F.get("sets", 2 * F.col("n")).alias("h1"),
        F.get("sets", 2 * F.col("n") + 1).alias("h2")), "shingle-sets")
    same = saved(sets.where("n_shingles > 0").groupBy("h1", "h2", "n_shingles")
                 .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1"), "equal-sets")
    copies = saved(sets.join(same, ["h1", "h2", "n_shingles"]).where("id <> first").select(
        F.col("id").alias("a"), F.col("first").alias("b")), "copies")

    # All but this many of a document's shingles must occur in its partner.
    spare = F.col("n_shingles") - F.ceil(F.col("n_shingles") * percent / 100)
    rarest = (spare + 1 - (F.col("n_shingles") - F.col("shared"))).cast("int")
    size = (sets.join(copies.select(F.col("a").alias("id")), "id", "left_anti")
            .groupBy("id").agg(F.max("n_shingles").alias("n_shingles")))
    likely = saved(shared_counts(sent.where("part >= 0")).join(size, "id").where(rarest > 0)
                   .select("id", "n_shingles"), "likely")

    # Among those, the shingles by which two similar documents must meet.
    few = saved(_only(rows, likely).select("id", "text", F.octet_length("text").alias("own_bytes")), "likely-texts")
    found = saved(shared_shingles(shingle_parts(few, words, _parts(few)).where("part >= 0")), "shared-shingles")
    met = (found.groupBy("id").agg(F.flatten(F.collect_list(F.arrays_zip("df", "shingle"))).alias("all"))
           .withColumn("shared", F.size("all")).join(likely, "id").where(rarest > 0))
    rare = saved(met.select("id", F.explode(F.slice(F.sort_array("all"), F.lit(1), rarest)).alias("one"))
                 .select("id", F.col("one.shingle").alias("shingle")), "rare-shingles")
    leaders = saved(rare.groupBy("shingle").agg(F.min("id").alias("b"), F.count(F.lit(1)).alias("n"))
                    .where("n > 1").select("shingle", "b"), "leaders")
    clusters = components(rare.join(leaders, "shingle").select(F.col("id").alias("a"), "b"))
    clusters = clusters.unionByName(clusters.select(F.col("component").alias("id"), "component").distinct())
    sizes = clusters.join(few.select("id", "own_bytes"), "id").groupBy("component").agg(
        F.count(F.lit(1)).alias("size"), F.sum("own_bytes").alias("bytes"))
    clusters = saved(clusters.join(sizes, "component").withColumnRenamed("component", "cluster"), "clusters")
    texts = few.join(clusters, "id")
    links = compare_clusters(texts, words, percent)
    joined = components(links.unionByName(copies))
    known = sets.select("id", "n_shingles").join(saved(joined, "components"), "id", "left").select(
        "id", F.col("n_shingles").cast("long").alias("n_shingles"),
        F.coalesce("component", "id").alias("component_id"))
    unknown = rows.where("id IS NULL").select("id", F.lit(0).cast("long").alias("n_shingles"),
                                              F.lit(None).cast("long").alias("component_id"))
    return known.unionByName(unknown)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, grouped where four-word shingles overlap by 85 % or more."""
    found = similar_documents(read(spark, folder, "documents"), words=4, percent=85)
    return found.withColumnRenamed("id", "doc_id")
