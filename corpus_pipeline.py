"""Raw documents to packed training sequences, in five stages.

Every stage takes all that the one before kept, and its result is stored before
the next one starts, so a failure repeats one stage at most.  The first stage
numbers the documents it keeps in column ``__row``, which stays until they are mixed.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordstream.llm.common import read, saved, text_or_empty
from wordstream.llm.exact_dedup import exact_duplicates
from wordstream.llm.mixing import BLOCKS, RECIPE, mix_sources
from wordstream.llm.near_dedup import similar_documents
from wordstream.llm.packing import packed_partitions
from wordstream.llm.toxicity import learning_labels, toxicity_scores

ROW = "__row"
DIGEST = "__digest"
LEAST_SHARDS = 32
SHARD_BYTES = 128_000_000  # of text in an output shard of the mixture


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with a number for each row, since ids may repeat or be null.

    They must be stored with it before use: a later scan can be split in another
    way, and would give the same number to another document.
    """
    return docs.withColumn(ROW, F.monotonically_increasing_id())


def _rows(docs: DataFrame) -> DataFrame:
    """The documents with the numbers an earlier stage stored, or else new ones."""
    return docs if ROW in docs.columns else saved(_numbered(docs), "numbered")


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows whose number is not the ``id`` of a dropped one."""
    return rows.join(dropped.select(F.col("id").alias(ROW)), ROW, "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below one half for toxicity.

    Equal texts score alike, so toxic ones are left out by their SHA-256.
    """
    rows = docs.withColumn(DIGEST, F.unhex(F.sha2(text_or_empty().cast("binary"), 256)))
    scores = toxicity_scores(rows, learning_labels(spark, sf_dir), key=DIGEST)
    toxic = saved(scores.where("score >= 0.5").select(F.col("id").alias(DIGEST)).distinct(), "toxic")
    return _numbered(rows.join(toxic, DIGEST, "left_anti").drop(DIGEST))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, the one with the largest id."""
    rows = _rows(docs)
    found = exact_duplicates(rows.withColumn("__both", F.struct("doc_id", ROW)), doc_id="__both")
    dropped = found.where(~F.col("id").eqNullSafe(F.col("keep_id")))
    return _without(rows, dropped.select(F.col(f"id.{ROW}").alias("id")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    rows = _rows(docs)
    return _without(rows, similar_documents(rows, doc_id=ROW).where("component_id < id"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the recipe takes them, dealt and shuffled by output shard.

    The number of shards follows the size of the texts.
    """
    rows = _rows(docs)
    size = RECIPE["share"] * (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
    shards = min(max(LEAST_SHARDS, math.ceil(size / SHARD_BYTES)), BLOCKS)
    taken = mix_sources(rows, **RECIPE, shards=shards, doc_id=ROW).select(
        F.col("id").alias(ROW), F.explode("shards").alias("__shard"))
    return (rows.join(taken, ROW).repartition(shards, "__shard")
            .sortWithinPartitions("__shard", F.xxhash64("__shard", ROW)).drop(ROW, "__shard"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 2048 tokens: ``shard``, ``sequence_id``, ``ids`` and ``documents``.

    Every partition of the stored mixture is packed by itself, so each shard of
    sequences keeps the mixture's proportions.  Null texts count as empty; repeated
    rows are packed as often as they come.

    Fewer words are remembered than by default: executors still hold memory
    from the stages before.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packed_partitions(docs, path, memo_words=150_000)


STAGES = [("toxicity", drop_toxic), ("exact copies", drop_exact_copies), ("near copies", drop_near_copies),
          ("mixture", mix), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the documents of ``sf_dir`` through all stages."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
