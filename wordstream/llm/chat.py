"""Chat transcripts from logs that store every snapshot of a conversation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordstream.llm.common import read, saved

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def _positions(turns: DataFrame) -> DataFrame:
    """Turns with their place in the conversation and the hash of all turns so far."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = turns.withColumn("place", F.row_number().over(order))
    # The place is part of each hash, so the order of turns counts although XOR has none.
    parts = ["place", F.col("role").isNull(), "role", F.col("text").isNull(), "text"]
    for name, seed in (("h1", 1), ("h2", 2)):
        placed = placed.withColumn(name, F.bit_xor(F.xxhash64(F.lit(seed), *parts)).over(so_far))
    return placed


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Conversations that no longer one continues: ``conv_id``, ``n_turns``,
    ``copies`` (how many logs are equal to it; the smallest id stays).

    Turns without a conversation id belong to none and are left out; a turn
    delivered twice counts once.
    """
    own = turns.select("conv_id", "turn", "role", "text").where("conv_id IS NOT NULL").distinct()
    hashes = saved(_positions(own).select("conv_id", "place", "h1", "h2"), "turn-prefixes")
    lengths = hashes.groupBy("conv_id").agg(F.max(F.struct("place", "h1", "h2")).alias("end"))
    whole = (lengths.select("conv_id", "end.*").groupBy("place", "h1", "h2")
             .agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("copies")))
    # A hash that another conversation goes on from: some turn follows at the next place.
    ends = lengths.select("conv_id", F.col("end.place").alias("n"))
    inner = hashes.join(ends, "conv_id").where("place < n").select("place", "h1", "h2").distinct()
    return (whole.join(inner, ["place", "h1", "h2"], "left_anti")
            .select("conv_id", F.col("place").alias("n_turns"), "copies"))


def render_chats(turns: DataFrame) -> DataFrame:
    """Maximal conversations as text: ``conv_id``, ``n_turns``, ``copies``, ``text``.

    Each turn is written between marks with its role first.  Marks that occur
    in a text are broken up, so a message cannot pose as a turn.  A null role
    is written as ``unknown`` and a null text as empty.
    """
    kept = saved(maximal_conversations(turns), "maximal-conversations")
    clean = lambda c, empty: F.replace(F.coalesce(F.col(c), F.lit(empty)), F.lit("<|"), F.lit("< |"))
    line = F.concat(F.lit(OPEN), clean("role", "unknown"), F.lit("\n"), clean("text", ""), F.lit(CLOSE + "\n"))
    own = (turns.select("conv_id", "turn", "role", "text").join(kept, "conv_id").distinct())
    texts = own.groupBy("conv_id", "n_turns", "copies").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text", line.alias("line")))).alias("lines"))
    return texts.select("conv_id", F.col("n_turns").cast("long").alias("n_turns"), "copies",
                        F.array_join(F.col("lines.line"), "").alias("text"))


def chat_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged conversation that is not a part of a longer one, rendered."""
    return render_chats(read(spark, folder, "conversations"))
