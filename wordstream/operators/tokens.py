"""From records to one row per token."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordstream.functions.codecs import SUMMARY_FIELD
from wordstream.functions.text import split_tokens, token_initial, token_length
from wordstream.operators.records import summarized, with_summary
from wordstream.sources.topics import RECORD_KEY


def explode_tokens(df: DataFrame, text: str = "summary", keep=None, position: bool = False) -> DataFrame:
    """One row per space-separated token of ``text``; NULL text gives no rows.

    ``keep`` lists the columns carried to each token row; ``position`` adds the
    1-based place of the token in its text.
    """
    keep = list(keep if keep is not None else [c for c in df.columns if c != text])
    if position:
        return df.select(*keep, F.posexplode(split_tokens(F.col(text))).alias("pos", "token")) \
                 .withColumn("position", (F.col("pos") + 1).cast("int")).drop("pos")
    return df.select(*keep, F.explode(split_tokens(F.col(text))).alias("token"))


def tokens_of_distinct(records: DataFrame, field: str = SUMMARY_FIELD, keep=("topic", "timestamp")) -> DataFrame:
    """Tokens of records that hold each record once, with the chosen record columns."""
    return explode_tokens(with_summary(records, field), keep=list(keep))


def record_tokens(records: DataFrame, field: str = SUMMARY_FIELD, keep=("topic", "timestamp")) -> DataFrame:
    """Tokens of every distinct record, with the chosen record columns."""
    return explode_tokens(summarized(records, field), keep=list(keep))


def token_stream(records: DataFrame, field: str = SUMMARY_FIELD) -> DataFrame:
    """One row per token with its record, time, position, initial and length."""
    rows = explode_tokens(summarized(records, field), keep=[*RECORD_KEY, "timestamp"], position=True)
    return rows.select(*RECORD_KEY, "timestamp", "position", "token",
                       token_initial(F.col("token")).alias("initial"),
                       token_length(F.col("token")).alias("length"))
