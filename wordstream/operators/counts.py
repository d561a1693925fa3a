"""Word, initial and length counts per event-time window or per batch.

A statistic maps a token to the value it is counted under: every token for
``words``, the accepted initial for ``initials`` and the accepted length for
``lengths``; tokens without a value are dropped before the shuffle.  Counts
are partial-aggregated on the map side, so a frequent token never piles up in
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordstream.functions.text import INITIALS, LENGTHS, accepted_initial, accepted_length
from wordstream.functions.windows import bucket_start, time_window

STATISTICS = ("words", "initials", "lengths")


def statistic_value(statistic: str, token: Column, initials=INITIALS, lengths=LENGTHS) -> Column:
    """The value ``token`` is counted under for ``statistic``, or NULL."""
    if statistic == "words":
        return token
    if statistic == "initials":
        return accepted_initial(token, initials)
    if statistic == "lengths":
        return accepted_length(token, lengths)
    raise ValueError(f"unknown statistic {statistic!r}")


def windowed_counts(tokens: DataFrame, statistic: str, size: int = 3600, slide: int | None = None,
                    value_name: str = "value", by=(), ts: str = "timestamp",
                    length_as_text: bool = True) -> DataFrame:
    """Count ``statistic`` values per event-time window (and ``by`` columns).

    Returns ``window_start, window_end, *by, <value_name>, n``.  Empty groups
    are absent.  The length value is text by default, as the windowed job
    reports it.
    """
    value = statistic_value(statistic, F.col("token"))
    if statistic == "lengths" and length_as_text:
        value = value.cast("string")
    keyed = tokens.select(time_window(F.col(ts), size, slide).alias("window"), *by,
                          value.alias(value_name))
    if statistic != "words":
        keyed = keyed.where(F.col(value_name).isNotNull())
    counted = keyed.groupBy("window", *by, value_name).agg(F.count(F.lit(1)).alias("n"))
    return counted.select(F.col("window.start").alias("window_start"),
                          F.col("window.end").alias("window_end"), *by, value_name, "n")


def newest_first(counts: DataFrame, key: str) -> DataFrame:
    """Sort counts by window, newest first, then by key."""
    return counts.orderBy(F.col("window_start").desc(), F.col(key).asc())


def batch_counts(tokens: DataFrame, statistic: str, size: int = 10, value_name: str = "key",
                 ts: str = "received_at", length_as_text: bool = False,
                 batch_col: Column | None = None) -> DataFrame:
    """Count ``statistic`` values per batch of ``size`` seconds of arrival time.

    Each batch is counted on its own; nothing carries over between batches.
    ``batch_col`` overrides the batch a token belongs to.
    """
    value = statistic_value(statistic, F.col("token"))
    if statistic == "lengths" and length_as_text:
        value = value.cast("string")
    batch = batch_col if batch_col is not None else bucket_start(F.col(ts), size).alias("batch_start")
    keyed = tokens.select(batch, value.alias(value_name))
    if statistic != "words":
        keyed = keyed.where(F.col(value_name).isNotNull())
    batch_name = keyed.columns[0]
    return keyed.groupBy(batch_name, value_name).agg(F.count(F.lit(1)).alias("n"))


def stacked_statistics(tokens: DataFrame, initials=INITIALS, lengths=LENGTHS) -> DataFrame:
    """Each token once per statistic that counts it: adds ``statistic, value``.

    One pass over the tokens feeds all three statistics, so a job that keeps
    them all reads, decodes and shuffles its input once.  Values are text.
    """
    pairs = F.array(*[
        F.struct(F.lit(s).alias("statistic"),
                 statistic_value(s, F.col("token"), initials, lengths).cast("string").alias("value"))
        for s in STATISTICS])
    rows = tokens.select(*[c for c in tokens.columns if c != "token"], F.inline(pairs))
    return rows.where(F.col("value").isNotNull())


def windowed_statistics(tokens: DataFrame, size: int = 3600, ts: str = "timestamp") -> DataFrame:
    """All three statistics per event-time window in a single aggregate."""
    rows = stacked_statistics(tokens)
    counted = (rows.groupBy("statistic", time_window(F.col(ts), size).alias("window"), "value")
               .agg(F.count(F.lit(1)).alias("n")))
    return counted.select("statistic", F.col("window.start").alias("window_start"),
                          F.col("window.end").alias("window_end"), "value", "n")
