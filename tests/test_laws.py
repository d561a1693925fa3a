"""Laws that tie queries together, checked over the sf0.01 tables."""

import os

from pyspark.sql import functions as F

from wordstream.plans import text_stats


def test_topic_counts_sum_to_pooled_counts(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    per_topic = text_stats.topic_word_counts(spark, folder).groupBy("window_start", "token") \
        .agg(F.sum("n").alias("n"))
    pooled = text_stats.windowed_word_counts(spark, folder).select("window_start", "token", "n")
    assert per_topic.exceptAll(pooled).count() == 0 and pooled.exceptAll(per_topic).count() == 0
