"""Physical plans: built-in expressions only, and filters reach the scan."""

import os

import pytest

from wordstream.plans import  lines, registry, text_stats, traffic

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
QUERIES = [text_stats.windowed_word_counts, text_stats.token_stream,
           traffic.late_record_counts, traffic.producer_sessions,
           traffic.duplicate_payloads, lines.batch_preview,
           registry.registry_history]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_no_python_in_plan(spark, data_dir, query):
    plan = _plan(query(spark, os.path.join(data_dir, "sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_topic_filter_and_columns_reach_the_scan(spark, data_dir):
    df = text_stats.windowed_word_counts(spark, os.path.join(data_dir, "sf0.001"), topics=["user"])
    plan = _plan(df)
    assert "EqualTo(topic,user)" in plan.split("PushedFilters:")[1].split("]")[0]
    # No record of this table's topic repeats, so the keys aren't read with the texts.
    assert "ReadSchema: struct<value:binary,topic:string,timestamp:timestamp>" in plan
