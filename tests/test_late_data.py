"""Late records judged by topic partition, in a stream cut in different ways."""

import datetime as dt
import random

import pytest

from tests.conftest import records_frame, utc
from wordstream.plans import jobs, text_stats
from wordstream.sources.tables import table_path
from wordstream.streaming.late_data import OnTimeCounts

SIZE = 60


def _records(seed=4, n=160):
    """Made-up records of three topic partitions; one in five is minutes behind, one partition starts late."""
    rng, out = random.Random(seed), []
    for i in range(n):
        place = rng.choice([("chat", 0), ("chat", 1)] + ([("user", 0)] if i > n // 2 else []))
        behind = rng.choice([0, 0, 0, 0, rng.randrange(400)])
        at = utc(2026, 5, 4) + dt.timedelta(seconds=1000 + 10 * i - behind)
        out.append((at, '{"resumo":"%s"}' % rng.choice(["a", "b a", "c"]), *place, i))
    return out


def _rows(df):
    return sorted((r.window_start, r.token, r.n) for r in df.collect())


@pytest.mark.parametrize("cuts", [[160], [7, 8, 90, 160], [40, 80, 120, 160]])
def test_counts_do_not_depend_on_how_the_input_is_cut(spark, tmp_path, cuts):
    records = _records()
    records_frame(spark, records).write.parquet(table_path(str(tmp_path), "topic_records"))
    job = OnTimeCounts(spark, f"{tmp_path}/out", SIZE)
    job.start(records_frame(spark, records))
    start = 0
    for batch, end in enumerate(cuts):
        part = records_frame(spark, records[start:end])
        job.run_batch(part, batch)
        job.run_batch(part, batch)
        start = end
    assert _rows(job.counts.read()) == _rows(text_stats.late_data_update_mode(spark, str(tmp_path), SIZE))
    if len(cuts) > 1:
        assert job.closed().count() > 0
    job.end_of_input()
    closed = _rows(job.closed())
    assert closed == _rows(text_stats.closed_window_counts(spark, str(tmp_path), SIZE))
    assert len({row[:2] for row in closed}) == len(closed)


def test_streaming_jobs_equal_the_batch_form(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    assert _rows(jobs.late_data_update_mode(spark, folder)) == _rows(text_stats.late_data_update_mode(spark, folder))
    assert _rows(jobs.closed_window_counts(spark, folder)) == _rows(text_stats.closed_window_counts(spark, folder))
