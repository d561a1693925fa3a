import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    shared = tempfile.mkdtemp(prefix="wordstream-test-")
    session = (SparkSession.builder.master("local[*]").appName("wordstream-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.checkpoint.dir", shared)
               .getOrCreate())
    session.sparkContext.setCheckpointDir(shared)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


def utc(*parts):
    return dt.datetime(*parts, tzinfo=dt.timezone.utc)


def records_frame(spark, rows):
    """Broker records from (timestamp, payload text or None[, topic, partition, offset, key])."""
    full = []
    for i, row in enumerate(rows):
        ts, payload = row[0], row[1]
        topic = row[2] if len(row) > 2 else "user"
        partition = row[3] if len(row) > 3 else 0
        offset = row[4] if len(row) > 4 else i
        key = row[5] if len(row) > 5 else None
        full.append((None if key is None else key.encode(), None if payload is None else payload.encode(),
                     topic, partition, offset, ts, 0))
    return spark.createDataFrame(full, "key binary, value binary, topic string, partition int, offset bigint, "
                                       "timestamp timestamp, timestampType int")
