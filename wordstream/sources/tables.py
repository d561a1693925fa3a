"""Tables stored as Parquet, read with explicit schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

RECORD_SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, "
                 "timestamp timestamp, timestampType int")
LINE_SCHEMA = "seq bigint, received_at timestamp, line string"
REQUEST_SCHEMA = ("request_id bigint, received_at timestamp, method string, path string, "
                  "content_type string, body string")
REGISTRY_SCHEMA = "id bigint, nome string, email string, resumo string"
CHANGE_SCHEMA = ("change_seq bigint, changed_at timestamp, op string, id bigint, "
                 "nome string, email string, resumo string")
SLICE_SCHEMA = ("report_id string, title string, requested_on date, slice_no int, "
                "label string, amount bigint")

SCHEMAS = {
    "topic_records": RECORD_SCHEMA,
    "socket_lines": LINE_SCHEMA,
    "gateway_requests": REQUEST_SCHEMA,
    "registry_users": REGISTRY_SCHEMA,
    "registry_changes": CHANGE_SCHEMA,
    "report_slices": SLICE_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside ``folder`` (``<folder>/<name>.parquet``)."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of ``folder``, with its declared schema when known."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def stream_parquet(spark: SparkSession, path: str, schema: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of Parquet files at ``path`` (a folder or one file).

    A file stream watches a folder; for a single file the folder is watched
    with a file-name filter.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if os.path.isfile(path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path)
