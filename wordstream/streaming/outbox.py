"""Mail outbox: consume topic ``user`` and write one confirmation per record.

The job reads the raw table, which holds each record once, at its own position
(its own checkpoint, like a consumer group of its own).  Per micro-batch it
writes the mails and the corrupt records, payload included, to folders named by
the batch id.  A retried batch leaves finished folders as they are, so a restart
never sends a mail twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from wordstream.operators import notifications as mail
from wordstream.session import store_once
from wordstream.streaming.runner import QueryGroup, trigger_options

QUARANTINE = ["partition", "offset", "timestamp", "value"]
OUTBOX_SCHEMA = ("partition int, offset bigint, timestamp timestamp, sender string, recipient string, "
                 "subject string, text string")


def start_outbox(records: DataFrame, outbox_dir: str, quarantine_dir: str, checkpoint_dir: str,
                 sender: str = mail.DEFAULT_SENDER, available_now: bool = False,
                 interval_seconds: float | None = None) -> QueryGroup:
    """Start the outbox job over a stream of topic ``user`` records."""
    users = mail.decode_user_records(records.where("topic = 'user'"), keep=["value"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        store_once(mail.build_mails(batch, sender), os.path.join(outbox_dir, f"batch={batch_id}"))
        store_once(batch.where("corrupt").select(*QUARANTINE), os.path.join(quarantine_dir, f"batch={batch_id}"))
        batch.unpersist()

    group = QueryGroup(records.sparkSession)
    group.add(users.writeStream.queryName("mail_outbox").option("checkpointLocation", checkpoint_dir)
              .foreachBatch(handle).trigger(**trigger_options(available_now, interval_seconds)).start())
    return group


def read_outbox(spark, outbox_dir: str) -> DataFrame:
    """Every mail written so far."""
    return spark.read.schema(OUTBOX_SCHEMA).parquet(outbox_dir)
