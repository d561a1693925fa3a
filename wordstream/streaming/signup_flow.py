"""The whole sign-up service as one stream over the gateway's requests.

Every micro-batch replays its requests against the registry as earlier batches
left it.  It then writes the registry's changes, a message and a mail for each
sign-up, the new word, initial and length counts, and the report on initials.
A commit file closes the batch, and readers look only at closed ones: all six
outputs move on together.  A batch that was cut short runs again on the same
requests and the same state, so it leaves finished outputs as they are and
writes the missing ones; no id, message, mail or count repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordstream.operators import notifications as mail
from wordstream.operators.counts import windowed_statistics
from wordstream.operators.records import with_summary
from wordstream.operators.replay import replay_changes, user_messages
from wordstream.operators.report import share_of_total
from wordstream.operators.tokens import explode_tokens
from wordstream.session import exists, list_names, store_once
from wordstream.sources.tables import RECORD_SCHEMA
from wordstream.streaming.change_table import ChangeTable
from wordstream.streaming.outbox import OUTBOX_SCHEMA
from wordstream.streaming.registry_feed import registry_table
from wordstream.streaming.runner import QueryGroup, trigger_options

COUNT_KEY = ["statistic", "window_start", "value"]
COUNT_SCHEMA = "statistic string, window_start timestamp, window_end timestamp, value string, n bigint"
REPORT_SCHEMA = ("window_start timestamp, window_end timestamp, initial string, n bigint, share double, "
                 "share_label string")


class SignupFlow:
    """The outputs of the service below one folder; every read gives the state after the last closed batch."""

    def __init__(self, spark: SparkSession, out_dir: str, size: int = 3600):
        day = F.floor(F.unix_micros("window_start") / 86_400_000_000)
        self.spark, self.out_dir, self.size = spark, out_dir, size
        self.registry = registry_table(spark, f"{out_dir}/registry")
        self.counts = ChangeTable(spark, f"{out_dir}/counts", COUNT_SCHEMA, COUNT_KEY, day)
        self.report = ChangeTable(spark, f"{out_dir}/report", REPORT_SCHEMA, ["window_start", "initial"], day)

    def closed(self) -> int:
        """The last closed batch; -1 before the first."""
        return max([int(n[6:]) for n in list_names(self.spark, f"{self.out_dir}/commits") if n.startswith("batch=")], default=-1)

    def read(self, table: str) -> DataFrame:
        """``registry``, ``counts`` or ``report`` as the last closed batch left it."""
        return getattr(self, table).read(self.closed())

    def _batches(self, name: str, schema: str) -> DataFrame:
        rows = self.spark.read.schema(f"{schema}, batch bigint").parquet(f"{self.out_dir}/{name}")
        return rows.where(F.col("batch") <= self.closed()).drop("batch")

    def messages(self) -> DataFrame:
        """The published messages, in the broker record layout."""
        return self._batches("messages", RECORD_SCHEMA)

    def mails(self) -> DataFrame:
        """The confirmation mails."""
        return self._batches("outbox", OUTBOX_SCHEMA)

    def run_batch(self, requests: DataFrame, batch: int) -> None:
        """Handle one micro-batch of requests; a closed one changes nothing."""
        if exists(self.spark, f"{self.out_dir}/commits/batch={batch}"):
            return
        path = f"{self.out_dir}/messages/batch={batch}"
        if not (self.registry.has(batch) and exists(self.spark, path)):
            changes, appended = replay_changes(self.registry.read(batch - 1), requests)
            self.registry.add(batch, changes)
            store_once(user_messages(appended), path)
        messages = self.spark.read.schema(RECORD_SCHEMA).parquet(path)
        store_once(mail.build_mails(mail.decode_user_records(messages)), f"{self.out_dir}/outbox/batch={batch}")
        self._count(messages, batch)
        store_once(self.spark.range(1), f"{self.out_dir}/commits/batch={batch}")

    def _count(self, messages: DataFrame, batch: int) -> None:
        """Add the messages' tokens to the counts, and report again on the windows that changed."""
        new = windowed_statistics(explode_tokens(with_summary(messages), keep=["timestamp"]), self.size)
        days = [r.day for r in messages.select(F.floor(F.unix_micros(F.window("timestamp", f"{self.size} seconds")["start"])
                                                       / 86_400_000_000).alias("day")).distinct().collect()]
        before = self.counts.read(batch - 1, days).select(*COUNT_KEY, F.col("n").alias("before"))
        totals = new.join(before, COUNT_KEY, "left").withColumn("n", F.col("n") + F.coalesce("before", F.lit(0)))
        self.counts.add(batch, totals)
        counts = self.counts.read(batch, days).where("statistic = 'initials'")
        windows = messages.select(F.window("timestamp", f"{self.size} seconds")["start"].alias("window_start")).distinct()
        shares = share_of_total(counts.join(windows, "window_start", "left_semi"), "window_start", "n")
        self.report.add(batch, shares.withColumn("initial", F.col("value")))

    def merge(self) -> None:
        """Merge the changes of closed batches into the tables."""
        for table in (self.registry, self.counts, self.report):
            table.merge(self.closed())


def start_signup_flow(requests: DataFrame, registry: DataFrame, out_dir: str, checkpoint_dir: str, size: int = 3600,
                      merge_every: int = 32, available_now: bool = False,
                      interval_seconds: float | None = None) -> QueryGroup:
    """Run the service over a stream of requests, starting with ``registry``.

    Requests must arrive in order: one batch's are later than those of the batch
    before.  ``size`` is the window of the counts in seconds; the tables are
    merged after every ``merge_every`` batches.
    """
    flow = SignupFlow(requests.sparkSession, out_dir, size)
    flow.registry.start(registry)

    def handle(batch: DataFrame, batch_id: int) -> None:
        flow.run_batch(batch, batch_id)
        if (batch_id + 1) % merge_every == 0:
            flow.merge()

    group = QueryGroup(requests.sparkSession)
    group.add(requests.writeStream.queryName("signup_flow").option("checkpointLocation", checkpoint_dir)
              .foreachBatch(handle).trigger(**trigger_options(available_now, interval_seconds)).start())
    return group
