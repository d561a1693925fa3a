"""Tables that grow by changed rows and can be read whole at any time.

A micro-batch adds the rows it changed, the last change of a key wins, and
``deleted`` rows remove theirs.  From time to time the changes are merged into
the table's parts (ranges of keys): only parts with changes are written again.  A
small list then names the newest folder of every part.  It appears whole, so
readers see the table before the merge or after it, never half of it, and the
state after any batch since the last merge can still be read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordstream.session import exists, list_names, store_once


@dataclass
class ChangeTable:
    """The table at ``path``: ``schema`` with its key columns, and the part (long) a key belongs to."""

    spark: SparkSession
    path: str
    schema: str
    keys: list[str]
    part: Column

    def __post_init__(self):
        self.columns = self.spark.createDataFrame([], self.schema).columns

    def _numbers(self, folder: str, prefix: str) -> list[int]:
        names = list_names(self.spark, f"{self.path}/{folder}")
        return sorted(int(name[len(prefix):]) for name in names if name.startswith(prefix))

    def last_batch(self) -> int:
        """Number of the newest batch added or merged; -1 when only the first rows or none are there."""
        return max([-1, *self._numbers("changes", "batch="), *self._numbers("merged", "upto=")])

    def _merged(self, upto: int) -> tuple[int, dict[int, int]]:
        """The newest merge up to a batch, and for each part the merge that wrote it last."""
        done = [n for n in self._numbers("merged", "upto=") if n <= upto]
        if not done:
            return -2, {}
        rows = self.spark.read.schema("part bigint, upto bigint").parquet(f"{self.path}/merged/upto={done[-1]}").collect()
        return done[-1], {r.part: r.upto for r in rows}

    def part_numbers(self, upto: int) -> set[int]:
        """The parts that have rows, or had some since the last merge, after a batch."""
        merged, folders = self._merged(upto)
        changes = self._changes(merged, upto)
        new = [] if changes is None else changes.select(self.part.alias("part")).distinct().collect()
        return set(folders) | {r.part for r in new}

    def start(self, rows: DataFrame) -> None:
        """Store the first rows of the table, before any batch; nothing happens where they are stored."""
        self._write_parts(-1, rows, {})

    def add(self, batch: int, rows: DataFrame) -> None:
        """Add the changed rows of a batch, one per key; a batch that is there stays as it is."""
        if "deleted" not in rows.columns:
            rows = rows.withColumn("deleted", F.lit(False))
        store_once(rows.select(*self.columns, "deleted"), f"{self.path}/changes/batch={batch}")

    def has(self, batch: int) -> bool:
        """Whether the changes of a batch are there."""
        return exists(self.spark, f"{self.path}/changes/batch={batch}")

    def added(self, batch: int) -> DataFrame:
        """The rows that a batch added or replaced."""
        return self.spark.read.schema(f"{self.schema}, deleted boolean").parquet(f"{self.path}/changes/batch={batch}") \
            .where("NOT deleted").select(self.columns)

    def _changes(self, after: int, upto: int, parts: list[int] | None = None) -> DataFrame | None:
        """The last change of every key in the batches after ``after``."""
        batches = [n for n in self._numbers("changes", "batch=") if after < n <= upto]
        if not batches:
            return None
        rows = self.spark.read.schema(f"{self.schema}, deleted boolean, batch bigint") \
            .option("basePath", f"{self.path}/changes").parquet(*[f"{self.path}/changes/batch={n}" for n in batches])
        if parts is not None:
            rows = rows.where(self.part.isin(parts))
        if len(batches) == 1:
            return rows.drop("batch")
        last = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*self.columns, "deleted"), "batch").alias("last"))
        return last.select("last.*")

    def read(self, upto: int | None = None, parts: list[int] | None = None) -> DataFrame:
        """The table as it was after batch ``upto`` (the newest by default), or some of its parts."""
        upto = self.last_batch() if upto is None else upto
        merged, folders = self._merged(upto)
        paths = [f"{self.path}/parts/upto={n}/part={p}" for p, n in folders.items() if parts is None or p in parts]
        table = self.spark.read.schema(self.schema).parquet(*paths) if paths else \
            self.spark.createDataFrame([], self.schema)
        changes = self._changes(merged, upto, parts)
        if changes is None:
            return table
        kept = table.join(changes.select(*self.keys), self.keys, "left_anti") if paths else table
        return kept.select(self.columns).unionByName(changes.where("NOT deleted").select(self.columns))

    def merge(self, upto: int | None = None) -> list[int]:
        """Merge the changes up to a batch into the parts they touch; returns those parts."""
        upto = self.last_batch() if upto is None else upto
        merged, folders = self._merged(upto)
        changes = self._changes(merged, upto)
        if changes is None:
            return []
        touched = sorted(r.part for r in changes.select(self.part.alias("part")).distinct().collect())
        self._write_parts(upto, self.read(upto, touched), {p: n for p, n in folders.items() if p not in touched})
        return touched

    def _write_parts(self, upto: int, rows: DataFrame, others: dict[int, int]) -> None:
        store_once(rows.select(*self.columns, self.part.alias("part")).repartition("part"),
                   f"{self.path}/parts/upto={upto}", ["part"])
        written = {p: upto for p in self._numbers(f"parts/upto={upto}", "part=")}
        listed = self.spark.createDataFrame(list((others | written).items()), "part bigint, upto bigint")
        store_once(listed.coalesce(1), f"{self.path}/merged/upto={upto}")
