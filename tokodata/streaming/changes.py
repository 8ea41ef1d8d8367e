"""Tables that a stream changes batch by batch.

Every batch stores the rows it changed, and every so often also the whole table, in a
folder of its own that becomes visible at once. The table after any batch is the last
stored whole one with the changes since, so reading it takes as long after a million
batches as after a few, and a batch writes no more than it changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokodata.plans.ordering import latest_per_key
from tokodata.sources.publish import RunWriter, is_published

#: Batches from one stored whole table to the next.
SNAPSHOT_EVERY = 50


def batch_folder(folder: str, batch: int) -> str:
    return f"{folder}/batch={batch}"


def published_batches(spark: SparkSession, folder: str) -> int:
    """How many batches are published under `folder`.

    A stream runs one batch after another and repeats one that failed, so their numbers
    have no gaps: the last is found by doubling and halving, not by a listing.
    """
    def more_than(count: int) -> bool:
        return is_published(spark, batch_folder(folder, count))

    if not more_than(0):
        return 0
    known, open_ = 1, 2
    while more_than(open_ - 1):
        known, open_ = open_, open_ * 2
    while open_ - known > 1:
        middle = (known + open_) // 2
        known, open_ = (middle, open_) if more_than(middle - 1) else (known, middle)
    return known


class ChangedTable:
    """The rows of `name`, one for each `key`, that a stream's batches change."""

    def __init__(self, spark: SparkSession, folder: str, name: str, key: str, every: int = SNAPSHOT_EVERY):
        self.spark, self.folder, self.name, self.key, self.every = spark, folder, name, key, every

    def after(self, batches: int) -> DataFrame | None:
        """Each key's latest row after the first `batches` batches; None if there are none."""
        whole = batches // self.every * self.every
        paths = [f"{batch_folder(self.folder, b)}/{self.name}_changes" for b in range(whole, batches)]
        if whole:
            paths.append(f"{batch_folder(self.folder, whole - 1)}/{self.name}")
        return self._latest(self.spark.read.parquet(*paths)) if paths else None

    def write(self, writer: RunWriter, batch: int, changes: DataFrame) -> DataFrame:
        """Stores what a batch changed, at most one row for each key, and the whole table when it is due."""
        changes = writer.stage(f"{self.name}_changes", changes.withColumn("changed_in", F.lit(batch)))
        if (batch + 1) % self.every == 0:
            before = self.after(batch)
            writer.stage(self.name, self._latest(before.unionByName(changes)) if before is not None else changes)
        return changes

    def _latest(self, rows: DataFrame) -> DataFrame:
        return latest_per_key(rows, self.key, "changed_in").select(*rows.columns)
