"""Shards of near-equal size by a histogram sort.

Rows are ordered by a hash of their group (equal texts stand together) and then
by a hash of their id. The boundaries between shards are searched for: each pass
counts the exact bytes below a set of candidate boundaries over all partitions,
and the next pass looks only inside the cells that hold a target. Once every
boundary is close enough, one exchange brings the rows to their shards.

Everything runs as Spark SQL expressions; the Spark driver sees at most 256
counts for each boundary and pass.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window

from tokodata.sources.publish import RunWriter

#: Binary digits of a key that one pass resolves.
DIGITS = 8
HIGHEST = 2**63 - 1


class Boundaries:
    """Searches the boundaries: for each, the last (group, row) pair below it."""

    def __init__(self, sizes: DataFrame, shards: int, tolerance: float):
        self.sizes = sizes
        total = sizes.agg(F.sum("_size")).first()[0] or 0
        self.targets = [total * i / shards for i in range(1, shards)]
        self.slack = tolerance * total / shards
        self.found: dict[int, tuple[int, int]] = {}

    def search(self) -> list[tuple[int, int]]:
        """Boundaries between groups where one is close enough, else inside a group."""
        everything = {(0, 0): (0, list(range(len(self.targets))))} if self.targets else {}
        large_groups = self._narrow(F.lit(0).cast("long"), F.col("_group"), everything, last=False)
        self._narrow(F.col("_group"), F.col("_row"), large_groups, last=True)
        return sorted(self.found.values())

    def _narrow(self, outer: Column, value: Column, cells: dict, last: bool) -> dict:
        """Refine `cells`, which map (outer value, prefix of value) to the bytes
        below and the boundaries inside. Returns the cells of one value that no
        edge comes close to; when `last`, their nearer edge is taken instead."""
        single: dict = {}
        for depth in range(DIGITS, 65, DIGITS):
            if not cells:
                break
            parent = F.shiftright(value, 64 - depth + DIGITS) if depth > DIGITS else F.lit(0).cast("long")
            wanted = functools.reduce(operator.or_, [(outer == o) & (parent == p) for o, p in cells])
            counts = self.sizes.where(wanted).groupBy(
                outer.alias("outer"), parent.alias("parent"), F.shiftright(value, 64 - depth).alias("prefix"),
            ).agg(F.sum("_size").alias("size"), F.min(value).alias("low"), F.max(value).alias("high")).collect()
            deeper: dict = {}
            below = {cell: start for cell, (start, _) in cells.items()}
            for row in sorted(counts, key=lambda r: r.prefix):
                cell = (row.outer, row.parent)
                start, end = below[cell], below[cell] + row.size
                below[cell] = end
                for i in [i for i in cells[cell][1] if start < self.targets[i] <= end]:
                    to_start, to_end = self.targets[i] - start, end - self.targets[i]
                    alone = row.low == row.high
                    if min(to_start, to_end) <= self.slack or (last and alone):
                        edge = row.high if to_end <= to_start else row.low - 1
                        self.found[i] = (row.outer, edge) if last else (edge, HIGHEST)
                    else:
                        key = (row.low, 0) if alone else (row.outer, row.prefix)
                        (single if alone else deeper).setdefault(key, (start, []))[1].append(i)
            cells = deeper
        return single


def shard(
    docs: DataFrame, writer: RunWriter, size: Column, group: Column, row: Column,
    shards: int, tolerance: float = 0.02,
) -> DataFrame:
    """`docs` with `size`, `shard` (0 to `shards` - 1) and `slot` (0, 1, ... in its shard).

    Shards hold near-equal sums of `size`. Rows of one `group` stay in one shard
    where a boundary between groups lies within `tolerance` of a shard's size of
    the ideal; larger groups are split between rows by `row`. Rows that agree in
    both stay together. NULL sizes count as zero, NULL groups and rows as values
    of their own. A shard is what one task writes to one file, so choose their
    number for the file size. Columns named like the results are replaced.
    """
    keyed = docs.withColumns({
        "_size": F.coalesce(size, F.lit(0)).cast("long"), "_group": F.xxhash64(group), "_row": F.xxhash64(row),
    })
    sizes = writer.stage("sizes", keyed.select("_size", "_group", "_row"))
    boundaries = Boundaries(sizes, shards, tolerance).search()
    pair = F.struct(F.col("_group").alias("g"), F.col("_row").alias("r"))
    number = F.lit(0)
    if boundaries:
        last_below = F.array(*[F.struct(F.lit(g).cast("long").alias("g"), F.lit(r).cast("long").alias("r")) for g, r in boundaries])
        number = F.size(F.filter(last_below, lambda edge: pair > edge))
    in_shard = Window.partitionBy("shard").orderBy("_group", "_row")
    return keyed.withColumns({"size": F.col("_size"), "shard": number.cast(T.IntegerType())}).withColumn(
        "slot", F.row_number().over(in_shard).cast("long") - 1
    ).drop("_size", "_group", "_row")
