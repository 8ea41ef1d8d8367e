"""Mixing sources to target weights by a hierarchical token budget.

The budget runs down a tree, such as domain, language, source. At each node the
children get shares by weight; a child that has too little leaves the rest to its
siblings, and only what a whole branch cannot use goes to the branches beside it.
Each leaf then gives whole epochs and the first tokens of one more, in an order
that the seed and the epoch decide.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tokodata.sources.publish import RunWriter

#: Digits of the order that stay inside one slice: a leaf's order has 4096 slices.
SLICE = 51


def _weights(nodes: DataFrame, path: list[str], shares: Mapping[tuple, float]) -> DataFrame:
    """Named nodes have their share; the others divide the rest by their tokens."""
    named = F.lit(None).cast("double")
    for node, share in shares.items():
        if len(node) == len(path):
            here = F.lit(True)
            for column, value in zip(path, node):
                here = here & F.col(column).eqNullSafe(F.lit(value))
            named = F.when(here, F.lit(float(share))).otherwise(named)
    siblings = Window.partitionBy(*path[:-1]) if path[:-1] else Window.partitionBy(F.lit(0))
    nodes = nodes.withColumn("_named", named)
    rest = F.greatest(1 - F.coalesce(F.sum("_named").over(siblings), F.lit(0.0)), F.lit(0.0))
    unnamed = F.sum(F.when(F.col("_named").isNull(), F.col("tokens"))).over(siblings)
    return nodes.withColumn("weight", F.coalesce("_named", rest * F.col("tokens") / F.nullif(unnamed, F.lit(0)), F.lit(0.0)))


def _share_out(nodes: DataFrame, path: list[str]) -> DataFrame:
    """Each node's part of `budget`, its parent's: by weight, but at most `most`.

    Nodes that fill up first come first in order of most / weight; node by node it
    is known whether all before it are full."""
    parent = path[:-1] or [F.lit(0)]
    ratio = F.coalesce(F.col("most") / F.nullif("weight", F.lit(0.0)), F.lit(float("inf")))
    before = Window.partitionBy(*parent).orderBy("_ratio", *path).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*parent)
    placed = nodes.withColumn("_ratio", ratio).withColumns({
        "_most_before": F.coalesce(F.sum("most").over(before), F.lit(0.0)),
        "_weight_left": F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)),
    }).withColumn(
        "_full", (F.col("weight") > 0) & (F.col("_most_before") + F.col("_ratio") * F.col("_weight_left") <= F.col("budget"))
    )
    left = F.col("budget") - F.coalesce(F.sum(F.when(F.col("_full"), F.col("most"))).over(whole), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("_full"), F.col("weight"))).over(whole)
    part = F.when(F.col("_full"), F.col("most")).otherwise(
        F.coalesce(left * F.col("weight") / F.nullif(open_weight, F.lit(0.0)), F.lit(0.0))
    )
    return placed.withColumn("part", F.least(part, "most")).select(*path, "part")


def _balanced(leaves: DataFrame, path: list[str], shares: Mapping[tuple, float], epochs: int) -> DataFrame:
    """One row with the tokens of the largest useful mix that meets every share (`part`):
    one that holds everything at least once, or else as much as `epochs` allow."""
    weighed = leaves.withColumn("_of_all", F.lit(1.0))
    for depth in range(1, len(path) + 1):
        upto = path[:depth]
        nodes = _weights(leaves.groupBy(*upto).agg(F.sum("tokens").alias("tokens")), upto, shares)
        nodes = nodes.select(*[F.col(c).alias(f"at{c}") for c in upto], "weight")
        same = F.lit(True)
        for c in upto:
            same = same & weighed[c].eqNullSafe(nodes[f"at{c}"])
        weighed = weighed.join(nodes, same).withColumn("_of_all", F.col("_of_all") * F.col("weight")).select(*weighed.columns)
    whole = F.when((F.col("tokens") > 0) & (F.col("_of_all") > 0), F.col("tokens") / F.col("_of_all"))
    return weighed.agg(F.coalesce(F.least(F.max(whole), epochs * F.min(whole)), F.lit(0.0)).alias("part"))


def mix(
    docs: DataFrame, writer: RunWriter, levels: Mapping[str, Column], shares: Mapping[tuple, float],
    tokens: Column, row: Sequence[str], budget: float | None = 1.0, epochs: int = 1, seed: int = 0,
) -> DataFrame:
    """`docs` in the mix, with `epoch` (1, 2, ...); a document in several epochs is
    there several times.

    `levels` names the tree's levels from the top and how a document's node is
    found; NULL is a node like any other. `shares` maps nodes, as tuples from the
    top, to their part of their parent; nodes without one divide what is left by
    their tokens. `budget` is the size of the mix relative to the tokens there
    are, `epochs` how often a document may appear. Without a budget every share is met,
    and documents are left out only if scarce branches would need more epochs. `row` names the columns that
    decide a document's place in the order; equal ones stay or go together.
    """
    path = [f"_{name}" for name in levels]
    keyed = docs.withColumns({f"_{name}": column for name, column in levels.items()}).withColumns(
        {"_tokens": F.coalesce(tokens, F.lit(0)).cast("long"), "_row": F.xxhash64(*row)}
    )
    sizes = writer.stage("sizes", keyed.select(*path, "_tokens", "_row"))
    leaves = writer.stage("leaves", sizes.groupBy(*path).agg(F.sum("_tokens").alias("tokens")))
    if budget is None:
        parts = _balanced(leaves, path, shares, epochs)
    else:
        parts = leaves.agg((F.coalesce(F.sum("tokens"), F.lit(0)) * budget).alias("part"))
    for depth in range(1, len(path) + 1):
        upto = path[:depth]
        nodes = leaves.groupBy(*upto).agg(F.sum("tokens").alias("tokens")).withColumn("most", F.col("tokens") * float(epochs))
        above = parts.select(*[F.col(c).alias(f"up{c}") for c in upto[:-1]], F.col("part").alias("budget"))
        same = F.lit(True)
        for c in upto[:-1]:
            same = same & nodes[c].eqNullSafe(above[f"up{c}"])
        nodes = nodes.join(above, same) if upto[:-1] else nodes.crossJoin(above)
        parts = writer.stage(f"parts-{depth}", _share_out(_weights(nodes, upto, shares), upto))

    def with_leaf(rows: DataFrame, table: DataFrame) -> DataFrame:
        there = table.select(*[F.col(c).alias(f"at{c}") for c in path], *[c for c in table.columns if c not in path])
        same = F.lit(True)
        for c in path:
            same = same & rows[c].eqNullSafe(there[f"at{c}"])
        return rows.join(there, same).drop(*[f"at{c}" for c in path])

    # Whole epochs, and the tokens to take from the next one.
    whole = F.when(F.col("tokens") > 0, F.floor(F.col("part") / F.col("tokens") + 1e-9)).otherwise(F.lit(epochs)).cast("int")
    plan = writer.stage("plan", with_leaf(leaves, parts).withColumn("whole", whole).withColumn(
        "rest", F.col("part") - F.col("whole") * F.col("tokens")
    ).select(*path, "whole", "rest"))

    def place(epoch: str) -> Column:
        """A row's place in the order of its leaf's next epoch, from 0 to 2^63 - 1."""
        return F.shiftrightunsigned(F.xxhash64("_row", F.lit(seed), F.col(epoch)), 1)

    ordered = with_leaf(sizes, plan).withColumn("_place", place("whole")).withColumn("_slice", F.shiftright("_place", SLICE))
    # The prefix ends in one slice of each leaf's order; only that slice is sorted.
    slices = ordered.groupBy(*path, "_slice", "rest").agg(F.sum("_tokens").alias("inside"))
    up_to = F.sum("inside").over(Window.partitionBy(*path).orderBy("_slice"))
    ends = writer.stage("ends", slices.withColumn("before", up_to - F.col("inside")).where(
        (F.col("before") <= F.col("rest")) & (F.col("before") + F.col("inside") > F.col("rest"))
    ).select(*path, F.col("_slice").alias("end"), (F.col("rest") - F.col("before")).alias("take")))
    last = with_leaf(ordered.drop("rest"), ends).where("_slice = end").groupBy(*path, "end", "take", "_place").agg(
        F.sum("_tokens").alias("here")
    )
    running = F.sum("here").over(Window.partitionBy(*path, "end").orderBy("_place"))
    limits = last.withColumn("_running", running).groupBy(*path, "end").agg(
        F.max(F.when(F.col("_running") <= F.col("take"), F.col("_place"))).alias("found")
    ).select(*path, F.coalesce("found", F.shiftleft("end", SLICE) - 1).alias("limit"))
    limits = writer.stage("limits", limits)
    same = F.lit(True)
    for c in path:
        same = same & plan[c].eqNullSafe(limits[c])
    chosen = writer.stage("chosen", plan.join(limits, same, "left").select(
        *[plan[c] for c in path], F.col("whole").alias("_whole"),
        F.when(F.col("rest") > 0, F.coalesce("limit", F.lit(2**63 - 1))).otherwise(-1).alias("_limit"),
    ))
    times = F.col("_whole") + (place("_whole") <= F.col("_limit")).cast("int")
    return with_leaf(keyed.drop("epoch"), chosen).withColumn("_times", times).where("_times > 0").withColumn(
        "epoch", F.explode(F.sequence(F.lit(1), F.col("_times")))
    ).drop(*path, "_tokens", "_row", "_whole", "_limit", "_times")
