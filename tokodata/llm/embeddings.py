"""Near-duplicate vectors by collision counting on one-dimensional projections.

Vectors are projected on many random lines. On each line, sorted, a vector
collides with those in a window around itself; close vectors collide on most
lines. How many collisions a pair needs follows from the wanted recall, and pairs
that have them are verified by their exact cosine.

Windows on single lines hold a fixed share of all vectors, so large labels are first
dealt to cells: the signs on a few lines name a vector's cell, and several such tables
give close vectors as many chances to share one. The number of signs is the one that
costs least for the label's size, so cells stay small however many vectors there are.
Crowded cells are cut into blocks of bounded size, each pair of which is a task's work.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from tokodata.llm.components import components
from tokodata.sources.publish import RunWriter

#: Lines for counting, and half their window in standard deviations of close pairs.
LINES, WINDOW = 16, 3.0
#: What it costs to bring a vector to a cell and to open a cell, in comparisons of two vectors.
MOVE_COST, CELL_COST = 1000, 100_000
#: Vectors of a cell in one block.
BLOCK = 4096
SEED = 20240229


@lru_cache(maxsize=16)
def lines(size: int, *use: int) -> np.ndarray:
    """Random directions in columns, as many as the last number of `use`."""
    return np.random.default_rng([SEED, size, *use]).standard_normal((size, use[-1]))


def needed_collisions(recall: float) -> int:
    """The most collisions that a close pair has with at least this probability."""
    hit = math.erf(WINDOW / math.sqrt(2))
    missed, count = 0.0, 0
    while True:
        missed += math.comb(LINES, count) * hit**count * (1 - hit) ** (LINES - count)
        if missed > 1 - recall:
            return count
        count += 1


def needed_tables(signs: int, threshold: float, recall: float) -> int:
    """Tables of cells after which a close pair has shared one with this probability."""
    share = (1 - math.acos(threshold) / math.pi) ** signs
    return 1 if share == 1 else math.ceil(math.log(1 - recall) / math.log(1 - share))


def _cheapest(vectors: Column, threshold: float, recall: float) -> Column:
    """(`signs`, `tables`) that compare so many vectors at the least cost."""
    vectors, choices = vectors.cast("double"), []
    for signs in range(31):
        tables = needed_tables(signs, threshold, recall)
        crowd = vectors / 2**signs
        cost = tables * (vectors * (crowd + MOVE_COST) + CELL_COST * F.least(vectors, F.lit(2.0**signs)))
        choices.append(F.struct(cost.alias("cost"), F.lit(signs).alias("signs"), F.lit(tables).alias("tables")))
    return F.least(*choices)


def _units(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length, in rows, at length 1 in double precision."""
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


@F.pandas_udf(ArrayType(IntegerType()))
def _cells(vectors: pd.Series, signs: pd.Series, tables: pd.Series) -> pd.Series:
    """The cell of each vector in each table."""
    found = pd.Series([None] * len(vectors), dtype=object)
    for (size, s, t), same in vectors.groupby([vectors.map(len), signs, tables]):
        above = _units(same) @ lines(size, s, s * t) > 0
        found[same.index] = list(above.reshape(len(same), t, s) @ (1 << np.arange(s)))
    return found


def _compare(threshold: float, needed: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Links between two blocks of a cell, or inside one: how many each vector has,
    and enough of them as edges to connect what they connect."""
    reach = WINDOW * math.sqrt(2 - 2 * threshold)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        units, cells = _units(rows["vector"]), np.stack(rows["cells"].to_numpy())
        node, copies, own = (rows[c].to_numpy() for c in ("node", "copies", "own"))
        table, a, b = (rows[c].iat[0] for c in ("table", "a", "b"))
        seek, have = np.flatnonzero(own == a), np.flatnonzero(own == b)
        along = []
        for at in (units @ lines(units.shape[1], LINES)).T:
            order = have[np.argsort(at[have])]
            along.append((order, *(np.searchsorted(at[order], at[seek] + r) for r in (-reach, reach))))
        linked, root = np.zeros(len(rows), dtype=np.int64), np.arange(len(rows))
        for n, i in enumerate(seek):
            collisions = np.bincount(np.concatenate([order[low[n] : high[n]] for order, low, high in along]))
            near = np.flatnonzero(collisions >= needed)
            near = near[near > i] if a == b else near
            near = near[units[near] @ units[i] >= threshold]
            # Pairs that share cells of several tables count in the first.
            near = near[(cells[near] == cells[i]).argmax(axis=1) == table]
            if len(near):
                linked[i] += copies[near].sum()
                linked[near] += copies[i]
                joined = root[np.append(near, i)]
                if (joined != joined[0]).any():
                    to = np.arange(len(rows))
                    to[joined] = joined.min()
                    root = to[root]
        has, edges = np.flatnonzero(linked), np.flatnonzero(root != np.arange(len(rows)))
        return pd.DataFrame({
            "node": np.concatenate((node[has], node[edges])),
            "links": np.concatenate((linked[has], np.zeros(len(edges), dtype=np.int64))),
            "other": np.concatenate((node[has], node[root[edges]])),
        })

    return compare


def near_vectors(
    vectors: DataFrame, writer: RunWriter, vec_id: str = "vec_id", vector: str = "embedding",
    label: str = "label", threshold: float = 0.98, recall: float = 1 - 1e-6,
) -> DataFrame:
    """`vectors` with `n_links`, `component_id` and `kept`.

    Vectors of one label (NULL links with nothing) and one length link when their
    cosine reaches `threshold`. `n_links` counts the other vectors linked directly,
    `component_id` is the smallest id that links reach, itself included, and `kept`
    says whether a vector has that id. A vector that is NULL, empty or zero or has
    NULL or non-finite numbers stands alone. Equal vectors are compared once.
    """
    rows = vectors.drop("n_links", "component_id", "kept").withColumn(
        "_class", F.when(F.col(label).isNotNull() & F.exists(vector, lambda x: x != 0)
                         & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))),
                         F.struct(F.col(label).alias("label"), F.col(vector).alias("vector")))
    )
    classes = writer.stage("classes", rows.where("_class IS NOT NULL").groupBy("_class").agg(
        F.count("*").alias("copies"), F.min(vec_id).alias("first")
    ).select("_class.label", "_class.vector", "copies", "first", F.monotonically_increasing_id().alias("node")))

    # Half of the links that may be missed can fall to the cells, half to the counting.
    each = (1 + recall) / 2
    sizes = classes.groupBy("label", F.size("vector").alias("size")).agg(_cheapest(F.count("*"), threshold, each).alias("cut"))
    dealt = writer.stage("dealt", classes.withColumn("size", F.size("vector")).join(
        writer.stage("sizes", sizes), ["label", "size"]
    ).withColumn("cells", _cells("vector", "cut.signs", "cut.tables")).drop("cut"))
    cell = ["label", "size", "table", "cell"]
    places = dealt.select("node", "label", "size", F.posexplode("cells").alias("table", "cell"))
    # Staged, so that Spark can split crowded cells in the join.
    crowds = writer.stage("crowds", places.groupBy(*cell).agg(F.count("*").alias("n")).where("n > 1").select(
        *cell, F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")
    ))
    # Every vector meets its own block and each other block of its cell.
    pairs = places.join(crowds, cell).select(
        "node", *cell, F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("own"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"),
    ).withColumns({"a": F.least("own", "other"), "b": F.greatest("own", "other")}).drop("other")
    found = writer.stage("found", pairs.join(dealt.select("node", "vector", "copies", "cells"), "node").groupBy(
        *cell, "a", "b"
    ).applyInPandas(_compare(threshold, needed_collisions(each)), "node long, links long, other long"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = components(found.select(F.col("node").alias("a"), F.col("other").alias("b")), writer)
    placed = classes.join(links, "node", "left").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    known = placed.join(least, "root").select(
        F.struct("label", "vector").alias("_class"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id",
    )
    return rows.join(known, "_class", "left").drop("_class").withColumns({
        "n_links": F.coalesce("n_links", F.lit(0)).cast("long"), "component_id": F.coalesce("component_id", vec_id),
    }).withColumn("kept", F.col(vec_id).eqNullSafe(F.col("component_id")))
