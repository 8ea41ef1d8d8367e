"""Connected components of a graph whose edges are a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokodata.sources.publish import RunWriter


def components(edges: DataFrame, writer: RunWriter, name: str = "components") -> DataFrame:
    """(`node`, `root`) for every node of `edges` (`a`, `b`): `root` is the smallest
    node of its component.

    Each pass ranks the nodes anew by a hash, moves every node to its first neighbour
    if that comes before it, and joins the edges accordingly. Only nodes before all
    their neighbours stay, at most half and in a long chain a third, so the passes grow
    with the logarithm of the graph, whatever its shape and numbering. Minima are
    combined before the shuffle, and joins on a node with many edges can be split, so
    no task holds a whole component.
    """
    rest = writer.stage(f"{name}-edges-0", edges.select("a", "b").where("a <> b").distinct())
    moves = []
    while not rest.isEmpty():
        step = len(moves) + 1

        def rank(node: str) -> Column:
            return F.xxhash64(F.lit(step), node)

        both = rest.unionByName(rest.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = both.groupBy(F.col("a").alias("node")).agg(F.min(F.struct(rank("b").alias("rank"), "b")).alias("near"))
        move = writer.stage(f"{name}-moves-{step}", near.select(
            "node", F.when(F.col("near.rank") < rank("node"), F.col("near.b")).otherwise(F.col("node")).alias("root")
        ))
        moves.append(move)
        from_a = move.select(F.col("node").alias("a"), F.col("root").alias("to_a"))
        from_b = move.select(F.col("node").alias("b"), F.col("root").alias("to_b"))
        rest = writer.stage(
            f"{name}-edges-{step}",
            rest.join(from_a, "a").join(from_b, "b").where("to_a <> to_b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(),
        )
    if not moves:
        return rest.select(F.col("a").alias("node"), F.col("a").alias("root"))
    # The moves are followed back from the last pass to the first.
    found = moves.pop()
    while moves:
        further = found.select(F.col("node").alias("root"), F.col("root").alias("end"))
        found = writer.stage(f"{name}-found-{len(moves)}", moves.pop().join(further, "root", "left").select(
            "node", F.coalesce("end", "root").alias("root")
        ))
    least = found.groupBy("root").agg(F.min("node").alias("least"))
    return writer.stage(f"{name}-roots", found.join(least, "root").select("node", F.col("least").alias("root")))
