"""Replaying demand lines against stock in order, without one task per product.

The rule: in order, a line takes its quantity from the product's stock only if
that much is left; otherwise it is skipped and stock is unchanged, and a later,
smaller line may still succeed (stock 10 with demands 4, 8, 5, 2 ends at 1).
No running sum expresses this, and a sorted fold per product would put a
popular product's whole history into one task. The replay is split in exact
phases, each made of running sums or small tables over slices of the order:

1. While the running demand of a product stays within its opening stock, every
   line applies. At the first line that does not fit, what is left is smaller than
   that line's quantity. For most products few units are left then.
2. Where many are left, say between half and all of 2^k, lines of at least 2^k never
   fit again and lines under 2^(k-1) always do, as long as that many are left. So a
   running sum of the small lines finds the first line that takes the stock below
   2^(k-1): a small one that crosses it, or the first larger one that fits. Each such
   pass at least halves what is left, so a stock of billions needs some twenty.
3. From `TABLE` units down, the effect of a slice is a table from each possible stock
   to the stock after it and the lines applied. Tables compose: they are built per
   fine slice, composed per coarse slice, and looked up per product.

Memory follows the number of lines in a slice, never stock or quantities. Slices must
be monotone in the order: a later line never has a smaller slice. What is known of a
product is joined to its slices first and to the lines by product and slice, so a
popular product's lines never meet in one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokodata.sources.publish import RunWriter

#: The most units left for which slices become tables.
TABLE = 255


def _with_earlier(lines: DataFrame, sums: dict[str, Column], known: DataFrame | None = None) -> DataFrame:
    """`lines` with sums over the product's earlier lines, and the columns that `known`
    has of the product. Lines of products that are not in `known` drop out."""
    before = (Window.unboundedPreceding, -1)
    slices = Window.partitionBy("product_id").orderBy("fine").rowsBetween(*before)
    inside = Window.partitionBy("product_id", "fine").orderBy("o1", "o2").rowsBetween(*before)
    offsets = lines.groupBy("product_id", "fine").agg(*[F.sum(x).alias(f"_{name}") for name, x in sums.items()]).select(
        "product_id", "fine", *[F.coalesce(F.sum(f"_{name}").over(slices), F.lit(0)).alias(f"_{name}") for name in sums]
    )
    if known is not None:
        offsets = offsets.join(known, "product_id")
    return lines.join(offsets, ["product_id", "fine"]).withColumns({
        name: F.col(f"_{name}") + F.coalesce(F.sum(x).over(inside), F.lit(0)) for name, x in sums.items()
    }).drop(*[f"_{name}" for name in sums])


def _later(lines: DataFrame, state: DataFrame) -> DataFrame:
    """The lines after each product's position in `state` that what is left could serve."""
    slices = lines.select("product_id", "fine").distinct().join(
        state.select("product_id", "left", "at"), "product_id"
    ).where(F.col("fine") >= F.col("at.fine"))
    behind = F.struct("o1", "o2") > F.struct("at.o1", "at.o2")
    return lines.join(slices, ["product_id", "fine"]).where(behind & (F.col("quantity") <= F.col("left"))).drop("at")


def _halve(lines: DataFrame, state: DataFrame) -> DataFrame:
    """`state` with the products of many units left moved to where half are gone, or to
    the end of their lines."""
    many = F.col("open") & (F.col("left") > TABLE)
    half = F.expr("shiftleft(1L, length(bin(left)) - 1)")
    later = _later(lines, state.where(many)).withColumn("small", F.col("quantity") < half)
    small, taken = F.col("small"), F.col("taken") + F.col("quantity")
    placed = _with_earlier(later, {"taken": F.when(small, F.col("quantity")), "passed": small.cast("bigint")})
    crosses = F.when(small, F.col("left") - taken < half).otherwise(taken <= F.col("left"))
    found = placed.groupBy("product_id").agg(
        F.min(F.when(crosses, F.struct("o1", "o2", "fine", taken.alias("taken"), (F.col("passed") + 1).alias("passed")))).alias("end"),
        F.sum(F.when(small, F.col("quantity"))).alias("all_taken"), F.count_if("small").alias("all_passed"),
    )
    moved = state.join(found, "product_id", "left").withColumns({
        "left": F.col("left") - F.coalesce("end.taken", "all_taken", F.lit(0)),
        "applied": F.col("applied") + F.coalesce("end.passed", "all_passed", F.lit(0)),
        "open": F.when(many, F.col("end").isNotNull()).otherwise(F.col("open")),
        "at": F.when(F.col("end").isNotNull(), F.struct("end.o1", "end.o2", "end.fine")).otherwise(F.col("at")),
    })
    return moved.select(*state.columns)


def _look_up(lines: DataFrame, state: DataFrame) -> DataFrame:
    """For products with few units left: what is left after all lines (`end_left`) and
    how many more were applied (`end_applied`)."""
    tail = _later(lines, state.where(F.col("open") & F.col("left").between(1, TABLE)))
    identity = "transform(sequence(0L, left), r -> named_struct('s', r, 'n', 0L))"
    step = (
        "(t, x) -> transform(t, e -> IF(e.s >= x.quantity, "
        "named_struct('s', e.s - x.quantity, 'n', e.n + 1L), e))"
    )
    fine_tables = tail.groupBy("product_id", "coarse", "fine", "left").agg(
        F.expr(
            f"aggregate(array_sort(collect_list(struct(o1, o2, quantity))), {identity}, {step})"
        ).alias("tbl")
    )
    after = "element_at(x.tbl, CAST({e}.s + 1 AS INT))"
    compose = (
        "(acc, x) -> transform(acc, e -> named_struct("
        f"'s', {after.format(e='e')}.s, 'n', e.n + {after.format(e='e')}.n))"
    )
    coarse_tables = fine_tables.groupBy("product_id", "coarse", "left").agg(
        F.expr(f"aggregate(array_sort(collect_list(struct(fine, tbl))), {identity}, {compose})").alias("tbl")
    )
    evaluate = (
        "(st, x) -> named_struct("
        f"'s', {after.format(e='st')}.s, 'n', st.n + {after.format(e='st')}.n)"
    )
    return coarse_tables.groupBy("product_id", "left").agg(F.expr(
        f"aggregate(array_sort(collect_list(struct(coarse, tbl))), named_struct('s', left, 'n', 0L), {evaluate})"
    ).alias("end")).select("product_id", F.col("end.s").alias("end_left"), F.col("end.n").alias("end_applied"))


def replay_stock(
    demands: DataFrame, stock: DataFrame, fine: Column, coarse: Column,
    stage: Callable[[str, DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Per stock row: opening_stock, closing_stock, lines_applied, lines_skipped.

    `demands` has product_id, o1, o2 (the order: o1 then o2, a total order per
    product) and quantity > 0; `stock` has product_id and opening_stock (NULL
    counts 0). `fine` and `coarse` are slice expressions over o1/o2. `stage` writes
    a table under its name and returns it read back; without it the replay writes to
    a run folder of its own.
    """
    stage = stage or RunWriter(demands.sparkSession, "stock-replay").stage
    lines = demands.select("product_id", "o1", "o2", "quantity", fine.alias("fine"), coarse.alias("coarse"))
    opening = stock.select("product_id", "opening_stock", F.coalesce("opening_stock", F.lit(0)).alias("stock"))

    running = _with_earlier(lines, {"taken": F.col("quantity")}, opening.select("product_id", "stock"))
    fits = F.col("taken") + F.col("quantity") <= F.col("stock")
    state = stage("stock-replay-0", running.groupBy("product_id").agg(
        F.count("*").alias("lines"), F.count_if(fits).alias("applied"), F.sum("quantity").alias("demand"), F.max("stock").alias("stock"),
        F.min(F.when(~fits, F.struct("o1", "o2", "fine", "taken"))).alias("miss"),
    ).select(
        "product_id", "lines", "applied", (F.col("stock") - F.coalesce("miss.taken", "demand")).alias("left"),
        F.col("miss").isNotNull().alias("open"), F.struct("miss.o1", "miss.o2", "miss.fine").alias("at"),
    ))
    passes = 0
    while not state.where(F.col("open") & (F.col("left") > TABLE)).isEmpty():
        passes += 1
        state = stage(f"stock-replay-{passes}", _halve(lines, state))

    out = opening.join(state, "product_id", "left").join(_look_up(lines, state), "product_id", "left")
    applied = F.coalesce("applied", F.lit(0)) + F.coalesce("end_applied", F.lit(0))
    return out.select(
        "product_id", "opening_stock",
        F.coalesce("end_left", "left", "stock").cast("bigint").alias("closing_stock"),
        applied.cast("bigint").alias("lines_applied"),
        (F.coalesce("lines", F.lit(0)) - applied).cast("bigint").alias("lines_skipped"),
    )
