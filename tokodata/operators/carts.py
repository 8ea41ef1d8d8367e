"""Shopping carts rebuilt from the storefront's click stream.

Per (cart, product) line, only events after the cart's last reset and the
line's last removal matter; from there the line starts absent. An `add` puts it
at 1 or adds 1 (active products only); a `change` adds its delta to a present
line and removes it at 0 or below, and does nothing to an absent line.

A very active cart makes a very long event list, so lines are not folded as one
sorted group. Whatever a run of events does to a line is a function of the quantity
before it with one breakpoint: from `start` on the quantity changes by `change`, and
below it, where the line is absent or falls to nothing on the way, it ends at `else`
whatever it was. Such functions compose to one of the same form. They are composed per
(cart, product, block of arrival numbers), then per coarse block, then per line, so no
group holds more than one block and a quantity of any size takes three numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Arrival numbers (seq) per fine slice of a line's events, and fine slices per coarse slice.
SEQ_SLICE = 4096
SLICES_PER_BLOCK = 1024


def _function(start: Column, otherwise: Column, change: Column) -> Column:
    return F.struct(start.cast("bigint").alias("start"), otherwise.cast("bigint").alias("else"), change.cast("bigint").alias("change"))


def _effect(action: Column, delta: Column) -> Column:
    """What one event does to the quantity of a line, 0 if it is absent."""
    zero = F.lit(0)
    return (
        F.when(action == "add", _function(zero, zero, delta))
        .when(delta.isNull(), _function(zero, zero, zero))
        # An absent line stays absent, and so does one that falls to 0 or below.
        .otherwise(_function(F.greatest(F.lit(1), 1 - delta), zero, delta))
    )


def _then(first: Column, second: Column) -> Column:
    """The function that applies `first` and then `second`."""
    reaches = second["start"] - first["change"]
    low = F.when((reaches > first["start"]) | (first["else"] < second["start"]), second["else"]).otherwise(first["else"] + second["change"])
    return _function(F.greatest(first["start"], reaches), low, first["change"] + second["change"])


def _composed(functions: DataFrame, order: str, *slices: str) -> DataFrame:
    """The functions `f` of each line, by slice, composed in their order."""
    ordered = F.array_sort(F.collect_list(F.struct(order, "f")))
    zero = F.lit(0)
    return functions.groupBy("cart_id", "product_id", *slices).agg(
        F.aggregate(ordered, _function(zero, zero, zero), lambda done, x: _then(done, x["f"])).alias("f")
    )


def cart_lines(
    events: DataFrame, products: DataFrame, seq_slice: int = SEQ_SLICE,
    slices_per_block: int = SLICES_PER_BLOCK,
) -> DataFrame:
    """One row per (cart_id, product_id) line present after the last event."""
    ev = events.dropDuplicates(["seq"]).withColumn("block", F.floor(F.col("seq") / seq_slice))
    resets = ev.filter(F.col("action") == "reset").groupBy("cart_id").agg(F.max("seq").alias("reset_seq"))
    removes = ev.filter(F.col("action") == "remove").groupBy("cart_id", "product_id").agg(
        F.max("seq").alias("remove_seq")
    )
    active = products.filter(F.col("status") == "active").select(F.col("id").alias("product_id"))
    clicks = ev.filter(F.col("action").isin("add", "change") & F.col("product_id").isNotNull()).select(
        "cart_id", "product_id", "block", "seq", "action",
        F.when(F.col("action") == "add", F.lit(1)).otherwise(F.col("delta")).cast("bigint").alias("d"),
    ).join(active, "product_id", "left_semi")
    # Where a line starts is looked up once a block, so a busy line's events only
    # ever meet in their blocks.
    since = F.greatest("reset_seq", "remove_seq")
    blocks = clicks.groupBy("cart_id", "product_id", "block").agg(F.max("seq").alias("last")).join(
        resets, "cart_id", "left"
    ).join(removes, ["cart_id", "product_id"], "left").filter(since.isNull() | (F.col("last") > since)).select(
        "cart_id", "product_id", "block", since.alias("since")
    )
    steps = clicks.join(blocks, ["cart_id", "product_id", "block"]).filter("since IS NULL OR seq > since")
    blocks = _composed(steps.select("*", _effect(F.col("action"), F.col("d")).alias("f")), "seq", "block")
    coarse = _composed(blocks.withColumn("coarse", F.floor(F.col("block") / slices_per_block)), "block", "coarse")
    quantity = F.when(F.col("f.start") > 0, F.col("f.else")).otherwise(F.col("f.change"))
    lines = _composed(coarse, "coarse").select("cart_id", "product_id", quantity.alias("quantity"))
    return lines.filter(F.col("quantity") >= 1)


def cart_totals(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per cart: units, total at current prices and the checkout item list."""
    p = products.select(F.col("id").alias("product_id"), "name", "price")
    j = lines.join(p, "product_id", "left")
    return j.groupBy("cart_id").agg(
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum(F.col("quantity") * F.coalesce("price", F.lit(0))).cast("bigint").alias("total"),
        F.array_sort(F.collect_list(F.struct("product_id", "name", "price", "quantity"))).alias("items"),
    )
