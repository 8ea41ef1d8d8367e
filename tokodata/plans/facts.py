"""The fact frames every finance figure is built on.

Three look-alike bases must stay apart:

* sold lines: distinct lines of orders whose status is exactly `completed`,
  whether or not the product still exists;
* costed lines: sold lines whose product exists, with its current unit cost;
* order headers: the client-supplied `total`, any status.

Lines are deduplicated on (order_id, line id) right after the join to the
order headers, on a partitioning by order_id that the per-order aggregate
reuses, so neither shuffles again. Measures are
aggregated per order first (no shuffle) and then per reporting key, which
replaces a COUNT(DISTINCT order) with a count of pre-aggregated orders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def ts_range(
    col: str, start: dt.date | None, end: dt.date | None
) -> Column:
    """`start <= col < end` on a timestamp, written as a range so it reaches the scan."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(col) >= F.lit(dt.datetime.combine(start, dt.time())))
    if end is not None:
        cond = cond & (F.col(col) < F.lit(dt.datetime.combine(end, dt.time())))
    return cond


PARTITION_COLUMN = "order_month"


def month_range(df: DataFrame, start: dt.date | None, end: dt.date | None) -> Column:
    """Predicate on the order-month partition column covering [start, end), when
    the frame has one; it lets the scan skip other months' files."""
    if PARTITION_COLUMN not in df.columns or (start is None and end is None):
        return F.lit(True)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(PARTITION_COLUMN) >= F.lit(start.replace(day=1)))
    if end is not None:
        last = end - dt.timedelta(days=1)
        cond = cond & (F.col(PARTITION_COLUMN) <= F.lit(last.replace(day=1)))
    return cond


def completed_orders(
    orders: DataFrame, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """Orders with status exactly `completed` created in [start, end)."""
    return orders.filter(
        (F.col("status") == "completed") & ts_range("created_at", start, end)
        & month_range(orders, start, end)
    )


def dated(orders: DataFrame) -> DataFrame:
    """Orders with a creation time; the others belong to no day or week."""
    return orders.filter(F.col("created_at").isNotNull())


def sold_lines(
    orders: DataFrame,
    items: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
    order_columns: tuple[str, ...] = (),
    keep_empty_orders: bool = False,
) -> DataFrame:
    """Distinct lines of completed orders created in [start, end).

    Columns: line_id, order_id, product_id, price, quantity, created_at and any
    extra `order_columns` of the header. Lines without a header drop out. With
    `keep_empty_orders`, an order without lines keeps one row whose line
    columns are NULL, so header counts come from the same scan.
    """
    heads = completed_orders(orders, start, end).select(
        F.col("id").alias("order_id"), "created_at", *order_columns
    )
    lines = items.filter(month_range(items, start, end)).select(
        F.col("id").alias("line_id"), "order_id", "product_id", "price", "quantity"
    )
    how = "right" if keep_empty_orders else "inner"
    # Partitioned by order_id once: deduplication and every per-order aggregate
    # reuse it. After a merge join (large inputs) Spark drops this repartition
    # as already satisfied; after a broadcast join it is the only shuffle.
    joined = lines.join(heads, "order_id", how).repartition("order_id")
    return joined.dropDuplicates(["order_id", "line_id"])


def costed_lines(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
    order_columns: tuple[str, ...] = (),
) -> DataFrame:
    """Sold lines whose product exists, with the product's current unit_cost."""
    costs = products.select(F.col("id").alias("product_id"), "unit_cost")
    return sold_lines(orders, items, start, end, order_columns).join(costs, "product_id")


def line_measures(lines: DataFrame) -> DataFrame:
    """Adds revenue, cost and gross_profit per line; any NULL operand gives NULL."""
    out = lines.withColumn("revenue", F.col("price") * F.col("quantity"))
    if "unit_cost" in lines.columns:
        out = out.withColumn("cost", F.col("unit_cost") * F.col("quantity")).withColumn(
            "gross_profit", (F.col("price") - F.col("unit_cost")) * F.col("quantity")
        )
    return out


def per_order(lines: DataFrame, keys: list[Column | str]) -> DataFrame:
    """Sums per order and reporting key; keys must be functions of the order.

    Runs without a shuffle on lines partitioned by order_id.
    """
    lines = line_measures(lines)
    sums = [F.sum("revenue").alias("revenue")]
    if "cost" in lines.columns:
        sums += [F.sum("cost").alias("cost"), F.sum("gross_profit").alias("gross_profit")]
    sums += [F.count("line_id").alias("line_count"), F.sum("quantity").alias("units")]
    return lines.groupBy(*keys, "order_id").agg(*sums)


def sum_or_zero(c: Column) -> Column:
    """Sum as BIGINT, 0 when there is nothing (or only NULL) to add."""
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def measures(orders_frame: DataFrame) -> list[Column]:
    """order_count, revenue, cost, gross_profit over a per-order frame, 0 when empty."""
    out = [
        F.count("*").alias("order_count"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("bigint").alias("revenue"),
    ]
    if "cost" in orders_frame.columns:
        out += [
            F.coalesce(F.sum("cost"), F.lit(0)).cast("bigint").alias("cost"),
            F.coalesce(F.sum("gross_profit"), F.lit(0)).cast("bigint").alias("gross_profit"),
        ]
    return out


def summarize(orders_frame: DataFrame, keys: list[Column | str]) -> DataFrame:
    """Measures per key over a per-order frame; with no keys, exactly one row."""
    return orders_frame.groupBy(*keys).agg(*measures(orders_frame))
