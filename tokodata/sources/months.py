"""Order headers and lines by the month their order was created.

Jobs that change orders write whole months, and only those in which an order
changes. `replace_months` puts them in place of the stored ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokodata.sources.tables import PARTITION_COLUMN


def with_month(orders: DataFrame) -> DataFrame:
    """Order headers with their month; NULL without a creation time."""
    if PARTITION_COLUMN in orders.columns:
        return orders
    return orders.withColumn(PARTITION_COLUMN, F.trunc(F.to_date("created_at"), "month"))


def lines_with_month(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Order lines with the month of their order; NULL without a known order."""
    if PARTITION_COLUMN in items.columns:
        return items
    months = with_month(orders).select(F.col("id").alias("_order"), PARTITION_COLUMN)
    return items.join(months, items.order_id == months._order, "left").drop("_order")


def months_of(orders: DataFrame, ids: DataFrame) -> DataFrame:
    """The months of the orders named by `ids` (`id`)."""
    return with_month(orders).join(ids.select("id"), "id", "left_semi").select(PARTITION_COLUMN).distinct()


def within(table: DataFrame, months: DataFrame) -> DataFrame:
    """Rows of `months`. The months, a few for each year of trade, become constants
    of the filter, so that a stored table is only read where they lie."""
    found = [row[0] for row in months.collect()]
    inside = F.col(PARTITION_COLUMN).isin([month for month in found if month is not None])
    return table.where(inside | F.col(PARTITION_COLUMN).isNull() if None in found else inside)


def replace_months(stored: DataFrame, months: DataFrame, changed: DataFrame) -> DataFrame:
    """The stored rows with those of `months` replaced by `changed`."""
    replaced = months.select(F.col(PARTITION_COLUMN).alias("_month"))
    same = stored[PARTITION_COLUMN].eqNullSafe(replaced._month)
    return stored.join(replaced, same, "left_anti").unionByName(changed)
