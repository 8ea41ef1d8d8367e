"""How many units of each product to order for the coming weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokodata.plans import facts

#: Days of a period, and the periods that the demand of the shop and of a product is learned from.
PERIOD, RECENT, LONG = 28, 3, 9


def restock_plan(products: DataFrame, orders: DataFrame, items: DataFrame, as_of: dt.date) -> DataFrame:
    """Per product its stock, the units ordered in the 28 days before `as_of`, those expected
    and those really ordered in the 28 days from then on, and how many to restock.

    Single products sell unevenly from one period to the next, the shop as a whole does
    not: the forecast gives each product its share of the last nine periods' units in the
    mean of the last three. Every order takes stock, whatever its status.
    """
    def before(periods: int) -> dt.date:
        return as_of - dt.timedelta(days=PERIOD * periods)

    end = as_of + dt.timedelta(days=PERIOD)
    heads = orders.filter(facts.ts_range("created_at", before(LONG), end) & facts.month_range(orders, before(LONG), end)).select(
        F.col("id").alias("order_id"), F.to_date("created_at").alias("day")
    )
    lines = items.filter((F.col("quantity") > 0) & F.col("product_id").isNotNull()).select("id", "order_id", "product_id", "quantity").join(
        heads, "order_id"
    ).dropDuplicates(["order_id", "id"])

    def units(start: dt.date, until: dt.date) -> Column:
        return facts.sum_or_zero(F.when((F.col("day") >= F.lit(start)) & (F.col("day") < F.lit(until)), F.col("quantity")))

    sold = lines.groupBy("product_id").agg(
        units(before(1), as_of).alias("sold_before"), units(as_of, end).alias("actual"),
        units(before(RECENT), as_of).alias("recent"), units(before(LONG), as_of).alias("long"),
    )
    listed = products.select(F.col("id").alias("product_id"), F.coalesce("stock", F.lit(0)).alias("stock")).join(sold, "product_id", "left").na.fill(0)
    shop = listed.agg(F.sum("recent").alias("_recent"), F.sum("long").alias("_long"))
    forecast = F.coalesce(F.col("long") / F.nullif("_long", F.lit(0)) * F.col("_recent") / RECENT, F.lit(0.0))
    return listed.crossJoin(shop).withColumn("forecast", forecast).select(
        "product_id", "stock", "sold_before", "forecast", "actual",
        F.greatest(F.ceil(F.col("forecast") - F.col("stock")), F.lit(0)).cast("bigint").alias("order_units"),
    )
