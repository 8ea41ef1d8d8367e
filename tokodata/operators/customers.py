"""What customers buy together, whether they come back, and whether their payments add up."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tokodata.functions.status import gateway_state
from tokodata.functions.text import is_empty
from tokodata.plans import facts
from tokodata.plans.ordering import latest_per_key


def bought_together(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Every pair of products that completed orders hold together, and its lift: how
    many times more often than if products were chosen independently.

    Pairs are formed inside one order's set of products and counted before the
    shuffle, so a product on many orders is no hot key.
    """
    completed = orders.filter(F.col("status") == "completed").select(F.col("id").alias("order_id"))
    baskets = items.filter(F.col("product_id").isNotNull()).select("order_id", "product_id").join(
        completed, "order_id"
    ).groupBy("order_id").agg(F.sort_array(F.collect_set("product_id")).alias("products"))
    single = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count("*").alias("n"))
    pairs = F.flatten(F.transform("products", lambda a, i: F.transform(
        F.filter("products", lambda b: b > a), lambda b: F.struct(a.alias("product_a"), b.alias("product_b"))
    )))
    both = baskets.select(F.explode(pairs).alias("pair")).select("pair.*").groupBy("product_a", "product_b").agg(
        F.count("*").alias("orders")
    )
    a = single.select(F.col("product").alias("product_a"), F.col("n").alias("orders_a"))
    b = single.select(F.col("product").alias("product_b"), F.col("n").alias("orders_b"))
    total = baskets.agg(F.count("*").alias("_all"))
    lift = F.col("orders").cast("double") * F.col("_all") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return both.join(a, "product_a").join(b, "product_b").crossJoin(total).select(
        "product_a", "product_b", "orders", "orders_a", "orders_b", lift.alias("lift")
    )


def customer_cohorts(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Accounts by the month of their first purchase: how many buy in each later
    month, how often and for how much. Guests are left out."""
    bought = orders.filter(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
    lines = facts.sold_lines(bought, items, order_columns=("user_id",), keep_empty_orders=True)
    month = F.to_date(F.trunc(F.to_date("created_at"), "month"))
    per_order = facts.per_order(lines, ["user_id", month.alias("month")])
    active = per_order.groupBy("user_id", "month").agg(F.count("*").alias("orders"), facts.sum_or_zero("revenue").alias("revenue"))
    first = active.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    since = F.round(F.months_between("month", "cohort_month")).cast("int")
    cohorts = active.join(first, "user_id").groupBy("cohort_month", since.alias("months_since")).agg(
        F.count("*").alias("customers"), F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue")
    )
    size = first.groupBy("cohort_month").agg(F.count("*").alias("_size"))
    return cohorts.join(size, "cohort_month").select(
        "cohort_month", "months_since", "customers", "orders", "revenue", (F.col("customers") / F.col("_size")).alias("retention")
    )


def payment_reconciliation(orders: DataFrame, notifications: DataFrame) -> DataFrame:
    """The order book against the gateway's last word on each order number.

    One row per order that the gateway handles or has reported on, and one per
    reported number without an order; `finding` names the first disagreement.
    """
    last = latest_per_key(notifications.filter(~is_empty("order_id")).select(
        F.col("order_id").alias("order_number"), "seq", "transaction_status", "fraud_status", "gross_amount"
    ), "order_number")
    _, state = gateway_state(F.col("transaction_status"), F.col("fraud_status"))
    reported = last.select("order_number", state.alias("gateway_state"), F.col("gross_amount").try_cast("decimal(18,2)").alias("amount"))
    heads = orders.select("order_number", "id", "total", "payment_status", "payment_method", F.lit(True).alias("_order"))
    joined = heads.join(reported, "order_number", "full").filter(
        F.col("gateway_state").isNotNull() | (F.col("payment_method") == "midtrans")
    )
    paid = F.coalesce(F.col("gateway_state") == "paid", F.lit(False))
    recorded = F.coalesce(F.col("payment_status") == "paid", F.lit(False))
    finding = (
        F.when(F.col("_order").isNull(), "unknown_order").when(paid & ~recorded, "not_recorded")
        .when(recorded & ~paid, "not_paid")
        .when(paid & ~F.coalesce(F.col("amount") == F.col("total"), F.lit(False)), "wrong_amount").otherwise("ok")
    )
    return joined.select(
        "order_number", "id", F.coalesce("gateway_state", F.lit("none")).alias("gateway_state"),
        F.when(paid, F.col("amount")).alias("paid_amount"), "total", finding.alias("finding"),
    )


def cart_conversion(
    events: DataFrame, accounts: DataFrame, orders: DataFrame, items: DataFrame, days: int = 7,
) -> DataFrame:
    """Per product: how often customers put it into their cart, how many of these adds led
    to an order with it at most `days` × 24 hours later, and after how many hours.

    Orders of any status count, the first one after an add decides its time, and one order
    may follow several adds. Carts that belong to no account are left out.
    """
    owned = accounts.select(F.col("id").alias("user_id"))
    clicks = events.filter((F.col("action") == "add") & F.col("product_id").isNotNull() & F.col("ts").isNotNull())
    adds = clicks.dropDuplicates(["seq"]).select(
        F.col("cart_id").alias("user_id"), "product_id", F.col("ts").alias("at"), F.lit(False).alias("ordered")
    ).join(owned, "user_id", "left_semi")
    # Only orders from a customer's first add until `days` after the last can follow one.
    most = days * 86_400_000_000
    active = clicks.groupBy(F.col("cart_id").alias("user_id")).agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    heads = orders.filter(F.col("user_id").isNotNull() & F.col("created_at").isNotNull()).select(
        F.col("id").alias("order_id"), "user_id", F.col("created_at").alias("at")
    ).join(active, "user_id").filter((F.col("at") >= F.col("first")) & (F.timestamp_diff("MICROSECOND", F.col("last"), F.col("at")) <= most))
    # Repeated lines need not be removed, as they do not change which order is the first.
    lines = items.filter(F.col("product_id").isNotNull()).select("order_id", "product_id")
    bought = heads.join(lines, "order_id").select("user_id", "product_id", "at", F.lit(True).alias("ordered"))

    # An order follows adds of its own period of `days` or the one before, so no group
    # holds more than two periods of one customer and product.
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    period = F.floor(F.timestamp_diff("DAY", epoch, F.col("at")) / days)
    both = adds.withColumn("period", period).unionByName(bought.withColumn("period", F.explode(F.array(period - 1, period))))
    # From the latest to the earliest, as Spark reads a group once for frames that begin at its start.
    later = Window.partitionBy("user_id", "product_id", "period").orderBy(F.desc("at")).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    waited = F.timestamp_diff("MICROSECOND", F.col("at"), F.col("next"))
    followed = both.withColumn("next", F.min(F.when(F.col("ordered"), F.col("at"))).over(later)).filter(~F.col("ordered")).select(
        "user_id", "product_id", F.when(waited <= most, waited).alias("waited")
    )
    customers = followed.groupBy("product_id", "user_id").agg(
        F.count("*").alias("adds"), F.count("waited").alias("converted"), F.sum("waited").alias("waited")
    )
    return customers.groupBy("product_id").agg(
        F.sum("adds").alias("adds"), F.sum("converted").alias("converted_adds"), F.count("*").alias("customers"),
        F.count_if(F.col("converted") > 0).alias("buyers"), F.sum("waited").alias("_waited"),
    ).select(
        "product_id", "adds", "converted_adds", "customers", "buyers", (F.col("buyers") / F.col("customers")).alias("conversion"),
        (F.col("_waited") / F.nullif("converted_adds", F.lit(0)) / 3_600_000_000).alias("mean_hours"),
    )
