"""Operational statistics for the admin and customer dashboards.

Each figure is one aggregate over its own basis: order headers (any status),
sold lines of completed orders, the catalogue or the accounts. One-row figures
are combined with cross joins of one-row frames only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokodata.functions import dates
from tokodata.functions.numbers import percent
from tokodata.plans import facts
from tokodata.plans.facts import sum_or_zero
from tokodata.plans.periods import periods_of, span


def _day():
    return F.to_date("created_at")


def order_counts(orders: DataFrame, as_of: dt.date) -> DataFrame:
    """All orders and the orders created on `as_of`, any status."""
    return orders.agg(
        F.count("*").alias("all_orders"),
        F.count_if(_day() == F.lit(as_of)).cast("bigint").alias("today_orders"),
    )


def product_stats(products: DataFrame) -> DataFrame:
    """Product count, active count and the sum of list prices."""
    return products.agg(
        F.count("*").alias("product_count"),
        F.count_if(F.col("status") == "active").cast("bigint").alias("active_count"),
        F.coalesce(F.sum("price"), F.lit(0)).cast("bigint").alias("price_sum"),
    )


def customer_growth(accounts: DataFrame, as_of: dt.date) -> DataFrame:
    """Customer accounts, and those created on or after the same day last month."""
    cutoff = dates.py_months_back(as_of, 1)
    user = F.col("role") == "user"
    return accounts.agg(
        F.count_if(user).cast("bigint").alias("customers"),
        F.count_if(user & (_day() >= F.lit(cutoff))).cast("bigint").alias("new_customers"),
    )


def _sold_per_order(orders, items, lo, hi, products=None):
    lines = facts.sold_lines(orders, items, lo, hi)
    if products is not None:
        costs = products.select(F.col("id").alias("product_id"), "unit_cost", F.lit(True).alias("known"))
        lines = lines.join(costs, "product_id", "left").select(
            "*",
            F.when(F.col("known"), F.col("price") * F.col("quantity")).alias("known_revenue"),
            F.when(
                F.col("known"), (F.col("price") - F.col("unit_cost")) * F.col("quantity")
            ).alias("known_profit"),
        )
    keys = [_day().alias("day")]
    po = lines.withColumn("revenue", F.col("price") * F.col("quantity")).groupBy(*keys, "order_id")
    aggs = [F.sum("revenue").alias("revenue")]
    if products is not None:
        aggs += [F.sum("known_revenue").alias("known_revenue"), F.sum("known_profit").alias("known_profit")]
    return po.agg(*aggs)


def sales_kpis(orders: DataFrame, items: DataFrame, as_of: dt.date, week_rule: str = "shop") -> DataFrame:
    """Orders with sold lines and their revenue, today and this week."""
    p = periods_of(as_of, week_rule)
    lo, hi = span(p["day"], p["week"])
    po = _sold_per_order(orders, items, lo, hi)
    d = F.col("day")
    return po.agg(
        F.count_if(p["day"].contains(d)).cast("bigint").alias("today_orders"),
        sum_or_zero(F.when(p["day"].contains(d), F.col("revenue"))).alias("today_revenue"),
        F.count_if(p["week"].contains(d)).cast("bigint").alias("week_orders"),
        sum_or_zero(F.when(p["week"].contains(d), F.col("revenue"))).alias("week_revenue"),
    )


def average_order_value(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Mean sold-line revenue per completed order with lines, per Monday-started week.

    Orders without revenue count among `orders` but not in the mean, which is 0 if no
    order has any.
    """
    lines = facts.sold_lines(facts.dated(orders), items)
    po = facts.per_order(lines, [dates.iso_week_start(_day()).alias("week_start")])
    return po.groupBy("week_start").agg(
        F.count("*").alias("orders"), F.coalesce(F.avg("revenue"), F.lit(0.0)).alias("average_value")
    )


def admin_dashboard(
    orders: DataFrame, items: DataFrame, products: DataFrame, accounts: DataFrame,
    as_of: dt.date, week_rule: str = "shop",
) -> DataFrame:
    """The admin dashboard's thirteen figures in one row."""
    p = periods_of(as_of, week_rule)
    lo, hi = span(p["day"], p["week"])
    po = _sold_per_order(orders, items, lo, hi, products)
    d = F.col("day")
    in_day, in_week = p["day"].contains(d), p["week"].contains(d)
    sales = po.agg(
        F.count_if(in_day).cast("bigint").alias("today_sales_orders"),
        F.coalesce(F.sum(F.when(in_day, F.col("revenue"))), F.lit(0)).cast("bigint").alias("today_revenue"),
        F.count_if(in_week).cast("bigint").alias("week_sales_orders"),
        F.coalesce(F.sum(F.when(in_week, F.col("revenue"))), F.lit(0)).cast("bigint").alias("week_revenue"),
        F.coalesce(F.avg(F.when(in_week, F.col("revenue"))), F.lit(0.0)).alias("week_average"),
        F.coalesce(F.sum(F.when(in_week, F.col("known_profit"))), F.lit(0)).cast("bigint").alias("week_profit"),
        F.coalesce(F.sum(F.when(in_week, F.col("known_revenue"))), F.lit(0)).alias("week_known_revenue"),
    )
    c = customer_growth(accounts, as_of)
    prods = product_stats(products).select("product_count", F.col("active_count").alias("active_products"))
    return (
        order_counts(orders, as_of).crossJoin(prods).crossJoin(c).crossJoin(sales)
        .select(
            "all_orders", "today_orders", "product_count", "active_products", "customers",
            "new_customers", "today_sales_orders", "today_revenue", "week_sales_orders",
            "week_revenue", "week_average", "week_profit",
            percent(F.col("week_profit"), F.col("week_known_revenue")).alias("week_margin"),
        )
    )


def monthly_order_stats(orders: DataFrame) -> DataFrame:
    """Per calendar month of the order history, empty months included: orders,
    pending orders, and sum and mean of the client-supplied totals."""
    month = F.trunc(_day(), "month")
    per = orders.filter(F.col("created_at").isNotNull()).groupBy(month.alias("month_start")).agg(
        F.count("*").alias("orders"),
        F.count_if(F.col("status") == "pending").cast("bigint").alias("pending"),
        F.sum("total").cast("bigint").alias("total_sum"),
        F.avg("total").alias("total_avg"),
    )
    bounds = orders.agg(F.min(month).alias("lo"), F.max(month).alias("hi"))
    spine = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    return spine.join(per, "month_start", "left").select(
        "month_start",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("pending", F.lit(0)).cast("bigint").alias("pending"),
        "total_sum", "total_avg",
    )


def order_book_totals(orders: DataFrame) -> DataFrame:
    """All-time count, pending, completed and summed header totals."""
    return orders.agg(
        F.count("*").alias("all_orders"),
        F.count_if(F.col("status") == "pending").cast("bigint").alias("pending"),
        F.count_if(F.col("status") == "completed").cast("bigint").alias("completed"),
        F.coalesce(F.sum("total"), F.lit(0)).cast("bigint").alias("total_sum"),
    )


STATUS_COLUMNS = ["pending", "confirmed", "processing", "completed", "cancelled"]


def _status_counts(orders: DataFrame, statuses: list[str]) -> list:
    return [F.count_if(F.col("status") == s).cast("bigint").alias(s) for s in statuses]


def customer_status_counts(
    orders: DataFrame, accounts: DataFrame, status: str | None = "all",
    start: dt.date | None = None, end: dt.date | None = None,
) -> DataFrame:
    """Per account: orders passing the filters, in total and by status.

    `start` and `end` are inclusive dates; status `all` (or None) is no filter.
    """
    until = None if end is None else end + dt.timedelta(days=1)
    o = orders.filter(
        F.col("user_id").isNotNull() & facts.ts_range("created_at", start, until) & facts.month_range(orders, start, until)
    )
    if status not in (None, "all"):
        o = o.filter(F.col("status") == status)
    per = o.groupBy("user_id").agg(F.count("*").alias("total"), *_status_counts(o, STATUS_COLUMNS))
    users = accounts.select(F.col("id").alias("user_id"))
    return users.join(per, "user_id", "left").select(
        "user_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ["total", *STATUS_COLUMNS]]
    )


def customer_account_stats(accounts: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per customer account: lifetime orders by status and completed-line spend.

    Order counts and spend are aggregated separately per user before joining,
    so lines never inflate order counts.
    """
    counted = ["completed", "processing", "pending", "cancelled"]
    per = orders.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count("*").alias("total_orders"), *_status_counts(orders, counted)
    )
    spend = (
        facts.sold_lines(orders.filter(F.col("user_id").isNotNull()), items, order_columns=("user_id",))
        .groupBy("user_id").agg(F.sum(F.col("price") * F.col("quantity")).alias("spend"))
    )
    users = accounts.filter(F.col("role") == "user").select(F.col("id").alias("user_id"))
    return users.join(per, "user_id", "left").join(spend, "user_id", "left").select(
        "user_id",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ["total_orders", *counted, "spend"]],
    )


def user_stats(accounts: DataFrame) -> DataFrame:
    """Account totals by status and role, with shares in percent."""
    a = accounts.agg(
        F.count("*").alias("total"),
        F.count_if(F.col("status") == "active").cast("bigint").alias("active"),
        F.count_if(F.col("status") == "inactive").cast("bigint").alias("inactive"),
        F.count_if(F.col("role") == "admin").cast("bigint").alias("admins"),
        F.count_if(F.col("role") == "user").cast("bigint").alias("customers"),
    )
    t = F.col("total")
    return a.select(
        "*",
        percent(F.col("customers"), t).alias("customer_pct"),
        percent(F.col("admins"), t).alias("admin_pct"),
        percent(F.col("active"), t).alias("active_pct"),
    )
