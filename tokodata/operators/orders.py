"""Order documents, lines, histories, invoices, lookups and listings.

Lines are attached to their orders with one join on order_id followed by a
per-order aggregate; deduplication of repeated line rows and the aggregate both
reuse the join's partitioning. Arrays of lines are sorted by line id so the
documents are deterministic.
"""

from __future__ import annotations

import datetime as dt
import functools
import operator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tokodata.functions.text import contains_any, empty_to_null, padded_code
from tokodata.plans import facts
from tokodata.plans.ordering import with_position

#: As many keys as a lookup may have to become constants of the scan's filter.
FEW_KEYS = 50

LINE_ARRAY = "array<struct<id:bigint,product_id:bigint,name:string,price:bigint,quantity:bigint>>"
INVOICE_LINE_ARRAY = "array<struct<id:bigint,name:string,price:bigint,quantity:bigint>>"


def order_lines(items: DataFrame, products: DataFrame) -> DataFrame:
    """Every line with display name, current image, subtotal and position.

    The display name is the sale-time name unless it is NULL or empty, then the
    product's current name. Positions count from 1 by creation time, then id.
    """
    prods = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"), "image")
    pos = Window.partitionBy("order_id").orderBy(F.asc_nulls_last("created_at"), "id")
    # One shuffle by order_id serves both the deduplication and the window.
    lines = items.repartition("order_id").dropDuplicates(["order_id", "id"])
    return (
        lines.join(prods, "product_id", "left")
        .select(
            F.col("id").alias("line_id"), "order_id",
            F.row_number().over(pos).alias("line_no"),
            "product_id",
            F.coalesce(empty_to_null("name"), F.col("product_name")).alias("display_name"),
            "image", "price", "quantity",
            (F.col("price") * F.col("quantity")).alias("subtotal"),
        )
    )


def _lines_per_order(heads: DataFrame, items: DataFrame, aggs: dict, empty: dict) -> DataFrame:
    """Per header row: aggregates over its distinct lines.

    Lines are shuffled once by order_id, which serves both the deduplication and
    the per-order aggregate; the one-row-per-order result then joins the
    headers. Orders without lines take the `empty` value of each aggregate.
    """
    lines = items.select(
        F.col("id").alias("line_id"), F.col("order_id").alias("oid"),
        F.col("product_id").alias("l_product_id"), F.col("name").alias("l_name"),
        F.col("price").alias("l_price"), F.col("quantity").alias("l_quantity"),
    ).repartition("oid").dropDuplicates(["oid", "line_id"])
    per = lines.groupBy("oid").agg(*[c.alias(n) for n, c in aggs.items()])
    joined = heads.join(per, heads.id == per.oid, "left").drop("oid")
    return joined.select(
        *heads.columns,
        *[(F.coalesce(F.col(n), empty[n]) if n in empty else F.col(n)).alias(n) for n in aggs],
    )


def orders_with_items(orders: DataFrame, items: DataFrame, accounts: DataFrame) -> DataFrame:
    """One document per order: account email, ORD code and its lines by id."""
    line = F.struct(
        F.col("line_id").alias("id"), F.col("l_product_id").alias("product_id"),
        F.col("l_name").alias("name"), F.col("l_price").alias("price"),
        F.col("l_quantity").alias("quantity"),
    )
    heads = orders.select("id", "order_number", "user_id", "customer_name", "status", "total", "created_at")
    emails = accounts.select(F.col("id").alias("user_id"), "email")
    # Guest orders skip the account join: NULL keys would all hash to one partition.
    owned = heads.filter(F.col("user_id").isNotNull()).join(emails, "user_id", "left")
    guests = heads.filter(F.col("user_id").isNull()).withColumn("email", F.lit(None).cast("string"))
    docs = _lines_per_order(
        owned.unionByName(guests), items,
        {"items": F.array_sort(F.collect_list(line))},
        {"items": F.array().cast(LINE_ARRAY)},
    )
    return docs.select(
        "id", padded_code("ORD-", "id").alias("code"), "order_number", "user_id", "email",
        "customer_name", "status", "total", "created_at", "items",
    )


def order_history(
    orders: DataFrame, items: DataFrame, status: str | None = "all",
    start: dt.date | None = None, end: dt.date | None = None,
) -> DataFrame:
    """Customers' orders passing the status and inclusive date filters, with
    item_count (0 if none) and total_items (NULL if none)."""
    until = None if end is None else end + dt.timedelta(days=1)
    o = orders.filter(
        F.col("user_id").isNotNull() & facts.ts_range("created_at", start, until) & facts.month_range(orders, start, until)
    )
    if status not in (None, "all"):
        o = o.filter(F.col("status") == status)
    heads = o.select("id", "user_id", "order_number", "status", "total", "created_at")
    items = items.filter(facts.month_range(items, start, until))
    if status not in (None, "all") or start is not None or end is not None:
        # Only lines of the chosen orders are deduplicated and added up.
        items = items.join(heads.select(F.col("id").alias("order_id")), "order_id", "left_semi")
    return _lines_per_order(
        heads, items,
        {"item_count": F.count("line_id"), "total_items": F.sum("l_quantity")},
        {"item_count": F.lit(0).cast("bigint")},
    )


def invoices(orders: DataFrame, items: DataFrame, accounts: DataFrame) -> DataFrame:
    """Invoices of account-owned orders with lines and a line subtotal.

    NULL price or quantity counts as 0 in the subtotal, which may differ from the
    order's stored total.
    """
    accts = accounts.select(F.col("id").alias("user_id"), F.col("name").alias("account_name"),
                        F.col("email").alias("account_email"))
    heads = orders.select("id", "order_number", "created_at", "total", "user_id").join(accts, "user_id")
    line = F.struct(
        F.col("line_id").alias("id"), F.col("l_name").alias("name"),
        F.col("l_price").alias("price"), F.col("l_quantity").alias("quantity"),
    )
    docs = _lines_per_order(
        heads.drop("user_id"), items,
        {
            "sorted": F.array_sort(F.collect_list(line)),
            "subtotal": F.sum(F.coalesce("l_price", F.lit(0)) * F.coalesce("l_quantity", F.lit(0))).cast("bigint"),
        },
        {"sorted": F.array().cast(INVOICE_LINE_ARRAY), "subtotal": F.lit(0).cast("bigint")},
    )
    return docs.select(
        "id", "order_number", "created_at", "account_name", "account_email",
        F.transform("sorted", lambda x: F.struct(x["name"].alias("name"), x["price"].alias("price"),
                                                 x["quantity"].alias("quantity"))).alias("lines"),
        "subtotal", "total",
    )


def payment_readiness(orders: DataFrame) -> DataFrame:
    """cod for cash on delivery, missing_token for a gateway order without a
    payment token, otherwise ready."""
    token_missing = F.col("payment_token").isNull() | (F.col("payment_token") == "")
    return orders.select(
        "id", "payment_method", "payment_status",
        F.when(F.col("payment_method") == "COD", "cod")
        .when(token_missing, "missing_token").otherwise("ready").alias("readiness"),
    )


def recent_orders(orders: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The k newest orders not cancelled (NULL status excluded), with line count."""
    cand = orders.filter(F.col("status").isNotNull() & (F.col("status") != "cancelled"))
    top = cand.orderBy(F.desc_nulls_last("created_at"), "id").limit(k).select(
        "id", "order_number", "customer_name", "total", "status", "created_at"
    )
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc_nulls_last("created_at"), "id"))
    )
    counts = (
        items.select(F.col("order_id").alias("id"), F.col("id").alias("line_id"))
        .join(F.broadcast(top.select("id")), "id")
        .groupBy("id").agg(F.count_distinct("line_id").alias("line_count"))
    )
    return ranked.join(counts, "id", "left").select(
        F.col("rank").cast("int"), "id", "order_number", "customer_name", "total", "status",
        F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
        F.date_format("created_at", "d MMM yyyy").alias("date_label"),
        F.date_format("created_at", "HH:mm").alias("time_label"),
    )


def page_orders(
    orders: DataFrame, page: int = 1, limit: int = 20, status: str | None = None
) -> DataFrame:
    """One page of orders, newest first; total_count ignores the status filter."""
    f = orders if status is None else orders.filter(F.col("status") == status)
    skip = (page - 1) * limit
    cols = ["id", "order_number", "customer_name", "total", "status", "created_at"]
    ranked = with_position(f.select(*cols), first=skip + 1, last=skip + limit)
    total = orders.agg(F.count("*").alias("total_count"))
    return ranked.crossJoin(total).select(F.col("position").cast("bigint"), *cols, "total_count")


def narrowed(orders: DataFrame, keys: DataFrame) -> DataFrame:
    """`orders` that `keys` (`id`, `order_number`, either NULL) could name.

    Up to `FEW_KEYS` keys become constants of the scan's filter, so that column
    statistics and Bloom filters of stored orders skip what cannot hold them. More keys
    leave the orders as they are.
    """
    few = keys.limit(FEW_KEYS + 1).collect()
    if len(few) > FEW_KEYS:
        return orders
    named = [F.col(c) == key[c] for key in few for c in ("id", "order_number") if key[c] is not None]
    return orders.filter(functools.reduce(operator.or_, named, F.lit(False)))


def orders_by_key(orders: DataFrame, keys: DataFrame, owned: bool = False) -> DataFrame:
    """Orders for keys that are an order id (digits only) or an order number.

    Two equi-joins, one per key kind, instead of one join on an OR condition.
    With `owned`, keys carry the requesting `user_id` and only that user's own
    orders match (a customer looking up an order).
    """
    if owned:
        k = keys.select(F.col("key").cast("string").alias("key"), F.col("user_id").alias("requester"))
        k = k.filter(F.col("key").isNotNull() & F.col("requester").isNotNull()).distinct()
        numeric = F.col("key").rlike(r"^[0-9]+\z")
        heads = orders.select("id", "order_number", "user_id", "status", "total")
        cols = ["key", "requester", "id", "order_number", "user_id", "status", "total"]
        by_id = k.filter(numeric).select("*", F.col("key").try_cast("bigint").alias("id")).join(heads, "id")
        by_number = k.filter(~numeric).select("*", F.col("key").alias("order_number")).join(heads, "order_number")
        both = by_id.select(*cols).unionByName(by_number.select(*cols))
        return both.filter(F.col("user_id") == F.col("requester")).drop("requester")
    k = keys.select(F.col("key").cast("string").alias("key")).filter(F.col("key").isNotNull()).distinct()
    numeric = F.col("key").rlike(r"^[0-9]+\z")
    orders = narrowed(orders, k.select(
        F.when(numeric, F.col("key").try_cast("bigint")).alias("id"), F.when(~numeric, F.col("key")).alias("order_number")
    ))
    by_id = k.filter(numeric).select("key", F.col("key").try_cast("bigint").alias("id"))
    by_number = k.filter(~numeric).select("key", F.col("key").alias("order_number"))
    cols = ["key", "id", "order_number", "user_id", "status", "total"]
    heads = orders.select("id", "order_number", "user_id", "status", "total")
    return by_id.join(heads, "id").select(*cols).unionByName(
        by_number.join(heads, "order_number").select(*cols)
    )


def payment_status_lookup(orders: DataFrame, notifications: DataFrame) -> DataFrame:
    """Stored payment state of every order the gateway has notified about."""
    keys = notifications.select(F.col("order_id").alias("order_number")).filter(
        F.col("order_number").isNotNull()
    )
    named = narrowed(orders, keys.select(F.lit(None).cast("bigint").alias("id"), "order_number"))
    return named.join(keys, "order_number", "left_semi").select(
        "id", "order_number", "customer_name", "total", "payment_method", "status",
        "payment_status", "created_at",
    )


def filter_orders(orders: DataFrame, status: str | None = "all", term: str | None = "") -> DataFrame:
    """Exact status filter AND a search over number, customer name and phone."""
    f = orders
    if status not in (None, "all"):
        f = f.filter(F.col("status") == status)
    f = f.filter(contains_any(["order_number", "customer_name", "customer_phone"], term))
    return f.select("id", "order_number", "customer_name", "status", "total", "created_at")


def customer_orders_by_key(lookups: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers' lookups of one order by id or, without an id, by exact number.

    Only the customer's own order is found; another's looks like one that does
    not exist. Of several that qualify the lowest id is taken.
    """
    shown = ["id", "order_number", "status", "payment_status", "total", "created_at"]
    own = orders.select(F.struct(*shown).alias("order"), "id", "order_number", "user_id")
    by_id = lookups.select("seq", "user_id", F.col("order_id").alias("id")).join(own.drop("order_number"), ["user_id", "id"])
    by_number = lookups.filter("order_id IS NULL").select("seq", "user_id", "order_number").join(
        own.drop("id"), ["user_id", "order_number"]
    )
    found = by_id.select("seq", "order").unionByName(by_number.select("seq", "order")).groupBy("seq").agg(
        F.min_by("order", "order.id").alias("order")
    )
    return lookups.select("seq").join(found, "seq", "left").select(
        "seq", F.col("order").isNotNull().alias("found"), *[F.col(f"order.{c}") for c in shown]
    )
