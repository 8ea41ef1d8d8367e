"""Payment notifications from the gateway: the payment log and order updates.

Notifications are keyed by order *number*. Every notification with one is
logged (duplicates included); per order number the latest arrival (highest
seq) decides the order's status and payment status, so a late `pending` undoes
a settlement, exactly as the gateway's feed is applied one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokodata.functions.status import gateway_state
from tokodata.functions.text import empty_to_null, is_empty
from tokodata.plans.ordering import latest_per_key

RECEIVED = ["order_id", "transaction_status", "fraud_status", "payment_type", "gross_amount", "transaction_id"]


def _amount(c: Column) -> Column:
    return F.when(is_empty(c), F.lit(0).cast("decimal(18,2)")).otherwise(c.try_cast("decimal(18,2)"))


def payment_log_rows(notifications: DataFrame, with_response: bool = True) -> DataFrame:
    """Log rows for notifications that name an order; duplicates stay."""
    ok = notifications.filter(~is_empty("order_id"))
    cols = [
        "seq", "ts", F.col("order_id").alias("order_number"),
        F.coalesce(empty_to_null("payment_type"), F.lit("unknown")).alias("payment_method"),
        _amount(F.col("gross_amount")).alias("amount"),
        F.col("transaction_status").alias("status"),
        F.coalesce(empty_to_null("transaction_id"), F.lit("unknown")).alias("transaction_id"),
    ]
    if with_response:
        cols.append(
            F.to_json(F.struct(*RECEIVED), {"ignoreNullFields": "false"}).alias("response_data")
        )
    return ok.select(*cols)


def payment_states(notifications: DataFrame) -> DataFrame:
    """Current state per order number: the highest-seq notification, mapped."""
    ok = notifications.filter(~is_empty("order_id")).select(
        F.col("order_id").alias("order_number"), "seq", "ts", "transaction_status",
        "fraud_status", "transaction_id",
    )
    win = latest_per_key(ok, "order_number")
    status, payment = gateway_state(F.col("transaction_status"), F.col("fraud_status"))
    return win.select(
        "order_number", status.alias("status"), payment.alias("payment_status"),
        empty_to_null("transaction_id").alias("transaction_id"),
        F.col("seq").alias("last_seq"), F.col("ts").alias("last_ts"),
    )


def apply_notifications(notifications: DataFrame, orders: DataFrame) -> DataFrame:
    """New payment state of every order whose number has a notification."""
    st = payment_states(notifications)
    return orders.select("id", "order_number").join(st, "order_number").select(
        "id", "order_number", "status", "payment_status",
        F.col("transaction_id").alias("gateway_transaction_id"),
        F.col("last_ts").alias("updated_at"),
    )


def updated_orders(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """`orders` with the columns present in `changes` overwritten for its ids."""
    fields = [c for c in changes.columns if c != "id" and c in orders.columns]
    ch = changes.select("id", *[F.col(c).alias(f"_n_{c}") for c in fields], F.lit(True).alias("_hit"))
    return orders.join(ch, "id", "left").select(
        "id",
        *[
            (F.when(F.col("_hit"), F.col(f"_n_{c}")).otherwise(F.col(c)) if c in fields else F.col(c)).alias(c)
            for c in orders.columns if c != "id"
        ],
    ).select(*orders.columns)


def manual_payment_log(callbacks: DataFrame) -> DataFrame:
    """Log rows for manually posted callbacks with `body` and `query` fields.

    Query fields win over body fields; a missing order number or status becomes
    `unknown`. No order is changed.
    """
    body, query = _last_values(F.col("body")), _last_values(F.col("query"))
    merged = F.map_concat(F.map_filter(body, lambda k, v: ~F.array_contains(F.map_keys(query), k)), query)
    m = callbacks.select("seq", "ts", merged.alias("m"))

    def field(name: str) -> Column:
        return empty_to_null(F.col("m").getItem(name))

    return m.select(
        "seq", "ts",
        F.coalesce(field("order_id"), F.lit("unknown")).alias("order_number"),
        F.coalesce(field("payment_type"), F.lit("manual")).alias("payment_method"),
        _amount(F.col("m").getItem("gross_amount")).alias("amount"),
        F.coalesce(field("transaction_status"), F.lit("unknown")).alias("status"),
        F.coalesce(field("transaction_id"), F.lit("unknown")).alias("transaction_id"),
        F.to_json(F.col("m")).alias("response_data"),
    )


def _last_values(fields: Column) -> Column:
    """Posted fields as a map; of repeated names the last counts."""
    named = F.filter(fields, lambda f: f["name"].isNotNull())
    last = F.filter(named, lambda f, i: ~F.exists(F.slice(named, i + 2, F.size(named)), lambda g: g["name"] == f["name"]))
    return F.coalesce(F.map_from_entries(last), F.map_from_arrays(F.array().cast("array<string>"), F.array().cast("array<string>")))
