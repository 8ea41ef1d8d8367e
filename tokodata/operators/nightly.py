"""The whole shop brought up to date with a day's requests in one run."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokodata.operators import accounts, catalog, intake, lifecycle
from tokodata.operators.payments import updated_orders
from tokodata.sources.tables import PARTITION_COLUMN, Shop


def updated_shop(shop: Shop, last_id: int, stage: Callable[[str, DataFrame], DataFrame]) -> dict[str, DataFrame]:
    """Products, accounts, orders and lines after every request feed.

    Checkouts become orders first; then the gateway's token replies, its notifications and
    the orders' actions apply, so that they reach new orders too. Products and accounts
    change last, as one that appears on an order cannot be deleted, and the new lines take
    from the stock that the catalogue then has. `stage` writes a table and returns it read
    back; `last_id` is the largest order id so far.
    """
    placed = intake.ingest_requests(shop.checkouts, last_id, lambda name, table: stage(f"new_{name}", table))
    old_orders, old_lines = shop.shop_orders.drop(PARTITION_COLUMN), shop.order_items.drop(PARTITION_COLUMN)
    lines = stage("order_items", old_lines.unionByName(placed["order_items"]))
    orders = stage("orders_placed", old_orders.unionByName(placed["orders"]))
    orders = stage("orders_with_tokens", updated_orders(orders, intake.apply_gateway_results(shop.gateway_results, orders)))
    events = (shop.payment_notifications, shop.order_actions, shop.request_log)
    last_set, cancels = lifecycle.arrived_changes(orders, *events)
    arrived = stage("last_changes", last_set), stage("cancellations", cancels)
    final = stage("order_states", lifecycle.order_event_replay(orders, *events, arrived))
    reasons = stage("cancel_reasons", lifecycle.cancel_reasons(*arrived))
    orders = stage("shop_orders", lifecycle.replayed_orders(orders, final, *events, arrived, reasons))
    catalogue = stage("catalogue", catalog.catalogue_after_changes(shop.products, shop.product_changes, lines))
    sold = intake.sold_stock(catalogue, placed["order_items"], stage)
    return {
        "products": stage("products", intake.with_stock(catalogue, sold)),
        "accounts": stage("accounts", accounts.accounts_after_changes(shop.account_changes, shop.accounts, orders)),
        "shop_orders": orders,
        "order_items": lines,
    }


def difference(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Per table how many ids it had and has, and how many were added, removed and changed."""
    def compared(name: str) -> DataFrame:
        columns = [c for c in after[name].columns if c in before[name].columns]

        def hashed(table: DataFrame, side: str) -> DataFrame:
            return table.groupBy("id").agg(F.min(F.xxhash64(*columns)).alias(side))

        both = hashed(before[name], "old").join(hashed(after[name], "new"), "id", "full")
        old, new = F.col("old").isNotNull(), F.col("new").isNotNull()
        return both.agg(
            F.count("old").alias("ids_before"), F.count("new").alias("ids_after"), F.count_if(~old).alias("added"),
            F.count_if(~new).alias("removed"), F.count_if(old & new & (F.col("old") != F.col("new"))).alias("changed"),
        ).select(F.lit(name).alias("table_name"), "*")

    return functools.reduce(DataFrame.unionByName, [compared(name) for name in after])
