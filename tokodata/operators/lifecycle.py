"""Order lifecycle: admin status changes, customer cancellations, the replay of
all order events, deletions, stock replay and the load audit.

Order-dependent rules are reduced to per-order aggregates where the rule
allows it: the last unconditional status wins (max_by on the event order), and
a cancellation only matters if it is the first valid one after that status
while the order was pending.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokodata.functions.status import ORDER_STATUSES, gateway_state
from tokodata.functions.text import is_blank, is_empty
from tokodata.plans.stock import replay_stock

CANCEL_NOTE = " | Dibatalkan oleh customer. Alasan: "
LAST_TIME = "9999-12-31 23:59:59"
#: Line ids that lines of orders without a creation time are divided by.
LINE_BLOCK = 100_000


# The admin's one-click shortcuts and the status each sets.
SHORTCUTS = {"approve": "confirmed", "cancel": "cancelled", "complete": "completed"}
#: Request numbers that one order's shortcuts are divided by.
SEQ_BLOCK = 100_000


def review_status_changes(
    actions: DataFrame, orders: DataFrame, shorthands: dict[str, str] | None = None
) -> DataFrame:
    """Each admin status request with its outcome: applied, superseded,
    bad_status or unknown_order.

    `shorthands` maps further admin actions to the status they set (for
    example SHORTCUTS); customer `cancel` requests are never admin
    changes.
    """
    status = F.col("status")
    for action, target in (shorthands or {}).items():
        status = F.when(F.col("action") == action, F.lit(target)).otherwise(status)
    kinds = ["status", *(shorthands or {})]
    req = actions.filter(F.col("action").isin(*kinds)).select("seq", "ts", "order_id", status.alias("status"))
    known = orders.select(F.col("id").alias("order_id"), F.lit(True).alias("known"))
    r = req.join(known, "order_id", "left")
    valid = F.col("status").isin(*ORDER_STATUSES) & F.col("known").isNotNull()
    last = r.filter(valid).groupBy("order_id").agg(F.max("seq").alias("last_seq"))
    r = r.join(last, "order_id", "left")
    return r.select(
        "seq", "ts", "order_id", "status",
        F.when(~F.col("status").isin(*ORDER_STATUSES) | F.col("status").isNull(), "bad_status")
        .when(F.col("known").isNull(), "unknown_order")
        .when(F.col("seq") == F.col("last_seq"), "applied")
        .otherwise("superseded").alias("outcome"),
    )


def apply_status_changes(actions: DataFrame, orders: DataFrame) -> DataFrame:
    """New status of each order with a valid admin change; the latest wins."""
    return applied_status_changes(review_status_changes(actions, orders))


def applied_status_changes(reviewed: DataFrame) -> DataFrame:
    """Header changes of the applied requests among reviewed status changes."""
    r = reviewed.filter(F.col("outcome") == "applied")
    return r.select(F.col("order_id").alias("id"), "status", F.col("ts").alias("updated_at"))


def order_shortcuts(requests: DataFrame, orders: DataFrame) -> DataFrame:
    """Each shortcut request (`seq`, `ts`, `order_id`, `shortcut`) with the order's status
    before and after it; both are NULL for an unknown order.

    Shortcuts act one after another and from any status. Where many name one order, they
    are followed in blocks of request numbers.
    """
    known = orders.select(F.col("id").alias("order_id"), F.col("status").alias("_status"), F.lit(True).alias("found"))
    target = F.create_map(*[F.lit(x) for pair in SHORTCUTS.items() for x in pair])[F.col("shortcut")]
    made = requests.filter(F.col("shortcut").isin(*SHORTCUTS)).select(
        "seq", "ts", "order_id", "shortcut", target.alias("status_after"), F.floor(F.col("seq") / SEQ_BLOCK).alias("_block")
    )
    blocks = made.groupBy("order_id", "_block").agg(F.max_by("status_after", "seq").alias("_last")).join(known, "order_id", "left")
    earlier = F.lag("_last").over(Window.partitionBy("order_id").orderBy("_block"))
    blocks = blocks.select("order_id", "_block", F.coalesce("found", F.lit(False)).alias("found"), F.coalesce(earlier, "_status").alias("_start"))
    before = F.lag("status_after").over(Window.partitionBy("order_id", "_block").orderBy("seq"))
    followed = made.withColumn("_before", before).join(blocks, ["order_id", "_block"])
    return followed.select(
        "seq", "ts", "order_id", "shortcut", "found", F.when(F.col("found"), F.coalesce("_before", "_start")).alias("status_before"),
        F.when(F.col("found"), F.col("status_after")).alias("status_after"),
    )


def last_shortcuts(applied: DataFrame) -> DataFrame:
    """Header changes (`id`, `status`, `updated_at`) by the last shortcut of each known order."""
    return applied.filter("found").groupBy(F.col("order_id").alias("id")).agg(
        F.max_by("status_after", "seq").alias("status"), F.max_by("ts", "seq").alias("updated_at")
    )


def _cancel_requests(actions: DataFrame, orders: DataFrame) -> DataFrame:
    """Cancellation requests with their order's owner, status and notes."""
    req = actions.filter(F.col("action").isin("cancel", "cancel_reason")).select(
        "seq", "ts", "action", "order_id", "user_id", "reason"
    )
    heads = orders.select(
        F.col("id").alias("order_id"), F.col("user_id").alias("owner"),
        F.col("status").alias("order_status"), "notes", F.lit(True).alias("known"),
    )
    r = req.join(heads, "order_id", "left")
    well_formed = (
        F.col("known").isNotNull() & F.col("user_id").isNotNull() & (F.col("user_id") == F.col("owner"))
        & ((F.col("action") == "cancel") | ~is_blank("reason"))
    )
    return r.withColumn("well_formed", F.coalesce(well_formed, F.lit(False)))


def apply_cancellations(actions: DataFrame, orders: DataFrame) -> DataFrame:
    """Outcome per cancellation request: the first well-formed request on a
    pending order cancels it; later ones find it cancelled."""
    r = _cancel_requests(actions, orders)
    eligible = F.col("well_formed") & (F.col("order_status") == "pending")
    first = r.filter(eligible).groupBy("order_id").agg(F.min("seq").alias("first_seq"))
    return r.join(first, "order_id", "left").select(
        "seq", "order_id", F.coalesce(F.col("seq") == F.col("first_seq"), F.lit(False)).alias("accepted"),
        "action", "reason", "notes", "ts",
    )


def cancelled_orders(outcomes: DataFrame) -> DataFrame:
    """Header changes for accepted cancellations (status, notes, updated_at)."""
    ok = outcomes.filter("accepted")
    note = F.when(
        F.col("action") == "cancel_reason",
        F.concat(F.coalesce("notes", F.lit("")), F.lit(CANCEL_NOTE), F.col("reason")),
    ).otherwise(F.col("notes"))
    return ok.select(
        F.col("order_id").alias("id"), F.lit("cancelled").alias("status"), note.alias("notes"),
        F.col("ts").alias("updated_at"),
    )


def arrived_changes(
    orders: DataFrame, notifications: DataFrame, actions: DataFrame, request_log: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """The last unconditional status, payment status and transaction id of each order, and
    its well-formed cancellations, with their place `at` in the order of arrival."""

    def arrivals(column: str, source: int) -> DataFrame:
        first = request_log.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("seq")).agg(
            F.min("arrival").alias("arrival")
        )
        return first.select("seq", F.struct("arrival", F.lit(source).alias("source"), "seq").alias("at"))

    n_status, n_payment = gateway_state(F.col("transaction_status"), F.col("fraud_status"))
    # Copies share their arrival, so they do not change which notification is the last.
    from_gateway = notifications.filter(~is_empty("order_id")).join(arrivals("notification_seq", 0), "seq").groupBy(
        F.col("order_id").alias("order_number")
    ).agg(
        F.max(F.struct("at", n_status.alias("status"), n_payment.alias("payment_status"))).alias("last"),
        F.max_by("transaction_id", F.when(~is_empty("transaction_id"), F.col("at"))).alias("transaction_id"),
    ).join(orders.select(F.col("id").alias("order_id"), "order_number"), "order_number").select(
        "order_id", "last.*", "transaction_id"
    )
    logged = arrivals("action_seq", 1)
    # With one comparison each, Spark leaves out the search for superseded changes.
    reviewed = review_status_changes(actions, orders).filter("outcome <> 'bad_status' AND outcome <> 'unknown_order'")
    admin = reviewed.join(logged, "seq").select("order_id", "at", "status")
    last_set = from_gateway.unionByName(admin, allowMissingColumns=True).groupBy("order_id").agg(
        F.max(F.struct("at", "status")).alias("last"),
        F.max_by("payment_status", F.when(F.col("payment_status").isNotNull(), F.col("at"))).alias("last_payment"),
        F.max_by("transaction_id", F.when(F.col("transaction_id").isNotNull(), F.col("at"))).alias("last_transaction"),
    )
    cancels = _cancel_requests(actions, orders).filter("well_formed").select("seq", "order_id", "action", "reason").join(
        logged, "seq"
    )
    return last_set, cancels


def order_event_replay(
    orders: DataFrame, notifications: DataFrame, actions: DataFrame, request_log: DataFrame,
    arrived: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Final status of every order after gateway notifications, admin status changes
    and customer cancellations, in the order in which `request_log` says they arrived.

    A request acts once, at its lowest arrival; one that was never logged does
    nothing. Notifications and admin changes set the status whatever it was; a
    customer cancellation takes effect only on a pending order. So the final status
    is the last unconditional status, turned into `cancelled` when a well-formed
    cancellation follows it while it is pending. `arrived` has the `arrived_changes` of
    the same tables, if they are known already.
    """
    heads = orders.select(
        F.col("id").alias("order_id"), "order_number", F.col("status").alias("original_status"),
        F.col("payment_status").alias("original_payment"),
    )
    last_set, requests = arrived or arrived_changes(orders, notifications, actions, request_log)
    cancels = requests.groupBy("order_id").agg(F.max("at").alias("last_cancel"))
    before = F.coalesce(F.col("last.status"), F.col("original_status"))
    follows = F.col("last_cancel").isNotNull() & (F.col("last").isNull() | (F.col("last_cancel") > F.col("last.at")))
    cancelled = F.coalesce((before == "pending") & follows, F.lit(False))
    return heads.join(last_set, "order_id", "left").join(cancels, "order_id", "left").select(
        F.col("order_id").alias("id"), "order_number",
        F.when(cancelled, F.lit("cancelled")).otherwise(before).alias("status"),
        F.coalesce("last_payment", "original_payment").alias("payment_status"),
        cancelled.alias("cancelled_by_customer"),
    )


def cancel_reasons(last_set: DataFrame, cancels: DataFrame) -> DataFrame:
    """Per order (`id`) the `cancel_reason` of the first cancellation that followed the last
    other status, NULL if it gave none, from the `arrived_changes`."""
    return cancels.join(last_set.select("order_id", F.col("last.at").alias("set_at")), "order_id", "left").filter(
        F.col("set_at").isNull() | (F.col("at") > F.col("set_at"))
    ).groupBy(F.col("order_id").alias("id")).agg(
        F.min_by(F.when(F.col("action") == "cancel_reason", F.col("reason")), "at").alias("cancel_reason")
    )


def replayed_orders(
    orders: DataFrame, final: DataFrame, notifications: DataFrame, actions: DataFrame, request_log: DataFrame,
    arrived: tuple[DataFrame, DataFrame] | None = None, reasons: DataFrame | None = None,
) -> DataFrame:
    """Order headers after a replay: final states, the last notification's transaction
    id, and the reason of the cancellation that took effect. `arrived` is that of
    `order_event_replay`, and `reasons` has its `cancel_reasons`, if they are known already."""
    last_set, cancels = arrived or arrived_changes(orders, notifications, actions, request_log)
    if reasons is None:
        reasons = cancel_reasons(last_set, cancels)
    paid = last_set.filter("last_transaction IS NOT NULL").select(F.col("order_id").alias("id"), "last_transaction")
    states = final.select("id", F.struct("status", "payment_status", "cancelled_by_customer").alias("_final"))
    note = F.when(F.col("_final.cancelled_by_customer") & F.col("cancel_reason").isNotNull(),
                  F.concat(F.coalesce("notes", F.lit("")), F.lit(CANCEL_NOTE), F.col("cancel_reason"))).otherwise(F.col("notes"))
    # All by id, so that the whole headers are shuffled once at most.
    return orders.join(states, "id", "left").join(paid, "id", "left").join(reasons, "id", "left").withColumns({
        "status": F.col("_final.status"), "payment_status": F.col("_final.payment_status"), "notes": note,
        "gateway_transaction_id": F.coalesce("last_transaction", "gateway_transaction_id"),
    }).select(*orders.columns)


def delete_orders(orders: DataFrame, items: DataFrame, keys: DataFrame) -> DataFrame:
    """Outcome per requested order id: header removed, lines removed with it."""
    k = keys.select(F.col("order_id").cast("bigint")).filter(F.col("order_id").isNotNull()).distinct()
    heads = orders.select(F.col("id").alias("order_id"))
    has = k.join(heads, "order_id", "left_semi").withColumn("h", F.lit(True))
    lines = items.select("order_id").join(k, "order_id", "left_semi").groupBy("order_id").agg(
        F.count("*").alias("n")
    )
    return k.join(has, "order_id", "left").join(lines, "order_id", "left").select(
        "order_id", F.coalesce("h", F.lit(False)).alias("header_deleted"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("lines_deleted"),
    )


def remaining_after_delete(orders: DataFrame, items: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    k = keys.select(F.col("order_id").cast("bigint")).filter(F.col("order_id").isNotNull()).distinct()
    kept_orders = orders.join(k.select(F.col("order_id").alias("id")), "id", "left_anti")
    kept_items = items.join(k, "order_id", "left_anti")
    return kept_orders, kept_items


def load_audit(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Rows the original table definitions would refuse, per table and kind."""

    def violations(table: str, *kinds: tuple[str, Column, Column]) -> Column:
        """One row for each (kind, rows, keys)."""
        return F.inline(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(kind).alias("violation"),
                     F.coalesce(rows, F.lit(0)).cast("bigint").alias("rows"), keys.cast("bigint").alias("keys"))
            for kind, rows, keys in kinds
        ]))

    def own(df: DataFrame, table: str, *required: str) -> DataFrame:
        """Missing and repeated ids, and NULLs in `required`, from one pass over the table."""
        per_id = df.groupBy("id").agg(
            F.count("*").alias("n"), *[F.count_if(F.col(c).isNull()).alias(f"no_{c}") for c in required]
        )
        repeated = F.col("id").isNotNull() & (F.col("n") > 1)
        totals = per_id.agg(
            F.sum(F.when(F.col("id").isNull(), F.col("n"))).alias("unnamed"),
            F.sum(F.when(repeated, F.col("n"))).alias("repeated"), F.count_if(repeated).alias("repeated_ids"),
            *[F.sum(f"no_{c}").alias(f"no_{c}") for c in required],
        )
        return totals.select(violations(
            table, ("null_id", F.col("unnamed"), F.lit(1)), ("duplicate_id", F.col("repeated"), F.col("repeated_ids")),
            *[(f"null_{c}", F.col(f"no_{c}"), F.lit(1)) for c in required],
        ))

    orphans = items.filter(F.col("order_id").isNotNull()).join(
        orders.select(F.col("id").alias("order_id")), "order_id", "left_anti"
    ).agg(F.count("*").alias("lines"), F.count_distinct("order_id").alias("orders")).select(
        violations("order_items", ("orphan_line", F.col("lines"), F.col("orders")))
    )
    found = own(orders, "shop_orders").unionByName(own(items, "order_items", "order_id")).unionByName(orphans)
    return found.filter(F.col("rows") > 0)


def stock_demands(items: DataFrame, orders: DataFrame) -> DataFrame:
    """What each order line takes from stock, and when.

    Distinct lines with a positive quantity and a known order (any status), placed
    by the order's creation time (missing times last), then line id.
    """
    heads = orders.select(F.col("id").alias("order_id"), "created_at")
    lines = (
        items.select("id", "order_id", "product_id", "quantity")
        .filter((F.col("quantity") > 0) & F.col("product_id").isNotNull())
        .join(heads, "order_id")
        .dropDuplicates(["order_id", "id"])
    )
    placed = F.coalesce(F.col("created_at"), F.lit(LAST_TIME).cast("timestamp_ntz"))
    return lines.select("product_id", placed.alias("o1"), F.col("id").alias("o2"), "quantity")


def replay_demands(
    products: DataFrame, demands: DataFrame, stage: Callable[[str, DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Replays demands against the catalogue's stock in their order.

    Slices are minutes, and blocks of line ids where orders have no time. Lines of
    unknown products drop out in the replay's join to the stock. `stage` is that of
    `replay_stock`.
    """
    block = F.when(F.col("o1") == F.lit(LAST_TIME).cast("timestamp_ntz"), F.floor(F.col("o2") / LINE_BLOCK)).otherwise(0)
    res = replay_stock(
        demands,
        products.select(F.col("id").alias("product_id"), F.coalesce("stock", F.lit(0)).alias("opening_stock")),
        F.struct(F.date_trunc("minute", F.col("o1")).alias("time"), block.alias("block")),
        F.struct(F.to_date(F.col("o1")).alias("day"), F.floor(block / 1000).alias("blocks")), stage,
    )
    return res.select(
        F.col("product_id").alias("id"), "opening_stock", "closing_stock", "lines_applied", "lines_skipped"
    )


def apply_stock(products: DataFrame, items: DataFrame, orders: DataFrame) -> DataFrame:
    """Replays every order line against the catalogue's stock in order time."""
    return replay_demands(products, stock_demands(items, orders))
