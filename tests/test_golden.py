"""A tiny shop, made up for the test, whose figures were worked out by hand.

The rows are built to tell apart the look-alike definitions: revenue from all
completed lines vs. lines with a known product vs. header totals, profit that
skips lines without a cost vs. revenue minus known cost, and order counts with
or without lines. As of 2024-03-13, a Wednesday in week 11 (11 to 17 March).
"""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from tokodata.operators import accounts as acct_ops
from tokodata.operators import catalog, customers, dashboard, finance, lifecycle, orders
from tokodata.sources.tables import conform

AS_OF = dt.date(2024, 3, 13)


def ts(text):
    return dt.datetime.fromisoformat(text)


@pytest.fixture(scope="module")
def shop(spark):
    o = spark.createDataFrame(
        [
            (1, 2, "completed", 25000, ts("2024-03-13 09:00:00")),
            (2, None, "completed", 16000, ts("2024-03-13 23:59:59")),
            (3, 3, "completed", 33000, ts("2024-03-12 00:00:00")),
            (4, 2, "completed", 9000, ts("2024-03-11 12:00:00")),
            (5, 2, "pending", 60000, ts("2024-03-13 10:00:00")),
            (6, 3, "cancelled", 10000, ts("2024-03-13 11:00:00")),
            (7, 2, "completed", 5000, ts("2024-03-06 00:00:00")),
        ],
        "id long, user_id long, status string, total long, created_at timestamp_ntz",
    )
    i = spark.createDataFrame(
        [(1, 1, 1, 10000, 2), (2, 1, 2, 5000, 1), (3, 2, 3, 8000, 2), (4, 3, 1, 10000, 3),
         (5, 3, None, 3000, 1), (6, 5, 1, 10000, 6), (7, 6, 1, 10000, 1), (8, 7, 2, 5000, 1)],
        "id long, order_id long, product_id long, price long, quantity long",
    )
    p = spark.createDataFrame(
        [(1, "Rice Cracker", "Makanan", "active", 10000, 6000, 10),
         (2, "Iced Tea", "Minuman", "active", 5000, 4500, 3),
         (3, "New Snack", "Makanan", "active", 8000, None, 5),
         (4, "Old Drink", "Minuman", "inactive", 7000, 3000, 0)],
        "id long, name string, category string, status string, price long, unit_cost long, stock long",
    )
    u = spark.createDataFrame(
        [(1, "Admin One", "admin@example.com", "admin", "active", ts("2023-01-01 08:00:00")),
         (2, "Buyer Two", "two@example.com", "user", "active", ts("2024-02-13 00:00:00")),
         (3, "Buyer Three", "three@example.com", "user", "inactive", ts("2024-02-12 23:59:59")),
         (4, "Buyer Four", "four@example.com", "user", "active", ts("2024-03-01 10:00:00"))],
        "id long, name string, email string, role string, status string, created_at timestamp_ntz",
    )
    return (
        conform(o, "shop_orders"), conform(i, "order_items"), conform(p, "products"),
        conform(u, "accounts"),
    )


def measures(row):
    return row.order_count, row.revenue, row.cost, row.gross_profit


def test_daily_and_period_reports(shop):
    o, i, p, _ = shop
    assert measures(finance.daily_report(o, i, p, AS_OF).first()) == (2, 41000, 16500, 8500)
    assert measures(finance.daily_report(o, i, p, dt.date(2024, 3, 11)).first()) == (0, 0, 0, 0)
    week = finance.weekly_revenue(o, i, p, 2024, 11).filter("is_total").first()
    assert measures(week) == (3, 71000, 34500, 20500)
    month = finance.monthly_revenue(o, i, p, 2024, 3).filter("is_total").first()
    assert measures(month) == (4, 76000, 39000, 21000)
    pl = {r.grain: r for r in finance.profit_loss(o, i, p, AS_OF).collect()}
    assert pl["week"].margin_pct == 28.87 and pl["week"].label == "Minggu Ke-11"


def test_overview_snapshot_and_trend(shop):
    o, i, p, _ = shop
    snap = finance.revenue_snapshot(o, i, AS_OF).first()
    assert (snap.today_revenue, snap.week_revenue, snap.week_orders) == (41000, 74000, 4)
    ov = finance.finance_overview(o, i, p, AS_OF).first()
    assert (ov.week_profit, ov.week_margin, ov.week_average) == (39500, 53.38, 18500)
    dod = {r.day: r.change_pct for r in finance.day_over_day(o, i).collect()}
    assert dod[AS_OF] == 24.24
    trend = {r.day: r.revenue for r in finance.revenue_trend(o, i, AS_OF).collect()}
    assert trend == {dt.date(2024, 3, 6): 5000, dt.date(2024, 3, 12): 33000, AS_OF: 41000}


def test_dashboard_figures(shop):
    o, i, p, u = shop
    assert tuple(dashboard.order_counts(o, AS_OF).first()) == (7, 4)
    assert tuple(dashboard.customer_growth(u, AS_OF).first()) == (3, 2)
    assert tuple(dashboard.order_book_totals(o).first()) == (7, 1, 5, 158000)
    avg = {r.week_start: r.average_value for r in dashboard.average_order_value(o, i).collect()}
    assert round(avg[dt.date(2024, 3, 11)], 2) == 24666.67
    assert round(dashboard.admin_dashboard(o, i, p, u, AS_OF).first().week_average, 2) == 24666.67


def test_best_sellers_and_margins(shop):
    o, i, p, _ = shop
    top = finance.best_sellers(o, i, p, AS_OF).orderBy("rank").collect()
    assert [r.product_id for r in top] == [1, 3, 2]
    margins = [round(r.profit * 100 / r.revenue, 1) if r.revenue else 0 for r in top]
    assert margins == [40.0, 0.0, 10.0]
    assert [r.id for r in orders.recent_orders(o, i).orderBy("rank").collect()] == [2, 5, 1, 3, 4, 7]


def test_stock_and_guarded_deletes(spark, shop):
    o, i, p, u = shop
    stock = {r.id: r.closing_stock for r in lifecycle.apply_stock(p, i, o).collect()}
    assert stock == {1: 4, 2: 1, 3: 3, 4: 0}
    ask = spark.createDataFrame([("delete", k) for k in (1, 2, 3, 4)], "action string, id long")
    deleted = {r.id for r in catalog.delete_products(p, ask, i).collect() if r.deleted}
    assert deleted == {4}
    deleted_users = {r.id for r in acct_ops.delete_accounts(ask, u, o).collect() if r.deleted}
    assert deleted_users == {1, 4}


def test_gateway_and_cancellation_cases(spark, shop):
    from tokodata.operators import payments

    o = shop[0].withColumn("order_number", F.concat(F.lit("N"), F.col("id").cast("string")))
    notes = spark.createDataFrame(
        [(1, ts("2024-03-13 10:00:00"), "N1", "settlement", None), (2, ts("2024-03-13 11:00:00"), "N1", "pending", None),
         (3, ts("2024-03-13 10:00:00"), "N2", "capture", "challenge")],
        "seq long, ts timestamp_ntz, order_id string, transaction_status string, fraud_status string",
    )
    notes = conform(notes, "payment_notifications")
    got = {r.id: (r.status, r.payment_status) for r in payments.apply_notifications(notes, o).collect()}
    assert got == {1: ("pending", "pending"), 2: ("challenge", "pending")}
    acts = spark.createDataFrame(
        [(1, "cancel", 5, 3), (2, "cancel", 5, 2), (3, "cancel", 5, 2)],
        "seq long, action string, order_id long, user_id long",
    )
    acts = conform(acts, "order_actions")
    got = {r.seq: r.accepted for r in lifecycle.apply_cancellations(acts, o).collect()}
    assert got == {1: False, 2: True, 3: False}


def test_replay_cancel_then_settle_and_reverse(spark, shop):
    o = shop[0].withColumn("order_number", F.concat(F.lit("N"), F.col("id").cast("string")))
    # Order 5 (pending, owner 2): cancellation first, then settlement.
    acts = conform(spark.createDataFrame(
        [(1, ts("2024-03-14 08:00:00"), "cancel", 5, 2)],
        "seq long, ts timestamp_ntz, action string, order_id long, user_id long"), "order_actions")
    late = conform(spark.createDataFrame(
        [(1, ts("2024-03-14 09:00:00"), "N5", "settlement")],
        "seq long, ts timestamp_ntz, order_id string, transaction_status string"), "payment_notifications")
    log = "arrival long, notification_seq long, action_seq long"
    cancel_first = spark.createDataFrame([(1, None, 1), (2, 1, None)], log)
    first = lifecycle.order_event_replay(o, late, acts, cancel_first).filter("id = 5").first()
    assert (first.status, first.cancelled_by_customer) == ("completed", False)
    never_paid = spark.createDataFrame([(1, None, 1)], log)
    second = lifecycle.order_event_replay(o, late, acts, never_paid).filter("id = 5").first()
    assert (second.status, second.cancelled_by_customer) == ("cancelled", True)
    accepted_first = lifecycle.apply_cancellations(acts, o).first().accepted
    assert accepted_first


def test_replay_notes_the_reason_that_cancelled(spark, shop):
    o = shop[0].withColumn("order_number", F.concat(F.lit("N"), F.col("id").cast("string"))).withColumn("notes", F.lit("Note"))
    # Order 5 (pending, owner 2). Arrival is the sequence number.
    acts = conform(spark.createDataFrame(
        [(1, "cancel_reason", 5, 2, None, "early"), (2, "status", 5, None, "pending", None), (3, "cancel", 5, 2, None, None),
         (4, "cancel_reason", 5, 2, None, "late"), (5, "cancel_reason", 5, 2, None, "later")],
        "seq long, action string, order_id long, user_id long, status string, reason string"), "order_actions")
    none = conform(spark.createDataFrame([], "seq long"), "payment_notifications")

    def notes(*arrived):
        log = spark.createDataFrame([(a, None, a) for a in arrived], "arrival long, notification_seq long, action_seq long")
        final = lifecycle.order_event_replay(o, none, acts, log)
        row = lifecycle.replayed_orders(o, final, none, acts, log).filter("id = 5").first()
        assert row.status == "cancelled"
        return row.notes

    assert notes(1, 2, 3, 4) == "Note"
    assert notes(1, 2, 4, 5) == f"Note{lifecycle.CANCEL_NOTE}late"
    assert notes(1, 4) == f"Note{lifecycle.CANCEL_NOTE}early"


def test_replay_stores_the_last_transaction_id(spark, shop):
    # Orders 1 and 2 share a number and order 3 has none. One notification came twice, and some lack an id or a number.
    number = F.when(F.col("id") <= 2, F.lit("N1")).when(F.col("id") > 3, F.concat(F.lit("N"), F.col("id").cast("string")))
    o = shop[0].withColumn("order_number", number).withColumn("gateway_transaction_id", F.lit("old"))
    sent = conform(spark.createDataFrame(
        [(1, "N1", "settlement", "late"), (1, "N1", "settlement", "late"), (2, "N1", "pending", "early"), (3, "N1", "deny", ""),
         (4, "N4", "settlement", None), (5, None, "deny", "lost"), (6, "N5", "deny", "unlogged")],
        "seq long, order_id string, transaction_status string, transaction_id string"), "payment_notifications")
    none = conform(spark.createDataFrame([], "seq long"), "order_actions")
    log = spark.createDataFrame([(1, 2, None), (2, 1, None), (3, 3, None), (4, 4, None), (5, 5, None), (6, 1, None)],
                                "arrival long, notification_seq long, action_seq long")
    final = lifecycle.order_event_replay(o, sent, none, log)
    got = {r.id: (r.status, r.payment_status, r.gateway_transaction_id)
           for r in lifecycle.replayed_orders(o, final, sent, none, log).collect()}
    before = {r.id: (r.status, r.payment_status, "old") for r in o.collect()}
    assert got == before | {1: ("cancelled", "deny", "late"), 2: ("cancelled", "deny", "late"), 4: ("completed", "paid", "old")}


def test_replay_shuffles_whole_headers_by_id_only(spark, shop):
    o = shop[0].withColumn("order_number", F.concat(F.lit("N"), F.col("id").cast("string")))
    feeds = (
        conform(spark.createDataFrame([(1, "N1", "T1")], "seq long, order_id string, transaction_id string"), "payment_notifications"),
        conform(spark.createDataFrame([(1, "cancel", 5, 2)], "seq long, action string, order_id long, user_id long"), "order_actions"),
        spark.createDataFrame([(1, 1, None), (2, None, 1)], "arrival long, notification_seq long, action_seq long"),
    )
    arrived = tuple(spark.createDataFrame(t.collect(), t.schema) for t in lifecycle.arrived_changes(o, *feeds))
    final = lifecycle.order_event_replay(o, *feeds, arrived)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = lifecycle.replayed_orders(o, final, *feeds, arrived)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "hashpartitioning(id" in plan and "hashpartitioning(order_number" not in plan


def test_cart_conversion_cases(spark, shop):
    # Order 4 of buyer 2 (2024-03-11 12:00) has product 1 twice, order 7 (2024-03-06 00:00) product 2.
    # Accounts 3 and 4 bought neither in time, cart 99 is nobody's, and one click came twice.
    lines = conform(spark.createDataFrame([(1, 4, 1), (2, 4, 1), (3, 7, 2), (4, 4, None), (5, 3, 2)],
                                          "id long, order_id long, product_id long"), "order_items")
    clicks = [
        (1, "2024-03-11 12:00:00", 2, 1), (1, "2024-03-11 12:00:00", 2, 1), (2, "2024-03-04 12:00:00", 2, 1),
        (3, "2024-03-04 11:59:59", 2, 1), (4, "2024-03-11 12:00:01", 2, 1), (5, None, 2, 1), (6, "2024-03-05 23:00:00", 2, 2),
        (7, "2024-03-12 00:00:01", 3, 2), (8, "2024-03-11 11:00:00", 4, 1), (9, "2024-03-11 11:00:00", 99, 1),
    ]
    events = conform(spark.createDataFrame(
        [(s, t and ts(t), c, p, "add") for s, t, c, p in clicks],
        "seq long, ts timestamp_ntz, cart_id long, product_id long, action string"), "cart_events")

    def conversion():
        return customers.cart_conversion(events, shop[3], shop[0], lines)

    assert sorted(tuple(r) for r in conversion().collect()) == [(1, 5, 2, 2, 1, 0.5, 84.0), (2, 2, 1, 2, 1, 0.5, 1.0)]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = conversion()._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # Order lines are shuffled by their order alone, not by order and product first.
    assert re.search(r"hashpartitioning\(order_id#\w+, \d", plan) and not re.search(r"hashpartitioning\(order_id#\w+, product_id", plan)


def test_account_and_cart_cases(spark, shop):
    from tokodata.operators.carts import cart_lines

    u = shop[3]
    toggles = spark.createDataFrame([(1, "toggle", 9), (2, "toggle", 9)], "seq long, action string, id long")
    nullable = spark.createDataFrame([(9, None)], "id long, status string")
    assert catalog.toggle_products(nullable, toggles).first().status_after == "inactive"
    reg = conform(spark.createDataFrame(
        [(1, "signup", "Dua", "TWO@example.com")], "seq long, action string, name string, email string"),
        "account_changes")
    assert acct_ops.register_accounts(reg, u).first().reason == "email_taken"
    ev = conform(spark.createDataFrame(
        [(1, 1, 1, "add", None), (2, 1, 1, "change", -1), (3, 1, 1, "change", 1), (4, 1, 1, "add", None)],
        "seq long, cart_id long, product_id long, action string, delta int"), "cart_events")
    assert [tuple(r) for r in cart_lines(ev, shop[2]).collect()] == [(1, 1, 1)]


def test_codes_do_not_cut_or_do_cut(spark):
    o = conform(spark.createDataFrame(
        [(1234567, ts("2024-03-13 10:00:00"), "completed")], "id long, created_at timestamp_ntz, status string"),
        "shop_orders")
    i = conform(spark.createDataFrame([(1, 1234567, 1, 1000, 1)],
                                      "id long, order_id long, product_id long, price long, quantity long"), "order_items")
    p = conform(spark.createDataFrame([(1, 500)], "id long, unit_cost long"), "products")
    u = conform(spark.createDataFrame([(1, "a@b.c")], "id long, email string"), "accounts")
    assert finance.revenue_by_order(o, i, p, AS_OF).first().code == "TRX-123456"
    assert orders.orders_with_items(o, i, u).first().code == "ORD-1234567"


def test_pages_follow_each_other(spark):
    from tests.support import data_dir
    from tokodata.sources.tables import load_table

    o = load_table(spark, data_dir("odd"), "shop_orders")
    for page, status in ((1, None), (7, None), (3, "pending")):
        chosen = o if status is None else o.filter(F.col("status") == status)
        want = chosen.orderBy(F.desc_nulls_last("created_at"), "id").limit(page * 20).collect()[-20:]
        got = sorted(orders.page_orders(o, page, 20, status).collect())
        assert [(r.position, r.id) for r in got] == [((page - 1) * 20 + i + 1, r.id) for i, r in enumerate(want)]
