"""Ready-to-run jobs: each takes a Spark session and the location of the shop
tables and returns the job's result as a lazy DataFrame.

Parameters default to the shop's standard reporting settings below; pass
others to run a job for a different date or period.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokodata.operators import (
    accounts,
    carts,
    catalog,
    customers,
    dashboard,
    exports,
    finance,
    intake,
    lifecycle,
    nightly,
    orders,
    payments,
    restocking,
    stored_days,
)
from tokodata.plans import periods
from tokodata.plans.ordering import latest_per_key
from tokodata.sources import publish, text_index
from tokodata.sources.months import lines_with_month, months_of, with_month, within
from tokodata.sources.publish import RunWriter, new_run
from tokodata.sources.schemas import PAYMENT_LOG
from tokodata.streaming import checkouts as stream_checkouts
from tokodata.streaming import payments as stream_payments
from tokodata.streaming.feeds import read_feed
from tokodata.sources.tables import PARTITION_COLUMN, Shop, load_shop, load_table

# Standard reporting settings of the bundled jobs.
REPORT_DATE = dt.date(2024, 6, 12)
REPORT_YEAR = 2024
REPORT_MONTH = 6
REPORT_WEEK = 24
RESTOCK_DATE = dt.date(2024, 10, 7)
DETAIL_DAY = dt.date(2024, 3, 5)
HISTORY_START = dt.date(2024, 1, 1)
HISTORY_END = dt.date(2024, 6, 30)


def _facts(spark: SparkSession, location: str):
    shop = load_shop(spark, location)
    return shop.shop_orders, shop.order_items, shop.products


def daily_revenue(spark: SparkSession, location: str) -> DataFrame:
    """Measures and net profit per day with costed sales, whole history."""
    return finance.daily_revenue(*_facts(spark, location))


def yearly_revenue(spark: SparkSession, location: str, year: int = REPORT_YEAR) -> DataFrame:
    """Per month of `year` with costed sales, plus the year total (zeros if none)."""
    return finance.yearly_revenue(*_facts(spark, location), year)


def monthly_revenue(
    spark: SparkSession, location: str, year: int = REPORT_YEAR, month: int = REPORT_MONTH
) -> DataFrame:
    """Per day of the month with costed sales, plus the month total."""
    return finance.monthly_revenue(*_facts(spark, location), year, month)


def weekly_revenue(
    spark: SparkSession, location: str, year: int = REPORT_YEAR, week: int = REPORT_WEEK
) -> DataFrame:
    """Per day of shop week (year, week) with costed sales, plus the week total."""
    return finance.weekly_revenue(*_facts(spark, location), year, week)


def profit_loss(spark: SparkSession, location: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Profit and loss for the day, week, month and year containing `as_of`."""
    return finance.profit_loss(*_facts(spark, location), as_of)


def weekly_profit_loss(spark: SparkSession, location: str) -> DataFrame:
    """Profit and loss per numbered week (ISO number on the calendar year) with sales."""
    return finance.weekly_profit_loss(*_facts(spark, location))


def revenue_detail(
    spark: SparkSession, location: str, as_of: dt.date = REPORT_DATE, day: dt.date = DETAIL_DAY
) -> DataFrame:
    """Daily costed figures, newest first, for each detail mode."""
    return finance.revenue_detail(*_facts(spark, location), as_of, day)


def revenue_by_order(spark: SparkSession, location: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """The day's completed orders with costed lines, newest first, with TRX code."""
    return finance.revenue_by_order(*_facts(spark, location), as_of)


def revenue_snapshot(spark: SparkSession, location: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Today's and this week's sold-line revenue, and this week's completed headers."""
    o, i, _ = _facts(spark, location)
    return finance.revenue_snapshot(o, i, as_of)


def finance_overview(spark: SparkSession, location: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Today, this week and this month on the overview's basis."""
    return finance.finance_overview(*_facts(spark, location), as_of)


def day_over_day(spark: SparkSession, location: str) -> DataFrame:
    """Each day's sold-line revenue against the calendar day before, in percent."""
    o, i, _ = _facts(spark, location)
    return finance.day_over_day(o, i)


def revenue_trend(
    spark: SparkSession, location: str, as_of: dt.date = REPORT_DATE, days: int = 7
) -> DataFrame:
    """Sold-line revenue and order count per day since as_of - days (no upper bound)."""
    o, i, _ = _facts(spark, location)
    return finance.revenue_trend(o, i, as_of, days)


def weekly_profit_trend(spark: SparkSession, location: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Per day of this week with costed sales: weekday, revenue, cost, profit."""
    return finance.weekly_profit_trend(*_facts(spark, location), as_of)


def month_summary(spark: SparkSession, location: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Month revenue, profit (revenue - known cost) and completed headers, with the units of the
    week's k best sellers."""
    return finance.month_summary(*_facts(spark, location), as_of)


def top_products(spark: SparkSession, location: str, k: int = 5) -> DataFrame:
    """The k best sellers by units in every Monday-to-Sunday week."""
    return finance.top_products(*_facts(spark, location), k)


def product_margins(spark: SparkSession, location: str) -> DataFrame:
    """Units, revenue, profit and margin band per product sold, whole history."""
    return finance.product_margins(*_facts(spark, location))


def sales_lines(spark: SparkSession, location: str) -> DataFrame:
    """Distinct lines of completed orders with the order's user and time."""
    o, i, _ = _facts(spark, location)
    return finance.sales_lines(o, i)


def costed_lines(spark: SparkSession, location: str) -> DataFrame:
    """Costed lines with revenue, cost and gross profit per line."""
    return finance.costed_lines(*_facts(spark, location))


def order_counts(spark: SparkSession, location: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """All orders and the orders created on `as_of`, any status."""
    return dashboard.order_counts(load_shop(spark, location).shop_orders, as_of)


def product_stats(spark: SparkSession, location: str) -> DataFrame:
    """Product count, active count and the sum of list prices."""
    return dashboard.product_stats(load_shop(spark, location).products)


def customer_growth(spark: SparkSession, location: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Customer accounts, and those created on or after the same day last month."""
    return dashboard.customer_growth(load_shop(spark, location).accounts, as_of)


def sales_kpis(spark: SparkSession, location: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Orders with sold lines and their revenue, today and this week."""
    o, i, _ = _facts(spark, location)
    return dashboard.sales_kpis(o, i, as_of)


def average_order_value(spark: SparkSession, location: str) -> DataFrame:
    """Mean sold-line revenue per completed order with lines, per Monday-started week."""
    o, i, _ = _facts(spark, location)
    return dashboard.average_order_value(o, i)


def admin_dashboard(spark: SparkSession, location: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """The admin dashboard's thirteen figures in one row."""
    shop = load_shop(spark, location)
    return dashboard.admin_dashboard(
        shop.shop_orders, shop.order_items, shop.products, shop.accounts, as_of
    )


def monthly_order_stats(spark: SparkSession, location: str) -> DataFrame:
    """Per calendar month of the order history, empty months included: orders, pending orders, and
    sum and mean of the client-supplied totals."""
    return dashboard.monthly_order_stats(load_shop(spark, location).shop_orders)


def order_book_totals(spark: SparkSession, location: str) -> DataFrame:
    """All-time count, pending, completed and summed header totals."""
    return dashboard.order_book_totals(load_shop(spark, location).shop_orders)


def customer_status_counts(
    spark: SparkSession, location: str, status: str = "all",
    start: dt.date = HISTORY_START, end: dt.date = HISTORY_END,
) -> DataFrame:
    """Per account: orders passing the filters, in total and by status."""
    shop = load_shop(spark, location)
    return dashboard.customer_status_counts(shop.shop_orders, shop.accounts, status, start, end)


def customer_account_stats(spark: SparkSession, location: str) -> DataFrame:
    """Per customer account: lifetime orders by status and completed-line spend."""
    shop = load_shop(spark, location)
    return dashboard.customer_account_stats(shop.accounts, shop.shop_orders, shop.order_items)


def user_stats(spark: SparkSession, location: str) -> DataFrame:
    """Account totals by status and role, with shares in percent."""
    return dashboard.user_stats(load_shop(spark, location).accounts)


def order_lines(spark: SparkSession, location: str) -> DataFrame:
    """Every line with display name, current image, subtotal and position."""
    shop = load_shop(spark, location)
    return orders.order_lines(shop.order_items, shop.products)


def orders_with_items(spark: SparkSession, location: str) -> DataFrame:
    """One document per order: account email, ORD code and its lines by id."""
    shop = load_shop(spark, location)
    return orders.orders_with_items(shop.shop_orders, shop.order_items, shop.accounts)


def order_history(
    spark: SparkSession, location: str, status: str = "completed",
    start: dt.date = HISTORY_START, end: dt.date = HISTORY_END,
) -> DataFrame:
    """Customers' orders passing the status and inclusive date filters, with item_count (0 if none)
    and total_items (NULL if none)."""
    shop = load_shop(spark, location)
    return orders.order_history(shop.shop_orders, shop.order_items, status, start, end)


def invoices(spark: SparkSession, location: str) -> DataFrame:
    """Invoices of account-owned orders with lines and a line subtotal."""
    shop = load_shop(spark, location)
    return orders.invoices(shop.shop_orders, shop.order_items, shop.accounts)


def payment_readiness(spark: SparkSession, location: str) -> DataFrame:
    """cod for cash on delivery, missing_token for a gateway order without a payment token,
    otherwise ready."""
    return orders.payment_readiness(load_shop(spark, location).shop_orders)


def recent_orders(spark: SparkSession, location: str, k: int = 10) -> DataFrame:
    """The k newest orders not cancelled (NULL status excluded), with line count."""
    shop = load_shop(spark, location)
    return orders.recent_orders(shop.shop_orders, shop.order_items, k)


def page_orders(
    spark: SparkSession, location: str, page: int = 3, limit: int = 20, status: str | None = "pending"
) -> DataFrame:
    """One page of orders, newest first; total_count ignores the status filter."""
    return orders.page_orders(load_shop(spark, location).shop_orders, page, limit, status)


def orders_by_key(spark: SparkSession, location: str) -> DataFrame:
    """Resolve the order keys named by the admin action feed and gateway replies."""
    shop = load_shop(spark, location)
    keys = shop.order_actions.select(F.col("order_id").cast("string").alias("key")).unionByName(
        shop.gateway_results.select(F.col("order_number").alias("key"))
    )
    return orders.orders_by_key(shop.shop_orders, keys)


def payment_status_lookup(spark: SparkSession, location: str) -> DataFrame:
    """Stored payment state of every order the gateway has notified about."""
    shop = load_shop(spark, location)
    return orders.payment_status_lookup(shop.shop_orders, shop.payment_notifications)


def _searched(spark: SparkSession, location: str, name: str, term: str | None) -> DataFrame:
    """A stored table, without the files that its index knows not to hold `term`."""
    files = text_index.files_with(spark, location, name, term)
    return load_table(spark, location, name, only=None if files is None else text_index.stored_file(name).isin(files))


def filter_orders(
    spark: SparkSession, location: str, status: str | None = "pending", term: str = " NUR "
) -> DataFrame:
    """Exact status filter AND a search over number, customer name and phone."""
    return orders.filter_orders(_searched(spark, location, "shop_orders", term), status, term)


def list_products(spark: SparkSession, location: str) -> DataFrame:
    """Catalogue columns without cost or stock, newest first (NULL last)."""
    return catalog.list_products(load_shop(spark, location).products)


def active_catalog(spark: SparkSession, location: str, limit: int = 10) -> DataFrame:
    """The first `limit` active products by id."""
    return catalog.active_catalog(load_shop(spark, location).products, limit)


def products_by_id(spark: SparkSession, location: str) -> DataFrame:
    """Look up the products named by the catalogue change feed."""
    shop = load_shop(spark, location)
    return catalog.products_by_id(shop.products, shop.product_changes.select("id"))


def search_catalog(spark: SparkSession, location: str, term: str = "  BALADO ") -> DataFrame:
    """Active products whose name, description or category contains the term."""
    return catalog.search_catalog(load_shop(spark, location).products, term)


def filter_products(
    spark: SparkSession, location: str, term: str = "keju", status: str = "active",
    category: str = "Makanan",
) -> DataFrame:
    """Text match AND exact status AND exact category; `all` disables a filter."""
    return catalog.filter_products(load_shop(spark, location).products, term, status, category)


def upsert_products(spark: SparkSession, location: str) -> DataFrame:
    """Apply product edits and inserts; writes the new catalogue, returns edited rows."""
    shop = load_shop(spark, location)
    w = RunWriter(spark, "upsert_products")
    edited = w.stage("edited", catalog.upsert_products(shop.products, shop.product_changes))
    w.stage("products", catalog.products_after_upserts(shop.products, shop.product_changes))
    w.commit()
    return edited


def toggle_products(spark: SparkSession, location: str) -> DataFrame:
    """Status before and after each toggled product's toggles, applied by parity."""
    shop = load_shop(spark, location)
    return catalog.toggle_products(shop.products, shop.product_changes)


def delete_products(spark: SparkSession, location: str) -> DataFrame:
    """Apply guarded deletions; writes the catalogue without deleted products."""
    shop = load_shop(spark, location)
    w = RunWriter(spark, "delete_products")
    outcome = w.stage(
        "outcomes", catalog.delete_products(shop.products, shop.product_changes, shop.order_items)
    )
    w.stage("products", shop.products.join(outcome.filter("deleted").select("id"), "id", "left_anti"))
    w.commit()
    return outcome


def catalogue_change_apply(spark: SparkSession, location: str) -> DataFrame:
    """The catalogue after a feed of inserts, updates, toggles and deletes."""
    shop = load_shop(spark, location)
    return catalog.catalogue_after_changes(shop.products, shop.product_changes, shop.order_items)


def list_users(spark: SparkSession, location: str) -> DataFrame:
    """Accounts newest first with an active flag."""
    return accounts.list_users(load_shop(spark, location).accounts)


def users_by_key(spark: SparkSession, location: str) -> DataFrame:
    """Look up the accounts for the emails named in the account change feed."""
    shop = load_shop(spark, location)
    return accounts.users_by_key(shop.accounts, shop.account_changes.select(F.col("email").alias("key")))


def search_users(spark: SparkSession, location: str, term: str = " GUN") -> DataFrame:
    """Accounts whose name, email or phone contains the term, ignoring case."""
    return accounts.search_users(_searched(spark, location, "accounts", term), term)


def email_conflicts(spark: SparkSession, location: str) -> DataFrame:
    """Requests whose email belongs to an existing account (for edits, another one)."""
    shop = load_shop(spark, location)
    return accounts.email_conflicts(shop.account_changes, shop.accounts)


def register_accounts(spark: SparkSession, location: str) -> DataFrame:
    """Outcome per registration; appends accepted accounts with new ids."""
    shop = load_shop(spark, location)
    w = RunWriter(spark, "register_accounts")
    outcome = w.stage("outcomes", accounts.register_accounts(shop.account_changes, shop.accounts))
    w.stage("accounts", shop.accounts.unionByName(accounts.new_accounts(shop.accounts, outcome)))
    w.commit()
    return outcome.drop("ts")


def update_accounts(spark: SparkSession, location: str) -> DataFrame:
    """Apply admin edits; writes the new accounts table and the refused edits."""
    shop = load_shop(spark, location)
    w = RunWriter(spark, "update_accounts")
    reviewed = w.stage("reviewed", accounts.review_updates(shop.account_changes, shop.accounts))
    changed = w.stage("changed", accounts.winning_updates(reviewed))
    w.stage("refused", reviewed.filter(F.col("reason").isNotNull()).select("seq", "id", "reason"))
    w.stage("accounts", accounts.apply_account_rows(shop.accounts, changed))
    w.commit()
    return changed


def update_profiles(spark: SparkSession, location: str) -> DataFrame:
    """Outcome per profile change; writes accounts with the latest accepted profile."""
    shop = load_shop(spark, location)
    w = RunWriter(spark, "update_profiles")
    outcome = w.stage("outcomes", accounts.update_profiles(shop.account_changes, shop.accounts))
    latest = latest_per_key(
        outcome.filter("accepted").select("id", "seq", "name", "email", "phone").join(
            shop.account_changes.select("seq", F.col("ts").alias("updated_at")), "seq"
        ), "id",
    ).drop("seq")
    w.stage("accounts", accounts.apply_account_rows(shop.accounts, latest))
    w.commit()
    return outcome


def toggle_accounts(spark: SparkSession, location: str) -> DataFrame:
    """Final status and role of each toggled account, applied by parity."""
    shop = load_shop(spark, location)
    return accounts.toggle_accounts(shop.account_changes, shop.accounts)


def delete_accounts(spark: SparkSession, location: str) -> DataFrame:
    """Apply guarded deletions; writes the accounts without deleted ones."""
    shop = load_shop(spark, location)
    w = RunWriter(spark, "delete_accounts")
    outcome = w.stage(
        "outcomes", accounts.delete_accounts(shop.account_changes, shop.accounts, shop.shop_orders)
    )
    w.stage("accounts", shop.accounts.join(outcome.filter("deleted").select("id"), "id", "left_anti"))
    w.commit()
    return outcome


def account_change_apply(spark: SparkSession, location: str) -> DataFrame:
    """Accounts after a feed of registrations, edits, profile changes, toggles and guarded
    deletions."""
    shop = load_shop(spark, location)
    return accounts.accounts_after_changes(shop.account_changes, shop.accounts, shop.shop_orders)


def validate_checkouts(spark: SparkSession, location: str) -> DataFrame:
    """First failed rule per request; nothing is written."""
    return intake.validate_checkouts(load_shop(spark, location).checkouts)


def _last_order_id(shop: Shop) -> int:
    return shop.shop_orders.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]


def checkout_intake(spark: SparkSession, location: str) -> DataFrame:
    """Validate and ingest checkouts; publishes orders, lines, products and rejects together."""
    shop = load_shop(spark, location)
    w = RunWriter(spark, "checkout_intake")
    tables = intake.ingest_checkouts(shop.checkouts, shop.products, _last_order_id(shop), w.stage)
    w.commit()
    return tables["outcomes"]


def payment_request_export(spark: SparkSession, location: str) -> DataFrame:
    """Gateway payment requests; written as JSON documents for the gateway."""
    requests = intake.payment_requests(load_shop(spark, location).checkouts)
    w = RunWriter(spark, "payment_request_export")
    staged = w.stage("requests_table", requests)
    staged.write.json(f"{w.run}/requests")
    w.commit()
    return staged


def _write_changed_orders(w: RunWriter, orders: DataFrame, changes: DataFrame) -> None:
    """Writes `shop_orders`, the headers of every month in which an order changes, and
    `months`, the months that they replace."""
    months = w.stage("months", months_of(orders, changes))
    touched = within(with_month(orders), months)
    w.stage("shop_orders", payments.updated_orders(touched, changes), PARTITION_COLUMN)


def gateway_result_intake(spark: SparkSession, location: str) -> DataFrame:
    """Apply token replies; writes the order headers of the months touched."""
    shop = load_shop(spark, location)
    w = RunWriter(spark, "gateway_result_intake")
    changed = w.stage("changed", intake.apply_gateway_results(shop.gateway_results, shop.shop_orders))
    _write_changed_orders(w, shop.shop_orders, changed)
    w.commit()
    return changed


def payment_log(spark: SparkSession, location: str) -> DataFrame:
    """Log rows for notifications that name an order; duplicates stay."""
    return payments.payment_log_rows(load_shop(spark, location).payment_notifications)


def payment_notification_intake(spark: SparkSession, location: str) -> DataFrame:
    """Log notifications and apply the latest per order; publishes log and headers."""
    shop = load_shop(spark, location)
    w = RunWriter(spark, "payment_notification_intake")
    w.stage("payment_log", payments.payment_log_rows(shop.payment_notifications))
    changed = w.stage("changed", payments.apply_notifications(shop.payment_notifications, shop.shop_orders))
    _write_changed_orders(w, shop.shop_orders, changed)
    w.commit()
    return changed


def manual_payment_log(spark: SparkSession, location: str) -> DataFrame:
    """Log rows for manually posted callbacks with `body` and `query` fields."""
    shop = load_shop(spark, location)
    return payments.manual_payment_log(shop.payment_callbacks)


def apply_status_changes(spark: SparkSession, location: str) -> DataFrame:
    """Apply admin status changes; publishes per-request outcomes and headers."""
    shop = load_shop(spark, location)
    w = RunWriter(spark, "apply_status_changes")
    reviewed = w.stage("outcomes", lifecycle.review_status_changes(shop.order_actions, shop.shop_orders))
    changed = w.stage("changed", lifecycle.applied_status_changes(reviewed))
    _write_changed_orders(w, shop.shop_orders, changed)
    w.commit()
    return changed


def order_shortcuts(spark: SparkSession, location: str, requests: DataFrame) -> DataFrame:
    """Apply the admin's shortcut `requests` to the stored orders; writes the log of each and
    the headers of the months touched."""
    orders_ = load_shop(spark, location).shop_orders
    w = RunWriter(spark, "order_shortcuts")
    log = w.stage("log", lifecycle.order_shortcuts(requests, orders_))
    _write_changed_orders(w, orders_, lifecycle.last_shortcuts(log))
    w.commit()
    return log.drop("ts")


def apply_cancellations(spark: SparkSession, location: str) -> DataFrame:
    """Apply customer cancellations; writes updated headers with status and notes."""
    shop = load_shop(spark, location)
    w = RunWriter(spark, "apply_cancellations")
    outcomes = w.stage("outcomes", lifecycle.apply_cancellations(shop.order_actions, shop.shop_orders))
    _write_changed_orders(w, shop.shop_orders, lifecycle.cancelled_orders(outcomes))
    w.commit()
    return outcomes.select("seq", "order_id", "accepted")


def order_action_replay(spark: SparkSession, location: str) -> DataFrame:
    """Final status of each order after notifications, admin status changes and customer
    cancellations in their order of arrival; writes the updated order headers."""
    shop = load_shop(spark, location)
    w = RunWriter(spark, "order_action_replay")
    events = (shop.payment_notifications, shop.order_actions, shop.request_log)
    last_set, cancels = lifecycle.arrived_changes(shop.shop_orders, *events)
    arrived = w.stage("last_changes", last_set), w.stage("cancellations", cancels)
    final = w.stage("outcomes", lifecycle.order_event_replay(shop.shop_orders, *events, arrived))
    reasons = w.stage("cancel_reasons", lifecycle.cancel_reasons(*arrived))
    w.stage("shop_orders", lifecycle.replayed_orders(shop.shop_orders, final, *events, arrived, reasons))
    w.commit()
    return final


def delete_orders(spark: SparkSession, location: str) -> DataFrame:
    """Purge cancelled orders with their lines; writes what remains of their months."""
    shop = load_shop(spark, location)
    w = RunWriter(spark, "delete_orders")
    keys = w.stage(
        "keys", shop.shop_orders.filter(F.col("status") == "cancelled").select(F.col("id").alias("order_id"))
    )
    outcome = w.stage("outcomes", lifecycle.delete_orders(shop.shop_orders, shop.order_items, keys))
    months = w.stage("months", months_of(shop.shop_orders, keys.select(F.col("order_id").alias("id"))))
    kept_orders, kept_items = lifecycle.remaining_after_delete(
        within(with_month(shop.shop_orders), months),
        within(lines_with_month(shop.order_items, shop.shop_orders), months), keys,
    )
    w.stage("shop_orders", kept_orders, PARTITION_COLUMN)
    w.stage("order_items", kept_items, PARTITION_COLUMN)
    w.commit()
    return outcome


def revenue_restatement(spark: SparkSession, location: str) -> DataFrame:
    """Bring stored daily sums up to date with the admin's status changes; returns how far
    each affected month moves."""
    shop = load_shop(spark, location)
    w = RunWriter(spark, "revenue_restatement")
    before = w.stage("days_before", stored_days.day_sums(*_facts(spark, location)), PARTITION_COLUMN)
    changes = w.stage("changes", lifecycle.apply_status_changes(shop.order_actions, shop.shop_orders))
    months = w.stage("months", stored_days.moved_months(shop.shop_orders, changes))
    after = w.stage("days", stored_days.restated_days(
        before, shop.shop_orders, shop.order_items, shop.products, changes, months
    ), PARTITION_COLUMN)
    w.commit()
    return stored_days.restatement(months, before, after)


def shop_load_audit(spark: SparkSession, location: str) -> DataFrame:
    """Rows the original table definitions would refuse, per table and kind."""
    shop = load_shop(spark, location)
    return lifecycle.load_audit(shop.shop_orders, shop.order_items)


def apply_stock(spark: SparkSession, location: str) -> DataFrame:
    """Replay order lines against stock; writes the products with closing stock."""
    shop = load_shop(spark, location)
    w = RunWriter(spark, "apply_stock")
    demands = w.stage("demands", lifecycle.stock_demands(shop.order_items, shop.shop_orders))
    result = w.stage("stock_replay", lifecycle.replay_demands(shop.products, demands, w.stage))
    w.stage("products", shop.products.join(result.select("id", "closing_stock"), "id", "left").withColumn(
        "stock", F.coalesce("closing_stock", "stock")
    ).drop("closing_stock"))
    w.commit()
    return result


def cart_lines(spark: SparkSession, location: str) -> DataFrame:
    """One row per (cart_id, product_id) line present after the last event."""
    shop = load_shop(spark, location)
    return carts.cart_lines(shop.cart_events, shop.products)


def cart_totals(spark: SparkSession, location: str) -> DataFrame:
    """Per cart: units, total at current prices and the checkout item list."""
    shop = load_shop(spark, location)
    return carts.cart_totals(carts.cart_lines(shop.cart_events, shop.products), shop.products)


def report_calendar(spark: SparkSession, location: str) -> DataFrame:
    """Date dimension over the order history."""
    return periods.report_calendar(load_shop(spark, location).shop_orders)


def order_display(spark: SparkSession, location: str) -> DataFrame:
    """Order export: ORD code, receipt code, rupiah total and status labels."""
    return exports.order_display(load_shop(spark, location).shop_orders)


def user_display(spark: SparkSession, location: str) -> DataFrame:
    """Account export: USR code, handle, initial, role and status labels."""
    return exports.user_display(load_shop(spark, location).accounts)


def product_display(spark: SparkSession, location: str) -> DataFrame:
    """Catalogue export: code, rupiah price, fallbacks and a status label."""
    return exports.product_display(load_shop(spark, location).products)


def finance_report_export(spark: SparkSession, location: str) -> DataFrame:
    """Write one JSON document per week, month and year; returns the written documents."""
    docs = exports.report_documents(*_facts(spark, location))
    w = RunWriter(spark, "finance_report_export")
    docs.write.partitionBy("grain").json(f"{w.run}/reports")
    w.commit()
    return spark.read.schema(docs.schema).json(f"{w.run}/reports").select(*docs.columns)


def revenue_display(spark: SparkSession, location: str) -> DataFrame:
    """Export form of period measures: Indonesian labels, rupiah and compact amounts."""
    return exports.revenue_display(exports.period_summaries(*_facts(spark, location)))


def payment_log_stream(spark: SparkSession, location: str) -> DataFrame:
    """Run the payment log stream over the notification feed until it is drained;
    returns the log it appended."""
    run = new_run(spark, "payment_log_stream")
    feed = read_feed(spark, location, "payment_notifications", "payment_notifications.parquet")
    stream_payments.start_payment_log(feed, f"{run}/log", f"{run}/checkpoint").awaitTermination()
    return spark.read.schema(PAYMENT_LOG).parquet(f"{run}/log")


def payment_state_stream(spark: SparkSession, location: str) -> DataFrame:
    """Run the payment state stream until drained; returns the current states."""
    run = new_run(spark, "payment_state_stream")
    feed = read_feed(spark, location, "payment_notifications", "payment_notifications.parquet")
    stream_payments.start_payment_state(spark, feed, f"{run}/states", f"{run}/checkpoint").awaitTermination()
    return stream_payments.current_payment_states(spark, f"{run}/states")


def checkout_stream(spark: SparkSession, location: str) -> DataFrame:
    """Run the checkout intake stream until drained; returns every request's outcome."""
    shop = load_shop(spark, location)
    run = new_run(spark, "checkout_stream")
    feed = read_feed(spark, location, "checkouts", "checkouts.parquet")
    stream_checkouts.start_checkout_stream(
        spark, feed, shop.products, f"{run}/out", f"{run}/checkpoint", _last_order_id(shop)
    ).awaitTermination()
    return stream_checkouts.stream_outcomes(spark, f"{run}/out")


def daily_report(spark: SparkSession, location: str, day: dt.date = REPORT_DATE) -> DataFrame:
    """The measures and net profit of one day; one row of zeros if nothing sold."""
    return finance.daily_report(*_facts(spark, location), day)


def best_sellers(spark: SparkSession, location: str, as_of: dt.date = REPORT_DATE, k: int = 5) -> DataFrame:
    """The k best sellers by units in the week of `as_of`, ties to the lower id."""
    return finance.best_sellers(*_facts(spark, location), as_of, k)


def top_product_units(spark: SparkSession, location: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Units summed over the week's k best sellers (0 when nothing sold)."""
    return finance.top_product_units(*_facts(spark, location), as_of)


def customer_orders_by_key(spark: SparkSession, location: str) -> DataFrame:
    """Customers' lookups of their own orders; other customers' orders stay hidden."""
    shop = load_shop(spark, location)
    return orders.customer_orders_by_key(shop.order_lookups, shop.shop_orders)


def users_by_id(spark: SparkSession, location: str, role: str | None = "user") -> DataFrame:
    """Profiles of the accounts that asked for an order, only those with the given role."""
    shop = load_shop(spark, location)
    return accounts.users_by_id(shop.accounts, shop.order_lookups, role)


def bought_together(spark: SparkSession, location: str) -> DataFrame:
    """Pairs of products that completed orders hold together, with their lift."""
    shop = load_shop(spark, location)
    return customers.bought_together(shop.shop_orders, shop.order_items)


def customer_cohorts(spark: SparkSession, location: str) -> DataFrame:
    """Retention and spending of accounts by the month of their first purchase."""
    shop = load_shop(spark, location)
    return customers.customer_cohorts(shop.shop_orders, shop.order_items)


def nightly_update(spark: SparkSession, location: str) -> DataFrame:
    """Apply every request feed and publish all tables together; returns what changed in each."""
    shop = load_shop(spark, location)
    w = RunWriter(spark, "nightly_update")
    tables = nightly.updated_shop(shop, _last_order_id(shop), w.stage)
    w.commit()
    return nightly.difference({name: shop.table(name) for name in tables}, tables)


def restock_plan(spark: SparkSession, location: str, as_of: dt.date = RESTOCK_DATE) -> DataFrame:
    """Expected demand of each product in the four weeks from `as_of`, and units to restock."""
    o, i, p = _facts(spark, location)
    return restocking.restock_plan(p, o, i, as_of)


def cart_conversion(spark: SparkSession, location: str, days: int = 7) -> DataFrame:
    """From cart to order: adds of each product that its customers bought within `days`."""
    shop = load_shop(spark, location)
    return customers.cart_conversion(shop.cart_events, shop.accounts, shop.shop_orders, shop.order_items, days)


def payment_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Disagreements between the order book and the payment gateway."""
    shop = load_shop(spark, location)
    return customers.payment_reconciliation(shop.shop_orders, shop.payment_notifications)


def write_shop(spark: SparkSession, location: str) -> DataFrame:
    """Store products, accounts, orders and lines together, the last two by order month;
    returns the rows and ids stored per table and month."""
    shop = load_shop(spark, location)
    names = ["products", "accounts", "shop_orders", "order_items"]
    run = publish.write_shop(spark, {n: shop.table(n) for n in names}, new_run(spark, "write_shop"))
    counts = []
    for name in names:
        stored = load_shop(spark, run).table(name)
        month = F.col("order_month") if "order_month" in stored.columns else F.lit(None).cast("date")
        counts.append(stored.groupBy(month.alias("order_month")).agg(
            F.count("*").alias("rows"), F.count_distinct("id").alias("ids")
        ).select(F.lit(name).alias("table_name"), "order_month", "rows", "ids"))
    return functools.reduce(DataFrame.unionByName, counts)
