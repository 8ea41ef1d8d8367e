"""Plan properties: built-in expressions only, no cartesian products, and
period filters that reach the Parquet scan."""

from __future__ import annotations

import pytest

from tests.support import data_dir
from tokodata import jobs

ALL_JOBS = [
    "daily_revenue", "weekly_revenue", "monthly_revenue", "yearly_revenue", "profit_loss",
    "weekly_profit_loss", "revenue_detail", "revenue_by_order", "revenue_snapshot", "finance_overview",
    "day_over_day", "revenue_trend", "weekly_profit_trend", "month_summary", "top_products",
    "product_margins", "sales_lines", "costed_lines", "report_calendar", "order_counts", "product_stats",
    "customer_growth", "sales_kpis", "average_order_value", "admin_dashboard", "monthly_order_stats",
    "order_book_totals", "customer_status_counts", "customer_account_stats", "user_stats", "order_lines",
    "orders_with_items", "order_history", "invoices", "payment_readiness", "recent_orders", "page_orders",
    "orders_by_key", "payment_status_lookup", "filter_orders", "list_products", "active_catalog",
    "products_by_id", "search_catalog", "filter_products", "toggle_products", "catalogue_change_apply",
    "list_users", "users_by_key", "search_users", "email_conflicts", "toggle_accounts",
    "account_change_apply", "validate_checkouts", "payment_log", "manual_payment_log",
    "order_action_replay", "shop_load_audit", "cart_lines", "cart_totals", "order_display",
    "user_display", "product_display", "revenue_display", "daily_report", "best_sellers",
    "top_product_units",
]

PERIOD_JOBS = [
    "weekly_revenue", "monthly_revenue", "yearly_revenue", "profit_loss", "revenue_by_order",
    "revenue_snapshot", "finance_overview", "revenue_trend", "weekly_profit_trend", "daily_report",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ALL_JOBS)
def test_no_python_udfs_or_cartesian_products(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, data_dir("sf0.01")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct"):
        assert node not in plan, f"{name} plans {node}"


@pytest.mark.parametrize("name", PERIOD_JOBS)
def test_period_filters_reach_the_scan(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, data_dir("sf0.01")))
    scans = [line for line in plan.splitlines() if "shop_orders.parquet" in line or "PushedFilters" in line]
    assert any("GreaterThanOrEqual(created_" in line for line in scans), name
    assert any("EqualTo(status,completed)" in line for line in scans), name
