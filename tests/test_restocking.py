"""The demand forecast against repeating the last four weeks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.support import data_dir
from tokodata import jobs
from tokodata.operators.restocking import restock_plan
from tokodata.sources.tables import load_shop


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_forecast_beats_the_last_period(spark, scale):
    rows = jobs.restock_plan(spark, data_dir(scale)).collect()
    assert sum((r.forecast - r.actual) ** 2 for r in rows) <= 0.9 * sum((r.sold_before - r.actual) ** 2 for r in rows)


def test_later_orders_change_no_forecast(spark):
    shop, day = load_shop(spark, data_dir("sf0.01")), dt.date(2024, 6, 3)
    earlier = shop.shop_orders.filter(F.col("created_at") < F.lit(dt.datetime(2024, 6, 3)))

    def forecasts(orders):
        return {r.product_id: round(r.forecast, 6) for r in restock_plan(shop.products, orders, shop.order_items, day).collect()}

    assert forecasts(shop.shop_orders) == forecasts(earlier)
    assert set(forecasts(earlier.limit(0)).values()) == {0.0}
