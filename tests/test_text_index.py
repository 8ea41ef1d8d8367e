"""Searches and lookups in stored tables find the same rows and read less."""

from __future__ import annotations

import tempfile

import pytest

from tests.support import data_dir, rows_of
from tokodata import jobs
from tokodata.operators import orders
from tokodata.sources import text_index
from tokodata.sources.publish import write_shop
from tokodata.sources.tables import load_shop


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_indexed_searches_find_the_same_rows(spark, scale):
    source = load_shop(spark, data_dir(scale))
    location = write_shop(
        spark, {n: source.table(n).repartition(6) for n in ("accounts", "shop_orders")}, tempfile.mkdtemp(prefix="search-") + "/shop", searchable=True
    )
    order = source.shop_orders.filter("length(order_number) > 20 AND length(customer_name) > 8").first()
    account = source.accounts.filter("length(email) > 12").first()
    terms = {
        "shop_orders": ["", " NUR ", "nu", "%", order.order_number[-9:], f" {order.customer_name[2:9].upper()}", "no such name"],
        "accounts": ["", " GUN", account.email[:11].upper(), "no such name"],
    }
    for term in terms["shop_orders"]:
        for status in ("all", "pending"):
            assert rows_of(jobs.filter_orders(spark, location, status, term)) == rows_of(jobs.filter_orders(spark, data_dir(scale), status, term))
    for term in terms["accounts"]:
        assert rows_of(jobs.search_users(spark, location, term)) == rows_of(jobs.search_users(spark, data_dir(scale), term))
    stored = spark.read.parquet(f"{location}/shop_orders.parquet").select("_metadata.file_path").distinct().count()
    assert 1 <= len(text_index.files_with(spark, location, "shop_orders", order.order_number[-9:])) <= stored / 4
    assert text_index.files_with(spark, location, "shop_orders", "no such name") == []
    assert text_index.files_with(spark, location, "shop_orders", "nur") is None


def rows_scanned(df):
    """Rows that the scan of a plan without exchanges gives to its filter."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().collectLeaves().head().metrics().apply("numOutputRows").value()


def test_lookups_of_few_keys_skip_most_rows(spark):
    source = load_shop(spark, data_dir("sf0.1"))
    location = write_shop(spark, {"shop_orders": source.shop_orders}, tempfile.mkdtemp(prefix="lookup-") + "/shop")
    stored = load_shop(spark, location).shop_orders
    known = stored.filter("order_month = DATE '2024-05-01'").first()
    # A number between stored ones, which only a Bloom filter can rule out.
    near = known.order_number[:-1] + "~"
    keys = spark.createDataFrame([(known.order_number,), (near,), (str(known.id),), ("0" * 30,)], "key string")
    got = orders.orders_by_key(stored, keys)
    assert sorted((r.key, r.id) for r in got.collect()) == sorted([(known.order_number, known.id), (str(known.id), known.id)])
    whole = stored.count()
    assert rows_scanned(orders.narrowed(stored, spark.createDataFrame([(None, known.order_number)], "id long, order_number string"))) < whole / 20
    assert rows_scanned(orders.narrowed(stored, spark.createDataFrame([(None, near)], "id long, order_number string"))) == 0
    assert orders.narrowed(stored, stored.select("id", "order_number")) is stored
