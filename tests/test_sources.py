"""Typed loading with defaults, publishing, and global positions."""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tokodata.plans.ordering import with_position
from tokodata.sources.publish import is_published, new_run, publish, read_published, work_location
from tokodata.sources.tables import load_table


def test_absent_columns_take_defaults_and_nulls_stay(spark):
    folder = tempfile.mkdtemp(prefix="conform-")
    t = dt.datetime(2024, 1, 2, 3, 4, 5)
    spark.createDataFrame(
        [(1, "ORD1", t), (2, None, None)], "id long, order_number string, created_at timestamp_ntz"
    ).write.parquet(os.path.join(folder, "shop_orders.parquet"))
    spark.createDataFrame(
        [(10, 1, "Kopi"), (11, 1, None)], "id long, order_id long, product_name string"
    ).write.parquet(os.path.join(folder, "order_items.parquet"))
    orders = {r.id: r for r in load_table(spark, folder, "shop_orders").collect()}
    assert orders[1].total == 0 and orders[1].status == "pending"
    assert orders[2].order_number is None and orders[2].created_at is None
    items = {r.id: r for r in load_table(spark, folder, "order_items").collect()}
    assert items[10].name == "Kopi" and items[11].name is None
    assert items[10].price == 0 and items[10].quantity == 1


def test_explicit_nulls_are_not_defaulted(spark):
    folder = tempfile.mkdtemp(prefix="conform-")
    spark.createDataFrame([(1, None, None)], "id long, total long, status string").write.parquet(
        os.path.join(folder, "shop_orders.parquet")
    )
    row = load_table(spark, folder, "shop_orders").first()
    assert row.total is None and row.status is None


def test_publish_is_all_or_nothing(spark):
    run = new_run(spark, "publish-test")
    assert run.startswith(work_location(spark))
    assert not is_published(spark, run)
    with pytest.raises(FileNotFoundError):
        read_published(spark, run, "a")
    a = spark.range(5).withColumnRenamed("id", "a")
    b = spark.range(3).withColumnRenamed("id", "b")
    publish(spark, {"a": a, "b": b}, run)
    assert is_published(spark, run)
    assert read_published(spark, run, "a").count() == 5
    assert read_published(spark, run, "b").count() == 3


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 5)), st.integers(0, 10_000)),
                min_size=0, max_size=80, unique_by=lambda x: x[1]))
def test_with_position_matches_sorted_order(spark, rows):
    day = dt.datetime(2024, 3, 1)
    timed = [(None if k is None else day + dt.timedelta(minutes=25 * k), i) for k, i in rows]
    df = spark.createDataFrame(timed or [(day, -1)], "created_at timestamp_ntz, id long")
    if not rows:
        df = df.limit(0)
    ranked = with_position(df.repartition(7))
    got = sorted((r.position, r.id) for r in ranked.collect())
    order = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    assert got == [(i + 1, r[1]) for i, r in enumerate(order)]


def test_month_partitioned_shop_prunes_and_matches(spark):
    from tests.support import data_dir
    from tokodata import jobs
    from tokodata.sources.publish import write_shop
    from tokodata.sources.tables import load_shop

    source = load_shop(spark, data_dir("sf0.01"))
    target = tempfile.mkdtemp(prefix="shop-") + "/shop"
    names = ["shop_orders", "order_items", "products", "accounts"]
    write_shop(spark, {n: source.table(n) for n in names}, target)
    assert "order_month=2024-06-01" in os.listdir(f"{target}/shop_orders.parquet")
    for name in ("yearly_revenue", "monthly_revenue", "finance_overview", "orders_with_items"):
        a = sorted(map(tuple, getattr(jobs, name)(spark, data_dir("sf0.01")).collect()), key=repr)
        b = sorted(map(tuple, getattr(jobs, name)(spark, target).collect()), key=repr)
        assert a == b, name
    plan = jobs.monthly_revenue(spark, target)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("PartitionFilters: [isnotnull(order_month") >= 2
    june = {"start": dt.date(2024, 6, 3), "end": dt.date(2024, 6, 30)}
    for job, scans in ((jobs.order_history, 2), (jobs.customer_status_counts, 1), (jobs.revenue_detail, 2)):
        dates = {} if job is jobs.revenue_detail else june
        stored = job(spark, target, **dates)
        assert sorted(map(tuple, job(spark, data_dir("sf0.01"), **dates).collect()), key=repr) == sorted(
            map(tuple, stored.collect()), key=repr
        )
        plan = job(spark, target, **dates)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("PartitionFilters: [isnotnull(order_month") >= scans, job.__name__


ORDER_JOINS = ["orders_with_items", "invoices", "order_history", "yearly_revenue", "daily_revenue", "finance_overview"]


def test_bucketed_orders_join_without_a_shuffle(spark):
    from tests.support import data_dir
    from tokodata import jobs
    from tokodata.sources.publish import register_shop, write_shop
    from tokodata.sources.tables import bucketed_name, load_shop, table_path

    names = ["shop_orders", "order_items", "products", "accounts"]
    source = load_shop(spark, data_dir("odd"))
    target = write_shop(spark, {n: source.table(n) for n in names}, tempfile.mkdtemp(prefix="shop-") + "/shop")
    stored = load_shop(spark, target)
    for name in names:
        columns = source.table(name).columns
        assert sorted(map(repr, stored.table(name).select(columns).collect())) == sorted(map(repr, source.table(name).collect()))

    def shuffles(job, location):
        """Exchanges that deal orders or lines by order id."""
        plan = getattr(jobs, job)(spark, location)._jdf.queryExecution().executedPlan().toString()
        return re.findall(r"Exchange hashpartitioning\((?:oid|order_id)#\d+L?, .*", plan)

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for name in ORDER_JOINS:
            assert shuffles(name, data_dir("odd")) and not shuffles(name, target), name
        # A later session knows the buckets once they are registered.
        for name in ("shop_orders", "order_items"):
            spark.sql(f"DROP TABLE {bucketed_name(table_path(target, name))}")
        assert shuffles("orders_with_items", target)
        register_shop(spark, target)
        assert not shuffles("orders_with_items", target)
        assert jobs.orders_with_items(spark, target).count() == jobs.orders_with_items(spark, data_dir("odd")).count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_checkout_json_round_trip(spark):
    from tests.support import data_dir
    from tokodata.sources.tables import load_table, parse_checkouts

    checkouts = load_table(spark, data_dir("odd"), "checkouts")
    micros = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    as_json = checkouts.select(F.to_json(F.struct(*checkouts.columns), micros).alias("value"))
    back = parse_checkouts(as_json)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, checkouts.collect()))


def test_owned_order_lookup_keeps_only_own_orders(spark):
    from tokodata.operators.orders import orders_by_key

    orders = spark.createDataFrame(
        [(1, "ORD-A", 7, "pending", 10), (2, "ORD-B", 8, "pending", 20), (3, "ORD-C", None, "pending", 30)],
        "id long, order_number string, user_id long, status string, total long",
    )
    keys = spark.createDataFrame(
        [("1", 7), ("1", 8), ("ORD-B", 8), ("ORD-C", 7), ("2", None)], "key string, user_id long"
    )
    got = sorted((r.key, r.id) for r in orders_by_key(orders, keys, owned=True).collect())
    assert got == [("1", 1), ("ORD-B", 2)]
