"""Order-dependent jobs against plain sequential models of the same rules.

Each model replays its input one row at a time in order, the way the shop
applies requests one by one; the Spark jobs must agree on whole tables.
"""

from __future__ import annotations

import datetime as dt
import random
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import data_dir
from tokodata import jobs
from tokodata.operators import lifecycle
from tokodata.plans.stock import replay_stock

LATE = dt.datetime(9999, 12, 31, 23, 59, 59)


def table(scale, name):
    return pq.read_table(f"{data_dir(scale)}/{name}.parquet").to_pylist()


def stock_model(opening: int, quantities: list[int]) -> tuple[int, int, int]:
    left, applied = opening, 0
    for q in quantities:
        if left >= q:
            left -= q
            applied += 1
    return left, applied, len(quantities) - applied


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_apply_stock_matches_sequential_model(spark, scale):
    products = table(scale, "products")
    orders = {o["id"]: o["created_at"] for o in table(scale, "shop_orders")}
    ids = {p["id"] for p in products}
    seen, lines = set(), {}
    for line in table(scale, "order_items"):
        if line["id"] in seen:
            continue
        seen.add(line["id"])
        q = line["quantity"]
        if q is None or q <= 0 or line["product_id"] not in ids or line["order_id"] not in orders:
            continue
        when = orders[line["order_id"]] or LATE
        lines.setdefault(line["product_id"], []).append((when, line["id"], q))
    want = {}
    for p in products:
        ordered = [q for _, _, q in sorted(lines.get(p["id"], []))]
        want[p["id"]] = (p["stock"] or 0, *stock_model(p["stock"] or 0, ordered))
    got = {r.id: (r.opening_stock, r.closing_stock, r.lines_applied, r.lines_skipped)
           for r in jobs.apply_stock(spark, data_dir(scale)).collect()}
    assert got == want


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 2), st.integers(0, 40), st.integers(1, 9)),
        min_size=0, max_size=60,
    ),
    st.lists(st.integers(0, 30), min_size=3, max_size=3),
)
def test_replay_stock_small_inputs(spark, demands, openings):
    rows = [(p, t, i, q) for i, (p, t, q) in enumerate(demands)]
    df = spark.createDataFrame(rows or [(0, 0, 0, 1)], "product_id long, o1 long, o2 long, quantity long")
    if not rows:
        df = df.limit(0)
    stock = spark.createDataFrame([(p, s) for p, s in enumerate(openings)], "product_id long, opening_stock long")
    # Tiny slices force many slices per product, so the composition path runs.
    out = replay_stock(df, stock, F.floor(F.col("o1") / 3), F.floor(F.col("o1") / 9))
    got = {r.product_id: (r.closing_stock, r.lines_applied, r.lines_skipped) for r in out.collect()}
    want = {}
    for p, s in enumerate(openings):
        qs = [q for _, _, q in sorted((t, i, q) for (pp, t, i, q) in rows if pp == p)]
        want[p] = stock_model(s, qs)
    assert got == want


def test_replay_of_large_stocks_and_quantities(spark):
    rnd = random.Random(8)
    openings = [rnd.choice([0, 300, 2**rnd.randint(8, 41), rnd.randint(0, 2**41)]) for _ in range(300)]
    rows = []
    for p, opening in enumerate(openings):
        for i in range(rnd.randint(0, 60)):
            q = rnd.choice([rnd.randint(1, 9), 2**rnd.randint(0, 40), rnd.randint(1, 2**40), opening // rnd.randint(2, 9) + 1, opening // 2 + i])
            rows.append((p, rnd.randint(0, 40), i, max(q, 1)))
    df = spark.createDataFrame(rows, "product_id long, o1 long, o2 long, quantity long")
    stock = spark.createDataFrame(list(enumerate(openings)), "product_id long, opening_stock long")
    lines = {}
    for p, t, i, q in sorted(rows):
        lines.setdefault(p, []).append(q)
    got = {r.product_id: (r.closing_stock, r.lines_applied, r.lines_skipped)
           for r in replay_stock(df, stock, F.floor(F.col("o1") / 3), F.floor(F.col("o1") / 9)).collect()}
    assert got == {p: stock_model(s, lines.get(p, [])) for p, s in enumerate(openings)}


def test_stock_of_two_billion(spark):
    # Each line that does not fit is followed by one that does, down to the last unit.
    quantities = [1, 3_000_000_000, 5] + [x for k in range(30, -1, -1) for x in (2**k + 2**(k - 1) if k else 2, 2**k)]
    df = spark.createDataFrame([(1, i, 0, q) for i, q in enumerate(quantities)], "product_id long, o1 long, o2 long, quantity long")
    for opening in (2_000_000_000, 2**31 + 5, 3_000_000_005):
        stock = spark.createDataFrame([(1, opening)], "product_id long, opening_stock long")
        row = replay_stock(df, stock, F.floor(F.col("o1") / 4), F.floor(F.col("o1") / 16)).first()
        assert (row.closing_stock, row.lines_applied, row.lines_skipped) == stock_model(opening, quantities)


def test_stock_of_orders_without_a_time(spark):
    # Line ids lie far apart, so lines without a time fall into many slices.
    quantities = [(i * 7) % 11 + 1 for i in range(60)]
    items = spark.createDataFrame(
        [(i * 9_876_543, 1 + i % 2, 5, q) for i, q in enumerate(quantities)], "id long, order_id long, product_id long, quantity long"
    )
    orders = spark.createDataFrame([(1, None), (2, None)], "id long, created_at timestamp_ntz")
    for opening in (0, 40, 95, 1000):
        products = spark.createDataFrame([(5, opening)], "id long, stock long")
        row = lifecycle.apply_stock(products, items, orders).first()
        assert (row.closing_stock, row.lines_applied, row.lines_skipped) == stock_model(opening, quantities)


def cart_model(events, active):
    carts: dict[int, dict[int, int]] = {}
    for e in sorted(events, key=lambda e: e["seq"]):
        cart = carts.setdefault(e["cart_id"], {})
        p, a = e["product_id"], e["action"]
        if a == "add" and p in active:
            cart[p] = cart.get(p, 0) + 1
        elif a == "change" and p in cart and e["delta"] is not None:
            cart[p] += e["delta"]
            if cart[p] <= 0:
                del cart[p]
        elif a == "remove":
            cart.pop(p, None)
        elif a == "reset":
            cart.clear()
    return {(c, p): q for c, lines in carts.items() for p, q in lines.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cart_lines_match_sequential_model(spark, scale):
    events = {e["seq"]: e for e in table(scale, "cart_events")}.values()
    active = {p["id"] for p in table(scale, "products") if p["status"] == "active"}
    want = cart_model(events, active)
    got = {(r.cart_id, r.product_id): r.quantity for r in jobs.cart_lines(spark, data_dir(scale)).collect()}
    assert got == want


def leading_int(text):
    if text is None:
        return None
    m = re.match(r"^\s*([+-]?[0-9]+)", text)
    return int(m.group(1)) if m else None


def checkout_model(c):
    def empty(v):
        return v is None or v == ""

    if empty(c["name"]) or empty(c["phone"]) or empty(c["address"]) or not c["items"]:
        return "incomplete"
    if not re.fullmatch(r"08[0-9]{8,13}", c["phone"]):
        return "phone"
    t = leading_int(c["total"])
    if t is None or t <= 0:
        return "total"
    for item in c["items"]:
        item = item or {"price": None, "quantity": None, "name": None}
        p, q = leading_int(item["price"]), leading_int(item["quantity"])
        if p is None or p <= 0:
            return "price"
        if q is None or q <= 0:
            return "quantity"
        if item["name"] is None:
            return "item_name"
    return None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_checkout_validation_matches_model(spark, scale):
    rows = table(scale, "checkouts")
    want = {c["seq"]: checkout_model(c) for c in rows}
    got = {r.seq: r.error for r in jobs.validate_checkouts(spark, data_dir(scale)).collect()}
    assert got == want
    outcomes = {r.seq: r for r in jobs.checkout_intake(spark, data_dir(scale)).collect()}
    for c in rows:
        o = outcomes[c["seq"]]
        assert o.accepted == (want[c["seq"]] is None)
        if o.accepted:
            assert o.total == leading_int(c["total"]) and o.item_count == len(c["items"])
        else:
            assert o.total is None and o.item_count is None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_payment_requests_match_model(spark, scale):
    want = {}
    for c in table(scale, "checkouts"):
        if c["payment"] != "midtrans" or checkout_model(c) is not None:
            continue
        name = c["name"].strip()
        first, _, rest = name.partition(" ")
        want[c["seq"]] = (
            leading_int(c["total"]), first, rest, c["phone"] + "@customer.com", c["address"].strip(),
            tuple((i["product_id"], leading_int(i["price"]), leading_int(i["quantity"]),
                   None if i["name"] is None else i["name"][:50]) for i in c["items"]),
        )
    got = {
        r.seq: (r.amount, r.first_name, r.last_name, r.email, r.address,
                tuple((i.id, i.price, i.quantity, i.name) for i in r["items"]))
        for r in jobs.payment_request_export(spark, data_dir(scale)).collect()
    }
    assert got == want


@settings(max_examples=25, deadline=None)
@given(st.lists(
    st.tuples(st.integers(1, 2), st.integers(1, 3),
              st.sampled_from(["add", "add", "change", "change", "remove", "reset"]),
              st.sampled_from([1, -1, -1, 3, None, 2_000_000_000, -2_000_000_000, -2**31, 0])),
    min_size=0, max_size=60,
))
def test_cart_fold_small_inputs(spark, events):
    from tokodata.operators.carts import cart_lines

    rows = [
        (seq + 1, dt.datetime(2024, 1, 1), cart, None if action == "reset" else product, action,
         delta if action == "change" else None)
        for seq, (cart, product, action, delta) in enumerate(events)
    ]
    schema = "seq long, ts timestamp_ntz, cart_id long, product_id long, action string, delta int"
    df = spark.createDataFrame(rows or [(0, dt.datetime(2024, 1, 1), 1, 1, "x", None)], schema)
    if not rows:
        df = df.limit(0)
    products = spark.createDataFrame(
        [(1, "active"), (2, "active"), (3, "inactive")], "id long, status string"
    )
    # Slices of 2 and blocks of 2 slices force both composition levels.
    got = {(r.cart_id, r.product_id): r.quantity for r in cart_lines(df, products, 2, 2).collect()}
    dicts = [dict(zip(["seq", "ts", "cart_id", "product_id", "action", "delta"], r)) for r in rows]
    assert got == cart_model(dicts, {1, 2})
