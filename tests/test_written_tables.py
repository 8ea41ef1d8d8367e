"""The tables that jobs write beside the result they return, read back and compared
with models that apply the job's result to the stored rows one by one."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from tests.support import data_dir
from tokodata import jobs
from tokodata.sources.months import replace_months, with_month
from tokodata.sources.publish import read_published, work_location
from tokodata.sources.tables import load_shop

SCALE = "sf0.01"
CANCEL_NOTE = " | Dibatalkan oleh customer. Alasan: "


def stored(name):
    return pq.read_table(f"{data_dir(SCALE)}/{name}.parquet").to_pylist()


def run(spark, job):
    """The job's result as dicts, and a reader of the tables that this run wrote."""
    folder = os.path.join(work_location(spark), job.__name__)
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    result = [r.asDict(recursive=True) for r in job(spark, data_dir(SCALE)).collect()]
    (written,) = set(os.listdir(folder)) - before
    return result, lambda name: read_published(spark, f"{folder}/{written}", name)


def dicts(df):
    return [r.asDict(recursive=True) for r in df.drop("order_month").collect()]


def in_order(rows):
    return sorted((tuple(sorted(r.items())) for r in rows), key=repr)


def headers_after(spark, written):
    """All order headers once the written months are in place."""
    orders = with_month(load_shop(spark, data_dir(SCALE)).shop_orders)
    return dicts(replace_months(orders, written("months"), written("shop_orders").select(*orders.columns)))


@pytest.mark.parametrize("job", [
    jobs.apply_status_changes, jobs.gateway_result_intake, jobs.payment_notification_intake,
])
def test_changed_headers(spark, job):
    result, written = run(spark, job)
    changes = {r["id"]: r for r in result}
    assert changes
    assert in_order(headers_after(spark, written)) == in_order({**o, **changes.get(o["id"], {})} for o in stored("shop_orders"))


def test_cancelled_headers(spark):
    result, written = run(spark, jobs.apply_cancellations)
    actions = {a["seq"]: a for a in stored("order_actions")}
    taken = {r["order_id"]: actions[r["seq"]] for r in result if r["accepted"]}
    want = stored("shop_orders")
    for order in want:
        if request := taken.get(order["id"]):
            order.update(status="cancelled", updated_at=request["ts"])
            if request["action"] == "cancel_reason":
                order["notes"] = (order["notes"] or "") + CANCEL_NOTE + request["reason"]
    assert taken and in_order(headers_after(spark, written)) == in_order(want)


def test_only_touched_months_are_written(spark):
    orders = load_shop(spark, data_dir(SCALE)).shop_orders
    changed = orders.where("created_at >= '2024-03-05' AND created_at < '2024-03-06'").select("id", "status")
    writer = jobs.RunWriter(spark, "touched")
    jobs._write_changed_orders(writer, orders, changed)
    assert os.listdir(f"{writer.run}/shop_orders")
    months = {n for n in os.listdir(f"{writer.run}/shop_orders") if n.startswith("order_month")}
    assert months == {"order_month=2024-03-01"}


def test_orders_left_after_deletion(spark):
    result, written = run(spark, jobs.delete_orders)
    gone = {r["order_id"] for r in result}
    orders, items = stored("shop_orders"), stored("order_items")
    assert in_order(headers_after(spark, written)) == in_order(o for o in orders if o["id"] not in gone)
    month = {o["id"]: o["created_at"] and o["created_at"].date().replace(day=1) for o in orders}
    replaced = {r.order_month for r in written("months").collect()}
    want = [i for i in items if i["order_id"] not in gone and month.get(i["order_id"]) in replaced]
    assert in_order(dicts(written("order_items"))) == in_order(want)


def test_new_orders_and_lines(spark):
    result, written = run(spark, jobs.checkout_intake)
    accepted = {r["seq"] for r in result if r["accepted"]}
    last = max(o["id"] for o in stored("shop_orders"))
    requests = {c["seq"]: c for c in stored("checkouts")}
    orders = {o["id"] - last: o for o in dicts(written("orders"))}
    assert set(orders) == accepted
    for seq, order in orders.items():
        assert (order["status"], order["payment_status"], order["created_at"]) == ("pending", "pending", requests[seq]["ts"])
        assert order["customer_name"] == requests[seq]["name"].strip()
    lines = dicts(written("order_items"))
    assert len({line["id"] for line in lines}) == len(lines) == sum(len(requests[s]["items"]) for s in accepted)
    for line in lines:
        item = requests[line["order_id"] - last]["items"][line["id"] % 2**20]
        assert line["name"] == item["name"].strip() and line["price"] > 0 and line["quantity"] > 0
    assert {r["seq"]: r["error"] for r in dicts(written("rejects"))} == {r["seq"]: r["error"] for r in result if r["error"]}


def test_products_with_closing_stock(spark):
    result, written = run(spark, jobs.apply_stock)
    left = {r["id"]: r["closing_stock"] for r in result}
    assert in_order(dicts(written("products"))) == in_order({**p, "stock": left[p["id"]]} for p in stored("products"))


@pytest.mark.parametrize("job, table", [(jobs.delete_products, "products"), (jobs.delete_accounts, "accounts")])
def test_rows_left_after_deletion(spark, job, table):
    result, written = run(spark, job)
    gone = {r["id"] for r in result if r["deleted"]}
    assert in_order(dicts(written(table))) == in_order(r for r in stored(table) if r["id"] not in gone)


def test_profile_edits_set_their_time(spark):
    result, written = run(spark, jobs.update_profiles)
    changes = {c["seq"]: c for c in stored("account_changes")}
    last = {r["id"]: r for r in sorted(result, key=lambda r: r["seq"]) if r["accepted"]}
    want = stored("accounts")
    for account in want:
        if edit := last.get(account["id"]):
            account.update({k: edit[k] for k in ("name", "email", "phone")}, updated_at=changes[edit["seq"]]["ts"])
    assert last and in_order(dicts(written("accounts"))) == in_order(want)


def test_admin_edits_and_registrations(spark):
    result, written = run(spark, jobs.update_accounts)
    edits = {r["id"]: r for r in result}
    after = {a["id"]: a for a in dicts(written("accounts"))}
    for account in stored("accounts"):
        assert after[account["id"]] == {**account, **edits.get(account["id"], {})}
    result, written = run(spark, jobs.register_accounts)
    after = dicts(written("accounts"))
    assert len({a["id"] for a in after}) == len(after) == len(stored("accounts")) + sum(r["accepted"] for r in result)


def test_edited_and_inserted_products(spark):
    result, written = run(spark, jobs.upsert_products)
    after = {p["id"]: p for p in dicts(written("products"))}
    for row in result:
        assert {k: after[row["id"]][k] for k in row if k in after[row["id"]]} == {k: v for k, v in row.items() if k in after[row["id"]]}
    assert {p["id"] for p in stored("products")} <= set(after)
