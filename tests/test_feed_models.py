"""Change feeds without a fixed output, against sequential models that apply
each request in turn."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest

from tests.support import data_dir
from tokodata import jobs

LATE = dt.datetime(9999, 12, 31, 23, 59, 59)
STATUSES = {"pending", "confirmed", "processing", "completed", "cancelled"}
DEFAULT_IMAGE = "/images/default-product.jpg"


def table(scale, name):
    return pq.read_table(f"{data_dir(scale)}/{name}.parquet").to_pylist()


def gateway(status, fraud):
    ok = fraud in (None, "", "accept")
    if status == "capture":
        return ("completed", "paid") if ok else ("challenge", "pending")
    if status == "settlement":
        return "completed", "paid"
    if status in ("deny", "expire", "cancel"):
        return "cancelled", status
    return "pending", "pending"


def blank(v):
    return v is None or v.strip() == ""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_order_replay_matches_model(spark, scale):
    orders = {o["id"]: o for o in table(scale, "shop_orders")}
    by_number = {}
    for o in orders.values():
        by_number.setdefault(o["order_number"], []).append(o["id"])
    events = []
    arrived = {"notification_seq": {}, "action_seq": {}}
    for r in table(scale, "request_log"):
        for feed, first in arrived.items():
            if r[feed] is not None:
                first[r[feed]] = min(first.get(r[feed], r["arrival"]), r["arrival"])
    seen = set()
    for n in table(scale, "payment_notifications"):
        at = arrived["notification_seq"].get(n["seq"])
        if n["seq"] in seen or n["order_id"] in (None, "") or at is None:
            continue
        seen.add(n["seq"])
        for oid in by_number.get(n["order_id"], []):
            events.append(((at, 0), oid, "gw", gateway(n["transaction_status"], n["fraud_status"])))
    for a in table(scale, "order_actions"):
        o, at = orders.get(a["order_id"]), arrived["action_seq"].get(a["seq"])
        if o is None or at is None:
            continue
        if a["action"] == "status" and a["status"] in STATUSES:
            events.append(((at, 1), a["order_id"], "admin", a["status"]))
        elif a["action"] in ("cancel", "cancel_reason") and a["user_id"] is not None \
                and a["user_id"] == o["user_id"] and (a["action"] == "cancel" or not blank(a["reason"])):
            events.append(((at, 1), a["order_id"], "cancel", None))
    state = {i: [o["status"], o["payment_status"], False] for i, o in orders.items()}
    for key, oid, kind, value in sorted(events, key=lambda e: e[0]):
        st = state[oid]
        if kind == "gw":
            st[0], st[1], st[2] = value[0], value[1], False
        elif kind == "admin":
            st[0], st[2] = value, False
        elif st[0] == "pending":
            st[0], st[2] = "cancelled", True
    want = {oid: tuple(v) for oid, v in state.items()}
    got = {r.id: (r.status, r.payment_status, r.cancelled_by_customer)
           for r in jobs.order_action_replay(spark, data_dir(scale)).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_catalogue_feed_matches_model(spark, scale):
    products = {p["id"]: dict(p) for p in table(scale, "products")}
    sold = {line["product_id"] for line in table(scale, "order_items")}
    changes = sorted(table(scale, "product_changes"), key=lambda c: c["seq"])
    inserts = [c for c in changes if c["action"] == "insert"]
    base = max(products) if products else 0
    first = min((c["seq"] for c in inserts), default=0)
    cat = dict(products)
    for c in changes:
        a, pid = c["action"], c["id"]
        if a == "insert":
            nid = base + c["seq"] - first + 1
            cat[nid] = {
                "id": nid, "name": c["name"], "description": c["description"], "price": c["price"],
                "image": DEFAULT_IMAGE if c["image"] in (None, "") else c["image"],
                "category": c["category"], "status": c["status"], "unit_cost": None, "stock": 0,
                "created_at": c["ts"], "updated_at": c["ts"],
            }
        elif pid not in cat or pid not in products:
            continue
        elif a == "update":
            p = cat[pid]
            for f in ("name", "description", "price", "category", "status"):
                p[f] = c[f]
            p["image"] = DEFAULT_IMAGE if c["image"] in (None, "") else c["image"]
            p["updated_at"] = c["ts"]
        elif a == "toggle":
            p = cat[pid]
            p["status"] = "inactive" if p["status"] == "active" else "active"
            p["updated_at"] = c["ts"]
        elif a == "delete" and pid not in sold:
            del cat[pid]
    cols = ["id", "name", "description", "price", "image", "category", "status", "unit_cost", "stock",
            "created_at", "updated_at"]
    want = {p["id"]: tuple(p[c] for c in cols) for p in cat.values()}
    got = {r.id: tuple(r[c] for c in cols) for r in jobs.catalogue_change_apply(spark, data_dir(scale)).collect()}
    assert got == want


def trim(v):
    return None if v is None else v.strip()


def norm_email(v):
    return None if blank(v) else v.strip().lower()


def account_outcomes(accounts, changes):
    """Snapshot checks of registrations, admin edits and profile changes."""
    holders = {}
    for a in accounts.values():
        if norm_email(a["email"]) is not None:
            holders.setdefault(norm_email(a["email"]), set()).add(a["id"])
    reg, claimed = {}, set()
    for c in changes:
        if c["action"] not in ("register", "signup"):
            continue
        e = norm_email(c["email"])
        if blank(c["name"]) or blank(c["email"]):
            reg[c["seq"]] = "missing"
        elif e in holders:
            reg[c["seq"]] = "email_taken"
        elif e in claimed:
            reg[c["seq"]] = "duplicate"
        else:
            claimed.add(e)
            reg[c["seq"]] = None
    upd, claimant = {}, {}
    for c in changes:
        if c["action"] != "update" or c["id"] not in accounts:
            continue
        e = norm_email(c["email"])
        if e is not None and holders.get(e, set()) - {c["id"]}:
            upd[c["seq"]] = "email_taken"
            continue
        if e is not None:
            claimant.setdefault(e, c["id"])
            if claimant[e] != c["id"]:
                upd[c["seq"]] = "email_claimed"
                continue
        upd[c["seq"]] = None
    prof = {}
    for c in changes:
        if c["action"] != "profile":
            continue
        errs = []
        if blank(c["name"]):
            errs.append("name_required")
        if blank(c["email"]):
            errs.append("email_required")
        if not errs:
            if holders.get(norm_email(c["email"]), set()) - {c["id"]}:
                errs.append("email_taken")
            if c["id"] not in accounts:
                errs.append("unknown_account")
        prof[c["seq"]] = ", ".join(errs) or None
    return reg, upd, prof


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_account_feed_matches_model(spark, scale):
    accounts = {a["id"]: dict(a) for a in table(scale, "accounts")}
    owners = {o["user_id"] for o in table(scale, "shop_orders")}
    changes = sorted(table(scale, "account_changes"), key=lambda c: c["seq"])
    reg, upd, prof = account_outcomes(accounts, changes)
    accepted_regs = [s for s, r in reg.items() if r is None]
    base, first = max(accounts), min(accepted_regs, default=0)
    state = {k: dict(v) for k, v in accounts.items()}
    for c in changes:
        a, i = c["action"], c["id"]
        if a in ("register", "signup") and reg[c["seq"]] is None:
            nid = base + c["seq"] - first + 1
            state[nid] = {
                "id": nid, "name": trim(c["name"]), "email": trim(c["email"]),
                "phone": None if blank(c["phone"]) else trim(c["phone"]),
                "role": "user" if a == "signup" or c["role"] in (None, "") else c["role"],
                "status": "active" if a == "signup" or c["status"] in (None, "") else c["status"],
                "created_at": c["ts"], "updated_at": None,
            }
        elif i not in state or i not in accounts:
            continue
        elif a == "update" and upd.get(c["seq"]) is None:
            s = state[i]
            s.update(name=trim(c["name"]), email=trim(c["email"]), phone=trim(c["phone"]),
                     role=trim(c["role"]), status="active" if c["status"] in (None, "") else c["status"],
                     updated_at=c["ts"])
        elif a == "profile" and prof.get(c["seq"]) is None:
            s = state[i]
            s.update(name=trim(c["name"]), email=trim(c["email"]),
                     phone=None if blank(c["phone"]) else trim(c["phone"]), updated_at=c["ts"])
        elif a == "toggle_status":
            s = state[i]
            s.update(status="inactive" if s["status"] == "active" else "active", updated_at=c["ts"])
        elif a == "toggle_role":
            s = state[i]
            s.update(role="user" if s["role"] == "admin" else "admin", updated_at=c["ts"])
        elif a == "delete" and i not in owners:
            del state[i]
    cols = ["id", "name", "email", "phone", "role", "status", "created_at", "updated_at"]
    want = {s["id"]: tuple(s[c] for c in cols) for s in state.values()}
    got = {r.id: tuple(r[c] for c in cols) for r in jobs.account_change_apply(spark, data_dir(scale)).collect()}
    assert got == want
    reg_got = {r.seq: r.reason for r in jobs.register_accounts(spark, data_dir(scale)).collect()}
    assert reg_got == reg
    prof_got = {r.seq: r.errors for r in jobs.update_profiles(spark, data_dir(scale)).collect()}
    assert prof_got == prof
