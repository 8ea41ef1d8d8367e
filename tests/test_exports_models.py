"""Display exports, cart totals and the manual payment log against plain Python."""

from __future__ import annotations

import json
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.support import data_dir
from tests.test_sequential_models import cart_model
from tokodata import jobs

ADMIN_LIST = {"pending": "Pending", "confirmed": "Confirmed", "processing": "Diproses",
              "completed": "Selesai", "cancelled": "Dibatalkan"}
CUSTOMER_LIST = {"pending": "Menunggu", "confirmed": "Dikonfirmasi", "processing": "Diproses",
                 "completed": "Selesai", "cancelled": "Dibatalkan"}
CUSTOMER_DASHBOARD = {"pending": "Menunggu Konfirmasi", "confirmed": "Dikonfirmasi",
                      "processing": "Sedang Diproses", "completed": "Selesai", "cancelled": "Dibatalkan"}
ADMIN_DASHBOARD = {"pending": "Pending", "confirmed": "Selesai", "completed": "Selesai", "approved": "Selesai",
                   "selesai": "Selesai", "processing": "Diproses", "diproses": "Diproses",
                   "cancelled": "Dibatalkan", "canceled": "Dibatalkan", "batal": "Dibatalkan",
                   "shipped": "Dikirim", "dikirim": "Dikirim", "delivered": "Terkirim", "terkirim": "Terkirim"}


def table(scale, name):
    return pq.read_table(f"{data_dir(scale)}/{name}.parquet").to_pylist()


def rupiah(v):
    return "Rp " + f"{v:,}".replace(",", ".")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_order_display(spark, scale):
    got = {r.id: r for r in jobs.order_display(spark, data_dir(scale)).collect()}
    for o in table(scale, "shop_orders"):
        r, s = got[o["id"]], o["status"]
        assert r.code == f"#ORD-{o['id']:03d}"
        assert r.receipt == (None if o["order_number"] is None else o["order_number"][-6:])
        assert r.total_text == rupiah(o["total"] or 0)
        assert r.status_admin_list == ADMIN_LIST.get(s, s)
        assert r.status_customer_list == CUSTOMER_LIST.get(s, s)
        assert r.status_customer_dashboard == CUSTOMER_DASHBOARD.get(s, s)
        assert r.status_admin_dashboard == ADMIN_DASHBOARD.get((s or "").lower(), "Pending")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_user_and_product_display(spark, scale):
    users = {r.id: r for r in jobs.user_display(spark, data_dir(scale)).collect()}
    for a in table(scale, "accounts"):
        r, name = users[a["id"]], a["name"]
        assert r.code == f"#USR-{a['id']:03d}"
        assert r.handle == (None if name is None else "@" + "".join(name.lower().split()))
        assert r.initial == ("U" if not name else name[0].upper())
        assert r.role_label == ("Admin" if a["role"] == "admin" else "Customer")
        assert r.status_label == ("Aktif" if a["status"] == "active" else "Nonaktif")
        assert (r.update_note == "Belum pernah diperbarui") == (a["updated_at"] is None)
    products = {r.id: r for r in jobs.product_display(spark, data_dir(scale)).collect()}
    for p in table(scale, "products"):
        r = products[p["id"]]
        assert r.code == f"#{p['id']:03d}"
        assert r.price_text == rupiah(p["price"] or 0)
        assert r.image == (p["image"] or "/images/default-product.jpg")
        assert r.description == p["description"] if p["description"] else r.description
        assert r.status_label != "" and (r.status_label == "Aktif") == (p["status"] == "active")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cart_totals(spark, scale):
    events = {e["seq"]: e for e in table(scale, "cart_events")}.values()
    products = {p["id"]: p for p in table(scale, "products")}
    active = {i for i, p in products.items() if p["status"] == "active"}
    carts = {}
    for (cart, product), q in cart_model(events, active).items():
        carts.setdefault(cart, []).append((product, products[product]["name"], products[product]["price"], q))
    want = {
        c: (sum(q for *_, q in lines), sum(q * (price or 0) for _, _, price, q in lines), tuple(sorted(lines)))
        for c, lines in carts.items()
    }
    got = {r.cart_id: (r.units, r.total, tuple(tuple(i) for i in r["items"]))
           for r in jobs.cart_totals(spark, data_dir(scale)).collect()}
    assert got == want


def test_manual_payment_log(spark):
    got = sorted((r.seq, r.order_number, r.payment_method, r.amount, r.status, r.transaction_id,
                  json.loads(r.response_data)) for r in jobs.manual_payment_log(spark, data_dir("odd")).collect())
    want = []
    for n in table("odd", "payment_callbacks"):
        merged = {f["name"]: f["value"] for part in ("body", "query") for f in n[part] or []}
        posted = merged.get("gross_amount")
        try:
            amount = Decimal(0) if posted in (None, "") else Decimal(posted.strip()).quantize(Decimal("0.01"))
        except Exception:
            amount = None
        want.append((n["seq"], merged.get("order_id") or "unknown", merged.get("payment_type") or "manual", amount,
                     merged.get("transaction_status") or "unknown", merged.get("transaction_id") or "unknown",
                     {k: v for k, v in merged.items() if v is not None}))
    assert [w[:6] for w in sorted(want, key=repr)] == [g[:6] for g in sorted(got, key=repr)]
    assert all({k: v for k, v in g[6].items() if v is not None} == w[6] for g, w in zip(sorted(got, key=repr), sorted(want, key=repr)))


def compact(v):
    """Compact rupiah, rounded half up on the exact amount."""
    from decimal import ROUND_HALF_UP

    sign, a = ("-" if v < 0 else ""), abs(v)
    if a >= 1_000_000:
        return f"Rp {sign}{(Decimal(a) / 1_000_000).quantize(Decimal('0.1'), ROUND_HALF_UP)}Jt"
    if a >= 1_000:
        return f"Rp {sign}{(Decimal(a) / 1_000).quantize(Decimal('1'), ROUND_HALF_UP)}K"
    return f"Rp {v}"


def test_revenue_display_matches_documents(spark):
    docs = {(r.grain, r.period_start): r for r in jobs.finance_report_export(spark, data_dir("sf0.01")).collect()}
    shown = jobs.revenue_display(spark, data_dir("sf0.01")).collect()
    rows = [r for r in shown if not r.is_total]
    assert len(rows) == len(docs)
    for r in rows:
        d = docs[(r.grain, r.period_start)]
        assert r.order_count == d.order_count
        assert (r.revenue_text, r.cost_text, r.profit_text) == (rupiah(d.revenue), rupiah(d.cost), rupiah(d.gross_profit))
        assert r.revenue_compact == compact(d.revenue)
        assert r.profit_compact == compact(d.gross_profit)
    totals = {r.grain: r for r in shown if r.is_total}
    assert set(totals) == {"week", "month"}
    for grain, t in totals.items():
        assert t.label == "TOTAL"
        assert t.revenue_text == rupiah(sum(d.revenue for (g, _), d in docs.items() if g == grain))
