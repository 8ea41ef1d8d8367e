"""Status vocabularies: gateway notification mapping and per-page labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Statuses an admin may set on an order.
ORDER_STATUSES = ["pending", "confirmed", "processing", "completed", "cancelled"]


def gateway_state(transaction_status: Column, fraud_status: Column) -> tuple[Column, Column]:
    """(order status, payment status) a gateway notification implies.

    capture with fraud accept (or missing/empty) is completed/paid, other
    capture is challenge/pending, settlement is completed/paid, deny, expire and
    cancel give cancelled and the same word, anything else (pending, refund,
    differently cased or NULL) is pending/pending. Comparison is exact.
    """
    fraud_ok = fraud_status.isNull() | fraud_status.isin("", "accept")
    status = (
        F.when((transaction_status == "capture") & fraud_ok, "completed")
        .when(transaction_status == "capture", "challenge")
        .when(transaction_status == "settlement", "completed")
        .when(transaction_status.isin("deny", "expire", "cancel"), "cancelled")
        .otherwise("pending")
    )
    payment = (
        F.when((transaction_status == "capture") & fraud_ok, "paid")
        .when(transaction_status == "capture", "pending")
        .when(transaction_status == "settlement", "paid")
        .when(transaction_status.isin("deny", "expire", "cancel"), transaction_status)
        .otherwise("pending")
    )
    return status, payment


def _label(status: Column, labels: dict[str, str], other: Column) -> Column:
    expr = None
    for key, text in labels.items():
        expr = (F.when(status == key, text) if expr is None else expr.when(status == key, text))
    return expr.otherwise(other)


# Labels per audience for pending, confirmed, processing, completed, cancelled.
ADMIN_LIST_LABELS = {
    "pending": "Pending", "confirmed": "Confirmed", "processing": "Diproses",
    "completed": "Selesai", "cancelled": "Dibatalkan",
}
CUSTOMER_LIST_LABELS = {
    "pending": "Menunggu", "confirmed": "Dikonfirmasi", "processing": "Diproses",
    "completed": "Selesai", "cancelled": "Dibatalkan",
}
CUSTOMER_DASHBOARD_LABELS = {
    "pending": "Menunggu Konfirmasi", "confirmed": "Dikonfirmasi",
    "processing": "Sedang Diproses", "completed": "Selesai", "cancelled": "Dibatalkan",
}
# The admin dashboard lower-cases first and accepts synonyms; anything else is Pending.
ADMIN_DASHBOARD_LABELS = {
    "pending": "Pending", "confirmed": "Selesai", "completed": "Selesai",
    "approved": "Selesai", "selesai": "Selesai", "processing": "Diproses",
    "diproses": "Diproses", "cancelled": "Dibatalkan", "canceled": "Dibatalkan",
    "batal": "Dibatalkan", "shipped": "Dikirim", "dikirim": "Dikirim",
    "delivered": "Terkirim", "terkirim": "Terkirim",
}


def status_label(status: Column, audience: str) -> Column:
    """Status text shown to an audience: admin_list, admin_dashboard,
    customer_list or customer_dashboard."""
    if audience == "admin_dashboard":
        return _label(F.lower(status), ADMIN_DASHBOARD_LABELS, F.lit("Pending"))
    labels = {
        "admin_list": ADMIN_LIST_LABELS,
        "customer_list": CUSTOMER_LIST_LABELS,
        "customer_dashboard": CUSTOMER_DASHBOARD_LABELS,
    }[audience]
    return _label(status, labels, status)
