"""Explicit schemas of the shop tables and request feeds.

Every table is read with one of these; schemas are never inferred, so a file
that drifts in type fails loudly instead of changing a report silently.
Money and quantities are whole rupiah and whole units (BIGINT); timestamps carry
no zone (TIMESTAMP_NTZ).
"""

from pyspark.sql.types import (
    ArrayType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, TS = StringType(), LongType(), IntegerType(), TimestampNTZType()

PRODUCTS = _schema(
    ("id", L), ("name", S), ("description", S), ("price", L), ("unit_cost", L),
    ("stock", L), ("image", S), ("category", S), ("status", S),
    ("created_at", TS), ("updated_at", TS),
)

ACCOUNTS = _schema(
    ("id", L), ("name", S), ("email", S), ("phone", S), ("role", S), ("status", S),
    ("created_at", TS), ("updated_at", TS),
)

SHOP_ORDERS = _schema(
    ("id", L), ("user_id", L), ("order_number", S), ("customer_name", S),
    ("customer_phone", S), ("customer_email", S), ("customer_address", S),
    ("payment_method", S), ("total", L), ("status", S), ("payment_status", S),
    ("payment_token", S), ("gateway_order_id", S), ("gateway_transaction_id", S),
    ("notes", S), ("created_at", TS), ("updated_at", TS),
)

ORDER_ITEMS = _schema(
    ("id", L), ("order_id", L), ("product_id", L), ("name", S), ("price", L),
    ("quantity", L), ("created_at", TS), ("updated_at", TS),
)

CHECKOUT_ITEM = _schema(("product_id", S), ("name", S), ("price", S), ("quantity", S))

CHECKOUTS = _schema(
    ("seq", L), ("ts", TS), ("user_id", L), ("name", S), ("phone", S), ("address", S),
    ("payment", S), ("total", S), ("items", ArrayType(CHECKOUT_ITEM)),
)

PAYMENT_NOTIFICATIONS = _schema(
    ("seq", L), ("ts", TS), ("order_id", S), ("transaction_status", S),
    ("fraud_status", S), ("payment_type", S), ("gross_amount", S), ("transaction_id", S),
)

GATEWAY_RESULTS = _schema(
    ("seq", L), ("ts", TS), ("order_number", S), ("token", S), ("error", S),
)

ORDER_ACTIONS = _schema(
    ("seq", L), ("ts", TS), ("action", S), ("order_id", L), ("user_id", L),
    ("status", S), ("reason", S),
)

PRODUCT_CHANGES = _schema(
    ("seq", L), ("ts", TS), ("action", S), ("id", L), ("name", S), ("description", S),
    ("price", L), ("image", S), ("category", S), ("status", S),
)

ACCOUNT_CHANGES = _schema(
    ("seq", L), ("ts", TS), ("action", S), ("id", L), ("name", S), ("email", S),
    ("phone", S), ("role", S), ("status", S),
)

CART_EVENTS = _schema(
    ("seq", L), ("ts", TS), ("cart_id", L), ("product_id", L), ("action", S),
    ("delta", I),
)

REQUEST_LOG = _schema(("arrival", L), ("notification_seq", L), ("action_seq", L))

_FIELDS = ArrayType(_schema(("name", S), ("value", S)))
PAYMENT_CALLBACKS = _schema(("seq", L), ("ts", TS), ("body", _FIELDS), ("query", _FIELDS))

ORDER_LOOKUPS = _schema(
    ("seq", L), ("ts", TS), ("user_id", L), ("order_id", L), ("order_number", S),
)

PAYMENT_LOG = _schema(
    ("seq", L), ("ts", TS), ("order_number", S), ("payment_method", S),
    ("amount", DecimalType(18, 2)), ("status", S), ("transaction_id", S),
    ("response_data", S),
)

TABLES: dict[str, StructType] = {
    "products": PRODUCTS,
    "accounts": ACCOUNTS,
    "shop_orders": SHOP_ORDERS,
    "order_items": ORDER_ITEMS,
    "checkouts": CHECKOUTS,
    "payment_notifications": PAYMENT_NOTIFICATIONS,
    "gateway_results": GATEWAY_RESULTS,
    "order_actions": ORDER_ACTIONS,
    "product_changes": PRODUCT_CHANGES,
    "account_changes": ACCOUNT_CHANGES,
    "cart_events": CART_EVENTS,
    "request_log": REQUEST_LOG,
    "payment_callbacks": PAYMENT_CALLBACKS,
    "order_lookups": ORDER_LOOKUPS,
}
