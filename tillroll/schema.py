"""Declared schemas of the shop tables and raw feeds.

Every read goes through these types; nothing is inferred. Money is
DECIMAL(12,2), timestamps are wall-clock TIMESTAMP_NTZ and keys are BIGINT.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CATEGORIES = _struct(
    ("id", T.LongType()),
    ("name", T.StringType()),
    ("description", T.StringType()),
)

CHARACTERISTICS = _struct(
    ("id", T.LongType()),
    ("name", T.StringType()),
    ("measurement_unit", T.StringType()),
)

PRODUCTS = _struct(
    ("id", T.LongType()),
    ("category_id", T.LongType()),
    ("model", T.StringType()),
    ("manufacturer", T.StringType()),
    ("price", MONEY),
    ("quantity", T.IntegerType()),
    ("image_url", T.StringType()),
    ("warranty_days", T.IntegerType()),
)

PRODUCT_CHARACTERISTICS = _struct(
    ("id", T.LongType()),
    ("product_id", T.LongType()),
    ("characteristic_id", T.LongType()),
    ("value", T.StringType()),
)

CUSTOMERS = _struct(
    ("id", T.LongType()),
    ("first_name", T.StringType()),
    ("last_name", T.StringType()),
    ("email", T.StringType()),
)

SHOP_ORDERS = _struct(
    ("id", T.LongType()),
    ("customer_id", T.LongType()),
    ("created_at", T.TimestampNTZType()),
    ("address", T.StringType()),
    ("status", T.StringType()),
    ("paypal_id", T.StringType()),
)

ORDER_ITEMS = _struct(
    ("id", T.LongType()),
    ("order_id", T.LongType()),
    ("product_id", T.LongType()),
    ("price_per_item", MONEY),
    ("quantity", T.IntegerType()),
)

CARTS = _struct(
    ("id", T.StringType()),
    ("last_access_time", T.TimestampNTZType()),
)

CART_PRODUCTS = _struct(
    ("id", T.LongType()),
    ("cart_id", T.StringType()),
    ("product_id", T.LongType()),
    ("quantity", T.IntegerType()),
)

# Raw feeds: arrival order in seq, event time in ts.
CART_EVENTS = _struct(
    ("seq", T.LongType()),
    ("ts", T.TimestampNTZType()),
    ("cart_id", T.StringType()),
    ("product_id", T.LongType()),
)

PRODUCT_CHANGES = _struct(
    ("seq", T.LongType()),
    ("ts", T.TimestampNTZType()),
    ("id", T.StringType()),
    ("model", T.StringType()),
    ("manufacturer", T.StringType()),
    ("price", T.StringType()),
    ("quantity", T.StringType()),
    ("warranty_days", T.StringType()),
    ("image_url", T.StringType()),
    ("category_id", T.StringType()),
)

PAYMENT_CAPTURES = _struct(
    ("seq", T.LongType()),
    ("ts", T.TimestampNTZType()),
    ("paypal_id", T.StringType()),
    ("body", T.StringType()),
)

CHECKOUTS = _struct(
    ("seq", T.LongType()),
    ("ts", T.TimestampNTZType()),
    ("cart_id", T.StringType()),
    ("email", T.StringType()),
    ("first_name", T.StringType()),
    ("last_name", T.StringType()),
    ("address", T.StringType()),
)

# The nine tables of the relational store, in dependency order.
TABLES: dict[str, T.StructType] = {
    "categories": CATEGORIES,
    "characteristics": CHARACTERISTICS,
    "products": PRODUCTS,
    "product_characteristics": PRODUCT_CHARACTERISTICS,
    "customers": CUSTOMERS,
    "shop_orders": SHOP_ORDERS,
    "order_items": ORDER_ITEMS,
    "carts": CARTS,
    "cart_products": CART_PRODUCTS,
}

FEEDS: dict[str, T.StructType] = {
    "cart_events": CART_EVENTS,
    "product_changes": PRODUCT_CHANGES,
    "payment_captures": PAYMENT_CAPTURES,
    "checkouts": CHECKOUTS,
}

# Columns the store declares NOT NULL, besides the key.
REQUIRED: dict[str, tuple[str, ...]] = {
    "categories": ("name",),
    "characteristics": ("name",),
    "products": ("model", "manufacturer", "price", "quantity", "warranty_days"),
    "product_characteristics": ("product_id", "characteristic_id"),
    "customers": ("first_name", "last_name", "email"),
    "shop_orders": ("created_at", "address"),
    "order_items": ("order_id", "product_id", "price_per_item", "quantity"),
    "carts": ("last_access_time",),
    "cart_products": ("cart_id", "product_id", "quantity"),
}

# Character limits of the store's VARCHAR/CHAR columns.
LENGTH_LIMITS: dict[str, tuple[tuple[str, int], ...]] = {
    "categories": (("name", 200),),
    "characteristics": (("name", 128), ("measurement_unit", 32)),
    "products": (("model", 128), ("manufacturer", 128)),
    "customers": (("first_name", 128), ("last_name", 128), ("email", 255)),
    "shop_orders": (("paypal_id", 128),),
    "carts": (("id", 36),),
    "cart_products": (("cart_id", 36),),
}

# Foreign keys: (child table, column, parent table).
FOREIGN_KEYS: tuple[tuple[str, str, str], ...] = (
    ("products", "category_id", "categories"),
    ("product_characteristics", "product_id", "products"),
    ("product_characteristics", "characteristic_id", "characteristics"),
    ("shop_orders", "customer_id", "customers"),
    ("order_items", "order_id", "shop_orders"),
    ("order_items", "product_id", "products"),
    ("cart_products", "cart_id", "carts"),
    ("cart_products", "product_id", "products"),
)

# The order status domain of the store's ENUM column.
ORDER_STATUSES = ("created", "payment", "complete")
