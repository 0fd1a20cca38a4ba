"""Deletes with the store's referential actions, as anti-joins over whole tables.

Parquet enforces no foreign keys, so each delete applies the cascade or
set-NULL rule of the relational schema itself: attribute values, order lines
and cart lines cascade with their parents; products lose a deleted category
and orders a deleted customer. Key tables are joined, never collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.clock import Clock, to_datetime, ts_lit
from tillroll.operators.carts import touched_by
from tillroll.tables import ShopTables

CART_TTL_DAYS = 7


def _ids(keys: DataFrame, column: str = "id") -> DataFrame:
    return keys.select(F.col(column).alias("_key"))


def _drop(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Rows whose ``column`` is not a key; an anti-join ignores repeated keys."""
    k = _ids(keys)
    return df.join(k, df[column] == k["_key"], "left_anti")


def _set_null(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """``column`` set to NULL where it names a key; keys are made distinct for the outer join."""
    k = _ids(keys).distinct().withColumn("_hit", F.lit(True))
    joined = df.join(k, df[column] == k["_key"], "left")
    kept = [F.when(F.col("_hit"), F.lit(None).cast(df.schema[column].dataType)).otherwise(F.col(column)).alias(column)
            if c == column else F.col(c) for c in df.columns]
    return joined.select(*kept)


def delete_categories(tables: ShopTables, keys: DataFrame) -> ShopTables:
    """Remove categories; their products stay with a NULL category."""
    return tables.replace(
        categories=_drop(tables.categories, "id", keys),
        products=_set_null(tables.products, "category_id", keys),
    )


def delete_customers(tables: ShopTables, keys: DataFrame) -> ShopTables:
    """Remove customers; their orders stay with a NULL customer."""
    return tables.replace(
        customers=_drop(tables.customers, "id", keys),
        shop_orders=_set_null(tables.shop_orders, "customer_id", keys),
    )


def delete_products(tables: ShopTables, keys: DataFrame) -> ShopTables:
    """Remove products with their attribute values, cart lines and order lines."""
    return tables.replace(
        products=_drop(tables.products, "id", keys),
        product_characteristics=_drop(tables.product_characteristics, "product_id", keys),
        cart_products=_drop(tables.cart_products, "product_id", keys),
        order_items=_drop(tables.order_items, "product_id", keys),
    )


def delete_characteristics(tables: ShopTables, keys: DataFrame) -> ShopTables:
    """Remove attribute definitions and every value of them."""
    return tables.replace(
        characteristics=_drop(tables.characteristics, "id", keys),
        product_characteristics=_drop(tables.product_characteristics, "characteristic_id", keys),
    )


def delete_orders(tables: ShopTables, keys: DataFrame) -> ShopTables:
    """Remove orders with their lines; stock is not restored."""
    return tables.replace(
        shop_orders=_drop(tables.shop_orders, "id", keys),
        order_items=_drop(tables.order_items, "order_id", keys),
    )


def delete_carts(tables: ShopTables, keys: DataFrame) -> ShopTables:
    """Remove carts with their lines (ids compare exactly)."""
    return tables.replace(
        carts=_drop(tables.carts, "id", keys),
        cart_products=_drop(tables.cart_products, "cart_id", keys),
    )


CHILD_PARENTS = {"cart_products": "cart_id", "product_characteristics": "product_id", "order_items": "order_id"}


def delete_children(tables: ShopTables, table: str, keys: DataFrame) -> ShopTables:
    """Remove child rows named by ``(id, parent id)``; a key under the wrong parent removes nothing.

    Keys of cart lines may have a ``ts``, which moves their cart's last access time forward.
    """
    parent = CHILD_PARENTS[table]
    kept = tables[table].join(keys.select("id", parent), ["id", parent], "left_anti")
    changed = {table: kept}
    if table == "cart_products":
        changed["carts"] = touched_by(tables.carts, keys)
    return tables.replace(**changed)


def expired_carts(carts: DataFrame, as_of: Clock, days: int = CART_TTL_DAYS) -> DataFrame:
    """Carts last seen strictly before ``as_of - days``."""
    cutoff = to_datetime(as_of) - dt.timedelta(days=days)
    return carts.filter(F.col("last_access_time") < ts_lit(cutoff))


def expire_carts(tables: ShopTables, as_of: Clock, days: int = CART_TTL_DAYS) -> tuple[ShopTables, DataFrame]:
    """Sweep idle carts with their lines; also return a one-row count of carts removed."""
    gone = expired_carts(tables.carts, as_of, days).select("id")
    count = gone.agg(F.count(F.lit(1)).alias("expired_carts"))
    return delete_carts(tables, gone), count


# --- DuckDB statements of the same results ---------------------------------------------------

EXPIRE_CARTS_SQL = """
SELECT 'line' AS kind, l.id, l.cart_id, l.product_id, l.quantity, CAST(NULL AS BIGINT) AS expired_carts
FROM cart_products l
WHERE l.cart_id NOT IN (SELECT id FROM carts
                        WHERE last_access_time < TIMESTAMP '{as_of}' - INTERVAL {days} DAY)
UNION ALL
SELECT 'expired_carts', NULL, NULL, NULL, NULL, count(*) FROM carts
WHERE last_access_time < TIMESTAMP '{as_of}' - INTERVAL {days} DAY
"""
