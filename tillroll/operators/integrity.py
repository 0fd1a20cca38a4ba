"""Audit of the shop tables against the relational store's rules.

Parquet enforces none of the schema's keys, NOT NULL columns, length limits,
unique email, status domain or foreign keys; this operator lists every breach
as ``(table_name, row_id, rule)`` so a write can be refused or repaired.
Duplicates are found with map-side-combined counts and orphans with
anti-joins; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.plans.storage import checkpointed, small_tasks
from tillroll.schema import FOREIGN_KEYS, LENGTH_LIMITS, ORDER_STATUSES, REQUIRED
from tillroll.tables import ShopTables


def _breach(df: DataFrame, table: str, rule: str | F.Column) -> DataFrame:
    rule_col = F.lit(rule) if isinstance(rule, str) else rule
    return df.select(
        F.lit(table).alias("table_name"), F.col("id").cast("string").alias("row_id"), rule_col.alias("rule")
    )


def row_rules(table: str) -> list[tuple[str, F.Column]]:
    """Rules a single row can break on its own, as (rule, breach condition)."""
    rules = [("pk_null", F.col("id").isNull())]
    rules += [(f"not_null:{c}", F.col(c).isNull()) for c in REQUIRED[table]]
    rules += [(f"length:{c}", F.char_length(c) > limit) for c, limit in LENGTH_LIMITS.get(table, ())]
    if table == "shop_orders":
        rules.append(("status_domain", F.col("status").isNotNull() & ~F.col("status").isin(*ORDER_STATUSES)))
    return rules


def constraint_violations(tables: ShopTables) -> DataFrame:
    """One row per breach; a row that breaks several rules gives several rows.

    Per-row rules (key NULL, NOT NULL columns, lengths, status domain) are
    checked in one pass over each table by exploding the array of broken rule
    names. Duplicate keys and shared emails come from map-side-combined
    counts joined back by key; orphans from anti-joins against parent keys.
    The breaches are saved, so that every check runs in small tasks, however
    large the tables.
    """
    parts: list[DataFrame] = []
    for table, df in tables.as_dict().items():
        broken = F.array_compact(F.array(*[F.when(cond, F.lit(rule)) for rule, cond in row_rules(table)]))
        parts.append(df.select(
            F.lit(table).alias("table_name"), F.col("id").cast("string").alias("row_id"),
            F.explode(broken).alias("rule"),
        ))
        dupes = df.filter(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("_n"))
        dupes = dupes.filter(F.col("_n") > 1).select("id")
        parts.append(_breach(df.join(dupes, "id", "left_semi"), table, "pk_duplicate"))

    customers = tables.customers
    shared = (
        customers.filter(F.col("email").isNotNull())
        .groupBy(F.lower("email").alias("_email"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1)
    )
    parts.append(
        _breach(customers.join(shared, F.lower(customers["email"]) == shared["_email"], "left_semi"),
                "customers", "email_unique")
    )
    for child, column, parent in FOREIGN_KEYS:
        df = tables[child]
        parents = tables[parent].select(F.col("id").alias("_parent")).filter(F.col("_parent").isNotNull())
        orphans = df.filter(F.col(column).isNotNull()).join(
            parents, df[column] == parents["_parent"], "left_anti"
        )
        parts.append(_breach(orphans, child, f"fk:{column}"))

    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    with small_tasks(result.sparkSession):
        return checkpointed(result)


CONSTRAINT_VIOLATIONS_SQL = """
SELECT 'products' AS table_name, CAST(id AS VARCHAR) AS row_id, 'fk:category_id' AS rule FROM products
WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT id FROM categories)
UNION ALL SELECT 'product_characteristics', CAST(id AS VARCHAR), 'fk:product_id' FROM product_characteristics
WHERE product_id NOT IN (SELECT id FROM products)
UNION ALL SELECT 'product_characteristics', CAST(id AS VARCHAR), 'fk:characteristic_id' FROM product_characteristics
WHERE characteristic_id NOT IN (SELECT id FROM characteristics)
UNION ALL SELECT 'shop_orders', CAST(id AS VARCHAR), 'fk:customer_id' FROM shop_orders
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM customers)
UNION ALL SELECT 'order_items', CAST(id AS VARCHAR), 'fk:order_id' FROM order_items
WHERE order_id NOT IN (SELECT id FROM shop_orders)
UNION ALL SELECT 'order_items', CAST(id AS VARCHAR), 'fk:product_id' FROM order_items
WHERE product_id NOT IN (SELECT id FROM products)
UNION ALL SELECT 'cart_products', CAST(id AS VARCHAR), 'fk:cart_id' FROM cart_products
WHERE cart_id NOT IN (SELECT id FROM carts)
UNION ALL SELECT 'cart_products', CAST(id AS VARCHAR), 'fk:product_id' FROM cart_products
WHERE product_id NOT IN (SELECT id FROM products)
UNION ALL SELECT 'customers', CAST(id AS VARCHAR), 'email_unique' FROM customers
WHERE lower(email) IN (SELECT lower(email) FROM customers GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'shop_orders', CAST(id AS VARCHAR), 'status_domain' FROM shop_orders
WHERE status IS NOT NULL AND status NOT IN ('created', 'payment', 'complete')
UNION ALL SELECT 'categories', CAST(id AS VARCHAR), 'length:name' FROM categories WHERE length(name) > 200
UNION ALL SELECT 'characteristics', CAST(id AS VARCHAR), 'length:name' FROM characteristics WHERE length(name) > 128
UNION ALL SELECT 'characteristics', CAST(id AS VARCHAR), 'length:measurement_unit' FROM characteristics
WHERE length(measurement_unit) > 32
UNION ALL SELECT 'products', CAST(id AS VARCHAR), 'length:model' FROM products WHERE length(model) > 128
UNION ALL SELECT 'products', CAST(id AS VARCHAR), 'length:manufacturer' FROM products WHERE length(manufacturer) > 128
UNION ALL SELECT 'customers', CAST(id AS VARCHAR), 'length:first_name' FROM customers WHERE length(first_name) > 128
UNION ALL SELECT 'customers', CAST(id AS VARCHAR), 'length:last_name' FROM customers WHERE length(last_name) > 128
UNION ALL SELECT 'customers', CAST(id AS VARCHAR), 'length:email' FROM customers WHERE length(email) > 255
UNION ALL SELECT 'shop_orders', CAST(id AS VARCHAR), 'length:paypal_id' FROM shop_orders WHERE length(paypal_id) > 128
UNION ALL SELECT 'carts', id, 'length:id' FROM carts WHERE length(id) > 36
UNION ALL SELECT 'cart_products', CAST(id AS VARCHAR), 'length:cart_id' FROM cart_products WHERE length(cart_id) > 36
"""
