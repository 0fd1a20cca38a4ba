"""Display defaults of the shop: NULL text shows as '' and a missing parent id as 0.

Stored tables keep real NULLs; these two functions convert at the edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Columns with a display default, per entity: text columns default to '',
# parent ids to 0.
TEXT_DEFAULTS: dict[str, tuple[str, ...]] = {
    "products": ("image_url",),
    "categories": ("description",),
    "characteristics": ("measurement_unit",),
    "shop_orders": ("paypal_id",),
    "product_characteristics": ("value",),
}
ID_DEFAULTS: dict[str, tuple[str, ...]] = {
    "products": ("category_id",),
    "shop_orders": ("customer_id",),
}


def fill_defaults(df: DataFrame, entity: str) -> DataFrame:
    """On read: NULL text becomes '' and a NULL parent id becomes 0."""
    for c in TEXT_DEFAULTS.get(entity, ()):
        df = df.withColumn(c, F.coalesce(F.col(c), F.lit("")))
    for c in ID_DEFAULTS.get(entity, ()):
        df = df.withColumn(c, F.coalesce(F.col(c), F.lit(0).cast("bigint")))
    return df


def defaults_to_null(df: DataFrame, entity: str) -> DataFrame:
    """Before a write: exactly '' and 0 become NULL again. Idempotent."""
    for c in TEXT_DEFAULTS.get(entity, ()):
        df = df.withColumn(c, F.nullif(F.col(c), F.lit("")))
    for c in ID_DEFAULTS.get(entity, ()):
        df = df.withColumn(c, F.nullif(F.col(c), F.lit(0).cast("bigint")))
    return df


# --- DuckDB statements of the same results over the product table ----------------------

FILL_DEFAULTS_SQL = """
SELECT id, coalesce(category_id, 0) AS category_id, model, manufacturer, price, quantity,
       coalesce(image_url, '') AS image_url, warranty_days FROM products
"""

DEFAULTS_TO_NULL_SQL = """
SELECT id, nullif(category_id, 0) AS category_id, model, manufacturer, price, quantity,
       nullif(image_url, '') AS image_url, warranty_days FROM products
"""
