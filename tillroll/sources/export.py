"""JSON export of catalog entities with the shop's field names.

Each product becomes one JSON document per line, keyed as the shop's API
keys it (``Id``, ``Model``, nested ``Category``), with display defaults
applied: a missing image is ``""`` and a missing category is
``{"Id": 0, "Name": "", "Description": ""}``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.catalog import products_with_category
from tillroll.tables import ShopTables


def product_documents(tables: ShopTables) -> DataFrame:
    """``(id, json)``: one JSON object per product."""
    p = products_with_category(tables)
    doc = F.struct(
        F.col("id").alias("Id"),
        F.struct(
            F.col("category_id").alias("Id"),
            F.col("category_name").alias("Name"),
            F.col("category_description").alias("Description"),
        ).alias("Category"),
        F.col("model").alias("Model"),
        F.col("manufacturer").alias("Manufacturer"),
        F.col("price").alias("Price"),
        F.col("quantity").alias("Quantity"),
        F.col("image_url").alias("ImageUrl"),
        F.col("warranty_days").alias("WarrantyDays"),
    )
    return p.select("id", F.to_json(doc).alias("json"))


# The shop's JSON field names per entity, in the order its API writes them.
ENTITY_FIELDS: dict[str, tuple[tuple[str, str], ...]] = {
    "categories": (("Id", "id"), ("Name", "name"), ("Description", "description")),
    "characteristics": (("Id", "id"), ("Name", "name"), ("Unit", "measurement_unit")),
    "customers": (("Id", "id"), ("FirstName", "first_name"), ("LastName", "last_name"), ("Email", "email")),
}


def entity_documents(df: DataFrame, entity: str) -> DataFrame:
    """``(id, json)`` for categories, characteristics or customers, NULL text shown as ''."""
    fields = ENTITY_FIELDS[entity]
    doc = F.struct(*[
        (F.col(column) if column == "id" else F.coalesce(F.col(column), F.lit(""))).alias(key)
        for key, column in fields
    ])
    return df.select("id", F.to_json(doc).alias("json"))


def export_json(docs: DataFrame, target: str) -> None:
    """Write ``(id, json)`` documents as JSON Lines to a new location ``target``."""
    docs.select(F.col("json").alias("value")).write.mode("errorifexists").text(target)


def export_products_json(tables: ShopTables, target: str) -> None:
    """Write the product documents as JSON Lines (one text line per product) to ``target``."""
    export_json(product_documents(tables), target)


def read_exported(spark: SparkSession, target: str) -> DataFrame:
    """Read exported JSON Lines back as ``(id, json)``."""
    lines = spark.read.text(target)
    return lines.select(
        F.get_json_object("value", "$.Id").cast("bigint").alias("id"), F.col("value").alias("json")
    )
