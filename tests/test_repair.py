"""A repaired table set breaks no rule, and only what broke one was touched."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillroll.operators import repair
from tillroll.operators.integrity import constraint_violations
from tillroll.operators.repair import repair_tables
from tillroll.plans import jobs
from tillroll.schema import TABLES
from tillroll.tables import ShopTables


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_repaired_tables_keep_the_rules_and_all_sound_rows(spark, table_set):
    tables = jobs.tables_of(spark, data_dir(table_set))
    repaired = repair_tables(tables)
    assert constraint_violations(repaired.tables).count() == 0
    assert repair_tables(repaired.tables).changes.count() == 0
    changes = repaired.changes.collect()
    for name, before in tables.as_dict().items():
        cleared = [r["row_id"] for r in changes if r["table_name"] == name and r["action"] == "cleared"]
        gone = repaired.removed[name].drop("rules")
        assert repaired.tables[name].count() + gone.count() == before.count()
        if name == "shop_orders":
            before = before.fillna({"status": "created"})
        same = repaired.tables[name].unionByName(gone).where(F.coalesce(~F.col("id").cast("string").isin(cleared), F.lit(True)))
        assert same.exceptAll(before).count() == 0


def test_what_is_removed_takes_its_children_along(spark):
    """Made-up rows: one breach of every kind, and what hangs on it."""
    day = dt.datetime(2026, 1, 1)
    rows = {
        "categories": [(1, "Tea", None), (2, None, None)],
        "characteristics": [(1, "Weight", "g" * 33), (2, "Colour", None)],
        "products": [(1, 1, "a", "m", 1, 1, None, 0), (2, 2, "b", "m", 1, 1, None, 0), (3, 2, None, "m", 1, 1, None, 0),
                     (None, 1, "c", "m", 1, 1, None, 0)],
        "product_characteristics": [(1, 1, 1, "x"), (2, 3, 2, "x"), (3, 2, 2, "x"), (4, 3, 1, "x")],
        "customers": [(1, None, "x", "A@b.c"), (2, "x", "x", "a@B.c"), (3, "x", "x", "a@b.c"), (4, "x", "x", "d@b.c"),
                      (4, "x", "x", "d@b.c")],
        "shop_orders": [(1, 3, day, "x", None, None), (2, 2, day, "x", "lost", None), (3, 2, day, "x", "payment", None)],
        "order_items": [(1, 1, 1, 1, 1), (2, 2, 3, 1, None), (3, 3, 2, 1, 1)],
        "carts": [("c1", day), ("c2", None)],
        "cart_products": [(1, "c1", 1, 1), (2, "c2", 1, 1)],
    }
    tables = ShopTables(**{
        name: spark.createDataFrame(values, ", ".join(
            f"{f.name} {'int' if f.dataType.typeName() == 'decimal' else f.dataType.simpleString()}" for f in TABLES[name]))
        .select(*[F.col(f.name).cast(f.dataType) for f in TABLES[name]]) for name, values in rows.items()})
    repaired = repair_tables(tables)
    got = {(r["table_name"], r["row_id"]): (r["action"], r["rules"]) for r in repaired.changes.collect()}
    assert got == {
        ("categories", "2"): ("removed", ["not_null:name"]),
        ("characteristics", "1"): ("removed", ["length:measurement_unit"]),
        ("products", "2"): ("cleared", ["fk:category_id"]),
        ("products", "3"): ("removed", ["not_null:model"]),
        ("products", None): ("removed", ["pk_null"]),
        ("product_characteristics", "1"): ("removed", ["fk:characteristic_id"]),
        ("product_characteristics", "2"): ("removed", ["fk:product_id"]),
        ("product_characteristics", "4"): ("removed", ["fk:characteristic_id", "fk:product_id"]),
        ("customers", "1"): ("removed", ["not_null:first_name"]),
        ("customers", "3"): ("removed", ["email_unique"]),
        ("customers", "4"): ("removed", ["pk_duplicate"]),
        ("shop_orders", "1"): ("cleared", ["fk:customer_id"]),
        ("shop_orders", "2"): ("removed", ["status_domain"]),
        ("order_items", "2"): ("removed", ["fk:order_id", "fk:product_id", "not_null:quantity"]),
        ("carts", "c2"): ("removed", ["not_null:last_access_time"]),
        ("cart_products", "2"): ("removed", ["fk:cart_id"]),
    }
    assert {r["id"]: (r["customer_id"], r["status"]) for r in repaired.tables.shop_orders.collect()} == {
        1: (None, "created"), 3: (2, "payment")}


def test_finding_few_repeated_keys_needs_no_shuffle_of_whole_rows(spark, tmp_path):
    # Made-up rows, of which two share a key.
    spark.range(50).selectExpr("id % 49 as id", "id as value", "cast(array() as array<string>) as _broken", "id as _row").write.parquet(str(tmp_path / "rows"))
    judged = repair._one_each(spark.read.parquet(str(tmp_path / "rows")), F.col("id"), "pk_duplicate")
    assert [tuple(r) for r in judged.where("size(_broken) > 0").select("id", "_broken").collect()] == [(0, ["pk_duplicate"])]
    assert "hashpartitioning" not in judged._jdf.queryExecution().executedPlan().toString()
