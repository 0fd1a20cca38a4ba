"""Product feed validation and upserts against a row-at-a-time model."""

from __future__ import annotations

import math

import pytest

from tests import models
from tests.conftest import data_dir
from tillroll.functions.ids import assign_ids
from tillroll.operators import ingest
from tillroll.plans import jobs
from tillroll.sources import io


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_validate_records_matches_model(spark, table_set):
    source = data_dir(table_set)
    want = models.validate_records(models.table(source, "product_changes"))
    got = {r["seq"]: r for r in jobs.validate_records(spark, source).collect()}
    assert set(got) == set(want)
    for seq, (valid, bad, typed) in want.items():
        row = got[seq]
        assert row["valid"] == valid, seq
        assert list(row["bad_fields"]) == bad, seq
        for field, value in typed.items():
            if isinstance(value, float) and math.isnan(value):
                assert math.isnan(row[field])
            elif isinstance(value, float):
                assert row[field] == pytest.approx(value, rel=1e-12), (seq, field)
            else:
                assert row[field] == value, (seq, field)


def test_validate_records_edge_texts(spark):
    # Made-up form posts covering the parser's edge cases.
    texts = ["12", " 12", "+7", "1.5", "", "abc", "0x10", "0x1p-2", "1e3", "NaN", "-Inf", "infinity",
             "1e400", "٣", "12\n", ".5", "5.", "-0", "9223372036854775808"]
    rows = [(i, None, None, "m", "x", t, t, t, "", t) for i, t in enumerate(texts)]
    posts = spark.createDataFrame(rows, io.FEEDS["product_changes"])
    got = {r["seq"]: r for r in ingest.validate_records(posts).collect()}
    model = models.validate_records([dict(zip(io.FEEDS["product_changes"].fieldNames(), r)) for r in rows])
    for seq, (valid, bad, typed) in model.items():
        assert list(got[seq]["bad_fields"]) == bad, texts[seq]
        assert got[seq]["quantity"] == typed["quantity"], texts[seq]
        p = typed["price"]
        if p is None:
            assert got[seq]["price"] is None, texts[seq]
        elif math.isnan(p):
            assert math.isnan(got[seq]["price"])
        else:
            assert got[seq]["price"] == p, texts[seq]


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_upsert_products_matches_model(spark, table_set):
    source = data_dir(table_set)
    products = models.table(source, "products")
    updated, inserted, rejected = models.upsert_products(
        products, models.table(source, "categories"), models.table(source, "product_changes")
    )
    old_max = max(p["id"] for p in products)
    got = {r["id"]: r.asDict() for r in jobs.upsert_products(spark, source).collect()}
    old = {i: r for i, r in got.items() if i <= old_max}
    new = sorted((i, r) for i, r in got.items() if i > old_max)
    assert old == updated
    assert len(new) == len(inserted)
    for (new_id, row), (seq, model_row) in zip(new, inserted):
        assert {k: v for k, v in row.items() if k != "id"} == model_row, seq
    assert sorted(r["seq"] for r in jobs.rejected_product_posts(spark, source).collect()) == sorted(rejected)


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_assign_ids_laws(spark, table_set):
    source = data_dir(table_set)
    rows = jobs.assign_ids(spark, source).collect()
    top = max(p["id"] for p in models.table(source, "products"))
    inserts = [p for p in models.distinct_posts(models.table(source, "product_changes")) if p["id"] in (None, "", "0")]
    assert sorted(r["seq"] for r in rows) == sorted(p["seq"] for p in inserts)
    ordered = sorted(rows, key=lambda r: r["seq"])
    ids = [r["new_id"] for r in ordered]
    assert len(set(ids)) == len(ids)
    assert all(i > top for i in ids)
    assert ids == sorted(ids)
    assert sorted(jobs.assign_ids(spark, source).collect()) == sorted(rows)


def test_assign_ids_on_empty_table(spark):
    rows = spark.createDataFrame([(5,), (9,)], "seq long")
    existing = spark.createDataFrame([], "id long")
    assert [r["new_id"] for r in assign_ids(rows, existing).orderBy("seq").collect()] == [1, 2]
