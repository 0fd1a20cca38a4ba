"""A hand-sized shop with answers worked out by hand: boundaries, NULLs, ties and repeated lines.

The clock is 2024-03-31 12:00:00: the rolling window opens at 03-01 12:00, the
calendar window at 03-01 00:00 and the cart cutoff is 03-24 12:00. All rows
are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.functions import ids
from tillroll.operators import baskets, carts, catalog, deletes, fulfilment, ingest, sales
from tillroll.plans import dashboard
from tillroll.schema import TABLES
from tillroll.tables import ShopTables

AS_OF = "2024-03-31 12:00:00"
A = "aaaaaaaa-0000-4000-8000-000000000001"
B = "bbbbbbbb-0000-4000-8000-000000000002"
C = "cccccccc-0000-4000-8000-000000000003"


def ts(text):
    return dt.datetime.fromisoformat(text)


def d(day):
    return dt.date.fromisoformat(day)


@pytest.fixture(scope="module")
def shop(spark) -> ShopTables:
    rows = {
        "categories": [(1, "Phones", None), (2, "Audio", None)],
        "characteristics": [(1, "Weight", "g"), (2, "Colour", None)],
        "products": [
            (1, 1, "Alpha 10", "Acme", Decimal("100"), 5, None, 0),
            (2, 2, "Buds", "Alto", Decimal("20"), 2, None, 0),
            (3, None, "Cable 50%", "Zed", Decimal("5"), 0, None, 0),
            (4, 1, "Dock", "Acme", Decimal("40"), 10, None, 0),
            (5, 2, "Equalizer", "Zed", Decimal("70"), 1, None, 0),
        ],
        "product_characteristics": [(1, 1, 1, "180"), (2, 1, 2, "red"), (3, 1, 2, "blue"), (4, 2, 1, None)],
        "customers": [(1, "Ann", "A", "ann@example.com"), (2, "Bo", "B", "Bo@Example.com"),
                      (3, "Cy", "C", "cy@example.com")],
        "shop_orders": [
            (1, 1, ts("2024-01-10 09:00:00"), "x", "complete", None),
            (2, 2, ts("2024-03-01 08:00:00"), "x", "complete", None),
            (3, 1, ts("2024-03-01 12:00:00"), "x", "complete", None),
            (4, 1, ts("2024-03-15 10:00:00"), "x", "created", None),
            (5, 1, ts("2024-03-15 11:00:00"), "x", "payment", None),
            (6, None, ts("2024-03-15 12:00:00"), "x", "complete", None),
            (7, 3, ts("2024-03-15 13:00:00"), "x", "created", None),
            (8, 2, ts("2024-03-31 09:00:00"), "x", "payment", None),
            (9, 3, ts("2024-03-31 10:00:00"), "x", "complete", None),
        ],
        "order_items": [
            (1, 1, 2, Decimal("18"), 10), (2, 2, 1, Decimal("100"), 1), (3, 3, 1, Decimal("100"), 1),
            (4, 3, 2, Decimal("20"), 1), (5, 4, 1, Decimal("100"), 1), (6, 4, 1, Decimal("100"), 2),
            (7, 4, 2, Decimal("20"), 1), (8, 5, 2, Decimal("20"), 1), (9, 5, 3, Decimal("5"), 0),
            (10, 6, 4, Decimal("40"), 1), (11, 8, 1, Decimal("100"), 1), (12, 8, 4, Decimal("40"), 1),
            (13, 9, 2, Decimal("25"), 1),
        ],
        "carts": [(A, ts("2024-03-31 11:00:00")), (B, ts("2024-03-24 12:00:00")), (C, ts("2024-03-24 11:59:59"))],
        "cart_products": [(1, A, 1, 2), (2, A, 2, 5), (3, A, 3, 1), (4, B, 1, 4), (5, C, 4, 1)],
    }
    return ShopTables(**{n: spark.createDataFrame(r, TABLES[n]) for n, r in rows.items()})


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_sellers(shop):
    best = one(sales.most_ordered_product(shop, AS_OF))
    assert (best["product_id"], best["total_bought"]) == (1, 5)
    worst = one(sales.least_ordered_product(shop))
    assert (worst["product_id"], worst["total_bought"]) == (4, 2)


def test_average_total(shop):
    assert one(sales.average_order_total(shop))["avg_order_total"] == 118.125


def test_daily_series(shop):
    assert {r["day"]: r["num_customers"] for r in sales.customers_per_day(shop.shop_orders, AS_OF).collect()} == {
        d("2024-03-01"): 2, d("2024-03-15"): 2, d("2024-03-31"): 2}
    assert {r["day"]: r["order_count"] for r in sales.orders_per_day(shop.shop_orders, AS_OF).collect()} == {
        d("2024-03-01"): 1, d("2024-03-15"): 4, d("2024-03-31"): 2}
    assert tuple(one(sales.min_orders_day(shop.shop_orders, AS_OF))) == (d("2024-03-01"), 1)
    assert tuple(one(sales.max_orders_day(shop.shop_orders, AS_OF))) == (d("2024-03-15"), 4)
    assert {r["day"]: r["avg_order_total"] for r in sales.average_total_per_day(shop, AS_OF).collect()} == {
        d("2024-03-01"): 120.0, d("2024-03-15"): 126.6667, d("2024-03-31"): 82.5}
    assert {r["day"]: r["median_order_total"] for r in sales.median_total_per_day(shop, AS_OF).collect()} == {
        d("2024-03-01"): 120.0, d("2024-03-15"): 40.0, d("2024-03-31"): 82.5}
    dense = sales.fill_missing_dates(sales.average_total_per_day(shop, AS_OF), AS_OF).collect()
    assert len(dense) == 31 and sum(1 for r in dense if r["value"] == 0) == 28


def test_pairs(shop):
    partner = baskets.most_bought_with(shop, AS_OF).filter("product_id = 1").collect()
    assert [(r["partner_id"], r["together_count"]) for r in partner] == [(2, 3)]
    top = baskets.most_ordered_pairs(shop, AS_OF).collect()
    assert sorted((r["product_a"], r["product_b"], r["together_count"]) for r in top) == [
        (1, 2, 3), (1, 4, 1), (2, 3, 1)]
    rare = baskets.least_ordered_pairs(shop, AS_OF).collect()
    assert sorted((r["product_a"], r["product_b"], r["together_count"]) for r in rare) == [
        (1, 2, 3), (1, 4, 1), (2, 3, 1)]


def test_dashboard_has_every_panel(shop):
    metrics = {r["metric"] for r in dashboard.sales_dashboard(shop, AS_OF).collect()}
    assert metrics == {
        "most_ordered_product", "least_ordered_product", "average_order_total", "min_orders_day",
        "max_orders_day", "most_bought_with", "most_ordered_pairs", "least_ordered_pairs",
        "customers_per_day", "average_total_per_day", "median_total_per_day"}


def test_searches(shop):
    assert sorted(r["id"] for r in catalog.search_products(shop, "al").collect()) == [1, 5]
    assert sorted(r["id"] for r in catalog.search_products(shop, "%").collect()) == [1, 2, 3, 4, 5]
    assert catalog.search_products(shop, "").count() == 0
    assert sorted(r["id"] for r in catalog.catalog_search(shop, "al").collect()) == [1, 2]
    assert sorted(r["id"] for r in catalog.catalog_search(shop, "al", category_id=2).collect()) == [2]
    assert sorted(r["id"] for r in catalog.catalog_search(shop, "al", category_id=99).collect()) == [1, 2]
    assert tuple(one(catalog.catalog_count(shop, "al"))) == (2, 1)
    assert catalog.search_customers(shop, "бо").count() == 0
    with pytest.raises(ValueError):
        catalog.page_products(shop, page=0)


def test_clamp_and_cart_totals(shop):
    clamped = {r["id"]: r["quantity"] for r in carts.clamp_carts_to_stock(shop).cart_products.collect()}
    assert [clamped[i] for i in (1, 2, 3)] == [2, 2, 0]
    total = {r["cart_id"]: (r["units"], r["total"]) for r in carts.cart_totals(shop).collect()}
    assert total[A] == (4, 240.0)


def test_checkout_in_sequence(spark, shop):
    checkouts = spark.createDataFrame(
        [(1, ts("2024-03-31 12:00:00"), A, "new@example.com", "N", "N", "addr"),
         (2, ts("2024-03-31 12:01:00"), B, "ann@example.com", "Ann", "A", "addr")],
        "seq long, ts timestamp_ntz, cart_id string, email string, first_name string, last_name string, address string",
    )
    new, summary = fulfilment.checkout_carts(shop, checkouts)
    totals = {r["cart_id"]: r["total"] for r in summary.collect()}
    assert totals == {A: 240.0, B: 300.0}
    stock = {r["id"]: r["quantity"] for r in new.products.collect()}
    assert stock[1] == 0 and stock[2] == 0
    emails = sorted(r["email"] for r in new.customers.collect())
    assert emails == ["Bo@Example.com", "ann@example.com", "cy@example.com", "new@example.com"]
    short = [tuple(r) for r in fulfilment.checkout_stock_conflicts(shop, checkouts).collect()]
    assert sorted(short) == [(1, A, 2, 2, 5, 2, 3), (1, A, 3, 3, 1, 0, 1), (2, B, 4, 1, 4, 3, 1)]


def test_add_order_items_all_or_nothing(spark, shop):
    requests = spark.createDataFrame([(1, 4, 4, 7), (2, 4, 4, 5), (3, 4, 4, 3)],
                                     "seq long, order_id long, product_id long, quantity int")
    new, result = fulfilment.add_order_items(shop, requests)
    got = sorted((r["seq"], r["accepted"], r["stock_after"]) for r in result.collect())
    assert got == [(1, True, 3), (2, False, 3), (3, True, 0)]
    assert {r["id"]: r["quantity"] for r in new.products.collect()}[4] == 0
    assert new.order_items.count() == 15


def test_remove_order_item_keeps_category(spark, shop):
    keys = spark.createDataFrame([(3, 3)], "id long, order_id long")
    new = fulfilment.remove_order_items(shop, keys)
    product = [r for r in new.products.collect() if r["id"] == 1][0]
    assert (product["quantity"], product["category_id"]) == (6, 1)


def test_delete_product_cascades(spark, shop):
    new = deletes.delete_products(shop, spark.createDataFrame([(1,)], "id long"))
    assert new.order_items.count() == 8
    assert new.cart_products.count() == 3
    assert new.product_characteristics.count() == 1


def test_expire_carts_strict_cutoff(shop):
    new, count = deletes.expire_carts(shop, AS_OF)
    assert one(count)["expired_carts"] == 1
    assert sorted(r["id"] for r in new.carts.collect()) == sorted([A, B])
    assert 5 not in {r["id"] for r in new.cart_products.collect()}


def test_customer_email_match_ignores_case(spark, shop):
    changes = spark.createDataFrame([(1, None, "Bo", "Beta", "BO@example.com")],
                                    "seq long, id long, first_name string, last_name string, email string")
    applied = ingest.upsert_customers(shop, changes)
    rows = {r["id"]: r for r in applied.tables.customers.collect()}
    assert len(rows) == 3 and rows[2]["email"] == "BO@example.com" and rows[2]["last_name"] == "Beta"


def test_empty_tables(spark, shop):
    empty = ShopTables(**{n: spark.createDataFrame([], TABLES[n]) for n in TABLES})
    assert sales.most_ordered_product(empty, AS_OF).count() == 0
    assert one(sales.average_order_total(empty))["avg_order_total"] is None
    assert baskets.most_ordered_pairs(empty, AS_OF).count() == 0
    assert len(sales.fill_missing_dates(sales.average_total_per_day(empty, AS_OF), AS_OF).collect()) == 31


def test_day_with_only_anonymous_orders(spark):
    orders = spark.createDataFrame([(1, None, ts("2024-03-30 10:00:00"), "x", None, None)], TABLES["shop_orders"])
    assert [tuple(r) for r in sales.customers_per_day(orders, AS_OF).collect()] == [(d("2024-03-30"), 0)]


def test_means_are_rounded_once(spark):
    totals = spark.range(201).select(F.when(F.col("id") == 0, F.lit("0.01")).otherwise(F.lit("0")).cast("decimal(22,2)").alias("t"))
    assert totals.agg(sales.exact_mean("t")).first()[0] == 0.0
    assert totals.limit(0).agg(sales.exact_mean("t")).first()[0] is None
    halves = spark.createDataFrame([("-0.01",), ("0.00",)] * 100, "t string").select(F.col("t").cast("decimal(22,2)"))
    assert halves.agg(sales.exact_mean("t")).first()[0] == -0.005


def test_lines_without_product_count_nothing(spark, shop):
    got = carts.cart_totals(shop.replace(products=shop.products.limit(0))).collect()
    assert got and all((r["units"], r["total"]) == (0, 0.0) for r in got)


def test_numbers_are_read_in_full(spark):
    floats = ["0x1.921fb54442d18p+1", "0x1.fffffffffffff8p0", "0x1.fffffffffffff7ffffp0", "-0X.8P-3", "0x10000000000000080000001p0", "0x1p-1074", "0x0p5"]
    got = spark.createDataFrame([(t,) for t in floats], "t string").select("t", ingest.parse_float("t").alias("v")).collect()
    assert {r["t"]: r["v"] for r in got} == {t: float.fromhex(t) for t in floats}
    prices = {"0.0049999999999999999999": "0.00", "0.005": "0.01", "-0.005": "-0.01", "1e3": "1000.00", "9999999999.995": None, "x": None}
    got = spark.createDataFrame([(t,) for t in prices], "t string").select("t", ingest.parse_money("t").cast("string").alias("v")).collect()
    assert {r["t"]: r["v"] for r in got} == prices


def test_capture_is_one_whole_json_object(spark):
    # Made-up provider bodies.
    good = '{"status":"COMPLETED"}'
    bodies = {good: "COMPLETED", f" {good}\n": "COMPLETED", '{"id":{"a":[1]},"status":"completed"}': "completed", good + ' {"x":1}': None,
              good + ', {"x":1}': None, good + "] x": None, good[:-1]: None, f"[{good}]": None, "": None, "{}": None}
    got = spark.createDataFrame([(b,) for b in bodies], "body string").select("body", fulfilment.capture_status().alias("s")).collect()
    assert {r["body"]: r["s"] for r in got} == bodies


def test_only_accepted_earlier_changes_claim_an_email(spark, shop):
    changes = spark.createDataFrame([
        (1, "99", "X", "X", "free@example.com"), (2, "1", "Ann", "A", "free@example.com"), (3, "2", "Bo", "B", "Free@example.com"),
        (4, "abc", "Y", "Y", "y@example.com"), (5, None, "New", "N", "FREE@example.com"), (6, None, "Z", "Z", "z@example.com"),
        (7, "2", "Bo", "B", "z@example.com")], "seq long, id string, first_name string, last_name string, email string")
    done = ingest.upsert_customers(shop, changes)
    assert {r["seq"]: r["reason"] for r in done.rejected.collect()} == {1: "unknown_id", 3: "email_taken", 4: "unknown_id", 7: "email_taken"}
    rows = {r["id"]: (r["first_name"], r["email"]) for r in done.tables.customers.collect()}
    assert rows[1] == ("New", "FREE@example.com") and len(rows) == shop.customers.count() + 1


def test_incomplete_checkouts_take_nothing(spark, shop):
    checkouts = spark.createDataFrame(
        [(1, ts("2024-03-31 12:00:00"), A, "", "", "", ""), (2, ts("2024-03-31 12:01:00"), A, "n@example.com", "N", "N", "")],
        "seq long, ts timestamp_ntz, cart_id string, email string, first_name string, last_name string, address string")
    new, summary = fulfilment.checkout_carts(shop, checkouts)
    assert summary.count() == 0 and new.customers.count() == shop.customers.count()
    assert sorted(new.products.collect()) == sorted(shop.products.collect())
    _, refused = ingest.split_order_forms(checkouts)
    assert {r["seq"]: r["reasons"] for r in refused.collect()}[2] == ["empty:address"]


def test_keys_have_no_gaps(spark, shop):
    rows = spark.createDataFrame([(10**15,), (3,), (7,)], "seq long")
    top = shop.products.agg(F.max("id")).first()[0]
    got = {r["seq"]: r["new_id"] for r in ids.assign_ids(rows, shop.products).collect()}
    assert got == {3: top + 1, 7: top + 2, 10**15: top + 3}


def test_edits_and_removals_keep_a_cart_alive(spark, shop):
    edits = spark.createDataFrame([(1, C, 5, 2, ts("2024-03-31 12:00:00"))],
                                  "seq long, cart_id string, item_id long, quantity int, ts timestamp_ntz")
    edited = carts.set_cart_quantities(shop, edits).tables
    removed = deletes.delete_children(shop, "cart_products", edits.select(F.col("item_id").alias("id"), "cart_id", "ts"))
    for tables in (edited, removed):
        kept, gone = deletes.expire_carts(tables, AS_OF)
        assert one(gone)["expired_carts"] == 0 and C in {r["id"] for r in kept.carts.collect()}
    assert {r["id"] for r in removed.cart_products.collect()} == {1, 2, 3, 4}


def test_whole_order_records_keep_only_the_creation_time(spark, shop):
    edits = spark.createDataFrame(
        [(1, 8, "new", 0, "created", ""), (2, 4, "y", 2, "payment", "P1"), (3, 4, "z", 2, "lost", "P2"), (4, 4, "z", 99, "created", "P3"), (5, 7, "q", None, None, None)],
        "seq long, id long, address string, customer_id long, status string, paypal_id string")
    applied = ingest.overwrite_orders(shop, edits)
    orders = {r["id"]: tuple(r)[1:] for r in applied.tables.shop_orders.collect()}
    assert orders[8] == (None, ts("2024-03-31 09:00:00"), "new", "created", None)
    assert orders[4] == (2, ts("2024-03-15 10:00:00"), "y", "payment", "P1")
    assert orders[5] == (1, ts("2024-03-15 11:00:00"), "x", "payment", None)
    assert orders[7] == (None, ts("2024-03-15 13:00:00"), "q", "created", None)
    assert {r["seq"]: r["reason"] for r in applied.rejected.collect()} == {3: "status", 4: "unknown_customer"}
