"""Results that SQL cannot state by plain equality: JSON documents, nested records,
approximate medians, fresh keys and the checkout's conservation of stock."""

from __future__ import annotations

import json
import math
import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import pytest

from tests import models
from tests.conftest import data_dir, duck
from tillroll.functions import ranks
from tillroll.operators import baskets, carts, fulfilment, sales
from tillroll.plans import jobs
from tillroll.sources import io

TABLE_SETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_export_json_documents(spark, table_set):
    source = data_dir(table_set)
    docs = {r["id"]: json.loads(r["json"]) for r in jobs.export_json(spark, source).collect()}
    rows = {r["id"]: r for r in jobs.products_with_category(spark, source).collect()}
    assert set(docs) == set(rows)
    for pid, doc in docs.items():
        row = rows[pid]
        assert set(doc) == {"Id", "Category", "Model", "Manufacturer", "Price", "Quantity", "ImageUrl", "WarrantyDays"}
        assert doc["Category"] == {"Id": row["category_id"], "Name": row["category_name"],
                                   "Description": row["category_description"]}
        assert (doc["Id"], doc["Model"], doc["Manufacturer"], doc["ImageUrl"]) == (
            pid, row["model"], row["manufacturer"], row["image_url"])
        assert Decimal(str(doc["Price"])) == row["price"]
        assert (doc["Quantity"], doc["WarrantyDays"]) == (row["quantity"], row["warranty_days"])


@pytest.mark.parametrize("entity", ["categories", "characteristics", "customers"])
def test_entity_json_documents(spark, entity, tmp_path):
    from tillroll.sources import export

    source = data_dir("odd")
    df = jobs.tables_of(spark, source)[entity]
    target = str(tmp_path / entity)
    export.export_json(export.entity_documents(df, entity), target)
    docs = {r["id"]: json.loads(r["json"]) for r in export.read_exported(spark, target).collect()}
    rows = {r["id"]: r for r in df.collect()}
    assert set(docs) == set(rows)
    for pid, doc in docs.items():
        for key, column in export.ENTITY_FIELDS[entity]:
            want = rows[pid][column]
            assert doc[key] == ("" if want is None else want)


@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_payment_requests_payloads(spark, table_set):
    source = data_dir(table_set)
    got = {r["order_id"]: json.loads(r["payload"]) for r in jobs.payment_requests(spark, source).collect()}
    sql = fulfilment.PAYMENT_REQUESTS_SQL.format(return_url=fulfilment.RETURN_URL)
    want = {oid: json.loads(p) for oid, p in duck(source).execute(sql).fetchall()}
    assert got == want
    for payload in got.values():
        value = payload["purchase_units"][0]["amount"]["value"]
        assert "," not in value and len(value.split(".")[1]) == 2


@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_nested_details(spark, table_set):
    source = data_dir(table_set)
    lines = defaultdict(list)
    for r in jobs.order_lines(spark, source).collect():
        lines[r["order_id"]].append((r["id"], r["product_id"], r["model"], r["manufacturer"],
                                     r["price_per_item"], r["quantity"]))
    orders = jobs.order_details(spark, source).collect()
    assert len(orders) == len(models.table(source, "shop_orders"))
    for o in orders:
        assert [tuple(x) for x in o["lines"]] == sorted(lines.get(o["id"], []))
    attrs = defaultdict(list)
    for r in jobs.product_attributes(spark, source).collect():
        attrs[r["product_id"]].append((r["id"], r["characteristic_id"], r["name"], r["measurement_unit"], r["value"]))
    products = jobs.product_details(spark, source).collect()
    assert len(products) == len(models.table(source, "products"))
    for p in products:
        assert [tuple(x) for x in p["attributes"]] == sorted(attrs.get(p["id"], []))


@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_approx_median_within_rank_error(spark, table_set):
    source = data_dir(table_set)
    t = jobs.tables_of(spark, source)
    totals = defaultdict(list)
    for r in sales.window_order_totals(t, jobs.REPORT_AS_OF).collect():
        totals[r["day"]].append(float(r["total"]))
    got = {r["day"]: r["approx_median_total"] for r in jobs.approx_median_total_per_day(spark, source).collect()}
    assert set(got) == set(totals)
    for day, values in totals.items():
        values.sort()
        n = len(values)
        ranks = [i + 1 for i, v in enumerate(values) if round(v, 4) == got[day]]
        exact = (values[(n - 1) // 2] + values[n // 2]) / 2
        ok = any(abs(r - math.ceil(n / 2)) <= 0.01 * n for r in ranks) or round(exact, 4) == got[day]
        assert ok, day


@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_add_to_carts_batch(spark, table_set):
    source = data_dir(table_set)
    t = jobs.tables_of(spark, source)
    before = {r["id"]: tuple(r) for r in t.cart_products.collect()}
    after = jobs.add_to_carts(spark, source).collect()
    ids = [r["id"] for r in after]
    assert len(ids) == len(set(ids))
    assert all({r["id"]: tuple(r) for r in after}[i] == row for i, row in before.items())
    added = sorted((r["id"], r["cart_id"], r["product_id"], r["quantity"]) for r in after if r["id"] not in before)
    good, _ = carts.split_cart_events(io.read_feed(spark, source, "cart_events"))
    products = {p["id"] for p in models.table(source, "products")}
    existing = {(r[1], r[2]) for r in before.values()}
    first = {}
    for e in sorted(good.collect(), key=lambda e: e["seq"]):
        key = (e["cart_id"], e["product_id"])
        if e["product_id"] in products and key not in existing and key not in first:
            first[key] = e["seq"]
    assert sorted((c, p) for _, c, p, _ in added) == sorted(first)
    assert all(q == 1 for *_, q in added)
    by_seq = sorted(first, key=first.get)
    assert [(c, p) for _, c, p, _ in added] == by_seq
    assert min(a for a, *_ in added) > max(before)


@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_subtract_stock_matches_model(spark, table_set):
    source = data_dir(table_set)
    t = jobs.tables_of(spark, source)
    window = sales.recent_orders(t.shop_orders, jobs.REPORT_AS_OF).select("id").withColumnRenamed("id", "order_id")
    requests = t.order_items.join(window, "order_id", "left_semi").selectExpr("id AS seq", "product_id", "quantity")
    new, rejected = fulfilment.subtract_stock(t, requests)
    stock = {p["id"]: p["quantity"] for p in models.table(source, "products")}
    reqs = [(r["seq"], r["product_id"], r["quantity"]) for r in requests.collect()]
    accepted = models.all_or_nothing(stock, reqs)
    assert sorted(r["seq"] for r in rejected.collect()) == sorted(s for s, ok in accepted.items() if not ok)
    final = dict(stock)
    for seq, product, quantity in reqs:
        if accepted[seq]:
            final[product] -= quantity
    assert {r["id"]: r["quantity"] for r in new.products.collect()} == final


@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_checkout_conserves_stock(spark, table_set):
    source = data_dir(table_set)
    t = jobs.tables_of(spark, source)
    chosen = t.carts.join(t.cart_products.selectExpr("cart_id AS id"), "id", "left_semi")
    checkouts = chosen.selectExpr(
        "CAST(conv(substring(replace(id, '-', ''), 1, 12), 16, 10) AS BIGINT) AS seq",
        "CAST('2026-12-20 10:00:00' AS TIMESTAMP_NTZ) AS ts", "id AS cart_id",
        "concat('buyer.', substring(id, 1, 8), '@example.com') AS email",
        "'Guest' AS first_name", "'Buyer' AS last_name", "'Pickup point' AS address",
    )
    new, summary = fulfilment.checkout_carts(t, checkouts)
    old_stock = {r["id"]: r["quantity"] for r in t.products.collect()}
    new_stock = {r["id"]: r["quantity"] for r in new.products.collect()}
    sold = defaultdict(int)
    old_lines = {r["id"] for r in t.order_items.collect()}
    for r in new.order_items.collect():
        if r["id"] not in old_lines:
            sold[r["product_id"]] += r["quantity"]
    for pid, stock in old_stock.items():
        assert new_stock[pid] + sold[pid] == stock
        assert sold[pid] == 0 or new_stock[pid] >= 0
    rows = summary.collect()
    assert len(rows) == chosen.count()
    assert len({r["order_id"] for r in rows}) == len(rows)
    assert new.shop_orders.count() == t.shop_orders.count() + len(rows)
    emails = [r["email"].lower() for r in new.customers.collect()]
    assert len(emails) == len(set(emails))


def complete_checkouts(source: str) -> list[dict]:
    """Checkout posts once each, with a well-formed cart id, a complete buyer and an address, in order."""
    fields = ("email", "first_name", "last_name", "address")
    posts = []
    for post in models.distinct_posts(models.table(source, "checkouts")):
        if models.canonical_uuid(post["cart_id"]) and all(post[f] for f in fields):
            posts.append(post | {"cart_id": models.canonical_uuid(post["cart_id"])})
    return [p for p in posts if max(len(p["first_name"]), len(p["last_name"])) <= 128 and len(p["email"]) <= 255]


@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_checkouts_of_the_feed(spark, table_set):
    source = data_dir(table_set)
    posts = complete_checkouts(source)
    remaining = {p["id"]: p["quantity"] for p in models.table(source, "products")}
    price = {p["id"]: p["price"] for p in models.table(source, "products")}
    lines = defaultdict(list)
    for line in sorted(models.table(source, "cart_products"), key=lambda l: l["id"]):
        lines[line["cart_id"]].append(line)
    short, orders = set(), {}
    for post in posts:
        count, units, total = 0, 0, Decimal(0)
        for line in lines[post["cart_id"]]:
            pid, wanted = line["product_id"], line["quantity"]
            got = max(0, min(wanted, remaining[pid])) if pid in remaining else 0
            if pid in remaining:
                remaining[pid] -= got
                count, units, total = count + 1, units + got, total + got * price[pid]
            if got < wanted:
                short.add((post["seq"], post["cart_id"], line["id"], pid, wanted, got, wanted - got))
        orders[post["seq"]] = (post["cart_id"], count, units, total)
    assert {tuple(r) for r in jobs.checkout_stock_conflicts(spark, source).collect()} == short
    made = {r["seq"]: r for r in jobs.checkout_carts(spark, source).collect()}
    assert {seq: (r["cart_id"], r["lines"], r["units"], Decimal(str(r["total"]))) for seq, r in made.items()} == orders
    ids = [made[seq]["order_id"] for seq in sorted(made)]
    assert ids == list(range(ids[0], ids[0] + len(ids)))


@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_lists_as_json(spark, table_set):
    source = data_dir(table_set)
    got = {(r["entity"], r["id"]): json.loads(r["json"]) for r in jobs.export_lists_json(spark, source).collect()}
    want = {}
    for row in models.table(source, "categories"):
        want["categories", row["id"]] = {"Id": row["id"], "Name": row["name"], "Description": row["description"] or ""}
    for row in models.table(source, "characteristics"):
        want["characteristics", row["id"]] = {"Id": row["id"], "Name": row["name"], "Unit": row["measurement_unit"] or ""}
    for row in models.table(source, "customers"):
        want["customers", row["id"]] = {"Id": row["id"], "FirstName": row["first_name"], "LastName": row["last_name"],
                                        "Email": row["email"]}
    assert got == want


@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_product_versions_replay_the_feed(spark, table_set):
    source = data_dir(table_set)
    products, categories = models.table(source, "products"), models.table(source, "categories")
    versions = {p["id"]: [(None, {k: v for k, v in p.items() if k != "id"})] for p in products}
    for post in models.distinct_posts(models.table(source, "product_changes")):
        pid = models.parse_int(post["id"])
        if post["id"] != "0" and pid in versions:
            stored = {"id": pid, **versions[pid][-1][1]}
            updated, _, _ = models.upsert_products([stored], categories, [post])
            if updated[pid] != stored:
                versions[pid].append((post["seq"], {k: v for k, v in updated[pid].items() if k != "id"}))
    want = {}
    for pid, states in versions.items():
        ends = [seq for seq, _ in states[1:]] + [None]
        want |= {(pid, seq): (end, state) for (seq, state), end in zip(states, ends)}
    got = {}
    for r in jobs.product_versions(spark, source).collect():
        row = r.asDict()
        got[row.pop("product_id"), row.pop("from_seq")] = (row.pop("to_seq"), row)
    assert got == want


def test_frequent_baskets_against_all_subsets(spark):
    # Made-up orders: few products, repeated lines, an order that isn't in the order table.
    draw = random.Random(3)
    baskets_of = {order: [draw.randint(1, 9) for _ in range(draw.randint(0, 7))] for order in range(1, 200)}
    lines = [(order, product) for order, items in baskets_of.items() for product in items]
    lines = spark.createDataFrame([*lines, *[(999, p) for p in range(1, 9)] * 5], "order_id long, product_id long")
    orders = spark.createDataFrame([(order,) for order in baskets_of], "id long")
    t = jobs.tables_of(spark, data_dir("odd")).replace(order_items=lines, shop_orders=orders)
    counts = Counter(c for items in baskets_of.values() for n in range(2, 8) for c in combinations(sorted(set(items)), n))
    enough = max(5, math.ceil(sum(map(bool, baskets_of.values())) / 20))
    got = {r["basket"]: r["orders"] for r in baskets.frequent_baskets(t, one_in=20).collect()}
    assert got == {",".join(map(str, c)): n for c, n in counts.items() if n >= enough}
    few = t.replace(order_items=lines.limit(3))
    assert baskets.frequent_baskets(few).count() == 0


def test_previous_value_across_pieces(spark):
    rows = spark.createDataFrame([(n % 3, n, n * n if n % 5 else None) for n in range(300)], "k long, seq long, v long")
    got = {r["seq"]: r["before"] for r in ranks.previous_value(rows, "k", "seq", "v", "before", pieces=7).collect()}
    assert got == {n: None if n < 3 or (n - 3) % 5 == 0 else (n - 3) ** 2 for n in range(300)}


def test_status_of_capture_bodies(spark):
    # Made-up bodies, some damaged on purpose.
    bodies = {'{"status":"COMPLETED"}': "COMPLETED", ' {"id":1,"status":"x"} \n': "x", '{"status":5}': None,
              '{"status":null}': None, '{"a":{"status":"x"}}': None, '{"status":"x"} {}': None, '{"status":"x"': None,
              '["x"]': None, "": None, '{"status":{"a":1}}': None, '{"status":"5"}': "5"}
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    assert {r[0]: r[1] for r in df.select("body", fulfilment.capture_status()).collect()} == bodies
