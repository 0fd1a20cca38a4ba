"""Property tests: the hot-group helpers and the stock fold against plain Python.

Inputs are small random tables with ties, negative quantities, negative stock
and one key holding most rows; results must not depend on how rows are
partitioned. Maintenance writes must not add breaches of the store's rules.
"""

from __future__ import annotations

import statistics
from collections import defaultdict
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests import models
from tests.conftest import data_dir
from tillroll.functions.ranks import exact_median, running_total
from tillroll.operators import carts, deletes, fulfilment, ingest, integrity
from tillroll.plans import jobs
from tillroll.sources import io

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

keys = st.sampled_from([1, 1, 1, 1, 2, 3])


@SETTINGS
@given(rows=st.lists(st.tuples(keys, st.integers(-5, 20)), min_size=1, max_size=40),
       partitions=st.integers(1, 5), pieces=st.integers(1, 8))
def test_running_total_matches_python(spark, rows, partitions, pieces):
    data = [(i * 7 + 3, k, v) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, key long, v long").repartition(partitions)
    got = {r["seq"]: r["total"] for r in running_total(df, "key", "seq", "v", "total", pieces=pieces).collect()}
    sums = defaultdict(int)
    for seq, k, v in sorted(data):
        sums[k] += v
        assert got[seq] == sums[k]


@SETTINGS
@given(rows=st.lists(st.tuples(keys, st.integers(0, 30)), min_size=1, max_size=60),
       partitions=st.integers(1, 4), pieces=st.integers(1, 8))
def test_exact_median_matches_python(spark, rows, partitions, pieces):
    df = spark.createDataFrame([(k, Decimal(v) / 4) for k, v in rows], "g long, v decimal(12,2)")
    got = {r["g"]: r["m"] for r in exact_median(df.repartition(partitions), "g", "v", "m", pieces).collect()}
    groups = defaultdict(list)
    for k, v in rows:
        groups[k].append(Decimal(v) / 4)
    assert set(got) == set(groups)
    for k, values in groups.items():
        assert Decimal(got[k]) == Decimal(statistics.median(values))


def test_median_with_one_very_common_value(spark):
    rows = spark.range(20_001).selectExpr(
        "1L as g", "cast(if(id < 15000, 9.99, id) as decimal(12,2)) as v")
    assert [tuple(r) for r in exact_median(rows, "g", "v", "m").collect()] == [(1, Decimal("9.99"))]


def test_far_off_position_leaves_pieces_even(spark):
    """One row far behind the others must not put these into one piece."""
    rows = spark.range(1000).selectExpr("if(id = 999, 1L << 50, id) as seq", "1L as key", "1L as v")
    total = running_total(rows, "key", "seq", "v", "total", pieces=10)
    assert {r["seq"]: r["total"] for r in total.collect()} == {**{i: i + 1 for i in range(999)}, 1 << 50: 1000}


def test_few_requests_stay_open_for_a_best_seller(spark):
    late = spark.range(20_000).selectExpr(
        "id as seq", "1L as product_id", "cast(1 + id % 3 as int) as quantity", "6L as _remaining")
    still_open = fulfilment.in_reach(late).filter("_open").groupBy("quantity").count().collect()
    assert {r["quantity"]: r["count"] for r in still_open} == {1: 6, 2: 3, 3: 2}


@SETTINGS
@given(requests=st.lists(st.tuples(st.sampled_from([1, 1, 1, 2, 9]), st.integers(-3, 8)), min_size=1, max_size=40),
       stock=st.tuples(st.integers(-2, 15), st.integers(0, 5)), partitions=st.integers(1, 4))
def test_all_or_nothing_matches_sequential_model(spark, requests, stock, partitions):
    reqs = [(i * 3 + 1, p, q) for i, (p, q) in enumerate(requests)]
    df = spark.createDataFrame(reqs, "seq long, product_id long, quantity int").repartition(partitions)
    stock_df = spark.createDataFrame([(1, stock[0]), (2, stock[1])], "product_id long, stock int")
    got = {r["seq"]: r["accepted"] for r in fulfilment.all_or_nothing(df, stock_df).collect()}
    assert got == models.all_or_nothing({1: stock[0], 2: stock[1]}, reqs)


def _breaches(tables) -> set:
    return {tuple(r) for r in integrity.constraint_violations(tables).collect()}


def test_writes_add_no_breaches(spark):
    source = data_dir("sf0.01")
    t = jobs.tables_of(spark, source)
    before = _breaches(t)
    after_products = ingest.upsert_products(t, io.read_feed(spark, source, "product_changes")).tables
    assert _breaches(after_products) <= before
    after_carts = carts.add_to_carts(t, io.read_feed(spark, source, "cart_events"))
    assert _breaches(after_carts) <= before
    gone = t.products.filter("id % 13 = 0").select("id")
    after_delete = deletes.delete_products(t, gone)
    assert _breaches(after_delete) <= before
