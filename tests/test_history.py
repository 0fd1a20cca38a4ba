"""Rolling reports within their stated errors, and pair counts that follow every change of an order."""

from __future__ import annotations

import bisect

import pytest

from tests.conftest import data_dir, duck
from tillroll.operators import history
from tillroll.operators.baskets import product_pair_counts
from tillroll.plans import jobs
from tillroll.streaming.pairs import CHANGES, run_pair_counts


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_rolling_sales_are_exact_or_within_their_error(spark, table_set):
    source = data_dir(table_set)
    got = {(r["day"], r["window_days"]): r for r in jobs.rolling_sales(spark, source).collect()}
    want = duck(source).execute(history.ROLLING_SALES_SQL).fetchall()
    assert len(got) == len(want)
    for day, days, orders, buyers, sales, totals in want:
        row = got[day, days]
        assert (row["orders"], row["sales"]) == (orders, sales)
        assert abs(row["buyers"] - buyers) <= 0.05 * buyers
        if not totals:
            assert row["median_total"] is None
            continue
        totals, middle = [float(t) for t in totals], -(-len(totals) // 2)
        low, high = bisect.bisect_left(totals, row["median_total"]) + 1, bisect.bisect_right(totals, row["median_total"])
        assert low <= high and low - 0.01 * len(totals) <= middle <= high + 0.01 * len(totals)


def test_pair_counts_equal_a_full_count_after_every_batch(spark, tmp_path):
    """Lines are added, edited away and added with their order gone, over restarts."""
    tables = jobs.tables_of(spark, data_dir("sf0.001"))
    orders = [r["id"] for r in tables.shop_orders.orderBy("id").limit(4).collect()] + [-1]  # the last isn't a known order
    steps = [
        [(o, 10 * i + j, 100 + j % 3, False) for i, o in enumerate(orders) for j in range(5)],
        [(orders[0], 1, 101, True), (orders[1], 99, 107, False), (orders[0], 0, 100, False)],  # the last is a repeated delivery
        [(orders[1], None, None, True), (orders[2], 20, None, True), (orders[3], 98, 107, False)],
        [(orders[2], None, None, True), (orders[3], None, None, True), (orders[0], None, None, True)]]
    lines, feed = {}, str(tmp_path / "feed")
    for changes in steps:
        spark.createDataFrame(changes, CHANGES).coalesce(1).write.mode("append").parquet(feed)
        counts = run_pair_counts(spark.readStream.schema(CHANGES).parquet(feed), tables, str(tmp_path / "state"))
        for order, line, product, removed in changes:
            if removed:
                lines = {i: v for i, v in lines.items() if i != line and (line is not None or v[0] != order)}
            else:
                lines[line] = (order, product)
        left = spark.createDataFrame([(o, p) for o, p in lines.values()], "order_id long, product_id long")
        assert sorted(counts.collect()) == sorted(product_pair_counts(tables.replace(order_items=left), None).collect())
    assert {o for o, _ in lines.values()} == {-1} and counts.count() == 0
