"""Physical plans stay on the JVM and stay partitioned.

No job evaluates a row-at-a-time Python UDF, joins by cartesian product or
nested loop, or runs a window without a partition key (which would pull all
rows into one task). Only the stock fold may run pandas code, per product group.
"""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillroll.operators import baskets, catalog, integrity, sales
from tillroll.plans import jobs, storage

READ_ONLY_JOBS = [
    "recent_orders", "recent_orders_by_date", "order_totals", "average_order_total", "most_ordered_product",
    "least_ordered_product", "customers_per_day", "orders_per_day", "min_orders_day", "max_orders_day",
    "average_total_per_day", "median_total_per_day", "approx_median_total_per_day", "fill_missing_dates",
    "dashboard_daily_series", "sales_dashboard", "sales_dashboard_all_history", "product_pair_counts",
    "product_pair_counts_all_history", "most_bought_with", "most_ordered_pairs", "least_ordered_pairs",
    "attach_products", "products_with_category", "orders_with_customer", "order_lines", "cart_lines",
    "product_attributes", "product_details", "order_details", "lookup_by_id", "cart_lines_by_product",
    "search_products", "search_categories", "search_characteristics", "search_customers", "catalog_search",
    "catalog_count", "page_products", "page_orders", "page_customers", "page_categories", "page_characteristics",
    "page_carts", "table_counts", "child_counts", "fill_defaults", "defaults_to_null", "constraint_violations",
    "cart_totals", "touch_carts", "validate_records", "assign_ids", "payment_requests", "load_tables",
    "rejected_product_posts", "unknown_captures", "customer_lifetime_value", "category_sales_per_day",
]

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def plan_nodes(node):
    """Every node of a physical plan, looking through adaptive-execution wrappers."""
    if node.nodeName() == "AdaptiveSparkPlan":
        node = node.inputPlan()
    yield node
    children = node.children()
    for i in range(children.size()):
        yield from plan_nodes(children.apply(i))


def unpartitioned_windows(df) -> int:
    nodes = plan_nodes(df._jdf.queryExecution().executedPlan())
    return sum(1 for n in nodes if n.nodeName() == "Window" and n.partitionSpec().isEmpty())


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_plan_is_partitioned_and_jvm_only(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.01"))
    plan = physical_plan(df)
    for word in FORBIDDEN:
        assert word not in plan, word
    assert unpartitioned_windows(df) == 0


def test_window_check_sees_an_unpartitioned_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    bad = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    good = spark.range(10).withColumn("r", F.row_number().over(Window.partitionBy(F.col("id") % 2).orderBy("id")))
    assert unpartitioned_windows(bad) == 1 and unpartitioned_windows(good) == 0


def test_window_filter_reaches_the_scan(spark):
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = physical_plan(jobs.most_ordered_pairs(spark, data_dir("sf0.01")))
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)
    assert "GreaterThanOrEqual(created_at" in plan and "LessThanOrEqual(created_at" in plan


def test_scan_reads_only_used_columns(spark):
    plan = physical_plan(jobs.orders_per_day(spark, data_dir("sf0.01")))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas and all(s == "struct<created_at:timestamp_ntz>" for s in schemas)


def test_dashboard_reads_all_lines_twice_at_most(spark):
    """Once for the worst seller and once for the mean order value; all else starts from the window's saved lines."""
    source = data_dir("sf0.001")
    plan = jobs.sales_dashboard(spark, source)._jdf.queryExecution().optimizedPlan()
    leaves = [plan.collectLeaves().apply(i) for i in range(plan.collectLeaves().size())]
    read = [leaf.relation().location().rootPaths().mkString() for leaf in leaves if "Relation" in leaf.nodeName()]
    assert 1 <= sum("order_items" in path for path in read) <= 2


def rows_read(df, table: str) -> int:
    """Rows that the scans of ``table`` took out of its files when ``df`` ran."""
    df.collect()

    def executed(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.executedPlan()
        if "QueryStage" in node.nodeName():
            node = node.plan()
        yield node
        for i in range(node.children().size()):
            yield from executed(node.children().apply(i))

    scans = [n for n in executed(df._jdf.queryExecution().executedPlan())
             if n.nodeName().startswith("Scan") and table in n.relation().location().rootPaths().mkString()]
    assert scans
    return sum(n.metrics().apply("numOutputRows").value() for n in scans)


@pytest.mark.parametrize("report", [sales.average_total_per_day, sales.most_ordered_product, sales.category_sales_per_day,
                                    baskets.product_pair_counts])
def test_monthly_reports_skip_the_lines_of_older_orders(spark, tmp_path, report):
    tables = jobs.tables_of(spark, data_dir("sf0.1"))
    target = str(tmp_path / "order_items.parquet")
    (tables.order_items.repartitionByRange(4, "order_id").sortWithinPartitions("order_id")
     .write.option("parquet.block.size", 64 * 1024).parquet(target))  # small row groups, as the table is small
    laid_out = report(tables.replace(order_items=spark.read.parquet(target)), jobs.REPORT_AS_OF)
    assert rows_read(laid_out, "order_items") < 0.1 * tables.order_items.count()
    assert sorted(laid_out.collect()) == sorted(report(tables, jobs.REPORT_AS_OF).collect())


def test_leading_pairs_are_found_among_few_lines(spark):
    tables = jobs.tables_of(spark, data_dir("sf0.1"))
    every = baskets.product_pair_counts(tables, None)
    few = baskets.leading_pair_counts(tables, k=5)
    assert few.exceptAll(every).count() == 0 and few.count() < 0.1 * every.count()
    fifth = every.orderBy(F.desc("together_count")).limit(5).agg(F.min("together_count")).first()[0]
    assert few.where(F.col("together_count") >= fifth).count() == every.where(F.col("together_count") >= fifth).count()


def test_the_audit_runs_in_small_tasks(spark, monkeypatch):
    def settings():
        return {name: spark.conf.get(name, None) for name in storage.SMALL_TASKS}

    seen, before = [], settings()
    monkeypatch.setattr(integrity, "checkpointed", lambda df: seen.append(settings()) or df)
    integrity.constraint_violations(jobs.tables_of(spark, data_dir("sf0.001")))
    assert seen == [storage.SMALL_TASKS] and settings() == before


def test_pairs_of_more_lines_are_counted_by_more_tasks(spark, monkeypatch):
    tables = jobs.tables_of(spark, data_dir("sf0.001"))
    want = sorted(baskets.product_pair_counts(tables, None).collect())
    monkeypatch.setattr(baskets, "LINES_PER_TASK", tables.order_items.count() // 9)
    assert baskets.basket_lines(tables, None).rdd.getNumPartitions() >= 10
    assert sorted(baskets.product_pair_counts(tables, None).collect()) == want


def test_totals_of_more_lines_are_summed_by_more_tasks(spark, monkeypatch):
    tables = jobs.tables_of(spark, data_dir("sf0.001"))
    days = sales.whole_history(tables.shop_orders)
    want = sorted(sales.window_order_totals(tables, *days).collect()), sorted(sales.order_totals(tables.order_items).collect())
    monkeypatch.setattr(sales, "ROWS_PER_TASK", tables.order_items.count() // 9)
    totals = sales.window_order_totals(tables, *days), sales.order_totals(tables.order_items)
    assert all(t.rdd.getNumPartitions() >= 9 for t in totals)
    assert tuple(sorted(t.collect()) for t in totals) == want


@pytest.mark.parametrize("table", ["shop_orders", "carts"])
@pytest.mark.parametrize("before", [0, 777, 3999, 7990, 10**7])
def test_deep_pages_sort_a_short_range(spark, table, before):
    df = jobs.tables_of(spark, data_dir("sf0.01"))[table].select("id")
    ids = sorted(r["id"] for r in df.collect())
    before = min(before, len(ids) - 5) if before < 10**7 else before
    part, skipped = catalog.near_row(df, before, 20, "id", near=50)
    got = [r["id"] for r in part.orderBy("id").offset(skipped).limit(20).collect()]
    assert got == ids[before:before + 20] and skipped <= 50
    assert before == 0 or part.count() < 500


def test_pages_after_null_and_repeated_keys(spark):
    # Made-up keys: many NULLs, one key held by half of the rows, and a far outlier.
    keys = [None] * 30 + [7] * 200 + list(range(100, 250)) + [10**15]
    df = spark.createDataFrame([(k,) for k in keys], "id long")
    for before in (5, 25, 35, 150, 229, 300, 375, 380):
        part, skipped = catalog.near_row(df, before, 10, "id", near=3)
        assert [r["id"] for r in part.orderBy("id").offset(skipped).limit(10).collect()] == keys[before:before + 10]
