"""Reports over the shop's whole history: sales over rolling windows, and how long customers stay.

Windows of many lengths share one summary per day: exact sums, and sketches of
the day's buyers and order values. The sketches merge, so a year is put
together from its days and no order is read twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.sales import exact_order_totals
from tillroll.plans.storage import checkpointed
from tillroll.tables import ShopTables

WINDOW_DAYS = (7, 30, 365)
#: Sizes of the sketches: buyers within about 1.2% (one standard error), the median's rank within about 0.4% of all orders.
BUYER_BITS, VALUE_ITEMS = 13, 800


def daily_summaries(tables: ShopTables) -> DataFrame:
    """One row per calendar date from the first order to the last: ``day``, ``orders``, ``sales`` and sketches of buyers and values."""
    totals = exact_order_totals(tables.order_items).select(F.col("order_id").alias("id"), "total")
    days = (tables.shop_orders.select("id", "customer_id", F.to_date("created_at").alias("day")).join(totals, "id", "left")
            .groupBy("day").agg(
                F.count("*").alias("orders"), F.sum("total").cast("decimal(38,2)").alias("sales"),
                F.hll_sketch_agg("customer_id", BUYER_BITS).alias("buyers"),
                F.kll_sketch_agg_double(F.col("total").cast("double"), VALUE_ITEMS).alias("values"), F.count("total").alias("valued")))
    days = checkpointed(days.where("day is not null"))
    dates = days.agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    return dates.join(days, "day", "left")


def rolling_sales(tables: ShopTables, window_days: tuple[int, ...] = WINDOW_DAYS) -> DataFrame:
    """Orders, buyers, sales and median order value over the last so many days, for every day of the history.

    Windows end with ``day``; those that begin before the first order cover
    what there is. ``orders`` and ``sales`` are exact, ``buyers`` (distinct
    customers) and ``median_total`` (of orders with lines) come from sketches.
    """
    days = checkpointed(daily_summaries(tables))

    def over(length: int) -> DataFrame:
        # Each day goes to the windows it lies in. There are as many rows as days, however many orders they hold.
        last = days.agg(F.max("day")).scalar()
        ends = F.explode(F.sequence("day", F.least(F.date_add("day", length - 1), last)))
        return days.withColumn("end", ends).groupBy(F.col("end").alias("day")).agg(
            F.lit(length).alias("window_days"), F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("orders"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).cast("double").alias("buyers"),
            F.coalesce(F.sum("sales"), F.lit(0)).cast("decimal(38,2)").alias("sales"),
            F.when(F.sum("valued") > 0, F.kll_sketch_get_quantile_double(F.kll_merge_agg_double(
                F.when(F.col("valued") > 0, F.col("values"))), F.lit(0.5))).alias("median_total"))

    return reduce(DataFrame.unionByName, map(over, window_days)).withColumn("buyers", F.coalesce("buyers", F.lit(0.0)))


def customer_retention(tables: ShopTables) -> DataFrame:
    """For each month's new customers, how many order again in each later month and what they spend.

    A customer's ``cohort`` is the month of the first order. There is one row
    per cohort and month up to the last one with orders, also for months
    without any. Orders without a customer are left out.
    """
    totals = exact_order_totals(tables.order_items).select(F.col("order_id").alias("id"), "total")
    months = checkpointed(
        tables.shop_orders.where("customer_id is not null and created_at is not null").join(totals, "id", "left")
        .groupBy("customer_id", F.to_date(F.date_trunc("month", "created_at")).alias("month"))
        .agg(F.sum("total").alias("total")))
    cohorts = months.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    since = F.floor(F.months_between("month", "cohort")).cast("int")
    found = checkpointed(months.join(cohorts, "customer_id").groupBy("cohort", since.alias("months_since")).agg(
        F.count("*").alias("active"), F.sum("total").alias("total")))
    last = months.agg(F.max("month")).scalar()
    sizes = found.where("months_since = 0").select("cohort", F.col("active").alias("customers"))
    grid = sizes.select("*", F.explode(F.sequence(F.lit(0), F.floor(F.months_between(last, "cohort")).cast("int"))).alias("months_since"))
    return grid.join(found, ["cohort", "months_since"], "left").select(
        "cohort", "months_since", "customers", F.coalesce("active", F.lit(0)).cast("bigint").alias("active"),
        F.coalesce("total", F.lit(0)).cast("decimal(38,2)").alias("sales"))


# --- DuckDB statements of the same results -----------------------------------------------------

CUSTOMER_RETENTION_SQL = """
WITH o AS (
  SELECT s.id, s.customer_id, CAST(date_trunc('month', s.created_at) AS DATE) AS month,
         (SELECT sum(i.quantity * i.price_per_item) FROM order_items i WHERE i.order_id = s.id) AS total
  FROM shop_orders s WHERE s.customer_id IS NOT NULL AND s.created_at IS NOT NULL),
c AS (SELECT customer_id, min(month) AS cohort FROM o GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS customers FROM c GROUP BY 1),
grid AS (
  SELECT cohort, customers, unnest(range(0, 1 + date_diff('month', cohort, (SELECT max(month) FROM o)))) AS months_since FROM sizes)
SELECT g.cohort, CAST(g.months_since AS INTEGER) AS months_since, g.customers, count(DISTINCT o.customer_id) AS active,
       CAST(coalesce(sum(o.total), 0) AS DECIMAL(38,2)) AS sales
FROM grid g LEFT JOIN (c JOIN o USING (customer_id))
  ON c.cohort = g.cohort AND date_diff('month', c.cohort, o.month) = g.months_since
GROUP BY ALL
"""

ROLLING_SALES_SQL = """
WITH o AS (
  SELECT id, customer_id, CAST(created_at AS DATE) AS day, (SELECT sum(quantity * price_per_item) FROM order_items WHERE order_id = s.id) AS total
  FROM shop_orders s WHERE created_at IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM o)
SELECT d.day, w.window_days, count(o.id) AS orders, count(DISTINCT o.customer_id) AS buyers, coalesce(sum(o.total), 0) AS sales,
       list_sort(list(o.total) FILTER (o.total IS NOT NULL)) AS totals
FROM days d CROSS JOIN (VALUES (7), (30), (365)) w(window_days)
LEFT JOIN o ON o.day BETWEEN d.day - w.window_days + 1 AND d.day
GROUP BY ALL
"""
