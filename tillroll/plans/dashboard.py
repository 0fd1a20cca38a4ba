"""The sales dashboard: every figure of the report for one clock, as one long table.

All panels share one set of tables and one ``as_of``. The window's order lines
and their pair counts, which most panels need, are computed once and saved, so
the whole table of lines is read for the all-time figures only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.clock import Clock
from tillroll.operators import baskets, sales
from tillroll.plans.storage import checkpointed
from tillroll.tables import ShopTables

COLUMNS = ("metric", "day", "product_a", "product_b", "value")


def _row(df: DataFrame, metric: str, day=None, product_a=None, product_b=None, value=None) -> DataFrame:
    def col(c, dtype):
        return (F.col(c) if isinstance(c, str) else F.lit(None)).cast(dtype)

    return df.select(
        F.lit(metric).alias("metric"),
        col(day, "date").alias("day"),
        col(product_a, "bigint").alias("product_a"),
        col(product_b, "bigint").alias("product_b"),
        col(value, "double").alias("value"),
    )


def dashboard_daily_series(tables: ShopTables, as_of: Clock, days: int = sales.DAYS) -> DataFrame:
    """The three dense daily charts: buying customers, average and median order value."""
    series = {
        "customers_per_day": sales.customers_per_day(tables.shop_orders, as_of, days),
        "average_total_per_day": sales.average_total_per_day(tables, as_of, days),
        "median_total_per_day": sales.median_total_per_day(tables, as_of, days),
    }
    result = None
    for metric, sparse in series.items():
        dense = sales.fill_missing_dates(sparse, as_of, days).select(
            F.lit(metric).alias("metric"), "day", F.col("value").cast("double").alias("value")
        )
        result = dense if result is None else result.unionByName(dense)
    return result


def with_window_lines(tables: ShopTables, as_of: Clock, days: int) -> ShopTables:
    """``tables`` with the order lines of the rolling window only, saved."""
    window = sales.recent_orders(tables.shop_orders, as_of, days).select(F.col("id").alias("order_id"))
    lines = sales.lines_of(sales.lines_near(tables.order_items, window), window)
    return tables.replace(order_items=checkpointed(lines))


def sales_dashboard(tables: ShopTables, as_of: Clock, days: int = sales.DAYS, k: int = baskets.K) -> DataFrame:
    """The full report as ``(metric, day, product_a, product_b, value)`` rows.

    A figure without a result contributes no row, except the overall average,
    which gives a NULL value.
    """
    all_time, tables = tables, with_window_lines(tables, as_of, days)
    best = sales.most_ordered_product(tables, as_of, days)
    pairs = checkpointed(baskets.product_pair_counts(tables, as_of, days))
    partner = baskets.most_bought_with(tables, as_of, days, products=best.select("product_id"), pairs=pairs)
    parts = [
        _row(best, "most_ordered_product", product_a="product_id", value="total_bought"),
        _row(sales.least_ordered_product(all_time), "least_ordered_product", product_a="product_id",
             value="total_bought"),
        _row(sales.average_order_total(all_time), "average_order_total", value="avg_order_total"),
        _row(sales.min_orders_day(tables.shop_orders, as_of, days), "min_orders_day", day="day",
             value="order_count"),
        _row(sales.max_orders_day(tables.shop_orders, as_of, days), "max_orders_day", day="day",
             value="order_count"),
        _row(partner, "most_bought_with", product_a="product_id", product_b="partner_id", value="together_count"),
        _row(baskets.most_ordered_pairs(tables, as_of, days, k, pairs), "most_ordered_pairs", product_a="product_a",
             product_b="product_b", value="together_count"),
        _row(baskets.least_ordered_pairs(tables, as_of, days, k, pairs), "least_ordered_pairs", product_a="product_a",
             product_b="product_b", value="together_count"),
        dashboard_daily_series(tables, as_of, days).select(
            "metric", "day", F.lit(None).cast("bigint").alias("product_a"),
            F.lit(None).cast("bigint").alias("product_b"), "value",
        ),
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


# --- DuckDB statements of the same results ------------------------------------------------

def _dense(series_sql: str, value: str) -> str:
    return f"""
SELECT CAST(r.d AS DATE) AS day, CAST(coalesce(s.{value}, 0) AS DOUBLE) AS value
FROM range(CAST(CAST(TIMESTAMP '{{as_of}}' AS DATE) - INTERVAL {{days}} DAY AS TIMESTAMP),
           CAST(CAST(TIMESTAMP '{{as_of}}' AS DATE) AS TIMESTAMP) + INTERVAL 1 DAY, INTERVAL 1 DAY) r(d)
LEFT JOIN ({series_sql}) s ON s.day = CAST(r.d AS DATE)"""


DASHBOARD_DAILY_SERIES_SQL = (
    f"SELECT 'customers_per_day' AS metric, * FROM ({_dense(sales.CUSTOMERS_PER_DAY_SQL, 'num_customers')})\n"
    f"UNION ALL SELECT 'average_total_per_day', * FROM ({_dense(sales.AVERAGE_TOTAL_PER_DAY_SQL, 'avg_order_total')})\n"
    f"UNION ALL SELECT 'median_total_per_day', * FROM ({_dense(sales.MEDIAN_TOTAL_PER_DAY_SQL, 'median_order_total')})"
)

SALES_DASHBOARD_SQL = f"""
WITH best AS ({sales.MOST_ORDERED_PRODUCT_SQL}),
partner AS (SELECT m.* FROM ({baskets.MOST_BOUGHT_WITH_SQL}) m JOIN best b ON b.product_id = m.product_id)
SELECT 'most_ordered_product' AS metric, CAST(NULL AS DATE) AS day, product_id AS product_a,
       CAST(NULL AS BIGINT) AS product_b, CAST(total_bought AS DOUBLE) AS value FROM best
UNION ALL SELECT 'least_ordered_product', NULL, product_id, NULL, CAST(total_bought AS DOUBLE)
  FROM ({sales.LEAST_ORDERED_PRODUCT_SQL})
UNION ALL SELECT 'average_order_total', NULL, NULL, NULL, avg_order_total FROM ({sales.AVERAGE_ORDER_TOTAL_SQL})
UNION ALL SELECT 'min_orders_day', day, NULL, NULL, CAST(order_count AS DOUBLE) FROM ({sales.MIN_ORDERS_DAY_SQL})
UNION ALL SELECT 'max_orders_day', day, NULL, NULL, CAST(order_count AS DOUBLE) FROM ({sales.MAX_ORDERS_DAY_SQL})
UNION ALL SELECT 'most_bought_with', NULL, product_id, partner_id, CAST(together_count AS DOUBLE) FROM partner
UNION ALL SELECT 'most_ordered_pairs', NULL, product_a, product_b, CAST(together_count AS DOUBLE)
  FROM ({baskets.MOST_ORDERED_PAIRS_SQL})
UNION ALL SELECT 'least_ordered_pairs', NULL, product_a, product_b, CAST(together_count AS DOUBLE)
  FROM ({baskets.LEAST_ORDERED_PAIRS_SQL})
UNION ALL SELECT metric, day, NULL, NULL, value FROM ({DASHBOARD_DAILY_SERIES_SQL})
"""
