"""Sales analytics: order windows, order totals and the daily sales series.

An order's value is never stored; it is summed from its lines at the price of
sale. Window filters run on the bare ``created_at`` column against folded
literals so they reach the Parquet scan, and every join to order lines is
placed before the aggregation so only window lines are summed.

Rolling windows start at the same time of day ``days`` before ``as_of``;
the calendar window starts at midnight. Both end at ``as_of`` inclusive.
Ties are broken by the lowest id or the earliest day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.clock import (
    Clock,
    between,
    calendar_start,
    check_days,
    date_lit,
    rolling_start,
    to_datetime,
)
from tillroll.functions.ranks import exact_median
from tillroll.tables import ShopTables

DAYS = 30
#: Rows that one task groups. It holds a running result for nearly each of them in memory.
ROWS_PER_TASK = 250_000


def dealt(rows: DataFrame, n: int, *keys: str) -> DataFrame:
    """``rows`` dealt out by ``keys`` for grouping: the more rows (``n``), the more tasks.

    Grouped where they are read, rows of scattered keys fill a task's memory with all that a file split holds.
    """
    return rows.repartition(n // ROWS_PER_TASK + 1, *keys)


# --- windows -------------------------------------------------------------

def recent_orders(orders: DataFrame, as_of: Clock, days: int = DAYS) -> DataFrame:
    """Orders with ``as_of - days <= created_at <= as_of`` (rolling window)."""
    return orders.filter(between("created_at", rolling_start(as_of, days), as_of))


def whole_history(orders: DataFrame) -> tuple[dt.datetime, int]:
    """``as_of`` and ``days`` of the shortest window that holds every dated order."""
    first, last = orders.agg(F.min("created_at"), F.max("created_at")).first()
    if last is None:
        return dt.datetime(1970, 1, 1), 0
    return last, -((first - last) // dt.timedelta(days=1))


def lines_near(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """The order lines that may belong to ``orders`` (column ``order_id``): those between their lowest and highest id.

    Spark looks the two ids up before it opens the lines and hands them to the
    Parquet scan, which skips every row group outside them. Order ids grow with
    time, so a monthly report reads a month of lines where they lie in order of
    ``order_id``, as :func:`tillroll.sources.io.write_tables` leaves them. In
    any other layout the result is the same.

    The ids come from two different plans on purpose: Spark merges two
    aggregates over one input, and a merged result doesn't reach the scan.
    """
    first = orders.agg(F.min("order_id")).scalar()
    last = orders.select("order_id").orderBy(F.desc("order_id")).limit(1).scalar()
    return order_items.filter((F.col("order_id") >= first) & (F.col("order_id") <= last))


def lines_of(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """The ``lines`` of ``orders`` (column ``order_id``).

    Both sides are sorted, as a window may hold millions of orders: no task keeps them all in memory.
    """
    return lines.join(orders.hint("merge"), "order_id", "left_semi")


def recent_orders_by_date(orders: DataFrame, as_of: Clock, days: int = DAYS) -> DataFrame:
    """Orders from midnight of ``date(as_of) - days`` up to ``as_of`` (calendar window)."""
    return orders.filter(between("created_at", calendar_start(as_of, days), as_of))


# --- order totals ----------------------------------------------------------

def line_value(quantity: str = "quantity", price: str = "price_per_item") -> Column:
    return F.col(quantity) * F.col(price)


def exact_mean(total: str) -> Column:
    """Mean of a DECIMAL column with 2 decimals, rounded once to 4 places, half away from zero.

    Decimal division rounds to 6 places first, so the quotient is taken in whole ten-thousandths.
    """
    cents = F.sum(total).cast("decimal(30,2)")
    orders = F.greatest(F.count(total), F.lit(1)).cast("decimal(20,0)")
    units = F.call_function("div", (F.abs(cents) * 20_000 + orders).cast("decimal(38,0)"), orders * 2)
    return F.signum(cents) * units / 10_000


def exact_order_totals(order_items: DataFrame) -> DataFrame:
    """``(order_id, total)`` with the exact DECIMAL sum of quantity × price."""
    lines = order_items.select("order_id", "quantity", "price_per_item")
    return dealt(lines, order_items.count(), "order_id").groupBy("order_id").agg(F.sum(line_value()).alias("total"))


def order_totals(order_items: DataFrame) -> DataFrame:
    """Each order's value from its lines, as a double rounded to 2 places.

    Orders without lines are absent; lines of orders missing from the order
    table still form a total.
    """
    return exact_order_totals(order_items).select(
        "order_id", F.round("total", 2).cast("double").alias("order_total")
    )


def window_order_totals(tables: ShopTables, as_of: Clock, days: int = DAYS) -> DataFrame:
    """``(order_id, day, total)`` for window orders that have lines.

    The window's orders are joined to the lines first, so only their lines
    are shuffled into the per-order sum.
    """
    window = recent_orders(tables.shop_orders, as_of, days).select(
        F.col("id").alias("order_id"), F.to_date("created_at").alias("day")
    )
    lines = lines_near(tables.order_items, window).select("order_id", "quantity", "price_per_item")
    return (
        dealt(lines.join(window.hint("merge"), "order_id"), tables.order_items.count(), "order_id")
        .groupBy("order_id", "day")
        .agg(F.sum(line_value()).alias("total"))
    )


def average_order_total(tables: ShopTables) -> DataFrame:
    """Mean order value over all time; NULL when no order has lines.

    Only orders present in the order table count.
    """
    orders = tables.shop_orders.select(F.col("id").alias("order_id"))
    return lines_of(exact_order_totals(tables.order_items), orders).agg(exact_mean("total").alias("avg_order_total"))


# --- best and worst sellers ---------------------------------------------------

def _with_product(ranked: DataFrame, products: DataFrame) -> DataFrame:
    return ranked.join(
        products.select(
            F.col("id").alias("product_id"), "model", "manufacturer", "price"
        ),
        "product_id",
    ).select("product_id", "model", "manufacturer", "price", "total_bought")


def units_by_product(order_items: DataFrame) -> DataFrame:
    return order_items.groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("total_bought")
    )


def most_ordered_product(tables: ShopTables, as_of: Clock, days: int = DAYS) -> DataFrame:
    """The product with the most units sold in the rolling window.

    Lines are filtered to window orders, summed per product, joined to the
    product table (which drops deleted products) and reduced to the top one.
    """
    window = recent_orders(tables.shop_orders, as_of, days).select(F.col("id").alias("order_id"))
    lines = lines_of(lines_near(tables.order_items, window).select("order_id", "product_id", "quantity"), window)
    ranked = _with_product(units_by_product(lines), tables.products)
    return ranked.orderBy(F.desc("total_bought"), "product_id").limit(1)


def least_ordered_product(tables: ShopTables) -> DataFrame:
    """The product with the fewest units over all time among those that sold any."""
    ranked = _with_product(
        units_by_product(tables.order_items).filter(F.col("total_bought") > 0), tables.products
    )
    return ranked.orderBy("total_bought", "product_id").limit(1)


# --- daily series ----------------------------------------------------------------

def customers_per_day(orders: DataFrame, as_of: Clock, days: int = DAYS) -> DataFrame:
    """Distinct non-NULL customers per day over the calendar window."""
    buyers = recent_orders_by_date(orders, as_of, days).select(F.to_date("created_at").alias("day"), "customer_id")
    return (
        dealt(buyers, orders.count(), "day", "customer_id")
        .groupBy("day")
        .agg(F.count_distinct("customer_id").alias("num_customers"))
    )


def orders_per_day(orders: DataFrame, as_of: Clock, days: int = DAYS) -> DataFrame:
    """Orders per day over the rolling window, with or without lines."""
    return (
        recent_orders(orders, as_of, days)
        .groupBy(F.to_date("created_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("order_count"))
    )


def min_orders_day(orders: DataFrame, as_of: Clock, days: int = DAYS) -> DataFrame:
    """The window day with the fewest orders; earliest day on ties."""
    return orders_per_day(orders, as_of, days).orderBy("order_count", "day").limit(1)


def max_orders_day(orders: DataFrame, as_of: Clock, days: int = DAYS) -> DataFrame:
    """The window day with the most orders; earliest day on ties."""
    return orders_per_day(orders, as_of, days).orderBy(F.desc("order_count"), "day").limit(1)


def average_total_per_day(tables: ShopTables, as_of: Clock, days: int = DAYS) -> DataFrame:
    """Mean order value per day over the rolling window, orders with lines only."""
    return (
        window_order_totals(tables, as_of, days)
        .groupBy("day")
        .agg(exact_mean("total").alias("avg_order_total"))
    )


def median_total_per_day(tables: ShopTables, as_of: Clock, days: int = DAYS) -> DataFrame:
    """Exact median order value per day over the rolling window.

    See :func:`tillroll.functions.ranks.exact_median`: distinct totals are
    ranked in pieces, so a very busy day is never sorted in one task.
    """
    medians = exact_median(window_order_totals(tables, as_of, days), "day", "total", "_median")
    return medians.select("day", F.round("_median", 4).cast("double").alias("median_order_total"))


def approx_median_total_per_day(
    tables: ShopTables, as_of: Clock, days: int = DAYS, accuracy: int = 1000
) -> DataFrame:
    """Median order value per day within a rank error of ``1 / accuracy`` of the day's orders.

    ``percentile_approx`` keeps a fixed-size quantile sketch per day and merges
    partial sketches map-side, so a very large day never has to be sorted in
    one task. The result is one of the day's totals.
    """
    return (
        window_order_totals(tables, as_of, days)
        .groupBy("day")
        .agg(
            F.round(F.percentile_approx("total", 0.5, accuracy), 4)
            .cast("double")
            .alias("approx_median_total")
        )
    )


def fill_missing_dates(
    series: DataFrame, as_of: Clock, days: int = DAYS, day: str = "day", value: str | None = None
) -> DataFrame:
    """Dense ``(day, value)`` series from ``date(as_of) - days`` to ``date(as_of)``.

    Days without a row get 0; rows outside the range are dropped. ``value``
    defaults to the one non-day column of ``series``.
    """
    if value is None:
        others = [c for c in series.columns if c != day]
        if len(others) != 1:
            raise ValueError(f"pass value=: series has columns {series.columns}")
        value = others[0]
    end = to_datetime(as_of).date()
    start = calendar_start(as_of, check_days(days)).date()
    calendar = series.sparkSession.range(1).select(
        F.explode(F.sequence(date_lit(start), date_lit(end))).alias("day")
    )
    sparse = series.select(F.col(day).alias("day"), F.col(value).cast("double").alias("_v"))
    return (
        calendar.join(sparse, "day", "left")
        .select("day", F.coalesce(F.col("_v"), F.lit(0.0)).alias("value"))
    )


# --- customers and categories ------------------------------------------------------

def customer_lifetime_value(tables: ShopTables) -> DataFrame:
    """Per customer over all history: orders, orders with lines, units, amount spent, first and last order.

    Lines are summed per order first (one row per order), then joined to their
    order and summed per customer, so a reseller with many orders is combined
    map-side. Orders of deleted customers count nowhere; customers without
    orders have zeros and NULL dates.
    """
    per_order = tables.order_items.groupBy("order_id").agg(
        F.sum("quantity").alias("_units"), F.sum(line_value()).alias("_value")
    )
    orders = tables.shop_orders.select(F.col("id").alias("order_id"), "customer_id", "created_at")
    joined = orders.join(per_order, "order_id", "left")
    per_customer = joined.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_orders"),
        F.count("_value").alias("_paid_orders"),
        F.sum("_units").alias("_u"),
        F.sum("_value").alias("_v"),
        F.min("created_at").alias("first_order_at"),
        F.max("created_at").alias("last_order_at"),
    )
    customers = tables.customers.select(F.col("id").alias("customer_id"), "email")
    return customers.join(per_customer, "customer_id", "left").select(
        "customer_id", "email",
        F.coalesce("_orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("_paid_orders", F.lit(0)).cast("bigint").alias("orders_with_lines"),
        F.coalesce("_u", F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.round("_v", 2).cast("double"), F.lit(0.0)).alias("total_spent"),
        "first_order_at", "last_order_at",
    )


def category_sales_per_day(tables: ShopTables, as_of: Clock, days: int = DAYS) -> DataFrame:
    """Units and value sold per category and day over the rolling window.

    A line's category is its product's current category; products without a
    category, with an unknown one, or deleted, count under category 0.
    """
    window = recent_orders(tables.shop_orders, as_of, days).select(
        F.col("id").alias("order_id"), F.to_date("created_at").alias("day")
    )
    lines = lines_near(tables.order_items, window).select(
        "order_id", "product_id", "quantity", "price_per_item").join(window, "order_id")
    cats = tables.categories.select(F.col("id").alias("_cat"))
    product_cat = tables.products.join(cats, tables.products["category_id"] == cats["_cat"], "left").select(
        F.col("id").alias("product_id"), F.col("_cat")
    )
    return (
        lines.join(product_cat, "product_id", "left")
        .groupBy("day", F.coalesce("_cat", F.lit(0).cast("bigint")).alias("category_id"))
        .agg(
            F.sum("quantity").cast("bigint").alias("units"),
            F.round(F.sum(line_value()), 2).cast("double").alias("value"),
        )
    )


# --- DuckDB statements of the same results, over tables registered as views ---------

# The exact mean of non-negative DECIMAL(_, 2) totals rounded half up to 4 places,
# computed in integer ten-thousandths (DuckDB divides decimals in DOUBLE).
_EXACT_MEAN_4 = (
    "CAST((2 * CAST(sum(total * 100) AS HUGEINT) * 100 + count(*)) // (2 * count(*)) AS DOUBLE) / 10000"
)

RECENT_ORDERS_SQL = """
SELECT * FROM shop_orders
WHERE created_at >= TIMESTAMP '{as_of}' - INTERVAL {days} DAY AND created_at <= TIMESTAMP '{as_of}'
"""

RECENT_ORDERS_BY_DATE_SQL = """
SELECT * FROM shop_orders
WHERE created_at >= CAST(CAST(TIMESTAMP '{as_of}' AS DATE) - INTERVAL {days} DAY AS TIMESTAMP)
  AND created_at <= TIMESTAMP '{as_of}'
"""

ORDER_TOTALS_SQL = """
SELECT order_id, CAST(round(sum(quantity * price_per_item), 2) AS DOUBLE) AS order_total
FROM order_items GROUP BY order_id
"""

AVERAGE_ORDER_TOTAL_SQL = f"""
SELECT {_EXACT_MEAN_4} AS avg_order_total
FROM (SELECT order_id, sum(quantity * price_per_item) AS total FROM order_items
      WHERE order_id IN (SELECT id FROM shop_orders) GROUP BY order_id)
"""

MOST_ORDERED_PRODUCT_SQL = """
SELECT p.id AS product_id, p.model, p.manufacturer, p.price, CAST(t.total_bought AS BIGINT) AS total_bought
FROM (SELECT product_id, sum(quantity) AS total_bought FROM order_items
      WHERE order_id IN (SELECT id FROM shop_orders
                         WHERE created_at >= TIMESTAMP '{as_of}' - INTERVAL {days} DAY
                           AND created_at <= TIMESTAMP '{as_of}')
      GROUP BY product_id) t
JOIN products p ON p.id = t.product_id
ORDER BY t.total_bought DESC, p.id LIMIT 1
"""

LEAST_ORDERED_PRODUCT_SQL = """
SELECT p.id AS product_id, p.model, p.manufacturer, p.price, CAST(t.total_bought AS BIGINT) AS total_bought
FROM (SELECT product_id, sum(quantity) AS total_bought FROM order_items GROUP BY product_id) t
JOIN products p ON p.id = t.product_id
WHERE t.total_bought > 0
ORDER BY t.total_bought, p.id LIMIT 1
"""

CUSTOMERS_PER_DAY_SQL = """
SELECT CAST(created_at AS DATE) AS day, count(DISTINCT customer_id) AS num_customers
FROM shop_orders
WHERE created_at >= CAST(CAST(TIMESTAMP '{as_of}' AS DATE) - INTERVAL {days} DAY AS TIMESTAMP)
  AND created_at <= TIMESTAMP '{as_of}'
GROUP BY 1
"""

ORDERS_PER_DAY_SQL = """
SELECT CAST(created_at AS DATE) AS day, count(*) AS order_count
FROM shop_orders
WHERE created_at >= TIMESTAMP '{as_of}' - INTERVAL {days} DAY AND created_at <= TIMESTAMP '{as_of}'
GROUP BY 1
"""

MIN_ORDERS_DAY_SQL = f"SELECT * FROM ({ORDERS_PER_DAY_SQL}) ORDER BY order_count, day LIMIT 1"

MAX_ORDERS_DAY_SQL = f"SELECT * FROM ({ORDERS_PER_DAY_SQL}) ORDER BY order_count DESC, day LIMIT 1"

_WINDOW_TOTALS_SQL = """
SELECT i.order_id, CAST(o.created_at AS DATE) AS day, sum(i.quantity * i.price_per_item) AS total
FROM order_items i JOIN shop_orders o ON o.id = i.order_id
WHERE o.created_at >= TIMESTAMP '{as_of}' - INTERVAL {days} DAY AND o.created_at <= TIMESTAMP '{as_of}'
GROUP BY 1, 2
"""

AVERAGE_TOTAL_PER_DAY_SQL = f"""
SELECT day, {_EXACT_MEAN_4} AS avg_order_total
FROM ({_WINDOW_TOTALS_SQL}) GROUP BY day
"""

MEDIAN_TOTAL_PER_DAY_SQL = f"""
SELECT day, round(median(CAST(total AS DOUBLE)), 4) AS median_order_total
FROM ({_WINDOW_TOTALS_SQL}) GROUP BY day
"""

FILL_MISSING_DATES_SQL = f"""
SELECT CAST(d AS DATE) AS day, coalesce(s.avg_order_total, 0.0) AS value
FROM range(CAST(CAST(TIMESTAMP '{{as_of}}' AS DATE) - INTERVAL {{days}} DAY AS TIMESTAMP),
           CAST(CAST(TIMESTAMP '{{as_of}}' AS DATE) AS TIMESTAMP) + INTERVAL 1 DAY, INTERVAL 1 DAY) r(d)
LEFT JOIN ({AVERAGE_TOTAL_PER_DAY_SQL}) s ON s.day = CAST(r.d AS DATE)
"""

CUSTOMER_LIFETIME_VALUE_SQL = """
WITH per_order AS (SELECT order_id, sum(quantity) AS u, sum(quantity * price_per_item) AS v
                   FROM order_items GROUP BY order_id),
per_customer AS (
  SELECT o.customer_id, count(*) AS orders, count(p.v) AS paid, sum(p.u) AS u, sum(p.v) AS v,
         min(o.created_at) AS first_order_at, max(o.created_at) AS last_order_at
  FROM shop_orders o LEFT JOIN per_order p ON p.order_id = o.id GROUP BY o.customer_id)
SELECT c.id AS customer_id, c.email, coalesce(x.orders, 0) AS orders, coalesce(x.paid, 0) AS orders_with_lines,
       CAST(coalesce(x.u, 0) AS BIGINT) AS units, CAST(coalesce(round(x.v, 2), 0) AS DOUBLE) AS total_spent,
       x.first_order_at, x.last_order_at
FROM customers c LEFT JOIN per_customer x ON x.customer_id = c.id
"""

CATEGORY_SALES_PER_DAY_SQL = """
SELECT CAST(o.created_at AS DATE) AS day, coalesce(c.id, 0) AS category_id,
       CAST(sum(i.quantity) AS BIGINT) AS units, CAST(round(sum(i.quantity * i.price_per_item), 2) AS DOUBLE) AS value
FROM order_items i JOIN shop_orders o ON o.id = i.order_id
LEFT JOIN products p ON p.id = i.product_id LEFT JOIN categories c ON c.id = p.category_id
WHERE o.created_at >= TIMESTAMP '{as_of}' - INTERVAL {days} DAY AND o.created_at <= TIMESTAMP '{as_of}'
GROUP BY 1, 2
"""
