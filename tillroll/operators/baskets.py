"""Co-purchase analytics: which products are bought in the same orders.

A pair's weight counts pairs of order *lines*: an order with ``n_a`` lines of
product a and ``n_b`` lines of product b adds ``n_a × n_b``, whatever the
quantities. Repeated lines are collapsed to one row per (order, product) with
its line count before the self-join, so the join emits one row per pair of
distinct products in an order and never per pair of raw lines.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.clock import Clock
from tillroll.operators.sales import DAYS, lines_near, lines_of, recent_orders
from tillroll.plans.storage import checkpointed
from tillroll.tables import ShopTables

K = 5
#: A product set is frequent from this many orders, and from one in so many of all orders.
LEAST_ORDERS, ONE_IN = 5, 500
#: Order lines whose pairs one task counts. It holds every different pair of them in memory, several for each line.
LINES_PER_TASK = 100_000
#: Products whose pairs are counted first, to learn how many orders a leading pair has at least.
LEADERS = 100


def by_order(lines: DataFrame, n: int) -> DataFrame:
    """``lines`` dealt out by ``order_id`` for counting pairs: the more lines (``n``), the more tasks."""
    return lines.repartition(n // LINES_PER_TASK + 1, "order_id")


def basket_lines(tables: ShopTables, as_of: Clock | None, days: int = DAYS, n: int | None = None) -> DataFrame:
    """``(order_id, product_id, n)``: line counts per product of each window order, or of every order without ``as_of``.

    Lines are hash-partitioned on ``order_id`` once; the per-order count and
    the self-join that follows both reuse that partitioning. ``n`` is the number
    of order lines, where the caller knows it already.
    """
    n = tables.order_items.count() if n is None else n
    orders = tables.shop_orders if as_of is None else recent_orders(tables.shop_orders, as_of, days)
    window = orders.select(F.col("id").alias("order_id"))
    lines = tables.order_items if as_of is None else lines_near(tables.order_items, window)
    return (
        by_order(lines_of(lines.select("order_id", "product_id"), window), n)
        .groupBy("order_id", "product_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def product_pair_counts(tables: ShopTables, as_of: Clock | None, days: int = DAYS, n: int | None = None) -> DataFrame:
    """``(product_a, product_b, together_count)`` for ``a < b`` over the rolling window, or over all orders without ``as_of``."""
    return pair_counts(basket_lines(tables, as_of, days, n))


def pair_counts(lines: DataFrame) -> DataFrame:
    """``(product_a, product_b, together_count)`` for ``a < b`` from :func:`basket_lines`."""
    a = lines.select("order_id", F.col("product_id").alias("product_a"), F.col("n").alias("n_a"))
    b = lines.select("order_id", F.col("product_id").alias("product_b"), F.col("n").alias("n_b"))
    return (
        a.join(b, "order_id")
        .filter(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.sum(F.col("n_a") * F.col("n_b")).cast("bigint").alias("together_count"))
    )


def most_bought_with(tables: ShopTables, as_of: Clock, days: int = DAYS,
                     products: DataFrame | None = None, pairs: DataFrame | None = None) -> DataFrame:
    """For each product, the partner with the largest pair count; smallest id on ties.

    Pair counts are symmetric, so each ``a < b`` edge is emitted in both
    directions and reduced per product with ``max_by`` (a map-side-combined
    aggregate, no window). ``products`` optionally restricts the result to a
    table of product ids (column ``product_id``). ``pairs`` are the window's
    pair counts, where the caller has them already.
    """
    pairs = product_pair_counts(tables, as_of, days) if pairs is None else pairs
    edges = pairs.select(
        F.col("product_a").alias("product_id"), F.col("product_b").alias("partner_id"), "together_count"
    ).unionByName(
        pairs.select(
            F.col("product_b").alias("product_id"), F.col("product_a").alias("partner_id"), "together_count"
        )
    )
    if products is not None:
        edges = edges.join(products.select("product_id").distinct(), "product_id", "left_semi")
    best = F.struct(F.col("together_count"), (-F.col("partner_id")).alias("_neg"))
    return edges.groupBy("product_id").agg(
        F.max_by("partner_id", best).alias("partner_id"),
        F.max("together_count").alias("together_count"),
    )


def attach_products(pairs: DataFrame, products: DataFrame,
                    columns: tuple[str, ...] = ("model", "manufacturer")) -> DataFrame:
    """Add product columns to both sides of each pair; pairs naming a missing product drop out."""

    def side(suffix: str) -> DataFrame:
        return products.select(
            F.col("id").alias(f"product_{suffix}"), *[F.col(c).alias(f"{c}_{suffix}") for c in columns]
        )

    joined = pairs.join(side("a"), "product_a").join(side("b"), "product_b")
    ordered = (
        ["product_a", *[f"{c}_a" for c in columns], "product_b", *[f"{c}_b" for c in columns]]
    )
    rest = [c for c in pairs.columns if c not in ("product_a", "product_b")]
    return joined.select(*ordered, *rest)


def _ranked_pairs(tables: ShopTables, as_of: Clock | None, days: int, k: int, ascending: bool,
                  pairs: DataFrame | None) -> DataFrame:
    pairs = product_pair_counts(tables, as_of, days) if pairs is None else pairs
    order = F.col("together_count") if ascending else F.desc("together_count")
    top = pairs.orderBy(order, "product_a", "product_b").limit(k)
    named = attach_products(top, tables.products, ("model",))
    # Sorting again costs nothing here (at most k rows) and keeps the report in rank order.
    return named.select("product_a", "model_a", "product_b", "model_b", "together_count").orderBy(
        order, "product_a", "product_b"
    )


def most_ordered_pairs(tables: ShopTables, as_of: Clock, days: int = DAYS, k: int = K,
                       pairs: DataFrame | None = None) -> DataFrame:
    """The k pairs bought together most often, then named (missing products drop out)."""
    return _ranked_pairs(tables, as_of, days, k, ascending=False, pairs=pairs)


def least_ordered_pairs(tables: ShopTables, as_of: Clock, days: int = DAYS, k: int = K,
                        pairs: DataFrame | None = None) -> DataFrame:
    """The k rarest pairs that occur at least once, then named."""
    return _ranked_pairs(tables, as_of, days, k, ascending=True, pairs=pairs)


def leading_pair_counts(tables: ShopTables, k: int = K, leaders: int = LEADERS) -> DataFrame:
    """Exact pair counts over all history of every pair that can be among the ``k`` most frequent, ties included.

    A product's reach is what its best pair could count at most: its lines in
    each order times the most lines that any product has there. The pairs among
    the ``leaders`` products of greatest reach are counted first. Their k-th
    count is a floor: a product of smaller reach has no leading pair, and its
    lines never enter the join of all pairs. With fewer than ``k`` such pairs
    the floor is 0 and every pair is counted.
    """
    order = Window.partitionBy("order_id")
    lines = checkpointed(
        basket_lines(tables, None)
        .withColumn("_most", F.max("n").over(order)).withColumn("_products", F.count("product_id").over(order))
        .filter("_products > 1").drop("_products"))
    reach = checkpointed(lines.groupBy("product_id").agg(F.sum(F.col("n") * F.col("_most")).alias("_reach")))
    first = reach.orderBy(F.desc("_reach"), "product_id").limit(leaders)
    best = pair_counts(by_order(lines.join(first, "product_id", "left_semi"), lines.count())).orderBy(F.desc("together_count")).limit(k)
    floor = best.agg(F.when(F.count(F.lit(1)) == k, F.min("together_count")).otherwise(0)).scalar()
    return pair_counts(by_order(lines.join(reach.filter(F.col("_reach") >= floor), "product_id", "left_semi"), lines.count()))


def most_ordered_pairs_ever(tables: ShopTables, k: int = K) -> DataFrame:
    """The k pairs bought together most often over all history, then named (missing products drop out)."""
    return _ranked_pairs(tables, None, DAYS, k, ascending=False, pairs=leading_pair_counts(tables, k))


def frequent_baskets(tables: ShopTables, least: int = LEAST_ORDERS, one_in: int = ONE_IN) -> DataFrame:
    """``(basket, orders)``: every set of two or more products that many orders contain, over all history.

    A basket is an order's distinct products. A set counts from ``least``
    orders and from one in ``one_in`` of the orders with lines; it is named by
    its ids in ascending order, joined by commas. Spark's parallel FP-growth
    finds the sets without building candidates.
    """
    orders = tables.shop_orders.select(F.col("id").alias("order_id"))
    baskets = checkpointed(
        tables.order_items.filter("product_id is not null").groupBy("order_id")
        .agg(F.collect_set("product_id").alias("items")).join(orders, "order_id").select("items"))
    total = baskets.count()
    enough = max(least, -(-total // one_in))
    # Half an order less keeps the share's rounding from asking for one more.
    share = min(1.0, (enough - 0.5) / max(total, 1))
    if total < enough:
        baskets = baskets.limit(0)
    sets = FPGrowth(itemsCol="items", minSupport=share).fit(baskets).freqItemsets
    names = F.transform(F.sort_array("items"), lambda item: item.cast("string"))
    return sets.filter(F.size("items") > 1).select(F.array_join(names, ",").alias("basket"), F.col("freq").alias("orders"))


# --- DuckDB statements of the same results -------------------------------------------

PRODUCT_PAIR_COUNTS_SQL = """
WITH w AS (
  SELECT i.order_id, i.product_id, count(*) AS n
  FROM order_items i
  WHERE i.order_id IN (SELECT id FROM shop_orders
                       WHERE created_at >= TIMESTAMP '{as_of}' - INTERVAL {days} DAY
                         AND created_at <= TIMESTAMP '{as_of}')
  GROUP BY 1, 2)
SELECT a.product_id AS product_a, b.product_id AS product_b, CAST(sum(a.n * b.n) AS BIGINT) AS together_count
FROM w a JOIN w b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2
"""

ALL_PRODUCT_PAIR_COUNTS_SQL = """
WITH w AS (
  SELECT order_id, product_id, count(*) AS n FROM order_items
  WHERE order_id IN (SELECT id FROM shop_orders) GROUP BY 1, 2)
SELECT a.product_id AS product_a, b.product_id AS product_b, CAST(sum(a.n * b.n) AS BIGINT) AS together_count
FROM w a JOIN w b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2
"""

MOST_BOUGHT_WITH_SQL = f"""
WITH p AS ({PRODUCT_PAIR_COUNTS_SQL}),
e AS (SELECT product_a AS product_id, product_b AS partner_id, together_count FROM p
      UNION ALL SELECT product_b, product_a, together_count FROM p)
SELECT product_id, partner_id, together_count FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY together_count DESC, partner_id) AS rn FROM e)
WHERE rn = 1
"""

ATTACH_PRODUCTS_SQL = f"""
SELECT p.product_a, a.model AS model_a, a.manufacturer AS manufacturer_a,
       p.product_b, b.model AS model_b, b.manufacturer AS manufacturer_b, p.together_count
FROM ({PRODUCT_PAIR_COUNTS_SQL}) p
JOIN products a ON a.id = p.product_a JOIN products b ON b.id = p.product_b
"""

MOST_ORDERED_PAIRS_SQL = f"""
SELECT t.product_a, a.model AS model_a, t.product_b, b.model AS model_b, t.together_count
FROM (SELECT * FROM ({PRODUCT_PAIR_COUNTS_SQL}) ORDER BY together_count DESC, product_a, product_b LIMIT {{k}}) t
JOIN products a ON a.id = t.product_a JOIN products b ON b.id = t.product_b
"""

MOST_ORDERED_PAIRS_EVER_SQL = f"""
SELECT t.product_a, a.model AS model_a, t.product_b, b.model AS model_b, t.together_count
FROM (SELECT * FROM ({ALL_PRODUCT_PAIR_COUNTS_SQL}) ORDER BY together_count DESC, product_a, product_b LIMIT {{k}}) t
JOIN products a ON a.id = t.product_a JOIN products b ON b.id = t.product_b
"""

LEAST_ORDERED_PAIRS_SQL = f"""
SELECT t.product_a, a.model AS model_a, t.product_b, b.model AS model_b, t.together_count
FROM (SELECT * FROM ({PRODUCT_PAIR_COUNTS_SQL}) ORDER BY together_count, product_a, product_b LIMIT {{k}}) t
JOIN products a ON a.id = t.product_a JOIN products b ON b.id = t.product_b
"""
