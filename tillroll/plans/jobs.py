"""Runnable jobs: one function per report or maintenance run, over a table folder.

Each job takes a ``SparkSession`` and the folder holding the shop's Parquet
tables, reads them with their declared schemas, runs one operator with the
shop's standard parameters and returns the result DataFrame. Jobs that change
tables publish the new versions to a fresh folder under the shared folder and
return results read back from it.

The report clock defaults to the month-end close of the current export and
can be overridden per session with ``spark.conf.set("tillroll.asOf", ...)``;
the cart sweep clock (``tillroll.sweepAsOf``) defaults to the moment the cart
snapshot was taken.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import defaults, ids
from tillroll.operators import (
    baskets, carts, catalog, conversion, deletes, fulfilment, history, ingest, integrity, repair, sales)
from tillroll.plans import dashboard
from tillroll.plans.storage import fresh_location, publish
from tillroll.schema import TABLES
from tillroll.sources import export, io
from tillroll.streaming import carts as cart_streams
from tillroll.tables import ShopTables

# Month-end close of the December 2026 export: the clock of the standard monthly report.
REPORT_AS_OF = "2026-12-31 12:00:00"
# When the cart snapshot was taken: the clock of the standard cart sweep.
SWEEP_AS_OF = "2026-12-01 00:00:00"

# Standard parameters of the shop's pages and searches.
CATALOG_QUERY, CATALOG_CATEGORY, CATALOG_PAGE, CATALOG_SIZE = "K", 0, 2, 10
PRODUCT_NEEDLE, CATEGORY_NEEDLE, CHARACTERISTIC_NEEDLE, CUSTOMER_NEEDLE = "ra", "o", "E", "ka_"


def report_clock(spark: SparkSession) -> str:
    return spark.conf.get("tillroll.asOf", REPORT_AS_OF)


def sweep_clock(spark: SparkSession) -> str:
    return spark.conf.get("tillroll.sweepAsOf", SWEEP_AS_OF)


def tables_of(spark: SparkSession, source: str) -> ShopTables:
    return io.read_tables(spark, source)


# --- sources and sinks -------------------------------------------------------------------

def load_tables(spark: SparkSession, source: str) -> DataFrame:
    """The normalized order table of a typed load of all nine tables."""
    return io.load_tables(spark, source).shop_orders


def write_tables(spark: SparkSession, source: str) -> DataFrame:
    """Copy all nine tables to a new location in one switch-over; counts per table."""
    return io.write_tables(tables_of(spark, source), fresh_location(spark, "write_tables"))


def export_json(spark: SparkSession, source: str) -> DataFrame:
    """Export products with their category as JSON Lines; returns what was written."""
    target = fresh_location(spark, "export_json")
    export.export_products_json(tables_of(spark, source), target)
    return export.read_exported(spark, target)


def export_lists_json(spark: SparkSession, source: str) -> DataFrame:
    """Export categories, attributes and customers as JSON Lines, each to its own folder; returns what was written."""
    target, tables = fresh_location(spark, "export_lists_json"), tables_of(spark, source)
    written = []
    for entity in export.ENTITY_FIELDS:
        export.export_json(export.entity_documents(tables[entity], entity), f"{target}/{entity}")
        written.append(export.read_exported(spark, f"{target}/{entity}").select(F.lit(entity).alias("entity"), "id", "json"))
    return reduce(DataFrame.unionByName, written)


# --- sales --------------------------------------------------------------------------------

def recent_orders(spark: SparkSession, source: str) -> DataFrame:
    return sales.recent_orders(tables_of(spark, source).shop_orders, report_clock(spark))


def recent_orders_by_date(spark: SparkSession, source: str) -> DataFrame:
    return sales.recent_orders_by_date(tables_of(spark, source).shop_orders, report_clock(spark))


def order_totals(spark: SparkSession, source: str) -> DataFrame:
    return sales.order_totals(tables_of(spark, source).order_items)


def average_order_total(spark: SparkSession, source: str) -> DataFrame:
    return sales.average_order_total(tables_of(spark, source))


def most_ordered_product(spark: SparkSession, source: str) -> DataFrame:
    return sales.most_ordered_product(tables_of(spark, source), report_clock(spark))


def least_ordered_product(spark: SparkSession, source: str) -> DataFrame:
    return sales.least_ordered_product(tables_of(spark, source))


def customer_lifetime_value(spark: SparkSession, source: str) -> DataFrame:
    return sales.customer_lifetime_value(tables_of(spark, source))


def category_sales_per_day(spark: SparkSession, source: str) -> DataFrame:
    return sales.category_sales_per_day(tables_of(spark, source), report_clock(spark))


def customers_per_day(spark: SparkSession, source: str) -> DataFrame:
    return sales.customers_per_day(tables_of(spark, source).shop_orders, report_clock(spark))


def orders_per_day(spark: SparkSession, source: str) -> DataFrame:
    return sales.orders_per_day(tables_of(spark, source).shop_orders, report_clock(spark))


def min_orders_day(spark: SparkSession, source: str) -> DataFrame:
    return sales.min_orders_day(tables_of(spark, source).shop_orders, report_clock(spark))


def max_orders_day(spark: SparkSession, source: str) -> DataFrame:
    return sales.max_orders_day(tables_of(spark, source).shop_orders, report_clock(spark))


def average_total_per_day(spark: SparkSession, source: str) -> DataFrame:
    return sales.average_total_per_day(tables_of(spark, source), report_clock(spark))


def median_total_per_day(spark: SparkSession, source: str) -> DataFrame:
    return sales.median_total_per_day(tables_of(spark, source), report_clock(spark))


def approx_median_total_per_day(spark: SparkSession, source: str) -> DataFrame:
    return sales.approx_median_total_per_day(tables_of(spark, source), report_clock(spark))


def fill_missing_dates(spark: SparkSession, source: str) -> DataFrame:
    as_of = report_clock(spark)
    return sales.fill_missing_dates(sales.average_total_per_day(tables_of(spark, source), as_of), as_of)


def dashboard_daily_series(spark: SparkSession, source: str) -> DataFrame:
    return dashboard.dashboard_daily_series(tables_of(spark, source), report_clock(spark))


def sales_dashboard(spark: SparkSession, source: str) -> DataFrame:
    return dashboard.sales_dashboard(tables_of(spark, source), report_clock(spark))


def sales_dashboard_all_history(spark: SparkSession, source: str) -> DataFrame:
    """The full report with every window stretched from the first order to the last."""
    t = tables_of(spark, source)
    return dashboard.sales_dashboard(t, *sales.whole_history(t.shop_orders))


# --- baskets ---------------------------------------------------------------------------------

def product_pair_counts(spark: SparkSession, source: str) -> DataFrame:
    return baskets.product_pair_counts(tables_of(spark, source), report_clock(spark))


def product_pair_counts_all_history(spark: SparkSession, source: str) -> DataFrame:
    """Co-purchase edges over every order ever placed: the full product graph."""
    return baskets.product_pair_counts(tables_of(spark, source), as_of=None)


def frequent_baskets(spark: SparkSession, source: str) -> DataFrame:
    """Product sets of any size that customers often buy together, over every order ever placed."""
    return baskets.frequent_baskets(tables_of(spark, source))


def most_bought_with(spark: SparkSession, source: str) -> DataFrame:
    return baskets.most_bought_with(tables_of(spark, source), report_clock(spark))


def most_ordered_pairs(spark: SparkSession, source: str) -> DataFrame:
    return baskets.most_ordered_pairs(tables_of(spark, source), report_clock(spark))


def most_ordered_pairs_ever(spark: SparkSession, source: str) -> DataFrame:
    """The five product pairs bought together most often since the shop opened."""
    return baskets.most_ordered_pairs_ever(tables_of(spark, source))


def least_ordered_pairs(spark: SparkSession, source: str) -> DataFrame:
    return baskets.least_ordered_pairs(tables_of(spark, source), report_clock(spark))


def attach_products(spark: SparkSession, source: str) -> DataFrame:
    t = tables_of(spark, source)
    return baskets.attach_products(baskets.product_pair_counts(t, report_clock(spark)), t.products)


# --- catalog -----------------------------------------------------------------------------------

def products_with_category(spark: SparkSession, source: str) -> DataFrame:
    return catalog.products_with_category(tables_of(spark, source))


def orders_with_customer(spark: SparkSession, source: str) -> DataFrame:
    return catalog.orders_with_customer(tables_of(spark, source))


def order_lines(spark: SparkSession, source: str) -> DataFrame:
    return catalog.order_lines(tables_of(spark, source))


def cart_lines(spark: SparkSession, source: str) -> DataFrame:
    return catalog.cart_lines(tables_of(spark, source))


def product_attributes(spark: SparkSession, source: str) -> DataFrame:
    return catalog.product_attributes(tables_of(spark, source))


def product_details(spark: SparkSession, source: str) -> DataFrame:
    return catalog.product_details(tables_of(spark, source))


def order_details(spark: SparkSession, source: str) -> DataFrame:
    return catalog.order_details(tables_of(spark, source))


def lookup_by_id(spark: SparkSession, source: str) -> DataFrame:
    """Products that occur on at least one order line."""
    t = tables_of(spark, source)
    return catalog.lookup_by_id(t.products, t.order_items, key="product_id")


def cart_lines_by_product(spark: SparkSession, source: str) -> DataFrame:
    t = tables_of(spark, source)
    return catalog.cart_lines_by_product(t, io.read_feed(spark, source, "cart_events"))


def search_products(spark: SparkSession, source: str) -> DataFrame:
    return catalog.search_products(tables_of(spark, source), PRODUCT_NEEDLE)


def search_categories(spark: SparkSession, source: str) -> DataFrame:
    return catalog.search_categories(tables_of(spark, source), CATEGORY_NEEDLE)


def search_characteristics(spark: SparkSession, source: str) -> DataFrame:
    return catalog.search_characteristics(tables_of(spark, source), CHARACTERISTIC_NEEDLE)


def search_customers(spark: SparkSession, source: str) -> DataFrame:
    return catalog.search_customers(tables_of(spark, source), CUSTOMER_NEEDLE)


def catalog_search(spark: SparkSession, source: str) -> DataFrame:
    return catalog.catalog_search(
        tables_of(spark, source), CATALOG_QUERY, CATALOG_CATEGORY, CATALOG_PAGE, CATALOG_SIZE
    )


def catalog_count(spark: SparkSession, source: str) -> DataFrame:
    return catalog.catalog_count(tables_of(spark, source), CATALOG_QUERY, CATALOG_CATEGORY, CATALOG_SIZE)


def page_products(spark: SparkSession, source: str) -> DataFrame:
    return catalog.page_products(tables_of(spark, source), page=2, size=100)


def page_orders(spark: SparkSession, source: str) -> DataFrame:
    return catalog.page_orders(tables_of(spark, source), page=5, size=100)


def last_page_orders(spark: SparkSession, source: str) -> DataFrame:
    """The newest orders as the order list shows them: its last page."""
    return catalog.last_page_orders(tables_of(spark, source), size=100)


def page_customers(spark: SparkSession, source: str) -> DataFrame:
    return catalog.page_customers(tables_of(spark, source), page=5, size=100)


def page_categories(spark: SparkSession, source: str) -> DataFrame:
    return catalog.page_categories(tables_of(spark, source), page=1, size=100)


def page_characteristics(spark: SparkSession, source: str) -> DataFrame:
    return catalog.page_characteristics(tables_of(spark, source), page=2, size=50)


def page_carts(spark: SparkSession, source: str) -> DataFrame:
    return catalog.page_carts(tables_of(spark, source), page=2, size=100)


def table_counts(spark: SparkSession, source: str) -> DataFrame:
    return catalog.table_counts(tables_of(spark, source))


def child_counts(spark: SparkSession, source: str) -> DataFrame:
    return catalog.child_counts(tables_of(spark, source))


def fill_defaults(spark: SparkSession, source: str) -> DataFrame:
    return defaults.fill_defaults(tables_of(spark, source).products, "products")


def defaults_to_null(spark: SparkSession, source: str) -> DataFrame:
    return defaults.defaults_to_null(tables_of(spark, source).products, "products")


# --- integrity and carts -------------------------------------------------------------------------

def constraint_violations(spark: SparkSession, source: str) -> DataFrame:
    return integrity.constraint_violations(tables_of(spark, source))


def repair_tables(spark: SparkSession, source: str) -> DataFrame:
    """Make the table set fit the store's schema, publish it with the removed rows beside it, and list what changed."""
    repaired = repair.repair_tables(tables_of(spark, source))
    target = fresh_location(spark, "repair_tables")
    frames = repaired.tables.as_dict() | {f"removed_{name}": rows for name, rows in repaired.removed.items()}
    io.write_tables(frames | {"changes": repaired.changes}, target)
    return io.read_written(spark, target, "changes", repaired.changes.schema)


def cart_totals(spark: SparkSession, source: str) -> DataFrame:
    return carts.cart_totals(tables_of(spark, source))


def clamp_carts_to_stock(spark: SparkSession, source: str) -> DataFrame:
    """Clamp every cart line to stock and publish the new cart_products table."""
    new = publish(carts.clamp_carts_to_stock(tables_of(spark, source)), ["cart_products"], "clamp_carts_to_stock")
    return new.cart_products


def touch_carts(spark: SparkSession, source: str) -> DataFrame:
    t = tables_of(spark, source)
    good, _ = carts.split_cart_events(io.read_feed(spark, source, "cart_events"))
    return carts.touch_carts(t.carts, good)


def add_to_carts(spark: SparkSession, source: str) -> DataFrame:
    """Apply every add-to-cart event and publish the new carts and cart lines."""
    t = tables_of(spark, source)
    new = publish(carts.add_to_carts(t, io.read_feed(spark, source, "cart_events")),
                  ["carts", "cart_products"], "add_to_carts")
    return new.cart_products


def expire_carts(spark: SparkSession, source: str) -> DataFrame:
    """Sweep carts idle for seven days at the sweep clock; remaining lines plus a count row."""
    t = tables_of(spark, source)
    swept, count = deletes.expire_carts(t, sweep_clock(spark))
    gone = count.select(
        F.lit("expired_carts").alias("kind"), F.lit(None).cast("bigint").alias("id"),
        F.lit(None).cast("string").alias("cart_id"), F.lit(None).cast("bigint").alias("product_id"),
        F.lit(None).cast("int").alias("quantity"), F.col("expired_carts").cast("bigint"),
    )
    # The count reads the input carts, which publishing leaves in place.
    new = publish(swept, ["carts", "cart_products"], "expire_carts")
    lines = new.cart_products.select(
        F.lit("line").alias("kind"), "id", "cart_id", "product_id", "quantity",
        F.lit(None).cast("bigint").alias("expired_carts"),
    )
    return lines.unionByName(gone)


# --- product feed ----------------------------------------------------------------------------------

def validate_records(spark: SparkSession, source: str) -> DataFrame:
    return ingest.validate_records(io.read_feed(spark, source, "product_changes"))


def assign_ids(spark: SparkSession, source: str) -> DataFrame:
    """Fresh keys for the insert posts of the product feed."""
    t = tables_of(spark, source)
    rows = ingest.new_products(io.read_feed(spark, source, "product_changes")).select("seq")
    return ids.assign_ids(rows, t.products).select("seq", "new_id")


def upsert_products(spark: SparkSession, source: str) -> DataFrame:
    """Validate the product feed, quarantine bad posts and publish the new products table."""
    t = tables_of(spark, source)
    applied = ingest.upsert_products(t, io.read_feed(spark, source, "product_changes"))
    target = fresh_location(spark, "upsert_products")
    io.write_tables({"products": applied.tables.products, "rejected_product_posts": applied.rejected}, target)
    return io.read_written(spark, target, "products", TABLES["products"])


def rejected_product_posts(spark: SparkSession, source: str) -> DataFrame:
    """The quarantine of the product feed: each refused post with every rule it broke."""
    t = tables_of(spark, source)
    return ingest.upsert_products(t, io.read_feed(spark, source, "product_changes")).rejected


def product_versions(spark: SparkSession, source: str) -> DataFrame:
    """The change history of the catalog: each version of each product and the posts that began and ended it."""
    return ingest.product_versions(tables_of(spark, source), io.read_feed(spark, source, "product_changes"))


# --- checkout ------------------------------------------------------------------------------------------

def checkout_carts(spark: SparkSession, source: str) -> DataFrame:
    """Turn the checkout posts into orders and publish the changed tables and the refused posts.

    Returns one row per order made. Posts with a malformed cart id, an
    incomplete buyer or no address are refused with reasons.
    """
    t = tables_of(spark, source)
    posts, malformed = fulfilment.split_checkouts(io.read_feed(spark, source, "checkouts"))
    new, summary = fulfilment.checkout_carts(t, posts)
    _, refused = ingest.split_order_forms(posts)
    reason = F.lit("malformed:cart_id")
    refused = refused.unionByName(malformed.select("seq", reason.alias("reason"), F.array(reason).alias("reasons")).distinct())
    publish(new, ["carts", "cart_products", "customers", "shop_orders", "order_items", "products"], "checkout_carts",
            {"rejected_checkouts": refused})
    return summary


def checkout_stock_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Cart lines that the checkout posts could not fill because earlier ones took the stock."""
    posts, _ = fulfilment.split_checkouts(io.read_feed(spark, source, "checkouts"))
    return fulfilment.checkout_stock_conflicts(tables_of(spark, source), posts)


# --- payments ----------------------------------------------------------------------------------------

def payment_requests(spark: SparkSession, source: str) -> DataFrame:
    return fulfilment.payment_requests(tables_of(spark, source))


def payment_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Orders against the provider's captures: money received but not booked, and bookings without proof."""
    return fulfilment.payment_reconciliation(tables_of(spark, source), io.read_feed(spark, source, "payment_captures"))


def complete_payments(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile capture responses, list unknown captures and publish the new order table."""
    t = tables_of(spark, source)
    new, unknown = fulfilment.complete_payments(t, io.read_feed(spark, source, "payment_captures"))
    target = fresh_location(spark, "complete_payments")
    io.write_tables({"shop_orders": new.shop_orders, "unknown_captures": unknown}, target)
    return io.read_written(spark, target, "shop_orders", TABLES["shop_orders"])


# --- the whole history -----------------------------------------------------------------------------

def rolling_sales(spark: SparkSession, source: str) -> DataFrame:
    """Orders, buyers, sales and median order value over 7, 30 and 365 days, for every day."""
    return history.rolling_sales(tables_of(spark, source))


def customer_retention(spark: SparkSession, source: str) -> DataFrame:
    """How many of each month's new customers order again in each later month, and what they spend."""
    return history.customer_retention(tables_of(spark, source))


def cart_conversion(spark: SparkSession, source: str) -> DataFrame:
    """Per product, the shopping sessions that added it and those that went on to checkout."""
    return conversion.cart_conversion(io.read_feed(spark, source, "cart_events"), io.read_feed(spark, source, "checkouts"),
                                      tables_of(spark, source).products)


# --- streams ---------------------------------------------------------------------------------------

# Event time at which the December stream counts as ended.
STREAM_END = "2027-01-01 00:00:00"


def stream_cart_activity(spark: SparkSession, source: str) -> DataFrame:
    """Run the cart-activity stream over the whole event feed; the final carts table."""
    t = tables_of(spark, source)
    return cart_streams.run_cart_activity(
        spark, io.table_path(source, "cart_events"), t.carts, fresh_location(spark, "stream_cart_activity")
    )


def stream_add_to_carts(spark: SparkSession, source: str) -> DataFrame:
    """Run the add-to-cart stream over the whole event feed; the final cart lines."""
    t = tables_of(spark, source)
    return cart_streams.run_add_to_carts(
        spark, io.table_path(source, "cart_events"), t, fresh_location(spark, "stream_add_to_carts")
    )


def stream_cart_expiry(spark: SparkSession, source: str) -> DataFrame:
    """Run the cart-expiry stream over the whole event feed; every closed session."""
    t = tables_of(spark, source)
    return cart_streams.run_cart_expiry(
        spark, io.table_path(source, "cart_events"), t.carts, fresh_location(spark, "stream_cart_expiry"),
        end=spark.conf.get("tillroll.streamEnd", STREAM_END),
    )


def unknown_captures(spark: SparkSession, source: str) -> DataFrame:
    """Capture responses (once per delivery seq) whose provider id names no known order."""
    t = tables_of(spark, source)
    _, unknown = fulfilment.complete_payments(t, io.read_feed(spark, source, "payment_captures"))
    return unknown
