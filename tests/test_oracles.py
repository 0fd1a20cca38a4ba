"""Each job against a DuckDB statement of the same result, on two table sets.

sf0.01 is the regular data; odd holds nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from tests.conftest import assert_same, data_dir, duck
from tillroll.functions import defaults
from tillroll.operators import baskets, carts, catalog, conversion, deletes, fulfilment, history, integrity, sales
from tillroll.plans import dashboard, jobs
from tillroll.sources import io
from tillroll.streaming import carts as cart_streams

CLOCK = {"as_of": jobs.REPORT_AS_OF, "days": 30}

CASES = {
    "load_tables": (jobs.load_tables, io.LOAD_TABLES_SQL, {}),
    "write_tables": (jobs.write_tables, io.WRITE_TABLES_SQL, {}),
    "recent_orders": (jobs.recent_orders, sales.RECENT_ORDERS_SQL, CLOCK),
    "recent_orders_by_date": (jobs.recent_orders_by_date, sales.RECENT_ORDERS_BY_DATE_SQL, CLOCK),
    "order_totals": (jobs.order_totals, sales.ORDER_TOTALS_SQL, {}),
    "average_order_total": (jobs.average_order_total, sales.AVERAGE_ORDER_TOTAL_SQL, {}),
    "most_ordered_product": (jobs.most_ordered_product, sales.MOST_ORDERED_PRODUCT_SQL, CLOCK),
    "least_ordered_product": (jobs.least_ordered_product, sales.LEAST_ORDERED_PRODUCT_SQL, {}),
    "customers_per_day": (jobs.customers_per_day, sales.CUSTOMERS_PER_DAY_SQL, CLOCK),
    "customer_lifetime_value": (jobs.customer_lifetime_value, sales.CUSTOMER_LIFETIME_VALUE_SQL, {}),
    "category_sales_per_day": (jobs.category_sales_per_day, sales.CATEGORY_SALES_PER_DAY_SQL, CLOCK),
    "orders_per_day": (jobs.orders_per_day, sales.ORDERS_PER_DAY_SQL, CLOCK),
    "min_orders_day": (jobs.min_orders_day, sales.MIN_ORDERS_DAY_SQL, CLOCK),
    "max_orders_day": (jobs.max_orders_day, sales.MAX_ORDERS_DAY_SQL, CLOCK),
    "average_total_per_day": (jobs.average_total_per_day, sales.AVERAGE_TOTAL_PER_DAY_SQL, CLOCK),
    "median_total_per_day": (jobs.median_total_per_day, sales.MEDIAN_TOTAL_PER_DAY_SQL, CLOCK),
    "fill_missing_dates": (jobs.fill_missing_dates, sales.FILL_MISSING_DATES_SQL, CLOCK),
    "dashboard_daily_series": (jobs.dashboard_daily_series, dashboard.DASHBOARD_DAILY_SERIES_SQL, CLOCK),
    "sales_dashboard": (jobs.sales_dashboard, dashboard.SALES_DASHBOARD_SQL, {**CLOCK, "k": 5}),
    "product_pair_counts_all_history": (jobs.product_pair_counts_all_history, baskets.ALL_PRODUCT_PAIR_COUNTS_SQL, {}),
    "payment_reconciliation": (jobs.payment_reconciliation, fulfilment.PAYMENT_RECONCILIATION_SQL, {}),
    "unknown_captures": (jobs.unknown_captures, fulfilment.UNKNOWN_CAPTURES_SQL, {}),
    "product_pair_counts": (jobs.product_pair_counts, baskets.PRODUCT_PAIR_COUNTS_SQL, CLOCK),
    "most_bought_with": (jobs.most_bought_with, baskets.MOST_BOUGHT_WITH_SQL, CLOCK),
    "most_ordered_pairs": (jobs.most_ordered_pairs, baskets.MOST_ORDERED_PAIRS_SQL, {**CLOCK, "k": 5}),
    "most_ordered_pairs_ever": (jobs.most_ordered_pairs_ever, baskets.MOST_ORDERED_PAIRS_EVER_SQL, {"k": 5}),
    "least_ordered_pairs": (jobs.least_ordered_pairs, baskets.LEAST_ORDERED_PAIRS_SQL, {**CLOCK, "k": 5}),
    "attach_products": (jobs.attach_products, baskets.ATTACH_PRODUCTS_SQL, CLOCK),
    "products_with_category": (jobs.products_with_category, catalog.PRODUCTS_WITH_CATEGORY_SQL, {}),
    "orders_with_customer": (jobs.orders_with_customer, catalog.ORDERS_WITH_CUSTOMER_SQL, {}),
    "order_lines": (jobs.order_lines, catalog.ORDER_LINES_SQL, {}),
    "cart_lines": (jobs.cart_lines, catalog.CART_LINES_SQL, {}),
    "product_attributes": (jobs.product_attributes, catalog.PRODUCT_ATTRIBUTES_SQL, {}),
    "lookup_by_id": (jobs.lookup_by_id, catalog.LOOKUP_BY_ID_SQL, {}),
    "cart_lines_by_product": (jobs.cart_lines_by_product, catalog.CART_LINES_BY_PRODUCT_SQL, {}),
    "search_products": (jobs.search_products, catalog.SEARCH_PRODUCTS_SQL, {"needle": "ra", "limit": 100}),
    "search_categories": (jobs.search_categories, catalog.SEARCH_CATEGORIES_SQL, {"needle": "o", "limit": 100}),
    "search_characteristics": (jobs.search_characteristics, catalog.SEARCH_CHARACTERISTICS_SQL,
                               {"needle": "E", "limit": 100}),
    "search_customers": (jobs.search_customers, catalog.SEARCH_CUSTOMERS_SQL, {"needle": "ka_", "limit": 100}),
    "catalog_search": (jobs.catalog_search, catalog.CATALOG_SEARCH_SQL,
                       {"query": "K", "category_id": 0, "page": 2, "size": 10}),
    "catalog_count": (jobs.catalog_count, catalog.CATALOG_COUNT_SQL, {"query": "K", "category_id": 0, "size": 10}),
    "page_products": (jobs.page_products, catalog.PAGE_PRODUCTS_SQL, {"page": 2, "size": 100}),
    "page_orders": (jobs.page_orders, catalog.PAGE_ORDERS_SQL, {"page": 5, "size": 100}),
    "last_page_orders": (jobs.last_page_orders, catalog.LAST_PAGE_ORDERS_SQL, {"size": 100}),
    "page_customers": (jobs.page_customers, catalog.PAGE_CUSTOMERS_SQL, {"page": 5, "size": 100}),
    "page_categories": (jobs.page_categories, catalog.PAGE_CATEGORIES_SQL, {"page": 1, "size": 100}),
    "page_characteristics": (jobs.page_characteristics, catalog.PAGE_CHARACTERISTICS_SQL, {"page": 2, "size": 50}),
    "page_carts": (jobs.page_carts, catalog.PAGE_CARTS_SQL, {"page": 2, "size": 100}),
    "table_counts": (jobs.table_counts, catalog.TABLE_COUNTS_SQL, {"size": 10}),
    "child_counts": (jobs.child_counts, catalog.CHILD_COUNTS_SQL, {}),
    "fill_defaults": (jobs.fill_defaults, defaults.FILL_DEFAULTS_SQL, {}),
    "defaults_to_null": (jobs.defaults_to_null, defaults.DEFAULTS_TO_NULL_SQL, {}),
    "constraint_violations": (jobs.constraint_violations, integrity.CONSTRAINT_VIOLATIONS_SQL, {}),
    "cart_totals": (jobs.cart_totals, carts.CART_TOTALS_SQL, {}),
    "clamp_carts_to_stock": (jobs.clamp_carts_to_stock, carts.CLAMP_CARTS_TO_STOCK_SQL, {}),
    "touch_carts": (jobs.touch_carts, carts.TOUCH_CARTS_SQL, {}),
    "cart_conversion": (jobs.cart_conversion, conversion.CART_CONVERSION_SQL, {}),
    "customer_retention": (jobs.customer_retention, history.CUSTOMER_RETENTION_SQL, {}),
    "stream_cart_activity": (jobs.stream_cart_activity, carts.TOUCH_CARTS_SQL, {}),
    "expire_carts": (jobs.expire_carts, deletes.EXPIRE_CARTS_SQL, {"as_of": jobs.SWEEP_AS_OF, "days": 7}),
    "stream_cart_expiry": (jobs.stream_cart_expiry, cart_streams.STREAM_CART_EXPIRY_SQL, {"end": jobs.STREAM_END}),
}


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, table_set):
    job, sql, params = CASES[name]
    source = data_dir(table_set)
    assert_same(job(spark, source), duck(source), sql.format(**params))


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_report_over_all_history_leaves_no_order_out(spark, table_set):
    source = data_dir(table_set)
    orders = jobs.tables_of(spark, source).shop_orders
    as_of, days = sales.whole_history(orders)
    assert sales.recent_orders(orders, as_of, days).count() == orders.where("created_at is not null").count()
    assert_same(jobs.sales_dashboard_all_history(spark, source), duck(source),
                dashboard.SALES_DASHBOARD_SQL.format(as_of=as_of, days=days, k=5))
