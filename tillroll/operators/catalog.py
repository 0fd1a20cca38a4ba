"""Catalog reads: entity joins, lookups, searches, paging and counts.

Joins keep the child row when its parent is gone; display defaults ('' and 0)
are applied only where the shop shows them. Searches and pages rank the
matching keys first and join the wide columns after the limit, so only the
kept rows are materialised. Top-k and ``offset``/``limit`` plan as
``TakeOrderedAndProject``, which keeps ``offset + size`` rows per task.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.ids import canonical_uuid_sql, canonical_uuid
from tillroll.functions.text import contains_like, prefix_like
from tillroll.tables import ShopTables

PAGE_SIZE = 10
MAX_PAGE_SIZE = 100
SEARCH_LIMIT = 100
#: Rows before a page that are sorted to reach it; pages further down are looked for in so many ranges of keys.
NEAR_ROWS, KEY_RANGES = 10_000, 256

LINE_PRODUCT_COLUMNS = ("model", "manufacturer", "price", "stock", "warranty_days", "image_url")


# --- entity joins --------------------------------------------------------------

def products_with_category(tables: ShopTables, products: DataFrame | None = None) -> DataFrame:
    """Products with category id, name and description; ``0, '', ''`` when there is none."""
    products = tables.products if products is None else products
    cats = tables.categories.select(
        F.col("id").alias("_cid"), F.col("name").alias("_cname"), F.col("description").alias("_cdesc")
    )
    joined = products.join(cats, products["category_id"] == cats["_cid"], "left")
    return joined.select(
        "id", "model", "manufacturer", "price", "quantity",
        F.coalesce("image_url", F.lit("")).alias("image_url"),
        "warranty_days",
        F.coalesce("_cid", F.lit(0).cast("bigint")).alias("category_id"),
        F.coalesce("_cname", F.lit("")).alias("category_name"),
        F.coalesce("_cdesc", F.lit("")).alias("category_description"),
    )


def orders_with_customer(tables: ShopTables, orders: DataFrame | None = None) -> DataFrame:
    """Orders with customer id, names and email; ``0, '', '', ''`` when the customer is gone."""
    orders = tables.shop_orders if orders is None else orders
    cust = tables.customers.select(
        F.col("id").alias("_cust"), F.col("first_name").alias("_first"),
        F.col("last_name").alias("_last"), F.col("email").alias("_email"),
    )
    joined = orders.join(cust, orders["customer_id"] == cust["_cust"], "left")
    return joined.select(
        "id", "created_at", "address",
        F.coalesce("status", F.lit("created")).alias("status"),
        F.coalesce("paypal_id", F.lit("")).alias("paypal_id"),
        F.coalesce("_cust", F.lit(0).cast("bigint")).alias("customer_id"),
        F.coalesce("_first", F.lit("")).alias("first_name"),
        F.coalesce("_last", F.lit("")).alias("last_name"),
        F.coalesce("_email", F.lit("")).alias("email"),
    )


def _current_product(products: DataFrame) -> DataFrame:
    return products.select(
        F.col("id").alias("_pid"), "model", "manufacturer", "price",
        F.col("quantity").alias("stock"), "warranty_days",
        F.coalesce("image_url", F.lit("")).alias("image_url"),
    )


def order_lines(tables: ShopTables, order_items: DataFrame | None = None) -> DataFrame:
    """Order lines with the sale price and the product's current row (NULLs if deleted)."""
    items = tables.order_items if order_items is None else order_items
    joined = items.join(_current_product(tables.products), items["product_id"] == F.col("_pid"), "left")
    return joined.select(
        "id", "order_id", "price_per_item", "quantity", "product_id", *LINE_PRODUCT_COLUMNS
    )


def cart_lines(tables: ShopTables, cart_products: DataFrame | None = None) -> DataFrame:
    """Cart lines with the product's current price and stock (NULLs if deleted)."""
    lines = tables.cart_products if cart_products is None else cart_products
    joined = lines.join(_current_product(tables.products), lines["product_id"] == F.col("_pid"), "left")
    return joined.select("id", "cart_id", "quantity", "product_id", *LINE_PRODUCT_COLUMNS)


def product_attributes(tables: ShopTables, rows: DataFrame | None = None) -> DataFrame:
    """Attribute values with the attribute's name and unit; NULL name if the attribute is gone."""
    rows = tables.product_characteristics if rows is None else rows
    chars = tables.characteristics.select(
        F.col("id").alias("_chid"), F.col("name").alias("name"),
        F.coalesce("measurement_unit", F.lit("")).alias("measurement_unit"),
    )
    joined = rows.join(chars, rows["characteristic_id"] == F.col("_chid"), "left")
    return joined.select(
        "id", "product_id", F.coalesce("value", F.lit("")).alias("value"),
        "characteristic_id", "name", "measurement_unit",
    )


def product_details(tables: ShopTables) -> DataFrame:
    """One nested record per product: its category columns and ordered attribute values."""
    attrs = (
        product_attributes(tables)
        .groupBy("product_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("id", "characteristic_id", "name", "measurement_unit", "value"))
            ).alias("attributes")
        )
    )
    base = products_with_category(tables)
    empty = F.array().cast(attrs.schema["attributes"].dataType)
    return (
        base.join(attrs, base["id"] == attrs["product_id"], "left")
        .select(*base.columns, F.coalesce("attributes", empty).alias("attributes"))
    )


def order_details(tables: ShopTables) -> DataFrame:
    """One nested record per order: its customer columns and ordered lines."""
    lines = (
        order_lines(tables)
        .groupBy("order_id")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct("id", "product_id", "model", "manufacturer", "price_per_item", "quantity")
                )
            ).alias("lines")
        )
    )
    base = orders_with_customer(tables)
    empty = F.array().cast(lines.schema["lines"].dataType)
    return (
        base.join(lines, base["id"] == lines["order_id"], "left")
        .select(*base.columns, F.coalesce("lines", empty).alias("lines"))
    )


# --- lookups ---------------------------------------------------------------------

def lookup_by_id(df: DataFrame, keys: DataFrame, key: str = "id") -> DataFrame:
    """Rows of ``df`` whose ``id`` is among ``keys[key]``; repeated keys give one row."""
    wanted = keys.select(F.col(key).alias("_key")).distinct()
    return df.join(wanted, df["id"] == wanted["_key"], "left_semi")


def lookup_children(df: DataFrame, keys: DataFrame, parent: str) -> DataFrame:
    """Child rows by their own id **and** their parent's id; the wrong parent matches nothing."""
    return df.join(keys.select("id", parent), ["id", parent], "left_semi")


def customers_by_email(customers: DataFrame, keys: DataFrame, key: str = "email_key") -> DataFrame:
    """One row per (key, customer) whose emails are equal ignoring case (no trimming)."""
    wanted = keys.select(F.col(key).alias("email_key")).distinct()
    return wanted.join(
        customers, F.lower(wanted["email_key"]) == F.lower(customers["email"])
    ).select("email_key", "id", "first_name", "last_name", "email")


def added_product_keys(events: DataFrame) -> DataFrame:
    """Distinct ``(cart_id, product_id)`` of add-to-cart events with a well-formed cart id."""
    return (
        events.filter(F.col("product_id").isNotNull())
        .select(canonical_uuid("cart_id").alias("cart_id"), "product_id")
        .filter(F.col("cart_id").isNotNull())
        .distinct()
    )


def cart_lines_by_product(tables: ShopTables, events: DataFrame) -> DataFrame:
    """For each add-to-cart event, the cart's existing lines for that product."""
    lines = cart_lines(tables)
    return lines.join(added_product_keys(events), ["cart_id", "product_id"], "left_semi").select(*lines.columns)


# --- searches ---------------------------------------------------------------------

def _first_by_id(matches: DataFrame, limit: int) -> DataFrame:
    return matches.orderBy("id").limit(limit)


def _no_rows(df: DataFrame) -> DataFrame:
    return df.filter(F.lit(False))


def search_products(tables: ShopTables, needle: str, limit: int = SEARCH_LIMIT) -> DataFrame:
    """The first products by id whose lower-cased model contains the needle (LIKE wildcards live)."""
    hits = _first_by_id(tables.products.filter(contains_like("model", needle)), limit)
    result = products_with_category(tables, hits)
    return _no_rows(result) if needle == "" else result


def search_categories(tables: ShopTables, needle: str, limit: int = SEARCH_LIMIT) -> DataFrame:
    hits = _first_by_id(tables.categories.filter(contains_like("name", needle)), limit)
    result = hits.select("id", "name", F.coalesce("description", F.lit("")).alias("description"))
    return _no_rows(result) if needle == "" else result


def search_characteristics(tables: ShopTables, needle: str, limit: int = SEARCH_LIMIT) -> DataFrame:
    hits = _first_by_id(tables.characteristics.filter(contains_like("name", needle)), limit)
    result = hits.select("id", "name", F.coalesce("measurement_unit", F.lit("")).alias("measurement_unit"))
    return _no_rows(result) if needle == "" else result


def search_customers(tables: ShopTables, needle: str, limit: int = SEARCH_LIMIT) -> DataFrame:
    hits = _first_by_id(tables.customers.filter(contains_like("email", needle)), limit)
    result = hits.select("id", "first_name", "last_name", "email")
    return _no_rows(result) if needle == "" else result


def catalog_filter(tables: ShopTables, query: str, category_id: int = 0) -> DataFrame:
    """Products whose model or maker starts with the query, within an optional category.

    A category id of 0, or one absent from the category table, means no
    category filter; the existence test is an uncorrelated EXISTS subquery
    that Spark evaluates once.
    """
    products = tables.products.filter(prefix_like("model", query) | prefix_like("manufacturer", query))
    if category_id == 0:
        return products
    known = tables.categories.filter(F.col("id") == F.lit(category_id)).exists()
    return products.filter(~known | (F.col("category_id") == F.lit(category_id)))


def check_page(page: int, size: int) -> tuple[int, int]:
    if page < 1:
        raise ValueError(f"page must be at least 1, got {page}")
    if not 1 <= size <= MAX_PAGE_SIZE:
        raise ValueError(f"size must be 1 to {MAX_PAGE_SIZE}, got {size}")
    return page, size


def page_of(df: DataFrame, page: int, size: int, order: str = "id") -> DataFrame:
    """Rows ``(page - 1) * size + 1`` to ``page * size`` of ``df`` in ``order``."""
    page, size = check_page(page, size)
    df, before = near_row(df, (page - 1) * size, size, order)
    return df.orderBy(order).offset(before).limit(size)


def near_row(df: DataFrame, before: int, size: int, order: str, near: int = NEAR_ROWS) -> tuple[DataFrame, int]:
    """A short range of ``df`` that holds the ``size`` rows after the first ``before``, and how many of it precede them.

    Counts per range of keys show which range the rows lie in; that range is
    cut again until at most ``near`` of its rows come first. So a page far down
    the list costs a few counts, each over a smaller range of the file than the
    last, and never a sort of all rows before it. Text keys are placed by their
    first seven bytes.
    """
    if before <= near:
        return df, before
    place = F.col(order)
    if dict(df.dtypes)[order] == "string":
        place = F.conv(F.rpad(F.hex(F.substring(F.encode(order, "UTF-8"), 1, 7)), 14, "0"), 16, 10).cast("bigint")
    low, high = df.agg(F.min(place), F.max(place)).first()
    while before > near and low is not None and low < high:
        width = (high - low) // KEY_RANGES + 1
        found = df.groupBy(F.call_function("div", place - F.lit(low), F.lit(width)).alias("range")).count().collect()
        found.sort(key=lambda r: (r["range"] is not None, r["range"]))  # NULL keys come first, as in the list
        starts = list(accumulate((r["count"] for r in found), initial=0))
        held = [i for i in range(len(found)) if starts[i + 1] > before and starts[i] < before + size]
        if not held:
            return df.limit(0), 0
        first, last = found[held[0]]["range"], found[held[-1]]["range"]
        if first is None or last - first >= (high - low) // width:
            break  # NULL keys, or rows at both ends of the range: it gets no shorter
        before -= starts[held[0]]
        low, high = low + first * width, min(high, low + (last + 1) * width - 1)
        df = df.filter(place.between(low, high))
    return df, before


def catalog_search(tables: ShopTables, query: str, category_id: int = 0, page: int = 1,
                   size: int = PAGE_SIZE) -> DataFrame:
    """One catalog page of matching products by id, with category columns."""
    hits = page_of(catalog_filter(tables, query, category_id), page, size)
    return products_with_category(tables, hits)


def total_pages(count_col: str, size: int):
    return F.floor((F.col(count_col) + size - 1) / size).cast("bigint")


def catalog_count(tables: ShopTables, query: str, category_id: int = 0, size: int = PAGE_SIZE) -> DataFrame:
    """Number of catalog matches before paging and the page count."""
    _, size = check_page(1, size)
    return (
        catalog_filter(tables, query, category_id)
        .agg(F.count(F.lit(1)).alias("matches"))
        .select("matches", total_pages("matches", size).alias("total_pages"))
    )


# --- list pages ----------------------------------------------------------------------

def page_products(tables: ShopTables, page: int = 1, size: int = PAGE_SIZE) -> DataFrame:
    return products_with_category(tables, page_of(tables.products, page, size))


def page_orders(tables: ShopTables, page: int = 1, size: int = PAGE_SIZE) -> DataFrame:
    return orders_with_customer(tables, page_of(tables.shop_orders, page, size))


def last_page_orders(tables: ShopTables, size: int = PAGE_SIZE) -> DataFrame:
    """The last page of the order list, which has the newest orders; the first page of an empty list."""
    return page_orders(tables, max(1, -(-tables.shop_orders.count() // size)), size)


def page_customers(tables: ShopTables, page: int = 1, size: int = PAGE_SIZE) -> DataFrame:
    return page_of(tables.customers, page, size).select("id", "first_name", "last_name", "email")


def page_categories(tables: ShopTables, page: int = 1, size: int = PAGE_SIZE) -> DataFrame:
    return page_of(tables.categories, page, size).select(
        "id", "name", F.coalesce("description", F.lit("")).alias("description")
    )


def page_characteristics(tables: ShopTables, page: int = 1, size: int = PAGE_SIZE) -> DataFrame:
    return page_of(tables.characteristics, page, size).select(
        "id", "name", F.coalesce("measurement_unit", F.lit("")).alias("measurement_unit")
    )


def page_carts(tables: ShopTables, page: int = 1, size: int = PAGE_SIZE) -> DataFrame:
    """A page of carts ordered by the id text (byte order of lower-case UUIDs)."""
    return page_of(tables.carts, page, size).select("id", "last_access_time")


# --- counts ---------------------------------------------------------------------------

LIST_TABLES = ("products", "categories", "characteristics", "customers", "shop_orders", "carts")


def table_counts(tables: ShopTables, size: int = PAGE_SIZE, names: tuple[str, ...] = LIST_TABLES) -> DataFrame:
    """Row count and page count of each listed table."""
    _, size = check_page(1, size)
    result = None
    for name in names:
        row = tables[name].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", total_pages("row_count", size).alias("total_pages")
        )
        result = row if result is None else result.unionByName(row)
    return result


def child_counts(tables: ShopTables) -> DataFrame:
    """Lines per cart and per order, and attribute rows per product; 0 when none.

    Children are counted per parent id with a map-side-combined aggregate and
    joined back from the parent table, so orphans count nowhere.
    """

    def counted(parents: DataFrame, children: DataFrame, fk: str, label: str) -> DataFrame:
        counts = children.groupBy(fk).agg(F.count(F.lit(1)).alias("_n"))
        return parents.select("id").join(counts, parents["id"] == counts[fk], "left").select(
            F.lit(label).alias("parent_table"),
            F.col("id").cast("string").alias("parent_id"),
            F.coalesce("_n", F.lit(0)).cast("bigint").alias("child_count"),
        )

    return (
        counted(tables.carts, tables.cart_products, "cart_id", "carts")
        .unionByName(counted(tables.shop_orders, tables.order_items, "order_id", "shop_orders"))
        .unionByName(counted(tables.products, tables.product_characteristics, "product_id", "products"))
    )


# --- DuckDB statements of the same results -------------------------------------------------

PRODUCTS_WITH_CATEGORY_SQL = """
SELECT p.id, p.model, p.manufacturer, p.price, p.quantity, coalesce(p.image_url, '') AS image_url,
       p.warranty_days, coalesce(c.id, 0) AS category_id, coalesce(c.name, '') AS category_name,
       coalesce(c.description, '') AS category_description
FROM products p LEFT JOIN categories c ON c.id = p.category_id
"""

ORDERS_WITH_CUSTOMER_SQL = """
SELECT o.id, o.created_at, o.address, coalesce(o.status, 'created') AS status,
       coalesce(o.paypal_id, '') AS paypal_id, coalesce(c.id, 0) AS customer_id,
       coalesce(c.first_name, '') AS first_name, coalesce(c.last_name, '') AS last_name,
       coalesce(c.email, '') AS email
FROM shop_orders o LEFT JOIN customers c ON c.id = o.customer_id
"""

ORDER_LINES_SQL = """
SELECT i.id, i.order_id, i.price_per_item, i.quantity, i.product_id, p.model, p.manufacturer, p.price,
       p.quantity AS stock, p.warranty_days, CASE WHEN p.id IS NOT NULL THEN coalesce(p.image_url, '') END AS image_url
FROM order_items i LEFT JOIN products p ON p.id = i.product_id
"""

CART_LINES_SQL = """
SELECT l.id, l.cart_id, l.quantity, l.product_id, p.model, p.manufacturer, p.price,
       p.quantity AS stock, p.warranty_days, CASE WHEN p.id IS NOT NULL THEN coalesce(p.image_url, '') END AS image_url
FROM cart_products l LEFT JOIN products p ON p.id = l.product_id
"""

PRODUCT_ATTRIBUTES_SQL = """
SELECT a.id, a.product_id, coalesce(a.value, '') AS value, a.characteristic_id, c.name,
       CASE WHEN c.id IS NOT NULL THEN coalesce(c.measurement_unit, '') END AS measurement_unit
FROM product_characteristics a LEFT JOIN characteristics c ON c.id = a.characteristic_id
"""

LOOKUP_BY_ID_SQL = "SELECT * FROM products WHERE id IN (SELECT product_id FROM order_items)"


SEARCH_PRODUCTS_SQL = f"""
SELECT * FROM ({PRODUCTS_WITH_CATEGORY_SQL})
WHERE id IN (SELECT id FROM products WHERE lower(model) LIKE '%' || lower('{{needle}}') || '%'
             ORDER BY id LIMIT {{limit}})
"""

SEARCH_CATEGORIES_SQL = """
SELECT id, name, coalesce(description, '') AS description FROM categories
WHERE lower(name) LIKE '%' || lower('{needle}') || '%' ORDER BY id LIMIT {limit}
"""

SEARCH_CHARACTERISTICS_SQL = """
SELECT id, name, coalesce(measurement_unit, '') AS measurement_unit FROM characteristics
WHERE lower(name) LIKE '%' || lower('{needle}') || '%' ORDER BY id LIMIT {limit}
"""

SEARCH_CUSTOMERS_SQL = """
SELECT id, first_name, last_name, email FROM customers
WHERE lower(email) LIKE '%' || lower('{needle}') || '%' ORDER BY id LIMIT {limit}
"""

_CATALOG_MATCHES_SQL = """
SELECT * FROM products
WHERE (lower(model) LIKE lower('{query}') || '%' OR lower(manufacturer) LIKE lower('{query}') || '%')
  AND ({category_id} = 0 OR NOT EXISTS (SELECT 1 FROM categories WHERE id = {category_id})
       OR category_id = {category_id})
"""

CATALOG_SEARCH_SQL = f"""
SELECT * FROM ({PRODUCTS_WITH_CATEGORY_SQL})
WHERE id IN (SELECT id FROM ({_CATALOG_MATCHES_SQL}) ORDER BY id LIMIT {{size}} OFFSET ({{page}} - 1) * {{size}})
"""

CATALOG_COUNT_SQL = f"""
SELECT count(*) AS matches, CAST(ceil(count(*) / {{size}}) AS BIGINT) AS total_pages
FROM ({_CATALOG_MATCHES_SQL})
"""

PAGE_PRODUCTS_SQL = f"""
SELECT * FROM ({PRODUCTS_WITH_CATEGORY_SQL}) ORDER BY id LIMIT {{size}} OFFSET ({{page}} - 1) * {{size}}
"""

PAGE_ORDERS_SQL = f"""
SELECT * FROM ({ORDERS_WITH_CUSTOMER_SQL}) ORDER BY id LIMIT {{size}} OFFSET ({{page}} - 1) * {{size}}
"""

LAST_PAGE_ORDERS_SQL = f"""
SELECT * FROM ({ORDERS_WITH_CUSTOMER_SQL}) ORDER BY id
LIMIT {{size}} OFFSET (SELECT greatest(0, (count(*) - 1) // {{size}} * {{size}}) FROM shop_orders)
"""

PAGE_CUSTOMERS_SQL = """
SELECT * FROM customers ORDER BY id LIMIT {size} OFFSET ({page} - 1) * {size}
"""

PAGE_CATEGORIES_SQL = """
SELECT id, name, coalesce(description, '') AS description FROM categories
ORDER BY id LIMIT {size} OFFSET ({page} - 1) * {size}
"""

PAGE_CHARACTERISTICS_SQL = """
SELECT id, name, coalesce(measurement_unit, '') AS measurement_unit FROM characteristics
ORDER BY id LIMIT {size} OFFSET ({page} - 1) * {size}
"""

PAGE_CARTS_SQL = """
SELECT id, last_access_time FROM carts ORDER BY id LIMIT {size} OFFSET ({page} - 1) * {size}
"""

TABLE_COUNTS_SQL = """
SELECT table_name, row_count, CAST(ceil(row_count / {size}) AS BIGINT) AS total_pages FROM (
  SELECT 'products' AS table_name, count(*) AS row_count FROM products
  UNION ALL SELECT 'categories', count(*) FROM categories
  UNION ALL SELECT 'characteristics', count(*) FROM characteristics
  UNION ALL SELECT 'customers', count(*) FROM customers
  UNION ALL SELECT 'shop_orders', count(*) FROM shop_orders
  UNION ALL SELECT 'carts', count(*) FROM carts)
"""

CHILD_COUNTS_SQL = """
SELECT 'carts' AS parent_table, c.id AS parent_id, count(l.id) AS child_count
FROM carts c LEFT JOIN cart_products l ON l.cart_id = c.id GROUP BY c.id
UNION ALL
SELECT 'shop_orders', CAST(o.id AS VARCHAR), count(i.id) FROM shop_orders o
LEFT JOIN order_items i ON i.order_id = o.id GROUP BY o.id
UNION ALL
SELECT 'products', CAST(p.id AS VARCHAR), count(a.id) FROM products p
LEFT JOIN product_characteristics a ON a.product_id = p.id GROUP BY p.id
"""

CART_LINES_BY_PRODUCT_SQL = f"""
SELECT * FROM ({CART_LINES_SQL})
WHERE (cart_id, product_id) IN (
  SELECT {canonical_uuid_sql("cart_id")}, product_id FROM cart_events WHERE product_id IS NOT NULL)
"""
