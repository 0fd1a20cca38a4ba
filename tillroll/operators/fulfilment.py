"""Order fulfilment: stock allocation, checkout, restocking and payment status.

Two stock rules exist in the shop:

* **All or nothing** (order edits, stock requests): a request takes its whole
  quantity if the remaining stock covers it, otherwise it is refused and uses
  no stock, so a later smaller request can still succeed.
* **Partly filled** (checkout): each cart line is clamped to what is left, so
  checkouts in sequence are served first come, first served and the allocation
  is ``greatest(0, least(q, stock - earlier_demand))`` — a running sum.

The all-or-nothing fold is sequential per product only past the point where
demand first exceeds stock. Everything before that point is accepted by a
running sum, requests that can never fit are refused outright, and only the
few that may still fit (:func:`in_reach`) go through a grouped pandas fold. Running sums are computed per ordered piece of each product
(:func:`tillroll.functions.ranks.running_total`), so a best seller is spread
over many tasks.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.ids import assign_ids, canonical_uuid, high_water_mark, numbered
from tillroll.functions.ranks import running_total
from tillroll.operators.carts import touch_carts
from tillroll.operators.ingest import split_order_forms, upsert_customers
from tillroll.plans.storage import checkpointed
from tillroll.tables import ShopTables

RETURN_URL = "https://shop.example"

_FOLD_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("accepted", T.BooleanType()),
])


def _fold_candidates(pdf: pd.DataFrame) -> pd.DataFrame:
    """Sequential all-or-nothing fold over one product's candidate requests."""
    pdf = pdf.sort_values("seq")
    remaining = int(pdf["_remaining"].iloc[0])
    accepted = []
    for quantity in pdf["quantity"].astype("int64"):
        ok = quantity <= remaining
        if ok:
            remaining -= quantity
        accepted.append(ok)
    return pd.DataFrame({"seq": pdf["seq"].astype("int64").to_numpy(), "accepted": accepted})


def in_reach(late: DataFrame) -> DataFrame:
    """Mark requests past the first overflow that the ``_remaining`` stock may still cover, as ``_open``.

    Once a quantity is refused, so is every later request for as much. The
    accepted ones of each quantity thus come first and together fit the stock
    left, which bounds what is open per product by that stock, not by demand.
    """
    turns = running_total(late, ["product_id", "quantity"], "seq", F.lit(1), "_turn")
    return turns.withColumn("_open", F.col("_turn") * F.col("quantity") <= F.col("_remaining")).drop("_turn")


def all_or_nothing(requests: DataFrame, stock: DataFrame) -> DataFrame:
    """Mark each request ``(seq, product_id, quantity)`` accepted or not.

    ``stock`` is ``(product_id, stock)``. Per product in ``seq`` order a request
    is accepted when ``quantity <= remaining``, which then drops by the
    quantity. Requests for unknown products are refused. Returns the request
    columns plus ``accepted``.
    """
    known = requests.join(stock, "product_id")
    prefixed = running_total(known, "product_id", "seq", "quantity", "_prefix")
    per_product = prefixed.groupBy("product_id").agg(
        F.max((F.col("quantity") < 0).cast("int")).alias("_neg"),
        F.max(F.when(F.col("_prefix") <= F.col("stock"), F.col("_prefix"))).alias("_head_sum"),
    )
    # Requests are a feed, small next to the tables: save the scored rows once
    # for the four branches below.
    scored = checkpointed(prefixed.join(per_product, "product_id").withColumn("_has_negative", F.col("_neg") > 0))
    # Without negative quantities the prefix sum only grows, so every request
    # up to the first overflow is accepted, and after it only requests that fit
    # the stock left at the overflow can ever be accepted.
    simple = scored.filter(~F.col("_has_negative"))
    remaining = F.col("stock") - F.coalesce(F.col("_head_sum"), F.lit(0))
    head = simple.filter(F.col("_prefix") <= F.col("stock")).withColumn("accepted", F.lit(True))
    tail = simple.filter(F.col("_prefix") > F.col("stock")).withColumn("_remaining", remaining)
    # A request for nothing always fits, unless stock was negative from the start.
    certain = (F.col("quantity") == 0) | (F.col("quantity") > F.col("_remaining"))
    clear = tail.filter(certain).withColumn("accepted", F.col("quantity") <= F.col("_remaining"))
    late = in_reach(tail.filter(~certain))
    hopeless = late.filter(~F.col("_open")).withColumn("accepted", F.lit(False))
    candidates = late.filter("_open").drop("_open").unionByName(
        scored.filter(F.col("_has_negative")).withColumn("_remaining", F.col("stock").cast("bigint")),
        allowMissingColumns=True,
    )
    folded = (
        candidates.select("product_id", "seq", "quantity", F.col("_remaining").cast("bigint").alias("_remaining"))
        .groupBy("product_id")
        .applyInPandas(_fold_candidates, schema=_FOLD_SCHEMA)
    )
    candidate_rows = candidates.drop("accepted").join(folded, "seq")
    cols = requests.columns
    unknown = requests.join(stock, "product_id", "left_anti").withColumn("accepted", F.lit(False))
    return (
        head.select(*cols, "accepted")
        .unionByName(clear.select(*cols, "accepted"))
        .unionByName(hopeless.select(*cols, "accepted"))
        .unionByName(candidate_rows.select(*cols, "accepted"))
        .unionByName(unknown.select(*cols, "accepted"))
    )


def _stock(products: DataFrame) -> DataFrame:
    return products.select(F.col("id").alias("product_id"), F.col("quantity").alias("stock"))


def lower_stock(products: DataFrame, taken: DataFrame) -> DataFrame:
    """Subtract ``taken (product_id, quantity)`` summed per product from stock."""
    used = taken.groupBy("product_id").agg(F.sum("quantity").alias("_used"))
    return products.join(used, products["id"] == used["product_id"], "left").select(
        *[(F.col("quantity") - F.coalesce("_used", F.lit(0))).cast("int").alias("quantity")
          if c == "quantity" else F.col(c) for c in products.columns]
    )


def subtract_stock(tables: ShopTables, requests: DataFrame) -> tuple[ShopTables, DataFrame]:
    """Take stock for ``(seq, product_id, quantity)`` requests, all or nothing per request.

    Returns the tables with lowered stock and the refused requests with a reason.
    """
    decided = all_or_nothing(requests.select("seq", "product_id", "quantity"), _stock(tables.products))
    known = tables.products.select(F.col("id").alias("product_id"))
    rejected = decided.filter(~F.col("accepted")).join(
        known.withColumn("_known", F.lit(True)), "product_id", "left"
    ).select(
        "seq", "product_id", "quantity",
        F.when(F.col("_known").isNull(), F.lit("unknown_product")).otherwise(F.lit("insufficient_stock")).alias("reason"),
    )
    products = lower_stock(tables.products, decided.filter(F.col("accepted")))
    return tables.replace(products=products), rejected


def add_order_items(tables: ShopTables, requests: DataFrame) -> tuple[ShopTables, DataFrame]:
    """Add lines ``(seq, order_id, product_id, quantity)`` to open orders at the current price.

    A request is accepted when its order exists with status 'created' (NULL
    counts as created), ``quantity > 0``, the product exists and the stock left
    covers the whole quantity (first come, first served). Returns the new
    tables and one row per request: ``seq, order_id, accepted, price_per_item,
    stock_after`` (the product's stock after this request was handled).
    """
    orders = tables.shop_orders.select(
        F.col("id").alias("order_id"),
        (F.col("status").isNull() | (F.col("status") == "created")).alias("_open"),
    )
    prices = tables.products.select(F.col("id").alias("product_id"), F.col("price").alias("_price"))
    reqs = requests.select("seq", "order_id", "product_id", "quantity")
    eligible = reqs.join(orders.filter("_open"), "order_id", "left_semi").filter(F.col("quantity") > 0)
    decided = checkpointed(all_or_nothing(eligible, _stock(tables.products)).select("seq", "accepted"))
    handled = (
        reqs.join(decided, "seq", "left")
        .withColumn("accepted", F.coalesce("accepted", F.lit(False)))
        .join(_stock(tables.products), "product_id", "left")
        .join(prices, "product_id", "left")
    )
    taken = F.when(F.col("accepted"), F.col("quantity")).otherwise(F.lit(0))
    result = checkpointed(running_total(handled, "product_id", "seq", taken, "_taken").select(
        "seq", "order_id", "accepted",
        F.when(F.col("accepted"), F.col("_price")).alias("price_per_item"),
        (F.col("stock") - F.col("_taken")).cast("int").alias("stock_after"),
        "product_id", "quantity",
    ))
    accepted = result.filter("accepted")
    lines = assign_ids(accepted, tables.order_items).select(
        F.col("new_id").alias("id"), "order_id", "product_id", "price_per_item",
        F.col("quantity").cast("int").alias("quantity"),
    )
    new_tables = tables.replace(
        order_items=tables.order_items.unionByName(lines),
        products=lower_stock(tables.products, accepted.select("product_id", "quantity")),
    )
    return new_tables, result.select("seq", "order_id", "accepted", "price_per_item", "stock_after")


def remove_order_items(tables: ShopTables, keys: DataFrame) -> ShopTables:
    """Delete lines named by ``(id, order_id)`` and return their units to stock.

    This happens whatever the order's status; only the stock of the product
    changes, its other columns are kept.
    """
    k = keys.select("id", "order_id").distinct()
    removed = tables.order_items.join(k, ["id", "order_id"], "left_semi")
    kept = tables.order_items.join(k, ["id", "order_id"], "left_anti")
    back = removed.select("product_id", (-F.col("quantity")).alias("quantity"))
    return tables.replace(order_items=kept, products=lower_stock(tables.products, back))


# --- checkout ------------------------------------------------------------------------

def allocate_first_come(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Partly fill cart lines ``(seq, id, product_id, quantity, ...)`` from stock, first come first served.

    In ``(seq, line id)`` order per product, each line gets
    ``greatest(0, least(quantity, stock - earlier_demand))``: what is left,
    never below 0 (negative stock allocates nothing). Adds ``_stock``,
    ``_price`` (current product price) and ``_alloc``; a line whose product is
    gone gets 0.
    """
    stock = products.select(
        F.col("id").alias("product_id"), F.col("quantity").alias("_stock"), F.col("price").alias("_price")
    )
    demand = F.greatest(F.col("quantity"), F.lit(0))
    return running_total(
        lines.join(stock, "product_id", "left"), "product_id", "seq", demand, "_upto", tiebreak="id"
    ).withColumn("_prior", F.col("_upto") - demand).withColumn(
        "_alloc",
        F.when(F.col("_stock").isNull(), F.lit(0))
        .otherwise(F.greatest(F.lit(0), F.least(F.col("quantity"), F.col("_stock") - F.col("_prior"))))
        .cast("int"),
    ).drop("_upto", "_prior")


def split_checkouts(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Checkout posts by whether they name a cart: with canonical ``cart_id``, and malformed ones as they came."""
    named = posts.withColumn("_cart", canonical_uuid("cart_id"))
    return (named.filter("_cart is not null").withColumn("cart_id", F.col("_cart")).drop("_cart"),
            named.filter("_cart is null").drop("_cart"))


def checkout_stock_conflicts(tables: ShopTables, checkouts: DataFrame) -> DataFrame:
    """Cart lines a batch of checkouts could not fill in full because stock ran out.

    Same allocation as :func:`checkout_carts`: one row per short line with
    ``seq, cart_id, line_id, product_id, requested, allocated, shortfall``.
    """
    checkouts, _ = split_order_forms(checkouts)
    lines = tables.cart_products.join(checkouts.select("seq", "cart_id"), "cart_id")
    allocated = allocate_first_come(lines, tables.products)
    return allocated.filter(F.col("_alloc") < F.col("quantity")).select(
        "seq", "cart_id", F.col("id").alias("line_id"), "product_id",
        F.col("quantity").alias("requested"), F.col("_alloc").alias("allocated"),
        (F.col("quantity") - F.col("_alloc")).alias("shortfall"),
    )


def checkout_carts(tables: ShopTables, checkouts: DataFrame) -> tuple[ShopTables, DataFrame]:
    """Turn carts into orders: ``checkouts (seq, ts, cart_id, email, first_name, last_name, address)``.

    In ``seq`` order each checkout touches its cart, upserts the buyer by
    email, creates a 'created' order, copies the cart's lines at current
    prices with quantities clamped to the stock left after earlier checkouts
    (partly filled, first come first served; negative stock allocates 0),
    stores the clamped quantity on the cart line and lowers stock. The cart is
    not emptied; an empty cart gives an order without lines.

    A checkout whose buyer or address is incomplete changes nothing but its
    cart's access time; :func:`tillroll.operators.ingest.split_order_forms`
    lists these with reasons.

    Returns the new tables and one row per accepted checkout: ``seq, cart_id,
    order_id, customer_id, lines, units, total``.
    """
    touched = touch_carts(tables.carts, checkouts.select("cart_id", "ts"))
    checkouts, _ = split_order_forms(checkouts)
    buyers = checkouts.select(
        "seq", F.lit(None).cast("bigint").alias("id"), "first_name", "last_name", "email"
    )
    after_customers = upsert_customers(tables, buyers)
    customer_of = after_customers.post_targets
    orders = checkpointed(assign_ids(checkouts, tables.shop_orders).join(customer_of, "seq"))
    new_orders = orders.select(
        F.col("new_id").alias("id"), F.col("customer_id"), F.col("ts").alias("created_at"), "address",
        F.lit("created").alias("status"), F.lit(None).cast("string").alias("paypal_id"),
    )

    lines = tables.cart_products.join(
        orders.select("seq", "cart_id", F.col("new_id").alias("order_id")), "cart_id"
    )
    allocated = checkpointed(allocate_first_come(lines, tables.products))
    sold = numbered(allocated.filter(F.col("_price").isNotNull()), "seq", "id", out="_number")
    new_items = checkpointed(sold.select(
        (high_water_mark(tables.order_items) + 1 + F.col("_number")).alias("id"), "order_id", "product_id", F.col("_price").alias("price_per_item"), F.col("_alloc").alias("quantity"),
    ))
    # The cart line keeps the clamped quantity of its latest checkout.
    clamp = allocated.groupBy(F.col("id").alias("_line")).agg(F.max_by("_alloc", "seq").alias("_clamped"))
    carts_lines = tables.cart_products.join(clamp, F.col("id") == F.col("_line"), "left").select(
        "id", "cart_id", "product_id", F.coalesce("_clamped", "quantity").cast("int").alias("quantity")
    )

    summary = orders.select("seq", "cart_id", F.col("new_id").alias("order_id"), "customer_id").join(
        new_items.groupBy("order_id").agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").cast("bigint").alias("units"),
            F.sum(F.col("quantity") * F.col("price_per_item")).alias("_total"),
        ),
        "order_id", "left",
    ).select(
        "seq", "cart_id", "order_id", "customer_id",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.round("_total", 2).cast("double"), F.lit(0.0)).alias("total"),
    )
    new_tables = after_customers.tables.replace(
        carts=touched,
        cart_products=carts_lines,
        shop_orders=tables.shop_orders.unionByName(new_orders),
        order_items=tables.order_items.unionByName(new_items),
        products=lower_stock(tables.products, new_items.select("product_id", "quantity")),
    )
    return new_tables, summary


# --- payments --------------------------------------------------------------------------

def unpaid_order_totals(tables: ShopTables) -> DataFrame:
    """``(order_id, total)`` of orders with status 'created' or NULL that have lines."""
    unpaid = tables.shop_orders.filter(F.col("status").isNull() | (F.col("status") == "created")).select(
        F.col("id").alias("order_id")
    )
    items = tables.order_items.join(unpaid, "order_id", "left_semi")
    return items.groupBy("order_id").agg(F.sum(F.col("quantity") * F.col("price_per_item")).alias("total"))


def payment_requests(tables: ShopTables, return_url: str = RETURN_URL) -> DataFrame:
    """One provider order request per unpaid order: intent CAPTURE, USD amount, return URL.

    The amount is the exact order total as text with two decimals. Nothing is sent.
    """
    totals = unpaid_order_totals(tables)
    base = return_url.rstrip("/")
    payload = F.to_json(
        F.struct(
            F.lit("CAPTURE").alias("intent"),
            F.array(
                F.struct(
                    F.struct(
                        F.lit("USD").alias("currency_code"),
                        F.col("total").cast(T.DecimalType(38, 2)).cast("string").alias("value"),
                    ).alias("amount")
                )
            ).alias("purchase_units"),
            F.struct(
                F.concat(F.lit(f"{base}/orders/"), F.col("order_id").cast("string"), F.lit("/finish-payment"))
                .alias("return_url")
            ).alias("application_context"),
        )
    )
    return totals.select("order_id", payload.alias("payload"))


def start_payments(tables: ShopTables, opened: DataFrame) -> ShopTables:
    """Record opened payments ``(order_id, paypal_id[, seq])``.

    A non-empty provider id moves a 'created' (or NULL-status) order to
    'payment' and stores the id; an empty or NULL id means opening failed and
    leaves the order as it was. With several rows per order the latest
    ``seq`` wins.
    """
    ok = opened.filter(F.col("paypal_id").isNotNull() & (F.col("paypal_id") != ""))
    order_key = "seq" if "seq" in opened.columns else "paypal_id"
    latest = ok.groupBy("order_id").agg(F.max_by("paypal_id", order_key).alias("_pay"))
    orders = tables.shop_orders
    joined = orders.join(latest, orders["id"] == latest["order_id"], "left")
    moving = F.col("_pay").isNotNull() & (F.col("status").isNull() | (F.col("status") == "created"))
    return tables.replace(
        shop_orders=joined.select(
            "id", "customer_id", "created_at", "address",
            F.when(moving, F.lit("payment")).otherwise(F.col("status")).alias("status"),
            F.when(moving, F.col("_pay")).otherwise(F.col("paypal_id")).alias("paypal_id"),
        )
    )


def capture_status(body: str = "body") -> F.Column:
    """Top-level ``status`` text of a capture body, NULL unless the body is exactly one whole JSON object that has one.

    White space around it is fine; bad bodies give NULL, never an error. The
    parser stops at the end of the first value, so the body is also read as the
    first of two list items. The second, its own digest, only comes out right
    when nothing else stands in the body.
    """
    text, strict = F.col(body), {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    items = F.from_json(F.concat(F.lit("["), text, F.lit(',"'), F.md5(text), F.lit('"]')), "array<string>", strict)
    whole = text.rlike(r"^[ \t\r\n]*\{") & (F.size(items) == 2) & (F.get(items, F.lit(1)) == F.md5(text))
    status = F.from_json(text, "status VARIANT", strict)["status"]
    return F.when(whole & (F.schema_of_variant(status) == "STRING"), F.try_variant_get(status, "$", "string"))


def payment_reconciliation(tables: ShopTables, captures: DataFrame) -> DataFrame:
    """Each order with a payment id or status 'complete' beside what the provider's captures say.

    ``finding`` is 'not_booked' where a capture reports COMPLETED but the order
    isn't complete, 'no_proof' where a complete order has no such capture, else
    'ok'. ``last_status`` is that of the latest capture by ``ts``, then ``seq``.
    Repeated deliveries count once, and captures are summed up per payment id
    before they meet the orders.
    """
    done = F.col("status") == "COMPLETED"
    paid = captures.filter("paypal_id is not null").dropDuplicates(["seq"]).select(
        "seq", "ts", "paypal_id", capture_status().alias("status")
    ).groupBy("paypal_id").agg(
        F.count(F.lit(1)).alias("captures"), F.max_by("status", F.struct("ts", "seq")).alias("last_status"),
        F.min(F.when(done, F.col("ts"))).alias("completed_at"))
    amounts = tables.order_items.groupBy(F.col("order_id").alias("id")).agg(
        F.sum(F.col("quantity") * F.col("price_per_item")).alias("_amount"))
    complete = F.coalesce(F.col("status") == "complete", F.lit(False))
    orders = tables.shop_orders.filter(F.col("paypal_id").isNotNull() | complete)
    return orders.join(paid, "paypal_id", "left").join(amounts, "id", "left").select(
        F.col("id").alias("order_id"),
        F.coalesce("_amount", F.lit(0)).cast(T.DecimalType(38, 2)).alias("amount"),
        F.coalesce("captures", F.lit(0)).cast("bigint").alias("captures"), "last_status", "completed_at",
        F.when(F.col("completed_at").isNotNull() & ~complete, "not_booked")
        .when(F.col("completed_at").isNull() & complete, "no_proof").otherwise("ok").alias("finding"))


def complete_payments(tables: ShopTables, captures: DataFrame) -> tuple[ShopTables, DataFrame]:
    """Mark 'payment' orders complete once a capture reports exactly COMPLETED.

    Repeated deliveries (same ``seq``) count once; arrival order does not
    matter. Returns the new tables and the captures whose provider id names
    no known order.
    """
    unique = captures.dropDuplicates(["seq"])
    succeeded = (
        unique.filter(capture_status() == "COMPLETED")
        .filter(F.col("paypal_id").isNotNull())
        .select(F.col("paypal_id").alias("_paid"))
        .distinct()
        .withColumn("_done", F.lit(True))
    )
    orders = tables.shop_orders
    joined = orders.join(succeeded, orders["paypal_id"] == succeeded["_paid"], "left")
    status = F.when((F.col("status") == "payment") & F.col("_done"), F.lit("complete")).otherwise(F.col("status"))
    new_orders = joined.select(
        "id", "customer_id", "created_at", "address", status.alias("status"), "paypal_id"
    )
    known = orders.filter(F.col("paypal_id").isNotNull()).select(F.col("paypal_id").alias("_known"))
    unknown = unique.join(known, unique["paypal_id"] == known["_known"], "left_anti")
    return tables.replace(shop_orders=new_orders), unknown


# --- DuckDB statements of the same results -----------------------------------------------------

COMPLETE_PAYMENTS_SQL = """
SELECT o.id, o.customer_id, o.created_at, o.address,
       CASE WHEN o.status = 'payment' AND o.paypal_id IN (
         SELECT paypal_id FROM payment_captures
         WHERE paypal_id IS NOT NULL AND json_valid(body)
           AND json_type(CAST(body AS JSON)) = 'OBJECT'
           AND json_extract_string(CAST(body AS JSON), '$.status') = 'COMPLETED')
       THEN 'complete' ELSE o.status END AS status,
       o.paypal_id
FROM shop_orders o
"""

PAYMENT_REQUESTS_SQL = """
SELECT order_id, json_object('intent', 'CAPTURE',
         'purchase_units', json_array(json_object('amount', json_object('currency_code', 'USD',
             'value', CAST(CAST(total AS DECIMAL(38, 2)) AS VARCHAR)))),
         'application_context', json_object('return_url',
             '{return_url}/orders/' || CAST(order_id AS VARCHAR) || '/finish-payment')) AS payload
FROM (SELECT order_id, sum(quantity * price_per_item) AS total FROM order_items
      WHERE order_id IN (SELECT id FROM shop_orders WHERE status IS NULL OR status = 'created')
      GROUP BY order_id)
"""

PAYMENT_RECONCILIATION_SQL = """
WITH c AS (
  SELECT DISTINCT seq, ts, paypal_id, CASE WHEN json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT'
           AND json_type(CAST(body AS JSON), '$.status') = 'VARCHAR'
         THEN json_extract_string(CAST(body AS JSON), '$.status') END AS status
  FROM payment_captures),
p AS (
  SELECT paypal_id, count(*) AS captures, min(ts) FILTER (status = 'COMPLETED') AS completed_at FROM c GROUP BY 1),
l AS (
  SELECT paypal_id, status FROM c QUALIFY row_number() OVER (PARTITION BY paypal_id ORDER BY ts DESC, seq DESC) = 1),
a AS (SELECT order_id, sum(quantity * price_per_item) AS amount FROM order_items GROUP BY 1)
SELECT o.id AS order_id, coalesce(a.amount, 0) AS amount, coalesce(p.captures, 0) AS captures,
       l.status AS last_status, p.completed_at,
       CASE WHEN p.completed_at IS NOT NULL AND o.status IS DISTINCT FROM 'complete' THEN 'not_booked'
            WHEN p.completed_at IS NULL AND o.status = 'complete' THEN 'no_proof' ELSE 'ok' END AS finding
FROM shop_orders o LEFT JOIN p USING (paypal_id) LEFT JOIN l USING (paypal_id) LEFT JOIN a ON a.order_id = o.id
WHERE o.paypal_id IS NOT NULL OR o.status = 'complete'
"""

UNKNOWN_CAPTURES_SQL = """
SELECT DISTINCT seq, ts, paypal_id, body FROM payment_captures
WHERE paypal_id IS NULL OR paypal_id NOT IN (SELECT paypal_id FROM shop_orders WHERE paypal_id IS NOT NULL)
"""
