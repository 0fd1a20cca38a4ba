"""Cart maintenance: activity, add-to-cart, quantity edits, stock clamps and totals.

Carts are anonymous sessions keyed by UUID text. Events with a malformed
cart id are set aside (the shop would mint a new cart for them). Every
operator here is a set operation over whole tables: last access times are a
``max`` (so replays are harmless), new lines come from an anti-join against
existing lines, and edits keep the last valid one per line with ``max_by``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.ids import canonical_uuid_sql, assign_ids, canonical_uuid
from tillroll.tables import Applied, ShopTables


def split_cart_events(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split events into counted ones (canonical ``cart_id``) and malformed ones.

    Counted events keep ``seq``, ``ts``, ``product_id`` and carry the
    canonical id; malformed events keep their raw row.
    """
    tagged = events.withColumn("_canon", canonical_uuid("cart_id"))
    good = tagged.filter(F.col("_canon").isNotNull()).select(
        "seq", "ts", F.col("_canon").alias("cart_id"), "product_id"
    )
    bad = tagged.filter(F.col("_canon").isNull()).drop("_canon")
    return good, bad


def touch_carts(carts: DataFrame, events: DataFrame | None = None) -> DataFrame:
    """Create carts first seen in ``events`` and move last access times forward.

    Carts that occur more than once become one. ``events`` must already be counted events (see :func:`split_cart_events`).
    The union is reduced with a map-side-combined ``max`` per cart, so a hot
    cart is pre-aggregated in every task before the shuffle.
    """
    visits = carts.select("id", "last_access_time")
    if events is not None:
        visits = visits.unionByName(events.select(F.col("cart_id").alias("id"), F.col("ts").alias("last_access_time")))
    return visits.groupBy("id").agg(F.max("last_access_time").alias("last_access_time"))


def touched_by(carts: DataFrame, edits: DataFrame) -> DataFrame:
    """``carts`` after edits or removals of lines: each keeps its cart alive when it says when it happened (``ts``)."""
    if "ts" not in edits.columns:
        return carts
    visits = edits.select(canonical_uuid("cart_id").alias("cart_id"), "ts")
    return touch_carts(carts, visits.filter("cart_id is not null and ts is not null"))


def new_cart_lines(tables: ShopTables, events: DataFrame) -> DataFrame:
    """``(seq, cart_id, product_id)``: first add of each pair not yet in the cart.

    Only products that exist count. Pairs are reduced to their first ``seq``
    with a partial aggregate, then anti-joined against existing lines.
    """
    adds = events.filter(F.col("product_id").isNotNull())
    adds = adds.join(tables.products.select(F.col("id").alias("product_id")), "product_id", "left_semi")
    firsts = adds.groupBy("cart_id", "product_id").agg(F.min("seq").alias("seq"))
    return firsts.join(tables.cart_products.select("cart_id", "product_id"), ["cart_id", "product_id"],
                       "left_anti")


def added_lines(tables: ShopTables, events: DataFrame) -> DataFrame:
    """The lines that counted ``events`` add, with keys above every existing one in order of each pair's first event."""
    fresh = assign_ids(new_cart_lines(tables, events), tables.cart_products)
    return fresh.select(F.col("new_id").alias("id"), "cart_id", "product_id", F.lit(1).cast("int").alias("quantity"))


def add_to_carts(tables: ShopTables, events: DataFrame) -> ShopTables:
    """Add each known product to its cart with quantity 1 unless it is already there.

    Adding again never raises a quantity and stock is not checked. New lines
    get keys above every existing line id in order of each pair's first event.
    Carts first seen in the events are created as :func:`touch_carts` does.
    """
    good, _ = split_cart_events(events)
    lines = tables.cart_products.unionByName(added_lines(tables, good))
    return tables.replace(carts=touch_carts(tables.carts, good), cart_products=lines)


def set_cart_quantities(tables: ShopTables, edits: DataFrame) -> Applied:
    """Apply quantity edits ``(seq, cart_id, item_id, quantity[, ts])`` to cart lines.

    An edit is valid when the line belongs to that exact cart and
    ``1 <= quantity <= stock`` of an existing product. The last valid edit per
    line wins; invalid edits are returned with a reason and change no line. With
    a ``ts``, every edit moves its cart's last access time forward.
    """
    lines = tables.cart_products.select(
        F.col("id").alias("item_id"), F.col("cart_id").alias("_line_cart"), F.col("product_id").alias("_pid")
    )
    stock = tables.products.select(F.col("id").alias("_pid"), F.col("quantity").alias("_stock"))
    checked = (
        edits.join(lines, "item_id", "left")
        .join(stock, "_pid", "left")
        .withColumn(
            "reason",
            F.when(F.col("_line_cart").isNull() | (F.col("_line_cart") != F.col("cart_id")), F.lit("not_in_cart"))
            .when(F.col("_stock").isNull(), F.lit("unknown_product"))
            .when(F.col("quantity") < 1, F.lit("quantity_below_one"))
            .when(F.col("quantity") > F.col("_stock"), F.lit("quantity_above_stock")),
        )
    )
    valid = checked.filter(F.col("reason").isNull())
    last = valid.groupBy("item_id").agg(F.max_by("quantity", "seq").alias("_new_quantity"))
    current = tables.cart_products
    updated = current.join(last, current["id"] == last["item_id"], "left").select(
        "id", "cart_id", "product_id",
        F.coalesce("_new_quantity", "quantity").cast("int").alias("quantity"),
    )
    rejected = checked.filter(F.col("reason").isNotNull()).select("seq", "cart_id", "item_id", "quantity", "reason")
    return Applied(tables.replace(cart_products=updated, carts=touched_by(tables.carts, edits)), rejected)


def clamped_quantity(quantity: str, stock: str) -> F.Column:
    """``min(quantity, stock)``, and 0 when that is negative."""
    return F.greatest(F.lit(0), F.least(F.col(quantity), F.col(stock)))


def clamp_carts_to_stock(tables: ShopTables) -> ShopTables:
    """Lower each cart line to the stock on hand; lines clamped to 0 stay.

    Nothing is reserved: two carts holding the same product are each clamped
    to the full stock. A line whose product is gone keeps its quantity.
    """
    stock = tables.products.select(F.col("id").alias("_pid"), F.col("quantity").alias("_stock"))
    lines = tables.cart_products
    clamped = lines.join(stock, lines["product_id"] == stock["_pid"], "left").select(
        "id", "cart_id", "product_id",
        F.when(F.col("_pid").isNull(), F.col("quantity"))
        .otherwise(clamped_quantity("quantity", "_stock"))
        .cast("int")
        .alias("quantity"),
    )
    return tables.replace(cart_products=clamped)


def cart_totals(tables: ShopTables) -> DataFrame:
    """Units and value per cart at current prices after clamping to stock; 0 and 0 when empty.

    A line whose product is gone counts nothing.
    """
    products = tables.products.select(
        F.col("id").alias("_pid"), F.col("quantity").alias("_stock"), F.col("price").alias("_price")
    )
    lines = tables.cart_products
    counted = lines.join(products, lines["product_id"] == products["_pid"], "left").select(
        "cart_id",
        F.when(F.col("_stock").isNull(), F.lit(0)).otherwise(clamped_quantity("quantity", "_stock")).alias("_units"),
        "_price",
    )
    per_cart = counted.groupBy("cart_id").agg(
        F.sum("_units").cast("bigint").alias("_u"),
        F.sum(F.col("_units") * F.col("_price")).alias("_t"),
    )
    carts = tables.carts.select("id")
    return carts.join(per_cart, carts["id"] == per_cart["cart_id"], "left").select(
        F.col("id").alias("cart_id"),
        F.coalesce("_u", F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.round("_t", 2).cast("double"), F.lit(0.0)).alias("total"),
    )


# --- DuckDB statements of the same results -----------------------------------------------------

CLAMP_CARTS_TO_STOCK_SQL = """
SELECT l.id, l.cart_id, l.product_id,
       CAST(CASE WHEN p.id IS NULL THEN l.quantity ELSE greatest(0, least(l.quantity, p.quantity)) END AS INTEGER)
       AS quantity
FROM cart_products l LEFT JOIN products p ON p.id = l.product_id
"""

CART_TOTALS_SQL = """
SELECT c.id AS cart_id, CAST(coalesce(sum(u), 0) AS BIGINT) AS units,
       CAST(coalesce(round(sum(u * price), 2), 0) AS DOUBLE) AS total
FROM carts c LEFT JOIN (
  SELECT l.cart_id, CASE WHEN p.quantity IS NULL THEN 0 ELSE greatest(0, least(l.quantity, p.quantity)) END AS u, p.price
  FROM cart_products l LEFT JOIN products p ON p.id = l.product_id) x ON x.cart_id = c.id
GROUP BY c.id
"""

_COUNTED_EVENTS_SQL = (
    "SELECT seq, ts, " + canonical_uuid_sql("cart_id") + " AS cart_id, product_id FROM cart_events"
)

TOUCH_CARTS_SQL = f"""
SELECT id, max(t) AS last_access_time FROM (
  SELECT id, last_access_time AS t FROM carts
  UNION ALL SELECT cart_id, ts FROM ({_COUNTED_EVENTS_SQL}) WHERE cart_id IS NOT NULL)
GROUP BY id
"""
