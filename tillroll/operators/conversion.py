"""From the cart to the checkout: which products shoppers put in their carts but don't buy."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.ids import canonical_uuid, canonical_uuid_sql
from tillroll.operators.carts import split_cart_events
from tillroll.operators.ingest import split_order_forms
from tillroll.plans.storage import checkpointed
from tillroll.streaming.carts import CART_TTL, SESSIONS, merge_sessions


def cart_conversion(events: DataFrame, checkouts: DataFrame, products: DataFrame, ttl: dt.timedelta = CART_TTL) -> DataFrame:
    """Per product, the shopping ``sessions`` that added it and how many then ``checked_out``.

    ``events`` and complete ``checkouts`` are a cart's actions, repeated
    deliveries once; a new session begins more than ``ttl`` after the last
    action. A checkout counts for what was added before it or at the same
    time. Sessions are found in pieces of time and everything else is summed
    per session, so a cart with very many actions is never sorted in one task.
    """
    good, _ = split_cart_events(events.dropDuplicates(["seq"]))
    accepted, _ = split_order_forms(checkouts)
    paid = accepted.select(canonical_uuid("cart_id").alias("cart_id"), "ts").where("cart_id is not null")
    actions = checkpointed(good.select("cart_id", "ts", "product_id", F.lit(False).alias("paid")).unionByName(
        paid.select("cart_id", "ts", F.lit(None).cast("bigint").alias("product_id"), F.lit(True).alias("paid"))))
    # An action of a kind at a time needs its session only once.
    actions = actions.distinct()
    nothing = events.sparkSession.createDataFrame([], SESSIONS)
    sessions = checkpointed(merge_sessions(nothing, actions.select("cart_id", "ts"), ttl)).select("cart_id", "session_start", "last_seen")
    placed = actions.join(sessions, "cart_id").where("ts between session_start and last_seen")

    added = (placed.join(products.select(F.col("id").alias("product_id")), "product_id", "left_semi")
             .groupBy("cart_id", "session_start", "product_id").agg(F.min("ts").alias("added")))
    last_paid = placed.where("paid").groupBy("cart_id", "session_start").agg(F.max("ts").alias("last_paid"))
    return added.join(last_paid, ["cart_id", "session_start"], "left").groupBy("product_id").agg(
        F.count("*").alias("sessions"), F.count_if(F.coalesce(F.col("last_paid") >= F.col("added"), F.lit(False))).alias("checked_out"))


# --- DuckDB statement of the same result ---------------------------------------------------------

_FILLED = " AND ".join([*(f"{name} <> ''" for name in ("email", "first_name", "last_name", "address")),
                        "length(first_name) <= 128", "length(last_name) <= 128", "length(email) <= 255"])

CART_CONVERSION_SQL = f"""
WITH actions AS (
  SELECT DISTINCT seq, ts, {canonical_uuid_sql("cart_id")} AS cart_id, product_id, false AS paid FROM cart_events
  UNION ALL SELECT DISTINCT seq, ts, {canonical_uuid_sql("cart_id")}, NULL, true FROM checkouts WHERE {_FILLED}),
flagged AS (
  SELECT *, CASE WHEN ts > lag(ts) OVER w + INTERVAL 7 DAY THEN 1 ELSE 0 END AS fresh
  FROM actions WHERE cart_id IS NOT NULL WINDOW w AS (PARTITION BY cart_id ORDER BY ts)),
numbered AS (SELECT *, sum(fresh) OVER (PARTITION BY cart_id ORDER BY ts) AS session FROM flagged),
paid AS (SELECT cart_id, session, max(ts) AS last_paid FROM numbered WHERE paid GROUP BY ALL),
added AS (
  SELECT cart_id, session, product_id, min(ts) AS added FROM numbered WHERE product_id IN (SELECT id FROM products) GROUP BY ALL)
SELECT product_id, count(*) AS sessions, count(*) FILTER (last_paid >= added) AS checked_out
FROM added LEFT JOIN paid USING (cart_id, session) GROUP BY 1
"""
