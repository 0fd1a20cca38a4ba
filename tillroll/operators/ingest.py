"""Change feeds from the admin forms: validation, upserts and key assignment.

A feed row is one form post with ``seq`` (arrival order, unique per post;
rows with equal ``seq`` are repeated deliveries) and the posted fields as text
or typed values. Every operator validates first, then keeps the last valid
change per key (``max_by`` over ``seq``, a map-side-combined aggregate), so
the result equals applying the posts one by one in ``seq`` order. Changes
naming an unknown id are refused, never inserted; posts without an id (NULL,
'' or '0') insert rows with fresh keys above every existing key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.ids import assign_ids
from tillroll.functions.ranks import previous_value
from tillroll.plans.storage import checkpointed
from tillroll.schema import ORDER_STATUSES
from tillroll.tables import Applied, ShopTables

# Text rules of the form parsers, matched against the whole text: a decimal
# float, the special floats, a hex float with p exponent, a signed integer.
# ``\z`` ends the match because Java's ``$`` also matches before a final line break.
FLOAT_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
SPECIAL_FLOAT_PATTERN = r"^[+-]?(?i:nan|inf|infinity)\z"
HEX_FLOAT_PATTERN = r"^([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)\z"
INT_PATTERN = r"^[+-]?[0-9]+\z"

INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1
MONEY_LIMIT = 10**10  # DECIMAL(12,2) holds magnitudes below ten billion.
BEFORE_ALL = -(2**62)  # Sorts before every ``seq``, and can be negated.


# --- field parsers -------------------------------------------------------------------

def parse_int(col: str | Column, bits: int = 64) -> Column:
    """Signed decimal integer text within ``bits``, else NULL (no trimming)."""
    c = F.col(col) if isinstance(col, str) else col
    value = F.when(c.rlike(INT_PATTERN), c.try_cast("bigint"))
    if bits == 32:
        value = F.when(value.between(INT32_MIN, INT32_MAX), value.cast("int"))
    return value


def _hex_float(c: Column) -> Column:
    sign = F.regexp_extract(c, HEX_FLOAT_PATTERN, 1)
    whole = F.regexp_extract(c, HEX_FLOAT_PATTERN, 2)
    frac = F.regexp_extract(c, HEX_FLOAT_PATTERN, 3)
    exponent = F.regexp_extract(c, HEX_FLOAT_PATTERN, 4).try_cast("double")
    digits = F.regexp_replace(F.concat(whole, frac), "^0+", "")
    # 15 digits hold more bits than a double. What follows only tells whether the value lies above them, for rounding.
    above = (F.length(F.regexp_replace(digits, "0+$", "")) > 15).cast("bigint")
    mantissa = F.conv(F.substring(digits, 1, 15), 16, 10).try_cast("bigint").bitwiseOR(above).cast("double")
    power = exponent + 4 * F.greatest(F.length(digits) - 15, F.lit(0)) - 4 * F.length(frac)
    half = F.floor(power / 2).cast("double")
    scaled = mantissa * F.pow(F.lit(2.0), half) * F.pow(F.lit(2.0), power - half)
    magnitude = F.when(digits == "", F.lit(0.0)).otherwise(scaled)
    ok = c.rlike(HEX_FLOAT_PATTERN) & ((F.length(whole) + F.length(frac)) > 0)
    return F.when(ok, F.when(sign == "-", -magnitude).otherwise(magnitude))


def parse_float(col: str | Column) -> Column:
    """A float as the form parser reads it: decimal, NaN/Inf or hex with ``p`` exponent.

    Values beyond double range are refused (NULL).
    """
    c = F.col(col) if isinstance(col, str) else col
    lowered = F.lower(c)
    special = (
        F.when(lowered.rlike("^[+-]?nan\\z"), F.lit(float("nan")))
        .when(lowered.startswith("-"), F.lit(float("-inf")))
        .otherwise(F.lit(float("inf")))
    )
    decimal = c.try_cast("double")
    return (
        F.when(c.rlike(SPECIAL_FLOAT_PATTERN), special)
        .when(c.rlike(FLOAT_PATTERN), F.when(~F.isnan(decimal) & (F.abs(decimal) < F.lit(float("inf"))), decimal))
        .when(c.rlike(HEX_FLOAT_PATTERN),
              F.when(F.abs(_hex_float(c)) < F.lit(float("inf")), _hex_float(c)))
    )


def parse_money(col: str | Column) -> Column:
    """Decimal text rounded half away from zero to cents, NULL unless it fits DECIMAL(12,2)."""
    c = F.col(col) if isinstance(col, str) else col
    # The cast reads all digits and rounds once.
    cents = F.when(c.rlike(FLOAT_PATTERN), c.try_cast(T.DecimalType(38, 2)))
    return F.when(F.abs(cents) < F.lit(MONEY_LIMIT), cents.cast(T.DecimalType(12, 2)))


def non_empty(col: str) -> Column:
    return F.col(col).isNotNull() & (F.col(col) != "")


def within(col: str, limit: int) -> Column:
    return F.char_length(col) <= limit


def rule_list(rules: list[tuple[str, Column]]) -> Column:
    """Array of the names whose rule fails, in the given order."""
    return F.array_compact(F.array(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)) for name, ok in rules]))


def dedupe_posts(feed: DataFrame) -> DataFrame:
    """Repeated deliveries carry the same ``seq``; keep one row per post."""
    return feed.dropDuplicates(["seq"])


def is_insert(col: str = "id") -> Column:
    """A post without an id (NULL, '' or '0') is an insert."""
    c = F.col(col)
    return c.isNull() | (c.cast("string") == "") | (c.cast("string") == "0")


def with_edited_id(changes: DataFrame) -> DataFrame:
    """Mark inserts in ``_insert`` and give the id that an edit names in ``_id``, NULL when it is malformed."""
    edited = F.when(~is_insert("id"), parse_int(F.col("id").cast("string")))
    return changes.withColumn("_insert", is_insert("id")).withColumn("_id", edited)


# --- merging -----------------------------------------------------------------------------

def last_by_seq(changes: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The last change per key by ``seq``: ``(key, *columns)``."""
    latest = changes.groupBy(key).agg(F.max_by(F.struct(*columns), "seq").alias("_last"))
    return latest.select(key, *[F.col(f"_last.{c}").alias(c) for c in columns])


def merge(current: DataFrame, updates: DataFrame, key: str = "id") -> DataFrame:
    """Replace rows of ``current`` by key with ``updates`` and append new keys."""
    cols = current.columns
    return current.join(updates.select(key), key, "left_anti").unionByName(updates.select(*cols))


def _refused(checked: DataFrame, reasons: str = "reasons") -> DataFrame:
    return checked.filter(F.size(reasons) > 0).select(
        "seq", F.col(reasons).getItem(0).alias("reason"), F.col(reasons).alias("reasons")
    )


def _known(ids: DataFrame, alias: str) -> DataFrame:
    return ids.select(F.col("id").alias(alias)).withColumn(f"{alias}_ok", F.lit(True))


# --- product posts -------------------------------------------------------------------------

PRODUCT_FIELDS = ("category_id", "image_url", "manufacturer", "model", "price", "quantity", "warranty_days")


def validate_records(posts: DataFrame) -> DataFrame:
    """Parse raw product posts into typed fields and list every failing field.

    One row per distinct ``seq``. Text is checked without trimming: model and
    manufacturer non-empty, image_url present, price a float, quantity,
    warranty_days and category_id 64-bit integers. No range or length checks.
    ``bad_fields`` is alphabetical; ``valid`` is true when it is empty.
    """
    p = dedupe_posts(posts)
    typed = p.select(
        "seq",
        F.when(non_empty("model"), F.col("model")).alias("model"),
        F.when(non_empty("manufacturer"), F.col("manufacturer")).alias("manufacturer"),
        parse_float("price").alias("price"),
        parse_int("quantity").alias("quantity"),
        parse_int("warranty_days").alias("warranty_days"),
        F.col("image_url"),
        parse_int("category_id").alias("category_id"),
    )
    bad = rule_list([(name, F.col(name).isNotNull()) for name in PRODUCT_FIELDS])
    return typed.select(
        "seq", (F.size(bad) == 0).alias("valid"), bad.alias("bad_fields"),
        "model", "manufacturer", "price", "quantity", "warranty_days", "image_url", "category_id",
    )


def split_valid(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted and rejected rows of :func:`validate_records`."""
    return checked.filter("valid"), checked.filter(~F.col("valid"))


PRODUCT_VALUES = ("category_id", "model", "manufacturer", "price", "quantity", "image_url", "warranty_days")


def valid_product_posts(tables: ShopTables, posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Product posts that may be applied, once per ``seq`` with typed values, and the refused ones with reasons.

    Rules: model and manufacturer non-empty, at most 128 characters; image_url
    present; price a decimal that fits DECIMAL(12,2) after rounding half away
    from zero; quantity and warranty_days 32-bit integers; category_id a
    64-bit integer that is 0 or an existing category; id empty (``_insert``) or an
    existing product. category_id 0 and an empty image_url are stored as NULL.
    """
    p = dedupe_posts(posts)
    cats = _known(tables.categories, "_cat")
    prods = _known(tables.products, "_prod")
    typed = p.select(
        "seq", F.col("id").alias("_raw_id"), is_insert("id").alias("_insert"),
        parse_int("id").alias("_id"),
        "model", "manufacturer", "image_url",
        parse_money("price").alias("price"),
        parse_int("quantity", 32).alias("quantity"),
        parse_int("warranty_days", 32).alias("warranty_days"),
        parse_int("category_id").alias("category_id"),
    )
    checked = (
        typed.join(cats, typed["category_id"] == cats["_cat"], "left")
        .join(prods, typed["_id"] == prods["_prod"], "left")
    )
    reasons = rule_list([
        ("id", F.col("_insert") | F.col("_prod_ok").isNotNull()),
        ("model", non_empty("model") & within("model", 128)),
        ("manufacturer", non_empty("manufacturer") & within("manufacturer", 128)),
        ("price", F.col("price").isNotNull()),
        ("quantity", F.col("quantity").isNotNull()),
        ("warranty_days", F.col("warranty_days").isNotNull()),
        ("image_url", F.col("image_url").isNotNull()),
        ("category_id", (F.col("category_id") == 0) | F.col("_cat_ok").isNotNull()),
    ])
    checked = checked.withColumn("reasons", reasons)
    valid = checked.filter(F.size("reasons") == 0).select(
        "seq", "_insert", F.col("_id").alias("id"),
        F.nullif(F.col("category_id"), F.lit(0).cast("bigint")).alias("category_id"),
        "model", "manufacturer", "price", "quantity",
        F.nullif(F.col("image_url"), F.lit("")).alias("image_url"),
        "warranty_days",
    )
    return valid, _refused(checked)


def upsert_products(tables: ShopTables, posts: DataFrame) -> Applied:
    """Apply raw product posts as inserts or full overwrites of all seven columns, by the rules of
    :func:`valid_product_posts`."""
    valid, refused = valid_product_posts(tables, posts)
    updates = last_by_seq(valid.filter(~F.col("_insert")), "id", list(PRODUCT_VALUES))
    inserts = assign_ids(valid.filter("_insert"), tables.products).withColumn("id", F.col("new_id"))
    products = merge(tables.products, updates).unionByName(inserts.select(*tables.products.columns))
    return Applied(tables.replace(products=products), refused)


def product_versions(tables: ShopTables, posts: DataFrame) -> DataFrame:
    """Every version that each existing product had, from its stored row through all valid edits by ``seq``.

    A valid edit that changes at least one column starts a version; text is
    compared exactly and NULL equals NULL. One row per version: ``product_id``,
    ``from_seq`` (the edit that started it, NULL for the stored row), ``to_seq``
    (the edit that started the next one, NULL for the last) and the seven
    columns. A product that is edited all the time is split over many tasks.
    """
    valid, _ = valid_product_posts(tables, posts)
    stored = tables.products.select(
        F.col("id").alias("product_id"), F.lit(None).cast("bigint").alias("from_seq"), *PRODUCT_VALUES)
    edits = valid.filter(~F.col("_insert")).select(
        F.col("id").alias("product_id"), F.col("seq").alias("from_seq"), *PRODUCT_VALUES)
    # The stored row comes before every edit.
    states = checkpointed(stored.unionByName(edits).select(
        "*", F.coalesce("from_seq", F.lit(BEFORE_ALL)).alias("_at"), F.struct(*PRODUCT_VALUES).alias("_state")))
    started = previous_value(states, "product_id", "_at", "_state", "_before").filter(
        F.col("from_seq").isNull() | ~F.col("_state").eqNullSafe(F.col("_before")))
    backwards = checkpointed(started.withColumn("_back", -F.col("_at")).drop("_at", "_state", "_before"))
    return previous_value(backwards, "product_id", "_back", "from_seq", "to_seq").select(
        "product_id", "from_seq", "to_seq", *PRODUCT_VALUES)


def _upsert_named(current: DataFrame, changes: DataFrame, text_cols: list[tuple[str, int | None]],
                  nullable: str) -> tuple[DataFrame, DataFrame]:
    """Shared rule of the category and characteristic forms.

    ``text_cols`` lists ``(column, limit)``; the first is the required name.
    ``nullable`` is the optional text column, stored as NULL when a change
    writes it empty; rows no change touches keep their stored text.
    """
    c = with_edited_id(dedupe_posts(changes))
    known = _known(current, "_cur")
    checked = c.join(known, c["_id"] == known["_cur"], "left")
    name, name_limit = text_cols[0]
    rules = [
        ("unknown_id", F.col("_insert") | F.col("_cur_ok").isNotNull()),
        (f"empty:{name}", non_empty(name)),
        (f"length:{name}", within(name, name_limit)),
    ]
    for col, limit in text_cols[1:]:
        if limit is not None:
            rules.append((f"length:{col}", F.col(col).isNull() | within(col, limit)))
    checked = checked.withColumn("reasons", rule_list(rules))
    valid = checked.filter(F.size("reasons") == 0).withColumn(nullable, F.nullif(F.col(nullable), F.lit("")))
    cols = [col for col, _ in text_cols]
    updates = last_by_seq(valid.filter(~F.col("_insert")).withColumn("id", F.col("_id")), "id", cols)
    inserts = assign_ids(valid.filter("_insert"), current).withColumn("id", F.col("new_id"))
    table = merge(current, updates).unionByName(inserts.select(*current.columns))
    return table, _refused(checked)


def upsert_categories(tables: ShopTables, changes: DataFrame) -> Applied:
    """Category edits ``(seq, id, name, description)`` and additions (no id).

    A name must be non-empty and at most 200 characters; an empty description
    is stored as NULL.
    """
    table, rejected = _upsert_named(
        tables.categories, changes, [("name", 200), ("description", None)], "description"
    )
    return Applied(tables.replace(categories=table), rejected)


def upsert_characteristics(tables: ShopTables, changes: DataFrame) -> Applied:
    """Attribute-name edits ``(seq, id, name, measurement_unit)`` and additions.

    Name non-empty, at most 128 characters; unit at most 32, stored as NULL when empty.
    """
    table, rejected = _upsert_named(
        tables.characteristics, changes, [("name", 128), ("measurement_unit", 32)], "measurement_unit"
    )
    return Applied(tables.replace(characteristics=table), rejected)


def upsert_product_attributes(tables: ShopTables, changes: DataFrame) -> Applied:
    """Attribute values: additions ``(seq, product_id, characteristic_id, value)`` and edits by id.

    An addition needs an existing product and characteristic; an edit needs an
    existing row and changes only the value. Values must be non-empty.
    Repeats of a characteristic on one product are allowed.
    """
    current = tables.product_characteristics
    c = with_edited_id(dedupe_posts(changes))
    rows = _known(current, "_row")
    prods = _known(tables.products, "_prod")
    chars = _known(tables.characteristics, "_char")
    checked = (
        c.join(rows, c["_id"] == rows["_row"], "left")
        .join(prods, c["product_id"] == prods["_prod"], "left")
        .join(chars, c["characteristic_id"] == chars["_char"], "left")
    )
    reasons = rule_list([
        ("unknown_id", F.col("_insert") | F.col("_row_ok").isNotNull()),
        ("unknown_product", ~F.col("_insert") | F.col("_prod_ok").isNotNull()),
        ("unknown_characteristic", ~F.col("_insert") | F.col("_char_ok").isNotNull()),
        ("empty:value", non_empty("value")),
    ])
    checked = checked.withColumn("reasons", reasons)
    valid = checked.filter(F.size("reasons") == 0)
    edits = last_by_seq(valid.filter(~F.col("_insert")).withColumn("id", F.col("_id")), "id", ["value"])
    edited = current.join(edits.withColumnRenamed("value", "_new"), "id", "left").select(
        "id", "product_id", "characteristic_id",
        F.when(F.col("_new").isNotNull(), F.col("_new")).otherwise(F.col("value")).alias("value"),
    )
    inserts = assign_ids(valid.filter("_insert"), current).select(
        F.col("new_id").alias("id"), F.col("product_id").cast("bigint"),
        F.col("characteristic_id").cast("bigint"), "value",
    )
    return Applied(tables.replace(product_characteristics=edited.unionByName(inserts)), _refused(checked))


# --- customers and orders ---------------------------------------------------------------------

@dataclass(frozen=True)
class CustomerUpsert(Applied):
    """Customer upsert result; ``post_targets`` maps each accepted post ``seq`` to its customer id."""

    post_targets: DataFrame = None


def upsert_customers(tables: ShopTables, changes: DataFrame) -> CustomerUpsert:
    """Sign-ups and edits ``(seq, id, first_name, last_name, email)``.

    Every email, lower-cased, has one holder during a batch: its owner at the
    start or, for a free one, whoever asks for it first by ``seq`` in a valid
    change. A post without id overwrites names and email of the holder,
    keeping the id; where the first to ask is such a post, it creates the
    customer. An edit by id is refused when the id is unknown or another
    customer holds the new email. The last valid change per customer wins, so
    lower-cased emails stay unique.

    Stated limit: an email given up within the batch isn't free before the next.
    """
    current = tables.customers
    known = _known(current, "_cur")
    c = with_edited_id(dedupe_posts(changes)).withColumn("_key", F.lower("email"))
    c = c.join(known, c["_id"] == known["_cur"], "left")
    rules = [*customer_rules(), ("unknown_id", F.col("_insert") | F.col("_cur_ok").isNotNull())]
    # The feed is small next to the table; saving the validated posts once
    # keeps every later branch from re-reading and re-validating them.
    c = checkpointed(c.withColumn("reasons", rule_list(rules)))

    owners = current.select(F.lower("email").alias("_key"), F.col("id").alias("_holder")).distinct()
    firsts = (
        c.filter(F.size("reasons") == 0).join(owners, "_key", "left_anti")
        .groupBy("_key").agg(F.min("seq").alias("seq"), F.min_by(F.struct("_insert", "_id"), "seq").alias("_first"))
    )
    created = assign_ids(firsts.filter("_first._insert"), current).select("_key", F.col("new_id").alias("_holder"))
    editors = firsts.filter("not _first._insert").select("_key", F.col("_first._id").alias("_holder"))
    asked = c.select("_key").distinct()
    holders = checkpointed(owners.join(asked, "_key", "left_semi").unionByName(created).unionByName(editors))

    posts = c.filter("_insert").join(holders, "_key", "left").withColumn("_target", F.col("_holder"))
    held = holders.groupBy("_key").agg(F.min("_holder").alias("_low"), F.max("_holder").alias("_high"))
    taken = F.coalesce((F.col("_low") != F.col("_id")) | (F.col("_high") != F.col("_id")), F.lit(False))
    edits = c.filter("not _insert").join(held, "_key", "left").withColumn("_target", F.col("_id")).withColumn(
        "reasons", F.concat("reasons", rule_list([("email_taken", ~taken)]))
    )
    cols = ["first_name", "last_name", "email"]
    decided = checkpointed(posts.select("seq", "_target", "reasons", *cols).unionByName(
        edits.select("seq", "_target", "reasons", *cols)))
    accepted = decided.filter(F.size("reasons") == 0)
    updates = last_by_seq(accepted.withColumnRenamed("_target", "id"), "id", cols)
    targets = accepted.select("seq", F.col("_target").alias("customer_id"))
    return CustomerUpsert(tables.replace(customers=merge(current, updates)), _refused(decided), targets)


def customer_rules() -> list[tuple[str, Column]]:
    return [
        ("empty:first_name", non_empty("first_name")),
        ("empty:last_name", non_empty("last_name")),
        ("empty:email", non_empty("email")),
        ("length:first_name", within("first_name", 128)),
        ("length:last_name", within("last_name", 128)),
        ("length:email", within("email", 255)),
    ]


def split_order_forms(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Order forms with a complete buyer and an address, once per ``seq``, and the refused ones with reasons."""
    rules = [*customer_rules(), ("empty:address", non_empty("address"))]
    checked = checkpointed(dedupe_posts(requests).withColumn("reasons", rule_list(rules)))
    return checked.filter(F.size("reasons") == 0).drop("reasons"), _refused(checked)


def create_orders(tables: ShopTables, requests: DataFrame) -> tuple[ShopTables, DataFrame]:
    """Empty 'created' orders from ``(seq, ts, email, first_name, last_name, address)``.

    Incomplete forms change nothing; :func:`split_order_forms` lists them. The
    buyer is upserted by email first (as a post without id); each request then
    adds one order with a fresh id at ``created_at = ts``. Returns the new
    tables and one row per accepted request with the order's columns.
    """
    requests, _ = split_order_forms(requests)
    buyers = requests.select("seq", F.lit(None).cast("bigint").alias("id"), "first_name", "last_name", "email")
    upsert = upsert_customers(tables, buyers)
    customers = checkpointed(upsert.tables.customers)
    orders = checkpointed(assign_ids(requests.join(upsert.post_targets, "seq"), tables.shop_orders))
    new_orders = orders.select(
        F.col("new_id").alias("id"), "customer_id", F.col("ts").alias("created_at"), "address",
        F.lit("created").alias("status"), F.lit(None).cast("string").alias("paypal_id"),
    )
    result = orders.join(
        customers.select(F.col("id").alias("customer_id"), F.lower("email").alias("customer_email")),
        "customer_id", "left",
    ).select(
        "seq", F.col("new_id").alias("order_id"), "customer_id", "customer_email",
        F.col("ts").alias("created_at"), "address",
        F.lit("created").alias("status"), F.lit(None).cast("string").alias("paypal_id"),
    )
    return tables.replace(customers=customers, shop_orders=tables.shop_orders.unionByName(new_orders)), result


def _edit_orders(tables: ShopTables, changes: DataFrame, rules: list[tuple[str, Column]],
                 values: dict[str, Column]) -> Applied:
    """Apply the last change per order by ``seq`` that passes ``rules``: it sets ``values``, other columns stay."""
    orders = tables.shop_orders
    known = changes.join(_known(orders, "_cur").distinct(), changes["id"] == F.col("_cur"), "left")
    checked = known.withColumn("reasons", rule_list([("unknown_id", F.col("_cur_ok").isNotNull()), *rules]))
    valid = checked.filter(F.size("reasons") == 0).select("seq", "id", F.struct(*[
        value.cast(orders.schema[name].dataType).alias(name) for name, value in values.items()]).alias("_new"))
    updated = orders.join(last_by_seq(valid, "id", ["_new"]), "id", "left").select(*[
        F.when(F.col("_new").isNotNull(), F.col(f"_new.{name}")).otherwise(F.col(name)).alias(name)
        if name in values else name for name in orders.columns])
    return Applied(tables.replace(shop_orders=updated), _refused(checked))


def update_orders(tables: ShopTables, changes: DataFrame) -> Applied:
    """Address edits ``(seq, id, address)`` of existing orders.

    The address must be non-empty. The last valid edit per order wins; no other column changes.
    """
    return _edit_orders(tables, dedupe_posts(changes), [("empty:address", non_empty("address"))],
                        {"address": F.col("address")})


def overwrite_orders(tables: ShopTables, records: DataFrame) -> Applied:
    """Save whole order records ``(seq, id, address, customer_id, status, paypal_id)`` over stored ones.

    The order must exist, the status be a known one (NULL means 'created') and
    the customer be known, 0 or NULL. The last valid record per order wins; a
    customer 0 and an empty payment id are stored as NULL. ``created_at``
    never changes.
    """
    buyers = _known(tables.customers, "_buyer").distinct()
    status = F.coalesce("status", F.lit("created"))
    records = dedupe_posts(records).join(buyers, F.col("customer_id") == F.col("_buyer"), "left")
    no_customer = F.col("customer_id").isNull() | (F.col("customer_id") == 0)
    rules = [("status", status.isin(*ORDER_STATUSES)), ("unknown_customer", no_customer | F.col("_buyer_ok").isNotNull())]
    return _edit_orders(tables, records, rules, {
        "address": F.col("address"), "customer_id": F.nullif("customer_id", F.lit(0)), "status": status,
        "paypal_id": F.nullif("paypal_id", F.lit(""))})


def upsert_order_items(tables: ShopTables, changes: DataFrame) -> Applied:
    """Order-line edits ``(seq, id, quantity)`` and inserts (no id, with order, product and price).

    Edits change only the quantity of an existing line; inserts add a line
    with a fresh key. Stock is left alone.
    """
    items = tables.order_items
    c = with_edited_id(dedupe_posts(changes))
    checked = c.join(_known(items, "_cur"), c["_id"] == F.col("_cur"), "left").withColumn(
        "reasons",
        rule_list([
            ("unknown_id", F.col("_insert") | F.col("_cur_ok").isNotNull()),
            ("quantity", F.col("quantity").isNotNull()),
            ("order_id", ~F.col("_insert") | F.col("order_id").isNotNull()),
            ("product_id", ~F.col("_insert") | F.col("product_id").isNotNull()),
            ("price_per_item", ~F.col("_insert") | F.col("price_per_item").isNotNull()),
        ]),
    )
    valid = checked.filter(F.size("reasons") == 0)
    edits = last_by_seq(valid.filter(~F.col("_insert")).withColumn("id", F.col("_id")), "id", ["quantity"])
    edited = items.join(edits.withColumnRenamed("quantity", "_q"), "id", "left").select(
        "id", "order_id", "product_id", "price_per_item", F.coalesce("_q", "quantity").cast("int").alias("quantity")
    )
    inserts = assign_ids(valid.filter("_insert"), items).select(
        F.col("new_id").alias("id"), F.col("order_id").cast("bigint"), F.col("product_id").cast("bigint"),
        F.col("price_per_item").cast(T.DecimalType(12, 2)), F.col("quantity").cast("int"),
    )
    return Applied(tables.replace(order_items=edited.unionByName(inserts)), _refused(checked))


def new_products(posts: DataFrame) -> DataFrame:
    """Distinct posts that ask for a new product (id NULL, '' or '0')."""
    return dedupe_posts(posts).filter(is_insert("id"))
