"""Row-at-a-time models of the shop's rules, for comparison with the Spark jobs.

They read the same Parquet files with pyarrow and apply the rules one row
at a time in arrival order, the way the shop's request handlers do.
"""

from __future__ import annotations

import math
import re
import uuid
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq

FLOAT_RE = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?")
SPECIAL_RE = re.compile(r"[+-]?(nan|inf|infinity)", re.IGNORECASE)
HEX_RE = re.compile(r"[+-]?0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+")
INT_RE = re.compile(r"[+-]?[0-9]+")


def table(source: str, name: str) -> list[dict]:
    return pq.read_table(f"{source}/{name}.parquet").to_pylist()


def distinct_posts(rows: list[dict]) -> list[dict]:
    seen, out = set(), []
    for row in sorted(rows, key=lambda r: r["seq"]):
        if row["seq"] not in seen:
            seen.add(row["seq"])
            out.append(row)
    return out


def parse_float(text):
    if text is None:
        return None
    if SPECIAL_RE.fullmatch(text):
        return float(text)
    if FLOAT_RE.fullmatch(text):
        value = float(text)
        return value if math.isfinite(value) else None
    if HEX_RE.fullmatch(text):
        value = float.fromhex(text)
        return value if math.isfinite(value) else None
    return None


def parse_int(text, bits=64):
    if text is None or not INT_RE.fullmatch(text):
        return None
    value = int(text)
    limit = 2 ** (bits - 1)
    return value if -limit <= value < limit else None


def canonical_uuid(text):
    """Lower-case hyphenated form of the UUID texts that the shop accepts, else None."""
    hyphenated = r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"
    if re.fullmatch(rf"{hyphenated}|\{{{hyphenated}\}}|urn:uuid:{hyphenated}|[0-9a-f]{{32}}", (text or "").lower()):
        return str(uuid.UUID(text))
    return None


def parse_money(text):
    if text is None or not FLOAT_RE.fullmatch(text):
        return None
    try:
        value = Decimal(text).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return value if abs(value) < Decimal(10) ** 10 else None


def validate_records(posts: list[dict]) -> dict[int, tuple]:
    out = {}
    for p in distinct_posts(posts):
        typed = {
            "model": p["model"] if p["model"] not in (None, "") else None,
            "manufacturer": p["manufacturer"] if p["manufacturer"] not in (None, "") else None,
            "price": parse_float(p["price"]),
            "quantity": parse_int(p["quantity"]),
            "warranty_days": parse_int(p["warranty_days"]),
            "image_url": p["image_url"],
            "category_id": parse_int(p["category_id"]),
        }
        bad = sorted(k for k, v in typed.items() if v is None)
        out[p["seq"]] = (not bad, bad, typed)
    return out


def upsert_products(products: list[dict], categories: list[dict], posts: list[dict]):
    """Returns (updated rows by id, inserted rows in seq order, rejected seqs)."""
    current = {p["id"]: dict(p) for p in products}
    category_ids = {c["id"] for c in categories}
    inserted, rejected = [], []
    for p in distinct_posts(posts):
        raw_id = p["id"]
        insert = raw_id is None or raw_id in ("", "0")
        pid = None if insert else parse_int(raw_id)
        cat = parse_int(p["category_id"])
        row = {
            "category_id": None if cat == 0 else cat,
            "model": p["model"],
            "manufacturer": p["manufacturer"],
            "price": parse_money(p["price"]),
            "quantity": parse_int(p["quantity"], 32),
            "image_url": None if p["image_url"] == "" else p["image_url"],
            "warranty_days": parse_int(p["warranty_days"], 32),
        }
        ok = (
            (insert or pid in current)
            and p["model"] not in (None, "") and len(p["model"]) <= 128
            and p["manufacturer"] not in (None, "") and len(p["manufacturer"]) <= 128
            and row["price"] is not None and row["quantity"] is not None and row["warranty_days"] is not None
            and p["image_url"] is not None
            and cat is not None and (cat == 0 or cat in category_ids)
        )
        if not ok:
            rejected.append(p["seq"])
        elif insert:
            inserted.append((p["seq"], row))
        else:
            current[pid] = {"id": pid, **row}
    return current, inserted, rejected


def all_or_nothing(stock: dict[int, int], requests: list[tuple[int, int, int]]) -> dict[int, bool]:
    """requests: (seq, product_id, quantity); returns seq -> accepted."""
    remaining = dict(stock)
    accepted = {}
    for seq, product, quantity in sorted(requests):
        ok = product in remaining and quantity <= remaining[product]
        if ok:
            remaining[product] -= quantity
        accepted[seq] = ok
    return accepted
