"""Streams match their batch forms for any split into batches and across a restart.

The event feed is split into several Parquet files; each stream reads one file
per micro-batch, is stopped after part of the files and resumed from its
checkpoint when the rest arrive.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from tests.conftest import assert_same, data_dir, duck
from tillroll.operators import carts
from tillroll.plans import jobs
from tillroll.schema import CART_EVENTS, CARTS
from tillroll.sources import io
from tillroll.streaming import carts as cart_streams

PARTS = 4


def _split_feed(source: str, folder) -> list:
    """Write cart_events as PARTS files in arrival (seq) order, repeats included."""
    feed = pq.read_table(f"{source}/cart_events.parquet").sort_by("seq")
    size = -(-feed.num_rows // PARTS)
    paths = []
    for i in range(PARTS):
        path = folder / f"part-{i}.parquet"
        pq.write_table(feed.slice(i * size, size), path)
        paths.append(path)
    return paths


def _stage(paths, upto: int, folder):
    """Deliver the first ``upto`` files; modification times follow arrival order,
    which is the order in which the file source picks them up."""
    folder.mkdir(exist_ok=True)
    for i, path in enumerate(paths[:upto]):
        target = folder / path.name
        if not target.exists():
            target.write_bytes(path.read_bytes())
            stamp = 1_700_000_000 + 60 * i
            os.utime(target, (stamp, stamp))
    return str(folder)


@pytest.fixture(params=["sf0.01", "odd"])
def feed(request, tmp_path):
    source = data_dir(request.param)
    return source, _split_feed(source, tmp_path), tmp_path


def test_cart_activity_survives_restart(spark, feed):
    source, paths, tmp = feed
    t = jobs.tables_of(spark, source)
    inbox, root = tmp / "inbox", str(tmp / "state")
    cart_streams.run_cart_activity(spark, _stage(paths, 2, inbox), t.carts, root, max_files_per_trigger=1)
    final = cart_streams.run_cart_activity(spark, _stage(paths, PARTS, inbox), t.carts, root, max_files_per_trigger=1)
    good, _ = carts.split_cart_events(io.read_feed(spark, source, "cart_events"))
    batch = carts.touch_carts(t.carts, good)
    assert sorted(final.collect()) == sorted(batch.collect())
    assert_same(final, duck(source), carts.TOUCH_CARTS_SQL.format())


def test_add_to_carts_stream_equals_batch(spark, feed):
    source, paths, tmp = feed
    t = jobs.tables_of(spark, source)
    inbox, root = tmp / "inbox", str(tmp / "state")
    cart_streams.run_add_to_carts(spark, _stage(paths, 1, inbox), t, root, max_files_per_trigger=1)
    streamed = cart_streams.run_add_to_carts(spark, _stage(paths, PARTS, inbox), t, root, max_files_per_trigger=1)
    batch = carts.add_to_carts(t, io.read_feed(spark, source, "cart_events")).cart_products

    def lines(df):
        return sorted((r["cart_id"], r["product_id"], r["quantity"]) for r in df.collect())

    assert lines(streamed) == lines(batch)
    old = {r["id"]: tuple(r) for r in t.cart_products.collect()}
    got = {r["id"]: tuple(r) for r in streamed.collect()}
    assert len(got) == streamed.count()
    assert all(got[i] == row for i, row in old.items())
    top = max(old)
    assert all(i > top for i in set(got) - set(old))


def test_cart_expiry_stream_equals_batch_sessions(spark, feed):
    source, paths, tmp = feed
    t = jobs.tables_of(spark, source)
    inbox, root = tmp / "inbox", str(tmp / "state")
    cart_streams.run_cart_expiry(spark, _stage(paths, 2, inbox), t.carts, root, end=None,
                                 max_files_per_trigger=1)
    closed = cart_streams.run_cart_expiry(spark, _stage(paths, PARTS, inbox), t.carts, root, end=jobs.STREAM_END,
                                          max_files_per_trigger=1)
    rows = closed.collect()
    assert len({(r["cart_id"], r["session_start"]) for r in rows}) == len(rows)
    assert_same(closed, duck(source), cart_streams.STREAM_CART_EXPIRY_SQL.format(end=jobs.STREAM_END))


def test_cart_expiry_counts_late_events_and_emits_once(spark, tmp_path):
    a, b = (f"{n}0000000-0000-4000-8000-000000000000" for n in (1, 2))

    def deliver(rows):
        spark.createDataFrame([{"seq": s, "ts": dt.datetime(2026, 12, day), "cart_id": c, "product_id": None}
                               for s, day, c in rows], CART_EVENTS).coalesce(1).write.mode("append").parquet(inbox)

    inbox, root, carts_ = str(tmp_path / "inbox"), str(tmp_path / "state"), spark.createDataFrame([], CARTS)
    deliver([(1, 20, a), (2, 21, a)])
    first = cart_streams.run_cart_expiry(spark, inbox, carts_, root, end="2026-12-29 00:00:00").collect()
    deliver([(2, 21, a), (3, 8, b)])  # a repeated delivery, and an event twelve days late
    both = cart_streams.run_cart_expiry(spark, inbox, carts_, root, end="2027-01-01 00:00:00").collect()
    assert [(r["cart_id"], r["events"]) for r in first] == [(a, 2)]
    assert sorted((r["cart_id"], r["events"]) for r in both) == [(a, 2), (b, 1)]
