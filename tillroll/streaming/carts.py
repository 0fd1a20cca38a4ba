"""Structured Streaming over the cart event feed.

Three continuous jobs read ``cart_events`` as a file stream:

* :func:`run_cart_activity` keeps each cart's last access time current,
  creating carts first seen in the stream and quarantining malformed ids.
* :func:`run_add_to_carts` keeps cart lines current: quantity 1 for each new
  product in a cart.
* :func:`run_cart_expiry` emits each cart session once it has been idle for
  the time-to-live, on event time.

A micro-batch writes only what it changes, as a version of its own (see
:mod:`tillroll.streaming.versioned`); the maintained table is all versions put
together. Replays after a restart find their version committed and do nothing,
and because versions combine in any order (``max`` of times, new lines, merged
sessions), any split of the stream into batches gives the same final table.
"""

from __future__ import annotations

import contextlib
import datetime as dt
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.clock import Clock, ts_lit, to_datetime
from tillroll.functions.ids import canonical_uuid_sql, canonical_uuid
from tillroll.operators.carts import added_lines, split_cart_events, touch_carts
from tillroll.schema import CART_EVENTS, CART_PRODUCTS, CARTS
from tillroll.streaming.versioned import VersionedTable
from tillroll.tables import ShopTables

CART_TTL = dt.timedelta(days=7)
# Time pieces per sessionization pass; a busy cart is merged piece by piece first.
SESSION_PIECES = 256
# Sessions are sorted into open and closed ones in versions numbered by the last batch that counts, times this.
EMISSIONS_PER_BATCH = 1_000_000
# Every ``seq`` seen is remembered, so this state lies on disk.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

SESSIONS = T.StructType([
    T.StructField("cart_id", T.StringType()),
    T.StructField("session_start", T.TimestampNTZType()),
    T.StructField("last_seen", T.TimestampNTZType()),
    T.StructField("events", T.LongType()),
])
SORTED_SESSIONS = T.StructType([*SESSIONS.fields, T.StructField("closed", T.BooleanType())])


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts.

    The source watches folders or globs; a single Parquet file is turned into
    a glob that matches exactly that file.
    """
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def event_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``cart_events`` files as a stream with the declared schema."""
    reader = spark.readStream.schema(CART_EVENTS)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(spark, path))


@contextlib.contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Keep the state of streams started here in RocksDB; the session's own settings come back afterwards."""
    before = {name: spark.conf.get(name, None) for name in STATE_STORE}
    for name, value in STATE_STORE.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def run_stream(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, name: str) -> None:
    """Hand all that has arrived to ``handler``, batch by batch."""
    query = (
        stream.writeStream.queryName(name)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .foreachBatch(handler)
        .start()
    )
    query.awaitTermination()


def run_cart_activity(spark: SparkSession, events_path: str, carts: DataFrame, root: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep ``carts`` current from the event stream; returns the latest carts table.

    ``root`` holds the checkpoint, the carts versions and the quarantined
    malformed events. Running again with the same ``root`` resumes from the
    checkpoint.
    """
    touched = VersionedTable(spark, f"{root}/carts", CARTS)
    quarantine = VersionedTable(spark, f"{root}/quarantine", CART_EVENTS)
    touched.write(0, carts)

    def handle(batch: DataFrame, batch_id: int) -> None:
        good, bad = split_cart_events(batch)
        quarantine.write(batch_id + 1, bad)
        touched.write(batch_id + 1, touch_carts(carts.limit(0), good))

    run_stream(event_stream(spark, events_path, max_files_per_trigger), handle, f"{root}/checkpoint", "cart_activity")
    return touch_carts(touched.read_all())


def run_add_to_carts(spark: SparkSession, events_path: str, tables: ShopTables, root: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep cart lines current from add-to-cart events; returns the latest cart lines."""
    touched = VersionedTable(spark, f"{root}/carts", CARTS)
    lines = VersionedTable(spark, f"{root}/cart_products", CART_PRODUCTS)
    touched.write(0, tables.carts)
    lines.write(0, tables.cart_products)

    def handle(batch: DataFrame, batch_id: int) -> None:
        good, _ = split_cart_events(batch)
        touched.write(batch_id + 1, touch_carts(tables.carts.limit(0), good))
        if not lines.has(batch_id + 1):
            lines.write(batch_id + 1, added_lines(tables.replace(cart_products=lines.read_all()), good))

    run_stream(event_stream(spark, events_path, max_files_per_trigger), handle, f"{root}/checkpoint", "add_to_carts")
    return lines.read_all()


def _merge_intervals(intervals: DataFrame, keys: list[str], gap) -> DataFrame:
    """Merge ``(_start, _end, _n)`` intervals per ``keys`` where they lie within ``gap``."""
    ordered = Window.partitionBy(*keys).orderBy("_start", "_end")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flagged = intervals.withColumn("_prev_end", F.max("_end").over(before)).withColumn(
        "_new", (F.col("_prev_end").isNull() | (F.col("_start") > F.col("_prev_end") + gap)).cast("int")
    ).withColumn("_session", F.sum("_new").over(upto))
    return flagged.groupBy(*keys, "_session").agg(
        F.min("_start").alias("_start"), F.max("_end").alias("_end"), F.sum("_n").alias("_n")
    ).drop("_session")


def merge_sessions(open_sessions: DataFrame, events: DataFrame, ttl: dt.timedelta = CART_TTL,
                   pieces: int = SESSION_PIECES) -> DataFrame:
    """Merge new ``(cart_id, ts)`` events into open sessions.

    Sessions and events become intervals sorted by start per cart; a new
    session begins where an interval starts more than ``ttl`` after every
    earlier interval has ended (exactly ``ttl`` stays in the session).

    Intervals are first merged inside equal time pieces of the whole range,
    so a cart with a large share of all events is sorted by many tasks; the
    few local sessions per cart are then merged across pieces.
    """
    intervals = open_sessions.select(
        "cart_id", F.col("session_start").alias("_start"), F.col("last_seen").alias("_end"),
        F.col("events").alias("_n"),
    ).unionByName(
        events.select("cart_id", F.col("ts").alias("_start"), F.col("ts").alias("_end"), F.lit(1).cast("bigint").alias("_n"))
    )
    gap = F.lit(ttl)
    seconds = F.unix_micros(F.col("_start").cast("timestamp"))
    bounds = intervals.agg(F.min(seconds).alias("lo"), F.max(seconds).alias("hi")).select(
        F.struct("lo", F.greatest(F.lit(1), F.ceil((F.col("hi") - F.col("lo") + 1) / F.lit(pieces))).alias("width"))
    ).scalar()
    piece = F.floor((seconds - bounds["lo"]) / bounds["width"])
    local = _merge_intervals(intervals.withColumn("_piece", piece), ["cart_id", "_piece"], gap)
    merged = _merge_intervals(local.drop("_piece"), ["cart_id"], gap)
    return merged.select(
        "cart_id", F.col("_start").alias("session_start"), F.col("_end").alias("last_seen"), F.col("_n").alias("events")
    )


def run_cart_expiry(spark: SparkSession, events_path: str, carts: DataFrame, root: str, end: Clock | None,
                    ttl: dt.timedelta = CART_TTL, max_files_per_trigger: int | None = None) -> DataFrame:
    """Emit each cart session once it has been idle for ``ttl``; returns every session emitted so far.

    Counted events (well-formed cart ids, repeated deliveries once, however
    late) are merged into the open sessions of their carts; each ``carts`` row
    is also one event at its last access time. ``end`` says that the events
    before that time have all been delivered: sessions idle by then are
    emitted and leave the open ones. Without ``end`` a run only takes events
    in. An event that comes later still after all starts a session of its own.
    """
    arrived = VersionedTable(spark, f"{root}/arrived_sessions", SESSIONS)
    sorted_out = VersionedTable(spark, f"{root}/sessions", SORTED_SESSIONS)
    nothing = spark.createDataFrame([], SESSIONS)
    arrived.write(0, merge_sessions(nothing, carts.select(
        canonical_uuid("id").alias("cart_id"), F.col("last_access_time").alias("ts")).filter("cart_id is not null"), ttl))

    def handle(batch: DataFrame, batch_id: int) -> None:
        good, _ = split_cart_events(batch)
        arrived.write(batch_id + 1, merge_sessions(nothing, good.select("cart_id", "ts"), ttl))

    with state_on_disk(spark):
        run_stream(event_stream(spark, events_path, max_files_per_trigger).dropDuplicates(["seq"]), handle,
                   f"{root}/checkpoint", "cart_expiry")

    if end is not None:
        last, upto = sorted_out.latest_version(), arrived.latest_version()
        sessions = arrived.read_all(after=-1 if last is None else last // EMISSIONS_PER_BATCH)
        if last is not None:
            sessions = sessions.unionByName(sorted_out.read(last).where("not closed").drop("closed"))
        merged = merge_sessions(sessions, nothing.select("cart_id", F.col("last_seen").alias("ts")), ttl)
        idle = (F.col("last_seen") + F.lit(ttl)) < ts_lit(to_datetime(end))
        sorted_out.write(max(upto * EMISSIONS_PER_BATCH, -1 if last is None else last + 1), merged.withColumn("closed", idle))
    return sorted_out.read_all().where("closed").drop("closed")


# --- DuckDB statement of the final result of the expiry stream ------------------------------

STREAM_CART_EXPIRY_SQL = f"""
WITH ev AS (
  SELECT DISTINCT seq, {canonical_uuid_sql("cart_id")} AS cart_id, ts FROM cart_events),
all_events AS (
  SELECT cart_id, ts FROM ev WHERE cart_id IS NOT NULL
  UNION ALL SELECT {canonical_uuid_sql("id")}, last_access_time FROM carts),
flagged AS (
  SELECT cart_id, ts,
         CASE WHEN lag(ts) OVER w IS NULL OR ts > lag(ts) OVER w + INTERVAL 7 DAY THEN 1 ELSE 0 END AS fresh
  FROM all_events WHERE cart_id IS NOT NULL WINDOW w AS (PARTITION BY cart_id ORDER BY ts)),
numbered AS (
  SELECT *, sum(fresh) OVER (PARTITION BY cart_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session FROM flagged)
SELECT cart_id, min(ts) AS session_start, max(ts) AS last_seen, count(*) AS events
FROM numbered GROUP BY cart_id, session
HAVING max(ts) + INTERVAL 7 DAY < TIMESTAMP '{{end}}'
"""
