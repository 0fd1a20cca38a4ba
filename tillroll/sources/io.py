"""Typed reads and versioned writes of the shop tables.

Reads declare their schema and check it against the Parquet footers, so a
missing column or a changed type fails the job instead of turning into NULLs.
Writes never touch an existing location: tables go to a fresh staging folder
that is renamed into place once every table is complete.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.schema import FEEDS, TABLES
from tillroll.tables import ShopTables


class SchemaMismatch(ValueError):
    """A stored table does not have the declared columns and types."""


def table_path(source: str, name: str) -> str:
    return f"{source.rstrip('/')}/{name}.parquet"


def _check_schema(stored: T.StructType, declared: T.StructType, path: str) -> None:
    have = {f.name: f.dataType for f in stored.fields}
    for field in declared.fields:
        if field.name not in have:
            raise SchemaMismatch(f"{path}: missing column {field.name}")
        if have[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{path}: column {field.name} is {have[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )


# Paths whose stored schema was checked, keyed with the file's modification
# time and length so that a rewritten table is checked again.
_CHECKED: set[tuple[str, int, int, str]] = set()


def _file_stamp(spark: SparkSession, path: str) -> tuple[int, int]:
    fs, jpath = _jvm_path(spark, path)
    status = fs.getFileStatus(jpath)
    return int(status.getModificationTime()), int(status.getLen())


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read one Parquet table with a declared schema, failing on drift.

    The footer check reads metadata only and runs once per version of the
    file; the data read then uses the declared schema so column pruning and
    filter pushdown still reach the scan.
    """
    key = (path, *_file_stamp(spark, path), schema.json())
    if key not in _CHECKED:
        _check_schema(spark.read.parquet(path).schema, schema, path)
        _CHECKED.add(key)
    return spark.read.schema(schema).parquet(path)


def read_tables(spark: SparkSession, source: str) -> ShopTables:
    """The nine shop tables exactly as stored, each read when first used."""
    def reader(name: str, schema: T.StructType):
        return lambda: read_table(spark, table_path(source, name), schema)

    return ShopTables(**{name: reader(name, schema) for name, schema in TABLES.items()})


def read_feed(spark: SparkSession, source: str, name: str) -> DataFrame:
    """One of the raw feeds (cart_events, product_changes, payment_captures, checkouts)."""
    return read_table(spark, table_path(source, name), FEEDS[name])


def normalize_orders(orders: DataFrame) -> DataFrame:
    """Orders exported before the status column existed have NULL status: 'created'."""
    return orders.withColumn("status", F.coalesce(F.col("status"), F.lit("created")))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in declared order and types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def load_tables(spark: SparkSession, source: str) -> ShopTables:
    """Typed scan of the nine tables with old orders normalized to 'created'."""
    tables = read_tables(spark, source)
    return tables.replace(shop_orders=lambda: normalize_orders(tables.shop_orders))


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _jvm_path(spark, path)
    return bool(fs.exists(jpath))


def rename_path(spark: SparkSession, src: str, dst: str) -> None:
    fs, jsrc = _jvm_path(spark, src)
    _, jdst = _jvm_path(spark, dst)
    if fs.exists(jdst):
        raise FileExistsError(dst)
    if not fs.rename(jsrc, jdst):
        raise OSError(f"could not rename {src} to {dst}")


#: Columns that written tables are ordered by, so that scans can skip what lies outside a range of them.
LAYOUT = {"shop_orders": "id", "order_items": "order_id"}


def write_tables(
    tables: ShopTables | dict[str, DataFrame], target: str, names: list[str] | None = None
) -> DataFrame:
    """Persist tables under a new ``target`` folder in one switch-over.

    Each table is written to ``<target>.staging-<id>/<name>.parquet``; the
    staging folder is renamed to ``target`` only after every write succeeded,
    so readers see either no table set or the complete one. ``target`` must not
    exist. Orders and their lines are laid out by order id (:data:`LAYOUT`). Returns ``(table_name, row_count)`` counted from the written files.
    """
    frames = tables.as_dict() if isinstance(tables, ShopTables) else dict(tables)
    if names is not None:
        frames = {n: frames[n] for n in names}
    if not frames:
        raise ValueError("no tables to write")
    spark = next(iter(frames.values())).sparkSession
    target = target.rstrip("/")
    if path_exists(spark, target):
        raise FileExistsError(f"{target} already exists; write_tables never overwrites")
    staging = f"{target}.staging-{uuid.uuid4().hex}"
    for name, frame in frames.items():
        if name in TABLES:
            frame = conform(frame, TABLES[name])
        if name in LAYOUT:
            frame = frame.repartitionByRange(LAYOUT[name]).sortWithinPartitions(LAYOUT[name])
        frame.write.mode("errorifexists").parquet(table_path(staging, name))
    rename_path(spark, staging, target)
    counts = None
    for name, frame in frames.items():
        schema = TABLES[name] if name in TABLES else frame.schema
        written = spark.read.schema(schema).parquet(table_path(target, name))
        row = written.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.col("row_count")
        )
        counts = row if counts is None else counts.unionByName(row)
    return counts


def read_written(spark: SparkSession, target: str, name: str, schema: T.StructType) -> DataFrame:
    """Read back one table that :func:`write_tables` wrote."""
    return spark.read.schema(schema).parquet(table_path(target, name))


# --- DuckDB statements of the same results ---------------------------------------------

LOAD_TABLES_SQL = """
SELECT id, customer_id, created_at, address, coalesce(status, 'created') AS status, paypal_id FROM shop_orders
"""

WRITE_TABLES_SQL = """
SELECT 'categories' AS table_name, count(*) AS row_count FROM categories
UNION ALL SELECT 'characteristics', count(*) FROM characteristics
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'product_characteristics', count(*) FROM product_characteristics
UNION ALL SELECT 'customers', count(*) FROM customers
UNION ALL SELECT 'shop_orders', count(*) FROM shop_orders
UNION ALL SELECT 'order_items', count(*) FROM order_items
UNION ALL SELECT 'carts', count(*) FROM carts
UNION ALL SELECT 'cart_products', count(*) FROM cart_products
"""


def read_tables_jdbc(spark: SparkSession, url: str, properties: dict[str, str],
                     id_bounds: dict[str, tuple[int, int]], partitions: int = 64) -> ShopTables:
    """The nine tables read over JDBC from the shop's relational store.

    Tables with a numeric key are read in ``partitions`` parallel ranges of
    ``id`` between the given bounds (taken from the store's statistics, so no
    query runs on the driver); ``carts`` has a text key and is read by one
    connection unless bounds are given for it. Column types are then cast to
    the declared schemas.
    """
    def reader(name: str, schema: T.StructType):
        def read() -> DataFrame:
            options = dict(properties)
            if name in id_bounds:
                low, high = id_bounds[name]
                df = spark.read.jdbc(url, name, column="id", lowerBound=low, upperBound=high,
                                     numPartitions=partitions, properties=options)
            else:
                df = spark.read.jdbc(url, name, properties=options)
            return conform(df, schema)
        return read

    return ShopTables(**{name: reader(name, schema) for name, schema in TABLES.items()})
