"""Co-purchase counts kept up to date while orders change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.baskets import by_order, product_pair_counts
from tillroll.plans.storage import checkpointed
from tillroll.streaming.carts import run_stream
from tillroll.streaming.versioned import VersionedTable
from tillroll.tables import ShopTables

CHANGES = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("removed", T.BooleanType()),
])
PAIRS = T.StructType([T.StructField(name, T.LongType()) for name in ("product_a", "product_b", "together_count")])


def remaining_lines(changes: DataFrame) -> DataFrame:
    """``order_id``, ``id`` and ``product_id`` of lines that were added and neither they nor their order removed."""
    gone = changes.where("id is null and removed").select("order_id").distinct()
    lines = changes.where("id is not null").groupBy("order_id", "id").agg(F.max("product_id").alias("product_id"), F.max("removed").alias("removed"))
    return lines.where("not removed and product_id is not null").drop("removed").join(gone, "order_id", "left_anti")


def run_pair_counts(changes: DataFrame, tables: ShopTables, root: str) -> DataFrame:
    """Apply a stream of order line ``changes`` to the pair counts and return them as they then are.

    A change adds a line (``order_id``, ``id``, ``product_id``), takes it out
    (``removed``) or takes out its whole order (``removed``, null ``id``); what
    was removed doesn't come back. Only orders in ``tables`` count. A batch
    counts the orders it changes as they were and as they are, and writes the
    difference; the counts are the sum of all differences. Lines are kept
    sorted by order, so earlier lines of recent orders are found without
    reading old ones. Running again with the same ``root`` goes on where the last run stopped.
    """
    spark = changes.sparkSession
    seen, pairs = VersionedTable(spark, f"{root}/lines", CHANGES), VersionedTable(spark, f"{root}/pairs", PAIRS)

    def counted(lines: DataFrame) -> DataFrame:
        n = lines.count()
        return product_pair_counts(tables.replace(order_items=remaining_lines(by_order(lines, n))), None, n=n)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if pairs.has(batch_id):
            return
        seen.write(batch_id, batch.sortWithinPartitions("order_id"))
        new = seen.read(batch_id)
        first, last = new.agg(F.min("order_id"), F.max("order_id")).first()
        old = seen.read_all(before=batch_id).where(F.col("order_id").between(first, last)).join(
            new.select("order_id").distinct(), "order_id", "left_semi")
        old = checkpointed(old)
        change = counted(old.unionByName(new)).unionByName(
            counted(old).withColumn("together_count", -F.col("together_count")))
        pairs.write(batch_id, change.groupBy("product_a", "product_b").agg(F.sum("together_count").alias("together_count"))
                    .where("together_count != 0"))

    run_stream(changes.select(*CHANGES.names), handle, f"{root}/checkpoint", "pair_counts")
    return pairs.read_all().groupBy("product_a", "product_b").agg(F.sum("together_count").alias("together_count")).where("together_count > 0")
