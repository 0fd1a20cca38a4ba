"""Repair of a table set that no longer fits the relational store's schema.

Tables are repaired parents first, so a row whose parent was removed is an
orphan too. Every table is judged in one pass with a join per reference, and
saved once; what follows reads the saved verdicts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.integrity import row_rules
from tillroll.plans.storage import checkpointed
from tillroll.schema import FOREIGN_KEYS, REQUIRED, TABLES
from tillroll.sources.io import normalize_orders
from tillroll.tables import ShopTables


@dataclass(frozen=True)
class Repaired:
    """The tables that fit, the removed rows of each table with their ``rules``, and one row per changed or removed row."""

    tables: ShopTables
    removed: dict[str, DataFrame]
    changes: DataFrame


def _names(rules: list[Column]) -> Column:
    return F.array_sort(F.array_compact(F.array(*rules, F.lit(None).cast("string"))))


def _judged(table: str, df: DataFrame, fixed: dict[str, DataFrame]) -> DataFrame:
    """``df`` with the rules that remove a row (``_broken``) and those that only clear a reference (``_cleared``)."""
    columns = df.columns
    broken, cleared = [F.when(breach, F.lit(rule)) for rule, breach in row_rules(table)], []
    for column, parent in [(column, parent) for child, column, parent in FOREIGN_KEYS if child == table]:
        df = df.join(fixed[parent].select(F.col("id").alias(f"_{column}")), F.col(column) == F.col(f"_{column}"), "left")
        orphan = F.when(F.col(column).isNotNull() & F.col(f"_{column}").isNull(), F.lit(f"fk:{column}"))
        (broken if column in REQUIRED[table] else cleared).append(orphan)
    return df.select(*columns, _names(broken).alias("_broken"), _names(cleared).alias("_cleared"),
                     F.monotonically_increasing_id().alias("_row"))


def _one_each(rows: DataFrame, key: Column, rule: str) -> DataFrame:
    """Of sound rows with an equal ``key``, let all but the one of lowest id break ``rule``.

    The repeated keys are few as a rule. They are found by their counts and saved, so whole rows need no shuffle.
    """
    sound = F.size("_broken") == 0
    order = F.struct("id", F.xxhash64(*[c for c in rows.columns if c[0] != "_"]), "_row")
    repeated = checkpointed(rows.filter(sound).groupBy(key.alias("_key")).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("_key"))
    shared = checkpointed(rows.filter(sound).join(repeated, key == F.col("_key")).groupBy("_key").agg(F.min(order).alias("_least"))
                          .select("_key", F.col("_least._row").alias("_kept")))
    return rows.join(shared, key == F.col("_key"), "left").withColumn(
        "_broken", F.when(sound & (F.col("_kept") != F.col("_row")), F.array(F.lit(rule))).otherwise(F.col("_broken"))
    ).drop("_key", "_kept")


def repair_tables(tables: ShopTables) -> Repaired:
    """Take out or mend every row that the store would refuse.

    A row is removed if it lacks its key or a required value, is too long, has
    an unknown status, or refers to a missing row; an optional reference is
    cleared instead. Then one row of each key stays, and of the customers who
    share an email (in any case) the one of lowest id. Orders without a status
    get the status 'created', which isn't reported.

    ``changes`` has ``table_name``, ``row_id`` (the key as text), ``action``
    ('removed' or 'cleared') and the sorted names of the ``rules`` behind it,
    named as in :func:`tillroll.operators.integrity.constraint_violations`.
    """
    fixed, removed, changes = {}, {}, []
    for table in TABLES:
        df = normalize_orders(tables[table]) if table == "shop_orders" else tables[table]
        rows = _one_each(checkpointed(_judged(table, df, fixed)), F.col("id"), "pk_duplicate")
        if table == "customers":
            rows = _one_each(rows, F.lower("email"), "email_unique")
        sound = F.size("_broken") == 0
        fixed[table] = rows.filter(sound).select(*[
            F.when(~F.array_contains("_cleared", f"fk:{c}"), F.col(c)).alias(c) if (table, c) in _OPTIONAL else c
            for c in df.columns])
        removed[table] = rows.filter(~sound).select(*df.columns, F.col("_broken").alias("rules"))
        changes.append(rows.filter(~sound | (F.size("_cleared") > 0)).select(
            F.lit(table).alias("table_name"), F.col("id").cast("string").alias("row_id"),
            F.when(sound, "cleared").otherwise("removed").alias("action"),
            F.when(sound, F.col("_cleared")).otherwise(F.col("_broken")).alias("rules")))
    return Repaired(ShopTables(**fixed), removed, reduce(DataFrame.unionByName, changes))


#: References that may be NULL.
_OPTIONAL = {(child, column) for child, column, _ in FOREIGN_KEYS if column not in REQUIRED[child]}
