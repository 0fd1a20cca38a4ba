"""Cart ids and fresh keys.

Cart ids are UUID text. The shop accepts the forms a UUID parser accepts:
32 hex digits of either case in 8-4-4-4-12 hyphenated form, also wrapped in
braces or behind a ``urn:uuid:`` prefix, or the bare 32 digits. A parsed id
stands for its lower-case hyphenated text; anything else is malformed.
Patterns end in ``\\z`` because Java's ``$`` also matches before a final
line break.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.plans.storage import checkpointed

# Rows that one task numbers.
RANGE_ROWS = 250_000
_HEX = "[0-9a-fA-F]"
# The hyphenated 8-4-4-4-12 form and the bare 32-digit form.
_HYPHENATED = f"{_HEX}{{8}}-{_HEX}{{4}}-{_HEX}{{4}}-{_HEX}{{4}}-{_HEX}{{12}}"
_BARE = f"({_HEX}{{8}})({_HEX}{{4}})({_HEX}{{4}})({_HEX}{{4}})({_HEX}{{12}})"


def canonical_uuid(col: str | Column) -> Column:
    """Lower-case hyphenated UUID text, or NULL when the id does not parse."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(
        F.when(c.rlike(f"^{_HYPHENATED}\\z"), c)
        .when(c.rlike(f"^\\{{{_HYPHENATED}\\}}\\z"), F.substring(c, 2, 36))
        .when(c.rlike(f"^(?i:urn:uuid:){_HYPHENATED}\\z"), F.substring(c, 10, 36))
        .when(c.rlike(f"^{_BARE}\\z"), F.regexp_replace(c, f"^{_BARE}\\z", "$1-$2-$3-$4-$5"))
    )


def high_water_mark(ids: DataFrame, column: str = "id") -> Column:
    """Scalar subquery: the largest existing key, 0 for an empty table."""
    return ids.agg(F.coalesce(F.max(column), F.lit(0)).cast("bigint")).scalar()


def assign_ids(rows: DataFrame, existing: DataFrame, seq: str = "seq", out: str = "new_id",
               existing_column: str = "id") -> DataFrame:
    """Give ``rows`` fresh keys above every existing key, rising with ``seq``.

    Keys follow each other without gaps, however far apart the ``seq`` are, and
    the same inputs always give the same keys.
    """
    return numbered(rows, seq, out=out).withColumn(out, high_water_mark(existing, existing_column) + 1 + F.col(out))


def numbered(rows: DataFrame, *order: str, out: str) -> DataFrame:
    """Number ``rows`` from 0 in the given order, without gaps.

    The rows are saved first, so what leads to them is computed once, then sorted
    into ranges of about equal size; each is numbered on its own, above the
    counts of the ranges before it.
    """
    rows = checkpointed(rows)
    ranges = checkpointed(rows.repartitionByRange(rows.count() // RANGE_ROWS + 1, *order).withColumn("_range", F.spark_partition_id()))
    sizes = dict(ranges.groupBy("_range").count().collect())  # one row per partition
    starts = [0, *accumulate(sizes.get(i, 0) for i in range(max(sizes, default=0)))]
    start = F.get(F.lit(starts).cast("array<bigint>"), F.col("_range"))
    inside = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return ranges.withColumn(out, start + inside - 1).drop("_range")


# DuckDB expression of canonical_uuid for a column named {col}.
CANONICAL_UUID_SQL = """lower(CASE
  WHEN regexp_full_match({col}, '[0-9a-fA-F]{{8}}-[0-9a-fA-F]{{4}}-[0-9a-fA-F]{{4}}-[0-9a-fA-F]{{4}}-[0-9a-fA-F]{{12}}') THEN {col}
  WHEN regexp_full_match({col}, '[{{][0-9a-fA-F]{{8}}-[0-9a-fA-F]{{4}}-[0-9a-fA-F]{{4}}-[0-9a-fA-F]{{4}}-[0-9a-fA-F]{{12}}[}}]')
    THEN substr({col}, 2, 36)
  WHEN regexp_full_match({col}, '(?i:urn:uuid:)[0-9a-fA-F]{{8}}-[0-9a-fA-F]{{4}}-[0-9a-fA-F]{{4}}-[0-9a-fA-F]{{4}}-[0-9a-fA-F]{{12}}')
    THEN substr({col}, 10, 36)
  WHEN regexp_full_match({col}, '[0-9a-fA-F]{{32}}')
    THEN substr({col}, 1, 8) || '-' || substr({col}, 9, 4) || '-' || substr({col}, 13, 4) || '-'
         || substr({col}, 17, 4) || '-' || substr({col}, 21, 12)
END)"""


def canonical_uuid_sql(col: str) -> str:
    """:data:`CANONICAL_UUID_SQL` for ``col``, with braces doubled for use inside a SQL template."""
    return CANONICAL_UUID_SQL.format(col=col).replace("{", "{{").replace("}", "}}")
