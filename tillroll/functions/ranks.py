"""Order statistics and running totals that stay parallel inside one hot group.

A window partitioned by a key puts the whole key in one task. When one key
can hold a large share of all rows (one busy day, one best-selling product),
these helpers split the key's rows into ordered pieces and combine small
per-piece summaries instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.plans.storage import checkpointed

# Rows that one task takes in, and the most pieces; piece summaries stay small (at most keys × pieces rows).
PIECE_ROWS, PIECES = 250_000, 256


def saved(df: DataFrame, pieces: int | None) -> tuple[DataFrame, int]:
    """``df`` computed once, and the number of pieces it takes unless that is given."""
    df = checkpointed(df)
    return df, pieces or min(PIECES, df.count() // PIECE_ROWS + 1)


def in_pieces(df: DataFrame, seq: str, pieces: int) -> DataFrame:
    """Add ``_piece``: rows in order of ``seq``, cut at quantiles over all rows into ``pieces`` of about equal count.

    No piece of any key is larger, wherever its ``seq`` lie.
    """
    cuts = df.agg(F.percentile_approx(seq, [i / pieces for i in range(1, pieces + 1)])).scalar()
    return df.withColumn("_cuts", cuts).withColumn(
        "_piece", F.size(F.filter("_cuts", lambda cut: cut < F.col(seq)))).drop("_cuts")


def running_total(df: DataFrame, key: str | list[str], seq: str, value: str | Column, out: str,
                  tiebreak: str | None = None, pieces: int | None = None) -> DataFrame:
    """``out`` = sum of ``value`` over rows of the same ``key`` up to and including this row.

    Rows are ordered by ``seq`` (then ``tiebreak``) and, if they are many, cut into ordered pieces.
    Each (key, piece) is summed on its own, a running sum over the few piece
    totals of a key gives each piece its offset, and a window inside each
    (key, piece) adds the local running sum. The result is exact however rough
    the cuts are.
    """
    keys = [key] if isinstance(key, str) else key
    v = F.col(value) if isinstance(value, str) else value
    order = [seq] if tiebreak is None else [seq, tiebreak]
    df, pieces = saved(df.withColumn("_v", v), pieces)
    if pieces == 1:
        upto = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
        return df.withColumn(out, F.sum("_v").over(upto)).drop("_v")
    rows = in_pieces(df, seq, pieces)
    totals = rows.groupBy(*keys, "_piece").agg(F.sum("_v").alias("_piece_sum"))
    before = Window.partitionBy(*keys).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_piece_sum").over(before), F.lit(0)))
    local = Window.partitionBy(*keys, "_piece").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        rows.join(offsets.select(*keys, "_piece", "_offset"), [*keys, "_piece"])
        .withColumn(out, F.col("_offset") + F.sum("_v").over(local))
        .drop("_v", "_piece", "_offset")
    )


def previous_value(df: DataFrame, key: str, seq: str, value: str, out: str, pieces: int | None = None) -> DataFrame:
    """``out`` = ``value`` of the row before this one among those of the same ``key`` by ``seq``, NULL for the first.

    Only the first row of a (key, piece) looks beyond its piece, at the last
    value of the key's piece before.
    """
    df, pieces = saved(df, pieces)
    if pieces == 1:
        return df.withColumn(out, F.lag(value).over(Window.partitionBy(key).orderBy(seq)))
    rows = in_pieces(df, seq, pieces)
    lasts = rows.groupBy(key, "_piece").agg(F.max_by(value, seq).alias("_last"))
    carried = lasts.withColumn("_carried", F.lag("_last").over(Window.partitionBy(key).orderBy("_piece"))).drop("_last")
    local = Window.partitionBy(key, "_piece").orderBy(seq)
    return (
        rows.join(carried, [key, "_piece"])
        .withColumn(out, F.when(F.row_number().over(local) == 1, F.col("_carried")).otherwise(F.lag(value).over(local)))
        .drop("_piece", "_carried")
    )


def exact_median(values: DataFrame, group: str, value: str, out: str, pieces: int | None = None) -> DataFrame:
    """Exact median of ``value`` per ``group``; an even count averages the middle two.

    Equal values are counted first, so a very common one is a single row. The
    running count over the distinct values then shows where the middle lies.
    """
    counts = checkpointed(values.groupBy(group, value).agg(F.count(value).alias("_n")))
    sizes = counts.groupBy(group).agg(F.sum("_n").alias("_all"))
    ranked = running_total(counts, group, value, "_n", "_upto", pieces=pieces).join(sizes, group)
    lower = F.min(F.when(F.col("_upto") * 2 >= F.col("_all"), F.col(value)))
    upper = F.min(F.when(F.col("_upto") * 2 > F.col("_all"), F.col(value)))
    return ranked.groupBy(group).agg(((lower + upper) / 2).alias(out))
