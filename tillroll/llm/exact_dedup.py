"""Exact deduplication of documents as a stream with state.

Documents pass a streaming aggregation keyed by the digest of their text
without white space. Its state lives in RocksDB on disk and never expires: per
digest the number of documents, the one that stays, and where its content lies
(file and row). A digest seen more than once is only a hit. Whole texts of hits
are compared before they count as equal.

Everything runs as DataFrame operations and built-in functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.places import PLACE, in_files, located, whole_rows
from tillroll.plans.storage import checkpointed, fresh_location

#: State lives on disk. Its log files grow as needed: reserved in advance, they take 4 MB per partition.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
#: Files per micro-batch of arrivals.
BATCH_FILES = 1000

ARRIVALS = "digest string, n_chars int, doc_id long, _file string, _row long"


def stripped(text: Column) -> Column:
    """A text without its ASCII white space; null counts as empty.

    Most texts have spaces and line feeds only, which a plain replacement
    removes several times faster than a pattern.
    """
    text = F.coalesce(text, F.lit(""))
    rare = F.lit(False)
    for mark in "\t\v\f\r":
        rare = rare | F.contains(text, F.lit(mark))
    plain = F.replace(F.replace(text, F.lit(" "), F.lit("")), F.lit("\n"), F.lit(""))
    return F.when(rare, F.regexp_replace(text, r"[ \t-\r]+", "")).otherwise(plain)


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _best() -> Column:
    """Of equal texts the longest original stays, then the smallest id, then one row of those that share it."""
    return F.max(F.struct("n_chars", F.bitwise_not("doc_id").alias("order"), "_file", "_row"))


def remember(arrivals: DataFrame, root: str) -> DataFrame:
    """Run a stream of arrivals through the keyed state and return the last state of every digest.

    A later call with the same ``root`` goes on from the state it left, with
    new files only.
    """
    spark = arrivals.sparkSession
    seen = arrivals.groupBy("digest").agg(F.count("*").alias("group_size"), _best().alias("best"))

    def save(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/seen/batch={number}")

    before = {name: spark.conf.get(name, None) for name in STATE_STORE}
    for name, value in STATE_STORE.items():
        spark.conf.set(name, value)
    try:
        (seen.writeStream.outputMode("update").foreachBatch(save).option("checkpointLocation", f"{root}/state")
         .trigger(availableNow=True).start().awaitTermination())
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    schema = f"{seen.schema.toDDL()}, batch int"
    updates = spark.read.schema(schema).parquet(f"{root}/seen")
    return updates.groupBy("digest").agg(F.max(F.struct("group_size", "best")).alias("last")).select("digest", "last.*")


def exact_duplicates(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Find documents whose texts are equal but for ASCII white space.

    ``docs`` has ``doc_id`` and ``text`` (null counts as empty). One row per
    input row: ``doc_id``, ``keep_id`` (of the document that stays),
    ``group_size``, ``kept``, ``text_sha256`` (of the text without white space,
    or what ``digest`` gives) and its place, ``_file`` and ``_row``. Of rows that
    share text and id exactly one is kept. Null ids lose to any other.
    """
    spark = docs.sparkSession
    docs = located(in_files(docs))
    root = fresh_location(spark, "exact-dedup")
    (docs.select(digest(stripped(F.col("text"))).alias("digest"),
                 F.coalesce(F.length("text"), F.lit(0)).alias("n_chars"), "doc_id", "_file", "_row")
     .write.parquet(f"{root}/arrivals"))
    stream = spark.readStream.schema(ARRIVALS).option("maxFilesPerTrigger", BATCH_FILES).parquet(f"{root}/arrivals")
    state = checkpointed(remember(stream, root))
    arrivals = spark.read.schema(ARRIVALS).parquet(f"{root}/arrivals")

    # The texts behind hits are saved before they are grouped, so a text with very many copies is combined where it lies.
    hits = state.where("group_size > 1").select("digest")
    texts = docs.select(digest(stripped(F.col("text"))).alias("digest"), stripped(F.col("text")).alias("content"),
                        F.coalesce(F.length("text"), F.lit(0)).alias("n_chars"), "doc_id", "_file", "_row")
    texts = checkpointed(texts.join(hits, "digest", "left_semi"))
    groups = texts.groupBy("digest", "content").agg(F.count("*").alias("group_size"), _best().alias("best"))
    split = checkpointed(groups.groupBy("digest").agg(F.count("*").alias("texts")).where("texts > 1").select("digest"))

    result = arrivals.join(state, "digest")
    if not split.isEmpty():  # different texts share a digest: they are told apart by their bytes
        apart = texts.join(split, "digest", "left_semi").join(groups, ["digest", "content"]).drop("content")
        result = arrivals.join(split, "digest", "left_anti").join(state, "digest").unionByName(apart)
    return result.select(
        "doc_id", F.bitwise_not("best.order").alias("keep_id"), "group_size",
        ((F.col("_file") == F.col("best._file")) & (F.col("_row") == F.col("best._row"))).alias("kept"),
        F.col("digest").alias("text_sha256"), "_file", "_row")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, whole and with all their columns."""
    docs = in_files(docs)
    dropped = exact_duplicates(docs).where("not kept").select(*PLACE)
    return whole_rows(docs).join(dropped, PLACE, "left_anti").select("row.*")


def exact_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact duplicates among all documents, dropped ones included."""
    return exact_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop(*PLACE)
