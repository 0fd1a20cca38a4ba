"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Two fingerprints within a distance have a common neighbour half way between
them. So each distinct fingerprint is sent to every variant within half the
distance, and those that meet at a variant are verified and linked. No other
pairs are compared, and copies count once, however many there are.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.places import PLACE, in_files, located, whole_rows
from tillroll.plans.storage import checkpointed

SEED = 42
#: Shingles hashed at a time, which bounds the memory that a very long text takes.
BLOCK = 1 << 16


def fingerprint(text: str | None, words: int) -> int:
    """The SimHash of a whole text over its shingles of ``words`` words; 0 without words."""
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(found[i:] for i in range(words)))) if len(found) >= words else iter([b" ".join(found)])
    n = max(1, len(found) - words + 1)
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    ones = np.zeros(64, np.int64)
    for at in range(0, n, BLOCK):
        part = np.fromiter(hashes, np.uint64, min(BLOCK, n - at))
        ones += np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int.from_bytes(np.packbits(ones * 2 > n, bitorder="little").tobytes(), "little", signed=True)


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, place in storage and ``fingerprint`` (a signed long) of every row of ``docs``."""

    def hashed(batches):
        for batch in batches:
            values = [fingerprint(t.as_py(), words) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["_file"], batch["_row"], pa.array(values, pa.int64())],
                                             names=["doc_id", *PLACE, "fingerprint"])

    return located(in_files(docs)).mapInArrow(hashed, "doc_id long, _file string, _row long, fingerprint long")


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fingerprint`` values within ``max_bits`` bits.

    At each variant every fingerprint is linked to one hub, not to every
    other. With an odd distance the hub is one within the smaller half, and
    pairs that both lie in the larger half meet at another variant.
    """
    half = -(-max_bits // 2)
    masks = [sum(1 << b for b in bits) for n in range(half + 1) for bits in combinations(range(64), n)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    sent = (prints.select("fingerprint", F.explode(F.array(*map(F.lit, signed))).alias("mask"))
            .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant"),
                    (F.bit_count("mask") > max_bits // 2).alias("far")))
    hub = F.first("fingerprint").over(Window.partitionBy("variant").orderBy("far", "fingerprint"))
    return (sent.select("fingerprint", hub.alias("hub")).where("fingerprint != hub")
            .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("hub"))) <= max_bits)
            .select(F.col("hub").alias("a"), F.col("fingerprint").alias("b")))


def near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 2) -> DataFrame:
    """The near-duplicate group of every row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Returns ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id`` (the
    smallest ``doc_id`` reachable over fingerprints that differ in at most
    ``max_bits`` bits), and the row's place and ``component``, a group's number. Null, empty and blank texts share fingerprint 0. Rows
    with a null ``doc_id`` are linked like others, and a group of only such
    rows has a null ``component_id``.
    """
    prints = checkpointed(fingerprints(docs, words))
    distinct = checkpointed(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    components = connected_components(near_links(distinct, max_bits))
    linked = distinct.join(components, distinct["fingerprint"] == components["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = linked.join(smallest, "component")
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id", *PLACE, "component")


def drop_near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, the one with the smallest id, and all its columns."""
    docs = in_files(docs)
    found = checkpointed(near_duplicates(docs, words, max_bits).select(F.col("doc_id").isNull().alias("no_id"), "doc_id", *PLACE, "component"))
    stay = found.groupBy("component").agg(F.min(F.struct("no_id", "doc_id", *PLACE)).alias("stay"), F.count("*").alias("rows"))
    gone = found.join(stay.where("rows > 1"), "component").where("_file != stay._file or _row != stay._row").select(*PLACE)
    return whole_rows(docs).join(gone, PLACE, "left_anti").select("row.*")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, two differing bits."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), words=3, max_bits=2).drop(*PLACE, "component")
