"""Token ids of a corpus in searchable shards.

Each shard is one zstd-compressed Parquet file that holds the ids of
consecutive documents as a wavelet matrix: one bit-plane per bit of an id,
each with running counts of its ones. From that single file a reader gets any
token, counts an id in any range and finds its occurrences, without a separate
copy of the tokens or an inverted index.

Spark's writer commits the files, so a task that is run again after an
executor is lost leaves no half-written shard behind.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.words import default_vocabulary, word_encoder
from tillroll.plans.storage import fresh_location

#: A shard is closed by the document that brings it to this many tokens.
SHARD_TOKENS = 1 << 22
#: Bits between two running counts of a plane.
BLOCK = 512

SHARD_SCHEMA = ("part long, shard long, first_token long, n_tokens long, doc_ids array<long>, lengths array<long>, "
                "zeros array<long>, planes array<binary>, ranks array<binary>")


class WaveletMatrix:
    """Bit-planes of a token sequence, highest bit first.

    At each plane the tokens with a 0 keep their order and move before those
    with a 1, and the next plane holds the next bit in that new order.
    """

    def __init__(self, n: int, zeros: list[int], planes: list[bytes], ranks: list[bytes]):
        self.n, self.zeros, self.planes, self.rank_bytes = n, zeros, planes, ranks
        self.ranks = [np.frombuffer(r, "<u4") for r in ranks]

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        zeros, planes, ranks, row = [], [], [], ids
        for bit in reversed(range(max(1, int(ids.max(initial=0)).bit_length()))):
            ones = (row >> bit & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            padded = np.zeros(-(-len(ids) // BLOCK) * BLOCK // 8, np.uint8)
            padded[: len(packed)] = packed
            counts = np.bitwise_count(padded.view("<u8")).reshape(-1, BLOCK // 64).sum(axis=1, dtype=np.uint32)
            planes.append(packed.tobytes())
            ranks.append(np.concatenate([[0], np.cumsum(counts)]).astype("<u4").tobytes())
            low = row[~ones]
            zeros.append(len(low))
            row = np.concatenate([low, row[ones]])
        return cls(len(ids), zeros, planes, ranks)

    def tokens(self) -> np.ndarray:
        """The whole sequence, by undoing the moves from the last plane to the first."""
        row = np.zeros(self.n, np.uint32)
        for bit, (zeros, plane) in enumerate(zip(reversed(self.zeros), reversed(self.planes))):
            ones = np.unpackbits(np.frombuffer(plane, np.uint8), count=self.n, bitorder="little").astype(bool)
            before = np.empty_like(row)
            before[~ones] = row[:zeros]
            before[ones] = row[zeros:] | np.uint32(1 << bit)
            row = before
        return row

    def _rank(self, level: int, i: int) -> int:
        """Ones among the first ``i`` bits of a plane."""
        block = i // BLOCK
        rest = int.from_bytes(self.planes[level][block * BLOCK // 8: -(-i // 8)], "little")
        return int(self.ranks[level][block]) + (rest & ((1 << i % BLOCK) - 1)).bit_count()

    def _select(self, level: int, one: int, k: int) -> int:
        """Position of the ``k``-th (from 0) one or zero of a plane, by bisection over the counts."""
        low, high = 0, self.n
        while high - low > 1:
            middle = (low + high) // 2
            ones = self._rank(level, middle)
            low, high = (middle, high) if (ones if one else middle - ones) <= k else (low, middle)
        return low

    def access(self, i: int) -> int:
        """The token at position ``i``."""
        token = 0
        for level, zeros in enumerate(self.zeros):
            before = self._rank(level, i)
            one = self._rank(level, i + 1) - before
            token, i = token * 2 + one, zeros + before if one else i - before
        return token

    def _range(self, token: int, low: int, high: int) -> tuple[int, int]:
        if token >> len(self.zeros):
            return 0, 0
        for level, zeros in enumerate(self.zeros):
            a, b = self._rank(level, low), self._rank(level, high)
            one = token >> len(self.zeros) - 1 - level & 1
            low, high = (zeros + a, zeros + b) if one else (low - a, high - b)
        return low, high

    def count(self, token: int, low: int = 0, high: int | None = None) -> int:
        """How often a token occurs from position ``low`` up to, not including, ``high``."""
        first, end = self._range(token, low, self.n if high is None else high)
        return end - first

    def positions(self, token: int) -> Iterator[int]:
        """Every position of a token, in order."""
        for i in range(*self._range(token, 0, self.n)):
            for level in reversed(range(len(self.zeros))):
                one = token >> len(self.zeros) - 1 - level & 1
                i = self._select(level, one, i - self.zeros[level] if one else i)
            yield i


def write_index(docs: DataFrame, target: str, end_id: int, vocabulary: str | None = None,
                shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode every whole text, end each with ``end_id`` and write the shards to ``target``.

    Documents follow each other by ``doc_id`` (a null id first; rows that share
    an id in any order). A null or empty text is its end id alone. Columns
    other than ``doc_id`` and ``text`` are ignored; no documents give no shards.
    """
    path = vocabulary or default_vocabulary()

    def shards(batches):
        encode, end = word_encoder(path).encode, end_id.to_bytes(2, "little")
        part, shard, first = TaskContext.get().partitionId(), 0, 0
        doc_ids, texts, lengths, held = [], [], [], 0

        def closed():
            matrix = WaveletMatrix.of(np.frombuffer(b"".join(texts), "<u2"))
            row = {"part": part, "shard": shard, "first_token": first, "n_tokens": held, "doc_ids": doc_ids,
                   "lengths": lengths, "zeros": matrix.zeros, "planes": matrix.planes, "ranks": matrix.rank_bytes}
            return pa.RecordBatch.from_pylist([row], schema=SHARD_ARROW)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encode(text.as_py()) + end
                doc_ids.append(doc_id)
                texts.append(ids)
                lengths.append(len(ids) // 2)
                held += len(ids) // 2
                if held >= shard_tokens:
                    yield closed()
                    shard, first = shard + 1, first + held
                    doc_ids, texts, lengths, held = [], [], [], 0
        if held:
            yield closed()

    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(shards, SHARD_SCHEMA)
     .write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(target))


_longs, _bytes = pa.list_(pa.int64()), pa.list_(pa.binary())
SHARD_ARROW = pa.schema([("part", pa.int64()), ("shard", pa.int64()), ("first_token", pa.int64()),
                         ("n_tokens", pa.int64()), ("doc_ids", _longs), ("lengths", _longs), ("zeros", _longs),
                         ("planes", _bytes), ("ranks", _bytes)])


def shard_starts(index: DataFrame) -> DataFrame:
    """Shards with ``start``: the number of tokens in all shards before them.

    Tasks count within their own range of documents; only one total per range
    is added up in one place.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = index.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    starts = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    return index.join(starts, "part").withColumn("start", F.col("before") + F.col("first_token")).drop("before")


def read_documents(spark: SparkSession, source: str) -> DataFrame:
    """One row per indexed document, from the files alone: ``doc_id``, ``start`` (tokens of all documents
    before it), ``n_tokens`` and ``ids_crc32`` (of its ids as little-endian unsigned 32-bit integers)."""
    index = shard_starts(spark.read.schema(SHARD_SCHEMA).parquet(source))

    def documents(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch[c][i].as_py() for c in ("start", "n_tokens", "doc_ids", "lengths", "zeros", "planes", "ranks")}
                ids = WaveletMatrix(row["n_tokens"], row["zeros"], row["planes"], row["ranks"]).tokens().astype("<u4")
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["start"]), pa.array(row["lengths"], pa.int64()),
                     pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return (index.drop("part", "shard", "first_token")
            .mapInArrow(documents, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def token_positions(spark: SparkSession, source: str, token: int) -> DataFrame:
    """Every occurrence of one token id, as its ``position`` in the whole corpus, found through the bit-planes."""
    index = shard_starts(spark.read.schema(SHARD_SCHEMA).parquet(source))

    def found(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch[c][i].as_py() for c in ("start", "n_tokens", "zeros", "planes", "ranks")}
                matrix = WaveletMatrix(row["n_tokens"], row["zeros"], row["planes"], row["ranks"])
                places = [row["start"] + p for p in matrix.positions(token)]
                yield pa.RecordBatch.from_arrays([pa.array(places, pa.int64())], names=["position"])

    return index.select("start", "n_tokens", "zeros", "planes", "ranks").mapInArrow(found, "position long")


def token_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Index all documents with end id 2 in a fresh shared folder and list them from the written files."""
    target = fresh_location(spark, "token-index")
    write_index(spark.read.parquet(f"{sf_dir}/documents.parquet"), target, end_id=2)
    return read_documents(spark, target)
