"""Pack tokenized documents into as few fixed-length training sequences as possible.

Only documents longer than a sequence are cut. Pieces are dealt at random into
bounded groups that tasks pack on their own: best fit, longest first, then a
local search that exchanges documents between underfull sequences until some
empty. Sequences that are still far from full pass to a further round with
fewer groups, so groups leave no trail of half-empty sequences. Rounds end
when they no longer save any, however many groups that leaves.
"""

from __future__ import annotations

import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.words import default_vocabulary, word_encoder
from tillroll.plans.storage import checkpointed

#: Pieces that one task packs together; quality no longer changes beyond a few thousand.
GROUP_PIECES = 20_000
#: A sequence with more than this share free is packed again in the next round.
FREE_SHARE = 1 / 64

#: How many fuller sequences the local search tries for each underfull one.
SEARCH_WIDTH = 16

PIECE_COLUMNS = "doc_id long, piece int, start long, length long, ids_crc32 long"


def document_pieces(docs: DataFrame, length: int, end_id: int, vocabulary: str | None = None,
                    keep_ids: bool = False) -> DataFrame:
    """Token pieces of every whole text, each ended by ``end_id`` and cut every ``length`` tokens.

    A null or empty text is one piece with the end id alone. ``keep_ids`` adds
    the ids as little-endian unsigned 16-bit ``ids``.
    """
    path = vocabulary or default_vocabulary()

    def cut(batches):
        encode, end = word_encoder(path).encode, end_id.to_bytes(2, "little")
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encode(text.as_py()) + end
                for piece, at in enumerate(range(0, len(ids), 2 * length)):
                    part = ids[at:at + 2 * length]
                    crc = zlib.crc32(np.frombuffer(part, "<u2").astype("<u4"))
                    rows.append((doc_id, piece, at // 2, len(part) // 2, crc, part if keep_ids else None))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            if rows:
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
                yield pa.RecordBatch.from_arrays(columns[:5 + keep_ids], names=names[:5 + keep_ids])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(cut, PIECE_COLUMNS + ", ids binary" * keep_ids))


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of item numbers: longest item first, each into the fullest bin that has room.

    Bins are kept by free room, and a bit mask of the rooms in use finds the
    tightest fit at once.
    """
    bins, by_room, rooms = [], [[] for _ in range(capacity + 1)], 0
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        need = lengths[item]
        if fitting := rooms >> need:
            room = need + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            rooms ^= (not by_room[room]) << room
            bins[at].append(item)
        else:
            room, at = capacity, len(bins)
            bins.append([item])
        if left := room - need:
            by_room[left].append(at)
            rooms |= 1 << left
    return bins


def subsets(items: list[int], lengths: list[int], most: int) -> list[tuple[int, tuple[int, ...]]]:
    """Total length and items of each choice of one to ``most`` items, one item per distinct length and use."""
    kept: dict[int, list[int]] = {}
    for i in items:
        if len(same := kept.setdefault(lengths[i], [])) < most:
            same.append(i)
    few = [i for same in kept.values() for i in same]
    return [(sum(lengths[i] for i in c), c) for n in range(1, most + 1) for c in combinations(few, n)]


def exchange(source: list[int], target: list[int], free: int, lengths: list[int]) -> int:
    """Move or swap documents so that ``target`` gains as much as fits in ``free``; returns the gain."""
    ins = [(0, ()), *subsets(target, lengths, 2)]
    gain, out, back = max(((o - i, out, back) for o, out in subsets(source, lengths, 2) for i, back in ins
                           if 0 < o - i <= free and len(out) + len(back) <= 3), default=(0, (), ()))
    source[:] = [i for i in source if i not in out] + list(back)
    target[:] = [i for i in target if i not in back] + list(out)
    return gain


def empty_bins(bins: list[list[int]], lengths: list[int], capacity: int, width: int = SEARCH_WIDTH) -> list[list[int]]:
    """Local search between underfull bins that empties some of them.

    A bin gives to the ``width`` bins next above it in fill: it moves a
    document, or exchanges one for one, two for one or one for two. Every step
    takes from the emptier bin, so the sum of squared fills rises and the
    search ends: when no more bins can be saved, or no exchange is left.
    """
    fewest, gained = -(-sum(lengths) // capacity), 1
    while len(bins) > fewest and gained:
        gained = 0
        fill = {id(b): sum(lengths[i] for i in b) for b in bins}
        under = sorted((b for b in bins if fill[id(b)] < capacity), key=lambda b: fill[id(b)])
        for at, source in enumerate(under):
            for target in under[at + 1:at + 1 + width]:
                free = capacity - fill[id(target)]
                if source and free and fill[id(target)] >= fill[id(source)]:
                    gain = exchange(source, target, free, lengths)
                    gained += gain
                    fill[id(source)] -= gain
                    fill[id(target)] += gain
        bins = [b for b in bins if b]
    return bins


def _place(pieces: DataFrame, capacity: int, group: int, turn: int) -> DataFrame:
    """One round: pack each task's pieces, ``group`` at a time, and mark sequences to be packed again."""
    places = ", sequence_id long, offset long, settled boolean"

    def placed(table: pa.Table, chunk: int) -> pa.RecordBatch:
        lengths = table["length"].to_pylist()
        bins = empty_bins(best_fit(lengths, capacity), lengths, capacity)
        first = ((turn << 24 | TaskContext.get().partitionId()) << 12 | chunk) << 20
        sequence, offset, settled = (np.zeros(len(lengths), t) for t in (np.int64, np.int64, bool))
        for number, items in enumerate(bins):
            at = 0
            for i in items:
                sequence[i], offset[i] = first + number, at
                at += lengths[i]
            settled[items] = capacity - at <= FREE_SHARE * capacity
        for name, values in (("sequence_id", sequence), ("offset", offset), ("settled", settled)):
            table = table.append_column(name, pa.array(values))
        return table.combine_chunks().to_batches()[0]

    def pack(batches):
        held, rows, chunk = [], 0, 0
        for batch in batches:
            while batch.num_rows:
                taken = batch.slice(0, group - rows)
                batch = batch.slice(taken.num_rows)
                held.append(taken)
                rows += taken.num_rows
                if rows == group:
                    yield placed(pa.Table.from_batches(held), chunk)
                    held, rows, chunk = [], 0, chunk + 1
        if rows:
            yield placed(pa.Table.from_batches(held), chunk)

    kept = ", ".join(f"{name} {kind}" for name, kind in pieces.dtypes)
    return pieces.mapInArrow(pack, kept + places)


def pack_pieces(pieces: DataFrame, capacity: int, group: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and the gapless ``offset`` in it to every row by its ``length`` (1 to ``capacity``)."""
    done, waiting, left, turn = [], None, None, 0
    while True:
        groups = max(1, -(-pieces.count() // group))
        packed = checkpointed(_place(pieces.repartition(groups), capacity, group, turn))
        begins = F.col("offset") == 0  # one piece of each sequence
        if waiting is not None and packed.where(begins).count() >= left:
            done.append(waiting)
            break
        if groups == 1:
            done.append(packed)
            break
        done.append(packed.where("settled"))
        waiting, turn = packed.where("not settled"), turn + 1
        left, pieces = waiting.where(begins).count(), waiting.drop("sequence_id", "offset", "settled")
    whole = done[0]
    for rest in done[1:]:
        whole = whole.unionByName(rest)
    return whole.drop("settled")


def pack_documents(docs: DataFrame, capacity: int, end_id: int, vocabulary: str | None = None,
                   keep_ids: bool = False) -> DataFrame:
    """Place every document of ``docs`` (``doc_id``, ``text``; other columns are ignored) in a sequence.

    One row per piece: ``doc_id``, ``piece``, ``start`` (its document's tokens
    before it), ``length``, ``ids_crc32`` (of the ids as little-endian unsigned
    32-bit integers), ``sequence_id`` and ``offset``; with ``keep_ids`` also the
    ids. Repeated rows and null ids are packed like any other; no documents
    give no rows.
    """
    pieces = document_pieces(docs, capacity, end_id, vocabulary, keep_ids)
    if not keep_ids:
        return pack_pieces(checkpointed(pieces), capacity)
    pieces = checkpointed(pieces.withColumn("row", F.monotonically_increasing_id()))
    places = pack_pieces(pieces.drop("ids"), capacity)
    return places.join(pieces.select("row", "ids"), "row").drop("row")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in sequences of at most 4096 tokens, each document ended by id 1."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), 4096, end_id=1)
