"""Collocations: phrases whose words occur together more often than their parts explain.

Phrases are counted by sorting pointers to where they begin, word by word:
a three-way quicksort puts equal words side by side, so the size of an equal
part is the number of occurrences of the phrase so far, and a part that is too
small is left at once. The pointers are dealt to tasks by their leading words,
so what a task counts is the count of the whole corpus.

Words and pairs are summed first, over the whole corpus. A bitmap of fixed size
then tells which pairs may be frequent: a longer phrase is looked for only where
all its pairs are. The bitmap lets some rare pairs pass and never stops a
frequent one.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.plans.storage import checkpointed

LONGEST = 4
#: Words a task takes together, characters it splits at a time, rows it hands over at a time, and places sorted together.
CHUNK_WORDS, SLICE_BYTES, BATCH_ROWS, BUCKET_ROWS = 1 << 22, 1 << 20, 1 << 16, 50_000
#: The bitmap has this power of two bits (8 MB).
BITMAP_BITS = 26
#: Where texts are split: marks end a piece (no UTF-8 text holds the byte 255), tabs are spaces, A-Z become a-z.
MARKS = b".,;:!?\n\v\f\r"
WRITTEN = bytes.maketrans(b"\tABCDEFGHIJKLMNOPQRSTUVWXYZ" + MARKS, b" abcdefghijklmnopqrstuvwxyz" + b"\xff" * len(MARKS))
END = b"\xff"
HASH_STEP = np.uint64(0x9E3779B97F4A7C15)


class Vocabulary(dict):
    """Numbers the words of a chunk as they come; 0 ends a piece."""

    def __init__(self):
        super().__init__({END: 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number

    def numbers(self, text: str) -> list[np.ndarray]:
        data, parts, start = text.encode("utf-8", "replace").translate(WRITTEN), [], 0
        while start < len(data):
            end = data.find(b" ", start + SLICE_BYTES)
            end = len(data) if end < 0 else end
            words = data[start:end].replace(END, b" \xff ").split()
            parts.append(np.fromiter(map(self.__getitem__, words), np.int32, len(words)))
            start = end
        return [*parts, np.zeros(1, np.int32)]


def chunks(batches):
    """``(lang, numbers, vocabulary)`` of the texts in ``batches``, some millions of words at a time."""
    vocabulary, texts, size = Vocabulary(), {}, 0
    for batch in chain(batches, [None]):
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]) if batch else ():
            if text.is_valid:
                parts = vocabulary.numbers(text.as_py())
                texts.setdefault(lang, []).extend(parts)
                size += sum(map(len, parts))
            if size > CHUNK_WORDS:
                yield from ((lang, np.concatenate(parts), vocabulary) for lang, parts in texts.items())
                vocabulary, texts, size = Vocabulary(), {}, 0
    yield from ((lang, np.concatenate(parts), vocabulary) for lang, parts in texts.items())


def word_hashes(vocabulary: Collection[bytes], lang: str) -> np.ndarray:
    seed = xxhash.xxh32_intdigest(lang)
    return np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in vocabulary), np.uint64, len(vocabulary))


def codes(ids: np.ndarray, starts: np.ndarray, words: int, hashes: np.ndarray) -> np.ndarray:
    """A number of 40 bits for the run of ``words`` words at each of ``starts``, the same in all tasks."""
    out = hashes[ids[starts]]
    for i in range(1, words):
        out = (out ^ out >> np.uint64(29)) * HASH_STEP + hashes[ids[starts + i]]
    return (out ^ out >> np.uint64(32)) >> np.uint64(24)


def passes(bitmap: np.ndarray, found: np.ndarray) -> np.ndarray:
    place = found & np.uint64((1 << BITMAP_BITS) - 1)
    return (bitmap[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def pair_starts(ids: np.ndarray) -> np.ndarray:
    return np.flatnonzero((ids[:-1] > 0) & (ids[1:] > 0))


def counted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(values, return_counts=True)


def rows(lang: str, vocabulary: Vocabulary, columns: list[np.ndarray], n: np.ndarray, **more: np.ndarray) -> Iterator[pa.RecordBatch]:
    """``lang``, ``phrase``, ``n`` and ``more``. ``columns`` number the words of each phrase; 0 stands for none."""
    words = pa.array([None, *list(vocabulary)[1:]], pa.binary()).cast(pa.string())
    for at in range(0, len(n), BATCH_ROWS):
        now = slice(at, at + BATCH_ROWS)
        phrases = pc.binary_join_element_wise(*(words.take(pa.array(c[now])) for c in columns), " ", null_handling="skip")
        yield pa.RecordBatch.from_pydict({"lang": pa.repeat(pa.scalar(lang, pa.string()), len(phrases)), "phrase": phrases,
                                          "n": pa.array(n[now], pa.int64())} | {k: pa.array(v[now]) for k, v in more.items()})


def words_and_pairs(docs: DataFrame) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of every word and pair, combined per chunk. The phrase ``""`` counts all words."""

    def combined(batches):
        for lang, ids, vocabulary in chunks(batches):
            words, n = counted(ids[ids > 0])
            yield pa.RecordBatch.from_pydict({"lang": [lang], "phrase": [""], "n": [int(n.sum())]})
            yield from rows(lang, vocabulary, [words], n)
            starts = pair_starts(ids)
            pairs, n = counted(ids[starts].astype(np.int64) << 32 | ids[starts + 1])
            yield from rows(lang, vocabulary, [pairs >> 32, pairs & 0xFFFFFFFF], n)

    return docs.mapInArrow(combined, "lang string, phrase string, n long")


def short_phrases(docs: DataFrame, least: int) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of frequent words and pairs, and ``""`` for all words.

    Few rows of a task share a phrase, so they are dealt out before they are summed.
    """
    return (words_and_pairs(docs).repartition("lang", "phrase").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
            .where((F.col("n") >= least) | (F.col("phrase") == "")))


def bitmap_of(pairs: DataFrame) -> np.ndarray:
    """The bitmap over the codes of ``pairs``, which have ``lang`` and ``phrase``."""

    def coded(batches):
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                phrases = batch["phrase"].filter(pc.equal(batch["lang"], lang))
                hashes = word_hashes(pc.split_pattern(phrases, " ").flatten().cast(pa.binary()).to_pylist(), lang)
                found = codes(np.arange(len(hashes)), np.arange(0, len(hashes), 2), 2, hashes)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], names=["code"])

    place = F.col("code").bitwiseAND((1 << BITMAP_BITS) - 1)
    bits = pairs.select("lang", "phrase").mapInArrow(coded, "code long").groupBy(F.shiftright(place, 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(code & 63 as int))")).alias("bits")).toArrow()
    bitmap = np.zeros(1 << BITMAP_BITS - 6, np.int64)
    bitmap[bits["at"].to_numpy()] = bits["bits"].to_numpy()
    return bitmap.view(np.uint64)


def longer_runs(docs: DataFrame, known, buckets: int) -> DataFrame:
    """Where phrases of three and four words begin whose pairs may all be frequent, combined per chunk.

    ``phrase`` has the four words from there, or three where the last pair is rare,
    and ``n`` is how often they come. Runs that share their first three words share a ``bucket``.
    """

    def begun(batches):
        for lang, ids, vocabulary in chunks(batches):
            hashes, starts, goes_on = word_hashes(vocabulary, lang), pair_starts(ids), np.zeros(len(ids) + 1, bool)
            goes_on[starts[passes(known.value, codes(ids, starts, 2, hashes))]] = True
            starts, ids = np.flatnonzero(goes_on[:-1] & goes_on[1:]), np.append(ids, 0)
            first, first_of = np.unique(ids[starts].astype(np.int64) << 32 | ids[starts + 1], return_inverse=True)
            last, last_of = np.unique(ids[starts + 2].astype(np.int64) << 32 | ids[starts + 3] * goes_on[starts + 2], return_inverse=True)
            runs, n = counted(first_of.astype(np.int64) << 32 | last_of)
            first, last = first[runs >> 32], last[runs & 0xFFFFFFFF]
            four = np.stack([first >> 32, first & 0xFFFFFFFF, last >> 32, last & 0xFFFFFFFF], axis=1)
            leading = codes(four.reshape(-1), np.arange(len(four)) * LONGEST, 3, hashes)
            yield from rows(lang, vocabulary, list(four.T), n, bucket=leading.view(np.int64) % buckets)

    return docs.mapInArrow(begun, "lang string, phrase string, n long, bucket long")


def equal_parts(letters: np.ndarray, n: np.ndarray, least: int):
    """``(row, depth, count)`` of every beginning of the rows of ``letters`` that occurs ``least`` times.

    ``letters`` has a column for each depth; 0 ends a row. ``n`` says how often
    each row occurs. Parts with fewer occurrences are never looked into.
    """
    parts = [(np.arange(letters.shape[1]), 0)]
    while parts:
        rows, depth = parts.pop()
        column = letters[depth][rows]
        pivot = sorted((column[0], column[len(column) // 2], column[-1]))[1]
        for side in (column < pivot, column > pivot):
            side = rows[side]
            if n[side].sum() >= least:
                parts.append((side, depth))
        equal = rows[column == pivot]
        count = int(n[equal].sum())
        if pivot and count >= least:
            yield int(equal[0]), depth + 1, count
            if depth + 1 < len(letters):
                parts.append((equal, depth + 1))


def long_phrases(docs: DataFrame, pairs: DataFrame, least: int) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of frequent phrases of three and four words. ``pairs``: the frequent pairs."""

    def sorted_out(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        words = pc.split_pattern(table["phrase"], " ").combine_chunks()
        codes = words.flatten().dictionary_encode()
        letters = np.zeros((LONGEST + 1, len(table)), np.int32)
        letters[0] = table["lang"].combine_chunks().dictionary_encode().indices.to_numpy() + 1
        starts, lengths = words.offsets.to_numpy()[:-1], pc.list_value_length(words).to_numpy()
        for depth in range(LONGEST):
            has = lengths > depth
            letters[depth + 1, has] = codes.indices.to_numpy()[starts[has] - words.offsets[0].as_py() + depth] + 1
        found = [(row, depth - 1, n) for row, depth, n in equal_parts(letters, table["n"].to_numpy(), least) if depth > 3]
        texts = table["phrase"].take(pa.array([row for row, *_ in found], pa.int64())).to_pylist()
        return pa.table({"lang": table["lang"].take(pa.array([row for row, *_ in found], pa.int64())),
                         "phrase": pa.array([" ".join(t.split(" ")[:depth]) for t, (_, depth, _) in zip(texts, found)], pa.string()),
                         "n": pa.array([n for *_, n in found], pa.int64())})

    buckets = (pairs.agg(F.sum("n")).first()[0] or 0) // BUCKET_ROWS + 1
    known = docs.sparkSession.sparkContext.broadcast(bitmap_of(pairs))
    return longer_runs(docs, known, buckets).groupBy("bucket").applyInArrow(sorted_out, "lang string, phrase string, n long")


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """``lang``, ``phrase``, ``n``: all phrases of one to four words that occur ``least`` times, and ``""`` for all words."""
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    short = checkpointed(short_phrases(docs, least))
    return short.unionByName(long_phrases(docs, short.where(F.col("phrase").contains(" ")), least))


def part(words: Column, first: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, first, length), " ")


def collocations(docs: DataFrame, least: int = 30, covered: int = 80, top: int = 2000) -> DataFrame:
    """The strongest collocations of each language.

    ``docs`` has ``text`` (null counts as empty) and ``lang`` (null counts as
    ``und``); other columns are ignored and repeated rows count each time. A-Z are read as a-z, phrases never cross a
    mark or a line's end. Of phrases of two to four words that occur ``least``
    times, each is cut in two where its parts explain it best, and scored by
    2,000,000 times its count over the sum of theirs. Phrases that lie in a longer one
    at least ``covered`` percent as frequent are left out. Returns the ``top`` of each language:
    ``lang``, ``rank``, ``phrase``, its count ``a``, its parts' ``l`` and ``r``, all words of the language
    ``n``, and ``score``; equal scores by count, then by the phrase's bytes. No phrases give no rows.
    """
    counts = checkpointed(phrase_counts(docs, least).withColumn("words", F.split("phrase", " ")))
    found = counts.where(F.size("words") > 1).select("lang", "phrase", "words", F.col("n").alias("a"))
    size = F.size("words")

    longer = found.where(size > 2).select("lang", "a", F.explode(F.array(
        part(F.col("words"), 1, size - 1), part(F.col("words"), 2, size - 1))).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longest"))
    kept = found.join(longer, ["lang", "phrase"], "left").where(
        F.col("longest").isNull() | (F.lit(100).cast("decimal(20)") * F.col("longest") < F.lit(covered).cast("decimal(20)") * F.col("a")))

    cuts = kept.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", part(F.col("words"), 1, F.col("k")).alias("first"), part(F.col("words"), F.col("k") + 1, size).alias("rest"))
    lefts = counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    rights = counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    scored = (cuts.join(lefts, ["lang", "first"]).join(rights, ["lang", "rest"])
              .withColumn("score", F.expr("cast(a as decimal(20)) * 2000000 div (cast(l as decimal(20)) + r)"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counts.where("phrase = ''").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language over all documents."""
    return collocations(spark.read.parquet(f"{sf_dir}/documents.parquet"), least=30, covered=80, top=2000)
