"""Spelling variants: words one letter apart, gathered under the form that people write most.

Per position and letter, a bitset over the vocabulary says which words have
that letter there. A word is compared with all others at once: going through
its letters, one bitset keeps the words without an error so far, two more those
with one letter replaced or one put in, which are looked up one position on.

Two words one letter apart share their first half or their second. So words
meet only where a half is the same, and the vocabulary may grow without end.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.plans.storage import checkpointed

#: Words compared at a time, and the most words with one half in common that stay together.
SHARD_WORDS, BLOCK_WORDS = 2_000, 8_000
#: Different words that a task counts before it hands the counts on.
COUNTED_WORDS = 500_000


def lower_ascii(text: str | None) -> str:
    return (text or "").encode("utf-8", "replace").lower().decode()


def word_counts(docs: DataFrame, shortest: int) -> DataFrame:
    """``word`` and ``n``, its occurrences, of all words of ``text`` with at least ``shortest`` letters (A-Z in lower case)."""
    runs = re.compile(f"[a-zÀ-ÿ]{{{shortest},}}")

    def counted(batches):
        counts = Counter()
        for batch in chain(batches, [None]):
            for text in batch["text"] if batch else ():
                counts.update(m[0] for m in runs.finditer(lower_ascii(text.as_py())))
            if batch is None or len(counts) > COUNTED_WORDS:
                yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                                 names=["word", "n"])
                counts.clear()

    return docs.select("text").mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def near_words(words: list[str]):
    """Positions of all pairs of ``words`` that differ by one replaced letter, or by one letter more in the second."""
    letters, lengths = defaultdict(int), defaultdict(int)
    for i, word in enumerate(words):
        lengths[len(word)] |= 1 << i
        for place in enumerate(word):
            letters[place] |= 1 << i
    for i, word in enumerate(words):
        right = lengths.get(len(word), 0) | lengths.get(len(word) + 1, 0)
        replaced = added = 0
        for at, letter in enumerate(word):
            here = letters[at, letter]
            added = (added | right) & letters.get((at + 1, letter), 0)
            still = right & here
            replaced = replaced & here | right ^ still
            right = still
        found = replaced & lengths[len(word)] >> i << i | (added | right) & lengths.get(len(word) + 1, 0)
        while found:
            yield i, found.bit_length() - 1
            found ^= 1 << found.bit_length() - 1


def near_pairs(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all words (``word``, ``n``; each once) one letter apart, in both directions.

    A half that very many words share is cut into blocks, and every two blocks
    meet in a place of their own, so no task holds more than two blocks.
    """
    length = F.length("word")
    halves = F.array(*(
        F.struct(shorter.alias("length"), F.lit(first).alias("first"), half.alias("half"))
        for shorter in (length, length - 1)
        for first, half in ((True, F.substring("word", F.lit(1), F.ceil(shorter / 2).cast("int"))),
                            (False, F.right("word", F.floor(shorter / 2).cast("int"))))))
    sent = words.select("word", "n", F.explode(halves).alias("key"))
    crowded = sent.groupBy("key").agg(F.ceil(F.count("*") / BLOCK_WORDS).cast("int").alias("blocks")).where("blocks > 1")
    own, other = F.pmod(F.xxhash64("word"), F.col("blocks")), F.col("other")
    sent = (sent.join(crowded, "key", "left").fillna(1, ["blocks"])
            .select("word", "n", "key", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")))
    shards = max(1, 4 * words.count() // SHARD_WORDS)
    place = F.pmod(F.xxhash64("key", F.least("own", other), F.greatest("own", other)), F.lit(shards))

    def compared(table: pa.Table) -> pa.Table:
        n = dict(zip(table["word"].to_pylist(), table["n"].to_pylist()))
        names = list(n)
        pairs = [(names[a], names[b]) for a, b in near_words(names)]
        pairs += [(b, a) for a, b in pairs]
        return pa.table({"word": pa.array([a for a, _ in pairs], pa.string()), "near": pa.array([b for _, b in pairs], pa.string()),
                         "near_n": pa.array([n[b] for _, b in pairs], pa.int64())})

    return (sent.select("word", "n", place.alias("place")).groupBy("place")
            .applyInArrow(compared, "word string, near string, near_n long").distinct())


def last_forms(links: DataFrame) -> DataFrame:
    """``word`` and ``root``: where the links ``word``, ``form`` lead to in the end. They must not run in circles.

    Each turn doubles the steps taken, so chains of any length end after few turns.
    """
    links = checkpointed(links.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")))
    while not links.where("moved").isEmpty():
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = checkpointed(links.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
    return links.select("word", "root")


def spelling_variants(docs: DataFrame, shortest: int = 6, least: int = 5, times: int = 5) -> DataFrame:
    """Every word of ``docs`` and the form that it is a variant of.

    Words are runs of Latin letters in ``text`` (null and empty texts have
    none) of at least ``shortest`` letters, found ``least`` times or more;
    repeated rows count each time, and other columns are ignored. Two are near
    if one inserted, deleted or replaced letter tells them apart. A word's
    ``form`` is the near word found most often (of equals the first in
    code-point order), if it is found ``times`` times as often or more, else
    null. ``root`` is where following forms ends, the word itself if it has
    none. ``n``, ``n_near`` and ``form_n`` count the word, its near words and
    the form. Without words the result is empty.
    """
    words = checkpointed(word_counts(docs, shortest).where(F.col("n") >= least))
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = near_pairs(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    counts = F.coalesce(-F.col("best.n") >= times * F.col("n"), F.lit(False))
    formed = checkpointed(words.join(near, "word", "left").select(
        "word", F.when(counts, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(counts, -F.col("best.n")).alias("form_n")))
    return formed.join(last_forms(formed.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
