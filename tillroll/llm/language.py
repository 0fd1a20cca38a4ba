"""Language identification with string kernels.

Two texts are alike by the letter n-grams of one to three letters that both
have, however often (a blended spectrum of presence kernels), scaled by how
many each has. Kernel ridge regression, one language against the rest, is
solved over Nyström landmarks. The kernel is a product of presence vectors, so
the landmarks and their weights fold into one matrix, and tasks score many
segments with one matrix product.

Texts are scored whole, in segments, because presence says little once a text
is long enough to have every n-gram.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

#: Characters scored together, and segments per matrix product.
SEGMENT, BATCH = 2000, 128
#: Labelled texts per language that training takes at most, and how many of them are landmarks.
SAMPLE, LANDMARKS = 1000, 100
#: The same for all languages together, so that training fits the same memory however many there are.
ALL_SAMPLES, ALL_LANDMARKS = 10_000, 1000
#: Bits of an n-gram's number. Every letter counts as itself; only n-grams of equal number are taken for one.
BITS = 16
#: Strength of the ridge penalty.
PENALTY = 1e-2
UNDETERMINED = "und"

LETTER = re.compile(r"[^\W\d_]")
#: Code of what is no letter; letters have their code points, which take 21 bits. Three of them fill a 64-bit integer.
BLANK, POINT_BITS = 0, 21


@lru_cache(1)
def letter_codes() -> np.ndarray:
    """The code of every code point."""
    return np.array([c if chr(c).isalpha() else BLANK for c in range(0x110000)], np.uint64)


def ngrams(segments: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Segment and number of every n-gram of one to three letters; what stands between two words counts as one blank."""
    points = np.frombuffer("".join(segments).encode("utf-32-le", "surrogatepass"), "<u4")
    owner = np.repeat(np.arange(len(segments)), [len(s) for s in segments])
    codes = letter_codes()[points]
    kept = codes != BLANK
    kept[:1] = True
    kept[1:] |= (codes[:-1] != BLANK) | (owner[1:] != owner[:-1])
    codes, owner = codes[kept], owner[kept]
    owners, numbers, gram = [], [], codes
    for n in range(3):
        if n:
            gram = gram[:-1] << np.uint64(POINT_BITS) | codes[n:]
        whole = owner[:len(gram)] == owner[n:]
        owners.append(owner[:len(gram)][whole])
        # Fibonacci hashing: the golden ratio's multiples spread evenly over the highest bits.
        mixed = (gram[whole] * np.uint64(4) + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)
        numbers.append((mixed >> np.uint64(64 - BITS)).astype(np.int64))
    return np.concatenate(owners), np.concatenate(numbers)


@dataclass
class LanguageModel:
    languages: list[str]
    columns: np.ndarray  # per number of an n-gram its column; the highest one, also at the end, is for unknown n-grams
    weights: np.ndarray  # columns x languages

    def presence(self, segments: list[str]) -> np.ndarray:
        """One row per segment: 1 for every known n-gram that it has."""
        owner, number = ngrams(segments)
        found = np.zeros((len(segments), self.columns.max(initial=0) + 1), np.float32)
        found[owner, self.columns[number]] = 1
        return found[:, :-1]

    def scores(self, segments: list[str]) -> np.ndarray:
        found = self.presence(segments)
        return found @ self.weights / np.sqrt(np.maximum(found.sum(1, keepdims=True), 1))


def lowered(text: str) -> str:
    """Lower case without a change of length, so that segments stay in place."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c.lower()[0] for c in text)


def fit(texts: list[str], languages: list[str], landmarks: int = LANDMARKS) -> LanguageModel:
    """Learn from labelled segments; the first ``landmarks`` of each language are the landmarks.

    Only the landmarks are held as rows of n-grams; all other texts pass by in batches.
    """
    names, texts = sorted(set(languages)), [lowered(t) for t in texts]
    if not names:
        return LanguageModel([], np.zeros(1 << BITS, np.int32), np.zeros((0, 0), np.float32))
    landmarks = max(1, min(landmarks, ALL_LANDMARKS // len(names)))
    places: dict[str, list[int]] = {name: [] for name in names}
    for i, lang in enumerate(languages):
        places[lang].append(i)
    marks = [i for name in names for i in places[name][:landmarks]]

    seen = np.zeros(1 << BITS, bool)  # the n-grams that landmarks have get a column each
    for at in range(0, len(marks), BATCH):
        seen[ngrams([texts[i] for i in marks[at:at + BATCH]])[1]] = True
    columns = np.where(seen, np.cumsum(seen) - 1, seen.sum())
    model = LanguageModel(names, np.append(columns, seen.sum()).astype(np.int32), None)

    def rows(batch: list[str]) -> np.ndarray:
        found = model.presence(batch)
        return found / np.sqrt(np.maximum(found.sum(1, keepdims=True), 1))

    held = np.empty((len(marks), seen.sum()), np.float32)
    for at in range(0, len(marks), BATCH):
        held[at:at + BATCH] = rows([texts[i] for i in marks[at:at + BATCH]])
    kernel = np.concatenate([rows(texts[at:at + BATCH]) @ held.T for at in range(0, len(texts), BATCH)]).astype(np.float64)
    wanted = np.array([[lang == name for name in names] for lang in languages], np.float64)
    wanted /= wanted.sum(0)  # every language weighs the same, however many texts it has
    balance = wanted.sum(1, keepdims=True)
    left = kernel.T @ (kernel * balance) + PENALTY * kernel[marks] / len(marks) + 1e-9 * np.eye(len(marks))
    model.weights = held.T @ np.linalg.solve(left, kernel.T @ wanted).astype(np.float32)
    return model


def learn_languages(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Train on ``docs`` with ``text`` and a non-null ``lang``: about ``sample`` documents per language (fewer where
    languages are many, see ``ALL_SAMPLES``), chosen by hash, and of each a segment from anywhere in its text."""
    labelled = docs.where("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in docs.where("lang is not null").groupBy("lang").count().collect()}
    if not counts:
        return fit([], [])
    sample = max(1, min(sample, ALL_SAMPLES // len(counts)))
    chance = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, sample / n))])
    pick = F.xxhash64("doc_id", "text")
    start = F.pmod(F.shiftright(pick, 20), F.greatest(F.length("text") - SEGMENT + 1, F.lit(1))).cast("int")
    rows = (labelled.where(F.pmod(pick, F.lit(1_000_000)) < chance[F.col("lang")] * 1_000_000)
            .select("lang", F.substring("text", start + 1, F.lit(SEGMENT)).alias("text"), pick.alias("pick"))
            .limit(2 * sample * len(counts)).collect())
    rows = sorted((r for r in rows if LETTER.search(r["text"])), key=lambda r: (r["pick"], r["text"]))
    return fit([r["text"] for r in rows], [r["lang"] for r in rows])


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) after its other columns; columns of these names are replaced.

    A null text, one without a letter, or a model without languages gives
    ``und`` and 0. Equal scores go to the language first in the alphabet.
    """

    def predict(batches):
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            total, weight = np.zeros((batch.num_rows, len(model.languages))), np.zeros(batch.num_rows)
            held, owners = [], []

            def score():
                lengths = np.array([len(s) for s in held])
                np.add.at(total, owners, model.scores(held) * lengths[:, None])
                np.add.at(weight, owners, lengths)
                held.clear()
                owners.clear()

            for i, text in enumerate(texts):
                text = text.as_py()
                if model.languages and text and LETTER.search(text):
                    text = lowered(text)
                    for at in range(0, len(text), SEGMENT):
                        held.append(text[at:at + SEGMENT])
                        owners.append(i)
                        if len(held) == BATCH:
                            score()
            if held:
                score()
            best = total.argmax(1) if model.languages else np.zeros(batch.num_rows, int)
            names = [model.languages[b] if w else UNDETERMINED for b, w in zip(best, weight)]
            sure = [min(1.0, max(0.0, total[i, best[i]] / w)) if w else 0.0 for i, w in enumerate(weight)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(sure, pa.float64())],
                                             names=[*batch.schema.names, "lang_pred", "score"])

    docs = docs.drop("lang_pred", "score")
    schema = StructType([*docs.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return docs.mapInArrow(predict, schema)


def with_letters(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``text`` has a letter."""

    def keep(batches):
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            yield batch.filter(pa.array([bool(LETTER.search(text.as_py() or "")) for text in texts], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def held_out(doc_id: Column) -> Column:
    """Documents that training never sees, a fourth of all; those without an id are among them."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(True))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of three fourths of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    return predict_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
