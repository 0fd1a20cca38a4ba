"""From raw documents to packed training sequences.

Each stage takes all that the one before it kept and is saved as a table
before the next one reads it, so a lost executor never repeats more than one
stage: language, exact copies, near copies, personal data, packing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.exact_dedup import drop_exact_duplicates
from tillroll.llm.language import UNDETERMINED, learn_languages, predict_language, with_letters
from tillroll.llm.packing import pack_documents
from tillroll.llm.personal_data import redact
from tillroll.llm.simhash import drop_near_duplicates
from tillroll.plans.storage import fresh_location

#: Texts that look like no learned language. Short texts of a known language score above 0.35.
LEAST_SCORE = 0.2


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those that resemble none of the corpus's languages.

    Where no document says its language, there is nothing to compare with, and all documents with letters stay.
    """
    model = learn_languages(docs.where(docs["lang"] != UNDETERMINED))
    if not model.languages:
        return with_letters(docs)
    judged = predict_language(docs, model)
    return judged.where((judged["lang_pred"] != UNDETERMINED) & (judged["score"] >= LEAST_SCORE)).select(*docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text, white space aside."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints differ in two bits or fewer."""
    return drop_near_duplicates(docs, words=3, max_bits=2)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in texts by its kind."""
    return redact(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their ids and their places in sequences of 4096 tokens."""
    return pack_documents(docs, 4096, end_id=1, keep_ids=True)


STAGES = [
    ("language", known_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        target = fresh_location(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(target)
        docs = spark.read.parquet(target)
    return docs
