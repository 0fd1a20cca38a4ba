"""Where a row lies in storage, as a key that stays the same however often its table is read.

Tables may have columns of any name. So places only ever stand beside chosen
columns, or beside whole rows wrapped into the one column ``row``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.plans.storage import checkpointed

PLACE = ["_file", "_row"]


def in_files(docs: DataFrame) -> DataFrame:
    """``docs`` if its rows lie in files, else a saved copy."""
    try:
        return docs if located(docs).columns else docs
    except AnalysisException:
        return checkpointed(docs)


def placed(docs: DataFrame, *columns) -> DataFrame:
    """``columns`` of rows in files, with ``_file`` and ``_row``, also where ids repeat or are null."""
    metadata = docs.metadataColumn("_metadata")
    return docs.select(*columns, metadata["file_path"].alias("_file"), metadata["row_index"].alias("_row"))


def located(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and place of each row."""
    return placed(docs, F.col("doc_id").cast("long").alias("doc_id"), "text")


def whole_rows(docs: DataFrame) -> DataFrame:
    """Each row as one column ``row``, and its place."""
    return placed(docs, F.struct("*").alias("row"))
