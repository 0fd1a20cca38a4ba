"""Text matching with the shop's search rules.

Searches lower-case both sides (Unicode, no trimming) and keep ``%`` and
``_`` in the typed text as SQL wildcards. A backslash is a literal character,
so it is doubled before it reaches Spark's LIKE, whose escape is backslash.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _escaped(needle: str) -> str:
    return needle.replace("\\", "\\\\")


def contains_like(col: str | Column, needle: str) -> Column:
    """``lower(col) LIKE '%' || lower(needle) || '%'``."""
    c = F.col(col) if isinstance(col, str) else col
    pattern = F.concat(F.lit("%"), F.lower(F.lit(_escaped(needle))), F.lit("%"))
    return F.like(F.lower(c), pattern)


def prefix_like(col: str | Column, needle: str) -> Column:
    """``lower(col) LIKE lower(needle) || '%'``."""
    c = F.col(col) if isinstance(col, str) else col
    pattern = F.concat(F.lower(F.lit(_escaped(needle))), F.lit("%"))
    return F.like(F.lower(c), pattern)
