"""Words of a text as column expressions: runs of characters other than space, tab, line and page breaks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"


def words(text: Column) -> Column:
    """The words in order; an empty array for a NULL or blank text."""
    parts = F.split(F.btrim(text, F.lit(BLANKS)), r"[\x20\x09-\x0D]+")
    return F.when(text.isNull(), F.array().cast("array<string>")).otherwise(
        F.when(F.btrim(text, F.lit(BLANKS)) == "", F.array().cast("array<string>")).otherwise(parts)
    )


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]
