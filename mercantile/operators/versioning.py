"""Type-2 version history: validity periods and point-in-time lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def next_start_minus_one_day(key: Column | str, start: Column | str, tiebreak: Sequence[str] = ()) -> Column:
    """End of a version: the day before the next version's start under the same key; NULL for the last.

    ``start`` may be a timestamp; versions are ordered by it (NULL first) and the
    result is a date.  NULL keys form one group, as a window partition does.
    """
    key = F.col(key) if isinstance(key, str) else key
    start = F.col(start) if isinstance(start, str) else start
    window = Window.partitionBy(key).orderBy(start, *[F.col(c) for c in tiebreak])
    return F.date_sub(F.to_date(F.lead(start).over(window)), 1)


def current_versions(df: DataFrame, end_col: str) -> DataFrame:
    """Keep the open-ended (current) versions."""
    return df.where(F.col(end_col).isNull())


def valid_at(
    facts: DataFrame,
    versions: DataFrame,
    fact_key: str,
    version_key: str,
    at: str,
    start: str,
    end: str,
) -> DataFrame:
    """Left-join each fact to the versions whose [start, end] contains ``at`` (NULL end = open).

    An equi-join on the business key followed by the range condition: the
    shuffle is on the key, and each fact meets only its own key's versions.
    Facts with no valid version, or with ``at`` NULL, keep one row with NULL
    version columns; several valid versions multiply the fact.
    """
    cond = (
        (facts[fact_key] == versions[version_key])
        & (versions[start] <= facts[at])
        & (versions[end].isNull() | (facts[at] <= versions[end]))
    )
    return facts.join(versions, cond, "left")
