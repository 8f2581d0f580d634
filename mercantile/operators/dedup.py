"""Keeping one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Keep the newest whole row per non-NULL ``key``.

    Rows are compared on ``order`` (descending, NULLs last), then on the remaining
    columns so that ties resolve to one whole row deterministically.  The pick is
    an aggregate of ``max(struct)``, so Spark combines it map-side before the
    shuffle: a key held by a third of all rows is reduced to one candidate per
    input partition instead of being sorted in a single task.
    """
    others = [c for c in df.columns if c != key]
    ranking: list[Column] = []
    for i, c in enumerate(order):
        ranking.append(F.col(c).isNotNull().alias(f"_has{i}"))
        ranking.append(F.col(c).alias(f"_ord{i}"))
    packed = F.struct(*ranking, F.struct(*[F.col(c) for c in others]).alias("_row"))
    best = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(packed).alias("_best"))
    )
    return best.select(*[F.col(key) if c == key else F.col(f"_best._row.{c}").alias(c) for c in df.columns])


def union_distinct(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Rows of all tables, stacked by position, each distinct row once.

    Columns take the names of ``first`` and the widest of the types they meet, so 1 and 1.0 are one value.
    """
    stacked = first
    for other in others:
        stacked = stacked.union(other)
    return stacked.distinct()
