"""Data-quality checks.

Each check returns the offending rows (or a profile) as a DataFrame and never
rejects data or stops a load.  Counting checks aggregate with map-side
combining, and reference checks are anti joins, so every check is one or two
shuffles regardless of how skewed the keys are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_key(df: DataFrame, key: str, count_name: str = "row_count") -> DataFrame:
    """Key values held by more than one row, plus the NULL key if any row lacks one, with row counts."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    return counts.where((F.col(count_name) > 1) | F.col(key).isNull())


def is_untrimmed(c: Column) -> Column:
    """True when the value has leading or trailing U+0020 spaces (NULL is never untrimmed)."""
    return c != F.trim(c)


def check_untrimmed(df: DataFrame, table_name: str, cols: Sequence[str]) -> DataFrame:
    """(table_name, column_name, value, row_count) for each distinct untrimmed value of ``cols``."""
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])
        ).alias("kv")
    ).select("kv.column_name", "kv.value")
    return (
        long.where(is_untrimmed(F.col("value")))
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(table_name).alias("table_name"), "column_name", "value", "row_count")
    )


def check_negative_or_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is NULL or below 0."""
    return df.where(F.col(col).isNull() | (F.col(col) < 0))


def check_date_order(df: DataFrame, start: str, end: str) -> DataFrame:
    """Rows that end before they start (rows with either side NULL pass)."""
    return df.where(F.col(end) < F.col(start))


def orphans(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str) -> DataFrame:
    """Child rows whose key is NULL or matches no parent key (a NULL parent key changes nothing).

    A ``left_anti`` join: the planner may broadcast the parent or shuffle both
    sides on the key, unlike a null-aware ``NOT IN`` that must broadcast.
    """
    parents = parent.select(F.col(parent_key).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
    return child.join(parents, child[child_key] == parents["_pk"], "left_anti")


def orphans_not_in(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str) -> DataFrame:
    """``NOT IN`` semantics: NULL child keys are never reported, and a NULL parent key empties the result."""
    parents = parent.select(F.col(parent_key).alias("_pk"))
    if parents.where(F.col("_pk").isNull()).limit(1).count() > 0:
        return child.where(F.lit(False))
    return child.where(F.col(child_key).isNotNull()).join(
        parents.distinct(), child[child_key] == F.col("_pk"), "left_anti"
    )


def check_measures(df: DataFrame, sales: str, qty: str, price: str) -> DataFrame:
    """Rows where any measure is NULL or not positive, or sales differs from price * quantity."""
    s, q, p = (F.col(c) for c in (sales, qty, price))
    bad = (
        s.isNull() | q.isNull() | p.isNull() | (s <= 0) | (q <= 0) | (p <= 0)
        | (s.cast("long") != p.cast("long") * q.cast("long"))
    )
    return df.where(bad)


def check_date_range(df: DataFrame, col: str, low, high) -> DataFrame:
    """Rows whose ``col`` lies outside [low, high]; NULL is not reported."""
    c = F.col(col)
    return df.where((c < F.lit(low)) | (c > F.lit(high)))


def value_frequencies(df: DataFrame, table_name: str, cols: Sequence[str]) -> DataFrame:
    """(table_name, column_name, value, row_count) for every distinct value of ``cols``, NULL included."""
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])
        ).alias("kv")
    ).select("kv.column_name", "kv.value")
    return (
        long.groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(table_name).alias("table_name"), "column_name", "value", "row_count")
    )


def preview_rule(df: DataFrame, rule_name: str, expr: Column) -> DataFrame:
    """(rule_name, value, row_count): how many rows a candidate rule maps to each value."""
    return (
        df.groupBy(expr.alias("value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(rule_name).alias("rule_name"), "value", "row_count")
    )
