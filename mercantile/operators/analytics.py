"""Ranking, top-k and comparison windows over aggregated results.

These operators are meant for data that is already aggregated (one row per
product, customer, month, ...).  Global windows then see one row per group,
and rank filters are written directly on the rank so that Spark can apply a
partial per-partition group limit before the single-partition exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def rank_by(df: DataFrame, measure: str, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Rank = 1 + rows with a strictly larger ``measure``; NULLs rank last and tie with each other."""
    window = Window.partitionBy(*_cols(partition_by)).orderBy(F.col(measure).desc_nulls_last())
    return df.withColumn(name, F.rank().over(window).cast("long"))


def top_k_with_ties(df: DataFrame, measure: str, k: int, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Every row whose rank is ``k`` or better, so ties at the cut are all kept."""
    return rank_by(df, measure, name, partition_by).where(F.col(name) <= k)


def top_k(df: DataFrame, measure: str, k: int, tiebreak: Sequence[str] = ()) -> DataFrame:
    """The ``k`` largest by ``measure`` (NULLs lowest), largest first; ties cut by ``tiebreak``."""
    return df.orderBy(F.col(measure).desc_nulls_last(), *[F.col(c).asc_nulls_first() for c in tiebreak]).limit(k)


def bottom_k(df: DataFrame, measure: str, k: int, tiebreak: Sequence[str] = ()) -> DataFrame:
    """The ``k`` smallest by ``measure`` (NULLs lowest, so first), smallest first."""
    return df.orderBy(F.col(measure).asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in tiebreak]).limit(k)


def change_label(diff: Column, up: str, down: str, flat: str) -> Column:
    """Label a signed difference; NULL counts as flat."""
    return F.when(diff > 0, F.lit(up)).when(diff < 0, F.lit(down)).otherwise(F.lit(flat))


def versus_group_average(df: DataFrame, key: Sequence[str], measure: str, prefix: str = "avg") -> DataFrame:
    """Whole-partition mean of ``measure`` per ``key`` and each row's distance from it."""
    window = Window.partitionBy(*_cols(key))
    avg = F.avg(F.col(measure).cast("double")).over(window)
    return (
        df.withColumn(f"{prefix}_sales", avg)
        .withColumn(f"diff_{prefix}", F.col(measure) - F.col(f"{prefix}_sales"))
    )


def versus_previous(df: DataFrame, key: Sequence[str], period: str, measure: str, prev_name: str, diff_name: str) -> DataFrame:
    """The previous present period's ``measure`` (gaps skipped, not filled) and the change from it."""
    window = Window.partitionBy(*_cols(key)).orderBy(F.col(period))
    return (
        df.withColumn(prev_name, F.lag(F.col(measure)).over(window))
        .withColumn(diff_name, F.col(measure) - F.col(prev_name))
    )


def running(df: DataFrame, period: str, measure: str, agg, name: str) -> DataFrame:
    """Cumulative ``agg`` of ``measure`` over this and every earlier ``period`` (range frame)."""
    window = Window.orderBy(F.col(period)).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(name, agg(F.col(measure)).over(window))


def share_of_total(df: DataFrame, measure: str, total_name: str, pct_name: str, decimals: int = 2) -> DataFrame:
    """Grand total on every row and the row's percentage of it (NULL for a 0 or NULL total)."""
    total = F.sum(F.col(measure)).over(Window.partitionBy())
    return df.withColumn(total_name, total.cast("long")).withColumn(
        pct_name,
        F.round(F.try_divide(F.col(measure).cast("double"), F.col(total_name).cast("double")) * 100, decimals),
    )
