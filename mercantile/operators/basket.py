"""Market-basket mining over order lines: level-wise (Apriori) frequent item sets.

A basket is the set of distinct items of one order.  Item sets are counted
level by level: single items first, then only combinations whose every
prefix was frequent are extended with a larger frequent item of the same
basket.  Every count is exact; pruning only skips sets that cannot reach the
threshold.  Only baskets of bounded size are expanded into combinations; an
order holding a large share of all lines is counted against candidate sets by
a membership join instead, and each level's counts are combined map-side
before their shuffle.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def baskets(lines: DataFrame, order_col: str, item_col: str) -> DataFrame:
    """Distinct (basket, item) pairs of non-NULL orders and items."""
    return (
        lines.where(F.col(order_col).isNotNull() & F.col(item_col).isNotNull())
        .select(F.col(order_col).alias("basket"), F.col(item_col).alias("item"))
        .distinct()
    )


def item_support(basket_items: DataFrame) -> DataFrame:
    """(item, orders): number of baskets holding each item."""
    return basket_items.groupBy("item").agg(F.count(F.lit(1)).alias("orders"))


def _extend(level: DataFrame, frequent_items: DataFrame) -> DataFrame:
    """(basket, items) of size k -> size k + 1 by adding a larger frequent item of the same basket."""
    items = frequent_items.select(F.col("basket").alias("_b"), F.col("item").alias("_next"))
    return (
        level.join(items, (level["basket"] == items["_b"]) & (items["_next"] > F.element_at("items", -1)))
        .select("basket", F.concat("items", F.array("_next")).alias("items"))
    )


def _count_in(candidates: DataFrame, membership: DataFrame, size: int) -> DataFrame:
    """(items, orders) of candidate sets over ``membership`` baskets, without expanding any basket.

    Each candidate meets only the baskets holding one of its items; a basket
    holds the whole set when all ``size`` items meet it.
    """
    exploded = candidates.select("items", F.explode("items").alias("item"))
    hits = exploded.join(membership, "item").groupBy("items", "basket").agg(F.count(F.lit(1)).alias("_n"))
    return hits.where(F.col("_n") == size).groupBy("items").agg(F.count(F.lit(1)).alias("_large"))


def frequent_itemsets(
    basket_items: DataFrame, min_count: int, max_size: int, max_basket_items: int = 32
) -> DataFrame:
    """(items sorted ascending, set_size, orders) for every set of 1..max_size items held by
    at least ``min_count`` baskets.

    Baskets with at most ``max_basket_items`` frequent items are expanded into
    their candidate sets.  Larger baskets are never expanded: while there are
    fewer of them than ``min_count``, every frequent set must already occur in
    ``min_count - large`` small baskets, so those candidates are counted in the
    large baskets by a membership join whose size is bounded by candidates x
    large baskets.  Only when ``min_count`` or more baskets are that large are
    they expanded as well.
    """
    single = item_support(basket_items).where(F.col("orders") >= min_count)
    frequent_items = basket_items.join(single.select("item"), "item", "left_semi")
    sizes = frequent_items.groupBy("basket").agg(F.count(F.lit(1)).alias("_size"))
    large_baskets = sizes.where(F.col("_size") > max_basket_items).select("basket")
    n_large = large_baskets.count()
    bounded = 0 < n_large < min_count
    if bounded:
        large = frequent_items.join(large_baskets, "basket", "left_semi")
        expanded = frequent_items.join(large_baskets, "basket", "left_anti")
    else:
        large, expanded = None, frequent_items
    result = single.select(F.array("item").alias("items"), F.lit(1).alias("set_size"), "orders")
    level = expanded.select("basket", F.array("item").alias("items"))
    for size in range(2, max_size + 1):
        candidates = _extend(level, expanded)
        counted = candidates.groupBy("items").agg(F.count(F.lit(1)).alias("orders"))
        if bounded:
            possible = counted.where(F.col("orders") >= min_count - n_large)
            extra = _count_in(possible.select("items"), large, size)
            counted = possible.join(extra, "items", "left").select(
                "items", (F.col("orders") + F.coalesce(F.col("_large"), F.lit(0))).alias("orders")
            )
        counted = counted.where(F.col("orders") >= min_count)
        result = result.unionByName(counted.select("items", F.lit(size).alias("set_size"), "orders"))
        if size < max_size:
            level = candidates.join(counted.select("items"), "items", "left_semi")
    return result


def min_count_for_share(share: float, total: int) -> int:
    """Smallest whole count c with c >= share * total, computed exactly from the decimal ``share``."""
    bound = Fraction(str(share)) * total
    whole = bound.numerator // bound.denominator
    return whole if whole == bound else whole + 1


def frequent_pairs(basket_items: DataFrame, min_count: int) -> DataFrame:
    """(product_a, product_b, orders_together, orders_a, orders_b) with a < b, together in
    at least ``min_count`` baskets."""
    support = item_support(basket_items)
    pairs = frequent_itemsets(basket_items, min_count, 2).where(F.col("set_size") == 2)
    a = support.select(F.col("item").alias("product_a"), F.col("orders").alias("orders_a"))
    b = support.select(F.col("item").alias("product_b"), F.col("orders").alias("orders_b"))
    return (
        pairs.select(
            F.col("items")[0].alias("product_a"), F.col("items")[1].alias("product_b"), F.col("orders").alias("orders_together")
        )
        .join(a, "product_a")
        .join(b, "product_b")
    )
