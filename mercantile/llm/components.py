"""Connected components of a distributed link table."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercantile.llm.storage import discard, materialize

#: Tokens before the present one that an item carries.  More of them spare a pair more meetings and change no result.
EARLIER_TOKENS = 4


def _toward_smallest(edges: DataFrame) -> DataFrame:
    """One round: every node passes the smallest node around it on to its larger, then its smaller neighbours."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b").distinct()
    parent = large.groupBy("a").agg(F.min("b").alias("least"))
    small = large.join(parent, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return small.union(parent).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b), the component being its smallest node.

    Rounds of neighbour exchange turn each component into a star around its smallest node.
    Their number grows with the logarithm of the longest chain; no node's neighbours are ever
    collected.  Links of a node with itself and NULL ends are ignored.
    """
    edges = materialize(links.select("a", "b").where("a != b").distinct(), "components")
    while True:
        before, edges = edges, materialize(_toward_smallest(edges), "components")
        discard(before)
        ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
            edges.select("b", F.lit(0), F.lit(1))
        )
        tangled = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1")
        if tangled.isEmpty():
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct()
    )


def star_pairs(places: DataFrame) -> DataFrame:
    """Pair every item with one representative per token: distinct (a, b) from (token, item).

    The representative is the item whose tokens are the most common ones.  Among near copies that is
    the text the others derive from, which is closer to each of them than they are to each other.
    """
    counts = places.groupBy("token").agg(F.count("*").alias("n"))
    score = places.join(counts, "token").groupBy("item").agg(F.sum("n").alias("score"))
    leader = places.join(score, "item").groupBy("token").agg(F.max_by("item", F.struct("score", "item")).alias("a"))
    return places.join(leader, "token").where("a != item").select("a", F.col("item").alias("b")).distinct()


def first_meetings(places: DataFrame, percent: int, most_apart: Callable[[Column, Column], Column]) -> DataFrame:
    """Pairs (a, b) of :func:`open_pairs`, once for nearly every pair, however many tokens the two share.

    ``places`` has token, item, in_largest (whether the item is in the token's largest component), earlier (tokens of the
    item before this one), component, n and the bit sketch.
    """
    bits = [c for c in places.columns if c.startswith("bits_")]
    x, y = (places.select("token", *(F.col(c).alias(f"{c}_{s}") for c in places.columns if c != "token")) for s in "ab")
    bits_a, bits_b = ([F.col(f"{c}_{s}") for c in bits] for s in "ab")
    apart = reduce(Column.__add__, (F.bit_count(a.bitwiseXOR(b)) for a, b in zip(bits_a, bits_b, strict=True)))
    return (
        x.where("not in_largest_a")
        .join(y, "token")
        .where("component_a != component_b and (in_largest_b or item_a < item_b)")
        .where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
        .where(apart <= most_apart(F.col("n_a"), F.col("n_b")))
        .where(~F.arrays_overlap("earlier_a", "earlier_b"))
        .select(F.least("item_a", "item_b").alias("a"), F.greatest("item_a", "item_b").alias("b"))
    )


def open_pairs(tokens: DataFrame, items: DataFrame, percent: int, most_apart: Callable[[Column, Column], Column]) -> DataFrame:
    """Pairs of items that share a token but not yet a component, and that may be alike.

    ``tokens`` has token and item; ``items`` has item, component, n (the item's size) and its bit sketch in
    columns bits_0, bits_1 and so on.  Sizes must be within ``percent`` of each other, and at most
    ``most_apart(n_a, n_b)`` bits may differ.  Items that share many tokens meet at the first of them: each carries the
    tokens before this one, and a pair that has one of those in common is left to it.  Of the component with the most items
    at a token, the items are compared with those of others only.  The join makes all these comparisons itself, so
    no unlike pair becomes a row.  Returns distinct (a, b).
    """
    placed = tokens.join(items.select("item", "component"), "item")
    held = placed.groupBy("token", "component").agg(F.count("*").alias("items"))
    largest = held.groupBy("token").agg(F.max_by("component", F.struct("items", "component")).alias("largest"), F.count("*").alias("components"))
    met = placed.join(largest.where("components > 1").select("token", "largest"), "token")
    before = Window.partitionBy("item").orderBy("token").rowsBetween(-EARLIER_TOKENS, -1)
    met = met.select("token", "item", (F.col("component") == F.col("largest")).alias("in_largest"), F.collect_list("token").over(before).alias("earlier"))
    places = materialize(met.join(items, "item"), "open-places")

    pairs = first_meetings(places, percent, most_apart)
    found = materialize(pairs.distinct(), "open-pairs")
    discard(places)
    return found
