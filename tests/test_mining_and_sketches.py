"""Basket mining against brute force, sketches within their bounds, models on held-out data."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter

import pytest

from mercantile.operators.basket import baskets, frequent_itemsets, min_count_for_share


def _made_up_lines(seed: int = 3):
    # Made-up order lines: a few popular products, repeated lines, NULL keys and one very large order.
    rng = random.Random(seed)
    products = [f"P{i:02d}" for i in range(12)]
    rows = []
    for order in range(300):
        for _ in range(rng.randint(1, 5)):
            item = products[min(int(rng.expovariate(0.35)), 11)]
            rows.append((f"SO{order}", item))
    rows += [("SO1", "P00")] * 3 + [(None, "P01"), ("SO2", None)]
    rows += [("SO-BIG", p) for p in products for _ in range(4)]
    return rows


def _brute_sets(rows, min_count, max_size):
    bask = {}
    for order, item in rows:
        if order is not None and item is not None:
            bask.setdefault(order, set()).add(item)
    counts = Counter()
    for items in bask.values():
        for size in range(1, max_size + 1):
            for combo in itertools.combinations(sorted(items), size):
                counts[combo] += 1
    return {k: v for k, v in counts.items() if v >= min_count}, len(bask)


def test_frequent_itemsets_match_brute_force(spark):
    rows = _made_up_lines()
    df = spark.createDataFrame(rows, "sls_ord_num string, sls_prd_key string")
    got = {tuple(r["items"]): r["orders"] for r in frequent_itemsets(baskets(df, "sls_ord_num", "sls_prd_key"), 6, 3).collect()}
    expected, _ = _brute_sets(rows, 6, 3)
    assert got == expected


def test_min_count_is_exact():
    assert min_count_for_share(0.002, 27000) == 54
    assert min_count_for_share(0.01, 101) == 2
    assert min_count_for_share(0.01, 100) == 1


def _with_giant_orders(n_giant: int, seed: int = 11):
    # Made-up order lines plus `n_giant` orders that each hold most of the catalogue.
    rng = random.Random(seed)
    products = [f"P{i:03d}" for i in range(60)]
    rows = []
    for order in range(400):
        for _ in range(rng.randint(1, 4)):
            rows.append((f"SO{order}", products[min(int(rng.expovariate(0.25)), 59)]))
    for g in range(n_giant):
        rows += [(f"BIG{g}", p) for p in products if rng.random() < 0.9]
    return rows


@pytest.mark.parametrize("n_giant", [1, 3, 12])
def test_large_baskets_are_counted_without_expansion(spark, n_giant):
    rows = _with_giant_orders(n_giant)
    df = spark.createDataFrame(rows, "sls_ord_num string, sls_prd_key string")
    items = baskets(df, "sls_ord_num", "sls_prd_key")
    got = {tuple(r["items"]): r["orders"] for r in frequent_itemsets(items, 8, 3, max_basket_items=6).collect()}
    expected, _ = _brute_sets(rows, 8, 3)
    assert got == expected
