"""Generic operators against brute-force versions, on small rows built here (odd rows included)."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from mercantile.operators.dedup import latest_per_key
from mercantile.operators.keys import dense_surrogate_key
from mercantile.operators.quality import check_key, orphans, orphans_not_in
from mercantile.operators.versioning import next_start_minus_one_day, valid_at
from mercantile.operators.analytics import top_k_with_ties

# All rows in this module are made up for the test.


def test_latest_per_key_keeps_one_whole_row(spark):
    rows = [
        (1, "a", dt.date(2020, 1, 1)),
        (1, "b", dt.date(2020, 2, 1)),
        (1, "c", None),
        (None, "x", dt.date(2021, 1, 1)),
        (2, "p", None),
        (2, "q", None),
        (3, "t", dt.date(2020, 5, 5)),
        (3, "u", dt.date(2020, 5, 5)),
    ]
    out = {r.id: r for r in latest_per_key(spark.createDataFrame(rows, "id long, v string, d date"), "id", ["d"]).collect()}
    assert set(out) == {1, 2, 3}
    assert out[1].v == "b"
    assert out[2].v in {"p", "q"} and out[2].d is None
    assert (out[3].v, out[3].d) in {("t", dt.date(2020, 5, 5)), ("u", dt.date(2020, 5, 5))}


def test_dense_surrogate_key_matches_row_number_with_a_hot_key(spark):
    rng = random.Random(5)
    # A third of the rows share one key; NULL keys sort first.
    keys = [7] * 400 + [rng.randint(0, 500) for _ in range(700)] + [None] * 100
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k long, payload long")
    numbered = dense_surrogate_key(df, ["k"], "sk", num_partitions=6).collect()
    assert sorted(r.sk for r in numbered) == list(range(1, len(keys) + 1))
    expected = sorted(keys, key=lambda k: (k is not None, k if k is not None else 0))
    assert [r.k for r in sorted(numbered, key=lambda r: r.sk)] == expected


def test_dense_surrogate_key_composite_order(spark):
    rows = [(dt.date(2020, 1, 2), "b"), (None, "z"), (dt.date(2020, 1, 1), "c"), (dt.date(2020, 1, 2), "a"), (None, "a")]
    df = spark.createDataFrame(rows, "start date, num string")
    got = [(r.start, r.num) for r in sorted(dense_surrogate_key(df, ["start", "num"], "sk", 3).collect(), key=lambda r: r.sk)]
    brute = [(r.start, r.num) for r in df.withColumn("rn", F.row_number().over(Window.orderBy("start", "num"))).orderBy("rn").collect()]
    assert got == brute


def test_validity_window_and_point_in_time_join(spark):
    versions = spark.createDataFrame(
        [("K", 1, dt.datetime(2019, 7, 1)), ("K", 2, dt.datetime(2020, 3, 1, 10, 0)), ("L", 3, None), ("L", 4, dt.datetime(2020, 1, 1))],
        "key string, id int, start timestamp_ntz",
    )
    ends = versions.select("id", next_start_minus_one_day("key", "start", ["id"]).alias("end")).orderBy("id").collect()
    assert [r.end for r in ends] == [dt.date(2020, 2, 29), None, dt.date(2019, 12, 31), None]
    hist = versions.select("key", "id", F.to_date("start").alias("s"), next_start_minus_one_day("key", "start", ["id"]).alias("e"))
    facts = spark.createDataFrame([("K", dt.date(2020, 1, 1)), ("K", dt.date(2020, 3, 1)), ("K", None), ("Q", dt.date(2020, 1, 1))], "fk string, at date")
    got = sorted(((r.fk, r.at, r.id) for r in valid_at(facts, hist, "fk", "key", "at", "s", "e").collect()), key=str)
    assert ("K", dt.date(2020, 1, 1), 1) in got and ("K", dt.date(2020, 3, 1), 2) in got
    assert ("K", None, None) in got and ("Q", dt.date(2020, 1, 1), None) in got and len(got) == 4


def test_orphans_both_semantics(spark):
    child = spark.createDataFrame([(1,), (2,), (None,)], "k long")
    parent = spark.createDataFrame([(1,), (None,)], "k long")
    assert sorted((r.k for r in orphans(child, parent, "k", "k").collect()), key=str) == [2, None]
    assert orphans_not_in(child, parent, "k", "k").count() == 0
    parent_no_null = spark.createDataFrame([(1,)], "k long")
    assert [r.k for r in orphans_not_in(child, parent_no_null, "k", "k").collect()] == [2]


def test_check_key_reports_repeats_and_nulls(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k long")
    assert sorted((r.k, r.row_count) for r in check_key(df, "k").collect() if r.k is not None) == [(1, 2)]
    assert [r.row_count for r in check_key(df, "k").collect() if r.k is None] == [1]


def test_top_k_with_ties_keeps_ties(spark):
    df = spark.createDataFrame([(n, v) for n, v in zip("abcdefg", [9, 8, 7, 6, 5, 5, None])], "n string, v long")
    got = sorted(r.n for r in top_k_with_ties(df, "v", 5, "rk").collect())
    assert got == ["a", "b", "c", "d", "e", "f"]


def test_dense_surrogate_key_with_adaptive_partition_count(spark):
    rng = random.Random(8)
    keys = [3] * 300 + [rng.randint(0, 200) for _ in range(600)] + [None] * 50
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k long, payload long")
    numbered = dense_surrogate_key(df, ["k"], "sk").collect()
    assert sorted(r.sk for r in numbered) == list(range(1, len(keys) + 1))
    expected = sorted(keys, key=lambda k: (k is not None, k if k is not None else 0))
    assert [r.k for r in sorted(numbered, key=lambda r: r.sk)] == expected
