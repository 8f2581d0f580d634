"""Token counts, hard negatives and ranked search against the tokenizer's library and brute force, odd rows included."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from mercantile.llm import hard_negatives, ranked_search, token_counts

DOCS = "doc_id long, text string, n_bytes string, key string, score long"
#: Made-up text parts that tokenizers treat in special ways.
PARTS = ["river", "The", " ", "  ", "\n", "\t", "'s", "<|endoftext|>", "<|startoftext|>", "é", "日本", "12", "!?", "\x1f", "\xa0", "　", "\x85", "x" * 40, " \n ", "̈", "İ"]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(1, 40))) for _ in range(150)]
    texts += ["river stone " * n for n in (1, 2, 50)] + [None, "", " \n", "word " * 60_000]
    table = [(i, t, "old", None, 1) for i, t in enumerate(texts)]
    return [*table, table[0], table[0], (None, texts[5], None, None, None), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


def _tokenizer(name: str) -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


@pytest.mark.parametrize(("name", "common"), [("byte_bpe_50k.json", 5), ("byte_bpe_50k.json", 100_000), ("word_bpe_49k.json", 20)])
def test_token_counts_equal_the_library(docs, rows, name, common):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(_tokenizer(name))
    found = token_counts.count_tokens(docs, _tokenizer(name), common=common)
    expected = Counter((i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False))) for i, t, *_ in rows)
    assert Counter(map(tuple, found.collect())) == expected


def test_pretokens_lose_nothing():
    special = token_counts.special_strings(_tokenizer("byte_bpe_50k.json"))
    rng = random.Random(3)
    for _ in range(2000):
        text = "".join(rng.choices(PARTS, k=rng.randint(0, 20)))
        assert "".join(token_counts.pretokens(text, special)) == text


def test_token_counts_of_an_empty_table(docs):
    assert token_counts.count_tokens(docs.where("false"), _tokenizer("byte_bpe_50k.json")).isEmpty()


@pytest.mark.parametrize(("dimension", "size"), [(1, 5), (64, 300), (768, 40_000)])
def test_scores_from_remainders_are_exact(dimension, size):
    rng = np.random.default_rng(dimension)
    left, right = (rng.integers(-size, size + 1, (20, dimension)) for _ in range(2))
    left[0] = right[0] = size
    right[1] = -size
    primes = hard_negatives.primes_for(dimension, dimension * size * size)
    found = hard_negatives.exact_scores(hard_negatives.residues(left, primes), hard_negatives.residues(right, primes), primes)
    assert (found == left @ right.T).all()


def _negatives(table, anchors, positives=5, negatives=3):
    """The same by comparing every anchor with every row."""
    kept = [(i, label, v) for i, label, v, *_ in table if label is not None and v is not None and None not in v]
    last = [math.inf if i is None else i for i, *_ in kept]
    out = Counter()
    for a, (anchor, label, vector) in enumerate(kept):
        if anchor not in anchors:
            continue
        scores = [sum(x * y for x, y in zip(vector, other)) for *_, other in kept]
        order = sorted(range(len(kept)), key=lambda j: (-scores[j], last[j]))
        for p in [j for j in order if j != a and kept[j][1] == label][:positives]:
            near = [j for j in order if kept[j][1] != label and 50 * scores[p] <= 100 * scores[j] <= 95 * scores[p]]
            out.update((anchor, kept[p][0], rank, kept[j][0], scores[p], scores[j]) for rank, j in enumerate(near[:negatives], 1))
    return out


def test_hard_negatives_equal_brute_force(spark):
    rng = random.Random(5)
    table = [(i, rng.choice([0, 0, 0, 1, 2]), [rng.randint(-9, 30) for _ in range(6)], "old") for i in range(300)]
    table += [(300, None, [1] * 6, "x"), (301, 1, None, "x"), (302, 1, [1, None, 1, 1, 1, 1], "x"), (303, 1, [40], "x"), (304, 2, [], "x")]
    table += [table[10], table[10], (None, 1, [20] * 6, "x")]
    vectors = spark.createDataFrame(table, "vec_id long, label int, vector array<bigint>, score string")
    # A repeated anchor meets its copies as positives of its own; small stripes and blocks make many cells.
    found = hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0, stripe=70, block=8)
    assert Counter(map(tuple, found.collect())) == _negatives(table, range(0, 310, 10))
    assert hard_negatives.mine_hard_negatives(vectors.where("false"), F.col("vec_id") == 0).isEmpty()


def test_hard_negatives_meet_all_rows_on_many_partitions(spark):
    rng = random.Random(6)
    table = [(i, rng.choice([0, 1, 2]), [rng.randint(-9, 30) for _ in range(6)]) for i in range(300)]
    vectors = spark.createDataFrame(table, "vec_id long, label int, vector array<bigint>")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")  # small tables would else meet in one partition
    try:
        found = hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0, stripe=40, block=8).collect()
    finally:
        spark.conf.set(setting, before)
    assert Counter(map(tuple, found)) == _negatives(table, range(0, 300, 10))


def test_hard_negatives_refuse_scores_too_large(spark):
    vectors = spark.createDataFrame([(1, 1, [1 << 40])], "vec_id long, label int, vector array<bigint>")
    with pytest.raises(ValueError, match="56 bits"):
        hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") == 1)


def _ranked(table, items, count):
    """The same by scoring every document for every item."""
    pattern = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")

    def terms(text):
        return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in pattern.findall(text or "")]

    docs = [(i, Counter(terms(t))) for i, t, *_ in table if terms(t)]
    length = sum(sum(c.values()) for _, c in docs)
    out = Counter()
    for item, text in items:
        scored = []
        for doc_id, held in docs:
            norm = 25 + 75 * sum(held.values()) * len(docs) // length
            score = 0
            for t in terms(text):
                weight = math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * sum(t in c for _, c in docs) + 1)))
                score += weight * (10**9 * held[t] // (1000 * held[t] + 8 * norm)) if t in held else 0
            if score:
                scored.append((-score, math.inf if doc_id is None else doc_id))
        out.update((item, rank, None if i == math.inf else i, -s) for rank, (s, i) in enumerate(sorted(scored)[:count], 1))
    return out


@pytest.mark.parametrize("block_bytes", [100, 1 << 20])
def test_search_equals_brute_force(spark, docs, rows, block_bytes):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(40)]
    more = [(1000 + i, " ".join(words[min(39, int(rng.expovariate(0.15)))] for _ in range(rng.randint(1, 60))), "", "", 0) for i in range(200)]
    items = [(i, " ".join(rng.choices(words, k=12))) for i in range(8)]
    items += [(8, None), (9, "?!"), (10, "unheard"), (11, "RIVER stone river É"), (None, "w3 w3 w39"), (3, "w1")]
    table = spark.createDataFrame(items, "item_id long, text string")
    both = docs.unionByName(spark.createDataFrame(more, DOCS))
    found = ranked_search.search(both, table, count=4, block_bytes=block_bytes)
    assert Counter(map(tuple, found.collect())) == _ranked([*rows, *more], items, 4)


def test_search_of_empty_tables(spark, docs):
    items = spark.createDataFrame([(1, "river")], "item_id long, text string")
    assert ranked_search.search(docs.where("false"), items).isEmpty()
    assert ranked_search.search(docs, items.where("false")).isEmpty()
