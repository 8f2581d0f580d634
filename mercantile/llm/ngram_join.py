"""Find documents that share most of their word n-grams: an exact set-similarity join.

Two sets of Jaccard similarity ``t`` must share one of their first ``(1 - t) n + 1``
elements in any fixed order.  The order used here puts n-grams that are frequent in the
corpus last, so passages common to many documents create no candidates.

Documents collapse twice before anything is paired: those with equal sets into one class,
and classes with equal prefixes and size into one group.  Groups that share a prefix
element are first compared with one representative per element.  What this links needs no
further comparison; only classes that still lie in different components are paired with
each other.  Every link comes from comparing whole sets; parity sketches, which never exceed the
true difference of two sets, spare most unlike pairs that comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercantile.llm.components import connected_components, open_pairs, star_pairs
from mercantile.llm.key_filter import build_filter, passes
from mercantile.llm.storage import discard, materialize
from mercantile.llm.text_arrays import mix, slices, word_hashes, word_shingles

#: Elements are 48-bit hashes; the row in its slice takes the other bits of a sort key.
_ID_BITS = 48
_MASK = np.uint64((1 << _ID_BITS) - 1)
_BUCKETS = 1 << 18
_LEVELS = 16
_SKETCH_LONGS = 64


def _sets(column: pa.Array, size: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Per slice: first row, number of rows, and the rows and elements of their sets in order."""
    for first, data, offsets in slices(column):
        for at in range(0, len(offsets) - 1, 1 << 16):
            part = offsets[at : at + (1 << 16) + 1]
            hashes, rows, _ = word_hashes(data[part[0] : part[-1]], part - part[0])
            ids, rows = word_shingles(hashes, rows, size)
            keys = np.sort(rows.astype(np.uint64) << np.uint64(_ID_BITS) | ids >> np.uint64(16))
            keys = keys[np.r_[True, keys[1:] != keys[:-1]]] if len(keys) else keys
            yield first + at, len(part) - 1, (keys >> np.uint64(_ID_BITS)).astype(np.int64), keys & _MASK


def _frequency_levels(docs: DataFrame, size: int) -> np.ndarray:
    """How frequent the n-grams of each hash bucket are in the corpus, as a level from 0 (usual) to 15."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_BUCKETS, np.int64)
        for batch in batches:
            for *_, ids in _sets(batch.column("text"), size):
                total += np.bincount((ids % np.uint64(_BUCKETS)).astype(np.int64), minlength=_BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    rows = docs.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(_BUCKETS)
    counts[rows.column("bucket").to_numpy()] = rows.column("n").to_numpy()
    usual = max(1.0, float(np.median(counts)))
    return np.clip(np.ceil(np.log2(np.maximum(counts, 1) / (1.3 * usual)) + 1), 0, _LEVELS - 1).astype(np.uint64)


def _parity_sketches(n_rows: int, rows: np.ndarray, ids: np.ndarray) -> pa.Array:
    """4096 bits per row, each the parity of the number of elements in its hash range; ``ids`` are sorted within rows."""
    words = np.zeros(n_rows * _SKETCH_LONGS, np.uint64)
    if len(ids):
        at = rows * _SKETCH_LONGS + (ids >> np.uint64(_ID_BITS - 6)).astype(np.int64)
        starts = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
        bits = np.left_shift(np.uint64(1), ids >> np.uint64(_ID_BITS - 12) & np.uint64(63))
        words[at[starts]] = np.bitwise_xor.reduceat(bits, starts)
    ends = np.arange(0, len(words) + 1, _SKETCH_LONGS, dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(words.view(np.int64)))


def _folded(sketch: Column) -> list[Column]:
    """The sketch in 512 bits: parities of joined hash ranges, which still never exceed the true difference."""
    return [reduce(Column.bitwiseXOR, (sketch[k] for k in range(i, _SKETCH_LONGS, 8))).alias(f"bits_{i}") for i in range(8)]


def _prefixes(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document: set size, class and group hashes, the prefix of its set and its parity sketch."""
    levels = docs.sparkSession.sparkContext.broadcast(_frequency_levels(docs, size))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        level = levels.value
        for batch in batches:
            for first, n_rows, rows, ids in _sets(batch.column("text"), size):
                n = np.bincount(rows, minlength=n_rows)
                starts = np.r_[0, np.cumsum(n)]
                filled = np.flatnonzero(n)
                whole = np.zeros(n_rows, np.uint64)
                ranked = np.sort(
                    rows.astype(np.uint64) << np.uint64(_ID_BITS)
                    | level[(ids % np.uint64(_BUCKETS)).astype(np.int64)] << np.uint64(_ID_BITS - 4)
                    | ids >> np.uint64(4)
                ) & _MASK
                length = np.where(n > 0, n - (percent * n + 99) // 100 + 1, 0)
                place = np.arange(len(rows)) - starts[:-1][rows]
                head = place < length[rows]
                group = np.zeros(n_rows, np.uint64)
                if len(filled):
                    whole[filled] = mix(np.add.reduceat(mix(ids + np.uint64(1)), starts[:-1][filled]) + n[filled].astype(np.uint64))
                    kept = np.where(head, mix(ranked + np.uint64(1)), np.uint64(0))
                    group[filled] = mix(np.add.reduceat(kept, starts[:-1][filled]) + n[filled].astype(np.uint64))
                prefix = pa.ListArray.from_arrays(
                    pa.array(np.r_[0, np.cumsum(length)].astype(np.int32)), pa.array(ranked[head].view(np.int64))
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(c).slice(first, n_rows) for c in ("doc_id", "text_key")),
                        pa.array(n),
                        pa.array(whole.view(np.int64)),
                        pa.array(group.view(np.int64)),
                        prefix,
                        _parity_sketches(n_rows, rows, ids),
                    ],
                    ["doc_id", "text_key", "n", "class", "group", "prefix", "sketch"],
                )

    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    schema = f"doc_id {kind}, text_key bigint, n bigint, class bigint, group bigint, prefix array<bigint>, sketch array<bigint>"
    return keyed.mapInArrow(build, schema)


def _whole_sets(docs: DataFrame, keys: DataFrame, size: int) -> DataFrame:
    """(text_key, elements) of the texts with the given keys, one row per text."""
    wanted = docs.sparkSession.sparkContext.broadcast(build_filter(keys))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(passes(wanted.value, batch.column("text_key").to_numpy())))
            for first, n_rows, rows, ids in _sets(batch.column("text"), size):
                ends = np.r_[0, np.cumsum(np.bincount(rows, minlength=n_rows))].astype(np.int32)
                sets = pa.ListArray.from_arrays(pa.array(ends), pa.array(ids.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column("text_key").slice(first, n_rows), sets], ["text_key", "ids"])

    keyed = docs.select(F.xxhash64("text").alias("text_key"), "text")
    return keyed.mapInArrow(build, "text_key bigint, ids array<bigint>").join(keys, "text_key", "left_semi").dropDuplicates(["text_key"])


def _verify(docs: DataFrame, pairs: DataFrame, classes: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of the class pairs (a, b) whose whole sets are similar enough."""
    one, two = (
        classes.select(F.col("class").alias(x), F.col("n").alias(f"n_{x}"), F.col("text_key").alias(f"key_{x}"), F.col("sketch").alias(f"sketch_{x}"))
        for x in "ab"
    )
    apart = F.aggregate(
        F.zip_with("sketch_a", "sketch_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, x: total + x
    )
    sized = materialize(
        pairs.join(one, "a")
        .join(two, "b")
        .where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
        .where((100 + percent) * apart <= (100 - percent) * (F.col("n_a") + F.col("n_b")))
        .drop("sketch_a", "sketch_b"),
        "ngram-pairs",
    )
    keys = materialize(sized.select(F.col("key_a").alias("text_key")).union(sized.select("key_b")).distinct(), "ngram-keys")
    sets = materialize(_whole_sets(docs, keys, size), "ngram-sets")
    left = sized.join(sets.toDF("key_a", "ids_a"), "key_a")
    common = left.join(sets.toDF("key_b", "ids_b"), "key_b").select(
        "a", "b", "n_a", "n_b", F.size(F.array_intersect("ids_a", "ids_b")).alias("common")
    )
    links = materialize(
        common.where(100 * F.col("common") >= percent * (F.col("n_a") + F.col("n_b") - F.col("common"))).select("a", "b"), "ngram-links"
    )
    discard(sized, keys, sets)
    return links


def similar_documents(docs: DataFrame, *, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by sets of word n-grams with a Jaccard similarity of ``percent`` or more.

    Returns doc_id, n_shingles (size of the set) and component_id, the smallest doc_id reachable
    over links.  Words are split at ASCII blanks and A-Z count as a-z.  A text with fewer than
    ``size`` words has one n-gram of them all.  Texts that are NULL or without words have empty sets
    and are linked with nothing.  Repeated rows are returned as often as they occur; rows
    sharing a doc_id are linked only by their texts.  Documents with a NULL doc_id take part and get the
    component's smallest known id.  Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    prefixed = materialize(_prefixes(docs, size, percent), "ngram-prefixes")
    classes = materialize(
        prefixed.where("n > 0").groupBy("class").agg(F.min("text_key").alias("text_key"), F.min("n").alias("n"), F.min("group").alias("group"), F.first("sketch").alias("sketch")),
        "ngram-classes",
    )
    heads = classes.groupBy("group").agg(F.min("class").alias("head"), F.count("*").alias("members"))
    spread = (
        prefixed.where("n > 0").select("group", "prefix").dropDuplicates(["group"]).select("group", F.explode("prefix").alias("token"))
    )
    least = F.expr("min(group) over (partition by token)")
    most = F.expr("max(group) over (partition by token)")
    tokens = materialize(
        spread.select("token", "group", least.alias("first"), most.alias("last")).where("first < last").select("token", "group"), "ngram-tokens"
    )

    leaders = heads.select("group", F.col("head"))
    stars = star_pairs(tokens.select("token", F.col("group").alias("item")))
    stars = stars.join(leaders.toDF("a", "head_a"), "a").join(leaders.toDF("b", "head_b"), "b").select(F.col("head_a").alias("a"), F.col("head_b").alias("b"))
    inside = classes.join(heads.where("members > 1"), "group").where("class != head").select(F.col("head").alias("a"), F.col("class").alias("b"))
    links = _verify(docs, stars.union(inside), classes, size, percent)

    found = connected_components(links).withColumnRenamed("node", "class")
    members = materialize(
        classes.select("class", "group", "n", *_folded(F.col("sketch")))
        .join(found, "class", "left")
        .join(heads.select("group", "members"), "group")
        .withColumn("component", F.coalesce("component", "class")),
        "ngram-members",
    )
    places = members.join(tokens, "group").select("token", F.col("class").alias("item"))
    alone = members.where("members > 1").select(F.xxhash64("group", F.lit("group")), "class")
    items = members.drop("group", "members").withColumnRenamed("class", "item")
    maybe = open_pairs(places.union(alone), items, percent, lambda n_a, n_b: F.floor((100 - percent) * (n_a + n_b) / (100 + percent)))
    discard(tokens, members)
    more = _verify(docs, maybe, classes, size, percent)
    discard(maybe, classes)
    joined = connected_components(links.union(more)).withColumnRenamed("node", "class")

    placed = prefixed.select("doc_id", "n", "class").join(joined, "class", "left").withColumn("component", F.coalesce("component", "class"))
    names = placed.where("n > 0").groupBy("component").agg(F.min("doc_id").alias("least"))
    return placed.join(names, "component", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id")
    )
