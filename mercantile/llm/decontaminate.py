"""Find benchmark passages inside documents, exact or slightly edited.

Windows as long as the benchmark items are embedded by random walks over their words: a
walk copies the current word and moves on or stays by a coin that the word itself
decides.  After an edit two walks soon fall into step again, so a small edit distance
becomes a small Hamming distance, and hashes of a few sampled places of the walk agree
for near passages.  Several walks, each with its own coins and places, raise the recall.
What agrees is confirmed by the edit distance of the two texts.

Only windows that begin like some item, by one three-word run among their first words,
are embedded; everything else cannot align with an item.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercantile.llm.key_filter import build_filter, passes
from mercantile.llm.storage import materialize
from mercantile.llm.text_arrays import is_blank, mix, slices, word_hashes

#: Items are embedded up to the largest of these numbers of words that they reach.
WINDOWS = (3, 6, 12, 24, 48)
WALKS = 8
PLACES = 5
#: A window may begin with up to this many words changed.
LEAD = 6


def _runs(hashes: np.ndarray) -> np.ndarray:
    """Hash of the three-word run at every word; runs past the end wrap and match nothing real."""
    return mix(hashes + np.roll(hashes, -1) * np.uint64(3) + np.roll(hashes, -2) * np.uint64(5))


def _walk_keys(hashes: np.ndarray, last: np.ndarray, starts: np.ndarray, words: int) -> list[np.ndarray]:
    """One key per walk for the windows of ``words`` words at ``starts``; ``last`` is the last word of each text."""
    keys = []
    for walk in range(WALKS):
        places = np.random.default_rng([walk, words]).choice(2 * words - 2, min(PLACES, 2 * words - 2), replace=False)
        at = starts.copy()
        key = np.full(len(starts), words * WALKS + walk, np.uint64)
        for step in range(int(places.max()) + 1):
            word = np.where(at - starts < words, hashes[np.minimum(at, last)], np.uint64(0))
            if step in places:
                key = mix(key * np.uint64(31) + word)
            at += (mix(word + np.uint64(1000 * walk + step)) & np.uint64(1)).astype(np.int64)
        keys.append(key)
    return keys


def _words_of(column: pa.Array) -> Iterator[tuple]:
    """Per slice: first row, bytes, offsets, then hash, row and first byte of each word, and each word's last neighbour."""
    for first, data, offsets in slices(column):
        hashes, rows, begins = word_hashes(data, offsets)
        if len(hashes):
            yield first, data, offsets, hashes, rows, begins, np.searchsorted(rows, rows, "right") - 1


def _item_keys(items: DataFrame) -> DataFrame:
    """(item_id, item, item_words, key) for every walk over the beginning of every item."""
    kind = items.schema["item_id"].dataType.simpleString()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, _, hashes, rows, _, last in _words_of(batch.column("text")):
                starts = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
                length = last[starts] - starts + 1
                for i, words in enumerate(WINDOWS):
                    most = WINDOWS[i + 1] if i + 1 < len(WINDOWS) else 1 << 60
                    at = starts[(length >= words) & (length < most)]
                    for key in _walk_keys(hashes, last[at], at, words) if len(at) else ():
                        taken = pa.array(first + rows[at])
                        columns = [batch.column("item_id").take(taken), batch.column("text").take(taken), pa.array(last[at] - at + 1), pa.array(key.view(np.int64))]
                        yield pa.RecordBatch.from_arrays(columns, ["item_id", "item", "item_words", "key"])

    return items.select("item_id", "text").mapInArrow(build, f"item_id {kind}, item string, item_words bigint, key bigint")


def _item_runs(items: DataFrame) -> DataFrame:
    """Hashes of the three-word runs among the first words of every item."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, _, hashes, rows, _, last in _words_of(batch.column("text")):
                place = np.arange(len(rows)) - np.searchsorted(rows, rows, "left")
                kept = (place < LEAD) & (np.arange(len(rows)) + 2 <= last)
                yield pa.RecordBatch.from_arrays([pa.array(_runs(hashes)[kept].view(np.int64))], ["run"])

    return items.select("text").mapInArrow(build, "run bigint").distinct()


def _windows(docs: DataFrame, runs: np.ndarray, keys: np.ndarray, longest: int) -> DataFrame:
    """(doc_id, start, key, window) for windows whose key some item may have.

    Windows begin at any word of the whole text and hold ``longest`` bytes, blanks between two words counting as one.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    sent = docs.sparkSession.sparkContext.broadcast((runs, keys))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run_filter, key_filter = sent.value
        for batch in batches:
            for first, data, offsets, hashes, rows, begins, last in _words_of(batch.column("text")):
                known = passes(run_filter, _runs(hashes).view(np.int64))
                near = known.copy()
                for k in range(1, LEAD):
                    near[:-k] |= known[k:]
                starts = np.flatnonzero(near)
                place = np.r_[0, np.cumsum(np.add.reduceat(~is_blank(data), begins, dtype=np.int64) + 1)[:-1]]
                for words in WINDOWS:
                    at = starts[last[starts] - starts + 1 >= words]
                    for key in _walk_keys(hashes, last[at], at, words) if len(at) else ():
                        hit = passes(key_filter, key.view(np.int64))
                        found = at[hit]
                        if not len(found):
                            continue
                        final = np.searchsorted(place, place[found] + longest) - 1
                        ends = np.minimum(begins[final] + place[found] + longest - place[final], offsets[rows[found] + 1])
                        texts = [b" ".join(data[b:e].tobytes().split()).decode("utf-8", "ignore") for b, e in zip(begins[found], ends, strict=True)]
                        columns = [batch.column("doc_id").take(pa.array(first + rows[found])), pa.array(begins[found]), pa.array(key[hit].view(np.int64)), pa.array(texts, pa.string())]
                        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "key", "window"])

    return docs.select("doc_id", "text").mapInArrow(build, f"doc_id {kind}, start bigint, key bigint, window string")


def contaminated(docs: DataFrame, items: DataFrame, *, percent: int = 80) -> DataFrame:
    """(doc_id, item_id, similarity) for every document that holds a passage like a benchmark item.

    ``similarity`` is the best one found, 1 minus edit distance over item length, and at least
    ``percent``/100.  Case and the kind of blanks between words do not count.  Items of fewer than
    three words say nothing about a benchmark and are not searched; NULL texts match nothing.  Repeated
    documents or items give one row per pair of ids; NULL ids are kept as ids.
    """
    item_keys = materialize(_item_keys(items), "benchmark-keys")
    longest = item_keys.agg(F.max(F.octet_length("item"))).first()[0]
    if longest is None:
        return docs.select("doc_id").join(items.select("item_id"), F.lit(False)).withColumn("similarity", F.lit(0.0))
    runs, keys = build_filter(_item_runs(items)), build_filter(item_keys.select("key").distinct())
    longest += 4 * ((100 - percent) * longest // 100 + 1)  # an edit may put in a character of four bytes
    windows = materialize(_windows(docs, runs, keys, longest), "benchmark-windows")
    met = windows.join(item_keys, "key").select("doc_id", "start", "window", "item_id", "item").distinct()

    def plain(text: str):
        return F.lower(F.regexp_replace(F.btrim(text), r"[\x20\x09-\x0D]+", " "))

    both = met.select("doc_id", "item_id", plain("item").alias("item"), plain("window").alias("window"))
    apart = F.levenshtein(F.expr("substr(window, 1, length(item))"), F.col("item"))
    return (
        both.withColumn("similarity", 1 - apart / F.length("item"))
        .where(F.col("similarity") >= percent / 100)
        .groupBy("doc_id", "item_id")
        .agg(F.max("similarity").alias("similarity"))
    )
