"""Language identification with bit-sliced Bloom filters over letter n-grams.

Training counts the n-grams of every labelled text.  An n-gram belongs to a
language when it is frequent there, absolutely and against the language that
uses it most, so stray foreign passages do not blur the filters.  The filters of all languages
share their hash functions and lie side by side: slot ``i`` holds one bit per
language, in as many 64-bit words as the languages need, and the AND of an n-gram's
slots names all languages containing it at once.  A text is given to the language with most of its n-grams after the
share that its filter accepts by chance is taken off.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercantile.llm.storage import materialize
from mercantile.llm.text_arrays import mix, slices

NGRAM = 4
#: An n-gram needs this share of a language's n-grams, which bounds each filter to its inverse in entries.
LEAST_SHARE = 1e-5
#: ... and this part of the largest share that any language gives it.
LEAST_OF_BEST = 0.3
SLOTS = 1 << 20
HASHES = 3
#: Languages per filter word; further languages take further words.
WORD = 64


def _letters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case letters as code points with single blanks between words, their rows, and which rows hold a letter."""
    text = data.tobytes().decode("utf-8", "replace")
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    lead = np.cumsum((data & 0xC0) != 0x80)
    ends = np.r_[0, lead][offsets]
    used, which = np.unique(points, return_inverse=True)
    folded = np.array([ord(c.lower()[0]) if (c := chr(p)).isalpha() else 32 for p in used], np.uint64)
    points = folded[which]
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(ends))
    letter = points != 32
    has = np.zeros(len(offsets) - 1, bool)
    has[rows[letter]] = True
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    return points[keep], rows[keep], has


def ngrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and row of every n-gram, and which rows hold a letter."""
    points, rows, has = _letters(data, offsets)
    if len(points) < NGRAM:
        return np.empty(0, np.uint64), np.empty(0, np.int64), has
    joined = np.zeros(len(points) - NGRAM + 1, np.uint64)
    for k in range(NGRAM):
        joined = joined << np.uint64(16) ^ points[k : k + len(joined)]
    same = rows[: len(joined)] == rows[NGRAM - 1 :]
    return mix(joined[same]), rows[: len(joined)][same], has


def count_ngrams(docs: DataFrame) -> DataFrame:
    """Occurrences of every n-gram per language over all rows with a language: (lang, ngram, n)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            code = langs.indices.to_numpy(zero_copy_only=False)
            for first, data, offsets in slices(batch.column("text")):
                grams, rows, _ = ngrams(data, offsets)
                for c in np.unique(code[first : first + len(offsets) - 1]):
                    found, n = np.unique(grams[code[first + rows] == c], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([langs.dictionary[int(c)].as_py()] * len(found), pa.string()), pa.array(found.view(np.int64)), pa.array(n)],
                        ["lang", "ngram", "n"],
                    )

    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    return labelled.mapInArrow(count, "lang string, ngram bigint, n bigint").groupBy("lang", "ngram").agg(F.sum("n").alias("n"))


def train(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages, the one with most text first, and the slots of their filters: one row of words per 64 languages.

    What reaches the driver is up to ``1 / LEAST_SHARE`` n-grams per language, however much text there is.
    """
    counts = materialize(count_ngrams(docs), "language-ngrams")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    shares = counts.join(totals, "lang").select("lang", "ngram", "total", (F.col("n") / F.col("total")).alias("share")).where(F.col("share") >= LEAST_SHARE)
    best = shares.groupBy("ngram").agg(F.max("share").alias("best"))
    members = (
        shares.join(best, "ngram").where(F.col("share") >= LEAST_OF_BEST * F.col("best")).select("lang", "ngram", "total").toArrow()
    )
    sizes = dict(zip(members.column("lang").to_pylist(), members.column("total").to_pylist(), strict=True))
    langs = sorted(sizes, key=lambda x: (-sizes[x], x))
    slots = np.zeros((max(1, -(-len(langs) // WORD)), SLOTS), np.uint64)
    number = {lang: i for i, lang in enumerate(langs)}
    of = np.array([number[x] for x in members.column("lang").to_pylist()], np.int64)
    bits = np.left_shift(np.uint64(1), (of % WORD).astype(np.uint64))
    for at in positions(members.column("ngram").to_numpy().view(np.uint64)):
        np.bitwise_or.at(slots, (of // WORD, at), bits)
    return langs, slots


def positions(grams: np.ndarray) -> list[np.ndarray]:
    """Slots of each n-gram, one array per hash function."""
    return [(grams >> np.uint64(20 * k)).astype(np.int64) & (SLOTS - 1) for k in range(HASHES)]


def identify_languages(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Predicted language of every row of ``docs``, learned from ``training`` (text, lang).

    Adds lang_pred and score, the winner's part of the corrected counts (0 to 1), to doc_id.
    A NULL text, or one without a letter, is ``und`` with score 0.  A text too short for an
    n-gram, or with none that is known, gets the language with most training text and score 0;
    ties go to the same side.  Without any training rows every text is ``und``.  Each row is
    judged alone, so repeated rows agree and nothing is joined.
    """
    langs, slots = train(training)
    places = [(i // WORD, np.uint64(1 << i % WORD)) for i in range(len(langs))]
    accepted = np.array([np.count_nonzero(slots[word] & bit) / SLOTS for word, bit in places]) ** HASHES
    model = docs.sparkSession.sparkContext.broadcast((langs, slots))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, table = model.value
        labels = np.array([*names, "und"], object)
        for batch in batches:
            for first, data, offsets in slices(batch.column("text")):
                n = len(offsets) - 1
                grams, rows, has = ngrams(data, offsets)
                known = np.full((len(table), len(grams)), ~np.uint64(0))
                for at in positions(grams):
                    known &= table[:, at]
                total = np.bincount(rows, minlength=n)
                hits = np.zeros((n, max(1, len(names))))
                for i, (word, bit) in enumerate(places):
                    raw = np.bincount(rows[(known[word] & bit) != 0], minlength=n)
                    hits[:, i] = np.maximum(0, (raw - accepted[i] * total) / (1 - accepted[i]))
                best = np.where(has & bool(names), hits.argmax(1), len(names))
                score = np.where(best < len(names), hits.max(1) / np.maximum(hits.sum(1), 1e-9), 0.0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, n), pa.array(labels[best], pa.string()), pa.array(np.clip(score, 0, 1))],
                    ["doc_id", "lang_pred", "score"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")
