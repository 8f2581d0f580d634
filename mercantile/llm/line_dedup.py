"""Remove lines that repeat, word for word or nearly, across a corpus.

Lines are normalised to their words without case and punctuation; equal ones are one
line.  Two lines within the edit distance always share a run of a few words.  Lines meet on
a sample of their runs, drawn so that lines with many runs in common draw the same ones;
lines of up to about a dozen words draw nearly all.  A word-level edit distance confirms
what meets.  Of each connected group one occurrence stays, the first by document id and
line number.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercantile.llm.components import connected_components, open_pairs, star_pairs
from mercantile.llm.storage import discard, materialize

#: Runs drawn from each line.  Of lines at 80% about a quarter of all runs are common, so 12 miss one pair in 30.
DRAWS = 12
LONGEST_RUN = 4
_DRAWN = tuple(f"draw_{i}" for i in range(DRAWS))
_SKETCH_LONGS = 8
_BITS = tuple(f"bits_{i}" for i in range(_SKETCH_LONGS))
_BITMAP_LONGS = 1 << 18

_PUNCTUATION = r"[\x21-\x2F\x3A-\x40\x5B-\x60\x7B-\xBF\u2010-\u205E]+"


def _lines(docs: DataFrame, least_words: int) -> DataFrame:
    """Every line of at least ``least_words`` words: document, line number, key and words in lower case, without punctuation."""
    bare = F.lower(F.regexp_replace(F.coalesce("text", F.lit("")), _PUNCTUATION, ""))
    found = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.posexplode(F.split(bare, "\n")).alias("line_no", "line"))
    split = found.select("doc_id", "text_key", "line_no", F.split(F.btrim("line"), " ").alias("words"))
    return split.where(F.size("words") >= least_words).select("doc_id", "text_key", "line_no", F.xxhash64("words").alias("line"), "words")


def run_sizes(percent: int, least_words: int) -> list[tuple[int, int, int]]:
    """(size, from, to): lines of ``from`` to ``to`` words need runs of ``size`` words to meet all lines like them.

    k edits leave at most k + 1 unchanged runs, so the longest has at least (n - k) / (k + 1) of the n
    words of the longer line.
    """
    far = 100 * LONGEST_RUN

    def longest(n: int) -> int:
        edits = (100 - percent) * n // 100
        return max(1, min(LONGEST_RUN, -(-(n - edits) // (edits + 1))))

    sizes, least = {}, LONGEST_RUN
    for n in range(far, least_words - 1, -1):
        least = min(least, longest(n))
        sizes.setdefault(least, []).append(n)
    return [(size, -(-percent * min(ns) // 100), max(ns) if max(ns) < far else 1 << 30) for size, ns in sizes.items()]


def _sketched(lines: DataFrame, percent: int, least_words: int) -> DataFrame:
    """``lines`` with, in place of the words, their number n, the runs drawn (draw_0..) and a sketch (bits_0..).

    Each bit of the sketch is the parity of the number of words in its hash range.
    The runs with the smallest hashes are drawn, so lines with many runs in common draw the same ones.
    """
    n, hashes = F.col("n"), F.col("hashes")

    def runs(size: int) -> Column:
        first = F.slice(hashes, 1, n - size + 1)
        return F.transform(first, lambda word, i: F.xxhash64(word, *(F.get(hashes, i + k) for k in range(1, size))))

    none = F.array().cast("array<bigint>")
    fitting = F.concat(*(F.when(n.between(low, high), runs(size)).otherwise(none) for size, low, high in run_sizes(percent, least_words)))

    def bits(part: int) -> Column:
        own = F.filter(hashes, lambda h: h.bitwiseAND(F.lit(64 * (_SKETCH_LONGS - 1)).cast("long")) == F.lit(64 * part).cast("long"))
        one = F.lit(1).cast("long")
        return F.aggregate(own, F.lit(0).cast("long"), lambda parity, h: parity.bitwiseXOR(F.call_function("shiftleft", one, h.bitwiseAND(63).cast("int"))))

    at = ["text_key", "line"]
    hashed = lines.select(*at, F.size("words").alias("n"), F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    drawn = hashed.select(*at, "n", *(bits(i).alias(c) for i, c in enumerate(_BITS)), F.slice(F.sort_array(F.array_distinct(fitting)), 1, DRAWS).alias("runs"))
    return drawn.select(*at, "n", *_BITS, *(F.get("runs", F.lit(i)).alias(c) for i, c in enumerate(_DRAWN)))


def _most_apart(n_a: Column, n_b: Column, percent: int) -> Column:
    """Bits that may differ between the sketches of two lines: an edit takes one word away and adds one.

    Edits that make one line longer only add a word.
    """
    return 2 * F.floor((100 - percent) * F.greatest(n_a, n_b) / 100) - F.abs(n_a - n_b)


def _as_characters(words: Column) -> Column:
    """A string with one character per word, so that an edit distance counts words."""
    one = F.transform(words, lambda w: F.lpad(F.hex(F.pmod(F.xxhash64(w), F.lit(20_000)) + 0x4E00), 4, "0"))
    return F.decode(F.unhex(F.array_join(one, "")), "UTF-16BE")


def _may_hold(keys: DataFrame) -> Column:
    """Whether a text's key may be in the single column of ``keys``: a bitmap of 2 MB that never turns away a key.

    It fills up with very many keys and then lets more texts pass; an exact join follows.
    """
    bit = F.pmod(F.xxhash64("text_key"), F.lit(_BITMAP_LONGS * 64))
    one_bit = F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(63).cast("int"))
    words = keys.groupBy(F.shiftright(bit, 6).alias("at")).agg(F.bit_or(one_bit).alias("bits"))
    dense = keys.sparkSession.range(_BITMAP_LONGS).join(words, F.col("id") == F.col("at"), "left").select("id", F.coalesce("bits", F.lit(0)).alias("bits"))
    table = materialize(dense.agg(F.array_sort(F.collect_list(F.struct("id", "bits")))["bits"].alias("bitmap")), "line-bitmap")
    return F.get(table.scalar(), F.shiftright(bit, 6).cast("int")).bitwiseAND(one_bit) != 0


def _verify(docs: DataFrame, pairs: DataFrame, hashes: DataFrame, percent: int, least_words: int) -> DataFrame:
    """Pairs (a, b) of ``pairs`` with an edit similarity of at least ``percent``."""
    one, two = (hashes.select(F.col("line").alias(x), *(F.col(c).alias(f"{c}_{x}") for c in ("text_key", "n", *_BITS))) for x in "ab")
    apart = reduce(Column.__add__, (F.bit_count(F.col(f"{c}_a").bitwiseXOR(F.col(f"{c}_b"))) for c in _BITS))
    near = materialize(
        pairs.join(one, "a")
        .join(two, "b")
        .where(apart <= _most_apart(F.col("n_a"), F.col("n_b"), percent))
        .where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
        .select("a", "b", "text_key_a", "text_key_b", "n_a", "n_b"),
        "line-pairs",
    )
    wanted = materialize(near.select(F.col("a").alias("line"), F.col("text_key_a").alias("text_key")).union(near.select("b", "text_key_b")).distinct(), "line-wanted")
    holders = docs.withColumn("text_key", F.xxhash64("text")).where(_may_hold(wanted.select("text_key"))).select("doc_id", "text")
    texts = materialize(
        _lines(holders, least_words)
        .join(wanted, ["line", "text_key"], "left_semi")
        .select("line", _as_characters(F.col("words")).alias("words"))
        .dropDuplicates(["line"]),
        "line-texts",
    )
    both = near.join(texts.toDF("a", "words_a"), "a").join(texts.toDF("b", "words_b"), "b")
    most_edits = F.floor((100 - percent) * F.greatest("n_a", "n_b") / 100).cast("int")
    edits = F.call_function("levenshtein", "words_a", "words_b", most_edits)  # -1 beyond the limit
    links = materialize(both.where(edits >= 0).select("a", "b"), "line-links")
    discard(near, wanted, texts)
    return links


def repeated_lines(docs: DataFrame, *, percent: int = 80, least_words: int = 5) -> DataFrame:
    """Lines to remove: (doc_id, text_key, line_no), text_key being the xxhash64 of the text.

    Line numbers start at 0.  Lines with fewer than ``least_words`` words, blank ones included,
    are never removed.  Rows of equal doc_id and text are one document delivered twice and are treated
    alike.  NULL ids come first in the order that picks the occurrence to keep.
    """
    docs = docs.select("doc_id", "text")
    sketches = _sketched(_lines(docs, least_words), percent, least_words)
    drawn = materialize(sketches.groupBy("line").agg(*(F.min(c).alias(c) for c in ("text_key", "n", *_BITS, *_DRAWN))), "line-draws")
    placed = drawn.select("line", F.explode(F.array_compact(F.array(*_DRAWN))).alias("token"))
    met = placed.groupBy("token").agg(F.count("*").alias("items")).where("items > 1")
    tokens = materialize(placed.join(met.select("token"), "token").select("token", "line"), "line-tokens")
    # Lines that share no run with another meet nothing below.
    hashes = materialize(drawn.drop(*_DRAWN).join(tokens.select("line"), "line", "left_semi"), "line-sketches")
    discard(drawn)
    links = _verify(docs, star_pairs(tokens.select("token", F.col("line").alias("item"))), hashes, percent, least_words)

    linked = connected_components(links).withColumnRenamed("node", "line")
    members = hashes.select("line", "n", *_BITS).join(linked, "line", "left").select(
        F.col("line").alias("item"), F.coalesce("component", "line").alias("component"), "n", *_BITS
    )
    maybe = open_pairs(tokens.select("token", F.col("line").alias("item")), members, percent, lambda n_a, n_b: _most_apart(n_a, n_b, percent))
    links = links.union(_verify(docs, maybe, hashes, percent, least_words))
    discard(tokens, maybe)
    groups = connected_components(links).withColumnRenamed("node", "line")

    seen = materialize(
        _lines(docs, least_words).join(groups, "line", "left").select(
            F.coalesce("component", "line").alias("group"), F.struct("doc_id", "text_key", "line_no").alias("at")
        ),
        "line-places",
    )
    kept = seen.groupBy("group").agg(F.min("at").alias("kept"), F.count("*").alias("n")).where("n > 1")
    return seen.join(kept, "group").where("at != kept").select("at.*")


def dedup_lines(docs: DataFrame, *, percent: int = 80, least_words: int = 5) -> DataFrame:
    """``docs`` without the lines that repeat an earlier one, with n_lines and n_removed added.

    See :func:`repeated_lines` for what counts.  NULL texts stay NULL and have 0 lines; a text
    all of whose lines repeat becomes empty.  All other columns and every row are kept.
    """
    removed = materialize(repeated_lines(docs, percent=percent, least_words=least_words), "lines-removed")
    per_doc = removed.groupBy("doc_id", "text_key").agg(F.collect_set("line_no").alias("drop_lines")).toDF("of_doc", "of_text", "drop_lines")
    of_doc = F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.xxhash64("text") == F.col("of_text"))
    lines = F.split("text", "\n")
    kept = F.array_join(F.filter(lines, lambda x, i: ~F.array_contains("drop_lines", i)), "\n")
    old = [c for c in docs.columns if c not in ("text", "n_lines", "n_removed")]
    return docs.join(per_doc, of_doc, "left").select(
        *old,
        F.when(F.col("drop_lines").isNull(), F.col("text")).otherwise(kept).alias("text"),
        F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).cast("long").alias("n_lines"),
        F.coalesce(F.size("drop_lines"), F.lit(0)).cast("long").alias("n_removed"),
    )
