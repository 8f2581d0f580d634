"""Quality rules whose limits follow the data instead of fixed cutoffs.

Every document gets a few measures of its text.  For each language and source,
mergeable quantile sketches summarise the measures of the documents that pass
the basic rules; the sketches also merge into one per language, which small
groups borrow.  A document is rejected when a measure lies far outside the
middle half of its group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercantile.llm.storage import materialize
from mercantile.llm.words import let, words

#: Measures judged against their group, with the least spread each is given: groups of nearly equal
#: documents would otherwise reject harmless differences.
MEASURES = {
    "mean_word_chars": 1.0,
    "symbols_per_word": 0.05,
    "dup_line_share": 0.1,
    "repeat_word_share": 0.1,
}

_POSITION_BITS = 24


def _same_window(w: Column, a: Column, b: Column) -> Column:
    """Whether the three words from positions ``a`` and ``b`` are equal."""
    same = [F.get(w, a + k) == F.get(w, b + k) for k in range(3)]
    return F.coalesce(same[0] & same[1] & same[2], F.lit(False))


def repeated_words(w: Column) -> Column:
    """Number of words inside three-word windows that occur at least twice in the array ``w``.

    Each window becomes one long, its hash above its position, so that one sort of
    plain numbers brings equal windows together; the words themselves decide.
    """
    mask = (1 << _POSITION_BITS) - 1

    def packed(w):
        starts = F.sequence(F.lit(0), F.size(w) - 3)
        return F.sort_array(F.transform(starts, lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).bitwiseAND(~mask).bitwiseOR(i.cast("long"))))

    def position(x):
        return x.bitwiseAND(mask).cast("int")

    def close(x, y):
        return F.shiftright(x.bitwiseXOR(y), _POSITION_BITS) == 0

    def repeats(w, s):
        def kept(x, i):
            before, after = F.get(s, i - 1), F.get(s, i + 1)
            return (close(x, before) & _same_window(w, position(x), position(before))) | (
                close(x, after) & _same_window(w, position(x), position(after))
            )

        return F.sort_array(F.transform(F.filter(s, kept), position))

    def covered(p):
        return F.aggregate(
            F.transform(p, lambda x, j: F.least(F.lit(3), F.coalesce(F.get(p, j + 1) - x, F.lit(3)))),
            F.lit(0).cast("long"),
            lambda total, x: total + x,
        )

    found = let(w, lambda v: let(packed(v), lambda s: let(repeats(v, s), covered)))
    return F.when(F.size(w) >= 3, found).otherwise(F.lit(0).cast("long"))


def measure(docs: DataFrame) -> DataFrame:
    """Text measures of every document: the id, language and source with one column per measure."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    base = docs.select(
        "doc_id",
        "lang",
        "source",
        words(F.col("text")).alias("w"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup"))).alias("lines"),
    )
    counted = base.select(
        "doc_id",
        "lang",
        "source",
        F.size("w").cast("long").alias("n_words"),
        F.length(F.array_join("w", "")).cast("long").alias("word_chars"),
        "n_symbols",
        F.col("lines.n").cast("long").alias("n_lines"),
        F.col("lines.dup").cast("long").alias("n_dup_lines"),
        repeated_words(F.col("w")).alias("n_repeat_words"),
    )
    n = F.greatest(F.col("n_words"), F.lit(1))
    return counted.select(
        "*",
        ((F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))).alias("base_failed"),
        (F.col("word_chars") / n).alias("mean_word_chars"),
        (F.col("n_symbols") / n).alias("symbols_per_word"),
        (F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1))).alias("dup_line_share"),
        (F.col("n_repeat_words") / n).alias("repeat_word_share"),
    )


def adaptive_limits(measured: DataFrame, *, spread: float = 6.0, min_docs: int = 200) -> DataFrame:
    """Lowest and highest accepted value of each measure per language and source.

    The range is the middle half of the group, widened on both sides by
    ``spread`` times its width.  Groups of fewer than ``min_docs`` documents
    use the merged sketches of their language.
    """
    good = measured.where(~F.col("base_failed"))
    sketches = materialize(
        good.groupBy("lang", "source").agg(
            F.count("*").alias("n"), *(F.kll_sketch_agg_double(m).alias(m) for m in MEASURES)
        ),
        "quality-sketches",
    )
    by_lang = sketches.groupBy("lang").agg(*(F.kll_merge_agg_double(m).alias(f"{m}_lang") for m in MEASURES))
    joined = sketches.join(by_lang.withColumnRenamed("lang", "of_lang"), F.col("lang").eqNullSafe(F.col("of_lang")))
    limits = []
    for m, least in MEASURES.items():
        sketch = F.when(F.col("n") >= min_docs, F.col(m)).otherwise(F.col(f"{m}_lang"))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        width = spread * F.greatest(high - low, F.lit(least))
        limits.append(F.struct((low - width).alias("low"), (high + width).alias("high")).alias(f"{m}_limit"))
    return joined.select("lang", "source", *limits)


def apply_quality_rules(docs: DataFrame, *, spread: float = 6.0, min_docs: int = 200) -> DataFrame:
    """Judge every document by the basic rules and by the limits of its language and source.

    A NULL text counts as empty and fails the basic rules, as does any text under
    50 words.  NULL languages and sources form groups of their own.  A group none of
    whose documents passes the basic rules has no limits and needs none.  Repeated
    rows are judged alike and all returned; further columns of ``docs`` are ignored.
    """
    measured = materialize(measure(docs), "quality-measures")
    limits = adaptive_limits(measured, spread=spread, min_docs=min_docs).withColumnsRenamed(
        {"lang": "of_lang", "source": "of_source"}
    )
    inside = F.lit(True)
    for m in MEASURES:
        inside = inside & F.coalesce(F.col(m).between(F.col(f"{m}_limit.low"), F.col(f"{m}_limit.high")), F.lit(True))
    return (
        measured.join(
            limits,
            F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")),
            "left",
        )
        .withColumn("kept", ~F.col("base_failed") & inside)
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lang", "source", *MEASURES)
    )
