"""Mix sources to target weights by repeating or leaving out whole documents.

Each source gets a target number of words.  Its documents start with the same
expected number of copies, target over source size, of which the whole part is
certain.  The fractional rest is rounded by the pivotal method: two documents
at a time pass words between them at random until one of the two has a whole
number of copies.  The words of a source stay constant in every step and each
document keeps its expected copies, so the mix meets the targets to within one
document per source.

The pairing runs as a reduction tree: small blocks of documents are settled
side by side, each block leaves at most one undecided document, and these form
the blocks of the next level.  Blocks take their longest documents first, so
that what stays undecided to the end is short.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercantile.llm.storage import materialize
from mercantile.llm.words import BLANKS

BLOCK = 64
_SLICES = 1024


def count_words(text: Column) -> Column:
    """Number of words of a text, 0 for NULL."""
    trimmed = F.btrim(text, F.lit(BLANKS))
    return F.when(trimmed.isNull() | (trimmed == ""), F.lit(0)).otherwise(F.size(F.split(trimmed, r"[\x20\x09-\x0D]+"))).cast("long")


def source_targets(
    sizes: DataFrame, *, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, max_copies: float = 2.0
) -> DataFrame:
    """Words each source contributes, from one row (source, source_size) per source.

    Sources in code-point order, NULL last, take ``weights`` in turn.  Together they get
    ``share`` times all words; none gets more than ``max_copies`` times its own, and what it
    cannot take goes to the others by weight.  That is the level at which
    ``min(cap, level * weight)`` sums to the total, found in order of cap over weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighted = sizes.select(
        "source",
        "source_size",
        F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (turn + 1).cast("int")).alias("weight"),
        (F.col("source_size") * F.lit(float(max_copies))).alias("cap"),
    )
    full_at = F.col("cap") / F.col("weight")
    fills = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    levels = (
        weighted.withColumn("full_at", full_at)
        .withColumn("wanted", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("capped", F.sum("cap").over(fills) - F.col("cap"))
        .withColumn("open", F.sum("weight").over(everything) - F.sum("weight").over(fills) + F.col("weight"))
        .withColumn("level", (F.col("wanted") - F.col("capped")) / F.col("open"))
    )
    reached = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything)
    return levels.withColumn("reached", reached).select(
        "source", "source_size", F.least("cap", F.coalesce(F.col("reached") * F.col("weight"), F.col("cap"))).alias("target")
    )


def _pair(kept: Column, x: Column, level: int, seed: int) -> Column:
    """Pair the undecided document ``kept`` with ``x``: one of them gets share 0 or 1, the other stays undecided."""
    a, b = kept["share"] * kept["size"], x["share"] * x["size"]
    to_x = F.least(a, x["size"] - b)
    to_kept = F.least(b, kept["size"] - a)
    draw = F.pmod(F.xxhash64(kept["key"], x["key"], F.lit(level), F.lit(seed)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    give = draw * (to_x + to_kept) < to_kept
    kept_ends = F.when(give, a <= x["size"] - b).otherwise(kept["size"] - a <= b)

    def doc(d, share):
        return F.struct(d["key"].alias("key"), d["n"].alias("n"), d["size"].alias("size"), share.alias("share"))

    kept_share = F.when(give, (a - to_x) / kept["size"]).otherwise((a + to_kept) / kept["size"])
    x_share = F.when(give, (b + to_x) / x["size"]).otherwise((b - to_kept) / x["size"])
    settled_share = F.when(kept_ends, F.when(give, F.lit(0.0)).otherwise(F.lit(1.0))).otherwise(
        F.when(give, F.lit(1.0)).otherwise(F.lit(0.0))
    )
    open_doc = F.when(kept_ends, doc(x, x_share)).otherwise(doc(kept, kept_share))
    settled = F.when(kept_ends, doc(kept, settled_share)).otherwise(doc(x, settled_share))
    return F.struct(open_doc.alias("open"), settled.alias("settled"))


def _settle_blocks(shares: DataFrame, level: int, seed: int) -> DataFrame:
    """One level of the tree: per block an array of documents, the last of them still undecided."""
    order = [F.col("order"), F.col("key"), F.col("size"), F.col("n")]
    sliced = shares.withColumn("order", F.xxhash64("key", F.lit(level), F.lit(seed))).withColumn(
        "slice", F.pmod("order", F.lit(max(1, _SLICES // BLOCK**level)))
    )
    place = F.row_number().over(Window.partitionBy("source", "slice").orderBy(*order))
    blocks = (
        sliced.withColumn("block", F.floor((place - 1) / BLOCK))
        .groupBy("source", "slice", "block")
        .agg(F.array_sort(F.collect_list(F.struct(-F.col("size"), "key", "size", "n", "share"))).alias("docs"))
    )
    first = F.col("docs")[0]
    start = F.struct(first["key"].alias("key"), first["n"].alias("n"), first["size"].alias("size"), first["share"].alias("share"))

    def step(state, x):
        return F.transform(
            F.array(_pair(state["open"], x, level, seed)),
            lambda p: F.struct(p["open"].alias("open"), F.concat(state["done"], F.array(p["settled"])).alias("done")),
        )[0]

    kind = "array<struct<key:bigint,n:bigint,size:double,share:double>>"
    folded = F.aggregate(
        F.slice("docs", 2, BLOCK), F.struct(start.alias("open"), F.array().cast(kind).alias("done")), step
    )
    return blocks.select("source", folded.alias("r"))


def _round_shares(shares: DataFrame, seed: int) -> DataFrame:
    """Whole shares, 0 or 1, for documents (source, key, n, size, share) whose shares lie strictly between."""
    done, level = [], 0
    while True:
        blocks = materialize(_settle_blocks(shares, level, seed), "mixing-level")
        done.append(blocks.select("source", F.explode("r.done").alias("d")).select("source", "d.*"))
        shares = blocks.select("source", "r.open.*")
        level += 1
        most = shares.groupBy("source").count().agg(F.max("count")).first()[0]
        if (most or 0) <= 1:
            break
    draw = F.pmod(F.xxhash64("key", F.lit(level), F.lit(seed)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    last = shares.withColumn("share", (draw < F.col("share")).cast("double"))
    for part in done:
        last = last.unionByName(part)
    return last


def mix_sources(
    docs: DataFrame,
    *,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    max_copies: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Number of copies of every document in a mix that meets the target of each source.

    Returns doc_id, source, size (words), source_size, target, copies and taken (words the
    mix takes, repeats counted); other columns of ``docs`` are ignored.  NULL and blank texts
    have no words and are never taken.  Rows of equal id, source and size cannot be told
    apart: they are drawn one by one and share their copies out among themselves.  The draw
    depends on ids and ``seed`` alone, so reruns agree.  An empty table gives an empty mix.
    """
    sized = materialize(docs.select("doc_id", "source", count_words(F.col("text")).alias("size")), "mixing-sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = materialize(
        source_targets(totals, weights=weights, share=share, max_copies=max_copies).withColumnRenamed("source", "of"),
        "mixing-targets",
    )
    same_rows = Window.partitionBy("source", "key", "doc_id", "size").orderBy("size")
    placed = sized.join(targets, F.col("source").eqNullSafe(F.col("of")), "left").drop("of").withColumn(
        "ratio", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    )
    numbered = (
        placed.withColumn("key", F.xxhash64("doc_id", "size"))
        .withColumn("n", F.row_number().over(same_rows).cast("long"))
        .withColumn("whole", F.floor("ratio"))
        .withColumn("share", F.col("ratio") - F.floor("ratio"))
    )
    open_docs = numbered.where((F.col("size") > 0) & (F.col("share") > 0)).select(
        "source", F.xxhash64("key", "n").alias("key"), "n", F.col("size").cast("double").alias("size"), "share"
    )
    drawn = _round_shares(open_docs, seed).select(
        F.col("source").alias("of"), F.col("key").alias("drawn_key"), F.col("share").cast("long").alias("extra")
    )
    copies = F.when(F.col("size") > 0, F.col("whole") + F.coalesce("extra", F.lit(0))).otherwise(F.lit(0)).cast("long")
    return (
        numbered.join(
            drawn, F.col("source").eqNullSafe(F.col("of")) & (F.xxhash64("key", "n") == F.col("drawn_key")), "left"
        )
        .withColumn("copies", copies)
        .select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )
