"""Hard negatives for training embeddings: rows of another label that score almost as well as a positive.

Scores are exact integer inner products, computed by float32 matrix products.  Vectors are reduced
modulo several small primes, so small that every sum of products stays below 2**24 and is exact in
float32.  The remainders of a score modulo all primes give the score itself by the Chinese remainder
theorem; there are as many primes as the longest vector needs.

Anchors meet all rows in cells of a grid: stripes of rows against blocks of anchors, both of bounded
size, whatever the number of rows that share a label.  A first pass finds every anchor's best rows of
its own label, a second one the best rows of other labels inside the score windows these open.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercantile.llm.storage import materialize

#: Rows and anchors that meet in one cell.
STRIPE = 1 << 16
BLOCK = 1 << 14
#: Scores held at once inside a cell.
HELD = 1 << 22
_EXACT = 1 << 24
#: Stands for a NULL id until the end; the largest number, so that it comes last in ties.
NO_ID = (1 << 63) - 1


def primes_for(dimension: int, bound: int) -> list[int]:
    """Largest primes whose remainders make exact float32 products, enough for scores from -bound to bound."""
    most = int(2 * (_EXACT / max(dimension, 1)) ** 0.5)  # remainders reach half a prime to both sides
    found: list[int] = []
    product = 1
    for n in range(min(most, 1 << 12), 2, -1):
        if product > 2 * bound:
            return found
        if all(n % d for d in range(2, int(n**0.5) + 1)):
            found.append(n)
            product *= n
    if product > 2 * bound:
        return found
    raise ValueError(f"no exact products for vectors of {dimension} components")


def residues(vectors: np.ndarray, primes: list[int]) -> list[np.ndarray]:
    """Per prime, the float32 remainders nearest to zero of integer ``vectors``."""
    out = []
    for p in primes:
        r = vectors % p
        out.append(np.where(r > p // 2, r - p, r).astype(np.float32))
    return out


def exact_scores(left: list[np.ndarray], right: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """int64 inner products of all pairs of rows, from their remainders.

    The score is built digit by digit in the mixed base of the primes.  Digits are taken nearest to
    zero, so the sign comes out by itself.
    """
    score = np.zeros((len(left[0]), len(right[0])), np.int64)
    base = 1
    for a, b, p in zip(left, right, primes, strict=True):
        digit = ((a @ b.T).astype(np.int64) - score) % p * pow(base, -1, p) % p
        score += np.where(digit > p // 2, digit - p, digit) * base
        base *= p
    return score


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Equally long lists of bigint as the rows of a matrix."""
    flat = column.combine_chunks()
    values = flat.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(flat), -1) if len(flat) else np.empty((0, 0), np.int64)


def _first(values: np.ndarray, count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row and column of the largest values of each row, then the next ones; ties by column.  Changes ``values``."""
    least = np.iinfo(np.int64).min
    every = np.arange(len(values))
    for _ in range(min(count, values.shape[1])):
        best = values.argmax(1)
        found = values[every, best] != least
        if not found.any():
            return
        yield every[found], best[found]
        values[every, best] = least


def _cell(primes: list[int], positives: int, negatives: int, key, rows: pa.Table, anchors: pa.Table) -> pa.Table:
    """Best rows of one cell for its anchors: of their own label, or of others where an anchor has windows."""
    out = {"anchor": [], "window": [], "vec_id": [], "copy": [], "score": []}
    if len(rows) and len(anchors):
        rows = rows.sort_by([("vec_id", "ascending"), ("copy", "ascending")])
        ids, copies, labels = (rows.column(c).to_numpy() for c in ("vec_id", "copy", "label"))
        right = residues(_matrix(rows.column("vector")), primes)
        step = max(1, HELD // len(rows))
        for start in range(0, len(anchors), step):
            part = anchors.slice(start, step)
            who, their = part.column("copy").to_numpy(), part.column("label").to_numpy()
            scores = exact_scores(residues(_matrix(part.column("vector")), primes), right, primes)
            least = np.iinfo(np.int64).min
            same = their[:, None] == labels[None, :]
            if negatives:
                low = _matrix(part.column("low"))
                high = _matrix(part.column("high"))
                searched = [(w, ~same & (scores >= low[:, w, None]) & (scores <= high[:, w, None])) for w in range(positives)]
            else:
                searched = [(0, same & (who[:, None] != copies[None, :]))]
            for window, allowed in searched:
                if not allowed.any():
                    continue
                for at, best in _first(np.where(allowed, scores, least), negatives or positives):
                    out["anchor"].append(who[at])
                    out["window"].append(np.full(len(at), window))
                    out["vec_id"].append(ids[best])
                    out["copy"].append(copies[best])
                    out["score"].append(scores[at, best])
    return pa.table({k: pa.array(np.concatenate(v) if v else np.empty(0, np.int64), pa.int64()) for k, v in out.items()})


def _best(rows: DataFrame, anchors: DataFrame, stripes: int, blocks: int, count: int, cell) -> DataFrame:
    """The ``count`` best rows per anchor and window over all cells, numbered by ``rank``."""

    def one(parts: int) -> Column:
        return F.pmod(F.xxhash64("copy"), F.lit(parts)).cast("int")

    def every(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    # Both sides need cell numbers of one type: an int and an equal bigint are sent to different partitions.
    left = rows.withColumn("stripe", one(stripes)).withColumn("block", every(blocks))
    anchors = anchors.toDF(*anchors.columns)  # columns of their own, apart from those of ``rows``
    right = anchors.withColumn("block", one(blocks)).withColumn("stripe", every(stripes))
    grid = left.groupBy("stripe", "block").cogroup(right.groupBy("stripe", "block"))
    found = grid.applyInArrow(cell, "anchor bigint, window bigint, vec_id bigint, copy bigint, score bigint")
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "vec_id", "copy")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    *,
    positives: int = 5,
    negatives: int = 3,
    window: tuple[int, int] = (50, 95),
    stripe: int = STRIPE,
    block: int = BLOCK,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) of the best negatives.

    ``vectors`` has vec_id, label and vector, an array of bigint; ``anchors`` says which of its rows are
    anchors.  An anchor's positives are its ``positives`` best-scoring other rows of the same label.  For each,
    the ``negatives`` best rows of other labels count whose score is within ``window``, in percent of the
    positive's.  Ties go to the smaller vec_id.

    Rows with a NULL label, vector or component take no part.  Repeated rows are rows of their own, anchors
    included; a NULL vec_id comes last in ties.  Components that a shorter vector lacks count as 0.  Scores must
    fit into 56 bits, else ValueError.  Other columns are ignored, an empty table gives no rows.
    """
    low, high = window
    whole = vectors.where("label is not null and vector is not null").where(F.forall("vector", lambda x: x.isNotNull()))
    # Every row gets a number of its own, which tells repeated rows apart and deals rows into stripes and blocks.
    rows = materialize(
        whole.select(
            F.monotonically_increasing_id().alias("copy"), F.coalesce("vec_id", F.lit(NO_ID)).alias("vec_id"),
            F.col("label").cast("long").alias("label"), "vector", F.coalesce(anchors, F.lit(False)).alias("is_anchor"),
        ),
        "vectors",
    )
    norm = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    n, n_anchors, longest, norm = rows.agg(F.count("*"), F.count_if("is_anchor"), F.max(F.size("vector")), F.max(norm)).first()
    width, bound = max(longest or 0, 1), int((norm or 0) * (1 + 1e-9)) + 1
    if bound >= 1 << 56:
        raise ValueError("scores do not fit into 56 bits")
    primes = primes_for(width, bound)
    rows = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector"))))
    # Enough stripes to keep all cores busy, and enough to bound each one.
    cores = rows.sparkSession.sparkContext.defaultParallelism
    stripes, blocks = n // min(stripe, max(1024, n // (2 * cores))) + 1, n_anchors // block + 1

    queries = rows.where("is_anchor").select("copy", "label", "vector", F.col("vec_id").alias("anchor_id"))
    candidates = rows.select("vec_id", "copy", "label", "vector")
    best = materialize(_best(candidates, queries.drop("anchor_id"), stripes, blocks, positives, partial(_cell, primes, positives, 0)), "positives")

    # Least and greatest integer score inside each positive's window; an empty window where there is no positive.
    limits = best.select(
        F.col("anchor").alias("copy"), (F.col("rank") - 1).alias("window"),
        F.expr(f"({low} * score + pmod(-{low} * score, 100L)) div 100").alias("low"),
        F.expr(f"({high} * score - pmod({high} * score, 100L)) div 100").alias("high"),
    )
    both = [F.max(F.when(F.col("window") == w, F.struct("low", "high"))).alias(f"w{w}") for w in range(positives)]
    limits = limits.groupBy("copy").agg(*both)
    ends = [F.array(*[F.coalesce(F.col(f"w{w}.{end}"), F.lit(empty).cast("long")) for w in range(positives)]).alias(end) for end, empty in (("low", 1), ("high", 0))]
    windowed = queries.join(limits, "copy").select("copy", "label", "vector", *ends)
    found = _best(candidates, windowed, stripes, blocks, negatives, partial(_cell, primes, positives, negatives))

    names = queries.select(F.col("copy").alias("anchor"), "anchor_id")
    pairs = best.select("anchor", (F.col("rank") - 1).cast("long").alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    met = found.select("anchor", "window", "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    ids = [F.nullif(F.col(c), F.lit(NO_ID)).alias(c) for c in ("anchor_id", "positive_id", "negative_id")]
    named = met.join(pairs, ["anchor", "window"]).join(names, "anchor")
    return named.select(ids[0], ids[1], "rank", ids[2], "positive_score", "negative_score")
