"""Toxicity scores that see through disguised spelling.

Disguised words are restored by a noisy-channel search under a letter model of the whole
corpus (see :mod:`mercantile.llm.disguise`).  Word beginnings of the restored text are weighed
by how much more often they occur in toxic training documents; a logistic model turns a
document's strongest evidence into a score.
"""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercantile.llm.disguise import GRAMS, GramCounter, Reader, letter_costs
from mercantile.llm.storage import materialize
from mercantile.llm.text_arrays import slices


def learn_letters(docs: DataFrame) -> array:
    """Letter model of all texts: what each letter costs after the three before it.

    Every word of every text is counted.  Runs of four letters are summed by Spark; the driver
    receives one row per different run, of which there are at most ``GRAMS``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = GramCounter()
        total = np.zeros(GRAMS, np.int64)
        for batch in batches:
            for _, data, offsets in slices(batch.column("text")):
                total += counter.count(" ".join(data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(offsets, offsets[1:])))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["run", "n"])

    rows = docs.select("text").mapInArrow(count, "run bigint, n bigint").groupBy("run").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(GRAMS)
    table[rows.column("run").to_numpy()] = rows.column("n").to_numpy()
    return letter_costs(table)


def _weights(training: DataFrame, letters, *, least: int, most_features: int) -> list[dict[str, float]]:
    """Log odds of the features that mark toxic documents: from each half of the training rows and from all.

    Each holds the ``most_features`` strongest features that ``least`` toxic documents share.
    """

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(letters.value)
        for batch in batches:
            counts: Counter[tuple[str, int, int]] = Counter()
            for text, label, half in zip(*(batch.column(c).to_pylist() for c in ("text", "toxic", "half")), strict=True):
                counts.update((x, half, label) for x in reader.features(text))
            names, halves, labels = zip(*counts, strict=True) if counts else ((), (), ())
            columns = [pa.array(names, pa.string()), pa.array(halves, pa.int32()), pa.array(labels, pa.int32()), pa.array(counts.values(), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["feature", "half", "toxic", "n"])

    def number(half: int | None, toxic: int):
        where = F.col("toxic") == toxic
        return F.sum(F.when(where if half is None else where & (F.col("half") == half), F.col("n")).otherwise(0))

    counts = materialize(
        training.mapInArrow(collect, "feature string, half int, toxic int, n bigint")
        .groupBy("feature")
        .agg(*(number(half, toxic).alias(f"n{i}{toxic}") for i, half in enumerate((0, 1, None)) for toxic in (0, 1))),
        "toxicity-features",
    )
    sizes = {(r["half"], r["toxic"]): r["count"] for r in training.groupBy("half", "toxic").count().collect()}
    found = []
    for i, halves in enumerate(((0,), (1,), (0, 1))):
        bad, good = (sum(sizes.get((h, toxic), 0) for h in halves) for toxic in (1, 0))
        odds = F.log(((F.col(f"n{i}1") + 1) / (bad + 2)) / ((F.col(f"n{i}0") + 1) / (good + 2)))
        rows = counts.where(F.col(f"n{i}1") >= least).select("feature", odds.alias("odds")).where(F.col("odds") > 1)
        found.append({x["feature"]: x["odds"] for x in rows.orderBy(F.desc("odds"), "feature").limit(most_features).collect()})
    return found


def _evidence(reader: Reader, weights: dict[str, float], text: str | None) -> list[float]:
    """The three strongest weights of a text's features, and the logarithm of their number."""
    found = sorted((weights[x] for x in reader.features(text or "") if x in weights), reverse=True)
    return [*(found + [0.0] * 3)[:3], float(np.log1p(len(found)))]


def score_toxicity(
    docs: DataFrame, training: DataFrame, *, max_training_docs: int = 10_000, least: int = 3, most_features: int = 20_000
) -> DataFrame:
    """``docs`` with a column score: the probability, 0 to 1, that the text is toxic.

    ``training`` has text and toxic (0 or 1; other labels are ignored).  The classifier is fitted
    on about ``max_training_docs`` of its rows at most, drawn by a hash of the text; the language
    model always counts every text of ``docs``.  Evidence for fitting the logistic model comes from
    the other half of the training rows, so no document vouches for itself.

    All columns of ``docs`` are returned, whatever their names, except an old score.  Repeated rows
    are scored alike.  NULL and empty texts have no evidence and get the lowest score.  Without both
    labels among the training rows there is nothing to learn and every score is 0.
    """
    spark = docs.sparkSession
    columns = [F.col(f"`{c}`") for c in docs.columns if c != "score"]
    labelled = training.where(F.col("toxic").isin(0, 1) & F.col("text").isNotNull())
    share = min(1.0, max_training_docs / max(1, labelled.count()))
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_000))
    drawn = materialize(
        labelled.where(place < int(1_000_000 * share)).select("text", F.col("toxic").cast("int").alias("toxic"), (place % 2).cast("int").alias("half")),
        "toxicity-training",
    )
    if drawn.select("toxic").distinct().count() < 2:
        return docs.select(*columns, F.lit(0.0).alias("score"))
    letters = spark.sparkContext.broadcast(learn_letters(docs))
    first, second, whole = _weights(drawn, letters, least=least, most_features=most_features)
    halves = spark.sparkContext.broadcast((first, second))

    @F.arrow_udf("array<double>")
    def other_half(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        weights = halves.value
        reader = Reader(letters.value, weights[0].keys() | weights[1].keys())
        for texts, own in batches:
            rows = [_evidence(reader, weights[1 - half], text.as_py()) for text, half in zip(texts, own.to_pylist(), strict=True)]
            yield pa.array(rows, pa.list_(pa.float64()))

    evidence = materialize(drawn.select(F.col("toxic").cast("double").alias("label"), other_half("text", "half").alias("evidence")), "toxicity-evidence")
    fitted = LogisticRegression(featuresCol="x", labelCol="label", regParam=0.001).fit(evidence.select("label", array_to_vector("evidence").alias("x")))
    model = spark.sparkContext.broadcast((whole, np.array(fitted.coefficients), float(fitted.intercept)))

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights, factors, intercept = model.value
        reader = Reader(letters.value, weights)
        for texts in batches:
            rows = np.array([_evidence(reader, weights, text.as_py()) for text in texts]).reshape(-1, len(factors))
            yield pa.array(1 / (1 + np.exp(-(rows @ factors + intercept))))

    return docs.select(*columns, score("text").alias("score"))
