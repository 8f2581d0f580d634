"""Corpus jobs by input folder: each reads whole tables below ``source`` and returns one row per document or page.

The operators in this package are general; these functions fix their parameters,
split labelled rows for learning, and name the columns of the published results.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercantile.llm import (
    decontaminate, hard_negatives, language_id, line_dedup, mixing, ngram_join, pii, quality_rules, ranked_search,
    substring_dedup, token_counts, toxicity, warc,
)
from mercantile.llm.storage import new_folder

TOXIC_FROM = 0.7


def _documents(spark: SparkSession, source: str) -> DataFrame:
    return spark.read.parquet(f"{source}/documents.parquet")


def _fold(folds: int) -> Column:
    """A stable fold number of a document, from the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def quality_rules_job(spark: SparkSession, source: str) -> DataFrame:
    """Text measures of every document and whether the basic and the adaptive rules keep it."""
    return quality_rules.apply_quality_rules(_documents(spark, source))


def source_mix_job(spark: SparkSession, source: str) -> DataFrame:
    """Words that a mix of all sources by target weight takes from every document."""
    return mixing.mix_sources(_documents(spark, source))


def language_job(spark: SparkSession, source: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    docs = _documents(spark, source)
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    found = language_id.identify_languages(docs, docs.where(~held_out).select("text", "lang"))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def toxicity_job(spark: SparkSession, source: str) -> DataFrame:
    """Toxicity score of every document, learned from two thirds of the labelled ones."""
    docs = _documents(spark, source).select("doc_id", "text")
    held_out = F.coalesce(_fold(3) == 1, F.lit(False))
    labels = spark.read.parquet(f"{source}/labels.parquet").select("doc_id", "toxic")
    training = docs.join(labels, "doc_id").where(~held_out).select("text", "toxic")
    scored = toxicity.score_toxicity(docs, training)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def similar_documents_job(spark: SparkSession, source: str) -> DataFrame:
    """Group of every document whose four-word runs agree with another's to 85% or more."""
    return ngram_join.similar_documents(_documents(spark, source), size=4, percent=85)


def line_dedup_job(spark: SparkSession, source: str) -> DataFrame:
    """Every document without lines that repeat across the corpus, with the number of lines removed."""
    return line_dedup.dedup_lines(_documents(spark, source)).select("doc_id", "n_lines", "n_removed", "text")


def decontamination_job(spark: SparkSession, source: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the item and how alike the two are."""
    return decontaminate.contaminated(_documents(spark, source), spark.read.parquet(f"{source}/benchmark.parquet"))


def substring_dedup_job(spark: SparkSession, source: str) -> DataFrame:
    """Bytes of every document that repeat elsewhere in strings of 400, and a digest of what remains."""
    found = substring_dedup.remove_repeats(_documents(spark, source), length=400)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def warc_job(spark: SparkSession, source: str) -> DataFrame:
    """Every page as its record reads after a round trip through WARC archives."""
    pages = spark.read.parquet(f"{source}/pages.parquet")
    folder = new_folder(spark, "warc")
    warc.write_archives(pages, folder)
    kind = pages.schema["page_id"].dataType
    found = warc.read_archives(spark, folder)
    return found.withColumns({c: F.col(c).cast(kind) for c in ("page_id", "refers_to")})


def personal_data_job(spark: SparkSession, source: str) -> DataFrame:
    """Personal data and secrets in every document: counts by kind and the spans as kind:start:end."""
    found = pii.find_personal_data(_documents(spark, source))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in pii.KINDS]
    base = F.filter("spans", lambda s: s["kind"] != "secret")
    return found.select("doc_id", *counts[:4], F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"), counts[4])


def token_count_job(spark: SparkSession, source: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it outgrows a context of 512 tokens.

    The tokenizer is the file byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    tokenizer = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")
    counted = token_counts.count_tokens(_documents(spark, source), tokenizer)
    return counted.withColumn("over_limit", F.col("n_tokens") > 512)


def hard_negatives_job(spark: SparkSession, source: str) -> DataFrame:
    """Hard negatives for every 50th embedding and its five best positives.

    Components count in whole 256ths.  Every seventh row takes the next of the ten labels, so that some close rows differ in label.
    """
    rows = spark.read.parquet(f"{source}/embeddings.parquet")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))

    def scaled(x: Column) -> Column:
        x = x.cast("double")
        return F.when(~F.isnan(x) & (F.abs(x) < float("inf")), F.floor(256 * x))

    vectors = rows.select("vec_id", label.alias("label"), F.transform("embedding", scaled).alias("vector"))
    return hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 50 == 0)


def ranked_search_job(spark: SparkSession, source: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    return ranked_search.search(_documents(spark, source), spark.read.parquet(f"{source}/benchmark.parquet"))
