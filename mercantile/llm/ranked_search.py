"""Ranked search of a whole corpus for a set of query texts, exact to the last place.

A first pass keeps, of every document, its length and the frequencies of those terms that some query
has.  Scoring then runs where the documents lie: every batch of them is a small index of its own, and
each task hands on only its best documents per query.

Within a batch a query's terms are taken one at a time, rarest first.  A document gets an accumulator
when a term first finds it.  Once the terms still to come could not lift a new document to the k-th best
partial score, no accumulators are created any more; those that exist are updated to their exact scores.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercantile.llm.storage import materialize

#: Queries are searched in blocks of about so many bytes of text, each sent to all tasks.
BLOCK_BYTES = 8_000_000
#: Stands for a NULL doc_id until the end; the largest number, so that it comes last in ties.
NO_ID = (1 << 63) - 1

_TERM = re.compile(rb"[0-9a-z\x80-\xff]+")


def terms(text: str | None) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII, in UTF-8; only A-Z are lower-cased."""
    return _TERM.findall((text or "").encode().lower())


def _postings(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, terms, times) of every document with a term: its length and the query terms it holds."""
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = sent.value.get
        for batch in batches:
            rows, sizes, found, times = [], [], [], []
            for i, text in enumerate(batch.column("text")):
                words = terms(text.as_py())
                if words:
                    held = Counter(map(number, words))
                    held.pop(None, None)
                    rows.append(i)
                    sizes.append(len(words))
                    found.append(list(held))
                    times.append(list(held.values()))
            columns = [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(sizes, pa.int64()), pa.array(found, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "terms", "times"])

    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    return rows.mapInArrow(build, "doc_id bigint, n bigint, terms array<int>, times array<bigint>")


class _Index:
    """Postings of one batch of documents by term, with each posting's share of the score."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray, documents: int, length: int):
        self.ids = batch.column("doc_id").to_numpy()
        lists = batch.column("terms")
        found = lists.flatten().to_numpy()
        times = batch.column("times").flatten().to_numpy()
        places = np.repeat(np.arange(len(self.ids)), np.diff(lists.offsets.to_numpy()))
        norm = 25 + 75 * batch.column("n").to_numpy() * documents // length
        shares = weights[found] * (1_000_000_000 * times // (1000 * times + 8 * norm[places]))
        order = np.argsort(found, kind="stable")
        self.places, self.shares = places[order], shares[order]
        self.starts = np.searchsorted(found[order], np.arange(len(weights) + 1))
        self.most = np.zeros(len(weights), np.int64)
        np.maximum.at(self.most, found, shares)

    def search(self, query: list[tuple[int, int]], count: int, bar: int) -> tuple[np.ndarray, np.ndarray]:
        """(scores, doc_ids) that may be among the best; ``query`` has terms with repeats, rarest first.

        ``bar`` is a score that ``count`` documents are known to reach.
        """
        scores = np.zeros(len(self.ids), np.int64)
        bounds = [int(self.most[t]) * repeats for t, repeats in query]
        left, done, creating = sum(bounds), 0, True
        for (term, repeats), bound in zip(query, bounds, strict=True):
            if creating and done > left and len(scores) > count:
                bar = max(bar, int(np.partition(scores, -count)[-count]))
            creating = creating and left >= bar
            span = slice(self.starts[term], self.starts[term + 1])
            at, share = self.places[span], self.shares[span] * repeats
            if not creating:
                kept = scores[at] > 0
                at, share = at[kept], share[kept]
            scores[at] += share
            left -= bound
            done += bound
        found = np.flatnonzero(scores >= max(bar, 1))
        return scores[found], self.ids[found]


def _best(scores: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:count]
    return scores[order], ids[order]


def _ranked(postings: DataFrame, queries: list[list[tuple[int, int]]], weights: np.ndarray, documents: int, length: int, count: int) -> DataFrame:
    """(query, doc_id, score): the best documents of every task for each query."""
    sent = postings.sparkSession.sparkContext.broadcast((queries, weights))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = sent.value
        best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in queries]
        for batch in batches:
            if not len(batch):
                continue
            index = _Index(batch, weights, documents, length)
            for i, query in enumerate(queries):
                scores, ids = best[i]
                more, whose = index.search(query, count, int(scores[-1]) if len(scores) == count else 0)
                if len(more):
                    best[i] = _best(np.r_[scores, more], np.r_[ids, whose], count)
        at = np.repeat(np.arange(len(best)), [len(s) for s, _ in best])
        columns = [at, *(np.concatenate([b[k] for b in best]) if best else np.empty(0, np.int64) for k in (1, 0))]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query", "doc_id", "score"])

    return postings.mapInArrow(build, "query bigint, doc_id bigint, score bigint")


def _search_block(docs: DataFrame, items: DataFrame, count: int) -> DataFrame | None:
    """Results for the items of one block; None where nothing can be found."""
    rows = items.collect()  # bounded by BLOCK_BYTES
    vocabulary: dict[bytes, int] = {}
    queries = [Counter(vocabulary.setdefault(t, len(vocabulary)) for t in terms(r.text)) for r in rows]
    postings = materialize(_postings(docs, vocabulary), "postings")
    documents, length = postings.agg(F.count("*"), F.sum("n")).first()
    if not documents or not vocabulary:
        return None
    held = np.zeros(len(vocabulary), np.int64)
    for r in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[r.term] = r["count"]
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in held.tolist()], np.int64)
    ordered = [sorted(q.items(), key=lambda t: (held[t[0]], t[0])) for q in queries]
    found = _ranked(postings, ordered, weights, documents, length, count)
    names = docs.sparkSession.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)], f"query bigint, item_id {items.schema['item_id'].dataType.simpleString()}")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    top = found.withColumn("rank", rank).where(F.col("rank") <= count)
    return top.join(names, "query").select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")


def search(docs: DataFrame, items: DataFrame, *, count: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``count`` documents that fit each item's text best.

    ``docs`` has doc_id, a whole number, and text; ``items`` has item_id and text.  A term weighs more the fewer
    documents hold it, its repeats in a document count less and less, and long documents count less than short ones.
    Repeats in the item count in full.  Only scores above 0 count; ties go to the smaller doc_id.

    NULL texts have no terms.  Repeated documents are ranked one by one, a NULL doc_id comes last in ties, and
    every row of ``items`` is a query of its own.  Other columns are ignored; an empty table gives no rows.
    """
    items = items.select("item_id", "text")
    total = items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    blocks = total // block_bytes + 1
    dealt = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = [_search_block(docs, items.where(dealt == b), count) for b in range(blocks)]
    kind = items.schema["item_id"].dataType.simpleString()
    out = docs.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id bigint, score bigint")
    for part in found:
        out = out if part is None else out.unionByName(part)
    return out
