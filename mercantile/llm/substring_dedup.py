"""Remove long byte strings that occur more than once in a corpus.

A string of ``length`` bytes that occurs twice holds, at the same place in both, the
run of half its length with the smallest hash.  These anchors, about one in a hundred
bytes, bring possible repeats together.  The texts around equal anchors are then put in suffix
order: multikey quicksort compares them byte by byte to a shallow depth, and blind tries order
what still agrees there.  Neighbours in that order share the longest continuation, so
walking it from the longest to the shortest finds how far each text repeats.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercantile.llm.key_filter import build_filter, passes
from mercantile.llm.storage import materialize
from mercantile.llm.text_arrays import run_hashes

SHALLOW = 32
_PLACE_BITS = np.uint64(28)


def shared(a: bytes, b: bytes) -> int:
    """Length of the common beginning."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle)
    return low


def _trie_order(texts: list[bytes], group: list[int]) -> list[int]:
    """Sort by a blind trie: nodes know only the depth and byte at which texts part; one comparison places each text."""
    root: list | int = group[0]
    for new in group[1:]:
        text, node = texts[new], root
        while isinstance(node, list):
            branches = node[1]
            node = branches.get(text[node[0]] if node[0] < len(text) else -1, next(iter(branches.values())))
        depth = shared(text, texts[node])
        old = texts[node]
        parent, key, node = None, None, root
        while isinstance(node, list) and node[0] < depth:
            parent, key = node, text[node[0]]
            node = node[1][key]
        byte = text[depth] if depth < len(text) else -1
        if isinstance(node, list) and node[0] == depth:
            if byte in node[1]:
                parent, key, node = node, byte, node[1][byte]
            else:
                node[1][byte] = new
                continue
        other = old[depth] if depth < len(old) else -1
        split = [depth, {other: node, byte: new}] if other != byte else [depth, {other: [len(text) + 1, {-1: node, -2: new}]}]
        if parent is None:
            root = split
        else:
            parent[1][key] = split
    order, stack = [], [root]
    while stack:
        node = stack.pop()
        if isinstance(node, list):
            stack.extend(node[1][k] for k in sorted(node[1], reverse=True))
        else:
            order.append(node)
    return order


def deep_shallow_order(texts: list[bytes], depth: int = 0, shallow: int = SHALLOW) -> list[int]:
    """Indices of distinct ``texts`` in byte order, all of which agree in their first ``depth`` bytes."""
    order, limit = [], depth + shallow
    stack = [(list(range(len(texts))), depth)]
    while stack:
        group, at = stack.pop()
        if len(group) < 2:
            order.extend(group)
        elif at >= limit:
            order.extend(_trie_order(texts, group))
        else:
            byte = {i: texts[i][at] if at < len(texts[i]) else -1 for i in group}
            pivot = byte[group[len(group) // 2]]
            same = [i for i in group if byte[i] == pivot]
            stack.append(([i for i in group if byte[i] > pivot], at))
            stack.append((same, at + 1) if pivot >= 0 else (same[:1], at))
            stack.append(([i for i in group if byte[i] < pivot], at))
    return order


def repeats_around(befores: list[bytes], afters: list[bytes], depth: int, length: int) -> list[tuple[int, int, int]]:
    """How far distinct contexts of one anchor repeat: (context, bytes before, bytes after), together at least ``length``.

    ``befores`` run backwards from the anchor.  Groups that share more of what follows are joined
    first; within a group the contexts are kept in order of what precedes, where the nearest share most.
    """
    by_after: dict[bytes, list[int]] = {}
    for i, text in enumerate(afters):
        by_after.setdefault(text, []).append(i)
    texts = list(by_after)
    order = deep_shallow_order(texts, depth)
    found: list[tuple[int, int, int]] = []

    def join(large: list, small: list, after: int) -> list:
        if len(large) < len(small):
            large, small = small, large
        for item in small:
            at = bisect_left(large, item)
            for other in large[max(0, at - 1) : at + 1]:
                before = shared(item[0], other[0])
                if before + after >= length:
                    found.extend(((item[1], before, after), (other[1], before, after)))
            large.insert(at, item)
        return large

    groups = []
    for i in order:
        group: list = []
        for k in by_after[texts[i]]:
            group = join(group, [(befores[k], k)], len(texts[i]))
        groups.append(group)
    home = list(range(len(order)))

    def top(i: int) -> int:
        while home[i] != i:
            home[i] = home[home[i]]
            i = home[i]
        return i

    borders = sorted(((shared(texts[a], texts[b]), i) for i, (a, b) in enumerate(zip(order, order[1:]))), reverse=True)
    for after, i in borders:
        x, y = top(i), top(i + 1)
        groups[x], groups[y], home[y] = join(groups[x], groups[y], after), [], x
    return found


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and run hashes of the anchors of one text."""
    run = length // 2
    window = length - run + 1
    hashes = run_hashes(data, run)
    n = len(hashes) - window + 1
    if n < 1:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    ranked = hashes >> _PLACE_BITS << _PLACE_BITS | np.arange(len(hashes), dtype=np.uint64)
    padded = np.full(-(-len(ranked) // window) * window, ~np.uint64(0))
    padded[: len(ranked)] = ranked
    blocks = padded.reshape(-1, window)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    least = np.minimum(behind[:n], ahead[window - 1 : window - 1 + n])
    places = np.unique(least & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    return places, hashes[places]


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int, bytes]]:
    for key, text in zip(batch.column("text_key").to_pylist(), batch.column("text").cast(pa.binary()), strict=True):
        yield key, text.as_py() or b""


def repeated_ranges(docs: DataFrame, *, length: int = 400) -> DataFrame:
    """(text_key, start, stop): byte ranges of texts covered by repeated strings; ranges may overlap."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [anchors(np.frombuffer(text, np.uint8), length)[1] for _, text in _texts(batch)]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.empty(0, np.uint64), *found]).view(np.int64))], ["run"])

    keyed = docs.select(F.xxhash64("text").alias("text_key"), "text").where(F.octet_length("text") >= length)
    runs = keyed.mapInArrow(hashes, "run bigint").groupBy("run").count().where("count > 1").select("run")
    runs = materialize(runs, "repeated-runs")
    sent = docs.sparkSession.sparkContext.broadcast(build_filter(runs))

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["run", "text_key", "place", "before", "after"]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary()]
        for batch in batches:
            rows: list[tuple] = []
            for key, text in _texts(batch):
                places, found = anchors(np.frombuffer(text, np.uint8), length)
                found = found.view(np.int64)
                for i in np.flatnonzero(passes(sent.value, found)):
                    at = int(places[i])
                    rows.append((int(found[i]), key, at, text[max(0, at - length // 2 - 1) : at][::-1], text[at : at + length]))
                if len(rows) > 10_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, seen, out = None, {}, []

        def finish() -> None:
            if len(seen) > 1:
                keys, places = list(seen), list(seen.values())
                for i, before, after in repeats_around([k[0] for k in keys], [k[1] for k in keys], length // 2, length):
                    if places[i]:
                        out.append((places[i][0], places[i][1] - before, places[i][1] + after))

        for batch in batches:
            for found, key, place, before, after in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if found != run:
                    finish()
                    run, seen = found, {}
                context = (before, after)
                if context not in seen:
                    seen[context] = (key, place)
                elif len(before) + len(after) >= length:
                    out.append((key, place - len(before), place + len(after)))
                    if seen[context]:
                        first, at = seen[context]
                        out.append((first, at - len(before), at + len(after)))
                        seen[context] = None
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in out], pa.int64()) for i in range(3)], ["text_key", "start", "stop"])
            out.clear()
        finish()
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in out], pa.int64()) for i in range(3)], ["text_key", "start", "stop"])

    around = keyed.mapInArrow(contexts, "run bigint, text_key bigint, place bigint, before binary, after binary")
    return around.repartition("run").sortWithinPartitions("run").mapInArrow(compare, "text_key bigint, start bigint, stop bigint")


def remove_repeats(docs: DataFrame, *, length: int = 400) -> DataFrame:
    """Every document without the bytes that a repeated string of ``length`` bytes covers.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and kept, the remaining bytes.
    All occurrences go, including the first; strings are judged on the texts as given and never
    cross documents.  A NULL text is empty.  Repeated rows count as repeats of each other.
    """
    ranges = materialize(repeated_ranges(docs, length=length).distinct(), "repeated-ranges")
    per_text = ranges.groupBy("text_key").agg(F.array_sort(F.collect_list(F.struct("start", "stop"))).alias("ranges"))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
        for batch in batches:
            rows = []
            texts = batch.column("text").cast(pa.binary())
            for text, ranges in zip(texts, batch.column("ranges").to_pylist(), strict=True):
                text = text.as_py() or b""
                kept, end, spans = [], 0, 0
                for r in ranges or ():
                    if r["start"] > end or (not spans and r["start"] == 0):
                        kept.append(text[end : r["start"]])
                        spans += 1
                    end = max(end, r["stop"])
                kept.append(text[end:])
                left = b"".join(kept)
                rows.append((len(text), len(text) - len(left), spans, left))
            columns = list(zip(*rows, strict=True)) or [()] * 4
            kinds = [pa.int64()] * 3 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], names)

    joined = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).join(per_text, "text_key", "left")
    return joined.select("doc_id", "text", "ranges").mapInArrow(cut, f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
