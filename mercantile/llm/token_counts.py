"""Tokens of every document under a byte-pair tokenizer, without tokenizing the documents.

A text is cut into pre-tokens: a word with the blank before it.  Merges never cross such a cut, so
the tokens of a text are the sum over its pre-tokens.  The corpus repeats the same pre-tokens over
and over; each distinct one is tokenized once, and a document needs only its pre-tokens' frequencies.

The most frequent pre-tokens, a fixed number of them, go to every task as a table.  What is left is
joined by a shuffle, in which no key can be large, since each is rarer than all those in the table.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercantile.llm.storage import materialize

#: So many of the most frequent pre-tokens are looked up inside the tasks.  Keys have at most 33 characters.
COMMON = 1 << 17
#: Distinct pre-tokens that a task holds before it hands their counts on.
HELD = 400_000
#: Longer pre-tokens are known by a 128-bit digest.
LONGEST_KEY = 32

#: All characters of the Unicode property White_Space.
_BLANK = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_REST = rf"{_BLANK}+(?:(?={_BLANK})|\Z)"
_PRETOKEN = re.compile(rf"{_BLANK}?{_BLANK.replace('[', '[^')}+(?:{_REST})?|{_REST}")


def special_strings(tokenizer: str) -> list[str]:
    """Strings that the tokenizer takes out of a text before it looks at words, longest first."""
    added = json.loads(tokenizer).get("added_tokens") or []
    if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
        raise ValueError("special tokens that depend on their neighbours are not supported")
    return sorted((t["content"] for t in added), key=len, reverse=True)


def pretokens(text: str, special: list[str]) -> list[str]:
    """``text`` cut before the last blank of every run of blanks that a word follows; joined, the parts give it back.

    ``special`` strings are parts of their own, and the text ends and begins anew around them.
    """
    if not any(s in text for s in special):
        return _PRETOKEN.findall(text)
    parts = re.split(f"({'|'.join(map(re.escape, special))})", text)
    return [p for i, part in enumerate(parts) for p in ([part] if i % 2 else _PRETOKEN.findall(part))]


def _key(pretoken: str) -> str:
    if len(pretoken) <= LONGEST_KEY:
        return pretoken
    return "#" + hashlib.blake2b(pretoken.encode(), digest_size=16).hexdigest()


def _frequencies(docs: DataFrame, special: list[str]) -> DataFrame:
    """(key, pretoken, times) over the whole corpus; ``pretoken`` is NULL where the key is the pre-token."""

    def rows(counts: Counter) -> pa.RecordBatch:
        texts = list(counts)
        keys = [_key(t) for t in texts]
        columns = [pa.array(keys, pa.string()), pa.array([None if k == t else t for k, t in zip(keys, texts, strict=True)], pa.string()), pa.array(counts.values(), pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["key", "pretoken", "times"])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column("text"):
                counts.update(pretokens(text.as_py() or "", special))
                if len(counts) > HELD:
                    yield rows(counts)
                    counts = Counter()
        yield rows(counts)

    found = docs.select("text").mapInArrow(build, "key string, pretoken string, times bigint")
    return found.groupBy("key", "pretoken").agg(F.sum("times").alias("times"))


def _tokenized(frequencies: DataFrame, tokenizer: str) -> DataFrame:
    """``frequencies`` as (key, times, tokens)."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        model = Tokenizer.from_str(tokenizer)
        model.no_truncation()
        model.no_padding()
        for batch in batches:
            texts = (p or k for k, p in zip(batch.column("key").to_pylist(), batch.column("pretoken").to_pylist(), strict=True))
            tokens = pa.array([len(model.encode(t, add_special_tokens=False)) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("times"), tokens], ["key", "times", "tokens"])

    return frequencies.mapInArrow(build, "key string, times bigint, tokens bigint")


def _by_document(docs: DataFrame, special: list[str], common: dict[str, int]) -> DataFrame:
    """(row, doc_id, n_bytes, known, key, times): a document's pre-tokens that are not in ``common``.

    The first row of a document carries its bytes and the tokens already known; it exists in any case.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    sent = docs.sparkSession.sparkContext.broadcast(common)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = sent.value
        for batch in batches:
            at, sizes, known, keys, times = [], [], [], [], []
            for i, (row, text) in enumerate(zip(batch.column("row").to_pylist(), batch.column("text"), strict=True)):
                text = text.as_py() or ""
                first, total = len(at), 0
                for pretoken, n in Counter(pretokens(text, special)).items():
                    one = tokens.get(pretoken)
                    key = pretoken if one is not None or len(pretoken) <= LONGEST_KEY else _key(pretoken)
                    one = tokens.get(key) if one is None else one
                    if one is None:
                        at.append(i)
                        keys.append(key)
                        times.append(n)
                    else:
                        total += one * n
                if len(at) == first:  # a key of its own, which spreads such rows and counts zero times
                    at.append(i)
                    keys.append(f"#{row}")
                    times.append(0)
                more = [0] * (len(at) - first - 1)
                sizes += [len(text.encode()), *more]
                known += [total, *more]
            taken = pa.array(at, pa.int64())
            columns = [batch.column("row").take(taken), batch.column("doc_id").take(taken), pa.array(sizes, pa.int64()), pa.array(known, pa.int64()), pa.array(keys, pa.string()), pa.array(times, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "n_bytes", "known", "key", "times"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    return rows.mapInArrow(build, f"row bigint, doc_id {kind}, n_bytes bigint, known bigint, key string, times bigint")


def count_tokens(docs: DataFrame, tokenizer: str, *, common: int = COMMON) -> DataFrame:
    """(doc_id, n_bytes, n_tokens), one row for every row of ``docs``, a stored table with doc_id and text.

    ``tokenizer`` is the JSON text of a byte-level or word-wise BPE tokenizer, as its library saves it.  Its special
    tokens are recognised inside texts and never added.  NULL and empty texts have 0 bytes and 0 tokens,
    repeated rows and NULL ids stay, other columns are ignored, and an empty table gives no rows.
    ``common`` is how many pre-tokens are looked up inside the tasks; it changes no result.
    """
    special = special_strings(tokenizer)
    pieces = materialize(_tokenized(_frequencies(docs, special), tokenizer), "pretokens")
    most = pieces.orderBy(F.desc("times"), "key").limit(common).select("key", "tokens").toArrow()
    known = dict(zip(most.column("key").to_pylist(), most.column("tokens").to_pylist(), strict=True))
    rows = _by_document(docs, special, known).join(pieces.select("key", "tokens"), "key", "left")
    tokens = F.col("known") + F.col("times") * F.coalesce("tokens", F.lit(0))
    totals = rows.groupBy("row", "doc_id").agg(F.sum("n_bytes").alias("n_bytes"), F.sum(tokens).alias("n_tokens"))
    return totals.select("doc_id", "n_bytes", "n_tokens")
