"""Bloom filters over key columns, small enough to send to every task.

A filter never turns away a key of its table.  When the table outgrows the largest size, more other
keys pass; callers join exactly afterwards, so that costs time and changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercantile.llm.text_arrays import mix

#: 16 MB.
MOST_BITS = 1 << 27


def _places(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Two bit positions per key."""
    mixed = mix(keys.view(np.uint64))
    return (mixed % np.uint64(bits)).astype(np.int64), ((mixed >> np.uint64(32)) % np.uint64(bits)).astype(np.int64)


def build_filter(keys: DataFrame) -> np.ndarray:
    """Filter of the bigint keys in the only column of ``keys``."""
    bits = min(MOST_BITS, max(1 << 16, 1 << int(16 * keys.count()).bit_length()))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.concatenate(_places(batch.column(0).to_numpy(), bits))
            words = np.left_shift(np.uint64(1), (at & 63).astype(np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(at >> 6), pa.array(words)], ["word", "bits"])

    rows = keys.mapInArrow(build, "word bigint, bits bigint").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    found = np.zeros(bits // 64, np.uint64)
    found[rows.column("word").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)
    return found


def passes(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys may be in the table that the filter was built from."""
    at, too = _places(keys, len(table) * 64)
    return (((table[at >> 6] >> (at & 63).astype(np.uint64)) & (table[too >> 6] >> (too & 63).astype(np.uint64))) & np.uint64(1)).astype(bool)
