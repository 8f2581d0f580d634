"""Dense surrogate keys without a single-partition window.

``row_number()`` over a global ``orderBy`` moves every row into one task.
Here the rows are range-partitioned and sorted instead, the result is
checkpointed so that the partition boundaries are fixed, each partition is
counted, and a row's key is its partition's offset plus its position inside
the partition.  Only one count per partition reaches the join, so the
broadcast side is bounded by the partition count, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercantile.session import checkpoint_dir

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def dense_surrogate_key(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Number all rows 1..N in ascending ``order`` (NULLs first); the key becomes the first column.

    Rows equal on ``order`` take consecutive numbers in an arbitrary but fixed
    order.  A hash of the whole row is appended to the range key, so a value
    shared by a third of all rows is still spread over many partitions.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    spread = F.xxhash64(*[F.col(c) for c in df.columns]).alias("_spread")
    columns = df.columns
    range_key = [*order_cols, F.col("_spread")]
    with_spread = df.withColumn("_spread", spread)
    # Without an explicit count, adaptive execution sizes the range partitions from the data.
    partitioned = (
        with_spread.repartitionByRange(num_partitions, *range_key)
        if num_partitions is not None
        else with_spread.repartitionByRange(*range_key)
    )
    ranked = (
        partitioned.sortWithinPartitions(*range_key)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    offsets = (
        ranked.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        .select("_part", "_offset")
    )
    position = F.col("_seq").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    return (
        ranked.join(F.broadcast(offsets), "_part")
        .select((F.col("_offset") + position + 1).cast("long").alias(name), *columns)
    )
