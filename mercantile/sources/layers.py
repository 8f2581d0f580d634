"""Table-shaping steps of a layered load, as DataFrame projections and store writes.

Tables are never altered in place: adding, retyping or rewriting a column is
a projection, and the result is written as a new version through the store.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercantile.functions.cleaning import ntz_literal
from mercantile.sources.store import LayerStore


def write_layer(store: LayerStore, df: DataFrame, layer: str, name: str, schema: T.StructType) -> DataFrame:
    """Store ``df`` as ``layer.name`` in exactly ``schema`` (a new version); returns the stored table."""
    return store.write(df, layer, name, schema)


def insert_by_name(
    store: LayerStore, df: DataFrame, layer: str, name: str, schema: T.StructType, mode: str = "overwrite"
) -> DataFrame:
    """Write the columns ``df`` names into ``layer.name``; columns it lacks take NULL.

    ``mode`` is 'overwrite' (a new version) or 'append' (a new committed part).
    """
    present = set(df.columns)
    shaped = df.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )
    store.commit([store.stage(shaped, layer, name, schema, mode=mode)])
    return store.read(layer, name, schema)


def insert_by_position(store: LayerStore, df: DataFrame, layer: str, name: str, schema: T.StructType) -> DataFrame:
    """Append ``df`` to ``layer.name`` binding columns by position; aliases in ``df`` are ignored."""
    bound = df.toDF(*schema.fieldNames())
    return insert_by_name(store, bound, layer, name, schema, mode="append")


def add_column_after(df: DataFrame, name: str, data_type: T.DataType | str, after: str | None) -> DataFrame:
    """A new NULL column placed right after ``after`` (first when ``after`` is None)."""
    new = F.lit(None).cast(data_type).alias(name)
    cols: list[Column] = [] if after is not None else [new]
    for c in df.columns:
        cols.append(F.col(c))
        if c == after:
            cols.append(new)
    return df.select(*cols)


def audit_stamp(df: DataFrame, load_ts, column: str = "dwh_create_date") -> DataFrame:
    """Record the load time on every row."""
    return df.withColumn(column, ntz_literal(load_ts))


def retype_columns(df: DataFrame, conversions: Mapping[str, Callable[[Column], Column]]) -> DataFrame:
    """Replace columns by converted ones, keeping their positions."""
    return df.select(*[conversions[c](F.col(c)).alias(c) if c in conversions else F.col(c) for c in df.columns])


def rewrite_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Recompute one column across the whole table."""
    return df.withColumn(name, expr)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as a session view ``name`` (replacing an older one) for SQL users."""
    df.createOrReplaceTempView(name)
    return df
