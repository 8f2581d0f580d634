"""Tables that gain columns between loads, stacked tables without duplicates, and product recommendations."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import types as T

from mercantile.operators.dedup import union_distinct
from mercantile.sources.declared import DeclaredTable
from mercantile.sources.schemas import schema
from mercantile.sources.store import LayerStore


def test_a_declared_table_gains_columns(spark, scratch):
    table = DeclaredTable(LayerStore(spark, scratch), "bronze", "parts")
    table.create(schema("id BIGINT, name STRING"))
    assert table.read().collect() == []
    table.append(spark.createDataFrame([(1, "wheel"), (1, "wheel")], "id long, name string"))
    for _ in range(2):  # the second time changes nothing
        table.add_column("kind", T.StringType(), after="id")
        table.add_column("stock", T.IntegerType(), after="name", earlier="7")
    table.create(schema("id BIGINT, name STRING"))
    assert table.read().columns == ["id", "kind", "name", "stock"]
    table.append(spark.createDataFrame([(None, "rim", "r", 2)], "stock int, name string, kind string, id long"))
    assert Counter(map(tuple, table.read().collect())) == {(1, None, "wheel", 7): 2, (2, "r", "rim", None): 1}
    for wrong in ("id long, name string", "id long, kind string, name string, stock long", "id long, kind string, name string, stock int, more int"):
        with pytest.raises(ValueError, match="bronze.parts takes"):
            table.append(spark.createDataFrame([], wrong))


def test_union_distinct_widens_types_and_drops_duplicates(spark):
    whole = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), (None, None)], "name string, value int")
    parts = spark.createDataFrame([("a", 1.0), ("b", 2.5), (None, None)], "label string, amount double")
    found = union_distinct(whole, parts)
    assert found.dtypes == [("name", "string"), ("value", "double")]
    assert Counter(map(tuple, found.collect())) == {("a", 1.0): 1, ("b", 2.0): 1, ("b", 2.5): 1, (None, None): 1}
