"""Stored tables with a declared schema that may gain columns while loads go on.

The declaration is stored beside the table.  Files written before a change are never rewritten: reading
puts the new column in its place and gives their rows the value that was declared for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercantile.sources.layers import add_column_after
from mercantile.sources.schemas import schema
from mercantile.sources.store import LayerStore, new_version

_DECLARATION = schema("position INT, column_name STRING, type_name STRING, since STRING, earlier STRING")


class DeclaredTable:
    """``layer.name`` of a store, loaded only in the columns that are declared for it."""

    def __init__(self, store: LayerStore, layer: str, name: str):
        self.store, self.layer, self.name = store, layer, name

    def _declaration(self) -> list:
        return self.store.read("declared", f"{self.layer}.{self.name}", _DECLARATION).orderBy("position").collect()

    def _declare(self, columns: list[tuple]) -> None:
        rows = [(i, *column) for i, column in enumerate(columns)]
        self.store.write(self.store.spark.createDataFrame(rows, _DECLARATION), "declared", f"{self.layer}.{self.name}")

    def create(self, columns: T.StructType) -> None:
        """Declare the first columns; a table that is declared already stays as it is."""
        if not self.store.exists("declared", f"{self.layer}.{self.name}"):
            self._declare([(f.name, f.dataType.simpleString(), "", None) for f in columns.fields])

    def schema(self) -> T.StructType:
        return schema(", ".join(f"{c.column_name} {c.type_name}" for c in self._declaration()))

    def add_column(self, name: str, data_type: T.DataType, after: str, earlier: str | None = None) -> None:
        """Declare ``name`` right after the column ``after``; rows stored so far hold ``earlier`` (text, cast) there.

        A column that is declared already is left alone, so making a change twice changes nothing.
        """
        columns = [tuple(c)[1:] for c in self._declaration()]
        names = [c[0] for c in columns]
        if name in names:
            return
        columns.insert(names.index(after) + 1, (name, data_type.simpleString(), new_version(), earlier))
        self._declare(columns)

    def append(self, rows: DataFrame) -> None:
        """Add ``rows``, whose columns must be the declared ones in any order, else ValueError."""
        declared = self.schema()
        given = {f.name: f.dataType for f in rows.schema.fields}
        if len(rows.columns) != len(given) or given != {f.name: f.dataType for f in declared.fields}:
            raise ValueError(f"{self.layer}.{self.name} takes {declared.simpleString()}, not {rows.schema.simpleString()}")
        self.store.commit([self.store.stage(rows.select(declared.fieldNames()), self.layer, self.name, mode="append")])

    def read(self) -> DataFrame:
        """All rows, repeats included, in the declared columns."""
        columns = self._declaration()
        declared = self.schema()
        parts = self.store.current_parts(self.layer, self.name).get((self.layer, self.name), [])
        changes = sorted({c.since for c in columns})
        table = self.store.spark.createDataFrame([], declared)
        for since, until in zip(changes, [*changes[1:], None], strict=True):
            versions = [v for v in parts if v > since and (until is None or v < until)]
            if not versions:
                continue
            stored = T.StructType([declared[c.column_name] for c in columns if c.since <= since])
            rows = self.store.read_parts(self.layer, self.name, versions, stored)
            for before, column in zip([None, *columns], columns, strict=False):
                if column.since > since:
                    kind = declared[column.column_name].dataType
                    rows = add_column_after(rows, column.column_name, kind, before and before.column_name)
                    rows = rows.withColumn(column.column_name, F.lit(column.earlier).cast(kind))
            table = table.unionByName(rows)
        return table
