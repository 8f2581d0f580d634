"""Layered table store: versioned Parquet tables with an append-only commit log.

Every write lands in a new version folder, never over the previous one, and a
table (or a whole set of tables) becomes visible only when a commit record is
appended to the log.  A reader takes, per table, the version named by the
newest commit.  So a run that fails half-way leaves the last complete tables
readable, a rerun simply commits a new identical version, and several tables
written from one snapshot switch together.

The log is itself a small JSON dataset written by Spark, so the store works
on any file system Spark can write to, with no external service.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercantile.sources.schemas import schema

_LOG_SCHEMA = schema(
    "run_id STRING, committed_at TIMESTAMP_NTZ, layer STRING, table_name STRING, version STRING, "
    "row_count BIGINT, mode STRING"
)


_KNOWN_LOGS: set[str] = set()


def new_version() -> str:
    """A sortable, unique version label."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


@dataclass(frozen=True)
class Written:
    """A staged table version; ``mode`` is 'overwrite' (replaces the table) or 'append' (adds a part)."""

    layer: str
    table_name: str
    version: str
    row_count: int | None
    mode: str = "overwrite"


class LayerStore:
    """Tables grouped in layers (bronze, silver, gold, ...) under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # ------------------------------------------------------------------ paths
    def version_path(self, layer: str, name: str, version: str) -> str:
        return f"{self.root}/{layer}/{name}/v={version}"

    def table_path(self, layer: str, name: str) -> str:
        """The folder of all versions of a table, one partition ``v`` each."""
        return f"{self.root}/{layer}/{name}"

    @property
    def log_path(self) -> str:
        return f"{self.root}/_commits"

    # ------------------------------------------------------------------ writing
    def stage(self, df: DataFrame, layer: str, name: str, schema: T.StructType | None = None,
              partition_by: list[str] | None = None, mode: str = "overwrite") -> Written:
        """Write ``df`` as a new, not yet visible, version (or appended part) of ``layer.name``."""
        if schema is not None:
            df = df.to(schema)
        version = new_version()
        path = self.version_path(layer, name, version)
        # The row count is observed while writing, so no second pass reads the files back.
        observed = Observation(f"rows-{version}")
        writer = df.observe(observed, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return Written(layer, name, version, int(observed.get["rows"]), mode)

    def commit(self, written: list[Written], run_id: str | None = None) -> str:
        """Make staged versions visible together; returns the run id."""
        run_id = run_id or new_version()
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        rows = [(run_id, now, w.layer, w.table_name, w.version, w.row_count, w.mode) for w in written]
        (
            self.spark.createDataFrame(rows, _LOG_SCHEMA)
            .coalesce(1)
            .write.mode("append")
            .json(self.log_path)
        )
        return run_id

    def write(self, df: DataFrame, layer: str, name: str, schema: T.StructType | None = None,
              partition_by: list[str] | None = None) -> DataFrame:
        """Overwrite ``layer.name`` with ``df`` (a new committed version) and return the stored table."""
        w = self.stage(df, layer, name, schema, partition_by)
        self.commit([w])
        return self.read_version(w.layer, w.table_name, w.version)

    # ------------------------------------------------------------------ reading
    def _ensure_log(self) -> None:
        """Create the (empty) commit log once, so reading it never fails on a new store."""
        if self.log_path in _KNOWN_LOGS:
            return
        # Appending no records creates the folder if needed and changes nothing otherwise.
        self.spark.createDataFrame([], _LOG_SCHEMA).coalesce(1).write.mode("append").json(self.log_path)
        _KNOWN_LOGS.add(self.log_path)

    def log(self) -> DataFrame:
        """All commit records; empty when nothing was committed yet."""
        self._ensure_log()
        return self.spark.read.schema(_LOG_SCHEMA).json(self.log_path)

    def current_parts(self, layer: str | None = None, name: str | None = None) -> dict[tuple[str, str], list[str]]:
        """(layer, table) -> versions that make up the table now (only ``layer.name`` when given).

        That is the newest overwrite and every append committed after it; a
        table that was only ever appended to consists of all its appends.  An
        append committed again under the same run id (a replayed micro-batch,
        say) replaces the earlier one, so replays never duplicate rows.
        """
        log = self.log()
        if layer is not None and name is not None:
            # Only this table's records reach the driver.
            log = log.where((F.col("layer") == layer) & (F.col("table_name") == name))
        records = sorted(
            (r.committed_at, r.run_id, r.layer, r.table_name, r.version, r.mode)
            for r in log.select("committed_at", "run_id", "layer", "table_name", "version", "mode").collect()
        )
        parts: dict[tuple[str, str], dict[str, tuple]] = {}
        for committed_at, run_id, layer, name, version, mode in records:
            if mode == "append":
                table = parts.setdefault((layer, name), {})
                earlier = table.get(run_id)
                if earlier is not None and earlier[0] == committed_at:
                    earlier[1].append(version)  # several parts of one table in one commit
                else:
                    table.pop(run_id, None)  # a replay of the run replaces its earlier commit
                    table[run_id] = (committed_at, [version])
            else:
                parts[(layer, name)] = {run_id: (committed_at, [version])}
        return {key: [v for _, versions in runs.values() for v in versions] for key, runs in parts.items()}

    def current_versions(self) -> dict[tuple[str, str], str]:
        """(layer, table) -> newest committed version naming it."""
        return {key: versions[-1] for key, versions in self.current_parts().items()}

    def current_run(self, layer: str) -> dict[str, list[str]]:
        """Table -> its versions in the newest run that wrote ``layer``; empty when none did."""
        records = self.log().where(F.col("layer") == layer)
        newest = records.agg(F.max(F.struct("committed_at", "run_id")).alias("run")).first()["run"]
        if newest is None:
            return {}
        rows = records.where((F.col("run_id") == newest.run_id) & (F.col("committed_at") == F.lit(newest.committed_at).cast("timestamp_ntz")))
        found: dict[str, list[str]] = {}
        for r in sorted(rows.select("table_name", "version").collect()):
            found.setdefault(r.table_name, []).append(r.version)
        return found

    def read_parts(self, layer: str, name: str, versions: list[str], schema: T.StructType) -> DataFrame:
        """Several versions of ``layer.name`` as one table; columns that a version lacks are NULL."""
        return self.spark.read.schema(schema).parquet(*[self.version_path(layer, name, v) for v in versions])

    def read_version(self, layer: str, name: str, version: str) -> DataFrame:
        return self.spark.read.parquet(self.version_path(layer, name, version))

    def read(self, layer: str, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The current content of ``layer.name`` (all of its committed parts)."""
        parts = self.current_parts(layer, name).get((layer, name))
        if not parts:
            raise KeyError(f"no committed table {layer}.{name} under {self.root}")
        paths = [self.version_path(layer, name, v) for v in parts]
        reader = self.spark.read.option("mergeSchema", "true")
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*paths)

    def exists(self, layer: str, name: str) -> bool:
        return (layer, name) in self.current_parts(layer, name)
