"""Named SQL views over stored tables that always show the newest complete run.

A view keeps its statement, not the files it once found.  Each use looks up in the commit log which
versions belong to the newest run of the layer and reads only their folders.  So a view is published
once, shows later refreshes by itself, and stays on the last complete run while another is unfinished.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from mercantile.sources.schemas import GOLD
from mercantile.sources.store import LayerStore


def _quoted(text: str) -> str:
    return "`" + text.replace("`", "``") + "`"


def newest_versions_sql(store: LayerStore, layer: str, name: str) -> str:
    """A scalar subquery: the versions of ``layer.name`` in the newest run that wrote the layer."""
    records = (
        f"SELECT r.* FROM (SELECT from_json(value, 'run_id STRING, committed_at TIMESTAMP_NTZ, layer STRING, table_name STRING, version STRING') AS r "
        f"FROM text.{_quoted(store.log_path)}) WHERE r.layer = '{layer}'"
    )
    return (
        f"SELECT max_by(versions, (committed_at, run_id)) FROM (SELECT run_id, committed_at, "
        f"collect_list(version) FILTER (WHERE table_name = '{name}') AS versions FROM ({records}) GROUP BY run_id, committed_at)"
    )


def publish_views(store: LayerStore, database: str | None = None) -> list[str]:
    """Publish the gold tables as dim_customers, dim_products and fact_sales; returns the views' names.

    Without ``database`` the views belong to the session.  With it they are kept in the catalog, for everyone who uses it.
    """
    spark: SparkSession = store.spark
    names = []
    for name, columns in GOLD.items():
        view = name if database is None else f"{_quoted(database)}.{name}"
        kind = "TEMPORARY VIEW" if database is None else "VIEW"
        spark.sql(
            f"CREATE OR REPLACE {kind} {view} AS SELECT {', '.join(columns.fieldNames())} "
            f"FROM parquet.{_quoted(store.table_path('gold', name))} "
            f"WHERE array_contains(({newest_versions_sql(store, 'gold', name)}), v)"
        )
        names.append(view)
    return names
