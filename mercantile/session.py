"""Session helpers: where durable intermediate data goes.

Jobs that must cut lineage or keep tables between runs write under the
shared folder the cluster names in ``spark.checkpoint.dir``.  Only a local
session without that setting gets a fresh private folder, so tests and
laptops work without configuration while a cluster never falls back to a
machine-local path.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

WAREHOUSE_DIR_CONF = "mercantile.warehouse.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a fresh temporary one only for an unset local session."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="mercantile-checkpoint-"))
    return sc.getCheckpointDir()


def warehouse_dir(spark: SparkSession) -> str:
    """Root of stored layers: ``mercantile.warehouse.dir`` or a folder under the checkpoint dir."""
    configured = spark.conf.get(WAREHOUSE_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    # The configured folder itself, not the session's own folder below it: a later session must find the tables.
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return root.rstrip("/") + "/mercantile-warehouse"
