"""Intermediate tables of multi-step corpus jobs.

A step that later steps read more than once, or that must not be computed
again after an executor is lost, is written as Parquet below the session's
shared checkpoint folder and read back.  Each table gets a folder of its own.
Steps discard tables that nothing reads any more; the operator of the cluster
removes the others together with old checkpoints.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from mercantile.session import checkpoint_dir


#: Folder of each table that this process wrote and has not discarded.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder path below the shared checkpoint folder that no other run uses."""
    return f"{checkpoint_dir(spark).rstrip('/')}/corpus/{name}-{uuid.uuid4().hex}"


@contextmanager
def _shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Each query run inside drops its shuffle files when it ends, not at some later garbage collection."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and return it as a table with its lineage cut.

    The shuffle files of the write are dropped, so a job of many steps holds on disk only its tables and one step's shuffles.
    """
    folder = new_folder(df.sparkSession, name)
    with _shuffles_dropped(df.sparkSession):
        df.write.parquet(folder)
    table = df.sparkSession.read.schema(df.schema).parquet(folder)
    _FOLDERS[table] = folder
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables returned by :func:`materialize`; nothing that is still to be computed may read them."""
    for table in tables:
        sc = table.sparkSession.sparkContext
        folder = sc._jvm.org.apache.hadoop.fs.Path(_FOLDERS.pop(table))
        folder.getFileSystem(sc._jsc.hadoopConfiguration()).delete(folder, True)
