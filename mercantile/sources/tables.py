"""Reading the raw (bronze) tables.

Each raw table is one Parquet dataset named after the table under a source
folder.  Reading conforms it to the declared bronze schema, so a source that
carries extra columns or wider types still yields the declared shape, and
Parquet column pruning and filter pushdown keep working below the projection.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercantile.sources.schemas import BRONZE, EXTRACT_LINES, FULL_EXTRACT_LINES


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema`` by column name, casting where types differ."""
    cols = []
    for field in schema.fields:
        col = F.col(field.name)
        if df.schema[field.name].dataType != field.dataType:
            col = col.try_cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(*cols)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one table of a source folder, conformed to ``schema`` when given."""
    df = spark.read.parquet(table_path(root, name))
    return conform(df, schema) if schema is not None else df


def list_files(spark: SparkSession, path: str) -> list[str]:
    """One line per file at or below ``path``, with its path, length and modification time; no Spark job runs."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    # The whole listing comes back as one text: "...{path=...; isDirectory=false; length=...; modification_time=...; ...}...".
    text = jvm.org.apache.spark.deploy.SparkHadoopUtil.get().listLeafStatuses(store, folder).mkString("\n")
    return sorted(" ".join(f) for f in re.findall(r"\{path=(.*?); isDirectory=false; length=(\d+);.*?modification_time=(\d+);", text))


@dataclass(frozen=True)
class BronzeTables:
    """The six raw CRM and ERP tables."""

    crm_cust_info: DataFrame
    crm_prd_info: DataFrame
    crm_sales_details: DataFrame
    erp_cust_az12: DataFrame
    erp_loc_a101: DataFrame
    erp_px_cat_g1v2: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in BRONZE}


def load_bronze(spark: SparkSession, root: str) -> BronzeTables:
    """Read the six raw tables of ``root`` with their declared schemas."""
    return BronzeTables(**{name: read_table(spark, root, name, schema) for name, schema in BRONZE.items()})


def read_extract_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read the raw text lines of the daily delta files."""
    return read_table(spark, root, "extract_lines", EXTRACT_LINES)


def read_full_extract_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read the raw text lines of a full delivery."""
    return read_table(spark, root, "full_extract_lines", FULL_EXTRACT_LINES)
