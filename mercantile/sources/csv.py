"""Ingesting comma-separated extract files into typed bronze tables.

Files are read with Spark's distributed CSV reader, every field as text, and
then cast leniently: a blank or malformed number or date becomes NULL (or 0
for numbers when ``blank_as_zero``) instead of failing the load.  Fields bind
by position, so a header with other names (e.g. upper-case ERP headers) still
loads into the declared columns.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercantile.sources.extracts import lenient_integer, lenient_timestamp


def lenient_cast(df: DataFrame, schema: T.StructType, blank_as_zero: bool = False) -> DataFrame:
    """Cast text columns to ``schema`` by position; blank or malformed values become NULL.

    With ``blank_as_zero`` a blank integer field becomes 0, as a non-strict
    loader would store it.  Text fields keep their exact characters.
    """
    cols = []
    for source, field in zip(df.columns, schema.fields):
        text = F.col(source).cast("string")
        blank = text.isNull() | (text == "")
        kind = field.dataType
        if isinstance(kind, T.StringType):
            value = text
        elif isinstance(kind, (T.IntegerType, T.LongType)):
            name = "int" if isinstance(kind, T.IntegerType) else "bigint"
            value = lenient_integer(text, name)
            if blank_as_zero:
                value = F.when(blank, F.lit(0).cast(name)).otherwise(value)
        elif isinstance(kind, T.DateType):
            value = F.to_date(lenient_timestamp(text, allow_time=False))
        elif isinstance(kind, T.TimestampNTZType):
            value = lenient_timestamp(text)
        else:
            value = text.try_cast(kind)
        cols.append(value.alias(field.name))
    return df.select(*cols)


def csv_ingest(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    blank_as_zero: bool = False,
    line_sep: str | None = None,
    quote: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Load comma-separated files with one header line into ``schema``, binding fields by position.

    Every field is first read as text (never inferred), then cast leniently.
    ``line_sep='\\n'`` and ``quote=''`` reproduce a loader that splits on line
    feeds only and treats quotes as ordinary characters; ``multi_line`` accepts
    quoted fields that contain line breaks.
    """
    text_schema = T.StructType([T.StructField(f"_c{i}", T.StringType(), True) for i in range(len(schema.fields))])
    reader = (
        spark.read.schema(text_schema)
        .option("header", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("multiLine", "true" if multi_line else "false")
    )
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    if quote is not None:
        reader = reader.option("quote", quote)
    return lenient_cast(reader.csv(path), schema, blank_as_zero)


def ingest_mapped(df: DataFrame, columns: list[str], transforms: Mapping[str, Column] | None = None) -> DataFrame:
    """Bind fields to ``columns`` by position, then rewrite some of them during the load."""
    bound = df.toDF(*columns)
    return bound.withColumns(dict(transforms)) if transforms else bound


def blank_to_null(c: str) -> Column:
    """A blank (empty or all-space) field as NULL."""
    return F.when(F.trim(F.col(c)) != "", F.col(c))


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as comma-separated files with a header, keeping spaces and empty strings exact."""
    (
        df.write.mode("errorifexists")
        .option("header", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("emptyValue", "")
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(path)
    )
