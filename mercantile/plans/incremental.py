"""Incremental loads of the daily delta extract files.

Delta files arrive as raw text lines.  Each job parses them by position,
cleans them with the same rules as the batch layers, and applies them to a
store *exactly once*: the rows of a run and the names of the files it applied
are committed together in one commit record, so a rerun skips applied files
and a run stopped before its commit leaves nothing visible and is simply
repeated.  Merges (customers, product history) are pure functions of the
base table plus every accepted delta line, so rerunning them changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercantile.functions.cleaning import category_id, int_to_date, ntz_literal
from mercantile.operators.dedup import latest_per_key
from mercantile.operators.versioning import next_start_minus_one_day
from mercantile.plans import silver as S
from mercantile.sources.declared import DeclaredTable
from mercantile.sources.extracts import LAYOUT_BY_TABLE, LAYOUTS, data_lines, file_source, parse_extract, typed_rows
from mercantile.sources.schemas import BRONZE, SILVER, schema
from mercantile.sources.store import LayerStore, Written

SALES = LAYOUT_BY_TABLE["crm_sales_details"]
CUSTOMERS = LAYOUT_BY_TABLE["crm_cust_info"]
PRODUCTS = LAYOUT_BY_TABLE["crm_prd_info"]

_APPLIED = schema("file_name STRING, extracted_at TIMESTAMP_NTZ")
DELTA_SALES_COLUMNS = ("file_name", "line_no")


def applied_files(store: LayerStore, registry: str) -> DataFrame:
    """Files already applied by the job keeping ``registry``."""
    if store.exists("audit", registry):
        return store.read("audit", registry, _APPLIED)
    return store.spark.createDataFrame([], _APPLIED)


def pending(lines: DataFrame, store: LayerStore, registry: str) -> DataFrame:
    """Lines of files not yet applied by the job keeping ``registry``."""
    done = applied_files(store, registry).select("file_name")
    return lines.join(done, "file_name", "left_anti")


def _files_of(lines: DataFrame) -> DataFrame:
    return lines.groupBy("file_name").agg(F.min("extracted_at").alias("extracted_at"))


# ---------------------------------------------------------------- sales deltas


def clean_sales_lines(lines: DataFrame) -> DataFrame:
    """Accepted sales lines, cleaned like the silver sales table, with file_name and line_no."""
    return S.silver_sales(parse_extract(lines, SALES), keep=DELTA_SALES_COLUMNS)


def incremental_sales_load(store: LayerStore, base_sales: DataFrame, lines: DataFrame) -> DataFrame:
    """Append every not yet applied sales file to the cleaned sales table, exactly once.

    ``base_sales`` seeds the cleaned table when the store has none.  Returns
    the delta rows the table now holds (every row that came from a file).
    """
    if not store.exists("silver", "crm_sales_details"):
        store.commit([store.stage(S.silver_sales(base_sales), "silver", "crm_sales_details", SILVER["crm_sales_details"])])
    sales_lines = lines.where(F.col("file_name").startswith(SALES.source))
    todo = pending(sales_lines, store, "applied_sales_files")
    staged = [
        store.stage(clean_sales_lines(todo), "silver", "crm_sales_details", mode="append"),
        store.stage(_files_of(todo), "audit", "applied_sales_files", _APPLIED, mode="append"),
    ]
    store.commit(staged)
    return delta_sales_rows(store)


def delta_sales_rows(store: LayerStore) -> DataFrame:
    """Rows of the cleaned sales table that came from delta files, with their lineage."""
    table = store.read("silver", "crm_sales_details")
    cols = [*DELTA_SALES_COLUMNS, *SILVER["crm_sales_details"].fieldNames()]
    return table.where(F.col("file_name").isNotNull()).select(*cols)


def late_sales_lines_by_file(lines: DataFrame, threshold_days: int = 7) -> DataFrame:
    """Per sales file: accepted, undated and late lines, and the largest delay in days."""
    parsed = parse_extract(lines, SALES, keep=("file_name", "line_no", "extracted_at"))
    order_date = int_to_date(F.col("sls_order_dt"))
    delay = F.datediff(F.to_date("extracted_at"), order_date)
    return parsed.groupBy("file_name").agg(
        F.min("extracted_at").alias("extracted_at"),
        F.count(F.lit(1)).alias("accepted_lines"),
        F.count(F.when(order_date.isNull(), F.lit(1))).alias("undated_lines"),
        F.count(F.when(delay > threshold_days, F.lit(1))).alias("late_lines"),
        F.max(delay).cast("int").alias("max_delay_days"),
    )


# ---------------------------------------------------------------- merges


def customer_upsert_merge(base: DataFrame, lines: DataFrame) -> DataFrame:
    """Newest record per customer id over the base table and every accepted customer delta line.

    Equal dates prefer a delta line over a table row, then the later
    extraction, then the higher line number.
    """
    latest = latest_per_key(_customer_records(base, lines), "cst_id", ["cst_create_date", *_LAST_RECORD])
    return S.silver_customers(latest.select(*BRONZE["crm_cust_info"].fieldNames()))


# Of equally dated records of a customer, the greatest on these columns counts.
_LAST_RECORD = ["_from_delta", "extracted_at", "line_no"]


def _customer_records(base: DataFrame, lines: DataFrame) -> DataFrame:
    """All raw customer rows and accepted customer delta lines, with where they came from."""
    columns = BRONZE["crm_cust_info"].fieldNames()
    deltas = parse_extract(lines, CUSTOMERS, keep=("extracted_at", "line_no"))
    return base.select(*columns, F.lit(0).alias("_from_delta")).unionByName(
        deltas.select(*columns, F.lit(1).alias("_from_delta"), "extracted_at", "line_no"), allowMissingColumns=True
    )


def customer_version_history(base: DataFrame, lines: DataFrame) -> DataFrame:
    """Every dated version of each customer with the days on which it held.

    Of the records of one day one counts, by the rules of ``customer_upsert_merge``.  Records without a
    date come before all others.  Periods of a customer follow each other without gaps; the last one is open.
    """
    dated = _customer_records(base, lines).where("cst_id is not null").withColumn("_version", F.struct("cst_id", "cst_create_date"))
    versions = S.clean_customers(latest_per_key(dated, "_version", _LAST_RECORD))
    until = next_start_minus_one_day("cst_id", "cst_create_date")
    return versions.withColumn("valid_to", until).select(
        "cst_id", F.col("cst_create_date").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"),
        "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr",
    )


def product_history_merge(base: DataFrame, lines: DataFrame, load_ts: dt.datetime = S.DEFAULT_LOAD_TS) -> DataFrame:
    """The product version history over the base table plus every accepted product delta line."""
    deltas = parse_extract(lines, PRODUCTS, keep=()).select(*BRONZE["crm_prd_info"].fieldNames())
    return S.silver_products(base.select(*BRONZE["crm_prd_info"].fieldNames()).unionByName(deltas), load_ts)


def product_load_after_schema_change(
    table: DeclaredTable, base: DataFrame, lines: DataFrame, changed_at: dt.datetime = S.DEFAULT_LOAD_TS, load_ts: dt.datetime = dt.datetime(2025, 1, 2)
) -> DataFrame:
    """Store the raw products, add a category id and a load time to the table, then load the delta lines.

    Rows stored before the change have no category id and carry the time of the change.
    """
    table.create(BRONZE["crm_prd_info"])
    table.append(base)
    table.add_column("cat_id", T.StringType(), after="prd_id")
    table.add_column("dwh_create_date", T.TimestampNTZType(), after="prd_end_dt", earlier=str(changed_at))
    added = parse_extract(lines, PRODUCTS, keep=())
    table.append(added.withColumns({"cat_id": category_id("prd_key"), "dwh_create_date": ntz_literal(load_ts)}))
    return table.read()


# ---------------------------------------------------------------- bronze loads


_REJECTED = schema("file_name STRING, line_no BIGINT, line STRING")


def extract_file_report(lines: DataFrame) -> DataFrame:
    """Per delta file: source, non-empty data lines, accepted rows and rejected lines; 0 for a file with only a header."""
    width = F.coalesce(*[F.when(F.col("file_name").startswith(layout.source), F.lit(layout.width)) for layout in LAYOUTS])
    text = F.regexp_replace("line", "\r+$", "")
    is_data = (F.col("line_no") > 1) & (text != "")
    fits = F.size(F.split(text, ",", -1)) == width
    source = F.regexp_extract(file_source(F.col("file_name")), r"^[^/]*/(.*)$", 1)
    return (
        lines.where(width.isNotNull())
        .groupBy("file_name")
        .agg(F.count_if(is_data).alias("data_lines"), F.count_if(is_data & fits).alias("loaded_rows"), F.count_if(is_data & ~fits).alias("rejected_lines"))
        .select("file_name", source.alias("source"), "data_lines", "loaded_rows", "rejected_lines")
    )


def bronze_load_extracts(store: LayerStore, lines: DataFrame) -> DataFrame:
    """Append every not yet loaded delta file to its typed bronze table, exactly once.

    Accepted rows go to the five bronze tables (with file_name and line_no),
    rejected lines to ``bronze.rejected_lines``, and the file names to the
    load registry, all in one commit.  Returns the per-file report of every file.
    """
    todo = pending(lines, store, "loaded_extract_files")
    staged: list[Written] = []
    for layout in LAYOUTS:
        split = data_lines(todo, layout)
        staged.append(store.stage(typed_rows(split, layout), "bronze", layout.table, mode="append"))
        staged.append(
            store.stage(
                split.where(~F.col("accepted")).select("file_name", "line_no", "line"),
                "bronze",
                "rejected_lines",
                _REJECTED,
                mode="append",
            )
        )
    staged.append(store.stage(_files_of(todo), "audit", "loaded_extract_files", _APPLIED, mode="append"))
    store.commit(staged)
    return extract_file_report(lines)
