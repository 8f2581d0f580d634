"""Parsing the raw text lines of the daily delta extract files.

Files arrive as lines of comma-separated fields with a header line, no
quoting, and sometimes a trailing carriage return.  Fields bind by position
to a declared layout; an empty field is NULL and a malformed number or date
is NULL rather than an error.  A line with the wrong number of fields (for
example a comma inside a name) is rejected and kept aside with its file name
and line number.

Everything is a projection over the lines table, so parsing is one narrow
stage: no shuffle, and the file-name prefix filter reaches the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGER_PATTERN = r"\A-?[0-9]+\z"
DATE_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z"
TIMESTAMP_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})(?: ([0-9]{2}):([0-9]{2}):([0-9]{2}))?\z"


@dataclass(frozen=True)
class Layout:
    """A delta file source: its file-name prefix, target table and typed fields in order."""

    source: str
    table: str
    fields: tuple[tuple[str, str], ...]

    @property
    def width(self) -> int:
        return len(self.fields)

    @property
    def short_name(self) -> str:
        return self.source.split("/", 1)[1]


# Delta file sources: file-name prefix, bronze table, and (column, type) in file order.
LAYOUTS = (
    Layout(
        "source_crm/sales_details",
        "crm_sales_details",
        (
            ("sls_ord_num", "string"),
            ("sls_prd_key", "string"),
            ("sls_cust_id", "bigint"),
            ("sls_order_dt", "int"),
            ("sls_ship_dt", "int"),
            ("sls_due_dt", "int"),
            ("sls_sales", "int"),
            ("sls_quantity", "int"),
            ("sls_price", "int"),
        ),
    ),
    Layout(
        "source_crm/cust_info",
        "crm_cust_info",
        (
            ("cst_id", "bigint"),
            ("cst_key", "string"),
            ("cst_firstname", "string"),
            ("cst_lastname", "string"),
            ("cst_marital_status", "string"),
            ("cst_gndr", "string"),
            ("cst_create_date", "date"),
        ),
    ),
    Layout(
        "source_crm/prd_info",
        "crm_prd_info",
        (
            ("prd_id", "bigint"),
            ("prd_key", "string"),
            ("prd_nm", "string"),
            ("prd_cost", "int"),
            ("prd_line", "string"),
            ("prd_start_dt", "timestamp_ntz"),
            ("prd_end_dt", "timestamp_ntz"),
        ),
    ),
    Layout("source_erp/CUST_AZ12", "erp_cust_az12", (("cid", "string"), ("bdate", "date"), ("gen", "string"))),
    Layout("source_erp/LOC_A101", "erp_loc_a101", (("cid", "string"), ("cntry", "string"))),
)
# Categories come only with a full delivery.
CATEGORIES = Layout(
    "source_erp/PX_CAT_G1V2",
    "erp_px_cat_g1v2",
    (("id", "string"), ("cat", "string"), ("subcat", "string"), ("maintenance", "string")),
)
LAYOUT_BY_TABLE = {layout.table: layout for layout in LAYOUTS}


def lenient_integer(text: Column, type_name: str) -> Column:
    """An optional '-' and ASCII digits that fit ``type_name``; anything else is NULL."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(type_name))


def lenient_date(text: Column) -> Column:
    """A real calendar date written yyyy-MM-dd; anything else (e.g. 0000-00-00) is NULL."""
    return F.to_date(lenient_timestamp(text, allow_time=False))


def lenient_timestamp(text: Column, allow_time: bool = True) -> Column:
    """'yyyy-MM-dd HH:mm:ss' or 'yyyy-MM-dd' (midnight) for a real date and time, else NULL."""
    pattern = TIMESTAMP_PATTERN if allow_time else DATE_PATTERN

    def part(i: int) -> Column:
        return F.regexp_extract(text, pattern, i).try_cast("int")

    hour, minute, second = (
        (F.coalesce(part(4), F.lit(0)), F.coalesce(part(5), F.lit(0)), F.coalesce(part(6), F.lit(0)))
        if allow_time
        else (F.lit(0), F.lit(0), F.lit(0))
    )
    # make_timestamp accepts second 60 (rolling into the next minute); a real time stops at 59.
    return F.when(
        text.rlike(pattern) & (part(1) >= 1) & (second <= 59),
        F.try_make_timestamp_ntz(part(1), part(2), part(3), hour, minute, second),
    )


def _typed(text: Column, type_name: str) -> Column:
    if type_name == "string":
        return text
    if type_name in ("int", "bigint"):
        return lenient_integer(text, type_name)
    if type_name == "date":
        return lenient_date(text)
    if type_name == "timestamp_ntz":
        return lenient_timestamp(text)
    raise ValueError(f"unsupported field type {type_name}")


def data_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Non-empty data lines of ``layout``'s files, carriage returns stripped and fields split.

    Columns: file_name, line_no, extracted_at, line (cleaned text), fields (array), accepted.
    """
    text = F.regexp_replace(F.col("line"), "\r+$", "")
    return (
        lines.where(F.col("file_name").startswith(layout.source) & (F.col("line_no") > 1))
        .select("file_name", "line_no", "extracted_at", text.alias("line"))
        .where(F.col("line") != "")
        .withColumn("fields", F.split(F.col("line"), ",", -1))
        .withColumn("accepted", F.size("fields") == layout.width)
    )


def typed_rows(split: DataFrame, layout: Layout, keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Accepted lines bound by position to the layout's typed columns."""
    cols = []
    for i, (name, type_name) in enumerate(layout.fields):
        raw = F.get(F.col("fields"), i)
        text = F.when(raw != "", raw)
        cols.append(_typed(text, type_name).alias(name))
    return split.where("accepted").select(*keep, *cols)


def parse_extract(lines: DataFrame, layout: Layout, keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Typed rows of every accepted data line of ``layout``'s files, repeats included."""
    return typed_rows(data_lines(lines, layout), layout, keep)


def rejected_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Data lines of ``layout``'s files with the wrong field count: file_name, line_no, line."""
    return data_lines(lines, layout).where(~F.col("accepted")).select("file_name", "line_no", "line")


def file_source(file_name: Column) -> Column:
    """The source part of a delta file name: everything before '_yyyymmdd_'."""
    return F.regexp_extract(file_name, r"^(.*)_[0-9]{8}_", 1)
