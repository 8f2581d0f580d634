"""The scalar functions the cleaning and reporting rules rely on, one report per family.

Each report applies a family of built-in functions to every row of a raw
table, so their exact semantics (space-only trimming, byte lengths, lenient
date parsing, completed versus calendar months, fractional division,
half-up rounding, NULL handling of CASE, COALESCE and NULLIF) can be checked
against an independent statement.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercantile.functions import cleaning as C
from mercantile.functions.dates import calendar_months, completed_months
from mercantile.plans.silver import DEFAULT_AS_OF


def scalar_string(products: DataFrame) -> DataFrame:
    """String functions on raw product rows: trim, upper, substring, replace, byte length, LIKE, regex."""
    return products.select(
        "prd_id",
        C.trim_spaces("prd_nm").alias("trimmed_name"),
        F.upper(C.trim_spaces("prd_line")).alias("line_code"),
        C.category_id("prd_key").alias("category_id"),
        C.product_number("prd_key").alias("product_number"),
        F.octet_length("prd_key").alias("key_bytes"),
        F.octet_length(F.col("prd_id").cast("string")).alias("id_digits"),
        F.col("prd_key").ilike("%-%-%").alias("has_two_separators"),
        C.letters_only("prd_nm").alias("name_letters"),
    )


def scalar_date(sales: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Date functions on raw sales lines: parsing, previous day, parts, labels and month counts."""
    order = C.int_to_date("sls_order_dt")
    due = C.int_to_date("sls_due_dt")
    return sales.select(
        "sls_ord_num",
        "sls_order_dt",
        order.alias("order_date"),
        F.date_sub(order, 1).alias("day_before_order"),
        F.year(order).alias("order_year"),
        F.month(order).alias("order_month"),
        F.date_format(order, "yyyyMM").alias("year_month"),
        completed_months(order, due).cast("int").alias("completed_months_to_due"),
        calendar_months(order, due).cast("int").alias("calendar_months_to_due"),
        calendar_months(order, F.lit(as_of)).cast("int").alias("months_to_as_of"),
    )


def scalar_math(sales: DataFrame) -> DataFrame:
    """Arithmetic on raw sales lines: products in 64 bits, fractional division, abs and rounding."""
    s, q, p = (F.col(c).cast("long") for c in ("sls_sales", "sls_quantity", "sls_price"))
    return sales.select(
        "sls_ord_num",
        "sls_sales",
        "sls_quantity",
        "sls_price",
        F.abs(p).alias("abs_price"),
        (F.abs(p) * q).alias("extended_amount"),
        (s - p * q).alias("amount_gap"),
        F.try_divide(s.cast("double"), q.cast("double")).alias("amount_per_unit"),
        F.round(F.try_divide(s.cast("double"), q.cast("double")), 2).alias("amount_per_unit_2dp"),
    )


def scalar_conditional(customers: DataFrame) -> DataFrame:
    """Conditional functions on raw customer rows: CASE, COALESCE, NULLIF, BETWEEN, IN and CAST."""
    status = F.upper(C.trim_spaces("cst_marital_status"))
    return customers.select(
        "cst_id",
        C.decode_marital("cst_marital_status").alias("marital_status"),
        F.coalesce(F.col("cst_gndr"), F.lit("unknown")).alias("gender_or_unknown"),
        F.nullif(C.trim_spaces("cst_firstname"), F.lit("")).alias("first_name_or_null"),
        F.col("cst_create_date").between(F.lit(dt.date(2016, 1, 1)), F.lit(dt.date(2019, 12, 31))).alias("created_in_range"),
        status.isin("S", "M").alias("known_status"),
        F.col("cst_id").cast("string").alias("id_text"),
    )
