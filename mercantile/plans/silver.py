"""Silver layer: the six raw tables checked, cleaned and typed.

Each builder is one projection over its raw table (plus one aggregate for the
customer deduplication and one window for product validity), so Spark runs
each as a single stage pipeline with at most one shuffle on its own key.
The ``*_as_written`` builders keep the older rules for
reconciliation; the plain builders apply the evident intent.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercantile.functions import cleaning as C
from mercantile.operators.dedup import latest_per_key
from mercantile.operators.versioning import next_start_minus_one_day
from mercantile.sources.schemas import SILVER
from mercantile.sources.tables import BronzeTables

DEFAULT_AS_OF = dt.date(2025, 1, 1)
DEFAULT_LOAD_TS = dt.datetime(2025, 1, 1, 0, 0, 0)


def silver_customers(raw: DataFrame) -> DataFrame:
    """Newest record per customer id, with trimmed names and decoded status codes."""
    return clean_customers(latest_per_key(raw, "cst_id", ["cst_create_date"]))


def clean_customers(raw: DataFrame) -> DataFrame:
    """Every record with trimmed names and decoded status codes."""
    return raw.select(
        "cst_id",
        "cst_key",
        C.trim_spaces("cst_firstname").alias("cst_firstname"),
        C.trim_spaces("cst_lastname").alias("cst_lastname"),
        C.decode_marital("cst_marital_status").alias("cst_marital_status"),
        C.decode_gender("cst_gndr").alias("cst_gndr"),
        "cst_create_date",
    )


def silver_products(raw: DataFrame, load_ts: dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Version history: split key, filled cost, decoded line and rebuilt validity dates.

    One ``select`` so that the validity window partitions on the *raw* key while
    the output column of the same name holds the product number.
    """
    return raw.select(
        "prd_id",
        C.category_id("prd_key").alias("cat_id"),
        C.product_number("prd_key").alias("prd_key"),
        "prd_nm",
        C.fill_null("prd_cost", 0).cast("int").alias("prd_cost"),
        C.decode_product_line("prd_line").alias("prd_line"),
        F.to_date("prd_start_dt").alias("prd_start_dt"),
        next_start_minus_one_day("prd_key", "prd_start_dt", tiebreak=["prd_id"]).alias("prd_end_dt"),
        C.ntz_literal(load_ts).alias("dwh_create_date"),
    )


def _sales(raw: DataFrame, sales, price, keep: tuple[str, ...] = ()) -> DataFrame:
    return raw.select(
        *keep,
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        C.int_to_date("sls_order_dt").alias("sls_order_dt"),
        C.int_to_date("sls_ship_dt").alias("sls_ship_dt"),
        C.int_to_date("sls_due_dt").alias("sls_due_dt"),
        sales("sls_sales", "sls_quantity", "sls_price").cast("long").alias("sls_sales"),
        "sls_quantity",
        price("sls_sales", "sls_quantity", "sls_price").alias("sls_price"),
    )


def silver_sales(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every order line with real dates and a consistent amount and price.

    ``keep`` names lineage columns (such as a file name) carried in front unchanged.
    """
    return _sales(raw, C.repair_sales, C.repair_price, keep)


def silver_sales_as_written(raw: DataFrame) -> DataFrame:
    """The older repair, kept for reconciliation: a valid multi-unit line stores its price as sales."""
    return _sales(raw, C.repair_sales_as_written, C.repair_price_as_written)


def silver_demographics(raw: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Customer numbers aligned with the CRM, future birth dates removed, gender normalized."""
    return raw.select(
        C.strip_prefix("cid", "NAS").alias("cid"),
        C.null_future_dates("bdate", as_of).alias("bdate"),
        C.normalize_gender("gen").alias("gen"),
    )


def silver_demographics_as_written(raw: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """As the older rules leave it: gender passes through raw."""
    return raw.select(
        C.strip_prefix("cid", "NAS").alias("cid"),
        C.null_future_dates("bdate", as_of).alias("bdate"),
        "gen",
    )


def silver_locations(raw: DataFrame) -> DataFrame:
    """Customer numbers without hyphens; countries mapped to one spelling."""
    return raw.select(
        C.strip_separators("cid", "-").alias("cid"),
        C.normalize_country("cntry").alias("cntry"),
    )


def silver_locations_as_written(raw: DataFrame) -> DataFrame:
    """As the older rules leave it: only loose spellings are canonicalized."""
    return raw.select(
        C.strip_separators("cid", "-").alias("cid"),
        C.canonicalize_country("cntry").alias("cntry"),
    )


def silver_categories(raw: DataFrame) -> DataFrame:
    """Categories with the maintenance flag reduced to Yes or No."""
    return raw.select("id", "cat", "subcat", C.normalize_flag("maintenance").alias("maintenance"))


def build_silver(
    bronze: BronzeTables,
    as_of: dt.date = DEFAULT_AS_OF,
    load_ts: dt.datetime = DEFAULT_LOAD_TS,
    as_written: bool = False,
) -> dict[str, DataFrame]:
    """All six silver tables (lazy), keyed by table name, in their declared schemas."""
    tables = {
        "crm_cust_info": silver_customers(bronze.crm_cust_info),
        "crm_prd_info": silver_products(bronze.crm_prd_info, load_ts),
        "crm_sales_details": (silver_sales_as_written if as_written else silver_sales)(bronze.crm_sales_details),
        "erp_cust_az12": (silver_demographics_as_written if as_written else silver_demographics)(
            bronze.erp_cust_az12, as_of
        ),
        "erp_loc_a101": (silver_locations_as_written if as_written else silver_locations)(bronze.erp_loc_a101),
        "erp_px_cat_g1v2": silver_categories(bronze.erp_px_cat_g1v2),
    }
    return {name: df.to(SILVER[name]) for name, df in tables.items()}
