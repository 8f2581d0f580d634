"""Gold layer: the sales star schema (two dimensions and one fact).

Dimensions carry dense surrogate keys numbered in business order; the fact
replaces business keys with those surrogate keys.  Because keys are positions,
the fact and both dimensions must come from one silver snapshot: ``build_gold``
numbers the dimensions once, and the fact joins those very rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercantile.functions.cleaning import UNKNOWN, prefer_source
from mercantile.operators.keys import dense_surrogate_key
from mercantile.operators.versioning import current_versions
from mercantile.sources.schemas import GOLD

AS_WRITTEN_UNKNOWN_GENDER = "NA"


def dim_customers(
    customers: DataFrame,
    demographics: DataFrame,
    locations: DataFrame,
    unknown_gender: str = UNKNOWN,
) -> DataFrame:
    """Cleaned CRM customers enriched with ERP birth date, gender and country.

    Left joins on the exact customer number: a repeated ERP number multiplies
    the customer, a missing one leaves NULLs.  Keys are numbered by customer id.
    """
    c = customers.alias("c")
    d = demographics.select(F.col("cid").alias("d_cid"), "bdate", "gen")
    l = locations.select(F.col("cid").alias("l_cid"), "cntry")
    joined = (
        c.join(d, F.col("c.cst_key") == F.col("d_cid"), "left")
        .join(l, F.col("c.cst_key") == F.col("l_cid"), "left")
        .select(
            F.col("cst_id").alias("customer_id"),
            F.col("cst_key").alias("customer_number"),
            F.col("cst_firstname").alias("first_name"),
            F.col("cst_lastname").alias("last_name"),
            F.col("cntry").alias("country"),
            F.col("cst_marital_status").alias("marital_status"),
            prefer_source("cst_gndr", "gen", unknown_gender).alias("gender"),
            F.col("bdate").alias("birthdate"),
            F.col("cst_create_date").alias("create_date"),
        )
    )
    return dense_surrogate_key(joined, ["customer_id"], "customer_key").to(GOLD["dim_customers"])


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions with their ERP category, numbered by start date then product number."""
    p = current_versions(products, "prd_end_dt")
    g = categories.select(F.col("id").alias("g_id"), "cat", "subcat", F.col("maintenance").alias("g_maintenance"))
    joined = p.join(g, p["cat_id"] == g["g_id"], "left").select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        F.col("g_maintenance").alias("maintenance"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )
    return dense_surrogate_key(joined, ["start_date", "product_number"], "product_key").to(GOLD["dim_products"])


def fact_sales(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Every cleaned order line with the surrogate keys of its current product and its customer.

    Only the two key columns of each dimension enter the joins, so whichever
    side the planner broadcasts is as narrow as possible.  The customers of each
    partition are hashed and the sales lines stream past them: the lines are
    never sorted, so they take no memory or disk however many there are, and a
    customer holding a large share of them is split by adaptive skew-join handling.
    """
    p = products.select(F.col("product_number").alias("_pn"), "product_key")
    c = customers.select(F.col("customer_id").alias("_cid"), "customer_key").hint("shuffle_hash")
    return (
        sales.join(p, sales["sls_prd_key"] == p["_pn"], "left")
        .join(c, sales["sls_cust_id"] == c["_cid"], "left")
        .select(
            F.col("sls_ord_num").alias("order_number"),
            "product_key",
            "customer_key",
            F.col("sls_order_dt").alias("order_date"),
            F.col("sls_ship_dt").alias("shipping_date"),
            F.col("sls_due_dt").alias("due_date"),
            F.col("sls_sales").alias("sales_amount"),
            F.col("sls_quantity").alias("quantity"),
            F.col("sls_price").alias("price"),
        )
        .to(GOLD["fact_sales"])
    )


@dataclass(frozen=True)
class GoldTables:
    dim_customers: DataFrame
    dim_products: DataFrame
    fact_sales: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {"dim_customers": self.dim_customers, "dim_products": self.dim_products, "fact_sales": self.fact_sales}


def build_gold(silver: dict[str, DataFrame], as_written: bool = False) -> GoldTables:
    """The star schema from one silver snapshot.

    The dimensions are numbered once (their numbering is checkpointed), and the
    fact is joined to those same rows, so its keys agree with the dimensions.
    """
    customers = dim_customers(
        silver["crm_cust_info"],
        silver["erp_cust_az12"],
        silver["erp_loc_a101"],
        AS_WRITTEN_UNKNOWN_GENDER if as_written else UNKNOWN,
    )
    products = dim_products(silver["crm_prd_info"], silver["erp_px_cat_g1v2"])
    fact = fact_sales(silver["crm_sales_details"], products, customers)
    return GoldTables(customers, products, fact)
