"""The warehouse's data-quality checks and their summary report.

Raw-table checks read bronze as delivered; reference checks compare raw
sales with *cleaned* customers and products; lookup checks look at the keys
the gold joins use.  None of them alters or blocks a load.  The summary
counts every check in a single Spark job (a union of one-row aggregates),
and the invariants report verifies a built warehouse.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercantile.functions.cleaning import canonicalize_country, category_id, normalize_flag, product_number
from mercantile.operators import quality as Q
from mercantile.plans.gold import GoldTables
from mercantile.plans.silver import DEFAULT_AS_OF
from mercantile.sources.tables import BronzeTables

OLDEST_PLAUSIBLE_BIRTHDATE = dt.date(1924, 1, 1)


def customer_key_violations(bronze: BronzeTables) -> DataFrame:
    return Q.check_key(bronze.crm_cust_info, "cst_id")


def product_id_violations(bronze: BronzeTables) -> DataFrame:
    return Q.check_key(bronze.crm_prd_info, "prd_id")


def untrimmed_text(bronze: BronzeTables) -> DataFrame:
    return (
        Q.check_untrimmed(bronze.crm_prd_info, "crm_prd_info", ["prd_nm"])
        .unionByName(Q.check_untrimmed(bronze.crm_sales_details, "crm_sales_details", ["sls_ord_num"]))
        .unionByName(Q.check_untrimmed(bronze.erp_px_cat_g1v2, "erp_px_cat_g1v2", ["cat", "subcat"]))
    )


def product_cost(bronze: BronzeTables) -> DataFrame:
    return Q.check_negative_or_null(bronze.crm_prd_info, "prd_cost").select("prd_id", "prd_key", "prd_cost")


def product_date_order(bronze: BronzeTables) -> DataFrame:
    return Q.check_date_order(bronze.crm_prd_info, "prd_start_dt", "prd_end_dt").select(
        "prd_id", "prd_key", "prd_start_dt", "prd_end_dt"
    )


def orphan_sales_products(bronze: BronzeTables, silver: dict[str, DataFrame]) -> DataFrame:
    return Q.orphans(bronze.crm_sales_details, silver["crm_prd_info"], "sls_prd_key", "prd_key").select(
        "sls_ord_num", "sls_prd_key", "sls_quantity"
    )


def _hashed(customers: DataFrame) -> DataFrame:
    """Customers to be hashed in a join, so that one customer's many sales lines stream past instead of being sorted."""
    return customers.hint("shuffle_hash")


def orphan_sales_customers(bronze: BronzeTables, silver: dict[str, DataFrame]) -> DataFrame:
    return Q.orphans(bronze.crm_sales_details, _hashed(silver["crm_cust_info"]), "sls_cust_id", "cst_id").select(
        "sls_ord_num", "sls_cust_id", "sls_quantity"
    )


def orphan_sales_customers_as_written(bronze: BronzeTables, silver: dict[str, DataFrame]) -> DataFrame:
    return Q.orphans_not_in(bronze.crm_sales_details, _hashed(silver["crm_cust_info"]), "sls_cust_id", "cst_id").select(
        "sls_ord_num", "sls_cust_id", "sls_quantity"
    )


def sales_measures(bronze: BronzeTables) -> DataFrame:
    return Q.check_measures(bronze.crm_sales_details, "sls_sales", "sls_quantity", "sls_price").select(
        "sls_ord_num", "sls_prd_key", "sls_sales", "sls_quantity", "sls_price"
    )


def birthdate_range(bronze: BronzeTables, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return Q.check_date_range(bronze.erp_cust_az12, "bdate", OLDEST_PLAUSIBLE_BIRTHDATE, as_of).select("cid", "bdate")


def value_profiles(bronze: BronzeTables) -> DataFrame:
    return Q.value_frequencies(bronze.erp_cust_az12, "erp_cust_az12", ["gen"]).unionByName(
        Q.value_frequencies(bronze.erp_px_cat_g1v2, "erp_px_cat_g1v2", ["maintenance"])
    )


def rule_preview(bronze: BronzeTables) -> DataFrame:
    return Q.preview_rule(bronze.erp_loc_a101, "country", canonicalize_country("cntry")).unionByName(
        Q.preview_rule(bronze.erp_px_cat_g1v2, "maintenance", normalize_flag("maintenance"))
    )


def lookup_key_uniqueness(silver: dict[str, DataFrame]) -> DataFrame:
    """Repeated non-NULL lookup keys that would multiply rows in the gold joins."""
    lookups = {
        "demographics_cid": silver["erp_cust_az12"].select(F.col("cid").alias("key_value")),
        "locations_cid": silver["erp_loc_a101"].select(F.col("cid").alias("key_value")),
        "category_id": silver["erp_px_cat_g1v2"].select(F.col("id").alias("key_value")),
        "current_product_number": silver["crm_prd_info"]
        .where(F.col("prd_end_dt").isNull())
        .select(F.col("prd_key").alias("key_value")),
    }
    result = None
    for name, keys in lookups.items():
        repeated = (
            Q.check_key(keys.where(F.col("key_value").isNotNull()), "key_value")
            .select(F.lit(name).alias("lookup_name"), "key_value", "row_count")
        )
        result = repeated if result is None else result.unionByName(repeated)
    return result


def all_checks(bronze: BronzeTables, silver: dict[str, DataFrame], as_of: dt.date = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """Every check of the summary report, by name."""
    return {
        "dq_customer_key_violations": customer_key_violations(bronze),
        "dq_product_id_violations": product_id_violations(bronze),
        "dq_untrimmed_text": untrimmed_text(bronze),
        "dq_product_cost": product_cost(bronze),
        "dq_product_date_order": product_date_order(bronze),
        "dq_orphan_sales_products": orphan_sales_products(bronze, silver),
        "dq_orphan_sales_customers": orphan_sales_customers(bronze, silver),
        "dq_sales_measures": sales_measures(bronze),
        "dq_birthdate_range": birthdate_range(bronze, as_of),
        "dq_lookup_key_uniqueness": lookup_key_uniqueness(silver),
    }


def data_quality_report(bronze: BronzeTables, silver: dict[str, DataFrame], as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One (check_name, violations) row per check, zero counts included, computed in one job."""
    result = None
    for name, rows in all_checks(bronze, silver, as_of).items():
        counted = rows.agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(name).alias("check_name"), "violations"
        )
        result = counted if result is None else result.unionByName(counted)
    return result


def warehouse_invariants(bronze: BronzeTables, silver: dict[str, DataFrame], gold: GoldTables) -> DataFrame:
    """Structural invariants of a built warehouse: (invariant, passed, offending)."""
    checks = [
        Q.check_key(silver["crm_cust_info"].where(F.col("cst_id").isNotNull()), "cst_id")
        .agg(F.count(F.lit(1)).alias("offending"))
        .select(F.lit("silver_customer_ids_unique").alias("invariant"), "offending"),
        _dense_keys(gold.dim_customers, "customer_key", "customer_keys_dense"),
        _dense_keys(gold.dim_products, "product_key", "product_keys_dense"),
    ]
    # The stored history names a product by category and number, so a raw key's versions are found by these two.
    keys = (
        bronze.crm_prd_info.where(F.col("prd_key").isNotNull())
        .groupBy(category_id("prd_key").alias("cat_id"), product_number("prd_key").alias("number"))
        .agg(F.count_distinct("prd_key").alias("keys"))
    )
    stored = silver["crm_prd_info"].groupBy("cat_id", F.col("prd_key").alias("number")).agg(F.count_if(F.col("prd_end_dt").isNull()).alias("open"))
    wrong = F.least("keys", F.abs(F.coalesce("open", F.lit(0)) - F.col("keys")))
    checks.append(
        keys.join(stored, ["cat_id", "number"], "left")
        .agg(F.coalesce(F.sum(wrong), F.lit(0)).alias("offending"))
        .select(F.lit("one_open_version_per_key").alias("invariant"), "offending")
    )
    # Row counts of both tables stacked, then differenced in one aggregate.
    counts = gold.fact_sales.agg(F.count(F.lit(1)).alias("n")).select("n", F.lit(1).alias("sign")).unionByName(
        silver["crm_sales_details"].agg(F.count(F.lit(1)).alias("n")).select("n", F.lit(-1).alias("sign"))
    )
    checks.append(
        counts.agg(F.abs(F.sum(F.col("n") * F.col("sign"))).alias("offending")).select(
            F.lit("fact_rows_match_sales").alias("invariant"), "offending"
        )
    )
    result = checks[0]
    for c in checks[1:]:
        result = result.unionByName(c)
    return result.select("invariant", (F.col("offending") == 0).alias("passed"), F.col("offending").cast("long"))


def _dense_keys(dim: DataFrame, key: str, name: str) -> DataFrame:
    """offending = N - number of distinct key values in 1..N, N being the row count."""
    n = dim.count()
    k = F.col(key)
    return dim.agg(F.count_distinct(F.when((k >= 1) & (k <= F.lit(n)), k)).alias("in_range")).select(
        F.lit(name).alias("invariant"), (F.lit(n) - F.col("in_range")).alias("offending")
    )


def erp_customer_match_rates(silver: dict[str, DataFrame]) -> DataFrame:
    """Share of ERP rows whose customer number finds a CRM customer, exactly and loosely."""

    def loose(c):
        return F.regexp_replace(F.upper(c), " ", "")

    targets = silver["crm_cust_info"].select(F.col("cst_key").alias("t")).where(F.col("t").isNotNull())
    exact = targets.distinct().select(F.col("t").alias("_exact"), F.lit(True).alias("exact_hit"))
    loose_targets = targets.select(loose(F.col("t")).alias("_loose")).distinct().select(
        "_loose", F.lit(True).alias("loose_hit")
    )
    result = None
    for source, table in (("demographics", "erp_cust_az12"), ("locations", "erp_loc_a101")):
        rows = silver[table].select("cid")
        flagged = (
            rows.join(exact, rows["cid"] == exact["_exact"], "left")
            .join(loose_targets, loose(rows["cid"]) == loose_targets["_loose"], "left")
        )
        summary = flagged.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("exact_hit"), F.lit(1))).alias("exact_matches"),
            F.count(F.when(F.col("loose_hit"), F.lit(1))).alias("loose_matches"),
        ).select(
            F.lit(source).alias("source"),
            "rows",
            "exact_matches",
            "loose_matches",
            (F.col("rows") - F.col("loose_matches")).alias("unmatched"),
        )
        result = summary if result is None else result.unionByName(summary)
    return result
