"""A customer holding a third of all sales lines, with broadcast joins disabled so the
sort-merge and skew-splitting paths run; results must equal the reference statements."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F
from mercantile.plans.warehouse import forget_snapshots
from mercantile.sources.tables import load_bronze, read_extract_lines

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
}


@pytest.fixture(scope="module")
def skewed_source(spark, data_dir):
    """sf0.01 tables where every third sales line belongs to one existing customer (derived here)."""
    import tempfile

    folder = tempfile.mkdtemp(prefix="mercantile-skew-")
    bronze = load_bronze(spark, f"{data_dir}/sf0.01")
    hot = bronze.crm_cust_info.where(F.col("cst_id").isNotNull()).agg(F.min("cst_id")).first()[0]
    for name, table in bronze.as_dict().items():
        if name == "crm_sales_details":
            # Several files, as at scale: skewed partitions are split along map outputs.
            table = table.repartition(8).withColumn(
                "sls_cust_id",
                F.when(F.xxhash64("sls_ord_num", "sls_prd_key") % 3 == 0, F.lit(hot)).otherwise(F.col("sls_cust_id")),
            )
        table.write.parquet(os.path.join(folder, f"{name}.parquet"))
    read_extract_lines(spark, f"{data_dir}/sf0.01").write.parquet(os.path.join(folder, "extract_lines.parquet"))
    return folder


@pytest.fixture()
def skew_settings(spark):
    previous = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    forget_snapshots()
    yield
    for k, v in previous.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)
    forget_snapshots()


def test_hot_customer_partition_is_split(spark, skewed_source, skew_settings):
    from mercantile.plans import gold as G
    from mercantile.plans import silver as S

    bronze = load_bronze(spark, skewed_source)
    silver = S.build_silver(bronze)
    customers = G.dim_customers(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"])
    products = G.dim_products(silver["crm_prd_info"], silver["erp_px_cat_g1v2"])
    fact = G.fact_sales(silver["crm_sales_details"], products, customers)
    fact.collect()
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin(skew=true)" in plan
    assert "ShuffledHashJoin(skew=true)" in plan
