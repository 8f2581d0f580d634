"""Physical-plan checks: no Python UDFs, pruned and filtered scans, partial aggregation,
and no single-partition window over unaggregated rows."""

from __future__ import annotations

import pytest

from mercantile.plans import jobs
from mercantile.plans import quality_report as DQ
from mercantile.plans import silver as S
from mercantile.plans.gold import dim_customers, fact_sales
from mercantile.plans.refresh import sales_with_members
from mercantile.plans.warehouse import silver_snapshot, warehouse_snapshot
from mercantile.sources.tables import load_bronze

REPORTS = [
    "top_products", "top_products_ranked", "top_customers", "kpi_report", "category_share", "monthly_trend",
    "product_year_performance", "customer_segments", "revenue_by_category", "customer_cohorts_monthly",
    "fact_sales_point_in_time", "data_quality_report", "parse_sales_extract",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_reports_stay_in_the_jvm(spark, data_dir, name):
    plan = _plan(getattr(jobs, f"{name}_job")(spark, f"{data_dir}/sf0.001"))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_report_scan_is_pruned_and_aggregates_partially(spark, data_dir):
    plan = _plan(jobs.top_products_job(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<product_key:bigint,sales_amount:bigint>" in plan
    assert "partial_sum" in plan
    assert "TakeOrderedAndProject" in plan


def test_filters_reach_the_scan(spark, data_dir):
    bronze = load_bronze(spark, f"{data_dir}/sf0.001")
    plan = _plan(S.silver_customers(bronze.crm_cust_info))
    assert "PushedFilters: [IsNotNull(cst_id)]" in plan
    assert "partial_max" in plan


def test_surrogate_keys_avoid_a_global_window(spark, data_dir):
    silver = S.build_silver(load_bronze(spark, f"{data_dir}/sf0.001"))
    plan = _plan(dim_customers(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"]))
    assert "row_number()" not in plan
    lines = plan.splitlines()
    singles = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    # The only single-partition exchange carries one count per range partition.
    assert singles and all("HashAggregate(keys=[_part" in lines[i + 1] for i in singles)


def test_global_rank_is_limited_before_its_exchange(spark, data_dir):
    plan = _plan(jobs.top_products_ranked_job(spark, f"{data_dir}/sf0.001"))
    assert plan.count("WindowGroupLimit") >= 2


@pytest.fixture()
def no_broadcast(spark):
    """Joins as they are planned once neither side is small."""
    names = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    previous = {name: spark.conf.get(name, None) for name in names}
    for name in names:
        spark.conf.set(name, "-1")
    yield
    for name, value in previous.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_fact_lines_are_not_sorted_to_find_their_customer(spark, data_dir, no_broadcast):
    silver = S.build_silver(load_bronze(spark, f"{data_dir}/sf0.001"))
    customers = spark.createDataFrame([(1, 1)], "customer_id long, customer_key long")
    products = spark.createDataFrame([("a", 1)], "product_number string, product_key long")
    plan = _plan(fact_sales(silver["crm_sales_details"], products, customers))
    assert "ShuffledHashJoin [sls_cust_id" in plan
    assert "Sort [sls_cust_id" not in plan


def test_refreshed_sales_are_not_sorted_to_find_their_customer(spark, data_dir, no_broadcast):
    plan = _plan(sales_with_members(warehouse_snapshot(spark, f"{data_dir}/sf0.001")))
    assert "ShuffledHashJoin [customer_key" in plan
    assert "Sort [customer_key" not in plan


@pytest.mark.parametrize("name", ["dq_orphan_sales_customers", "dq_orphan_sales_customers_as_written", "data_quality_report"])
def test_sales_are_not_sorted_to_find_orphans(spark, data_dir, no_broadcast, name):
    source = f"{data_dir}/sf0.001"
    if name == "data_quality_report":  # the stored report has no joins left in its plan
        plan = _plan(DQ.data_quality_report(load_bronze(spark, source), silver_snapshot(spark, source)))
    else:
        plan = _plan(getattr(jobs, f"{name}_job")(spark, source))
    assert "ShuffledHashJoin [sls_cust_id" in plan
    assert "Sort [sls_cust_id" not in plan


@pytest.mark.parametrize("name", ["product_lifetime_summary", "revenue_by_country_category"])
def test_tasks_that_read_the_fact_hold_no_groups(spark, data_dir, name):
    """Sales lines are dealt by their pair of keys first: no aggregate lies between the scan and that exchange."""
    plan = _plan(getattr(jobs, f"{name}_job")(spark, f"{data_dir}/sf0.001"))
    assert "Expand" not in plan
    below = [part.split("FileScan")[0] for part in plan.split("REPARTITION_BY_COL")[1:]]
    assert below and all("Aggregate" not in part for part in below)


def test_customer_features_are_computed_once(spark, data_dir):
    plan = _plan(jobs.customer_rfm_clusters_job(spark, f"{data_dir}/sf0.001"))
    assert "FileScan" not in plan
