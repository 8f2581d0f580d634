"""Results worked out by hand on small made-up tables."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from mercantile.plans import analysis, incremental, jobs, quality_report, reports
from mercantile.plans.gold import GoldTables
from mercantile.plans.silver import build_silver
from mercantile.sources.extracts import lenient_date, lenient_integer
from mercantile.sources.schemas import GOLD
from mercantile.sources.tables import load_bronze

FACT = "order_number string, product_key long, customer_key long, order_date date, sales_amount int, quantity int, price int"


def _fact(spark, rows):
    return spark.createDataFrame([(o, p, c, d and dt.date.fromisoformat(d), s, 1, s) for o, p, c, d, s in rows], FACT)


def test_customer_segments(spark):
    fact = _fact(spark, [
        ("1", 1, 10, "2018-01-05", 3000), ("2", 1, 10, "2019-03-05", 3000),  # 14 months, 6000: VIP
        ("3", 1, 11, "2018-01-05", 10), ("4", 1, 11, "2019-03-05", 20),  # 14 months, 30: Regular
        ("5", 1, 12, "2019-03-05", 9000), ("6", 1, 13, "2019-03-05", 1),  # first month: New
    ])
    found = {r.customer_segment: r.total_customers for r in analysis.customer_segments(fact).collect()}
    assert found == {"VIP": 1, "Regular": 1, "New": 2}


def test_top_and_bottom_products(spark):
    fact = _fact(spark, [("1", 1, 1, None, 5), ("1", 2, 1, None, 9), ("2", 1, 1, None, 6), ("2", 3, 1, None, 1)])
    products = spark.createDataFrame([(1, "tent"), (2, "rope"), (3, "cup")], "product_key long, product_name string")
    assert [r.product_name for r in reports.top_products(fact, products, k=2).collect()] == ["tent", "rope"]
    assert [r.product_name for r in reports.bottom_products(fact, products, k=2).collect()] == ["cup", "rope"]


def test_months_without_returning_customers_count_as_zero(spark):
    fact = _fact(spark, [("1", 1, 1, "2018-01-05", 1), ("2", 1, 1, "2018-03-05", 1), ("3", 1, 2, "2018-01-09", 1)])
    found = [(r.months_since, r.active_customers, r.retention_rate) for r in analysis.customer_retention_curve(fact).orderBy("months_since").collect()]
    assert found == [(1, 0, 0.0), (2, 1, 0.5)]


def test_a_line_break_makes_a_number_or_date_malformed(spark):
    rows = spark.createDataFrame([("12",), ("12\r",), ("12\n",), ("-7",)], "t string")
    assert [r[0] for r in rows.select(lenient_integer(F.col("t"), "int")).collect()] == [12, None, None, -7]
    dates = spark.createDataFrame([("2020-01-02",), ("2020-01-02\r",)], "t string")
    assert [r[0] for r in dates.select(lenient_date(F.col("t"))).collect()] == [dt.date(2020, 1, 2), None]


def test_a_source_rewritten_in_place_changes_the_reports(spark, data_dir, scratch):
    source = shutil.copytree(f"{data_dir}/sf0.001", f"{scratch}/source", copy_function=shutil.copyfile)
    before = jobs.total_sales_job(spark, source).first()[0]
    fewer = spark.read.parquet(f"{data_dir}/sf0.001/crm_sales_details.parquet").limit(100).toPandas()
    fewer.to_parquet(f"{source}/crm_sales_details.parquet")
    spark.catalog.clearCache()
    assert jobs.total_sales_job(spark, source).first()[0] < before


def test_similar_paths_get_separate_stores():
    assert jobs._slug("/data/shop-1") != jobs._slug("/data/shop_1")


@pytest.fixture(scope="module")
def shop(spark):
    """Two years of a made-up shop: sales, products and customers."""
    fact = _fact(spark, [
        ("1", 1, 10, "2018-01-05", 40), ("1", 2, 10, "2018-01-05", 60), ("2", 1, 11, "2019-02-01", 20),
        ("3", 1, 11, "2019-02-08", 40), ("4", 3, 12, "2019-03-01", 40), ("5", None, None, None, 100),
    ])
    products = spark.createDataFrame(
        [(1, "tent", "Camp", 99), (2, "rope", "Climb", 100), (3, "tent", "Camp", 500), (4, "raft", None, 501), (5, None, None, None)],
        "product_key long, product_name string, category string, cost int",
    )
    customers = spark.createDataFrame([(10, "Ann", "Ash"), (11, "Bo", None), (12, "Cy", "Cole"), (13, "Di", "Dee")], "customer_key long, first_name string, last_name string")
    return fact, products, customers


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_category_share(shop):
    fact, products, _ = shop
    assert _rows(analysis.category_share(fact, products)) == [("Camp", 140, 300, 46.67), (None, 100, 300, 33.33), ("Climb", 60, 300, 20.0)]


def test_cumulative_sales(shop):
    years = _rows(analysis.cumulative_sales(shop[0]))
    assert [(y, s, r, round(m, 4)) for y, s, r, m in years] == [(2018, 100, 100, 50.0), (2019, 100, 200, 41.6667)]
    months = _rows(analysis.cumulative_sales_monthly(shop[0]))
    assert [(str(d), s, r, m) for d, s, r, m in months] == [("2018-01-01", 100, 100, 50.0), ("2019-02-01", 60, 160, 40.0), ("2019-03-01", 40, 200, 40.0)]


def test_product_year_performance(shop):
    assert _rows(analysis.product_year_performance(*shop[:2])) == [
        (2018, "rope", 60, 60.0, 0.0, "Avg", None, None, "No Change"),
        (2018, "tent", 40, 70.0, -30.0, "Below Avg", None, None, "No Change"),
        (2019, "tent", 100, 70.0, 30.0, "Above Avg", 40, 60, "Increase"),
    ]


def test_cost_segments_and_ranked_products(shop):
    fact, products, _ = shop
    assert _rows(analysis.product_cost_segments(products)) == [("100-500", 2), ("500-1000", 1), ("Above 1000", 1), ("Below 100", 1)]
    assert _rows(reports.top_products_ranked(fact, products, k=2)) == [("tent", 140, 1), (None, 100, 2)]


def test_kpi_report(shop):
    assert _rows(reports.kpi_report(*shop)) == [
        ("Total Sales", 300.0), ("Total Items Sold", 6.0), ("Average Selling Price", 50.0), ("Total No.of Orders", 5.0),
        ("Total No.of Products", 4.0), ("Total No.of Customers", 4.0), ("Total No.of Customers who placed an order", 3.0),
    ]


def test_top_and_fewest_order_customers(shop):
    fact, _, customers = shop
    assert _rows(reports.top_customers(fact, customers, k=3)) in (
        [(10, "Ann", "Ash", 100), (None, None, None, 100), (11, "Bo", None, 60)],
        [(None, None, None, 100), (10, "Ann", "Ash", 100), (11, "Bo", None, 60)],
    )
    found = _rows(reports.fewest_order_customers(fact, customers, k=4))
    assert sorted(r[3] for r in found) == [1, 1, 1, 2] and found[-1] == (11, "Bo", None, 2)


def test_a_file_with_only_a_header_is_reported(spark):
    name = "source_crm/cust_info_20200102_001.csv"
    lines = spark.createDataFrame([(name, 1, "cst_id,cst_key\r"), ("source_erp/LOC_A101_20200102_001.csv", 1, "CID"), ("source_erp/LOC_A101_20200102_001.csv", 2, "a,b\r"), ("source_erp/LOC_A101_20200102_001.csv", 3, "a")], "file_name string, line_no long, line string")
    found = sorted(tuple(r) for r in incremental.extract_file_report(lines).collect())
    assert found == [(name, "cust_info", 0, 0, 0), ("source_erp/LOC_A101_20200102_001.csv", "LOC_A101", 2, 1, 1)]


def test_a_stored_product_without_an_open_version_is_an_offence(spark, data_dir):
    bronze = load_bronze(spark, f"{data_dir}/sf0.001")
    silver = build_silver(bronze)
    gold = GoldTables(*(spark.createDataFrame([], GOLD[name]) for name in GOLD))

    def offending():
        return {r.invariant: r.offending for r in quality_report.warehouse_invariants(bronze, silver, gold).collect()}["one_open_version_per_key"]

    assert offending() == 0
    number = silver["crm_prd_info"].where("prd_key is not null").first().prd_key
    closed = F.when(F.col("prd_key") == number, F.coalesce("prd_end_dt", F.lit(dt.date(2020, 1, 1)))).otherwise(F.col("prd_end_dt"))
    silver["crm_prd_info"] = silver["crm_prd_info"].withColumn("prd_end_dt", closed)
    assert offending() >= 1
