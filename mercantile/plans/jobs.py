"""Runnable jobs: one function per published query, each taking (spark, source_dir).

``source_dir`` holds the raw tables as ``<name>.parquet``.  Jobs that publish
tables write them through the layered store under the session's warehouse
folder; report jobs read the stored gold snapshot of ``source_dir``: the newest
committed warehouse built from the same source files, else one refreshed once
per session (see ``warehouse_snapshot``).
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession

from mercantile.plans import analysis as A
from mercantile.plans import incremental as INC
from mercantile.plans import mining as M
from mercantile.plans import movements as MV
from mercantile.plans import quality_report as DQ
from mercantile.plans import recommendations as RC
from mercantile.plans import refresh as RF
from mercantile.plans import reports as R
from mercantile.plans import scalars as SC
from mercantile.plans import silver as S
from mercantile.functions.cleaning import ntz_literal
from mercantile.operators.quality import check_key
from mercantile.plans.gold import GoldTables, build_gold
from mercantile.plans.warehouse import (
    DEFAULT_AS_OF,
    DEFAULT_LOAD_TS,
    default_store,
    refresh_silver,
    refresh_warehouse,
    silver_snapshot,
    source_fingerprint,
    warehouse_snapshot,
)
from mercantile.sources.declared import DeclaredTable
from mercantile.sources.extracts import LAYOUT_BY_TABLE, parse_extract
from mercantile.sources.schemas import GOLD, SILVER, schema
from mercantile.sources.store import new_version
from mercantile.sources.tables import load_bronze, read_extract_lines, read_full_extract_lines, table_path
from mercantile.sources.views import publish_views
from mercantile.streaming import sales_stream as ST


def _gold(spark: SparkSession, source_dir: str) -> GoldTables:
    return warehouse_snapshot(spark, source_dir)


def _gold_as_written(spark: SparkSession, source_dir: str) -> GoldTables:
    """The star schema as the older rules would build it (not stored)."""
    silver = S.build_silver(load_bronze(spark, source_dir), as_written=True)
    return build_gold(silver, as_written=True)


# ---------------------------------------------------------------- silver


def _publish_silver(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    return default_store(spark).write(df, "silver", name, SILVER[name])


def silver_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    cleaned = S.silver_customers(load_bronze(spark, source_dir).crm_cust_info)
    repeated = check_key(cleaned, "cst_id").count()
    if repeated:
        raise RuntimeError(f"silver customers hold {repeated} repeated or NULL ids")
    return _publish_silver(spark, "crm_cust_info", cleaned)


def silver_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish_silver(spark, "crm_prd_info", S.silver_products(load_bronze(spark, source_dir).crm_prd_info))


def silver_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish_silver(spark, "crm_sales_details", S.silver_sales(load_bronze(spark, source_dir).crm_sales_details))


def silver_sales_as_written_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.silver_sales_as_written(load_bronze(spark, source_dir).crm_sales_details).to(SILVER["crm_sales_details"])


def silver_demographics_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish_silver(
        spark, "erp_cust_az12", S.silver_demographics(load_bronze(spark, source_dir).erp_cust_az12)
    )


def silver_locations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish_silver(spark, "erp_loc_a101", S.silver_locations(load_bronze(spark, source_dir).erp_loc_a101))


def silver_categories_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish_silver(
        spark, "erp_px_cat_g1v2", S.silver_categories(load_bronze(spark, source_dir).erp_px_cat_g1v2)
    )


_COUNTS = schema("table_name STRING, row_count BIGINT")
_LAYER_COUNTS = schema("layer STRING, table_name STRING, row_count BIGINT")


def silver_refresh_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild and commit the six silver tables; one row per table with its stored row count."""
    written = refresh_silver(default_store(spark), load_bronze(spark, source_dir))
    return spark.createDataFrame([(w.table_name, w.row_count) for w in written], _COUNTS)


def warehouse_full_refresh_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild silver and gold from one snapshot and commit all nine tables together."""
    bronze = load_bronze(spark, source_dir)
    tag = source_fingerprint(spark, source_dir, DEFAULT_AS_OF, DEFAULT_LOAD_TS)
    _, written = refresh_warehouse(default_store(spark), bronze, tag=tag)
    return spark.createDataFrame([(w.layer, w.table_name, w.row_count) for w in written], _LAYER_COUNTS)


# ---------------------------------------------------------------- gold


def gold_dim_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _gold(spark, source_dir).dim_customers


def gold_dim_customers_as_written_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _gold_as_written(spark, source_dir).dim_customers


def gold_dim_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _gold(spark, source_dir).dim_products


def gold_fact_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _gold(spark, source_dir).fact_sales


# ---------------------------------------------------------------- exploratory reports


def customer_countries_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.customer_countries(_gold(spark, source_dir).dim_customers)


def product_hierarchy_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.product_hierarchy(_gold(spark, source_dir).dim_products)


def order_date_range_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.order_date_range(_gold(spark, source_dir).fact_sales)


def customer_age_range_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.customer_age_range(_gold(spark, source_dir).dim_customers)


def total_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.total_sales(_gold(spark, source_dir).fact_sales)


def total_items_sold_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.total_items_sold(_gold(spark, source_dir).fact_sales)


def avg_selling_price_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.avg_selling_price(_gold(spark, source_dir).fact_sales)


def order_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.order_counts(_gold(spark, source_dir).fact_sales)


def total_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.total_products(_gold(spark, source_dir).dim_products)


def total_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.total_customers(_gold(spark, source_dir).dim_customers)


def customers_with_order_placed_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.customers_with_order_placed(_gold(spark, source_dir).fact_sales)


def kpi_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    g = _gold(spark, source_dir)
    return R.kpi_report(g.fact_sales, g.dim_products, g.dim_customers)


def kpi_report_as_written_job(spark: SparkSession, source_dir: str) -> DataFrame:
    g = _gold_as_written(spark, source_dir)
    return R.kpi_report(g.fact_sales, g.dim_products, g.dim_customers, as_written=True)


def customers_by_country_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.customers_by_country(_gold(spark, source_dir).dim_customers)


def customers_by_gender_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.customers_by_gender(_gold(spark, source_dir).dim_customers)


def products_by_category_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.products_by_category(_gold(spark, source_dir).dim_products)


def avg_cost_by_category_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.avg_cost_by_category(_gold(spark, source_dir).dim_products)


def revenue_by_category_job(spark: SparkSession, source_dir: str) -> DataFrame:
    g = _gold(spark, source_dir)
    return R.revenue_by_category(g.dim_products, g.fact_sales)


def top_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    g = _gold(spark, source_dir)
    return R.top_products(g.fact_sales, g.dim_products)


def top_products_ranked_job(spark: SparkSession, source_dir: str) -> DataFrame:
    g = _gold(spark, source_dir)
    return R.top_products_ranked(g.fact_sales, g.dim_products)


def bottom_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    g = _gold(spark, source_dir)
    return R.bottom_products(g.fact_sales, g.dim_products)


def top_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    g = _gold(spark, source_dir)
    return R.top_customers(g.fact_sales, g.dim_customers)


def fewest_order_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    g = _gold(spark, source_dir)
    return R.fewest_order_customers(g.fact_sales, g.dim_customers)


# ---------------------------------------------------------------- trend, segmentation and share


def monthly_trend_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.monthly_trend(_gold(spark, source_dir).fact_sales)


def product_year_performance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    g = _gold(spark, source_dir)
    return A.product_year_performance(g.fact_sales, g.dim_products)


def cumulative_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.cumulative_sales(_gold(spark, source_dir).fact_sales)


def cumulative_sales_monthly_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.cumulative_sales_monthly(_gold(spark, source_dir).fact_sales)


def monthly_sales_change_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.monthly_sales_change(_gold(spark, source_dir).fact_sales)


def product_cost_segments_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.product_cost_segments(_gold(spark, source_dir).dim_products)


def customer_segments_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.customer_segments(_gold(spark, source_dir).fact_sales)


def category_share_job(spark: SparkSession, source_dir: str) -> DataFrame:
    g = _gold(spark, source_dir)
    return A.category_share(g.fact_sales, g.dim_products)


def customer_lifetime_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    g = _gold(spark, source_dir)
    return A.customer_lifetime_summary(g.fact_sales, g.dim_customers)


def product_lifetime_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    g = _gold(spark, source_dir)
    return A.product_lifetime_summary(g.fact_sales, g.dim_products)


def revenue_by_country_category_job(spark: SparkSession, source_dir: str) -> DataFrame:
    g = _gold(spark, source_dir)
    return A.revenue_by_country_category(g.fact_sales, g.dim_customers, g.dim_products)


def order_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.order_summary(_gold(spark, source_dir).fact_sales)


def fulfilment_lead_times_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.fulfilment_lead_times(_gold(spark, source_dir).fact_sales)


def customer_cohorts_monthly_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.customer_cohorts_monthly(_gold(spark, source_dir).fact_sales)


def top_products_per_category_job(spark: SparkSession, source_dir: str) -> DataFrame:
    g = _gold(spark, source_dir)
    return A.top_products_per_category(g.fact_sales, g.dim_products)


def category_year_over_year_job(spark: SparkSession, source_dir: str) -> DataFrame:
    g = _gold(spark, source_dir)
    return A.category_year_over_year(g.fact_sales, g.dim_products)


# ---------------------------------------------------------------- data quality


def _checked(spark: SparkSession, source_dir: str):
    """Raw tables and the stored silver tables of the same snapshot."""
    return load_bronze(spark, source_dir), silver_snapshot(spark, source_dir)


def dq_customer_key_violations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return DQ.customer_key_violations(load_bronze(spark, source_dir))


def dq_product_id_violations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return DQ.product_id_violations(load_bronze(spark, source_dir))


def dq_untrimmed_text_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return DQ.untrimmed_text(load_bronze(spark, source_dir))


def dq_product_cost_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return DQ.product_cost(load_bronze(spark, source_dir))


def dq_product_date_order_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return DQ.product_date_order(load_bronze(spark, source_dir))


def dq_orphan_sales_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return DQ.orphan_sales_products(*_checked(spark, source_dir))


def dq_orphan_sales_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return DQ.orphan_sales_customers(*_checked(spark, source_dir))


def dq_orphan_sales_customers_as_written_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return DQ.orphan_sales_customers_as_written(*_checked(spark, source_dir))


def dq_sales_measures_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return DQ.sales_measures(load_bronze(spark, source_dir))


def dq_birthdate_range_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return DQ.birthdate_range(load_bronze(spark, source_dir))


def dq_value_profiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return DQ.value_profiles(load_bronze(spark, source_dir))


def dq_rule_preview_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return DQ.rule_preview(load_bronze(spark, source_dir))


def dq_lookup_key_uniqueness_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return DQ.lookup_key_uniqueness(silver_snapshot(spark, source_dir))


def data_quality_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count every check once and store the report with its run time; checks never block the load."""
    report = DQ.data_quality_report(*_checked(spark, source_dir))
    stamped = report.withColumn("run_at", ntz_literal(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)))
    stored = default_store(spark).write(stamped, "audit", "data_quality_report")
    return stored.select("check_name", "violations")


def dq_warehouse_invariants_job(spark: SparkSession, source_dir: str) -> DataFrame:
    bronze, silver = _checked(spark, source_dir)
    return DQ.warehouse_invariants(bronze, silver, _gold(spark, source_dir))


def erp_customer_match_rates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return DQ.erp_customer_match_rates(silver_snapshot(spark, source_dir))


# ---------------------------------------------------------------- delta extract files


def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_extract_lines(spark, source_dir)


def parse_sales_extract_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return parse_extract(_lines(spark, source_dir), LAYOUT_BY_TABLE["crm_sales_details"])


def parse_customer_extract_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return parse_extract(_lines(spark, source_dir), LAYOUT_BY_TABLE["crm_cust_info"])


def parse_product_extract_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return parse_extract(_lines(spark, source_dir), LAYOUT_BY_TABLE["crm_prd_info"])


def parse_erp_demographics_extract_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return parse_extract(_lines(spark, source_dir), LAYOUT_BY_TABLE["erp_cust_az12"])


def parse_erp_locations_extract_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return parse_extract(_lines(spark, source_dir), LAYOUT_BY_TABLE["erp_loc_a101"])


def _delta_store(spark: SparkSession, source_dir: str):
    """The store kept up to date by the delta-file jobs of ``source_dir``."""
    return default_store(spark, "deltas/" + _slug(source_dir))


def _slug(path: str) -> str:
    """A folder name for a source path; different paths get different names."""
    return hashlib.sha256(path.rstrip("/").encode()).hexdigest()[:32]


def bronze_load_extracts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return INC.bronze_load_extracts(_delta_store(spark, source_dir), _lines(spark, source_dir))


def incremental_sales_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    bronze = load_bronze(spark, source_dir)
    return INC.incremental_sales_load(_delta_store(spark, source_dir), bronze.crm_sales_details, _lines(spark, source_dir))


def customer_upsert_merge_job(spark: SparkSession, source_dir: str) -> DataFrame:
    merged = INC.customer_upsert_merge(load_bronze(spark, source_dir).crm_cust_info, _lines(spark, source_dir))
    return _delta_store(spark, source_dir).write(merged, "silver", "crm_cust_info", SILVER["crm_cust_info"])


def product_history_merge_job(spark: SparkSession, source_dir: str) -> DataFrame:
    merged = INC.product_history_merge(load_bronze(spark, source_dir).crm_prd_info, _lines(spark, source_dir))
    return _delta_store(spark, source_dir).write(merged, "silver", "crm_prd_info", SILVER["crm_prd_info"])


def late_sales_lines_by_file_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return INC.late_sales_lines_by_file(_lines(spark, source_dir))


def customer_version_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    history = INC.customer_version_history(load_bronze(spark, source_dir).crm_cust_info, _lines(spark, source_dir))
    return _delta_store(spark, source_dir).write(history, "silver", "customer_history")


def product_load_after_schema_change_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product table after two columns were added between its loads; every run starts a table of its own."""
    table = DeclaredTable(default_store(spark, f"declared/{new_version()}"), "bronze", "crm_prd_info")
    return INC.product_load_after_schema_change(table, load_bronze(spark, source_dir).crm_prd_info, _lines(spark, source_dir))


def late_line_revenue_restatement_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return MV.late_line_revenue_restatement(load_bronze(spark, source_dir).crm_sales_details, _lines(spark, source_dir))


def customer_segment_migration_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return MV.customer_segment_migration(_gold(spark, source_dir).fact_sales)


def revenue_reconciliation_by_layer_job(spark: SparkSession, source_dir: str) -> DataFrame:
    g = _gold(spark, source_dir)
    return MV.revenue_reconciliation_by_layer(load_bronze(spark, source_dir).crm_sales_details, g.fact_sales, g.dim_products, g.dim_customers)


# ---------------------------------------------------------------- refreshed and delivered warehouses


def warehouse_incremental_refresh_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Carry all delta files not applied yet through to the gold tables; every fact row with its product and customer."""
    store = default_store(spark, "refreshed/" + _slug(source_dir))
    return RF.sales_with_members(RF.refresh_with_deltas(store, load_bronze(spark, source_dir), _lines(spark, source_dir)))


def warehouse_from_csv_files_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the warehouse from one full delivery, publish its gold tables as views, and read the sales through them."""
    store = default_store(spark, "delivered/" + _slug(source_dir))
    RF.build_from_delivery(store, read_full_extract_lines(spark, source_dir))
    publish_views(store)
    return RF.sales_with_members(GoldTables(**{name: spark.table(name) for name in GOLD}))


_VIEW_COUNTS = schema("view_name STRING, rows_before BIGINT, rows_after BIGINT")


def gold_sql_views_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows that SQL finds under each gold view after a full refresh, and again after the delta files were applied."""
    store = default_store(spark, "published/" + _slug(source_dir))
    bronze = load_bronze(spark, source_dir)
    refresh_warehouse(store, bronze)
    views = publish_views(store)

    def count() -> list[int]:
        return [spark.sql(f"SELECT count(*) FROM {view}").first()[0] for view in views]

    before = count()
    RF.refresh_with_deltas(store, bronze, _lines(spark, source_dir))
    return spark.createDataFrame(list(zip(views, before, count(), strict=True)), _VIEW_COUNTS)


# ---------------------------------------------------------------- streaming


def _as_glob(path: str) -> str:
    """A file path as a one-name glob, which the file stream source accepts for single files too."""
    folder, _, name = path.rpartition("/")
    return f"{folder}/{{{name}}}"


def _stream_store(spark: SparkSession, source_dir: str, name: str):
    return default_store(spark, f"streams/{name}/" + _slug(source_dir))


def streaming_sales_ingest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the sales delta lines into the cleaned sales table; returns the committed rows."""
    store = _stream_store(spark, source_dir, "sales_ingest")
    lines = ST.line_stream(spark, _as_glob(table_path(source_dir, "extract_lines")))
    ST.ingest_sales(lines, store, f"{store.root}/_checkpoint")
    cols = ["file_name", "line_no", *SILVER["crm_sales_details"].fieldNames()]
    return ST.ingested_sales(store).select(*cols)


def streaming_daily_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Maintain daily revenue from the stream of sales delta lines; returns the current totals."""
    store = _stream_store(spark, source_dir, "daily_revenue")
    lines = ST.line_stream(spark, _as_glob(table_path(source_dir, "extract_lines")))
    ST.maintain_daily_revenue(lines, store, f"{store.root}/_checkpoint")
    return ST.daily_revenue(store)


# ---------------------------------------------------------------- baskets, sketches, costing and models


def product_pairs_bought_together_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.product_pairs_bought_together(load_bronze(spark, source_dir).crm_sales_details)


def frequent_product_sets_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.frequent_product_sets(load_bronze(spark, source_dir).crm_sales_details)


def approx_monthly_distinct_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.approx_monthly_distinct_customers(_gold(spark, source_dir).fact_sales)


def approx_sales_amount_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    g = _gold(spark, source_dir)
    return M.approx_sales_amount_quantiles(g.fact_sales, g.dim_products)


def approx_frequent_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.approx_frequent_products(load_bronze(spark, source_dir).crm_sales_details)


def fact_sales_point_in_time_job(spark: SparkSession, source_dir: str) -> DataFrame:
    silver = silver_snapshot(spark, source_dir)
    return M.fact_sales_point_in_time(silver["crm_sales_details"], silver["crm_prd_info"])


def gross_margin_by_category_year_job(spark: SparkSession, source_dir: str) -> DataFrame:
    silver = silver_snapshot(spark, source_dir)
    return M.gross_margin_by_category_year(
        silver["crm_sales_details"], silver["crm_prd_info"], silver["erp_px_cat_g1v2"]
    )


def customer_product_recommendations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    g = _gold(spark, source_dir)
    return RC.customer_product_recommendations(g.fact_sales, g.dim_products, g.dim_customers)


def customer_rfm_clusters_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.customer_rfm_clusters(_gold(spark, source_dir).fact_sales)


def monthly_revenue_forecast_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.monthly_revenue_forecast(_gold(spark, source_dir).fact_sales)


# ---------------------------------------------------------------- scalar function families


def scalar_string_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return SC.scalar_string(load_bronze(spark, source_dir).crm_prd_info)


def scalar_date_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return SC.scalar_date(load_bronze(spark, source_dir).crm_sales_details)


def scalar_math_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return SC.scalar_math(load_bronze(spark, source_dir).crm_sales_details)


def scalar_conditional_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return SC.scalar_conditional(load_bronze(spark, source_dir).crm_cust_info)


def product_line_year_mix_job(spark: SparkSession, source_dir: str) -> DataFrame:
    g = _gold(spark, source_dir)
    return A.product_line_year_mix(g.fact_sales, g.dim_products)


def customer_repeat_purchase_interval_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.customer_repeat_purchase_interval(_gold(spark, source_dir).fact_sales)


def customer_retention_curve_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.customer_retention_curve(_gold(spark, source_dir).fact_sales)
