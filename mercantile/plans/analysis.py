"""Trend, segmentation, share and profile reports over the star schema.

Windows here run over already aggregated rows (one per month, year, name or
category), never over raw sales lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercantile.functions.dates import calendar_months, days_between, month_start
from mercantile.operators.analytics import (
    change_label,
    running,
    share_of_total,
    top_k_with_ties,
    versus_group_average,
    versus_previous,
)
from mercantile.plans.reports import sales_by_product_key
from mercantile.plans.silver import DEFAULT_AS_OF

VIP_MONTHS = 12
VIP_SPEND = 5000


def _dated(f: DataFrame) -> DataFrame:
    return f.where(F.col("order_date").isNotNull())


def monthly_trend(f: DataFrame) -> DataFrame:
    """Distinct buying customers, sales and units per calendar month."""
    return (
        _dated(f)
        .groupBy(F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month"))
        .agg(
            F.count_distinct("customer_key").alias("total_customers"),
            F.sum("sales_amount").cast("long").alias("total_sales"),
            F.sum("quantity").cast("long").alias("total_quantity"),
        )
    )


def product_year_performance(f: DataFrame, p: DataFrame) -> DataFrame:
    """Yearly sales per product name against the name's average year and its previous year."""
    per_key = (
        _dated(f)
        .groupBy(F.year("order_date").alias("order_year"), "product_key")
        .agg(F.sum("sales_amount").alias("_s"))
    )
    yearly = (
        per_key.join(p.select("product_key", "product_name"), "product_key", "left")
        .groupBy("order_year", "product_name")
        .agg(F.sum("_s").cast("long").alias("current_sales"))
    )
    compared = versus_group_average(yearly, ["product_name"], "current_sales")
    compared = versus_previous(compared, ["product_name"], "order_year", "current_sales", "py_sales", "diff_py")
    return compared.select(
        F.col("order_year").cast("int"),
        "product_name",
        "current_sales",
        "avg_sales",
        "diff_avg",
        change_label(F.col("diff_avg"), "Above Avg", "Below Avg", "Avg").alias("avg_change"),
        "py_sales",
        F.col("diff_py").cast("long").alias("diff_py"),
        change_label(F.col("diff_py"), "Increase", "Decrease", "No Change").alias("py_change"),
    ).orderBy(F.col("product_name").asc_nulls_first(), "order_year")


def _cumulative(f: DataFrame, period) -> DataFrame:
    per = _dated(f).groupBy(period).agg(
        F.sum("sales_amount").cast("long").alias("total_sales"),
        F.avg(F.col("price").cast("double")).alias("_avg_price"),
    )
    period_name = per.columns[0]
    per = running(per, period_name, "total_sales", F.sum, "running_total_sales")
    per = running(per, period_name, "_avg_price", F.avg, "moving_average_price")
    return per.select(
        period_name,
        "total_sales",
        F.col("running_total_sales").cast("long"),
        "moving_average_price",
    ).orderBy(period_name)


def cumulative_sales(f: DataFrame) -> DataFrame:
    """Yearly sales, their running total, and the running mean of yearly mean prices."""
    return _cumulative(f, F.year("order_date").cast("int").alias("order_year"))


def cumulative_sales_monthly(f: DataFrame) -> DataFrame:
    """Monthly sales, their running total across years, and the running mean of monthly mean prices."""
    return _cumulative(f, month_start("order_date").alias("order_month"))


def monthly_sales_change(f: DataFrame) -> DataFrame:
    """Month-over-month change in total sales (missing months skipped, not filled)."""
    per = _dated(f).groupBy(month_start("order_date").alias("order_month")).agg(
        F.sum("sales_amount").cast("long").alias("total_sales")
    )
    window = Window.orderBy("order_month")
    return (
        per.withColumn("previous_sales", F.lag("total_sales").over(window))
        .withColumn("change", F.col("total_sales") - F.col("previous_sales"))
        .withColumn("change_label", change_label(F.col("change"), "Increase", "Decrease", "No Change"))
        .orderBy("order_month")
    )


def cost_band(cost) -> F.Column:
    return (
        F.when(cost < 100, F.lit("Below 100"))
        .when(cost.between(100, 500), F.lit("100-500"))
        .when(cost.between(501, 1000), F.lit("500-1000"))
        .otherwise(F.lit("Above 1000"))
    )


def product_cost_segments(p: DataFrame) -> DataFrame:
    """Current products per cost band."""
    return (
        p.groupBy(cost_band(F.col("cost")).alias("cost_range"))
        .agg(F.count(F.lit(1)).alias("total_products"))
        .orderBy(F.col("total_products").desc(), "cost_range")
    )


def segment(lifespan, spending, months: int = VIP_MONTHS, spend: int = VIP_SPEND) -> F.Column:
    """VIP: long lifespan and high spend; Regular: long lifespan; otherwise (NULLs included) New."""
    long_life = lifespan >= months
    return (
        F.when(long_life & (spending > spend), F.lit("VIP"))
        .when(long_life & (spending <= spend), F.lit("Regular"))
        .otherwise(F.lit("New"))
    )


def customer_spend_and_lifespan(f: DataFrame) -> DataFrame:
    """Per customer key (orphan lines form the NULL key): spending, first and last order date, lifespan."""
    return (
        f.groupBy("customer_key")
        .agg(
            F.sum("sales_amount").alias("spending"),
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("last_order"),
        )
        .withColumn("lifespan", calendar_months("first_order", "last_order"))
    )


def customer_segments(f: DataFrame, months: int = VIP_MONTHS, spend: int = VIP_SPEND) -> DataFrame:
    """Customers per VIP / Regular / New segment by ordering lifespan and total spending.

    Every fact key exists in the customer dimension, so grouping the fact by
    its key equals grouping the fact joined to the dimension; the join is skipped.
    """
    per = customer_spend_and_lifespan(f)
    return (
        per.groupBy(segment(F.col("lifespan"), F.col("spending"), months, spend).alias("customer_segment"))
        .agg(F.count("customer_key").alias("total_customers"))
        .orderBy(F.col("total_customers").desc(), "customer_segment")
    )


def category_share(f: DataFrame, p: DataFrame) -> DataFrame:
    """Each category's sales and its percentage of overall sales."""
    per = (
        sales_by_product_key(f)
        .join(p.select("product_key", "category"), "product_key", "left")
        .groupBy("category")
        .agg(F.sum("_revenue").cast("long").alias("total_sales"))
    )
    return share_of_total(per, "total_sales", "overall_sales", "percentage_of_total").orderBy(
        F.col("total_sales").desc_nulls_last(), F.col("category").asc_nulls_first()
    )


# ---------------------------------------------------------------- profiles and breakdowns


def customer_lifetime_summary(f: DataFrame, c: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One profile row per buying customer."""
    per = (
        f.where(F.col("customer_key").isNotNull())
        .groupBy("customer_key")
        .agg(
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.count_distinct("order_number").alias("total_orders"),
            F.sum("sales_amount").cast("long").alias("total_sales"),
            F.sum("quantity").cast("long").alias("total_quantity"),
        )
    )
    lifespan = calendar_months("first_order_date", "last_order_date").cast("int")
    return c.select("customer_key", "customer_number", "first_name", "last_name", "country").join(
        per, "customer_key", "inner"
    ).select(
        "customer_key",
        "customer_number",
        "first_name",
        "last_name",
        "country",
        "first_order_date",
        "last_order_date",
        lifespan.alias("lifespan_months"),
        "total_orders",
        "total_sales",
        "total_quantity",
        F.try_divide(F.col("total_sales").cast("double"), F.col("total_orders").cast("double")).alias(
            "avg_order_value"
        ),
        calendar_months(F.col("last_order_date"), F.lit(as_of)).cast("int").alias("recency_months"),
        segment(lifespan, F.col("total_sales")).alias("segment"),
    )


def product_lifetime_summary(f: DataFrame, p: DataFrame) -> DataFrame:
    """One profile row per sold current product.

    Lines are dealt by product and order (and by product and customer) before
    they are grouped: nearly every such pair is new, so grouping them while
    reading would only fill the memory of the reading tasks.
    """
    sold = f.where(F.col("product_key").isNotNull())
    orders = (
        sold.select("product_key", "order_number", "order_date", "sales_amount", "quantity")
        .repartition("product_key", "order_number")
        .groupBy("product_key", "order_number")
        .agg(
            F.min("order_date").alias("_first"),
            F.max("order_date").alias("_last"),
            F.sum("sales_amount").alias("_s"),
            F.sum("quantity").alias("_q"),
        )
        .groupBy("product_key")
        .agg(
            F.min("_first").alias("first_order_date"),
            F.max("_last").alias("last_order_date"),
            F.count("order_number").alias("total_orders"),
            F.sum("_s").cast("long").alias("total_sales"),
            F.sum("_q").cast("long").alias("total_quantity"),
        )
    )
    buyers = (
        sold.select("product_key", "customer_key")
        .repartition("product_key", "customer_key")
        .distinct()
        .groupBy("product_key")
        .agg(F.count("customer_key").alias("total_customers"))
    )
    per = orders.join(buyers, "product_key")
    return p.select("product_key", "product_name", "category", "subcategory", "cost").join(
        per, "product_key", "inner"
    ).select(
        "product_key",
        "product_name",
        "category",
        "subcategory",
        "cost",
        "first_order_date",
        "last_order_date",
        calendar_months("first_order_date", "last_order_date").cast("int").alias("lifespan_months"),
        "total_orders",
        "total_customers",
        "total_sales",
        "total_quantity",
        F.try_divide(F.col("total_sales").cast("double"), F.col("total_quantity").cast("double")).alias(
            "revenue_per_unit"
        ),
    )


def revenue_by_country_category(f: DataFrame, c: DataFrame, p: DataFrame) -> DataFrame:
    """Revenue, units, buying customers and lines per (customer country, product category).

    Lines are dealt by customer and category before they are grouped, so the
    tasks that read them hold no groups; what is left is one row per such pair.
    """
    per_pair = (
        f.select("customer_key", "product_key", "sales_amount", "quantity")
        .join(p.select("product_key", "category"), "product_key", "left")
        .select("customer_key", "category", "sales_amount", "quantity")
        .repartition("customer_key", "category")
        .groupBy("customer_key", "category")
        .agg(
            F.sum("sales_amount").alias("_s"),
            F.sum("quantity").alias("_q"),
            F.count(F.lit(1)).alias("_n"),
        )
    )
    return (
        per_pair.join(c.select("customer_key", "country").hint("shuffle_hash"), "customer_key", "left")
        .groupBy("country", "category")
        .agg(
            F.sum("_s").cast("long").alias("total_sales"),
            F.sum("_q").cast("long").alias("total_quantity"),
            # A customer has one country and one row per category here.
            F.count("customer_key").alias("customers"),
            F.sum("_n").cast("long").alias("lines"),
        )
    )


def order_summary(f: DataFrame) -> DataFrame:
    """One row per order number: lines, revenue, units, order date and customer."""
    return (
        f.where(F.col("order_number").isNotNull())
        .groupBy("order_number")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("sales_amount").cast("long").alias("total_sales"),
            F.sum("quantity").cast("long").alias("total_quantity"),
            F.min("order_date").alias("order_date"),
            F.min("customer_key").alias("customer_key"),
            F.count_distinct("customer_key").alias("customer_count"),
        )
    )


def fulfilment_lead_times(f: DataFrame) -> DataFrame:
    """Monthly days from order to shipment, early shipments and shipments after the due date."""
    ship_days = days_between("order_date", "shipping_date")
    return (
        f.where(F.col("order_date").isNotNull() & F.col("shipping_date").isNotNull())
        .groupBy(month_start("order_date").alias("order_month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.avg(ship_days.cast("double")).alias("avg_ship_days"),
            F.max(ship_days).cast("int").alias("max_ship_days"),
            F.count(F.when(ship_days < 0, F.lit(1))).alias("shipped_before_order"),
            F.count(F.when(F.col("due_date") < F.col("shipping_date"), F.lit(1))).alias("shipped_after_due"),
        )
    )


def customer_cohorts_monthly(f: DataFrame) -> DataFrame:
    """Customers of each first-order month active in each later month.

    Activity is first reduced to distinct (customer, month) pairs, so even a
    customer holding a large share of all lines contributes one row per month.
    """
    activity = (
        f.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_key", month_start("order_date").alias("active_month"))
        .distinct()
    )
    with_cohort = activity.withColumn(
        "cohort_month", F.min("active_month").over(Window.partitionBy("customer_key"))
    )
    cells = with_cohort.groupBy(
        "cohort_month", calendar_months("cohort_month", "active_month").cast("int").alias("months_since")
    ).agg(F.count(F.lit(1)).alias("active_customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month")
    )
    return cells.withColumn("cohort_size", size.cast("long"))


def top_products_per_category(f: DataFrame, p: DataFrame, k: int = 3) -> DataFrame:
    """Highest-revenue products within each category, ties kept."""
    per = (
        sales_by_product_key(f.where(F.col("product_key").isNotNull()))
        .join(p.select("product_key", "category", "product_name"), "product_key", "inner")
        .groupBy("product_key", "category", "product_name")
        .agg(F.sum("_revenue").cast("long").alias("total_revenue"))
    )
    return top_k_with_ties(per, "total_revenue", k, "rank_in_category", ["category"]).select(
        "category", "product_key", "product_name", "total_revenue", "rank_in_category"
    )


def category_year_over_year(f: DataFrame, p: DataFrame) -> DataFrame:
    """Yearly sales per category against the category's previous present year."""
    per_key = (
        _dated(f)
        .groupBy(F.year("order_date").alias("order_year"), "product_key")
        .agg(F.sum("sales_amount").alias("_s"))
    )
    per = (
        per_key.join(p.select("product_key", "category"), "product_key", "left")
        .groupBy("category", "order_year")
        .agg(F.sum("_s").cast("long").alias("total_sales"))
    )
    compared = versus_previous(per, ["category"], "order_year", "total_sales", "py_sales", "change")
    return compared.select(
        "category",
        F.col("order_year").cast("int"),
        "total_sales",
        "py_sales",
        F.col("change").cast("long"),
        F.when(
            F.col("py_sales") != 0, F.col("change").cast("double") / F.col("py_sales").cast("double") * 100
        ).alias("pct_change"),
    )


def product_line_year_mix(f: DataFrame, p: DataFrame) -> DataFrame:
    """Yearly revenue, units and lines per decoded product line, with each line's share of its year.

    Orphan sales and products without a line form the NULL line.  The fact is
    aggregated per (year, product key) before the line is attached.
    """
    per_key = (
        _dated(f)
        .groupBy(F.year("order_date").alias("order_year"), "product_key")
        .agg(
            F.sum("sales_amount").alias("_s"),
            F.sum("quantity").alias("_q"),
            F.count(F.lit(1)).alias("_n"),
        )
    )
    per_line = (
        per_key.join(p.select("product_key", "product_line"), "product_key", "left")
        .groupBy("order_year", "product_line")
        .agg(
            F.sum("_s").cast("long").alias("total_sales"),
            F.sum("_q").cast("long").alias("total_quantity"),
            F.sum("_n").cast("long").alias("lines"),
        )
    )
    year_total = F.sum("total_sales").over(Window.partitionBy("order_year"))
    return per_line.select(
        F.col("order_year").cast("int"),
        "product_line",
        "total_sales",
        "total_quantity",
        "lines",
        F.round(F.try_divide(F.col("total_sales").cast("double"), year_total.cast("double")) * 100, 2).alias(
            "share_of_year"
        ),
    )


def customer_repeat_purchase_interval(f: DataFrame) -> DataFrame:
    """Days between consecutive distinct order dates per customer with at least two of them.

    Dates are first reduced to distinct (customer, date) pairs, so the window
    per customer holds at most one row per calendar day.
    """
    days = (
        f.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_key", "order_date")
        .distinct()
    )
    gaps = days.withColumn(
        "_gap", F.datediff("order_date", F.lag("order_date").over(Window.partitionBy("customer_key").orderBy("order_date")))
    )
    return (
        gaps.groupBy("customer_key")
        .agg(
            F.count(F.lit(1)).alias("order_days"),
            F.median("_gap").cast("double").alias("median_interval_days"),
            F.avg(F.col("_gap").cast("double")).alias("mean_interval_days"),
            F.max("_gap").cast("int").alias("max_interval_days"),
        )
        .where(F.col("order_days") >= 2)
    )


def customer_retention_curve(f: DataFrame, horizon: int = 12) -> DataFrame:
    """Share of each monthly acquisition cohort buying again 1..``horizon`` months after its first month.

    Months up to the last one observed in which nobody returned count as 0.
    """
    cells = customer_cohorts_monthly(f)
    last = F.max(F.add_months("cohort_month", F.col("months_since"))).over(Window.partitionBy())
    observed = F.least(F.lit(horizon), F.months_between(last, "cohort_month").cast("int"))
    months = (
        cells.withColumn("observed", observed)
        .where((F.col("months_since") == 0) & (F.col("observed") >= 1))
        .select("cohort_month", "cohort_size", F.explode(F.sequence(F.lit(1), F.col("observed"))).alias("months_since"))
    )
    return months.join(cells.drop("cohort_size"), ["cohort_month", "months_since"], "left").withColumn(
        "active_customers", F.coalesce("active_customers", F.lit(0).cast("long"))
    ).select(
        "cohort_month",
        "months_since",
        "active_customers",
        "cohort_size",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention_rate"),
    )
