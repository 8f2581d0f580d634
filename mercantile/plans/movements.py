"""Reports that follow revenue and customers over time and through the layers.

Restatements compare what a month showed when it ended with what late lines added, segment moves
compare customers between year ends, and the reconciliation follows revenue from raw lines to gold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercantile.functions.dates import calendar_months, month_start
from mercantile.plans.analysis import segment
from mercantile.plans.incremental import SALES
from mercantile.plans.silver import silver_sales
from mercantile.sources.extracts import parse_extract


def _total(value: Column | str) -> Column:
    """Sum that skips NULLs and is 0 when nothing is left."""
    return F.coalesce(F.sum(value), F.lit(0)).cast("long")


def late_line_revenue_restatement(raw_sales: DataFrame, lines: DataFrame) -> DataFrame:
    """Per order month, revenue as first reported and after late delta lines.

    A month is first reported when it ends: a delta line is late if its file was extracted after the
    month's last day.  Lines of the raw table are on time, lines without an order date are left out.
    """
    on_time = silver_sales(raw_sales).withColumn("late", F.lit(False))
    deltas = silver_sales(parse_extract(lines, SALES, keep=("extracted_at",)), keep=("extracted_at",))
    deltas = deltas.withColumn("late", F.to_date("extracted_at") > F.last_day("sls_order_dt"))
    columns = ["sls_order_dt", "sls_sales", "late"]
    rows = on_time.select(columns).unionByName(deltas.select(columns)).where(F.col("sls_order_dt").isNotNull())
    months = rows.groupBy(month_start("sls_order_dt").alias("order_month")).agg(
        _total(F.when(~F.col("late"), F.col("sls_sales"))).alias("first_reported_sales"),
        F.count_if("late").alias("late_lines"),
        _total(F.when(F.col("late"), F.col("sls_sales"))).alias("late_sales"),
    )
    first, late = F.col("first_reported_sales"), F.col("late_sales")
    share = F.when(first != 0, 100 * late.cast("double") / first)
    return months.withColumn("restated_sales", first + late).withColumn("restatement_pct", share).orderBy("order_month")


def customer_segment_migration(f: DataFrame) -> DataFrame:
    """Customers per pair of segments held at the ends of the year before and of each year with orders.

    A customer's segment counts all orders so far.  Customers without orders in a year stay where they are; these
    years are filled in after counting, so the work grows with orders, not with customers times years.
    """
    yearly = (
        f.where("customer_key is not null and order_date is not null")
        .groupBy("customer_key", F.year("order_date").alias("order_year"))
        .agg(F.sum("sales_amount").alias("spent"), F.min("order_date").alias("first"), F.max("order_date").alias("last"))
    )
    by_year = Window.partitionBy("customer_key").orderBy("order_year")
    so_far = by_year.rowsBetween(Window.unboundedPreceding, 0)
    lifespan = calendar_months(F.min("first").over(so_far), F.col("last"))
    held = yearly.select(
        "customer_key", "order_year", segment(lifespan, F.sum("spent").over(so_far)).alias("to_segment"), F.lead("order_year").over(by_year).alias("next_year")
    ).withColumn("from_segment", F.lag("to_segment").over(by_year))
    moves = held.groupBy("order_year", "from_segment", "to_segment", "next_year").agg(F.count("*").alias("customers"))

    # From here on there are a few rows per pair of years.
    until = F.coalesce(F.col("next_year") - 1, F.max("order_year").over(Window.partitionBy()))
    idle = F.transform(F.expr("if(until > order_year, sequence(order_year + 1, until), array())"), lambda y: F.struct(y.alias("order_year"), F.col("to_segment").alias("from_segment")))
    years = F.concat(F.array(F.struct("order_year", "from_segment")), idle)
    filled = moves.withColumn("until", until).select(F.explode(years).alias("held"), "to_segment", "customers").select("held.*", "to_segment", "customers")
    known = moves.select("order_year").distinct()
    return (
        filled.join(known, "order_year", "left_semi")
        .groupBy("order_year", "from_segment", "to_segment")
        .agg(F.sum("customers").alias("customers"))
        .orderBy("order_year", "from_segment", "to_segment")
    )


def revenue_reconciliation_by_layer(raw_sales: DataFrame, f: DataFrame, p: DataFrame, c: DataFrame) -> DataFrame:
    """Per order month, lines and revenue in the raw table, after cleaning, and in the fact.

    Shows how many lines the repairs changed, how many find no product or customer, and what repeated
    dimension keys multiplied.  Lines without a cleaned order date form one row.
    """
    lines = silver_sales(raw_sales.withColumn("raw_amount", F.col("sls_sales")), keep=("raw_amount",))
    products = p.select(F.col("product_number").alias("sls_prd_key")).distinct().withColumn("has_product", F.lit(True))
    customers = c.select(F.col("customer_id").alias("sls_cust_id")).distinct().withColumn("has_customer", F.lit(True))
    cleaned = (
        lines.join(products, "sls_prd_key", "left")
        .join(customers, "sls_cust_id", "left")
        .groupBy(month_start("sls_order_dt").alias("order_month"))
        .agg(
            F.count("*").alias("sales_lines"),
            _total("raw_amount").alias("raw_amount"),
            F.count_if(~F.col("raw_amount").cast("long").eqNullSafe(F.col("sls_sales"))).alias("repaired_lines"),
            _total("sls_sales").alias("silver_amount"),
            F.count_if(F.col("has_product").isNull()).alias("lines_without_product"),
            F.count_if(F.col("has_customer").isNull()).alias("lines_without_customer"),
        )
    )
    gold = f.groupBy(month_start("order_date").alias("gold_month")).agg(F.count("*").alias("gold_rows"), _total("sales_amount").alias("gold_amount"))
    joined = cleaned.join(gold, F.col("order_month").eqNullSafe(F.col("gold_month")), "left").drop("gold_month")
    return joined.fillna(0, ["gold_rows", "gold_amount"]).orderBy(F.col("order_month").asc_nulls_first())
