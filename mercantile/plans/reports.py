"""Exploratory reports over the star schema.

``f``, ``p`` and ``c`` are the sales fact, the product dimension and the
customer dimension.  Reports that attach dimension attributes to the fact
first aggregate the fact by its surrogate key, so the join meets one row per
key instead of one per sales line; totals are unchanged because each key
joins at most one dimension row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercantile.functions.dates import completed_months, completed_years
from mercantile.operators.analytics import bottom_k, top_k, top_k_with_ties
from mercantile.operators.dedup import union_distinct
from mercantile.plans.silver import DEFAULT_AS_OF

KNOWN_COUNTRY_EXCLUDES = "N/A"


def customer_countries(c: DataFrame) -> DataFrame:
    """Distinct known countries (N/A and NULL left out)."""
    return c.where(F.col("country") != F.lit(KNOWN_COUNTRY_EXCLUDES)).select("country").distinct()


def product_hierarchy(p: DataFrame) -> DataFrame:
    """Distinct (category, subcategory, product name), sorted, NULL first."""
    cols = ["category", "subcategory", "product_name"]
    return p.select(*cols).distinct().orderBy(*[F.col(x).asc_nulls_first() for x in cols])


def order_date_range(f: DataFrame) -> DataFrame:
    """First and last order date and the completed months between them."""
    span = f.agg(F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"))
    return span.withColumn(
        "duration_in_months", completed_months("first_order_date", "last_order_date").cast("int")
    )


def customer_age_range(c: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Oldest and youngest birth dates and their ages in completed years on ``as_of``."""
    span = c.agg(F.min("birthdate").alias("oldest_customer"), F.max("birthdate").alias("youngest_customer"))
    ref = F.lit(as_of)
    return span.select(
        "oldest_customer",
        completed_years("oldest_customer", ref).cast("int").alias("oldest_customer_age"),
        "youngest_customer",
        completed_years("youngest_customer", ref).cast("int").alias("youngest_customer_age"),
    )


def total_sales(f: DataFrame) -> DataFrame:
    """Revenue over every fact line (NULL amounts skipped)."""
    return f.agg(F.sum("sales_amount").cast("long").alias("total_sales"))


def total_items_sold(f: DataFrame) -> DataFrame:
    """Units over every fact line, negative quantities included."""
    return f.agg(F.sum("quantity").cast("long").alias("total_quantity"))


def avg_selling_price(f: DataFrame) -> DataFrame:
    """Mean unit price per line, not weighted by quantity."""
    return f.agg(F.avg(F.col("price").cast("double")).alias("avg_price"))


def order_counts(f: DataFrame) -> DataFrame:
    """Order lines (non-NULL order numbers, repeats included) and distinct orders."""
    return f.agg(
        F.count("order_number").alias("total_orders"),
        F.count_distinct("order_number").alias("total_distinct_orders"),
    )


def total_products(p: DataFrame) -> DataFrame:
    """Current products that have a name (names not deduplicated)."""
    return p.agg(F.count("product_name").alias("total_products"))


def total_customers(c: DataFrame) -> DataFrame:
    """Customer dimension rows."""
    return c.agg(F.count("customer_key").alias("total_customers"))


def customers_with_order_placed(f: DataFrame) -> DataFrame:
    """Distinct customers on at least one sales line (orphan lines not counted)."""
    return f.agg(F.count_distinct("customer_key").alias("customers_with_orders"))


def customers_with_order_placed_as_written(c: DataFrame) -> DataFrame:
    """The older count, which reads the dimension and so counts every customer."""
    return c.agg(F.count_distinct("customer_key").alias("customers_with_orders"))


def kpi_report(f: DataFrame, p: DataFrame, c: DataFrame, as_written: bool = False) -> DataFrame:
    """Seven headline measures as (measure_name, measure_value) rows.

    One aggregate per table (three scans instead of seven), each unpivoted
    into rows and stacked.
    """
    fact = f.agg(
        F.sum("sales_amount").cast("double").alias("Total Sales"),
        F.sum("quantity").cast("double").alias("Total Items Sold"),
        F.avg(F.col("price").cast("double")).alias("Average Selling Price"),
        F.count_distinct("order_number").cast("double").alias("Total No.of Orders"),
        *(
            []
            if as_written
            else [F.count_distinct("customer_key").cast("double").alias("Total No.of Customers who placed an order")]
        ),
    )
    products = p.agg(F.count("product_name").cast("double").alias("Total No.of Products"))
    cust_measures = [F.count("customer_key").cast("double").alias("Total No.of Customers")]
    if as_written:
        cust_measures.append(
            F.count_distinct("customer_key").cast("double").alias("Total No.of Customers who placed an order")
        )
    customers = c.agg(*cust_measures)

    def rows(df: DataFrame) -> DataFrame:
        pairs = [F.struct(F.lit(name).alias("measure_name"), F.col(f"`{name}`").alias("measure_value")) for name in df.columns]
        return df.select(F.explode(F.array(*pairs)).alias("m")).select("m.measure_name", "m.measure_value")

    order = [
        "Total Sales",
        "Total Items Sold",
        "Average Selling Price",
        "Total No.of Orders",
        "Total No.of Products",
        "Total No.of Customers",
        "Total No.of Customers who placed an order",
    ]
    stacked = union_distinct(rows(fact), rows(products), rows(customers))
    position = F.array_position(F.array(*[F.lit(x) for x in order]), F.col("measure_name"))
    return stacked.orderBy(position).select("measure_name", "measure_value")


def _count_by(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name)).orderBy(F.col(name).desc(), F.col(key).asc_nulls_first())


def customers_by_country(c: DataFrame) -> DataFrame:
    """Customers per country value (N/A and NULL included), largest first."""
    return _count_by(c, "country", "total_customers")


def customers_by_gender(c: DataFrame) -> DataFrame:
    """Customers per gender value, largest first."""
    return _count_by(c, "gender", "total_customers")


def products_by_category(p: DataFrame) -> DataFrame:
    """Current products per category (NULL for uncategorized), largest first."""
    return _count_by(p, "category", "total_products")


def avg_cost_by_category(p: DataFrame) -> DataFrame:
    """Mean product cost per category (filled zeros and negatives count), highest first."""
    return (
        p.groupBy("category")
        .agg(F.avg(F.col("cost").cast("double")).alias("average_cost"))
        .orderBy(F.col("average_cost").desc_nulls_last(), F.col("category").asc_nulls_first())
    )


def sales_by_product_key(f: DataFrame) -> DataFrame:
    """Fact revenue pre-aggregated per product key (NULL key = orphan lines)."""
    return f.groupBy("product_key").agg(F.sum("sales_amount").alias("_revenue"))


def revenue_by_category(p: DataFrame, f: DataFrame) -> DataFrame:
    """Revenue per category starting from the products: unsold categories show, orphan sales do not."""
    sold = sales_by_product_key(f).where(F.col("product_key").isNotNull())
    return (
        p.select("product_key", "category")
        .join(sold, "product_key", "left")
        .groupBy("category")
        .agg(F.sum("_revenue").cast("long").alias("total_revenue"))
        .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("category").asc_nulls_first())
    )


def revenue_by_product_name(f: DataFrame, p: DataFrame) -> DataFrame:
    """Revenue per product name over every sales line; orphans and unnamed products form the NULL name."""
    return (
        sales_by_product_key(f)
        .join(p.select("product_key", "product_name"), "product_key", "left")
        .groupBy("product_name")
        .agg(F.sum("_revenue").cast("long").alias("total_revenue"))
    )


def top_products(f: DataFrame, p: DataFrame, k: int = 5) -> DataFrame:
    """The k product names with the highest revenue; the NULL name (orphans) competes."""
    return top_k(revenue_by_product_name(f, p), "total_revenue", k, ["product_name"])


def top_products_ranked(f: DataFrame, p: DataFrame, k: int = 5) -> DataFrame:
    """Product names ranked by revenue, every name ranked k or better, ties kept."""
    ranked = top_k_with_ties(revenue_by_product_name(f, p), "total_revenue", k, "rank_products")
    return ranked.orderBy("rank_products", F.col("product_name").asc_nulls_first())


def bottom_products(f: DataFrame, p: DataFrame, k: int = 5) -> DataFrame:
    """The k product names with the lowest revenue among those that sold."""
    return bottom_k(revenue_by_product_name(f, p), "total_revenue", k, ["product_name"])


def _per_customer(f: DataFrame, c: DataFrame, measure) -> DataFrame:
    per_key = f.groupBy("customer_key").agg(measure.alias("_m"))
    names = c.select(
        F.col("customer_key").alias("_ck"), F.col("customer_key").alias("c_key"), "first_name", "last_name"
    )
    return (
        per_key.join(names, per_key["customer_key"] == names["_ck"], "left")
        .select(F.col("c_key").alias("customer_key"), "first_name", "last_name", "_m")
    )


def top_customers(f: DataFrame, c: DataFrame, k: int = 10) -> DataFrame:
    """Customers with the highest revenue; orphan sales compete as the all-NULL group."""
    per = _per_customer(f, c, F.sum("sales_amount")).withColumnRenamed("_m", "total_revenue")
    per = per.withColumn("total_revenue", F.col("total_revenue").cast("long"))
    return top_k(per, "total_revenue", k, ["customer_key"])


def fewest_order_customers(f: DataFrame, c: DataFrame, k: int = 3) -> DataFrame:
    """Customers with the fewest distinct orders among those who ordered."""
    per = _per_customer(f, c, F.count_distinct("order_number")).withColumnRenamed("_m", "total_orders")
    return bottom_k(per, "total_orders", k, ["customer_key"])
