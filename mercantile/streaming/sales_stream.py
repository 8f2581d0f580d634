"""Structured Streaming over the sales delta lines.

The raw lines of the delta files are read as a file stream.  Every
micro-batch is parsed and cleaned with the same rules as the batch jobs and
committed to a layered store under the run id ``<query>-<batch id>``: if the
stream stops after writing a batch but before checkpointing it, the restarted
stream replays that batch under the same id and the store keeps only the
replay, so no line is lost or written twice.

Daily revenue is a stateful aggregation kept in Spark's checkpointed state
store.  No watermark is set, so a line arriving weeks late still lands in its
own order date; the distinct-order count deduplicates (order date, order
number) in state before counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercantile.plans.silver import silver_sales
from mercantile.sources.extracts import LAYOUT_BY_TABLE, data_lines, typed_rows
from mercantile.sources.schemas import EXTRACT_LINES, schema
from mercantile.sources.store import LayerStore

SALES = LAYOUT_BY_TABLE["crm_sales_details"]
_REJECTED = schema("file_name STRING, line_no BIGINT, line STRING")
_DAILY = schema("order_date DATE, total_sales BIGINT, total_quantity BIGINT, line_count BIGINT")
_ORDERS = schema("order_date DATE, order_count BIGINT")


def line_stream(spark: SparkSession, path: str, files_per_trigger: int = 1000) -> DataFrame:
    """The raw delta lines at ``path`` (a Parquet folder or glob) as a stream."""
    return (
        spark.readStream.schema(EXTRACT_LINES)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(path)
    )


def cleaned_sales(lines: DataFrame) -> DataFrame:
    """Accepted sales lines, cleaned like the silver sales table, with file_name and line_no."""
    return silver_sales(typed_rows(data_lines(lines, SALES), SALES), keep=("file_name", "line_no"))


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_sales(lines: DataFrame, store: LayerStore, checkpoint: str, name: str = "sales_ingest") -> None:
    """Append cleaned sales lines to ``silver.crm_sales_details`` and malformed ones to
    ``bronze.rejected_sales_lines``, batch by batch, until the available input is processed."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        split = data_lines(batch, SALES).persist()
        try:
            accepted = silver_sales(typed_rows(split, SALES), keep=("file_name", "line_no"))
            rejected = split.where(~F.col("accepted")).select("file_name", "line_no", "line")
            staged = [
                store.stage(accepted, "silver", "crm_sales_details", mode="append"),
                store.stage(rejected, "bronze", "rejected_sales_lines", _REJECTED, mode="append"),
            ]
            store.commit(staged, run_id=f"{name}-{batch_id}")
        finally:
            split.unpersist()

    query = (
        lines.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


def ingested_sales(store: LayerStore) -> DataFrame:
    """The cleaned sales rows the stream has committed."""
    return store.read("silver", "crm_sales_details")


def maintain_daily_revenue(lines: DataFrame, store: LayerStore, checkpoint: str, name: str = "daily_revenue") -> None:
    """Keep per-order-date totals and distinct-order counts up to date, batch by batch."""
    sales = cleaned_sales(lines).where(F.col("sls_order_dt").isNotNull())
    totals = sales.groupBy(F.col("sls_order_dt").alias("order_date")).agg(
        F.sum("sls_sales").cast("long").alias("total_sales"),
        F.sum("sls_quantity").cast("long").alias("total_quantity"),
        F.count(F.lit(1)).alias("line_count"),
    )
    orders = (
        sales.where(F.col("sls_ord_num").isNotNull())
        .dropDuplicates(["sls_order_dt", "sls_ord_num"])
        .groupBy(F.col("sls_order_dt").alias("order_date"))
        .agg(F.count(F.lit(1)).alias("order_count"))
    )

    def publisher(table: str, columns):
        def write_batch(batch: DataFrame, batch_id: int) -> None:
            store.commit([store.stage(batch, "gold", table, columns)], run_id=f"{name}-{table}-{batch_id}")

        return write_batch

    for table, frame, columns in (("daily_sales_totals", totals, _DAILY), ("daily_order_counts", orders, _ORDERS)):
        query = (
            frame.writeStream.outputMode("complete")
            .foreachBatch(publisher(table, columns))
            .option("checkpointLocation", f"{checkpoint}/{table}")
            .trigger(availableNow=True)
            .start()
        )
        _run(query)


def daily_revenue(store: LayerStore) -> DataFrame:
    """The current daily totals joined with their distinct-order counts."""
    totals = store.read("gold", "daily_sales_totals")
    orders = store.read("gold", "daily_order_counts")
    return totals.join(orders, "order_date", "left").select(
        "order_date",
        "total_sales",
        "total_quantity",
        "line_count",
        F.coalesce(F.col("order_count"), F.lit(0)).cast("long").alias("order_count"),
    )
