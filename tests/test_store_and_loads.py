"""Layered store round trips, commit visibility, replays, and rerun-safe delta loads."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from mercantile.plans import incremental as INC
from mercantile.plans.warehouse import refresh_warehouse
from mercantile.sources.extracts import LAYOUT_BY_TABLE, parse_extract
from mercantile.sources.store import LayerStore
from mercantile.sources.tables import load_bronze, read_extract_lines
from mercantile.streaming import sales_stream as ST

from helpers import canonical


def test_round_trip_and_visibility(spark, scratch):
    store = LayerStore(spark, scratch)
    first = spark.createDataFrame([(1, "a"), (2, None)], "id long, v string")
    assert canonical(store.write(first, "silver", "t").collect()) == canonical(first.collect())
    staged = store.stage(spark.createDataFrame([(3, "c")], "id long, v string"), "silver", "t")
    # Staged but not committed: readers still see the first version.
    assert canonical(store.read("silver", "t").collect()) == canonical(first.collect())
    store.commit([staged])
    assert [tuple(r) for r in store.read("silver", "t").collect()] == [(3, "c")]


def test_append_parts_and_replayed_commit(spark, scratch):
    store = LayerStore(spark, scratch)
    base = spark.createDataFrame([(1,)], "id long")
    store.commit([store.stage(base, "bronze", "t")])
    part = spark.createDataFrame([(2,), (3,)], "id long")
    store.commit([store.stage(part, "bronze", "t", mode="append")], run_id="batch-0")
    # The same batch committed again (a replay) replaces, never duplicates.
    store.commit([store.stage(part, "bronze", "t", mode="append")], run_id="batch-0")
    assert sorted(r.id for r in store.read("bronze", "t").collect()) == [1, 2, 3]


def test_warehouse_rerun_is_identical(spark, scratch, data_dir):
    store = LayerStore(spark, scratch)
    bronze = load_bronze(spark, f"{data_dir}/sf0.001")
    _, first = refresh_warehouse(store, bronze)
    _, second = refresh_warehouse(store, bronze)
    for a, b in zip(first, second):
        assert (a.layer, a.table_name, a.row_count) == (b.layer, b.table_name, b.row_count)
        left = store.read_version(a.layer, a.table_name, a.version).drop("customer_key", "product_key")
        right = store.read_version(b.layer, b.table_name, b.version).drop("customer_key", "product_key")
        assert left.exceptAll(right).count() == 0 and right.exceptAll(left).count() == 0


def test_incremental_sales_load_applies_each_file_once(spark, scratch, data_dir):
    source = f"{data_dir}/sf0.001"
    store = LayerStore(spark, scratch)
    bronze = load_bronze(spark, source)
    lines = read_extract_lines(spark, source)
    files = sorted(r.file_name for r in lines.where(F.col("file_name").startswith("source_crm/sales")).select("file_name").distinct().collect())
    half = lines.where(F.col("file_name").isin(files[: len(files) // 2]))
    INC.incremental_sales_load(store, bronze.crm_sales_details, half)
    first = INC.incremental_sales_load(store, bronze.crm_sales_details, lines).count()
    again = INC.incremental_sales_load(store, bronze.crm_sales_details, lines).count()
    expected = parse_extract(lines, LAYOUT_BY_TABLE["crm_sales_details"]).count()
    assert first == again == expected
    total = store.read("silver", "crm_sales_details").count()
    assert total == bronze.crm_sales_details.count() + expected


def test_bronze_load_report_and_rejects(spark, scratch, data_dir):
    source = f"{data_dir}/sf0.01"
    store = LayerStore(spark, scratch)
    lines = read_extract_lines(spark, source)
    report = INC.bronze_load_extracts(store, lines)
    INC.bronze_load_extracts(store, lines)
    totals = report.agg(F.sum("data_lines"), F.sum("loaded_rows"), F.sum("rejected_lines")).first()
    assert totals[0] == totals[1] + totals[2]
    loaded = sum(store.read("bronze", layout).count() for layout in LAYOUT_BY_TABLE)
    assert loaded == totals[1]
    assert store.read("bronze", "rejected_lines").count() == totals[2]


def test_stream_restart_loses_and_duplicates_nothing(spark, scratch, data_dir):
    source = f"{data_dir}/sf0.001"
    lines = read_extract_lines(spark, source).where(F.col("file_name").startswith("source_crm/sales"))
    files = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    landing = os.path.join(scratch, "landing")
    store = LayerStore(spark, os.path.join(scratch, "store"))
    checkpoint = os.path.join(scratch, "checkpoint")
    # Files land in two waves; the stream is stopped between them and restarted.
    for wave, chosen in enumerate((files[: len(files) // 2], files[len(files) // 2 :])):
        lines.where(F.col("file_name").isin(chosen)).repartition(2).write.parquet(os.path.join(landing, f"wave={wave}"))
        ST.ingest_sales(ST.line_stream(spark, landing + "/*"), store, checkpoint)
    got = ST.ingested_sales(store).select("file_name", "line_no", "sls_sales").collect()
    expected = ST.cleaned_sales(lines).select("file_name", "line_no", "sls_sales").collect()
    assert canonical(got) == canonical(expected)


def test_snapshot_reuses_a_committed_warehouse_of_the_same_sources(spark, scratch, data_dir):
    from mercantile.plans.silver import DEFAULT_AS_OF, DEFAULT_LOAD_TS
    from mercantile.plans.warehouse import find_run, source_fingerprint

    store = LayerStore(spark, scratch)
    bronze = load_bronze(spark, f"{data_dir}/sf0.001")
    tag = source_fingerprint(spark, f"{data_dir}/sf0.001", DEFAULT_AS_OF, DEFAULT_LOAD_TS)
    assert find_run(store, tag) is None
    _, written = refresh_warehouse(store, bronze, tag=tag)
    found = find_run(store, tag)
    assert sorted((w.layer, w.table_name, w.version) for w in found) == sorted(
        (w.layer, w.table_name, w.version) for w in written
    )
    assert source_fingerprint(spark, f"{data_dir}/sf0.01", DEFAULT_AS_OF, DEFAULT_LOAD_TS) != tag
    assert source_fingerprint(spark, f"{data_dir}/sf0.001", DEFAULT_AS_OF.replace(day=2), DEFAULT_LOAD_TS) != tag


def test_customer_merge_prefers_delta_then_later_extraction(spark):
    import datetime as dt

    from mercantile.sources.schemas import BRONZE, EXTRACT_LINES

    # Made-up customer rows and delta lines for the test.
    base = spark.createDataFrame(
        [(1, "CX1", "Old", "A", "S", "M", dt.date(2020, 1, 1)), (2, "CX2", "Keep", "B", "M", "F", dt.date(2020, 5, 1))],
        BRONZE["crm_cust_info"],
    )
    header = "cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date"
    lines = spark.createDataFrame(
        [
            ("source_crm/cust_info_20200102_000.csv", 1, header, dt.datetime(2020, 1, 2, 3, 0)),
            ("source_crm/cust_info_20200102_000.csv", 2, "1,CX1, First ,A,s,f,2020-01-01\r", dt.datetime(2020, 1, 2, 3, 0)),
            ("source_crm/cust_info_20200103_000.csv", 1, header, dt.datetime(2020, 1, 3, 3, 0)),
            ("source_crm/cust_info_20200103_000.csv", 2, "1,CX1,Second,A,m,m,2020-01-01", dt.datetime(2020, 1, 3, 3, 0)),
            ("source_crm/cust_info_20200103_000.csv", 3, "2,CX2,Older,B,M,F,2019-01-01", dt.datetime(2020, 1, 3, 3, 0)),
            ("source_crm/cust_info_20200103_000.csv", 4, "3,CX3,Comma, inside,B,M,F,2020-01-01", dt.datetime(2020, 1, 3, 3, 0)),
        ],
        EXTRACT_LINES,
    )
    merged = {r.cst_id: r for r in INC.customer_upsert_merge(base, lines).collect()}
    assert set(merged) == {1, 2}
    assert (merged[1].cst_firstname, merged[1].cst_marital_status, merged[1].cst_gndr) == ("Second", "Married", "Male")
    assert merged[2].cst_firstname == "Keep"
    again = {r.cst_id: tuple(r) for r in INC.customer_upsert_merge(base, lines).collect()}
    assert again == {k: tuple(v) for k, v in merged.items()}
