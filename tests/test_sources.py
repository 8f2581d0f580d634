"""CSV ingestion round trips and the table-shaping steps of a layered load."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercantile.functions.cleaning import int_to_date
from mercantile.sources import layers as L
from mercantile.sources.csv import blank_to_null, csv_ingest, ingest_mapped, lenient_cast, write_csv
from mercantile.sources.schemas import BRONZE, schema
from mercantile.sources.store import LayerStore
from mercantile.sources.tables import load_bronze

from helpers import canonical


def _blank_as_null(rows):
    return [tuple(None if v == "" else v for v in row) for row in rows]


def test_csv_round_trip_of_every_raw_table(spark, scratch, data_dir):
    bronze = load_bronze(spark, f"{data_dir}/sf0.001")
    for name, table in bronze.as_dict().items():
        path = os.path.join(scratch, name)
        write_csv(table, path)
        back = csv_ingest(spark, path, BRONZE[name], multi_line=True)
        assert back.schema == BRONZE[name]
        assert canonical(_blank_as_null(back.collect())) == canonical(_blank_as_null(table.collect())), name


def test_lenient_cast_keeps_bad_rows(spark):
    # Made-up raw fields: blanks, malformed numbers and impossible dates.
    rows = [("1", "2020-02-29", "x"), ("", "2020-02-30", ""), ("12abc", "0000-00-00", " y"), ("1.5", None, None), ("-7", "2020-1-5", "z")]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    target = schema("n INT, d DATE, s STRING")
    got = [tuple(r) for r in lenient_cast(df, target).collect()]
    assert got == [(1, dt.date(2020, 2, 29), "x"), (None, None, ""), (None, None, " y"), (None, None, None), (-7, None, "z")]
    zeros = [r.n for r in lenient_cast(df, target, blank_as_zero=True).collect()]
    assert zeros == [1, 0, None, None, -7]


def test_ingest_mapped_binds_by_position(spark, scratch):
    path = os.path.join(scratch, "cust")
    os.makedirs(path)
    with open(os.path.join(path, "part.csv"), "w") as fh:
        # Made-up customer extract with an upper-case header and a blank id.
        fh.write("ID,KEY\n7,CX7\n ,CX8\n")
    df = csv_ingest(spark, path, schema("a STRING, b STRING"))
    mapped = ingest_mapped(df, ["cst_id", "cst_key"], {"cst_id": blank_to_null("cst_id")})
    assert [tuple(r) for r in mapped.collect()] == [("7", "CX7"), (None, "CX8")]


def test_layer_steps(spark, scratch):
    store = LayerStore(spark, scratch)
    target = schema("id BIGINT, name STRING, note STRING")
    stored = L.write_layer(store, spark.createDataFrame([(1, "a", "n")], "id long, name string, note string"), "silver", "t", target)
    assert stored.count() == 1
    L.insert_by_name(store, spark.createDataFrame([(2, "b")], "id long, name string"), "silver", "t", target, mode="append")
    L.insert_by_position(store, spark.createDataFrame([(3, "c", "x")], "k long, alias1 string, z string"), "silver", "t", target)
    assert sorted(tuple(r) for r in store.read("silver", "t").collect()) == [(1, "a", "n"), (2, "b", None), (3, "c", "x")]
    base = spark.createDataFrame([(1, "K", 20240229)], "prd_id long, prd_key string, d int")
    added = L.add_column_after(base, "cat_id", "string", "prd_id")
    assert added.columns == ["prd_id", "cat_id", "prd_key", "d"]
    retyped = L.retype_columns(added, {"d": int_to_date})
    assert retyped.schema["d"].dataType == T.DateType() and retyped.first().d == dt.date(2024, 2, 29)
    stamped = L.audit_stamp(retyped, dt.datetime(2025, 1, 1))
    assert stamped.first().dwh_create_date == dt.datetime(2025, 1, 1)
    rewritten = L.rewrite_column(stamped, "prd_key", F.lower("prd_key"))
    L.publish_view(rewritten, "layer_step_view")
    assert spark.sql("SELECT prd_key FROM layer_step_view").first().prd_key == "k"


def test_lenient_timestamps(spark):
    from mercantile.sources.extracts import lenient_timestamp

    # Made-up timestamp texts, valid and invalid.
    texts = ["2020-01-02 03:04:05", "2020-01-02", "2020-02-30 00:00:00", "2020-01-02 24:00:00", "2020-01-02 10:00:60",
             "0000-01-01", "2020-1-2", "2020-01-02T03:04:05", None, ""]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(lenient_timestamp(F.col("t"))).collect()]
    assert got == [dt.datetime(2020, 1, 2, 3, 4, 5), dt.datetime(2020, 1, 2), None, None, None, None, None, None, None, None]
