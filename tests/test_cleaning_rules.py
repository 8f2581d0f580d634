"""Edge cases of the column cleaning rules, on small rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from mercantile.functions import cleaning as C
from mercantile.functions.dates import calendar_months, completed_months, completed_years

# All values in this module are made up for the test, including deliberately malformed codes.
# (raw sales, quantity, price) -> (default sales, price), (as-written sales, price)
REPAIR_CASES = [
    ((10, 1, 10), (10, 10), (10, 10)),
    ((20, 2, 10), (20, 10), (10, 10)),
    ((None, 2, 10), (20, 10), (20, 10)),
    ((0, 2, 10), (20, 10), (20, 0)),
    ((-20, 2, 10), (20, 10), (20, -10)),
    ((25, 2, 10), (20, 10), (20, 13)),
    ((20, 2, None), (20, 10), (None, 10)),
    ((20, 2, -10), (20, 10), (-10, 10)),
    ((20, 2, 0), (20, 10), (0, 10)),
    ((20, 0, 10), (0, 10), (0, 10)),
    ((None, 2, None), (None, None), (None, None)),
    ((20, -2, 10), (-20, 10), (-20, 10)),
    ((25, -2, None), (25, 13), (None, -13)),
    ((-2147483648, -2147483648, -2147483648), (-4611686018427387904, None), (-4611686018427387904, 1)),
]


def _one(spark, rows, schema, *exprs):
    return [tuple(r) for r in spark.createDataFrame(rows, schema).select(*exprs).collect()]


def test_measure_repair_default_and_as_written(spark):
    rows = [case[0] for case in REPAIR_CASES]
    out = _one(
        spark, rows, "s int, q int, p int",
        C.repair_sales("s", "q", "p"), C.repair_price("s", "q", "p"),
        C.repair_sales_as_written("s", "q", "p"), C.repair_price_as_written("s", "q", "p"),
    )
    for (raw, default, written), got in zip(REPAIR_CASES, out):
        assert got[:2] == default, raw
        assert got[2:] == written, raw


def test_int_to_date(spark):
    values = [20240229, 20230229, 0, -1, 5489, 20230230, None, 10000101, 99991231, 20241301, 2147483647]
    out = _one(spark, [(v,) for v in values], "d int", C.int_to_date("d"))
    assert [r[0] for r in out] == [
        dt.date(2024, 2, 29), None, None, None, None, None, None, dt.date(1000, 1, 1), dt.date(9999, 12, 31), None, None,
    ]


def test_decoders(spark):
    values = [" s", "S", "m ", "Single", "", None, "\tS"]
    out = _one(spark, [(v,) for v in values], "c string", C.decode_marital("c"))
    assert [r[0] for r in out] == ["Single", "Single", "Married", "N/A", "N/A", "N/A", "N/A"]
    lines = ["r", " M ", "t", "S", "X", None]
    out = _one(spark, [(v,) for v in lines], "c string", C.decode_product_line("c"))
    assert [r[0] for r in out] == ["Road", "Mountain", "Touring", "Other Sales", "N/A", "N/A"]


def test_product_key_split(spark):
    out = _one(spark, [("AB-CD-X-1",), ("ABC",), (None,)], "k string", C.category_id("k"), C.product_number("k"))
    assert out == [("AB_CD", "X-1"), ("ABC", ""), (None, None)]


def test_prefix_gender_country_flag(spark):
    out = _one(spark, [("NASCU1",), ("nasCU1",), ("CU1",), ("XNAS1",), ("NAS CU1",)], "c string", C.strip_prefix("c", "NAS"))
    assert [r[0] for r in out] == ["CU1", "CU1", "CU1", "XNAS1", " CU1"]
    genders = ["Female\r", " f ", "", None, "MALE", "m", "U"]
    out = _one(spark, [(v,) for v in genders], "g string", C.normalize_gender("g"))
    assert [r[0] for r in out] == ["Female", "Female", "N/A", "N/A", "Male", "Male", "N/A"]
    countries = ["de", "USA\r", " ", None, "france", "France\r", "UK", " Germany ", "United States", "usa"]
    out = _one(spark, [(v,) for v in countries], "c string", C.normalize_country("c"), C.canonicalize_country("c"))
    assert [r[0] for r in out] == [
        "Germany", "United States", "N/A", "N/A", "france", "France", "UK", "Germany", "United States", "United States",
    ]
    assert [r[1] for r in out][:2] == ["de", "USA\r"]
    flags = ["No\r", "Unknown", "", None, "Not required", "yes"]
    out = _one(spark, [(v,) for v in flags], "m string", C.normalize_flag("m"))
    assert [r[0] for r in out] == ["No", "No", "Yes", "Yes", "No", "Yes"]


def test_prefer_source(spark):
    rows = [("Male", "Female"), ("N/A", "Female"), ("N/A", None)]
    out = _one(spark, rows, "a string, b string", C.prefer_source("a", "b"), C.prefer_source("a", "b", "NA"))
    assert out == [("Male", "Male"), ("Female", "Female"), ("N/A", "NA")]


def test_month_and_year_counts(spark):
    rows = [(dt.date(2023, 1, 31), dt.date(2023, 2, 28)), (dt.date(2020, 2, 29), dt.date(2025, 1, 1)), (None, dt.date(2020, 1, 1))]
    out = _one(
        spark, rows, "a date, b date",
        completed_months("a", "b"), calendar_months("a", "b"), completed_years("a", "b"),
    )
    assert out == [(0, 1, 0), (58, 59, 4), (None, None, None)]


def test_trim_keeps_tabs_and_carriage_returns(spark):
    out = _one(spark, [("  a \t",), (" b\r ",)], "s string", C.trim_spaces("s"))
    assert [r[0] for r in out] == ["a \t", "b\r"]


def test_rules_are_codegen_friendly(spark):
    df = spark.createDataFrame([(1, 2, 3)], "s int, q int, p int").select(
        C.repair_sales("s", "q", "p"), C.repair_price("s", "q", "p"), C.int_to_date(F.col("s") * 20240101)
    )
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_load_time_ignores_the_session_time_zone(spark):
    from mercantile.plans.silver import silver_products

    raw = spark.createDataFrame(
        [(1, "AB-CD-X-1", "n", 5, "R", dt.datetime(2020, 1, 1, 10, 30), None)],
        "prd_id long, prd_key string, prd_nm string, prd_cost int, prd_line string, "
        "prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz",
    )
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("America/Los_Angeles", "Asia/Kolkata", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = silver_products(raw, dt.datetime(2025, 1, 1, 0, 0)).first()
            assert row.dwh_create_date == dt.datetime(2025, 1, 1, 0, 0), zone
            assert row.prd_start_dt == dt.date(2020, 1, 1), zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
