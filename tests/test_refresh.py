"""Gold tables that follow delta files, and the SQL views over them, on a small made-up shop."""

from __future__ import annotations

import datetime as dt

import pytest

from mercantile.plans import refresh
from mercantile.plans.warehouse import refresh_warehouse
from mercantile.sources.schemas import BRONZE, EXTRACT_LINES, FULL_EXTRACT_LINES
from mercantile.sources.store import LayerStore
from mercantile.sources.tables import BronzeTables
from mercantile.sources.views import publish_views

DAY = dt.datetime(2020, 1, 2)


@pytest.fixture(scope="module")
def bronze(spark):
    rows = {
        "crm_cust_info": [(1, "CX1", "Ann", "Ash", "S", "F", dt.date(2018, 1, 1))],
        "crm_prd_info": [(1, "CY-WH-P1", "wheel", 5, "R", dt.datetime(2018, 1, 1), None)],
        "crm_sales_details": [("S1", "P1", 1, 20190101, 20190102, 20190103, 10, 1, 10), ("S2", "P2", 2, 20190105, 20190106, 20190107, 7, 1, 7)],
        "erp_cust_az12": [("NASCX1", dt.date(1990, 1, 1), "F")],
        "erp_loc_a101": [("CX-1", "DE")],
        "erp_px_cat_g1v2": [("CY_WH", "Cycling", "Wheels", "Yes")],
    }
    return BronzeTables(**{name: spark.createDataFrame(rows[name], schema) for name, schema in BRONZE.items()})


def _file(name, *lines):
    return [(name, i, line, DAY) for i, line in enumerate(["header", *lines], 1)]


MORE_SALES = _file("source_crm/sales_details_20200102_001.csv", "S3,P1,1,20200102,20200103,20200104,20,2,10", "S3,P1,1,20200102,20200103,20200104,20,2,10")
NEW_CUSTOMER = _file("source_crm/cust_info_20200103_001.csv", "2,CX2,Bo,Birch,M,M,2020-01-03\r")
NEW_PRODUCT = _file("source_crm/prd_info_20200103_001.csv", "2,CY-WH-P2,rim,3,R,2020-01-03,")


def _sales(gold):
    return sorted(((r.order_number, r.product_number, r.category, r.customer_id, r.country, r.sales_amount) for r in refresh.sales_with_members(gold).collect()), key=str)


S1 = ("S1", "P1", "Cycling", 1, "Germany", 10)
S2_OPEN = ("S2", None, None, None, None, 7)
S2 = ("S2", "P2", "Cycling", 2, None, 7)
S3 = ("S3", "P1", "Cycling", 1, "Germany", 20)


def test_delta_files_reach_gold_once_and_views_follow(spark, scratch, bronze, monkeypatch):
    def lines(*files):
        return spark.createDataFrame([line for f in files for line in f], EXTRACT_LINES)

    def seen():
        return [spark.sql(f"SELECT count(*) FROM {view}").first()[0] for view in ("dim_customers", "dim_products", "fact_sales")]

    store = LayerStore(spark, f"{scratch}/store")
    refresh_warehouse(store, bronze)
    publish_views(store)
    assert seen() == [1, 1, 2]

    # Without delta files nothing is written, and gold is that of the full refresh.
    before = store.current_run("gold")
    assert _sales(refresh.refresh_with_deltas(store, bronze, lines())) == [S1, S2_OPEN]
    assert store.current_run("gold") == before

    # A sales file only adds its own rows, repeats included.
    assert _sales(refresh.refresh_with_deltas(store, bronze, lines(MORE_SALES))) == [S1, S2_OPEN, S3, S3]
    after = store.current_run("gold")
    assert after["dim_customers"] == before["dim_customers"]
    assert after["fact_sales"][:-1] == before["fact_sales"]
    assert seen() == [1, 1, 4]

    # A run that stops before its commit changes neither the tables nor the views.
    with monkeypatch.context() as broken:
        broken.setattr(refresh, "check_customers", lambda _: (_ for _ in ()).throw(refresh.RepeatedCustomers))
        with pytest.raises(refresh.RepeatedCustomers):
            refresh.refresh_with_deltas(store, bronze, lines(MORE_SALES, NEW_CUSTOMER, NEW_PRODUCT))
    assert store.current_run("gold") == after
    assert seen() == [1, 1, 4]

    # Members that arrive late are found by older sales; applied files are not applied again.
    assert _sales(refresh.refresh_with_deltas(store, bronze, lines(MORE_SALES, NEW_CUSTOMER, NEW_PRODUCT))) == [S1, S2, S3, S3]
    assert seen() == [2, 2, 4]
    done = store.current_run("gold")
    refresh.refresh_with_deltas(store, bronze, lines(MORE_SALES, NEW_CUSTOMER, NEW_PRODUCT))
    assert store.current_run("gold") == done

    # A full refresh starts over from the raw tables; the files are then applied to them once more.
    refresh_warehouse(store, bronze)
    assert seen() == [1, 1, 2]
    assert _sales(refresh.refresh_with_deltas(store, bronze, lines(MORE_SALES, NEW_CUSTOMER, NEW_PRODUCT))) == [S1, S2, S3, S3]


def test_a_delivery_of_six_files_makes_a_warehouse(spark, scratch):
    files = {
        "source_crm/cust_info_000.csv": ["1,CX1,Ann,Ash,S,F,2018-01-01", "1,CX9,Old,Ash,S,F,2017-01-01"],
        "source_crm/cust_info_001.csv": ["1,CX2,Ann,Birch,M,F,2018-01-01", "1abc,CX3,No,Id,S,F,2018-01-01", "2,CX4,Two,Names,Here,S,F,2018-01-01"],
        "source_crm/prd_info_000.csv": ["1,CY-WH-P1,wheel,5,R,2018-01-01,"],
        "source_crm/sales_details_000.csv": ["S1,P1,1,20190101,20190102,20190103,10,1,10\r"],
        "source_erp/CUST_AZ12_000.csv": ["NASCX2,1990-01-01,F"],
        "source_erp/LOC_A101_000.csv": ["CX-2,DE"],
        "source_erp/PX_CAT_G1V2_000.csv": ["CY_WH,Cycling,Wheels,Yes"],
    }
    rows = [(name, i, line) for name, body in files.items() for i, line in enumerate(["header", *body, ""], 1)]
    lines = spark.createDataFrame(rows, FULL_EXTRACT_LINES)
    store = LayerStore(spark, f"{scratch}/store")
    first = refresh.build_from_delivery(store, lines)
    # Of two rows of one day the one delivered last counts, which lives in Germany.
    assert _sales(first) == [S1]
    assert [tuple(r) for r in first.dim_customers.select("customer_number", "last_name").collect()] == [("CX2", "Birch")]
    again = refresh.build_from_delivery(store, lines)
    for name, table in again.as_dict().items():
        assert table.exceptAll(getattr(first, name)).isEmpty() and table.count() == getattr(first, name).count()
