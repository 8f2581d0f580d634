"""Keep stored gold tables up to date: with daily delta files, or from one full delivery of CSV files.

Both write silver and gold tables as new versions and make them visible in one commit, after the
written customers were checked for repeated or missing ids.  A run that stops or fails before its commit
leaves the last complete tables as they were, and is simply repeated.

``refresh_with_deltas`` applies each delta file once.  Files of customers, products or ERP data
renumber the dimensions, so all sales are linked anew, and older sales find members that arrive late.
A day that brings sales files only adds their own rows to the stored fact.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercantile.operators.dedup import latest_per_key
from mercantile.operators.quality import check_key
from mercantile.plans import silver as S
from mercantile.plans.gold import GoldTables, dim_customers, dim_products, fact_sales
from mercantile.plans.incremental import clean_sales_lines, customer_upsert_merge, product_history_merge
from mercantile.plans.warehouse import stage_silver
from mercantile.sources.extracts import CATEGORIES, LAYOUT_BY_TABLE, LAYOUTS, parse_extract
from mercantile.sources.schemas import BRONZE, GOLD, SILVER, schema
from mercantile.sources.store import LayerStore, Written
from mercantile.sources.tables import BronzeTables

SALES = "crm_sales_details"
#: The fact is written anew once it consists of so many parts.
MOST_PARTS = 30
_APPLIED = schema("file_name STRING, extracted_at TIMESTAMP_NTZ, base STRING")


class RepeatedCustomers(RuntimeError):
    """Written customers hold repeated or NULL ids; nothing was published."""


def check_customers(customers: DataFrame) -> None:
    """Stop a refresh whose written customers would multiply sales."""
    repeated = check_key(customers, "cst_id").count()
    if repeated:
        raise RepeatedCustomers(f"silver customers hold {repeated} repeated or NULL ids")


def _stored(store: LayerStore, written: Written) -> DataFrame:
    return store.read_version(written.layer, written.table_name, written.version)


def stage_gold(store: LayerStore, silver: dict[str, DataFrame]) -> list[Written]:
    """Write both dimensions, then the fact that links to them, from one set of stored silver tables."""
    with ThreadPoolExecutor(max_workers=2) as pool:
        customers = pool.submit(lambda: store.stage(dim_customers(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"]), "gold", "dim_customers", GOLD["dim_customers"]))
        products = pool.submit(lambda: store.stage(dim_products(silver["crm_prd_info"], silver["erp_px_cat_g1v2"]), "gold", "dim_products", GOLD["dim_products"]))
        dims = [customers.result(), products.result()]
    fact = fact_sales(silver[SALES], _stored(store, dims[1]), _stored(store, dims[0]))
    return [*dims, store.stage(fact, "gold", "fact_sales", GOLD["fact_sales"])]


def current_gold(store: LayerStore) -> GoldTables:
    """The gold tables of the newest complete refresh, all from the same run."""
    parts = store.current_run("gold")
    if set(parts) != set(GOLD):
        raise KeyError(f"no complete gold tables under {store.root}")
    return GoldTables(**{name: store.read_parts("gold", name, parts[name], GOLD[name]) for name in GOLD})


def sales_with_members(gold: GoldTables) -> DataFrame:
    """Every fact row with the number and category of its product and the id and country of its customer."""
    products = gold.dim_products.select("product_key", "product_number", "category")
    # Hashed, so that the fact rows stream past the customers instead of being sorted.
    customers = gold.dim_customers.select("customer_key", "customer_id", "country").hint("shuffle_hash")
    joined = gold.fact_sales.join(products, "product_key", "left").join(customers, "customer_key", "left")
    return joined.select("order_number", "order_date", "product_number", "category", "customer_id", "country", "sales_amount", "quantity")


# ---------------------------------------------------------------- delta files


def _merged(bronze: BronzeTables, lines: DataFrame, as_of: dt.date, load_ts: dt.datetime) -> dict[str, DataFrame]:
    """Silver tables other than sales over the raw tables and all delta lines, not yet computed."""

    def with_lines(table: str) -> DataFrame:
        return getattr(bronze, table).unionByName(parse_extract(lines, LAYOUT_BY_TABLE[table], keep=()))

    return {
        "crm_cust_info": customer_upsert_merge(bronze.crm_cust_info, lines),
        "crm_prd_info": product_history_merge(bronze.crm_prd_info, lines, load_ts),
        "erp_cust_az12": S.silver_demographics(with_lines("erp_cust_az12"), as_of),
        "erp_loc_a101": S.silver_locations(with_lines("erp_loc_a101")),
        "erp_px_cat_g1v2": S.silver_categories(bronze.erp_px_cat_g1v2),
    }


def refresh_with_deltas(
    store: LayerStore,
    bronze: BronzeTables,
    lines: DataFrame,
    as_of: dt.date = S.DEFAULT_AS_OF,
    load_ts: dt.datetime = S.DEFAULT_LOAD_TS,
) -> GoldTables:
    """Carry delta files that were not applied yet through silver to gold; returns the current gold tables.

    ``lines`` holds the text of all delta files delivered so far.  A store without tables is first filled from
    ``bronze``.  Files count as applied to the stored sales table they were added to, so that after a full refresh,
    which writes that table anew, they are applied again.  Without new files nothing is written.
    """
    parts = store.current_parts("silver", SALES).get(("silver", SALES))
    staged: list[Written] = []
    if parts is None:
        staged.append(store.stage(S.silver_sales(bronze.crm_sales_details), "silver", SALES, SILVER[SALES]))
        parts = [staged[0].version]
    base = parts[0]

    applied = store.read("audit", "applied_delta_files", _APPLIED) if store.exists("audit", "applied_delta_files") else None
    todo = lines
    if applied is not None:
        todo = lines.join(applied.where(F.col("base") == base).select("file_name"), "file_name", "left_anti")
    is_new = [F.coalesce(F.bool_or(F.col("file_name").startswith(layout.source)), F.lit(False)).alias(layout.table) for layout in LAYOUTS]
    new = todo.agg(*is_new).first().asDict()
    gold_parts = store.current_run("gold")
    complete = not staged and set(gold_parts) == set(GOLD)
    if complete and not any(new.values()):
        return current_gold(store)

    members = [name for name in SILVER if name != SALES]
    merged = _merged(bronze, lines, as_of, load_ts)
    renewed = [name for name in members if new.get(name) or not store.exists("silver", name)]
    with ThreadPoolExecutor(max_workers=len(members)) as pool:
        jobs = [pool.submit(store.stage, merged[name].to(SILVER[name]), "silver", name, SILVER[name]) for name in renewed]
        if new[SALES]:
            added = store.stage(clean_sales_lines(todo), "silver", SALES, mode="append")
            staged.append(added)
        written = {name: job.result() for name, job in zip(renewed, jobs, strict=True)}
    if "crm_cust_info" in written:
        check_customers(_stored(store, written["crm_cust_info"]))
    staged += written.values()

    if complete and not renewed and len(gold_parts["fact_sales"]) < MOST_PARTS:
        gold = current_gold(store)
        rows = store.read_version("silver", SALES, added.version)
        fact = store.stage(fact_sales(rows, gold.dim_products, gold.dim_customers), "gold", "fact_sales", GOLD["fact_sales"], mode="append")
        # The commit names every part of the run's gold tables, old and new.
        staged += [Written("gold", name, v, None, "overwrite" if i == 0 else "append") for name in GOLD for i, v in enumerate(gold_parts[name])]
        staged.append(fact)
    else:
        silver = {name: _stored(store, written[name]) if name in written else store.read("silver", name, SILVER[name]) for name in members}
        versions = [*parts, *([added.version] if new[SALES] else [])]
        silver[SALES] = store.read_parts("silver", SALES, versions, SILVER[SALES])
        staged += stage_gold(store, silver)
    files = todo.groupBy("file_name").agg(F.min("extracted_at").alias("extracted_at")).withColumn("base", F.lit(base))
    staged.append(store.stage(files, "audit", "applied_delta_files", _APPLIED, mode="append"))
    store.commit(staged)
    return current_gold(store)


# ---------------------------------------------------------------- full delivery


def stage_delivery(store: LayerStore, lines: DataFrame) -> tuple[list[Written], BronzeTables]:
    """Write the six typed bronze tables of a full delivery, with the file and line of every row.

    ``lines`` has file_name, line_no and line.  Lines with a wrong number of fields are left out.
    """
    dated = lines.withColumn("extracted_at", F.lit(None).cast("timestamp_ntz"))
    layouts = [*LAYOUTS, CATEGORIES]
    with ThreadPoolExecutor(max_workers=len(layouts)) as pool:
        written = list(pool.map(lambda layout: store.stage(parse_extract(dated, layout), "bronze", layout.table), layouts))
    tables = {w.table_name: _stored(store, w) for w in written}
    # Of equally new rows of a customer, the one that was delivered last counts.
    tables["crm_cust_info"] = latest_per_key(tables["crm_cust_info"], "cst_id", ["cst_create_date", "file_name", "line_no"])
    return written, BronzeTables(**{name: tables[name].select(*BRONZE[name].fieldNames()) for name in BRONZE})


def build_from_delivery(
    store: LayerStore, lines: DataFrame, as_of: dt.date = S.DEFAULT_AS_OF, load_ts: dt.datetime = S.DEFAULT_LOAD_TS
) -> GoldTables:
    """Build bronze, silver and gold tables from the text of six CSV files alone; returns the gold tables."""
    bronze_written, bronze = stage_delivery(store, lines)
    silver_written, silver = stage_silver(store, bronze, as_of, load_ts)
    check_customers(silver["crm_cust_info"])
    store.commit([*bronze_written, *silver_written, *stage_gold(store, silver)])
    return current_gold(store)
