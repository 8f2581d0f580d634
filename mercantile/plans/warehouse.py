"""The whole warehouse: raw bronze tables -> stored silver -> stored gold.

``refresh_warehouse`` writes the six silver tables, builds the star schema
from the *stored* silver versions (one snapshot), writes the three gold
tables, and only then commits all nine together.  A failure at any point
leaves the previous warehouse as the current one; a rerun commits new,
identical versions.

``warehouse_snapshot`` serves reports: it refreshes the warehouse for a
source folder once per session and hands out the stored gold tables, so
every report reads materialized, column-pruned Parquet instead of rebuilding
the dimensions.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import threading
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercantile.plans.gold import GoldTables, dim_customers, dim_products, fact_sales
from mercantile.plans.silver import DEFAULT_AS_OF, DEFAULT_LOAD_TS, build_silver
from mercantile.sources.schemas import BRONZE, GOLD, SILVER
from mercantile.sources.store import LayerStore, Written, new_version
from mercantile.sources.tables import BronzeTables, list_files, load_bronze, table_path
from mercantile.session import warehouse_dir


def default_store(spark: SparkSession, name: str = "warehouse") -> LayerStore:
    return LayerStore(spark, f"{warehouse_dir(spark)}/{name}")


def stage_silver(
    store: LayerStore,
    bronze: BronzeTables,
    as_of: dt.date = DEFAULT_AS_OF,
    load_ts: dt.datetime = DEFAULT_LOAD_TS,
) -> tuple[list[Written], dict[str, DataFrame]]:
    """Write the six silver tables as staged versions; returns them and the stored tables.

    All six are stored before this returns, so checks that compare sales with
    customers and products read stored data.
    """
    tables = build_silver(bronze, as_of, load_ts)
    # The six builds are independent: submit them as concurrent Spark jobs so that
    # small tables do not wait behind the large ones.
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        futures = {name: pool.submit(store.stage, df, "silver", name, SILVER[name]) for name, df in tables.items()}
        written = [futures[name].result() for name in SILVER]
    stored = {w.table_name: store.read_version("silver", w.table_name, w.version) for w in written}
    return written, stored


def refresh_silver(
    store: LayerStore,
    bronze: BronzeTables,
    as_of: dt.date = DEFAULT_AS_OF,
    load_ts: dt.datetime = DEFAULT_LOAD_TS,
) -> list[Written]:
    """Rebuild and commit all six silver tables in one run."""
    written, _ = stage_silver(store, bronze, as_of, load_ts)
    store.commit(written)
    return written


def refresh_warehouse(
    store: LayerStore,
    bronze: BronzeTables,
    as_of: dt.date = DEFAULT_AS_OF,
    load_ts: dt.datetime = DEFAULT_LOAD_TS,
    tag: str | None = None,
) -> tuple[str, list[Written]]:
    """Rebuild silver and gold and commit all nine tables together; returns (run id, tables).

    ``tag`` (e.g. a source fingerprint) is appended to the run id, so the run can
    be found again by ``find_run``.

    Work is submitted as concurrent Spark jobs ordered only by data dependencies:
    each dimension is numbered as soon as its silver inputs are stored (while
    the large sales table is still being written), and the fact joins the
    stored sales to the stored dimensions, so all keys come from one snapshot.
    """
    tables = build_silver(bronze, as_of, load_ts)
    with ThreadPoolExecutor(max_workers=len(tables) + 3) as pool:
        silver = {name: pool.submit(store.stage, df, "silver", name, SILVER[name]) for name, df in tables.items()}

        def stored(name: str) -> DataFrame:
            w = silver[name].result()
            return store.read_version("silver", name, w.version)

        def customers() -> Written:
            dim = dim_customers(stored("crm_cust_info"), stored("erp_cust_az12"), stored("erp_loc_a101"))
            return store.stage(dim, "gold", "dim_customers", GOLD["dim_customers"])

        def products() -> Written:
            dim = dim_products(stored("crm_prd_info"), stored("erp_px_cat_g1v2"))
            return store.stage(dim, "gold", "dim_products", GOLD["dim_products"])

        dims = {"dim_customers": pool.submit(customers), "dim_products": pool.submit(products)}

        def fact() -> Written:
            c, p = dims["dim_customers"].result(), dims["dim_products"].result()
            joined = fact_sales(
                stored("crm_sales_details"),
                store.read_version("gold", p.table_name, p.version),
                store.read_version("gold", c.table_name, c.version),
            )
            return store.stage(joined, "gold", "fact_sales", GOLD["fact_sales"])

        fact_future = pool.submit(fact)
        written = [silver[name].result() for name in SILVER]
        written += [dims["dim_customers"].result(), dims["dim_products"].result(), fact_future.result()]
    run_id = store.commit(written, run_id=f"{new_version()}~{tag}" if tag else None)
    return run_id, written


def source_fingerprint(spark: SparkSession, source_dir: str, as_of: dt.date, load_ts: dt.datetime) -> str:
    """A digest of the raw tables' files and the build parameters.

    Files count with path, length and modification time, so a file rewritten
    in place makes a different fingerprint.  Folders are listed, nothing is read.
    """
    digest = hashlib.sha256()
    for name in BRONZE:
        for line in list_files(spark, table_path(source_dir, name)):
            digest.update(line.encode())
    digest.update(as_of.isoformat().encode())
    digest.update(load_ts.isoformat().encode())
    return digest.hexdigest()[:24]


def find_run(store: LayerStore, tag: str) -> list[Written] | None:
    """The tables of the newest complete warehouse run committed with ``tag``, if any."""
    records = (
        store.log()
        .where(F.col("run_id").endswith(f"~{tag}"))
        .select("committed_at", "run_id", "layer", "table_name", "version", "row_count")
        .collect()
    )
    runs: dict[str, list] = {}
    for r in records:
        runs.setdefault(r.run_id, []).append(r)
    complete = [rows for rows in runs.values() if len(rows) == len(SILVER) + len(GOLD)]
    if not complete:
        return None
    newest = max(complete, key=lambda rows: (rows[0].committed_at, rows[0].run_id))
    return [Written(r.layer, r.table_name, r.version, r.row_count) for r in newest]


def stored_gold(store: LayerStore, written: list[Written]) -> GoldTables:
    versions = {w.table_name: w.version for w in written if w.layer == "gold"}
    return GoldTables(**{name: store.read_parts("gold", name, [versions[name]], GOLD[name]) for name in GOLD})


def stored_silver(store: LayerStore, written: list[Written]) -> dict[str, DataFrame]:
    versions = {w.table_name: w.version for w in written if w.layer == "silver"}
    return {name: store.read_parts("silver", name, [versions[name]], SILVER[name]) for name in SILVER}


_SNAPSHOTS: dict[tuple, tuple[LayerStore, list[Written]]] = {}
_SNAPSHOT_LOCK = threading.Lock()


def _snapshot(spark: SparkSession, source_dir: str, as_of: dt.date, load_ts: dt.datetime):
    tag = source_fingerprint(spark, source_dir, as_of, load_ts)
    key = (spark.sparkContext.applicationId, tag)
    with _SNAPSHOT_LOCK:
        if key not in _SNAPSHOTS:
            store = default_store(spark)
            written = find_run(store, tag)
            if written is None:
                _, written = refresh_warehouse(store, load_bronze(spark, source_dir), as_of, load_ts, tag=tag)
            _SNAPSHOTS[key] = (store, written)
        return _SNAPSHOTS[key]


def warehouse_snapshot(
    spark: SparkSession,
    source_dir: str,
    as_of: dt.date = DEFAULT_AS_OF,
    load_ts: dt.datetime = DEFAULT_LOAD_TS,
) -> GoldTables:
    """Stored gold tables for ``source_dir``.

    A committed warehouse built from the same source files and parameters is
    reused (also across sessions when the warehouse folder is shared);
    otherwise the warehouse is refreshed once and remembered for the session.
    """
    store, written = _snapshot(spark, source_dir, as_of, load_ts)
    return stored_gold(store, written)


def silver_snapshot(
    spark: SparkSession,
    source_dir: str,
    as_of: dt.date = DEFAULT_AS_OF,
    load_ts: dt.datetime = DEFAULT_LOAD_TS,
) -> dict[str, DataFrame]:
    """Stored silver tables of the same snapshot as ``warehouse_snapshot``."""
    store, written = _snapshot(spark, source_dir, as_of, load_ts)
    return stored_silver(store, written)


def forget_snapshots() -> None:
    """Drop the per-session memo, e.g. after the source folder changed."""
    with _SNAPSHOT_LOCK:
        _SNAPSHOTS.clear()
