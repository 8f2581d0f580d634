"""Independent SQL statements of what the jobs compute, for cross-checking.

Each ``<name>.sql`` beside this module states one table or report in plain
SQL (DuckDB dialect) over the raw tables, registered as views under their
table names.  Reports are written against the cleaned and star-schema views
(``silver_*``, ``dim_*``, ``fact_sales``); ``reference_sql`` prepends those
views as common table expressions so every statement runs on raw tables
alone.  Surrogate keys of rows that tie on their numbering order may differ
from the Spark jobs, which number ties in an arbitrary but fixed order.
"""

from __future__ import annotations

from importlib import resources

from mercantile.sources.schemas import BRONZE

# Views every report may use, in dependency order: (view name, statement file).
BASE_VIEWS = (
    ("silver_customers", "silver_customers"),
    ("silver_products", "silver_products"),
    ("silver_sales", "silver_sales"),
    ("silver_demographics", "silver_demographics"),
    ("silver_locations", "silver_locations"),
    ("silver_categories", "silver_categories"),
    ("dim_customers", "gold_dim_customers"),
    ("dim_products", "gold_dim_products"),
    ("fact_sales", "gold_fact_sales"),
    ("parsed_sales", "parse_sales_extract"),
    ("parsed_customers", "parse_customer_extract"),
    ("parsed_products", "parse_product_extract"),
    ("extract_files", "extract_files"),
    ("delta_sales", "incremental_sales_load"),
)


# Views over delta or delivery lines, by the raw table whose columns they have.
PARSED = {
    "crm_sales_details": "parse_sales_extract",
    "crm_cust_info": "parse_customer_extract",
    "crm_prd_info": "parse_product_extract",
    "erp_cust_az12": "parse_erp_demographics_extract",
    "erp_loc_a101": "parse_erp_locations_extract",
    "erp_px_cat_g1v2": "parse_categories_extract",
}


def _columns(table: str) -> str:
    return ", ".join(BRONZE[table].fieldNames())


def _with_deltas() -> list[tuple[str, str]]:
    """Raw tables to which the delta lines were added, and customers merged by their own rule."""
    lines = [(f"lines_{t}", statement(f)) for t, f in PARSED.items()]
    both = [
        (t, f"SELECT {_columns(t)} FROM main.{t} UNION ALL SELECT {_columns(t)} FROM lines_{t}")
        for t in PARSED
        if t not in ("crm_cust_info", "erp_px_cat_g1v2")
    ]
    merged = [("parsed_customers", statement("parse_customer_extract")), ("extract_files", statement("extract_files"))]
    return [*lines, *both, *merged, ("silver_customers", statement("customer_upsert_merge"))]


def _delivered() -> list[tuple[str, str]]:
    """Raw tables read from the lines of a full delivery; of a customer's equally new rows the last delivered counts."""
    lines = [("extract_lines", "SELECT file_name, line_no, line, CAST(NULL AS TIMESTAMP) AS extracted_at FROM full_extract_lines")]
    lines += [(f"lines_{t}", statement(f)) for t, f in PARSED.items()]
    last = " QUALIFY row_number() OVER (PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS LAST, file_name DESC, line_no DESC) = 1"
    return [*lines, *((t, f"SELECT {_columns(t)} FROM lines_{t}{last if t == 'crm_cust_info' else ''}") for t in PARSED)]


# Queries that state one report over other raw tables: (statement, views that replace raw or cleaned tables).
OVER_OTHER_TABLES = {
    "warehouse_incremental_refresh": ("sales_with_members", _with_deltas),
    "warehouse_from_csv_files": ("sales_with_members", _delivered),
}


def statement(name: str) -> str:
    """The text of ``<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of all statements shipped beside this module."""
    files = (p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
    return sorted([*files, *OVER_OTHER_TABLES])


def reference_sql(name: str) -> str:
    """A self-contained statement for ``name`` over the raw tables."""
    name, others = OVER_OTHER_TABLES.get(name, (name, list))
    replaced = others()
    known = {view for view, _ in replaced}
    listed = [*replaced, *((view, statement(file)) for view, file in BASE_VIEWS if view not in known)]
    views = ",\n".join(f"{view} AS (\n{text}\n)" for view, text in listed)
    body = "\n".join(line for line in statement(name).splitlines() if not line.lstrip().startswith("--")).strip()
    if body[:4].upper() == "WITH":
        # The statement has its own common table expressions: continue the list.
        return f"WITH {views},\n{body[4:].lstrip()}"
    return f"WITH {views}\n{body}"
