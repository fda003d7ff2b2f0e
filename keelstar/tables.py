"""Names and schemas of the warehouse tables.

Column order matters: ties between rows are broken by sorting on the columns in order and taking the first row.
"""

from __future__ import annotations

from collections.abc import Mapping

Columns = Mapping[str, str]

LOAD_METADATA = {"loaded_at": "timestamp_ntz", "batch_id": "string"}
LINEAGE = {"file_id": "bigint", "line_no": "bigint"}

SALES = {
    "order_number": "string",
    "order_line_item": "smallint",
    "order_date": "date",
    "product_key": "bigint",
    "customer_key": "bigint",
    "order_quantity": "smallint",
    "territory_key": "bigint",
    "stock_date": "date",
    **LOAD_METADATA,
}
RETURNS = {
    "return_date": "date",
    "territory_key": "bigint",
    "product_key": "bigint",
    "return_quantity": "smallint",
    **LOAD_METADATA,
}
CUSTOMERS = {
    "customer_key": "bigint",
    "name_prefix": "string",
    "first_name": "string",
    "last_name": "string",
    "birth_date": "date",
    "marital_status": "string",
    "gender": "string",
    "email_address": "string",
    "annual_income": "int",
    "total_children": "smallint",
    "education_level": "string",
    "occupation": "string",
    "home_owner": "string",
    **LOAD_METADATA,
}
PRODUCTS = {
    "product_key": "bigint",
    "product_subcategory_key": "bigint",
    "product_sku": "string",
    "product_name": "string",
    "model_name": "string",
    "product_description": "string",
    "product_color": "string",
    "product_size": "string",
    "product_style": "string",
    "product_cost": "decimal(10,4)",
    "product_price": "decimal(10,2)",
    **LOAD_METADATA,
}
TERRITORIES = {
    "territory_key": "bigint",
    "region_name": "string",
    "country": "string",
    "continent": "string",
    **LOAD_METADATA,
}
COORDINATES = {
    "territory_key": "bigint",
    "latitude": "decimal(8,4)",
    "longitude": "decimal(8,4)",
}
CATEGORIES = {"product_category_key": "bigint", "category_name": "string"}
SUBCATEGORIES = {
    "product_subcategory_key": "bigint",
    "subcategory_name": "string",
    "product_category_key": "bigint",
}
GRANTS = {"role_name": "string", "continent": "string", "country": "string"}
LOAD_ATTEMPTS = {
    "log_id": "bigint",
    "batch_id": "string",
    "load_type": "string",
    "target_table": "string",
    "source_file": "string",
    "row_count": "bigint",
    "started_at": "timestamp_ntz",
    "finished_at": "timestamp_ntz",
    "load_status": "string",
    "log_message": "string",
}
FILE_FINDINGS = {
    "file_id": "bigint",
    "verdict": "string",
    "data_lines": "bigint",
    "bad_lines": "bigint",
    "stripped_fields": "array<string>",
}
BAD_LINES = {
    **LINEAGE,
    "target_table": "string",
    "reason": "string",
    "field_name": "string",
    "line_text": "string",
}

# The tables that an export file can be loaded into.
TARGETS = {
    "fact_sales": SALES,
    "fact_returns": RETURNS,
    "dim_customer": CUSTOMERS,
    "dim_product": PRODUCTS,
    "dim_territory": TERRITORIES,
}
FACT_TARGETS = ("fact_sales", "fact_returns")
VERSIONED_TARGETS = ("dim_customer", "dim_product")
DIMENSION_TARGETS = (*VERSIONED_TARGETS, "dim_territory")


def staging(target: str) -> str:
    """Return the table name for raw rows with load metadata: all loads of a fact, or a dimension's latest extract."""
    return f"staging/{target}"


def extracts(target: str) -> str:
    """Return the table name for all extracts ever staged for a versioned dimension."""
    return f"extracts/{target}"


def history(target: str) -> str:
    """Return the table name for a dimension's version history, with full validity timestamps."""
    return f"history/{target}"


def latest(target: str) -> str:
    """Return the table name for the latest extracted record per key of a versioned dimension."""
    return f"latest/{target}"


def mart(name: str) -> str:
    """Return the full name of a star schema table."""
    return f"mart/{name}"


CATEGORY_TABLE = mart("dim_product_category")
SUBCATEGORY_TABLE = mart("dim_product_subcategory")
COORDINATE_TABLE = "lookups/territory_coordinates"
GRANT_TABLE = "lookups/access_roles"
LOAD_LOG = "audit/load_log"
QUARANTINE = "audit/quarantine"
TEST_RESULTS = "audit/test_results"

# These tables exist from the start and are empty until the first write.
DECLARED: dict[str, Columns] = {
    **{staging(target): {**LINEAGE, **columns} for target, columns in TARGETS.items()},
    **{
        extracts(target): {**LINEAGE, **TARGETS[target]} for target in VERSIONED_TARGETS
    },
    CATEGORY_TABLE: CATEGORIES,
    SUBCATEGORY_TABLE: SUBCATEGORIES,
    COORDINATE_TABLE: COORDINATES,
    GRANT_TABLE: GRANTS,
    LOAD_LOG: {**LOAD_ATTEMPTS, **FILE_FINDINGS},
    QUARANTINE: BAD_LINES,
}


def ddl(columns: Columns) -> str:
    """Format columns as a DDL schema string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
