"""Cast and clean staged rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from keelstar.functions.text import proper_case
from keelstar.operators.frames import derive
from keelstar.tables import TARGETS


def cast_to_schema(staged: DataFrame, target: str) -> DataFrame:
    """Select a staging table's declared columns in schema order and cast them to their declared types."""
    return staged.selectExpr(
        *(
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in TARGETS[target].items()
        )
    )


def clean_customers(customers: DataFrame) -> DataFrame:
    """Trim name prefixes, capitalise names, normalise e-mail addresses and convert empty codes to null."""
    return derive(
        customers,
        name_prefix="nullif(trim(name_prefix), '')",
        first_name=proper_case("first_name"),
        last_name=proper_case("last_name"),
        gender="nullif(gender, '')",
        email_address="lower(trim(email_address))",
    )


def clean_products(products: DataFrame) -> DataFrame:
    """Replace a null colour, and a null or placeholder '0' size or style, with 'N/A'."""
    return derive(
        products,
        product_color="coalesce(product_color, 'N/A')",
        **{
            column: f"IF({column} != '0', {column}, 'N/A')"
            for column in ("product_size", "product_style")
        },
    )
