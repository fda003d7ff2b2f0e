"""CSV export layouts: the fields in each table's files and the formats of their values."""

from __future__ import annotations

import re
from dataclasses import dataclass

from keelstar.tables import TARGETS

ENCODING = "ISO-8859-1"
DATE_FORMAT = "dd/MM/yyyy"

# Field values parsed as null, whether quoted or not.
NULL_VALUES = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Day/month combinations that are valid in every year (excludes 29 February).
_DAY_MONTH_PATTERN = r"(?:(?:0?[1-9]|1\d|2[0-8])/(?:0?[1-9]|1[0-2])|(?:29|30)/(?:0?[13-9]|1[0-2])|31/(?:0?[13578]|1[02]))"
# Maximum number of integer digits that cannot overflow each numeric type, even after rounding.
_SAFE_DIGITS = {
    "smallint": 4,
    "int": 9,
    "bigint": 18,
    "decimal(10,4)": 5,
    "decimal(10,2)": 7,
}


@dataclass(frozen=True)
class Field:
    """An export field, mapping a header name to a staging column."""

    header: str
    column: str
    max_length: int | None = None
    nullable: bool = False


# The fields of each table's files, in their default order.
LAYOUTS: dict[str, tuple[Field, ...]] = {
    "fact_sales": (
        Field("OrderDate", "order_date"),
        Field("StockDate", "stock_date"),
        Field("OrderNumber", "order_number", max_length=20),
        Field("ProductKey", "product_key"),
        Field("CustomerKey", "customer_key"),
        Field("TerritoryKey", "territory_key"),
        Field("OrderLineItem", "order_line_item"),
        Field("OrderQuantity", "order_quantity"),
    ),
    "fact_returns": (
        Field("ReturnDate", "return_date"),
        Field("TerritoryKey", "territory_key"),
        Field("ProductKey", "product_key"),
        Field("ReturnQuantity", "return_quantity"),
    ),
    "dim_customer": (
        Field("CustomerKey", "customer_key"),
        Field("Prefix", "name_prefix", max_length=5, nullable=True),
        Field("FirstName", "first_name", max_length=50),
        Field("LastName", "last_name", max_length=50),
        Field("BirthDate", "birth_date"),
        Field("MaritalStatus", "marital_status", max_length=1),
        Field("Gender", "gender", max_length=1, nullable=True),
        Field("EmailAddress", "email_address", max_length=100),
        Field("AnnualIncome", "annual_income"),
        Field("TotalChildren", "total_children"),
        Field("EducationLevel", "education_level", max_length=30),
        Field("Occupation", "occupation", max_length=30),
        Field("HomeOwner", "home_owner", max_length=1),
    ),
    "dim_product": (
        Field("ProductKey", "product_key"),
        Field("ProductSubcategoryKey", "product_subcategory_key"),
        Field("ProductSKU", "product_sku", max_length=20),
        Field("ProductName", "product_name", max_length=100),
        Field("ModelName", "model_name", max_length=100),
        Field("ProductDescription", "product_description", max_length=500),
        Field("ProductColor", "product_color", max_length=20, nullable=True),
        Field("ProductSize", "product_size", max_length=5),
        Field("ProductStyle", "product_style", max_length=5),
        Field("ProductCost", "product_cost"),
        Field("ProductPrice", "product_price"),
    ),
    "dim_territory": (
        Field("SalesTerritoryKey", "territory_key"),
        Field("Region", "region_name", max_length=50),
        Field("Country", "country", max_length=50),
        Field("Continent", "continent", max_length=20),
    ),
}


def header_line(target: str) -> str:
    """Return a table's CSV header, with the fields in layout order."""
    return ",".join(field.header for field in LAYOUTS[target])


def cast_field_sql(target: str, field: Field, text_expr: str) -> str:
    """Return SQL that casts a field's text to its column type, yielding null if the cast fails."""
    data_type = TARGETS[target][field.column]
    if data_type == "string":
        return text_expr
    if data_type == "date":
        day = f"substring_index({text_expr}, '/', 1)"
        month = f"substring_index(substring_index({text_expr}, '/', 2), '/', -1)"
        text_expr = f"concat_ws('-', right({text_expr}, 4), {month}, {day})"
    return f"try_cast({text_expr} AS {data_type})"


def field_error_sql(target: str, field: Field, text_expr: str) -> str:
    """Return SQL for a field's validation error: 'null', 'type', 'length', or null if the value is valid."""
    data_type = TARGETS[target][field.column]
    null_error = "NULL" if field.nullable else "'null'"
    if data_type == "string":
        return f"CASE WHEN {text_expr} IS NULL THEN {null_error} WHEN length({text_expr}) > {field.max_length} THEN 'length' END"
    # Casts alone are too lenient: they trim whitespace and accept signs, exponents and partial dates.
    invalid_type_expr = rf"NOT {text_expr} RLIKE r'^{_numeric_pattern(data_type)}\z' OR {cast_field_sql(target, field, text_expr)} IS NULL"
    return f"CASE WHEN {text_expr} IS NULL THEN {null_error} WHEN {invalid_type_expr} THEN 'type' END"


def fast_path_line_pattern(target: str) -> str:
    """Return a regex that matches nearly all valid lines with fields in layout order, and no invalid ones.

    A single match is much cheaper than field-level validation, which is then needed only for unmatched lines.
    """
    return (
        "^"
        + ",".join(_fast_path_field_pattern(target, field) for field in LAYOUTS[target])
        + r"\z"
    )


def _fast_path_field_pattern(target: str, field: Field) -> str:
    data_type = TARGETS[target][field.column]
    if data_type == "date":
        return rf"{_DAY_MONTH_PATTERN}/[1-9]\d{{3}}"
    if data_type == "string":
        not_null = (
            ""
            if field.nullable
            else rf'(?!"?(?:{"|".join(map(re.escape, NULL_VALUES))})"?(?:,|\z))'
        )
        return rf'{not_null}(?:"[^"]{{0,{field.max_length}}}+"|[^",]{{0,{field.max_length}}}+)'
    fraction = r"(?:\.\d{1,9}+)?" if data_type.startswith("decimal") else ""
    return rf"-?\d{{1,{_SAFE_DIGITS[data_type]}}}+{fraction}"


def _numeric_pattern(data_type: str) -> str:
    if data_type == "date":
        return r"\d{1,2}/\d{1,2}/[1-9]\d{3}"
    return r"-?\d+(?:\.\d+)?" if data_type.startswith("decimal") else r"-?\d+"
