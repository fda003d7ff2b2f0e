"""Attributes that reports can group and filter by, organized by dimension."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from keelstar.functions.text import quoted
from keelstar.models.calendar import date_attributes
from keelstar.models.dimensions import CUSTOMER, PRODUCT
from keelstar.models.facts import SALES, Fact
from keelstar.operators.frames import derive

UNKNOWN = "Unknown"
NOT_GIVEN = "Not given"

DATE_ATTRIBUTES = tuple(date_attributes("day"))
WEEKDAY_ATTRIBUTES = (
    "day_of_week",
    "day_name",
    "day_short",
    "is_weekend",
    "is_weekday",
)
DAY_ATTRIBUTES = ("calendar_date", "date_key", "week_number")
MONTH_ATTRIBUTES = tuple(
    name for name in DATE_ATTRIBUTES if name not in WEEKDAY_ATTRIBUTES + DAY_ATTRIBUTES
)
OPTIONAL_ATTRIBUTES = ("name_prefix", "gender")
CATEGORY_ATTRIBUTES = ("subcategory_name", "product_category_key", "category_name")
PRODUCT_ATTRIBUTES = (*PRODUCT.untracked, *CATEGORY_ATTRIBUTES)
PRICE_ATTRIBUTES = (*PRODUCT.tracked, "price_ticks", "margin_ticks")
# These always use current prices, regardless of the price mode.
CURRENT_PRICE_ATTRIBUTES = {
    "price_ticks_today": "price_ticks",
    "margin_ticks_today": "margin_ticks",
}
CUSTOMER_ATTRIBUTES = (*CUSTOMER.attributes, "full_name", "income_level")
COORDINATE_ATTRIBUTES = ("latitude", "longitude")
TERRITORY_ATTRIBUTES = ("region_name", "country", "continent", *COORDINATE_ATTRIBUTES)
# Returns have no foreign key to an order or a customer.
SALES_ONLY_ATTRIBUTES = ("order_number", "customer_key", *CUSTOMER_ATTRIBUTES)
ATTRIBUTES = (
    *DATE_ATTRIBUTES,
    "product_key",
    *PRODUCT_ATTRIBUTES,
    *PRODUCT.tracked,
    "territory_key",
    *TERRITORY_ATTRIBUTES,
    "role_name",
    *SALES_ONLY_ATTRIBUTES,
)


def validate_attributes(names: Collection[str]) -> None:
    """Raise a ``ValueError`` listing the valid choices if any name is not a star schema attribute."""
    unknown = sorted(set(names) - set(ATTRIBUTES))
    if unknown:
        raise ValueError(
            f"Unknown attributes {unknown}; choose from {', '.join(ATTRIBUTES)}"
        )


def is_fact_attribute(attribute: str, fact: Fact) -> bool:
    """Return whether the attribute is available for the fact table."""
    return fact is SALES or attribute not in SALES_ONLY_ATTRIBUTES


def label_unknown(df: DataFrame, attributes: Collection[str]) -> DataFrame:
    """Fill null string attributes, such as those from unmatched dimension lookups, with 'Unknown'."""
    string_columns = [
        name
        for name, data_type in df.dtypes
        if name in attributes and data_type == "string"
    ]
    return derive(
        df, **{name: f"coalesce({name}, {quoted(UNKNOWN)})" for name in string_columns}
    )


def label_not_given(dimension: DataFrame) -> DataFrame:
    """Fill null optional attributes with 'Not given' to distinguish missing values from unknown customers."""
    optional_columns = [
        name for name in OPTIONAL_ATTRIBUTES if name in dimension.columns
    ]
    return derive(
        dimension,
        **{name: f"coalesce({name}, {quoted(NOT_GIVEN)})" for name in optional_columns},
    )
