"""Detail reports: fact rows enriched with dimension attributes or filtered by row-level security."""

from __future__ import annotations

from pyspark.sql import DataFrame

from keelstar.functions.money import from_ticks
from keelstar.models.facts import FACTS, SALES, Fact
from keelstar.operators.frames import union_by_name
from keelstar.reports.star import Star

_LINE_AMOUNT_EXPRS = (
    f"{from_ticks('order_quantity * price_ticks', 2)} AS revenue",
    f"{from_ticks('order_quantity * margin_ticks', 4)} AS profit",
)


def denormalize_sales(star: Star) -> DataFrame:
    """Return every sales line with its reporting attributes, which are null where no dimension row matches."""
    product_attributes = ["product_name", "subcategory_name", "category_name"]
    attributes = [
        *product_attributes,
        "occupation",
        "annual_income",
        "country",
        "continent",
    ]
    return star.rows(
        SALES, "year_month", *attributes, "price_ticks", "margin_ticks"
    ).selectExpr(
        *SALES.hashed,
        "order_quantity",
        f"IF({star.calendar.covers(SALES.date)}, year_month, NULL) AS year_month",
        *attributes,
        *_LINE_AMOUNT_EXPRS,
    )


def lines_at_historic_prices(star: Star) -> DataFrame:
    """Return every sales line with the product version as of its order date, and revenue and profit at that price."""
    priced_lines = star.at_historic_prices().rows(
        SALES, "price_version", "product_price", "price_ticks", "margin_ticks"
    )
    version_expr = "price_version AS scd_version"
    return priced_lines.selectExpr(
        *SALES.hashed, "product_key", version_expr, "product_price", *_LINE_AMOUNT_EXPRS
    )


def rows_per_role(star: Star) -> DataFrame:
    """Return the rows of both fact tables, once for each role that has access to them."""

    def get_accessible_rows(fact: Fact) -> DataFrame:
        df = star.rows(fact, "role_name")
        keyed_df = df if fact.surrogate_key in df.columns else fact.keyed(df)
        return keyed_df.selectExpr("role_name", *fact.common_columns())

    combined = union_by_name(map(get_accessible_rows, FACTS.values()))
    return combined.select(
        "role_name", "fact_table", "fact_sk", "territory_key", "product_key", "quantity"
    )
