"""The customer, product and territory dimensions."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from keelstar.models.cleaning import clean_customers, clean_products, cast_to_schema
from keelstar.operators.dedup import latest_per_key
from keelstar.operators.history import get_latest_rows, versions
from keelstar.operators.joins import lookup_join
from keelstar.tables import LOAD_METADATA, TARGETS


@dataclass(frozen=True)
class VersionedDimension:
    """An SCD Type 2 dimension that gets a new version whenever one of its ``tracked`` columns changes."""

    name: str
    tracked: tuple[str, ...]
    clean: Callable[[DataFrame], DataFrame]

    @property
    def target(self) -> str:
        return f"dim_{self.name}"

    @property
    def key(self) -> str:
        return f"{self.name}_key"

    @property
    def surrogate_key(self) -> str:
        return f"{self.name}_sk"

    @property
    def attributes(self) -> list[str]:
        return [
            column
            for column in TARGETS[self.target]
            if column != self.key and column not in LOAD_METADATA
        ]

    @property
    def untracked(self) -> list[str]:
        return [column for column in self.attributes if column not in self.tracked]

    def current(self, extracts: DataFrame) -> DataFrame:
        """Return the latest row, cleaned, for every key that appears in any extract."""
        df = extracts.selectExpr(self.key, *self.attributes, "loaded_at")
        return self.clean(get_latest_rows(df, self.key).drop("loaded_at"))

    def history(
        self, extracts: DataFrame, open_versions: DataFrame | None = None
    ) -> DataFrame:
        """Build SCD Type 2 history. Values stay raw so that changes to cleaning rules also apply to old versions."""
        return versions(
            cast_to_schema(extracts, self.target), self.key, self.tracked, open_versions
        )

    def dated(self, history: DataFrame) -> DataFrame:
        """Convert history to the mart schema, with cleaned values and validity dates instead of timestamps."""
        surrogate_columns = (
            [self.surrogate_key] if self.surrogate_key in history.columns else []
        )
        return self.clean(history).selectExpr(
            *surrogate_columns,
            self.key,
            *self.attributes,
            "date(valid_from) AS scd_start_date",
            "date(valid_to) AS scd_end_date",
            "valid_to IS NULL AS scd_is_current",
            "scd_version",
        )


CUSTOMER = VersionedDimension(
    "customer",
    ("annual_income", "marital_status", "home_owner", "occupation"),
    clean_customers,
)
PRODUCT = VersionedDimension(
    "product", ("product_cost", "product_price"), clean_products
)
VERSIONED_DIMENSIONS = (CUSTOMER, PRODUCT)


def build_territory_dimension(staged: DataFrame, coordinates: DataFrame) -> DataFrame:
    """Return the latest row per territory, with its coordinates where available."""
    territories = latest_per_key(
        cast_to_schema(staged, "dim_territory"), ["territory_key"]
    ).drop(*LOAD_METADATA)
    return territories.join(coordinates, "territory_key", "left")


def with_categories(
    products: DataFrame, subcategories: DataFrame, categories: DataFrame
) -> DataFrame:
    """Join products to their subcategory and category. An unmatched key leaves that level and its parent null."""
    with_subcategories = lookup_join(
        products, subcategories, ["product_subcategory_key"], spread_by=["product_key"]
    )
    return lookup_join(
        with_subcategories,
        categories,
        ["product_category_key"],
        spread_by=["product_key"],
    )


def expand_role_grants(grants: DataFrame, territories: DataFrame) -> DataFrame:
    """Expand grants to distinct (role, territory) pairs. A grant without a country covers its whole continent."""
    role_grants = grants.selectExpr(
        "role_name", "continent", "country AS granted_country"
    )
    join_condition = "granted_country IS NULL OR granted_country = country"
    granted_territories = lookup_join(
        territories, role_grants, ["continent"], "inner", matching=join_condition
    )
    return granted_territories.selectExpr("role_name", "territory_key").distinct()
