"""Reporting view of the star schema, with row-level security, slicers and a price mode."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelstar.functions.money import to_ticks
from keelstar.functions.text import full_name
from keelstar.models.calendar import CALENDAR, Calendar, date_attributes
from keelstar.models.dimensions import (
    CUSTOMER,
    PRODUCT,
    expand_role_grants,
    with_categories,
)
from keelstar.models.facts import MONTH, SALES, Fact
from keelstar.operators.frames import derive
from keelstar.operators.joins import lookup_join, plan_dimension_join, valid_on
from keelstar.reports.attributes import (
    CATEGORY_ATTRIBUTES,
    COORDINATE_ATTRIBUTES,
    CUSTOMER_ATTRIBUTES,
    DATE_ATTRIBUTES,
    PRICE_ATTRIBUTES,
    PRODUCT_ATTRIBUTES,
    TERRITORY_ATTRIBUTES,
    CURRENT_PRICE_ATTRIBUTES,
    UNKNOWN,
    is_fact_attribute,
    label_not_given,
    validate_attributes,
)
from keelstar.reports.star_tables import MartTables, StagedTables, StarTables
from keelstar.sources.inputs import Inputs
from keelstar.sources.warehouse import Snapshot

_VALIDITY_COLUMNS = ("scd_version", "scd_start_date", "scd_end_date")


@dataclass(frozen=True, eq=False)
class _DimensionJoin:
    """A dimension DataFrame with the strategy, join key and join type for joining it to a fact."""

    rows: DataFrame
    strategy: str
    key: str
    how: str = "left"

    def join(self, fact: Fact, df: DataFrame, stored_df: DataFrame) -> DataFrame:
        """Join the dimension's attributes to the fact rows, using a point-in-time join for SCD Type 2 dimensions."""
        validity_condition = (
            valid_on(fact.date) if "scd_version" in self.rows.columns else None
        )
        return lookup_join(
            df,
            self.rows,
            [self.key],
            self.how,
            matching=validity_condition,
            spread_by=fact.key,
            hot_keys_from=stored_df,
            strategy=self.strategy,
        ).drop(*_VALIDITY_COLUMNS)


@dataclass(frozen=True)
class Star:
    """Facts and their dimensions. Every report takes a Star, so all support row-level security and slicers.

    Attributes:
        income_cuts: income thresholds; below the first is 'Low', and at or above the second is 'High'.
        price_adjustment: fractional price change for what-if measures; overrides their default when set.
    """

    spark: SparkSession
    facts: StarTables
    dimensions: StarTables
    calendar: Calendar = CALENDAR
    income_cuts: tuple[int, int] = (40_000, 80_000)
    price_adjustment: Decimal | None = None
    role: str | None = None
    granted_only: bool = False
    slicers: Mapping[str, Sequence[object]] = field(default_factory=dict)
    years: Calendar | None = None
    prices_as_of: bool = False
    customers_as_of: bool = False
    _sized: dict[tuple[str, ...], _DimensionJoin] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @classmethod
    def over_mart(
        cls,
        snapshot: Snapshot,
        months: list[int] | None = None,
        calendar: Calendar = CALENDAR,
    ) -> Star:
        """Create a Star from a warehouse snapshot, optionally limiting facts to the given months."""
        mart_tables = MartTables(snapshot, months)
        return cls(
            snapshot.spark, facts=mart_tables, dimensions=mart_tables, calendar=calendar
        )

    @classmethod
    def over_inputs(cls, spark: SparkSession, data_dir: str) -> Star:
        """Create a Star from a directory of staged tables."""
        staged_tables = StagedTables(Inputs(spark, data_dir))
        return cls(spark, facts=staged_tables, dimensions=staged_tables)

    def for_role(self, role: str) -> Star:
        """Restrict fact rows to the territories granted to a role. An unknown role gets no rows."""
        return replace(self, role=role)

    def for_any_role(self) -> Star:
        """Restrict fact rows to those that at least one role can access."""
        return replace(self, granted_only=True)

    def sliced(self, **slicers: Sequence[object]) -> Star:
        """Filter fact rows to the given attribute values. Customer slicers do not apply to returns."""
        validate_attributes(slicers)
        return replace(self, slicers={**self.slicers, **slicers})

    def within(self, years: Calendar) -> Star:
        """Filter fact rows to those dated in the given years."""
        return replace(self, years=years)

    def at_historic_prices(self) -> Star:
        """Price each fact row as of its own date instead of at current prices."""
        return replace(self, prices_as_of=True)

    def with_price_adjustment(self, adjustment: Decimal | float) -> Star:
        """Set the fractional price change used by what-if measures."""
        return replace(self, price_adjustment=Decimal(str(adjustment)))

    def with_customers_as_ordered(self) -> Star:
        """Use customer attributes as of the order date instead of their current values."""
        return replace(self, customers_as_of=True)

    def rows(self, fact: Fact, *attributes: str) -> DataFrame:
        """Return the visible fact rows with the requested attributes, which are null where no dimension row matches.

        Only the dimensions that the attributes and slicers need are joined.
        """
        slicers = {
            name: values
            for name, values in self.slicers.items()
            if is_fact_attribute(name, fact)
        }
        dim_joins = [
            *self._role_links("role_name" in attributes),
            *self._links({*attributes, *slicers}),
        ]
        pre_dedup_joins = [
            dim_join
            for dim_join in dim_joins
            if self._joins_before_grain(fact, dim_join)
        ]
        post_dedup_joins = [
            dim_join for dim_join in dim_joins if dim_join not in pre_dedup_joins
        ]

        stored_df = df = self._in_period(fact)
        for key in _filter_requested([PRODUCT.key, CUSTOMER.key], slicers):
            df = self.facts.behind(fact, df, F.col(key).isin(*slicers[key]))
        for dim_join in pre_dedup_joins:
            df = dim_join.join(fact, df, stored_df)
        df = _apply_slicers(self.facts.at_grain(fact, df), slicers, stored_df.columns)
        for dim_join in post_dedup_joins:
            df = _apply_slicers(
                dim_join.join(fact, df, stored_df), slicers, dim_join.rows.columns
            )
        date_exprs = date_attributes(fact.date)
        return derive(
            df,
            **{
                name: date_exprs[name]
                for name in _filter_requested(
                    date_exprs, set(attributes) - set(df.columns)
                )
            },
        )

    def products(self, *attributes: str) -> DataFrame:
        """Return current products with the requested attributes."""
        products_df = derive(
            _with_ticks(self.dimensions.current(PRODUCT)), **CURRENT_PRICE_ATTRIBUTES
        )
        if _filter_requested(CATEGORY_ATTRIBUTES, attributes):
            subcategories_df, categories_df = map(
                self.dimensions.static, ["product_subcategories", "product_categories"]
            )
            products_df = with_categories(products_df, subcategories_df, categories_df)
        return products_df.selectExpr(PRODUCT.key, *attributes)

    def with_products(
        self, totals_df: DataFrame, *attributes: str, how: str = "inner"
    ) -> DataFrame:
        """Join the requested current product attributes to an aggregate with few rows per product.

        A large product dimension is computed and sized first, so that the aggregation tasks do not also have to sort.
        """
        products_df, strategy = plan_dimension_join(self.products(*attributes))
        return totals_df.join(products_df.hint(strategy), PRODUCT.key, how)

    def price_versions(self, *attributes: str) -> DataFrame:
        """Return product versions with their validity columns and the requested price attributes or ``price_version``."""
        versions_df = derive(
            _with_ticks(self.dimensions.versions(PRODUCT)), price_version="scd_version"
        )
        return versions_df.selectExpr(PRODUCT.key, *_VALIDITY_COLUMNS, *attributes)

    def customers(self, *attributes: str) -> DataFrame:
        """Return current customers with the requested attributes."""
        return self._profiled(self.dimensions.current(CUSTOMER)).selectExpr(
            CUSTOMER.key, *attributes
        )

    def customer_versions(self, *attributes: str) -> DataFrame:
        """Return customer versions with their validity columns and the requested attributes."""
        return self._profiled(self.dimensions.versions(CUSTOMER)).selectExpr(
            CUSTOMER.key, *_VALIDITY_COLUMNS, *attributes
        )

    def territories(self, *attributes: str) -> DataFrame:
        """Return the territories that the role can access, with the requested attributes."""
        territories_df = self.dimensions.territories()
        if self.role is not None:
            territories_df = lookup_join(
                territories_df, self.access(), ["territory_key"], "left_semi"
            )
        if _filter_requested(COORDINATE_ATTRIBUTES, attributes):
            territories_df = lookup_join(
                territories_df,
                self.dimensions.static("territory_coordinates"),
                ["territory_key"],
            )
        return territories_df.selectExpr("territory_key", *attributes)

    def grants(self) -> DataFrame:
        """Return the role's grants, or all grants if no role is set."""
        grants_df = self.dimensions.static("access_roles")
        return (
            grants_df
            if self.role is None
            else grants_df.where(F.col("role_name") == self.role)
        )

    def access(self) -> DataFrame:
        """Return the granted (``role_name``, ``territory_key``) pairs for the role, or for all roles if none is set."""
        return expand_role_grants(self.grants(), self.dimensions.territories())

    def _in_period(self, fact: Fact) -> DataFrame:
        """Filter stored rows by year range and date slicers. Safe before deduplication, as the date is part of the key."""
        df = self.facts.stored_rows(fact)
        date_exprs = date_attributes(fact.date)
        if MONTH in df.columns:
            # Filter on the partition column to enable partition pruning.
            date_exprs |= {MONTH: MONTH, "calendar_year": f"int({MONTH} div 100)"}
        if self.years:
            year_filter = f"{date_exprs['calendar_year']} BETWEEN {self.years.first_year} AND {self.years.last_year}"
            df = df.where(
                year_filter if MONTH in df.columns else self.years.covers(fact.date)
            )
        for name in _filter_requested(date_exprs, self.slicers):
            df = df.where(F.expr(date_exprs[name]).isin(*self.slicers[name]))
        return df

    def _role_links(self, per_role: bool) -> Iterator[_DimensionJoin]:
        """Yield the row-level security join, if needed. It keeps each accessible row once, or once per role if ``per_role``."""
        if (
            per_role
            or self.granted_only
            or self.role is not None
            or "role_name" in self.slicers
        ):
            access_df = _apply_slicers(self.access(), self.slicers, ["role_name"])
            granted_df, how = (
                (access_df, "inner")
                if per_role
                else (access_df.select("territory_key"), "left_semi")
            )
            yield _DimensionJoin(*plan_dimension_join(granted_df), "territory_key", how)

    def _links(self, requested: Collection[str]) -> Iterator[_DimensionJoin]:
        """Yield dimension joins pruned to the requested attributes. Each is planned once and cached for both facts."""
        price_cols = _filter_requested(PRICE_ATTRIBUTES, requested)
        historic_cols, current_cols = (
            (price_cols, []) if self.prices_as_of else ([], price_cols)
        )
        load_customers = (
            self.customer_versions if self.customers_as_of else self.customers
        )
        join_specs = [
            (
                self.territories,
                "territory_key",
                _filter_requested(TERRITORY_ATTRIBUTES, requested),
            ),
            (
                self.products,
                PRODUCT.key,
                _filter_requested(
                    (*PRODUCT_ATTRIBUTES, *CURRENT_PRICE_ATTRIBUTES), requested
                )
                + current_cols,
            ),
            (
                self.price_versions,
                PRODUCT.key,
                _filter_requested(["price_version"], requested) + historic_cols,
            ),
            (
                load_customers,
                CUSTOMER.key,
                _filter_requested(CUSTOMER_ATTRIBUTES, requested),
            ),
        ]
        for load_dim, join_key, attributes in join_specs:
            if attributes:
                cache_key = tuple(attributes)
                if cache_key not in self._sized:
                    self._sized[cache_key] = _DimensionJoin(
                        *plan_dimension_join(label_not_given(load_dim(*attributes))),
                        join_key,
                    )
                yield self._sized[cache_key]

    def _joins_before_grain(self, fact: Fact, dim_join: _DimensionJoin) -> bool:
        """Return whether to join before deduplication, as a later shuffle join would undo the partitioning by order.

        With a role or non-date slicers, the join runs afterwards instead, when filtering has left fewer rows.
        """
        keeps_all_rows = (
            dim_join.how == "left"
            and self.role is None
            and set(self.slicers) <= set(DATE_ATTRIBUTES)
        )
        return (
            fact is SALES
            and dim_join.strategy != "broadcast"
            and keeps_all_rows
            and self.facts.orders_together
        )

    def _profiled(self, customers_df: DataFrame) -> DataFrame:
        low, high = self.income_cuts
        return derive(
            customers_df,
            full_name=full_name("name_prefix", "first_name", "last_name"),
            income_level=f"""CASE WHEN annual_income < {low:d} THEN 'Low'
                                  WHEN annual_income < {high:d} THEN 'Average' ELSE 'High' END""",
        )


def _apply_slicers(
    df: DataFrame, slicers: Mapping[str, Sequence[object]], columns: Collection[str]
) -> DataFrame:
    """Apply the slicers defined on the given columns."""
    for name in _filter_requested(columns, slicers):
        is_selected = F.col(name).isin(*slicers[name])
        df = df.where(
            is_selected | F.col(name).isNull()
            if UNKNOWN in slicers[name]
            else is_selected
        )
    return df


def _with_ticks(products_df: DataFrame) -> DataFrame:
    margin_expr = "product_price - product_cost"
    return derive(
        products_df,
        price_ticks=to_ticks("product_price"),
        margin_ticks=to_ticks(margin_expr),
    )


def _filter_requested(
    available: Collection[str], requested: Collection[str]
) -> list[str]:
    return [name for name in available if name in requested]
