"""The calendar dimension, generated rather than loaded."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from keelstar.functions.dates import year_month
from keelstar.operators.frames import to_aliased_columns


def date_attributes(date_expr: str) -> dict[str, str]:
    """Return a SQL expression for each calendar attribute of a date. Weeks and weekdays follow ISO 8601.

    Reports apply these directly to a fact's date column to avoid a join to the calendar table.
    """
    return {
        "calendar_date": date_expr,
        "date_key": f"{year_month(date_expr)} * 100 + day({date_expr})",
        "calendar_year": f"year({date_expr})",
        "quarter_number": f"smallint(quarter({date_expr}))",
        "quarter_name": f"concat('Q', quarter({date_expr}))",
        "month_number": f"smallint(month({date_expr}))",
        "month_name": f"date_format({date_expr}, 'MMMM')",
        "month_short": f"monthname({date_expr})",
        "week_number": f"smallint(weekofyear({date_expr}))",
        "day_of_week": f"smallint(weekday({date_expr}) + 1)",
        "day_name": f"date_format({date_expr}, 'EEEE')",
        "day_short": f"dayname({date_expr})",
        "is_weekend": f"weekday({date_expr}) >= 5",
        "is_weekday": f"weekday({date_expr}) < 5",
        "month_year": f"concat_ws(' ', monthname({date_expr}), string(year({date_expr})))",
        "year_month": year_month(date_expr),
    }


@dataclass(frozen=True)
class Calendar:
    """The warehouse's reporting period, in full calendar years."""

    first_year: int = 2020
    last_year: int = 2026

    @property
    def first_day(self) -> date:
        return date(self.first_year, 1, 1)

    @property
    def last_day(self) -> date:
        return date(self.last_year, 12, 31)

    @property
    def year_months(self) -> list[int]:
        return [
            year * 100 + month
            for year in range(self.first_year, self.last_year + 1)
            for month in range(1, 13)
        ]

    def covers(self, date_expr: str) -> str:
        """Return a SQL predicate that checks a date is in the calendar range. Supports Parquet predicate pushdown."""
        return f"{date_expr} BETWEEN DATE '{self.first_day}' AND DATE '{self.last_day}'"

    def days(self, spark: SparkSession) -> DataFrame:
        """Return one row per day, with all calendar attributes."""
        offsets = spark.range(
            (self.last_day - self.first_day).days + 1, numPartitions=1
        )
        days = offsets.selectExpr(f"date_add(DATE '{self.first_day}', int(id)) AS day")
        return days.select(*to_aliased_columns(**date_attributes("day")))

    def months(self, spark: SparkSession) -> DataFrame:
        """Return one row per month, with ``year_month`` and its label ``month_year``."""
        return (
            self.days(spark)
            .where("day(calendar_date) = 1")
            .selectExpr("year_month", "month_year")
        )


CALENDAR = Calendar()
