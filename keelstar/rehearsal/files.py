"""Synthetic sales exports that each reproduce a common upstream data quality issue."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from keelstar.functions.dates import timestamp_literal
from keelstar.functions.text import quoted
from keelstar.models.facts import SALES
from keelstar.operators.frames import derive, union_by_name
from keelstar.rehearsal.orders import generate_trial_orders
from keelstar.reports.star import Star
from keelstar.runtime import materialize
from keelstar.sources.csv_files import format_export_fields
from keelstar.sources.exports import FILE_COLUMNS, Exports
from keelstar.sources.layouts import ENCODING


@dataclass(frozen=True)
class TrialCase:
    """Specification of one trial export file.

    Attributes:
        series: order number suffix, so that files share order lines only if they have the same series.
        texts: SQL expressions for overridden or added fields, by header name. Null produces an empty field.
    """

    name: str
    series: str
    texts: Mapping[str, str] = field(default_factory=dict)
    copies: int = 1
    days_late: int = 0


TRIAL_CASES = (
    TrialCase("clean", "A"),
    TrialCase("sent_again", "A"),
    TrialCase(
        "null_key", "B", {"ProductKey": "IF(line_no % 5 = 1, NULL, product_key)"}
    ),
    TrialCase(
        "unknown_key",
        "C",
        {"ProductKey": "IF(line_no % 10 = 1, unknown_product_key, product_key)"},
    ),
    TrialCase(
        "wrong_type",
        "D",
        {"ProductKey": "IF(line_no % 7 = 1, 'paddle', string(product_key))"},
    ),
    TrialCase("extra_column", "E", {"GiftWrap": "IF(order_quantity > 1, 'Y', 'N')"}),
    TrialCase(
        "bad_second_half",
        "F",
        {"ProductKey": "IF(line_no * 2 > last_line_no, NULL, product_key)"},
    ),
    TrialCase("late_orders", "G", days_late=180),
    TrialCase("repeated_lines", "H", copies=2),
)


def generate_trial_exports(
    star: Star, first_run: datetime, order_count: int | None = None, seed: int = 0
) -> Exports:
    """Generate one incremental sales export per case from the same orders, with run timestamps one second apart."""
    lines = materialize(
        generate_trial_orders(star, first_run.date(), order_count, seed), "trial-orders"
    )
    products = star.products()
    unused_keys = derive(products, product_key="try_add(product_key, 1)").join(
        products, "product_key", "left_anti"
    )
    lines = lines.withColumns(
        {
            "last_line_no": lines.selectExpr("max(line_no)").scalar(),
            "unknown_product_key": unused_keys.selectExpr("max(product_key)").scalar(),
        }
    )
    values_sql = ", ".join(
        f"({file_id}L, '{case.name}', 'incremental', '{SALES.name}', "
        f"{timestamp_literal(first_run + timedelta(seconds=file_id - 1))})"
        for file_id, case in enumerate(TRIAL_CASES, 1)
    )
    files = star.spark.sql(f"VALUES {values_sql} AS files({', '.join(FILE_COLUMNS)})")
    csv_lines = union_by_name(
        derive(_render_file_lines(case, lines), file_id=f"{file_id}L")
        for file_id, case in enumerate(TRIAL_CASES, 1)
    )
    encoded = csv_lines.selectExpr(
        "file_id", "line_no", f"encode(line_text, '{ENCODING}') AS line_bytes"
    )
    return Exports(files, materialize(encoded, "trial-lines"))


def _render_file_lines(case: TrialCase, lines: DataFrame) -> DataFrame:
    field_exprs = {**format_export_fields(SALES.name), **case.texts}
    case_lines = derive(
        lines,
        order_number=f"concat(order_number, '{case.series}')",
        order_date=f"date_sub(order_date, {case.days_late})",
        stock_date=f"date_sub(stock_date, {case.days_late})",
        copy=f"explode(sequence(0, {case.copies - 1}))",
    )
    fields_sql = ", ".join(
        f"coalesce(string({expr}), '')" for expr in field_exprs.values()
    )
    data_lines = case_lines.selectExpr(
        "line_no + copy * last_line_no AS line_no",
        f"concat_ws(',', {fields_sql}) AS line_text",
    )
    return lines.sparkSession.sql(
        f"SELECT 0L AS line_no, {quoted(','.join(field_exprs))} AS line_text"
    ).union(data_lines)
