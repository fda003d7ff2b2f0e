"""Validate and parse CSV exports line by line, in parallel regardless of file size.

Spark's CSV reader matches columns by position, repairs stray quotes and ignores nullability. These
loads need stricter handling, so lines are read as raw bytes and parsed with SQL expressions.
A file's lines are never collected into one group: its header is found by an aggregation and joined back.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelstar.functions.keys import batch_id
from keelstar.functions.text import quoted, quoted_list
from keelstar.operators.frames import aggregate, derive, union_by_name
from keelstar.operators.joins import lookup_join
from keelstar.operators.sizing import (
    choose_join_strategy,
    source_bytes,
    repartition_small_scan,
)
from keelstar.runtime import materialize
from keelstar.sources.layouts import (
    ENCODING,
    LAYOUTS,
    NULL_VALUES,
    cast_field_sql,
    field_error_sql,
    fast_path_line_pattern,
)
from keelstar.tables import BAD_LINES, LINEAGE, TARGETS

FILE_COLUMNS = {
    "file_id": "bigint",
    "source_file": "string",
    "load_type": "string",
    "target_table": "string",
    "run_at": "timestamp_ntz",
}
LINE_COLUMNS = {**LINEAGE, "line_bytes": "binary"}

# Matches one field and its comma, anchored to the previous match. Possessive, to avoid stack overflow on long text.
_CSV_FIELD_PATTERN = r'\G(?:"([^"]*+(?:""[^"]*+)*+)"|([^",]*+)),'
# A character outside Latin-1, so it cannot occur in a decoded line.
_SEPARATOR = "␟"
_MAX_LISTED_IDS = 1000


@dataclass(frozen=True)
class Exports:
    """Export files waiting to be loaded.

    Attributes:
        files: One row per expected file, with ``FILE_COLUMNS``.
        lines: Raw lines, with ``LINE_COLUMNS``. Lines of files not in ``files`` are ignored.
        targets: Tables to load. Files for any other table fail header validation.
    """

    files: DataFrame
    lines: DataFrame
    targets: tuple[str, ...] = tuple(LAYOUTS)

    def for_tables(self, *targets: str) -> Exports:
        """Filter to the files for the given target tables."""
        return replace(
            self.where(f"target_table IN ({quoted_list(targets)})"), targets=targets
        )

    def where(self, condition: str) -> Exports:
        """Filter the files by a SQL condition."""
        return replace(self, files=self.files.where(condition))

    @cached_property
    def file_join_strategy(self) -> str:
        """The strategy for joining narrow per-file metadata to the lines."""
        return choose_join_strategy(self.files.select("file_id", "source_file"))

    @cached_property
    def own_lines(self) -> DataFrame:
        """The non-empty lines of these files. A filter on the file IDs, or their range, is pushed down to the scan."""
        ids_df = self.files.select("file_id").dropna()
        lines_df = self.lines.where("length(line_bytes) > 0")
        collected_ids = [row.file_id for row in ids_df.take(_MAX_LISTED_IDS + 1)]
        if len(collected_ids) <= _MAX_LISTED_IDS:
            return lines_df.where(F.col("file_id").isin(collected_ids))
        in_range_df = lines_df.where(
            F.col("file_id").between(
                *ids_df.selectExpr("min(file_id)", "max(file_id)").first()
            )
        )
        return lookup_join(
            in_range_df,
            ids_df,
            ["file_id"],
            "left_semi",
            spread_by=["line_no"],
            strategy=self.file_join_strategy,
        )

    def lines_with(self, file_metadata_df: DataFrame, matching: str) -> DataFrame:
        """Join the lines to ``file_metadata_df`` on ``file_id``, keeping those that satisfy ``matching``."""
        join_options = {
            "matching": matching,
            "spread_by": ["line_no"],
            "strategy": self.file_join_strategy,
        }
        return lookup_join(
            self.own_lines, file_metadata_df, ["file_id"], "inner", **join_options
        )


@dataclass(frozen=True)
class LoadPolicy:
    """Error tolerance for a load. By default, any validation error rejects the entire file."""

    strip_extra_columns: bool = False
    skip_bad_lines: bool = False


STRICT = LoadPolicy()


def inspect_headers(exports: Exports, policy: LoadPolicy = STRICT) -> DataFrame:
    """Return one row per file comparing its header with the expected fields. ``header_line`` is null if it has none."""
    line_stats_df = aggregate(
        exports.own_lines,
        ["file_id"],
        header_line="min(line_no)",
        data_lines="count(*) - 1",
    )
    headers_df = exports.lines_with(
        line_stats_df, matching="line_no = header_line"
    ).selectExpr(
        *line_stats_df.columns, f"split(decode(line_bytes, '{ENCODING}'), ',') AS names"
    )
    files_df = derive(
        exports.files, expected=f"coalesce({_field_names(exports)}, array())"
    )
    comparison_df = derive(
        files_df.join(headers_df, "file_id", "left"),
        data_lines="coalesce(data_lines, 0)",
        lacking_fields="sort_array(array_except(expected, names))",
        extra_fields="sort_array(array_except(names, expected))",
        repeated_fields="sort_array(array_distinct(filter(names, (name, at) -> array_position(names, name) <= at)))",
        positions="transform(expected, name -> int(array_position(names, name)) - 1)",
        width="size(names)",
        usual_order="names = expected",
    )
    if policy.strip_extra_columns:
        valid_fields_expr = "size(expected) > 0 AND size(lacking_fields) = 0 AND NOT arrays_overlap(repeated_fields, expected)"
    else:
        valid_fields_expr = (
            "size(lacking_fields) + size(extra_fields) + size(repeated_fields) = 0"
        )
    return derive(
        comparison_df, header_ok=f"header_line IS NOT NULL AND {valid_fields_expr}"
    )


def detect_header_drift(exports: Exports) -> DataFrame:
    """Report missing, extra and duplicate fields, and any reordering, for each file with a header."""
    headers_df = inspect_headers(exports).where("header_line IS NOT NULL")
    return headers_df.selectExpr(
        "file_id",
        "target_table",
        "lacking_fields",
        "extra_fields",
        "repeated_fields",
        "header_ok AS accepted",
        "header_ok AND NOT usual_order AS reordered",
    )


def validate_files(exports: Exports, policy: LoadPolicy = STRICT) -> DataFrame:
    """Return one row per file with its ``verdict``, its ``accepted`` flag under the policy, and a ``finding`` message.

    Validation runs eagerly and the results are materialized, so reusing them does not rescan the lines.
    """
    headers_df = materialize(inspect_headers(exports, policy), "headers")
    error_summary_df = aggregate(
        bad_lines(exports, headers_df),
        ["file_id"],
        bad_lines="count(*)",
        first_bad="concat('line ', min(line_no), ' (', min_by(concat_ws(' in ', reason, field_name), line_no), ')')",
    )
    file_stats_df = derive(
        headers_df.join(error_summary_df, "file_id", "left"),
        bad_lines="IF(header_ok, coalesce(bad_lines, 0), NULL)",
    )

    def format_columns_message(label: str, fields_col: str) -> str:
        return f"IF(size({fields_col}) > 0, {label} || ' columns: ' || array_join({fields_col}, ', '), NULL)"

    message_exprs = [
        "IF(file_id IS NULL, 'the run brought no file for this required table', NULL)",
        "IF(file_id IS NOT NULL AND header_line IS NULL, 'the file is missing or empty', NULL)",
        "IF(size(expected) = 0, 'the file is for none of the tables being loaded', NULL)",
        format_columns_message("'lacking'", "lacking_fields"),
        format_columns_message("IF(header_ok, 'stripped', 'unknown')", "extra_fields"),
        format_columns_message("'repeated'", "repeated_fields"),
        "concat('bad lines: ', bad_lines, ', the first at ', first_bad)",
    ]
    results_df = derive(
        file_stats_df,
        verdict="""CASE WHEN header_line IS NULL THEN 'missing' WHEN NOT header_ok THEN 'bad_header'
                        WHEN bad_lines > 0 THEN 'bad_lines' ELSE 'valid' END""",
        accepted=(
            "header_ok" if policy.skip_bad_lines else "header_ok AND bad_lines = 0"
        ),
        finding=f"nullif(concat_ws('; ', {', '.join(message_exprs)}), '')",
    )
    return materialize(
        results_df.drop(
            "names", "expected", "lacking_fields", "repeated_fields", "first_bad"
        ),
        "verdicts",
    )


def bad_lines(exports: Exports, headers_df: DataFrame) -> DataFrame:
    """Return invalid data lines from files with a valid header, with raw text, reason and first invalid field."""
    checked_df = _with_validation_errors(
        exports,
        _split(exports, _get_data_lines(exports, headers_df).where("NOT plainly_good")),
    )
    invalid_df = derive(
        checked_df.where("size(faults) > 0"),
        reason="faults[0].reason",
        field_name="faults[0].field_name",
    )
    return invalid_df.selectExpr(*BAD_LINES)


def parse_staging_rows(
    exports: Exports, accepted_df: DataFrame, target: str, policy: LoadPolicy = STRICT
) -> DataFrame:
    """Parse one table's files into staging rows with load metadata. ``accepted_df`` holds rows from ``validate_files``."""
    exports = replace(exports, targets=(target,))
    lines_df = _split(
        exports,
        _get_data_lines(exports, accepted_df.where(f"target_table = {quoted(target)}")),
    )
    if policy.skip_bad_lines:
        lines_df = _with_validation_errors(exports, lines_df).where("size(faults) = 0")
    cast_exprs = {
        field.column: cast_field_sql(target, field, f"value_{index}")
        for index, field in enumerate(LAYOUTS[target])
    }
    return lines_df.selectExpr(
        *LINEAGE,
        *(
            f"{cast_exprs.get(column, column)} AS {column}"
            for column in TARGETS[target]
        ),
    )


def count_field_violations(exports: Exports) -> DataFrame:
    """Count violations by type, and allowed nulls, per table and field across well-formed lines."""
    lines_df = _split(
        exports, _get_data_lines(exports, inspect_headers(exports))
    ).where("well_formed")
    null_bitmask_expr = " + ".join(
        f"IF(value_{index} IS NULL, {1 << index}, 0)"
        for index in _field_indices(exports)
    )
    # Nearly all of a table's lines share these grouping values, so pre-aggregate before exploding by field.
    counts_df = aggregate(
        _with_validation_errors(
            exports, derive(lines_df, null_slots=null_bitmask_expr)
        ),
        ["target_table", "faults", "null_slots"],
        line_count="count(*)",
    )
    targets_df = lines_df.sparkSession.sql(
        f"SELECT explode(array({quoted_list(exports.targets)})) AS target_table"
    )
    fields_df = union_by_name([counts_df, targets_df]).selectExpr(
        "*", f"posexplode({_field_names(exports)}) AS (slot, field_name)"
    )

    def count_lines_where(condition: str) -> str:
        return f"coalesce(sum(line_count) FILTER (WHERE {condition}), 0)"

    return aggregate(
        derive(
            fields_df,
            fault="get(faults, int(array_position(faults.field_name, field_name)) - 1).reason",
        ),
        ["target_table", "field_name"],
        checked_lines=count_lines_where("true"),
        null_faults=count_lines_where("fault = 'null'"),
        type_faults=count_lines_where("fault = 'type'"),
        length_faults=count_lines_where("fault = 'length'"),
        allowed_nulls=count_lines_where(
            "fault IS NULL AND bit_get(null_slots, slot) = 1"
        ),
    )


def _get_data_lines(exports: Exports, headers_df: DataFrame) -> DataFrame:
    """Return the data lines of files with a valid header, with each file's layout and load metadata.

    Lines flagged ``plainly_good`` match the fast-path pattern and can skip field-level validation.
    """
    layouts_df = headers_df.where("header_ok").selectExpr(
        "file_id",
        "target_table",
        "header_line",
        "positions",
        "width",
        "usual_order",
        "run_at AS loaded_at",
        f"{batch_id('run_at')} AS batch_id",
    )
    lines_df = exports.lines_with(layouts_df, matching="line_no > header_line")
    fast_path_expr = _case_by_target(
        exports,
        lambda target: f"line_text RLIKE {quoted(fast_path_line_pattern(target))}",
    )
    partitioned_df = repartition_small_scan(
        lines_df, source_bytes(exports.lines), "line_no"
    )
    decoded_df = derive(partitioned_df, line_text=f"decode(line_bytes, '{ENCODING}')")
    return derive(decoded_df, plainly_good=f"usual_order AND {fast_path_expr}")


def _split(exports: Exports, lines_df: DataFrame) -> DataFrame:
    """Split data lines into ``value_n`` columns holding the unquoted text of the table's n-th field, or null."""
    # With a comma appended, a well-formed line splits into its fields and an empty remainder. A stray
    # quote stops the field pattern from matching, which leaves a non-empty remainder.
    unquoted_expr = f"""replace(regexp_replace(line_text || ',', r'{_CSV_FIELD_PATTERN}', '$1$2{_SEPARATOR}'), '""', '"')"""
    cells_expr = f"""IF(contains(line_text, '"'), split({unquoted_expr}, '{_SEPARATOR}'), split(line_text || ',', ','))"""
    lines_df = derive(lines_df, cells=_prevent_inlining(cells_expr))

    def build_value_expr(index: int) -> str:
        text_expr = f"get(cells, get(positions, {index}))"
        return f"IF({text_expr} IN ({quoted_list(NULL_VALUES)}), NULL, {text_expr})"

    value_exprs = {
        f"value_{index}": build_value_expr(index) for index in _field_indices(exports)
    }
    return derive(
        lines_df,
        well_formed="size(cells) = width + 1 AND get(cells, width) = ''",
        **value_exprs,
    )


def _with_validation_errors(exports: Exports, lines_df: DataFrame) -> DataFrame:
    """Add a ``faults`` array to split lines, with each error's ``reason`` and ``field_name`` in layout order.

    Spark has no codegen for the ``filter`` function. This keeps the many checks, which few lines need, out
    of the hot loop, which would otherwise be too large for the JVM to compile.
    """

    def build_error_struct(reason: str, field_name: str) -> str:
        return f"named_struct('reason', {reason}, 'field_name', {field_name})"

    def build_field_errors(target: str) -> str:
        fields = enumerate(LAYOUTS[target])
        checks = ", ".join(
            build_error_struct(
                field_error_sql(target, field, f"value_{index}"), quoted(field.header)
            )
            for index, field in fields
        )
        return f"filter(array({checks}), check -> check.reason IS NOT NULL)"

    errors_expr = f"""CASE WHEN plainly_good THEN array() WHEN well_formed THEN {_case_by_target(exports, build_field_errors)}
                     ELSE array({build_error_struct(quoted('malformed'), 'NULL')}) END"""
    return derive(lines_df, faults=_prevent_inlining(errors_expr))


def _prevent_inlining(expression: str) -> str:
    """Prevent the optimizer from inlining an expensive expression into every filter that references it."""
    return f"explode(array({expression}))"


def _field_indices(exports: Exports) -> range:
    return range(max(len(LAYOUTS[target]) for target in exports.targets))


def _field_names(exports: Exports) -> str:
    return _case_by_target(
        exports,
        lambda target: f"array({quoted_list(field.header for field in LAYOUTS[target])})",
    )


def _case_by_target(exports: Exports, build_expr: Callable[[str], str]) -> str:
    """Build a CASE expression on ``target_table``, so that a single scan handles the files of all tables."""
    branches = " ".join(
        f"WHEN {quoted(target)} THEN {build_expr(target)}" for target in exports.targets
    )
    return f"CASE target_table {branches} END"
