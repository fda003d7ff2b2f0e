"""Read and write exports as CSV files.

An export is a ``*.csv`` file, or a directory named ``*.csv`` containing consecutive part files in
name order. Its target table is the last table name found in its path.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from keelstar.functions.dates import timestamp_literal, utc_now
from keelstar.functions.text import quoted, quoted_list
from keelstar.operators.frames import aggregate, derive
from keelstar.operators.joins import lookup_join
from keelstar.operators.sizing import (
    sort_task_count,
    source_bytes,
    repartition_small_scan,
)
from keelstar.runtime import materialize, unsorted_writes
from keelstar.sources.exports import Exports
from keelstar.sources.filesystem import SharedPath
from keelstar.sources.inputs import LOOKUPS
from keelstar.sources.layouts import DATE_FORMAT, ENCODING, LAYOUTS, header_line
from keelstar.tables import DECLARED, FACT_TARGETS, TARGETS, ddl

_ROWS_PER_SMALL_PART = 20_000
_OPEN_FILES_PER_TASK = 128


def read_exports(
    spark: SparkSession,
    paths: Sequence[str],
    load_type: str | None = None,
    target: str | None = None,
    run_at: datetime | None = None,
) -> Exports:
    """Read exports from files and directories under a single run timestamp. Raise if a path is missing."""
    for path in paths:
        if not SharedPath(spark, path).exists():
            raise FileNotFoundError(f"There is no export at {path}")
    raw_df = read_raw_lines(spark.read, list(paths))
    return land_exports(raw_df, load_type, target, run_at, listed=raw_df.inputFiles())


def read_raw_lines(
    reader: DataFrameReader | DataStreamReader, path: str | list[str]
) -> DataFrame:
    """Read the lines under a path as raw bytes, with each line's source file and block metadata."""
    return reader.text(path, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS part",
        "_metadata.file_block_start AS block",
        "_metadata.file_modification_time AS modified_at",
        "CAST(value AS binary) AS raw",
    )


def land_exports(
    raw_df: DataFrame,
    load_type: str | None = None,
    target: str | None = None,
    run_at: datetime | None = None,
    listed: Sequence[str] = (),
) -> Exports:
    """Materialize the output of ``read_raw_lines`` to shared scratch storage and number the lines per file.

    The snapshot ensures that validation and loading see the same lines, even if the sender replaces
    a file in between. A replaced file gets a new ``file_id``.

    Args:
        load_type: Defaults to 'incremental' for fact files and 'dims' for all others.
        target: Target table for all files, for use when it cannot be inferred from their paths.
        run_at: Run timestamp. Defaults to the current time in UTC.
        listed: Input files of ``raw_df``. Empty files produce no rows, but must be rejected rather than skipped.
    """
    landed_df = materialize(
        derive(raw_df, scan_order="monotonically_increasing_id()"), "landed-lines"
    )
    blocks_df = materialize(_compute_block_offsets(landed_df, listed), "landed-blocks")
    offsets_df = blocks_df.select("part", "block", "file_id", "line_offset")
    lines_df = lookup_join(
        landed_df, offsets_df, ["part", "block"], spread_by=["scan_order"]
    ).selectExpr(
        "file_id",
        "scan_order + line_offset AS line_no",
        "IF(endswith(raw, X'0D'), substr(raw, 1, length(raw) - 1), raw) AS line_bytes",
    )
    target_expr = (
        quoted(target)
        if target
        else f"regexp_extract(source_file, '.*({'|'.join(LAYOUTS)})', 1)"
    )
    default_load_type_expr = (
        f"IF(target_table IN ({quoted_list(FACT_TARGETS)}), 'incremental', 'dims')"
    )
    files_df = derive(blocks_df.where("is_first"), target_table=target_expr).selectExpr(
        "file_id",
        "source_file",
        f"{quoted(load_type) if load_type else default_load_type_expr} AS load_type",
        "target_table",
        f"{timestamp_literal(run_at or utc_now())} AS run_at",
    )
    return Exports(files_df, lines_df)


def _compute_block_offsets(landed_df: DataFrame, listed: Sequence[str]) -> DataFrame:
    """Return each block's export and the offset that converts scan order to a line number in that export."""
    blocks_df = aggregate(
        landed_df,
        ["part", "block"],
        first_scanned="min(scan_order)",
        line_count="count(*)",
        modified_at="max(modified_at)",
    )
    if listed:
        # File scans report paths without a host as scheme:/path.
        path_rows = [(path.replace(":///", ":/", 1),) for path in listed]
        parts_df = landed_df.sparkSession.createDataFrame(path_rows, "part string")
        blocks_df = blocks_df.join(parts_df, "part", "full").fillna({"line_count": 0})
    blocks_df = derive(
        blocks_df,
        source_file=r"regexp_replace(part, r'(?<=\.csv)/[^/]*(?<!\.csv)$', '')",
    )
    file_window = "OVER (PARTITION BY source_file)"
    ordered_window = (
        "OVER (PARTITION BY source_file ORDER BY length(part), part, block)"
    )
    return derive(
        blocks_df,
        file_id=f"xxhash64(source_file, max(modified_at) {file_window}, sum(line_count) {file_window})",
        line_offset=f"sum(line_count) {ordered_window} - line_count - first_scanned + 1",
        is_first=f"row_number() {ordered_window} = 1",
    )


def write_exports(exports: Exports, folder: str, label: str = "file_id") -> None:
    """Write exports byte for byte to a new directory, each as part files under ``file=<label>.<table>.csv``.

    Lines are range partitioned, so a very large export is written by many tasks. ``label`` is a SQL
    expression that uniquely identifies each file.
    """
    names_df = exports.files.selectExpr(
        "file_id", f"concat({label}, '.', target_table, '.csv') AS file"
    )
    lines_df = lookup_join(
        exports.lines.where("length(line_bytes) > 0"),
        names_df,
        ["file_id"],
        "inner",
        spread_by=["line_no"],
    )
    sorted_df = lines_df.repartitionByRange("file", "line_no").sortWithinPartitions(
        "file", "line_no"
    )
    # Text readers treat these bytes as a byte-order mark (BOM) and strip them from the start of a file.
    bom_safe_expr = (
        "IF(startswith(line_bytes, X'EFBBBF'), concat(X'0A', line_bytes), line_bytes)"
    )
    text_df = sorted_df.selectExpr("file", f"CAST({bom_safe_expr} AS string) AS value")
    text_df.write.partitionBy("file").text(folder, lineSep="\r\n")


def file_id_from_path(source_file: str) -> str:
    """Return SQL that extracts the original ``file_id`` from a path written by ``write_exports``."""
    return rf"CAST(regexp_extract({source_file}, r'/file=(-?\d+)\.\w+\.csv$', 1) AS bigint)"


def format_export_fields(target: str) -> dict[str, str]:
    """Return SQL expressions that format each staging column as export text, keyed by header name.

    Line breaks and characters outside Latin-1 are replaced with '?'.
    """
    field_exprs = {}
    for field in LAYOUTS[target]:
        data_type = TARGETS[target][field.column]
        if data_type == "date":
            field_exprs[field.header] = f"date_format({field.column}, '{DATE_FORMAT}')"
        elif data_type == "string":
            field_exprs[field.header] = (
                rf"regexp_replace({field.column}, r'[\r\n\x{{100}}-\x{{10FFFF}}]', '?')"
            )
        else:
            field_exprs[field.header] = f"CAST({field.column} AS string)"
    return field_exprs


def write_batches(staged_df: DataFrame, target: str, folder: str) -> None:
    """Write staged rows to a new directory as ``batch_id=<id>/*.csv`` exports, each file with a header.

    Rows stream from the scan into their batch's open file, so tasks do not buffer them. They are shuffled, in
    chunks of each batch, only if the table is too small to use all cores or has too many batches to keep open.
    """
    spark = staged_df.sparkSession
    field_exprs = [
        f"{expr} AS {header}" for header, expr in format_export_fields(target).items()
    ]
    chunked_df = derive(
        staged_df, part=f"monotonically_increasing_id() div {_ROWS_PER_SMALL_PART}"
    )
    row_count, batch_count = staged_df.selectExpr(
        "count(*)", "count(DISTINCT batch_id)"
    ).first()
    if batch_count < _OPEN_FILES_PER_TASK:
        partitioned_df = repartition_small_scan(
            chunked_df, source_bytes(staged_df), "batch_id", "part"
        )
    else:
        partitioned_df = chunked_df.repartition(
            sort_task_count(spark, row_count), "batch_id", "part"
        )
    with unsorted_writes(spark, _OPEN_FILES_PER_TASK):
        partitioned_df.selectExpr("batch_id", *field_exprs).write.partitionBy(
            "batch_id"
        ).csv(
            folder,
            header=True,
            encoding=ENCODING,
            escape='"',
            emptyValue="",
            lineSep="\n",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )


def read_batch_lines(spark: SparkSession, target: str, folder: str) -> DataFrame:
    """Read the data lines written by ``write_batches`` as ``batch_id`` and ``line_text``."""
    schema = "value string, batch_id string"
    has_batches = any(
        name.startswith("batch_id=") for name in SharedPath(spark, folder).child_names()
    )
    text_df = (
        spark.read.schema(schema).text(folder, lineSep="\n")
        if has_batches
        else spark.createDataFrame([], schema)
    )
    return text_df.where(f"value != {quoted(header_line(target))}").selectExpr(
        "coalesce(batch_id, '') AS batch_id",
        f"decode(CAST(value AS binary), '{ENCODING}') AS line_text",
    )


def read_lookups(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the static lookup CSV files present in a directory, keyed by target warehouse table.

    Each file needs a header row, but columns are matched by position. A malformed line fails the load.
    """
    available_lookups = {
        name: table
        for name, table in LOOKUPS.items()
        if SharedPath(spark, f"{folder}/{name}.csv").exists()
    }
    if not available_lookups:
        raise FileNotFoundError(f"There are no lookup files in {folder}")
    options = {"header": True, "encoding": ENCODING, "escape": '"', "mode": "FAILFAST"}
    return {
        table: spark.read.schema(ddl(DECLARED[table])).csv(
            f"{folder}/{name}.csv", **options
        )
        for name, table in available_lookups.items()
    }
