"""Test CSV export validation and parsing. All malformed lines and names are synthetic."""

import random
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest

from keelstar import tables
from keelstar.runtime import session_setting
from keelstar.sources.csv_files import (
    read_exports,
    read_lookups,
    write_batches,
    write_exports,
)
from keelstar.sources.exports import (
    FILE_COLUMNS,
    LINE_COLUMNS,
    Exports,
    LoadPolicy,
    bad_lines,
    detect_header_drift,
    validate_files,
    parse_staging_rows,
)
from keelstar.sources.layouts import LAYOUTS, NULL_VALUES, header_line
from tests.builders import make_df, load_time, product, write_csv
from tests.comparison import collect_sorted_rows

RETURNS_HEADER = header_line("fact_returns")
INTEGER_BITS = {"smallint": 15, "int": 31, "bigint": 63}
DEFAULT_TEXTS = {"date": "3/02/2024", "string": "é"}
EDGE_CASE_TEXTS = [
    *["", '""', "NA", '"NA"', "NAN", " NA", "#N/A N/A", "1.#IND", "1x#IND"],
    *['"a,b"', '"a""b"', '""""', 'a"b', '"a"b', '"'],
    *[
        "29/2/2024",
        "29/02/2023",
        "31/4/2024",
        "31/12/9999",
        "0/1/2024",
        "1/13/2024",
        "1/1/0999",
        "1/1/24",
        "5/10/1582",
    ],
    *[
        "0",
        "-0",
        "007",
        "+1",
        " 1",
        "1 ",
        "1e3",
        '"12"',
        "32767",
        "32768",
        "-32768",
        "2147483648",
        "9" * 18,
        "9" * 19,
    ],
    *[
        "1.",
        ".5",
        "1.005",
        "-1.005",
        "999999.99995",
        "99999999.995",
        "9999999.999",
        "1,5",
        "²",
        "1\n",
        "1\x85",
    ],
    *["x" * length for length in (1, 2, 5, 6, 20, 21, 50, 51, 500, 501, 3000)],
    '"' + "x" * 19 + '"""',
]


class FieldError(Exception):
    pass


def parse_field(text, field, data_type):
    """Parse a field or raise ``FieldError``. This is a pure-Python reference for the export format's rules."""
    if text in NULL_VALUES:
        if field.nullable:
            return None
        raise FieldError("null", field.header)
    if data_type == "string":
        if len(text) > field.max_length:
            raise FieldError("length", field.header)
        return text
    if data_type == "date":
        if re.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/[1-9][0-9]{3}", text):
            try:
                return date(*map(int, reversed(text.split("/"))))
            except ValueError:
                pass
    elif data_type in INTEGER_BITS:
        limit = 2 ** INTEGER_BITS[data_type]
        if re.fullmatch(r"-?[0-9]+", text) and -limit <= int(text) < limit:
            return int(text)
    elif re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text):
        precision, scale = map(int, re.findall(r"\d+", data_type))
        value = Decimal(text).quantize(Decimal(10) ** -scale, ROUND_HALF_UP)
        if abs(value) < 10 ** (precision - scale):
            return value
    raise FieldError("type", field.header)


def parse_line(line, target, header):
    match = re.fullmatch(",".join([r'("(?:[^"]|"")*"|[^",]*)'] * len(header)), line)
    if not match:
        raise FieldError("malformed", None)
    raw_values = dict(
        zip(
            header,
            (
                cell[1:-1].replace('""', '"') if '"' in cell else cell
                for cell in match.groups()
            ),
        )
    )
    schema = tables.TARGETS[target]
    return tuple(
        parse_field(raw_values[field.header], field, schema[field.column])
        for field in LAYOUTS[target]
    )


def make_edge_case_lines(target, fields):
    """Substitute each edge-case value into each field of a valid line, then append a few malformed lines."""
    defaults = [
        DEFAULT_TEXTS.get(tables.TARGETS[target][field.column], "1") for field in fields
    ]
    lines = [
        ",".join([*defaults[:i], text, *defaults[i + 1 :]])
        for i in range(len(defaults))
        for text in EDGE_CASE_TEXTS
    ]
    return [*lines, ",".join(defaults[1:]), ",".join(defaults) + ",", " "]


def make_exports(spark, target, *files):
    file_rows = [
        (file_id, f"{file_id}.csv", "incremental", target, load_time(1))
        for file_id in range(len(files))
    ]
    line_rows = [
        (file_id, line_no, line.encode("latin-1"))
        for file_id, file in enumerate(files)
        for line_no, line in enumerate(file)
    ]
    return Exports(
        make_df(spark, FILE_COLUMNS, file_rows), make_df(spark, LINE_COLUMNS, line_rows)
    ).for_tables(target)


@pytest.mark.parametrize("target", ["fact_sales", "dim_customer", "dim_product"])
def test_parsed_and_quarantined_lines_match_reference_parser(spark, target):
    files = []
    expected_rows = []
    expected_bad_lines = []
    for file_id, fields in enumerate(
        [
            LAYOUTS[target],
            random.Random(5).sample(LAYOUTS[target], len(LAYOUTS[target])),
        ]
    ):
        header = [field.header for field in fields]
        lines = make_edge_case_lines(target, fields)
        files.append([",".join(header), *lines])
        for line_no, line in enumerate(lines, 1):
            try:
                expected_rows.append(
                    (file_id, line_no, *parse_line(line, target, header))
                )
            except FieldError as error:
                expected_bad_lines.append((file_id, line_no, target, *error.args, line))

    exports = make_exports(spark, target, *files)
    policy = LoadPolicy(skip_bad_lines=True)
    verdicts_df = validate_files(exports, policy)
    assert collect_sorted_rows(bad_lines(exports, verdicts_df)) == expected_bad_lines
    columns = [field.column for field in LAYOUTS[target]]
    assert (
        collect_sorted_rows(
            parse_staging_rows(exports, verdicts_df, target, policy),
            "file_id",
            "line_no",
            *columns,
        )
        == expected_rows
    )


def test_each_file_gets_first_applicable_verdict(spark):
    valid_line = "1/2/2024,1,1,1"
    files = [
        [],
        ["", ""],
        [RETURNS_HEADER],
        ["", RETURNS_HEADER, valid_line, "", valid_line],
        [valid_line],
        [RETURNS_HEADER, valid_line, "x"],
    ]
    verdicts_df = validate_files(make_exports(spark, "fact_returns", *files))
    assert collect_sorted_rows(
        verdicts_df,
        "file_id",
        "verdict",
        "data_lines",
        "bad_lines",
        "accepted",
        "finding IS NULL",
    ) == [
        (0, "missing", 0, None, False, False),
        (1, "missing", 0, None, False, False),
        (2, "valid", 0, 0, True, True),
        (3, "valid", 2, 0, True, True),
        (4, "bad_header", 0, None, False, False),
        (5, "bad_lines", 2, 1, False, False),
    ]


def test_header_drift_reports_missing_extra_duplicate_and_reordered_columns(spark):
    reordered = "ProductKey,ReturnDate,TerritoryKey,ReturnQuantity"
    drifted = "returndate,TerritoryKey,ProductKey,ProductKey,ReturnQuantity,Note"
    drift_df = detect_header_drift(
        make_exports(spark, "fact_returns", [RETURNS_HEADER], [reordered], [drifted])
    )
    assert collect_sorted_rows(drift_df.drop("target_table")) == [
        (0, [], [], [], True, False),
        (1, [], [], [], True, True),
        (2, ["ReturnDate"], ["Note", "returndate"], ["ProductKey"], False, False),
    ]


def test_extra_column_is_stripped_only_when_policy_allows(spark):
    exports = make_exports(
        spark,
        "fact_returns",
        [f"Note,{RETURNS_HEADER}", '"bent, twice",1/2/2024,3,4,5'],
    )
    assert collect_sorted_rows(validate_files(exports), "accepted") == [(False,)]
    verdicts_df = validate_files(exports, LoadPolicy(strip_extra_columns=True))
    assert collect_sorted_rows(verdicts_df, "accepted", "finding") == [
        (True, "stripped columns: Note")
    ]
    staged_df = parse_staging_rows(exports, verdicts_df, "fact_returns")
    assert collect_sorted_rows(staged_df, "return_date", "return_quantity") == [
        (date(2024, 2, 1), 5)
    ]


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    lines = [RETURNS_HEADER, *(f"1/2/2024,1,{number},1" for number in range(2, 500))]
    path = write_csv(tmp_path / "fact_returns.csv", *lines)
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "700"):
        exports = read_exports(spark, [path])
    assert collect_sorted_rows(exports.files, "target_table", "load_type") == [
        ("fact_returns", "incremental")
    ]
    assert collect_sorted_rows(exports.lines, "line_no", "string(line_bytes)") == list(
        enumerate(lines, 1)
    )


def test_part_files_are_read_back_as_single_export(spark, tmp_path):
    lines = [RETURNS_HEADER, *(f"1/2/2024,1,{number},ÿ" for number in range(200))]
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        write_exports(make_exports(spark, "fact_returns", lines), str(tmp_path / "out"))
    assert len(list(tmp_path.glob("out/*/part-*"))) > 1
    exports = read_exports(spark, [str(tmp_path / "out")])
    assert exports.files.count() == 1
    assert [
        row.line_bytes.decode("latin-1")
        for row in exports.lines.orderBy("line_no").collect()
    ] == lines


def test_staged_rows_round_trip_through_csv(spark, tmp_path):
    rows = [
        product(1, product_description=' Étroit, 18" ', product_color=None),
        product(-2, "0.05"),
    ]
    staged_df = make_df(spark, tables.PRODUCTS, rows).coalesce(1)
    write_batches(staged_df, "dim_product", str(tmp_path / "dim_product"))
    exports = read_exports(spark, [str(tmp_path / "dim_product")], run_at=load_time(1))
    assert collect_sorted_rows(
        parse_staging_rows(exports, validate_files(exports), "dim_product"),
        *staged_df.columns,
    ) == collect_sorted_rows(staged_df)


def test_empty_file_is_rejected_not_silently_skipped(spark, tmp_path):
    write_csv(tmp_path / "fact_returns 100% é.csv", RETURNS_HEADER)
    write_csv(tmp_path / "fact_sales 100% é.csv")
    verdicts_df = validate_files(read_exports(spark, [str(tmp_path)]))
    assert collect_sorted_rows(verdicts_df, "target_table", "verdict") == [
        ("fact_returns", "valid"),
        ("fact_sales", "missing"),
    ]


def test_missing_path_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_exports(spark, [str(tmp_path / "fact_sales.csv")])
    with pytest.raises(FileNotFoundError):
        read_lookups(spark, str(tmp_path))
