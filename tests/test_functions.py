from datetime import date, datetime, timedelta
from decimal import Decimal
from hashlib import md5

import pytest

from keelstar.functions.dates import add_months, timestamp_literal
from keelstar.functions.keys import batch_id, surrogate_key
from keelstar.functions.money import safe_divide, sum_ticks, to_ticks
from keelstar.functions.text import full_name, proper_case, quoted
from keelstar.models.calendar import Calendar


@pytest.fixture
def value_of(spark):
    return lambda expression: spark.sql(f"SELECT {expression}").first()[0]


@pytest.mark.parametrize(
    ("raw", "tidy"),
    [
        ("o'KEL-évor, 3RD", "O'Kel-Évor, 3rd"),
        ("  van  DER berg ", "  Van  Der Berg "),
        ("ANA MARÍA", "Ana María"),
        ("a_b.c", "A_B.C"),
        ("", ""),
    ],
)
def test_proper_case_capitalizes_after_non_alphanumeric_characters(value_of, raw, tidy):
    assert value_of(proper_case(quoted(raw))) == tidy


def test_full_name_omits_null_title(value_of):
    assert value_of(full_name("NULL", "'Robin'", "'Example'")) == "Robin Example"


@pytest.mark.parametrize(
    "text", ["it's", "back\\slash\\", "''", "${user.home}", "line\nbreak"]
)
def test_quoted_text_round_trips(value_of, text):
    assert value_of(quoted(text)) == text


def test_surrogate_key_is_md5_of_concatenated_values(value_of):
    key_expr = surrogate_key("'sö1 '", "2S", "DATE '2024-02-03'", "NULL")
    assert value_of(key_expr) == md5("sö1 -2-2024-02-03-".encode()).hexdigest()


def test_batch_id_preserves_timestamp_in_session_time_zone_dst_gap(value_of):
    assert (
        value_of(batch_id(timestamp_literal(datetime(2024, 3, 10, 2, 30, 5, 999_999))))
        == "20240310_023005"
    )


def test_add_months_crosses_year_boundary(value_of):
    assert [value_of(add_months("202412", months)) for months in (1, 12)] == [
        202501,
        202512,
    ]


def test_money_sum_is_exact_beyond_64_bits(spark):
    amount = Decimal("-99999999.9999")
    total = (
        spark.range(1000)
        .selectExpr(sum_ticks(f"32767 * {to_ticks(str(amount))}"))
        .first()[0]
    )
    assert total == amount * 32767 * 1000


def test_safe_divide_returns_null_for_zero_denominator(value_of):
    assert (value_of(safe_divide("1", "4")), value_of(safe_divide("1", "0"))) == (
        0.25,
        None,
    )


def test_calendar_matches_python_datetime_for_every_date(spark):
    rows = Calendar(2020, 2026).days(spark).orderBy("calendar_date").collect()
    assert [row.calendar_date for row in rows] == [
        date(2020, 1, 1) + timedelta(offset) for offset in range(2557)
    ]
    for row in rows:
        day = row.calendar_date
        quarter = (day.month + 2) // 3
        assert row.asDict() == {
            "calendar_date": day,
            "date_key": int(f"{day:%Y%m%d}"),
            "calendar_year": day.year,
            "quarter_number": quarter,
            "quarter_name": f"Q{quarter}",
            "month_number": day.month,
            "month_name": f"{day:%B}",
            "month_short": f"{day:%b}",
            "week_number": day.isocalendar().week,
            "day_of_week": day.isoweekday(),
            "day_name": f"{day:%A}",
            "day_short": f"{day:%a}",
            "is_weekend": day.isoweekday() > 5,
            "is_weekday": day.isoweekday() <= 5,
            "month_year": f"{day:%b %Y}",
            "year_month": int(f"{day:%Y%m}"),
        }
