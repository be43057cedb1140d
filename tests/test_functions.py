"""Test column expressions against explicit input and output values."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from funnelhouse.functions import (
    csv_text,
    dates,
    draws,
    markdown,
    numbers,
    sql_text,
    text,
)
from funnelhouse.schemas import DATE, DOUBLE, LONG, STRING, TIMESTAMP, build_schema
from tests.support import create_df

HEADING = markdown.SUMMARY_HEADING


@pytest.fixture
def check(spark):
    """Assert that an expression on column ``x`` maps each key of ``cases`` to its value."""

    def assert_cases(expression, cases: dict, data_type=STRING) -> None:
        df = create_df(spark, [(value,) for value in cases], build_schema(x=data_type))
        assert dict(df.select("x", expression).collect()) == cases

    return assert_cases


def test_parse_day_requires_valid_date_in_strict_format(check):
    invalid = [
        "2026-1-9",
        "2026-01",
        "2026/01/20",
        "2026-02-29",
        " 2026-01-20",
        "2026-01-20\n",
    ]
    check(
        dates.parse_day("x"),
        {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid)},
    )


def test_parse_time_requires_valid_timestamp_in_strict_format(check):
    invalid = [
        "2026-01-02",
        "2026-01-02 24:00:00",
        "2026-01-02 03:04:60",
        "2026-01-02 03:04:05Z",
    ]
    cases = {"2026-01-02T03:04:05.25": datetime(2026, 1, 2, 3, 4, 5, 250_000)}
    check(
        dates.parse_time("x"),
        cases | dict.fromkeys([*invalid, "2026-01-02 03:04:05.1234567"]),
    )


def test_date_conversions_and_seeds(check):
    day = date(2026, 2, 19)
    check(dates.date_key("x"), {day: "20260219"}, DATE)
    check(dates.days_before("x", 19), {day: "2026-01-31"}, DATE)
    check(
        dates.timestamp_from_midnight("x", F.lit(86_399)),
        {day: datetime(2026, 2, 19, 23, 59, 59)},
        DATE,
    )
    check(
        dates.iso_week("x"),
        {date(2025, 12, 29): "2026-W01", date(2027, 1, 3): "2026-W53"},
        DATE,
    )
    check(draws.date_seed("x"), {day: 24943, date(2024, 1, 15): 13198}, DATE)


def test_epoch_micros_round_trip_preserves_precision(check):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 1),
        datetime(9999, 12, 31, 23, 59, 59, 999_999),
    ]
    check(
        dates.from_epoch_micros(dates.epoch_micros("x")),
        dict(zip(timestamps, timestamps)),
        TIMESTAMP,
    )


def test_parse_number_accepts_only_decimal_literals(check):
    invalid = dict.fromkeys(["NaN", "Infinity", "1d", " 1", "1,5", ".", "1e", "0x1p3"])
    check(
        numbers.parse_number("x"), {"-1.5e2": -150.0, "+.5": 0.5, "7.": 7.0, **invalid}
    )


def test_pct_change_rounds_half_to_even(check):
    cases = {103.125: "3.12%", 103.135: "3.14%", 99.999: "0.00%", 20_100.0: "20000.00%"}
    check(numbers.pct_change("x", F.lit(100.0)), cases | {None: "N/A"}, DOUBLE)
    check(
        numbers.pct_change(F.lit(1.0), "x"),
        {0.0: "N/A", None: "N/A", -2.0: "-150.00%"},
        DOUBLE,
    )


def test_significant_digits_use_plain_notation_and_ignore_floating_point_error(check):
    cases = {
        123456789012.0: "123456790000",
        0.000012345678912: "0.000012345679",
        0.0: "0",
    }
    noisy = dict.fromkeys([1234567.85 - 1e-9, 1234567.85 + 1e-9], "1234567.9")
    check(numbers.format_significant_digits("x"), cases | noisy | {None: "N/A"}, DOUBLE)


def test_padded_ids_are_not_truncated(check):
    check(text.format_padded_id("C", "x", 3), {7: "C007", 12345: "C12345"}, LONG)


def test_unicode_whitespace(check):
    check(text.strip("x"), {"\u3000 a b\xa0\n": "a b", " ": "", "😀": "😀", None: None})
    check(text.collapse_whitespace("x"), {"a b\tc \xa0d\r\n": "a b c d "})
    check(text.has_content("x"), {"\xa0\x85": False, "\u200b": True, None: False})


def test_word_boundaries_are_unicode_aware(check):
    non_matches = dict.fromkeys(
        ["join됨", "가join", "𝐀join", "join𝐀", "_join", "join2"], False
    )
    check(
        sql_text.has_any_word("x", ["join"]),
        {"(join)": True, "😀join": True, **non_matches},
    )


def test_split_csv_record(check):
    malformed = dict.fromkeys(['"open,b', '"a"b,c', 'a"b,c'])
    cases = {"a,,b,": ["a", "", "b", ""], '"a,""b""",\\,""': ['a,"b"', "\\", ""]}
    check(csv_text.split_record("x"), cases | malformed)


def test_very_long_strings_are_fully_parsed(check):
    repeats = 50_000
    check(
        F.size(csv_text.split_record("x")),
        {'"' + 'a""' * repeats + '"' + ',"b"' * repeats: repeats + 1},
    )
    check(sql_text.shape("x"), {"x = '" + "a''" * repeats + "' + 12": "x = ? + ?"})
    check(
        markdown.count_section_bullets("x", 1), {"## 1)" + "\n\n- a" * repeats: repeats}
    )
    check(
        markdown.extract_headline("x"),
        {"filler\n" * repeats + f"{HEADING}\n- end": "end"},
    )


def test_extract_headline(check):
    default = markdown.DEFAULT_HEADLINE
    check(
        markdown.extract_headline("x"),
        {
            f"{HEADING}\n- Sales steady": "Sales steady",
            f"{HEADING}\n\n  -- ANOMALY in C007 ": "ANOMALY in C007",
            "- No heading": default,
            HEADING + "\nplain" * 6 + "\n- late": "late",
            HEADING + "\nplain" * 7 + "\n- late": default,
            f"{HEADING}\n---\n- real": "",
            f"{HEADING}\n## 2) 이상 징후\n- none": "none",
            f"{HEADING}\n- " + "x" * 200: "x" * 180,
        },
    )


def test_classify_risk_level(check):
    cases = {"steady": "LOW", "ANOMALY": "MEDIUM", "오류, 결제 불가": "HIGH"}
    check(markdown.classify_risk_level("x"), cases | {"## 2) 이상 징후": "MEDIUM"})
    check(
        markdown.classify_risk_level("x", ignore_headings=True),
        cases | {"## 2) 이상 징후": "LOW"},
    )
    check(
        markdown.classify_risk_level("x", {"HIGH": ["outage"]}),
        {"An Outage": "HIGH", "심각": "LOW"},
    )
