"""Unit tests for column functions, using manually computed expected values."""

import csv
import datetime as dt
import io
import random
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, transform

from gatehold.functions import delays, numbers, times
from gatehold.functions.delimited import (
    split_csv_fields,
    parse_csv_record,
    field_value,
    text_lines,
)
from tests.comparing import apply_column_function


def _values(line):
    return transform(split_csv_fields(line), field_value)


def _day_of_2024(day_of_year):
    return str(dt.date(2024, 1, 1) + dt.timedelta(day_of_year - 1))


CASES = {
    "whole number": (
        numbers.whole_number,
        {
            "007": 7,
            "-3": -3,
            "3.0": None,
            "+3": None,
            "3\n": None,
            "2147483648": None,
            "": None,
        },
    ),
    "digits only": (
        numbers.digits_only,
        {"L0042": 42, "ab12cd": 12, "TBA": None, "9" * 11: None},
    ),
    "signed reading": (
        numbers.reading_or_zero,
        {
            None: None,
            "12.25": Decimal("12.3"),
            "-12.25": Decimal("-12.3"),
            ".5": Decimal("0.5"),
            "0.04": 0,
            "1e2": 0,
            "n/a": 0,
            "1.0.13": None,
            "9999.95": None,
        },
    ),
    "unsigned reading": (
        lambda text: numbers.reading_or_zero(text, signed=False),
        {"-3.5": 0, "3.5": Decimal("3.5"), None: None},
    ),
    "whole minutes": (
        lambda text: numbers.round_minutes(text.cast("double")),
        {"2.5": 3, "-2.5": -3, "2.4": 2, "NaN": None, "1e10": None},
    ),
    "toward zero": (
        lambda text: numbers.truncate_toward_zero(text.cast("double")),
        {"2.9": 2, "-0.7": 0, "1e300": 1e300},
    ),
    "US date": (
        times.us_date,
        {"1/5/2022": dt.date(2022, 1, 5), "02/29/2023": None, "1/5/22": None},
    ),
    "ISO date": (
        times.iso_date,
        {"2024-02-29": dt.date(2024, 2, 29), "2024-2-9": None},
    ),
    "twelve-hour clock": (
        lambda text: times.format_clock(times.parse_twelve_hour_minutes(text)),
        {
            "12:05 AM": "00:05",
            "12:05 PM": "12:05",
            "07:05 pm": "19:05",
            "13:05 PM": None,
        },
    ),
    "hour that daylight saving skips": (
        lambda text: times.combine_date_hour(lit(dt.date(2024, 3, 10)), text),
        {"02:59": dt.datetime(2024, 3, 10, 2)},
    ),
    "hour before 1970": (
        lambda text: times.hour_start(
            times.epoch_hour(times.parse_iso_timestamp(text))
        ),
        {"1969-12-31 23:59:59": dt.datetime(1969, 12, 31, 23)},
    ),
    "clipped delay": (
        lambda text: delays.clipped(text.cast("int")),
        {"-5": 0, "4": 4, None: None},
    ),
    "wind flag": (
        lambda text: delays.strong_wind_flag(text.cast("decimal(5,1)")),
        {"17.0": 0, "17.1": 1, None: 0},
    ),
    "freezing rain": (
        delays.freezing_rain_flag,
        {"freezingrain": 1, "rain,freezingrain": 0, None: 0},
    ),
    "daytime": (
        delays.is_daytime,
        {
            "06:00:00": False,
            "06:01:00": True,
            "17:59:00": True,
            "18:00:00": False,
            None: False,
        },
    ),
    "season": (
        lambda text: delays.season(text.cast("date")),
        {
            _day_of_2024(day_of_year): season
            for season, days in enumerate(
                [(80, 171), (172, 263), (264, 354), (79, 355, 366)]
            )
            for day_of_year in days
        },
    ),
    "line ends": (text_lines, {"a\r\nb\nc\rd\n": ["a", "b", "c\rd", ""]}),
    "quoting": (
        _values,
        {
            ',"a,b","",""""': [None, "a,b", None, '"'],
            'a"b': None,
            '"a"b': None,
            '"a': None,
        },
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_column_function_returns_expected_values(spark, case):
    function, expected = CASES[case]
    assert (
        dict(zip(expected, apply_column_function(spark, function, expected)))
        == expected
    )


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('ab ,"\\é', max_size=6), min_size=2, max_size=5), min_size=10
    )
)
def test_csv_writer_output_round_trips(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(records)
    expected = [[field or None for field in record] for record in records]
    assert (
        apply_column_function(spark, _values, buffer.getvalue().splitlines())
        == expected
    )


def test_fixed_schema_and_schemaless_parsers_agree_on_fuzzed_input(spark):
    rng = random.Random(4)
    lines = [
        "".join(rng.choices('a ,,,"""\\\r\t#\x00\ufeff', k=7)) for _ in range(20_000)
    ]
    records = apply_column_function(
        spark, lambda line: parse_csv_record(line, ["a", "b", "c"]), lines
    )
    expected_records = [
        tuple(v) if v and len(v) == 3 else None
        for v in apply_column_function(spark, _values, lines)
    ]
    assert any(expected_records)
    assert [
        line
        for line, actual, expected in zip(lines, records, expected_records)
        if actual != expected
    ] == []


def test_long_line_is_parsed_without_truncation(spark):
    line = ",".join(['"' + 'x""' * 20_000 + '"'] + ["y"] * 20_000)
    assert apply_column_function(spark, _values, [line]) == [
        ['x"' * 20_000] + ["y"] * 20_000
    ]
