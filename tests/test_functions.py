"""Tests for column expressions. The malformed strings are synthetic."""

import csv
import itertools
import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit, struct

from kerbside.functions import clock
from kerbside.functions.csv_text import csv_fields, parse_decimal
from kerbside.functions.logistic import log_loss, one_vs_rest_label, sigmoid
from kerbside.functions.numeric import nested_literal, is_finite, percent
from kerbside.sources.tables import create_local_df
from tests.support.made_up import EDGE_CASE_TIMESTAMP_STRINGS


def apply_column_function(spark, function, values, dtype):
    return [
        result
        for (result,) in create_local_df(spark, zip(values), f"x {dtype}")
        .select(function("x"))
        .collect()
    ]


@pytest.mark.parametrize(
    "text, weekday, hours, slot, clock_text",
    [
        ("2016-06-01 00:00:00", "Wednesday", 0.0, 1, "00:00:00"),
        ("2016-06-01 01:59:59", "Wednesday", 1 + 59 / 60, 1, "01:59:59"),
        ("2016-06-04 02:00:00", "Saturday", 2.0, 2, "02:00:00"),
        ("2016-06-30T23:45:10.5", "Thursday", 23.75, 12, "23:45:10"),
        ("6/5/2016 12:30", "Sunday", 12.5, 7, "12:30:00"),
        ("3/10/2024 2:30", "Sunday", 2.5, 2, "02:30:00"),
    ],
)
def test_time_features(spark, text, weekday, hours, slot, clock_text):
    def extract_features(col_name):
        time = clock.parse_exported_time(col_name)
        day = clock.weekday_name(clock.day_number(time))
        return struct(
            day,
            clock.time_in_hours(time),
            clock.time_slot(time),
            clock.format_time_of_day(time),
        )

    assert apply_column_function(spark, extract_features, [text], "string") == [
        (weekday, hours, slot, clock_text)
    ]


def test_parse_month_first_rejects_malformed_and_invalid_timestamps(spark):
    parsed = apply_column_function(
        spark, clock.parse_month_first, EDGE_CASE_TIMESTAMP_STRINGS, "string"
    )
    assert [time for time in parsed if time] == [
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 2, 29, 0, 0, 59),
        datetime(2001, 1, 1),
    ]


def test_parse_year_first_rejects_malformed_and_invalid_timestamps(spark):
    texts = [
        "2024-03-01",
        "2024-3-1 08:15:00",
        "2023-02-29 08:15:00",
        "2024-03-01 24:00:00",
        "0000-01-01 00:00:00",
    ]
    assert apply_column_function(spark, clock.parse_year_first, texts, "string") == [
        None
    ] * len(texts)


def test_slots_and_weeks_ignore_daylight_saving(spark):
    def get_bounds(col_name):
        return struct(
            clock.slot_start(col_name),
            clock.slot_end(col_name),
            clock.week_start(col_name),
        )

    assert apply_column_function(
        spark,
        get_bounds,
        [datetime(2024, 3, 10, 3, 59, 59), datetime(1969, 12, 31, 23)],
        "timestamp_ntz",
    ) == [
        (datetime(2024, 3, 10, 2), datetime(2024, 3, 10, 4), date(2024, 3, 4)),
        (datetime(1969, 12, 31, 22), datetime(1970, 1, 1), date(1969, 12, 29)),
    ]


def test_day_names_must_match_exactly(spark):
    names = ["Monday", "Sunday", "friday", "Friday ", "", None]
    assert apply_column_function(spark, clock.named_day_number, names, "string") == [
        1,
        7,
        0,
        0,
        0,
        None,
    ]


def test_csv_fields_matches_strict_parser_on_all_short_lines(spark):
    def parse_strict(line):
        fields = next(csv.reader([line])) or [""]
        encodings = [
            ['"' + text.replace('"', '""') + '"'] + [text] * (not set(text) & set('",'))
            for text in fields
        ]
        return fields if line in map(",".join, itertools.product(*encodings)) else None

    lines = [
        "".join(chars)
        for length in range(8)
        for chars in itertools.product('a ",', repeat=length)
    ]
    assert apply_column_function(spark, csv_fields, lines, "string") == [
        parse_strict(line) for line in lines
    ]


def test_csv_fields_handles_very_long_lines(spark):
    lines = ['"' + 'a""' * 200_000 + '"', '"",' * 200_000, '"' + "a," * 200_000]
    assert apply_column_function(spark, csv_fields, lines, "string") == [
        ['a"' * 200_000],
        [""] * 200_001,
        None,
    ]


def test_parse_decimal_rejects_whitespace_and_non_decimal_formats(spark):
    texts = [
        "-0.3",
        "7",
        ".5",
        "1e-2",
        " 1",
        "1 ",
        "0,3",
        "NaN",
        "Infinity",
        "1d",
        "--",
        "",
    ]
    assert (
        apply_column_function(spark, parse_decimal, texts, "string")
        == [-0.3, 7.0, 0.5, 0.01] + [None] * 8
    )


def test_is_finite_rejects_null_nan_and_infinity(spark):
    values = [0.0, -1.7e308, None, math.nan, math.inf, -math.inf]
    assert apply_column_function(spark, is_finite, values, "double") == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]


def test_percent_is_null_for_zero_denominator(spark):
    assert apply_column_function(
        spark, lambda col_name: percent(lit(1), col_name), [4, 0], "bigint"
    ) == [25.0, None]


def test_nested_literal_preserves_double_precision(spark):
    values = [0.1 + 0.2, -73.91369628906251, 5e-324, 1.7976931348623157e308]
    assert (
        spark.range(1).select(nested_literal(values, "array<double>")).first()[0]
        == values
    )


def test_extreme_margins_do_not_overflow_or_clip(spark):
    margins = [-800.0, 0.0, 40.0, 800.0]
    assert apply_column_function(spark, sigmoid, margins, "double") == [
        0.0,
        0.5,
        1.0,
        1.0,
    ]
    losses = apply_column_function(
        spark, lambda col_name: log_loss(col_name, lit(True)), margins, "double"
    )
    assert losses == pytest.approx(
        [800.0, math.log(2), math.exp(-40), 0.0], rel=1e-12, abs=0
    )


def test_one_vs_rest_label_requires_exact_amount(spark):
    labels = apply_column_function(
        spark,
        lambda col_name: one_vs_rest_label(col_name, 0.3),
        [0.3, 0.30000001, -0.3, None],
        "double",
    )
    assert labels == [1, 0, 0, None]
