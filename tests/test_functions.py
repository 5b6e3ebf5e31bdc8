"""Edge-case tests for column expressions."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StructField

from ratinglake.entities import DOUBLE, INTEGER, USER_STARS
from ratinglake.functions import numbers, ratings, text, times
from ratinglake.operators.text_columns import parse_columns
from tests.builders import make_df
from tests.comparing import collect_sorted_rows

NAN = float("nan")


def evaluate_expression(spark, expression, input_type: str, inputs) -> list:
    df = make_df(spark, enumerate(inputs), f"n int, value {input_type}")
    return [
        value
        for _, value in sorted(
            collect_sorted_rows(df.select("n", expression(col("value"))))
        )
    ]


def assert_expression_results(spark, expression, input_type: str, cases: dict) -> None:
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, input_type, cases)))
        == cases
    )


def assert_parsed_values(spark, data_type, cases: dict) -> None:
    df = make_df(spark, zip(cases, cases), "text string, value string")
    assert (
        dict(collect_sorted_rows(parse_columns(df, [StructField("value", data_type)])))
        == cases
    )


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(request, spark):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.ansi.enabled")


def test_integers_must_be_integral_and_in_range(spark, either_ansi_mode):
    invalid_cases = dict.fromkeys(
        ["4.5", "2147483648", "many", "", "NaN", "1d", "0x1p3", "1 2", None]
    )
    valid_cases = {"5": 5, " 12.0 ": 12, "1e2": 100, "+7.": 7, "-2147483648": -(2**31)}
    assert_parsed_values(spark, INTEGER, valid_cases | invalid_cases)


def test_doubles_must_be_finite(spark, either_ansi_mode):
    cases = {".5": 0.5, "-1E-2": -0.01, "1e999": None, "inf": None, "NaN": None}
    assert_parsed_values(spark, DOUBLE, cases)


def test_decimals_round_half_away_from_zero(spark, either_ansi_mode):
    cases = {3.91: Decimal("3.91"), 1.125: Decimal("1.13"), -1.125: Decimal("-1.13")}
    cases |= dict.fromkeys([9.996, NAN, None])
    assert_expression_results(
        spark, lambda value: numbers.to_decimal(value, USER_STARS), "double", cases
    )


def test_decimal_parsing_accepts_arbitrary_precision_input(spark):
    cases = {
        str(Decimal(3.91)): Decimal("3.91"),
        "1.004" + "9" * 70: Decimal("1.00"),
        "1e50": None,
        "NaN": None,
    }
    assert_parsed_values(spark, USER_STARS, cases)


def test_state_name_preserves_unknown_codes(spark):
    assert_expression_results(
        spark,
        text.state_name,
        "string",
        {"PA": "Pennsylvania", "XMS": "XMS", "pa": "pa", None: None},
    )
    assert_expression_results(
        spark, lambda code: text.state_name(code, {}), "string", {"PA": "PA"}
    )


def test_friends_count_in_both_modes(spark):
    friend_lists = ["a, b", "None", "", "a,", " None ,a,a", None]
    assert evaluate_expression(spark, text.friends_count, "string", friend_lists) == [
        2,
        0,
        0,
        1,
        2,
        0,
    ]
    assert evaluate_expression(
        spark, lambda value: text.friends_count(value, True), "string", friend_lists
    ) == [2, 1, 1, 2, 3, -1]


def test_lists_split_on_literal_delimiters(spark):
    assert_expression_results(
        spark,
        text.category_list,
        "string",
        {"b, a": ["b", "a"], "a,b": ["a,b"], "": [""], "a, ": ["a", ""]},
    )
    assert_expression_results(
        spark,
        text.category_set,
        "string",
        {"b, a, b, ": ["a", "b"], "": [], None: None},
    )
    assert_expression_results(
        spark,
        lambda value: text.split_list(value, "|"),
        "string",
        {"ab|c": ["ab", "c"]},
    )


def test_sentiment_labels_only_in_range_ratings(spark):
    cases = {0: None, 2: "negative", 3: "neutral", 4: "positive", 6: None, None: None}
    assert_expression_results(spark, lambda _: ratings.sentiment("value"), "int", cases)


def test_parse_time_requires_valid_timestamp_in_exact_format(spark, at_both_sizes):
    invalid = [
        "2023-02-29 00:00:00",
        "2023-01-01",
        "2023-01-01T00:00:00",
        "2023-01-01 23:59:60",
        "0000-01-01 00:00:00",
    ]
    cases = {"2024-02-29 22:09:11": datetime(2024, 2, 29, 22, 9, 11)} | dict.fromkeys(
        invalid
    )
    assert_expression_results(spark, times.parse_time, "string", cases)


def test_datetime_functions_use_utc(spark, at_both_sizes):
    timestamps = [times.utc("2023-12-31 23:59:58"), times.utc("1969-12-31 23:30:00.5")]
    assert evaluate_expression(spark, times.utc_date, "timestamp", timestamps) == [
        date(2023, 12, 31),
        date(1969, 12, 31),
    ]
    expected_hours = [datetime(2023, 12, 31, 23), datetime(1969, 12, 31, 23)]
    assert (
        evaluate_expression(spark, times.utc_hour, "timestamp", timestamps)
        == expected_hours
    )
    assert evaluate_expression(
        spark, times.snapshot_label, "timestamp", timestamps
    ) == [times.format_snapshot_label(ts) for ts in timestamps]


def test_snapshot_labels_round_trip(spark):
    label = times.format_snapshot_label(times.utc("2024-01-02T05:04:05+02:00"))
    assert label == "2024-01-02-03-04-05"
    assert times.parse_snapshot_label(label) == times.utc("2024-01-02 03:04:05")
    assert_expression_results(
        spark,
        times.parse_label,
        "string",
        {label: datetime(2024, 1, 2, 3, 4, 5), "2024-02-30-00-00-00": None},
    )


def test_seconds_between_floors_to_whole_seconds(spark):
    start = times.timestamp_literal(times.utc("2024-01-01"))
    cases = {
        times.utc("2024-01-01 00:00:01.999999"): 1,
        times.utc("2023-12-31 23:59:59.999999"): -1,
    }
    assert_expression_results(
        spark, lambda end: times.seconds_between(start, end), "timestamp", cases
    )
