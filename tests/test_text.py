"""Tests for parsing numbers, dates, object keys and batch partition values. Malformed inputs are synthetic."""

import datetime

from pyspark.sql import functions as F

from funnelmill.functions import text, times
from funnelmill.functions.conditions import is_in_values
from tests.support import evaluate_expression, make_fact, facts, parse_utc, values


def test_parse_number_accepts_only_finite_decimals(spark):
    valid_cases = {
        "12.5": 12.5,
        " -3 ": -3.0,
        "\t+.5\r\n": 0.5,
        "5.": 5.0,
        "1E2": 100.0,
        "25e-1": 2.5,
        "007": 7.0,
    }
    invalid_inputs = [
        None,
        "",
        " ",
        ".",
        "-",
        "1e",
        "12,5",
        "$4",
        "1 2",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x1p3",
        "٣",
    ]
    expected = {**valid_cases, **dict.fromkeys(invalid_inputs)}
    assert evaluate_expression(spark, text.parse_number, expected) == expected


def test_parse_date_accepts_only_valid_year_first_dates(spark):
    expected_date = datetime.date(2026, 3, 1)
    valid_inputs = [
        "2026-03-01",
        "2026-3-1",
        " 2026-03-01\n",
        "2026-03-01T23:30:00-05:00",
        "2026-03-01 noon",
        "2026-03",
    ]
    invalid_inputs = [
        None,
        "",
        "pending",
        "2026-02-30",
        "2026-13-01",
        "04/03/2026",
        "26-03-01",
        "12026-03-01",
        "2026-03-01x",
    ]
    expected = {
        **dict.fromkeys(valid_inputs, expected_date),
        "2026": expected_date.replace(month=1),
        **dict.fromkeys(invalid_inputs),
    }
    assert evaluate_expression(spark, text.parse_date, expected) == expected


def test_is_blank_matches_only_spaces_tabs_and_newlines(spark):
    expected = {
        "": True,
        " \t\r\n": True,
        "\N{NO-BREAK SPACE}": False,
        " a ": False,
        None: None,
    }
    assert evaluate_expression(spark, text.is_blank, expected) == expected


def test_has_known_values_excludes_blanks_and_column_specific_placeholder(spark):
    brands = ["Brisk", "unknown", "unknown_ad", "Unknown", " ", None]
    known_df = facts(spark, *(make_fact(brand=brand) for brand in brands)).filter(
        text.has_known_values("brand", "ad_id")
    )
    assert values(known_df, "brand") == brands[:3]


def test_keys_are_url_decoded_once(spark):
    valid_cases = {
        "a+b%2Bc": "a b+c",
        "100%2525": "100%25",
        "r%C3%a9": "ré",
        "%EF%BF%BD": "\N{REPLACEMENT CHARACTER}",
    }
    expected = {
        **valid_cases,
        **dict.fromkeys([None, "%", "a%2", "%zz", "%+1", "%FF", "%C3"]),
    }
    assert evaluate_expression(spark, text.decode_key, expected) == expected


def test_generated_sql_escapes_string_literals(spark):
    literals = ["it's", "back\\slash", "${env:HOME}", "') OR ('a' = 'a"]
    expected = {**dict.fromkeys(literals, True), "other": False}
    assert (
        evaluate_expression(spark, lambda _: is_in_values("value", literals), expected)
        == expected
    )


def test_batch_columns_use_utc_minute_regardless_of_session_time_zone(spark):
    expected = {
        parse_utc("2026-03-10 23:59:59.999999"): ["2026-03-10", "23-59"],
        parse_utc("2026-03-08 05:30:00"): ["2026-03-08", "05-30"],
        parse_utc("1969-12-31 23:59:30"): ["1969-12-31", "23-59"],
    }
    batches = evaluate_expression(
        spark,
        lambda ts: F.array(*times.batch_columns_from_timestamp(ts).values()),
        expected,
        "timestamp",
    )
    assert batches == expected


def test_batch_columns_are_parsed_from_last_two_directories(spark):
    expected = {
        "raw/x/day/minute/f.json": ["day", "minute"],
        "a/b/c": ["a", "b"],
        "//": ["", ""],
        "a/b": [None, None],
    }
    assert (
        evaluate_expression(
            spark,
            lambda path: F.array(*times.batch_columns_from_path(path).values()),
            expected,
        )
        == expected
    )
