"""Test edge cases of the amount, timestamp and CSV field functions."""

from datetime import date
from decimal import Decimal

from pyspark.sql.functions import lit, transform

from tallygate.functions import money, text, times
from tallygate.session import create_local_dataframe
from tests.support import parse_utc, rows


def assert_expression_results(spark, data_type, expression, expected):
    """Assert that `expression`, evaluated on column `x`, maps each key of `expected` to its value."""
    input_df = create_local_dataframe(
        spark, [(value,) for value in expected], f"x {data_type}"
    )
    results = [row.y for row in rows(input_df.select(expression.alias("y")))]
    assert dict(zip(expected, results, strict=True)) == expected


def test_amounts_must_be_plain_decimals_within_precision_and_scale(spark):
    valid = [None, "", "0", "-5", "+5.", ".25", " 18.50 ", "9" * 16 + ".99"]
    # Synthetic values: a cast would accept or silently round most of these.
    malformed = [
        " ",
        ".",
        "-",
        "1.005",
        "1e2",
        "NaN",
        "1,5",
        "1 0",
        "5\n",
        "\t5",
        "٥",
        "1" * 17,
    ]
    expected = dict.fromkeys(valid, False) | dict.fromkeys(malformed, True)
    assert_expression_results(spark, "string", money.is_malformed("x"), expected)


def test_blank_amounts_parse_as_zero(spark):
    expected = {None: 0, "": 0, " +010.5 ": Decimal("10.50"), "-.05": Decimal("-0.05")}
    assert_expression_results(spark, "string", money.parse_amount("x"), expected)


def test_format_amount_preserves_input_scale(spark):
    formatted = money.format_amount(
        money.parse_amount("x"), money.count_decimal_places("x")
    )
    expected = {
        "50": "50",
        " +50.10": "50.10",
        "007.": "7",
        "-.5": "-0.5",
        "": "0",
        None: "0",
    }
    assert_expression_results(spark, "string", formatted, expected)


def test_floats_round_by_decimal_representation(spark):
    expected = {
        1.005: Decimal("1.01"),
        -2.675: Decimal("-2.68"),
        float("nan"): 0,
        1e16: 0,
        None: 0,
    }
    assert_expression_results(spark, "double", money.round_to_amount("x"), expected)


def test_timestamps_respect_offset_and_default_to_utc(spark):
    expected = {
        "2024-02-29T03:00:00+07:00": parse_utc("2024-02-28T20:00"),
        " 2024-02-29 03:00:00 ": parse_utc("2024-02-29T03:00"),
        "2024-02-29T23:59:59.999999Z": parse_utc("2024-02-29T23:59:59.999999"),
        "2024-02-29T00:00:00.5-15:59": parse_utc("2024-02-29T15:59:00.5"),
    }
    assert_expression_results(spark, "string", times.parse_instant("x"), expected)


def test_partial_and_invalid_timestamps_parse_as_null(spark):
    invalid = [
        "",
        "2024",
        "2024-01-01",
        "10:00:00",
        "2023-02-29T10:00:00",
        "2024-01-01T24:00:00",
        "2024-01-01T23:59:60",
        "2024-01-01T10:00:00+16:00",
        "2024-01-01T10:00:00.1234567",
    ]
    assert_expression_results(
        spark, "string", times.parse_instant("x"), dict.fromkeys(invalid)
    )


def test_calendar_day_starts_at_local_midnight(spark):
    expected_utc = {
        parse_utc("1969-12-31T23:59:59.9"): date(1969, 12, 31),
        parse_utc("2024-03-10"): date(2024, 3, 10),
    }
    assert_expression_results(spark, "timestamp", times.calendar_day("x"), expected_utc)

    expected_across_dst = {
        parse_utc("2024-03-10T04:59:59"): date(2024, 3, 9),
        parse_utc("2024-03-10T05:00:00"): date(2024, 3, 10),
        parse_utc("2024-03-11T04:00:00"): date(2024, 3, 11),
    }
    new_york_day = times.calendar_day("x", "America/New_York")
    assert_expression_results(spark, "timestamp", new_york_day, expected_across_dst)


def test_seconds_between_floors_positive_and_negative_intervals(spark):
    seconds_since_noon = times.seconds_between(lit(parse_utc("2024-01-01T12:00")), "x")
    expected = {
        parse_utc("2024-01-01T12:00:01.9"): 1,
        parse_utc("2024-01-01T11:59:59.9"): -1,
    }
    assert_expression_results(spark, "timestamp", seconds_since_noon, expected)


def test_day_duration_is_24_hours_across_dst_transition(spark):
    expected = {parse_utc("2024-03-09T12:00"): parse_utc("2024-03-10T12:00")}
    assert_expression_results(
        spark, "timestamp", times.add_duration("x", times.DAY), expected
    )


def test_csv_fields_preserve_empty_values_and_quoted_commas(spark):
    fields = transform(text.split_csv("x"), lambda field: text.unquote_csv(field))
    long_memo = 'a, "b" ' * 20_000
    expected = {
        "a,,c,": ["a", "", "c", ""],
        '"a,b","say ""hi""",""': ["a,b", 'say "hi"', ""],
        ' a ,5" nail,': [" a ", '5" nail', ""],
        'x,"' + long_memo.replace('"', '""') + '"': ["x", long_memo],
    }
    assert_expression_results(spark, "string", fields, expected)
