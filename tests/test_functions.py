"""Tests for scalar and aggregate expression helpers. The malformed input strings are synthetic."""

import math
from datetime import date, datetime, timedelta

import pytest

from ledgercast.config import Settings
from ledgercast.errors import SettingsError
from ledgercast.functions import calendar, ids, numbers, text
from ledgercast.functions.sql import literal
from tests.builders import make_df
from tests.compare import assert_rows


def assert_expression_results(spark, expression, expected, input_type="string"):
    df = make_df(
        spark, f"x {input_type}", [(value,) for value in expected]
    ).repartition(1)
    assert_rows(df.selectExpr("x", expression), expected.items())


def test_literals_round_trip_through_sql(spark):
    values = [
        "it's \\ ${spark.master} \n ř",
        2**62,
        -0.1,
        1e-300,
        True,
        None,
        date(1999, 12, 31),
    ]
    values += [datetime(2026, 3, 8, 2, 30, 0, 5), timedelta(days=14, microseconds=1)]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_blanks_and_placeholders_are_null(spark):
    expected = {
        " a b\t": "a b",
        "\xa0?\u3000": None,
        "": None,
        None: None,
        "NA": "NA",
        "\u200b": "\u200b",
    }
    assert_expression_results(spark, text.blank_to_null("x"), expected)


def test_codes_are_trimmed_but_case_sensitive(spark):
    expected = {"B": 2, "\tA ": 1, "a": 0, "A B": 0, "?": None, " ": None, None: None}
    assert_expression_results(spark, text.code_index("x", ["A", "B"]), expected)


def test_number_parsing_is_strict(spark):
    malformed = [
        "1.250,50",
        "NaN",
        "Infinity",
        "1e3",
        "1d",
        ".5",
        "5.",
        "3 400",
        "١٢",
        "1234567890123",
        "--1",
    ]
    expected = {
        "\xa0-17.30 ": -17.3,
        "+007": 7.0,
        "999999999999.99": 999999999999.99,
        "?": None,
        None: None,
    }
    assert_expression_results(
        spark, text.to_number("x"), expected | dict.fromkeys(malformed, math.nan)
    )
    assert_expression_results(
        spark, text.to_number("x", whole=True), {"24.00": 24.0, "24.01": math.nan}
    )


def test_dates_are_parsed_from_first_six_digits(spark):
    invalid_dates = [
        "970229",
        "961301",
        "940400",
        " 950612",
        "9507",
        "96-3-1",
        "95061 ",
        "000229",
        "",
        None,
    ]
    expected = {"960229 00:00:00": date(1996, 2, 29), "000101": date(1900, 1, 1)}
    assert_expression_results(
        spark, text.to_date("x"), expected | dict.fromkeys(invalid_dates)
    )


def test_birth_date_and_gender_are_parsed_from_birth_number(spark):
    dates = {
        "706213": date(1970, 12, 13),
        "705101": date(1970, 1, 1),
        "450204": date(1945, 2, 4),
    }
    assert_expression_results(
        spark,
        text.birth_date("x"),
        dates | dict.fromkeys(["705001", "706301", "70xx01"]),
    )
    assert_expression_results(spark, text.gender("x"), {"706213": "F", "450204": "M"})


def test_id_encodings_round_trip_and_preserve_order(spark):
    sorted_ids = [
        "0",
        "00",
        "0" * 18,
        "0" * 17 + "1",
        "1",
        "007",
        "07",
        "7",
        "10",
        "9" * 17,
        "9" * 17 + "8",
        "9" * 18,
    ]
    df = make_df(spark, "x string", [(value,) for value in reversed(sorted_ids)])
    encoded = df.selectExpr(
        ids.id_order("x"), ids.unpack_id(ids.encode_id("x"))
    ).collect()
    assert [value for _, value in sorted(encoded)] == sorted_ids
    assert len({sort_key for sort_key, _ in encoded}) == len(sorted_ids)


def test_money_sum_is_exact(spark):
    def sum_amounts(amounts):
        df = make_df(spark, "x double", [(amount,) for amount in amounts])
        return df.selectExpr(numbers.money_sum(numbers.to_micros("x"))).first()[0]

    assert sum_amounts([0.1, 0.2]) == 0.3
    assert sum_amounts([999999999999.99, -500000000000.0, -499999999999.99]) == 0
    assert sum_amounts([999999999999.0] * 100) == pytest.approx(
        99999999999900.0, rel=1e-15
    )


def test_to_cents_rounds_half_to_even(spark):
    assert_expression_results(
        spark,
        numbers.to_cents(numbers.to_micros("x")),
        {1.005: 100, 1.015: 102, -0.125: -12},
        "double",
    )


def test_month_end_offset_and_month_label(spark):
    assert_expression_results(
        spark,
        calendar.month_end_offset("x", 1),
        {date(1995, 2, 28): date(1995, 3, 31)},
        "date",
    )
    assert_expression_results(
        spark, calendar.month_label("x"), {date(1998, 12, 31): "dez/1998"}, "date"
    )


def test_epoch_seconds_ignores_session_time_zone(spark):
    assert_expression_results(
        spark,
        calendar.epoch_seconds("x"),
        {datetime(1970, 1, 2, 0, 0, 0, 500_000): 86400.5},
        "timestamp_ntz",
    )


def test_settings_load_from_toml():
    settings = Settings.from_toml("[monitoring]\ncooldown_days = 7")
    assert settings.monitoring.cooldown == timedelta(days=7)
    assert settings.split == Settings().split


@pytest.mark.parametrize(
    "toml",
    ["[monitor]\nx = 1", "[split]\ntrain = 0.5", "[split]\ntrain_end = 0.95", "[split"],
)
def test_invalid_settings_are_rejected(toml):
    with pytest.raises(SettingsError):
        Settings.from_toml(toml)
