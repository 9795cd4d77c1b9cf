"""Test column expressions on hand-picked and generated inputs. Invalid values are synthetic."""

import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, lit, make_dt_interval, struct

from starmart.functions import calendar, text
from starmart.functions.delivery import lateness_label
from starmart.functions.geo import great_circle_km
from starmart.functions.parsing import read_double, read_money, read_time, read_whole
from starmart.sources.literal import create_literal_df


@pytest.fixture
def x(spark):
    return col("x")


def evaluate(spark, expression, values, data_type="string") -> list:
    df = create_literal_df(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def assert_evaluates_to(spark, expression, cases: dict, data_type="string") -> None:
    assert (
        dict(zip(cases, evaluate(spark, expression, cases, data_type), strict=True))
        == cases
    )


def test_integer_parsing(spark):
    valid = {
        "01310": 1310,
        " 12.0 ": 12,
        "12.": 12,
        "1e3": 1000,
        "+.5E1": 5,
        "1200e-2": 12,
        "-0": 0,
        "0e99999999999": 0,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808.000": -(2**63),
        "0" * 50 + "7": 7,
    }
    invalid = [
        None,
        "",
        " ",
        ".",
        "x",
        "12.5",
        "1,0",
        "1 0",
        "\t1",
        "1\n",
        "١٢",
        "0x1F",
        "1d",
    ]
    invalid += [
        "9223372036854775808",
        "1." + "0" * 45 + "1",
        "1e-40",
        "1e2147483647",
        "NaN",
    ]
    invalid += [
        "0." + "9" * 19,
        "0." + "9" * 25,
        "1." + "0" * 17 + "1",
        "1e-99999",
        "1..0",
    ]
    assert_evaluates_to(spark, read_whole("x"), valid | dict.fromkeys(invalid))


def test_money_parsing(spark):
    valid = {
        "84.9": "84.90",
        " 1.005 ": "1.01",
        "-1.005": "-1.01",
        "0.005": "0.01",
        "0.0049999999999999999999999999999999999999999": "0.00",
        "1.5e2": "150.00",
        "1e-999999999": "0.00",
        "9999999999999999.99": "9999999999999999.99",
    }
    invalid = [
        None,
        "",
        "84,90",
        "$ 5",
        "--",
        "Infinity",
        "1e16",
        "9999999999999999.995",
    ]
    cases = {raw: Decimal(value) for raw, value in valid.items()} | dict.fromkeys(
        invalid
    )
    assert_evaluates_to(spark, read_money("x"), cases)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.from_regex(
            r" ?[+-]?[0-9]{0,21}\.?[059]{0,5}(e[+-]?[0-9]{1,2})? ?", fullmatch=True
        ),
        min_size=40,
    )
)
def test_numeric_parsing_matches_exact_decimal_arithmetic(spark, texts):
    numbers = {raw: Decimal(raw) for raw in texts if re.match(r" ?[+-]?\.?\d", raw)}
    integers = {
        raw: n for raw, n in numbers.items() if n == int(n) and -(2**63) <= n < 2**63
    }
    assert_evaluates_to(spark, read_whole("x"), dict.fromkeys(texts) | integers)
    limit = Decimal("9999999999999999.995")
    cent = Decimal("0.01")
    amounts = {
        raw: n.quantize(cent, ROUND_HALF_UP)
        for raw, n in numbers.items()
        if abs(n) < limit
    }
    assert_evaluates_to(spark, read_money("x"), dict.fromkeys(texts) | amounts)


def test_double_parsing_accepts_only_finite_values(spark):
    cases = {"-1.5E-3": -0.0015, "NaN": None, "inf": None, "1e999": None, "1f": None}
    assert_evaluates_to(spark, read_double("x"), cases)


def test_timestamp_parsing(spark):
    valid = {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        " 2023-03-27T14:05:00  ": datetime(2023, 3, 27, 14, 5),
        "0001-01-01": datetime(1, 1, 1),
        "9999-12-31 ": datetime(9999, 12, 31),
    }
    invalid = [None, "", "2023", "2023-3-7", "0000-01-01", "2023-02-30 10:15:00", "now"]
    invalid_times = [
        "24:00:00",
        "10:60:00",
        "10:15:60",
        "10:15",
        "10:15:00Z",
        "10:15:00.5",
        "10:15:00\n",
    ]
    invalid += [f"2023-03-27 {time}" for time in invalid_times]
    assert_evaluates_to(spark, read_time("x"), valid | dict.fromkeys(invalid))


def test_time_of_day_boundaries(spark, x):
    cases = {4: "Night", 5: "Morning", 11: "Morning", 12: "Afternoon", 16: "Afternoon"}
    cases |= {17: "Evening", 20: "Evening", 21: "Night", None: None}
    assert_evaluates_to(spark, calendar.time_of_day(x), cases, "int")


def test_lateness_is_floored_elapsed_time(spark, x):
    estimate = lit("2024-01-10 12:00:00").cast("timestamp_ntz")
    days = calendar.elapsed_days(estimate, estimate + make_dt_interval(hours=x))
    cases = {
        -1: (-1, "On Time"),
        23: (0, "On Time"),
        24: (1, "1–7 days late"),
        191: (7, "1–7 days late"),
        192: (8, "7+ days late"),
        None: (None, None),
    }
    assert_evaluates_to(spark, struct(days, lateness_label(days)), cases, "int")


@pytest.mark.parametrize(
    ("zone", "skipped", "weekday"),
    [
        ("America/Sao_Paulo", datetime(2017, 10, 15, 0, 30, 9), "Sunday"),
        ("Pacific/Apia", datetime(2011, 12, 30, 0, 30, 9), "Friday"),
    ],
)
def test_timestamps_in_session_time_zone_gap_are_not_shifted(
    spark, x, configure, zone, skipped, weekday
):
    configure({"spark.sql.session.timeZone": zone})
    parts = struct(
        calendar.time_key(x),
        calendar.date_key(x),
        calendar.hour_start(x),
        calendar.month_start(x),
        calendar.day_name(x.cast("date")),
        calendar.elapsed_seconds(x, x + expr("INTERVAL 48 HOURS")),
    )
    expected = (
        3009,
        int(f"{skipped:%Y%m%d}"),
        skipped.replace(minute=0, second=0),
        date(skipped.year, skipped.month, 1),
        weekday,
        48 * 3600,
    )
    assert_evaluates_to(spark, parts, {skipped: expected}, "timestamp_ntz")


def test_tokenization_blank_detection_and_normalization(spark, x):
    assert_evaluates_to(
        spark,
        text.tokenize_words(x),
        {"Não-é 10x ÓTIMO!": ["não", "é", "x", "ótimo"], "1": []},
    )
    assert_evaluates_to(
        spark, text.is_blank(x), {"": True, "\t\r\n\xa0": True, " a": False, None: None}
    )
    spellings = ["São Luís", " SA\u0303O\xa0\tLUI\u0301S\n", "sao luis"]
    assert_evaluates_to(
        spark,
        text.normalize_text(x),
        dict.fromkeys(spellings, "sao luis") | {None: None},
    )


def test_great_circle_distance(spark):
    pairs = [
        (0.0, 179.5, 0.0, -179.5),
        (12.3, 4.5, 12.3, 4.5),
        (30.0, 10.0, -30.0, -170.0),
    ]
    df = create_literal_df(spark, pairs, "a double, b double, c double, d double")
    distances = [row[0] for row in df.select(great_circle_km(*"abcd")).collect()]
    assert distances == [pytest.approx(111.194927), 0.0, pytest.approx(20015.0868)]
