"""Test column functions against known cases and Python reference implementations. All malformed text is synthetic."""

from __future__ import annotations

import random
import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql.functions import lit

from tallyhouse import functions as rules
from tests.conftest import create_session
from tests.snapshots import make_df

SESSION_CONFIGS = {
    "ansi": {
        "spark.sql.ansi.enabled": "true",
        "spark.sql.session.timeZone": "America/Los_Angeles",
    },
    "legacy": {
        "spark.sql.ansi.enabled": "false",
        "spark.sql.legacy.timeParserPolicy": "LEGACY",
        "spark.sql.session.timeZone": "Asia/Kolkata",
    },
}

DATE_CASES = {
    "2/8/16": date(2016, 8, 2),
    " 02/08/16 ": date(2016, 8, 2),
    "21/6/65": date(1965, 6, 21),
    "15/3/40": date(1940, 3, 15),
    "31/12/25": date(2025, 12, 31),
    "1/1/26": date(1926, 1, 1),
    "29/2/00": date(2000, 2, 29),
    "29/2/28": date(1928, 2, 29),
    "29/2/2400": date(2300, 2, 28),
    "1/1/1800": date(1800, 1, 1),
    "10/10/1582": date(1582, 10, 10),
    "1/1/0001": date(1, 1, 1),
    "1/1/2030": date(1930, 1, 1),
    "1/1/2200": date(2100, 1, 1),
    **dict.fromkeys(
        ["29/2/01", "29/2/2100", "31/2/16", "1/13/16", "1/1/5", "1/1/0000"]
    ),
    **dict.fromkeys(["2/8/16 10:00", "2/8/16\n", "nan", "", None]),
}

TIME_CASES = {
    "141103": "14:11:03",
    "91103": "09:11:03",
    "5": "00:00:05",
    "0": "00:00:00",
    "235959": "23:59:59",
    "1411039": "14:11:03",
} | dict.fromkeys(
    ["240000", "126000", "120060", "12345x", " 91103", "1234\n", "٣٣", None]
)

MONEY = {
    "25": "25.00",
    "1.005": "1.01",
    "-1.005": "-1.01",
    "-0.001": "0.00",
    "1e3": "1000.00",
    "5e-3": "0.01",
    " 7.5 ": "7.50",
    ".5": "0.50",
    "+5.": "5.00",
    "0e999": "0.00",
    "1e-999999999": "0.00",
    "9999999999999999.994": "9999999999999999.99",
    "0" * 60 + "1.5": "1.50",
    **dict.fromkeys(["9999999999999999.995", "1e16", "1e2147483647"]),
    **dict.fromkeys(["nan", "1,000.00", "INR 25", "1d", "\t5", "٣", ".", "", None]),
}

DOLLAR_CASES = {
    "$2143": 2143,
    "$-8019": -8019,
    "-$8019": -8019,
    "$$5": 5,
    " 42 ": 42,
    "$12.99": 12,
    "-12.99": -12,
    "7.": 7,
    "-2147483648": -(2**31),
} | dict.fromkeys(["$1,234", "1e3", ".5", "$", "2147483648", "5\n", "", None])


@pytest.fixture(scope="module", params=SESSION_CONFIGS)
def session(request, spark):
    return create_session(spark, SESSION_CONFIGS[request.param])


def apply_column_function(spark, func, values, dtype: str = "string") -> dict:
    df = make_df(spark, f"value {dtype}", [(value,) for value in values])
    return dict(
        zip(
            values,
            df.select(func("value").alias("result")).toArrow()["result"].to_pylist(),
        )
    )


def test_date_parsing(session):
    assert apply_column_function(session, rules.read_date, DATE_CASES) == DATE_CASES
    assert (
        apply_column_function(
            session,
            lambda text: rules.roll_back_century(rules.parse_day_first(text)),
            DATE_CASES,
        )
        == DATE_CASES
    )


def test_latest_year_is_configurable(spark):
    expected = {"1/1/26": date(2026, 1, 1), "1/1/31": date(1931, 1, 1)}
    assert (
        apply_column_function(
            spark, lambda text: rules.read_date(text, latest_year=2030), expected
        )
        == expected
    )


def test_time_parsing(session):
    assert apply_column_function(session, rules.clock_time, TIME_CASES) == TIME_CASES


def test_money_parsing(session):
    assert apply_column_function(session, rules.read_money, MONEY) == {
        text: value and Decimal(value) for text, value in MONEY.items()
    }


def test_stored_money_rounds_shortest_decimal_representation(session):
    expected = {
        1.005: Decimal("1.01"),
        2.675: Decimal("2.68"),
        -0.125: Decimal("-0.13"),
        1e-9: 0,
        1e16: None,
        float("inf"): None,
    }
    assert (
        apply_column_function(session, rules.stored_money, expected, "double")
        == expected
    )


def test_dollar_parsing(session):
    assert (
        apply_column_function(session, rules.read_dollars, DOLLAR_CASES) == DOLLAR_CASES
    )


def test_floor_divide(session):
    numbers = [0, 364, 365, 4918, -1, -365, -366, 2**31 - 1, -(2**31)]
    assert apply_column_function(
        session, lambda n: rules.floor_divide(n, 365), numbers, "int"
    ) == {n: n // 365 for n in numbers}


def test_recode_requires_exact_match(session):
    expected = {"M": "Male", "F": "Female", "m": "Other", " M ": "Other", None: "Other"}
    assert (
        apply_column_function(
            session,
            lambda code: rules.recode(code, {"M": "Male", "F": "Female"}, "Other"),
            expected,
        )
        == expected
    )


def test_only_trailing_spaces_beyond_max_length_are_truncated(spark):
    expected = {
        "ab ": "ab ",
        "ab    ": "ab ",
        "abcd  ": "abcd",
        "𠮷𠮷𠮷 ": "𠮷𠮷𠮷",
        "abc\t": "abc\t",
        None: None,
    }
    assert (
        apply_column_function(spark, lambda text: rules.cut_padding(text, 3), expected)
        == expected
    )
    too_long = apply_column_function(
        spark, lambda text: rules.exceeds(text, 3), expected
    )
    assert [text for text, is_too_long in too_long.items() if is_too_long] == [
        "abcd  ",
        "abc\t",
    ]


def test_timestamps_ignore_daylight_saving(session):
    df = make_df(session, "day date", [(date(2024, 3, 10),)])
    timestamp = rules.packed_moment("day", lit("23005"))
    columns = [
        timestamp,
        rules.clock_moment("day", lit("02:30:05")),
        rules.start_of_hour(timestamp),
        rules.epoch_seconds(timestamp),
    ]
    expected = datetime(2024, 3, 10, 2, 30, 5)
    expected_seconds = (expected - datetime(1970, 1, 1)).total_seconds()
    assert tuple(df.select(*columns).first()) == (
        expected,
        expected,
        datetime(2024, 3, 10, 2),
        expected_seconds,
    )


def test_completed_years_increments_on_anniversary(spark):
    expected = {date(2023, 2, 28): 22, date(2023, 3, 1): 23, date(2024, 2, 29): 24}
    assert (
        apply_column_function(
            spark,
            lambda day: rules.completed_years(lit(date(2000, 2, 29)), day),
            expected,
            "date",
        )
        == expected
    )


def random_strings(tokens: list[str], count: int = 20_000) -> set[str]:
    rng = random.Random(1)
    return {"".join(rng.choices(tokens, k=rng.randint(1, 7))) for _ in range(count)}


def test_money_parsing_matches_reference_on_random_strings(spark):
    def reference_parse_money(text: str):
        if not re.fullmatch(
            r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text
        ):
            return None
        mantissa, _, exponent = text.strip().lower().partition("e")
        with localcontext(prec=400):
            value = Decimal(mantissa).scaleb(max(-150, min(150, int(exponent or 0))))
            rounded = value.quantize(Decimal("0.01"), ROUND_HALF_UP)
        return rounded if abs(rounded) < 10**16 else None

    texts = random_strings(
        ["0", "1", "5", "49", "995", "99999999", ".", ".", "-", "+", "e", " ", ","]
    )
    assert apply_column_function(spark, rules.read_money, texts) == {
        text: reference_parse_money(text) for text in texts
    }


def test_date_parsing_matches_reference_on_random_strings(spark):
    def reference_parse_date(text: str):
        if not (
            match := re.fullmatch(
                r" *([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}|[0-9]{4}) *", text
            )
        ):
            return None
        day, month, year = (int(part) for part in match.groups())
        year += 2000 if len(match[3]) == 2 else 0
        try:
            parsed = date(year, month, day)
        except ValueError:
            return None
        return (
            parsed
            if year <= 2025
            else date(
                year - 100, month, 28 if (day, month, year % 400) == (29, 2, 0) else day
            )
        )

    texts = random_strings(
        ["0/", "2/", "2/", "12/", "29/", "31/", "00", "24", "25", "26", "1", " "],
        60_000,
    )
    assert apply_column_function(spark, rules.read_date, texts) == {
        text: reference_parse_date(text) for text in texts
    }
