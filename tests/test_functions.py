"""Edge-case tests for column expressions."""

import math
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lakeworks.functions import dates, money, text
from lakeworks.functions.json_text import array_items, object_fields


@pytest.fixture
def check(frame):
    """Return a helper that tests a function of the ``ddl`` columns against ``(*inputs, expected)`` cases."""

    def assert_cases(func, ddl: str, *cases: tuple) -> None:
        df = frame(ddl, *(case[:-1] for case in cases))
        results = df.select(func(*map(col, df.columns))).collect()
        assert [
            (*case[:-1], result[0]) for case, result in zip(cases, results, strict=True)
        ] == list(cases)

    return assert_cases


def test_is_blank_matches_only_null_empty_or_spaces(check):
    check(
        text.is_blank,
        "v string",
        (None, True),
        ("", True),
        ("  ", True),
        ("\t", False),
        (" a", False),
    )


def test_parse_number_accepts_decimal_and_scientific_notation(check, frame):
    invalid = [
        (value, None)
        for value in ("", "tbd", "1,250.00", "$5", "12d", "3f", "0x1p3", "1.2.3")
    ]
    check(
        text.parse_number,
        "v string",
        (" 1.5\n", 1.5),
        ("1.25e4", 12500),
        ("Infinity", math.inf),
        *invalid
    )
    assert math.isnan(
        frame("v string", ("NaN",)).select(text.parse_number(col("v"))).first()[0]
    )


def test_strict_date_requires_valid_date_in_exact_format(check):
    invalid = [
        (value, None)
        for value in (
            "2025-3-7",
            "2025-02-30",
            " 2025-03-07",
            "2025-03-07\n",
            "2025-03-07 10:00",
        )
    ]
    check(dates.strict_date, "v string", ("2024-02-29", date(2024, 2, 29)), *invalid)


def test_lenient_date_defaults_missing_fields(check):
    valid = [
        (value, date(2025, 1, 1))
        for value in ("2025", "2025-1", " 2025-1-1 ", "2025-01-01T23:59:59")
    ]
    check(dates.lenient_date, "v string", ("14/01/2025", None), *valid)


def test_clock_hours_between_counts_hour_boundaries(check):
    end_time = datetime(2025, 7, 1, 6)
    hours_by_offset = {-1: 1, 0: 0, 59: 0, 60: -1, -1440: 24, -1441: 25}
    cases = [
        (end_time + timedelta(minutes=minutes), end_time, hours)
        for minutes, hours in hours_by_offset.items()
    ]
    check(dates.clock_hours_between, "a timestamp_ntz, b timestamp_ntz", *cases)


def test_seconds_between_ignores_dst_in_session_time_zone(check):
    dst_case = (
        datetime(2018, 11, 3, 23),
        datetime(2018, 11, 4, 2, 0, 0, 1),
        10800.000001,
    )
    check(dates.seconds_between, "a timestamp_ntz, b timestamp_ntz", dst_case)


def test_timestamp_literal_converts_aware_datetime_to_utc(spark):
    run_time = datetime(2025, 7, 1, 8, tzinfo=timezone(timedelta(hours=2)))
    assert spark.range(1).select(dates.timestamp_literal(run_time)).first()[
        0
    ] == datetime(2025, 7, 1, 6)


def test_only_converted_amounts_are_rounded(check):
    cases = [
        (100.0, "BRL", 17.7),
        (0.13, "EUR", 0.14),
        (1.005, "USD", 1.005),
        (9.0, "brl", 9.0),
        (9.0, None, 9.0),
    ]
    check(
        lambda amount, currency: money.to_usd(amount, currency, to_cents=True),
        "a double, c string",
        *cases
    )
    check(
        money.to_usd,
        "a double, c string",
        (100.0, "BRL", 100 / 5.65),
        (0.13, "EUR", 0.13 * 1.08),
    )


def test_cents_to_dollars_preserves_precision(check):
    min_long_case = (-(2**63), Decimal("-92233720368547758.08"))
    check(
        money.cents_to_dollars,
        "v long",
        min_long_case,
        (5, Decimal("0.05")),
        (None, None),
    )


def test_ratios_round_half_away_from_zero(check):
    ddl = "a decimal(12,2), b decimal(12,2)"
    check(
        money.loss_ratio,
        ddl,
        (395, 8, Decimal("49.38")),
        (-395, 8, Decimal("-49.38")),
        (1, -1, 0),
        (1, None, 0),
    )
    check(
        money.percentage,
        ddl,
        (1, 800, Decimal("0.13")),
        (1, -800, Decimal("-0.13")),
        (1, 0, None),
    )


def test_rounded_mean_avoids_double_rounding_for_large_groups(check):
    below_half_cent = (Decimal("4999999999.99"), 10**12, 0.0)
    half_cent_cases = [(Decimal("0.01"), 2, 0.01), (Decimal("-0.01"), 2, -0.01)]
    check(
        money.rounded_mean,
        "total decimal(38,18), n long",
        below_half_cent,
        *half_cent_cases,
        (0, 0, None)
    )


def test_decimal_sum_does_not_drop_or_double_round_finite_amounts(frame):
    def total(*amounts: float) -> float:
        df = frame("v double", *((amount,) for amount in amounts))
        return df.agg(
            money.round_to_cents(F.sum(money.to_decimal_amount(col("v"))))
        ).first()[0]

    assert [
        total(2e18, 5.0),
        total(0.004999999996),
        total(1.005, math.nan, math.inf, None),
    ] == [2e18, 0.0, 1.01]
    with pytest.raises(Exception, match="too large"):
        total(1e300)


def test_object_fields_requires_exactly_one_json_object(check):
    # The malformed lines are synthetic test data.
    invalid = [
        "",
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}]',
        "{}{}",
        "{},{}",
        "[{}]",
        "null",
        "7",
        '"a"',
        "{'a': 1}",
        None,
    ]
    valid = (
        ' {"a": "\\u00e9\\n", "b": null, "c": [1]}\r',
        {"a": "é\n", "b": None, "c": "[1]"},
    )
    check(
        object_fields,
        "v string",
        valid,
        ("{}", {}),
        *((line, None) for line in invalid)
    )


def test_array_items_returns_elements_as_strings(check):
    check(
        array_items,
        "v string",
        ('[{"a":1},null,2]', ['{"a":1}', None, "2"]),
        ("[]", []),
        ("{}", None),
        ("5", None),
    )
