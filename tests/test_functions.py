from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from keelwatch.functions import clock, numbers, text
from keelwatch.functions.clock import DAY, HOUR, MICROSECOND
from keelwatch.plans.health import failure_probability, risk_class
from keelwatch.plans.panel import as_percent, availability_band
from tests.building import NOW, values


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates an expression for each input value, exposed as column `x`."""

    def evaluate(expression, inputs):
        df = spark.range(1).select(
            F.posexplode(F.lit(list(inputs))).alias("position", "x")
        )
        return [
            result
            for _, result in values(df.select("position", expression.alias("result")))
        ]

    return evaluate


def test_non_finite_numbers_become_null(apply):
    assert apply(
        numbers.finite_or_null("x"),
        [float("nan"), float("inf"), -float("inf"), None, -1.5],
    ) == [*[None] * 4, -1.5]


def test_round_half_up_rounds_ties_away_from_zero_despite_float_error(apply):
    inputs = [1.005, -1.005, 2.675, 1.00499999, 0.125, 1e300]
    assert apply(numbers.round_half_up(F.col("x"), 2), inputs) == [
        1.01,
        -1.01,
        2.68,
        1.0,
        0.13,
        1e300,
    ]
    assert str(apply(numbers.round_half_up(F.col("x"), 2), [-0.001])) == "[0.0]"


def test_rounded_ratio_avoids_double_rounding(apply):
    totals = [Decimal("500000.00"), Decimal("499999.99"), Decimal("-500000.00"), None]
    assert apply(numbers.rounded_ratio(F.col("x"), F.lit(10_000_000), 1), totals) == [
        0.1,
        0.0,
        -0.1,
        None,
    ]
    assert apply(numbers.rounded_ratio(F.lit(1), F.col("x"), 1), [0]) == [None]


@pytest.mark.usefixtures("strained")
def test_dates_and_windows_ignore_session_time_zone(apply):
    timestamps = [
        datetime(2025, 6, 1, 2, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 23, tzinfo=UTC),
    ]
    assert apply(clock.utc_date("x"), timestamps) == [
        date(2025, 6, 1),
        date(1969, 12, 31),
    ]
    assert apply(clock.local_date("x", "America/Sao_Paulo"), timestamps) == [
        date(2025, 5, 31),
        date(1969, 12, 31),
    ]
    assert [
        start.hour for start in apply(clock.window_start("x", 6 * HOUR), timestamps)
    ] == [0, 18]


def test_count_cutoffs_before_excludes_cutoff_equal_to_timestamp(apply):
    timestamps = [
        NOW - 99 * DAY,
        NOW,
        NOW + MICROSECOND,
        NOW + DAY,
        NOW + 99 * DAY,
        None,
    ]
    assert apply(clock.count_cutoffs_before("x", NOW, 3), timestamps) == [
        0,
        0,
        1,
        1,
        3,
        3,
    ]


def test_subtract_years_clamps_leap_day_to_february_28():
    assert clock.subtract_years(datetime(2024, 2, 29, tzinfo=UTC), 3) == datetime(
        2021, 2, 28, tzinfo=UTC
    )


def test_search_is_case_insensitive_and_accent_sensitive(apply):
    titles = ["ALTA VIBRAÇÃO", "vibracao", "vibração", None]
    assert apply(text.mentions(["x"], "vibração"), titles) == [True, False, False, None]


def test_search_wildcards_are_opt_in(apply):
    titles = ["a_b 100% (x)", "a-b 100\nand (x)"]
    assert apply(text.mentions(["x"], "a_b 100% (x"), titles) == [True, False]
    assert apply(text.mentions(["x"], "a_b 100% (x", wildcards=True), titles) == [
        True,
        True,
    ]


def test_parse_json_string_array_accepts_only_valid_arrays(apply):
    # Synthetic inputs, intentionally malformed.
    malformed = ['["a"', '["a"] and more', "['a']", '"a"', '{"a": "b"}', "null", ""]
    assert apply(text.parse_json_string_array("x"), malformed) == [None] * len(
        malformed
    )
    assert apply(
        text.parse_json_string_array("x"), [' ["G\\u00e1s", null, "a"] ', "[]"]
    ) == [["Gás", "a"], []]


def test_business_number_is_zero_padded_without_truncation(apply):
    assert apply(
        text.format_business_number("OS", F.lit(2025), F.col("x"), 6), [42, 1234567]
    ) == [
        "OS-2025-000042",
        "OS-2025-1234567",
    ]


def test_risk_class_lower_bounds_are_inclusive(apply):
    scores = [39.9, 40.0, 59.9, 60.0, 79.9, 80.0, None]
    assert apply(risk_class(F.col("x")), scores) == [
        "CRITICO",
        "ALTO",
        "ALTO",
        "MEDIO",
        "MEDIO",
        "BAIXO",
        None,
    ]
    assert apply(failure_probability(F.col("x")), [0.0, 45.0, 100.0]) == [
        0.996,
        0.5,
        0.001,
    ]


def test_availability_is_banded_as_a_percentage(apply):
    bands = apply(
        availability_band(as_percent(F.col("x"))), [95.0, 0.9, 89.99, -3.0, None]
    )
    assert bands == ["good", "warning", "bad", "bad", "unknown"]


def test_round_half_up_handles_large_magnitudes(apply):
    assert apply(
        numbers.round_half_up(F.col("x"), 3), [20000.0625, -20000.0625, 1e306]
    ) == [20000.063, -20000.063, 1e306]
    assert apply(numbers.round_half_up(F.col("x"), 2), [999999.125]) == [999999.13]


def test_parse_json_string_array_rejects_json_injection(apply):
    # Synthetic inputs, intentionally malformed.
    payloads = [
        '["a"],"x":1',
        '["b"],"whole":true} junk',
        '["a"],["b"]',
        '["a"]]',
        '["a"],["b"]] junk',
        '["a"] ["b"]',
    ]
    assert apply(text.parse_json_string_array("x"), payloads) == [None] * len(payloads)
