from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr

from tillwise.functions import money, times
from tillwise.functions.segments import DEFAULT_RULES, SegmentRules
from tillwise.session import session_options


def evaluate(spark, expression, **columns):
    """Evaluate ``expression`` over the given columns and return its values as a list."""
    return [
        value
        for (value,) in spark.createDataFrame(pa.table(columns))
        .select(expression)
        .collect()
    ]


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.integers(-(10**15), 10**15), min_size=50, max_size=50))
def test_cents_conversion_is_exact(spark, amounts_in_cents):
    assert (
        evaluate(spark, money.cents("x"), x=[value / 100 for value in amounts_in_cents])
        == amounts_in_cents
    )


def test_divide_half_up_rounds_ties_away_from_zero(spark):
    cases = list(product([*range(-12, 13), 10**18 + 5], [1, 2, 3, 4, 10]))
    dividends, divisors = zip(*cases)
    actual = evaluate(
        spark, money.divide_half_up(col("a"), col("b")), a=dividends, b=divisors
    )
    assert actual == [
        int((Decimal(a) / b).to_integral_value(ROUND_HALF_UP)) for a, b in cases
    ]


def test_hour_of_day_parses_only_valid_times(spark):
    hours = {"0:00:00": "00", "9:05:07": "09", "23:59:59": "23"}
    hours |= dict.fromkeys(
        ["24:00:00", "009:05:07", "9:60:00", "9:05", "9:05:07\n", "9:05:07.5", "", None]
    )
    assert evaluate(spark, times.hour_of_day(col("x")), x=list(hours)) == list(
        hours.values()
    )


def test_timestamps_ignore_daylight_saving_time(spark):
    timestamp = times.epoch_second_to_timestamp(times.epoch_second("day", col("time")))
    with session_options(spark, {"spark.sql.session.timeZone": "Europe/Warsaw"}):
        actual = evaluate(
            spark,
            timestamp,
            day=[date(2024, 3, 31), date(1969, 12, 31)],
            time=["2:30:00", "23:59:59"],
        )
    assert actual == [datetime(2024, 3, 31, 2, 30), datetime(1969, 12, 31, 23, 59, 59)]


def test_period_start_rejects_unknown_period():
    with pytest.raises(ValueError, match="hourly"):
        times.period_start("sale_date", "hourly")


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (
            DEFAULT_RULES.age_group,
            {
                17: "18-24",
                24: "18-24",
                25: "25-34",
                34: "25-34",
                35: "35-44",
                44: "35-44",
            }
            | {
                45: "45-54",
                54: "45-54",
                55: "55-64",
                64: "55-64",
                65: "65+",
                None: "65+",
            },
        ),
        (
            DEFAULT_RULES.recency_score,
            {-1: 5, 30: 5, 31: 4, 60: 4, 61: 3, 90: 3, 91: 2, 180: 2, 181: 1, None: 1},
        ),
        (
            DEFAULT_RULES.frequency_score,
            {2: 1, 3: 2, 4: 2, 5: 3, 6: 3, 7: 4, 9: 4, 10: 5},
        ),
        (
            DEFAULT_RULES.monetary_score,
            {
                None: 1,
                9999: 1,
                10000: 2,
                19999: 2,
                20000: 3,
                49999: 3,
                50000: 4,
                99999: 4,
                100000: 5,
            },
        ),
        (
            DEFAULT_RULES.value_tier,
            {
                None: "Very Low Value",
                19999: "Very Low Value",
                20000: "Low Value",
                49999: "Low Value",
            }
            | {50000: "Medium Value", 99999: "Medium Value", 100000: "High Value"},
        ),
    ],
)
def test_segment_rule_boundaries(spark, rule, expected):
    assert evaluate(spark, rule(col("x")), x=list(expected)) == list(expected.values())


@pytest.mark.parametrize(
    ("rules", "occurs"),
    [(DEFAULT_RULES, False), (SegmentRules(rfm_segments=((9, "Good"),)), True)],
)
def test_at_risk_segment_is_reachable_only_with_higher_min_threshold(
    spark, rules, occurs
):
    recency, frequency, monetary = zip(*product(range(1, 6), repeat=3))
    segment = rules.rfm_segment(expr("r + f + m"), col("r"), col("m"))
    assert (
        "At Risk" in evaluate(spark, segment, r=recency, f=frequency, m=monetary)
    ) == occurs
