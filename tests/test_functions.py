import random
from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tests.helpers import at, collect_as_dict
from tillmark.functions.amounts import (
    difference,
    exact_mean,
    exact_sum,
    safe_divide,
    sum_or_zero,
)
from tillmark.functions.dates import (
    elapsed,
    hour_start,
    timestamp_literal,
    period_start,
    elapsed_whole_units,
)
from tillmark.functions.keys import surrogate_key
from tillmark.functions.parsing import (
    read_bigint,
    read_date,
    read_double,
    read_timestamp,
)
from tillmark.functions.text import phrases, words
from tillmark.operators.frames import create_local_df

# The malformed inputs below are synthetic test data.
PARSER_CASES = {
    read_bigint: {
        " -12 ": -12,
        "+007": 7,
        "9223372036854775807": 2**63 - 1,
        **dict.fromkeys(
            [
                "9223372036854775808",
                "12.0",
                "0x1A",
                "#4471",
                "1 2",
                "12\n",
                "\t12",
                "١٢",
                "",
                None,
            ]
        ),
    },
    read_double: {
        "4.50": 4.5,
        " -1E3": -1000.0,
        ".5": 0.5,
        "5.": 5.0,
        **dict.fromkeys(
            [
                "$4.50",
                "1,000.00",
                "NaN",
                "Infinity",
                "1e999",
                "1d",
                "1f",
                "0x1p3",
                ".",
                "",
                None,
            ]
        ),
    },
    read_date: {
        " 2024-02-29 ": date(2024, 2, 29),
        **dict.fromkeys(
            [
                "2025-02-29",
                "2025",
                "2025-1-1",
                "2025-01-01 00:00:00",
                "0000-01-01",
                "",
                None,
            ]
        ),
    },
    read_timestamp: {
        "2025-03-09": at("2025-03-09"),
        "2025-03-09 02:30:00": at("2025-03-09 02:30"),
        "2025-03-09T02:30:00.000001Z": at("2025-03-09 02:30:00.000001"),
        " 2025-03-09 02:30:00.5 UTC ": at("2025-03-09 02:30:00.500"),
        "2025-10-31T23:30:00-05:00": at("2025-11-01 04:30"),
        "2025-01-01 00:15:00+05:30": at("2024-12-31 18:45"),
        "2025-01-01 00:15:00-00:30": at("2025-01-01 00:45"),
        **dict.fromkeys(
            [
                "2025",
                "2025-02-30 10:00:00",
                "2025-01-01 24:00:00",
                "2025-01-01 10:00:60",
                "now",
            ]
        ),
        **dict.fromkeys(
            ["2025-01-01 10:00", "2025-01-01Z", "2025-01-01 10:00:00.1234567", "", None]
        ),
        **dict.fromkeys(
            [
                "2025-01-01 10:00:00 CET",
                "2025-01-01 10:00:00+05:99",
                "2025-01-01 10:00:00+0530",
            ]
        ),
    },
}


def evaluate_column(spark, column):
    return spark.range(1).select(column).first()[0]


@pytest.mark.parametrize("reader", PARSER_CASES, ids=lambda reader: reader.__name__)
def test_parses_valid_text_and_returns_null_for_malformed_text(spark, reader):
    df = create_local_df(
        spark, [(text,) for text in PARSER_CASES[reader]], "text string"
    )
    assert (
        collect_as_dict(df.withColumn("value", reader(F.col("text"))), "text", "value")
        == PARSER_CASES[reader]
    )


@pytest.mark.parametrize(
    ("moment", "grain", "start"),
    [
        ("2025-08-16 23:59", "week", "2025-08-10"),
        ("2025-08-17 00:00", "week", "2025-08-17"),
        ("2025-08-31 23:59", "month", "2025-08-01"),
        ("2025-12-31 23:59", "quarter", "2025-10-01"),
        ("2025-12-31 23:59", "year", "2025-01-01"),
    ],
)
def test_period_start_truncates_to_grain_with_weeks_starting_sunday(
    spark, moment, grain, start
):
    assert evaluate_column(
        spark, period_start(timestamp_literal(at(moment)), grain)
    ) == date.fromisoformat(start)


def test_elapsed_days_truncate_duration_toward_zero(spark):
    start_ts, next_day_ts, later_ts = (
        timestamp_literal(at(text))
        for text in ("2025-01-01 23:00", "2025-01-02 01:00", "2025-01-03 22:00")
    )
    durations = [
        elapsed_whole_units(start_ts, next_day_ts, "day"),
        elapsed_whole_units(later_ts, start_ts, "day"),
    ]
    assert evaluate_column(spark, F.array(*durations)) == [0, -1]


def test_ignores_daylight_saving_in_session_timezone(spark):
    dst_gap_ts = timestamp_literal(at("2025-03-09 02:30"))
    next_day_ts = timestamp_literal(at("2025-03-10 03:00"))
    assert evaluate_column(spark, elapsed(dst_gap_ts, next_day_ts, "hour")) == 24.5
    assert evaluate_column(spark, hour_start(dst_gap_ts)) == at("2025-03-09 02:00")


def test_converts_timezone_aware_datetime_to_utc(spark):
    assert evaluate_column(
        spark,
        timestamp_literal(datetime(2025, 1, 1, 2, tzinfo=timezone(timedelta(hours=3)))),
    ) == at("2024-12-31 23")


def test_exact_sum_matches_decimal_sum_regardless_of_partitioning(spark):
    rng = random.Random(1)
    amounts = [Decimal(rng.randint(-(10**7), 10**8)) / 100 for _ in range(5000)]
    df = create_local_df(
        spark, [(float(amount),) for amount in amounts], "amount double"
    )
    for num_partitions in (1, 7):
        assert df.repartition(num_partitions).agg(exact_sum("amount")).first()[
            0
        ] == float(sum(amounts))


def test_exact_aggregates_preserve_very_small_and_very_large_values(spark):
    df = create_local_df(
        spark, [(1e-9, 1e200), (2e-9, 2e200), (None, None)], "fine double, large double"
    )
    assert df.agg(exact_sum("fine"), exact_mean("large")).first() == pytest.approx(
        (3e-9, 1.5e200), rel=1e-12, abs=0
    )


def test_aggregates_handle_all_null_input(spark):
    df = create_local_df(spark, [(None,)], "amount double")
    assert df.agg(
        exact_sum("amount"), exact_mean("amount"), sum_or_zero("amount")
    ).first() == (None, None, 0.0)


def test_ratios_round_half_away_from_zero(spark):
    pairs = [
        (Decimal(cents) / 100, Decimal(divisor) / 100)
        for cents in range(-300, 300)
        for divisor in (8, 160, 800, 3200)
    ]
    df = create_local_df(
        spark,
        [(i, float(a), float(b)) for i, (a, b) in enumerate(pairs)],
        "i int, a double, b double",
    )
    expected = {
        i: float((a / b).quantize(Decimal("0.0001"), ROUND_HALF_UP))
        for i, (a, b) in enumerate(pairs)
    }
    assert (
        collect_as_dict(
            df.withColumn("rate", F.round(safe_divide("a", "b"), 4)), "i", "rate"
        )
        == expected
    )


def test_division_by_zero_returns_null_and_difference_is_exact(spark):
    assert evaluate_column(
        spark,
        F.array(
            safe_divide(F.lit(1.0), F.lit(0.0)), difference(F.lit(0.3), F.lit(0.1))
        ),
    ) == [None, 0.2]


def test_surrogate_key_is_stable_and_distinguishes_null_from_empty_string(spark):
    df = create_local_df(
        spark,
        [(name, date(2025, 1, 1)) for name in ("Retail", "", None)],
        "name string, month date",
    )
    keys = collect_as_dict(
        df.withColumn("key", surrogate_key("name", "month")), "name", "key"
    )
    assert keys["Retail"] == "6affab853adab5bfafb50215613857f0"
    assert len(set(keys.values())) == 3


def test_extracts_unigrams_and_bigrams_from_unicode_text(spark):
    df = create_local_df(
        spark,
        [("¿Ayuda?  PAY\tlink pay",), ("請求書",), ("⚠",), (None,)],
        "subject string",
    )
    df = df.withColumn("words", words("subject")).withColumn(
        "phrases", phrases("words")
    )
    assert collect_as_dict(df, "subject", "phrases") == {
        "¿Ayuda?  PAY\tlink pay": [
            "ayuda",
            "pay",
            "link",
            "ayuda pay",
            "pay link",
            "link pay",
        ],
        "請求書": ["請求書"],
        "⚠": [],
        None: [],
    }
