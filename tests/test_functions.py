from __future__ import annotations

import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import array, col

from ordermart.functions import money, text, times
from tests.shops import INVALID_TIMESTAMPS, EDGE_CASE_STRINGS, csv_line


@pytest.fixture
def evaluate(spark):
    """Return a helper that applies a column function to each value or argument tuple, all of one data type."""

    def apply(function, values, data_type="string"):
        rows = [value if isinstance(value, tuple) else (value,) for value in values]
        column_names = [f"argument_{n}" for n in range(len(rows[0]))]
        df = spark.createDataFrame(
            rows, ", ".join(f"{name} {data_type}" for name in column_names)
        )
        return [
            result
            for (result,) in df.select(function(*map(col, column_names))).collect()
        ]

    return apply


def test_parse_time_accepts_only_valid_timestamps(evaluate):
    valid = [
        "0001-01-01 00:00:00",
        "1582-10-10 12:00:00",
        "2023-03-12 02:30:00",
        "9999-12-31 23:59:59",
    ]
    assert evaluate(times.parse_time, valid) == [
        datetime.fromisoformat(value) for value in valid
    ]
    assert evaluate(times.parse_time, INVALID_TIMESTAMPS) == [None] * len(
        INVALID_TIMESTAMPS
    )
    assert evaluate(times.is_bad_time, [valid[0], "", None]) == [False, True, False]


def test_strict_parsing_fails_on_invalid_text_but_not_on_null(evaluate):
    def parse_strict(value):
        return times.parse_date(value, strict=True)

    assert evaluate(parse_strict, ["2023-01-31 23:59:59", None]) == [
        date(2023, 1, 31),
        None,
    ]
    with pytest.raises(PySparkException, match="Not a valid time: 2023-02-30"):
        evaluate(parse_strict, ["2023-02-30 10:00:00"])


def test_repair_time_handles_day_first_format_or_trailing_text_but_not_both(evaluate):
    values = [
        "02/03/2023 04:05:06",
        "2023-03-02 04:05:06 by\nhand",
        "02/03/2023 04:05:06 late",
        "30/02/2023 00:00:00",
    ]
    expected = datetime(2023, 3, 2, 4, 5, 6)
    assert evaluate(times.repair_time, values) == [expected, expected, None, None]


def test_date_conversions(evaluate):
    days = [date(1, 1, 1), date(2023, 1, 1), date(2024, 12, 31)]
    assert evaluate(times.date_key, days, "date") == [10101, 20230101, 20241231]
    assert (
        evaluate(lambda day: times.date_from_key(times.date_key(day)), days, "date")
        == days
    )
    assert evaluate(times.year_month, days, "date") == ["0001-01", "2023-01", "2024-12"]
    assert evaluate(lambda day: array(*times.date_parts(day)), days[2:], "date") == [
        [2024, 4, 12, 31]
    ]
    months = evaluate(
        lambda day: times.month_from_number(times.month_number(day)), days, "date"
    )
    assert months == [day.replace(day=1) for day in days]


@pytest.mark.parametrize("first_day", range(1, 8))
def test_day_of_week_respects_first_day(evaluate, first_day):
    week = [date(2024, 1, first_day + offset) for offset in range(7)]
    assert evaluate(lambda day: times.day_of_week(day, first_day), week, "date") == [
        1,
        2,
        3,
        4,
        5,
        6,
        7,
    ]


def test_timestamp_arithmetic_ignores_dst(evaluate):
    dst_gap = datetime(2023, 3, 12, 2, 30)
    assert evaluate(times.hour_start, [dst_gap], "timestamp_ntz") == [
        datetime(2023, 3, 12, 2)
    ]
    assert evaluate(
        lambda ts: times.add_days(ts, 2), [dst_gap.replace(day=10)], "timestamp_ntz"
    ) == [dst_gap]
    assert evaluate(
        times.seconds_between, [(dst_gap, dst_gap.replace(hour=3))], "timestamp_ntz"
    ) == [3600]


def test_division_matches_exact_fractions(evaluate):
    rng = random.Random(1)
    pairs = [
        (1, 2),
        (-1, 2),
        (1, -2),
        (0, 5),
        (10**17 - 1, 2 * 10**17),
        (3 * 10**35, 2 * 10**17),
    ]
    pairs += [
        (rng.randint(-(10**30), 10**30), rng.randint(10**10, 10**19))
        for _ in range(200)
    ]
    exact = [Fraction(*pair) for pair in pairs]
    operands = [tuple(map(Decimal, pair)) for pair in pairs]
    assert evaluate(money.divide_toward_zero, operands, "decimal(38,0)") == [
        int(value) for value in exact
    ]
    rounded = [int(value + Fraction(1 if value > 0 else -1, 2)) for value in exact]
    assert evaluate(money.divide_half_away, operands, "decimal(38,0)") == rounded


def test_rounding_and_ratios(evaluate):
    amounts = [Decimal("1.005"), Decimal("-1.005"), Decimal("1.004")]
    assert evaluate(money.round_money, amounts, "decimal(10,3)") == [
        Decimal("1.01"),
        Decimal("-1.01"),
        Decimal("1.00"),
    ]
    counts = [(190, 199), (10**18, 3 * 10**18), (1, 800), (0, 0)]
    assert evaluate(money.percentage, counts, "long") == [
        Decimal(value) for value in ("95.48", "33.33", "0.13", "0")
    ]
    assert evaluate(money.decimal_ratio, counts[1:], "long") == [
        Decimal("0.3333333333333"),
        Decimal("0.00125"),
        None,
    ]
    assert evaluate(money.ratio, counts[2:], "long") == [0.00125, None]


def test_csv_records_round_trip(evaluate):
    records = [
        (first, second)
        for first in [*EDGE_CASE_STRINGS, 'long "" text, ' * 20_000]
        for second in ("", '"', "x")
    ]
    lines = [csv_line(record) for record in records]
    assert evaluate(text.csv_record, records) == lines
    assert evaluate(text.csv_fields, lines) == [
        [value or None for value in record] for record in records
    ]


def test_csv_fields_returns_null_for_malformed_quoting(evaluate):
    # Synthetic malformed records.
    malformed = ['"open,b', 'a"b,c', '"a"b,c', ' "a",b', '"a" ,b', '"a\\"b",c']
    assert evaluate(text.csv_fields, malformed) == [None] * len(malformed)


def test_address_fields_are_standardised(evaluate):
    assert evaluate(
        text.clean_zip, [" 123 ", "123456", "12a", "１２", "123\n", ""]
    ) == ["00123", *[None] * 5]
    assert evaluate(text.clean_state, ["sp ", "S", "SÃ", "SP\t"]) == [
        "SP",
        None,
        None,
        None,
    ]
    cities = [" São   PAULO ", "São Paulo", "Øst", "한", " ", "́", None]
    assert evaluate(text.clean_city, cities) == [
        "sao paulo",
        "sao paulo",
        "øst",
        "한",
        None,
        None,
        None,
    ]
