from __future__ import annotations

import math
import random
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tallyline.functions.money import (
    format_decimal,
    round_amounts,
    rounded_percentage_point_diff,
    rounded_ratio,
    try_read_price,
)
from tallyline.functions.text import is_blank, strip
from tallyline.functions.times import next_month, read_timestamp, year_month
from tallyline.session import overriding
from tests.support import collect_rows


@pytest.fixture(params=["true", "false"], autouse=True)
def ansi_mode(request, spark):
    with overriding(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def apply_to_texts(spark, column_func, texts) -> dict:
    input_df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(collect_rows(input_df.select("text", column_func("text"))))


def test_price_parsing(spark):
    valid_prices = {
        "฿1,090": "1090",
        "1.29E+3": "1290",
        "2e00002": "200",
        "-35": "-35",
        "฿-1,200": "-1200",
        "+7.333": "7.333",
        ".5": "0.5",
        "5.": "5",
        "\t12\u00a0฿": "12",
        "฿ 1,2,3\n": "123",
        "0": "0",
        "999999999999.000001": "999999999999.000001",
    }
    invalid_prices = [
        None,
        "",
        "฿",
        "free",
        "$19",
        "(240)",
        "310 THB",
        "1 000",
        "1e",
        "--1",
        "1e-999999999",
        "9" * 50_000 + "x",
    ]
    expected = {
        **{text: Decimal(number) for text, number in valid_prices.items()},
        **dict.fromkeys(invalid_prices),
    }
    assert apply_to_texts(spark, try_read_price, expected) == expected


def test_timestamp_parsing(spark):
    expected = {
        "2024-01-05 10:00:07": datetime(2024, 1, 5, 10, 0, 7),
        "\u00a02024-01-05\t": datetime(2024, 1, 5),
        "2024-01-05T10:00": datetime(2024, 1, 5, 10),
        "2024-01-31T23:30:00-08:00": datetime(2024, 1, 31, 23, 30),
        "2024-01-05 10:00:00.1234569Z": datetime(2024, 1, 5, 10, 0, 0, 123456),
        " 05/06/2024\u00a0 10:00:59 and\nmore": datetime(2024, 6, 5, 10),
        "29/02/2024 00:00": datetime(2024, 2, 29),
        # This time falls in a daylight saving gap in the session time zone.
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
    }
    out_of_range = [
        "07/23/2024 18:05",
        "29/02/2023 10:00",
        "2024-04-31",
        "2024-01-05 24:00",
        "01/01/2024 10:60",
    ]
    malformed = [
        None,
        "",
        "2024",
        "now",
        "########",
        "0000-01-01",
        "2024-01-05 10:00 soon",
        "2024-01-05-07",
    ]
    expected.update(dict.fromkeys(out_of_range + malformed))
    assert apply_to_texts(spark, read_timestamp, expected) == expected


def test_parses_alternative_unambiguous_timestamp_formats(spark):
    dates = [
        "2024/03/10",
        "2024-3-10",
        "2024-03-10",
        "2024.03.10",
        "20240310",
        "10 mAR 2024",
        "MARCH 10, 2024",
    ]
    times = {
        "": (0, 0),
        " 02:07:08": (2, 7, 8),
        " 2:07": (2, 7),
        " 23:59": (23, 59),
        " 9:07 AM": (9, 7),
    }
    times |= {" 12:07 AM": (0, 7), " 12:07 pm": (12, 7), " 01:07:08 PM": (13, 7, 8)}
    expected = {
        f"\u00a0{date_str}{time_str}\t": datetime(2024, 3, 10, *times[time_str])
        for date_str in dates
        for time_str in times
    }
    out_of_range = [
        "2024/04/31",
        "20241301",
        "30 Feb 2024",
        "2024/3/5 24:00",
        "2024/3/5 13:00 PM",
        "2024/3/5 0:10 AM",
    ]
    ambiguous_or_malformed = [
        "05/06/2024",
        "5.6.2024",
        "2024/3-5",
        "5 Marsh 2024",
        "March 2024",
        "2024/3/5 9:07:60",
        "00000101",
    ]
    expected.update(dict.fromkeys(out_of_range + ambiguous_or_malformed))
    assert apply_to_texts(spark, read_timestamp, expected) == expected


def test_next_month_and_year_month(spark):
    assert apply_to_texts(spark, next_month, ["2023-12", "2024-01"]) == {
        "2023-12": "2024-01",
        "2024-01": "2024-02",
    }
    month_end = "31/01/2024 23:59"
    assert apply_to_texts(
        spark, lambda column: year_month(read_timestamp(column)), [month_end]
    ) == {month_end: "2024-01"}


def test_whitespace_handling(spark):
    expected_blank = {
        None: True,
        "": True,
        " \t\u00a0\u3000\n": True,
        " a ": False,
        "\u200b": False,
    }
    assert apply_to_texts(spark, is_blank, expected_blank) == expected_blank
    long_inner_whitespace = "a" + " " * 100_000 + "b"
    expected_stripped = {
        "\u00a0 a b\t\n": "a b",
        "  ": "",
        long_inner_whitespace: long_inner_whitespace,
    }
    assert apply_to_texts(spark, strip, expected_stripped) == expected_stripped


def test_ratios_are_rounded_exactly(spark):
    rng = random.Random(1)
    pairs = [
        (Decimal(rng.randint(-400, 400)), Decimal(rng.choice([-200, -8, 3, 7, 40])))
        for _ in range(300)
    ]
    # These ratios differ from a rounding tie by far less than the precision of decimal division.
    pairs += [
        (Decimal("125000000000") + Decimal(offset), Decimal(10**12))
        for offset in ("1e-10", "-1e-10")
    ]
    amounts_df = spark.createDataFrame(
        [*pairs, (Decimal(1), Decimal(0))], "a decimal(38,10), b decimal(38,6)"
    )
    rounded_df = amounts_df.select(
        "a",
        "b",
        rounded_ratio("a", "b", 2),
        rounded_ratio("a", "b", 2, half_even=False),
    )
    for a, b, half_even, half_up in rounded_df.collect():
        if b == 0:
            assert half_even is None and half_up is None
            continue
        exact = Fraction(a) / Fraction(b)
        assert Fraction(half_even) == round(exact, 2)
        assert half_up * 100 == math.copysign(
            math.floor(abs(exact) * 100 + Fraction(1, 2)), exact
        )


def test_percentage_point_diff_rounds_half_to_even(spark):
    rows = [(3015, 10000, 30, 100), (3025, 10000, 30, 100), (2003, 6000, 1, 3)]
    diffs_df = spark.createDataFrame(rows, "a int, b int, c int, d int").select(
        rounded_percentage_point_diff("a", "b", "c", "d")
    )
    assert collect_rows(diffs_df) == [
        (Decimal("0.2"),),
        (Decimal("0.2"),),
        (Decimal("0.0"),),
    ]


def test_percentage_point_diff_is_exact_across_magnitudes_and_near_ties(spark):
    rng = random.Random(4)
    epsilon = Fraction(1, 10**10)
    rows = [(Fraction("-204.95"), Fraction("0.8"), Fraction(40), Fraction(100))]
    for _ in range(300):
        left_denom, right_denom = (
            Fraction(rng.randrange(1, 10 ** rng.randrange(1, 20)) * 6, 1000)
            for _ in "12"
        )
        left_denom, diff = left_denom * rng.choice([1, 1, -1]), Fraction(
            rng.randrange(-9000, 9000), 2000
        )
        rows.append(
            (
                left_denom * (diff + Fraction(1, 3))
                + rng.choice([-epsilon, 0, epsilon]),
                left_denom,
                right_denom / 3,
                right_denom,
            )
        )
    decimal_rows = [
        [Decimal(f"{amount / epsilon}e-10") for amount in row] for row in rows
    ]
    amounts_df = spark.createDataFrame(
        decimal_rows, ", ".join(f"{name} decimal(32,10)" for name in "abcd")
    )
    diffs = [
        Fraction(diff)
        for (diff,) in amounts_df.select(
            rounded_percentage_point_diff(*"abcd")
        ).collect()
    ]
    assert diffs == [round(100 * (a / b - c / d), 1) for a, b, c, d in rows]
    assert diffs[0] == Fraction("-25658.8")


def test_amounts_round_half_to_even_and_format_without_trailing_zeros(spark):
    texts = ["0", "100", "0.125", "-0.135", "10.50"]
    amounts_df = spark.createDataFrame([(text,) for text in texts], "a string").select(
        F.col("a").cast("decimal(38,10)")
    )
    assert [text for (text,) in amounts_df.select(format_decimal("a")).collect()] == [
        "0",
        "100",
        "0.125",
        "-0.135",
        "10.5",
    ]
    assert [str(value) for (value,) in round_amounts(amounts_df).collect()] == [
        "0.00",
        "100.00",
        "0.12",
        "-0.14",
        "10.50",
    ]
