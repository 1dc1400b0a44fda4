"""Tests for parsing and normalizing individual values. The malformed inputs are synthetic."""

import random
from datetime import date
from decimal import Decimal

import pyarrow as pa
from pyspark.sql.functions import col
from pyspark.sql.types import DecimalType

from tests.support import plain
from tieout.functions.dates import MONTH_FIRST, DateFormat, month_start, parse_date
from tieout.functions.money import leading_digit, parse_amount
from tieout.functions.text import (
    NULL_TOKENS,
    fingerprint,
    normalize_name,
    null_if_missing,
    strip,
)


def apply_to_values(spark, function, values):
    df = spark.createDataFrame(pa.table({"value": list(values)})).repartition(1)
    return dict(df.select("value", function(col("value"))).collect())


def generate_random_strings(alphabet, longest, n_samples=4000):
    rng = random.Random(1)
    return {
        "".join(rng.choices(alphabet, k=rng.randint(1, longest)))
        for _ in range(n_samples)
    }


def test_parse_amount(spark):
    valid = {
        "£1,234.50": "1234.50",
        "$7": "7",
        "1e3": "1000",
        ".5": "0.50",
        "5.": "5",
        "+5": "5",
        "-£5": "-5",
        "(£5)": "-5",
        " ( 5 )\t": "-5",
        "£(5)": "5",
        "(-5)": "5",
        "1.005": "1.01",
        "-1.005": "-1.01",
        "1.234,56": "1.23",
        "9999999999999999.99": "9999999999999999.99",
        "0" * 50 + "1": "1",
        "0." + "3" * 60: "0.33",
        "0e99": "0",
        "1e-99999999999": "0",
    }
    invalid = [
        "",
        " ",
        "abc",
        "€5",
        "50-",
        "()",
        "12d",
        "1f",
        "nan",
        "inf",
        "1_000",
        "1 000",
        "٥",
        "0x1",
        "1e16",
    ]
    invalid += ["9999999999999999.995", "1e99999999999", "5\x00", None]
    expected = {text: Decimal(value) for text, value in valid.items()} | dict.fromkeys(
        invalid
    )
    assert apply_to_values(spark, parse_amount, expected) == expected


def test_parse_amount_supports_custom_scale(spark):
    assert apply_to_values(
        spark, lambda text: parse_amount(text, DecimalType(18, 4)), ["1.23456"]
    ) == {"1.23456": Decimal("1.2346")}


def test_parse_amount_matches_python_reference_on_random_input(spark):
    inputs = generate_random_strings([*"0159", *"0159", *".,-+e£$() \t"], longest=7)
    assert apply_to_values(spark, parse_amount, inputs) == {
        text: plain.amount(text) for text in inputs
    }


def test_parse_date(spark):
    expected = {
        **dict.fromkeys(
            ["25/03/2024", "03/25/2024", "25 mAR 2024", " 2024-03-25 "],
            date(2024, 3, 25),
        ),
        **dict.fromkeys(
            ["03/04/2024", "3/4/2024", "2024-4-3 0:0:0", "2024-04-03 23:59:59"],
            date(2024, 4, 3),
        ),
        "29/02/2024": date(2024, 2, 29),
        "10/10/1582": date(1582, 10, 10),
        "0001-01-01": date(1, 1, 1),
        **dict.fromkeys(
            [
                "",
                "junk",
                "31/02/2024",
                "29/02/2023",
                "3/4/24",
                "3/4/02024",
                "0000-01-01",
                "1/0/2024",
            ]
        ),
        **dict.fromkeys(
            [
                "2024-04-03 24:00:00",
                "2024-04-03T10:00:00",
                "3  Apr 2024",
                "3 April 2024",
                None,
            ]
        ),
    }
    assert apply_to_values(spark, parse_date, expected) == expected


def test_parse_date_matches_python_reference_on_date_part_combinations(spark):
    numbers = ["0", "1", "02", "4", "12", "13", "29", "30", "31", "32", "001"]
    years = ["1900", "2000", "2026", "26"]
    templates = [
        "{a}/{b}/{y}",
        "{y}-{a}-{b}",
        "{y}-1-1 {a}:{b}:{a}",
        "{a} Feb {y}",
        "{a} SEP {y}",
        "{a}-{b}-{y}",
    ]
    inputs = {
        template.format(a=a, b=b, y=y)
        for template in templates
        for a in numbers
        for b in numbers
        for y in years
    }
    assert apply_to_values(spark, parse_date, inputs) == {
        text: plain.day(text) for text in inputs
    }


def test_parse_date_supports_custom_formats(spark):
    expected = {
        "03/04/2024": date(2024, 3, 4),
        "5.6.2024": date(2024, 6, 5),
        "2024-01-01": None,
    }
    assert (
        apply_to_values(
            spark,
            lambda text: parse_date(text, [MONTH_FIRST, DateFormat("d.M.yyyy")]),
            expected,
        )
        == expected
    )


def test_month_start_requires_exact_format(spark):
    expected = {
        "2026-02": date(2026, 2, 1),
        **dict.fromkeys(["2026-2", "2026-13", "2026-00", "2026-02 ", "2026-02\n"]),
    }
    assert apply_to_values(spark, month_start, expected) == expected


def test_normalize_name(spark):
    expected = {
        "  NORTH \t star llp ": "North Star Llp",
        "o'neil-SMITH 3m": "O'Neil-Smith 3M",
        "a&b": "A&B",
        "éCOLE øst": "École Øst",
        "紙paper": "紙Paper",
        " ": "",
        None: None,
    }
    assert apply_to_values(spark, normalize_name, expected) == expected


def test_normalize_name_matches_python_reference_on_random_input(spark):
    inputs = generate_random_strings([*"aBéØжЖ紙3'-.& \t "], longest=8)
    assert apply_to_values(spark, normalize_name, inputs) == {
        text: plain.name(text) for text in inputs
    }


def test_strip_removes_only_surrounding_unicode_whitespace(spark):
    expected = {"\t V1　\u0085": "V1", "V 1": "V 1", "​V1": "​V1", "  ": "", None: None}
    assert apply_to_values(spark, strip, expected) == expected


def test_null_tokens_must_match_exactly(spark):
    expected = {
        **dict.fromkeys(["", *NULL_TOKENS]),
        "none": "none",
        " NA": " NA",
        " ": " ",
    }
    assert apply_to_values(spark, null_if_missing, expected) == expected


def test_leading_digits_of_decimals(spark):
    digits = {
        "912.50": 9,
        "-45.00": 4,
        "0.05": 5,
        "1000.00": 1,
        "999.99": 9,
        "9999999999999999.99": 9,
        "0.00": None,
    }
    expected = {Decimal(text): digit for text, digit in digits.items()} | {None: None}
    assert apply_to_values(spark, leading_digit, expected) == expected


def test_leading_digits_of_floats(spark):
    expected = {1.2e7: 1, 3e-4: 3, -0.7: 7, 0.0: None, float("inf"): None}
    assert apply_to_values(spark, leading_digit, expected) == expected


def test_fingerprint_distinguishes_null_positions_and_column_boundaries(spark):
    pairs_df = spark.createDataFrame(
        [("a", None), (None, "a"), ("a", ""), ("", "a"), ("ab", ""), ("a", "b")],
        ["x", "y"],
    )
    assert (
        pairs_df.select(*fingerprint(col("x"), col("y")).values()).distinct().count()
        == 6
    )
