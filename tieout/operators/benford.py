"""Benford's law tests: in naturally occurring amounts, the leading digits d occur with frequency log10(1 + 1/d).

A deviation identifies a population for further testing; it does not prove fraud or error.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    bround,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    left,
    lit,
    log10,
    map_from_entries,
    posexplode,
    replace,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
)

from tieout.functions.money import leading_digit
from tieout.functions.nulls import all_not_null, sum_of_counts

DIGITS = range(1, 10)

# Nigrini's first-digit conformity bands, each with its exclusive upper bound on the mean absolute deviation.
CONFORMITY_BANDS = ((0.006, "close"), (0.012, "acceptable"), (0.015, "marginal"))
NONCONFORMITY = "nonconformity"

# The test is unreliable for small samples, or for amounts that span less than two orders of magnitude.
MIN_SUITABLE_AMOUNTS = 100
MIN_SUITABLE_SPAN = 100


def expected_share(digits: int) -> float:
    """Return the expected fraction of amounts that begin with these digits."""
    return math.log10(1 + 1 / digits)


def with_first_digit(df: DataFrame) -> DataFrame:
    """Add the first ``digit`` of each amount, ignoring its sign. The digit is null for zero amounts."""
    return df.withColumn("digit", leading_digit(col("amount")))


def count_first_digits(
    df: DataFrame, group_cols: Sequence[Column | str] = (), *aggregates: Column
) -> DataFrame:
    """Return each group's number of non-zero amounts ``n``, its nine first-digit ``counts`` and any extra aggregates.

    The first-digit statistics in this module are all derived from these counts. Also supports streaming DataFrames.
    """
    digit = col("digit")
    counts = array(*(count_if(digit == value) for value in DIGITS))
    return (
        with_first_digit(df)
        .groupBy(*group_cols)
        .agg(count(digit).alias("n"), counts.alias("counts"), *aggregates)
    )


def merge_digit_counts(group_counts: DataFrame, *aggregates: Column) -> DataFrame:
    """Sum the per-group output of ``count_first_digits`` into a single row."""
    counts = array(*(sum_of_counts(col("counts")[digit - 1]) for digit in DIGITS))
    return group_counts.agg(
        sum_of_counts("n").alias("n"), counts.alias("counts"), *aggregates
    )


def with_statistics(counts: DataFrame) -> DataFrame:
    """Add Pearson's ``chi_square``, the mean absolute deviation ``mad`` and its ``conformity`` band, unrounded.

    All three are null where there are no amounts.
    """
    n, mad = col("n"), col("mad")
    deviations = _digit_deviations()
    chi_square = n * sum(
        deviation * deviation / expected_share(digit)
        for digit, deviation in zip(DIGITS, deviations)
    )
    band = coalesce(
        *(when(mad < limit, name) for limit, name in CONFORMITY_BANDS),
        when(n > 0, NONCONFORMITY)
    )
    statistics = {
        "chi_square": chi_square,
        "mad": sum(map(F.abs, deviations)) / len(DIGITS),
    }
    return counts.withColumns(statistics).withColumn("conformity", band)


def compute_digit_distribution(counts: DataFrame) -> DataFrame:
    """Expand one ``count_first_digits`` row into nine rows of observed and expected frequencies, to four decimal places."""
    digit = col("position") + 1
    return counts.select(
        "n", posexplode("counts").alias("position", "observed_count")
    ).select(
        digit.alias("digit"),
        bround(try_divide("observed_count", "n"), 4).alias("observed_freq"),
        bround(log10(1 + 1 / digit), 4).alias("expected_freq"),
        "observed_count",
    )


def conformity(counts: DataFrame) -> DataFrame:
    """Return rounded statistics for reporting from one ``count_first_digits`` row. The band is assigned before rounding."""
    rounded = {"chi_square": bround("chi_square", 2), "mad": bround("mad", 5)}
    return with_statistics(counts).withColumns(rounded).drop("counts")


def get_top_digit_entries(ledger: DataFrame) -> DataFrame:
    """Return the entries whose amounts begin with the most over-represented ``digit``."""
    top_digit = (
        count_first_digits(ledger).select(_most_overrepresented_digit()).scalar()
    )
    return with_first_digit(ledger).filter(col("digit") == top_digit)


def run_first_digit_test_by_group(
    ledger: DataFrame, group_col: str = "vendor_id"
) -> DataFrame:
    """Run the first-digit test on each non-null group, reporting its ``top_digit`` and whether the test is ``suitable``."""
    abs_amount = F.abs("amount")
    has_min_span = (F.max(abs_amount) >= F.min(abs_amount) * MIN_SUITABLE_SPAN).alias(
        "wide_enough"
    )
    nonzero_entries = ledger.filter(all_not_null([group_col])).filter("amount != 0")
    return with_statistics(
        count_first_digits(nonzero_entries, [group_col], has_min_span)
    ).select(
        group_col,
        "n",
        "chi_square",
        "mad",
        "conformity",
        _most_overrepresented_digit().alias("top_digit"),
        ((col("n") >= MIN_SUITABLE_AMOUNTS) & col("wide_enough")).alias("suitable"),
    )


def compute_two_digit_distribution(ledger: DataFrame) -> DataFrame:
    """Return observed and expected frequencies for all 90 leading digit pairs, over absolute amounts of at least 10."""
    abs_amount = F.abs("amount")
    digits = col("digits")
    leading_digits = left(
        replace(abs_amount.cast("string"), lit(".")), lit(2)
    ).try_cast("int")
    observed_counts = (
        ledger.filter(abs_amount >= 10)
        .groupBy(leading_digits.alias("digits"))
        .count()
        .filter(digits.isNotNull())
    )
    count_map = map_from_entries(collect_list(struct(digits, "count")))
    counts = observed_counts.agg(F.sum("count").alias("n"), count_map.alias("counts"))
    observed = coalesce(try_element_at("counts", digits), lit(0))
    return counts.withColumn("digits", explode(sequence(lit(10), lit(99)))).select(
        digits,
        observed.alias("observed_count"),
        try_divide(observed, "n").alias("observed_freq"),
        log10(1 + 1 / digits).alias("expected_freq"),
    )


def _digit_deviations() -> list[Column]:
    """Return each digit's observed frequency minus its expected frequency."""
    return [
        try_divide(col("counts")[digit - 1], "n") - expected_share(digit)
        for digit in DIGITS
    ]


def _most_overrepresented_digit() -> Column:
    """Return the digit that most exceeds its expected frequency, breaking ties by the lowest digit."""
    deviations = array(*_digit_deviations())
    return array_position(deviations, array_max(deviations)).cast("int")
