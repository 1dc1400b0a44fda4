import pytest
from pyspark.sql.functions import array_repeat, col, explode

from tests.support.frames import assert_same_rows
from tieout.operators import benford
from tieout.sources.tables import load_ledger

# First-digit counts for a ledger with a slight excess of nines, with observed and expected proportions.
COUNTS = [2922, 1783, 1271, 977, 817, 673, 581, 522, 544]
OBSERVED = [0.2896, 0.1767, 0.1260, 0.0968, 0.0810, 0.0667, 0.0576, 0.0517, 0.0539]
EXPECTED = [0.3010, 0.1761, 0.1249, 0.0969, 0.0792, 0.0669, 0.0580, 0.0512, 0.0458]


def make_digit_counts(spark, counts):
    digits_df = spark.createDataFrame(list(enumerate(counts, 1)), "digit int, n int")
    return benford.count_first_digits(
        digits_df.select(explode(array_repeat("digit", "n")).alias("amount"))
    )


def test_distribution_and_conformity_match_known_values(spark):
    counts_df = make_digit_counts(spark, COUNTS)
    assert_same_rows(
        benford.compute_digit_distribution(counts_df),
        zip(range(1, 10), OBSERVED, EXPECTED, COUNTS),
    )
    assert_same_rows(benford.conformity(counts_df), [(10090, 19.68, 0.00271, "close")])


@pytest.mark.parametrize(
    ("moved", "band"),
    [(260, "close"), (280, "acceptable"), (550, "marginal"), (690, "nonconformity")],
)
def test_conformity_degrades_as_first_digits_shift_from_one_to_nine(spark, moved, band):
    counts = [round(proportion * 10_000) for proportion in EXPECTED]
    counts[0], counts[8] = counts[0] - moved, counts[8] + moved
    assert (
        benford.conformity(make_digit_counts(spark, counts)).first().conformity == band
    )


def test_digit_counts_are_invariant_to_sign_and_powers_of_ten(spark, small_dir):
    entries_df = load_ledger(spark, small_dir)
    scaled_df = entries_df.withColumn("amount", col("amount") * -10)
    assert (
        benford.count_first_digits(scaled_df).first()
        == benford.count_first_digits(entries_df).first()
    )
