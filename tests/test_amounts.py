"""Tests for outlier detection, approximate aggregates and sampling against brute-force references."""

import math
import random
import statistics
from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import Decimal
from itertools import count

import pytest
from pyspark.sql.functions import col, lit

from tests.support.frames import assert_same_rows, entry, ledger, read_rows, table
from tieout.operators import outliers, profiles, sampling
from tieout.plans import amounts
from tieout.session import temporary_settings

parametrize_datasets = pytest.mark.parametrize(
    "tables", ["sample_dir", "awkward_dir", "empty_dir"]
)


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def reference_sigma_clip(entries):
    positive_entries = [
        row
        for row in entries
        if row["vendor_id"] is not None and (row["amount"] or 0) > 0
    ]
    for vendor_id, remaining in group_rows(
        positive_entries, lambda row: row["vendor_id"]
    ).items():
        for iteration in count(1):
            log_amounts = [math.log(row["amount"]) for row in remaining]
            mean, threshold = statistics.mean(log_amounts), 3 * statistics.pstdev(
                log_amounts
            ) * (1 + 1e-12)
            inlier_mask = [abs(value - mean) <= threshold for value in log_amounts]
            if len(remaining) < 20 or all(inlier_mask):
                break
            for row, value, is_inlier in zip(remaining, log_amounts, inlier_mask):
                if not is_inlier:
                    yield row["entry_id"], vendor_id, row["amount"], iteration, (
                        "high" if value > mean else "low"
                    )
            remaining = [
                row for row, is_inlier in zip(remaining, inlier_mask) if is_inlier
            ]


@parametrize_datasets
def test_outliers_match_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(
        amounts.amount_outliers(spark, data_dir),
        reference_sigma_clip(read_rows(data_dir, "ledger_entries")),
    )


@pytest.mark.parametrize("bins_per_unit", [outliers.BINS_PER_UNIT, 1])
def test_outliers_are_exact_regardless_of_bin_width(spark, bins_per_unit):
    rng = random.Random(5)
    amounts_by_vendor = {
        "long tails": [
            round(100 * math.exp(rng.gauss(0, 1) ** 3 / 9), 2) for _ in range(60)
        ],
        "masked": [100] * 15 + [101] * 15 + [110, 0.5, 10**15],
        "runs out": [100] * 18 + [200, 10**9],
        "too few": [100] * 18 + [10**9],
        "all equal": [0.07] * 50,
        "exactly on the limit": [100] * 18 + [700] * 2,
        "not positive": [100] * 19 + [0, -(10**9), None],
        None: [100] * 30 + [10**9],
    }
    pairs = [
        (vendor_id, amount)
        for vendor_id in amounts_by_vendor
        for amount in amounts_by_vendor[vendor_id]
    ]
    entries = [
        entry(i, vendor_id=vendor_id, amount=amount)
        for i, (vendor_id, amount) in enumerate(pairs)
    ]
    expected = list(reference_sigma_clip(entries))
    assert {row[1] for row in expected} == {"long tails", "masked", "runs out"}
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        outliers_df = outliers.amount_outliers(
            table(spark, "ledger_entries", entries), bins_per_unit=bins_per_unit
        )
    assert_same_rows(outliers_df, expected)


@parametrize_datasets
def test_approx_distinct_counts_are_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    entries = read_rows(data_dir, "ledger_entries")
    rows_by_month = {
        **group_rows(entries, lambda row: str(row["txn_date"] or "undated")[:7]),
        "all": entries,
    }
    profile = amounts.approx_distinct_profile(spark, data_dir).collect()
    assert sorted((row.month, row.n_rows) for row in profile) == sorted(
        (m, len(rows_by_month[m])) for m in rows_by_month
    )
    for month, _, *estimates in profile:
        for estimate, columns in zip(
            estimates,
            [["vendor_id"], ["transaction_id"], ["vendor_id", "invoice_number"]],
        ):
            exact = sum(
                None not in values
                for values in {
                    tuple(map(row.get, columns)) for row in rows_by_month[month]
                }
            )
            assert estimate == pytest.approx(exact, rel=0.05, abs=2)


def assert_quantiles(row, sorted_values):
    assert row.n == len(sorted_values)
    for name, quantile in profiles.QUANTILES.items():
        min_rank = bisect_left(sorted_values, row[name]) + 1
        max_rank = bisect_right(sorted_values, row[name])
        assert min_rank <= max_rank
        assert (
            min_rank - (0.005 * row.n + 1)
            <= quantile * row.n
            <= max_rank + (0.005 * row.n + 1)
        )


@parametrize_datasets
def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    entries = [
        row
        for row in read_rows(data_dir, "ledger_entries")
        if None not in (row["gl_account"], row["amount"])
    ]
    rows_by_account = group_rows(entries, lambda row: row["gl_account"])
    estimates = amounts.approx_amount_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(rows_by_account)
    for row in estimates:
        assert_quantiles(
            row, sorted(entry["amount"] for entry in rows_by_account[row.gl_account])
        )


def test_quantiles_of_large_account_near_decimal_max(spark):
    max_amount = Decimal("9999999999999999.99")
    n = 200_000
    entries_df = spark.range(n).select(
        lit("A").alias("gl_account"), (max_amount - col("id")).alias("amount")
    )
    assert_quantiles(
        profiles.amount_quantiles(entries_df).first(),
        [max_amount - i for i in reversed(range(n))],
    )


@pytest.mark.parametrize(
    ("start", "interval"),
    [(10, 10), (Decimal("0.01"), Decimal("7.5")), (45, 4), (1000, 1)],
)
def test_monetary_unit_sample_selects_entry_at_each_sampling_point(
    spark, start, interval
):
    values = [10, -5, Decimal("0.01"), None, Decimal("9.99"), 0, 35, 5]
    sampling_points, running_total, expected = (
        [start + interval * step for step in range(100)],
        0,
        [],
    )
    for entry_id, amount in enumerate(values, 1):
        previous_total, running_total = running_total, running_total + max(
            amount or 0, 0
        )
        if hits := sum(
            previous_total < point <= running_total for point in sampling_points
        ):
            expected.append((entry_id, running_total, hits))
    sample_df = sampling.monetary_unit_sample(
        ledger(spark, *({"amount": value} for value in values)), start, interval
    )
    assert_same_rows(
        sample_df.select("entry_id", "cumulative_amount", "hits"), expected
    )


def test_sampling_interval_must_be_positive(spark):
    with pytest.raises(ValueError, match="must be positive"):
        sampling.monetary_unit_sample(ledger(spark), interval=0)
