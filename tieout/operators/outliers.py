"""Detect outlier amounts per vendor by iterative sigma clipping of log amounts.

Each step removes values too far from the mean of the remaining amounts, until a step removes nothing. To avoid
scanning the ledger at every step, clipping runs on a fine-grained, bounded-size histogram of each vendor's
amounts. This is exact as long as every clipping bound falls between bins. When a bound falls inside a bin, it is
applied to the underlying amounts, and clipping resumes for that vendor from a rebuilt histogram.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    col,
    collect_list,
    element_at,
    floor,
    lit,
    log,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tieout.functions.frames import union_by_name
from tieout.primitives.keyed import join_lookup
from tieout.storage.scratch import materialize

MAX_DEVIATIONS = 3
MIN_AMOUNTS = 20

# Log amounts span less than 42, so no vendor has more than 700,000 bins regardless of its entry count.
BINS_PER_UNIT = 2**14
# Prevents floating-point error from clipping a value that lies exactly on a bound.
_EPSILON = 1e-13

_BOUNDS_SCHEMA = (
    "vendor_id string, step bigint, low double, high double, unfinished boolean"
)


def amount_outliers(
    ledger: DataFrame,
    max_deviations: float = MAX_DEVIATIONS,
    min_amounts: int = MIN_AMOUNTS,
    bins_per_unit: int = BINS_PER_UNIT,
) -> DataFrame:
    """Return the positive amounts removed by sigma clipping, with their step (``removed_in``) and ``direction``."""
    log_amount = col("size")
    entries = ledger.filter("vendor_id is not null and amount > 0").select(
        "entry_id", "vendor_id", "amount", log("amount").alias("size")
    )
    clip = partial(
        _clip_vendors, max_deviations=max_deviations, min_amounts=min_amounts
    )
    tightest_bounds = F.max("low").alias("low"), F.min("high").alias("high")

    bounds_by_pass = []
    remaining = entries.withColumn("copies", lit(1))
    while True:
        bins = _build_histogram(remaining, bins_per_unit).repartition("vendor_id")
        bounds = materialize(
            bins.sortWithinPartitions(xxhash64("vendor_id"), "vendor_id").mapInArrow(
                clip, _BOUNDS_SCHEMA
            )
        )
        bounds_by_pass.append(bounds.withColumn("pass", lit(len(bounds_by_pass))))
        if bounds.filter("unfinished").isEmpty():
            break
        unconverged = (
            bounds.groupBy("vendor_id")
            .agg(*tightest_bounds, bool_or("unfinished").alias("open"))
            .filter("open")
        )
        inliers = join_lookup(remaining, unconverged, ["vendor_id"]).filter(
            "size between low and high"
        )
        remaining = materialize(
            inliers.groupBy("vendor_id", log_amount).agg(
                F.sum("copies").alias("copies")
            )
        )

    sorted_bounds = sort_array(
        collect_list(struct("pass", "step", "low", "high"))
    ).alias("cuts")
    vendor_bounds = (
        union_by_name(bounds_by_pass)
        .groupBy("vendor_id")
        .agg(sorted_bounds, *tightest_bounds)
    )
    outliers = join_lookup(entries, vendor_bounds, ["vendor_id"]).filter(
        "size not between low and high"
    )
    step = array_position(
        transform(
            "cuts",
            lambda step_bounds: log_amount.between(
                step_bounds["low"], step_bounds["high"]
            ),
        ),
        False,
    ).cast("int")
    direction = when(log_amount > element_at("cuts", step)["high"], "high").otherwise(
        "low"
    )
    return outliers.select(
        "entry_id",
        "vendor_id",
        "amount",
        step.alias("removed_in"),
        direction.alias("direction"),
    )


def _build_histogram(df: DataFrame, bins_per_unit: int) -> DataFrame:
    """Compute the count, range, mean and sum of squared deviations of log amounts per vendor and bin."""
    log_amount = col("size")
    weight = col("copies")
    edge = col("edge")
    # Sum offsets from the bin edge rather than raw values to avoid losing precision.
    n = F.sum(weight)
    offset_sum = F.sum(weight * (log_amount - edge))
    squared_offset_sum = F.sum(weight * (log_amount - edge) * (log_amount - edge))
    has_variance = F.min(log_amount) < F.max(log_amount)
    bins = df.withColumn(
        "edge", floor(log_amount * bins_per_unit) / bins_per_unit
    ).groupBy("vendor_id", edge)
    return bins.agg(
        n.alias("n"),
        F.min(log_amount).alias("lowest"),
        F.max(log_amount).alias("highest"),
        when(has_variance, edge + offset_sum / n)
        .otherwise(F.min(log_amount))
        .alias("mean"),
        when(has_variance, F.abs(squared_offset_sum - offset_sum * offset_sum / n))
        .otherwise(0.0)
        .alias("squares"),
    ).drop("edge")


def _clip_vendors(
    batches: Iterator[pa.RecordBatch], max_deviations: float, min_amounts: int
) -> Iterator[pa.RecordBatch]:
    """Clip histograms that arrive grouped by vendor, buffering each batch's last vendor until all its bins are read."""
    buffered = []
    for batch in batches:
        bins = pa.Table.from_batches([*buffered, batch])
        last_vendor_start = pc.index(bins["vendor_id"], bins["vendor_id"][-1]).as_py()
        yield from _compute_clipping_bounds(
            bins[:last_vendor_start], max_deviations, min_amounts
        )
        buffered = bins[last_vendor_start:].to_batches()
    if buffered:
        yield from _compute_clipping_bounds(
            pa.Table.from_batches(buffered), max_deviations, min_amounts
        )


def _compute_clipping_bounds(
    bins: pa.Table, max_deviations: float, min_amounts: int
) -> Iterator[pa.RecordBatch]:
    """Yield each step's clipping bounds for the vendors that still have out-of-bounds values."""
    encoded_vendors = bins["vendor_id"].combine_chunks().dictionary_encode()
    vendor_index = encoded_vendors.indices.to_numpy()
    vendor_ids = encoded_vendors.dictionary
    bin_stats = np.array(
        [
            bins[name].to_numpy()
            for name in ("n", "lowest", "highest", "mean", "squares")
        ],
        float,
    )

    for step in count(1):
        n, bin_min, bin_max, bin_mean, sum_of_squares = bin_stats
        sum_by_vendor = partial(np.bincount, vendor_index, minlength=len(vendor_ids))
        n_amounts = sum_by_vendor(n)
        vendor_mean = sum_by_vendor(n * bin_mean) / np.maximum(n_amounts, 1)
        stddev = np.sqrt(
            sum_by_vendor(
                sum_of_squares + n * (bin_mean - vendor_mean[vendor_index]) ** 2
            )
            / np.maximum(n_amounts, 1)
        )
        threshold = max_deviations * stddev + _EPSILON
        low = vendor_mean - threshold
        high = vendor_mean + threshold

        bin_has_outliers = (n_amounts[vendor_index] >= min_amounts) & (
            (bin_min < low[vendor_index]) | (bin_max > high[vendor_index])
        )
        if not bin_has_outliers.any():
            return
        vendor_has_outliers = sum_by_vendor(bin_has_outliers) > 0
        needs_rebinning = (
            sum_by_vendor(
                bin_has_outliers
                & (bin_max >= low[vendor_index])
                & (bin_min <= high[vendor_index])
            )
            > 0
        )
        steps = np.full(len(vendor_ids), step)
        bounds = {
            "vendor_id": vendor_ids,
            "step": steps,
            "low": low,
            "high": high,
            "unfinished": needs_rebinning,
        }
        yield pa.record_batch(bounds).filter(vendor_has_outliers)

        keep_mask = (
            ~bin_has_outliers & (vendor_has_outliers & ~needs_rebinning)[vendor_index]
        )
        vendor_index = vendor_index[keep_mask]
        bin_stats = bin_stats[:, keep_mask]
