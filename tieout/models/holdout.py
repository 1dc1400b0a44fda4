"""Select a holdout set of labelled entries for evaluating a model on unseen data."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull

from tieout.functions.draws import KeyedRandom

NUM_BUCKETS = 10_000


def held_out(df: DataFrame, label_col: str, fraction: float, seed: int) -> Column:
    """Return a boolean column selecting ``fraction`` of the rows with a non-null ``label_col``, based only on entry ID.

    Rows are hashed into buckets, and the bucket cutoff closest to the target fraction is used. Unlike Bernoulli
    sampling, this stays close to the fraction even when there are few labelled rows.
    """
    bucket = KeyedRandom(seed).below("held_out", NUM_BUCKETS)
    is_labelled = isnotnull(label_col)
    bucket_sizes = dict(df.filter(is_labelled).groupBy(bucket).count().collect())
    cum_counts = list(
        accumulate(
            (bucket_sizes.get(bucket_id, 0) for bucket_id in range(NUM_BUCKETS)),
            initial=0,
        )
    )
    return is_labelled & (
        bucket
        < min(
            range(len(cum_counts)),
            key=lambda cutoff: abs(cum_counts[cutoff] - fraction * cum_counts[-1]),
        )
    )
