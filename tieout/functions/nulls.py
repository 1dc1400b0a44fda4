"""Null and NaN handling for typed columns."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nanvl

from tieout.schema import named


def all_not_null(columns: Iterable[str]) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this predicate is pushed down to Parquet."""
    return reduce(operator.and_, (named(column).isNotNull() for column in columns))


def sum_of_counts(counts: Column | str) -> Column:
    """Aggregate counts into a sum, returning zero instead of null if there are none."""
    return coalesce(F.sum(counts), lit(0))


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in floating-point columns, since pandas uses NaN for missing values."""
    float_cols = [column for column, dtype in df.dtypes if dtype in ("float", "double")]
    return (
        df.withColumns(
            {column: nanvl(named(column), lit(None)) for column in float_cols}
        )
        if float_cols
        else df
    )
