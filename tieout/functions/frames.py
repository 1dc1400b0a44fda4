"""Helpers to union and join DataFrames by column name."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tieout.schema import named


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    *conditions: Column,
) -> DataFrame:
    """Join on null-safe key equality and any additional conditions, keeping the left side's key columns."""
    right_aliases = {
        key: f"_right_{position}" for position, key in enumerate(join_keys)
    }
    key_conditions = [
        named(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), [*key_conditions, *conditions], how
    ).drop(*right_aliases.values())
