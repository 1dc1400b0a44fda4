"""Running totals and ranks over window partitions too large for one task.

Spark sorts each window partition in a single task. Here, large partitions are split into blocks instead; each block
is computed independently and offset by the total of the preceding blocks. Range-partitioned blocks are materialized,
because their boundaries are sampled and must be identical in both passes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from tieout.functions.frames import null_safe_join
from tieout.primitives.keyed import find_skewed_key_hashes
from tieout.session import get_shuffle_partitions
from tieout.storage.scratch import materialize

ID_BITS_PER_BLOCK = 13

# ``monotonically_increasing_id`` stores the row number within a partition in its lower 33 bits.
_ROW_NUMBERS_PER_BLOCK = 1 << 33


def with_running_total(
    df: DataFrame,
    output_col: str,
    value: Column,
    order_by: Sequence[Column | str],
    per: Sequence[str] = (),
) -> DataFrame:
    """Add the cumulative sum of a non-null ``value``, including the current row, partitioned by the ``per`` columns.

    ``order_by`` must have no ties within a key.
    """
    if not per:
        return _with_blockwise_running_total(df, output_col, value, order_by, per)
    key_hash = xxhash64(*per)
    skewed_keys = find_skewed_key_hashes(df, key_hash)
    total = F.sum(value).over(_cumulative_window(per, order_by))
    if skewed_keys is None:
        return df.withColumn(output_col, total)

    def join_skewed_keys(how: str) -> DataFrame:
        return df.join(broadcast(skewed_keys), key_hash == col("_slot"), how)

    unskewed = join_skewed_keys("left_anti").withColumn(output_col, total)
    return unskewed.unionByName(
        _with_blockwise_running_total(
            join_skewed_keys("left_semi"), output_col, value, order_by, per
        )
    )


def with_running_total_by_id(
    df: DataFrame, output_col: str, value: Column, id_col: str
) -> DataFrame:
    """Add a running total as in ``with_running_total``, ordered by a unique integer ID and shuffling the rows once.

    Fixed ID ranges give blocks of bounded size without sampling.
    """
    df = df.withColumn("_range", shiftright(id_col, ID_BITS_PER_BLOCK))
    subtotals = df.groupBy("_range").agg(F.sum(value).alias("_in_range"))
    running_subtotals = with_running_total(
        subtotals, "_reached", col("_in_range"), ["_range"]
    )
    total = (
        col("_reached")
        - col("_in_range")
        + F.sum(value).over(_cumulative_window(["_range"], [id_col]))
    )
    return (
        df.join(running_subtotals, "_range")
        .withColumn(output_col, total)
        .drop(*running_subtotals.columns)
    )


def with_rank(
    df: DataFrame, output_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a global row number starting at 1, ordered by ``order_by``, which must have no ties."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    local_rank = monotonically_increasing_id() % _ROW_NUMBERS_PER_BLOCK + 1
    blocks = materialize(
        sorted_df.withColumns({output_col: local_rank, "_block": spark_partition_id()})
    )
    ranked = _with_block_offsets(blocks, lit(1)).withColumn(
        output_col, col(output_col) + col("_carried")
    )
    return ranked.drop("_block", "_carried")


def _with_blockwise_running_total(
    df: DataFrame,
    output_col: str,
    value: Column,
    order_by: Sequence[Column | str],
    per: Sequence[str],
) -> DataFrame:
    blocks = materialize(
        df.repartitionByRange(*per, *order_by).withColumn(
            "_block", spark_partition_id()
        )
    )
    # Hash partitioning would distribute the blocks unevenly; partitioning by ID gives each task exactly one.
    partitioned = _with_block_offsets(blocks, value, per).repartitionById(
        get_shuffle_partitions(df.sparkSession), "_block"
    )
    total = F.sum(value).over(_cumulative_window([*per, "_block"], order_by)) + col(
        "_carried"
    )
    return partitioned.withColumn(output_col, total).drop("_block", "_carried")


def _cumulative_window(
    per: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*per)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _with_block_offsets(
    blocks: DataFrame, value: Column, per: Sequence[str] = ()
) -> DataFrame:
    """Add ``_carried``, the sum of ``value`` over all preceding blocks for each row's key.

    The window processes only one subtotal per block. Only a block's first key can start in an earlier block, so the
    broadcast also has at most one row per block.
    """
    block_keys = [*per, "_block"]
    preceding_blocks = (
        Window.partitionBy(*per)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        blocks.groupBy(*block_keys)
        .agg(F.sum(value).alias("_subtotal"))
        .select(
            *block_keys, F.sum("_subtotal").over(preceding_blocks).alias("_carried")
        )
        .filter(col("_carried").isNotNull())
    )
    joined = null_safe_join(blocks, broadcast(offsets), block_keys, "left")
    return joined.withColumn("_carried", coalesce("_carried", lit(0)))
