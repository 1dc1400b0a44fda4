"""Skew-tolerant joins, aggregation and deduplication by key.

Skewed keys are common in ledgers: a placeholder transaction ID, a recurring fee, the largest vendor. A window or a
plain join would send all their rows to one task. Instead, per-key values are computed with aggregates, which Spark
combines map-side before the shuffle, and joined back with a ``Lookup``. When most keys are unique, partial
aggregation saves nothing, so skewed keys are salted using ``with_salt`` and a window does the work in one shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    from_json,
    inline,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from tieout.schema import named
from tieout.session import get_shuffle_partitions
from tieout.storage.scratch import materialize_with_size

GROUP_SIZE = "_group_size"
SALT_COLUMN = "_slice"
# Identifies a row when present; otherwise all columns are used.
ROW_ID = "entry_id"

# Session config keys: the broadcast size threshold, and the target number of rows per key in one task.
BROADCAST_BYTES = "spark.tieout.broadcastBytes"
ROWS_PER_SALT_BUCKET = "spark.tieout.rowsPerSlice"
DEFAULTS = {BROADCAST_BYTES: 64 << 20, ROWS_PER_SALT_BUCKET: 50_000}

TASKS_SHARING_MEMORY = 4
SAMPLED_ROWS_PER_SALT_BUCKET = 50
MAX_SALT_BUCKETS = 100_000
# Salt only the most frequent keys, to bound the size of the broadcast key list. Any other key is joined unsalted
# and, being no more frequent than these, accounts for at most about 1/100,000 of the rows.
MAX_SALTED_KEYS = 100_000


class Lookup:
    """A lookup table with one row per key, for null-safe joins to DataFrames of any size.

    The table is materialized and measured once. A small table is broadcast to avoid shuffling the other side. A large
    one uses a shuffle join with skewed keys salted. Disable ``broadcast`` for a table that grows with the other side
    and is of comparable size, where broadcasting saves nothing.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str], broadcast: bool = True):
        self.table = table
        self.keys = list(keys)
        self.broadcast = broadcast
        self._bytes: int | None = None

    def prepare(self) -> None:
        """Replace ``table`` with a materialized copy and record its size. Later calls do nothing."""
        if self._bytes is None:
            self.table, self._bytes = materialize_with_size(self.table)

    @property
    def is_broadcast(self) -> bool:
        """Whether joins broadcast the lookup table."""
        self.prepare()
        return self.broadcast and self._bytes <= _get_int_conf(
            self.table.sparkSession, BROADCAST_BYTES
        )

    def join(
        self, df: DataFrame, how: str = "inner", like: DataFrame | None = None
    ) -> DataFrame:
        """Join ``df`` to the lookup table; ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.

        If ``df`` is expensive to compute, pass a cheaper DataFrame with the same keys as ``like`` to use for skew
        detection instead.
        """
        self.prepare()
        # Equal numbers of different types hash differently, so cast both sides to the key types of ``df``.
        key_hash = xxhash64(
            *(named(key).try_cast(df.schema[key].dataType) for key in self.keys)
        )
        df, table = df.withColumn("_slot", key_hash), self.table.withColumn(
            "_slot", key_hash
        )

        if self.is_broadcast:
            table = F.broadcast(table)
        else:
            if skewed_keys := find_skewed_key_hashes(like or df, key_hash):
                df, table = _salt_join_inputs(df, table, skewed_keys)
            bytes_per_partition = self._bytes / get_shuffle_partitions(df.sparkSession)
            if (
                bytes_per_partition
                <= _get_int_conf(df.sparkSession, BROADCAST_BYTES)
                / TASKS_SHARING_MEMORY
            ):
                # Each partition of the table fits in memory, so use a shuffle hash join to avoid sorting.
                table = table.hint("shuffle_hash")

        # Joining on one numeric hash is much faster than joining on strings. The keys are still compared, wrapped in
        # ``least`` so that Spark doesn't turn them back into join keys.
        aliases = {
            column: f"_their_{i}" for i, column in enumerate(["_slot", *self.keys])
        }
        keys_match = least(
            lit(True), *(named(key).eqNullSafe(col(aliases[key])) for key in self.keys)
        )
        hash_match = col("_slot") == col(aliases["_slot"])
        return df.join(
            table.withColumnsRenamed(aliases), hash_match & keys_match, how
        ).drop("_slot", *aliases.values())


def join_lookup(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    broadcast: bool = True,
) -> DataFrame:
    """Join ``df`` to ``table`` through a single-use ``Lookup``."""
    return Lookup(table, keys, broadcast).join(df, how)


def get_rows_per_salt_bucket(spark: SparkSession) -> int:
    """Return the target number of rows per key in one task."""
    return _get_int_conf(spark, ROWS_PER_SALT_BUCKET)


def find_skewed_key_hashes(df: DataFrame, key_hash: Column) -> DataFrame | None:
    """Return the skewed key hashes (``_slot``) and the number of salt buckets each needs (``_slices``).

    Returns at most ``MAX_SALTED_KEYS`` rows, or None if no key is skewed. Estimates are sufficient because they only
    affect partitioning.
    """
    skewed_keys = _find_skewed_keys(df.select(key_hash.alias("_slot")), ["_slot"])
    top_keys = skewed_keys.orderBy(desc("_slices")).limit(MAX_SALTED_KEYS)
    # Embed the list in the plan as a literal, so that joining in every micro-batch leaves no scratch data behind.
    keys_json = top_keys.agg(to_json(collect_list(struct("*")))).first()[0]
    inlined_keys = inline(
        from_json(lit(keys_json), "array<struct<_slot: long, _slices: int>>")
    )
    return (
        None
        if keys_json == "[]"
        else df.sparkSession.range(1, numPartitions=1).select(inlined_keys)
    )


def with_salt(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``SALT_COLUMN`` so that all rows with the same key and salt fit in one task.

    Skewed keys are distributed over numbered salt buckets and always have multiple rows. Other keys get a null salt.
    """
    skewed_keys = _find_skewed_keys(df, keys).withColumnRenamed("_slices", "_needed")
    return (
        join_lookup(df, skewed_keys, keys, "left")
        .withColumn(SALT_COLUMN, pmod(_row_hash(df), "_needed"))
        .drop("_needed")
    )


def spread(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition ahead of a row explosion. Based on input size alone, Spark would use too few partitions."""
    spark = df.sparkSession
    return df.repartition(
        min(get_shuffle_partitions(spark), 4 * spark.sparkContext.defaultParallelism),
        *keys,
    )


def aggregate_by_key(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per key with its ``GROUP_SIZE`` and any additional aggregates."""
    return df.groupBy(*map(named, keys)).agg(count("*").alias(GROUP_SIZE), *aggregates)


def repeated(df: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """Aggregate as in ``aggregate_by_key``, keeping only the keys that occur more than once."""
    return aggregate_by_key(df, keys, *aggregates).filter(col(GROUP_SIZE) > 1)


def filter_duplicate_keys(
    df: DataFrame, keys: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Return the rows whose key occurs more than once, in one shuffle regardless of how many keys are duplicated.

    Set ``num_partitions`` for narrow rows. Based on their compressed size, Spark would put too many in each partition.
    """
    df = with_salt(df, keys)
    partition_cols = [*map(named, keys), SALT_COLUMN]
    if num_partitions:
        df = df.repartition(num_partitions, *partition_cols)
    counted = df.withColumn(
        GROUP_SIZE, count("*").over(Window.partitionBy(*partition_cols))
    )
    return counted.filter(col(SALT_COLUMN).isNotNull() | (col(GROUP_SIZE) > 1)).drop(
        SALT_COLUMN, GROUP_SIZE
    )


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, including null keys, keeping the first row by ``order_by``."""
    return _deduplicate_by_key(df, keys, min_by, order_by)


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Deduplicate by key, including null keys, keeping the last row by ``order_by``."""
    return _deduplicate_by_key(df, keys, max_by, order_by)


def keep_top_n(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_by``, numbered from 1 in ``rank_col``.

    Spark applies the limit within each task before the shuffle, so a skewed key shuffles only a few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def _get_int_conf(spark: SparkSession, key: str) -> int:
    return int(spark.conf.get(key, str(DEFAULTS[key])))


def _find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate from a sample which keys are skewed and how many salt buckets each needs (``_slices``)."""
    rows_per_bucket = get_rows_per_salt_bucket(df.sparkSession)
    fraction = min(1.0, SAMPLED_ROWS_PER_SALT_BUCKET / rows_per_bucket)
    num_buckets = least(
        ceil(col(GROUP_SIZE) / (fraction * rows_per_bucket)), lit(MAX_SALT_BUCKETS)
    ).cast("int")
    counts = repeated(df.sample(fraction, seed=0), keys)
    return counts.select(*map(named, keys), num_buckets.alias("_slices")).filter(
        "_slices > 1"
    )


def _row_hash(df: DataFrame) -> Column:
    """Return a deterministic row hash, so that a retried task sends each row to the same partition."""
    return F.hash(*map(named, [ROW_ID] if ROW_ID in df.columns else df.columns))


def _salt_join_inputs(
    df: DataFrame, table: DataFrame, skewed_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Distribute each skewed key's rows over its salt buckets and replicate its lookup row to every bucket."""

    def apply_salt(side: DataFrame, salt: Column) -> DataFrame:
        salted = side.join(F.broadcast(skewed_keys), "_slot", "left").withColumn(
            "_salt", salt
        )
        return salted.withColumn("_slot", col("_slot").bitwiseXOR(col("_salt"))).drop(
            "_slices", "_salt"
        )

    num_buckets = coalesce("_slices", lit(1))
    return apply_salt(df, pmod(_row_hash(df), num_buckets)), apply_salt(
        table, explode(sequence(lit(0), num_buckets - 1))
    )


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[..., Column],
    order_by: Sequence[str],
) -> DataFrame:
    """Deduplicate with an aggregate rather than a ranking window, so each task shuffles one candidate per key."""
    value_cols = [column for column in df.columns if column not in keys]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(struct(*map(named, value_cols)), struct(*order_by)).alias("_kept")
    )
    return deduplicated.select(*keys, "_kept.*").select(*map(named, df.columns))
