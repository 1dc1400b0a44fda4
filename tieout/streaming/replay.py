"""Read stored tables as streams, to process new files incrementally or backfill a job from historical data."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tieout.session import get_shuffle_partitions, temporary_settings
from tieout.sources.tables import get_schema_ddl, load_table, table_path
from tieout.storage.files import folder_bytes, without_wildcards
from tieout.storage.scratch import new_scratch_path, working_copy
from tieout.streaming.runner import RunningJob, scaled_state_settings

REPLAY_BATCHES = 3
MIN_ROWS_PER_FILE = 25_000
MAX_FILES_PER_BATCH = 10_000
BYTES_PER_STATE_PARTITION = 64 << 20
# For jobs that keep state for nearly every row. Their state is many times the size of the compressed table, and
# lookups and updates get slower as the number of keys per partition grows.
BYTES_PER_DENSE_STATE_PARTITION = 4 << 20


def file_stream_reader(spark: SparkSession, max_files: int) -> DataStreamReader:
    """Return a reader that reads every file once. By default Spark skips files over a week older than the newest."""
    return spark.readStream.options(maxFilesPerTrigger=max_files, maxFileAge="36500d")


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    max_files: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream the existing and newly added Parquet files in a directory."""
    return (
        file_stream_reader(spark, max_files)
        .schema(schema)
        .parquet(without_wildcards(folder))
    )


def replay(
    spark: SparkSession, data_dir: str, table_name: str, columns: Sequence[str] = ("*",)
) -> DataFrame:
    """Replay a table from the data directory as a stream of several micro-batches.

    A file can't be split across micro-batches, so the table is read in place if it has enough files, and is otherwise
    first copied to scratch storage as smaller files.
    """
    df = load_table(spark, data_dir, table_name)
    folder = table_path(data_dir, table_name)
    if len(df.inputFiles()) < REPLAY_BATCHES:
        rows_per_batch = math.ceil(df.count() / REPLAY_BATCHES)
        rows_per_task = max(
            MIN_ROWS_PER_FILE, rows_per_batch // spark.sparkContext.defaultParallelism
        )
        folder = working_copy(
            df.select(*columns),
            {"maxRecordsPerFile": min(rows_per_batch, rows_per_task)},
        )
        df = spark.read.schema(df.schema).parquet(without_wildcards(folder))
    return read_parquet_stream(
        spark, folder, get_schema_ddl(table_name), files_per_batch(len(df.inputFiles()))
    ).select(*columns)


def backfill(
    job: Callable[..., RunningJob],
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    columns: Sequence[str] = ("*",),
    partition_bytes: int = BYTES_PER_STATE_PARTITION,
) -> DataFrame:
    """Replay a table through a new instance of a streaming job, and return the job's output once it has caught up.

    Every state partition is checkpointed on each micro-batch, so the partition count is scaled to the table's size.
    A smaller ``partition_bytes`` creates more partitions, which share the memory budget of the default count.
    """
    stream_df = replay(spark, data_dir, table_name, columns)
    table_bytes = folder_bytes(spark, table_path(data_dir, table_name))
    default_partitions, n_partitions = (
        min(
            get_shuffle_partitions(spark),
            max(
                math.ceil(table_bytes / target_bytes),
                spark.sparkContext.defaultParallelism,
            ),
        )
        for target_bytes in (BYTES_PER_STATE_PARTITION, partition_bytes)
    )
    state_settings = (
        scaled_state_settings(spark, default_partitions / n_partitions)
        if n_partitions > default_partitions
        else {}
    )
    with temporary_settings(
        spark, {"spark.sql.shuffle.partitions": str(n_partitions), **state_settings}
    ):
        running_job = job(stream_df, folder=new_scratch_path(spark, "stream"))
    return running_job.result()


def files_per_batch(n_files: int) -> int:
    """Return the number of files per trigger that splits a backlog into several micro-batches of bounded size."""
    limit_reserving_last_batch = (n_files - 1) // (REPLAY_BATCHES - 1)
    return max(
        1,
        min(
            math.ceil(n_files / REPLAY_BATCHES),
            limit_reserving_last_batch,
            MAX_FILES_PER_BATCH,
        ),
    )
