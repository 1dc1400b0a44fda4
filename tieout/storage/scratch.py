"""Scratch storage that is shared by all executors and survives executor loss."""

import re
import tempfile
import uuid
from collections.abc import Mapping
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tieout.storage.files import folder_bytes, remove_on_exit, without_wildcards

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
_UNPACKED = {"compression": "none", "parquet.enable.dictionary": "false"}
_BYTES_PER_ROW = 32
_WORTH_COUNTING_BYTES = 4 << 20


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory, grouped by application for bulk cleanup."""
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = _local_scratch_root()
    return f"{root.rstrip('/')}/tieout-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def working_copy(rows: DataFrame, options: Mapping[str, object] | None = None) -> str:
    """Write ``rows`` as Parquet to a scratch directory that is deleted on application exit, and return its path."""
    folder = new_scratch_path(rows.sparkSession, "rows")
    rows.write.options(**_NO_SUCCESS_MARKER, **options or {}).parquet(folder)
    remove_on_exit(rows.sparkSession, folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once by writing it to scratch storage and reading it back.

    This truncates lineage and gives downstream steps column pruning and accurate size statistics for join planning.
    """
    return _read_with_same_schema(rows, working_copy(rows))


def materialize_with_size(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and return the result with its estimated in-memory size in bytes.

    The copy is uncompressed, so file size reflects data size. Small copies omit per-row overhead to avoid a count job.
    """
    folder = working_copy(rows, _UNPACKED)
    materialized_df = _read_with_same_schema(rows, folder)
    size = folder_bytes(rows.sparkSession, folder)
    return materialized_df, (
        size + _BYTES_PER_ROW * materialized_df.count()
        if size > _WORTH_COUNTING_BYTES
        else size
    )


def _read_with_same_schema(rows: DataFrame, folder: str) -> DataFrame:
    return rows.sparkSession.read.schema(rows.schema).parquet(without_wildcards(folder))


@cache
def _local_scratch_root() -> str:
    return Path(tempfile.mkdtemp(prefix="tieout-")).as_uri()
