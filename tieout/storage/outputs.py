"""Publish reports and tables as plain files at stable paths for downstream consumers.

Each output is written to a staging directory and moved into place once complete, so an interrupted run never leaves
partial or mixed output. Nothing is deleted. Previous versions are kept in a sibling ``_superseded`` directory as an
audit trail, until the owner's retention policy removes them.
"""

import uuid
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tieout.schema import InputError
from tieout.storage.files import (
    create_marker,
    exists,
    move,
    qualify_path,
    without_wildcards,
)

# Distinguishes a previous run's output, which is safe to replace, from unrelated data at the same path.
MARKER = "_published"


class FileFormat(NamedTuple):
    """A Spark data source format and the options needed to round-trip data through it."""

    name: str
    write_options: Mapping[str, object]
    read_options: Mapping[str, object]

    def read(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ) -> DataFrame:
        """Read the files at ``path`` into a DataFrame."""
        return spark.read.load(
            without_wildcards(path), self.name, schema, **self.read_options
        )


_CSV_DIALECT = {"header": True, "escape": '"', "lineSep": "\n", "encoding": "UTF-8"}

PARQUET = FileFormat("parquet", {}, {})
CSV = FileFormat(
    "csv",
    {
        **_CSV_DIALECT,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    # Use a null sentinel that never occurs in the data to keep quoted empty strings distinct from nulls.
    {**_CSV_DIALECT, "multiLine": True, "nullValue": "\0absent\0"},
)


def publish(
    df: DataFrame, folder: str, name: str, file_format: FileFormat = PARQUET
) -> DataFrame:
    """Write ``df`` to ``folder/name``, replacing any previous output, and read it back."""
    write_output(df, folder, name, file_format)
    return file_format.read(df.sparkSession, f"{folder}/{name}", df.schema)


def write_output(
    df: DataFrame,
    folder: str,
    name: str,
    file_format: FileFormat,
    by: Sequence[str] = (),
) -> None:
    """Write ``df`` to ``folder/name``, partitioned by the ``by`` columns, replacing any previous output."""
    spark = df.sparkSession
    path = f"{folder}/{name}"
    version = f"{name}-{uuid.uuid4().hex[:12]}"
    if exists(spark, path) and not exists(spark, f"{path}/{MARKER}"):
        raise InputError(
            f"{path} is in the way, and isn't the output of an earlier run"
        )
    staging_path = f"{folder}/_unfinished/{version}"
    df.write.save(
        staging_path,
        file_format.name,
        partitionBy=list(by) or None,
        **file_format.write_options,
    )
    create_marker(spark, f"{staging_path}/{MARKER}")
    if exists(spark, path):
        move(spark, path, f"{folder}/_superseded/{version}")
    move(spark, staging_path, path)


def publish_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Publish ``df`` as Parquet and register it as a SQL view called ``name``."""
    published_df = publish(df, folder, name)
    register_view(df.sparkSession, folder, name)
    return published_df


def register_view(spark: SparkSession, folder: str, name: str) -> None:
    """Register a published table as a view, visible to every session that shares the catalog.

    Using a view over the files means that replacing the catalog entry can never drop a table's data.
    """
    path = without_wildcards(qualify_path(spark, f"{folder}/{name}")).replace("`", "``")
    spark.sql(f"create or replace view `{name}` as select * from parquet.`{path}`")
