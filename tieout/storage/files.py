"""File utilities for any Spark-supported file system."""

import re
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with the scheme and authority that Spark would use."""
    fs, hadoop_path = _get_hadoop_file_system(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """Return the sorted names in ``folder`` that start with ``prefix``, or an empty list if it doesn't exist."""
    fs, pattern = _get_hadoop_file_system(
        spark, without_wildcards(f"{folder}/{prefix}") + "*"
    )
    return sorted(entry.getPath().getName() for entry in fs.globStatus(pattern) or [])


def list_files(spark: SparkSession, folder: str, prefix: str = "") -> DataFrame:
    """Return ``source_file``, ``path`` and ``size`` for each file whose name starts with ``prefix``.

    Listing runs on an executor, so it scales to large directories and includes names that Hadoop hides or rejects.
    """
    folder = qualify_path(spark, folder)

    def list_on_executor(
        _batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fs, path = get_arrow_file_system(folder)
        entries = fs.get_file_info(FileSelector(path, allow_not_found=True))
        sizes = {
            file.base_name: file.size
            for file in entries
            if file.is_file and file.base_name.startswith(prefix)
        }
        files = {
            "source_file": list(sizes),
            "path": [f"{folder}/{name}" for name in sizes],
            "size": [*sizes.values()],
        }
        yield from pa.table(files).to_batches(max_chunksize=10_000) if sizes else ()

    return spark.range(1, numPartitions=1).mapInArrow(
        list_on_executor, "source_file string, path string, size long"
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the file or directory exists."""
    fs, hadoop_path = _get_hadoop_file_system(spark, path)
    return fs.exists(hadoop_path)


def move(spark: SparkSession, path: str, dest_path: str) -> None:
    """Move a file or directory, failing if the destination already exists."""
    (fs, source), (_, destination) = _get_hadoop_file_system(
        spark, path
    ), _get_hadoop_file_system(spark, dest_path)
    fs.mkdirs(destination.getParent())
    if fs.exists(destination) or not fs.rename(source, destination):
        raise OSError(f"{path} can't be moved to {dest_path}")


def folder_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of the files in a directory."""
    fs, hadoop_path = _get_hadoop_file_system(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    fs, hadoop_path = _get_hadoop_file_system(spark, path)
    fs.create(hadoop_path, False).close()


def remove_on_exit(spark: SparkSession, folder: str) -> None:
    """Mark a directory written by this run for deletion when the application exits."""
    fs, hadoop_path = _get_hadoop_file_system(spark, folder)
    fs.deleteOnExit(hadoop_path)


def without_wildcards(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def get_arrow_file_system(path: str) -> tuple[FileSystem, str]:
    """Resolve a qualified path to an Arrow file system and the path within it. Safe to call on executors."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe="/:@"))


def open_file(path: str) -> pa.NativeFile:
    """Open a qualified path for random-access reads. Safe to call on executors."""
    fs, fs_path = get_arrow_file_system(path)
    return fs.open_input_file(fs_path)


def _get_hadoop_file_system(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
