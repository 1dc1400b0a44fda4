"""Restore landing folders from archive tables with one row per file."""

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tieout.schema import InputError
from tieout.storage.files import get_arrow_file_system, qualify_path, remove_on_exit
from tieout.storage.scratch import new_scratch_path


def restore_to_scratch_folder(archive: DataFrame) -> str:
    """Restore the files to a new scratch folder that is deleted on application exit, and return its path."""
    folder = restore_folder(archive, new_scratch_path(archive.sparkSession, "landing"))
    remove_on_exit(archive.sparkSession, folder)
    return folder


def restore_folder(archive: DataFrame, folder: str) -> str:
    """Write each row's ``content`` to ``file_name`` in ``folder`` from the executors, and return the folder path."""
    folder = qualify_path(archive.sparkSession, folder)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = get_arrow_file_system(folder)
        fs.create_dir(root)
        for batch in batches:
            for file_name, content in zip(
                batch["file_name"].to_pylist(), batch["content"]
            ):
                if "/" in file_name or file_name in ("", ".", ".."):
                    raise InputError(
                        f"An archived file must have a plain name, not {file_name!r}"
                    )
                # Write to a temporary file and rename it, so a failed or retried task leaves no partial export.
                temp_path = f"{root}/.{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                fs.move(temp_path, f"{root}/{file_name}")
            yield batch.select(["file_name"])

    archive.select("file_name", "content").mapInArrow(
        write_files, "file_name string"
    ).count()
    return folder
