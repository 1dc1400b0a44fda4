"""Discover each file's columns by reading only its header on the executors."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tieout.schema import column_names, normalize_header
from tieout.sources.delimited import read_header
from tieout.sources.packing import detect_container_format, unpacked
from tieout.sources.workbooks import (
    WORKBOOK_EXTENSION,
    read_sheet_header,
    read_sheet_rows,
)
from tieout.storage.files import open_file

_NAMES_TYPE = pa.list_(pa.string())
_LAYOUT_SCHEMA = pa.schema(
    {
        "source_file": pa.string(),
        "path": pa.string(),
        "size": pa.int64(),
        "packing": pa.string(),
        "header": _NAMES_TYPE,
        "names": _NAMES_TYPE,
        "columns": _NAMES_TYPE,
        "records_at": pa.int64(),
    }
)


def read_layouts(listing_df: DataFrame) -> DataFrame:
    """Return each listed file with its raw ``header``, normalized ``names`` and target ``columns``.

    ``packing`` is the extension of a workbook or compressed file, and null for plain CSV. ``records_at`` is the byte
    offset of the first CSV record.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [_read_file_layout(**file) for file in batch.to_pylist()],
                _LAYOUT_SCHEMA,
            )

    files_df = listing_df.select("source_file", "path", "size")
    return files_df.repartition(
        listing_df.sparkSession.sparkContext.defaultParallelism
    ).mapInArrow(read_partition, from_arrow_schema(_LAYOUT_SCHEMA))


def _read_file_layout(source_file: str, path: str, size: int) -> dict:
    if source_file.endswith(f".{WORKBOOK_EXTENSION}"):
        with open_file(path) as stream:
            container_format, header, data_offset = (
                WORKBOOK_EXTENSION,
                read_sheet_header(read_sheet_rows(source_file, stream)),
                0,
            )
    else:
        container_format = detect_container_format(source_file, path)
        with unpacked(source_file, path, container_format) as stream:
            header, data_offset = read_header(source_file, stream), stream.tell()
    names = list(map(normalize_header, header))
    return dict(
        zip(
            _LAYOUT_SCHEMA.names,
            (
                source_file,
                path,
                size,
                container_format,
                header,
                names,
                column_names(header),
                data_offset,
            ),
        )
    )
