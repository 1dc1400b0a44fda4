"""Split large CSV files for parallel reads, even when quoted fields contain line breaks.

A task that starts mid-file doesn't know whether it is inside a quoted field. Each block is therefore scanned for both
initial quote states, and a window chains the results to find each block's first record. This only affects which task
reads which records, never how they are parsed. Only one small row per block is shuffled.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    lag,
    last,
    lead,
    lit,
    sequence,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from tieout.sources.delimited import find_open_record_end, ends_inside_quotes
from tieout.sources.packing import unpacked

BLOCK_BYTES = 32 << 20

_SCAN_RESULT_TYPE = pa.struct({"first_record": pa.int64(), "ends_inside": pa.bool_()})
_SCAN_BY_QUOTE_STATE_TYPE = pa.struct(
    {"outside": _SCAN_RESULT_TYPE, "inside": _SCAN_RESULT_TYPE}
)


def split_at_record_boundaries(
    layouts: DataFrame, block_bytes: int, num_partitions: int
) -> DataFrame:
    """Return one layout row per block of each uncompressed file; bytes ``start`` to ``end`` span records starting in it."""

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                _scan_record_boundaries(*_read_block_lines(block, block_bytes))
                for block in batch.to_pylist()
            ]
            yield batch.append_column(
                "begun", pa.array(results, _SCAN_BY_QUOTE_STATE_TYPE)
            )

    blocks = layouts.withColumn(
        "block", explode(sequence("records_at", "size", lit(block_bytes)))
    )
    scan_schema = StructType(
        [
            *blocks.schema,
            StructField("begun", from_arrow_type(_SCAN_BY_QUOTE_STATE_TYPE)),
        ]
    )
    blocks = blocks.repartition(num_partitions).mapInArrow(scan_blocks, scan_schema)

    # Each block preserves, flips or resets the quote state, so take the last reset and apply any later flips.
    file_window = Window.partitionBy("path").orderBy("block")
    if_outside, if_inside, flipped = map(
        col, ["begun.outside.ends_inside", "begun.inside.ends_inside", "flipped"]
    )
    last_reset = last(
        when(if_outside == if_inside, if_outside != flipped), ignorenulls=True
    ).over(file_window)
    result = when(lag("ends_inside").over(file_window), col("begun.inside")).otherwise(
        col("begun.outside")
    )
    return (
        blocks.withColumn(
            "flipped", count_if(if_outside & ~if_inside).over(file_window) % 2 == 1
        )
        .withColumn("ends_inside", coalesce(last_reset, lit(False)) != flipped)
        .withColumn("start", result["first_record"])
        .where("start is not null")
        .withColumn("end", coalesce(lead("start").over(file_window), "size"))
        .where("start < end")
        .select(*layouts.columns, "start", "end")
    )


def _read_block_lines(block: dict, block_bytes: int) -> tuple[int, bytes]:
    """Read the lines that start in a block, returning the first line's byte offset and the lines."""
    with unpacked(block["source_file"], block["path"], None) as stream:
        stream.seek(block["block"] - 1)
        start_offset = block["block"] - 1 + len(stream.readline())
        lines = stream.read(max(0, block["block"] + block_bytes - start_offset))
        return start_offset, (
            lines + stream.readline() if lines and not lines.endswith(b"\n") else lines
        )


def _scan_record_boundaries(start_offset: int, lines: bytes) -> tuple[tuple, tuple]:
    """Return the first record's offset and the final quote state for each initial state: outside, then inside."""

    def scan_from(offset: int | None) -> tuple[int | None, bool]:
        return (
            (None, True)
            if offset is None
            else (start_offset + offset, ends_inside_quotes(lines, offset))
        )

    return scan_from(0), scan_from(find_open_record_end(lines))
