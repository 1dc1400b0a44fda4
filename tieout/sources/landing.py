"""Read transaction exports, the vendor master and control totals from CSV and Excel files in a landing folder.

Source systems reorder, re-case, add and drop columns, so the executors first read each file's header. The file list
and layouts stay in a DataFrame that drives a single scan of all files; only the distinct layouts are collected.
"""

import io
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    format_string,
    isnull,
    lit,
    raise_error,
    when,
)

from tieout.operators.cleaning import normalize_nulls
from tieout.schema import (
    BUSINESS_COLUMNS,
    MONEY,
    VENDOR_COLUMNS,
    InputError,
    require_columns,
    string_schema,
)
from tieout.sources.csv_blocks import BLOCK_BYTES, split_at_record_boundaries
from tieout.sources.delimited import read_records
from tieout.sources.layouts import read_layouts
from tieout.sources.packing import unpacked
from tieout.sources.workbooks import WORKBOOK_EXTENSION, read_sheet_batches
from tieout.storage.files import list_files, open_file
from tieout.storage.scratch import materialize

EXPORT_PREFIX = "transactions_"
VENDOR_PREFIX = "vendors_"
CONTROL_PREFIX = "control_totals_"
FILES_PER_TASK = 32

_PLAIN_NUMBER = r"^\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)\s*\z"


@dataclass(frozen=True)
class FileSet:
    """CSV and Excel files that make up one table, listed as rows of ``source_file``, ``path`` and ``size``.

    ``expected`` columns are always returned, as nulls where a file lacks them. If ``stored`` is set, the layouts are
    materialized on first use so that the folder is listed only once; this is unnecessary for an immutable file list.
    """

    files: DataFrame
    expected: Sequence[str] = BUSINESS_COLUMNS
    block_bytes: int = BLOCK_BYTES
    stored: bool = True

    @cached_property
    def layouts(self) -> DataFrame:
        """One row per file, as returned by ``read_layouts``."""
        layouts = read_layouts(self.files)
        return materialize(layouts) if self.stored else layouts

    @cached_property
    def distinct_layouts(self) -> list[Row]:
        """Each distinct ``columns`` list with its ``first_file`` and file size stats. Raises if a header is missing."""
        size_stats = (
            count("*").alias("n_files"),
            F.sum("size").alias("size"),
            F.max("size").alias("largest"),
        )
        layouts = (
            self.layouts.groupBy("columns")
            .agg(F.min("source_file").alias("first_file"), *size_stats)
            .collect()
        )
        for layout in layouts:
            if not layout.columns:
                raise InputError(f"{layout.first_file} has no header")
        return sorted(layouts, key=lambda layout: layout.first_file)

    @property
    def n_files(self) -> int:
        return sum(layout.n_files for layout in self.distinct_layouts)

    def present_columns(self) -> list[str]:
        """Return the union of the columns in all files."""
        return list(
            dict.fromkeys(
                column for layout in self.distinct_layouts for column in layout.columns
            )
        )

    def requiring(self, columns: Sequence[str]) -> "FileSet":
        """Validate that each column is present in at least one file, and return ``self``."""
        require_columns(self.present_columns(), columns, "every file")
        return self

    def requiring_in_each(self, columns: Sequence[str]) -> "FileSet":
        """Validate that every file has all of the columns, and return ``self``."""
        for layout in self.distinct_layouts:
            require_columns(layout.columns, columns, layout.first_file)
        return self

    def rows(self) -> DataFrame:
        """Read all records as strings, aligned by column name, with null tokens converted to nulls.

        ``source_file`` identifies each record's file and ``line_no`` increases in file order.
        """
        columns = list(dict.fromkeys([*self.expected, *self.present_columns()]))

        def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for split in batch.to_pylist():
                    yield from _read_split(split, columns)

        df = self._stretches().mapInArrow(
            read_splits, string_schema([*columns, "source_file"]).add("line_no", "long")
        )
        return normalize_nulls(df, columns)

    def _stretches(self) -> DataFrame:
        """Plan the input splits: whole files, or blocks for large uncompressed files."""
        n_bytes = sum(layout.size for layout in self.distinct_layouts)
        estimated_tasks = n_bytes / self.block_bytes + self.n_files / FILES_PER_TASK
        num_partitions = max(
            math.ceil(estimated_tasks),
            min(self.n_files, self.files.sparkSession.sparkContext.defaultParallelism),
            1,
        )
        files = self.layouts.drop("header", "names")
        splits = files.withColumns(
            {"start": col("records_at"), "end": lit(None).cast("long")}
        )
        if any(layout.largest > self.block_bytes for layout in self.distinct_layouts):
            should_split = isnull("packing") & (col("size") > self.block_bytes)
            blocks = split_at_record_boundaries(
                files.filter(should_split), self.block_bytes, num_partitions
            )
            splits = splits.filter(~should_split).union(blocks)
        return splits.repartition(num_partitions)


def find_exports(
    spark: SparkSession, folder: str, prefix: str = EXPORT_PREFIX
) -> FileSet:
    """Find the transaction exports in a folder. Raises ``InputError`` if there are none."""
    return _find_files(spark, folder, prefix, BUSINESS_COLUMNS)


def find_csv_exports(
    spark: SparkSession, folder: str, prefix: str = EXPORT_PREFIX
) -> FileSet:
    """Find the CSV exports in a folder, compressed or not. Raises ``InputError`` if there are none."""
    exports = FileSet(list_files(spark, folder, prefix).filter(~_is_workbook()))
    if not exports.n_files:
        raise InputError(f"No CSV file in {folder} has a name starting with {prefix}")
    return exports


def find_workbook_exports(
    spark: SparkSession, folder: str, prefix: str = EXPORT_PREFIX
) -> FileSet:
    """Find the Excel exports in a folder. The result may be empty."""
    return FileSet(list_files(spark, folder, prefix).filter(_is_workbook()))


def read_vendor_master(
    spark: SparkSession, folder: str, prefix: str = VENDOR_PREFIX
) -> DataFrame:
    """Read the vendor master as strings; ``source_file`` and then ``line_no`` define the record order.

    Every file must have ID and name columns; otherwise all postings for its vendors would appear to be orphans.
    """
    files = _find_files(spark, folder, prefix, VENDOR_COLUMNS, "vendors.csv")
    return files.requiring_in_each(["vendor_id", "vendor_name"]).rows()


def read_control_totals(
    spark: SparkSession, folder: str, prefix: str = CONTROL_PREFIX
) -> DataFrame:
    """Read one control total per account, keeping the account exactly as written.

    Control totals are audit evidence, so they are never cleaned: a duplicate account, or a total that is neither
    blank nor a plain number, fails the job that evaluates the result.
    """
    columns = ["gl_account", "control_total"]
    records = (
        _find_files(spark, folder, prefix, columns, "control_totals.csv")
        .requiring_in_each(columns)
        .rows()
    )
    accounts = records.groupBy("gl_account").agg(
        count("*").alias("listings"), F.max("control_total").alias("text")
    )
    account = col("gl_account")
    raw_total = col("text")
    total = when(raw_total.rlike(_PLAIN_NUMBER), raw_total.try_cast(MONEY))
    duplicate_error = format_string(
        "Control account %s is listed more than once", account
    )
    parse_error = format_string(
        "The control total of account %s is not a plain number: %s", account, raw_total
    )
    error = when(col("listings") > 1, duplicate_error).when(
        total.isNull() & raw_total.rlike(r"\S"), parse_error
    )
    validated = accounts.filter(
        when(error.isNull(), True).otherwise(raise_error(error))
    )
    return validated.select(account, total.alias("control_total"))


def _find_files(
    spark: SparkSession,
    folder: str,
    prefix: str,
    expected: Sequence[str],
    fallback_file: str | None = None,
) -> FileSet:
    """Find the files whose names start with ``prefix``, or ``fallback_file`` if there are none."""
    files = FileSet(list_files(spark, folder, prefix), expected)
    if not files.n_files and fallback_file:
        files = FileSet(
            list_files(spark, folder, fallback_file).filter(
                col("source_file") == fallback_file
            ),
            expected,
        )
    if not files.n_files:
        raise InputError(f"No file in {folder} has a name starting with {prefix}")
    return files


def _is_workbook() -> Column:
    return col("source_file").endswith(f".{WORKBOOK_EXTENSION}")


def _read_split(split: dict, output_columns: Sequence[str]) -> Iterator[pa.RecordBatch]:
    file_name = split["source_file"]
    file_columns = split["columns"]
    if split["packing"] == WORKBOOK_EXTENSION:
        with open_file(split["path"]) as stream:
            yield from read_sheet_batches(
                file_name, io.BytesIO(stream.read()), output_columns
            )
        return
    with unpacked(file_name, split["path"], split["packing"]) as stream:
        stream.seek(split["start"])
        for records in read_records(file_name, stream, file_columns, split["end"]):
            nulls = pa.nulls(len(records), pa.string())
            values = {
                column: records[column] if column in file_columns else nulls
                for column in output_columns
            }
            lineage = {
                "source_file": pa.repeat(file_name, len(records)),
                "line_no": records["line_no"],
            }
            yield from pa.table(values | lineage).to_batches()
