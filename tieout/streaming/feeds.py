"""Append-only streaming jobs that ingest exports, clean staged lines and record audit exceptions."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    replace,
    substring_index,
    url_decode,
)

from tieout.functions.text import FINGERPRINT_COLUMNS, fingerprint
from tieout.jobs.publishing import clean_exports
from tieout.operators import findings
from tieout.operators.cleaning import COPY_COUNT_COLUMN, load_log, standardize
from tieout.operators.controls import REFERENTIAL_INTEGRITY, Check, check_completeness
from tieout.operators.vendors import get_known_vendor_ids
from tieout.primitives.keyed import Lookup
from tieout.schema import ARRIVAL_COLUMNS, CRITICAL_COLUMNS, TOTAL, InputError, named
from tieout.session import run_concurrently
from tieout.sources.landing import EXPORT_PREFIX, FileSet
from tieout.storage.files import list_files, without_wildcards
from tieout.storage.scratch import materialize
from tieout.storage.store import StoredTable
from tieout.streaming.replay import MAX_FILES_PER_BATCH, file_stream_reader
from tieout.streaming.runner import LARGE_STATE_SETTINGS, RunningJob, start

_LOAD_LOG_SCHEMA = f"source_file string, rows_in bigint, rows_out bigint, total_amount {TOTAL.simpleString()}"


def ingest_files(
    spark: SparkSession,
    landing_folder: str,
    folder: str,
    every: str | None = None,
    max_files: int = MAX_FILES_PER_BATCH,
) -> RunningJob:
    """Clean each new export in the landing directory, append it to ``transactions`` and record it in ``load_log``.

    The stream carries only file metadata; each micro-batch is read the same way as a full directory. An export must
    be fully written before it is given its final name.

    Spark's file source skips some files, such as empty ones, and a single micro-batch can't detect that a required
    column is missing from every export. A catch-up run is therefore validated afterwards against the files present at
    startup. A long-running stream checks for zero-byte exports before each micro-batch and fails, naming the first.
    """
    reader = (
        file_stream_reader(spark, max_files)
        .format("binaryFile")
        .option("pathGlobFilter", f"{EXPORT_PREFIX}*")
    )
    reader = reader.schema(
        "path string, modificationTime timestamp, length long, content binary"
    )
    path = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
    stream_df = reader.load(without_wildcards(landing_folder)).select(
        substring_index(path, "/", -1).alias("source_file"),
        path.alias("path"),
        col("length").alias("size"),
    )
    transactions_table = StoredTable(spark, f"{folder}/transactions")
    log_table = StoredTable(spark, f"{folder}/load_log", _LOAD_LOG_SCHEMA)

    def load_batch(files_df: DataFrame, batch_id: int) -> None:
        exports = FileSet(files_df, stored=False)
        cleaned_df = clean_exports(exports).persist()
        try:
            transactions_table.append(cleaned_df.drop(COPY_COUNT_COLUMN), batch_id)
            log_table.append(load_log(cleaned_df, files_df), batch_id)
        finally:
            cleaned_df.unpersist()

    def validate_and_load_batch(files_df: DataFrame, batch_id: int) -> None:
        _check_no_empty_files(list_files(spark, landing_folder, EXPORT_PREFIX))
        load_batch(files_df, batch_id)

    if every:
        return RunningJob(
            start(stream_df, validate_and_load_batch, folder, every), log_table
        )
    initial_files_df = materialize(list_files(spark, landing_folder, EXPORT_PREFIX))
    return RunningJob(
        start(stream_df, load_batch, folder, None),
        log_table,
        lambda: _check_all_loaded(initial_files_df, log_table.read()),
    )


def clean_lines(lines: DataFrame, folder: str, every: str | None = None) -> RunningJob:
    """Standardize lines and append them to ``cleaned``, dropping duplicates however late they arrive.

    Only each line's fingerprint is kept in state. Spark would send all duplicates of a line to the same task, so
    each Arrow batch is deduplicated before the shuffle to reduce skew.
    """
    standardized_df = standardize(lines).drop(*ARRIVAL_COLUMNS)
    fingerprinted_df = standardized_df.withColumns(
        fingerprint(*map(named, standardized_df.columns))
    )
    deduplicated_df = (
        fingerprinted_df.mapInArrow(_deduplicate_within_chunks, fingerprinted_df.schema)
        .dropDuplicates(FINGERPRINT_COLUMNS)
        .drop(*FINGERPRINT_COLUMNS)
    )
    cleaned_table = StoredTable(
        lines.sparkSession, f"{folder}/cleaned", standardized_df.schema
    )
    return RunningJob(
        start(
            deduplicated_df, cleaned_table.append, folder, every, LARGE_STATE_SETTINGS
        ),
        cleaned_table,
    )


def raise_exceptions(
    entries_df: DataFrame, master: DataFrame, folder: str, every: str | None = None
) -> RunningJob:
    """Append incomplete and orphaned entries to ``exceptions``, once per failed check, and the rest to ``accepted``.

    The vendor master is read once, at job startup.
    """
    vendor_lookup = Lookup(
        get_known_vendor_ids(master).withColumn("_known", lit(True)), ["vendor_id"]
    )
    vendor_lookup.prepare()
    exceptions_schema = entries_df.withColumns(
        dict.fromkeys(["check_name", "issue"], lit(""))
    ).schema
    exceptions_table = StoredTable(
        entries_df.sparkSession, f"{folder}/exceptions", exceptions_schema
    )
    accepted_table = StoredTable(
        entries_df.sparkSession, f"{folder}/accepted", entries_df.schema
    )

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        joined_df = vendor_lookup.join(batch_df, "left")
        is_orphan = isnotnull("vendor_id") & isnull("_known")
        checks = [
            check_completeness(joined_df),
            Check(REFERENTIAL_INTEGRITY, joined_df, is_orphan),
        ]
        flagged_df = findings.with_flags(checks).drop("_known")
        valid_df = flagged_df.filter(
            ~findings.fails_any_check(check.name for check in checks)
        ).select(*batch_df.columns)
        run_concurrently(
            batch_df.sparkSession,
            lambda: exceptions_table.append(
                findings.flags_to_exceptions(flagged_df), batch_id
            ),
            lambda: accepted_table.append(valid_df, batch_id),
        )

    return RunningJob(start(entries_df, route_batch, folder, every), exceptions_table)


def _check_all_loaded(files_df: DataFrame, log_df: DataFrame) -> None:
    exports = FileSet(files_df, stored=False)
    if exports.n_files:
        exports.requiring(CRITICAL_COLUMNS)
    if skipped_file := files_df.join(log_df, "source_file", "left_anti").first():
        raise InputError(
            f"{skipped_file.source_file} wasn't loaded, because a stream passes over a file of that name"
        )


def _check_no_empty_files(files_df: DataFrame) -> None:
    if file_name := files_df.filter("size = 0").agg(F.min("source_file")).first()[0]:
        raise InputError(f"{file_name} has no header")


def _deduplicate_within_chunks(
    chunks: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep the first row per fingerprint within each Arrow batch."""
    for chunk in chunks:
        indexed = pa.table(chunk.select(FINGERPRINT_COLUMNS)).append_column(
            "place", pa.array(np.arange(len(chunk)))
        )
        first_indexes = indexed.group_by(
            list(FINGERPRINT_COLUMNS), use_threads=False
        ).aggregate([("place", "min")])
        yield chunk.take(first_indexes["place_min"].combine_chunks())
