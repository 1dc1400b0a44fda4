"""Clean raw export text into a typed ledger.

Cleaning never rejects a row as invalid. Unparseable values become null and the row is kept for the controls to flag.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull

from tieout.functions.dates import DATE_FORMATS, DateFormat, parse_date
from tieout.functions.frames import union_by_name
from tieout.functions.money import parse_amount, total
from tieout.functions.nulls import sum_of_counts
from tieout.functions.text import null_if_missing, strip
from tieout.schema import (
    ARRIVAL_COLUMNS,
    CRITICAL_COLUMNS,
    column_names,
    named,
    require_columns,
)

COPY_COUNT_COLUMN = "copies"
# Only these columns are trimmed. Invoice numbers and accounts are audit evidence, and are compared verbatim.
ID_COLUMNS = ("transaction_id", "vendor_id")


def normalize_headers(df: DataFrame) -> DataFrame:
    """Trim and lowercase the column names."""
    return df.toDF(*column_names(df.columns, reserved=()))


def normalize_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace empty strings and tokens such as ``N/A`` with nulls."""
    return df.withColumns(
        {column: null_if_missing(named(column)) for column in columns}
    )


def trim_identifiers(df: DataFrame, columns: Sequence[str] = ID_COLUMNS) -> DataFrame:
    """Trim identifiers, preserving case. Whitespace-only values become empty strings rather than null."""
    return df.withColumns(
        {column: strip(named(column).cast("string")) for column in columns}
    )


def standardize(
    raw_df: DataFrame, date_formats: Sequence[DateFormat] = DATE_FORMATS
) -> DataFrame:
    """Normalize headers and nulls and parse typed values, keeping every row and any extra columns."""
    raw_df = normalize_headers(raw_df)
    require_columns(raw_df.columns, CRITICAL_COLUMNS, "the exports")
    string_columns = [
        column
        for column, dtype in raw_df.dtypes
        if dtype == "string" and column != "source_file"
    ]
    return parse_values(normalize_nulls(raw_df, string_columns), date_formats)


def parse_values(
    df: DataFrame, date_formats: Sequence[DateFormat] = DATE_FORMATS
) -> DataFrame:
    """Trim identifiers and parse amounts and dates. Headers and nulls must already be normalized."""
    return trim_identifiers(df).withColumns(
        {
            "amount": parse_amount(col("amount").cast("string")),
            "txn_date": parse_date(col("txn_date").cast("string"), date_formats),
        }
    )


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate identical rows. The source file is compared too, so a row sent in two files is kept twice."""
    return df.drop(*ARRIVAL_COLUMNS).distinct()


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Deduplicate like ``drop_exact_duplicates``, adding each row's occurrence count as ``COPY_COUNT_COLUMN``."""
    records = df.drop(*ARRIVAL_COLUMNS)
    return records.groupBy(*map(named, records.columns)).agg(
        count("*").alias(COPY_COUNT_COLUMN)
    )


def deduplicate_with_lineage(df: DataFrame) -> DataFrame:
    """Deduplicate like ``drop_exact_duplicates``, adding each row's first and last line number in its source file."""
    grouped = df.groupBy(*map(named, df.drop(*ARRIVAL_COLUMNS).columns))
    return grouped.agg(
        F.min("line_no").alias("first_line_no"), F.max("line_no").alias("last_line_no")
    )


def clean_transactions(
    raw_df: DataFrame, date_formats: Sequence[DateFormat] = DATE_FORMATS
) -> DataFrame:
    """Standardize raw export rows, then drop exact duplicates from the result."""
    return drop_exact_duplicates(standardize(raw_df, date_formats))


def cleaning_summary(deduplicated_df: DataFrame) -> DataFrame:
    """Return one row of input, duplicate, output and null counts from the result of ``deduplicate_with_counts``."""
    rows_in = sum_of_counts(COPY_COUNT_COLUMN)
    rows_out = count("*")
    return deduplicated_df.agg(
        rows_in.alias("rows_in"),
        (rows_in - rows_out).alias("exact_duplicates_removed"),
        rows_out.alias("rows_out"),
        count_if(isnull("amount")).alias("null_amount"),
        count_if(isnull("txn_date")).alias("null_date"),
        count_if(isnull("vendor_id")).alias("null_vendor_id"),
    )


def load_log(deduplicated_df: DataFrame, files: DataFrame) -> DataFrame:
    """Return rows read, rows kept and their total amount per file, from the result of ``deduplicate_with_counts``."""
    return (
        union_by_name(
            [
                deduplicated_df.select("source_file", "amount", COPY_COUNT_COLUMN),
                files.select("source_file"),
            ]
        )
        .groupBy("source_file")
        .agg(
            sum_of_counts(COPY_COUNT_COLUMN).alias("rows_in"),
            count(COPY_COUNT_COLUMN).alias("rows_out"),
            total("amount").alias("total_amount"),
        )
    )
