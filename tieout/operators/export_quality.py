"""Data quality reports on the raw exports, covering ingestion completeness, schema drift and parsing accuracy."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_join,
    arrays_zip,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
    when,
)

from tieout.functions.dates import DAY_FIRST, MONTH_FIRST, parse_date
from tieout.functions.money import parse_amount
from tieout.functions.text import is_missing, strip
from tieout.schema import BUSINESS_COLUMNS, CRITICAL_COLUMNS

Parser = Callable[[Column], Column]


def count_ingested_records(raw_df: DataFrame, files: DataFrame) -> DataFrame:
    """Count the records read from each of ``files``, including empty files, and add a ``TOTAL`` row."""
    increments = raw_df.select("source_file", lit(1).alias("n")).union(
        files.select("source_file", lit(0))
    )
    counts = increments.rollup("source_file").agg(F.sum("n").alias("n_rows"))
    return counts.fillna({"source_file": "TOTAL"})


def detect_header_drift(
    headers: DataFrame,
    expected: Sequence[str] = BUSINESS_COLUMNS,
    critical: Sequence[str] = CRITICAL_COLUMNS,
) -> DataFrame:
    """Compare each file's raw ``header`` and normalized ``names`` with the expected columns."""
    actual_names = col("names")
    expected_names = lit(list(expected))

    def format_sorted_list(items: Column) -> Column:
        return array_join(sort_array(items), ",")

    return headers.select(
        "source_file",
        format_sorted_list(array_except(expected_names, actual_names)).alias(
            "missing_columns"
        ),
        format_sorted_list(array_except(actual_names, expected_names)).alias(
            "extra_columns"
        ),
        (
            array_intersect(actual_names, expected_names)
            != array_intersect(expected_names, actual_names)
        ).alias("reordered"),
        (actual_names != col("header")).alias("respelled"),
        (size(array_except(lit(list(critical)), actual_names)) == 0).alias(
            "has_critical_columns"
        ),
    )


def build_field_mapping(
    headers: DataFrame, expected: Sequence[str] = BUSINESS_COLUMNS
) -> DataFrame:
    """Map each source field's ``position`` and raw name (``as_written``) to its target column, per file."""
    fields = headers.select(
        "source_file",
        posexplode(arrays_zip("header", "columns")).alias("index", "field"),
    )
    column_name = col("field")["columns"]
    return fields.select(
        "source_file",
        (col("index") + 1).alias("position"),
        col("field")["header"].alias("as_written"),
        column_name.alias("column_name"),
        column_name.isin(*expected).alias("expected"),
    )


def find_changed_cells(
    raw_df: DataFrame, columns: Sequence[str], clean: Parser
) -> DataFrame:
    """Return each cell that ``clean`` changes, with its file, line number, ``raw_value`` and ``clean_value``."""
    cells = raw_df.unpivot(
        ["source_file", "line_no"], list(columns), "column_name", "raw_value"
    )
    return (
        cells.withColumn("clean_value", clean(col("raw_value")))
        .filter("not raw_value <=> clean_value")
        .distinct()
    )


def profile_raw_values(
    raw_df: DataFrame, column: str, raw_alias: str, parse: Parser
) -> DataFrame:
    """Return each distinct raw value in a column with its parsed value and row count.

    Values are aggregated first, so each is parsed only once.
    """
    value_counts = (
        raw_df.dropna(subset=column)
        .groupBy(col(column).alias(raw_alias))
        .agg(count("*").alias("n_rows"))
    )
    return value_counts.select(raw_alias, parse(col(raw_alias)).alias(column), "n_rows")


def null_token_profile(
    raw_df: DataFrame, columns: Sequence[str] = BUSINESS_COLUMNS
) -> DataFrame:
    """Count the cells and files in which each null token appears, per column."""
    cell = col("cell")
    null_token = (
        when(cell.isNull(), "(absent)").when(cell == "", "(empty)").otherwise(cell)
    )
    return (
        raw_df.unpivot("source_file", list(columns), "column_name", "cell")
        .filter(is_missing(cell))
        .groupBy("column_name", null_token.alias("spelling"))
        .agg(
            count("*").alias("n_cells"), count_distinct("source_file").alias("n_files")
        )
    )


def parse_rejects(raw_df: DataFrame) -> DataFrame:
    """Return amounts and dates that are present but fail to parse, one row per source line and field."""

    def get_rejected_value(column: str, parse: Parser) -> Column:
        raw_value = col(column)
        return when(
            ~is_missing(raw_value)
            & (strip(raw_value) != "")
            & parse(raw_value).isNull(),
            raw_value,
        )

    rejects = create_map(
        lit("amount"),
        get_rejected_value("amount", parse_amount),
        lit("txn_date"),
        get_rejected_value("txn_date", parse_date),
    )
    fields = raw_df.select(
        "source_file", "line_no", explode(rejects).alias("field_name", "raw_value")
    )
    return fields.filter(col("raw_value").isNotNull()).distinct()


def date_order_audit(raw_df: DataFrame) -> DataFrame:
    """Count each file's slash-separated dates that are valid only day-first, valid only month-first or ambiguous.

    In a month-first file, cleaning swaps the day and month of ambiguous dates.
    """
    day_first = col("day_first")
    month_first = col("month_first")
    parsed_df = raw_df.withColumns(
        {
            "day_first": parse_date(col("txn_date"), [DAY_FIRST]),
            "month_first": parse_date(col("txn_date"), [MONTH_FIRST]),
        }
    )
    flags = {
        "day_first_rows": day_first.isNotNull() & month_first.isNull(),
        "month_first_rows": day_first.isNull() & month_first.isNotNull(),
        "ambiguous_rows": day_first != month_first,
    }
    # Deduplicate lines that were staged twice. Lines without a slash-separated date aren't counted, so they can
    # share a null line number.
    line_no = when(coalesce(day_first, month_first).isNotNull(), col("line_no"))
    unique_df = parsed_df.select(
        "source_file", line_no, *(flag.alias(name) for name, flag in flags.items())
    ).distinct()
    counts = unique_df.groupBy("source_file").agg(
        *(count_if(name).alias(name) for name in flags)
    )
    has_dmy = col("day_first_rows") > 0
    has_mdy = col("month_first_rows") > 0
    date_order = (
        when(has_dmy & has_mdy, "mixed")
        .when(has_dmy, "day_first")
        .when(has_mdy, "month_first")
    )
    return counts.withColumn("date_order", date_order.otherwise("unknown"))
