"""End-to-end audit pipeline, from a folder of raw exports to published tables and reports."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tieout.functions.dates import DATE_FORMATS, DateFormat
from tieout.functions.frames import union_by_name
from tieout.functions.money import PENNY
from tieout.jobs.publishing import clean_exports, publish_vendors
from tieout.jobs.reports import CHECK_COLUMNS, Reports, write_reports
from tieout.operators import cleaning, findings
from tieout.operators.controls import format_check_result
from tieout.schema import CRITICAL_COLUMNS, DETAIL_COLUMNS, FINDING_COLUMNS, InputError
from tieout.session import run_concurrently
from tieout.sources.landing import find_exports, read_control_totals, read_vendor_master
from tieout.storage.files import exists, list_names
from tieout.storage.outputs import CSV, MARKER, register_view, publish, publish_table
from tieout.storage.scratch import materialize

log = logging.getLogger(__name__)

# Without the last two columns, every payment would appear to lack an invoice and no account would reconcile.
AUDITED_COLUMNS = (*CRITICAL_COLUMNS, "invoice_number", "gl_account")


@dataclass(frozen=True)
class AuditResult:
    """Published audit outputs, read back from storage. Each table can also be queried in SQL by its field name."""

    transactions: DataFrame
    vendors: DataFrame
    load_log: DataFrame
    cleaning_summary: DataFrame
    scorecard: DataFrame
    reports: Reports
    summary: DataFrame


def run_audit(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    tolerance: Decimal | float = PENNY,
    date_formats: Sequence[DateFormat] = DATE_FORMATS,
) -> AuditResult:
    """Ingest, clean, publish, check and report, overwriting the outputs of any previous run.

    The CSV reports and the run's ``summary`` are written to ``reports`` under the output folder. The cleaned data is
    written to ``tables``, along with the audit trail: row counts per file, the cleaning summary and each control's
    result. Unreadable input aborts the run; a failed control does not.
    """
    tables_folder = f"{output_folder}/tables"
    exports, master, control_totals = run_concurrently(
        spark,
        lambda: find_exports(spark, input_folder).requiring(AUDITED_COLUMNS),
        lambda: read_vendor_master(spark, input_folder),
        lambda: materialize(read_control_totals(spark, input_folder)),
    )
    cleaned_df, vendors = run_concurrently(
        spark,
        lambda: materialize(clean_exports(exports, date_formats)),
        lambda: publish_vendors(master, tables_folder),
    )
    # Extra export columns are carried into the exceptions report, so prefix any that collide with its own columns.
    column_renames = {
        name: f"export_{name}" for name in (*FINDING_COLUMNS, *DETAIL_COLUMNS)
    }
    ledger = cleaned_df.drop(cleaning.COPY_COUNT_COLUMN).withColumnsRenamed(
        column_renames
    )
    transactions, load_log, cleaning_summary, reports = run_concurrently(
        spark,
        lambda: publish_table(
            cleaned_df.drop(cleaning.COPY_COUNT_COLUMN), tables_folder, "transactions"
        ),
        lambda: publish_table(
            cleaning.load_log(cleaned_df, exports.layouts), tables_folder, "load_log"
        ),
        lambda: publish_table(
            cleaning.cleaning_summary(cleaned_df), tables_folder, "cleaning_summary"
        ),
        lambda: write_reports(
            ledger, vendors, control_totals, f"{output_folder}/reports", tolerance
        ),
    )
    scorecard, summary = run_concurrently(
        spark,
        lambda: publish_table(
            findings.scorecard(reports.kpis), tables_folder, "scorecard"
        ),
        lambda: publish(
            reports.summary().coalesce(1), f"{output_folder}/reports", "summary", CSV
        ),
    )

    log.info(
        "Cleaned %d exports: %s", exports.n_files, cleaning_summary.first().asDict()
    )
    *checks, benford_row = sorted(
        summary.collect(), key=lambda check: check.check_name == "benford"
    )
    for check in checks:
        log.info(format_check_result(check.check_name, check.passed, check.n_rows))
    log.info(
        format_check_result("exceptions", None, sum(check.n_rows for check in checks))
    )
    log.info(
        "INFO benford: %(conformity)s, deviation %(mad)s, chi-square %(chi_square)s",
        benford_row.asDict(),
    )
    return AuditResult(
        transactions, vendors, load_log, cleaning_summary, scorecard, reports, summary
    )


def summarize_audit_outputs(audit: AuditResult, output_folder: str) -> DataFrame:
    """Return the audit summary plus row counts of the tables (read by name in a new session) and report files."""
    spark = audit.summary.sparkSession
    new_session = spark.newSession()

    def build_summary_row(section: str, item: str, count_df: DataFrame) -> DataFrame:
        return count_df.toDF("n_rows").select(
            lit(section).alias("section"), lit(item).alias("item"), "n_rows"
        )

    def count_table_rows(name: str) -> DataFrame:
        n_rows = new_session.table(
            f"`{spark.catalog.currentDatabase()}`.{name}"
        ).count()
        return spark.range(1, numPartitions=1).select(lit(n_rows).cast("long"))

    table_counts = [
        build_summary_row("table", name, count_table_rows(name))
        for name in ("transactions", "vendors")
    ]
    report_dfs = {
        name: CSV.read(spark, f"{output_folder}/reports/{name}")
        for name in CHECK_COLUMNS
    }
    report_counts = [
        build_summary_row("report", name, df.groupBy().count())
        for name, df in report_dfs.items()
    ]
    checks_df = audit.summary.withColumnRenamed("check_name", "item").withColumn(
        "section", lit("check")
    )
    return union_by_name([*table_counts, *report_counts, checks_df])


def register_audit_tables(spark: SparkSession, output_folder: str) -> None:
    """Register the tables of a previous audit by name in a catalog that does not have them yet."""
    tables_folder = f"{output_folder}/tables"
    names = [
        name
        for name in list_names(spark, tables_folder)
        if exists(spark, f"{tables_folder}/{name}/{MARKER}")
    ]
    if not names:
        raise InputError(f"No audit has been published in {output_folder}")
    for name in names:
        register_view(spark, tables_folder, name)
