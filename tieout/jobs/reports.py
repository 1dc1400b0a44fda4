"""Build the four CSV reports that feed the audit dashboard, and the run summary."""

import logging
from dataclasses import dataclass
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tieout.functions.frames import union_by_name
from tieout.functions.money import PENNY, total
from tieout.operators import benford, controls, findings
from tieout.operators.reconciliation import tie_out
from tieout.schema import TOTAL
from tieout.session import run_concurrently
from tieout.storage.outputs import CSV, publish
from tieout.storage.scratch import materialize

log = logging.getLogger(__name__)

# Maps each report to the column that consumers can sum to verify that it is complete.
CHECK_COLUMNS = {
    "exceptions_report": "amount",
    "kpis": "total_spend",
    "benford": "observed_count",
    "reconciliation": "variance",
}


@dataclass(frozen=True)
class Reports:
    """Published reports, read back from storage, and the underlying single-row ``benford_statistics``."""

    exceptions_report: DataFrame
    kpis: DataFrame
    benford: DataFrame
    reconciliation: DataFrame
    benford_statistics: DataFrame

    def summary(self) -> DataFrame:
        """Return each check's result and exception count, plus the sample size and statistics for ``benford``."""
        scorecard_df = findings.scorecard(self.kpis).filter(
            col("check_name").isin(*findings.KPI_BY_CHECK)
        )
        benford_exprs = (
            "'benford' as check_name",
            "n as n_rows",
            "chi_square",
            "mad",
            "conformity",
        )
        checks_df = scorecard_df.selectExpr(
            "check_name", "n_issues as n_rows", "passed"
        )
        return union_by_name(
            [checks_df, self.benford_statistics.selectExpr(*benford_exprs)]
        )


def write_reports(
    ledger: DataFrame,
    master: DataFrame,
    control_totals: DataFrame,
    folder: str,
    tolerance: Decimal | float = PENNY,
) -> Reports:
    """Run every control and screen once and overwrite the reports under ``folder``, even if checks fail."""
    spark = ledger.sparkSession
    uniqueness = controls.check_uniqueness(ledger)
    duplicates = controls.screen_duplicate_payments(ledger)
    tie_out_df, vendor_metrics, _ = run_concurrently(
        spark,
        lambda: materialize(tie_out(ledger, control_totals, tolerance=tolerance)),
        lambda: materialize(findings.aggregate_vendor_metrics(ledger, master)),
        lambda: findings.prepare([uniqueness, duplicates]),
    )
    orphans = controls.check_orphans(
        ledger, findings.get_orphan_vendors(vendor_metrics)
    )
    checks = [
        controls.check_completeness(ledger),
        uniqueness,
        orphans,
        duplicates,
        controls.check_tie_out(tie_out_df),
    ]
    digit_counts = benford.merge_digit_counts(vendor_metrics)
    builders = {
        "exceptions_report": lambda: findings.exception_register(checks),
        "kpis": lambda: findings.kpis(checks, vendor_metrics),
        "benford": lambda: benford.compute_digit_distribution(digit_counts),
        "reconciliation": lambda: tie_out_df.drop("found_in", "null_amount_rows"),
    }

    def write(name: str) -> DataFrame:
        report_df = publish(builders[name](), folder, name, CSV)
        log.info("Wrote %s/%s", folder, name)
        return report_df

    return Reports(
        *run_concurrently(spark, *(partial(write, name) for name in builders)),
        benford.conformity(digit_counts),
    )


def report_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each report's row count, column count and check total using only the files under ``folder``."""

    def compute_totals(name: str) -> DataFrame:
        report_df = CSV.read(spark, f"{folder}/{name}")
        return report_df.agg(
            lit(name).alias("report"),
            count("*").alias("n_rows"),
            lit(len(report_df.columns)).alias("n_columns"),
            total(col(CHECK_COLUMNS[name]).cast(TOTAL)).alias("check_total"),
        )

    return union_by_name(
        run_concurrently(
            spark, *(partial(compute_totals, name) for name in CHECK_COLUMNS)
        )
    )
