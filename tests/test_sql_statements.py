"""Check that each query with a reference SQL statement returns the same rows, column names and types."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from tests.support.frames import assert_matches_sql, run_sql
from tieout.cli import named_queries
from tieout.plans import cleaning_sql, reconciliation_sql, streams_sql
from tieout.primitives import clusters
from tieout.session import run_concurrently

QUERIES = named_queries()
STREAMS = {
    "stream_clean_exports": cleaning_sql.CLEAN_TRANSACTIONS,
    "stream_reconciliation": reconciliation_sql.RECONCILE_TOTALS,
    "stream_row_exceptions": streams_sql.ROW_EXCEPTIONS,
    "stream_duplicate_payments": streams_sql.DUPLICATE_GROUPS,
    "stream_daily_completeness": streams_sql.DAILY_COMPLETENESS,
    "stream_benford_by_month": streams_sql.BENFORD_BY_MONTH,
}
ORDERED_QUERIES = [
    "duplicate_payments",
    "top_duplicate_groups",
    "top_vendor_spend",
    "monthly_spend",
    "account_running_total",
]
# Together these cover every operator whose plan depends on input size.
SIZE_DEPENDENT_QUERIES = [
    "account_running_balance",
    "classify_variances",
    "credit_note_matching",
    "cross_vendor_duplicates",
    "cutoff_exceptions",
    "duplicate_cases",
    "duplicate_review_sample",
    "exception_changes",
    "exception_register",
    "file_overlap",
    "merge_exports",
    "monetary_unit_sample",
    "near_duplicate_payments",
    "reconciling_item_search",
    "screen_new_payments",
    "vendor_master_conflicts",
    "vendor_name_clusters",
    "vendor_risk_profile",
]


def statement(name):
    module = f"{QUERIES[name].__module__}_sql"
    return STREAMS.get(name) or (
        find_spec(module) and getattr(import_module(module), name.upper(), None)
    )


QUERIES_WITH_SQL = [name for name in QUERIES if statement(name)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, sample_dir, awkward_dir, empty_dir, name):
    def check(data_dir):
        assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, statement(name))

    run_concurrently(
        spark,
        lambda: check(sample_dir),
        lambda: check(awkward_dir),
        lambda: check(empty_dir),
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_large_table_plan_matches_reference_sql(spark, awkward_dir, name):
    assert_matches_sql(QUERIES[name](spark, awkward_dir), awkward_dir, statement(name))


@pytest.mark.parametrize("name", ["duplicate_cases", "vendor_name_clusters"])
def test_clusters_match_reference_sql_with_full_edge_contraction(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(clusters, "FINISH_AT_LINKS", 0)
    assert_matches_sql(QUERIES[name](spark, awkward_dir), awkward_dir, statement(name))


@pytest.mark.parametrize("name", ORDERED_QUERIES)
def test_sort_order_matches_reference_sql(spark, awkward_dir, name):
    expected = run_sql(awkward_dir, statement(name)).to_pylist()
    assert [
        row.asDict() for row in QUERIES[name](spark, awkward_dir).collect()
    ] == expected


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_reference_sql_returns_rows_for_edge_case_data(awkward_dir, name):
    assert run_sql(awkward_dir, statement(name)).num_rows > 0
