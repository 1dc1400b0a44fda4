"""Tests for the physical plan properties that affect query performance on a large ledger."""

import re
from datetime import date

import pytest

from tests.support.frames import assert_same_rows, column, entry, write_tables
from tieout.cli import named_queries
from tieout.primitives.keyed import BROADCAST_BYTES, filter_duplicate_keys
from tieout.session import temporary_settings
from tieout.storage import scratch

LOW_BROADCAST_CONF = {
    BROADCAST_BYTES: "5000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain(name):
        named_queries()[name](spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def steps(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "name", ["clean_transactions", "clean_vendors", "exception_register", "audit_kpis"]
)
def test_core_queries_avoid_python_udfs_windows_and_cross_joins(plan_of, name):
    assert not [
        step
        for step in steps(plan_of(name))
        if re.search("Python|Pandas|Arrow|Cartesian|Loop|Window", step)
    ]


@pytest.mark.parametrize(
    "name",
    [
        "clean_transactions",
        "reconcile_totals",
        "reconcile_periods",
        "benford_by_vendor",
    ],
)
def test_query_shuffles_once(plan_of, name):
    assert steps(plan_of(name)).count("Exchange") == 1


@pytest.mark.parametrize(
    "name", ["duplicate_transaction_ids", "orphan_references", "seed_value_defects"]
)
def test_query_avoids_shuffle_with_few_findings(plan_of, name):
    assert "Exchange" not in steps(plan_of(name))


def test_register_scans_full_rows_once(plan_of):
    assert (
        len(re.findall("ReadSchema: .*description", plan_of("exception_register"))) == 1
    )


@pytest.mark.usefixtures("as_if_large")
def test_register_shuffles_full_rows_once_on_large_ledger(plan_of):
    assert (
        len(
            re.findall(
                r"\) Exchange\nInput .*description", plan_of("exception_register")
            )
        )
        == 1
    )


def test_shuffles_once_when_duplicate_keys_exceed_broadcast_threshold(spark, capsys):
    df = spark.range(6000).selectExpr("id as entry_id", "id % 4000 as key")
    with temporary_settings(spark, LOW_BROADCAST_CONF):
        duplicates = filter_duplicate_keys(df, ["key"])
        duplicates.explain("formatted")
    assert steps(capsys.readouterr().out).count("Exchange") == 1
    assert column(duplicates, "entry_id") == [*range(2000), *range(4000, 6000)]


def test_duplicate_cases_shuffles_ledger_once_with_many_instalments(
    spark, tmp_path, monkeypatch, capsys
):
    instalments = [
        entry(i, amount=i // 2, txn_date=date(2026, 1 + i % 2, 10)) for i in range(4000)
    ]
    duplicate_entry = entry(4000, amount=0, txn_date=date(2026, 2, 13))
    data_dir = write_tables(
        tmp_path, {"ledger_entries": [*instalments, duplicate_entry]}
    )
    plans = []
    original_working_copy = scratch.working_copy

    def capture_plan(df, *args):
        df.explain("formatted")
        plans.append(capsys.readouterr().out)
        return original_working_copy(df, *args)

    monkeypatch.setattr(scratch, "working_copy", capture_plan)
    with temporary_settings(spark, LOW_BROADCAST_CONF):
        assert_same_rows(
            named_queries()["duplicate_cases"](spark, data_dir),
            [(1, 1, 2), (4000, 1, 2)],
        )
    full_scans = [
        steps(plan)
        for plan in plans
        if "transaction_id" in plan and "Sample" not in steps(plan)
    ]
    assert [operators.count("Exchange") for operators in full_scans] == [1]


def test_exception_changes_aggregates_only_duplicate_ids_and_payments(
    spark, small_dir, monkeypatch, capsys
):
    plans = []
    original_working_copy = scratch.working_copy

    def capture_plan(df, *args):
        if "n_staying" in df.columns:
            df.explain("formatted")
            plans.append(capsys.readouterr().out)
        return original_working_copy(df, *args)

    monkeypatch.setattr(scratch, "working_copy", capture_plan)
    named_queries()["exception_changes"](spark, small_dir)
    operator_pattern = r"^\(\d+\) (Window|HashAggregate(?=\n.*\nKeys .*(?:transaction_id|invoice_number)))"
    assert (
        re.findall(operator_pattern, plans[0], re.MULTILINE)
        == ["Window", "HashAggregate", "HashAggregate"] * 2
    )
    assert not re.search(r"\) Exchange\nInput .*entry_id", plans[0])


def test_scan_uses_column_pruning_and_predicate_pushdown(plan_of):
    plan = plan_of("monthly_spend")
    assert "ReadSchema: struct<txn_date:date,amount:decimal(18,2)>" in plan
    assert "PushedFilters: [IsNotNull(txn_date), IsNotNull(amount)]" in plan


def test_per_account_sample_limit_is_applied_before_shuffle(plan_of):
    operators = steps(plan_of("duplicate_review_sample"))
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")
