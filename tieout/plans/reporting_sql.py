"""DuckDB reference SQL for the reporting queries."""

from tieout.plans.amounts_sql import BENFORD_CONFORMITY, BENFORD_DISTRIBUTION
from tieout.plans.common_sql import (
    BUSINESS_UNIT,
    IS_INCOMPLETE,
    KNOWN_IDS,
    PAYMENT_KEY,
    flagged_entries,
    trim_whitespace,
    total,
)
from tieout.plans.reconciliation_sql import RECONCILE_TOTALS

EXCEPTION_REGISTER = f"""
SELECT * FROM {flagged_entries("ledger_entries", KNOWN_IDS)}
UNION ALL BY NAME
SELECT 'reconciliation' AS check_name, * FROM ({RECONCILE_TOTALS}) WHERE NOT reconciled
"""

ESCALATION_REPORT = f"""
WITH routed AS (
    SELECT {BUSINESS_UNIT} AS business_unit, check_name, abs(coalesce(variance, amount)) AS value,
        CASE WHEN check_name = 'duplicate_payments' AND confirmed THEN 'confirmed'
            WHEN check_name = 'duplicate_payments' AND NOT confirmed THEN 'cleared'
            WHEN check_name = 'referential_integrity'
                AND vendor_id IN (SELECT {trim_whitespace("vendor_id")} FROM vendor_updates) THEN 'remediated'
            ELSE 'open' END AS status
    FROM ({EXCEPTION_REGISTER}) LEFT JOIN duplicate_reviews USING (entry_id)
)
SELECT business_unit, check_name, count(*) AS n_exceptions,
    count(*) FILTER (status = 'confirmed') AS n_confirmed, count(*) FILTER (status = 'cleared') AS n_cleared,
    count(*) FILTER (status = 'remediated') AS n_remediated, count(*) FILTER (status = 'open') AS n_open,
    {total("CASE WHEN status IN ('confirmed', 'open') THEN value END")} AS residual_value
FROM routed
GROUP BY ALL
"""

EXCEPTION_DETAIL = f"""
SELECT entry_id, transaction_id, vendor_id, invoice_number, txn_date, amount, source_file, check_name, issue
FROM ({EXCEPTION_REGISTER})
WHERE check_name IN ('referential_integrity', 'duplicate_payments')
"""

EXCEPTION_COUNTS = f"""
WITH register AS ({EXCEPTION_REGISTER})
SELECT 'check' AS dimension, check_name AS label, count(*) AS n_exceptions FROM register GROUP BY ALL
UNION ALL
SELECT 'issue', issue, count(*) FROM register GROUP BY ALL
"""

EXCEPTION_SLICES = f"""
SELECT ['check+account+file', 'check+account', 'check+file', 'check', 'account+file', 'account', 'file', 'all'][
        grouping(check_name, gl_account, source_file) + 1] AS slice,
    check_name, gl_account, source_file, count(*) AS n_exceptions, count(DISTINCT entry_id) AS n_entries,
    coalesce(list_sum([entry.amount FOR entry IN list(DISTINCT struct_pack(entry_id, amount))]), 0)::DECIMAL(28, 2)
        AS entry_amount
FROM ({EXCEPTION_REGISTER})
GROUP BY CUBE (check_name, gl_account, source_file)
HAVING count(*) > 0
"""

EXCEPTION_TREND = f"""
WITH posted AS (
    SELECT strftime(txn_date, '%Y-%m') AS month, count(*) AS n_rows,
        unnest(['completeness', 'uniqueness', 'referential_integrity', 'duplicate_payments']) AS check_name
    FROM ledger_entries
    GROUP BY 1
), flagged AS (
    SELECT strftime(txn_date, '%Y-%m') AS month, check_name, count(*) AS n FROM ({EXCEPTION_REGISTER}) GROUP BY ALL
)
SELECT posted.month, posted.check_name, n_rows, coalesce(n, 0) AS n_flagged, n_flagged / n_rows AS flagged_share
FROM posted
LEFT JOIN flagged ON flagged.check_name = posted.check_name AND flagged.month IS NOT DISTINCT FROM posted.month
"""

AUDIT_KPIS = f"""
WITH size AS (
    SELECT count(*) AS total_transactions, {total("amount")} AS total_spend,
        count(DISTINCT vendor_id) AS distinct_vendors
    FROM ledger_entries
), issues AS (
    SELECT count(*) FILTER (check_name = 'completeness') AS missing_field_rows,
        count(*) FILTER (check_name = 'uniqueness') AS duplicate_ids,
        count(*) FILTER (check_name = 'referential_integrity') AS orphan_vendor_rows,
        count(*) FILTER (check_name = 'reconciliation') AS reconciliation_breaks,
        count(*) FILTER (check_name = 'duplicate_payments') AS duplicate_payment_candidates
    FROM ({EXCEPTION_REGISTER})
)
SELECT size.*, issues.*, mad AS benford_mad, conformity AS benford_conformity FROM size, issues, ({BENFORD_CONFORMITY})
"""

CONTROL_SCORECARD = f"""
WITH register AS ({EXCEPTION_REGISTER}), checks AS (
    SELECT unnest(['completeness', 'uniqueness', 'referential_integrity', 'reconciliation', 'duplicate_payments'])
        AS check_name
)
SELECT check_name, CASE WHEN check_name <> 'duplicate_payments' THEN count(register.check_name) = 0 END AS passed,
    count(register.check_name) AS n_issues, NULL::VARCHAR AS conformity
FROM checks LEFT JOIN register USING (check_name)
GROUP BY check_name
UNION ALL
SELECT 'exceptions', NULL, count(*), NULL FROM register
UNION ALL
SELECT 'benford', NULL, NULL, conformity FROM ({BENFORD_CONFORMITY})
"""

VENDOR_RISK_PROFILE = f"""
WITH entries AS (
    SELECT vendor_id, amount, vendor_id IN {KNOWN_IDS} AS in_master, {IS_INCOMPLETE} AS incomplete,
        count(transaction_id) OVER (PARTITION BY transaction_id) > 1 AS repeats_id,
        count(amount) OVER (PARTITION BY {PAYMENT_KEY}) > 1 AS repeats_payment
    FROM ledger_entries
), vendors AS (
    SELECT vendor_id, in_master, count(*) AS n_rows, {total("amount")} AS total_spend,
        count(*) FILTER (incomplete) AS missing_field_rows, count(*) FILTER (repeats_id) AS duplicate_id_rows,
        count(*) FILTER (repeats_payment) AS duplicate_payment_rows, count(*) FILTER (flagged) AS flagged_rows,
        {total("CASE WHEN flagged THEN abs(amount) END")} AS flagged_amount
    FROM (SELECT *, incomplete OR repeats_id OR repeats_payment OR NOT in_master AS flagged FROM entries)
    WHERE vendor_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY flagged_amount DESC, vendor_id) AS risk_rank FROM vendors
"""

WRITE_AUDIT_REPORTS = f"""
SELECT 'exceptions_report' AS report, count(*) AS n_rows, 16 AS n_columns, {total("amount")} AS check_total
FROM ({EXCEPTION_REGISTER})
UNION ALL
SELECT 'kpis', count(*), 10, {total("total_spend")} FROM ({AUDIT_KPIS})
UNION ALL
SELECT 'benford', count(*), 4, {total("observed_count")} FROM ({BENFORD_DISTRIBUTION})
UNION ALL
SELECT 'reconciliation', count(*), 5, {total("variance")} FROM ({RECONCILE_TOTALS})
"""
