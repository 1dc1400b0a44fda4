"""DuckDB reference SQL for the reconciliation queries."""

from tieout.plans.common_sql import IS_PAYMENT, PAYMENT_KEY, total

_COMPARISON_COLUMNS = """
    coalesce(listed.control_total, 0)::DECIMAL(18, 2) AS control_total,
    coalesce(posted.total, 0)::DECIMAL(28, 2) AS actual_total,
    (actual_total - coalesce(listed.control_total, 0))::DECIMAL(28, 2) AS variance, abs(variance) <= 0.01 AS reconciled
"""
_DATED_ENTRIES = """(
    SELECT *, strftime(txn_date, '%Y-%m') AS posting_month
    FROM ledger_entries
    WHERE gl_account IS NOT NULL AND txn_date IS NOT NULL
)"""

CONTROL_TOTALS_SNAPSHOT = f"""
SELECT gl_account, {total("amount")} AS control_total FROM ledger_entries WHERE gl_account IS NOT NULL GROUP BY 1
"""

RECONCILE_TOTALS = f"""
SELECT gl_account, {_COMPARISON_COLUMNS}
FROM ({CONTROL_TOTALS_SNAPSHOT}) posted (gl_account, total) FULL JOIN control_totals listed USING (gl_account)
"""

RECONCILIATION_BREAKS = f"""
SELECT gl_account, control_total, actual_total, variance,
    CASE WHEN gl_account NOT IN (SELECT gl_account FROM control_totals) THEN 'ledger_only'
        WHEN gl_account IN (SELECT gl_account FROM ledger_entries) THEN 'both' ELSE 'control_only' END AS found_in
FROM ({RECONCILE_TOTALS})
WHERE NOT reconciled
"""

RECONCILE_PERIODS = f"""
SELECT gl_account, posting_month, {_COMPARISON_COLUMNS}
FROM (SELECT gl_account, posting_month, sum(amount) AS total FROM {_DATED_ENTRIES} GROUP BY ALL) posted
FULL JOIN period_controls listed USING (gl_account, posting_month)
"""

_MONTHLY_BREAKS = f"(SELECT gl_account, posting_month, variance FROM ({RECONCILE_PERIODS}) WHERE NOT reconciled)"

RECONCILE_RECORD_COUNTS = """
SELECT source_file, declared_rows, coalesce(n, 0) AS actual_rows, declared_total,
    coalesce(total, 0)::DECIMAL(28, 2) AS actual_total,
    CASE WHEN export_manifest.source_file IS NULL THEN 'unlisted'
        WHEN n IS NULL AND declared_rows IS DISTINCT FROM 0 THEN 'not_received'
        WHEN declared_rows <> actual_rows THEN 'count_break'
        WHEN abs(actual_total - declared_total) > 0.01 THEN 'total_break' ELSE 'agreed' END AS status
FROM (SELECT source_file, count(*) AS n, sum(amount) AS total FROM ledger_entries GROUP BY 1)
FULL JOIN export_manifest USING (source_file)
"""

CUTOFF_EXCEPTIONS = """
SELECT entry_id, transaction_id, txn_date, amount, source_file, posting_month,
    date_diff('month', txn_date, TRY_CAST(posting_month || '-01' AS DATE))::INTEGER AS months_late,
    CASE WHEN months_late > 0 THEN 'late_posting' ELSE 'future_dated' END AS issue
FROM ledger_entries JOIN export_manifest USING (source_file)
WHERE regexp_full_match(posting_month, '[0-9]{4}-[0-9]{2}') AND months_late <> 0
"""

VARIANCE_ATTRIBUTION = f"""
WITH entries AS (
    SELECT *, {IS_PAYMENT} AND entry_id > min(entry_id) OVER (PARTITION BY {PAYMENT_KEY}) AS is_extra FROM ledger_entries
)
SELECT gl_account, variance, count(*) FILTER (is_extra) AS duplicate_rows,
    {total("CASE WHEN is_extra THEN amount END")} AS duplicate_amount,
    count(entry_id) - count(amount) AS null_amount_rows,
    (variance - duplicate_amount)::DECIMAL(28, 2) AS residual, abs(residual) <= 0.01 AS explained
FROM ({RECONCILE_TOTALS}) LEFT JOIN entries USING (gl_account)
WHERE NOT reconciled
GROUP BY gl_account, variance
"""

CLASSIFY_VARIANCES = f"""
WITH breaks AS (SELECT *, TRY_CAST(posting_month || '-01' AS DATE) AS first_day FROM {_MONTHLY_BREAKS})
SELECT gl_account, posting_month, variance,
    CASE WHEN EXISTS (
        FROM breaks other
        WHERE other.gl_account = own.gl_account AND other.variance = -own.variance
            AND abs(date_diff('month', own.first_day, other.first_day)) = 1
    ) THEN 'timing' WHEN EXISTS (
        FROM breaks other WHERE other.posting_month = own.posting_month AND other.variance = -own.variance
    ) THEN 'mapping' WHEN variance < 0 OR EXISTS (
        FROM {_DATED_ENTRIES} entry
        WHERE entry.gl_account = own.gl_account AND entry.posting_month = own.posting_month AND amount IS NULL
    ) THEN 'completeness' ELSE 'posting' END AS cause
FROM breaks own
"""

RECONCILING_ITEM_SEARCH = f"""
WITH breaks AS {_MONTHLY_BREAKS}, entries AS {_DATED_ENTRIES}, candidates AS (
    SELECT breaks.*, 1 AS n_items, entry_id AS first_entry_id, NULL::BIGINT AS second_entry_id
    FROM breaks JOIN entries USING (gl_account, posting_month)
    WHERE amount = variance
    UNION ALL
    SELECT breaks.*, 2, a.entry_id, b.entry_id
    FROM breaks JOIN entries a USING (gl_account, posting_month) JOIN entries b USING (gl_account, posting_month)
    WHERE a.entry_id < b.entry_id AND a.amount = variance - b.amount
    UNION ALL
    SELECT *, 0, NULL, NULL FROM breaks
)
SELECT DISTINCT ON (gl_account, posting_month) *
FROM candidates
ORDER BY n_items = 0, n_items, first_entry_id, second_entry_id
"""
