"""DuckDB reference SQL for the control queries."""

from tieout.plans.common_sql import ENTRY_COLUMNS, IS_INCOMPLETE, KNOWN_IDS

_CRITICAL_COLUMNS = "['transaction_id', 'vendor_id', 'txn_date', 'amount']"
_NON_NULL_COUNTS = (
    "[count(transaction_id), count(vendor_id), count(txn_date), count(amount)]"
)

COMPLETENESS_PROFILE = f"""
SELECT *, round_even(100 * n_filled / nullif(n_rows, 0), 2) AS completeness_pct,
    n_rows = 0 OR 100 * n_filled > 95 * n_rows AS passed
FROM (SELECT unnest({_CRITICAL_COLUMNS}) AS column_name, count(*) AS n_rows, unnest({_NON_NULL_COUNTS}) AS n_filled FROM ledger_entries)
"""

COMPLETENESS_BY_FILE = f"""
WITH files AS (
    SELECT source_file, count(*) AS n_rows, count(*) FILTER {IS_INCOMPLETE} AS incomplete_rows,
        {_NON_NULL_COUNTS} AS filled, list_min(filled) AS least_filled
    FROM ledger_entries
    GROUP BY 1
)
SELECT source_file, n_rows, incomplete_rows,
    CASE WHEN least_filled < n_rows THEN {_CRITICAL_COLUMNS}[list_position(filled, least_filled)] END AS worst_column,
    100 * least_filled / n_rows AS worst_pct, 100 * least_filled > 95 * n_rows AS passed
FROM files
"""

MISSING_CRITICAL_FIELDS = f"SELECT {ENTRY_COLUMNS}, 'missing_critical_field' AS issue FROM ledger_entries WHERE {IS_INCOMPLETE}"

DUPLICATE_TRANSACTION_IDS = f"""
SELECT {ENTRY_COLUMNS}, count(*) OVER (PARTITION BY transaction_id) AS occurrences, 'duplicate_transaction_id' AS issue
FROM ledger_entries
WHERE transaction_id IS NOT NULL
QUALIFY occurrences > 1
"""

ORPHAN_REFERENCES = f"""
SELECT {ENTRY_COLUMNS}, 'orphan_vendor_id' AS issue
FROM ledger_entries
WHERE vendor_id IS NOT NULL AND vendor_id NOT IN {KNOWN_IDS}
"""
