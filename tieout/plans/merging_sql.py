"""DuckDB reference SQL for the merge queries."""

from tieout.plans.common_sql import (
    ENTRY_COLUMNS,
    KNOWN_IDS,
    TYPED_LINES,
    VENDORS,
    flagged_entries,
    normalize_name,
    trim_whitespace,
)

MERGE_EXPORTS = f"""
WITH correctable AS (
    SELECT transaction_id, min(entry_id) AS entry_id FROM ledger_entries
    WHERE transaction_id <> '' GROUP BY 1 HAVING count(*) = 1
), lines AS (
    SELECT * FROM {TYPED_LINES} LEFT JOIN correctable USING (transaction_id)
)
SELECT {ENTRY_COLUMNS}, 'kept' AS action FROM ledger_entries ANTI JOIN lines USING (entry_id)
UNION ALL
SELECT {ENTRY_COLUMNS}, 'updated' FROM lines WHERE entry_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY received_at DESC, source_file DESC, line_no DESC) = 1
UNION ALL
SELECT DISTINCT {ENTRY_COLUMNS}, 'inserted' FROM lines WHERE entry_id IS NULL
"""

MERGE_VENDOR_UPDATES = f"""
WITH updates AS (
    SELECT {trim_whitespace("vendor_id")} AS vendor_id, {normalize_name("vendor_name")} AS vendor_name, category, update_id,
        changed_at
    FROM vendor_updates
)
SELECT vendor_id, vendor_name, category, update_id,
    CASE WHEN vendor_id IN {KNOWN_IDS} THEN 'updated' ELSE 'inserted' END AS action
FROM updates
WHERE vendor_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY vendor_id ORDER BY changed_at DESC, update_id DESC) = 1
UNION ALL
SELECT vendor_id, vendor_name, category, NULL, 'kept'
FROM {VENDORS} ANTI JOIN updates USING (vendor_id)
WHERE vendor_id IS NOT NULL
"""

EXCEPTION_CHANGES = f"""
WITH merged AS ({MERGE_EXPORTS}),
    first_run AS {flagged_entries("ledger_entries", KNOWN_IDS)},
    second_run AS {flagged_entries("merged", f"(SELECT vendor_id FROM ({MERGE_VENDOR_UPDATES}))")},
    checks AS (SELECT unnest(['completeness', 'uniqueness', 'referential_integrity', 'duplicate_payments']) AS name),
    counts AS (
        SELECT name AS check_name,
            (SELECT count(*) FROM first_run WHERE first_run.check_name = name) AS n_before,
            (SELECT count(*) FROM second_run WHERE second_run.check_name = name) AS n_after,
            (
                SELECT count(*) FROM first_run JOIN second_run USING (check_name, entry_id)
                WHERE first_run.check_name = name
            ) AS n_persisting
        FROM checks
    )
SELECT *, n_before - n_persisting AS n_resolved, n_after - n_persisting AS n_new FROM counts
"""
