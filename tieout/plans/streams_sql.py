"""DuckDB reference SQL for the final output of streaming queries that have no batch equivalent."""

from tieout.plans.amounts_sql import first_digit_test
from tieout.plans.common_sql import IS_PAYMENT, KNOWN_IDS, PAYMENT_KEY, flagged_entries

ROW_EXCEPTIONS = f"""
SELECT entry_id, check_name, issue, transaction_id, vendor_id, txn_date, amount, source_file
FROM {flagged_entries("ledger_entries", KNOWN_IDS)}
WHERE check_name IN ('completeness', 'referential_integrity')
"""

DUPLICATE_GROUPS = f"""
SELECT {PAYMENT_KEY}, count(*) AS occurrences, min(entry_id) AS first_entry_id, max(entry_id) AS last_entry_id
FROM ledger_entries
WHERE {IS_PAYMENT}
GROUP BY ALL
HAVING occurrences > 1
"""

DAILY_COMPLETENESS = """
SELECT received_at::DATE AS received_on, count(*) AS n_rows, count(*) - count(transaction_id) AS null_transaction_id,
    count(*) - count(vendor_id) AS null_vendor_id, count(*) - count(txn_date) AS null_date,
    count(*) - count(amount) AS null_amount,
    100 * greatest(null_transaction_id, null_vendor_id, null_date, null_amount) < 5 * n_rows AS passed
FROM ledger_entries
GROUP BY 1
"""

BENFORD_BY_MONTH = f"""
SELECT month, n, chi_square, mad, conformity FROM {first_digit_test("strftime(txn_date, '%Y-%m')", "month")}
"""
