"""DuckDB reference SQL for the spend queries."""

from tieout.plans.common_sql import VENDORS, trim_whitespace, total

TOP_VENDOR_SPEND = f"""
SELECT vendor_name, {total("amount")} AS total_spend, count(*) AS n_txns
FROM ledger_entries JOIN {VENDORS} USING (vendor_id)
WHERE amount IS NOT NULL
GROUP BY 1
ORDER BY total_spend DESC, vendor_name NULLS FIRST
LIMIT 20
"""

MONTHLY_SPEND = f"""
SELECT strftime(txn_date, '%Y-%m') AS month, {total("amount")} AS total_spend
FROM ledger_entries
WHERE txn_date IS NOT NULL AND amount IS NOT NULL
GROUP BY 1
ORDER BY 1
"""

SPEND_BY_CATEGORY_MONTH = f"""
SELECT CASE grouping(category, month) WHEN 0 THEN 'month' WHEN 1 THEN 'category' ELSE 'total' END AS level,
    category, month, count(*) AS n_txns, {total("amount")} AS total_spend
FROM (SELECT *, strftime(txn_date, '%Y-%m') AS month FROM ledger_entries) LEFT JOIN {VENDORS} USING (vendor_id)
WHERE amount IS NOT NULL
GROUP BY ROLLUP (category, month)
"""

ACCOUNT_RUNNING_TOTAL = f"""
SELECT *, (sum(account_total) OVER (ORDER BY gl_account NULLS FIRST))::DECIMAL(28, 2) AS running_total
FROM (SELECT gl_account, {total("amount")} AS account_total FROM ledger_entries WHERE amount IS NOT NULL GROUP BY 1)
ORDER BY gl_account NULLS FIRST
"""

ACCOUNT_RUNNING_BALANCE = """
SELECT entry_id, gl_account, txn_date, amount,
    (sum(amount) OVER (PARTITION BY gl_account ORDER BY txn_date NULLS LAST, entry_id))::DECIMAL(28, 2) AS balance
FROM ledger_entries
WHERE gl_account IS NOT NULL AND amount IS NOT NULL
"""

CURRENCY_MIX = f"""
WITH held AS (
    SELECT gl_account, coalesce(nullif(upper({trim_whitespace("currency")}), ''), 'UNKNOWN') AS currency,
        count(*) AS n_txns, {total("amount")} AS total_amount
    FROM ledger_entries
    WHERE gl_account IS NOT NULL AND amount IS NOT NULL
    GROUP BY 1, 2
)
SELECT * FROM held WHERE gl_account IN (SELECT gl_account FROM held WHERE currency <> 'GBP')
"""
