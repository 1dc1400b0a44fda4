"""DuckDB reference SQL for the approval queries."""

from tieout.plans.common_sql import BUSINESS_UNIT, FIRST_DIGIT, trim_whitespace, total

_ROLES = ("prepared_by", "approver", "second_approver")
_NORMALIZED_USERS = ", ".join(
    f"nullif(upper({trim_whitespace(role)}), '') AS {role}" for role in _ROLES
)
_APPROVALS = f"(SELECT entry_id, {_NORMALIZED_USERS}, is_manual, entered_at FROM entry_approvals)"
_EFFECTIVE_LIMIT = f"""coalesce((
    SELECT approval_limit FROM approval_limits
    WHERE business_unit = {BUSINESS_UNIT} AND valid_from <= txn_date AND approval_limit IS NOT NULL
    ORDER BY valid_from DESC, limit_id DESC LIMIT 1
), 5000)::DECIMAL(18, 2)"""

APPROVAL_EXCEPTIONS = f"""
SELECT entry_id, issue, gl_account, txn_date, amount, approval_limit, prepared_by, approver
FROM (SELECT *, {_EFFECTIVE_LIMIT} AS approval_limit FROM ledger_entries) LEFT JOIN {_APPROVALS} USING (entry_id),
    (VALUES ('unapproved'), ('self_approved'), ('over_limit')) issues(issue)
WHERE CASE issue
    WHEN 'unapproved' THEN approver IS NULL
    WHEN 'self_approved' THEN approver = prepared_by
    ELSE abs(amount) >= approval_limit AND (second_approver IS NULL OR second_approver IN (approver, prepared_by))
END
"""

MANUAL_JOURNAL_SCREEN = f"""
SELECT *, leading_nine::INTEGER + round_amount::INTEGER + backdated::INTEGER + unusual_approver::INTEGER AS n_signs
FROM (
    SELECT entry_id, gl_account, txn_date, amount, prepared_by, approver,
        coalesce({FIRST_DIGIT} = 9, false) AS leading_nine,
        coalesce(amount != 0 AND amount % 100 = 0, false) AS round_amount,
        coalesce(date_trunc('month', entered_at) > date_trunc('month', txn_date), false) AS backdated,
        prepared_by IS NOT NULL AND approver IS NOT NULL AND 50 * count(*) OVER (PARTITION BY prepared_by, approver)
            < count(approver) OVER (PARTITION BY prepared_by) AS unusual_approver
    FROM ledger_entries JOIN {_APPROVALS} USING (entry_id)
    QUALIFY is_manual
)
"""

SPLIT_PAYMENT_SCREEN = f"""
WITH invoices AS (
    SELECT vendor_id, gl_account, txn_date, invoice_number, sum(DISTINCT amount) AS amount
    FROM ledger_entries
    WHERE vendor_id IS NOT NULL AND gl_account IS NOT NULL AND txn_date IS NOT NULL AND amount > 0
    GROUP BY ALL
)
SELECT vendor_id, gl_account, txn_date, approval_limit, count(*) AS n_invoices,
    max(amount)::DECIMAL(18, 2) AS largest_amount, {total("amount")} AS total_amount
FROM (SELECT *, {_EFFECTIVE_LIMIT} AS approval_limit FROM invoices)
WHERE amount < approval_limit
GROUP BY vendor_id, gl_account, txn_date, approval_limit
HAVING total_amount >= approval_limit
"""
