"""DuckDB reference SQL for the amount queries."""

from tieout.plans.common_sql import FIRST_DIGIT, total


def first_digit_test(group_expr: str, group_alias: str) -> str:
    """Build a subquery of unrounded first-digit statistics for each non-null value of ``group_expr``."""
    return f"""(
    WITH amounts AS (
        SELECT {group_expr} AS grouped, abs(amount) AS size, {FIRST_DIGIT} AS digit FROM ledger_entries WHERE amount <> 0
    ), digits AS (
        SELECT grouped, d, log10(1 + 1 / d) AS p, count(*) AS amounts, count(*) FILTER (digit = d) AS k,
            max(size) >= 100 * min(size)::DECIMAL(28, 2) AS wide
        FROM amounts, range(1, 10) candidates (d)
        WHERE grouped IS NOT NULL
        GROUP BY ALL
    )
    SELECT grouped AS {group_alias}, amounts AS n, sum((k - amounts * p) ** 2 / (amounts * p)) AS chi_square,
        avg(abs(k / amounts - p)) AS mad,
        CASE WHEN mad < 0.006 THEN 'close' WHEN mad < 0.012 THEN 'acceptable' WHEN mad < 0.015 THEN 'marginal'
            ELSE 'nonconformity' END AS conformity,
        first(d ORDER BY k / amounts - p DESC, d)::INTEGER AS top_digit, amounts >= 100 AND wide AS suitable
    FROM digits
    GROUP BY grouped, amounts, wide
)"""


LEADING_DIGITS = f"SELECT entry_id, amount, {FIRST_DIGIT} AS digit FROM ledger_entries"

BENFORD_DISTRIBUTION = f"""
SELECT d::INTEGER AS digit, round_even(count(amount) / nullif(sum(count(amount)) OVER (), 0), 4) AS observed_freq,
    round_even(log10(1 + 1 / d), 4) AS expected_freq, count(amount) AS observed_count
FROM range(1, 10) digits (d) LEFT JOIN ledger_entries ON d = {FIRST_DIGIT}
GROUP BY d
"""

BENFORD_CONFORMITY = f"""
SELECT coalesce(max(n), 0) AS n, round_even(max(chi_square), 2) AS chi_square, round_even(max(mad), 5) AS mad,
    max(conformity) AS conformity
FROM {first_digit_test("true", "everything")}
"""

BENFORD_DRILLDOWN = f"""
SELECT entry_id, transaction_id, vendor_id, invoice_number, txn_date, amount, gl_account, source_file, {FIRST_DIGIT} AS digit
FROM ledger_entries
WHERE {FIRST_DIGIT} = (SELECT top_digit FROM {first_digit_test("true", "everything")})
"""

BENFORD_BY_VENDOR = f"SELECT * FROM {first_digit_test('vendor_id', 'vendor_id')}"

BENFORD_FIRST_TWO_DIGITS = """
SELECT d::INTEGER AS digits, count(amount) AS observed_count,
    count(amount) / nullif(sum(count(amount)) OVER (), 0) AS observed_freq, log10(1 + 1 / d) AS expected_freq
FROM range(10, 100) pairs (d)
LEFT JOIN ledger_entries ON d::VARCHAR = left(abs(amount)::VARCHAR, 2)
GROUP BY d
"""

FREQUENT_AMOUNTS = f"""
SELECT amount, {FIRST_DIGIT} AS digit, count(*) AS approx_count
FROM ledger_entries
WHERE amount <> 0
GROUP BY amount
QUALIFY 1000 * count(*) >= sum(count(*)) OVER ()
"""

ROUND_AMOUNT_SCREEN = f"""
WITH vendors AS (
    SELECT vendor_id, count(*) AS n_amounts, count(*) FILTER (amount % 100 = 0) AS n_round,
        {total("CASE WHEN amount % 100 = 0 THEN abs(amount) END")} AS round_value
    FROM ledger_entries
    WHERE vendor_id IS NOT NULL AND amount <> 0
    GROUP BY 1
)
SELECT *, n_round / n_amounts AS round_share, round_share / (SELECT sum(n_round) / sum(n_amounts) FROM vendors) AS lift
FROM vendors
WHERE n_round > 0
"""

MONETARY_UNIT_SAMPLE = """
WITH laid_out AS (
    SELECT entry_id, transaction_id, vendor_id, amount,
        (sum(amount) OVER (ORDER BY entry_id))::DECIMAL(28, 2) AS cumulative_amount
    FROM ledger_entries
    WHERE amount > 0
)
SELECT *, (floor(cumulative_amount + 50000)::HUGEINT // 100000
    - floor(cumulative_amount - amount + 50000)::HUGEINT // 100000)::BIGINT AS hits
FROM laid_out
WHERE hits > 0
"""
