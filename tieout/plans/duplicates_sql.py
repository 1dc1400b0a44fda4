"""DuckDB reference SQL for the duplicate detection queries."""

from tieout.plans.common_sql import (
    BUSINESS_COLUMNS,
    ENTRY_COLUMNS,
    IS_PAYMENT,
    PAYMENT_KEY,
    TYPED_LINES,
    VENDORS,
    total,
)

DUPLICATE_PAYMENTS = f"""
SELECT {ENTRY_COLUMNS}, count(*) OVER (PARTITION BY {PAYMENT_KEY}) AS occurrences, 'duplicate_payment_candidate' AS issue
FROM ledger_entries
WHERE {IS_PAYMENT}
QUALIFY occurrences > 1
ORDER BY vendor_id, invoice_number NULLS LAST, amount, entry_id
"""

TOP_DUPLICATE_GROUPS = f"""
SELECT {PAYMENT_KEY}, count(*) AS occurrences
FROM ledger_entries
WHERE amount IS NOT NULL
GROUP BY ALL
HAVING occurrences > 1
ORDER BY occurrences DESC, vendor_id NULLS FIRST, invoice_number NULLS FIRST, amount
LIMIT 10
"""

DUPLICATE_PAYMENT_EXPOSURE = f"""
WITH counted AS (SELECT {PAYMENT_KEY}, count(*) AS n FROM ledger_entries WHERE {IS_PAYMENT} GROUP BY ALL)
SELECT paid.vendor_id, count(*) AS n_groups, sum(paid.n - 1)::BIGINT AS extra_payments,
    {total("paid.amount * (paid.n - 1)")} AS exposure,
    {total("paid.amount * least(paid.n - 1, coalesce(credited.n, 0))")} AS recovered,
    (exposure - recovered)::DECIMAL(28, 2) AS outstanding
FROM counted paid
LEFT JOIN counted credited ON credited.vendor_id = paid.vendor_id AND credited.amount = -paid.amount
    AND credited.invoice_number IS NOT DISTINCT FROM paid.invoice_number
WHERE paid.amount > 0 AND paid.n > 1
GROUP BY 1
"""

DUPLICATE_REVIEW_SAMPLE = f"""
SELECT entry_id, gl_account,
    (row_number() OVER (PARTITION BY gl_account ORDER BY amount DESC, entry_id))::INTEGER AS sample_rank,
    {PAYMENT_KEY}, original_entry_id
FROM (SELECT *, min(entry_id) OVER (PARTITION BY {PAYMENT_KEY}) AS original_entry_id FROM ledger_entries)
WHERE vendor_id IS NOT NULL AND amount > 0 AND entry_id > original_entry_id
QUALIFY sample_rank <= 3
"""

CREDIT_NOTE_MATCHING = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY {PAYMENT_KEY} ORDER BY txn_date NULLS LAST, entry_id) AS turn
    FROM ledger_entries
)
SELECT credit.entry_id, credit.vendor_id, credit.invoice_number, credit.amount, paid.entry_id AS payment_entry_id,
    (credit.txn_date - paid.txn_date)::INTEGER AS days_after
FROM numbered credit
LEFT JOIN numbered paid ON paid.vendor_id = credit.vendor_id AND paid.amount = -credit.amount
    AND paid.invoice_number IS NOT DISTINCT FROM credit.invoice_number AND paid.turn = credit.turn
WHERE credit.amount < 0
"""

CROSS_VENDOR_DUPLICATES = f"""
SELECT vendor_name, invoice_number, amount, count(DISTINCT vendor_id) AS n_vendor_ids, count(*) AS n_entries,
    min(entry_id) AS first_entry_id
FROM ledger_entries JOIN {VENDORS} USING (vendor_id)
WHERE vendor_name <> '' AND invoice_number IS NOT NULL AND amount IS NOT NULL
GROUP BY ALL
HAVING n_vendor_ids > 1
"""

SCREEN_NEW_PAYMENTS = f"""
SELECT line.*, count(*) AS n_prior, min(entry_id) AS first_entry_id
FROM (SELECT DISTINCT source_file, line_no, transaction_id, {PAYMENT_KEY} FROM {TYPED_LINES}) line
JOIN ledger_entries paid ON paid.vendor_id = line.vendor_id AND paid.amount = line.amount
    AND paid.invoice_number IS NOT DISTINCT FROM line.invoice_number
WHERE (paid.transaction_id = line.transaction_id) IS NOT TRUE
GROUP BY ALL
"""

NEAR_DUPLICATE_PAYMENTS = """
WITH entries AS (
    SELECT *, upper(regexp_replace(invoice_number, '[^A-Za-z0-9]', '', 'g')) AS core
    FROM ledger_entries
    WHERE core <> ''
)
SELECT a.entry_id, a.vendor_id, a.invoice_number, a.txn_date, a.amount, count(*) AS n_matches,
    min(b.entry_id) AS first_match_id
FROM entries a JOIN entries b USING (vendor_id, amount)
WHERE abs(a.txn_date - b.txn_date) <= 3 AND a.invoice_number <> b.invoice_number AND levenshtein(a.core, b.core) <= 1
GROUP BY ALL
"""

DUPLICATE_CASES = """
WITH RECURSIVE links (entry_id, other) AS (
    SELECT a.entry_id, b.entry_id FROM ledger_entries a JOIN ledger_entries b USING (transaction_id)
    WHERE transaction_id NOT IN ('', 'PENDING')
    UNION
    SELECT a.entry_id, b.entry_id FROM ledger_entries a JOIN ledger_entries b USING (vendor_id, amount)
    WHERE a.invoice_number IS NOT DISTINCT FROM b.invoice_number OR abs(a.txn_date - b.txn_date) <= 3
    UNION
    SELECT a.entry_id, b.entry_id FROM ledger_entries a JOIN ledger_entries b USING (invoice_number, amount)
    WHERE abs(a.txn_date - b.txn_date) <= 3
), reached AS (
    SELECT * FROM links
    UNION
    SELECT reached.entry_id, links.other FROM reached JOIN links ON reached.other = links.entry_id
)
SELECT entry_id, min(other) AS case_id, count(*) AS case_size FROM reached GROUP BY 1 HAVING count(*) > 1
"""

FILE_OVERLAP = f"""
WITH sightings AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY {BUSINESS_COLUMNS}) AS posting, amount, source_file FROM ledger_entries
)
SELECT a.source_file AS file_a, b.source_file AS file_b, count(*) AS shared_postings,
    {total("a.amount")} AS shared_amount
FROM sightings a JOIN sightings b USING (posting)
WHERE a.source_file < b.source_file
GROUP BY ALL
"""
