"""DuckDB reference SQL for the cleaning queries."""

from tieout.plans.common_sql import (
    BUSINESS_COLUMNS,
    NULL_TOKEN_LITERALS,
    POSTING_COLUMNS,
    TYPED_LINES,
    parse_amount,
    parse_date,
    trim_whitespace,
)

CLEAN_TRANSACTIONS = f"SELECT DISTINCT {POSTING_COLUMNS} FROM {TYPED_LINES}"

CLEANING_SUMMARY = f"""
SELECT coalesce(sum(copies), 0)::BIGINT AS rows_in, rows_in - count(*) AS exact_duplicates_removed,
    count(*) AS rows_out, count(*) - count(amount) AS null_amount, count(*) - count(txn_date) AS null_date,
    count(*) - count(vendor_id) AS null_vendor_id
FROM (SELECT {POSTING_COLUMNS}, count(*) AS copies FROM {TYPED_LINES} GROUP BY ALL)
"""

SOURCE_LINEAGE = f"""
SELECT {POSTING_COLUMNS}, min(line_no) AS first_line_no, max(line_no) AS last_line_no FROM {TYPED_LINES} GROUP BY ALL
"""

NORMALIZE_NULLS = f"""
SELECT DISTINCT source_file, line_no, column_name, raw_value, NULL::VARCHAR AS clean_value
FROM export_rows UNPIVOT (raw_value FOR column_name IN ({BUSINESS_COLUMNS}))
WHERE raw_value IN ({NULL_TOKEN_LITERALS})
"""

TRIM_IDENTIFIERS = f"""
SELECT DISTINCT source_file, line_no, column_name, raw_value, {trim_whitespace("raw_value")} AS clean_value
FROM export_rows UNPIVOT (raw_value FOR column_name IN (transaction_id, vendor_id))
WHERE raw_value <> clean_value
"""

PARSE_AMOUNTS = f"""
SELECT raw_amount, {parse_amount("raw_amount")} AS amount, n_rows
FROM (SELECT amount AS raw_amount, count(*) AS n_rows FROM export_rows WHERE amount IS NOT NULL GROUP BY 1)
"""

PARSE_DATES = f"""
SELECT raw_date, {parse_date("raw_date")} AS txn_date, n_rows
FROM (SELECT txn_date AS raw_date, count(*) AS n_rows FROM export_rows WHERE txn_date IS NOT NULL GROUP BY 1)
"""

NULL_TOKEN_PROFILE = f"""
SELECT column_name, CASE WHEN cell IS NULL THEN '(absent)' WHEN cell = '' THEN '(empty)' ELSE cell END AS spelling,
    count(*) AS n_cells, count(DISTINCT source_file) AS n_files
FROM export_rows UNPIVOT INCLUDE NULLS (cell FOR column_name IN ({BUSINESS_COLUMNS}))
WHERE cell IS NULL OR cell IN ({NULL_TOKEN_LITERALS})
GROUP BY ALL
"""

PARSE_REJECTS = f"""
SELECT DISTINCT source_file, line_no, field_name, raw_value
FROM export_rows UNPIVOT (raw_value FOR field_name IN (amount, txn_date))
WHERE raw_value NOT IN ({NULL_TOKEN_LITERALS}) AND {trim_whitespace("raw_value")} <> ''
    AND CASE field_name WHEN 'amount' THEN {parse_amount("raw_value")} IS NULL ELSE {parse_date("raw_value")} IS NULL END
"""

DATE_ORDER_AUDIT = f"""
WITH readings AS (
    SELECT DISTINCT source_file, line_no,
        {parse_date("txn_date", "%d/%m/%Y")} AS day_first, {parse_date("txn_date", "%m/%d/%Y")} AS month_first
    FROM export_rows
)
SELECT source_file,
    count(day_first) FILTER (month_first IS NULL) AS day_first_rows,
    count(month_first) FILTER (day_first IS NULL) AS month_first_rows,
    count(*) FILTER (day_first <> month_first) AS ambiguous_rows,
    CASE WHEN day_first_rows > 0 AND month_first_rows > 0 THEN 'mixed' WHEN day_first_rows > 0 THEN 'day_first'
        WHEN month_first_rows > 0 THEN 'month_first' ELSE 'unknown' END AS date_order
FROM readings
GROUP BY source_file
"""
