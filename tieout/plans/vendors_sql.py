"""DuckDB reference SQL for the vendor queries."""

from tieout.plans.cleaning_sql import CLEAN_TRANSACTIONS
from tieout.plans.common_sql import (
    KNOWN_IDS,
    VENDOR_RECORDS,
    VENDORS,
    collapse_whitespace,
    normalize_name,
    trim_whitespace,
    total,
)

CLEAN_VENDORS = f"SELECT vendor_id, vendor_name, category FROM {VENDORS}"

NORMALIZE_NAMES = f"""
SELECT raw_name, {normalize_name("raw_name")} AS vendor_name, n_rows
FROM (SELECT vendor_name AS raw_name, count(*) AS n_rows FROM vendor_master WHERE vendor_name IS NOT NULL GROUP BY 1)
"""

VENDOR_MASTER_CONFLICTS = f"""
SELECT other.*, kept.line_no AS kept_line_no, kept.vendor_name AS kept_name, kept.category AS kept_category
FROM {VENDOR_RECORDS} other JOIN {VENDORS} kept ON other.vendor_id = kept.vendor_id
WHERE other.vendor_name IS DISTINCT FROM kept.vendor_name OR other.category IS DISTINCT FROM kept.category
"""

VENDOR_NAME_CLUSTERS = f"""
WITH RECURSIVE named AS (
    SELECT kept.vendor_id, lower({collapse_whitespace("record.vendor_name")}) AS name
    FROM {VENDORS} kept JOIN vendor_master record USING (line_no)
    WHERE kept.vendor_id IS NOT NULL AND name <> ''
), close_in_bytes AS MATERIALIZED (
    SELECT a.vendor_id AS a_id, b.vendor_id AS b_id, a.name AS longer, b.name AS shorter,
        length(a.name) - length(b.name) AS inserted
    FROM named a, named b
    WHERE inserted IN (0, 1) AND levenshtein(a.name, b.name) <= 4
), links AS (
    SELECT unnest([a_id, b_id]) AS vendor_id, unnest([b_id, a_id]) AS other
    FROM close_in_bytes
    WHERE list_bool_or([
        left(longer, cut - 1) = left(shorter, cut - 1) AND longer[cut + 1:] = shorter[cut + 1 - inserted:]
        FOR cut IN range(1, length(longer) + 1)
    ])
), reached AS (
    SELECT * FROM links
    UNION
    SELECT reached.vendor_id, links.other FROM reached JOIN links ON reached.other = links.vendor_id
)
SELECT vendor_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY 1 HAVING count(*) > 1
"""

ORPHAN_REMEDIATION = f"""
WITH orphans AS (
    SELECT vendor_id, count(*) AS n_rows, {total("amount")} AS total_spend, min(received_at)::DATE AS first_seen
    FROM ledger_entries
    WHERE vendor_id IS NOT NULL AND vendor_id NOT IN {KNOWN_IDS}
    GROUP BY 1
), onboarding AS (
    SELECT {trim_whitespace("vendor_id")} AS vendor_id, min(changed_at)::DATE AS onboarded_on FROM vendor_updates GROUP BY 1
), suggestions AS (
    SELECT upper(regexp_replace(known_id, '[^A-Za-z0-9]', '', 'g')) AS core, min(known_id) AS suggested_id
    FROM {KNOWN_IDS}
    GROUP BY 1
)
SELECT orphans.*, onboarded_on, (onboarded_on - first_seen)::INTEGER AS days_to_onboard, suggested_id,
    CASE WHEN onboarded_on IS NOT NULL THEN 'onboarded' WHEN suggested_id IS NOT NULL THEN 'miskeyed'
        ELSE 'open' END AS status
FROM orphans
LEFT JOIN onboarding USING (vendor_id)
LEFT JOIN suggestions ON core = nullif(upper(regexp_replace(vendor_id, '[^A-Za-z0-9]', '', 'g')), '')
"""

VENDOR_CHANGE_HISTORY = f"""
WITH updates AS (
    SELECT DISTINCT update_id, changed_at, {trim_whitespace("vendor_id")} AS vendor_id,
        {normalize_name("vendor_name")} AS vendor_name, category, true AS known
    FROM vendor_updates
), records AS (
    SELECT vendor_id, vendor_name, category, line_no IS NOT NULL AS known
    FROM {VENDORS} FULL JOIN (SELECT DISTINCT vendor_id FROM updates) USING (vendor_id)
    UNION ALL BY NAME FROM updates
), compared AS (
    SELECT *, changed_at::DATE AS valid_from,
        CASE WHEN update_id IS NULL THEN if(known, 'listed', 'unlisted')
            WHEN NOT lag(known) OVER history THEN 'onboarded'
            WHEN vendor_name IS DISTINCT FROM lag(vendor_name) OVER history THEN 'renamed'
            WHEN category IS DISTINCT FROM lag(category) OVER history THEN 'recategorised' END AS change_type
    FROM records WHERE vendor_id IS NOT NULL
    WINDOW history AS (PARTITION BY vendor_id ORDER BY changed_at NULLS FIRST, update_id)
), versions AS (
    SELECT vendor_id, (row_number() OVER history - 1)::INTEGER AS version, change_type, vendor_name, category,
        valid_from, lead(valid_from) OVER history AS valid_to
    FROM compared WHERE change_type IS NOT NULL
    WINDOW history AS (PARTITION BY vendor_id ORDER BY changed_at NULLS FIRST, update_id)
)
SELECT versions.*, count(txn_date) AS n_postings, {total("amount")} AS total_amount
FROM versions LEFT JOIN ({CLEAN_TRANSACTIONS}) postings ON postings.vendor_id = versions.vendor_id
    AND txn_date >= coalesce(valid_from, txn_date) AND txn_date < coalesce(valid_to, txn_date + 1)
GROUP BY ALL
"""
