"""DuckDB expressions and subqueries shared by the reference SQL modules."""

from tieout.functions.text import NULL_TOKENS

BUSINESS_COLUMNS = "transaction_id, vendor_id, invoice_number, txn_date, amount, currency, gl_account, description"
POSTING_COLUMNS = f"{BUSINESS_COLUMNS}, source_file"
ENTRY_COLUMNS = f"entry_id, {POSTING_COLUMNS}"
PAYMENT_KEY = "vendor_id, invoice_number, amount"

NULL_TOKEN_LITERALS = ", ".join(f"'{token}'" for token in ("", *NULL_TOKENS))
IS_INCOMPLETE = "(transaction_id IS NULL OR vendor_id IS NULL OR txn_date IS NULL OR amount IS NULL)"
IS_PAYMENT = "vendor_id IS NOT NULL AND amount IS NOT NULL"
BUSINESS_UNIT = "CASE WHEN contains(gl_account, '-') THEN gl_account[instr(gl_account, '-') + 1 :] END"
FIRST_DIGIT = "TRY_CAST(regexp_extract(amount::VARCHAR, '[1-9]') AS INTEGER)"

_WHITESPACE_PATTERN = r"[\s\v\x{85}\p{Z}]"


def trim_whitespace(expr: str) -> str:
    """Build SQL that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def collapse_whitespace(expr: str) -> str:
    """Build SQL that trims a string and collapses consecutive whitespace to a single space."""
    return f"trim(regexp_replace({expr}, '{_WHITESPACE_PATTERN}+', ' ', 'g'))"


def normalize_name(expr: str) -> str:
    """Build SQL that collapses whitespace and title-cases each sequence of letters."""
    tokens = rf"regexp_extract_all({collapse_whitespace(expr)}, '[\p{{Lu}}\p{{Ll}}]+|[^\p{{Lu}}\p{{Ll}}]+')"
    return f"array_to_string([upper(run[1]) || lower(run[2:]) FOR run IN {tokens}], '')"


def filled(expr: str) -> str:
    """Build SQL that replaces empty strings and null tokens with null."""
    return f"CASE WHEN {expr} NOT IN ({NULL_TOKEN_LITERALS}) THEN {expr} END"


def parse_amount(expr: str) -> str:
    """Build SQL that parses a string as a monetary amount, returning null if it is invalid."""
    cleaned = trim_whitespace(f"regexp_replace({expr}, '[£$,()]', '', 'g')")
    sign = f"CASE WHEN {trim_whitespace(expr)} LIKE '(%)' THEN -1 ELSE 1 END"
    is_number = rf"regexp_full_match({cleaned}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
    return f"(CASE WHEN {is_number} THEN TRY_CAST({cleaned} AS DECIMAL(18, 2)) * {sign} END)::DECIMAL(18, 2)"


def parse_date(expr: str, *formats: str) -> str:
    """Build SQL that parses a date using the first matching format, returning null if none match."""
    formats = formats or (
        "%Y-%m-%d",
        "%Y-%m-%d %H:%M:%S",
        "%d/%m/%Y",
        "%m/%d/%Y",
        "%d %b %Y",
    )
    date_pattern = r"\d{4}-\d\d?-\d\d?( \d\d?:\d\d?:\d\d?)?|\d\d?/\d\d?/\d{4}|\d\d? [A-Za-z]{3} \d{4}"
    trimmed = trim_whitespace(expr)
    return f"CASE WHEN regexp_full_match({trimmed}, '{date_pattern}') THEN try_strptime({trimmed}, {list(formats)})::DATE END"


def total(expr: str) -> str:
    """Build SQL for an exact decimal sum that defaults to zero when there are no non-null values."""
    return f"coalesce(sum({expr}), 0)::DECIMAL(28, 2)"


def flagged_entries(ledger: str, known_ids: str) -> str:
    """Build a subquery with one row per ledger entry and failed check."""
    return f"""(
    SELECT {ENTRY_COLUMNS}, 'missing_critical_field' AS issue, 'completeness' AS check_name FROM {ledger}
    WHERE {IS_INCOMPLETE}
    UNION ALL
    SELECT {ENTRY_COLUMNS}, 'duplicate_transaction_id', 'uniqueness' FROM {ledger}
    WHERE transaction_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY transaction_id) > 1
    UNION ALL
    SELECT {ENTRY_COLUMNS}, 'orphan_vendor_id', 'referential_integrity' FROM {ledger}
    WHERE vendor_id IS NOT NULL AND vendor_id NOT IN {known_ids}
    UNION ALL
    SELECT {ENTRY_COLUMNS}, 'duplicate_payment_candidate', 'duplicate_payments' FROM {ledger}
    WHERE {IS_PAYMENT} QUALIFY count(*) OVER (PARTITION BY {PAYMENT_KEY}) > 1
)"""


TYPED_LINES = f"""(
    SELECT {trim_whitespace(filled("transaction_id"))} AS transaction_id, {trim_whitespace(filled("vendor_id"))} AS vendor_id,
        {filled("invoice_number")} AS invoice_number, {parse_date("txn_date")} AS txn_date,
        {parse_amount("amount")} AS amount, {filled("currency")} AS currency, {filled("gl_account")} AS gl_account,
        {filled("description")} AS description, source_file, line_no, received_at
    FROM export_rows
)"""

VENDOR_RECORDS = f"""(
    SELECT line_no, {trim_whitespace("vendor_id")} AS vendor_id, {normalize_name("vendor_name")} AS vendor_name, category
    FROM vendor_master
)"""
VENDORS = f"(SELECT * FROM {VENDOR_RECORDS} QUALIFY line_no = min(line_no) OVER (PARTITION BY vendor_id))"
KNOWN_IDS = f"(SELECT {trim_whitespace('vendor_id')} AS known_id FROM vendor_master WHERE vendor_id IS NOT NULL)"
