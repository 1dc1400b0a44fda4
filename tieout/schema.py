"""Ledger schema: column names, monetary types and validation helpers."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

MONEY = DecimalType(18, 2)
TOTAL = DecimalType(28, 2)

BUSINESS_COLUMNS = (
    "transaction_id",
    "vendor_id",
    "invoice_number",
    "txn_date",
    "amount",
    "currency",
    "gl_account",
    "description",
)
POSTING_COLUMNS = (*BUSINESS_COLUMNS, "source_file")
CRITICAL_COLUMNS = ("transaction_id", "vendor_id", "txn_date", "amount")
VENDOR_COLUMNS = ("vendor_id", "vendor_name", "category")
PAYMENT_KEY = ("vendor_id", "invoice_number", "amount")

# Ingestion metadata, ignored when comparing rows for duplicates.
ARRIVAL_COLUMNS = ("line_no", "received_at")
# Columns that the checks add to a flagged row or account.
FINDING_COLUMNS = (
    "issue",
    "check_name",
    "control_total",
    "actual_total",
    "variance",
    "reconciled",
)
# Additional check-specific columns, excluded from the exception register.
DETAIL_COLUMNS = ("occurrences", "found_in")
# Columns added during ingestion. Source columns with these names must be renamed.
RESERVED_COLUMNS = ("entry_id", "source_file", "copies", *ARRIVAL_COLUMNS)


class InputError(ValueError):
    """Raised when the input can't be audited as is; the message says what to fix."""


def require_columns(
    present: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Fail fast with ``InputError`` if a required column is missing."""
    missing = sorted(set(required) - set(present))
    if missing:
        raise InputError(
            f"Required columns are missing from {source}: {', '.join(missing)}"
        )


def normalize_header(name: str) -> str:
    """Strip and lowercase a column name for comparison."""
    return name.strip().lower()


def column_names(
    header: Iterable[str], reserved: Iterable[str] = RESERVED_COLUMNS
) -> list[str]:
    """Return unique column names for a header. Duplicate or reserved names get a suffix, as in ``amount_2``."""
    names, used_names = [], set(reserved)
    for raw_name in header:
        name = base_name = normalize_header(raw_name) or "unnamed"
        suffix = 1
        while name in used_names:
            suffix += 1
            name = f"{base_name}_{suffix}"
        names.append(name)
        used_names.add(name)
    return names


def string_schema(columns: Iterable[str]) -> StructType:
    """Build a schema in which every column is a string."""
    return StructType([StructField(column, StringType()) for column in columns])


def named(name: str) -> Column:
    """Return a quoted column reference, since names in exports may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")
