"""Schemas and loaders for the input tables, each stored as ``<name>.parquet`` (a file or a directory)."""

from pyspark.sql import DataFrame, SparkSession

from tieout.schema import MONEY, POSTING_COLUMNS, VENDOR_COLUMNS, require_columns
from tieout.storage.files import without_wildcards

_MONEY_DDL = MONEY.simpleString()
_POSTING_TYPES = dict.fromkeys(POSTING_COLUMNS, "string")
_VENDOR_TYPES = dict.fromkeys(VENDOR_COLUMNS, "string")

TABLE_SCHEMAS = {
    # The posted ledger, typed but not validated. Only entry_id is unique.
    "ledger_entries": {
        "entry_id": "bigint",
        **_POSTING_TYPES,
        "txn_date": "date",
        "amount": _MONEY_DDL,
        "received_at": "timestamp_ntz",
    },
    # Rows from new exports, as raw strings. A row may have been staged more than once.
    "export_rows": {
        **_POSTING_TYPES,
        "line_no": "bigint",
        "received_at": "timestamp_ntz",
    },
    # An archived landing directory, one row per file.
    "raw_files": {"file_name": "string", "content": "binary"},
    # The raw vendor master, ordered by line_no, and subsequent updates to it.
    "vendor_master": {"line_no": "bigint", **_VENDOR_TYPES},
    "vendor_updates": {
        "update_id": "bigint",
        **_VENDOR_TYPES,
        "changed_at": "timestamp_ntz",
    },
    # Independent control totals: per account, per account and month, and per export.
    "control_totals": {"gl_account": "string", "control_total": _MONEY_DDL},
    "period_controls": {
        "gl_account": "string",
        "posting_month": "string",
        "control_total": _MONEY_DDL,
    },
    "export_manifest": {
        "source_file": "string",
        "posting_month": "string",
        "declared_rows": "bigint",
        "declared_total": _MONEY_DDL,
    },
    # Whether auditors confirmed an entry as a duplicate payment; null if undecided.
    "duplicate_reviews": {"entry_id": "bigint", "confirmed": "boolean"},
    # Each entry's preparer and approvers, and each business unit's amount threshold for a second approver.
    "entry_approvals": {
        "entry_id": "bigint",
        **dict.fromkeys(["prepared_by", "approver", "second_approver"], "string"),
        "is_manual": "boolean",
        "entered_at": "timestamp_ntz",
    },
    "approval_limits": {
        "limit_id": "bigint",
        "business_unit": "string",
        "valid_from": "date",
        "approval_limit": _MONEY_DDL,
    },
}


def get_schema_ddl(table_name: str) -> str:
    """Return a table's schema as DDL for streaming reads, which can't infer it."""
    return ", ".join(
        f"{column} {data_type}"
        for column, data_type in TABLE_SCHEMAS[table_name].items()
    )


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{table_name}.parquet"


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table, checking that it has its declared columns."""
    df = spark.read.parquet(without_wildcards(table_path(data_dir, table_name)))
    require_columns(df.columns, TABLE_SCHEMAS[table_name], f"table {table_name}")
    return df.select(*TABLE_SCHEMAS[table_name])


def load_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the posted ledger for the audit controls, dropping the arrival timestamp."""
    return load_table(spark, data_dir, "ledger_entries").drop("received_at")
