"""Helpers for building small test tables and comparing results."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tieout.sources.tables import TABLE_SCHEMAS

_MONEY = pa.decimal128(18, 2)
_TYPES = {
    **dict.fromkeys(
        ["entry_id", "line_no", "update_id", "declared_rows", "limit_id"], pa.int64()
    ),
    **dict.fromkeys(
        ["amount", "control_total", "declared_total", "approval_limit"], _MONEY
    ),
    **dict.fromkeys(["received_at", "changed_at", "entered_at"], pa.timestamp("us")),
    **dict.fromkeys(["txn_date", "valid_from"], pa.date32()),
    **dict.fromkeys(["confirmed", "is_manual"], pa.bool_()),
    "content": pa.binary(),
}
_STAGED_TYPES = {**_TYPES, "amount": pa.string(), "txn_date": pa.string()}

SCHEMAS = {
    name: pa.schema(
        (c, (_STAGED_TYPES if name == "export_rows" else _TYPES).get(c, pa.string()))
        for c in columns
    )
    for name, columns in TABLE_SCHEMAS.items()
}


def entry(entry_id, **overrides):
    """Build a ledger row by applying ``overrides`` to defaults that pass every check."""
    row = {
        "entry_id": entry_id,
        "transaction_id": f"T{entry_id}",
        "vendor_id": "V1",
        "invoice_number": f"INV-{entry_id}",
        "txn_date": date(2026, 3, 10),
        "amount": 100,
        "currency": "GBP",
        "gl_account": "6000",
        "description": "Paper",
        "source_file": "a.csv",
        "received_at": datetime(2026, 4, 2),
        **overrides,
    }
    return {
        **row,
        "amount": None if row["amount"] is None else Decimal(str(row["amount"])),
    }


def line(line_no, **overrides):
    """Build a staged export row by applying ``overrides`` to defaults that parse cleanly."""
    return {
        **entry(line_no),
        "txn_date": "2026-03-10",
        "amount": "100",
        "line_no": line_no,
        **overrides,
    }


def table(spark, table_name, rows):
    """Create a DataFrame with the named table's schema from dicts or tuples."""
    return spark.createDataFrame(_to_arrow_table(table_name, rows))


def ledger(spark, *entry_overrides):
    """Create a ledger DataFrame with one entry per dict of overrides, with IDs starting at 1."""
    rows = [
        entry(entry_id, **overrides)
        for entry_id, overrides in enumerate(entry_overrides, 1)
    ]
    return table(spark, "ledger_entries", rows).drop("received_at")


def master(spark, *vendor_ids):
    return table(
        spark,
        "vendor_master",
        [(i, id_, f"Vendor {i}", "IT") for i, id_ in enumerate(vendor_ids)],
    )


def write_tables(data_dir, tables):
    data_dir.mkdir(exist_ok=True)
    for table_name, rows in tables.items():
        write_rows(data_dir / f"{table_name}.parquet", table_name, rows)
    return str(data_dir)


def write_rows(path, table_name, rows):
    pq.write_table(_to_arrow_table(table_name, rows), path)


def read_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir, sql):
    """Run a DuckDB query over the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return pa.table(connection.sql(sql))


def column(df, column_name):
    """Collect a column's values in sorted order, nulls first."""
    return sorted(
        (row[0] for row in df.select(column_name).collect()),
        key=lambda value: (value is not None, value),
    )


def assert_same_rows(df, expected):
    """Assert that rows match in any order, counting duplicates and comparing floats to nine significant digits."""
    actual = _to_multiset(df.collect())
    expected = _to_multiset(expected)
    assert {
        "unexpected": list(actual - expected)[:3],
        "missing": list(expected - actual)[:3],
    } == {
        "unexpected": [],
        "missing": [],
    }


def assert_matches_sql(df, data_dir, sql):
    expected = run_sql(data_dir, sql)
    assert (
        df.dtypes
        == df.sparkSession.createDataFrame(expected.schema.empty_table()).dtypes
    )
    assert_same_rows(df, (row.values() for row in expected.to_pylist()))


def _to_multiset(rows):
    return Counter(
        tuple(f"{value:.9g}" if isinstance(value, float) else value for value in row)
        for row in rows
    )


def _to_arrow_table(table_name, rows):
    schema = SCHEMAS[table_name]
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, schema)
