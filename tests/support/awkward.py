"""Small tables in which nearly every row is an edge case. All values, including corrupted ones, are synthetic.

Values are drawn from short lists, so key collisions, chains of near-duplicates and offsetting amounts are far more
common than in a real ledger.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

VENDOR_IDS = [
    "V1",
    "V1",
    "V1",
    "V2",
    "V3",
    "V4",
    "v1",
    "V-2",
    "V9",
    "",
    "é",
    "V1 ",
    None,
]
INVOICES = [
    "100",
    "1000",
    "1-00",
    "10 0",
    "101",
    "110",
    "10",
    "1",
    "a100",
    "A100",
    "A-100",
    "--",
    "",
    "№",
    None,
    None,
]
AMOUNTS = [
    "10",
    "10",
    "10",
    "-10",
    "20",
    "-20",
    "5",
    "0",
    "0.05",
    "-0.01",
    "100",
    "4995",
    "9999999999999.99",
    None,
]
ACCOUNTS = [
    "0410-1",
    "410-1",
    " 0410-1",
    "5010-1",
    "5010-2",
    "7000",
    "",
    "\U0001f4b7",
    "～",
    None,
]
CURRENCIES = ["GBP"] * 20 + ["gbp", " GBP ", "EUR", "", None]
DESCRIPTIONS = [
    "Fee",
    'a "b", c\\',
    " padded ",
    "two\nlines",
    "cr\rlf\r\n",
    "#紙",
    "",
    "NA",
    "x" * 5000,
    None,
]
FILES = ["a.csv", "b.csv", "B.csv", "c d.xlsx", "é.csv"]
EDGE_CASE_DATES = [date(2025, 12, 31)] * 10 + [
    date(1970, 1, 1),
    date(2099, 12, 31),
    None,
]
MONTHS = ["2025-11", "2025-12", "2026-01", "2026-02"]
NAMES = [
    "acme ltd",
    "ACME  LTD",
    "acme lt",
    "acne lt",
    "ácne lt",
    "o'neil-SMITH 3m",
    "a",
    "b",
    "aa",
    " ",
    None,
]
USERS = ["ann", " ANN\t", "bob", "Bob", "", None]

RAW_AMOUNTS = [
    "10",
    "£10.00",
    "(10)",
    "£(10)",
    "2e1",
    " 20. ",
    "1,0",
    "0.005",
    "€5",
    "50-",
    "NaN",
    " ",
    "",
    None,
]
RAW_DATES = [
    "2026-01-02",
    "2/1/2026",
    "01/13/2026",
    "13/1/2026",
    " 2 jan 2026",
    "2026-1-2 3:4:5",
    "31/2/2026",
    "n/a",
]

_LIMITS = [Decimal(11), Decimal(20), Decimal(25), None]
_ARRIVAL_TIMES = [
    datetime(2026, 3, 1, 23, 59, 59),
    datetime(2026, 3, 2),
    datetime(2026, 3, 29, 1, 30),
]


def generate_edge_case_tables(seed=7):
    rng = random.Random(seed)
    entries = _generate_entries(rng)
    return {
        "ledger_entries": entries,
        "export_rows": _generate_export_rows(rng, entries),
        "raw_files": [],
        "vendor_master": [
            (line_no, *_generate_vendor(rng, 30))
            for line_no in rng.sample(range(500), 60)
        ],
        "vendor_updates": [
            (i, *_generate_vendor(rng, 40), rng.choice(_ARRIVAL_TIMES))
            for i in range(30)
        ]
        * 2,
        "control_totals": [
            (
                account,
                _perturb_total(rng, _sum_matching_amounts(entries, gl_account=account)),
            )
            for account in [*ACCOUNTS[1:-1], "9999"]
        ],
        "period_controls": [
            (
                account,
                month,
                _perturb_total(
                    rng, _sum_matching_amounts(entries, gl_account=account, month=month)
                ),
            )
            for account in [*ACCOUNTS[1:-1], "9999"]
            for month in [*MONTHS, "2026-13"]
        ],
        "export_manifest": [
            (
                "a.csv",
                "2026-01",
                sum(row["source_file"] == "a.csv" for row in entries),
                None,
            ),
            (
                "b.csv",
                "2025-12",
                None,
                _sum_matching_amounts(entries, source_file="b.csv") + Decimal("0.02"),
            ),
            ("B.csv", "2026-1", 1, None),
            (
                "c d.xlsx",
                None,
                None,
                _sum_matching_amounts(entries, source_file="c d.xlsx")
                - Decimal("0.01"),
            ),
            ("lost.csv", "2026-13", None, None),
            ("nil.csv", "2026-01", 0, Decimal(0)),
            ("nil but not zero.csv", "2026-01", 0, Decimal(5)),
        ],
        "duplicate_reviews": [
            (row["entry_id"], rng.choice([True, False, None])) for row in entries[::5]
        ]
        + [(1, True)],
        "entry_approvals": [
            _generate_approval(rng, row["entry_id"])
            for row in [*entries[20:], {"entry_id": 1}]
        ],
        "approval_limits": [
            (
                limit_id,
                rng.choice(["1", "2", "", None]),
                rng.choice(entries)["txn_date"],
                rng.choice(_LIMITS),
            )
            for limit_id in rng.sample(range(100), 40)
        ],
    }


def _generate_entries(rng):
    entries = []
    for entry_id in rng.sample(range(-(2**61), 2**61), 500):
        txn_date = date(2025, 11, 20) + timedelta(days=rng.randrange(90))
        new_posting = {
            "transaction_id": rng.choice(
                [f"T{rng.randrange(3000)}"] * 12 + ["PENDING", "", None]
            ),
            "vendor_id": rng.choice(VENDOR_IDS),
            "invoice_number": rng.choice(INVOICES),
            "txn_date": rng.choice([txn_date] * 14 + EDGE_CASE_DATES),
            "amount": (amount := rng.choice(AMOUNTS)) and Decimal(amount),
            "currency": rng.choice(CURRENCIES),
            "gl_account": rng.choice(ACCOUNTS),
            "description": rng.choice(DESCRIPTIONS),
        }
        posting = (
            rng.choice(entries[:40]) if entries and rng.random() < 0.15 else new_posting
        )
        ingest_metadata = {
            "source_file": rng.choice(FILES),
            "received_at": rng.choice(_ARRIVAL_TIMES),
        }
        entries.append(
            {
                **posting,
                **ingest_metadata,
                "entry_id": entry_id,
                "month": str(posting["txn_date"])[:7],
            }
        )
    return entries


def _generate_export_rows(rng, entries):
    rows = []
    for line_no in range(300):
        entry = rng.choice(entries[:120])
        new_row = {
            **entry,
            "transaction_id": rng.choice(
                [entry["transaction_id"], f"\t{entry['transaction_id']}", "N1", " "]
            ),
            "vendor_id": rng.choice([entry["vendor_id"], " V1\u0085", "NA", " NA"]),
            "amount": rng.choice([str(entry["amount"])] * 8 + RAW_AMOUNTS),
            "txn_date": rng.choice([*RAW_DATES, None]),
        }
        rows.append(
            {**(rng.choice(rows) if line_no % 9 == 8 else new_row), "line_no": line_no}
        )
    return rows + rows[::7]


def _generate_approval(rng, entry_id):
    prepared_by, approver, second_approver = rng.choices([*USERS * 20, "cy", "di"], k=3)
    entered_at = rng.choice(
        [datetime(2025, 12, 31, 23, 59), datetime(2026, 1, 1), None]
    )
    return (
        entry_id,
        prepared_by,
        approver,
        second_approver,
        rng.choice([True, False, None]),
        entered_at,
    )


def _generate_vendor(rng, id_upper_bound):
    vendor_id = rng.choice(
        [f"V{rng.randrange(10, id_upper_bound)}"] * 6
        + ["V1", " V2　", "V3", "V4", "\t", None]
    )
    return (
        vendor_id,
        rng.choice(NAMES[:2] * 3 + NAMES),
        rng.choice(["IT", "it", "", None]),
    )


def _sum_matching_amounts(entries, **filters):
    return sum(
        (row["amount"] or 0 for row in entries if filters.items() <= row.items()),
        Decimal(0),
    )


def _perturb_total(rng, total):
    offset = rng.choice(
        ["0", "0.01", "-0.02", "10", "-10", "10", "-10", "-20", "-30", "-40", None]
    )
    return offset and total + Decimal(offset)
