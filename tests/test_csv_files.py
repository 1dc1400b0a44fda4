"""Tests for reading CSV files, whole or split across tasks. The malformed files are synthetic."""

import bz2
import csv
import gzip
import io
import lzma
import random
import zipfile
from dataclasses import replace
from decimal import Decimal
from itertools import permutations

import pytest
from pyspark.errors import PySparkException

from tests.support import plain
from tests.support.frames import assert_same_rows
from tieout.operators.export_quality import (
    build_field_mapping,
    detect_header_drift,
    count_ingested_records,
)
from tieout.schema import InputError
from tieout.sources.landing import (
    find_csv_exports,
    find_exports,
    read_control_totals,
    read_vendor_master,
)


@pytest.fixture
def folder(tmp_path):
    """Return a function that writes files from a {name: content} mapping and returns their directory."""

    def write_files(files):
        for name, content in files.items():
            (tmp_path / name).write_bytes(
                content if isinstance(content, bytes) else content.encode()
            )
        return str(tmp_path)

    return write_files


@pytest.fixture(params=["whole", "split"])
def read(request, spark, folder):
    """Return an export reader that uses either one task per file or about 12 blocks that split mid-record."""

    def read_exports(files):
        exports = find_exports(spark, folder(files))
        if request.param == "whole":
            return exports.rows()
        return replace(
            exports, block_bytes=sum(map(len, files.values())) // 12 + 1
        ).rows()

    return read_exports


def test_columns_are_aligned_by_name(read):
    df = read(
        {
            "transactions_1.csv": "vendor_id,amount\nV1,1\n",
            "transactions_2.txt": '﻿" AMOUNT ",Vendor_ID,approver\r\n2,V2,kim\r\n',
            "transactions_ [3]+%20é": "amount\n3",
            "Transactions_4.csv": "amount\n4\n",
            "old_transactions_5.csv": "amount\n5\n",
        }
    )
    assert_same_rows(
        df.select("source_file", "vendor_id", "amount", "approver", "currency"),
        [
            ("transactions_1.csv", "V1", "1", None, None),
            ("transactions_2.txt", "V2", "2", "kim", None),
            ("transactions_ [3]+%20é", None, "3", None, None),
        ],
    )


@pytest.mark.parametrize("newline", ["\n", "\r\n"])
def test_parses_quoted_fields_blank_lines_and_short_records(read, newline):
    records = {
        '1,"a, ""b""",c\\': ("1", 'a, "b"', "c\\"),
        '2,"x\ny","x\r\n\r\ny"': ("2", "x\ny", "x\r\n\r\ny"),
        '3, padded ," padded "': ("3", " padded ", " padded "),
        '4,"NA",""': ("4", None, None),
        "5,short": ("5", "short", None),
        '#6,"ends in return\r",5" nail': ("#6", "ends in return\r", '5" nail'),
        '7,"""","\n"': ("7", '"', "\n"),
        ",,": (None, None, None),
        '""': (None, None, None),
    }
    content = newline.join(["amount,currency,description", "", *records, "", ""])
    df = read({"transactions_1.csv": content})
    assert_same_rows(df.select("amount", "currency", "description"), records.values())


def test_preserves_quoted_carriage_return_at_end_of_record(read):
    assert_same_rows(
        read({"transactions_1.csv": 'amount\n"1\r"\n'}).select("amount"), [("1\r",)]
    )


def test_bare_carriage_returns_and_stray_quotes_are_parsed_as_text(read):
    df = read({"transactions_1.csv": 'a,b\n1,"x\r"\n2,x\ry\n3,"big" box\n4\r"\n'})
    assert_same_rows(
        df.select("a", "b"),
        [("1", "x\r"), ("2", "x\ry"), ("3", "big box"), ('4\r"', None)],
    )


@pytest.mark.parametrize(
    "content", ['a,b\n"1,x\n2,y\n3,z\n', 'a,b\n1,"x\n2,y\n3,z\n', 'a,"b\n1,x\n']
)
def test_unclosed_quote_raises_with_file_name(read, content):
    with pytest.raises(
        PySparkException, match="transactions_1.csv ends inside a quoted field"
    ):
        read({"transactions_1.csv": content}).count()


def test_reads_plain_text_regardless_of_file_name(read):
    names = [
        "transactions_1.csv._COPYING_",
        "transactions_2.csv.gz",
        "transactions_2026-07-01T10:00.csv",
    ]
    df = read(dict.fromkeys(names, "amount\n1\n"))
    assert_same_rows(
        df.select("source_file", "amount"), [(name, "1") for name in names]
    )


def zipped(*contents):
    with zipfile.ZipFile(buffer := io.BytesIO(), "w", zipfile.ZIP_DEFLATED) as archive:
        for i, content in enumerate(contents):
            archive.writestr(f"{i}.csv", content)
    return buffer.getvalue()


COMPRESSORS = {
    "gz": gzip.compress,
    "bz2": bz2.compress,
    "xz": lzma.compress,
    "zip": zipped,
}


def test_compressed_files_are_parsed_like_uncompressed_files(read):
    files = {
        f"transactions_1.{suffix}": compress(b'\xef\xbb\xbf A,b\r\n1,"x\n"\r\nNA')
        for suffix, compress in COMPRESSORS.items()
    }
    expected = [
        (name, *values) for name in files for values in (("1", "x\n"), (None, None))
    ]
    assert_same_rows(read(files).select("source_file", "a", "b"), expected)


@pytest.mark.parametrize(
    ("suffix", "content"),
    [
        *(
            (suffix, compress(b"a\n" + b"1\n" * 9999)[:-6])
            for suffix, compress in COMPRESSORS.items()
        ),
        ("gz", b"xx" + gzip.compress(b"a\n")[2:]),
        ("zip", zipped(b"a\n", b"a\n")),
    ],
    ids=len,
)
def test_corrupt_or_multi_file_archive_raises_with_file_name(
    spark, folder, suffix, content
):
    with pytest.raises(
        PySparkException, match=f"transactions_1.{suffix} can't be unpacked"
    ):
        find_exports(
            spark, folder({f"transactions_1.{suffix}": content})
        ).rows().count()


def test_block_can_start_at_any_byte_offset(spark, folder):
    content = 'a,b\n1,"\n"",\n,"\n"\n",5"\n \n2\n"x\n","\n"'
    df = replace(
        find_exports(spark, folder({"transactions_1.csv": content})), block_bytes=1
    ).rows()
    sorted_rows = [
        (row.a, row.b) for row in sorted(df.collect(), key=lambda row: row.line_no)
    ]
    assert sorted_rows == [("1", '\n",\n,'), ("\n", '5"'), ("2", None), ("x\n", "\n")]


def test_split_file_truncated_inside_quotes_raises_with_file_name(spark, folder):
    exports = replace(
        find_exports(spark, folder({"transactions_1.csv": 'a,b\n1,2\n"cut o'})),
        block_bytes=4,
    )
    with pytest.raises(
        PySparkException, match="transactions_1.csv ends inside a quoted field"
    ):
        exports.rows().count()


def test_plan_does_not_grow_with_layout_count(spark, folder):
    files = {
        f"transactions_{i}.csv": f"{','.join(names)}\n" * 2
        for i, names in enumerate(permutations("abcde"))
    }
    df = find_exports(spark, folder({**files, "transactions_empty.csv": "z"})).rows()
    assert "Union" not in df._jdf.queryExecution().optimizedPlan().toString()
    assert_same_rows(
        df.select("source_file", *"abcde"), [(name, *"abcde") for name in files]
    )


def test_skips_blank_lines_before_header(read):
    assert_same_rows(
        read({"transactions_1.csv": "\r\n\r\namount\r\n1\r\n"}).select("amount"),
        [("1",)],
    )


def test_random_files_match_python_reference_parser(read):
    rng, files = random.Random(3), {}
    for i, newline in enumerate(["\n", "\r\n"] * 2):
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            lineterminator=newline,
            quoting=csv.QUOTE_ALL if i > 1 else csv.QUOTE_MINIMAL,
        )
        writer.writerow("abc")
        for _ in range(100):
            tokens = ["x", "é", " ", ",", '"', "\\", "\n", "\r\n", "'", "#"]
            fields = [
                "".join(rng.choices(tokens, k=rng.randrange(5)))
                for _ in range(rng.choice([2, 3, 3]))
            ]
            writer.writerow(fields)
        files[f"transactions_{i}.csv"] = buffer.getvalue()

    expected = plain.records(
        [{"file_name": name, "content": text.encode()} for name, text in files.items()],
        "",
    )
    rows = read(files).orderBy("source_file", "line_no").select(*"abc").collect()
    assert list(map(tuple, rows)) == [
        tuple(map(record.get, "abc")) for record in expected
    ]


@pytest.mark.parametrize(
    "record", ["1,2,3", "1,2,", '1,"2\n",3', f"1,{'2' * 5000},3"], ids=len
)
def test_record_with_extra_fields_raises_even_on_count(read, record):
    with pytest.raises(
        PySparkException, match="transactions_1.csv has a record with more fields"
    ):
        read({"transactions_1.csv": f"amount,currency\n0,0\n{record}\n"}).count()


def test_duplicate_and_reserved_column_names_get_numeric_suffix(read):
    row = read({"transactions_1.csv": "amount,Amount,source_file,\n1,2,3,4\n"}).first()
    assert (row.amount, row.amount_2, row.source_file_2, row.unnamed) == (
        "1",
        "2",
        "3",
        "4",
    )


@pytest.mark.parametrize("content", ["", "\n\n", "﻿"])
def test_file_without_header_raises(spark, folder, content):
    with pytest.raises(InputError, match="transactions_1.csv has no header"):
        find_exports(spark, folder({"transactions_1.csv": content})).rows()


def test_folder_without_exports_raises(spark, folder):
    with pytest.raises(InputError, match="starting with transactions_"):
        find_exports(spark, folder({"notes.csv": "amount\n"}))
    with pytest.raises(InputError, match="No CSV file"):
        find_csv_exports(spark, folder({"transactions_1.xlsx": ""}))


def test_header_only_file_appears_in_record_counts_and_header_drift(spark, folder):
    files = {
        "transactions_1.csv": 'amount\n1\n"2\n3"\n',
        "transactions_2.csv": "Amount,z,vendor_id,a",
    }
    exports = find_exports(spark, folder(files))
    counts = count_ingested_records(exports.rows(), exports.layouts)
    assert_same_rows(
        counts, [("transactions_1.csv", 2), ("transactions_2.csv", 0), ("TOTAL", 2)]
    )
    missing_columns = (
        "currency,description,gl_account,invoice_number,transaction_id,txn_date"
    )
    drift = detect_header_drift(exports.layouts).filter(
        "source_file = 'transactions_2.csv'"
    )
    assert_same_rows(
        drift, [("transactions_2.csv", missing_columns, "a,z", True, True, False)]
    )


def test_control_totals_preserve_raw_account_codes(spark, folder):
    files = {
        "control_totals_1.csv": "gl_account,control_total\n0410,1.005\n 0410,-1.005\n",
        "control_totals_2.csv": "Control_Total,GL_Account\n,410\nN/A,7\n",
    }
    expected = [
        ("0410", Decimal("1.01")),
        (" 0410", Decimal("-1.01")),
        ("410", None),
        ("7", None),
    ]
    assert_same_rows(read_control_totals(spark, folder(files)), expected)


@pytest.mark.parametrize(
    ("records", "complaint"),
    [("6,1\n6,1", "6 is listed more than once"), ("6,£1", "not a plain number: £1")],
)
def test_invalid_control_totals_raise(spark, folder, records, complaint):
    with pytest.raises(PySparkException, match=complaint):
        read_control_totals(
            spark,
            folder({"control_totals.csv": f"gl_account,control_total\n{records}\n"}),
        ).count()


def test_fields_are_mapped_to_target_columns(spark, folder):
    exports = find_exports(
        spark, folder({"transactions_1.csv": "amount,Amount,source_file\n"})
    )
    expected = [
        (1, "amount", True),
        (2, "amount_2", False),
        (3, "source_file_2", False),
    ]
    assert_same_rows(
        build_field_mapping(exports.layouts).select(
            "position", "column_name", "expected"
        ),
        expected,
    )


def test_vendor_master_requires_id_column_in_every_file(spark, folder):
    files = {
        "vendors_1.csv": "vendor_id,vendor_name\nV1,Acme\n",
        "vendors_2.csv": "supplier_id,vendor_name\nV2,Oak\n",
    }
    with pytest.raises(InputError, match="vendors_2.csv: vendor_id"):
        read_vendor_master(spark, folder(files))


def test_vendor_master_requires_name_column(spark, folder):
    with pytest.raises(InputError, match="vendor_name"):
        read_vendor_master(
            spark, folder({"vendors_1.csv": "vendor_id,category\nV1,IT\n"})
        )
