import io
import tracemalloc

import pytest

from tests.support.frames import assert_same_rows
from tests.support.workbooks import (
    BUILT_IN_DATE,
    CUSTOM_DATE,
    MONEY,
    number,
    shared,
    text,
    workbook,
)
from tieout.schema import InputError
from tieout.sources.landing import find_workbook_exports
from tieout.sources.workbooks import ROWS_PER_BATCH, read_sheet_rows


def read_cell_text(cell, **options):
    (row,) = read_sheet_rows(
        "test.xlsx", io.BytesIO(workbook([[cell, text("end")]], **options))
    )
    return row.get(0)


@pytest.mark.parametrize(
    ("cell", "expected"),
    [
        (text(" a & b\n"), " a & b\n"),
        (text("a_x000D_b _x005F_x000D_"), "a\rb _x000D_"),
        (number("12.50"), "12.5"),
        (number("-300.0"), "-300"),
        (number("1234.5599999999999", MONEY), "1234.56"),
        (number("1E+20"), "100000000000000000000"),
        (number("1.5E-7"), "0.00000015"),
        (number("-0"), "0"),
        (number(46023, BUILT_IN_DATE), "2026-01-01 00:00:00"),
        (number(46023.75, CUSTOM_DATE), "2026-01-01 18:00:00"),
        (number(59, BUILT_IN_DATE), "1900-02-28 00:00:00"),
        (number(61, BUILT_IN_DATE), "1900-03-01 00:00:00"),
        ('t="str"><f>A2</f><v>computed</v>', "computed"),
        ('t="d"><v>2026-01-01T09:30:00</v>', "2026-01-01 09:30:00"),
        ('t="b"><v>1</v>', "True"),
        ('t="e"><v>#DIV/0!</v>', None),
        (text(""), None),
        (None, None),
    ],
)
def test_reads_cell_as_text(cell, expected):
    assert read_cell_text(cell) == expected


def test_dates_use_workbook_date_system():
    assert (
        read_cell_text(number(44561, BUILT_IN_DATE), from_1904=True)
        == "2026-01-01 00:00:00"
    )


def test_rich_text_runs_are_concatenated_without_phonetic_hints():
    rich_text = "<r><rPr><b/></rPr><t>bo</t></r><r><t>ld</t></r><rPh><t>hint</t></rPh>"
    assert (
        read_cell_text(shared(1), shared_strings=["<t>other</t>", rich_text]) == "bold"
    )


def test_first_sheets_are_aligned_by_header(spark, tmp_path):
    sheets = {
        "transactions_1.xlsx": [
            [text("vendor_id"), text("amount")],
            [text("V1"), number(1)],
            [],
            [None, number(2)],
        ],
        "transactions_2.xlsx": [
            [text(" Amount"), text("VENDOR_ID")],
            [number(3), text("N/A")],
            [],
            [text("")],
        ],
        "transactions_3.xlsx": [[text("amount")]],
    }
    for name, rows in sheets.items():
        (tmp_path / name).write_bytes(workbook(rows))
    rows = find_workbook_exports(spark, str(tmp_path)).rows()
    assert_same_rows(
        rows.select("vendor_id", "amount"),
        [("V1", "1"), (None, None), (None, "2"), (None, "3")],
    )


def test_row_numbers_are_preserved_across_batches(spark, tmp_path):
    rows = [
        [text("amount")],
        *([number(row_no)] for row_no in range(2, ROWS_PER_BATCH + 10)),
    ]
    (tmp_path / "transactions_1.xlsx").write_bytes(workbook(rows))
    assert (
        find_workbook_exports(spark, str(tmp_path))
        .rows()
        .filter("amount = line_no")
        .count()
        == len(rows) - 1
    )


def test_memory_usage_stays_bounded_while_reading():
    stream = io.BytesIO(workbook([[number(i)] for i in range(20_000)]))
    tracemalloc.start()
    try:
        memory_usage = [
            tracemalloc.get_traced_memory()[0]
            for row in read_sheet_rows("test.xlsx", stream)
            if row[0].endswith("500")
        ]
    finally:
        tracemalloc.stop()
    assert len(memory_usage) == 20 and memory_usage[-1] - memory_usage[0] < 500_000


def test_empty_duplicate_and_long_rows_are_read_intact_and_in_order():
    long_text = "é" * 9000
    runs = "<r><t>ab</t></r>" * 2000
    rows = [
        [shared(1)],
        [],
        [text(long_text), None, shared(0)],
        [text("")],
        [number(7)],
        [number(7)],
    ] * 20
    expected = [
        {0: "last"},
        {},
        {0: long_text, 2: "ab" * 2000},
        {},
        {0: "7"},
        {0: "7"},
    ] * 20
    assert (
        list(
            read_sheet_rows(
                "test.xlsx", io.BytesIO(workbook(rows, [runs, "<t>last</t>"]))
            )
        )
        == expected
    )


def test_yields_valid_rows_before_raising_on_malformed_xml():
    # Synthetic input with deliberately mismatched tags.
    content = workbook(
        [[shared(0)], [number(1)], [number(2), "><v>3</wrong>"]],
        ["<t>amount</t>", "<t>unused"],
    )
    rows = read_sheet_rows("test.xlsx", io.BytesIO(content))
    assert [next(rows), next(rows)] == [{0: "amount"}, {0: "1"}]
    with pytest.raises(InputError, match="Workbook test.xlsx can't be read"):
        next(rows)


def test_folder_without_workbooks_returns_no_rows(spark, tmp_path):
    assert (
        find_workbook_exports(spark, str(tmp_path)).rows().select("amount").count() == 0
    )


def test_corrupt_workbook_error_includes_file_name(spark, tmp_path):
    # Simulate a truncated workbook.
    (tmp_path / "transactions_bad.xlsx").write_bytes(workbook([[text("amount")]])[:-30])
    with pytest.raises(Exception, match="Workbook transactions_bad.xlsx can't be read"):
        find_workbook_exports(spark, str(tmp_path)).rows().count()
