"""Pure-Python reference implementations of file reading and cleaning, used to verify the Spark jobs."""

import csv
import io
import re
import zipfile
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from xml.dom import minidom

from tieout.functions.text import NULL_TOKENS
from tieout.schema import BUSINESS_COLUMNS


def amount(text):
    text = (text or "").strip()
    numeric_text = re.sub("[£$,()]", "", text).strip()
    if (
        not re.fullmatch(
            r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", numeric_text, re.ASCII
        )
        or abs(float(numeric_text)) > 1e17
    ):
        return None
    value = Decimal(numeric_text).quantize(Decimal("0.01"), ROUND_HALF_UP)
    if abs(value) >= 10**16:
        return None
    return -value if text.startswith("(") and text.endswith(")") else value


def day(text):
    text = (text or "").strip()
    date_pattern = r"\d{4}-\d\d?-\d\d?( \d\d?:\d\d?:\d\d?)?|\d\d?/\d\d?/\d{4}|\d\d? [A-Za-z]{3} \d{4}"
    if re.fullmatch(date_pattern, text, re.ASCII):
        for date_format in (
            "%Y-%m-%d",
            "%Y-%m-%d %H:%M:%S",
            "%d/%m/%Y",
            "%m/%d/%Y",
            "%d %b %Y",
        ):
            try:
                return datetime.strptime(text, date_format).date()
            except ValueError:
                continue
    return None


def name(text):
    return text and " ".join(text.split()).title()


def records(files, prefix):
    """Parse the files whose names start with ``prefix`` into dicts, ordered by file name and row position."""
    parsed_records = []
    for file in sorted(files, key=lambda file: file["file_name"]):
        if file["file_name"].startswith(prefix):
            header, *rows = read_text_rows(file)
            for row in rows:
                values = {
                    key.strip().lower(): cell
                    for key, cell in zip(header, row)
                    if cell not in ("", *NULL_TOKENS)
                }
                parsed_records.append({**values, "source_file": file["file_name"]})
    return parsed_records


def clean_export_rows(raw_rows):
    """Parse amounts and dates, trim IDs and deduplicate the export records."""
    distinct_rows = {}
    for raw_row in raw_rows:
        row = {**dict.fromkeys(BUSINESS_COLUMNS), **raw_row}
        row.update(amount=amount(row["amount"]), txn_date=day(row["txn_date"]))
        row.update(
            {
                key: row[key].strip()
                for key in ("transaction_id", "vendor_id")
                if row[key]
            }
        )
        distinct_rows[frozenset(row.items())] = row
    return list(distinct_rows.values())


def read_text_rows(file):
    """Read a CSV or XLSX file's rows as lists of strings, header first."""
    if file["file_name"].endswith(".xlsx"):
        return _read_first_sheet(zipfile.ZipFile(io.BytesIO(file["content"])))
    return [
        row
        for row in csv.reader(
            io.StringIO(file["content"].decode("utf-8-sig"), newline="")
        )
        if row
    ]


def _read_first_sheet(archive):
    def find_nodes(part, tag):
        part_exists = f"xl/{part}" in archive.namelist()
        return (
            minidom.parseString(archive.read(f"xl/{part}")).getElementsByTagName(tag)
            if part_exists
            else []
        )

    def get_text(node, tag):
        elements = [
            element
            for element in node.getElementsByTagName(tag)
            if element.parentNode.tagName != "rPh"
        ]
        return "".join(
            child.data for element in elements for child in element.childNodes
        )

    def map_attributes(nodes, key_attr, value_attr):
        return {
            node.getAttribute(key_attr): node.getAttribute(value_attr) for node in nodes
        }

    targets = map_attributes(
        find_nodes("_rels/workbook.xml.rels", "Relationship"), "Id", "Target"
    )
    sheet_path = targets[
        find_nodes("workbook.xml", "sheet")[0].getAttribute("r:id")
    ].removeprefix("/xl/")
    shared_strings = [
        get_text(item, "t") for item in find_nodes("sharedStrings.xml", "si")
    ]
    format_codes = {
        "14": "yy",
        "22": "yy",
        **map_attributes(find_nodes("styles.xml", "numFmt"), "numFmtId", "formatCode"),
    }
    style_formats = [
        format_codes.get(style.getAttribute("numFmtId"), "")
        for style in find_nodes("styles.xml", "cellXfs")[0].childNodes
    ]
    uses_1904_epoch = any(
        item.getAttribute("date1904") in ("1", "true")
        for item in find_nodes("workbook.xml", "workbookPr")
    )

    def format_cell(cell):
        cell_type = cell.getAttribute("t")
        value = get_text(cell, "v")
        if cell_type == "s":
            return shared_strings[int(value)]
        if cell_type in ("inlineStr", "str") or not value:
            return get_text(cell, "t") + value
        if "yy" in style_formats[int(cell.getAttribute("s") or 0)]:
            epoch = datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)
            return str(epoch + timedelta(seconds=round(float(value) * 86400)))
        return repr(float(value)).removesuffix(".0")

    rows = []
    for row in find_nodes(sheet_path, "row"):
        cells = {
            ord(cell.getAttribute("r")[0]) - ord("A"): format_cell(cell)
            for cell in row.getElementsByTagName("c")
        }
        rows.append([cells.get(i, "") for i in range(max(cells, default=-1) + 1)])
    while not any(rows[-1]):
        rows.pop()
    return rows
