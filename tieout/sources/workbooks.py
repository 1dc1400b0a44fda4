"""Parse Excel workbooks into rows of strings on the executors.

Spark has no reader for the format. A sheet holds about a million rows at most, so reads are parallelized by
workbook, and each is streamed in bounded batches.
"""

import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from functools import lru_cache
from itertools import islice
from typing import IO
from xml.etree import ElementTree

import pyarrow as pa

from tieout.schema import InputError, column_names

# Excel files are identified by this extension; any other file is treated as CSV.
WORKBOOK_EXTENSION = "xlsx"
ROWS_PER_BATCH = 10_000

# The built-in number formats that ECMA-376 defines as dates or times.
_BUILT_IN_DATE_FORMATS = {
    *range(14, 23),
    *range(27, 37),
    *range(45, 48),
    *range(50, 59),
}
# Quoted text, bracketed colours or locales, and escaped characters: letters in these aren't date tokens.
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    LookupError,
    ValueError,
    OverflowError,
    OSError,
)
_XML_CHUNK_BYTES = 4096


def read_sheet_rows(file_name: str, stream: IO[bytes]) -> Iterator[dict[int, str]]:
    """Yield each row of the first sheet as non-empty cells keyed by column index, omitting trailing empty rows."""
    try:
        with zipfile.ZipFile(stream) as archive:
            yield from _Workbook(archive).rows()
    except _CORRUPT_FILE_ERRORS as error:
        raise InputError(f"Workbook {file_name} can't be read: {error!r}") from error


def read_sheet_header(rows: Iterator[dict[int, str]]) -> list[str]:
    """Consume the first row and return it as a list of header names."""
    cells = next(rows, {})
    return [cells.get(position, "") for position in range(max(cells, default=-1) + 1)]


def read_sheet_batches(
    file_name: str, stream: IO[bytes], columns: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield a workbook's data rows as Arrow batches with ``columns``, ``source_file`` and ``line_no``."""
    rows = read_sheet_rows(file_name, stream)
    position_by_column = {
        column: position
        for position, column in enumerate(column_names(read_sheet_header(rows)))
    }
    positions = [position_by_column.get(column) for column in columns]
    line_no = 2
    while chunk := list(islice(rows, ROWS_PER_BATCH)):
        values = [
            pa.array([row.get(position) for row in chunk], pa.string())
            for position in positions
        ]
        lineage = [
            pa.repeat(file_name, len(chunk)),
            pa.array(range(line_no, line_no + len(chunk)), pa.int64()),
        ]
        yield pa.record_batch(
            values + lineage, names=[*columns, "source_file", "line_no"]
        )
        line_no += len(chunk)


class _Workbook:
    """Minimal XLSX reader that returns the first sheet's cells as strings."""

    def __init__(self, archive: zipfile.ZipFile):
        self._archive = archive
        workbook = self._xml("workbook.xml")
        relationships = list(self._xml("_rels/workbook.xml.rels"))
        by_id = {rel.get("Id"): rel.get("Target") for rel in relationships}
        by_type = {
            posixpath.basename(rel.get("Type", "")): rel.get("Target")
            for rel in relationships
        }
        first_sheet = workbook.findall("{*}sheets/{*}sheet")[0]
        (self._sheet,) = (
            by_id[value] for name, value in first_sheet.items() if name.endswith("}id")
        )
        self._from_1904 = any(
            item.get("date1904") in ("1", "true")
            for item in workbook.findall("{*}workbookPr")
        )
        self._date_styles = (
            _date_styles(self._xml(by_type["styles"])) if "styles" in by_type else set()
        )
        self._unread_strings = (
            self._elements(by_type["sharedStrings"], "si")
            if "sharedStrings" in by_type
            else ()
        )
        self._strings: list[str] = []

    def rows(self) -> Iterator[dict[int, str]]:
        row_number = last_non_empty_row = 0
        get_column_index = lru_cache(_column_index)
        for row in self._elements(self._sheet, "row"):
            row_number = int(row.get("r", row_number + 1))
            namespace = row.tag.removesuffix("row")
            cells, position = {}, -1
            for cell in row.findall(namespace + "c"):
                address = cell.get("r")
                position = (
                    get_column_index(address.rstrip("0123456789"))
                    if address
                    else position + 1
                )
                if text := self._cell_text(cell, namespace):
                    cells[position] = text
            if cells:
                yield from ({} for _ in range(last_non_empty_row + 1, row_number))
                yield cells
                last_non_empty_row = row_number

    def _cell_text(self, cell: ElementTree.Element, namespace: str) -> str | None:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return "".join(
                [
                    _extract_text(item, namespace)
                    for item in cell.findall(namespace + "is")
                ]
            )
        value = cell.findtext(namespace + "v")
        if not value or cell_type == "e":
            return None
        if cell_type == "s":
            return self._shared_string(int(value))
        if cell_type == "b":
            return str(value == "1")
        if cell_type == "d":
            return (
                datetime.fromisoformat(value)
                .replace(tzinfo=None)
                .isoformat(" ", "seconds")
            )
        if cell_type == "n":
            return (
                self._date_text(float(value))
                if int(cell.get("s", 0)) in self._date_styles
                else _format_number(value)
            )
        return value

    def _shared_string(self, index: int) -> str:
        """Look up a shared string, loading the string table lazily to keep header reads cheap."""
        if index >= len(self._strings):
            for item in self._unread_strings:
                self._strings.append(_extract_text(item, item.tag.removesuffix("si")))
                if index < len(self._strings):
                    break
        return self._strings[index]

    def _date_text(self, serial: float) -> str | None:
        # The 1900 date system wrongly treats 1900 as a leap year, so serials after February 1900 are one day ahead.
        epoch = (
            datetime(1904, 1, 1)
            if self._from_1904
            else datetime(1899, 12, 31 if serial < 60 else 30)
        )
        try:
            return (epoch + timedelta(seconds=round(serial * 86_400))).isoformat(" ")
        except OverflowError:
            return None

    def _open(self, target: str) -> IO[bytes]:
        return self._archive.open(
            posixpath.normpath(posixpath.join("/xl", target)).lstrip("/")
        )

    def _xml(self, target: str) -> ElementTree.Element:
        with self._open(target) as part:
            return ElementTree.parse(part).getroot()

    def _elements(self, target: str, tag: str) -> Iterator[ElementTree.Element]:
        """Stream ``tag`` elements, pruning the tree. Avoids ``iterparse``, which emits an event per cell and value."""
        suffix = "}" + tag
        builder = ElementTree.TreeBuilder()
        tree = builder.start("part", {})
        parser = ElementTree.XMLParser(target=builder)
        try:
            with self._open(target) as part:
                while xml := part.read(_XML_CHUNK_BYTES):
                    parser.feed(xml)
                    yield from _find_by_tag_suffix(
                        _pop_completed_elements(tree, suffix), suffix
                    )
            parser.close()
        except ElementTree.ParseError:
            # Elements before the parse error are still readable. Add a sentinel element to flush the completed ones.
            builder.start("damage", {})
            yield from _find_by_tag_suffix(
                _pop_completed_elements(tree, suffix), suffix
            )
            raise
        yield from _find_by_tag_suffix(tree, suffix)


def _pop_completed_elements(
    parent: ElementTree.Element, suffix: str
) -> list[ElementTree.Element]:
    """Pop all but the last child, which may still be open, at each level down to a tag ending in ``suffix``."""
    completed = []
    while len(parent) and not parent.tag.endswith(suffix):
        completed += parent[:-1]
        del parent[:-1]
        parent = parent[0]
    return completed


def _find_by_tag_suffix(
    elements: Iterable[ElementTree.Element], suffix: str
) -> Iterator[ElementTree.Element]:
    """Search the elements recursively and yield those whose tag ends in ``suffix``."""
    for element in elements:
        if element.tag.endswith(suffix):
            yield element
        else:
            yield from _find_by_tag_suffix(element, suffix)


def _date_styles(styles: ElementTree.Element) -> set[int]:
    """Return the indexes of the cell styles that format a number as a date."""
    is_date = dict.fromkeys(_BUILT_IN_DATE_FORMATS, True)
    for custom_format in styles.findall("{*}numFmts/{*}numFmt"):
        format_code = _FORMAT_LITERALS.sub("", custom_format.get("formatCode", ""))
        is_date[int(custom_format.attrib["numFmtId"])] = bool(
            re.search("[dmyhs]", format_code, re.IGNORECASE)
        )
    cell_styles = styles.findall("{*}cellXfs/{*}xf")
    return {
        index
        for index, style in enumerate(cell_styles)
        if is_date.get(int(style.get("numFmtId", 0)))
    }


def _extract_text(item: ElementTree.Element, namespace: str) -> str:
    """Return a string item's text, including rich text runs and excluding phonetic hints."""
    text = item.findtext(namespace + "t", "")
    for run in item.findall(namespace + "r"):
        text += run.findtext(namespace + "t", "")
    return (
        _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _format_number(value: str) -> str:
    """Return the shortest decimal form of a stored number, with no exponent or trailing fractional zeros."""
    return format(Decimal(repr(float(value) or 0.0)).normalize(), "f")


def _column_index(letters: str) -> int:
    """Convert column letters such as ``AB`` to a zero-based index."""
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number - 1
