"""The CSV parser used for every file, regardless of size, name, layout or compression.

Records end at LF or CRLF; a bare CR is data. A quote opens a field only at its start, is escaped by doubling, and
must be closed; anything after the closing quote is appended to the value. Blank lines are skipped, missing fields are
padded, and extra fields are an error. Arrow does the parsing on the executors. Spark's CSV reader is unsuitable: it
aligns columns by position, hides whether a field was quoted, and silently reads to EOF after an unclosed quote.
"""

import codecs
import re
import uuid
from collections.abc import Iterator, Sequence
from typing import IO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv

from tieout.schema import InputError

_UP_TO_CLOSING_QUOTE = rb'(?:[^"]++|"")*+"'
_QUOTES = rb'(?<=[^,\n])"|"' + _UP_TO_CLOSING_QUOTE
_REST_OF_RECORD = re.compile(
    _UP_TO_CLOSING_QUOTE + rb'(?:[^"\n]++|' + _QUOTES + rb")*+(?:\n|\Z)"
)
_UP_TO_UNCLOSED_QUOTE = re.compile(rb'(?:[^"]++|' + _QUOTES + rb")*+")
_BARE_CR = re.compile(rb"\r(?!\n)")
_READ_CHUNK_BYTES = 8 << 20


def ends_inside_quotes(lines: bytes, record_offset: int = 0) -> bool:
    """Return whether ``lines``, parsed from ``record_offset``, ends inside a quoted field."""
    return _UP_TO_UNCLOSED_QUOTE.match(lines, record_offset).end() < len(lines)


def find_open_record_end(lines: bytes) -> int | None:
    """For lines that begin inside a quoted field, where its record ends; None if it goes on beyond them."""
    match = _REST_OF_RECORD.match(lines)
    return match and match.end()


def read_header(file_name: str, stream: IO[bytes]) -> list[str]:
    """Return the fields of the first non-blank record, or an empty list. Leaves the stream just after that record."""
    for line in iter(stream.readline, b""):
        line = line.removeprefix(codecs.BOM_UTF8)
        if line.strip(b" \t\r\n"):
            record = _complete_last_record(file_name, line, stream)
            n_fields = re.sub(_QUOTES, b"", record).count(b",") + 1
            return [
                col[0].as_py()
                for col in _parse_records(
                    file_name, record, list(map(str, range(n_fields)))
                )[0]
            ]
    return []


def read_records(
    file_name: str, stream: IO[bytes], columns: Sequence[str], end: int | None = None
) -> Iterator[pa.Table]:
    """Yield records from the current offset to byte ``end`` in bounded chunks. ``line_no`` increases in file order."""
    while (start := stream.tell()) != end:
        lines = stream.read(
            _READ_CHUNK_BYTES if end is None else min(_READ_CHUNK_BYTES, end - start)
        )
        if not lines:
            return
        lines += b"" if lines.endswith(b"\n") else stream.readline()
        records, positions = _parse_records(
            file_name, _complete_last_record(file_name, lines, stream), columns
        )
        yield records.append_column("line_no", pa.array(start + positions))


def _complete_last_record(file_name: str, lines: bytes, stream: IO[bytes]) -> bytes:
    """Extend ``lines`` from the stream until the last record is complete."""
    parts = [lines]
    in_quotes = ends_inside_quotes(lines)
    while in_quotes:
        parts.append(stream.readline())
        if not parts[-1]:
            raise InputError(f"{file_name} ends inside a quoted field")
        in_quotes = find_open_record_end(parts[-1]) is None
    return b"".join(parts)


def _parse_records(
    file_name: str, content: bytes, columns: Sequence[str]
) -> tuple[pa.Table, np.ndarray]:
    """Parse complete records and return them with their original positions.

    Arrow rejects records with missing fields, so these are padded and reparsed. It also treats a bare CR as a record
    terminator, so bare CRs are replaced with a placeholder during parsing.
    """
    invalid_rows = []
    placeholder = f"<{uuid.uuid4().hex}>"

    def collect_invalid_row(row: csv.InvalidRow) -> str:
        invalid_rows.append(row)
        return "skip"

    def parse_csv(data: bytes) -> pa.Table:
        return csv.read_csv(
            pa.BufferReader(b"\n" + data),
            csv.ReadOptions(
                column_names=columns, use_threads=False, block_size=len(data) + 2
            ),
            csv.ParseOptions(
                newlines_in_values=True, invalid_row_handler=collect_invalid_row
            ),
            csv.ConvertOptions(column_types=dict.fromkeys(columns, pa.string())),
        )

    content, n_bare_crs = _BARE_CR.subn(
        placeholder.encode(), content.decode(errors="replace").encode()
    )
    valid = parse_csv(content)
    ragged_rows = [
        row for row in invalid_rows if row.text.replace(placeholder, "").strip(" \t")
    ]
    for row in ragged_rows:
        if row.actual_columns > len(columns):
            raise InputError(
                f"{file_name} has a record with more fields than its header, at {row.text:.40}"
            )
    padded = parse_csv(
        "\n".join(
            row.text + "," * (len(columns) - row.actual_columns) for row in ragged_rows
        ).encode()
    )

    records = pa.concat_tables([valid, padded])
    if n_bare_crs:
        records = pa.table(
            [pc.replace_substring(col, placeholder, "\r") for col in records],
            records.column_names,
        )
    positions = np.delete(
        np.arange(len(valid) + len(invalid_rows)),
        [row.number - 1 for row in invalid_rows],
    )
    return records, np.append(
        positions, np.array([row.number - 1 for row in ragged_rows], int)
    )
