"""Detect and decompress gzip, bzip2, xz and single-file zip exports."""

import bz2
import gzip
import io
import lzma
import re
import zipfile
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from typing import IO

from tieout.schema import InputError
from tieout.storage.files import open_file

# Magic bytes at the start of each format.
SIGNATURES = {
    "gz": b"\x1f\x8b",
    "bz2": b"BZh",
    "xz": b"\xfd7zXZ\x00",
    "zip": b"PK\x03\x04",
}

_BINARY_BYTE_PATTERN = re.compile(rb"[\x00-\x08]")
_SNIFFED_BYTES = 64
_CORRUPT_FILE_ERRORS = (
    EOFError,
    OSError,
    RuntimeError,
    zlib.error,
    lzma.LZMAError,
    zipfile.BadZipFile,
)


def detect_container_format(file_name: str, path: str) -> str | None:
    """Return the compression format indicated by the file extension, or None if the file is plain text."""
    extension = file_name.rpartition(".")[2]
    if extension not in SIGNATURES:
        return None
    with open_file(path) as stream:
        head = stream.read(_SNIFFED_BYTES)
        signature = SIGNATURES[extension]
    return (
        extension
        if signature.startswith(head[: len(signature)])
        or _BINARY_BYTE_PATTERN.search(head)
        else None
    )


@contextmanager
def unpacked(
    file_name: str, path: str, container_format: str | None
) -> Iterator[IO[bytes]]:
    """Open a file as a decompressed stream. Reading corrupt data raises an ``InputError`` naming the file."""
    with io.BufferedReader(open_file(path)) as stream:
        if container_format is None:
            yield stream
            return
        try:
            with {
                "gz": gzip.open,
                "bz2": bz2.open,
                "xz": lzma.open,
                "zip": _open_single_zip_member,
            }[container_format](stream) as contents:
                yield contents
        except _CORRUPT_FILE_ERRORS as error:
            raise InputError(f"{file_name} can't be unpacked: {error}") from error


def _open_single_zip_member(stream: IO[bytes]) -> IO[bytes]:
    archive = zipfile.ZipFile(stream)
    members = [member for member in archive.infolist() if not member.is_dir()]
    if len(members) != 1:
        raise zipfile.BadZipFile(f"it holds {len(members)} files instead of one")
    return archive.open(members[0])
