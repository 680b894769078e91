"""The sequential step of reading a delivery, which runs within a single Spark task.

Compressed streams and text with quoted line breaks are not splittable. These functions therefore
only decompress the input and split it into blocks of complete records, one block at a time. Spark
distributes the blocks across the cluster for all further processing.
"""

import io
import lzma
import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import BinaryIO

from casebook.sources.stores import Stores

BLOCK_CHARACTERS = 1 << 20

# Files of up to this many blocks are buffered during the validation pass to avoid a second read.
KEPT_BLOCKS = 32

# Errors raised when reading a truncated, corrupt, encrypted or non-ZIP file as a ZIP archive.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    KeyError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class StorageError(Exception):
    """A possibly transient storage failure. Fails the task instead of marking the file corrupt."""


@dataclass(frozen=True)
class Dialect:
    """Format of a delimited file. Fields may be quoted with `"`, which is escaped by doubling."""

    separator: str = "|"
    encoding: str = "ISO-8859-1"

    @property
    def field_pattern(self) -> str:
        """Regex for one field and its trailing separator, valid in both Python and Java."""
        separator = re.escape(self.separator)
        return rf'((?:"(?:[^"]++|"")*+")?+[^{separator}]*+){separator}'

    @property
    def quotation(self) -> re.Pattern:
        """Regex for a field's leading quoted section. Group 1 is the closing quote, if any."""
        return re.compile(
            rf'"(?<![^{re.escape(self.separator)}\n]")(?:[^"]++|"")*+("?)'
        )


def open_delivery(
    payload: bytes | None, stored_at: str | None, stores: Stores
) -> BinaryIO:
    """Open a delivery as a binary stream from its payload or, if too large to inline, storage."""
    if stored_at is not None:
        return io.BufferedReader(_StoredFile(stored_at, stores), 1 << 20)
    if payload is None:
        raise ValueError("the transfer delivered no file")
    return io.BytesIO(payload)


def directory_rows(
    payload: bytes | None, stored_at: str | None, stores: Stores = Stores()
) -> Iterator[dict]:
    """Yield one row per archive entry, or a single row if the archive is empty or unreadable."""
    try:
        with open_delivery(payload, stored_at, stores) as source:
            entries = zipfile.ZipFile(source).infolist()
        if any(entry.file_size >= 1 << 63 for entry in entries):
            raise zipfile.BadZipFile("the directory states an impossible size")
    except _CORRUPT_FILE_ERRORS as error:
        yield {"position": 0, "opened": False, "error": _format_error(error)}
        return
    if not entries:
        yield {"position": 0, "opened": True}
    for position, entry in enumerate(entries, start=1):
        yield {
            "position": position,
            "member": entry.filename,
            "member_bytes": entry.file_size,
            "opened": True,
        }


def block_rows(
    payload: bytes | None,
    stored_at: str | None,
    member: str | None,
    columns: Sequence[str],
    dialect: Dialect,
    stores: Stores = Stores(),
) -> Iterator[dict]:
    """Yield the blocks of a plain file or an archive's `member`, or a single error row.

    Checksum mismatches and unclosed quotes can only be detected at the end of a file, so a
    validation pass runs before any record is emitted. Quoted fields have no length limit, and an
    unclosed quote is treated as literal text.
    """
    open_source = partial(open_delivery, payload, stored_at, stores)
    buffered, unclosed_pos = [], None
    try:
        for index, chunk in enumerate(_iter_chunks(open_source(), member, dialect)):
            buffered = [*buffered, chunk] if index < KEPT_BLOCKS else None
            quote_offset = _find_unclosed_quote(
                chunk, unclosed_pos is not None, dialect
            )
            if quote_offset != -1:
                unclosed_pos = None if quote_offset is None else (index, quote_offset)
    except _CORRUPT_FILE_ERRORS as error:
        yield {"error": _format_error(error)}
        return
    chunks = (
        _iter_chunks(open_source(), member, dialect) if buffered is None else buffered
    )
    yield from _iter_blocks(
        _iter_record_batches(chunks, unclosed_pos, dialect), columns, dialect
    )


def _iter_chunks(
    source: BinaryIO, member: str | None, dialect: Dialect
) -> Iterator[str]:
    """Yield the decoded text in chunks of complete, newline-terminated lines."""
    with source:
        content = source if member is None else zipfile.ZipFile(source).open(member)
        with io.TextIOWrapper(
            content, dialect.encoding, "replace", newline="\n"
        ) as text:
            while chunk := text.read(BLOCK_CHARACTERS):
                chunk += text.readline()
                yield chunk if chunk.endswith("\n") else chunk + "\n"


def _find_unclosed_quote(chunk: str, in_quotes: bool, dialect: Dialect) -> int | None:
    """Return the offset of an unclosed quote, -1 if it opened in an earlier chunk, or None."""
    matches = dialect.quotation.finditer('"' * in_quotes + chunk)
    return next((match.start() - in_quotes for match in matches if not match[1]), None)


def _iter_record_batches(
    chunks: Iterable[str], unclosed_pos: tuple[int, int] | None, dialect: Dialect
) -> Iterator[list[str]]:
    """Yield the records that end in each chunk, stripping line endings and skipping empty lines.

    Text is split on line breaks in bulk, except within the few quoted fields that span lines.
    """
    pending, in_quotes = [], False
    for index, chunk in enumerate(chunks):
        text, pos, completed = '"' * in_quotes + chunk, int(in_quotes), []
        multiline = [
            match
            for match in dialect.quotation.finditer(text)
            if "\n" in match[0]
            and (not unclosed_pos or (index, match.start() - pos) < unclosed_pos)
        ]
        for start, end in [
            *(match.span() for match in multiline),
            (len(text), len(text)),
        ]:
            first, *lines = text[pos:start].split("\n")
            pending.append(first)
            if lines:
                completed += ["".join(pending), *lines[:-1]]
                pending = lines[-1:]
            pending.append(text[max(start, pos) : end])
            pos = end
        in_quotes = bool(multiline) and not multiline[-1][1]
        yield [record for line in completed if (record := line.removesuffix("\r"))]


def _iter_blocks(
    batches: Iterable[list[str]], columns: Sequence[str], dialect: Dialect
) -> Iterator[dict]:
    """Yield the records after the header as blocks that can be parsed independently."""
    layout, first_record, previous = None, 1, None
    for block in batches:
        if block and layout is None:
            fields = re.findall(dialect.field_pattern, block.pop(0) + dialect.separator)
            header = list(map(_unquote, fields))
            indices = {name: index for index, name in reversed(list(enumerate(header)))}
            layout = {
                "header": header,
                "places": [indices.get(column) for column in columns],
            }
        if block:
            yield {
                **layout,
                "first_record": first_record,
                "previous": previous,
                "records": block,
            }
            first_record = first_record + len(block)
            previous = block[-1]


def _unquote(field: str) -> str:
    is_quoted = len(field) > 1 and field[0] == field[-1] == '"'
    return field[1:-1].replace('""', '"') if is_quoted else field


def _format_error(error: Exception) -> str:
    return f"{type(error).__name__}: {error}"


class _StoredFile(io.RawIOBase):
    """A file in storage that behaves like `BytesIO`, even for a corrupt archive's invalid offsets.

    Only in-bounds reads reach storage, so any error it raises is a storage failure, not bad data.
    """

    _file = None

    def __init__(self, location: str, stores: Stores) -> None:
        self._location, self._position = location, 0
        with self._blaming_storage():
            file_system, path = stores.locate(location)
            self._file = file_system.open_input_file(path)
            self._size = self._file.size()

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        if whence == io.SEEK_SET and offset < 0:
            raise ValueError(f"negative seek value {offset}")
        self._position = max((0, self._position, self._size)[whence] + offset, 0)
        return self._position

    def readinto(self, buffer) -> int:
        if (num_bytes := min(len(buffer), self._size - self._position)) <= 0:
            return 0
        with self._blaming_storage():
            buffer[:num_bytes] = self._file.read_at(num_bytes, self._position)
        self._position += num_bytes
        return num_bytes

    def close(self) -> None:
        if self._file is not None:
            self._file.close()
        super().close()

    @contextmanager
    def _blaming_storage(self) -> Iterator[None]:
        try:
            yield
        except Exception as error:
            raise StorageError(f"Cannot read {self._location}: {error}") from error
