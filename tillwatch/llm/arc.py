"""Reader for ARC, the web archive format that preceded WARC (Burner and Kahle, 1996).

A file starts with a ``filedesc:`` record whose content specifies the format version. Each record has a header
line with version-specific fields, followed by its content. The last header field is the content length in bytes.
"""

import re
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO, NamedTuple

# Header patterns by version. Legacy crawlers left spaces in URLs and content types, and truncated timestamps.
_COMMON_FIELDS = (
    r"(?P<url>.+?) (?P<ip>\S+) (?P<date>\d{8}(?:\d\d){0,3}) (?P<content_type>.*)"
)
_HEADER_LINES = {
    b"1": re.compile(rf"{_COMMON_FIELDS} \d+"),
    b"2": re.compile(
        rf"{_COMMON_FIELDS} (?P<result_code>\S+) (?P<checksum>\S+) (?P<location>\S+) \d+ (?P<filename>\S+) \d+"
    ),
}
_MAX_LINE_BYTES = 1 << 20
_READ_CHUNK_BYTES = 1 << 24


class CorruptArchiveError(ValueError):
    """Raised when an archive is malformed or its content does not match its headers."""


class ArcRecord(NamedTuple):
    """An ARC record, with its byte ``offset`` in the uncompressed file and version 2-only fields in ``details``."""

    offset: int
    url: str
    ip: str
    date: datetime
    content_type: str
    details: dict[str, str]
    content: bytes

    @property
    def describes_file(self) -> bool:
        """Whether this is the ``filedesc:`` record at the start of a file."""
        return self.url.startswith("filedesc:")


def read_arc(stream: BinaryIO, file_name: str) -> Iterator[ArcRecord]:
    """Yield records from an ARC stream. Concatenated files are supported, even with mixed versions.

    Corrupt records are never skipped: they raise ``CorruptArchiveError`` with ``file_name`` and the byte offset.
    """
    offset, version = 0, None
    while line := stream.readline(_MAX_LINE_BYTES):
        header, content = line.strip(), b""
        if header:
            try:
                content = read_exact(stream, header.rpartition(b" ")[2])
                if header.startswith(b"filedesc:"):
                    version = content.partition(b" ")[0]
                record = _parse_record(
                    offset, header.decode(errors="surrogateescape"), version, content
                )
            except ValueError as error:
                raise CorruptArchiveError(
                    f"{file_name}, offset {offset}: {error}"
                ) from error
            yield record
        offset += len(line) + len(content)


def read_exact(stream: BinaryIO, content_length: bytes | str) -> bytes:
    """Read exactly ``content_length`` bytes.

    Reads are chunked so that memory use is bounded by the file size even if the declared length is far too large.
    """
    if not content_length.isdigit():
        raise ValueError("the header declares no length")
    chunks, remaining = [], int(content_length)
    while remaining:
        chunks.append(stream.read(min(remaining, _READ_CHUNK_BYTES)))
        if not chunks[-1]:
            raise ValueError(f"the file ends {remaining} bytes before the record does")
        remaining -= len(chunks[-1])
    return b"".join(chunks)


def _parse_record(
    offset: int, header: str, version: bytes | None, content: bytes
) -> ArcRecord:
    if version not in _HEADER_LINES:
        raise ValueError("no record has declared version 1 or 2")
    match = _HEADER_LINES[version].fullmatch(header)
    if not match:
        raise ValueError(
            f"the header line does not have the fields of version {version.decode()}"
        )
    fields = match.groupdict()
    url, ip, raw_date, content_type = (
        fields.pop(name) for name in ("url", "ip", "date", "content_type")
    )
    date = datetime.fromisoformat(f"{raw_date[:8]}T{raw_date[8:]:0<6}")
    details = {name: value for name, value in fields.items() if value != "-"}
    return ArcRecord(offset, url, ip, date, content_type, details, content)
