"""Parse and serialize WARC 1.1 (ISO 28500) records, and read a folder of WARC files as a DataFrame."""

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import chain
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, nullif, regexp_extract, try_to_timestamp

from tillwatch.llm.arc import CorruptArchiveError, read_exact
from tillwatch.llm.storage import SharedFolder, repartition_by_file
from tillwatch.llm.tasks import Batches, Columns, batch_rows, map_batches

HTTP_RESPONSE = "application/http; msgtype=response"

# Maps ``read_warc`` columns to the WARC header fields they come from.
_FIELD_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
_END_OF_HTTP_HEAD = re.compile(rb"\n\r?\n|\Z")
_BASE32_SHA1 = re.compile("sha1:[A-Z2-7]{32}")


def sha1_digest(content: bytes) -> str:
    """Return the SHA-1 digest in WARC header format, ``sha1:<base32>``."""
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def split_http(message: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into its head, including the terminating blank line, and its payload."""
    end = _END_OF_HTTP_HEAD.search(message).end()
    return message[:end], message[end:]


def http_header(name: str) -> Column:
    """Extract a header value from the ``http_head`` column, or null if it is missing or empty."""
    return nullif(
        regexp_extract("http_head", rf"(?im)^\Q{name}\E:[ \t]*(.*?)\s*$", 1), lit("")
    )


def format_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a WARC record, adding the content length and block digest headers."""
    fields = {
        **fields,
        "WARC-Block-Digest": sha1_digest(block),
        "Content-Length": len(block),
    }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(errors="replace"), block)


def read_records(
    stream: BinaryIO, file_name: str
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers, keyed by lowercase name, and block. Raise ``CorruptArchiveError`` if malformed."""
    record_no = 0
    while line := stream.readline():
        if line.strip():
            record_no += 1
            try:
                record = _read_record(stream, line)
            except ValueError as error:
                raise CorruptArchiveError(
                    f"{file_name}, record {record_no}: {error}"
                ) from error
            yield record


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's ``.warc`` and ``.warc.gz`` files as one row per record, streaming each file in one task.

    The columns are ``file``, ``record_id``, ``record_type``, ``url``, ``date``, ``payload_digest``, ``refers_to``,
    ``http_head`` and the binary ``payload``. Revisit records have no payload of their own.
    """
    archive_folder = SharedFolder.at(spark, folder)
    string_columns = ", ".join(
        f"{column} string" for column in ("file", *_FIELD_COLUMNS, "http_head")
    )
    files = repartition_by_file(archive_folder.list_files(spark, (".warc", ".warc.gz")))
    records = map_batches(
        files,
        partial(_read_files, folder=archive_folder),
        f"{string_columns}, payload binary",
    )
    return records.withColumn("date", try_to_timestamp("date"))


def _read_record(stream: BinaryIO, first_line: bytes) -> tuple[dict[str, str], bytes]:
    if not first_line.startswith(b"WARC/"):
        raise ValueError("no record starts here")
    fields, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and fields:
            fields[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip()
    block = read_exact(stream, fields.get("content-length", ""))
    digest = fields.get("warc-block-digest", "")
    if _BASE32_SHA1.fullmatch(digest) and digest != sha1_digest(block):
        raise ValueError("the block does not match its digest")
    return fields, block


def _read_files(batches: Batches, folder: SharedFolder) -> Iterator[Columns]:
    for file_name in chain.from_iterable(
        batch["file"].to_pylist() for batch in batches
    ):
        with folder.open_stream(file_name) as stream:
            rows = (
                _record_to_row(file_name, fields, block)
                for fields, block in read_records(stream, file_name)
            )
            yield from batch_rows(rows, size_of=lambda row: len(row[-1]))


def _record_to_row(file_name: str, fields: Mapping[str, str], block: bytes) -> tuple:
    is_http = fields.get("content-type", "").startswith("application/http")
    head, payload = split_http(block) if is_http else (b"", block)
    return (
        file_name,
        *map(fields.get, _FIELD_COLUMNS.values()),
        head.decode("latin-1"),
        payload,
    )
