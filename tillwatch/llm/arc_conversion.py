"""Convert legacy ARC archives to WARC with payload deduplication.

The archives are streamed twice, one file per task. The first pass lists every capture with its payload
digest, and Spark selects an original for each set of duplicates. The second pass writes one WARC file per
ARC file, storing the duplicates as revisit records. Payloads are never shuffled.
"""

import gzip
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from string import punctuation
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, struct

from tillwatch.llm.arc import ArcRecord, read_arc
from tillwatch.llm.storage import SharedFolder, repartition_by_file
from tillwatch.llm.tasks import Batches, Columns, batch_rows, map_batches
from tillwatch.llm.warc import HTTP_RESPONSE, format_record, sha1_digest, split_http
from tillwatch.operators.skew import lookup
from tillwatch.session import materialize

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CAPTURES_SCHEMA = (
    "file_no int, file string, offset long, record_id string, url string, date string, http_head string,"
    " payload_key binary, payload_bytes long"
)
_MANIFEST_SCHEMA = (
    "file string, source string, n_records long, n_revisits long, n_bytes long"
)

# Placeholders that ARC writers use for unknown values.
_UNKNOWN_ADDRESSES = ("", "-", "0", "0.0.0.0")
_UNKNOWN_TYPES = ("", "-", "no-type", "unk")


def convert_arc_to_warc(
    spark: SparkSession,
    arc_folder: str,
    warc_folder: str,
    min_revisit_bytes: int = 0,
    precedence: Column | None = None,
    compression_level: int = 3,
) -> DataFrame:
    """Convert a folder's ``.arc`` and ``.arc.gz`` files to WARC in a new folder and return the manifest.

    The ARC file header becomes a ``warcinfo`` record, an HTTP capture a ``response`` and any other capture a
    ``resource``. Record IDs are derived from the source file and offset, so reruns are byte-identical.
    Responses with identical payloads of at least ``min_revisit_bytes`` (including empty ones by default) are
    deduplicated: the first by ``precedence`` (nulls last), date, file and offset remains a response, and the
    rest become revisit records. ``precedence`` may reference ``url``, ``date``, ``file`` and ``http_head``.

    The ``_manifest`` is written last, with one row per file: ``file``, ``source``, ``n_records``, ``n_revisits``,
    ``n_bytes``. It is empty if there are no archives. A corrupt archive raises an error with its file name.
    """
    source = SharedFolder.at(spark, arc_folder)
    target = SharedFolder.unused(spark, warc_folder)
    files = source.list_files(spark, (".arc", ".arc.gz"))
    captures = map_batches(
        repartition_by_file(files),
        partial(_list_captures, folder=source),
        _CAPTURES_SCHEMA,
    )
    captures = captures.withColumn(
        "precedence", col("date") if precedence is None else precedence
    )
    captures = materialize(
        captures.filter(col("payload_bytes") >= min_revisit_bytes).drop("http_head"),
        "captures",
    )

    sort_key = struct(
        isnull("precedence"),
        "precedence",
        "date",
        "file_no",
        "offset",
        "record_id",
        "url",
    )
    payloads = captures.groupBy("payload_key").agg(
        count("*").alias("copies"), F.min(sort_key).alias("first")
    )
    original = struct("first.record_id", "first.url", "first.date").alias("original")
    originals = payloads.filter(col("copies") > 1).select("payload_key", original)
    revisits = lookup(captures, originals, ["payload_key"]).filter(
        col("record_id") != col("original.record_id")
    )

    # Each file's own row (null offset) sorts first, followed by its revisits in read order.
    work_items = files.unionByName(
        revisits.select("file_no", "offset", "original"), allowMissingColumns=True
    )
    convert = partial(
        _convert_files,
        source=source,
        target=target,
        compression_level=compression_level,
    )
    manifest_path = f"{target.uri}/_manifest"
    map_batches(
        repartition_by_file(work_items).sortWithinPartitions("file_no", "offset"),
        convert,
        _MANIFEST_SCHEMA,
    ).write.parquet(manifest_path)
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(manifest_path)


def _list_captures(batches: Batches, folder: SharedFolder) -> Iterator[Columns]:
    for file in chain.from_iterable(batch.to_pylist() for batch in batches):
        with folder.open_stream(file["file"]) as stream:
            responses = filter(_is_http, read_arc(stream, file["file"]))
            yield from batch_rows(
                _build_capture_row(file["file_no"], file["file"], record)
                for record in responses
            )


def _build_capture_row(file_no: int, arc_name: str, record: ArcRecord) -> tuple:
    """Build a capture row. The payload key uses SHA-256 because SHA-1 collisions exist on the web."""
    http_headers, payload = split_http(record.content)
    payload_key = hashlib.sha256(payload).digest()
    return (
        file_no,
        arc_name,
        record.offset,
        *_warc_identifiers(arc_name, record),
        http_headers.decode("latin-1"),
        payload_key,
        len(payload),
    )


def _convert_files(
    batches: Batches, source: SharedFolder, target: SharedFolder, compression_level: int
) -> Iterator[Columns]:
    for file_no, rows in groupby(
        chain.from_iterable(batch.to_pylist() for batch in batches),
        itemgetter("file_no"),
    ):
        arc_name = next(rows)["file"]
        warc_name = (
            f"{arc_name.removesuffix('.gz').removesuffix('.arc')}-{file_no:05d}.warc.gz"
        )
        n_records = n_revisits = 0
        with source.open_stream(arc_name) as stream, target.create(warc_name) as output:
            for fields, block in _to_warc_records(
                read_arc(stream, arc_name), rows, arc_name, warc_name
            ):
                output.write(
                    gzip.compress(
                        format_record(fields, block), compression_level, mtime=0
                    )
                )
                n_records += 1
                n_revisits += fields["WARC-Type"] == "revisit"
            n_bytes = output.tell()
        yield [warc_name], [arc_name], [n_records], [n_revisits], [n_bytes]


def _to_warc_records(
    records: Iterable[ArcRecord],
    revisits: Iterator[dict],
    arc_name: str,
    warc_name: str,
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the WARC header fields and content block for each ARC record."""
    revisit, warcinfo_id = next(revisits, None), None
    for record in records:
        record_id, url, date = _warc_identifiers(arc_name, record)
        fields = {
            "WARC-Type": "resource",
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
        }
        block = record.content
        if record.describes_file:
            warcinfo_id = record_id
            fields |= {
                "WARC-Type": "warcinfo",
                "WARC-Filename": warc_name,
                "Content-Type": "application/warc-fields",
            }
            arc_header = b"\r\n ".join(filter(None, block.splitlines()))
            yield fields, b"format: WARC File Format 1.1\r\nsource: %b\r\narc: %b\r\n" % (
                url.encode(),
                arc_header,
            )
            continue

        fields |= {"WARC-Target-URI": url, "WARC-Warcinfo-ID": warcinfo_id}
        if record.ip not in _UNKNOWN_ADDRESSES:
            fields["WARC-IP-Address"] = record.ip
        fields |= {
            f"ARC-{name.title().replace('_', '-')}": value
            for name, value in record.details.items()
        }
        if _is_http(record):
            http_headers, payload = split_http(block)
            fields |= {"WARC-Type": "response", "Content-Type": HTTP_RESPONSE}
        else:
            http_headers, payload = b"", block
            is_known_type = record.content_type not in _UNKNOWN_TYPES
            fields["Content-Type"] = (
                record.content_type if is_known_type else "application/octet-stream"
            )
        fields["WARC-Payload-Digest"] = sha1_digest(payload)
        if revisit and revisit["offset"] == record.offset:
            fields = fields | _revisit_fields(**revisit["original"])
            block = http_headers
            revisit = next(revisits, None)
        yield fields, block


def _revisit_fields(record_id: str, url: str, date: str) -> dict[str, str]:
    return {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": record_id,
        "WARC-Refers-To-Target-URI": url,
        "WARC-Refers-To-Date": date,
    }


def _warc_identifiers(arc_name: str, record: ArcRecord) -> tuple[str, str, str]:
    """Return the record ID, target URI and date in WARC format. ARC dates are in UTC."""
    url = quote(record.url, safe=punctuation, errors="surrogateescape")
    date = f"{record.date.isoformat()}Z"
    return (
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'arc:{arc_name}/{record.offset}/{date}/{url}').urn}>",
        url,
        date,
    )


def _is_http(record: ArcRecord) -> bool:
    return record.content.startswith(b"HTTP/")
