"""Tests for ARC to WARC conversion. All archives, including the corrupt ones, are synthetic."""

import gzip
import io
from datetime import datetime
from pathlib import Path

import pytest

from tillwatch.llm.arc import CorruptArchiveError, read_arc
from tillwatch.llm.arc_conversion import convert_arc_to_warc
from tillwatch.llm.warc import format_record, read_records, read_warc

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
RECORD_LIKE_PAYLOAD = b"\n\nhttp://inside.example/ 192.0.2.9 19990101000000 text/html 3\nabc\r\n\r\nWARC/1.1\r\n\xff\0"
LARGE_PAYLOAD = bytes(range(256)) * 20_000


def record(header, content):
    return b"%b %d\n%b\n" % (header, len(content), content)


ARC_V1_RECORDS = [
    record(
        b"filedesc://old.arc 0 19960923142103 text/plain",
        b"1 0 Made Up\nURL IP-address Archive-date Content-type Archive-length\n",
    ),
    record(
        b"http://a.example/two words 192.0.2.1 19961104142103 text/html; charset=x",
        HTTP_HEADER + RECORD_LIKE_PAYLOAD,
    ),
    record(
        b"dns:a.example 192.0.2.2 199611041421 text/dns",
        b"a.example. 60 IN A 192.0.2.1",
    ),
    *[record(b"http://a.example/empty 0.0.0.0 19961104142105 no-type", HTTP_HEADER)]
    * 2,
]
ARC_V2_RECORDS = [
    record(
        b"filedesc://new.arc 0.0.0.0 19960923142103 text/plain 200 - - 0 new.arc",
        b"2 0 Made Up\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename"
        b" Archive-length\n\n",
    ),
    record(
        b"http://b.example/ 192.0.2.3 19951104142103 text/html 200 fac069 - 209 new.arc",
        HTTP_HEADER + RECORD_LIKE_PAYLOAD,
    ),
    record(
        b"http://b.example/caf\xe9 192.0.2.3 19971104142103 image/gif 200 - - 400 new.arc",
        HTTP_HEADER + LARGE_PAYLOAD,
    ),
]


@pytest.fixture
def arc_folder(tmp_path):
    arc_dir = tmp_path / "legacy archives"
    arc_dir.mkdir()
    (arc_dir / "old.arc").write_bytes(b"".join(ARC_V1_RECORDS))
    (arc_dir / "new.arc.gz").write_bytes(b"".join(map(gzip.compress, ARC_V2_RECORDS)))
    (arc_dir / "notes.txt").write_text("not an archive")
    return str(arc_dir)


def test_read_arc_parses_v1_and_v2_headers():
    records = list(
        read_arc(io.BytesIO(b"".join(ARC_V1_RECORDS + ARC_V2_RECORDS)), "both.arc")
    )
    assert [rec.describes_file for rec in records] == [
        True,
        False,
        False,
        False,
        False,
        True,
        False,
        False,
    ]
    assert records[1] == (
        len(ARC_V1_RECORDS[0]),
        "http://a.example/two words",
        "192.0.2.1",
        datetime(1996, 11, 4, 14, 21, 3),
        "text/html; charset=x",
        {},
        HTTP_HEADER + RECORD_LIKE_PAYLOAD,
    )
    assert records[2].date == datetime(1996, 11, 4, 14, 21)
    assert records[6].details == {
        "result_code": "200",
        "checksum": "fac069",
        "filename": "new.arc",
    }


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (ARC_V1_RECORDS[1], "declared version"),
        (ARC_V1_RECORDS[0] + ARC_V1_RECORDS[1][:-9], "ends 8 bytes before"),
        (
            ARC_V1_RECORDS[0]
            + b"http://a.example/ 192.0.2.1 19961104142103 text/html -1\n",
            "no length",
        ),
        (
            ARC_V1_RECORDS[0]
            + record(b"http://a.example/ 192.0.2.1 19961304142103 text/html", b""),
            "month",
        ),
        (ARC_V2_RECORDS[0] + ARC_V1_RECORDS[2], "fields of version 2"),
    ],
    ids=["no description", "cut short", "bad length", "bad date", "wrong version"],
)
def test_corrupt_archive_error_includes_file_and_offset(content, complaint):
    with pytest.raises(CorruptArchiveError, match=f"bad.arc, offset .*{complaint}"):
        list(read_arc(io.BytesIO(content), "bad.arc"))


def test_warc_record_follows_spec_and_digest_mismatch_raises():
    serialized = format_record({"WARC-Type": "resource"}, b"abc")
    assert serialized == (
        b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Block-Digest: sha1:VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5\r\n"
        b"Content-Length: 3\r\n\r\nabc\r\n\r\n"
    )
    with pytest.raises(CorruptArchiveError, match="digest"):
        list(read_records(io.BytesIO(serialized.replace(b"abc", b"abd")), "bad.warc"))


@pytest.mark.usefixtures("at_scale")
def test_keeps_earliest_payload_and_writes_duplicates_as_revisit_records(
    spark, arc_folder, folder
):
    manifest = convert_arc_to_warc(spark, arc_folder, folder).select(
        "source", "n_records", "n_revisits"
    )
    assert sorted(manifest.collect()) == [("new.arc.gz", 3, 0), ("old.arc", 5, 2)]

    records = (
        read_warc(spark, folder)
        .selectExpr("*", "unix_seconds(date) AS seconds")
        .collect()
    )
    url_by_id = {row.record_id: row.url for row in records}
    assert len(url_by_id) == 8
    assert [
        (row.record_type, row.url, url_by_id.get(row.refers_to), row.payload)
        for row in records
        if row.url
    ] == [
        ("response", "http://b.example/", None, RECORD_LIKE_PAYLOAD),
        ("response", "http://b.example/caf%E9", None, LARGE_PAYLOAD),
        ("revisit", "http://a.example/two%20words", "http://b.example/", b""),
        ("resource", "dns:a.example", None, b"a.example. 60 IN A 192.0.2.1"),
        ("response", "http://a.example/empty", None, b""),
        ("revisit", "http://a.example/empty", "http://a.example/empty", b""),
    ]
    assert records[-1].payload_digest == "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    assert (records[-1].http_head, records[-1].seconds) == (
        HTTP_HEADER.decode(),
        847117265,
    )


def test_conversion_respects_min_revisit_bytes_and_is_deterministic(
    spark, arc_folder, tmp_path
):
    def convert(subdir):
        manifest = convert_arc_to_warc(
            spark, arc_folder, str(tmp_path / subdir), min_revisit_bytes=1
        ).collect()
        return {
            row.file: (row.n_revisits, Path(tmp_path, subdir, row.file).read_bytes())
            for row in manifest
        }

    first_run = convert("first")
    assert sorted(n_revisits for n_revisits, _ in first_run.values()) == [0, 1]
    assert convert("second") == first_run


def test_empty_input_directory_yields_no_records(spark, tmp_path, folder):
    assert (
        convert_arc_to_warc(spark, str(tmp_path), folder).collect()
        == read_warc(spark, folder).collect()
        == []
    )
