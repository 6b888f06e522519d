"""ARC to WARC conversion. All archives, the damaged ones too, are made up for the tests."""

import gzip
import hashlib
import zlib

import pytest

from tallyhouse.llm import archive_formats as formats
from tallyhouse.llm.archives import GZIP_MEMBER_BYTES, convert_arc, index_arc, read_warc
from tests.support import assert_rows

HTTP_RESPONSE_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
# Contains byte sequences that look like record boundaries in both ARC and WARC.
PAYLOAD_WITH_RECORD_MARKERS = (
    b"\r\n\r\nWARC/1.1\r\n\nhttp://a.example/ 0.0.0.0 19990101000000 x 5\n\0\xff" * 20
)


def record(version: int, url: str, block: bytes, date: str = "19961104142103") -> bytes:
    v2_fields = " 200 - - 0 old.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.7 {date} text/html{v2_fields} {len(block)}\n".encode()
        + block
        + b"\n"
    )


def arc(version: int, *captures: tuple) -> list[bytes]:
    file_header = ("filedesc://old.arc", b"%d 0 Example\nURL IP-address\n" % version)
    return [record(version, *capture) for capture in (file_header, *captures)]


@pytest.fixture
def convert(spark, tmp_path):
    """Return a function that writes ARC files, converts them and reads the WARC output."""

    def run_conversion(*contents, **options):
        (tmp_path / "arc").mkdir(exist_ok=True)
        for index, content in enumerate(contents):
            (tmp_path / "arc" / f"crawl {index}.arc").write_bytes(content)
        convert_arc(spark, f"{tmp_path}/arc", f"{tmp_path}/warc", **options)
        return read_warc(spark, f"{tmp_path}/warc")

    return run_conversion


@pytest.mark.parametrize("version", [1, 2])
def test_read_arc_parses_record_type_url_and_timestamp(version):
    captures = [
        (
            "http://a.example/a b",
            HTTP_RESPONSE_HEADER + PAYLOAD_WITH_RECORD_MARKERS,
            "200102030405",
        ),
        ("dns:a.example", b"answer"),
        ("ftp://a.example/", b""),
    ]
    records = list(formats.read_arc(b"".join(arc(version, *captures)), "old.arc"))
    assert records[0].record_type == "warcinfo"
    assert [(r.record_type, r.url, r.date, r.payload) for r in records[1:]] == [
        (
            "response",
            "http://a.example/a%20b",
            "2001-02-03T04:05:00Z",
            PAYLOAD_WITH_RECORD_MARKERS,
        ),
        ("response", "dns:a.example", "1996-11-04T14:21:03Z", b"answer"),
        ("resource", "ftp://a.example/", "1996-11-04T14:21:03Z", b""),
    ]


def test_format_warc_conforms_to_spec():
    _, capture = formats.read_arc(
        b"".join(arc(1, ("ftp://a.example/", b""))), "old.arc"
    )
    assert formats.format_warc(capture).decode().split("\r\n") == [
        "WARC/1.1",
        "WARC-Type: resource",
        f"WARC-Record-ID: <urn:uuid:{capture.record_id[10:46]}>",
        "WARC-Date: 1996-11-04T14:21:03Z",
        "WARC-Target-URI: ftp://a.example/",
        "WARC-Payload-Digest: sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ",
        "WARC-IP-Address: 192.0.2.7",
        "WARC-Block-Digest: sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ",
        "Content-Type: text/html",
        "Content-Length: 0",
        *[""] * 4,
    ]


def test_large_duplicates_revisit_earliest_capture_across_files(
    convert, as_if_large, tmp_path
):
    large = HTTP_RESPONSE_HEADER + PAYLOAD_WITH_RECORD_MARKERS[:1_000]
    small = HTTP_RESPONSE_HEADER + PAYLOAD_WITH_RECORD_MARKERS[:999]
    v1_records = arc(
        1, ("http://b/", large), ("http://b/", large), ("http://c/", small)
    )
    v2_records = arc(
        2,
        ("http://a/", large, "199501010000"),
        ("http://d/", small),
        ("http://e/", HTTP_RESPONSE_HEADER),
    )
    rows = convert(
        b"".join(v1_records), b"".join(map(gzip.compress, v2_records))
    ).collect()
    url_by_id = {row.record_id: row.url for row in rows}
    assert len(url_by_id) == len(rows) == 8
    assert not any(row.error for row in rows)
    actual = [
        (r.url, r.record_type, url_by_id.get(r.refers_to), r.payload)
        for r in rows
        if r.url
    ]
    assert sorted(actual) == [
        ("http://a/", "response", None, PAYLOAD_WITH_RECORD_MARKERS[:1_000]),
        *[("http://b/", "revisit", "http://a/", None)] * 2,
        ("http://c/", "response", None, PAYLOAD_WITH_RECORD_MARKERS[:999]),
        ("http://d/", "response", None, PAYLOAD_WITH_RECORD_MARKERS[:999]),
        ("http://e/", "response", None, b""),
    ]
    revisit_digests = {row.payload_digest for row in rows if row.refers_to}
    assert revisit_digests == {
        hashlib.sha1(PAYLOAD_WITH_RECORD_MARKERS[:1_000]).hexdigest()
    }

    members = []
    for path in (tmp_path / "warc").glob("*.warc.gz"):
        content = path.read_bytes()
        while content:
            decompressor = zlib.decompressobj(wbits=31)
            members.append(decompressor.decompress(content))
            content = decompressor.unused_data
    assert [member[:10] + member[-4:] for member in members] == [
        b"WARC/1.1\r\n\r\n\r\n"
    ] * 8


def test_large_payload_round_trips(convert):
    payload = bytes(range(256)) * (GZIP_MEMBER_BYTES // 100)
    result_df = convert(
        b"".join(arc(1, ("http://a/", HTTP_RESPONSE_HEADER + payload)))
    ).filter("url is not null")
    expected = [(len(payload), hashlib.sha1(payload).hexdigest(), None)]
    assert_rows(result_df.select("payload_bytes", "payload_digest", "error"), expected)


def test_corrupt_input_fails_conversion_unless_salvage_is_enabled(
    spark, convert, tmp_path
):
    intact = b"".join(
        arc(
            1,
            ("http://kept/", HTTP_RESPONSE_HEADER),
            ("http://cut/", HTTP_RESPONSE_HEADER + PAYLOAD_WITH_RECORD_MARKERS),
        )
    )
    corrupt = [
        intact[:-9],
        b"no archive\n",
        b"".join(arc(3)),
        gzip.compress(intact)[:20],
    ]
    with pytest.raises(ValueError, match="crawl"):
        convert(*corrupt)
    assert not (tmp_path / "warc").exists()
    assert index_arc(spark, f"{tmp_path}/arc").filter("error is not null").count() == 4
    assert_rows(
        convert(*corrupt, salvage=True).select("url"), [(None,), ("http://kept/",)]
    )


def test_read_warc_reports_digest_mismatch_and_truncation(spark, tmp_path):
    _, capture = formats.read_arc(
        b"".join(arc(1, ("http://a/", HTTP_RESPONSE_HEADER + b"right"))), "old.arc"
    )
    warc = formats.format_warc(capture)
    (tmp_path / "a.warc").write_bytes(
        warc + warc.replace(b"right", b"wrong") + warc[:-7]
    )
    result_df = read_warc(spark, str(tmp_path)).selectExpr("payload", "error is null")
    assert_rows(result_df, [(b"right", True), (b"wrong", False), (None, False)])


def test_empty_input_returns_no_records(convert):
    assert convert().isEmpty()
