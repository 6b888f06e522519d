"""Parse ARC records (versions 1 and 2), and parse and serialize WARC 1.1 records."""

import gzip
import hashlib
import io
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator, Mapping
from datetime import datetime
from typing import BinaryIO, NamedTuple

# ARC header fields, keyed by the version declared in the file's first record.
ARC_FIELDS = {
    b"1": "url ip date content_type length".split(),
    b"2": "url ip date content_type status checksum location offset filename length".split(),
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HEADERS_END = re.compile(rb"\r?\n\r?\n")
# Exceptions that can be raised when reading corrupt or truncated content.
CORRUPTION_ERRORS = (ValueError, EOFError, OSError, zlib.error)


class Capture(NamedTuple):
    """An ARC record with its corresponding WARC record ID, timestamp and type."""

    record_id: str
    record_type: str
    url: str
    date: str
    ip_address: str
    content_type: str
    http_headers: bytes
    payload: bytes


def read_arc(content: bytes, file_name: str) -> Iterator[Capture]:
    """Yield records from a plain or gzipped ARC file, mapping ``filedesc`` to ``warcinfo``.

    Record IDs depend only on ``file_name`` and the record, so they are stable across reruns.
    """
    stream, field_names = _open_stream(content), None
    for index, line in enumerate(_iter_header_lines(stream)):
        values = line.decode(errors="backslashreplace").split(" ")
        block = _read_block(stream, values[-1])
        if line.startswith(b"filedesc:"):
            field_names = ARC_FIELDS.get(block.partition(b" ")[0])
        if field_names is None or len(values) < len(field_names):
            raise ValueError(
                f"record {index} has no header line of a known ARC version"
            )
        # Some crawlers left unescaped spaces in URLs, so locate the other fields from the end.
        url_end = len(values) - len(field_names) + 1
        fields = dict(
            zip(
                field_names,
                ["%20".join(values[:url_end]), *values[url_end:]],
                strict=True,
            )
        )
        record_type, content_type = _infer_warc_types(fields, block)
        record_uuid = uuid.uuid5(
            uuid.NAMESPACE_URL, f"{file_name}#{index} {' '.join(values)}"
        )
        yield Capture(
            f"<{record_uuid.urn}>",
            record_type,
            fields["url"].replace("\r", "%0D"),
            _to_warc_date(fields["date"]),
            fields["ip"],
            content_type,
            *split_block(content_type, block),
        )


def format_warc(capture: Capture, original: Mapping[str, str] | None = None) -> bytes:
    """Serialize ``capture`` as a WARC record.

    If an ``original`` with the same payload is given, return a revisit record that refers to it.
    """
    headers = {
        "WARC-Type": "revisit" if original else capture.record_type,
        "WARC-Record-ID": capture.record_id,
        "WARC-Date": capture.date,
    }
    if capture.record_type != "warcinfo":
        headers["WARC-Target-URI"] = capture.url
        headers["WARC-Payload-Digest"] = format_sha1_digest(capture.payload)
        if capture.ip_address not in ("-", "0.0.0.0"):
            headers["WARC-IP-Address"] = capture.ip_address
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": original["date"],
        }
    block = capture.http_headers + (b"" if original else capture.payload)
    headers |= {
        "WARC-Block-Digest": format_sha1_digest(block),
        "Content-Type": capture.content_type,
        "Content-Length": len(block),
    }
    header_text = "".join([f"{name}: {value}\r\n" for name, value in headers.items()])
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header_text.encode(), block)


def read_warc(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(headers, block)`` from a plain or gzipped WARC file, with lowercase header names."""
    stream = _open_stream(content)
    for line in _iter_header_lines(stream):
        if not line.startswith(b"WARC/"):
            raise ValueError("a record doesn't start with a WARC version line")
        headers, name = {}, ""
        while field := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if field[0] in " \t":
                headers[name] = f"{headers.get(name, '')} {field.strip()}"
            else:
                name, _, value = field.partition(":")
                headers[name := name.lower()] = value.strip()
        yield headers, _read_block(stream, headers.get("content-length", ""))


def split_block(content_type: str, block: bytes) -> tuple[bytes, bytes]:
    """Split a record block into its HTTP headers (empty if there are none) and payload."""
    if not content_type.startswith("application/http"):
        return b"", block
    separator = HEADERS_END.search(block)
    return (
        (block[: separator.end()], block[separator.end() :])
        if separator
        else (block, b"")
    )


def format_sha1_digest(content: bytes) -> str:
    """Return the SHA-1 digest in the conventional WARC header format, ``sha1:<base32>``."""
    return f"sha1:{b32encode(hashlib.sha1(content).digest()).decode()}"


def _infer_warc_types(fields: Mapping[str, str], block: bytes) -> tuple[str, str]:
    scheme = fields["url"].partition(":")[0].lower()
    if scheme == "filedesc":
        return "warcinfo", "text/plain"
    if scheme == "dns":
        return "response", "text/dns"
    if block.startswith(b"HTTP/"):
        return "response", "application/http;msgtype=response"
    content_type = fields["content_type"]
    return "resource", (
        content_type if "/" in content_type else "application/octet-stream"
    )


def _to_warc_date(arc_date: str) -> str:
    """Convert an ARC date (YYYYMMDDhhmmss in UTC) to ISO 8601.

    Some ARC dates omit the seconds or include fractional seconds.
    """
    return (
        f"{datetime.fromisoformat(f'{arc_date[:8]}T{arc_date[8:14]:0<6}').isoformat()}Z"
    )


def _open_stream(content: bytes) -> BinaryIO:
    stream = io.BytesIO(content)
    is_gzipped = content.startswith(b"\x1f\x8b")
    return (
        io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 20)
        if is_gzipped
        else stream
    )


def _iter_header_lines(stream: BinaryIO) -> Iterator[bytes]:
    return filter(None, map(bytes.strip, iter(stream.readline, b"")))


def _read_block(stream: BinaryIO, declared_length: str) -> bytes:
    if not declared_length.isdecimal() or int(declared_length) >= 1 << 31:
        raise ValueError(f"{declared_length[:40]!r} is not the length of a record")
    block = stream.read(int(declared_length))
    if len(block) < int(declared_length):
        raise ValueError(
            f"a record declares {declared_length} bytes and has {len(block)}"
        )
    return block
