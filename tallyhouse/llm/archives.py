"""Convert legacy ARC crawl archives to WARC, and read WARC files.

All file I/O goes through Spark, so any supported file system works and task retries don't
duplicate output. A task loads one input file at a time, which suits the typical 100 MB archive;
Spark cannot read files over 2 GB. Each converted record is written as a separate gzip member, as
indexing tools expect.
"""

import hashlib
import zlib
from base64 import b32decode
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm import archive_formats as formats
from tallyhouse.llm.batches import BLOCK_BYTES
from tallyhouse.operators.joins import join_lookup
from tallyhouse.sources.folders import change_suffixes
from tallyhouse.sources.scratch import materialize, release

CAPTURE_SCHEMA = """
    path string, record_id string, record_type string, url string, date string,
    http_headers string, payload_bytes long, payload_digest string, error string"""
RECORD_SCHEMA = f"{CAPTURE_SCHEMA}, refers_to string, payload binary"
# A gzip member ends with its uncompressed length, whose last byte is zero at or below this size.
GZIP_MEMBER_BYTES = 1 << 23
BATCH_ROWS = 4_096


def index_arc(spark: SparkSession, path: str) -> DataFrame:
    """Return one ``CAPTURE_SCHEMA`` row per record in the ARC files under ``path``.

    A corrupt file yields the records before the corruption, followed by an ``error`` row.
    """
    return _flat_map_files(
        _read_binary_files(spark, path), _parse_arc_rows, CAPTURE_SCHEMA
    )


def convert_arc(
    spark: SparkSession,
    arc_path: str,
    warc_path: str,
    min_revisit_bytes: int = 1_000,
    precedence: Column | None = None,
    salvage: bool = False,
) -> None:
    """Convert the ARC files under ``arc_path`` to WARC files in the new directory ``warc_path``.

    Responses with identical payloads of at least ``min_revisit_bytes`` are deduplicated: one keeps
    the payload and the rest become revisit records that refer to it. The original is the one with
    the lowest ``precedence``, an expression over the columns of ``index_arc`` that defaults to the
    capture date. Ties go to the lowest record ID.

    Payloads may be empty or of any length, and duplicate records are treated as separate records.
    Empty input produces no records. A corrupt file fails the conversion before anything is
    written, unless ``salvage`` is set, in which case the records before the corruption are kept.
    """
    index = materialize(index_arc(spark, arc_path), "captures")
    if not salvage and (error_row := index.where("error is not null").first()):
        raise ValueError(f"{error_row.path}: {error_row.error}")
    candidates = index.where(
        f"record_type = 'response' and payload_bytes >= {min_revisit_bytes}"
    )
    rank = col("date") if precedence is None else precedence
    originals = candidates.groupBy("payload_digest").agg(
        F.min(struct(rank.alias("rank"), "record_id", "url", "date")).alias("original"),
        count("*").alias("captures"),
    )
    revisits = (
        join_lookup(candidates, originals.where("captures > 1"), ["payload_digest"])
        .where("record_id <> original.record_id")
        .groupBy("path")
        .agg(collect_list(struct("record_id", "original")).alias("revisits"))
    )
    revisits = materialize(revisits, "revisits")
    files = _read_binary_files(spark, arc_path).join(revisits, "path", "left")
    members = _flat_map_files(
        files, partial(_convert_file, salvage=salvage), "value binary"
    )
    # The text writer copies bytes as is; the NUL separator restores each member's last byte.
    members.select(col("value").cast("string")).write.text(
        warc_path, "none", lineSep="\0"
    )
    change_suffixes(spark, warc_path, ".txt", ".warc.gz")
    release(index, revisits)


def read_warc(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Return one ``RECORD_SCHEMA`` row per record in the WARC files under ``path``.

    ``payload_digest`` is the hex SHA-1 of the stored payload. Revisit records have no payload, so
    they report their declared digest and a null ``payload_bytes``. ``error`` is set on records
    with a block digest mismatch, and on an extra final row for each corrupt file.
    """
    parse_file = partial(_parse_warc_rows, with_payload=with_payload)
    return _flat_map_files(_read_binary_files(spark, path), parse_file, RECORD_SCHEMA)


def _read_binary_files(spark: SparkSession, path: str) -> DataFrame:
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load(path).select("path", "content")


def _flat_map_files(
    files: DataFrame, func: Callable[..., Iterable[dict]], schema: str
) -> DataFrame:
    """Call ``func`` with each file's columns as keywords and emit its rows in bounded batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows, num_bytes = [], 0
        for batch in batches:
            for i in range(len(batch)):
                for row in func(**batch.slice(i, 1).to_pylist()[0]):
                    rows.append(row)
                    num_bytes += sum(
                        len(v) for v in row.values() if isinstance(v, bytes)
                    )
                    if num_bytes >= BLOCK_BYTES or len(rows) >= BATCH_ROWS:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, num_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return files.mapInArrow(process_partition, schema)


def _parse_arc_rows(path: str, content: bytes) -> Iterator[dict]:
    try:
        for capture in formats.read_arc(content, path):
            yield {
                "path": path,
                "record_id": capture.record_id,
                "record_type": capture.record_type,
                "url": capture.url,
                "date": capture.date,
                **_get_block_metadata(capture.http_headers, capture.payload),
            }
    except formats.CORRUPTION_ERRORS as error:
        yield {"path": path, "error": str(error)}


def _parse_warc_rows(path: str, content: bytes, with_payload: bool) -> Iterator[dict]:
    try:
        for headers, block in formats.read_warc(content):
            http_headers, payload = formats.split_block(
                headers.get("content-type", ""), block
            )
            row = {
                "path": path,
                "record_id": headers.get("warc-record-id"),
                "record_type": headers.get("warc-type"),
                "url": headers.get("warc-target-uri"),
                "date": headers.get("warc-date"),
                "refers_to": headers.get("warc-refers-to"),
                "payload": payload if with_payload else None,
                **_get_block_metadata(http_headers, payload),
            }
            if row["record_type"] == "revisit":
                declared_digest = _sha1_to_hex(headers.get("warc-payload-digest", ""))
                row |= {
                    "payload": None,
                    "payload_bytes": None,
                    "payload_digest": declared_digest,
                }
            expected_digest = _sha1_to_hex(headers.get("warc-block-digest", ""))
            if expected_digest not in (None, hashlib.sha1(block).hexdigest()):
                row["error"] = "the block doesn't match its digest"
            yield row
    except formats.CORRUPTION_ERRORS as error:
        yield {"path": path, "error": str(error)}


def _get_block_metadata(http_headers: bytes, payload: bytes) -> dict:
    return {
        "http_headers": http_headers.decode("latin-1"),
        "payload_bytes": len(payload),
        "payload_digest": hashlib.sha1(payload).hexdigest(),
    }


def _convert_file(
    path: str, content: bytes, revisits: list[dict] | None, salvage: bool
) -> Iterator[dict]:
    """Convert an ARC file to WARC gzip members, yielding each without its trailing zero byte."""
    originals = {
        revisit["record_id"]: revisit["original"] for revisit in revisits or ()
    }
    try:
        for capture in formats.read_arc(content, path):
            record = formats.format_warc(capture, originals.get(capture.record_id))
            for start in range(0, len(record), GZIP_MEMBER_BYTES):
                chunk = record[start : start + GZIP_MEMBER_BYTES]
                yield {"value": zlib.compress(chunk, zlib.Z_BEST_SPEED, wbits=31)[:-1]}
    except formats.CORRUPTION_ERRORS:
        if not salvage:
            raise


def _sha1_to_hex(labelled_digest: str) -> str | None:
    algorithm, _, value = labelled_digest.partition(":")
    if algorithm.lower() != "sha1":
        return None
    return b32decode(value, casefold=True).hex() if len(value) == 32 else value.lower()
