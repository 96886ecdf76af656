"""Read and write WARC 1.1 archives on any file system that Spark supports.

Each record is a separate gzip member, so it can be fetched by offset and length alone.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, regexp_replace, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.batches import limit_arrow_batch_size
from tallyhouse.llm.tables import fingerprint, store, to_utf8_bytes
from tallyhouse.operators.joins import lookup_join
from tallyhouse.storage import files

ARCHIVE_SUFFIX = ".warc.gz"
ARCHIVE_BYTES = 16 << 20

_RECORDS_SCHEMA = """archive string, offset bigint, length bigint, record_id string, record_type string, page_id bigint,
    url string, captured_at string, payload_digest string, payload_bytes bigint, refers_to_record string,
    payload binary"""
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DEFAULT_URL = "about:blank"
_DEFAULT_TIMESTAMP = "1970-01-01T00:00:00Z"
_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_HEADER_PATTERN = re.compile(r"[\x00-\x20\x7f]")
_READ_CHUNK_BYTES = 8 << 10
_BATCH_BYTES = 4 << 20


def write_archives(
    pages: DataFrame,
    path: str,
    *,
    captured_at: Column | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to archives in the new directory ``path``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest page id
    (nulls sort lowest) becomes the response record and the others become revisits of it. Exact duplicates
    of the response row repeat its record. ``captured_at`` is a timezone-naive UTC timestamp, defaulting to
    the Unix epoch if omitted or null. Null HTML is written as empty, a null URL becomes ``about:blank``, and
    spaces and control characters in URLs are percent-encoded. Files roll over on reaching ``archive_bytes``.
    """
    spark = pages.sparkSession
    limit_arrow_batch_size(spark)
    timestamp_str = (
        (lit(None) if captured_at is None else captured_at)
        .cast("timestamp_ntz")
        .cast("string")
    )
    warc_date = coalesce(
        regexp_replace(timestamp_str, r" ([\d:]+).*", "T$1Z"), lit(_DEFAULT_TIMESTAMP)
    )
    capture = struct(
        "page_id",
        coalesce("url", lit(_DEFAULT_URL)).alias("url"),
        warc_date.alias("time"),
    )
    records = pages.select(
        fingerprint("html").alias("key"),
        capture.alias("capture"),
        to_utf8_bytes("html").alias("payload"),
    )

    duplicates = records.where(F.length("payload") >= min_revisit_bytes).groupBy("key")
    duplicates = duplicates.agg(
        F.max("capture").alias("original"), count("*").alias("rows")
    ).where("rows > 1")
    records = lookup_join(records, store(duplicates.drop("rows")), ["key"]).drop("key")

    # Use Spark's text writer to commit the files, one archive per file. It writes bytes unchanged but appends
    # the line separator, so the separator is set to the zero byte that completes the final gzip member.
    archives = records.mapInArrow(
        partial(_pack_archives, archive_bytes), "archive binary"
    ).select(col("archive").cast("string"))
    archives.write.option("maxRecordsPerFile", 1).text(
        path, compression="none", lineSep="\0"
    )
    file_system, output_dir = files.resolve_hadoop_path(spark, path)
    for file_path in (
        status.getPath() for status in file_system.listStatus(output_dir)
    ):
        stem, _, extension = file_path.toString().rpartition(".")
        if extension == "txt" and not file_system.rename(
            file_path, files.resolve_hadoop_path(spark, stem + ARCHIVE_SUFFIX)[1]
        ):
            raise OSError(f"Could not name the archive {stem}{ARCHIVE_SUFFIX}")


def read_archives(
    spark: SparkSession, path: str, *, payloads: bool = True
) -> DataFrame:
    """Read one row per response or revisit record under ``path``, with its ``archive``, ``offset`` and ``length``.

    A response's digest and size are computed from its payload. A revisit has the digest declared in its
    header, and a null payload and size. Other record types are skipped. A corrupt archive or a payload
    digest mismatch raises an error. If ``payloads`` is false, the ``payload`` column is null.
    """
    limit_arrow_batch_size(spark)
    schema = StructType.fromDDL(_RECORDS_SCHEMA)
    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{ARCHIVE_SUFFIX}")
        .load(path)
    )
    return archives.select("path", "content").mapInArrow(
        partial(_unpack_archives, to_arrow_schema(schema), payloads), schema
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit to its response, adding the response's ``payload_bytes`` and its page id as ``refers_to``."""
    responses = records.where("record_type = 'response'").groupBy(
        col("record_id").alias("refers_to_record")
    )
    responses = responses.agg(
        F.max("page_id").alias("refers_to"),
        F.max("payload_bytes").alias("payload_bytes"),
    )
    is_revisit = col("record_type") == "revisit"
    revisits = lookup_join(
        records.where(is_revisit).drop("payload_bytes", "refers_to"),
        responses,
        ["refers_to_record"],
    )
    return (
        records.where(~is_revisit)
        .drop("refers_to")
        .unionByName(revisits, allowMissingColumns=True)
    )


def _pack_archives(
    archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    members = (
        gzip.compress(_serialize_record(**row), 1, mtime=0)
        for batch in batches
        for row in batch.to_pylist()
    )
    trailer = gzip.compress(b"", mtime=0)[:-1]
    for chunk in _chunk_by_size(
        ((member, len(member)) for member in members), archive_bytes
    ):
        yield pa.record_batch({"archive": [b"".join([*chunk, trailer])]})


def _serialize_record(
    capture: Mapping, payload: bytes, original: Mapping | None
) -> bytes:
    digest = _compute_payload_digest(payload)
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _make_record_id(capture, digest),
        "WARC-Date": capture["time"],
        "WARC-Target-URI": _escape_header_url(capture["url"]),
        "WARC-Page-ID": capture["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if original in (None, capture):
        block += payload
    else:
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original, digest),
            "WARC-Refers-To-Target-URI": _escape_header_url(original["url"]),
            "WARC-Refers-To-Date": original["time"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def _compute_payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _make_record_id(capture: Mapping, digest: str) -> str:
    """Return a deterministic record id, so that other tasks can reference it and retries are idempotent."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr([*capture.values(), digest]))}>"


def _escape_header_url(url: str) -> str:
    return _UNSAFE_HEADER_PATTERN.sub(lambda match: quote(match[0]), url)


def _unpack_archives(
    schema: pa.Schema, payloads: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_records() -> Iterator[tuple[dict, int]]:
        for archive in (row for batch in batches for row in batch.to_pylist()):
            for offset, length, member in _iter_gzip_members(
                archive["path"], archive["content"]
            ):
                if record := _parse_record(
                    member, payloads, f"{archive['path']} at {offset}"
                ):
                    location = {
                        "archive": archive["path"].rpartition("/")[2],
                        "offset": offset,
                        "length": length,
                    }
                    yield record | location, len(member)

    return (
        pa.RecordBatch.from_pylist(chunk, schema)
        for chunk in _chunk_by_size(iter_records(), _BATCH_BYTES)
    )


def _iter_gzip_members(path: str, content: bytes) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed bytes of each gzip member."""
    start = 0
    while start < len(content):
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        parts = []
        end = start
        while not decompressor.eof:
            if not (chunk := content[end : end + _READ_CHUNK_BYTES]):
                raise ValueError(f"{path} is cut short after byte {start}")
            parts.append(decompressor.decompress(chunk))
            end += len(chunk) - len(decompressor.unused_data)
        yield start, end - start, b"".join(parts)
        start = end


def _parse_record(member: bytes, include_payload: bool, location: str) -> dict | None:
    header, _, body = member.partition(_BLANK_LINE)
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    fields = {name.lower(): value.strip(" \t") for name, _, value in lines}
    if member and body[int(fields.get("content-length", 0)) :] != _BLANK_LINE:
        raise ValueError(f"The gzip member in {location} is not one whole record")
    if fields.get("warc-type") not in ("response", "revisit"):
        return None
    algorithm, _, declared_digest = fields.get("warc-payload-digest", "").partition(":")
    record = {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields["warc-type"],
        "page_id": (
            int(page_id)
            if re.fullmatch(r"-?\d+", page_id := fields.get("warc-page-id", ""))
            else None
        ),
        "url": fields.get("warc-target-uri"),
        "captured_at": fields.get("warc-date"),
        "payload_digest": declared_digest,
        "refers_to_record": fields.get("warc-refers-to"),
    }
    if record["record_type"] == "response":
        payload = body.removesuffix(_BLANK_LINE).partition(_BLANK_LINE)[2]
        record |= {
            "payload_digest": _compute_payload_digest(payload),
            "payload_bytes": len(payload),
        }
        record["payload"] = payload if include_payload else None
        if algorithm == "sha1" and declared_digest != record["payload_digest"]:
            raise ValueError(f"The payload in {location} does not match its digest")
    return record


def _chunk_by_size(
    sized_items: Iterable[tuple[object, int]], limit: int
) -> Iterator[list]:
    """Group items into chunks, yielding each chunk as soon as its total size reaches ``limit``."""
    items, total = [], 0
    for item, size in sized_items:
        items.append(item)
        total += size
        if total >= limit:
            yield items
            items, total = [], 0
    if items:
        yield items
