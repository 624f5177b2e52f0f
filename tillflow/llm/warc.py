"""Write and read web pages as WARC 1.1, with one gzip member per record and revisit records for duplicate payloads.

File I/O uses Spark's built-in writer and reader, so any Hadoop file system works and failed tasks leave no
partial output. Tasks roll over to a new archive at the size limit, so each can be read in bounded memory.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillflow.functions.expressions import as_column
from tillflow.llm.tables import interim, null_to_empty
from tillflow.operators.skew import skew_join
from tillflow.session import scoped_settings
from tillflow.sources.folders import HadoopFileSystem

RESPONSE, REVISIT = "response", "revisit"
ARCHIVE_BYTES = 64 << 20
# Spark caps files by row count, not size, so each row is a bundle of records sized to a fraction of an archive.
_BUNDLES_PER_ARCHIVE = 32
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEADER_TERMINATOR = b"\r\n\r\n"
_BATCH_BYTES = 8 << 20
_READ_BYTES = 16 << 10
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.string(),
        "refers_to_record": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _escape_uri(url: str | None) -> str:
    """Escape a URL for use as a header value, which cannot be empty or contain whitespace or control characters."""
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
    )


def _record_id(capture: dict) -> str:
    return f"<{uuid.UUID(capture['identity'], version=3).urn}>"


def serialize_record(capture: dict, original: dict | None, payload: bytes) -> bytes:
    """Serialize a response record or, if ``original`` is given, a revisit record with only the HTTP headers."""
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    block = http_headers.encode() + _HEADER_TERMINATOR + (b"" if original else payload)
    headers = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _record_id(capture),
        "WARC-Date": capture["date"],
        "WARC-Target-URI": _escape_uri(capture["url"]),
        "WARC-Page-ID": capture["page_id"],
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original),
            "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
            "WARC-Refers-To-Date": original["date"],
        }
    headers |= {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _HEADER_TERMINATOR + block + _HEADER_TERMINATOR


def _bundle_members(members: Iterable[bytes], bundle_bytes: int) -> Iterator[bytes]:
    """Concatenate gzip members into bundles of at most ``bundle_bytes``. An oversized member gets its own bundle."""
    bundle = bytearray()
    for member in members:
        if bundle and len(bundle) + len(member) > bundle_bytes:
            yield bytes(bundle)
            bundle.clear()
        bundle += member
    if bundle:
        yield bytes(bundle)


def _encode_bundle_row(bundle: bytes) -> bytes:
    """Strip the bundle's trailing zero byte, which the text writer restores as the line separator.

    A gzip member ends with the high byte of its size. At 16 MB or more it is nonzero, so an empty member is appended.
    """
    return (bundle + gzip.compress(b"", mtime=0) if bundle[-1] else bundle)[:-1]


def _serialize_batches(
    batches: Iterator[pa.RecordBatch], bundle_bytes: int
) -> Iterator[pa.RecordBatch]:
    records = (
        serialize_record(**row) for batch in batches for row in batch.to_pylist()
    )
    members = (gzip.compress(record, compresslevel=4, mtime=0) for record in records)
    for bundle in _bundle_members(members, bundle_bytes):
        yield pa.record_batch(
            {"value": pa.array([_encode_bundle_row(bundle)], pa.binary())}
        )


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: Column | str,
    *,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
    key_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> None:
    """Write one record per row to ``*.warc.gz`` files in ``output_dir``, which must not already exist.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest key becomes the
    response and the rest become revisits. Ties are broken by timestamp and URL, null keys sort last, and exact
    duplicates of the response row are also written as responses. Null HTML becomes an empty payload, a null or
    empty URL becomes ``about:blank``, and a null timestamp becomes the Unix epoch. Empty input produces no
    records. Pages are never split across records, and no other columns of ``pages`` are read.

    Archives are capped at ``archive_bytes`` regardless of partition size. The cap can be exceeded only when an
    individual compressed record is larger than 1/32 of it.
    """
    spark, output_dir = pages.sparkSession, str(output_dir).rstrip("/")
    capture_ts = F.coalesce(
        as_column(captured_at).cast("timestamp"), F.timestamp_seconds(F.lit(0))
    )
    with scoped_settings(spark, {"spark.sql.session.timeZone": "UTC"}):
        captures = pages.select(
            F.col(key_col).cast("bigint").alias("page_id"),
            F.date_format(capture_ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias("date"),
            F.col(url_col).alias("url"),
            null_to_empty(html_col).cast("binary").alias("payload"),
        ).withColumn("content", F.sha2("payload", 256))
    capture_hash = F.md5(
        F.to_json(F.struct("page_id", "date", "url", "content"))
    ).alias("identity")
    capture_struct = F.struct(
        F.isnull("page_id").alias("unnamed"), "page_id", "date", "url", capture_hash
    )
    captures = captures.withColumn("capture", capture_struct)
    by_payload = captures.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    duplicates = by_payload.agg(
        F.min("capture").alias("first"), F.count("*").alias("copies")
    ).where("copies > 1")

    # Materializing gives Spark the originals' size, so payloads are shuffled only if a broadcast would be too large.
    with interim(duplicates) as originals:
        original = F.when(F.col("first") != F.col("capture"), F.col("first")).alias(
            "original"
        )
        records = captures.join(originals, "content", "left").select(
            "capture", original, "payload"
        )
        serialize = partial(
            _serialize_batches, bundle_bytes=archive_bytes // _BUNDLES_PER_ARCHIVE
        )
        bundles = records.mapInArrow(serialize, "value binary").select(
            F.col("value").cast("string")
        )
        bundles.write.option("maxRecordsPerFile", _BUNDLES_PER_ARCHIVE).text(
            output_dir, compression="none", lineSep="\0"
        )

    fs = HadoopFileSystem(spark, output_dir)
    part_paths = [
        f"{output_dir}/{name.removesuffix('.txt')}"
        for name in fs.names(output_dir)
        if name.endswith(".txt")
    ]
    with ThreadPoolExecutor(16) as pool:
        list(
            pool.map(
                lambda path: fs.rename(f"{path}.txt", f"{path}.warc.gz"), part_paths
            )
        )


def _iter_gzip_members(content: memoryview) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    start = 0
    while start < len(content):
        decompressor = zlib.decompressobj(wbits=31)
        parts = []
        end = start
        while not decompressor.eof:
            chunk = content[end : end + _READ_BYTES]
            if not len(chunk):
                raise ValueError(f"the record at {start} is cut off")
            parts.append(decompressor.decompress(chunk))
            end += len(chunk) - len(decompressor.unused_data)
        yield start, end - start, b"".join(parts)
        start = end


def parse_record(record: bytes) -> dict:
    """Parse one WARC record. Raises ``ValueError`` if its length or a response's SHA-1 digest does not match."""
    header_bytes, _, body = record.partition(_HEADER_TERMINATOR)
    version, *lines = header_bytes.decode(errors="replace").split("\r\n")
    headers = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = int(headers.get("content-length", -1))
    if not version.startswith("WARC/") or body[length:] != _HEADER_TERMINATOR:
        raise ValueError("a gzip member is not exactly one WARC record")
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = (
        body[:length].partition(_HEADER_TERMINATOR)[2] if is_http else body[:length]
    )
    algorithm, _, expected_digest = headers.get("warc-payload-digest", "").partition(
        ":"
    )
    is_revisit = headers.get("warc-type") == REVISIT
    digest = expected_digest if is_revisit else _digest(payload)
    if algorithm == "sha1" and digest != expected_digest:
        raise ValueError(
            f"the payload of {headers.get('warc-record-id')} does not match its digest"
        )
    page_id = headers.get("warc-page-id", "")
    return {
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "page_id": int(page_id) if re.fullmatch("-?[0-9]+", page_id) else None,
        "url": headers.get("warc-target-uri"),
        "captured_at": headers.get("warc-date"),
        "refers_to_record": headers.get("warc-refers-to"),
        "payload_digest": digest,
        "payload_bytes": None if is_revisit else len(payload),
        "payload": None if is_revisit else payload,
    }


def _iter_archive_records(archive: str, content: memoryview) -> Iterator[dict]:
    try:
        for offset, length, record in _iter_gzip_members(content):
            if record:
                yield {
                    "archive": archive,
                    "offset": offset,
                    "length": length,
                } | parse_record(record)
    except (ValueError, zlib.error) as error:
        raise ValueError(f"{archive} is damaged: {error}") from error


def _to_record_batches(
    records: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for record in records:
        buffer.append(record)
        buffered_bytes += record["length"] + (record["payload_bytes"] or 0)
        if buffered_bytes > _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def read_archives(
    spark: SparkSession, input_dir: str, *, payloads: bool = True
) -> DataFrame:
    """Read the archives in ``input_dir`` as one row per record, with ``offset`` and ``length`` for random access.

    Revisit records have no payload; see ``resolve_revisits``. A corrupt archive fails the job with an error naming it.
    """
    schema = (
        _RECORD_SCHEMA
        if payloads
        else _RECORD_SCHEMA.remove(_RECORD_SCHEMA.get_field_index("payload"))
    )

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch["archive"].to_pylist(), batch["content"]):
                yield from _to_record_batches(
                    _iter_archive_records(archive, memoryview(content.as_buffer())),
                    schema,
                )

    files = spark.read.format("binaryFile").load(
        str(input_dir), pathGlobFilter="*.warc.gz"
    )
    archives = files.select(
        F.substring_index("path", "/", -1).alias("archive"), "content"
    )
    records = archives.mapInArrow(parse_files, from_arrow_schema(schema))
    return records.withColumn("captured_at", F.col("captured_at").try_cast("timestamp"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's payload columns from its response, and add that response's page ID as ``refers_to``.

    These stay null if the response is missing. ``records`` is scanned twice, so pass a materialized table.
    """
    payload_cols = [
        name for name in ("payload_bytes", "payload") if name in records.columns
    ]
    responses = records.where(F.col("record_type") == RESPONSE).groupBy(
        F.col("record_id").alias("wanted")
    )
    originals = responses.agg(
        F.any_value(F.struct("page_id", *payload_cols)).alias("original")
    )
    # Responses join on their own ID. A null join key would send them all to one partition.
    keyed_records = records.withColumn(
        "wanted", F.coalesce("refers_to_record", "record_id")
    )
    joined = skew_join(keyed_records, originals, "wanted", "left")
    resolved = joined.withColumns(
        {name: F.coalesce(name, f"original.{name}") for name in payload_cols}
    )
    refers_to = F.when(F.col("record_type") == REVISIT, F.col("original.page_id"))
    return resolved.select(*records.columns, refers_to.alias("refers_to"))
