"""Generate metadata (WAT) and plain-text (WET) records from WARC response records.

Both reference the source response through ``WARC-Refers-To``. Record IDs are derived
deterministically from the response, so reruns and task retries write identical bytes. No shuffle
is required.
"""

import gzip
import io
import json
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, substring
from pyspark.sql.pandas.types import from_arrow_schema

from ripplecast.llm.html_text import ParsedPage, parse_html
from ripplecast.llm.warc_format import (
    RECORD_END,
    Message,
    decode_body,
    digest,
    digest_matches,
    format_record,
    parse_message,
    parse_record,
    split_records,
)

DERIVATIVE_SCHEMA = pa.schema(
    {
        "warc_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "target_uri": pa.string(),
        "source_payload_digest": pa.string(),
        "source_digests_valid": pa.bool_(),
        "block_digest": pa.string(),
        "content_length": pa.int64(),
        "record": pa.binary(),
        "error": pa.string(),
    }
)

_ARCHIVE_SCHEMA = pa.schema(
    {"path": pa.string(), "record_no": pa.int64(), "record": pa.binary()}
)
_BATCH_BYTES = 1 << 22
_BYTES_PER_ROW = 512


def build_derivatives(records_df: DataFrame) -> DataFrame:
    """Build WAT and WET records from the WARC responses in the binary ``record`` column.

    Each response produces a ``metadata`` row with its WARC and HTTP headers, digests, title and
    links as JSON. HTML and plain-text responses, even empty ones, also produce a ``conversion`` row
    with the full text. ``source_digests_valid`` is null if the response declares no digest.

    A null or corrupt record produces one row with ``error`` set and a null ``record``. If only the
    payload is corrupt, the error row follows the metadata row. Other record types are skipped,
    responses are not deduplicated, and other input columns are ignored.
    """

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record.as_py() for batch in batches for record in batch["record"])
        return _to_batches(
            (row for data in records for row in _derive_records(data or b"")),
            DERIVATIVE_SCHEMA,
        )

    binary_df = records_df.select(col("record").cast("binary"))
    return binary_df.mapInArrow(convert_batches, from_arrow_schema(DERIVATIVE_SCHEMA))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into rows of ``path``, ``record_no`` and ``record``.

    Each task loads one file at a time (Spark limits its stored size to 2 GB) and decompresses it
    as a stream. If the compressed data is truncated or corrupt, a single null record is emitted
    for the rest of the file.
    """

    def extract_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for file_path, content in (
            pair for batch in batches for pair in zip(*batch.columns)
        ):
            for record_no, record in enumerate(_iter_file_records(content.as_buffer())):
                yield {
                    "path": file_path.as_py(),
                    "record_no": record_no,
                    "record": record,
                }

    files_df = spark.read.format("binaryFile").load(path).select("path", "content")
    return files_df.mapInArrow(
        lambda batches: _to_batches(extract_records(batches), _ARCHIVE_SCHEMA),
        from_arrow_schema(_ARCHIVE_SCHEMA),
    )


def write_derivatives(
    derivatives_df: DataFrame, path: str, compression: str = "gzip"
) -> None:
    """Write WARC files partitioned by ``warc_type``. ``path`` must not already exist."""
    terminator = RECORD_END.decode()
    # Derivatives are UTF-8, so the cast is safe. The text writer restores the record terminator.
    record_text = substring("record", 1, length("record") - len(terminator)).cast(
        "string"
    )
    valid_df = derivatives_df.where(col("record").isNotNull()).select(
        record_text, "warc_type"
    )
    valid_df.write.partitionBy("warc_type").text(
        path, compression=compression, lineSep=terminator
    )


def _iter_file_records(content: pa.Buffer) -> Iterator[bytes | None]:
    stream = io.BufferedReader(pa.BufferReader(content))
    if stream.peek(2).startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream, mode="rb")
    try:
        yield from split_records(stream)
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield None


def _derive_records(data: bytes) -> Iterator[dict]:
    provenance = {}
    try:
        source = parse_record(data)
        if source.header("WARC-Type") != "response":
            return
        provenance["refers_to"] = source.header("WARC-Record-ID")
        provenance["target_uri"] = source.header("WARC-Target-URI")
        if not provenance["refers_to"]:
            raise ValueError("no WARC-Record-ID")
        response = parse_message(source.body, "HTTP")
        provenance |= _check_digests(source, response)
    except ValueError as error:
        yield {**provenance, "error": str(error)}
        return
    try:
        page = _read_payload(response)
    except ValueError as error:
        yield _metadata(provenance, source, response, None)
        yield {**provenance, "error": str(error)}
        return
    yield _metadata(provenance, source, response, page)
    if page:
        text = page.text.encode(errors="replace")
        yield _build_derivative_row(
            "conversion", provenance, source, "text/plain; charset=utf-8", text
        )


def _check_digests(source: Message, response: Message) -> dict:
    declared_digest = source.header("WARC-Payload-Digest")
    results = {
        digest_matches(declared_digest, response.body),
        digest_matches(source.header("WARC-Block-Digest"), source.body),
    } - {None}
    return {
        "source_payload_digest": declared_digest or digest(response.body),
        "source_digests_valid": all(results) if results else None,
    }


def _read_payload(response: Message) -> ParsedPage | None:
    media_type = (response.header("Content-Type") or "text/html").lower()
    if "html" in media_type:
        return parse_html(decode_body(response))
    if media_type.startswith("text/plain"):
        return ParsedPage(decode_body(response), None, [])
    return None


def _metadata(
    provenance: dict, source: Message, response: Message, page: ParsedPage | None
) -> dict:
    status = dict(
        zip(["Version", "Status", "Reason"], response.first_line.split(" ", 2))
    )
    http_metadata = {
        "Response-Message": status,
        "Headers": _headers_to_dict(response),
        "Entity-Length": len(response.body),
        "Entity-Digest": provenance["source_payload_digest"],
    }
    if page:
        links = [{"path": "A@/href", "url": url} for url in page.links]
        http_metadata["HTML-Metadata"] = {"Head": {"Title": page.title}, "Links": links}
    envelope = {
        "Format": source.first_line,
        "WARC-Header-Metadata": _headers_to_dict(source),
        "Payload-Metadata": {"HTTP-Response-Metadata": http_metadata},
    }
    block = json.dumps({"Envelope": envelope}).encode()
    concurrent_to = _record_id("conversion", provenance) if page else None
    return _build_derivative_row(
        "metadata", provenance, source, "application/json", block, concurrent_to
    )


def _build_derivative_row(
    warc_type: str,
    provenance: dict,
    source: Message,
    media_type: str,
    block: bytes,
    concurrent_to: str | None = None,
) -> dict:
    record_id = _record_id(warc_type, provenance)
    block_digest = digest(block)
    headers = {
        "WARC-Type": warc_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": source.header("WARC-Date"),
        "WARC-Target-URI": provenance["target_uri"],
        "WARC-Refers-To": provenance["refers_to"],
        "WARC-Concurrent-To": concurrent_to,
        "WARC-Block-Digest": block_digest,
        "Content-Type": media_type,
    }
    return {
        **provenance,
        "warc_type": warc_type,
        "record_id": record_id,
        "block_digest": block_digest,
        "content_length": len(block),
        "record": format_record(headers.items(), block),
    }


def _record_id(warc_type: str, provenance: dict) -> str:
    name = (
        f"{warc_type} {provenance['refers_to']} {provenance['source_payload_digest']}"
    )
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _headers_to_dict(message: Message) -> dict[str, str | list[str]]:
    """Map each header name to its value, or to a list of values if the header is repeated."""
    headers = {}
    for name, value in message.headers:
        headers.setdefault(name, []).append(value)
    return {
        name: values if len(values) > 1 else values[0]
        for name, values in headers.items()
    }


def _to_batches(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row.get("record") or b"") + _BYTES_PER_ROW
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
