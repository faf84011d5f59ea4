"""Tests for WARC derivatives. All archived pages, including the corrupt ones, are synthetic."""

import gzip
import json
import time

import pytest

from ripplecast.llm.html_text import parse_html
from ripplecast.llm.warc import build_derivatives, read_archives, write_derivatives
from ripplecast.llm.warc_format import digest, format_record, parse_record
from ripplecast.storage import create_local_df
from tests.llm.corpus import with_conflicting_columns

PAGE = (
    "<html><head><title>A &amp; B</title><script>x='</p>'</script></head><body><!-- <p>ad -->"
    "<p>Caf\xe9 <b>cr\xe8me</b><br>1 < 2</p><a class=x href='/next?a=1&amp;b=2' title='>'>more</a>"
)
TEXT = "Café crème\n1 < 2\nmore"


def response(name, body, *http_headers, kind="response", declared=None):
    http = "\r\n".join(["HTTP/1.1 200 OK", *http_headers, "", ""]).encode() + body
    headers = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:test:{name}>",
        "WARC-Date": "2020-02-02T00:00:00Z",
        "WARC-Target-URI": f"http://example.org/{name}",
        "WARC-Payload-Digest": declared or digest(body),
    }
    return format_record(headers.items(), http)


def run_build_derivatives(spark, *records):
    df = create_local_df(spark, [(record,) for record in records], "bytes binary")
    return build_derivatives(
        with_conflicting_columns(df, "error").withColumn("record", df.bytes)
    )


def test_derivatives_reference_source_response_and_preserve_its_headers(spark):
    source = response(
        "a", PAGE.encode(), "Content-Type: text/html", "Via: one", "Via: two"
    )
    rows = run_build_derivatives(spark, source, source).collect()
    assert rows[:2] == rows[2:] and rows[0].source_digests_valid
    metadata, conversion = (parse_record(bytes(row.record)) for row in rows[:2])
    assert conversion.body.decode() == TEXT
    for record, warc_type in ((metadata, "metadata"), (conversion, "conversion")):
        assert record.header("WARC-Type") == warc_type
        assert record.header("WARC-Refers-To") == "<urn:test:a>"
        assert record.header("WARC-Date") == "2020-02-02T00:00:00Z"
        assert record.header("WARC-Block-Digest") == digest(record.body)
    assert metadata.header("WARC-Concurrent-To") == conversion.header("WARC-Record-ID")
    envelope = json.loads(metadata.body)["Envelope"]
    assert envelope["WARC-Header-Metadata"] == dict(parse_record(source).headers)
    http = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert http["Headers"] == {"Content-Type": "text/html", "Via": ["one", "two"]}
    assert http["HTML-Metadata"] == {
        "Head": {"Title": "A & B"},
        "Links": [{"path": "A@/href", "url": "/next?a=1&b=2"}],
    }


def test_empty_payload_digest_matches_known_sha1():
    assert digest(b"") == "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def test_decodes_chunked_gzipped_latin1_payload(spark):
    compressed = gzip.compress(PAGE.encode("latin-1"))
    chunks = compressed[:9], compressed[9:], b""
    chunked = b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)
    headers = "Transfer-Encoding: chunked", "Content-Encoding: gzip"
    source = response(
        "a", chunked, *headers, "Content-Type: text/html; charset=ISO-8859-1"
    )
    assert (
        parse_record(
            bytes(run_build_derivatives(spark, source).collect()[1].record)
        ).body.decode()
        == TEXT
    )


def test_handles_malformed_and_edge_case_records(spark):
    rows = run_build_derivatives(
        spark,
        None,
        response("cut", b"0123456789")[:-9],
        response("request", b"", kind="request"),
        response(
            "image", b"\x89PNG", "Content-Type: image/png", declared=digest(b"other")
        ),
        response("broken", b"not gzip", "Content-Encoding: gzip"),
        response("empty", b""),
        response("long", b"<p>word</p>" * 200_000),
    ).collect()
    assert [row.warc_type or row.error for row in rows] == [
        "no WARC header",
        "record is cut short",
        "metadata",
        "metadata",
        "compressed payload is damaged",
        *["metadata", "conversion"] * 2,
    ]
    assert rows[2].source_digests_valid is False
    assert (rows[6].content_length, rows[8].content_length) == (0, 999_999)
    assert run_build_derivatives(spark).collect() == []


def test_files_round_trip_with_warc_record_nested_in_payload(spark, tmp_path):
    nested = response(
        "outer", b"\r\n\r\n" + response("inner", b"x"), "Content-Type: text/plain"
    )
    records = [response("a", PAGE.encode()), nested]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/plain.warc").write_bytes(
        records[0] + b"stray line\r\n" + records[1]
    )
    (tmp_path / "in/members.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    records_df = read_archives(spark, str(tmp_path / "in"))
    expected = [*records * 2, b"stray line\r\n"]
    assert sorted(row.record for row in records_df.collect()) == sorted(expected)

    derivatives_df = build_derivatives(records_df)
    write_derivatives(derivatives_df, str(tmp_path / "out"))
    written = [
        row.record for row in read_archives(spark, str(tmp_path / "out")).collect()
    ]
    assert len(written) == 8
    assert sorted(written) == sorted(
        row.record for row in derivatives_df.collect() if row.record
    )


def test_reads_complete_records_from_truncated_file(spark, tmp_path):
    members = [gzip.compress(response(name, PAGE.encode())) for name in "ab"]
    (tmp_path / "cut.warc.gz").write_bytes(members[0] + members[1][:60])
    rows = build_derivatives(read_archives(spark, str(tmp_path))).collect()
    assert [row.warc_type for row in rows] == ["metadata", "conversion", None]


@pytest.mark.parametrize(
    "unit", ["<", "<a ", "<!--", "<script>", '<p a="', "<a href=", "'\""]
)
def test_parses_pathological_html_in_linear_time(unit):
    start_time = time.process_time()
    parse_html("<p " + unit * 100_000)
    assert time.process_time() - start_time < 2
