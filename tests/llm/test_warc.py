"""Tests for WARC records and their WAT/WET derivatives. All responses are synthetic."""

import base64
import gzip
import hashlib
import json
import time
import zlib

import pytest
from pyspark.sql import functions as F

from countercheck.llm import derivatives, warc
from countercheck.llm.web_pages import parse_page
from tests.llm.support import get_executed_plan, add_conflicting_columns

PAGE_HTML = (
    '<!DOCTYPE html><title>Caf&eacute;</title><meta name=robots content="a>b">'
    '<script>var t="</p>";</script><STYLE>p{}</STYLE><!-- <p>hidden -->'
    "<p>One <b>bo</b>ld\n word, 1 < 2<br>Two <A HREF='/x?a=1&amp;b'>links</a><img src=y.png>"
)
EXPECTED_TEXT = "Café\nOne bold word, 1 < 2\nTwo links"


def sha1_digest(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(block, warc_type="response", more=""):
    header = (
        f"WARC/1.0\r\nWARC-Type: {warc_type}\r\nWARC-Record-ID: <urn:test:{zlib.crc32(block)}>\r\n"
        f"WARC-Date: 2025-01-01T00:00:00Z\r\nWARC-Target-URI: http://example.org/é\r\n{more}"
        f"Content-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block


def make_response_record(payload, headers="Content-Type: text/html", status="200 OK"):
    block = f"HTTP/1.1 {status}\r\n{headers}\r\n\r\n".encode() + payload
    digest_headers = f"WARC-Block-Digest: {sha1_digest(block)}\r\nWARC-Payload-Digest: {sha1_digest(payload)}\r\n"
    return record(block, more=digest_headers)


def extract_derivatives(raw):
    return derivatives.derive_from_record(raw, max_payload_bytes=10_000)


def test_derivatives_reference_source_and_preserve_headers_and_digests():
    raw = make_response_record(
        PAGE_HTML.encode(),
        "Content-Type: text/html\r\nSet-Cookie: a\r\nSet-Cookie: b,\r\n c",
    )
    source = warc.parse_record(raw)
    derived_records = extract_derivatives(raw)
    assert [derived.warc_type for derived in derived_records] == [
        "metadata",
        "conversion",
    ]
    assert (
        len(
            {
                source.by_name()["warc-record-id"],
                *(derived.record_id for derived in derived_records),
            }
        )
        == 3
    )
    for derived in derived_records:
        parsed = warc.parse_record(derived.record)
        fields = parsed.by_name()
        assert (
            parsed.to_bytes() == derived.record
            and parsed.body.decode() == derived.content
        )
        assert (
            fields["warc-refers-to"]
            == source.by_name()["warc-record-id"]
            == derived.refers_to
        )
        assert fields["warc-target-uri"] == "http://example.org/é"
        assert fields["warc-block-digest"] == sha1_digest(parsed.body)
        assert (derived.source_payload_digest, derived.problem) == (
            sha1_digest(PAGE_HTML.encode()),
            None,
        )

    envelope = json.loads(derived_records[0].content)["Envelope"]
    assert list(map(tuple, envelope["WARC-Header-Metadata"])) == source.fields
    assert envelope["Payload-Metadata"]["Headers"][1:] == [
        ["Set-Cookie", "a"],
        ["Set-Cookie", "b, c"],
    ]
    assert envelope["Payload-Metadata"]["HTML-Metadata"] == {
        "Title": "Café",
        "Metas": [{"name": "robots", "content": "a>b"}],
        "Links": [
            {"path": "A@/href", "url": "/x?a=1&b"},
            {"path": "IMG@/src", "url": "y.png"},
        ],
    }
    assert derived_records[1].content == EXPECTED_TEXT


@pytest.mark.parametrize(
    ("payload", "headers"),
    [
        (gzip.compress("<p>né".encode()), "Content-Encoding: gzip"),
        (zlib.compress("<p>né".encode(), wbits=-15), "Content-Encoding: deflate"),
        (b"2;x\r\nn\xc3\r\n1\r\n\xa9\r\n0\r\n\r\n", "Transfer-Encoding: chunked"),
        ("né".encode("utf-16"), "Content-Type: text/plain; charset=utf-8"),
        ("né".encode("cp437"), "Content-Type: TEXT/HTML; charset=cp437"),
        ("<meta charset='macintosh'>né".encode("macintosh"), "Server: none"),
        ("né".encode("cp1252"), "Content-Type: text/html; charset=unheard-of"),
    ],
)
def test_decodes_http_encodings_and_charsets(payload, headers):
    assert (
        extract_derivatives(make_response_record(payload, headers))[1].content == "né"
    )


@pytest.mark.parametrize(
    ("raw", "kinds", "problem"),
    [
        (
            make_response_record(b"\x89PNG", "Content-Type: image/png"),
            ["metadata"],
            None,
        ),
        (make_response_record(b"gone", status="404 Not Found"), ["metadata"], None),
        (make_response_record(b"", status="204 No Content"), ["metadata"], None),
        (make_response_record(b""), ["metadata", "conversion"], None),
        (
            make_response_record(b"same")[:-4] + b"lame",
            ["metadata", "conversion"],
            "wrong WARC-Block-Digest",
        ),
        (
            make_response_record(b"\x1f\x8bjunk", "Content-Encoding: gzip"),
            ["metadata"],
            "damaged",
        ),
        (
            make_response_record(gzip.compress(b"0" * 10**6), "Content-Encoding: gzip"),
            ["metadata"],
            "unpacks",
        ),
        (
            record(b"example.org. 60 IN A 192.0.2.1"),
            ["metadata"],
            "not an HTTP response",
        ),
        (record(b"GET / HTTP/1.1\r\n\r\n", "request"), [], None),
        (make_response_record(b"whole")[:-1], [None], "cut short"),
        (b"WARC/1.1\r\nContent-Length: -1\r\n\r\n", [None], "Content-Length"),
        (None, [None], "not a WARC record"),
    ],
)
def test_handles_edge_case_and_corrupt_records(raw, kinds, problem):
    derived_records = extract_derivatives(raw)
    assert [derived.warc_type for derived in derived_records] == kinds
    assert all(
        problem in derived.problem if problem else derived.problem is None
        for derived in derived_records
    )


def test_escapes_crlf_to_prevent_header_injection():
    raw = warc.Message(
        warc.VERSION, [("WARC-Target-URI", "a\r\nWARC-Type: x")], b""
    ).to_bytes()
    assert warc.Message.parse(raw).fields == [
        ("WARC-Target-URI", "a%0D%0AWARC-Type: x")
    ]


@pytest.mark.parametrize(
    "markup", ["<a ", "<!--", "<script>", '<a b="', "<", "<a b='>", "</script "]
)
def test_parsing_malformed_html_is_not_quadratic(markup):
    start_time = time.process_time()
    parse_page(markup * 200_000)
    assert time.process_time() - start_time < 3


def test_archive_read_derive_write_round_trip(spark, tmp_path):
    large_record = make_response_record(b"<p>word" * 300_000)
    raw_records = [
        make_response_record(PAGE_HTML.encode()),
        make_response_record(bytes(range(256)) + b"\r\n\r\n", "Content-Type: a/b"),
        large_record,
    ]
    (tmp_path / "in").mkdir()
    gzip_members = [gzip.compress(raw + b"\r\n\r\n") for raw in raw_records]
    (tmp_path / "in/cut.warc.gz").write_bytes(
        b"".join(gzip_members) + gzip_members[2][:100]
    )
    (tmp_path / "in/plain.warc").write_bytes(
        b"junk\r\nmore junk\r\n" + raw_records[0] + b"\r\n\r\n"
    )
    records_df = warc.read_archives(spark, str(tmp_path / "in"))
    assert sorted(row.record or b"" for row in records_df.collect()) == sorted(
        [b"", b"", raw_records[0], *raw_records]
    )

    derived_df = derivatives.derive_records(
        add_conflicting_columns(records_df.drop("offset")).withColumn(
            "Content", F.lit(1)
        )
    )
    assert "Exchange" not in get_executed_plan(derived_df)
    texts = sorted(
        row.content for row in derived_df.filter("warc_type = 'conversion'").collect()
    )
    assert texts == [EXPECTED_TEXT, EXPECTED_TEXT, "\n".join(["word"] * 300_000)]
    assert derivatives.derive_records(records_df.limit(0)).count() == 0

    combined_df = records_df.select("record").union(derived_df.select("record"))
    warc.write_archives(combined_df, str(tmp_path / "out"), records_per_file=3)
    reloaded_df = warc.read_archives(spark, str(tmp_path / "out")).select("record")
    assert sorted(reloaded_df.collect()) == sorted(combined_df.dropna().collect())
