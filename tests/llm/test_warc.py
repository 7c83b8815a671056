"""All records, addresses and corrupted inputs in this file are synthetic test data."""

import gzip
import hashlib
import json
import time
import zlib
from collections import Counter

import pyarrow as pa
import pytest
import zstandard
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kentro.llm import web_pages
from kentro.llm.derivatives import build_derivatives, derive
from kentro.llm.warc import digest, format_record, parse_record, read_warc, write_warc
from kentro.llm.web_pages import parse_html

PAGE_HTML = (
    '<!DOCTYPE html><title>Caf&eacute;  list</title><meta name="robots" content=none>'
    '<style>p{}</style><script>x="</p>"</script><!-- <p>hidden -->'
    '<P>One <b>bold</b>er\n line<br>1 < 2 <a title="a>b" href="/x?a=1&amp;copy=2">größer</a>'
)
EXPECTED_TEXT = "Café list\nOne bolder line\n1 < 2 größer"
MARKUP_FRAGMENTS = [*"<>/='\" a-!&#9;", "script", "title", "meta", "<a href"]


def _build_response_record(
    body=PAGE_HTML.encode(),
    http_headers="Content-Type: text/html",
    name="1",
    **overrides,
):
    block = (
        f"HTTP/1.1 200 OK\r\nSet-Cookie: a\r\nSet-Cookie: b\r\n{http_headers}\r\n\r\n".encode()
        + body
    )
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:example:{name}>",
        "WARC-Date": "2020-02-03T04:05:06Z",
        "WARC-Target-URI": "https://example.org/ü",
        "WARC-IP-Address": "192.0.2.1",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
    }
    return format_record((headers | overrides).items(), block)


def _text(record):
    return parse_record(list(derive(record))[1].record)[1].decode()


def test_digest_is_base32_sha1():
    assert digest(b"") == "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def test_derivatives_reference_response_and_preserve_headers():
    source_headers, _ = parse_record(_build_response_record())
    metadata, conversion = derive(_build_response_record())
    for row in (metadata, conversion):
        headers, block = parse_record(row.record)
        assert headers.get("WARC-Refers-To") == row.refers_to == "<urn:example:1>"
        assert headers.get("WARC-Block-Digest") == row.block_digest == digest(block)
        for name in ("WARC-Date", "WARC-Target-URI"):
            assert headers.get(name) == source_headers.get(name)
        assert (row.source_block_digest, row.problem) == (
            source_headers.get("WARC-Block-Digest"),
            None,
        )
    headers, block = parse_record(metadata.record)
    assert (
        headers.get("WARC-Concurrent-To") == conversion.record_id != metadata.record_id
    )

    envelope = json.loads(block)["Envelope"]
    response = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert envelope["WARC-Header-Metadata"] == dict(source_headers)
    assert response["Headers"] == {
        "Set-Cookie": ["a", "b"],
        "Content-Type": "text/html",
    }
    assert response["Entity-Digest"] == digest(PAGE_HTML.encode())
    assert response["HTML-Metadata"] == {
        "Head": {
            "Title": "Café list",
            "Metas": [{"name": "robots", "content": "none"}],
        },
        "Links": [{"path": "A@/href", "url": "/x?a=1&copy=2"}],
    }


def _compress_brotli(body):
    return pa.compress(body, "brotli", asbytes=True)


def _compress_in_two_parts(compress, body):
    return compress(body[:30]) + compress(body[30:])


COMPRESSORS = {
    "gzip": gzip.compress,
    "deflate": zlib.compress,
    "zstd": zstandard.compress,
    "br": _compress_brotli,
}


def _encode_chunked(body):
    return b"".join(
        b"%x;x=y\r\n%s\r\n" % (len(chunk), chunk)
        for chunk in (body[:30], body[30:], b"")
    )


@pytest.mark.parametrize(
    "http, body",
    [
        ("Server: untyped", PAGE_HTML.encode()),
        (
            "content-type: text/html;\r\n charset=ISO-8859-1",
            PAGE_HTML.encode("latin-1"),
        ),
        ("Content-Type: text/html; charset=nonsense", PAGE_HTML.encode()),
        (
            "Content-Type: text/html",
            b"<meta charset='cp1252'>" + PAGE_HTML.encode("cp1252"),
        ),
        ("Content-Type: text/html", PAGE_HTML.encode("utf-16")),
        ("Content-Type: text/plain", EXPECTED_TEXT.encode()),
        ("Content-Encoding: deflate", zlib.compress(PAGE_HTML.encode())),
        ("Content-Encoding: deflate", zlib.compress(PAGE_HTML.encode(), wbits=-15)),
        ("Content-Encoding: zstd", zstandard.compress(PAGE_HTML.encode())),
        (
            "Content-Encoding: zstd",
            _compress_in_two_parts(zstandard.compress, PAGE_HTML.encode()),
        ),
        (
            "Content-Encoding: gzip",
            _compress_in_two_parts(gzip.compress, PAGE_HTML.encode()),
        ),
        ("Content-Encoding: x-gzip", gzip.compress(PAGE_HTML.encode()) + b"\r\n"),
        ("Content-Encoding: br", _compress_brotli(PAGE_HTML.encode())),
        (
            "Content-Encoding: GZIP, br",
            _compress_brotli(gzip.compress(PAGE_HTML.encode())),
        ),
        (
            "Content-Encoding: br\r\nContent-Encoding: gzip",
            gzip.compress(_compress_brotli(PAGE_HTML.encode())),
        ),
        (
            "Content-Encoding: gzip\r\nTransfer-Encoding: chunked",
            _encode_chunked(gzip.compress(PAGE_HTML.encode())),
        ),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_decodes_http_encodings_and_charsets(http, body):
    assert _text(_build_response_record(body, http)) == EXPECTED_TEXT


@pytest.mark.parametrize(
    "record, types, problem",
    [
        (None, [None], "not a WARC record"),
        (_build_response_record()[:-20], [None], "truncated block"),
        (b"WARC/1.0\r\nContent-Length: -1\r\n\r\n", [None], "no valid Content-Length"),
        (
            _build_response_record(**{"WARC-Record-ID": None}),
            [None],
            "no WARC-Record-ID",
        ),
        (_build_response_record(**{"WARC-Type": "request"}), [], None),
        (
            _build_response_record(b"\x89PNG", "Content-Type: image/png"),
            ["metadata"],
            None,
        ),
        (
            _build_response_record(b"oops", "Content-Encoding: gzip"),
            ["metadata"],
            "damaged gzip body",
        ),
        (
            _build_response_record(b"oops", "Content-Encoding: x"),
            ["metadata"],
            "unsupported Content-Encoding x",
        ),
        (
            _build_response_record().replace(b"One", b"Two"),
            ["metadata", "conversion"],
            "block digest mismatch",
        ),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_record_errors(record, types, problem):
    assert [(row.warc_type, row.problem) for row in derive(record)] == [
        (t, problem) for t in types
    ]


@pytest.mark.parametrize("coding", COMPRESSORS)
def test_rejects_body_exceeding_decompressed_size_limit(monkeypatch, coding):
    monkeypatch.setattr(web_pages, "MAX_BODY_BYTES", 100)
    (row,) = derive(
        _build_response_record(
            COMPRESSORS[coding](b" " * 101), f"Content-Encoding: {coding}"
        )
    )
    assert row.problem == "body expands beyond 100 bytes"


@pytest.mark.parametrize("coding", COMPRESSORS)
def test_detects_truncated_compressed_body(coding):
    (row,) = derive(
        _build_response_record(
            COMPRESSORS[coding](PAGE_HTML.encode())[:-20], f"Content-Encoding: {coding}"
        )
    )
    assert row.problem == f"damaged {coding} body"


@pytest.mark.parametrize("coding", COMPRESSORS)
def test_fully_decompresses_large_body(coding):
    text = "word " * 700_000
    http_headers = f"Content-Type: text/plain\r\nContent-Encoding: {coding}"
    assert (
        _text(_build_response_record(COMPRESSORS[coding](text.encode()), http_headers))
        == text
    )


def test_decompresses_multi_member_gzip_in_linear_time():
    record = _build_response_record(
        gzip.compress(b"a") * 200_000, "Content-Encoding: gzip"
    )
    start_time = time.process_time()
    assert [row.problem for row in derive(record)] == [None]
    assert time.process_time() - start_time < 5


@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS)).map("".join))
def test_parses_malformed_markup(markup):
    assert _text(_build_response_record(markup.encode())) == parse_html(markup).text


@pytest.mark.parametrize(
    "unit", ["<", "<a ", "<a b='", "<!--", "<script>", "<title", "&#1", "<a b "]
)
def test_parses_adversarial_markup_in_linear_time(unit):
    start_time = time.process_time()
    parse_html(unit * 100_000)
    assert time.process_time() - start_time < 2


def test_edge_case_records_round_trip_through_warc_files(spark, table, tmp_path):
    long_page = _build_response_record(b"<p>word " * 200_000, name="long")
    records = [
        _build_response_record(),
        _build_response_record(),
        _build_response_record(b"", name="empty"),
        long_page,
        None,
        b"",
    ]
    source_df = table(zip(records), "record binary").withColumn("problem", F.lit(1))
    derived_df = build_derivatives(source_df)
    expected = [row for record in records for row in derive(record)]
    assert Counter(map(tuple, derived_df.collect())) == Counter(expected)
    assert _text(long_page).count("word") == 200_000

    index = write_warc(
        derived_df.withColumn("offset", F.lit("mine")), f"{tmp_path}/a b"
    ).collect()
    stored_records = [
        row.record for row in read_warc(spark, f"{tmp_path}/a b/data").collect()
    ]
    assert Counter(stored_records) == Counter(
        row.record for row in expected if row.record
    )
    assert [entry.problem for entry in index if not entry.length] == [
        "not a WARC record"
    ] * 2
    for entry in (entry for entry in index if entry.length):
        gzip_member = (tmp_path / "a b/data" / entry.file).read_bytes()[entry.offset :][
            : entry.length
        ]
        assert (
            parse_record(gzip.decompress(gzip_member))[0].get("WARC-Record-ID")
            == entry.record_id
        )


def test_recovers_records_from_corrupt_files(spark, tmp_path):
    nested_record = _build_response_record(
        _build_response_record(name="inner"), "Content-Type: application/warc"
    )
    (tmp_path / "plain.warc").write_bytes(
        nested_record
        + b"stray\n"
        + _build_response_record()
        + _build_response_record()[:-20]
    )
    (tmp_path / "zipped.warc.gz").write_bytes(
        gzip.compress(nested_record) + gzip.compress(nested_record)[:12]
    )
    actual = [row.record for row in sorted(read_warc(spark, str(tmp_path)).collect())]
    assert actual == [
        nested_record,
        b"stray\n",
        _build_response_record(),
        _build_response_record()[:-20],
        nested_record,
        None,
    ]


def test_empty_input_returns_empty_index(table, tmp_path):
    assert write_warc(
        build_derivatives(table([], "record binary")), f"{tmp_path}/out"
    ).isEmpty()
