"""Build metadata (WAT) and plain-text (WET) derivatives from WARC response records."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kentro.llm.corpus import flat_map_rows
from kentro.llm.warc import (
    Headers,
    digest,
    format_record,
    matches_digest,
    parse_record,
    split_message,
)
from kentro.llm.web_pages import (
    Page,
    decode_text,
    parse_html,
    decode_chunked_body,
    decompress_payload,
)

_HTML_TYPES = ("text/html", "application/xhtml+xml")


class _DerivedRecord(NamedTuple):
    warc_type: str | None = None
    record_id: str | None = None
    refers_to: str | None = None
    concurrent_to: str | None = None
    target_uri: str | None = None
    date: str | None = None
    block_digest: str | None = None
    source_block_digest: str | None = None
    source_payload_digest: str | None = None
    problem: str | None = None
    record: bytes | None = None


_SCHEMA = ", ".join(
    [*(f"{name} string" for name in _DerivedRecord._fields[:-1]), "record binary"]
)


def build_derivatives(records: DataFrame) -> DataFrame:
    """Build linked derivative records for each response in ``record``, without a shuffle.

    A ``metadata`` record contains JSON with all of the response's WARC and HTTP headers, its
    declared and computed digests, and the page's title, meta tags and links. An HTML or text
    response also produces a ``conversion`` record with its full text, even if very long or empty.
    Both reference the response's id and keep its target URI and date. The metadata record
    references the conversion record through ``WARC-Concurrent-To``.

    Each output row has the new ``record``, its main headers as columns, the source digests, and any
    error in ``problem``. A null or malformed record produces a row with only ``problem`` set. A
    digest mismatch is reported, but the records are still built. A corrupt or truncated compressed
    body is reported and produces no conversion record. Other record types are skipped. New ids are
    derived from the response's id, so reruns and duplicate rows produce identical bytes. Other
    columns are ignored, and empty input produces empty output.
    """
    return flat_map_rows(
        records.select(F.col("record").cast("binary")), derive, _SCHEMA
    )


def derive(record: bytes | None) -> Iterator[_DerivedRecord]:
    """Yield the derivative rows for a single WARC record."""
    try:
        headers, block = parse_record(record or b"")
    except ValueError as error:
        yield _DerivedRecord(problem=str(error))
        return
    if headers.get("WARC-Type", "").lower() != "response":
        return
    if not headers.get("WARC-Record-ID"):
        yield _DerivedRecord(problem="no WARC-Record-ID")
        return

    base_row, payload_metadata, page = _analyze_response(headers, block)
    conversions = []
    if page:
        conversions = [
            _build_record(
                base_row, "conversion", "text/plain; charset=utf-8", page.text
            )
        ]
        base_row = base_row._replace(concurrent_to=conversions[0].record_id)
    envelope = {
        "Format": "WARC",
        "WARC-Header-Metadata": headers.as_json(),
        "Payload-Metadata": payload_metadata,
    }
    metadata_json = json.dumps(
        {"Envelope": envelope}, ensure_ascii=False, separators=(",", ":")
    )
    yield _build_record(base_row, "metadata", "application/json", metadata_json)
    yield from conversions


def _analyze_response(
    headers: Headers, block: bytes
) -> tuple[_DerivedRecord, dict, Page | None]:
    """Return the fields common to all derivatives, the payload metadata, and any parsed page."""
    if block.startswith(b"HTTP/"):
        status_line, http_headers, body = split_message(block)
    else:
        status_line = ""
        http_headers = Headers()
        body = block
    payload = decode_chunked_body(body, http_headers)
    block_digest = digest(block)
    payload_digest = digest(payload)
    declared_block_digest = headers.get("WARC-Block-Digest", block_digest)
    declared_payload_digest = headers.get("WARC-Payload-Digest", payload_digest)

    problems, page = [], None
    if _is_digest_mismatch(declared_block_digest, block_digest, block):
        problems.append("block digest mismatch")
    # Crawlers differ on whether the payload digest includes the transfer encoding, so accept both.
    if _is_digest_mismatch(declared_payload_digest, payload_digest, payload, body):
        problems.append("payload digest mismatch")
    try:
        page = _parse_page(
            payload,
            http_headers,
            (http_headers if status_line else headers).get("Content-Type", ""),
        )
    except ValueError as error:
        problems.append(str(error))

    response_metadata = {
        "Response-Message": dict(
            zip(("Version", "Status", "Reason"), status_line.split(None, 2))
        ),
        "Headers": http_headers.as_json(),
        "Entity-Length": len(payload),
        "Entity-Digest": payload_digest,
    }
    if page:
        head = {"Title": page.title, "Metas": page.metas}
        response_metadata["HTML-Metadata"] = {"Head": head, "Links": page.links}
    payload_metadata = {
        "Actual-Content-Length": len(block),
        "Block-Digest": block_digest,
        "HTTP-Response-Metadata": response_metadata,
    }
    base_row = _DerivedRecord(
        refers_to=headers.get("WARC-Record-ID"),
        target_uri=headers.get("WARC-Target-URI"),
        date=headers.get("WARC-Date"),
        source_block_digest=declared_block_digest,
        source_payload_digest=declared_payload_digest,
        problem="; ".join(problems) or None,
    )
    return base_row, payload_metadata, page


def _is_digest_mismatch(declared: str, computed: str, *contents: bytes) -> bool:
    return declared != computed and all(
        matches_digest(c, declared) is False for c in contents
    )


def _parse_page(
    payload: bytes, http_headers: Headers, content_type: str
) -> Page | None:
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in ("", "text/plain", *_HTML_TYPES):
        return None
    text = decode_text(decompress_payload(payload, http_headers), content_type)
    if media_type == "text/plain":
        return Page(text)
    return parse_html(text) if media_type or text.lstrip().startswith("<") else None


def _build_record(
    base_row: _DerivedRecord, warc_type: str, content_type: str, content: str
) -> _DerivedRecord:
    block = content.encode()
    record_id = (
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{base_row.refers_to}#{warc_type}').urn}>"
    )
    row = base_row._replace(
        warc_type=warc_type, record_id=record_id, block_digest=digest(block)
    )
    headers = {
        "WARC-Type": warc_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": row.date,
        "WARC-Target-URI": row.target_uri,
        "WARC-Refers-To": row.refers_to,
        "WARC-Concurrent-To": row.concurrent_to,
        "WARC-Block-Digest": row.block_digest,
        "Content-Type": content_type,
    }
    return row._replace(record=format_record(headers.items(), block))
