"""Decode HTTP response bodies and extract a page's text, title and links."""

from __future__ import annotations

import codecs
import html
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa

from kentro.llm.warc import GZIP_MAGIC, Headers

# Reject bodies that decompress beyond this size, since a few could exhaust a task's memory.
MAX_BODY_BYTES = 256 << 20
_STEP_BYTES = 1 << 13

# Content encodings handled by zlib, and the Arrow codec names for the others.
_ZLIB_CODINGS = ("gzip", "x-gzip", "deflate")
_ARROW_CODECS = {"br": "brotli", "zstd": "zstd"}

# Elements that start a new line, and the URL attribute of each linking element.
_BLOCKS = frozenset(
    "address article aside blockquote body br caption dd details div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary "
    "table td th tr ul".split()
)
_LINKS = {
    "a": "href",
    "area": "href",
    "base": "href",
    "form": "action",
    "iframe": "src",
    "img": "src",
    "link": "href",
    "script": "src",
}

# Every alternative can also stop at end of input, so malformed markup cannot cause backtracking.
_INSIDE_TAG = r"""(?:[^>=]++|=\s*+"[^"]*+"?|=\s*+'[^']*+'?|=)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        !--(?:[^-]++|-(?!->))*+(?:-->)?
      | (?P<raw>script|style|title|template)(?=[\s/>])(?P<raw_inside>{_INSIDE_TAG})>?
        (?P<content>(?:[^<]++|<(?!/(?P=raw)[\s/>]))*+)(?:<[^>]*+>?)?
      | (?P<closing>/)?(?P<name>[a-z][^\s/>]*+)(?P<inside>{_INSIDE_TAG})>?
      | [!?/][^>]*+>?
    )""",
    re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE | re.ASCII)
_CHUNK_SIZE = re.compile(rb"\s{0,2}([0-9a-fA-F]{1,12})[ \t]*(?:;[^\n]*)?\r?\n")
_ENDLESS_NUMBER = re.compile(r"&#[0-9]{32,};?")
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}


@dataclass
class Page:
    text: str = ""
    title: str | None = None
    metas: list[dict[str, str]] = field(default_factory=list)
    links: list[dict[str, str]] = field(default_factory=list)


def decode_chunked_body(body: bytes, headers: Headers) -> bytes:
    """Decode chunked transfer encoding, if present. Crawlers often dechunk but keep the header."""
    if "chunked" not in headers.get(
        "Transfer-Encoding", ""
    ).lower() or not _CHUNK_SIZE.match(body):
        return body
    chunks, position = [], 0
    while (match := _CHUNK_SIZE.match(body, position)) and (size := int(match[1], 16)):
        position = match.end() + size
        chunks.append(body[match.end() : position])
    return b"".join(chunks)


def decompress_payload(payload: bytes, headers: Headers) -> bytes:
    """Fully decompress a payload per its Content-Encoding. Raise ``ValueError`` on failure."""
    encodings = re.findall(
        r"[^\s,]+", ",".join(headers.get_all("Content-Encoding")).lower()
    )
    for encoding in reversed(encodings):
        if payload and encoding != "identity":
            payload = _decompress(payload, encoding)
    return payload


def _decompress(payload: bytes, encoding: str) -> bytes:
    if encoding in _ZLIB_CODINGS:
        chunks = _iter_inflated_chunks(
            payload, encoding == "deflate" and payload[0] & 0x0F != zlib.DEFLATED
        )
    elif encoding in _ARROW_CODECS:
        stream = pa.CompressedInputStream(
            pa.BufferReader(payload), _ARROW_CODECS[encoding]
        )
        chunks = iter(lambda: stream.read(_STEP_BYTES), b"")
    else:
        raise ValueError(f"unsupported Content-Encoding {encoding}")
    content = bytearray()
    try:
        for chunk in chunks:
            content += chunk
            if len(content) > MAX_BODY_BYTES:
                raise ValueError(f"body expands beyond {MAX_BODY_BYTES} bytes")
    except (zlib.error, OSError, EOFError) as error:
        raise ValueError(f"damaged {encoding} body") from error
    return bytes(content)


def _iter_inflated_chunks(payload: bytes, is_raw_deflate: bool) -> Iterator[bytes]:
    """Decompress each gzip member in turn, ignoring trailing bytes as some servers add padding."""
    position = 0
    while not position or payload.startswith(GZIP_MAGIC, position):
        decompressor = zlib.decompressobj(
            -zlib.MAX_WBITS if is_raw_deflate else zlib.MAX_WBITS | 32
        )
        while not decompressor.eof:
            if not (chunk := payload[position : position + _STEP_BYTES]):
                raise EOFError
            yield decompressor.decompress(chunk)
            position += len(chunk) - len(decompressor.unused_data)


def decode_text(content: bytes, content_type: str) -> str:
    """Decode using the BOM, the header charset, an in-page declaration or UTF-8, in that order."""
    bom_charsets = [
        name for bom, name in _BYTE_ORDER_MARKS.items() if content.startswith(bom)
    ]
    declared_charsets = _CHARSET.findall(
        f"{content_type} {content[:1024].decode('latin-1')}"
    )
    for charset in [*bom_charsets, *declared_charsets]:
        try:
            return content.decode(charset, "replace").encode(errors="replace").decode()
        except (LookupError, UnicodeError):
            continue
    return content.decode(errors="replace")


def parse_html(markup: str) -> Page:
    """Extract the title, visible text, meta tags and links from HTML.

    The text is the title followed by one line per block, without scripts, styles or comments.
    """
    page, lines, position = Page(), [[]], 0
    for tag in _MARKUP.finditer(markup):
        lines[-1].append(_unescape_entities(markup[position : tag.start()]))
        position = tag.end()
        name = (tag["name"] or tag["raw"] or "").lower()
        if name in _BLOCKS:
            lines.append([])
        elif name == "title" and tag["raw"] and page.title is None:
            page.title = " ".join(_unescape_entities(tag["content"]).split())
        elif (name in _LINKS or name == "meta") and not tag["closing"]:
            attributes = _parse_attributes(tag["inside"] or tag["raw_inside"] or "")
            if name == "meta":
                page.metas.append(attributes)
            elif url := attributes.get(_LINKS[name]):
                page.links.append(
                    {"path": f"{name.upper()}@/{_LINKS[name]}", "url": url}
                )
    lines[-1].append(_unescape_entities(markup[position:]))
    visible_lines = (" ".join("".join(parts).split()) for parts in lines)
    page.text = "\n".join(filter(None, [page.title, *visible_lines]))
    return page


def _parse_attributes(attribute_text: str) -> dict[str, str]:
    """Parse attributes, keeping the first of any duplicates. Entities require a semicolon."""
    attributes = {}
    for name, *value_groups in _ATTRIBUTE.findall(attribute_text):
        value = re.sub(
            r"&#?\w+;",
            lambda entity: _unescape_entities(entity[0]),
            "".join(value_groups),
        )
        attributes.setdefault(name.lower(), value)
    return attributes


def _unescape_entities(text: str) -> str:
    return html.unescape(_ENDLESS_NUMBER.sub("\ufffd", text)) if "&" in text else text
