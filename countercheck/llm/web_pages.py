"""Decode HTTP response bodies and extract a page's plain text, title, meta tags and links."""

import codecs
import html
import re
import zlib
from collections.abc import Mapping
from typing import NamedTuple

_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
_CHUNK_SIZE = re.compile(rb"\s*([0-9a-fA-F]+)[^\n]*\n")

# Possessive quantifiers never backtrack and unclosed markup matches to the end of the input, so
# malformed pages parse in linear time.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|template)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    rf"|(/?[a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    r"|[!?][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)

# Tags that start a new line, and the URL attribute of each tag that links to another resource.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br dd div dl dt figcaption figure footer form h1 h2 h3 "
    "h4 h5 h6 header hr li main nav ol option p pre section table td th title tr ul".split()
)
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "iframe": "src",
    "img": "src",
}


class Page(NamedTuple):
    text: str
    title: str | None
    metas: list[dict[str, str]]
    links: list[dict[str, str]]


def decode_http_body(body: bytes, headers: Mapping[str, str], max_bytes: int) -> bytes:
    """Dechunk and decompress a body. Raises ValueError if decompression fails or exceeds `max_bytes`."""
    if "chunked" in headers.get("transfer-encoding", "").lower() and _CHUNK_SIZE.match(
        body
    ):
        body = _decode_chunked(body)
    encoding = headers.get("content-encoding", "").lower()
    if encoding in ("", "identity") or not body:
        return body
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"unsupported content encoding {encoding}")
    # Servers send deflate data with a gzip header, a zlib header or no header.
    for wbits in (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS):
        decompressor = zlib.decompressobj(wbits)
        try:
            decompressed = decompressor.decompress(body, max_bytes + 1)
        except zlib.error:
            continue
        if len(decompressed) > max_bytes:
            raise ValueError(f"the payload unpacks to more than {max_bytes} bytes")
        if decompressor.eof:
            return decompressed
    raise ValueError("the compressed payload is damaged")


def decode(body: bytes, content_type: str) -> str:
    """Decode to text, trying the BOM, header charset, page charset, UTF-8, then Windows-1252."""
    bom_encodings = [
        name for bom, name in _BYTE_ORDER_MARKS.items() if body.startswith(bom)
    ]
    declared_charsets = _CHARSET.findall(content_type.encode()) + _CHARSET.findall(
        body[:1024]
    )
    for encoding in (*bom_encodings, *map(bytes.decode, declared_charsets), "utf-8"):
        try:
            return body.decode(encoding)
        except (LookupError, UnicodeError):
            continue
    return body.decode("cp1252", errors="replace")


def parse_page(markup: str) -> Page:
    """Extract the page's metadata and visible text, one line per block with whitespace collapsed."""
    tokens = _MARKUP.split(markup)
    lines = [[tokens[0]]]
    title = None
    metas = []
    links = []
    for tag, attributes, text in zip(tokens[2::4], tokens[3::4], tokens[4::4]):
        tag = (tag or "").lower()
        if tag.lstrip("/") in _BLOCK_TAGS:
            lines.append([])
        lines[-1].append(text)
        if tag == "title" and title is None:
            title = _normalize_text(text)
        elif tag == "meta":
            metas.append(_parse_attributes(attributes))
        elif (name := _LINK_ATTRIBUTES.get(tag)) and (
            url := _parse_attributes(attributes).get(name)
        ):
            links.append({"path": f"{tag.upper()}@/{name}", "url": url})
    normalized_lines = (_normalize_text(line) for line in map("".join, lines) if line)
    return Page("\n".join(filter(None, normalized_lines)), title, metas, links)


def _decode_chunked(body: bytes) -> bytes:
    chunks, position = [], 0
    while (size_match := _CHUNK_SIZE.match(body, position)) and (
        size := int(size_match[1], 16)
    ):
        position = min(size_match.end() + size, len(body))
        chunks.append(body[size_match.end() : position])
    return b"".join(chunks)


def _parse_attributes(text: str) -> dict[str, str]:
    matches = _ATTRIBUTE.findall(text)
    return {
        name.lower(): html.unescape("".join(value_groups))
        for name, *value_groups in matches
    }


def _normalize_text(text: str) -> str:
    return " ".join(html.unescape(text).split())
