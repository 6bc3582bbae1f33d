"""Derive metadata and plain-text records from archived web responses.

Each response gives a metadata record (title, language, links) and a conversion record (its text). Both
refer to the response and keep its address, date and digests, so the three can be joined again.
"""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import sys
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import urljoin

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Executors get this module's functions with the job and need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECORDS = "record_id string, warc_type string, refers_to string, headers map<string,string>, block string"
# Response headers that derived records repeat.
KEPT_HEADERS = ("WARC-Target-URI", "WARC-Date", "WARC-IP-Address", "WARC-Warcinfo-ID")

# Comments, and elements whose content isn't shown; the first group is such an element's start tag after "<".
HIDDEN = re.compile(r"<(?:!--.*?(?:-->|$)|((script|style|noscript|template)\b[^>]*>?).*?(?:</\2\s*>|$))", re.S | re.I)
BLOCK = re.compile(r"</?(?:p|div|br|h[1-6]|li|ul|ol|tr|table|article|section|header|footer|nav|main|aside|title|head|body|pre|blockquote|hr|dd|dt|dl|form|figure|figcaption)\b[^>]*>", re.I)
TAG = re.compile(r"<(?:/?[a-zA-Z][^>]*|![^>]*|\?[^>]*)(?:>|$)")
TITLE = re.compile(r"<title\b[^>]*>(.*?)</title", re.S | re.I)
LANGUAGE = re.compile(r"<html\b[^>]*?\blang\s*=\s*[\"']?([\w-]+)", re.I)
LINKING = {"a": "href", "link": "href", "img": "src", "script": "src", "iframe": "src"}
# A start tag's name and attributes; a quoted value may hold ">".
LINK_TAG = re.compile(rf"<({'|'.join(LINKING)})(?=[\s/>])((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)", re.I)
ATTRIBUTE = re.compile(r"([^\s\"'>/=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
CHARSET = re.compile(rb"charset\s*=\s*[\"']?([\w.:-]+)", re.I)


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_response(block: bytes) -> tuple[str, dict[str, str], bytes]:
    """Status line, headers by lower-case name, and body; a block without a head is all body."""
    head, gap, body = block.partition(b"\r\n\r\n")
    if not gap or not head.startswith(b"HTTP/"):
        return "", {}, block
    status, *lines = head.decode("latin-1").split("\r\n")
    return status, {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}, body


def unchunked(body: bytes) -> bytes:
    """A chunked body in one piece. What isn't cut into chunks, as some archives store it, stays as it is."""
    parts, at = [], 0
    while at < len(body):
        end = body.find(b"\r\n", at, at + 1000)
        size = re.fullmatch(rb"\s*([0-9a-fA-F]{1,15})\s*(?:;.*)?", body[at:end], re.S) if end >= 0 else None
        if not size:
            return b"".join(parts) if parts else body
        length = int(size[1], 16)
        if not length:
            break
        parts.append(body[end + 2:end + 2 + length])
        at = end + 4 + length
    return b"".join(parts)


def unpacked(body: bytes, coding: str) -> bytes:
    """A body without its content codings, the last one first: gzip and deflate.

    Of a damaged body, what comes before the damage is kept. A body that was stored unpacked stays as it is; one in
    another coding is lost, as nothing can read it.
    """
    for name in reversed([c.strip().lower() for c in coding.split(",")]):
        if name in ("gzip", "x-gzip"):
            body = _inflated(body, 31) if body[:2] == b"\x1f\x8b" else body
        elif name == "deflate":
            # Some servers leave out the two bytes that should come first.
            body = _inflated(body, 15) or _inflated(body, -15) or body
        elif name not in ("", "identity"):
            return b""
    return body


def _inflated(data: bytes, window: int) -> bytes:
    parts = []
    while data:
        member = zlib.decompressobj(window)
        try:
            for at in range(0, len(data), 1 << 16):
                parts.append(member.decompress(data[at:at + (1 << 16)]))
                if member.eof:
                    break
        except zlib.error:
            break
        if not member.eof:
            break
        data = member.unused_data + data[at + (1 << 16):]
    return b"".join(parts)


def links_of(page: str) -> list[tuple[str, str, str]]:
    """(tag, attribute, address) of a page's links, in order."""
    found = []
    for tag, attributes in LINK_TAG.findall(HIDDEN.sub(lambda hidden: "<" + hidden[1] if hidden[1] else "", page)):
        wanted = LINKING[tag.lower()]
        value = next((a or b or c for name, a, b, c in ATTRIBUTE.findall(attributes) if name.lower() == wanted), "")
        if value.strip():
            found.append((tag.lower(), wanted, html.unescape(value).strip()))
    return found


def decoded(body: bytes, content_type: str) -> str:
    """The body as text, by the charset of its header, its first bytes, or UTF-8."""
    named = CHARSET.search(content_type.encode("latin-1", "ignore")) or CHARSET.search(body[:2048])
    try:
        return body.decode(named[1].decode() if named else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def plain_text(page: str) -> str:
    """The visible text of a page: one line for each block, without blank lines."""
    text = html.unescape(TAG.sub("", BLOCK.sub("\n", HIDDEN.sub(" ", page))))
    return "\n".join(line for line in (" ".join(line.split()) for line in text.split("\n")) if line)


def derive_records(responses: DataFrame) -> DataFrame:
    """Two records for each response: ``metadata`` (JSON) and ``conversion`` (text).

    ``responses`` needs record_id (string), headers (a map of WARC headers) and block (binary: the HTTP response with
    its head). The result has record_id, warc_type, refers_to (the response's record_id), headers and block. headers repeat the response's address,
    date and payload digest (computed where missing, kept as WARC-Refers-To-Payload-Digest), and give the new block's own digest and length.
    Chunked, gzip and deflate bodies are decoded first; the digest is that of the body without its chunks.

    Derived ids depend only on the response's id and the type, so reruns agree. A response that isn't HTML or text has an empty conversion. A null
    or empty block gives an empty conversion, too; a row without record_id gives records that refer to nothing. Rows given twice give records twice.
    """
    def derive(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for record_id, headers, block in zip(batch["record_id"], batch["headers"], batch["block"]):
                source, (status, fields, body) = dict(headers or {}), split_response(block or b"")
                if "chunked" in fields.get("transfer-encoding", "").lower():
                    body = unchunked(body)
                content = unpacked(body, fields.get("content-encoding", ""))
                kind, address = fields.get("content-type", ""), source.get("WARC-Target-URI") or ""
                page = decoded(content, kind) if not kind or re.match(r"text/|application/(xhtml|xml|json)", kind, re.I) else ""
                is_page = "html" in kind.lower() or page[:512].lstrip()[:1] == "<"
                links = links_of(page) if is_page else []
                title, language = (TITLE.search(page), LANGUAGE.search(page)) if is_page else (None, None)
                metadata = {"status": status, "headers": fields, "title": " ".join(html.unescape(title[1]).split()) if title else None,
                            "language": language[1] if language else None, "links": [{"path": f"{t}@{n}", "url": _absolute(address, u)} for t, n, u in links]}
                common = {k: source[k] for k in KEPT_HEADERS if source.get(k)}
                common["WARC-Refers-To-Payload-Digest"] = source.get("WARC-Payload-Digest") or digest(body)
                if pd.notna(record_id):
                    common["WARC-Refers-To"] = record_id
                for warc_type, content_type, text in (("metadata", "application/json", json.dumps(metadata, ensure_ascii=False, sort_keys=True)),
                                                      ("conversion", "text/plain", plain_text(page) if is_page else page)):
                    data = text.encode("utf-8", "replace")
                    own = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_id} {warc_type}')}>"
                    rows.append((own, warc_type, record_id, common | {"WARC-Type": warc_type, "WARC-Record-ID": own, "Content-Type": content_type,
                                                                      "WARC-Block-Digest": digest(data), "Content-Length": str(len(data))}, data.decode()))
            yield pd.DataFrame(rows, columns=["record_id", "warc_type", "refers_to", "headers", "block"])

    return responses.select("record_id", "headers", "block").mapInPandas(derive, RECORDS)


def _absolute(base: str, link: str) -> str:
    try:
        return urljoin(base, link)
    except ValueError:
        return link
