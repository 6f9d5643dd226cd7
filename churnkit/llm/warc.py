"""Derived records of web archives: metadata and plain text, linked to the responses they come from.

Each HTTP response gives a `metadata` record with its title, language, links, HTTP headers and digests,
and a `conversion` record with its text. Both name the response in WARC-Refers-To and keep its
target address and date, so a reader can go back to the source. Files follow WARC 1.1.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.words import slices

RESPONSE = "page_id {}, record_id string, target_uri string, warc_date string, http_headers string, payload string, payload_digest string"
DERIVED = (
    "page_id {}, record_type string, record_id string, refers_to string, target_uri string, warc_date string, content_type string, "
    "source_headers string, source_payload_digest string, block_digest string, content_length long, block string"
)
HTTP_HEADERS = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"

_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|title)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
_TITLE = re.compile(r"<title\b[^<>]*>(.*?)(?:</title|\Z)", re.S | re.I)
_LANGUAGE = re.compile(r"<html\b[^<>]*?\blang\s*=\s*[\"']?([A-Za-z-]+)", re.I)
_LINK = re.compile(r"<a\b[^<>]*?\bhref\s*=\s*(?:\"([^\"<>]*)\"|'([^'<>]*)'|([^\s\"'<>]+))", re.I)
#: The rest of a tag. A > in quotes doesn't end it, unless a quote is left open.
_REST = r"""(?:(?:[^<>"']|"[^"<]*"|'[^'<]*')*+>|[^<>]*>)"""
_BREAK = re.compile(r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre|section|table|td|th|tr|ul)\b" + _REST, re.I)
_TAG = re.compile(r"<[/!?A-Za-z]" + _REST)
_LINES = re.compile(r"\s*\n\s*")
#: Packed bytes that are read at once.
GZIP_BYTES = 1 << 16
_CHUNK = re.compile(rb"([0-9A-Fa-f]+)[^\r\n]*\r\n")
_CHARSET = re.compile(rb"charset\s*=\s*[\"']?([\w.:-]+)", re.I)
_BLANKS = re.compile(r"[^\S\n]+")


def digest(content: bytes) -> str:
    """A digest as WARC headers write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def record_id(*parts: str) -> str:
    """An id that is the same whenever the same record is built again."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(parts))}>"


def plain_text(page: str) -> str:
    """What a page shows: a line for each block, without scripts, styles, comments and its title."""
    shown = _TAG.sub("", _BREAK.sub("\n", _HIDDEN.sub(" ", page).replace("\n", " ")))
    return _LINES.sub("\n", _BLANKS.sub(" ", html.unescape(shown))).strip()


def metadata_fields(response: dict) -> str:
    """The block of a metadata record: one named field a line."""
    page = response["payload"]
    title = _TITLE.search(page)
    fields = [("title", _BLANKS.sub(" ", html.unescape(title[1]).replace("\n", " ")).strip() if title else ""), ("language", m[1] if (m := _LANGUAGE.search(page)) else "")]
    fields += [("source-payload-digest", response["payload_digest"])]
    fields += [("http-header", line) for line in response["http_headers"].split("\r\n") if line]
    fields += [("outlink", re.sub(r"\s+", " ", html.unescape(a or b or c))) for a, b, c in _LINK.findall(page)]
    return "".join(f"{name}: {value}\r\n" for name, value in fields if value)


def responses(pages: DataFrame, captured_at: str, page_id: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """Response records of stored pages; a null page is an empty payload, a null address stays null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "payload")):
            rows = list(zip(batch.column("page_id").to_pylist(), batch.column("target_uri").to_pylist(), batch.column("payload").to_pylist()))
            digests = [digest(payload.encode()) for *_, payload in rows]
            ids = [record_id("response", str(i), str(uri), captured_at, own) for (i, uri, _), own in zip(rows, digests)]
            heads = [HTTP_HEADERS.format(len(payload.encode())) for *_, payload in rows]
            columns = [batch.column("page_id"), pa.array(ids, pa.string()), batch.column("target_uri"), pa.array([captured_at] * len(rows), pa.string()), pa.array(heads, pa.string()), batch.column("payload"), pa.array(digests, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "record_id", "target_uri", "warc_date", "http_headers", "payload", "payload_digest"])

    chosen = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("target_uri"), F.coalesce(F.col(page), F.lit("")).alias("payload"))
    return chosen.mapInArrow(run, RESPONSE.format(pages.schema[page_id].dataType.simpleString()))


def _unchunked(body: bytes) -> bytes:
    """A body without the sizes of its chunks; as it is if it has none, as archives often store it."""
    parts, at = [], 0
    while m := _CHUNK.match(body, at):
        size = int(m[1], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[m.end() : m.end() + size])
        at = m.end() + size + 2
    return b"".join(parts) if parts and at >= len(body) else body


def _inflated(body: bytes) -> bytes:
    """A gzip or deflate body unpacked, as far as it goes; as it is if it is neither."""
    for bits in (47, -15):
        try:
            return zlib.decompressobj(bits).decompress(body)
        except zlib.error:
            pass
    return body


def http_message(block: bytes) -> tuple[str, bytes, str]:
    """Headers, payload and page of an HTTP response. The page is empty if it isn't text, or packed otherwise than by gzip or deflate."""
    head, _, body = block.partition(b"\r\n\r\n")
    head = head.decode("latin-1")
    fields = {name.strip().lower(): value.strip().lower() for name, _, value in (line.partition(":") for line in head.split("\r\n")[1:])}
    payload = _unchunked(body) if "chunked" in fields.get("transfer-encoding", "") else body
    kind, packed = fields.get("content-type", "text/html"), fields.get("content-encoding", "identity")
    if not re.match(r"text/|application/(xhtml|xml)", kind) or packed not in ("", "identity", "gzip", "x-gzip", "deflate"):
        return f"{head}\r\n\r\n", payload, ""
    page = payload if packed in ("", "identity") else _inflated(payload)
    charset = _CHARSET.search(kind.encode()) or _CHARSET.search(page[:1024])
    try:
        return f"{head}\r\n\r\n", payload, page.decode(charset[1].decode() if charset else "utf-8", "replace")
    except LookupError:  # no such character set
        return f"{head}\r\n\r\n", payload, page.decode("utf-8", "replace")


def archived(records: DataFrame) -> DataFrame:
    """Rows for `derive` of the HTTP responses among rows of `read`, with the ids, dates, headers and digests that they have.

    page_id is the record's id. A response without a payload digest gets that of its payload.
    """
    names = ["page_id", "record_id", "target_uri", "warc_date", "http_headers", "payload", "payload_digest"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for headers, block in zip(batch.column("headers"), batch.column("block")):
                fields, block = {name.lower(): value for name, value in headers.as_py()}, block.as_py()
                if fields.get("warc-type") == "response" and block.startswith(b"HTTP/"):
                    head, payload, page = http_message(block)
                    own = fields.get("warc-record-id")
                    row = [own, own, fields.get("warc-target-uri"), fields.get("warc-date"), head, page, fields.get("warc-payload-digest") or digest(payload)]
                    yield pa.RecordBatch.from_arrays([pa.array([x], pa.string()) for x in row], names)

    return records.select("headers", "block").mapInArrow(run, RESPONSE.format("string"))


def derive(found: DataFrame) -> DataFrame:
    """Two rows for each response: its metadata record and its conversion record, both complete."""
    kind = found.schema["page_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "payload")):
            rows = []
            for response in batch.to_pylist():
                for record_type, content_type, block in (("metadata", "application/warc-fields", metadata_fields(response)), ("conversion", "text/plain; charset=utf-8", plain_text(response["payload"]))):
                    content = block.encode()
                    rows.append({
                        "page_id": response["page_id"], "record_type": record_type, "record_id": record_id(record_type, response["record_id"]), "refers_to": response["record_id"],
                        "target_uri": response["target_uri"], "warc_date": response["warc_date"], "content_type": content_type, "source_headers": response["http_headers"],
                        "source_payload_digest": response["payload_digest"], "block_digest": digest(content), "content_length": len(content), "block": block,
                    })
            names = [c.split()[0] for c in DERIVED.split(", ")]
            kinds = [batch.schema.field("page_id").type, *[pa.string()] * 9, pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], k) for n, k in zip(names, kinds)], names)

    return found.select("page_id", "record_id", "target_uri", "warc_date", "http_headers", "payload", "payload_digest").mapInArrow(run, DERIVED.format(kind))


def write(records: DataFrame, path: str) -> None:
    """Write rows of `derive` as a folder of gzipped WARC files, in parallel; the folder must not exist."""
    named = [("WARC-Type", "record_type"), ("WARC-Record-ID", "record_id"), ("WARC-Refers-To", "refers_to"), ("WARC-Target-URI", "target_uri"), ("WARC-Date", "warc_date"), ("WARC-Block-Digest", "block_digest"), ("Content-Type", "content_type"), ("Content-Length", "content_length")]
    lines = [F.concat(F.lit(f"{name}: "), F.col(column).cast("string"), F.lit("\r\n")) for name, column in named]  # a null field has no line
    record = F.concat(F.lit("WARC/1.1\r\n"), F.concat_ws("", *lines), F.lit("\r\n"), F.col("block"))
    records.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def unpacked(content: bytes) -> bytes:
    """The content of all gzip members of a file, up to the first one that is damaged or cut off and what can be read of that."""
    pieces, at = [], 0
    while content[at : at + 2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        while not member.eof and at < len(content):
            part = content[at : at + GZIP_BYTES]
            try:
                pieces.append(member.decompress(part))
            except zlib.error:
                return b"".join(pieces)
            at += len(part) - len(member.unused_data)
    return b"".join(pieces)


def parse(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of a WARC file, gzipped or not.

    A record without a readable length is left out, and so is one that the end of the file cuts off.
    """
    content = unpacked(content) if content[:2] == b"\x1f\x8b" else content
    at = 0
    while (at := content.find(b"WARC/", at)) >= 0 and (end := content.find(b"\r\n\r\n", at)) >= 0:
        lines = content[at:end].decode(errors="replace").split("\r\n")[1:]
        headers = {name: value.strip() for name, _, value in (line.partition(":") for line in lines)}
        length = headers.get("Content-Length", "")
        at = end + 4 + (int(length) if length.isdecimal() else 0)
        if length.isdecimal() and at <= len(content):
            yield headers, content[end + 4 : at]


def read(spark: SparkSession, path: str) -> DataFrame:
    """Records of the WARC files under `path`: (headers, block). A task holds one file at a time; the format advises 1 GB a file."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                for headers, block in parse(content.as_py()):
                    yield pa.RecordBatch.from_arrays([pa.array([list(headers.items())], pa.map_(pa.string(), pa.string())), pa.array([block], pa.binary())], ["headers", "block"])

    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("content").mapInArrow(run, "headers map<string,string>, block binary")
