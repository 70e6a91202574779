"""Derives metadata and plain-text conversion records from WARC response records.

Both derived records name the response in ``WARC-Refers-To`` and repeat its address, date and payload
digest; the metadata record also holds the response's HTTP headers, the page's title and links, and the
conversion record's id. Ids follow from the response's id, so a repeated run derives the same records.
"""

from __future__ import annotations

import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from feedsmith.llm.batches import map_rows

HIDDEN = re.compile(r"<(script|style|template|noscript)\b.*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)", re.DOTALL | re.IGNORECASE)
BREAKS = re.compile(
    r"</?(?:p|div|br|li|ul|ol|tr|table|h[1-6]|title|section|article|header|footer|nav|pre|blockquote|hr)\b[^<>]*>",
    re.IGNORECASE,
)
TAG = re.compile(r"</?[A-Za-z!?][^<>]*>")
SPACES = re.compile(r"[^\S\n]+")
LINES = re.compile(r" ?\n[ \n]*")
# Tags end at the next one at the latest, so broken pages take no longer than others.
TITLE = re.compile(r"<title\b[^<>]*>", re.IGNORECASE)
TITLE_END = re.compile(r"</title", re.IGNORECASE)
LINK = re.compile(r"<a\b[^<>]*", re.IGNORECASE)
HREF = re.compile(r"""\bhref\s*=\s*["']?([^"'\s>]+)""", re.IGNORECASE)
CHARSET = re.compile(r"charset=[\"']?([\w-]+)", re.IGNORECASE)

# Content types of pages, and of other text that is kept as it is.
PAGES = ("", "text/html", "application/xhtml+xml")
TEXTS = re.compile(r"text/.*|application/(?:.*\+)?(?:xml|json)|application/(?:x-)?javascript")

COLUMNS = ("warc_type", "record_id", "refers_to", "target_uri", "block_digest", "payload_digest", "record")


class Response(NamedTuple):
    """A parsed response record; header names are in lower case."""

    headers: dict[str, str]
    status: str
    http_headers: list[tuple[str, str]]
    body: bytes


def header_lines(block: bytes) -> tuple[str, list[tuple[str, str]]]:
    """The first line and the named fields; a line that starts with a space continues the one before."""
    first, *lines = re.sub(rb"\r?\n[ \t]+", b" ", block).decode("utf-8", "replace").splitlines() or [""]
    return first, [(name.strip(), value.strip()) for name, sign, value in (x.partition(":") for x in lines) if sign]


def parse_response(record: bytes) -> Response | None:
    """The parts of a record, or None if it is no response record with an id."""
    head, gap, rest = record.partition(b"\r\n\r\n")
    version, fields = header_lines(head)
    headers = {name.lower(): value for name, value in fields}
    if not gap or not version.startswith("WARC/") or headers.get("warc-type") != "response" \
            or "warc-record-id" not in headers:
        return None
    size = headers.get("content-length", "")
    block = rest[:int(size)] if size.isdecimal() else rest.removesuffix(b"\r\n\r\n")
    http, _, body = block.partition(b"\r\n\r\n")
    return Response(headers, *header_lines(http), body)


def unchunked(body: bytes) -> bytes:
    """The data of a body sent in chunks, up to its end or the first broken chunk; any other body as it is."""
    parts, at = [], 0
    while (line := body.find(b"\r\n", at)) >= 0:
        size = body[at:line].partition(b";")[0].strip()
        if not re.fullmatch(rb"[0-9A-Fa-f]{1,15}", size):
            break
        parts.append(body[line + 2:line + 2 + int(size, 16)])
        at = line + 4 + int(size, 16)
        if not int(size, 16):
            break
    return b"".join(parts) if parts else body


def payload(response: Response) -> bytes | None:
    """The body without the codings that it was sent with; None if one of them is unknown."""
    fields = {name.lower(): value.lower() for name, value in response.http_headers}
    body = unchunked(response.body) if "chunked" in fields.get("transfer-encoding", "") else response.body
    for coding in reversed([c.strip() for c in fields.get("content-encoding", "").split(",")]):
        if coding in ("gzip", "x-gzip", "deflate"):
            if body[:2] == b"\x1f\x8b" or coding == "deflate":  # archives often store bodies decoded already
                body = inflated(body)
        elif coding not in ("", "identity"):
            return None
    return body


def inflated(body: bytes) -> bytes:
    """What can be read of compressed data, with or without its header."""
    for window in (47, -15):
        try:
            return zlib.decompressobj(window).decompress(body)
        except zlib.error:
            continue
    return b""


def response_text(response: Response) -> tuple[str | None, bool]:
    """The decoded body, None if it is no text, and whether it is a page."""
    content_type = next((v for name, v in response.http_headers if name.lower() == "content-type"), "")
    kind = content_type.partition(";")[0].strip().lower()
    body = payload(response)
    if body is None or kind not in PAGES and not TEXTS.fullmatch(kind) or not kind and b"\0" in body[:1024]:
        return None, False
    charset = CHARSET.search(content_type)
    try:
        return body.decode(charset[1] if charset else "utf-8", "replace"), kind in PAGES
    except LookupError:
        return body.decode("utf-8", "replace"), kind in PAGES


def page_fields(page: str) -> list[tuple[str, str]]:
    """The title and the distinct links of a page."""
    fields = []
    if (title := TITLE.search(page)) and (end := TITLE_END.search(page, title.end())):
        fields.append(("title", " ".join(html.unescape(page[title.end():end.start()]).split())))
    links = (HREF.search(tag[0]) for tag in LINK.finditer(page))
    return fields + [("outlink", html.unescape(link)) for link in dict.fromkeys(m[1] for m in links if m)]


def page_text(page: str) -> str:
    """The visible text, one line per block of the page."""
    text = TAG.sub("", BREAKS.sub("\n", HIDDEN.sub(" ", page)))
    return LINES.sub("\n", SPACES.sub(" ", html.unescape(text))).strip()


def digest(data: bytes) -> str:
    return f"sha256:{hashlib.sha256(data).hexdigest()}"


def derive(response: Response) -> Iterator[dict[str, object]]:
    """The metadata record of one response and, if it holds text, the conversion record."""
    source = response.headers["warc-record-id"]
    text, is_page = response_text(response)
    ids = {kind: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source} {kind}')}>" for kind in ("metadata", "conversion")}
    fields = [("http-status", response.status), *((f"http-header-{name.lower()}", v) for name, v in response.http_headers)]
    blocks = []
    if text is not None:
        fields += [*(page_fields(text) if is_page else ()), ("conversion", ids["conversion"])]
        blocks.append(("conversion", "text/plain; charset=utf-8", (page_text(text) if is_page else text).encode()))
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields).encode()
    source_digest = response.headers.get("warc-payload-digest") or digest(response.body)
    for kind, content_type, block in [("metadata", "application/warc-fields", lines), *blocks]:
        headers = {
            "WARC-Type": kind, "WARC-Record-ID": ids[kind], "WARC-Refers-To": source,
            "WARC-Target-URI": response.headers.get("warc-target-uri"), "WARC-Date": response.headers.get("warc-date"),
            "WARC-Refers-To-Payload-Digest": source_digest, "WARC-Block-Digest": digest(block), "Content-Type": content_type,
            "Content-Length": len(block),
        }
        head = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
        yield dict(zip(COLUMNS, (
            kind, ids[kind], source, headers["WARC-Target-URI"], headers["WARC-Block-Digest"], source_digest,
            f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n",
        ), strict=True))


def derived_records(responses: DataFrame, id_column: str = "page_id", record_column: str = "record") -> DataFrame:
    """The metadata and conversion record of every response record, each whole in ``record``.

    ``record_column`` holds whole WARC records (binary). Returns the id column, warc_type, record_id,
    refers_to, target_uri, block_digest, payload_digest (the response's) and record. NULL records and those
    that are no responses derive nothing; responses without text, such as images, derive no conversion record;
    chunked and compressed bodies are decoded; an empty page gives an empty text; long pages count whole; repeated rows give repeated
    records; a NULL id is kept; other columns are ignored.
    """
    kind = responses.schema[id_column].dataType.simpleString()

    def convert(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for start in range(0, batch.num_rows, 256):
            owners, rows = [], []
            for row, record in enumerate(batch.column(1)[start:start + 256].to_pylist(), start):
                if record is not None and (response := parse_response(record)) is not None:
                    derived = list(derive(response))
                    rows += derived
                    owners += [row] * len(derived)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owners, pa.int64())),
                 *(pa.array([r[c] for r in rows], pa.binary() if c == "record" else pa.string()) for c in COLUMNS)],
                [id_column, *COLUMNS],
            )

    return map_rows(
        responses.select(id_column, record_column), convert, f"`{id_column}` {kind}, warc_type string, record_id string, "
        "refers_to string, target_uri string, block_digest string, payload_digest string, record binary",
    )
