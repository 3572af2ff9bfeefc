"""Metadata and plain-text records derived from WARC responses.

Each response record gives a `metadata` record (what the source said about itself, as JSON) and,
if it holds a page, a `conversion` record with the page's visible text. Both refer to the
response by its record id and carry its target, date and digest. Their own ids follow from the
response's, so that a second run gives the same records.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.html_text import build_tree, render

#: Columns of derived records; `record` is the whole WARC record.
DERIVED = (
    "record_id string, kind string, refers_to string, target_uri string, date string, "
    "payload_digest string, digest_valid boolean, block_digest string, content_length long, record binary"
)
#: A record's header, which ends before another record starts.
_HEAD = re.compile(rb"WARC/(?:(?!\nWARC/).)*?\r?\n\r?\n", re.S)
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.I)


def parse_headers(head: bytes) -> tuple[str, dict[str, str]]:
    """The first line and the fields by lower-case name; folded and repeated fields are joined."""
    first, _, rest = head.decode("utf-8", "replace").replace("\r\n", "\n").partition("\n")
    fields: dict[str, str] = {}
    for line in re.sub(r"\n[ \t]+", " ", rest).split("\n"):
        name, colon, value = line.partition(":")
        if colon:
            name = name.strip().lower()
            fields[name] = f"{fields[name]}, {value.strip()}" if name in fields else value.strip()
    return first.strip(), fields


def split_head(content: bytes) -> tuple[bytes, bytes]:
    """What stands before and after the first empty line."""
    end = re.search(rb"\r?\n\r?\n", content)
    return (content[: end.start()], content[end.end() :]) if end else (content, b"")


def labelled_digest(content: bytes, like: str = "sha1:") -> str:
    """A digest by the algorithm and in the spelling of another one; SHA-1 in base 32 by default."""
    name, _, value = like.partition(":")
    name = name.lower().replace("-", "")
    found = hashlib.new(name if name in ("md5", "sha1", "sha256", "sha512") else "sha1", content)
    is_hex = value and len(value) == 2 * found.digest_size
    label = name if name == found.name else "sha1"
    return f"{label}:{found.hexdigest() if is_hex else base64.b32encode(found.digest()).decode().rstrip('=')}"


def _unpacked(body: bytes, headers: dict[str, str]) -> bytes:
    """The body without its transfer and content encodings; as it is where they are broken."""
    if "chunked" in headers.get("transfer-encoding", "").lower():
        parts, at = [], 0
        while size := re.compile(rb"([0-9a-fA-F]{1,8})[^\r\n]*\r?\n").match(body, at):
            at = size.end() + int(size[1], 16)
            parts.append(body[size.end() : at])
            at += 2 if body[at : at + 2] == b"\r\n" else 0
            if not int(size[1], 16):
                break
        body = b"".join(parts) or body
    if headers.get("content-encoding", "").lower() in ("gzip", "x-gzip", "deflate"):
        for bits in (47, -15):
            try:
                return zlib.decompressobj(bits).decompress(body)
            except zlib.error:
                continue
    return body


def _record(kind: str, source: dict[str, str], content_type: str, block: bytes, digest: str) -> tuple[str, str, bytes]:
    refers_to = source.get("warc-record-id", "")
    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{refers_to} {kind} {digest}')}>"
    block_digest = labelled_digest(block)
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": record_id,
        "WARC-Refers-To": refers_to,
        "WARC-Target-URI": source.get("warc-target-uri", ""),
        "WARC-Date": source.get("warc-date", ""),
        "WARC-Block-Digest": block_digest,
        "Content-Type": content_type,
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    head = f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n"
    return record_id, block_digest, head.encode() + block + b"\r\n\r\n"


def derive(record: bytes) -> Iterator[tuple]:
    """The records derived from one; nothing if it isn't a response."""
    head, block = split_head(record)
    version, source = parse_headers(head)
    if not version.startswith("WARC/") or source.get("warc-type", "").lower() != "response":
        return
    length = source.get("content-length", "")
    if re.fullmatch(r"\d{1,18}", length, re.A):
        block = block[: int(length)]
    http, body = split_head(block)
    status, headers = parse_headers(http)
    stated = source.get("warc-payload-digest")
    digest = labelled_digest(body, stated or "sha1:")
    valid = None if stated is None else digest.lower() == stated.lower()
    shared = (source.get("warc-record-id"), source.get("warc-target-uri"), source.get("warc-date"), stated or digest, valid)

    facts = {"status": status, "http_headers": headers, "warc_headers": source, "payload_digest": stated or digest}
    texts = []
    media = headers.get("content-type", "text/html").lower()
    if "html" in media or media.startswith("text/"):
        page = _unpacked(body, headers)
        charset = _CHARSET.search(media.encode()) or _CHARSET.search(page[:2048])
        try:
            text = page.decode(charset[1].decode("ascii") if charset else "utf-8", "replace")
        except LookupError:
            text = page.decode("utf-8", "replace")
        texts.append(render(build_tree(text)) if "html" in media else text)
    blocks = [("metadata", "application/json", json.dumps(facts, ensure_ascii=False).encode("utf-8", "replace"))]
    blocks += [("conversion", "text/plain; charset=UTF-8", text.encode("utf-8", "replace")) for text in texts]
    for kind, content_type, content in blocks:
        record_id, block_digest, derived = _record(kind, source, content_type, content, digest)
        refers_to, target, date, payload, is_valid = shared
        yield record_id, kind, refers_to, target, date, payload, is_valid, block_digest, len(content), derived


def derive_records(responses: DataFrame, column: str = "record") -> DataFrame:
    """Metadata and conversion records for a table of WARC records, one whole record a row.

    Null and broken records, and those that aren't responses, give no rows. Repeated rows give
    repeated records with equal ids. Other columns are not read.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string()] * 6 + [pa.bool_(), pa.string(), pa.int64(), pa.binary()]
        names = [part.split()[0] for part in DERIVED.split(", ")]
        for batch in batches:
            for begin in range(0, len(batch), 500):
                rows = [row for value in batch.column(0)[begin : begin + 500] for row in derive(value.as_py() or b"")]
                columns = zip(*rows) if rows else [[] for _ in names]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return responses.select(column).mapInArrow(build, DERIVED)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of WARC files, one a row, from plain files or files compressed by record."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value in batch.column(0):
                for record in split_file(value.as_buffer().to_pybytes()):
                    yield pa.RecordBatch.from_arrays([pa.array([record], pa.binary())], ["record"])

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(split, "record binary")


def split_file(content: bytes) -> Iterator[bytes]:
    """The records of one WARC file; after a broken one, it goes on at the next line that starts a record."""
    while content[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        yield from split_file(member.decompress(content))
        content = member.unused_data
    at = 0
    while at < len(content):
        head = _HEAD.match(content, at)
        length = parse_headers(head[0])[1].get("content-length", "") if head else ""
        if not re.fullmatch(r"\d{1,18}", length, re.A):
            following = content.find(b"\nWARC/", at)
            at = following + 1 if following >= 0 else len(content)
            continue
        end = head.end() + int(length)
        yield content[at:end]
        at = end + len(re.compile(rb"[\r\n]*").match(content, end)[0])
