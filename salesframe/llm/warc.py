"""Derived WARC records: metadata and plain text of captured web responses.

Each response leads to a metadata record with its HTTP headers and a conversion record with its
text. Both name the response in WARC-Refers-To and carry its address, date and payload digest.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "WARC/1.0\r\n"
RECORD_END = "\r\n\r\n"

DERIVED_SCHEMA = ("record_id string, warc_type string, refers_to string, target_uri string, warc_date string, "
                  "content_type string, source_payload_digest string, digest_matches boolean, http_status int, "
                  "source_headers map<string,string>, block_digest string, content_length bigint, block string")

#: Where markup begins: a comment, or a tag with its name.
MARKUP = re.compile(r"<(?:!--|/?([a-zA-Z][^\s/>]*)|[!?/])")

#: The rest of a tag. A quote after an equals sign may hold ">"; nothing is tried twice.
TAG_END = re.compile(r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+>""")

#: Elements whose content isn't shown, with what ends them, and elements that start a line.
HIDDEN = {name: re.compile(rf"</{name}(?=[\s/>])", re.I) for name in ("script", "style", "template", "noscript")}
BREAKING = frozenset("p div br li ul ol tr table h1 h2 h3 h4 h5 h6 article section header footer nav title blockquote pre".split())

CHUNK = re.compile(rb"([0-9a-fA-F]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n")
CHARSET = re.compile(r"charset=[\"']?([\w.:-]+)", re.I)


def plain_text(page: str) -> str:
    """Visible text of an HTML page: a line per block, spaces evened out, entities decoded.

    The page is gone through once. As in browsers, a comment, tag or script that is never closed
    reaches to the end of the page.
    """
    page = " ".join(page.split())  # line breaks of the source are spaces
    shown, at = [], 0
    while found := MARKUP.search(page, at):
        shown.append(page[at:found.start()])
        if found[0] == "<!--":
            close = page.find("-->", found.start() + 2)
            shown.append(" ")
            at = close + 3 if close >= 0 else len(page)
            continue
        end, name = TAG_END.match(page, found.end()), (found[1] or "").lower()
        at = end.end() if end else len(page)
        if name in HIDDEN and page[found.start() + 1] != "/":
            close = HIDDEN[name].search(page, at)
            shown.append(" ")
            at = close.start() if close else len(page)
        elif name in BREAKING:
            shown.append("\n")
    shown.append(page[at:])
    lines = html.unescape("".join(shown)).split("\n")
    return "\n".join(line for line in (" ".join(raw.split()) for raw in lines) if line)


def without_chunks(body: bytes) -> bytes:
    """A chunked HTTP body put together; one that isn't chunked after all stays as it is."""
    parts, at = [], 0
    while (size := CHUNK.match(body, at)) and int(size[1], 16):
        parts.append(body[size.end():size.end() + int(size[1], 16)])
        at = size.end() + int(size[1], 16) + 2
    return b"".join(parts) if parts or size else body


def decompressed(body: bytes, encoding: str) -> bytes:
    """An HTTP body without its gzip or deflate compression; as far as it can be read, if it is damaged.

    Bodies that a crawler has unpacked already stay as they are. Other encodings give an empty body.
    """
    for name in reversed([part.strip().lower() for part in encoding.split(",")]):
        if name in ("", "identity"):
            continue
        if name not in ("gzip", "x-gzip", "deflate"):
            return b""
        if name != "deflate" and not body.startswith(b"\x1f\x8b"):
            continue
        headed = body[:1] == b"\x1f" or (len(body) > 1 and body[0] & 15 == 8 and (body[0] << 8 | body[1]) % 31 == 0)
        reader, parts = zlib.decompressobj(47 if headed else -15), []
        try:
            for at in range(0, len(body), 1 << 16):
                parts.append(reader.decompress(body[at:at + (1 << 16)]))
        except zlib.error:
            if not parts:
                continue
        body = b"".join(parts)
    return body


def digest(content: bytes) -> str:
    """SHA-1 in base 32, as WARC files commonly label content."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def same_digest(stated: str | None, content: bytes) -> bool | None:
    """Whether a stated SHA-1 (base 32 or hexadecimal) fits; null where none or another kind is stated."""
    kind, _, value = (stated or "").partition(":")
    if kind.lower() != "sha1" or not value:
        return None
    found = hashlib.sha1(content)
    return value.lower() in (found.hexdigest(), base64.b32encode(found.digest()).decode().lower())


def headers_of(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name; a repeated field's values are joined by commas."""
    fields: dict[str, str] = {}
    for line in head.decode("utf-8", "replace").split("\r\n"):
        name, colon, value = line.partition(":")
        if colon:
            key = name.strip().lower()
            fields[key] = f"{fields[key]}, {value.strip()}" if key in fields else value.strip()
    return fields


def derive(record: bytes) -> list[tuple]:
    """The metadata and conversion records of one response record; none for other records."""
    head, _, block = record.partition(RECORD_END.encode())  # the version line has no colon and is passed over
    warc = headers_of(head)
    if warc.get("warc-type", "").lower() != "response":
        return []
    length = warc.get("content-length", "")
    block = block[:int(length)] if length.isdigit() else block
    http_head, _, payload = block.partition(RECORD_END.encode())
    status = http_head.split(b" ")[1:2]
    headers = headers_of(http_head.partition(b"\r\n")[2])
    sent = without_chunks(payload) if "chunked" in headers.get("transfer-encoding", "").lower() else payload
    body = decompressed(sent, headers.get("content-encoding", ""))
    charset = CHARSET.search(headers.get("content-type", "")) or CHARSET.search(body[:2048].decode("latin-1"))
    try:
        page = body.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:  # a charset that nobody knows
        page = body.decode("utf-8", "replace")
    source = warc.get("warc-record-id")
    stated = warc.get("warc-payload-digest")
    fits = same_digest(stated, payload) or same_digest(stated, sent)  # crawlers label either
    number = int(status[0]) if status and status[0].isdigit() else None
    fields = "".join(f"http-{name}: {value}\r\n" for name, value in headers.items())

    def made(kind: str, content_type: str, text: str) -> tuple:
        content = text.encode()
        name = uuid.uuid5(uuid.NAMESPACE_URL, f"{source or digest(record)} {kind}")  # the same in every run
        return (f"<urn:uuid:{name}>", kind, source, warc.get("warc-target-uri"), warc.get("warc-date"), content_type,
                stated or digest(payload), fits, number, headers, digest(content), len(content), text)

    return [made("metadata", "application/warc-fields", f"http-status: {number or ''}\r\n{fields}"),
            made("conversion", "text/plain; charset=utf-8", plain_text(page))]


def derive_records(records: DataFrame, record: str = "record") -> DataFrame:
    """Metadata and conversion records of all responses in ``records``, whose column ``record`` holds whole WARC records.

    Null records and records other than responses lead to none. An empty or missing payload gives
    an empty text. Chunked and compressed payloads are unpacked first. ``digest_matches`` compares the
    stated payload digest with the payload. Record ids follow from the response's id, so a response
    that is stored twice leads to the same records twice. Other columns are left out.
    """
    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in DERIVED_SCHEMA.split(", ")]
        for batch in batches:
            yield pd.DataFrame([row for content in batch["record"] for row in derive(bytes(content))], columns=names)

    content = records.select(F.col(record).cast("binary").alias("record")).filter("record is not null")
    return content.mapInPandas(each, DERIVED_SCHEMA)


def record_text(derived: DataFrame) -> Column:
    """A derived record as it stands in a WARC file, without the blank lines that end it."""
    def field(name: str, value: Column) -> Column:
        return F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))).otherwise("")

    named = {"WARC-Type": "warc_type", "WARC-Record-ID": "record_id", "WARC-Refers-To": "refers_to",
             "WARC-Target-URI": "target_uri", "WARC-Date": "warc_date", "WARC-Source-Payload-Digest": "source_payload_digest",
             "WARC-Block-Digest": "block_digest", "Content-Type": "content_type", "Content-Length": "content_length"}
    return F.concat(F.lit(VERSION), *[field(name, derived[column]) for name, column in named.items()],
                    F.lit("\r\n"), derived["block"])


def write_warc(derived: DataFrame, path: str) -> None:
    """Write derived records as gzipped WARC files, one for each partition, to a new folder."""
    derived.select(record_text(derived).alias("value")).write.text(path, compression="gzip", lineSep=RECORD_END)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """WARC files of versions 1.0 and 1.1 as one binary column ``record``; uncompressed files are read in splits.

    A record ends where a blank line and another record's version line follow.
    """
    start = "WARC/1."
    value = F.col("value")
    rows = spark.read.text(path, lineSep=RECORD_END + start)
    return rows.select(F.when(value.startswith(start), value).otherwise(F.concat(F.lit(start), value)).cast("binary").alias("record"))
