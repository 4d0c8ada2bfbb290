"""Web pages in WARC archives: writing, segment reassembly and reading back.

`write_archive` gives each page a record.  Of pages with equal payloads the one
with the smallest id is stored as a response and the others as revisits of it.
A response holds an HTTP message in chunked transfer framing; a record block
longer than a segment goes on in continuation records.

`read_archive` groups continuation records by the record they continue, orders
them by segment number, checks the total length, and decodes the framing.

Null pages have an empty payload, and empty payloads count as equal.  Rows that
repeat a page's id and payload are all responses if that id is the smallest.
A page without an id is a response unless a page with an id has its payload.
An empty table gives an empty archive and an empty result.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postgrain.llm.stage import read_blobs, read_table, staged, write_blobs
from postgrain.session import run_folder

#: Bytes of a record block in one segment, and of a chunk of an HTTP message.
SEGMENT_BYTES, CHUNK_BYTES = 32 << 10, 8 << 10
#: Records in a file, which then has 256 MB at most before compression.
FILE_RECORDS = 8192

_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """A message body in chunked transfer framing."""
    parts = [payload[i : i + size] for i in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%b\r\n" % (len(part), part) for part in [*parts, b""])


def unchunked(body: bytes) -> bytes:
    """The payload of a chunked message body; chunk extensions and trailers are left out."""
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[line + 2 : line + 2 + size])
        at = line + 4 + size
        if body[at - 2 : at] != b"\r\n":
            raise ValueError("a chunk is shorter than it says")


def http_payload(message: bytes) -> bytes:
    head, _, body = message.partition(b"\r\n\r\n")
    return unchunked(body) if re.search(rb"(?im)^transfer-encoding:.*\bchunked\b", head) else body


def record(kind: str, headers: dict[str, object], block: bytes) -> bytes:
    """A record without the two line ends that close it."""
    lines = ["WARC/1.1", f"WARC-Type: {kind}"]
    lines += [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode() + block


def page_records(record_id: str, headers: dict[str, object], block: bytes, limit: int = SEGMENT_BYTES) -> list[bytes]:
    """A response in as many segments as its block needs."""
    parts = [block[i : i + limit] for i in range(0, len(block), limit)]
    if len(parts) == 1:
        return [record("response", {"WARC-Record-ID": f"<{record_id}>", **headers}, block)]
    out = [record("response", {"WARC-Record-ID": f"<{record_id}>", "WARC-Segment-Number": 1, **headers}, parts[0])]
    for n, part in enumerate(parts[1:], 2):
        out.append(record("continuation", {
            "WARC-Record-ID": f"<{record_id}/{n}>", "WARC-Segment-Origin-ID": f"<{record_id}>", "WARC-Segment-Number": n,
            "WARC-Segment-Total-Length": len(block) if n == len(parts) else None}, part))
    return out


def records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers with lower-case names, block) of every record of a file."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        first, *lines = content[at:end].decode().split("\r\n")
        if not first.startswith("WARC/"):
            raise ValueError(f"no record begins at byte {at}")
        headers = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        begin = end + 4
        at = begin + int(headers["content-length"])
        yield headers, content[begin:at]
        at += 4


def write_archive(pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z") -> None:
    """Write `pages` (page_id, url, html) as compressed WARC files under a new folder."""
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                        F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("sha1", F.unhex(F.sha1("payload")))
    # Only payloads that several pages have take part in the join.
    shared = rows.groupBy("sha1").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    rows = rows.join(shared.drop("n"), "sha1", "left")

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, row = TaskContext.get().partitionId(), 0
        for batch in batches:
            out = []
            for page in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "payload", "sha1", "first")),
                            strict=True):
                page_id, url, payload, sha1, first = page
                row += 1
                headers = {"WARC-Date": date, "WARC-Target-URI": re.sub(r"\s", "%20", url) if url else None,
                           "WARC-Payload-Digest": f"sha1:{base64.b32encode(sha1).decode()}"}
                record_id = f"urn:page:{'' if page_id is None else page_id}#{task}-{row}"  # pages may repeat
                if first in (None, page_id):
                    kind = {"Content-Type": "application/http; msgtype=response"}
                    out += page_records(record_id, headers | kind, _HTTP_HEAD + chunked(payload))
                else:
                    out.append(record("revisit", {
                        "WARC-Record-ID": f"<{record_id}>", **headers, "WARC-Refers-To": f"<urn:page:{first}>",
                        "WARC-Profile": _REVISIT_PROFILE}, b""))
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["record"])

    write_blobs(rows.mapInArrow(archive, "record binary"), path, "\r\n\r\n", FILE_RECORDS, compression="gzip")


def read_archive(spark: SparkSession, path: str, keep_payload: bool = False) -> DataFrame:
    """Every page of an archive: page_id, url, record_type, refers_to, payload_digest,
    payload_bytes and payload (both null for revisits; payload only if kept)."""
    fields = pa.schema([("record_id", pa.string()), ("kind", pa.string()), ("url", pa.string()),
                        ("refers_to", pa.string()), ("digest", pa.string()), ("segment", pa.int32()),
                        ("total", pa.int64()), ("payload_bytes", pa.int64()), ("block", pa.binary())])

    result = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload", pa.binary())])

    def opened(record_id: str, digest: str | None, message: bytes) -> bytes:
        payload = http_payload(message)
        if (digest or "").removeprefix("sha1:") != payload_digest(payload):
            raise ValueError(f"the payload of {record_id} doesn't have its digest")
        return payload

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Records as they stand; those in one segment are decoded here and leave their payload only if it is kept."""
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for headers, block in records(gzip.decompress(content.as_py())):
                    get, size = headers.get, None
                    record_id, kind = get("warc-segment-origin-id", get("warc-record-id")), get("warc-type")
                    segment, total = int(get("warc-segment-number", 0)), get("warc-segment-total-length")
                    if not segment:
                        payload = opened(record_id, get("warc-payload-digest"), block) if kind == "response" else None
                        size, block = None if payload is None else len(payload), payload if keep_payload else None
                    rows.append((record_id, kind, get("warc-target-uri"), get("warc-refers-to"),
                                 get("warc-payload-digest"), segment, total and int(total), size, block))
                    if len(rows) == 1000:
                        yield _batch(rows, fields)
                        rows = []
                if rows:
                    yield _batch(rows, fields)

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for record_id, segments in zip(*(batch.column(i).to_pylist() for i in range(2)), strict=True):
                first, size, payload = segments[0], segments[0]["payload_bytes"], segments[0]["block"]
                if first["segment"]:
                    message = b"".join(s["block"] for s in segments)
                    numbers = [s["segment"] for s in segments]
                    if numbers != list(range(1, len(segments) + 1)) or segments[-1]["total"] != len(message):
                        raise ValueError(f"segments of {record_id} are missing or don't have their total length")
                    payload = opened(record_id, first["digest"], message)
                    size = len(payload)
                rows.append((_page(record_id), first["url"], first["kind"], _page(first["refers_to"]),
                             (first["digest"] or "").removeprefix("sha1:"), size, payload if keep_payload else None))
            if rows:
                yield _batch(rows, result)

    parts = read_blobs(spark, path).mapInArrow(parse, "record_id string, kind string, url string, refers_to string, "
                                                      "digest string, segment int, total long, payload_bytes long, block binary")
    segments = F.struct("segment", "kind", "url", "refers_to", "digest", "total", "payload_bytes", "block")
    whole = parts.groupBy("record_id").agg(F.array_sort(F.collect_list(segments)).alias("segments"))
    return whole.mapInArrow(assemble, "page_id long, url string, record_type string, refers_to long, "
                                      "payload_digest string, payload_bytes long, payload binary")


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(zip(*rows, strict=True), schema.types, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in columns], schema=schema)


def _page(record_id: str | None) -> int | None:
    found = re.match(r"<urn:page:(-?\d+)", record_id or "")
    return int(found[1]) if found else None


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write `pages` to an archive and list them from it, revisits with the size of what they refer to."""
    path = run_folder(spark, "warc")
    write_archive(read_table(spark, root, "pages"), path)
    found = staged(read_archive(spark, path).drop("payload"), "archived-pages")
    sizes = (found.where("record_type = 'response'").groupBy("payload_digest")
             .agg(F.max("payload_bytes").alias("payload_bytes")))
    revisits = found.where("record_type = 'revisit'").drop("payload_bytes").join(sizes, "payload_digest", "left")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"]
    return found.where("record_type = 'response'").select(columns).unionAll(revisits.select(columns))
