"""Web archives: pages written as WARC records, and records put together again from their segments."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladle.llm.words import checkpointed, map_batches, pieces, utf8

#: Longer record blocks are written in segments of this size.
SEGMENT_BYTES = 32 << 10
CHUNK_BYTES = 8 << 10
DATE = "2025-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes) -> bytes:
    """A payload in chunked transfer coding."""
    parts = (payload[i : i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES))
    return b"".join(b"%x\r\n%b\r\n" % (len(part), part) for part in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes | None:
    """The payload of a body in chunked transfer coding; None if a chunk is damaged or missing."""
    parts, at = [], 0
    while True:
        line = body.find(b"\r\n", at)
        try:
            size = int(body[at:line].split(b";")[0], 16) if line >= 0 else -1
        except ValueError:
            return None
        start, at = line + 2, line + 2 + size
        if size == 0:
            return b"".join(parts)
        if size < 0 or body[at : at + 2] != b"\r\n":
            return None
        parts.append(body[start:at])
        at += 2


def record(headers: dict[str, object], block: bytes) -> bytes:
    """One record as a gzip member of its own."""
    lines = [f"{name}: {value}" for name, value in (headers | {"Content-Length": len(block)}).items() if value is not None]
    packer = zlib.compressobj(1, wbits=31)
    head = "\r\n".join(["WARC/1.1", *lines, "", ""]).encode()
    return packer.compress(head + block + b"\r\n\r\n") + packer.flush()


def page_records(name: str, page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> Iterator[bytes]:
    """The records of a page: a revisit, or a response with as many continuations as its block needs."""
    digest = payload_digest(payload)
    url = None if url is None else " ".join(url.split())
    common = {"WARC-Date": DATE, "WARC-Target-URI": url, "Page-ID": page_id}
    own = common | {"WARC-Record-ID": f"<{name}>", "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http;msgtype=response"}
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if refers_to is not None:
        revisit = {"WARC-Type": "revisit", "WARC-Profile": PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
        yield record(revisit | own, http + b"Content-Length: %d\r\n\r\n" % len(payload))
        return
    block = http + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    if len(block) <= SEGMENT_BYTES:
        yield record({"WARC-Type": "response"} | own, block)
        return
    for number, start in enumerate(range(0, len(block), SEGMENT_BYTES), 1):
        first, last = number == 1, start + SEGMENT_BYTES >= len(block)
        rest = common | {"WARC-Record-ID": f"<{name}.{number}>", "WARC-Segment-Origin-ID": f"<{name}>"}
        kind = {"WARC-Type": "response" if first else "continuation", "WARC-Segment-Number": number}
        total = {"WARC-Segment-Total-Length": len(block) if last else None}
        yield record(kind | (own if first else rest) | total, block[start : start + SEGMENT_BYTES])


def with_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """(page_id, url, html, refers_to): the page that holds the same payload, if it is another one.

    Of equal payloads of at least ``least_bytes`` that with the largest page_id is kept and the others refer to it.
    """
    keyed = pages.select("page_id", "url", "html", F.sha1(F.coalesce("html", F.lit(""))).alias("digest"))
    long = F.octet_length(F.coalesce("html", F.lit(""))) >= least_bytes
    owners = keyed.where(long).groupBy("digest").agg(F.max("page_id").alias("owner"), F.count("*").alias("times"))
    joined = keyed.join(owners.where("times > 1").select("digest", "owner"), "digest", "left")
    other = F.when(F.coalesce(F.col("page_id") != F.col("owner"), F.lit(True)), F.col("owner"))
    return joined.select("page_id", "url", "html", other.alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write a WARC record per page below ``folder`` and return the (path) of each archive.

    Every task writes one file under a name of its own, and only files of tasks that succeeded are
    returned, so a repeated task leaves nothing doubled.  ``folder`` is a URI that all executors reach.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        path = f"{folder.rstrip('/')}/part-{part:05d}-{uuid.uuid4().hex}.warc.gz"
        store, at = FileSystem.from_uri(path)
        store.create_dir(at.rpartition("/")[0])
        count = 0
        with store.open_output_stream(at) as out:
            for batch in batches:
                for piece in pieces(batch, 8 << 20):
                    ids, urls, refers = (piece.column(i).to_pylist() for i in (0, 1, 3))
                    for page_id, url, payload, other in zip(ids, urls, utf8(piece.column(2)), refers, strict=True):
                        for data in page_records(f"urn:page:{page_id}#{part}.{count}", page_id, url, payload, other):
                            out.write(data)
                        count += 1
        yield pa.RecordBatch.from_arrays([pa.array([path])], ["path"])

    return checkpointed(with_revisits(pages, least_bytes).mapInArrow(run, "path string"))


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers with lower-case names, block) of every record in an uncompressed stream."""
    while version := stream.readline():
        if not version.strip():
            continue
        headers = {}
        while line := stream.readline().strip():
            name, _, value = line.decode().partition(":")
            headers[name.strip().lower()] = value.strip()
        yield headers, stream.read(int(headers["content-length"]))


_FIELDS = {
    "origin": "string", "kind": "string", "page_id": "long", "url": "string", "digest": "string",
    "refers_to": "long", "segment": "int", "total_length": "long", "block": "binary",
}


def read_records(archives: DataFrame) -> DataFrame:
    """Every record of the archives (path), with its segment number, null for a record in one piece."""
    types = {"string": pa.string(), "long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}

    def number(value: str | None) -> int | None:
        return None if value is None else int(value)

    def rows(path: str) -> Iterator[tuple]:
        store, at = FileSystem.from_uri(path)
        with store.open_input_stream(at) as raw, gzip.GzipFile(fileobj=raw) as stream:
            for h, block in parse_records(io.BufferedReader(stream, 1 << 16)):
                refers = h.get("warc-refers-to")
                yield (
                    h.get("warc-segment-origin-id", h["warc-record-id"]), h["warc-type"], number(h.get("page-id")),
                    h.get("warc-target-uri"), h.get("warc-payload-digest"), number(refers and refers.strip("<>").split(":")[2]),
                    number(h.get("warc-segment-number")), number(h.get("warc-segment-total-length")), block,
                )

    def batch(held: list[tuple]) -> pa.RecordBatch:
        arrays = [pa.array([r[i] for r in held], types[kind]) for i, kind in enumerate(_FIELDS.values())]
        return pa.RecordBatch.from_arrays(arrays, list(_FIELDS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for path in (path for paths in batches for path in paths.column(0).to_pylist()):
            for row in rows(path):
                held.append(row)
                size += len(row[-1])
                if size > 4 << 20:
                    yield batch(held)
                    held, size = [], 0
        yield batch(held)

    return archives.select("path").mapInArrow(run, ", ".join(f"{name} {kind}" for name, kind in _FIELDS.items()))


def reassemble(records: DataFrame) -> DataFrame:
    """Records with their whole blocks: segments grouped by their first record and joined in order.

    The block is null if a segment is missing or repeated, or if its length isn't the announced one.
    Records in one piece are not shuffled.
    """
    segment = F.struct("segment", "total_length", "kind", "page_id", "url", "digest", "refers_to", "block")
    groups = records.where("segment is not null").groupBy("origin").agg(F.array_sort(F.collect_list(segment)).alias("s"))
    size = F.aggregate("s", F.lit(0).cast("long"), lambda n, s: n + F.octet_length(s["block"]))
    in_order = F.transform("s", lambda s: s["segment"]) == F.sequence(F.lit(1), F.size("s"))
    complete = in_order & (size == F.element_at("s", -1)["total_length"])
    first = F.element_at("s", 1)
    block = F.aggregate("s", F.lit(b""), lambda joined, s: F.concat(joined, s["block"]))
    head = [first[c].alias(c) for c in ("kind", "page_id", "url", "digest", "refers_to")]
    whole = groups.select("origin", *head, F.when(complete, block).alias("block"))
    return records.where("segment is null").select(whole.columns).union(whole)


def payloads(records: DataFrame) -> DataFrame:
    """(page_id, url, payload_bytes, payload_digest, record_type, refers_to, payload) of whole records.

    The digest and length of a response are taken from its decoded payload; a revisit has no payload and
    announces both.  A damaged response has null in their place.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes, digests, found = [], [], []
        for kind, digest, block in zip(*(batch.column(i).to_pylist() for i in range(4, 7)), strict=True):
            head, _, body = (block or b"").partition(b"\r\n\r\n")
            fields = dict(line.lower().split(b": ", 1) for line in head.split(b"\r\n")[1:])
            payload = None if block is None or kind == "revisit" else body
            if payload is not None and fields.get(b"transfer-encoding") == b"chunked":
                payload = unchunked(body)
            told = int(fields.get(b"content-length", 0)) if kind == "revisit" else None
            sizes.append(told if payload is None else len(payload))
            own = (digest or "").removeprefix("sha1:") if kind == "revisit" else None
            digests.append(own if payload is None else payload_digest(payload))
            found.append(payload)
        arrays = [*(batch.column(i) for i in range(4)), pa.array(sizes, pa.int64()), pa.array(digests), pa.array(found, pa.binary())]
        return pa.RecordBatch.from_arrays(arrays, ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"])

    read = records.select("page_id", "url", F.col("kind").alias("record_type"), "refers_to", "kind", "digest", "block")
    schema = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
    return map_batches(read, run, schema)
