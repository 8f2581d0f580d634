"""Write web pages as WARC archives and read them back.

Every record is one gzip member, so a reader can start at any record.  The first page
with a given payload becomes a ``response``; later ones ``revisit`` it and carry only the
HTTP headers.  Archives are written by Spark's own file writer, which makes the write
safe against lost executors and works on every file system that Spark reaches.
"""

from __future__ import annotations

import hashlib
import zlib
from base64 import b32encode
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_READ_BYTES = 1 << 16
_NS = "urn:page:"


def _member(data: bytes) -> bytes:
    """``data`` as a gzip member without its last byte, which is zero and comes from the file writer.

    That byte is the highest of the length field.  Where it is not zero, an empty member follows that ends in one.
    """
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    packed = packer.compress(data) + packer.flush()
    if packed[-1]:
        empty = zlib.compressobj(6, zlib.DEFLATED, 31)
        packed += empty.flush()
    return packed[:-1]


def _record(page_id, url, html: bytes, digest: str, first_id) -> bytes:
    """One WARC record; with ``first_id`` a revisit of that page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n".encode()
    block = http if first_id is not None else http + html
    kind = "response" if first_id is None else "revisit"
    head = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: <{_NS}{'' if page_id is None else page_id}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"WARC-Block-Digest: sha1:{b32encode(hashlib.sha1(block).digest()).decode()}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url:
        head.append("WARC-Target-URI: " + "".join(url.split()))
    if first_id is not None:
        head.append(f"WARC-Refers-To: <{_NS}{first_id}>")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, *, least_bytes: int = 0) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) below ``folder``.

    Among equal payloads of at least ``least_bytes`` bytes the smallest page_id is the response.
    A NULL html is an empty payload.  Rows that repeat that id with the same payload are responses
    too.  Rows without a page_id revisit the response if there is one.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("html"), F.sha1(payload).alias("digest"))
    firsts = (
        rows.where(F.octet_length("html") >= least_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                first = None if row["first_id"] == row["page_id"] else row["first_id"]
                digest = b32encode(bytes.fromhex(row["digest"])).decode()
                yield pa.RecordBatch.from_arrays([pa.array([_member(_record(row["page_id"], row["url"], row["html"], digest, first))], pa.binary())], ["record"])

    packed = rows.join(firsts, "digest", "left").mapInArrow(pack, "record binary")
    packed.select(F.col("record").cast("string")).write.option("lineSep", "\0").text(folder)


def _members(data: pa.Buffer) -> Iterator[bytes]:
    """Uncompressed records of an archive, unpacked piece by piece."""
    view, at = memoryview(data), 0
    while at < len(view):
        reader, parts = zlib.decompressobj(31), []
        while not reader.eof:
            piece = view[at : at + _READ_BYTES]
            if not len(piece):
                raise ValueError("the archive ends inside a record")
            parts.append(reader.decompress(piece))
            at += len(piece) - len(reader.unused_data)
        if record := b"".join(parts):
            yield record


def _headers(block: bytes) -> dict[str, str]:
    lines = block.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def parse_record(record: bytes) -> tuple[str, int, str, str, str | None]:
    """Id, payload length, payload digest, type and referred id of a record; raises if length or digest is wrong."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _headers(head)
    length = int(fields["content-length"])
    block = rest[:length]
    if len(block) != length or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"record {fields['warc-record-id']} does not have its stated length")
    if b32encode(hashlib.sha1(block).digest()).decode() != fields["warc-block-digest"].removeprefix("sha1:"):
        raise ValueError(f"record {fields['warc-record-id']} does not match its block digest")
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(_headers(http)["content-length"])
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    if fields["warc-type"] == "response" and (len(payload) != size or b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"record {fields['warc-record-id']} does not match its payload digest")
    refers = fields.get("warc-refers-to")
    name = slice(len(_NS) + 1, -1)
    return fields["warc-record-id"][name], size, digest, fields["warc-type"], refers[name] if refers else None


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) of every record below ``folder``.

    Ids are strings; a record of a page without an id has NULL.  A damaged record fails the read.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
        kinds = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.string()]
        for batch in batches:
            for archive in batch.column("content"):
                rows = [parse_record(x) for x in _members(archive.as_buffer())]
                columns = list(zip(*rows, strict=True)) or [()] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("content")
    found = files.mapInArrow(read, "page_id string, payload_bytes bigint, payload_digest string, record_type string, refers_to string")
    return found.withColumn("page_id", F.nullif("page_id", F.lit("")))
