"""Write web pages to sharded WARC files and read them back.

Pages are sorted by page_id into ranges, and each range is written to files of
limited compressed size, one gzip member for each record.  Pages whose payload
an earlier page has become revisit records.  Which pages those are is worked out
on digests alone; the short answers then travel with the pages through the one
sort that moves payloads.  A file appears under its final name only when it is
complete, and readers trust only files that the manifest lists, so tasks that
are lost or run twice leave nothing wrong behind.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import arrow_schema

LEAST_SHARED_BYTES = 100  # shorter payloads are always stored whole
_RECORD, _MANIFEST = "urn:page:", "manifest"


def _record(page_id: int | None, copy: int, url: str | None, payload: bytes, date: str,
            refers_to: int | None) -> bytes:
    digest = hashlib.sha256(payload).hexdigest()
    block = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
             % len(payload)) + (payload if refers_to is None else b"")
    name = f"{_RECORD}{'' if page_id is None else page_id}"
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <{name}{f':{copy}' if copy else ''}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {quote(url or '', safe='%/:?#[]@!$&()*+,;=~')}",
            f"WARC-Payload-Digest: sha256:{digest}",
            f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <{_RECORD}{refers_to}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class _Shard:
    """The files of one range: each is written under a temporary name, then renamed."""

    def __init__(self, folder: str, most: int) -> None:
        self._fs, self._folder = fs.FileSystem.from_uri(folder)
        self._most, self._number, self._out, self.done = most, 0, None, []

    def add(self, record: bytes) -> None:
        if self._out is None:
            self._name = f"pages-{TaskContext.get().partitionId():06d}-{self._number:05d}.warc.gz"
            self._part = f"{self._folder}/.{self._name}.{uuid.uuid4().hex}"
            self._out, self._size, self._records = self._fs.open_output_stream(self._part), 0, 0
        packed = gzip.compress(record, 6, mtime=0)
        self._out.write(packed)
        self._size, self._records = self._size + len(packed), self._records + 1
        if self._size >= self._most:
            self.close()

    def close(self) -> None:
        if self._out is not None:
            self._out.close()
            self._fs.move(self._part, f"{self._folder}/{self._name}")
            self.done.append((self._name, self._records, self._size))
            self._out, self._number = None, self._number + 1


def write_archives(pages: DataFrame, folder: str, date: str, file_bytes: int = 32 << 20) -> DataFrame:
    """Write ``pages`` (``page_id, url, html``) to a new ``folder``; returns its manifest.

    ``folder`` is a path or address that every executor reaches.  A null html is
    an empty payload.  Of equal payloads of at least 100 bytes the row with the
    smallest page_id is stored and the others refer to it; of repeated rows one
    is stored.  Rows without a page_id are always stored whole.  No pages give an
    empty manifest.  Other columns are ignored.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    digests = (pages.where(F.length(payload) >= LEAST_SHARED_BYTES)
               .select("page_id", F.sha2(payload, 256).alias("digest")))
    firsts = (digests.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("many"))
              .where("many > 1").drop("many"))
    repeats = digests.join(firsts, "digest").where("page_id is not null").distinct()
    rows = (pages.select("page_id", "url", payload.alias("payload"), F.lit(None).cast("string").alias("digest"),
                         F.lit(None).cast("long").alias("first"))
            .unionByName(repeats, allowMissingColumns=True)
            .repartitionByRange("page_id").sortWithinPartitions("page_id", F.desc("digest"), "url", "payload"))
    fs.FileSystem.from_uri(folder)[0].create_dir(fs.FileSystem.from_uri(folder)[1], recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, page, copy, first, here = _Shard(folder, file_bytes), None, 0, {}, set()
        for batch in batches:
            for page_id, url, body, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if page_id is None or page_id != page:
                    page, copy, first, here = page_id, 0, {}, set()
                if digest is not None:  # sorts ahead of its page
                    first[digest] = refers_to
                    continue
                digest = hashlib.sha256(body).hexdigest()
                refers_to = first.get(digest)
                if refers_to == page_id and digest not in here:
                    refers_to = None  # the stored one; a repeated row will refer to it
                    here.add(digest)
                shard.add(_record(page_id, copy, url, body, date, refers_to))
                copy += 1
        shard.close()
        yield pa.RecordBatch.from_pylist(
            [dict(zip(fields.names, x)) for x in shard.done], fields)

    manifest = "file string, records long, bytes long"
    fields = arrow_schema(manifest)
    rows.mapInArrow(write, manifest).write.parquet(f"{folder}/{_MANIFEST}")
    return pages.sparkSession.read.parquet(f"{folder}/{_MANIFEST}")


def _records(content: bytes) -> Iterator[dict]:
    with gzip.GzipFile(fileobj=io.BytesIO(content)) as stream:
        while stream.readline().startswith(b"WARC/"):
            head = {}
            while line := stream.readline().strip():
                name, _, value = line.decode().partition(":")
                head[name] = value.strip()
            block = stream.read(int(head["Content-Length"]))
            stream.read(4)
            http, _, payload = block.partition(b"\r\n\r\n")
            size = int(http.rpartition(b"Content-Length: ")[2])
            digest, kind = head["WARC-Payload-Digest"].removeprefix("sha256:"), head["WARC-Type"]
            if kind == "response" and (hashlib.sha256(payload).hexdigest() != digest or len(payload) != size):
                raise ValueError(f"damaged record {head['WARC-Record-ID']}")
            page = head["WARC-Record-ID"].strip("<>").removeprefix(_RECORD).partition(":")[0]
            target = head.get("WARC-Refers-To", "").strip("<>").removeprefix(_RECORD)
            yield {"page_id": int(page) if page else None, "url": head["WARC-Target-URI"], "record_type": kind,
                   "refers_to": int(target) if target else None, "payload_bytes": size,
                   "payload_digest": digest, "payload": payload if kind == "response" else None}


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the files in the manifest of ``folder``, one row for each page.

    ``page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload``;
    a revisit has no payload of its own, but the full one's size and digest.
    Stored payloads are checked against their digests.
    """
    schema = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
              "payload_digest string, payload binary")
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "pages-*.warc.gz")
             .schema("path string, modificationTime timestamp, length long, content binary").load(folder)
             .withColumn("file", F.element_at(F.split("path", "/"), -1)))
    listed = spark.read.parquet(f"{folder}/{_MANIFEST}").select("file")

    fields = arrow_schema(schema)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows, size = [], 0
                for record in _records(content.as_py()):
                    rows.append(record)
                    size += record["payload_bytes"]
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, fields)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, fields)

    # The manifest is short beside the files and is the side that may be sent around.
    return files.join(listed, "file", "left_semi").select("content").mapInArrow(parse, schema)
