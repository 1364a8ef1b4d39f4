"""WARC archives: pages written as records, and archives read back as a table of chunks.

Reading never holds a whole record. A payload arrives as rows of record identifier and
chunk number; a digest and a byte count are carried from chunk to chunk and stand complete
on the last one. Files hold one gzip member per record, as the format asks.

Archive folders are given as URIs (``file:``, ``hdfs:``, ``s3:`` ...) that every executor
can reach. Each writing task makes files with names of its own and only files named by
successful tasks are read, so tasks may be lost and run again.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Payloads shorter than this are always stored; equal longer ones are stored once.
REVISIT_FROM_BYTES = 1000
#: Payload bytes in one row of the chunk table.
CHUNK_BYTES = 1 << 20
#: A writing task starts another file when one has reached this size.
FILE_BYTES = 256 << 20
#: Column names and types of the chunk table.
CHUNKS = ("record_id string, record_type string, target_uri string, refers_to string, chunk_no int, "
          "chunk binary, chunk_end bigint, is_last boolean, payload_bytes bigint, payload_digest string")


def page_records(pages: DataFrame, key: str = "page_id", url: str = "url", payload: str = "html") -> DataFrame:
    """``id, url, payload, digest, refers_to`` per page.

    Of pages with equal payloads of at least ``REVISIT_FROM_BYTES`` bytes, the one with the
    largest key holds the payload and the others refer to it. A null payload is empty. The
    largest key per digest is found by a grouped maximum over digests alone.
    """
    rows = pages.select(F.col(key).alias("id"), F.col(url).cast("string").alias("url"),
                        F.coalesce(F.col(payload), F.lit("")).cast("binary").alias("payload")).withColumn("digest", F.sha1("payload"))
    stored = (rows.where(F.octet_length("payload") >= REVISIT_FROM_BYTES).groupBy(F.col("digest").alias("same"))
              .agg(F.max("id").alias("keeper"), F.count("*").alias("n")).where(F.col("n") > 1))
    return rows.join(stored, rows["digest"] == stored["same"], "left").select(
        "id", "url", "payload", "digest", F.when(F.col("id") != F.col("keeper"), F.col("keeper")).alias("refers_to"))


def _clean(value: object) -> str:
    """A header value on one line."""
    return " ".join(str(value).split())


def record_bytes(identifier: object, url: str | None, payload: bytes, digest: str, refers_to: object = None,
                 date: str = "2025-01-01T00:00:00Z") -> tuple[bytes, bytes]:
    """Headers and block of one record. A revisit keeps the HTTP headers and leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    headers = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{_clean(identifier)}>",
               f"WARC-Date: {date}", f"WARC-Target-URI: {_clean(url or '')}", f"WARC-Payload-Digest: sha1:{digest}",
               "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    if refers_to is not None:
        headers += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{_clean(refers_to)}>"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n", body


def write_archives(records: DataFrame, folder: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Writes ``page_records`` rows below ``folder`` and returns the files made: ``file, records``.

    The list of files is stored beside them once and read back from there, so that using
    the result twice does not write the archives twice.
    """
    run = f"{folder.rstrip('/')}/warc-{uuid.uuid4().hex}"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(run)
        store.create_dir(f"{root}/data", recursive=True)
        done: list[tuple[str, int]] = []
        out, name, count = None, "", 0
        for batch in batches:
            for i in range(batch.num_rows):
                if out is None:
                    name, count = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/data/{name}", compression=None)
                identifier, url, payload, digest, refers_to = (batch.column(c)[i].as_py() for c in range(5))
                press = zlib.compressobj(4, wbits=31)
                for part in record_bytes(identifier, url, payload, digest, refers_to):
                    out.write(press.compress(part))
                out.write(press.compress(b"\r\n\r\n") + press.flush())
                count += 1
                if out.tell() >= file_bytes:
                    out.close()
                    done.append((name, count))
                    out = None
        if out is not None:
            out.close()
            done.append((name, count))
        yield pa.RecordBatch.from_arrays([pa.array([f"{run}/data/{n}" for n, _ in done], pa.string()),
                                          pa.array([c for _, c in done], pa.int64())], ["file", "records"])

    records.select("id", "url", "payload", "digest", "refers_to").mapInArrow(write, "file string, records bigint").write.parquet(f"{run}/files")
    return records.sparkSession.read.parquet(f"{run}/files")


class RecordStream:
    """The unpacked bytes of an archive, read in pieces; plain or with any number of gzip members."""

    def __init__(self, source: BinaryIO, piece: int = 1 << 16):
        self.source, self.piece, self.ready, self.header_bytes = source, piece, bytearray(), 0
        self.packed = source.read(piece)
        self.unpack = zlib.decompressobj(wbits=31) if self.packed[:2] == b"\x1f\x8b" else None

    def _more(self) -> bool:
        """Adds at most about one piece of unpacked bytes; false at the end of the archive."""
        if not self.packed:
            self.packed = self.source.read(self.piece)
        if self.unpack is None:
            self.ready += self.packed
            more, self.packed = bool(self.packed), b""
            return more
        if self.unpack.eof:
            if not self.packed:
                return False
            self.unpack = zlib.decompressobj(wbits=31)
        elif not self.packed:
            raise EOFError("the archive ends inside a gzip member")
        self.ready += self.unpack.decompress(self.packed, self.piece)
        self.packed = self.unpack.unused_data if self.unpack.eof else self.unpack.unconsumed_tail
        return True

    def take(self, most: int) -> bytes:
        """The next ``most`` bytes; fewer only at the end."""
        while len(self.ready) < most and self._more():
            pass
        taken = bytes(self.ready[:most])
        del self.ready[:most]
        return taken

    def headers(self) -> dict[str, str] | None:
        """The lines up to an empty one, by lower-case name; the first line as ``""``. None at the end."""
        seen = 0
        while (end := self.ready.find(b"\r\n\r\n", max(0, seen - 3))) < 0:
            seen = len(self.ready)
            if not self._more():
                if self.ready.strip():
                    raise EOFError("the archive ends inside a header")
                return None
        self.header_bytes = end + 4
        lines = self.take(end + 4).decode("utf-8", "replace").strip("\r\n").split("\r\n")
        return {"": lines[0]} | {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}


def read_records(source: BinaryIO, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple]:
    """Rows of the chunk table for one archive, in order; at most one chunk is held at a time.

    A record without payload has one empty chunk. For revisits, size and digest are those
    that the record states for the payload it refers to.
    """
    stream = RecordStream(source)
    while (head := stream.headers()) is not None:
        left = int(head["content-length"])
        kind, stated, payload_bytes = head.get("warc-type", ""), head.get("warc-payload-digest", ""), None
        if head.get("content-type", "").startswith("application/http"):
            http = stream.headers() or {}
            left -= stream.header_bytes
            payload_bytes = int(http["content-length"]) if "content-length" in http else None
        digest, done, number = hashlib.sha1(), 0, 0
        while True:
            chunk = stream.take(min(left, chunk_bytes))
            if left and not chunk:
                raise EOFError("the archive ends inside a record")
            left -= len(chunk)
            done += len(chunk)
            digest.update(chunk)
            revisit, last = kind == "revisit", not left
            yield (head.get("warc-record-id"), kind, head.get("warc-target-uri"), head.get("warc-refers-to"), number, chunk, done, last,
                   (payload_bytes if revisit else done) if last else None,
                   (stated.partition(":")[2] if revisit else digest.hexdigest()) if last else None)
            number += 1
            if last:
                break
        stream.take(4)


def read_archives(files: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunk table of all archives whose URIs are in column ``file``; files are read in parallel."""
    schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()), ("refers_to", pa.string()),
                        ("chunk_no", pa.int32()), ("chunk", pa.binary()), ("chunk_end", pa.int64()), ("is_last", pa.bool_()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column(0):
                store, path = fs.FileSystem.from_uri(name.as_py())
                rows, held = [], 0
                with store.open_input_stream(path, compression=None) as source:
                    for row in read_records(source, chunk_bytes):
                        rows.append(row)
                        held += len(row[5]) + 300
                        if held >= 4 * chunk_bytes:
                            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    return files.select("file").repartition(max(1, files.count())).mapInArrow(read, CHUNKS)


def archive_round_trip(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html") -> DataFrame:
    """Writes all pages to archives below ``folder`` and describes each record as read back.

    ``page_id, payload_bytes, payload_digest, record_type, refers_to, n_chunks``; the first
    five come from the record's last chunk, where its running digest is complete.
    """
    kind = pages.schema[key].dataType.simpleString()
    files = write_archives(page_records(pages, key, url, payload), folder)

    def page(record: str) -> Column:
        return F.regexp_extract(record, r"^<urn:page:(.*)>$", 1).cast(kind)

    return read_archives(files).where("is_last").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"), (F.col("chunk_no") + 1).alias("n_chunks"))
