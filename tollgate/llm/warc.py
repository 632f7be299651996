"""Web archives (WARC) with per-record Zstandard compression and a dictionary per file.

Each archive starts with a skippable frame that holds a dictionary trained on
the file's own records, followed by one compressed frame per record.  A payload
that several records share is stored once: the others become `revisit` records
that name it.
"""

from __future__ import annotations

import io
import struct
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote
from uuid import uuid4

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollgate.llm.groups import stored
from tollgate.llm.texts import batches, map_texts

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10

# Record bytes that each file's dictionary is trained on, and bytes after which a new file is begun.
TRAINING_BYTES = 2 << 20
FILE_BYTES = 64 << 20

# Smaller payloads are always stored, however often they occur.
LEAST_REVISIT_BYTES = 100

_ID = "urn:record:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def with_revisits(pages: DataFrame, id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """id, url, payload, digest and refers_to (the id of the record that stores an equal payload, or NULL).

    The payload is the text in UTF-8, empty for NULL.  Of equal payloads, the
    smallest id stores it; rows that repeat that id store it too.
    """
    payload = F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8")
    records = pages.select(F.col(id).alias("id"), F.col(url).alias("url"), payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    sizes = records.where(F.octet_length("payload") >= LEAST_REVISIT_BYTES).select("id", "digest")
    shared = sizes.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first")
    # payloads meet only the ids that refer to others, by their own id, so equal ones don't all go to one task
    revisits = stored(sizes.join(stored(shared, "shared-payloads"), "digest").where("first != id").select("id", "digest", F.col("first").alias("refers_to")).distinct(), "revisits")
    return records.join(revisits, ["id", "digest"], "left").select("id", "url", "payload", "digest", "refers_to")


def record_bytes(id: object, url: str | None, payload: bytes, digest: str, refers_to: object, date: str) -> bytes:
    """One WARC record with an HTTP response inside; a revisit keeps only the response's headers."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<{_ID}{'' if id is None else quote(str(id))}>"), ("WARC-Date", date)]
    fields += [("WARC-Target-URI", url.replace("\r", "%0D").replace("\n", "%0A"))] if url else []
    fields += [("WARC-Refers-To", f"<{_ID}{quote(str(refers_to))}>"), ("WARC-Profile", _PROFILE)] if refers_to is not None else []
    fields += [("WARC-Payload-Digest", f"sha256:{digest}"), ("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block)))]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + block + b"\r\n\r\n"


class ArchiveFile:
    """Writes one archive under a temporary name and gives it its own once it is complete."""

    def __init__(self, folder: str, name: str):
        self.files, root = pyarrow.fs.FileSystem.from_uri(folder)
        self.path, self.draft = f"{root}/{name}", f"{root}/_{name}.{uuid4().hex}"
        self.waiting: list[bytes] = []
        self.out, self.size, self.held = None, 0, 0

    def add(self, record: bytes) -> None:
        if self.out is None:
            self.waiting.append(record)
            self.held += len(record)
            if self.held >= TRAINING_BYTES:
                self._begin()
        else:
            self._write(self.compressor.compress(record))

    def _begin(self) -> None:
        self.out = self.files.open_output_stream(self.draft)
        try:
            dictionary = zstandard.train_dictionary(min(DICTIONARY_BYTES, self.held // 8), self.waiting, k=256, d=8)
        except (zstandard.ZstdError, ValueError):  # too few or too small records to learn from
            dictionary = None
        self.compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary)
        if dictionary:
            content = dictionary.as_bytes()
            self._write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
        for record in self.waiting:
            self._write(self.compressor.compress(record))
        self.waiting = []

    def _write(self, data: bytes) -> None:
        self.out.write(data)
        self.size += len(data)

    def close(self) -> None:
        if self.out is None:
            self._begin()
        self.out.close()
        self.files.move(self.draft, self.path)


def write_archives(records: DataFrame, folder: str, date: datetime | None = None) -> int:
    """Writes rows of `with_revisits` as .warc.zst files in a shared folder, and returns how many.

    Each task writes files of its own, named after its partition, so a task that
    runs twice replaces what it wrote before.
    """
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    files, root = pyarrow.fs.FileSystem.from_uri(folder)
    files.create_dir(root, recursive=True)  # there is a folder to read even when there are no records

    def written(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, count, file = TaskContext.get().partitionId(), 0, 0, None
        for batch in batches(rows, 500):
            for row in zip(*(batch.column(n).to_pylist() for n in ("id", "url", "payload", "digest", "refers_to")), strict=True):
                file = file or ArchiveFile(folder, f"part-{part:06d}-{number:04d}.warc.zst")
                file.add(record_bytes(*row, stamp))
                count += 1
                if file.size >= FILE_BYTES:
                    file.close()
                    file, number = None, number + 1
        if file:
            file.close()
        yield pa.RecordBatch.from_arrays([pa.array([count], pa.int64())], names=["records"])

    return map_texts(records, written, "records long").agg(F.sum("records")).first()[0] or 0


def parse_archive(content: bytes) -> Iterator[tuple[dict[str, str], int, bytes | None]]:
    """(headers, length of the full payload, payload or None for a revisit) of each record of a file."""
    dictionary, start = None, 0
    if len(content) >= 8:
        magic, size = struct.unpack_from("<II", content)
        if magic == DICTIONARY_FRAME:
            dictionary, start = zstandard.ZstdCompressionDict(content[8 : 8 + size]), 8 + size
    plain = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(memoryview(content)[start:], read_across_frames=True)
    stream = io.BufferedReader(plain, 1 << 20)
    while stream.readline():
        headers = {}
        while line := stream.readline().rstrip(b"\r\n"):
            key, _, value = line.decode("utf-8").partition(": ")
            headers[key] = value
        http, _, payload = stream.read(int(headers["Content-Length"])).partition(b"\r\n\r\n")
        stream.read(4)
        yield headers, int(http.rpartition(b"Content-Length: ")[2]), payload if headers["WARC-Type"] == "response" else None


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives in a folder: record_id, record_type, url, digest, refers_to, payload_bytes and payload.

    Ids are text, NULL where the record had none.  `payload` is NULL for
    revisits; `payload_bytes` and `digest` are those of the full payload.
    """
    fields = T.StructType(
        [T.StructField(n, T.StringType()) for n in ("record_id", "record_type", "url", "digest", "refers_to")]
        + [T.StructField("payload_bytes", T.LongType()), T.StructField("payload", T.BinaryType())]
    )

    def id_of(value: str | None) -> str | None:
        return unquote(value[len(_ID) + 1 : -1]) or None if value else None

    def parsed(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def table(found: list[tuple]) -> pa.RecordBatch:
            types = [pa.string()] * 5 + [pa.int64(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*found, strict=True), types, strict=True)], names=fields.names)

        for batch in batches(rows, 1):
            found = []
            for h, size, payload in parse_archive(batch.column("content")[0].as_py()):
                found.append((id_of(h["WARC-Record-ID"]), h["WARC-Type"], h.get("WARC-Target-URI"), h["WARC-Payload-Digest"].partition(":")[2], id_of(h.get("WARC-Refers-To")), size, payload))
                if len(found) == 1000:
                    yield table(found)
                    found = []
            if found:
                yield table(found)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(folder)
    return files.select("content").mapInArrow(parsed, fields)
