"""Web archives (WARC 1.1) compressed with Zstandard and a shared dictionary: writing and reading.

An archive is a file of Zstandard frames.  The first is a skippable frame that holds the
dictionary, itself plain or compressed; every other frame is one record.  One task writes or
reads an archive from front to back and holds one record at a time.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castnet.llm.common import join_small, stored
from castnet.session import new_output_dir

DICTIONARY_MAGIC = 0x184D2A5D.to_bytes(4, "little")
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
VERSION = b"WARC/1.1"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "urn:x-page:"

#: Smallest payload, in bytes, for which a copy is written as a revisit.
LEAST_REVISIT = 1000
#: Bytes of the first records from which a dictionary is trained, and its size.
SAMPLE_BYTES, DICTIONARY_BYTES = 1_000_000, 16_384
READ_BYTES = 1 << 17

#: Written for pages that carry no date of their own.
DATE = "1970-01-01T00:00:00Z"


def _file_system(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The shared file system that holds ``path``, and the path inside it."""
    if path.startswith("/"):
        return pyarrow.fs.LocalFileSystem(), path
    return pyarrow.fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))


def _sha1_label(digest: str) -> str:
    return "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()


def record_bytes(page_id: str, url: str | None, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One record: a response with its payload, or a revisit of ``refers_to`` with the HTTP headers only."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + (payload if refers_to is None else b"")
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<{RECORD_ID}{page_id}>"),
              ("WARC-Date", DATE), ("WARC-Payload-Digest", _sha1_label(digest))]
    if url is not None:
        fields.append(("WARC-Target-URI", re.sub(r"[\r\n]", lambda m: f"%{ord(m[0]):02X}", url)))
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<{RECORD_ID}{refers_to}>"), ("WARC-Profile", SAME_PAYLOAD)]
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    head = "".join(f"{k}: {v}\r\n" for k, v in fields).encode()
    return VERSION + b"\r\n" + head + b"\r\n" + block + b"\r\n\r\n"


class ArchiveWriter:
    """Writes records to one archive; the first of them train its dictionary."""

    def __init__(self, out: BinaryIO):
        self.out, self.waiting, self.waiting_bytes, self.frames = out, [], 0, None

    def add(self, record: bytes) -> None:
        if self.frames:
            self.out.write(self.frames.compress(record))
            return
        self.waiting.append(record)
        self.waiting_bytes += len(record)
        if self.waiting_bytes >= SAMPLE_BYTES:
            self._begin()

    def _begin(self) -> None:
        try:
            dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, self.waiting, k=64, d=8)
            dictionary.precompute_compress(level=3)
            content = dictionary.as_bytes()
            self.out.write(DICTIONARY_MAGIC + len(content).to_bytes(4, "little") + content)
        except zstandard.ZstdError:  # too few or too short records: the archive has no dictionary
            dictionary = None
        self.frames = zstandard.ZstdCompressor(level=3, dict_data=dictionary)
        for record in self.waiting:
            self.out.write(self.frames.compress(record))
        self.waiting = []

    def close(self) -> None:
        if not self.frames:
            self._begin()


def write_archives(pages: DataFrame, folder: str | None = None, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html") -> DataFrame:
    """Writes one record per row of ``pages`` and returns the archives' (``path``, ``records``).

    Of equal payloads of at least LEAST_REVISIT bytes, the row with the largest id becomes a
    response and the others revisit it; smaller payloads are always responses.  A null
    payload is empty.  Every task writes an archive of its own to ``folder`` on shared
    storage, by default a new one; the file of a task that failed is not in the result.
    """
    folder = folder or new_output_dir(pages.sparkSession, "archives")
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    repeated = stored(
        rows.where(F.octet_length("payload") >= LEAST_REVISIT).groupBy("digest")
        .agg(F.max("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    planned = join_small(rows, repeated, ["digest"], "left").select(
        F.col("id").cast("string").alias("id"), "url", "payload", "digest",
        F.when(F.col("id") != F.col("first"), F.col("first")).cast("string").alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = filter(len, batches)
        batch = next(batches, None)
        if batch is None:
            return
        files, inside = _file_system(folder)
        files.create_dir(inside, recursive=True)
        name, records = f"{uuid.uuid4().hex}.warc.zst", 0
        with files.open_output_stream(f"{inside}/{name}", compression=None) as out:
            writer = ArchiveWriter(out)
            while batch is not None:
                for row in zip(*(c.to_pylist() for c in batch.columns)):
                    writer.add(record_bytes(row[0] or "", *row[1:]))
                records += len(batch)
                batch = next(batches, None)
            writer.close()
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([records])], ["path", "records"])

    return stored(planned.mapInArrow(write, "path string, records long"))


def frames(source: BinaryIO) -> Iterator[bytes]:
    """The records of an archive, one per frame.  Raises ValueError where a frame is damaged or cut off."""
    data = source.read(8)
    dictionary = None
    if data[:4] == DICTIONARY_MAGIC:
        content = source.read(int.from_bytes(data[4:], "little"))
        if len(content) < int.from_bytes(data[4:], "little"):
            raise ValueError("the dictionary is cut off")
        if content[:4] == FRAME_MAGIC:
            content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
        dictionary = zstandard.ZstdCompressionDict(content)
        data = b""
    reader = zstandard.ZstdDecompressor(dict_data=dictionary)
    while data := data or source.read(READ_BYTES):
        frame, parts = reader.decompressobj(), []
        try:
            while True:
                parts.append(frame.decompress(data))
                if frame.eof:
                    break
                data = source.read(READ_BYTES)
                if not data:
                    raise ValueError("the last frame is cut off")
        except zstandard.ZstdError as error:
            raise ValueError(f"damaged frame: {error}") from error
        data = frame.unused_data
        yield b"".join(parts)


def parse_record(record: bytes) -> dict:
    """The fields of one record; ``problem`` says what is wrong with its headers or lengths."""
    head, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.split(b"\r\n")
    named = {k.strip().lower(): v.strip() for k, _, v in (line.decode(errors="replace").partition(":") for line in lines)}
    kind = named.get("warc-type")
    plain = lambda name: named[name].strip("<>").removeprefix(RECORD_ID) or None if name in named else None
    out = {"record_id": plain("warc-record-id"), "record_type": kind, "target_uri": named.get("warc-target-uri"),
           "refers_to": plain("warc-refers-to"), "payload_digest": None, "payload_bytes": None, "payload": None, "problem": None}
    missing = [k for k in ("warc-type", "warc-record-id", "warc-date", "content-length") if k not in named]
    if not version.startswith(b"WARC/1."):
        return out | {"problem": "no WARC version"}
    if missing:
        return out | {"problem": "missing " + ", ".join(missing)}
    length = named["content-length"]
    if not re.fullmatch("[0-9]+", length) or len(rest) != int(length) + 4 or not rest.endswith(b"\r\n\r\n"):
        return out | {"problem": "wrong Content-Length"}
    label = re.fullmatch("sha1:([A-Z2-7]{32})", named.get("warc-payload-digest", ""))
    digest = base64.b32decode(label[1]).hex() if label else None
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    stated = re.search(rb"(?im)^content-length: *([0-9]+)\r?$", http)
    size = int(stated[1]) if stated else None
    if kind == "revisit":
        return out | {"payload_digest": digest, "payload_bytes": size}
    if size not in (None, len(payload)):
        return out | {"problem": "wrong payload length"}
    if kind == "response" and digest not in (None, hashlib.sha1(payload).hexdigest()):
        return out | {"problem": "wrong payload digest"}
    return out | {"payload_digest": digest, "payload_bytes": len(payload), "payload": payload}


RECORDS = ("path string, record_id string, record_type string, target_uri string, refers_to string, "
           "payload_digest string, payload_bytes long, payload binary, problem string")


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per record of the files in ``archives`` (column ``path``), each read by one task.

    A record with wrong headers or lengths keeps what could be read and names its
    ``problem``.  After a damaged frame the rest of that file cannot be found; the file ends
    with a row that has only ``path`` and ``problem``.
    """
    names = [part.split()[0] for part in RECORDS.split(", ")]
    schema = pa.schema([(n, {"payload": pa.binary(), "payload_bytes": pa.int64()}.get(n, pa.string())) for n in names])

    def batch_of(rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(rows, schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            files, inside = _file_system(path)
            rows, size = [], 0
            with files.open_input_stream(inside, compression=None) as source:
                try:
                    for record in frames(source):
                        rows.append({"path": path} | parse_record(record))
                        size += len(record)
                        if size > 4_000_000:
                            yield batch_of(rows)
                            rows, size = [], 0
                except ValueError as error:
                    rows.append({"path": path, "problem": str(error)})
            yield batch_of(rows)

    tasks = max(1, archives.count())
    return archives.select("path").repartition(tasks).mapInArrow(read, RECORDS)
