"""Web archive files: write them, make them seekable, and read records back by offset.

Many archives are compressed as one gzip stream, so reaching a record means inflating all before it. The
normaliser inflates such a file once, from start to end, writes every record as a gzip member of its own, and
writes a sidecar index with the offset and length of each member. Reading then starts at any record, so one large
archive is read by many tasks.

Files are opened through Arrow's file systems, so folders may be local mounts or object stores. Every attempt of a
task writes files of new names and reports them in its result. Only reported files are read later, so the
leftovers of a lost executor do no harm.

Defined cases: a NULL payload is written as an empty one, a NULL URI leaves out its header. Records whose ids are
NULL or repeated are all written and read back.
"""

from __future__ import annotations

import hashlib
import io
import itertools
import json
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK = 1 << 20
GZIP = 16 + zlib.MAX_WBITS
#: Records with smaller payloads are stored in full even when they repeat.
MIN_REVISIT_BYTES = 1000
#: Compressed bytes that one task reads from a normalised archive.
SPLIT_BYTES = 16 << 20
MAX_HEADER_BYTES = 1 << 20

INDEX_COLUMNS = "archive string, offset bigint, length bigint, record_id string, record_type string"
RECORD_COLUMNS = ("record_id string, uri string, record_type string, refers_to string, payload binary, "
                  "payload_bytes bigint, payload_sha1 string")


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path for a URI or a plain local path."""
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def _line(value: str) -> str:
    """A header value must stay on its line."""
    return value.replace("\r", "%0D").replace("\n", "%0A")


def _record(record_id: str, uri: str | None, payload: bytes, sha1: str, refers_to: str | None) -> bytes:
    """One WARC record. A revisit carries the HTTP header only, whose length field tells the size of the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{_line(record_id)}>",
            "WARC-Date: 1970-01-01T00:00:00Z", "Content-Type: application/http; msgtype=response",
            f"WARC-Payload-Digest: sha1:{sha1}", f"Content-Length: {len(block)}"]
    if uri is not None:
        head.append(f"WARC-Target-URI: {_line(uri)}")
    if refers_to:
        head += [f"WARC-Refers-To: <{_line(refers_to)}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def find_revisits(records: DataFrame, order_col: str, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Rows (``order_col``, ``sha1``, ``original``) whose payload equals that of a row with a larger ``order_col``.

    Takes ``order_col`` and ``payload``. Only digests are shuffled, never payloads.
    """
    keys = records.where(F.octet_length("payload") >= min_bytes).select(order_col, F.sha1("payload").alias("sha1"))
    groups = keys.groupBy("sha1").agg(F.max(order_col).alias("original"), F.count(F.lit(1)).alias("n"))
    return keys.join(groups.where("n > 1").drop("n"), "sha1").where(F.col(order_col) < F.col("original")).distinct()


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write (``record_id``, ``uri``, ``payload``, ``refers_to``) as one gzip stream per task; returns (``archive``)."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = _open(folder)
        system.create_dir(base, recursive=True)
        name, out, packer = f"{uuid.uuid4().hex}.warc.gz", None, zlib.compressobj(1, zlib.DEFLATED, GZIP)
        for batch in batches:
            for start in range(batch.num_rows):
                row = {k: v[0] for k, v in batch.slice(start, 1).to_pydict().items()}
                payload = row["payload"] or b""
                out = out or system.open_output_stream(f"{base}/{name}", compression=None)
                out.write(packer.compress(_record(row["record_id"] or "", row["uri"], payload,
                                                  hashlib.sha1(payload).hexdigest(), row["refers_to"])))
        if out:
            out.write(packer.flush())
            out.close()
            yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"]})

    return records.select("record_id", "uri", "payload", "refers_to").mapInArrow(write, "archive string")


class _Inflated:
    """Reads the inflated bytes of a gzip file of one or more members, holding one chunk at a time."""

    def __init__(self, source: BinaryIO):
        self.source, self.unpacker, self.packed, self.ready = source, zlib.decompressobj(GZIP), b"", b""

    def _more(self) -> bool:
        while True:
            if self.unpacker.eof:
                self.packed, self.unpacker = self.unpacker.unused_data, zlib.decompressobj(GZIP)
            self.packed = self.packed or self.source.read(CHUNK)
            if not self.packed:
                return False
            got = self.unpacker.decompress(self.packed, CHUNK)
            self.packed = b"" if self.unpacker.eof else self.unpacker.unconsumed_tail
            if got:
                self.ready += got
                return True

    def header(self) -> bytes:
        """The next record's header with its blank line; empty at the end of the file."""
        while True:
            self.ready = self.ready.lstrip(b"\r\n") if not self.ready.startswith(b"WARC/") else self.ready
            end = self.ready.find(b"\r\n\r\n")
            if end >= 0:
                head, self.ready = self.ready[:end + 4], self.ready[end + 4:]
                return head
            if len(self.ready) > MAX_HEADER_BYTES:
                raise ValueError("no WARC record header found")
            if not self._more():
                if self.ready:
                    raise ValueError("the archive ends inside a record header")
                return b""

    def body(self, length: int) -> Iterator[bytes]:
        while length:
            if not self.ready and not self._more():
                raise ValueError("the archive ends inside a record")
            part, self.ready = self.ready[:length], self.ready[length:]
            length -= len(part)
            yield part


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:] if line)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def normalise_archive(archive: str, folder: str) -> tuple[str, str]:
    """Rewrite one archive with a gzip member per record and write its index; returns the paths of both.

    The archive is inflated once. Records pass through in chunks, so neither a large archive nor a large record
    has to fit in memory.
    """
    source_fs, source = _open(archive)
    system, base = _open(folder)
    system.create_dir(base, recursive=True)
    name = f"{uuid.uuid4().hex}.warc.gz"
    with (source_fs.open_input_stream(source, compression=None) as packed,
          system.open_output_stream(f"{base}/{name}", compression=None) as out,
          system.open_output_stream(f"{base}/{name}.idx", compression=None) as index):
        stream, offset = _Inflated(packed), 0
        while head := stream.header():
            fields, packer, length = _fields(head), zlib.compressobj(6, zlib.DEFLATED, GZIP), 0
            for part in itertools.chain([head], stream.body(int(fields["content-length"])), [b"\r\n\r\n", None]):
                member = packer.flush() if part is None else packer.compress(part)
                out.write(member)
                length += len(member)
            entry = {"offset": offset, "length": length, "record_id": fields.get("warc-record-id", "").strip("<>"),
                     "record_type": fields.get("warc-type")}
            index.write(json.dumps(entry).encode() + b"\n")
            offset += length
    return f"{folder}/{name}", f"{folder}/{name}.idx"


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Normalise each file of a table (``archive``), one task per file at most; returns (``archive``, ``index``).

    A gzip stream can only be inflated from its start, so a file is the smallest piece of work here.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("archive").to_pylist():
                new, index = normalise_archive(archive, folder)
                yield pa.RecordBatch.from_pydict({"archive": [new], "index": [index]})

    tasks = max(1, archives.count())
    return archives.select("archive").repartition(tasks).mapInArrow(work, "archive string, index string")


def read_index(normalised: DataFrame) -> DataFrame:
    """One row per record from the sidecar files of (``archive``, ``index``)."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, index in zip(batch.column("archive").to_pylist(), batch.column("index").to_pylist()):
                system, path = _open(index)
                with system.open_input_stream(path, compression=None) as lines:
                    kept = io.BufferedReader(lines, CHUNK)
                    while entries := [json.loads(line) for line in itertools.islice(kept, 10_000)]:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([archive] * len(entries), pa.string()),
                             *[pa.array([e[k] for e in entries], kind) for k, kind in (
                                 ("offset", pa.int64()), ("length", pa.int64()), ("record_id", pa.string()),
                                 ("record_type", pa.string()))]],
                            names=["archive", "offset", "length", "record_id", "record_type"])

    return normalised.select("archive", "index").mapInArrow(work, INDEX_COLUMNS)


def _parse(member: bytes, with_payload: bool) -> dict:
    """A record's fields from its inflated member. Size and digest are taken from the payload itself where there is one."""
    head, _, rest = member.partition(b"\r\n\r\n")
    fields = _fields(head)
    block = rest[:int(fields["content-length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields.get("warc-type") == "revisit"
    return {
        "record_id": fields.get("warc-record-id", "").strip("<>"), "uri": fields.get("warc-target-uri"),
        "record_type": fields.get("warc-type"), "refers_to": fields["warc-refers-to"].strip("<>") if revisit else None,
        "payload": None if revisit or not with_payload else payload,
        "payload_bytes": int(_fields(http)["content-length"]) if revisit else len(payload),
        "payload_sha1": fields["warc-payload-digest"].removeprefix("sha1:") if revisit else hashlib.sha1(payload).hexdigest(),
    }


def read_records(index: DataFrame, with_payload: bool = True, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read the records that ``index`` names, each from its offset.

    Neighbouring records of a file go to the same task in order of offset, up to about ``split_bytes``, so files are
    read in long runs. Filter ``index`` first to read a few records only.
    """
    types = pa.schema([("record_id", pa.string()), ("uri", pa.string()), ("record_type", pa.string()),
                       ("refers_to", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                       ("payload_sha1", pa.string())])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = None, None
        for batch in batches:
            records, held = [], 0
            for archive, offset, length in zip(*[batch.column(c).to_pylist() for c in ("archive", "offset", "length")]):
                if archive != name:
                    if file:
                        file.close()
                    system, path = _open(archive)
                    name, file = archive, system.open_input_file(path)
                file.seek(offset)
                records.append(_parse(zlib.decompress(file.read(length), GZIP), with_payload))
                held += len(records[-1]["payload"] or b"")
                if held > 16 * CHUNK:
                    yield pa.RecordBatch.from_pylist(records, schema=types)
                    records, held = [], 0
            yield pa.RecordBatch.from_pylist(records, schema=types)
        if file:
            file.close()

    # A given number of partitions stays as it is; index rows alone look too small to be worth more than one task.
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = index.repartition(tasks, "archive", F.floor(F.col("offset") / split_bytes)).sortWithinPartitions("archive", "offset")
    return runs.select("archive", "offset", "length").mapInArrow(work, RECORD_COLUMNS)
