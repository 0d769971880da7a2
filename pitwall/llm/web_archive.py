"""Web archives in the WARC format, with a two-level index of their captures.

Tasks write pages as records, each its own gzip member, to files in a shared
folder. The capture index sorts one line for each record by its address, host
reversed (``com,example)/path``), and keeps the lines in compressed blocks. A
sparse directory holds each block's first line; it has at most about
DIRECTORY_BLOCKS entries, whatever the archive's size, so every task can hold it.
A capture is found by binary search in the directory and then in one block, and
read with the range of bytes that its line names.

The folder is a path or URI that ``pyarrow.fs`` can open, such as ``file://``,
``hdfs://`` or ``s3://``.
"""

from __future__ import annotations

import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.tables import SharedTables

# Payloads of fewer bytes are kept again rather than referred to.
LEAST_SHARED_BYTES = 100
FILE_BYTES = 1 << 30
BLOCK_LINES, DIRECTORY_BLOCKS = 3000, 100_000
# Bytes read at least at a time: neighbouring records need one request.
READ_BYTES = 1 << 18
GZIP = 16 + zlib.MAX_WBITS
PRINTABLE = "".join(map(chr, range(33, 127)))
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CAPTURE_SCHEMA = "url_key string, page_id long, file string, start long, length long"
DIRECTORY_SCHEMA = "url_key string, page_id long, file string, start long, length long"
RECORD_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload binary"


def batch_of(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)], names)


def place_batch(rows: list[tuple]) -> pa.RecordBatch:
    return batch_of(rows, ["url_key", "page_id", "file", "start", "length"], [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()])


def clean_url(url: str | None) -> str:
    """The address with spaces and control characters escaped, so that it stays on its line."""
    return quote(url or "", safe=PRINTABLE)


def url_key(url: str | None) -> str:
    """Sort key of an address: the host's parts in reverse order, then the rest as it is."""
    _, found, rest = clean_url(url).partition("://")
    if not found:
        return clean_url(url)
    end = min((at for at in map(rest.find, "/?#") if at >= 0), default=len(rest))
    host, colon, port = rest[:end].lower().partition(":")
    return ",".join(reversed(host.split("."))) + colon + port + ")" + rest[end:]


def record_id(archive: int, page_id: int) -> str:
    """A record's id: a UUID that ends in the page's number."""
    return f"<urn:uuid:{uuid.UUID(int=archive << 64 | page_id % (1 << 64))}>"


def page_of(record: str) -> int:
    number = uuid.UUID(record.strip("<>")).int % (1 << 64)
    return number - (1 << 64) if number >> 63 else number


def record(archive: int, date: str, page_id: int, url: str | None, digest: str, html: bytes, refers_to: int | None) -> bytes:
    """A gzip member with one WARC record; a revisit has no payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(html)
    content = http + html if refers_to is None else http
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": record_id(archive, page_id), "WARC-Date": date,
              "WARC-Target-URI": clean_url(url), "WARC-Payload-Digest": f"sha256:{digest}",
              "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(content))}
    if refers_to is not None:
        fields |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": record_id(archive, refers_to)}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    packer = zlib.compressobj(wbits=GZIP)
    return packer.compress(head.encode() + content + b"\r\n\r\n") + packer.flush()


def parsed_record(member: bytes) -> tuple[dict[str, str], bytes]:
    """A record's fields and its payload."""
    head, _, rest = zlib.decompress(member, GZIP).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]


class NewFiles:
    """Appends to files of bounded size with names of their own: a task that is run again never meets an earlier run's."""

    def __init__(self, folder: str, ending: str):
        self.system, self.folder = fs.FileSystem.from_uri(folder)
        self.ending, self.stream = ending, None

    def add(self, data: bytes) -> tuple[str, int, int]:
        """Where the data was written: file, first byte and length."""
        if self.stream is None:
            self.name = f"{uuid.uuid4().hex}{self.ending}"
            self.system.create_dir(self.folder)
            self.stream = self.system.open_output_stream(f"{self.folder}/{self.name}", compression=None)
        start = self.stream.tell()
        self.stream.write(data)
        if start + len(data) >= FILE_BYTES:
            self.close()
        return self.name, start, len(data)

    def close(self) -> None:
        if self.stream is not None:
            self.stream.close()
            self.stream = None


class ByteRanges:
    """Reads ranges of files; a range next to the last one often needs no further request."""

    def __init__(self, folder: str):
        self.system, self.folder = fs.FileSystem.from_uri(folder)
        self.name, self.start, self.data = None, 0, b""

    def read(self, name: str, start: int, length: int) -> bytes:
        if name != self.name or not self.start <= start <= start + length <= self.start + len(self.data):
            if name != self.name:
                self.file = self.system.open_input_file(f"{self.folder}/{name}")
            self.file.seek(start)
            self.name, self.start, self.data = name, start, self.file.read(max(length, READ_BYTES))
        return self.data[start - self.start : start - self.start + length]


def written_records(batches: Iterator[pa.RecordBatch], folder: str, archive: int, date: str) -> Iterator[pa.RecordBatch]:
    """Write pages (page_id, url, html, digest, refers_to) as records; returns their places."""
    files = NewFiles(folder, ".warc.gz")
    for batch in batches:
        places = []
        for page in batch.to_pylist():
            data = record(archive, date, page["page_id"], page["url"], page["digest"], page["html"], page["refers_to"])
            places.append((url_key(page["url"]), page["page_id"], *files.add(data)))
        yield place_batch(places)
    files.close()


def written_blocks(batches: Iterator[pa.RecordBatch], folder: str, block_lines: int) -> Iterator[pa.RecordBatch]:
    """Write sorted captures as compressed blocks; returns each block's first line and place. Equal keys stay in one block."""
    files = NewFiles(folder, ".cdx.gz")

    def written(lines: list[tuple]) -> pa.RecordBatch:
        packer = zlib.compressobj(wbits=GZIP)
        text = "\n".join("\t".join(map(str, line)) for line in lines)
        return place_batch([(*lines[0][:2], *files.add(packer.compress(text.encode()) + packer.flush()))])

    lines: list[tuple] = []
    for batch in batches:
        for line in zip(*(column.to_pylist() for column in batch.columns)):
            if len(lines) >= block_lines and line[:2] != lines[-1][:2]:
                yield written(lines)
                lines = []
            lines.append(line)
    if lines:
        yield written(lines)
    files.close()


def found_captures(batches: Iterator[pa.RecordBatch], folder: str, blocks: list[tuple]) -> Iterator[pa.RecordBatch]:
    """Places of the wanted captures (block, url_key, page_id), which come block by block."""
    ranges, current, keys, lines = ByteRanges(folder), None, [], []
    for batch in batches:
        places = []
        for block, *key in zip(*(column.to_pylist() for column in batch.columns)):
            if block != current:
                text = zlib.decompress(ranges.read(*blocks[block]), GZIP).decode()
                lines = [line.split("\t") for line in text.split("\n")]
                keys, current = [(line[0], int(line[1])) for line in lines], block
            for at in range(bisect_left(keys, tuple(key)), bisect_right(keys, tuple(key))):
                places.append((*keys[at], lines[at][2], int(lines[at][3]), int(lines[at][4])))
        yield place_batch(places)


def read_records(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """The records at the given places (page_id, file, start, length)."""
    ranges = ByteRanges(folder)
    for batch in batches:
        records = []
        for page_id, *place in zip(*(column.to_pylist() for column in batch.columns)):
            fields, payload = parsed_record(ranges.read(*place))
            refers_to = fields.get("WARC-Refers-To")
            records.append((page_id, fields["WARC-Target-URI"], fields["WARC-Type"], page_of(refers_to) if refers_to else None,
                            fields["WARC-Payload-Digest"].removeprefix("sha256:"), None if refers_to else payload))
        yield batch_of(records, ["page_id", "url", "record_type", "refers_to", "payload_digest", "payload"],
                       [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()])


class Archive(NamedTuple):
    """A folder of archives and the directory of its capture index (DIRECTORY_SCHEMA)."""

    folder: str
    directory: DataFrame

    def records(self, wanted: DataFrame, tables: SharedTables) -> DataFrame:
        """All records of the ``wanted`` pages (url, page_id), in the columns of RECORD_SCHEMA.

        A revisit has a null payload and names in ``refers_to`` the page that has
        it. Wanted pages that were never captured give no row, repeated ones none more.
        """
        folder = self.folder
        blocks = sorted(tuple(r) for r in self.directory.collect())
        firsts, places = [b[:2] for b in blocks], [b[2:] for b in blocks]

        def keys_of(urls: pa.Array) -> pa.Array:
            return pa.array([url_key(u) for u in urls.to_pylist()], pa.string())

        def block_of(keys: pa.Array, ids: pa.Array) -> pa.Array:
            return pa.array([bisect_right(firsts, key) - 1 for key in zip(keys.to_pylist(), ids.to_pylist())], pa.int32())

        asked = (wanted.where("page_id is not null").select(F.arrow_udf(keys_of, "string")(F.col("url")).alias("url_key"), F.col("page_id").cast("long")).distinct()
                 .withColumn("block", F.arrow_udf(block_of, "int")(F.col("url_key"), F.col("page_id"))).where("block >= 0")
                 .select("block", "url_key", "page_id").repartition("block").sortWithinPartitions("block", "url_key", "page_id"))
        captures = tables.store(asked.mapInArrow(lambda batches: found_captures(batches, folder, places), CAPTURE_SCHEMA))
        return (captures.select("page_id", "file", "start", "length").repartitionByRange("file", "start").sortWithinPartitions("file", "start")
                .mapInArrow(lambda batches: read_records(batches, folder), RECORD_SCHEMA))


def utf8(text: Column) -> Column:
    return F.coalesce(text, F.lit("")).cast("binary")


def write_archive(pages: DataFrame, folder: str, tables: SharedTables, block_lines: int = BLOCK_LINES) -> Archive:
    """Write ``pages`` (page_id, url, html) as archives with an index below ``folder``.

    Of pages with equal payloads of LEAST_SHARED_BYTES or more, the one with the
    smallest page_id is a response and the others are revisits of it. A null html
    is an empty payload, a null url an empty address. Rows without page_id are
    left out; repeated rows are records of their own. Files that a lost task left
    behind are in no index.
    """
    hashed = pages.where("page_id is not null").select(F.col("page_id").cast("long"), "url", utf8(F.col("html")).alias("html")).withColumn("digest", F.sha2("html", 256))
    # stored first, so that Spark knows its size and moves the payloads only if it is large
    repeated = tables.store(hashed.where(F.length("html") >= LEAST_SHARED_BYTES).groupBy("digest")
                            .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    told = (hashed.join(repeated, "digest", "left")
            .select("page_id", "url", "html", "digest", F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to")))
    archive, date = uuid.uuid4().int >> 64, datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    captures = tables.store(told.mapInArrow(lambda batches: written_records(batches, folder, archive, date), CAPTURE_SCHEMA))
    lines = max(block_lines, captures.count() // DIRECTORY_BLOCKS)
    directory = tables.store(captures.repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id")
                             .mapInArrow(lambda batches: written_blocks(batches, folder, lines), DIRECTORY_SCHEMA))
    return Archive(folder, directory)
