"""A Spark data source for WARC archives, and a job that archives web pages.

``spark.read.format("warc").load(folder)`` plans one partition per archive
file.  Each record is its own gzip member whose header names its compressed
length, so the reader parses a record's headers first and jumps over the
payloads that nobody asked for: those of records that the pushed-down
predicates exclude, and all of them when the schema has no ``payload``.
Archives of other tools, which lack that length, are read too; their members
are inflated to find the next one.

``df.write.format("warc").save(folder)`` writes one file or more per task.  A
list of the finished files is written when all tasks are done; readers follow
it, so files of failed or repeated tasks are never read.

The archiving job treats a null page as an empty payload, a null url as an
empty one, and ignores other columns; an empty table gives an empty archive.
"""

from __future__ import annotations

import base64
import json
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In,
                                    InputPartition, IsNotNull, StringStartsWith, WriterCommitMessage)
from pyspark.sql.types import StructType

from marketlens.llm.common import prepare_workers, read_table
from marketlens.session import new_run_dir

#: Columns and the record headers that they hold.
HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
           "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest"}
SCHEMA = ", ".join(f"{name} string" for name in HEADERS) + ", payload_bytes long, payload binary"
FILE_LIST = "archives.json"
FILE_BYTES = 64 << 20
SKIP_FIELD = b"sl"  # gzip extra field: compressed length of the member, then length of its content
SMALLEST_REVISIT = 1000


def write_member(content: bytes) -> bytes:
    """One gzip member that tells its own length."""
    deflate = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = deflate.compress(content) + deflate.flush()
    head = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H2sHII", 12, SKIP_FIELD, 8, 32 + len(body), len(content) & 0xFFFFFFFF)
    return head + body + struct.pack("<II", zlib.crc32(content), len(content) & 0xFFFFFFFF)


def to_record(row: dict) -> bytes:
    """A WARC record: a response with its payload, or a revisit with the response's headers only."""
    payload = row["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if row["record_type"] == "response" else b"")
    fields = {header: row[name] for name, header in HEADERS.items() if row[name] is not None}
    fields["WARC-Payload-Digest"] = "sha1:" + base64.b32encode(bytes.fromhex(row["payload_digest"])).decode()
    if row["record_type"] == "revisit":
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    fields |= {"WARC-Date": "1970-01-01T00:00:00Z", "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    lines = "".join(f"{name}: {' '.join(str(value).split())}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode("utf-8", "replace") + block + b"\r\n\r\n"


def parse_headers(block: bytes) -> tuple[dict[str, str], int]:
    """Header fields, in lower case, and where the content after them starts."""
    end = block.index(b"\r\n\r\n")
    lines = block[:end].decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}, end + 4


def read_records(archive, wants_payload) -> Iterator[tuple[dict[str, str], dict[str, str], bytes | None]]:
    """Record headers, HTTP headers and, where ``wants_payload(headers)``, the payload; None where not even HTTP headers are wanted."""
    at, size = 0, archive.size()
    while at < size:
        archive.seek(at)
        piece = archive.read(16 << 10)
        extra = piece[12:24] if piece[3] & 4 else b""
        known = struct.unpack("<II", extra[4:12])[0] if extra[:2] == SKIP_FIELD else 0
        inflate = zlib.decompressobj(31)
        content = inflate.decompress(piece, 64 << 10)
        while b"\r\n\r\n" not in content and not inflate.eof:
            content += inflate.decompress(inflate.unconsumed_tail or archive.read(64 << 10), 64 << 10)
        headers, start = parse_headers(content)
        wanted = wants_payload(headers)
        parts = [content]
        while not inflate.eof and (wanted or not known):
            more = inflate.decompress(inflate.unconsumed_tail or archive.read(1 << 20), 1 << 20)
            if wanted:
                parts.append(more)
        at = at + known if known else archive.tell() - len(inflate.unused_data)
        content = b"".join(parts)[start:]
        http, body = parse_headers(content) if content.startswith(b"HTTP/") and b"\r\n\r\n" in content else ({}, 0)
        length = int(headers["content-length"])
        yield headers, http, content[body:length] if wanted else None


@dataclass
class ArchiveFile(InputPartition):
    """One archive file; a partition of the read."""

    path: str


@dataclass
class WrittenFiles(WriterCommitMessage):
    """Files that a task has finished."""

    names: list[str]


class WarcReader(DataSourceReader):
    """Reads archives; predicates on header columns are decided before a payload is inflated."""

    def __init__(self, folder: str, schema: StructType):
        self.folder, self.schema, self.filters = folder, schema, []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            if isinstance(f, (EqualTo, In, IsNotNull, StringStartsWith)) and len(f.attribute) == 1 and f.attribute[0] in HEADERS:
                self.filters.append(f)
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        store, folder = fs.FileSystem.from_uri(self.folder)
        listed = f"{folder}/{FILE_LIST}"
        if store.get_file_info(listed).type == fs.FileType.File:
            with store.open_input_stream(listed) as file:
                names = json.loads(file.read())
            paths = [f"{folder}/{name}" for name in names]
        else:
            paths = sorted(i.path for i in store.get_file_info(fs.FileSelector(folder)) if i.path.endswith(".warc.gz"))
        return [ArchiveFile(path) for path in paths] or [ArchiveFile("")]

    def accepts(self, row: dict) -> bool:
        for f in self.filters:
            value = row[f.attribute[0]]
            if value is None or (isinstance(f, EqualTo) and value != f.value) or (isinstance(f, In) and value not in f.value) or (
                    isinstance(f, StringStartsWith) and not value.startswith(f.value)):
                return False
        return True

    def read(self, partition: ArchiveFile) -> Iterator[tuple]:
        if not partition.path:
            return
        names = self.schema.names
        columns = lambda headers: {name: digest_hex(headers.get(header.lower())) for name, header in HEADERS.items()}
        with fs.FileSystem.from_uri(self.folder)[0].open_input_file(partition.path) as archive:
            for headers, http, payload in read_records(archive, lambda h: "payload" in names and self.accepts(columns(h))):
                row = columns(headers)
                if self.accepts(row):
                    length = http.get("content-length")
                    row |= {"payload": payload, "payload_bytes": None if length is None else int(length)}
                    yield tuple(row[name] for name in names)


def digest_hex(value: str | None) -> str | None:
    """A base-32 SHA-1 label as bare hexadecimal; other header values as they are."""
    return base64.b32decode(value[5:]).hex() if value and value.startswith("sha1:") and len(value) == 37 else value


class WarcWriter(DataSourceArrowWriter):
    """Writes each task's records to files of its own and lists them when all tasks are done."""

    def __init__(self, folder: str):
        self.folder = folder

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFiles:
        store, folder = fs.FileSystem.from_uri(self.folder)
        store.create_dir(folder)
        names, file, size = [], None, 0
        for batch in iterator:
            for row in batch.to_pylist():
                if file is None or size > FILE_BYTES:
                    if file:
                        file.close()
                    names.append(f"{uuid.uuid4().hex}.warc.gz")
                    file, size = store.open_output_stream(f"{folder}/{names[-1]}", compression=None), 0
                size += file.write(write_member(to_record(row)))
        if file:
            file.close()
        return WrittenFiles(names)

    def commit(self, messages: list[WrittenFiles | None]) -> None:
        store, folder = fs.FileSystem.from_uri(self.folder)
        store.create_dir(folder)
        with store.open_output_stream(f"{folder}/{FILE_LIST}") as file:
            file.write(json.dumps([name for message in messages if message for name in message.names]).encode())


class WarcSource(DataSource):
    """The ``warc`` format."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def page_records(pages: DataFrame) -> DataFrame:
    """Pages as WARC records; equal payloads above the smallest revisit size are stored once, with the largest page id."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    keyed = pages.select(F.concat(F.lit("<urn:page:"), F.col("page_id").cast("string"), F.lit(">")).alias("record_id"), "page_id",
                         F.coalesce("url", F.lit("")).alias("target_uri"), payload.alias("payload"), F.sha1(payload).alias("payload_digest"))
    shared = (keyed.where(F.octet_length("payload") >= SMALLEST_REVISIT).groupBy("payload_digest")
              .agg(F.max("page_id").alias("first_id"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    revisits = F.col("first_id").isNotNull() & (F.col("first_id") != F.col("page_id"))
    return keyed.join(shared, "payload_digest", "left").select(
        "record_id", F.when(revisits, "revisit").otherwise("response").alias("record_type"), "target_uri",
        F.when(revisits, F.concat(F.lit("<urn:page:"), F.col("first_id").cast("string"), F.lit(">"))).alias("refers_to"),
        "payload_digest", F.octet_length("payload").cast("long").alias("payload_bytes"), "payload")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC archives and report each record as it reads back.

    Responses are measured on their payload; of revisits only headers are read.
    """
    prepare_workers(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    path = new_run_dir(spark, "web-archive")
    page_records(read_table(spark, folder, "pages")).write.format("warc").mode("append").save(path)
    page_of = lambda column: F.regexp_extract(column, r"^<urn:page:(-?\d+)>$", 1).cast("long")
    responses = spark.read.format("warc").load(path).where("record_type = 'response'").select(
        page_of("record_id").alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"), "record_type", F.lit(None).cast("long").alias("refers_to"))
    headers = StructType([field for field in StructType.fromDDL(SCHEMA) if field.name != "payload"])
    revisits = spark.read.format("warc").schema(headers).load(path).where("record_type = 'revisit'").select(
        page_of("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page_of("refers_to").alias("refers_to"))
    return responses.unionByName(revisits)
