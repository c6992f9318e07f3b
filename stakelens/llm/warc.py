"""Zstandard WARC archives: one frame per record, after a skippable frame that holds the dictionary.

``write_archives`` turns rows into archive files in a shared folder,
``read_archives`` reads such files back and checks every header and length.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakelens.llm.arrow_batches import read_table, ship_package, slices, stored, texts_of
from stakelens.session import shared_dir

#: Magic number of the skippable frame that carries a dictionary.
DICTIONARY_FRAME = 0x184D2A5D
#: The dictionary is made of the archive's first payloads, up to so many bytes.
DICTIONARY_BYTES = 64 << 10
#: An archive is closed once it has this many bytes.
ARCHIVE_BYTES = 1 << 30
READ_BYTES = 1 << 20
NO_DATE = "1970-01-01T00:00:00Z"


def digest_of(payload: bytes) -> str:
    """SHA-1 in base32, as WARC headers write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(key: str, url: str | None, payload: bytes, refers_to: str | None) -> bytes:
    """One WARC record.  A revisit keeps the HTTP header, with the full length, and leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    header = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:record:{key}>",
              f"WARC-Date: {NO_DATE}", f"WARC-Payload-Digest: sha1:{digest_of(payload)}",
              "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        header.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda match: f"%{ord(match[0]):02X}", url))
    if refers_to is not None:
        header += [f"WARC-Refers-To: <urn:record:{refers_to}>",
                   "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(header).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _fields(lines: bytes) -> dict[str, str]:
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines.decode(errors="replace").split("\r\n"))}


def parse_record(data: bytes) -> dict:
    """The parts of one record; raises ValueError where a header, a length or a digest is wrong.

    The payload of an HTTP response is its body, that of any other record its
    whole block.  Lengths and SHA-1 digests are checked where the record has them.
    """
    header, gap, rest = data.partition(b"\r\n\r\n")
    version, _, lines = header.partition(b"\r\n")
    if not gap or not version.startswith(b"WARC/1."):
        raise ValueError(f"not a WARC record: {data[:40]!r}")
    fields = _fields(lines)
    size = int(fields["content-length"])
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise ValueError(f"{fields['warc-record-id']}: {len(rest) - 4} bytes, but its header says {size}")
    kind, payload, full = fields["warc-type"], rest[:size], size
    if kind in ("response", "revisit") and fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        full = int(_fields(http.partition(b"\r\n")[2]).get("content-length", len(payload)))
    known, digest = fields.get("warc-payload-digest", ""), digest_of(payload)
    if kind == "revisit":
        payload, digest = None, known.removeprefix("sha1:") or None
    elif kind == "response" and "warc-truncated" not in fields and (len(payload) != full or known.startswith("sha1:") and known[5:] != digest):
        raise ValueError(f"{fields['warc-record-id']}: the payload doesn't fit its length or digest")
    name = lambda field: fields[field].removeprefix("<urn:record:").removesuffix(">") if field in fields else None
    return {"record_id": name("warc-record-id"), "target_uri": fields.get("warc-target-uri"), "record_type": kind,
            "refers_to": name("warc-refers-to"), "payload": payload, "payload_bytes": full, "payload_digest": digest}


def load_dictionary(content: bytes) -> zstandard.ZstdCompressionDict:
    """A dictionary as archives carry it: trained or plain text, itself compressed or not."""
    if content.startswith(zstandard.FRAME_HEADER):
        content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
    return zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_AUTO)


def read_records(stream) -> Iterator[dict]:
    """Records of an archive: load the dictionary, then decode one frame after another."""
    magic, size = struct.unpack("<II", stream.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive doesn't begin with a dictionary")
    decoder = zstandard.ZstdDecompressor(dict_data=load_dictionary(stream.read(size)))
    waiting = stream.read(READ_BYTES)
    while waiting:
        frame, parts = decoder.decompressobj(), []
        while not frame.eof:
            if not waiting and not (waiting := stream.read(READ_BYTES)):
                raise ValueError("the archive ends within a frame")
            parts.append(frame.decompress(waiting))
            waiting = frame.unused_data
        yield parse_record(b"".join(parts))
        waiting = waiting or stream.read(READ_BYTES)


class Archive:
    """A new archive file; its name is not used twice, so that a repeated task leaves finished files alone."""

    def __init__(self, folder: str, first: list[bytes]):
        files, path = pa.fs.FileSystem.from_uri(folder)
        files.create_dir(path)
        name = f"{uuid.uuid4().hex}.warc.zst"
        self.uri, self.records, self.size = f"{folder}/{name}", 0, 0
        self.file = files.open_output_stream(f"{path}/{name}", compression=None)
        words = b"".join(first)[:DICTIONARY_BYTES] or b"<!DOCTYPE html>"
        self.file.write(struct.pack("<II", DICTIONARY_FRAME, len(words)) + words)
        known = zstandard.ZstdCompressionDict(words, zstandard.DICT_TYPE_RAWCONTENT)
        known.precompute_compress(level=3)
        self.encoder = zstandard.ZstdCompressor(dict_data=known)

    def add(self, record: bytes) -> None:
        frame = self.encoder.compress(record)
        self.file.write(frame)
        self.records, self.size = self.records + 1, self.size + len(frame)


def write_archives(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``record_id``, ``url``, ``payload`` and ``refers_to`` (all text) as records.

    Returns the finished archives as ``uri`` and ``records``; only files in this
    list count.  ``folder`` is one that all executors and readers share.  Null
    payloads are empty, null URLs are left out.
    """
    ship_package(rows.sparkSession)

    def run(batches):
        archive = None
        for batch in batches:
            for piece in slices(batch, "payload"):
                payloads = texts_of(piece, "payload")
                archive = archive or Archive(folder, payloads)
                keys, urls, others = (piece.column(piece.schema.get_field_index(name)).to_pylist() for name in ("record_id", "url", "refers_to"))
                for parts in zip(keys, urls, payloads, others):
                    archive.add(record_bytes(*parts))
                if archive.size >= ARCHIVE_BYTES:
                    yield _closed(archive)
                    archive = None
        if archive:
            yield _closed(archive)

    chosen = rows.select("record_id", "url", "payload", "refers_to")
    return stored(chosen.mapInArrow(run, "uri string, records long"))


def _closed(archive: Archive) -> pa.RecordBatch:
    archive.file.close()
    return pa.RecordBatch.from_pydict({"uri": [archive.uri], "records": pa.array([archive.records], pa.int64())})


RECORD = pa.schema([("record_id", pa.string()), ("target_uri", pa.string()), ("record_type", pa.string()),
                    ("refers_to", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])


def read_archives(archives: DataFrame) -> DataFrame:
    """All records of the archives in ``uri``; fails where one is damaged or lacks records."""
    ship_package(archives.sparkSession)

    def run(batches):
        for batch in batches:
            for uri, expected in zip(*(column.to_pylist() for column in batch.columns)):
                files, path = pa.fs.FileSystem.from_uri(uri)
                with files.open_input_stream(path, compression=None) as stream:
                    found, size, seen = [], 0, 0
                    for record in read_records(stream):
                        found.append(record)
                        size, seen = size + record["payload_bytes"] + 500, seen + 1
                        if size > READ_BYTES:
                            yield pa.RecordBatch.from_pylist(found, RECORD)
                            found, size = [], 0
                    if found:
                        yield pa.RecordBatch.from_pylist(found, RECORD)
                if expected is not None and seen != expected:
                    raise ValueError(f"{uri} has {seen} records instead of {expected}")

    parts = archives.select("uri", "records").repartition(archives.sparkSession.sparkContext.defaultParallelism, "uri")
    return parts.mapInArrow(run, "record_id string, target_uri string, record_type string, refers_to string, "
                                 "payload binary, payload_bytes long, payload_digest string")


def mark_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: the largest page_id with the same payload, for all other pages that have it.

    Payloads of fewer than ``least_bytes`` bytes are never revisits.  A repeated
    row of the largest page_id is a response of its own.  A null page_id counts
    as smallest.
    """
    known = pages.withColumn("digest", F.sha2("payload", 256))
    last = (known.where(F.octet_length("payload") >= least_bytes).groupBy("digest")
            .agg(F.max("page_id").alias("last_id"), F.count("*").alias("copies")).where("copies > 1"))
    return known.join(last.select("digest", "last_id"), "digest", "left").withColumn(
        "refers_to", F.when(~F.col("last_id").eqNullSafe(F.col("page_id")), F.col("last_id"))).drop("digest", "last_id")


def archive_table(pages: DataFrame, folder: str) -> DataFrame:
    """Write all pages to archives in ``folder``, read them back, and list every record."""
    rows = mark_revisits(pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload")))
    archives = write_archives(rows.select(
        F.coalesce(F.col("page_id").cast("string"), F.lit("")).alias("record_id"), "url", "payload", F.col("refers_to").cast("string")), folder)
    return read_archives(archives).select(
        F.nullif("record_id", F.lit("")).cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the landed pages under the shared folder and return what the archives hold."""
    folder = f"{shared_dir(spark)}/warc/{uuid.uuid4().hex}"
    return archive_table(read_table(spark, tables_dir, "pages", "page_id", "url", "html"), folder)
