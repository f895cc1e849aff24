"""Write pages as WARC archives compressed with a dictionary of their own, and read them back.

Each archive is a ``.warc.zst`` file: a leading skippable frame holds a
Zstandard dictionary trained on the archive's own records, and every record is
a frame of its own, so single records can be read without the rest. A page
whose payload an earlier page has already is written as a ``revisit`` of it,
without the payload.

Archives are cut at a bounded size and written through Spark's output
committer, so they can go to any file system Spark writes to, and a task that
is run again leaves no second copy.

Defined results: a NULL page is an empty payload; of equal payloads the page
with the smallest ``page_id`` holds it; a NULL ``page_id`` never does while
another page can. Rows that repeat a ``page_id`` and its payload all hold it. A
NULL address is replaced by the record's own. An empty table gives no
records. Further columns are not archived.
"""

from __future__ import annotations

import io
import struct
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha1
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import map_batches, settle

#: Bytes of records, before compression, after which an archive is closed.
ARCHIVE_BYTES = 16 << 20
DICTIONARY_BYTES = 64 << 10
DICTIONARY_FRAME = 0x184D2A5D
#: An empty skippable frame, which readers pass over; it ends each file.
END_FRAME = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_name(page_id: int | None) -> str:
    return f"<urn:x-page:{'' if page_id is None else page_id}>"


def page_of(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:x-page:").removesuffix(">")
    return int(number) if number else None


def write_record(page_id: int | None, url: str | None, payload: bytes, digest: bytes, refers_to: int | None, date: str) -> bytes:
    """One record: an HTTP response, or only its header for a revisit."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    address = quote(url, safe="%/:=&?~#+!$,;'@()*[]") if url else record_name(page_id)[1:-1]
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": record_name(page_id),
            "WARC-Date": date, "WARC-Target-URI": address, "WARC-Payload-Digest": "sha1:" + b32encode(digest).decode()}
    if refers_to is None:
        block += payload
    else:
        head |= {"WARC-Refers-To": record_name(refers_to), "WARC-Profile": REVISIT}
    head |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in head.items()), "\r\n"]).encode() + block + b"\r\n\r\n"


def write_archive(records: list[bytes], level: int = 3) -> bytes:
    """A whole archive. A few short records are too little for a dictionary and go without."""
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, records, k=200, d=8)
    except zstandard.ZstdError:
        dictionary, lead = None, b""
    else:
        lead = struct.pack("<II", DICTIONARY_FRAME, len(dictionary.as_bytes())) + dictionary.as_bytes()
    packer = zstandard.ZstdCompressor(level=level, dict_data=dictionary)
    return lead + b"".join(map(packer.compress, records))


def _header(stream: io.BufferedReader) -> tuple[bytes, dict[str, str]]:
    first, fields = stream.readline(), {}
    while (line := stream.readline()) not in (b"\r\n", b""):
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    return first, fields


def read_archive(content: bytes) -> Iterator[dict]:
    """The records in order; payloads are checked against their digests."""
    magic, size = struct.unpack_from("<II", content) if len(content) >= 8 else (0, 0)
    dictionary, start = None, 0
    if magic == DICTIONARY_FRAME:
        dictionary, start = zstandard.ZstdCompressionDict(content[8:8 + size]), 8 + size
    reader = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(memoryview(content)[start:], read_across_frames=True)
    stream = io.BufferedReader(reader, 1 << 16)
    while True:
        first, head = _header(stream)
        if not first:
            return
        block = io.BufferedReader(io.BytesIO(stream.read(int(head["content-length"]))))
        stream.read(4)
        _, http = _header(block)
        payload = block.read() if head["warc-type"] == "response" else None
        digest = head["warc-payload-digest"].removeprefix("sha1:")
        if payload is not None and b32encode(sha1(payload).digest()).decode() != digest:
            raise ValueError(f"record {head['warc-record-id']} doesn't match its digest")
        yield {"page_id": page_of(head["warc-record-id"]), "url": head["warc-target-uri"], "record_type": head["warc-type"],
               "payload": payload, "payload_bytes": int(http["content-length"]), "payload_digest": digest,
               "refers_to": page_of(head.get("warc-refers-to"))}


def write_pages(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, date: datetime | None = None) -> None:
    """Archive ``page_id, url, html`` into the new folder ``folder``.

    Payloads of at least ``min_revisit_bytes`` bytes are stored once.
    """
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        payload.alias("payload"), F.unhex(F.sha1(payload)).alias("digest"))
    holders = settle(rows.filter(F.length("payload") >= min_revisit_bytes).groupBy("digest")
                     .agg(F.min("page_id").alias("holder"), F.count("*").alias("pages"))
                     .filter(F.col("pages") > 1).select("digest", "holder"))
    other = F.when(~F.col("page_id").eqNullSafe(F.col("holder")), F.col("holder"))

    def write(batches):
        records, size = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                records.append(write_record(row["page_id"], row["url"], row["payload"], row["digest"], row["refers_to"], stamp))
                size += len(records[-1])
                if size >= ARCHIVE_BYTES:
                    yield pa.RecordBatch.from_pydict({"archive": pa.array([write_archive(records)], pa.binary())})
                    records, size = [], 0
        if records:
            yield pa.RecordBatch.from_pydict({"archive": pa.array([write_archive(records)], pa.binary())})

    linked = rows.join(holders, "digest", "left").select("page_id", "url", "payload", "digest", other.alias("refers_to"))
    archives = map_batches(linked, write, "archive binary")
    # The text writer copies a string's bytes as they are; one archive fills one file.
    (archives.select(F.col("archive").cast("string")).write
     .option("lineSep", END_FRAME).option("maxRecordsPerFile", 1).text(folder))


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archives in ``folder``; revisits have no payload."""
    columns = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload", pa.binary()),
                         ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64())])

    def read(batches):
        for batch in batches:
            for content in batch["content"]:
                rows, size = [], 0
                for record in read_archive(content.as_py()):
                    rows.append(record)
                    size += len(record["payload"] or b"")
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, columns)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, columns)

    files = spark.read.format("binaryFile").load(folder).select("content")
    return map_batches(files, read, "page_id long, url string, record_type string, payload binary, payload_bytes long, "
                                    "payload_digest string, refers_to long")
