"""Web archives of individually compressed records that share a dictionary.

An archive file is a WARC file compressed with Zstandard. It begins with a
skippable frame that holds a dictionary built from its own records; every
record follows as a frame of its own, so single records can be read alone.
Records of a payload that another record already holds are ``revisit`` records
without the payload.

Spark's text writer stores the files, so they may lie in any storage that Spark
can write to, and a lost task leaves no half file. The writer puts a separator
after every row of frames; here that is an empty skippable frame, which readers ignore.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, islice
from urllib.parse import quote, unquote

import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.rows import FILE_PARTS, PART_BYTES, gathered, map_rows, stored

#: Marks the skippable frame that holds the dictionary.
DICTIONARY_FRAME = 0x184D2A5D
#: A skippable frame of no bytes.
EMPTY_FRAME = "P*M\x18\0\0\0\0"
DICTIONARY_BYTES = 64 * 1024
#: Records of a file that its dictionary is built from, up to this many bytes.
SAMPLE_BYTES = 8 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: What the writer needs of each record.
RECORD_COLUMNS = ("page_id", "url", "payload", "sha1", "refers_to")


def with_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Find, for each page's payload (its html in UTF-8), the record that stands for all equal ones.

    Among equal payloads of at least ``least_bytes`` bytes the largest
    page_id is the response; ``refers_to`` names it on all other rows. Rows
    that repeat that page_id are responses too. A null html is an empty
    payload.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    records = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"), F.sha1(payload).alias("sha1"))
    repeated = records.filter(F.octet_length("payload") >= least_bytes).groupBy("sha1").agg(
        F.max("page_id").alias("newest"), F.count("*").alias("copies")).filter("copies > 1").select("sha1", "newest")
    # Stored, so that Spark can split the join for a payload with very many copies.
    joined = records.join(stored(repeated, "repeated-payloads"), "sha1", "left")
    return joined.withColumn("refers_to", F.expr("if(page_id <=> newest, null, newest)")).select(*RECORD_COLUMNS)


def record_bytes(page_id: int | None, url: str | None, payload: bytes, sha1: str, refers_to: int | None, written: str) -> bytes:
    """One uncompressed WARC record: a response with its payload, or a revisit with its HTTP header only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": written,
        "WARC-Target-URI": None if url is None else quote(url, safe="".join(map(chr, range(33, 127)))),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(sha1)).decode(),
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if revisit else None,
        "WARC-Profile": PROFILE if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return head.encode() + b"\r\n" + block + b"\r\n\r\n"


def build_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary of what the records have in common; with too few records to learn from, their own beginning."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(records)[:DICTIONARY_BYTES], dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def archive_parts(records: Iterator[bytes], part_bytes: int = PART_BYTES, file_parts: int = FILE_PARTS,
                  sample_bytes: int = SAMPLE_BYTES) -> Iterator[bytes]:
    """The frames of all records in parts; every ``file_parts`` of them make a file that begins with its own dictionary."""
    while True:
        sample, size = [], 0
        while size < sample_bytes and (record := next(records, None)) is not None:
            sample.append(record)
            size += len(record)
        if not sample:
            return
        dictionary = build_dictionary(sample)
        packed = dictionary.as_bytes()
        compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary)
        # What this file has no room for stays in ``records`` and begins the next one.
        records = chain(sample, records)
        frames = chain([struct.pack("<II", DICTIONARY_FRAME, len(packed)) + packed], map(compressor.compress, records))
        yield from islice(gathered(frames, part_bytes=part_bytes), file_parts)


def write_archives(records: DataFrame, path: str, part_bytes: int = PART_BYTES, file_parts: int = FILE_PARTS) -> None:
    """Write one record per row of ``records`` (see ``with_revisits``) to archive files in a new folder.

    A file is closed at ``file_parts`` parts of about ``part_bytes``, however
    many records a partition holds.
    """
    written = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def parts(rows):
        return ((part,) for part in archive_parts((record_bytes(*row, written) for row in rows), part_bytes, file_parts))

    packed = map_rows(records.select(*RECORD_COLUMNS), parts, {"part": "binary"}, batch_rows=1)
    packed.select(F.col("part").cast("string")).write.option("lineSep", EMPTY_FRAME).option(
        "maxRecordsPerFile", file_parts).text(path)


def records_in(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record in an archive file."""
    dictionary = None
    if len(content) > 8 and struct.unpack("<I", content[:4])[0] == DICTIONARY_FRAME:
        size = struct.unpack("<I", content[4:8])[0]
        dictionary = zstandard.ZstdCompressionDict(content[8:8 + size])
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    with io.BufferedReader(decompressor.stream_reader(io.BytesIO(content), read_across_frames=True), 1 << 20) as stream:
        while version := stream.readline():
            if not version.startswith(b"WARC/"):
                raise ValueError("Damaged archive: a record does not begin with its version")
            fields = {}
            while (line := stream.readline().strip()):
                name, _, value = line.decode().partition(": ")
                fields[name] = value
            block = stream.read(int(fields["Content-Length"]))
            stream.read(4)
            yield fields, block


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives in a folder; each task holds one compressed file at a time.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``,
    ``payload_bytes`` and ``payload_digest`` of the full payload, and the
    ``payload`` itself, null on revisits. A payload that does not match its
    digest raises an error.
    """
    def number(field: str | None) -> int | None:
        digits = (field or "").removeprefix("<urn:page:").removesuffix(">")
        return int(digits) if digits else None

    def read(rows):
        for (content,) in rows:
            for fields, block in records_in(content):
                http, _, payload = block.partition(b"\r\n\r\n")
                digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                whole = fields["WARC-Type"] == "response"
                if whole and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                    raise ValueError(f"Damaged archive: {fields['WARC-Record-ID']} does not match its digest")
                url = fields.get("WARC-Target-URI")
                yield (number(fields["WARC-Record-ID"]), None if url is None else unquote(url), fields["WARC-Type"],
                       number(fields.get("WARC-Refers-To")), int(http.rpartition(b" ")[2]), digest, payload if whole else None)

    columns = {"page_id": "long", "url": "string", "record_type": "string", "refers_to": "long",
               "payload_bytes": "long", "payload_digest": "string", "payload": "binary"}
    files = spark.read.format("binaryFile").load(path).filter("length > 0").select("content")
    return map_rows(files, read, columns, batch_rows=100)
