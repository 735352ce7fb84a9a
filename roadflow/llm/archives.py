"""Convert legacy ARC web archives to WARC, and read WARC back.

An ARC file begins with a version block that names the fields of its record headers; version 1
has five, version 2 ten. Each record is one header line and as many bytes as it declares. The
converter gives each record what WARC asks for: an identifier, a UTC time, a type and a payload
digest. A payload that occurs several times is stored once; the other records are revisits that
refer to it.

Both formats end a record with fixed bytes, so Spark's text writer, with these as its line
separator, writes them as valid archives to any storage, in parallel and with its commit protocol.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm.graph import saved
from roadflow.llm.skew import join_facts

WARC_END = "\r\n\r\n"
#: Records in one written file, which bounds what the task that reads it holds.
RECORDS_IN_FILE = 5_000
#: Payloads under this many bytes are stored each time.
REVISIT_BYTES = 1_000
ROWS_OUT = 256
FIELDS = {"1": ["url", "ip", "date", "type", "length"],
          "2": ["url", "ip", "date", "type", "result", "checksum", "location", "offset", "filename", "length"]}


def _opened(content: bytes) -> io.BufferedIOBase:
    return gzip.open(io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)


def _split(block: bytes) -> tuple[bytes, bytes]:
    """HTTP header, with its blank line, and payload of a record block; a block without a header is all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    head, gap, payload = block.partition(b"\r\n\r\n")
    return head + gap, payload


def _key(head: bytes, field: str) -> int | None:
    found = re.search(rb"(?im)^" + re.escape(field.encode()) + rb":\s*(-?\d+)\s*$", head)
    return int(found[1]) if found else None


def arc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields, block) of each record of an ARC file, by the file's own version."""
    file, fields = _opened(content), None
    while line := file.readline():
        if line.strip():
            parts = line.decode("utf-8", "replace").rstrip("\r\n").split(" ")
            block = file.read(int(parts[-1]))
            if fields is None:
                if not parts[0].startswith("filedesc://"):
                    raise ValueError("an ARC file starts with a filedesc record")
                fields = FIELDS[block.split(b" ", 1)[0].decode()]
            elif len(parts) != len(fields):
                raise ValueError(f"{len(parts)} fields in an ARC header, {len(fields)} expected: {line[:200]!r}")
            else:
                yield dict(zip(fields, parts)), block


def _converted(content: bytes, key_header: str) -> Iterator[tuple]:
    """Key, URI, address, time, HTTP header, payload, digest and identifier of each record of an ARC file."""
    for head, block in arc_records(content):
        http, payload = _split(block)
        date = head["date"].ljust(14, "0")
        date = f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z"
        key = _key(http, key_header)
        digest = hashlib.sha1(payload).digest()
        name = hashlib.sha256(repr((head["url"], date, key, digest)).encode()).digest()[:16]
        yield key, head["url"], head["ip"], date, http, payload, base64.b32encode(digest).decode(), f"<urn:uuid:{uuid.UUID(bytes=name, version=5)}>"


def _revisits(files: DataFrame, key_header: str) -> DataFrame:
    """(path, revisits) for files with records that revisit others: lists of (record, refers_to).

    Of records with equal payloads of at least 1000 bytes, the one with the largest key is the
    response and the others are revisits. Records without a key, and ones that repeat the
    largest key, are responses.
    """

    def run(batches):
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows = [(path, r[0], r[6], r[7]) for r in _converted(content, key_header) if r[0] is not None and len(r[5]) >= REVISIT_BYTES]
                yield pd.DataFrame(rows, columns=["path", "key", "digest", "record"])

    large = saved(files.mapInPandas(run, "path string, key long, digest string, record string"), "large-payloads")
    first = large.groupBy("digest").agg(F.max(F.struct("key", "record")).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    return (join_facts(large, first, "digest").where("first.key > key")
            .groupBy("path").agg(F.collect_set(F.struct("record", F.col("first.record").alias("refers_to"))).alias("revisits")))


def read_arc(spark: SparkSession, path: str, key_header: str) -> DataFrame:
    """Records of the ARC files in a folder, with WARC's identifier, time and digest.

    ``key``: the integer in the HTTP header ``key_header``, null where there is none. ``refers_to``:
    the record with the same payload that this one revisits. Which these are is decided from
    keys and digests alone; payloads stay with their file, which is read once more.
    """

    def run(batches):
        for batch in batches:
            for content, revisits in zip(batch["content"], batch["revisits"]):
                refers_to = {} if revisits is None else {r["record"]: r["refers_to"] for r in revisits}
                rows = []
                for row in _converted(content, key_header):
                    rows.append((*row, refers_to.get(row[7])))
                    if len(rows) == ROWS_OUT:
                        yield frame(rows)
                        rows = []
                yield frame(rows)

    def frame(rows):
        return pd.DataFrame(rows, columns=["key", "uri", "ip", "date", "http", "payload", "digest", "record", "refers_to"]).astype({"key": "Int64"})

    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "part-*").load(path).select("path", "content"))
    return files.join(_revisits(files, key_header), "path", "left").select("content", "revisits").mapInPandas(
        run, "key long, uri string, ip string, date string, http binary, payload binary, digest string, record string, refers_to string")


def write_warc(records: DataFrame, path: str) -> None:
    """Write records of :func:`read_arc` as gzipped WARC files."""
    revisit = F.col("refers_to").isNotNull()
    block = F.when(revisit, F.col("http")).otherwise(F.concat("http", "payload"))

    def line(name, value):
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    head = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"), F.lit("\r\n"),
        line("WARC-Record-ID", F.col("record")), line("WARC-Date", F.col("date")), line("WARC-Target-URI", F.col("uri")), line("WARC-IP-Address", F.col("ip")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(revisit, F.concat(line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
                                 line("WARC-Refers-To", F.col("refers_to")))).otherwise(""),
        line("Content-Type", F.when(F.length("http") > 0, "application/http; msgtype=response").otherwise("application/octet-stream")),
        line("Content-Length", F.length(block).cast("string")), F.lit("\r\n"))
    # a binary column becomes text byte by byte, without any decoding
    text = F.concat(F.encode(head, "utf-8"), block).cast("string").alias("value")
    (records.select(text).write.option("lineSep", WARC_END).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_IN_FILE).text(path))


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields in lower case, block) of each record of a WARC file."""
    file = _opened(content)
    while line := file.readline():
        if line.startswith(b"WARC/"):
            fields = {}
            while (line := file.readline().rstrip(b"\r\n")):
                name, _, value = line.decode("utf-8", "replace").partition(":")
                fields[name.strip().lower()] = value.strip()
            yield fields, file.read(int(fields["content-length"]))


def read_warc(spark: SparkSession, path: str, key_header: str) -> DataFrame:
    """Response and revisit records: (key, record, record_type, uri, date, payload_bytes, payload_digest, refers_to, refers_to_key).

    A revisit has the payload size of the response it refers to. Digests are lower-case hex.
    """

    def run(batches):
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for head, block in warc_records(content):
                    http, payload = _split(block)
                    digest = base64.b32decode(head["warc-payload-digest"].removeprefix("sha1:"))
                    if head["warc-type"] == "response" and hashlib.sha1(payload).digest() != digest:
                        raise ValueError(f"payload of {head['warc-record-id']} does not have its digest")
                    rows.append((_key(http, key_header), head["warc-record-id"], head["warc-type"], head["warc-target-uri"], head["warc-date"], len(payload), digest.hex(), head.get("warc-refers-to")))
                yield pd.DataFrame(rows, columns=["key", "record", "record_type", "uri", "date", "payload_bytes", "payload_digest", "refers_to"]).astype({"key": "Int64"})

    # stored, as it is read twice and far smaller than the archives
    records = saved(spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content").mapInPandas(
        run, "key long, record string, record_type string, uri string, date string, payload_bytes long, payload_digest string, refers_to string"), "warc-records")
    wanted = records.where("refers_to is not null").select(F.col("refers_to").alias("wanted")).distinct()
    stored = (records.where("record_type = 'response'").join(wanted, F.col("record") == F.col("wanted"), "left_semi")
              .groupBy(F.col("record").alias("refers_to")).agg(F.max("key").alias("refers_to_key"), F.max("payload_bytes").alias("stored_bytes")))
    return records.join(stored, "refers_to", "left").select(
        "key", "record", "record_type", "uri", "date", F.coalesce("stored_bytes", "payload_bytes").alias("payload_bytes"), "payload_digest", "refers_to", "refers_to_key")


def convert(spark: SparkSession, arc: str, warc: str, key_header: str = "X-Record-Key") -> DataFrame:
    """Convert the ARC files in folder ``arc`` to WARC files in the new folder ``warc``, and read these back."""
    write_warc(read_arc(spark, arc, key_header), warc)
    return read_warc(spark, warc, key_header)
