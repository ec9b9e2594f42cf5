"""Conversion of legacy ARC web archives to WARC.

An ARC file begins with a record about itself whose body names the format's
version and the fields of the header lines that follow. Each later record is
one such line (its last field is the body's length), the body, and a line
break. Version 1 lines have 5 fields, version 2 lines 10.

WARC needs more than ARC has, so the conversion makes it up in a repeatable
way: a record's identifier comes from its archive's name and its offset, its
time from the 14-digit date, its type from the scheme of its address, and its
digest from the payload (the HTTP body).
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.workspace import Workspace

FIELDS = {
    "1": ("url", "ip", "date", "mime", "length"),
    "2": ("url", "ip", "date", "mime", "status", "checksum", "location", "offset", "file", "length"),
}
#: Records in a WARC file; a file is read by one task, record by record.
RECORDS_PER_FILE = 2000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
END = "\r\n\r\n"

ARC_SCHEMA = "record_id string, url string, ip string, date string, mime string, head binary, payload binary, payload_bytes long, payload_digest string"
WARC_SCHEMA = "record_id string, record_type string, url string, date string, refers_to_id string, head binary, payload binary, payload_bytes long, payload_digest string"


def arc_records(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, header fields and body of each record but the one about the file.

    A line that isn't a header of the file's version is passed over, so
    reading goes on at the next one that is. A body that is cut off is
    returned as far as it goes.
    """
    fields, at = FIELDS["1"], 0
    while at < len(content):
        end = content.find(b"\n", at)
        end = len(content) if end < 0 else end
        line = content[at:end].decode("utf-8", "replace").rstrip("\r")
        about = line.startswith("filedesc://")
        # An address may hold spaces, the other fields don't.
        parts = line.rsplit(" ", (5 if about else len(fields)) - 1)
        if len(parts) != (5 if about else len(fields)) or not (parts[-1].isascii() and parts[-1].isdigit()):
            at = end + 1
            continue
        body = content[end + 1 : end + 1 + int(parts[-1])]
        if about:
            fields = FIELDS.get(body[:1].decode("latin-1"), FIELDS["1"])
        else:
            yield at, dict(zip(fields, parts)), body
        at = end + 1 + int(parts[-1])


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base 32, as WARC digests are written."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_date(date: str) -> str:
    """A 14-digit date as WARC writes it; the epoch if it is no date."""
    try:
        return datetime.strptime(date[:14].ljust(14, "0"), "%Y%m%d%H%M%S").strftime("%Y-%m-%dT%H:%M:%SZ")
    except ValueError:
        return "1970-01-01T00:00:00Z"


def read_arc(archives: DataFrame) -> DataFrame:
    """Records of ARC files, given as rows of `path` and `content` as Spark's binaryFile source reads them.

    For HTTP addresses, `head` is the status line with the headers and
    `payload` what follows; others are all payload. A null content has no records.
    """

    def run(batches):
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows = []
                for offset, fields, body in arc_records(content.as_py() or b""):
                    head, gap, payload = body.partition(b"\r\n\r\n") if fields["url"].lower().startswith("http") and body.startswith(b"HTTP/") else (b"", b"", body)
                    name = uuid.uuid5(uuid.NAMESPACE_URL, f"{path}#{offset}")
                    rows.append((f"urn:uuid:{name}", fields["url"], fields["ip"], warc_date(fields["date"]), fields["mime"], head + gap, payload, len(payload), digest(payload)))
                    if len(rows) == 500:
                        yield _batch(rows, arc_types)
                        rows = []
                if rows:
                    yield _batch(rows, arc_types)

    arc_types = _types(ARC_SCHEMA)
    return archives.select("path", "content").mapInArrow(run, ARC_SCHEMA)


def _types(schema: str) -> dict[str, pa.DataType]:
    types = {"string": pa.string(), "binary": pa.binary(), "long": pa.int64()}
    return {name: types[kind] for name, kind in (part.split() for part in schema.split(", "))}


def _batch(rows: list[tuple], types: dict[str, pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types.values())], names=list(types))


def mark_revisits(records: DataFrame, newest: Column, at_least: int = 0) -> DataFrame:
    """Adds `refers_to_id`: of records with equal payloads of `at_least` bytes, all but one refer to that one.

    The one has the largest `newest` (then the largest identifier). Only
    identifiers and digests are shuffled to find it. Records of other than
    HTTP addresses take part like any other.
    """
    known = records.select("record_id", "payload_digest", "payload_bytes", newest.alias("_newest"))
    first = known.where(F.col("payload_bytes") >= at_least).groupBy("payload_digest").agg(F.max(F.struct("_newest", "record_id")).alias("_first"), F.count("*").alias("_copies"))
    later = known.join(first.where("_copies > 1"), "payload_digest").where(F.col("payload_bytes") >= at_least)
    later = later.where("record_id != _first.record_id").select("record_id", F.col("_first.record_id").alias("refers_to_id"))
    return records.join(later, "record_id", "left")


def warc_text(records: DataFrame) -> Column:
    """A record as WARC writes it, but for the two line breaks at its end."""
    revisit = F.col("refers_to_id").isNotNull()
    http = F.octet_length("head") > 0
    body = F.when(revisit, F.col("head")).otherwise(F.concat("head", "payload"))
    field = lambda name, value: F.concat(F.lit(f"\r\n{name}: "), value)
    lines = [
        F.lit("WARC/1.0\r\nWARC-Type: "),
        F.when(revisit, "revisit").when(http, "response").otherwise("resource"),
        field("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))),
        field("WARC-Date", F.col("date")),
        field("WARC-Target-URI", F.col("url")),
        F.when(F.col("ip").rlike("^[0-9a-fA-F.:]+$"), field("WARC-IP-Address", F.col("ip"))).otherwise(""),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        field("WARC-Payload-Length", F.col("payload_bytes").cast("string")),
        F.when(revisit, F.concat(field("WARC-Refers-To", F.concat(F.lit("<"), "refers_to_id", F.lit(">"))), field("WARC-Profile", F.lit(REVISIT_PROFILE)))).otherwise(""),
        field("Content-Type", F.when(http, "application/http; msgtype=response").otherwise(F.col("mime"))),
        field("Content-Length", F.octet_length(body).cast("string")),
        F.lit(END),
    ]
    return F.concat(F.concat(*lines).cast("binary"), body).cast("string")


def write_warc(records: DataFrame, folder: str, per_file: int = RECORDS_PER_FILE) -> None:
    """Write marked records as gzip-compressed WARC files to a new folder.

    Spark's text writer puts each value's bytes down as they are, and the two
    line breaks that end a WARC record are its line separator.
    """
    out = records.select(warc_text(records).alias("value")).write
    out.option("lineSep", END).option("compression", "gzip").option("maxRecordsPerFile", per_file).text(folder)


def warc_records(file: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (lower-case names) and body of each record, by its declared length."""
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, file.read(int(fields["content-length"]))


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Records of a folder of gzip-compressed WARC files; a revisit's payload is empty."""

    def run(batches):
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for fields, body in warc_records(gzip.GzipFile(fileobj=io.BytesIO(content.as_buffer()))):
                    http = fields.get("content-type", "").startswith("application/http")
                    head, gap, payload = body.partition(b"\r\n\r\n") if http else (b"", b"", body)
                    bare = lambda name: fields[name].strip("<>") if name in fields else None
                    rows.append((bare("warc-record-id"), fields["warc-type"], fields.get("warc-target-uri"), fields["warc-date"], bare("warc-refers-to"), head + gap, payload, int(fields["warc-payload-length"]), fields["warc-payload-digest"].removeprefix("sha1:")))
                    if len(rows) == 500:
                        yield _batch(rows, warc_types)
                        rows = []
                if rows:
                    yield _batch(rows, warc_types)

    warc_types = _types(WARC_SCHEMA)
    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(run, WARC_SCHEMA)


def convert_arc(archives: DataFrame, folder: str, newest: Column, at_least: int = 0) -> DataFrame:
    """Convert ARC files to WARC files in a new `folder`, and return the records read back from there.

    `newest` tells which of several records with equal payloads keeps it. The
    records are parsed once and stored, as finding equal payloads reads them again.
    """
    records = Workspace(archives.sparkSession).write(read_arc(archives), "arc_records")
    write_warc(mark_revisits(records, newest, at_least), folder)
    return read_warc(archives.sparkSession, folder)
