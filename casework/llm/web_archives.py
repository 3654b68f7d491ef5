"""Converts legacy ARC archives to WARC, and reads both.

An ARC file begins with a version block that names the fields of its header lines; each record
declares its length there. Conversion derives what WARC asks for and ARC lacks: record ids, ISO
timestamps, record types and digests. A payload that another capture already holds becomes a
revisit record, which refers to that capture instead of repeating the payload.

Damaged archives are read as far as they go: lines that are no record header are passed over, and a
record that ends early keeps what is left of it and is marked as truncated.

Archives are written and read by Spark as gzip files of bounded size.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.sources import storage

#: Bytes of records in one archive file, before compression; a longer record gets its own file.
ARCHIVE_BYTES = 8_000_000
#: HTTP header that carries the integer id of a capture.
CAPTURE_HEADER = "X-Capture-Id"
ARC_END, WARC_END = "\n", "\r\n\r\n"
#: Header fields of each ARC version, as its version block lists them.
ARC_FIELDS = {
    1: "URL IP-address Archive-date Content-type Archive-length",
    2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length",
}
CAPTURE = "capture long, uri string, ip string, date string, http binary, payload binary, digest string, cut boolean, place string"


def write_archives(records: DataFrame, path: str, end: str, opening: bytes = b"") -> None:
    """Writes the binary column ``record`` of ``records`` as gzip files under ``path``, each record
    followed by ``end`` and each file begun with ``opening``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for record in batch.column(0):
                held.append(record.as_py())
                size += len(held[-1])
                if size >= ARCHIVE_BYTES:
                    yield archive(held)
                    held, size = [], 0
        if held:
            yield archive(held)

    def archive(held: list[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([opening + end.encode().join(held)], pa.binary())], names=["value"])

    # The writer puts the record separator after each row, and each row into a file of its own.
    records.select("record").mapInArrow(pack, "value binary").select(F.col("value").cast("string")).write.option(
        "lineSep", end).option("maxRecordsPerFile", 1).option("compression", "gzip").text(path)


def arc_opening(version: int, date: str = "20250101000000") -> bytes:
    """The version block that begins an ARC file."""
    block = f"{version} 0 casework\n{ARC_FIELDS[version]}\n".encode()
    return f"filedesc://archive.arc 0.0.0.0 {date} text/plain {len(block)}\n".encode() + block + b"\n"


def unpacked(data: bytes) -> bytes:
    """The content of a gzip file of any number of members, up to the first damaged byte."""
    parts = []
    while data:
        member = zlib.decompressobj(wbits=31)
        try:
            parts.append(member.decompress(data))
        except zlib.error:
            break
        data = member.unused_data
    return b"".join(parts)


def parse_arc(data: bytes) -> Iterator[tuple[dict[str, str], bytes, bool]]:
    """Header fields and content of every record of an ARC file, and whether the content ends early.
    A header line is split from its right end, so a URL may hold spaces. An archive without a
    readable version block has the fields of version 1."""
    fields, at = ARC_FIELDS[1].split(" "), 0
    while at < len(data):
        stop = data.find(b"\n", at)
        stop = len(data) if stop < 0 else stop
        line = data[at:stop].decode("utf-8", "replace").rstrip("\r")
        at = stop + 1
        opening = line.startswith("filedesc:")
        values = line.rsplit(" ", 4 if opening else len(fields) - 1)
        if len(values) < (5 if opening else len(fields)) or ":" not in values[0] or not re.fullmatch("[0-9]+", values[-1]):
            continue  # the line ends between records, or damage
        length = int(values[-1])
        content = data[at:at + length]
        at += length
        if not opening:
            yield dict(zip(fields, values)), content, len(content) < length
        elif len(names := content.decode("utf-8", "replace").splitlines()) > 1:
            fields = names[1].split(" ")


def iso_time(arc_date: str) -> str:
    """An ARC date (yyyyMMddHHmmss) as WARC writes it; the epoch's start if it is no date."""
    try:
        return datetime.strptime(arc_date, "%Y%m%d%H%M%S").strftime("%Y-%m-%dT%H:%M:%SZ")
    except ValueError:
        return "1970-01-01T00:00:00Z"


def _number(text: str | None) -> int | None:
    return int(text) if re.fullmatch("-?[0-9]{1,18}", text or "") else None


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def http_header(http: bytes, name: str) -> str | None:
    for line in http.split(b"\r\n")[1:]:
        key, _, value = line.partition(b":")
        if key.strip().lower() == name.lower().encode():
            return value.strip().decode("utf-8", "replace")
    return None


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content", "path")


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Captures of the ARC files under ``path`` (see ``CAPTURE``): the HTTP head and the payload apart,
    the payload's base32 SHA-1, the id from the capture header (NULL without one), and the archive with
    the record's number in it, which tells repeated captures apart."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, archive in zip(*batch.columns):
                rows = []
                for i, (head, block, cut) in enumerate(parse_arc(unpacked(content.as_py()))):
                    http, mark, payload = block.partition(b"\r\n\r\n")
                    rows.append((_number(http_header(http, CAPTURE_HEADER)), head["URL"], head["IP-address"],
                                 iso_time(head["Archive-date"]), http + mark, payload, payload_digest(payload), cut,
                                 f"{archive.as_py()}#{i}"))
                kinds = (pa.int64(), *[pa.string()] * 3, pa.binary(), pa.binary(), pa.string(), pa.bool_(), pa.string())
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(kinds)],
                                                 names=[c.split()[0] for c in CAPTURE.split(", ")])

    return _files(spark, path).mapInArrow(parse, CAPTURE)


def record_id(place: str) -> str:
    """A WARC record id that every conversion of the same archive repeats."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, place)}>"


def convert(arc: DataFrame, path: str, min_payload: int = 0) -> None:
    """Writes the captures of ``read_arc`` as WARC files under ``path``.

    Of captures with equal payloads of at least ``min_payload`` bytes the one with the largest id
    is the response and the others revisit it, exact repeats of its record too; smaller and truncated
    payloads are always responses.
    """
    spark = arc.sparkSession
    kept = arc.filter((F.octet_length("payload") >= min_payload) & ~F.col("cut")).groupBy("digest").agg(
        F.max(F.struct("capture", "uri", "date", "place")).alias("kept"), F.count("*").alias("copies")).filter("copies > 1")
    kept = storage.write_snapshot(kept.select("digest", "kept"), storage.new_run_dir(spark, "first-captures"))
    marked = arc.join(kept, "digest", "left").select(
        *[c.split()[0] for c in CAPTURE.split(", ")], "kept.*").toDF(
        *[c.split()[0] for c in CAPTURE.split(", ")], "of_capture", "of_uri", "of_date", "of_place")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array([warc_record(min_payload, **row) for row in batch.to_pylist()], pa.binary())], names=["record"])

    write_archives(marked.mapInArrow(build, "record binary"), path, WARC_END)


def warc_record(min_payload: int, capture: int | None, uri: str, ip: str, date: str, http: bytes, payload: bytes,
                digest: str, cut: bool, place: str, of_capture: int | None, of_uri: str | None, of_date: str | None,
                of_place: str | None) -> bytes:
    """One capture as a WARC record, without the separator after it."""
    revisit = of_place not in (None, place) and not cut and len(payload) >= min_payload
    block = http if revisit else http + payload
    head = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": record_id(place),
        "WARC-Date": date, "WARC-Target-URI": uri, "WARC-IP-Address": ip, "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if cut:
        head["WARC-Truncated"] = "unspecified"
    if revisit:
        head |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": record_id(of_place), "WARC-Refers-To-Target-URI": of_uri,
            "WARC-Refers-To-Date": of_date,
        }
        if of_capture is not None:
            head["Refers-To-Capture"] = str(of_capture)
    head |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()) + "\r\n").encode() + block


def parse_warc(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record of a WARC file."""
    at = 0
    while at < len(data):
        stop = data.index(b"\r\n\r\n", at)
        version, *lines = data[at:stop].decode("utf-8", "replace").split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        head = {k: v.strip() for k, _, v in (line.partition(":") for line in lines)}
        start, length = stop + 4, int(head["Content-Length"])
        yield head, data[start:start + length]
        at = start + length + len(WARC_END)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of the WARC files under ``path``: capture id, URI, date, type, the payload's length and
    base32 SHA-1, the payload (NULL for revisits) and the capture that a revisit refers to. The
    digest of a stored payload is computed anew."""
    schema = ("capture long, uri string, date string, record_type string, payload_bytes long, "
              "payload_digest string, payload binary, refers_to long")

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for head, block in parse_warc(gzip.decompress(content.as_py())):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    number, other = http_header(http, CAPTURE_HEADER), head.get("Refers-To-Capture")
                    revisit = head["WARC-Type"] == "revisit"
                    rows.append((
                        _number(number), head["WARC-Target-URI"], head["WARC-Date"], head["WARC-Type"],
                        _number(http_header(http, "Content-Length")) or 0 if revisit else len(payload),
                        head["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else payload_digest(payload),
                        None if revisit else payload, _number(other)))
                kinds = (pa.int64(), *[pa.string()] * 3, pa.int64(), pa.string(), pa.binary(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(kinds)],
                                                 names=[c.split()[0] for c in schema.split(", ")])

    return _files(spark, path).mapInArrow(parse, schema)
