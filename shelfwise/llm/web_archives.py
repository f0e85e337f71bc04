"""Converting legacy ARC archives to WARC, and reading WARC archives.

An ARC file starts with a version block that names the fields of its record lines.
Each record line ends with the declared length of what follows.  Conversion gives every
record a WARC identifier, timestamp, type and digests.  Of records with equal payloads
one keeps it, and the others become revisits that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_SEPARATOR = "\r\n\r\n"
RECORDS_PER_FILE = 5_000
# On web pages level 4 takes 40 % of the CPU time of the default level, for files 4 % larger.
GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "FOUR"}
_ARC_COLUMNS = ("record_id string, kind string, uri string, ip string, date string, mime string, "
                "head binary, payload binary, payload_bytes long, payload_digest string")
_WARC_COLUMNS = ("record_id string, record_type string, refers_to string, uri string, date string, "
                 "head string, payload_bytes long, payload_digest string")
# Names that the two ARC versions give the fields this converter uses.
_ARC_FIELDS = {"URL": "uri", "IP-address": "ip", "Archive-date": "date", "Content-type": "mime",
               "Archive-length": "length"}


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base 32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _open(content: bytes) -> io.BufferedIOBase:
    raw = io.BytesIO(content)
    return io.BufferedReader(gzip.GzipFile(fileobj=raw)) if content[:2] == b"\x1f\x8b" else raw


def parse_arc(content: bytes, name: str) -> Iterator[dict]:
    """The records of one ARC file, gzipped or not; ``name`` makes their identifiers unique.

    The version block comes first, as a ``warcinfo`` record.  A record that ends before
    its declared length raises ``ValueError``.
    """
    file, fields, number = _open(content), None, 0
    while line := file.readline():
        line = line.decode("utf-8", "replace").strip("\r\n")
        if not line:
            continue
        if fields is None:
            body = file.read(int(line.rsplit(" ", 1)[1]))
            fields = body.decode("utf-8", "replace").splitlines()[1].split()
            parts = dict(zip(("uri", "ip", "date", "mime"), line.rsplit(" ", 4)))
            length, kind = len(body), "warcinfo"
        else:
            # Addresses may hold spaces; the fields after them do not.
            values = dict(zip(fields, line.rsplit(" ", len(fields) - 1)))
            parts = {_ARC_FIELDS[f]: v for f, v in values.items() if f in _ARC_FIELDS}
            length = int(parts.pop("length"))
            body = file.read(length)
            kind = "response" if body.startswith(b"HTTP/") else "resource"
        if len(body) < length:
            raise ValueError(f"record {number} of {name} is cut off")
        head, gap, payload = body.partition(b"\r\n\r\n") if kind == "response" else (b"", b"", body)
        d = parts["date"].ljust(14, "0")
        yield parts | {
            "record_id": str(uuid.uuid5(uuid.NAMESPACE_URL, f"{name}#{number}")), "kind": kind,
            "date": f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z",
            "head": head + gap, "payload": payload, "payload_bytes": len(payload),
            "payload_digest": payload_digest(payload)}
        number += 1


def _frames(records: Iterator[dict], columns: str, rows: int = 500) -> Iterator[pd.DataFrame]:
    names, held = [c.split()[0] for c in columns.split(", ")], []
    for record in records:
        held.append(record)
        if len(held) == rows:
            yield pd.DataFrame(held, columns=names)
            held = []
    if held:
        yield pd.DataFrame(held, columns=names)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of all ARC files in a folder."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"]):
                yield from _frames(parse_arc(content, name), _ARC_COLUMNS)

    return files.select("path", "content").mapInPandas(run, _ARC_COLUMNS)


def _fields(**values: Column) -> Column:
    """WARC header lines; a null value leaves its line out."""
    return F.concat_ws("\r\n", F.lit("WARC/1.0"), *[
        F.concat(F.lit(name.replace("_", "-") + ": "), value) for name, value in values.items()])


def convert_arc(spark: SparkSession, arc_path: str, warc_path: str,
                preference: Column | None = None) -> None:
    """Write the records of all ARC files in one folder as gzipped WARC files to another.

    Of records with equal payloads, empty ones too, the one with the highest
    ``preference`` (an expression over ``read_arc`` columns; the latest by default) keeps
    the payload.  Version blocks become ``warcinfo`` records and never revisits.
    """
    records = read_arc(spark, arc_path)
    preference = F.col("date") if preference is None else preference
    # The payloads stay out of this part: only digests are grouped.
    found = records.where("kind != 'warcinfo'").select(
        "record_id", "payload_digest", F.struct(preference, "record_id").alias("rank"))
    kept = found.groupBy("payload_digest").agg(F.max("rank")["record_id"].alias("refers_to"))
    revisits = (found.join(kept, "payload_digest").where("record_id != refers_to")
                .select("record_id", "refers_to"))
    joined = records.join(revisits, "record_id", "left")
    again = F.col("refers_to").isNotNull()
    block = F.when(again, F.col("head")).otherwise(F.concat("head", "payload"))
    urn = lambda c: F.concat(F.lit("<urn:uuid:"), c, F.lit(">"))
    header = _fields(
        WARC_Type=F.when(again, "revisit").otherwise(F.col("kind")), WARC_Record_ID=urn(F.col("record_id")),
        WARC_Date=F.col("date"), WARC_Target_URI=F.when(F.col("kind") != "warcinfo", F.col("uri")),
        WARC_IP_Address=F.when(F.col("kind") != "warcinfo", F.col("ip")), WARC_Refers_To=urn(F.col("refers_to")),
        WARC_Profile=F.when(again, "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"),
        WARC_Payload_Digest=F.concat(F.lit("sha1:"), "payload_digest"),
        X_Payload_Length=F.col("payload_bytes").cast("string"),
        Content_Type=F.when(F.col("kind") == "response", "application/http; msgtype=response")
        .otherwise(F.col("mime")),
        Content_Length=F.octet_length(block).cast("string"))
    whole = F.concat(header.cast("binary"), F.lit(RECORD_SEPARATOR).cast("binary"), block)
    (joined.select(whole.cast("string")).write.option("lineSep", RECORD_SEPARATOR)
     .options(**GZIP_OPTIONS).option("maxRecordsPerFile", RECORDS_PER_FILE).text(warc_path))


def parse_warc(content: bytes) -> Iterator[dict]:
    """The records of one WARC file, gzipped or not.

    The payload of every record that has one is held against its digest; a
    difference raises ``ValueError``.
    """
    file = _open(content)
    while line := file.readline():
        if not line.strip():
            continue
        fields = {}
        while (line := file.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.strip()
        block, kind = file.read(int(fields["content-length"])), fields["warc-type"]
        http = fields.get("content-type", "").startswith("application/http")
        head, _, payload = block.partition(b"\r\n\r\n") if http else (b"", b"", block)
        digest, size = fields.get("warc-payload-digest", "").removeprefix("sha1:"), len(payload)
        if kind == "revisit":
            size = int(fields["x-payload-length"]) if "x-payload-length" in fields else None
        elif digest != payload_digest(payload):
            raise ValueError(f"payload of {fields['warc-record-id']} does not match its digest")
        yield {"record_id": fields["warc-record-id"][10:-1], "record_type": kind,
               "refers_to": fields["warc-refers-to"][10:-1] if "warc-refers-to" in fields else None,
               "uri": fields.get("warc-target-uri"), "date": fields["warc-date"],
               "head": head.decode("utf-8", "replace"), "payload_bytes": size, "payload_digest": digest}


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of all WARC files in a folder, without the payloads."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                yield from _frames(parse_warc(content), _WARC_COLUMNS)

    return files.select("content").mapInPandas(run, _WARC_COLUMNS)
