"""Web archives: read ARC files, convert them to WARC, and read WARC files.

An ARC file begins with a version block that names the fields of its record headers (five in
version 1, ten in version 2). Each record is one header line, then as many bytes as its last
field declares. The converter gives every record what WARC asks for and ARC lacks: an
identifier, a timestamp in ISO form, a type, and digests of block and payload. Of records
with the same payload only the first keeps it; the others become revisits that refer to it.

Files are read and written by Spark alone, so any file system that Spark knows will do.

Defined results: from a header that can't be read, or that declares more bytes than the file has,
up to the next sound header, all bytes form one record of type ``damaged``. The converter leaves
these out; ``read_arc`` lists them. A record without an HTTP header is a ``resource``; an empty payload is kept as such and is never a revisit.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.stages import store

VOLUME_BYTES = 8 << 20  # payload bytes after which a new archive file begins
MIN_REVISIT = 100  # smaller payloads are kept with each record

ARC_FIELDS = {
    "1": ("url", "ip", "date", "content_type", "length"),
    "2": ("url", "ip", "date", "content_type", "result_code", "checksum", "location", "offset", "filename", "length"),
}
_RECORD = ("file string, position long, url string, ip string, date string, content_type string, type string, "
           "http_header binary, payload binary, payload_sha256 string")
_NAMES = [f.strip().split(" ")[0] for f in _RECORD.split(",")]


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP header with its blank line, and body; a block that isn't HTTP is all body."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    end = block.find(b"\r\n\r\n")
    return (block, b"") if end < 0 else (block[:end + 4], block[end + 4:])


# What a record header looks like in the middle of a damaged file: address, IP, date, further fields, length.
_HEADER = re.compile(rb"(?<=\n)[A-Za-z][A-Za-z0-9+.-]*:[^\n]* [0-9A-Fa-f.:]+ [0-9]{8,14} [^\n]*[0-9]+\n")


def _header(data: bytes, at: int, fields: tuple[str, ...]) -> tuple[dict, int, int] | None:
    """The header at ``at`` by field, and where its block begins and ends; None if it isn't sound."""
    end = data.find(b"\n", at)
    if end < 0:
        return None
    line = data[at:end].decode("utf-8", "replace")
    names = ARC_FIELDS["1"] if line.startswith("filedesc://") else fields
    parts = line.rsplit(" ", len(names) - 1) if names else []
    if not parts or len(parts) != len(names) or not re.fullmatch("[0-9]+", parts[-1]):
        return None
    upto = end + 1 + int(parts[-1])
    return (dict(zip(names, parts)), end + 1, upto) if upto <= len(data) else None


def parse_arc(name: str, data: bytes) -> Iterator[tuple]:
    """The records of one ARC file, in the order of ``_RECORD``."""
    at, fields = 0, ()
    while at < len(data):
        found = _header(data, at, fields)
        if found is None:
            # Without a version block that can be read, version 1 is the likelier one.
            fields = fields or ARC_FIELDS["1"]
            upto = next((m.start() for m in _HEADER.finditer(data, at + 1) if _header(data, m.start(), fields)), len(data))
            yield (name, at, None, None, None, None, "damaged", None, data[at:upto],
                   hashlib.sha256(data[at:upto]).hexdigest())
            at = upto
            continue
        record, start, upto = found
        block = data[start:upto]
        if record["url"].startswith("filedesc://"):
            fields = ARC_FIELDS.get(block[:1].decode("ascii", "replace"), ())
            header, payload, kind = b"", block, "warcinfo"
        else:
            header, payload = _split_http(block)
            kind = "response" if header else "resource"
        yield (name, at, record["url"], record["ip"], record["date"], record["content_type"], kind, header, payload,
               hashlib.sha256(payload).hexdigest())
        at = upto
        while data[at:at + 1] == b"\n":
            at += 1


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(v) for v in row if isinstance(v, bytes))
        if size >= VOLUME_BYTES or len(held) >= 5000:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in held], schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in held], schema)


def _arrow(ddl_names: list[str], kinds: str) -> pa.Schema:
    of = {"s": pa.string(), "l": pa.int64(), "b": pa.binary()}
    return pa.schema([(n, of[k]) for n, k in zip(ddl_names, kinds)])


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path).select("path", "content")


def _unpacked(content: bytes) -> bytes:
    return gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the ARC files (plain or gzip) in ``path``."""
    schema = _arrow(_NAMES, "slssss" + "sbbs")

    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                name = batch.column(0)[i].as_py()
                yield from _batches(parse_arc(name, _unpacked(batch.column(1)[i].as_py())), schema)

    return _files(spark, path).mapInArrow(run, _RECORD)


def record_id(*parts: object) -> str:
    """The same identifier whenever the same record is converted."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, parts)))}>"


def iso_time(date: str) -> str:
    """ARC's digits as a WARC date; missing digits count as the start of the period."""
    d = "".join(c for c in (date or "") if c.isdigit())
    d = (d + "00000101000000"[len(d):])[:14] if len(d) >= 4 else "19700101000000"
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def _warc_record(r: dict) -> bytes:
    header, payload = r["http_header"] or b"", r["payload"] or b""
    revisit = r["first_file"] is not None
    block = header if revisit else header + payload
    kind = "application/http; msgtype=response" if header else r["content_type"] or "application/octet-stream"
    fields = [
        ("WARC-Type", "revisit" if revisit else r["type"]),
        ("WARC-Record-ID", record_id(r["file"], r["position"])),
        ("WARC-Date", iso_time(r["date"])),
        ("WARC-Target-URI", None if r["type"] == "warcinfo" else r["url"]),
        ("WARC-IP-Address", None if r["type"] == "warcinfo" else r["ip"]),
        ("WARC-Block-Digest", "sha256:" + hashlib.sha256(block).hexdigest()),
        ("WARC-Payload-Digest", "sha256:" + r["payload_sha256"]),
    ]
    if revisit:
        fields += [("WARC-Refers-To", record_id(r["first_file"], r["first_position"])),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                   ("WARC-Payload-Length", str(len(payload)))]
    fields += [("Content-Type", kind), ("Content-Length", str(len(block)))]
    head = "".join(f"{k}: {v}\r\n" for k, v in fields if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_volumes(records: DataFrame, path: str) -> None:
    """Write each row's bytes as a gzip file of its own; the line feed that ends the bytes is the writer's."""
    records.select(F.col(records.columns[0]).cast("string").alias("value")).write.option(
        "maxRecordsPerFile", 1).option("compression", "gzip").text(path)


def arc_to_warc(spark: SparkSession, source: str, target: str, order: Column | None = None) -> None:
    """Convert the ARC files in ``source`` to WARC files in the new folder ``target``.

    Of HTTP records with equal payloads of ``MIN_REVISIT`` bytes or more, the one that comes
    first by ``order`` (an expression over the columns of ``read_arc``; by default file and
    position) stays a response.
    """
    records = read_arc(spark, source).where("type != 'damaged'")
    key = order if order is not None else F.lit(0)
    small = store(records.where((F.col("type") == "response") & (F.length("payload") >= MIN_REVISIT)).select(
        "payload_sha256", F.struct(key.alias("key"), "file", "position").alias("place")), "digests")
    firsts = store(small.groupBy("payload_sha256").agg(F.min("place").alias("first"), F.count("*").alias("n")).where(
        "n > 1").select("payload_sha256", "first"), "first-payloads")
    again = store(small.join(firsts, "payload_sha256").where("place != first").select(
        "place.file", "place.position", F.col("first.file").alias("first_file"),
        F.col("first.position").alias("first_position")), "revisits")

    def run(batches):
        held, size = [], 0
        for batch in batches:
            for r in batch.to_pylist():
                held.append(_warc_record(r))
                size += len(held[-1])
                if size >= VOLUME_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array([b"".join(held)[:-1]], pa.binary())], ["volume"])
                    held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array([b"".join(held)[:-1]], pa.binary())], ["volume"])

    write_volumes(records.join(again, ["file", "position"], "left").mapInArrow(run, "volume binary"), target)


def parse_warc(data: bytes) -> Iterator[tuple]:
    """Header fields (lower-case names), HTTP header and payload of each record, by declared lengths."""
    at = 0
    while at < len(data):
        end = data.find(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")
        fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
        if end < 0 or not lines[0].startswith("WARC/") or not fields.get("content-length", "").isdigit():
            return
        length = int(fields["content-length"])
        yield fields, *_split_http(data[end + 4:end + 4 + length])
        at = end + 4 + length + 4


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the WARC files in ``path``, payload digests computed anew where there is a payload."""
    names = ["record_id", "type", "url", "date", "refers_to", "http_header", "payload", "payload_bytes", "payload_sha256"]
    schema = _arrow(names, "sssssbbls")

    def rows(data: bytes) -> Iterator[tuple]:
        for f, header, payload in parse_warc(data):
            again = f["warc-type"] == "revisit"
            yield (f["warc-record-id"], f["warc-type"], f.get("warc-target-uri"), f.get("warc-date"),
                   f.get("warc-refers-to"), header, payload,
                   int(f["warc-payload-length"]) if again else len(payload),
                   f["warc-payload-digest"].removeprefix("sha256:") if again else hashlib.sha256(payload).hexdigest())

    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                yield from _batches(rows(_unpacked(batch.column(1)[i].as_py())), schema)

    kinds = {"b": "binary", "l": "long", "s": "string"}
    return _files(spark, path).mapInArrow(run, ", ".join(f"{n} {kinds[k]}" for n, k in zip(names, "sssssbbls")))


def http_field(name: str) -> Column:
    """A field of the column ``http_header``."""
    return F.regexp_extract(F.col("http_header").cast("string"), rf"(?i)\r\n{name}: *([^\r\n]*)", 1)

