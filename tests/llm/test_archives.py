"""Archive conversion: records written by hand come back whole."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from ledgerlens.llm import archives
from ledgerlens.llm.stages import new_path


def _arc(version: int, records: list[tuple[str, str, bytes]]) -> bytes:
    """A made-up archive file with (url, date, block) records."""
    names = {1: b"URL IP-address Archive-date Content-type Archive-length",
             2: b"URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"}
    block = b"%d 0 Test\n%s\n" % (version, names[version])
    out = b"filedesc://test.arc 0.0.0.0 20010203040506 text/plain %d\n" % len(block) + block
    middle = "text/html" if version == 1 else "text/html 200 - - 0 test.arc"
    for url, date, data in records:
        out += f"\n{url} 192.0.2.1 {date} {middle} {len(data)}\n".encode() + data
    return out


def _convert(spark, *files: bytes):
    legacy, converted = new_path(spark, "arc"), new_path(spark, "warc")
    rows = spark.createDataFrame([(bytearray(f),) for f in files], "volume binary")
    archives.write_volumes(rows.repartition(len(files)), legacy)
    archives.arc_to_warc(spark, legacy, converted, order=F.col("url"))
    return archives.read_arc(spark, legacy), {r.url: r for r in archives.read_warc(spark, converted).collect()}


HTTP = b"HTTP/1.1 200 OK\r\nX-Page-Id: 7\r\n\r\n"


def test_round_trip_of_both_versions(spark):
    long, bytes_ = b"WARC/1.0\r\n\r\n" * 20, bytes(range(256))
    _, found = _convert(
        spark, _arc(1, [("http://b", "20010203040506", HTTP + long), ("http://raw", "2001", bytes_), ("http://e", "", HTTP)]),
        _arc(2, [("http://a", "200102030405", HTTP + long), ("http://short", "20010203", HTTP + b"hi"),
                 ("http://short2", "20010203", HTTP + b"hi")]))
    assert found["http://a"].type == "response" and bytes(found["http://a"].payload) == long
    assert found["http://b"].type == "revisit" and found["http://b"].refers_to == found["http://a"].record_id
    assert found["http://b"].payload_bytes == len(long)
    assert found["http://b"].payload_sha256 == hashlib.sha256(long).hexdigest()
    assert found["http://raw"].type == "resource" and bytes(found["http://raw"].payload) == bytes_
    assert found["http://short"].type == found["http://short2"].type == "response"
    assert found["http://e"].payload_bytes == 0 and found["http://e"].type == "response"
    assert found["http://a"].date == "2001-02-03T04:05:00Z" and found["http://raw"].date == "2001-01-01T00:00:00Z"
    assert found[None].type == "warcinfo"


def test_a_damaged_header_ends_its_file_only(spark):
    good = _arc(1, [("http://a", "2001", HTTP + b"x")])
    records, found = _convert(spark, good, _arc(1, [("http://b", "2001", HTTP + b"y")]) + b"\nno header here\nrest")
    assert records.where("type = 'damaged'").count() == 1 and {"http://a", "http://b"} <= set(found)


def test_records_after_a_damaged_header_are_kept():
    records = [(f"http://{c}", "20010203040506", HTTP + c.encode() * 200) for c in "abcd"]
    for version in (1, 2):
        whole = _arc(version, records)
        second = whole.index(b"http://b")
        # Deliberately damaged copies: a length beyond the file, one that isn't a number, and a lost version block.
        length = whole.index(b"\n", second)
        too_long, no_number = (whole[:length] + x + whole[length:] for x in (b"000000", b"x"))
        for data in (too_long, no_number):
            found = list(archives.parse_arc("f", data))
            assert [r[6] for r in found] == ["warcinfo", "response", "damaged", "response", "response"]
            assert [r[2] for r in found[3:]] == ["http://c", "http://d"] and found[4][8] == b"d" * 200
            assert found[2][8] == data[found[2][1]:found[3][1]]
    headless = _arc(1, records)
    found = list(archives.parse_arc("f", headless[headless.index(b"1 0 Test"):]))
    assert [r[2] for r in found] == [None, *(r[0] for r in records)]
    assert [r[6] for r in archives.parse_arc("f", b"nothing that could be read")] == ["damaged"]
    assert list(archives.parse_arc("f", b"")) == []


def test_identifiers_are_the_same_in_every_run():
    assert archives.record_id("f", 3) == archives.record_id("f", 3) != archives.record_id("f", 4)
