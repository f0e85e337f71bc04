"""ARC files of both versions, made up for the tests, converted to WARC and read back."""

import gzip
import random
import zlib
from pathlib import Path

import pytest

from shelfwise.llm import web_archives
from shelfwise.session import work_folder

HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n"


def arc(version, records):
    fields = "URL IP-address Archive-date Content-type " + (
        "Result-code Checksum Location Offset Filename " if version == 2 else "") + "Archive-length"
    block = f"{version} 0 test\n{fields}\n".encode()
    out = b"filedesc://t.arc 0.0.0.0 20200101000000 text/plain %d\n%s\n" % (len(block), block)
    for url, date, body in records:
        middle = " 200 - - 0 -" if version == 2 else ""
        out += f"{url} 192.0.2.1 {date} text/html{middle} {len(body)}\n".encode() + body + b"\n"
    return out


@pytest.mark.parametrize("version", [1, 2])
def test_parse_uses_declared_lengths(version):
    body = HEAD + b"line\n\nhttp://fake 1 2 3 4\r\n\r\nend"
    data = arc(version, [("http://a/x y", "20200102030405", body), ("http://b/", "20200102", b"")])
    for content in (data, gzip.compress(data)):
        got = list(web_archives.parse_arc(content, "f"))
        assert [r["kind"] for r in got] == ["warcinfo", "response", "resource"]
        assert (got[1]["uri"], got[1]["date"]) == ("http://a/x y", "2020-01-02T03:04:05Z")
        assert got[1]["head"] + got[1]["payload"] == body
    with pytest.raises(ValueError):
        list(web_archives.parse_arc(arc(version, [("u", "2020", HEAD)])[:-9], "f"))


def test_equal_payloads_become_revisits(spark):
    folder = work_folder(spark, "arc-test")
    records = [(f"http://a/{i}", f"202001010000{i:02d}", HEAD + p) for i, p in
               enumerate([b"same", b"same", b"", b"", b"other \r\n\r\n x"])]
    data = arc(1, records)
    rows = spark.createDataFrame([(data,)], "record binary").selectExpr("cast(record as string)")
    rows.write.text(f"{folder}/arc")
    web_archives.convert_arc(spark, f"{folder}/arc", f"{folder}/warc")
    got = {r.uri: r for r in web_archives.read_warc(spark, f"{folder}/warc").collect() if r.uri}
    kinds = [got[f"http://a/{i}"].record_type for i in range(5)]
    assert kinds == ["revisit", "response", "revisit", "response", "response"]
    assert got["http://a/0"].refers_to == got["http://a/1"].record_id
    assert [got[f"http://a/{i}"].payload_bytes for i in range(5)] == [4, 4, 0, 0, 12]
    assert got["http://a/2"].payload_digest == web_archives.payload_digest(b"")


def test_archives_are_compressed_at_a_fast_level(spark):
    folder, pick = work_folder(spark, "arc-level"), random.Random(1)
    words = ["".join(pick.choices("abcdefghij", k=pick.randint(2, 9))) for _ in range(2_000)]
    body = HEAD + " ".join(pick.choices(words, k=60_000)).encode()
    rows = spark.createDataFrame([(arc(1, [("http://a/", "2020", body)]),)], "record binary")
    rows.selectExpr("cast(record as string)").coalesce(1).write.text(f"{folder}/arc")
    web_archives.convert_arc(spark, f"{folder}/arc", f"{folder}/warc")
    files = [f.read_bytes() for f in Path(folder.removeprefix("file:")).glob("warc/part-*")]
    written = max(files, key=len)
    text = gzip.decompress(written)
    assert body in text
    size = {level: len(zlib.compress(text, level)) for level in (4, 6)}
    assert abs(len(written) - size[4]) < abs(len(written) - size[6])
