import base64
import hashlib

import pytest
from pyspark.sql import functions as F

from postgrain.llm import warc


def test_chunked_framing_round_trip():
    for payload in (b"", b"x", b"\r\n0\r\n\r\n" * 5000, bytes(range(256)) * 100):
        assert warc.unchunked(warc.chunked(payload, 1000)) == payload
    assert warc.unchunked(b"3;ext=1\r\nabc\r\n0\r\nTrailer: x\r\n\r\n") == b"abc"
    with pytest.raises(ValueError):
        warc.unchunked(b"2\r\nabc\r\n0\r\n\r\n")


def test_segments_carry_their_place_and_total():
    parts = [warc.records(r + b"\r\n\r\n").__next__() for r in warc.page_records("urn:page:1", {}, b"a" * 25, limit=10)]
    assert [h.get("warc-segment-number") for h, _ in parts] == ["1", "2", "3"]
    assert [h.get("warc-segment-total-length") for h, _ in parts] == [None, None, "25"]
    assert parts[2][0]["warc-segment-origin-id"] == parts[0][0]["warc-record-id"]


def test_archive_gives_back_every_page(spark, scratch, monkeypatch):
    monkeypatch.setattr(warc, "FILE_RECORDS", 2)
    # Made up for the test: empty, repeated and long pages, and text that looks like a record.
    tricky = "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    pages = [(5, "http://a/ b\n", "same"), (3, None, "same"), (9, "u", None), (8, "u", ""), (7, "é", "ß" * 70_000),
             (1, "u", tricky), (2, "u", tricky), (4, "u", "own"), (11, "u", "twice"), (11, "u", "twice"), (None, "u", "no id")]
    df = spark.createDataFrame(pages, "page_id int, url string, html string")
    warc.write_archive(df.repartition(3), f"{scratch}/a")
    rows = warc.read_archive(spark, f"{scratch}/a", keep_payload=True).collect()
    assert len(rows) == len(pages)
    firsts = {"same": 3, "": 8, tricky: 1}
    for page_id, _, html in pages:
        (row, *_) = [r for r in rows if r.page_id == page_id]
        html = html or ""
        assert row.payload_digest == base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        if firsts.get(html, page_id) == page_id:
            assert (row.record_type, row.refers_to, bytes(row.payload)) == ("response", None, html.encode())
        else:
            assert (row.record_type, row.refers_to, row.payload) == ("revisit", firsts[html], None)


def test_lost_segment_is_reported(spark, scratch):
    parts = warc.page_records("urn:page:1", {}, b"a" * 25, limit=10)
    rows = spark.createDataFrame([(bytearray(parts[0]),), (bytearray(parts[2]),)], "record binary")
    warc.write_blobs(rows, f"{scratch}/lost", "\r\n\r\n", 10, compression="gzip")
    with pytest.raises(Exception, match="segments of"):
        warc.read_archive(spark, f"{scratch}/lost").collect()


def test_listed_pages_have_the_size_of_what_they_refer_to(spark, scratch):
    pages = [(3, "u", "same é"), (7, "v", "same é"), (5, None, "other"), (9, "u", None), (8, "u", "")]
    df = spark.createDataFrame(pages, "page_id int, url string, html string").withColumn("payload_bytes", F.lit("x"))
    df.write.parquet(f"{scratch}/pages.parquet")
    got = warc.archived_pages(spark, scratch).collect()
    assert sorted((r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in got) == [
        (3, 7, "response", None), (5, 5, "response", None), (7, 7, "revisit", 3), (8, 0, "response", None), (9, 0, "revisit", 8)]
    assert all(r.payload_digest == warc.payload_digest((html or "").encode())
               for r in got for page_id, _, html in pages if page_id == r.page_id)


def test_no_pages(spark, tmp_path):
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archive(empty, f"{tmp_path}/none")
    assert warc.read_archive(spark, f"{tmp_path}/none").count() == 0
