"""Archives give back every page exactly, through their index and as ordinary compressed files."""

import glob
import gzip
import hashlib

import pytest

from readership.llm import warc

LONG = "<p>long é</p>\r\n\r\n" * 100
# Made-up pages: shared payloads, odd URLs, record marks inside a page.
PAGES = [
    (1, "http://www.Example.com/a", LONG), (2, "https://example.com/b?x=1", LONG), (3, None, LONG),
    (4, "http://example.com/a", "short"), (5, "http://example.com/a", "short"), (6, "no scheme\r\nWARC-Type: x", None),
    (7, "", ""), (8, "http://www.example.com/a", "WARC/1.1\r\n\r\n" * 200), (9, "http://é.example/ü", LONG + "x"),
    (9, "http://é.example/ü", LONG + "x"), (10, "http://b.example/", "y" * 3_000_000), (11, "http://b.example#f", "z" * 1000),
    (12, "http://b.example?q", "z" * 1000), (13, "http://b.example/13", "z" * 999), (14, "http://b.example/14", "z" * 999),
]


def test_a_search_reads_all_captures_of_its_urls_only(spark, scratch):
    pages = spark.createDataFrame(PAGES, "record_id long, url string, payload string")
    warc.write_archive(pages.withColumn("payload", pages.payload.cast("binary")), f"{scratch}/archive", "2024-03-01T00:00:00Z")

    def search(*urls):
        captures = warc.find_captures(spark, f"{scratch}/archive", spark.createDataFrame([(u,) for u in urls], "url string"))
        return sorted(row.record_id for row in warc.read_captures(spark, f"{scratch}/archive", captures).collect())

    assert search("https://WWW.example.com/a", "http://www.example.com/a") == ["1", "8"]
    assert search("http://example.com/a", "http://nowhere.example/") == ["4", "5"]
    assert search("http://é.example/ü") == ["9", "9"] and search(None) == ["3"] and search("zzz", "aaa") == []

    text = b"".join(gzip.open(name).read() for name in glob.glob(f"{scratch}/archive/records/part-*"))
    assert text.count(b"WARC-Record-ID: <urn:page:") == len(PAGES) and text.endswith(b"\r\n\r\n")
