"""Round trips through web archives, and archives that are damaged or made by others."""

from __future__ import annotations

import hashlib
import struct

import zstandard
from pyspark.sql import functions as F

from billing_lakehouse.llm import queries as q
from billing_lakehouse.llm import web_archive

LONG = "<p>Größe</p>" * 200


def _pages(spark, folder, rows):
    spark.createDataFrame(rows, "page_id long, url string, html string, digest string").write.parquet(f"{folder}/pages.parquet")
    return str(folder)


def test_pages_survive_the_round_trip(spark, tmp_path):
    """Made-up pages: copies, nulls, short copies, a repeated row, odd addresses and a long text."""
    rows = [(i, f"http://a.example/{i}", f"<p>page {i}</p>" * (i % 90), "x") for i in range(400)]
    rows += [(1000 + i, None, LONG, "x") for i in range(30)] + [(1029, None, LONG, "x")]
    rows += [(2000, "http://b.example/\r\nWARC-Type: x", None, None), (2001, "", "", "x"), (2002, "u", "short", "x"), (2003, "u", "short", "x")]
    rows += [(3000, "http://c.example", "\r\n\r\nWARC/1.1\r\n" + "long é" * 500_000, "x"), (None, "u", LONG, "x")]
    got = sorted((tuple(r) for r in q.archived_pages(spark, _pages(spark, tmp_path, rows)).collect()), key=str)
    want, largest = [], {}
    for i, _, html, _ in rows:
        largest[html or ""] = max(largest.get(html or "", -1), -1 if i is None else i)
    for i, _, html, _ in rows:
        data = (html or "").encode()
        to = largest[html or ""] if len(data) >= 1000 and i is not None and i < largest[html or ""] else None
        want.append((i, len(data), hashlib.sha1(data).hexdigest(), "revisit" if to is not None else "response", to))
    assert got == sorted(want, key=str)


def test_no_pages(spark, tmp_path):
    assert q.archived_pages(spark, _pages(spark, tmp_path, [])).count() == 0


def test_records_keep_url_date_and_payload(spark, tmp_path):
    rows = [("urn:a", "http://a.example/é b\n", bytearray(b"\x00\xff\n"), None), ("urn:b", None, bytearray(b"\x00\xff\n"), "urn:a")]
    web_archive.write_archives(spark.createDataFrame(rows, "record_id string, url string, payload binary, refers_to string"),
                               f"{tmp_path}/archives", "2024-05-06T07:08:09Z")
    got = {r.record_id: r for r in web_archive.read_archives(spark, f"{tmp_path}/archives").collect()}
    assert (got["urn:a"].url, bytes(got["urn:a"].payload)) == ("http://a.example/é%20b%0A", b"\x00\xff\n")
    assert (got["urn:b"].url, got["urn:b"].payload, got["urn:b"].payload_bytes, got["urn:b"].refers_to) == (None, None, 3, "urn:a")
    assert {r.date for r in got.values()} == {"2024-05-06T07:08:09Z"} and not any(r.problem for r in got.values())


def _record(**changes: str) -> bytes:
    """A record as another writer might make it, with some fields changed to wrong ones for the test."""
    fields = {"WARC-Type": "resource", "WARC-Record-ID": "<urn:x>", "WARC-Date": "2024-01-01T00:00:00Z", "Content-Length": "5"}
    fields |= {k.replace("_", "-"): v for k, v in changes.items()}
    return ("WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v) + "\r\nhello\r\n\r\n").encode()


def test_bad_records_are_named_and_others_read(spark, tmp_path):
    dictionary = zstandard.train_dictionary(2048, [_record(WARC_Record_ID=f"<urn:{i}>") * 3 for i in range(500)])
    raw = zstandard.ZstdCompressor().compress(dictionary.as_bytes())
    records = [_record(), _record(Content_Length="6"), _record(WARC_Date=""), _record(WARC_Block_Digest="sha1:AAAA"),
               b"no record", _record(WARC_Record_ID="<urn:last>")]
    pack = zstandard.ZstdCompressor(dict_data=dictionary).compress
    archive = struct.pack("<II", 0x184D2A5D, len(raw)) + raw + b"".join(map(pack, records))
    (tmp_path / "whole.warc.zst").write_bytes(archive)
    (tmp_path / "cut.warc.zst").write_bytes(archive[:-3])
    (tmp_path / "plain.warc.zst").write_bytes(zstandard.ZstdCompressor().compress(_record()))
    read = web_archive.read_archives(spark, str(tmp_path)).withColumn("archive", F.substring_index("archive", "/", -1))
    got = {name: [(r.record_id, r.problem) for r in read.where(F.col("archive") == name).orderBy("offset").collect()]
           for name in ("whole.warc.zst", "cut.warc.zst", "plain.warc.zst")}
    assert got["whole.warc.zst"] == [("urn:x", None), (None, "length differs from Content-Length"), (None, "header without warc-date"),
                                     (None, "block differs from its digest"), (None, "no WARC header"), ("urn:last", None)]
    assert got["cut.warc.zst"][:5] == got["whole.warc.zst"][:5]
    assert got["cut.warc.zst"][5][1].startswith("unreadable from here on")
    assert got["plain.warc.zst"] == [("urn:x", None)]
