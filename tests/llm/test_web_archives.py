"""Pages written to WARC files and read back; the pages and damaged archives are made up."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import os

import pytest

from recordclean.llm import warc_records, web_archives
from recordclean.llm.warc_records import member, page_member, read_records
from recordclean.llm.web_archives import page_of, read_archives, record_name, write_archives

SCHEMA = "page_id long, url string, html string, first string"


def sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def made_up_pages():
    pages = [(i, f"http://host{i % 3}/é{i}", f"<p>page {i % 40} ☃</p>" * (i % 7), "x") for i in range(-20, 150)]
    return pages + [(200, None, None, None), (201, "http://a/\r\nX: 1", "long " * 100_000, "x"), (202, "u", "long " * 100_000, "x"), (None, "u", "no id", "x"), (200, None, None, None)]


@pytest.mark.parametrize("least", [0, 60])
def test_round_trip(spark, tmp_path, monkeypatch, least):
    monkeypatch.setattr(web_archives, "FILE_BYTES", 2000)
    rows, folder = made_up_pages(), str(tmp_path / "archives")
    write_archives(spark.createDataFrame(rows, SCHEMA).repartition(4), folder, least=least)
    names = [f for f in os.listdir(folder) if f.endswith(".warc.gz")]
    assert len(names) > 4 and all(gzip.open(f"{folder}/{f}").read() for f in names)
    got = read_archives(spark, folder, with_payload=True).filter("record_type <> 'warcinfo'").withColumns({"page": page_of("record_id"), "target": page_of("refers_to")}).collect()
    assert len(got) == len(rows) and all(r.intact for r in got)
    html = {i: (h or "").encode() for i, _, h, _ in rows}
    first = {}
    for i in sorted(i for i in html if i is not None):
        first.setdefault(html[i], i)
    for r in got:
        payload = html[r.page]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), sha1(payload))
        target = first.get(payload, r.page) if len(payload) >= least else r.page
        assert (r.record_type, r.target) == (("response", None) if target == r.page else ("revisit", target))
        assert r.payload == (payload if target == r.page else None)


def test_no_pages(spark, tmp_path):
    write_archives(spark.createDataFrame([], SCHEMA), str(tmp_path / "none"))
    assert read_archives(spark, str(tmp_path / "none")).count() == 0


def test_small_pieces_and_large_records(monkeypatch):
    monkeypatch.setattr(warc_records, "CHUNK", 7)
    pages = [page_member(record_name(i), "u", "2020-01-01T00:00:00Z", b"\r\n\r\n" * i) for i in range(30)]
    records = list(read_records(io.BytesIO(b"".join(pages))))
    assert [r["payload"] for r in records] == [b"\r\n\r\n" * i for i in range(30)] and all(r["intact"] for r in records)


def test_damaged_records_are_told():
    good = page_member(record_name(1), "u", "2020-01-01T00:00:00Z", b"abc" * 50)
    plain = gzip.decompress(good)
    changed = gzip.compress(plain.replace(b"abcabc", b"abcabd", 1))
    longer = gzip.compress(plain.replace(b"Content-Length: 150", b"Content-Length: 950", 1).replace(b"Content-Length: 2", b"Content-Length: 9"))
    told = lambda raw: [r["intact"] for r in read_records(io.BytesIO(raw))]
    assert told(good + changed + good) == [True, False, True]
    assert told(good + longer) == [True, False]
    assert told(good + good[:-20]) == [True, False]
    assert told(good + b"no archive") == [True, False]
    assert told(b"") == []
    other = member([("WARC-Type", "metadata"), ("WARC-Block-Digest", "md5:00")], b"x: y")
    assert [r["record_type"] for r in read_records(io.BytesIO(other))] == ["metadata"] and told(other) == [True]
