"""CSV bodies held in a table: parsing against Python's csv module, headers, redeliveries, restarts."""

from __future__ import annotations

import csv
import datetime as dt
import io
from collections import Counter

import pytest

from recordclean.plans.feed_jobs import load_feed, read_feed_rejects
from recordclean.sources import feeds
from recordclean.sources.io import read_raw_csv, read_snapshot

HEADER = ",".join(feeds.EXPECTED_HEADER)
ROW = "1001,Ann,Lee,ann.lee@example.com,2020-01-15,Clerk,IT,$75000,1002,1 Main St,Austin,TX,78701,1990-05-15,Active"

# Made-up files: BOM, CRLF ends, quoted commas, line breaks and doubled quotes, blank lines,
# a short and a long record, a blank name, the text NULL, an upper-case header, a notes column.
BODIES = {
    1: "﻿" + HEADER + "\n" + ROW + "\n\n" + '1002,"Bo, Jr","O""Neil",b@x.org,2021-02-01,,,NULL,,"12 ""A"" St\nApt 4",,,,,active\n',
    2: HEADER.upper() + "\r\n" + ROW.replace("1001", "2001") + "\r\n" + "2002, ,Kim\r\n" + ROW.replace("1001", "2003") + ",extra,fields\r\n",
    3: HEADER + ",notes\n" + '3001,Cy,Dee,c@d.io,2020-01-01,,,"",,"multi\r\nline",,,,,,"a note"\n',
    4: "﻿" + HEADER + "\n" + ROW + "\n\n" + '1002,"Bo, Jr","O""Neil",b@x.org,2021-02-01,,,NULL,,"12 ""A"" St\nApt 4",,,,,active\n',
}


def brute_force(file_id, body):
    body = body[1:] if body.startswith("﻿") else body
    reader = csv.reader(io.StringIO(body, newline=""))
    out, first = [], True
    while True:
        start = reader.line_num + 1
        try:
            rec = next(reader)
        except StopIteration:
            return out
        if first:
            first = False
            continue
        if not rec:
            continue
        vals = [v if v != "" else None for v in rec][:15]
        out.append((file_id, start, *(vals + [None] * (15 - len(vals)))))


@pytest.fixture(scope="module")
def files(spark):
    rows = [(k, f"drop/f{k if k != 4 else 1}.csv", dt.datetime(2026, 7, k), b) for k, b in BODIES.items()]
    return spark.createDataFrame(rows, "file_id bigint, file_name string, received_at timestamp_ntz, body string")


def test_ingest_matches_python_csv(files):
    got = Counter(tuple(r) for r in feeds.ingest(files).collect())
    want = Counter(row for k, b in BODIES.items() for row in brute_force(k, b))
    assert got == want


def test_stray_quotes_and_long_fields_read_like_files(spark, tmp_path):
    # Made-up addresses: a quote inside a plain field, a very long quoted field, doubled quotes.
    addresses = ['5" Pipe Lane', "1 Main St", '"' + "long, " * 20_000 + '"', '"the ""Mill""\nYard"', 'a "b" c', "2 Main St"]
    body = HEADER + "\n" + "".join(ROW.replace("1001", str(k)).replace("1 Main St", a) + "\n" for k, a in enumerate(addresses))
    (tmp_path / "feed.csv").write_text(body)
    want = sorted(map(tuple, read_raw_csv(spark, str(tmp_path / "feed.csv")).collect()))
    files = spark.createDataFrame([(1, body)], "file_id bigint, body string")
    assert len(want) == len(addresses)
    assert sorted(tuple(r)[2:] for r in feeds.ingest(files).collect()) == want
    assert feeds.malformed(files).count() == 0


def test_headers(files):
    got = {r.file_id: (r.header_ok, r.problem) for r in feeds.check_headers(files).collect()}
    assert got == {1: (True, None), 2: (False, "case"), 3: (False, "extra columns"), 4: (True, None)}


def test_redeliveries(files):
    rows = feeds.redeliveries(files).collect()
    assert [(r.file_name, r.first_file_id, r.copies, list(r.later_ids)) for r in rows] == [("drop/f1.csv", 1, 2, [4])]


def test_malformed(files):
    got = {(r.file_id, r.line): (r.fields, r.expected) for r in feeds.malformed(files).collect()}
    assert got == {(2, 3): (3, 15), (2, 4): (17, 15)}


def test_restart_does_not_append_rejects_twice(spark, files, tmp_path):
    paths = {k: str(tmp_path / k) for k in ("clean", "rejects", "state")}
    load_feed(spark, files, paths["clean"], paths["rejects"], paths["state"])
    first = spark.read.parquet(paths["rejects"]).count()
    clean = sorted(map(tuple, read_snapshot(spark, paths["clean"]).collect()), key=repr)
    load_feed(spark, files, paths["clean"], paths["rejects"], paths["state"])
    assert spark.read.parquet(paths["rejects"]).count() == first
    assert sorted(map(tuple, read_snapshot(spark, paths["clean"]).collect()), key=repr) == clean


def test_load_after_a_stop_and_a_new_file_quarantines_each_record_once(spark, files, tmp_path):
    paths = {k: str(tmp_path / k) for k in ("clean", "rejects", "state")}
    early = files.filter("file_id <> 2")
    # A load that stopped before it recorded its files: its record goes elsewhere.
    load_feed(spark, early, paths["clean"], paths["rejects"], str(tmp_path / "lost"))
    load_feed(spark, files, paths["clean"], paths["rejects"], paths["state"])
    load_feed(spark, files, paths["clean"], paths["rejects"], paths["state"])
    load_feed(spark, files, str(tmp_path / "once"), str(tmp_path / "rejects_once"), str(tmp_path / "state_once"))
    got = read_feed_rejects(spark, paths["rejects"], paths["state"])
    once = spark.read.parquet(str(tmp_path / "rejects_once")).select(*got.columns)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, once.collect()), key=repr) and got.count()
    assert spark.read.parquet(paths["rejects"]).count() >= got.count()


def test_bad_headers_are_quarantined(spark, files, tmp_path):
    kept = feeds.quarantine_bad_headers(files, str(tmp_path / "q"))
    assert sorted(r.file_id for r in kept.select("file_id").collect()) == [1, 4]
    quarantined = {r.file_id: r.problem for r in spark.read.parquet(str(tmp_path / "q")).collect()}
    assert quarantined == {2: "case", 3: "extra columns"}
