"""Write web pages to WARC files and read such files back, one file per task at a time."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordclean.llm.warc_records import member, page_member, read_records

#: A file is closed once it holds as many bytes.
FILE_BYTES = 256 << 20
FILE_SCHEMA = "file string, records long"
RECORD_SCHEMA = (
    "record_id string, record_type string, url string, captured string, refers_to string, "
    "payload_bytes long, payload_digest string, intact boolean"
)
NO_ID = 1 << 64


def record_name(page_id: int | None) -> str:
    """The record id of a page, which :func:`page_of` turns back."""
    return f"<urn:uuid:{uuid.UUID(int=NO_ID if page_id is None else page_id % (1 << 64))}>"


def page_of(record_id: str) -> Column:
    """The page id in a column of record ids that :func:`record_name` gave."""
    digits = F.regexp_replace(F.regexp_extract(record_id, r"^<urn:uuid:([0-9a-f-]{36})>$", 1), "-", "")
    return F.when(F.substring(digits, 1, 16) == "0" * 16, F.conv(F.substring(digits, 17, 16), 16, -10).cast("long"))


def _first_holders(pages: DataFrame, least: int) -> DataFrame:
    """``page_id, sha1, first`` for each page whose payload another page with a smaller id holds."""
    keys = pages.filter(F.octet_length("payload") >= least).select("page_id", "sha1")
    repeated = keys.groupBy("sha1").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("pages")).filter("pages > 1")
    return keys.join(repeated, "sha1").filter("NOT page_id <=> first AND first IS NOT NULL").select("page_id", "sha1", "first").distinct()


def _written(folder: str, captured: str):
    info = b"software: recordclean\r\nformat: WARC File Format 1.1\r\n"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = FileSystem.from_uri(folder)
        out, name, records = None, None, 0
        for batch in batches:
            for page in batch.to_pylist():
                if out is None:
                    # A name of its own, so that a repeated task never writes to the same file.
                    name, records = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                    about = [("WARC-Type", "warcinfo"), ("WARC-Record-ID", f"<urn:uuid:{uuid.uuid4()}>"), ("WARC-Date", captured), ("Content-Type", "application/warc-fields")]
                    out.write(member(about, info))
                target = None if page["first"] is None else record_name(page["first"])
                out.write(page_member(record_name(page["page_id"]), page["url"], captured, page["payload"].encode(), target))
                records += 1
                if out.tell() >= FILE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"file": [name], "records": [records]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [name], "records": [records]})

    return write


def write_archives(
    pages: DataFrame, folder: str, id: str = "page_id", url: str = "url", html: str = "html", least: int = 0, captured: dt.datetime | None = None
) -> None:
    """Write one record per page to WARC files in a new folder, and a table of these files.

    Of pages with the same payload of at least ``least`` bytes, that with the least id is
    written in full; the others become revisits that refer to it. A null ``html`` is an empty
    payload, a page without URL has no target, and control characters in URLs are percent-encoded.
    Pages with a null id are written in full, and so are rows that repeat the first id of a
    payload. ``captured`` is the time of all records, in UTC, now by default. Other columns
    are not read. Only files in the table count: those of tasks that failed are not in it.

    The folder is a path or URI that pyarrow can open on every machine.
    """
    spark = pages.sparkSession
    when = (captured or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    store, root = FileSystem.from_uri(folder)
    store.create_dir(root)
    payload = F.coalesce(F.col(html).cast("string"), F.lit(""))
    pages = pages.select(F.col(id).cast("long").alias("page_id"), F.col(url).cast("string").alias("url"), payload.alias("payload"))
    pages = pages.withColumn("sha1", F.sha1("payload"))
    marked = pages.join(_first_holders(pages, least), ["page_id", "sha1"], "left").select("page_id", "url", "payload", "first")
    marked.mapInArrow(_written(folder, when), FILE_SCHEMA).write.parquet(f"{folder}/files")


def _read(folder: str, with_payload: bool, schema: pa.Schema):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                rows, held = [], 0
                with store.open_input_stream(f"{root}/{name}", compression=None) as raw:
                    for record in read_records(raw, with_payload):
                        rows.append(record)
                        held += len(record.get("payload") or b"") + 500
                        if held > 1 << 24:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return read


def read_archives(spark: SparkSession, folder: str, files: DataFrame | None = None, with_payload: bool = False) -> DataFrame:
    """Every record of WARC files in a folder, as ``RECORD_SCHEMA`` and, if asked for, ``payload``.

    ``files`` has the names of the files in its column ``file``; by default it is the table that
    :func:`write_archives` left. Each file is read once from start to end. See
    :func:`recordclean.llm.warc_records.read_records` for what a damaged record gives.
    """
    files = spark.read.schema(FILE_SCHEMA).parquet(f"{folder}/files") if files is None else files
    files = files.select("file")
    fields = [("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()), ("captured", pa.string()), ("refers_to", pa.string())]
    fields += [("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("intact", pa.bool_())]
    schema = pa.schema(fields + [("payload", pa.binary())] * with_payload)
    # One partition of names dealt out in turn, so that every task gets the same number of files.
    dealt = files.coalesce(1).repartition(max(1, files.count()))
    return dealt.mapInArrow(_read(folder, with_payload, schema), RECORD_SCHEMA + ", payload binary" * with_payload)
