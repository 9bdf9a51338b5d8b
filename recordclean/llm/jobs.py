"""Ready-to-run jobs over a folder of tables; each takes a session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordclean.llm.byte_pairs import encode_texts
from recordclean.llm.licenses import scan_licenses
from recordclean.llm.mixing import mixture
from recordclean.llm.near_dedup import near_duplicate_groups
from recordclean.llm.page_text import extract_pages
from recordclean.llm.perplexity import judge_perplexity
from recordclean.llm.quality_rules import judge
from recordclean.llm.repeated_passages import find_repeats
from recordclean.llm.syncmers import compare_with_edits
from recordclean.llm.token_files import read_token_index, write_token_files
from recordclean.llm.web_archives import page_of, read_archives, write_archives
from recordclean.llm.whitening import whiten
from recordclean.sources.io import new_work_dir, read_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as packed token ids with an end mark each, and list what the files hold."""
    path = new_work_dir(spark, "token-files")
    write_token_files(read_table(spark, sf_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return read_token_index(spark, path)


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents that share at least three quarters of their five-word shingles."""
    return near_duplicate_groups(read_table(spark, sf_dir, "documents"))


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge every document by the quality rules."""
    return judge(read_table(spark, sf_dir, "documents"))


def byte_pair_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document, decode the ids again, and give the digests of both."""
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    decoded = encode_texts(read_table(spark, sf_dir, "documents"), path, decode=True)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every passage of 50 words or more that an earlier document or place already holds."""
    return find_repeats(read_table(spark, sf_dir, "documents")).drop("version")


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document a mix takes that weighs sources 3, 1, 2 in turn."""
    return mixture(read_table(spark, sf_dir, "documents"))


def edited_text_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint every document and an edited copy, and tell both from the next document."""
    return compare_with_edits(read_table(spark, sf_dir, "documents"))


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices that the documents hold."""
    return scan_licenses(read_table(spark, sf_dir, "documents"))


def page_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article of every web page as plain text."""
    return extract_pages(read_table(spark, sf_dir, "pages"))


def trusted_text_perplexity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge documents by a language model of those labelled as good and not toxic."""
    trusted = read_table(spark, sf_dir, "labels").filter("quality = 1 AND toxic = 0")
    return judge_perplexity(read_table(spark, sf_dir, "documents"), trusted)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC files, repeated ones as revisits, and list what the files hold."""
    path = new_work_dir(spark, "web-archives")
    write_archives(read_table(spark, sf_dir, "pages"), path)
    records = read_archives(spark, path).filter("record_type IN ('response', 'revisit')")
    return records.select(
        page_of("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page_of("refers_to").alias("refers_to"), "intact"
    )


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding along the eight components of greatest variance, each in units of its spread."""
    return whiten(read_table(spark, sf_dir, "embeddings"))
