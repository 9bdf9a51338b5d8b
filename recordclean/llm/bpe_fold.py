"""Byte pair merges as Spark expressions: higher-order functions over arrays of bytes.

A word is read as Latin-1 text, one character per byte. The fold's state is one array with
an entry per token: the rank of the token joined with the next one, and where the token
starts. The least entry is the leftmost pair of least rank. Each step merges it and looks up
the pairs on both sides anew, until no pair has a rank. The rank map is a literal: an array
of small maps, so that a lookup hashes to one of them instead of searching all ranks.
"""

from __future__ import annotations

import base64
import json
import zlib

from pyspark.sql import Column
from pyspark.sql import functions as F

from recordclean.llm.expressions import let

BUCKETS = 1 << 14
NO_RANK = (1 << 31) - 1
#: An entry is ``rank * PLACES + start``, so words must have fewer bytes than this.
PLACES = 1 << 31
#: Stands before and after a word. No byte reads as this character, so no token holds it.
EDGE = "Ā"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of base64 tokens and numbers."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def rank_map(ranks: dict[bytes, int]) -> Column:
    """The ranks as a literal array of maps from token to rank."""
    buckets: list[dict[str, int]] = [{} for _ in range(BUCKETS)]
    for token, rank in ranks.items():
        text = token.decode("latin-1")
        buckets[zlib.crc32(text.encode()) % BUCKETS][text] = rank
    return F.from_json(F.lit(json.dumps(buckets, ensure_ascii=False)), "array<map<string,int>>")


def _rank(table: Column, token: Column) -> Column:
    bucket = F.get(table, F.crc32(token.cast("binary")).bitwiseAND(F.lit(BUCKETS - 1).cast("long")).cast("int"))
    return F.coalesce(F.try_element_at(bucket, token), F.lit(NO_RANK))


def merged_ids(word: Column, ranks: Column) -> Column:
    """Token ids of a word given as text, merged by rank.

    The rank map is bound once: plans are printed and logged, and it is long.
    """
    text = F.concat(F.lit(EDGE), F.decode(F.encode(word, "UTF-8"), "ISO-8859-1"), F.lit(EDGE))
    return let(ranks, lambda table: let(text, lambda framed: _merged_ids(framed, table)))


def _merged_ids(text: Column, table: Column) -> Column:
    places = F.lit(PLACES).cast("long")
    start = lambda entry: entry.bitwiseAND(F.lit(PLACES - 1).cast("long")).cast("int")
    between = lambda a, b: _rank(table, F.substring(text, a + 1, b - a))
    entry = lambda a, b: between(a, b) * places + a

    def merge(pairs: Column, at: Column) -> Column:
        """Joins token ``at`` with the next one; an edge stands before the first and after the last."""
        before, own, after, end = (start(F.get(pairs, at + k)) for k in (-2, -1, 1, 2))
        return F.concat(F.slice(pairs, 1, at - 2), F.array(entry(before, after), entry(own, end)), F.slice(pairs, at + 2, F.length(text)))

    def step(pairs: Column, _: Column) -> Column:
        joined = lambda least: let(F.array_position(pairs, least).cast("int"), lambda at: merge(pairs, at))
        return let(F.array_min(pairs), lambda least: F.when(least < NO_RANK * places, joined(least)).otherwise(pairs))

    def ids(pairs: Column) -> Column:
        return F.transform(F.slice(pairs, 2, F.size(pairs) - 3), lambda pair, k: between(start(pair), start(F.get(pairs, k + 2))))

    starts = F.sequence(F.lit(0), F.length(text))
    return F.aggregate(F.slice(starts, 4, F.length(text)), F.transform(starts, lambda a: entry(a, a + 2)), step, ids)
