"""Near-duplicate documents: SuperMinHash, banding, exact verification, grouping.

1. Each text becomes the set of its five-word shingles and a SuperMinHash signature of it.
2. Texts with equal sets form a class, which goes on as one member.
3. Members that agree in a whole band of their signatures meet in a bucket. Large buckets
   are cut into tiles, each holding two blocks of members, so no task gets a whole bucket.
4. In a tile, signatures tell which members may be similar enough. Only those fetch their
   texts; the tile compares full shingle sets and reports a spanning forest of the links
   it confirms, never all pairs.
5. The links' connected components are the groups.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordclean.llm.components import connected_components
from recordclean.llm.prefilter import likely_matches
from recordclean.llm.superminhash import band_hashes, signatures
from recordclean.llm.text_arrays import find_words, range_hashes, shingles, slices, text_bytes
from recordclean.sources.io import stage

SHINGLE_WORDS = 5
SLOTS = 128
BAND_ROWS = 4
#: Greatest number of members, and of shingles, in one block of a bucket.
BLOCK_MEMBERS = 2048
BLOCK_SHINGLES = 2_000_000


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct five-word shingles of every text, letters A-Z read as a-z."""
    found = text_bytes(texts)
    words = find_words(found)
    return shingles(range_hashes(found, words.start, words.end, lower=True), words, SHINGLE_WORDS)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            sets, offsets = shingle_sets(part.column("text"))
            signature = signatures(sets, offsets, SLOTS)
            bands = band_hashes(signature, BAND_ROWS).view(np.int64)
            digests = [hashlib.blake2b(sets[a:b], digest_size=16).digest() if b > a else None for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array(np.diff(offsets), pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.ListArray.from_arrays(np.arange(0, bands.size + 1, bands.shape[1], dtype=np.int32), pa.array(bands.ravel())),
                    pa.array([row.tobytes() for row in signature.astype(np.uint8)], pa.binary()),
                ],
                names=["doc_id", "n_shingles", "digest", "bands", "signature"],
            )


def _by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by tile so that none is cut; a table may hold several tiles."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        tiles = batch.column("tile")
        if not batch.num_rows:
            continue
        if tiles[0] != tiles[-1] or (held and held[-1].column("tile")[-1] != tiles[0]):
            last = pc.index(tiles, tiles[-1]).as_py()
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
            batch = batch.slice(last)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def _tile_numbers(table: pa.Table) -> np.ndarray:
    return table.column("tile").combine_chunks().dictionary_encode().indices.to_numpy()


def _promising(similarity: float):
    """Keeps the members of a tile that have a partner whose signature is close enough.

    A pair counts only in the first band it shares, so that it is compared once. The
    margin is five standard deviations of the estimate.
    """
    least = SLOTS * (similarity - 5 * math.sqrt(similarity * (1 - similarity) / SLOTS))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _by_tile(batches):
            if not table.num_rows:
                continue
            tile = _tile_numbers(table)
            n = len(tile)
            signature = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8).reshape(n, SLOTS)
            bands = table.column("bands").combine_chunks().flatten().to_numpy().reshape(n, -1)
            band = table.column("band").to_numpy()
            size = table.column("n_shingles").to_numpy()
            wanted = np.zeros(n, bool)
            at = np.arange(n)
            for gap in range(1, n):
                at = at[at + gap < n]
                at = at[tile[at] == tile[at + gap]]
                if not len(at):
                    break
                other = at + gap
                near = (signature[at] == signature[other]).sum(axis=1) >= least
                near &= np.minimum(size[at], size[other]) >= similarity * np.maximum(size[at], size[other])
                a, b = at[near], other[near]
                first = (bands[a] == bands[b]).argmax(axis=1) == band[a]
                wanted[a[first]] = True
                wanted[b[first]] = True
            yield from table.select(["tile", "member"]).filter(pa.array(wanted)).combine_chunks().to_batches()

    return keep


def common_counts(sets: list[np.ndarray], cells: int = 4_000_000) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets, as sums of 0/1 matrix products."""
    n = len(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    values, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    number = np.cumsum(shared) - 1
    used = shared[column]
    owner, column = owner[used], number[column[used]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((n, n), np.float64)
    width = max(1, cells // n)
    for left in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, [left, left + width])
        held = np.zeros((n, width), np.float32)
        held[owner[a:b], column[a:b] - left] = 1
        total += held @ held.T
    return total.astype(np.int64)


def _confirmed(percent: int):
    """Links of each tile whose full sets are similar enough, reduced to a spanning forest."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _by_tile(batches):
            if not table.num_rows:
                continue
            tile = _tile_numbers(table)
            members = table.column("member").to_pylist()
            texts = table.column("text").combine_chunks()
            found: list[tuple[int, int]] = []
            for a, b in zip(cuts := [0, *(np.flatnonzero(np.diff(tile)) + 1).tolist(), len(tile)], cuts[1:]):
                sets, offsets = shingle_sets(texts.slice(a, b - a))
                common = common_counts([sets[i:j] for i, j in zip(offsets, offsets[1:])])
                size = np.diff(offsets)
                union = size[:, None] + size[None, :] - common
                similar = (100 * common >= percent * union) & (union > 0)
                found += [(members[a + i], members[a + j]) for i, j in spanning_forest(similar)]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array([x for x, _ in found], pa.int64()), pa.array([y for _, y in found], pa.int64())], names=["a", "b"])

    return links


def spanning_forest(linked: np.ndarray) -> list[tuple[int, int]]:
    """Edges that connect what a symmetric 0/1 matrix connects, one fewer than each part has nodes."""
    edges, new = [], np.ones(len(linked), bool)
    for root in range(len(linked)):
        if not new[root]:
            continue
        new[root] = False
        queue = [root]
        while queue:
            at = queue.pop()
            reached = np.flatnonzero(linked[at] & new)
            new[reached] = False
            edges += [(at, int(r)) for r in reached]
            queue += reached.tolist()
    return edges


def near_duplicate_groups(docs: DataFrame, percent: int = 75) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked when their sets of five-word shingles have ``100 * intersection >=
    percent * union``; ``component_id`` is the least ``doc_id`` that links lead to and
    ``kept`` marks that document. A text of one to four words has one shingle, all of it.
    Null, empty and blank texts have none: each stays alone. Rows that repeat a ``doc_id``
    get equal results; a null ``doc_id`` links to nothing, has no component and is kept.
    Only ``doc_id`` and ``text`` are read, so other columns may have any name.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = stage(
        texts.mapInArrow(_sign, "doc_id long, n_shingles long, digest binary, bands array<long>, signature binary"), "signatures"
    )
    classes = signed.filter("digest IS NOT NULL AND doc_id IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("member"))
    classes = stage(classes, "classes")
    members = signed.join(classes.select("member"), F.col("doc_id") == F.col("member"), "left_semi").dropDuplicates(["doc_id"])
    banded = members.select(F.col("doc_id").alias("member"), "n_shingles", F.posexplode("bands").alias("band", "bucket"))
    buckets = (
        banded.groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("shingles"))
        .filter("n > 1")
        .select("bucket", F.ceil(F.greatest(F.col("n") / BLOCK_MEMBERS, F.col("shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    )
    own = F.pmod(F.xxhash64("member"), F.col("blocks")).cast("int")
    tiles = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.xxhash64("bucket", F.least(own, other), F.greatest(own, other))
    )
    tiled = banded.join(buckets, "bucket").select("member", "band", F.explode(tiles).alias("tile"))
    details = members.select(F.col("doc_id").alias("member"), "n_shingles", "bands", "signature")
    wanted = (
        tiled.join(details, "member")
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(_promising(percent / 100), "tile long, member long")
    )
    wanted = stage(wanted, "candidates")
    # A semi-join here would be moved below the bitmap's join, and shuffle all texts.
    fetched = likely_matches(texts, "doc_id", wanted, "member").dropDuplicates(["doc_id"])
    links = (
        wanted.join(fetched, F.col("doc_id") == F.col("member"))
        .select("tile", "member", "text")
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(_confirmed(percent), "a long, b long")
    )
    groups = connected_components(links, "a", "b")
    named = classes.join(groups, F.col("member") == F.col("node"), "left").select("digest", F.coalesce("component", "member").alias("component"))
    return signed.select("doc_id", "n_shingles", "digest").join(named, "digest", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
        F.coalesce(F.col("component") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )
