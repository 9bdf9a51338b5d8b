"""Passages that stand in several documents: hashed units, first occurrence kept.

A unit is a line, or a sentence within a line. Units are compared without regard to case
and white space. All digests are grouped over the whole corpus; the occurrence with the
least ``doc_id`` and place is kept. A passage may also begin and end inside a unit, or be
broken into other lines, so every run of ``min_words`` words that stands earlier counts too.
Short anchors, chosen by their words alone, tell where such runs can be: of texts that follow
an earlier one anchor by anchor, only the words beside the copied stretch are looked up.
Repeated units and runs that touch form a passage, and only passages of a given length are
reported or removed, so stock phrases stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordclean.llm.prefilter import likely_matches
from recordclean.llm.text_arrays import Texts, Words, find_words, range_hashes, sequence_hashes, slices, text_bytes
from recordclean.sources.io import stage

MIN_WORDS = 50

_STOP = np.isin(np.arange(256), list(b".!?"))


def _find_units(texts: Texts, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word and end of every unit, and the text it stands in."""
    # A unit ends with its line, or with a full stop before white space; it holds the white space after it.
    feed = np.concatenate([[0], np.cumsum(texts.data == 0x0A)])
    gap_end = np.append(words.start[1:], len(texts.data))
    ends = _STOP[texts.data[words.end - 1]] | (feed[gap_end] > feed[words.end])
    ends[words.first[1:][words.counts() > 0] - 1] = True
    last = np.flatnonzero(ends) + 1
    first = np.append(0, last[:-1])
    return first, last, np.searchsorted(words.first, first, side="right") - 1


def _least(values: np.ndarray, size: int) -> np.ndarray:
    """The least of ``size`` values from each place on."""
    span, out = 1, values
    while span < size:
        step = min(span, size - span)
        out = np.minimum(out, np.append(out[step:], np.full(min(step, len(out)), out.max(initial=0))))
        span += step
    return out


def _anchors(hashes: np.ndarray, words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places and digests of chosen runs of ``size`` words, and for every word the digest of the first choice from there on.

    The choice depends on the digests alone. Any ``2 * size - 1`` words hold one, so that equal
    stretches of texts have equal anchors, and neighbours leave no word between them.
    """
    n = len(hashes)
    at, left = np.arange(n), np.repeat(words.first[1:], words.counts()) - np.arange(n)
    digest = sequence_hashes(hashes, at, np.minimum(at + size, n))
    low = np.where(left >= 2 * size - 1, _least(digest, size), np.uint64(0))
    # The greatest of the minima over all windows around a run is its own digest if it is the least of one.
    high = ~_least(~low[::-1], size)[::-1]
    chosen = np.flatnonzero((high == digest) & (left >= size))
    return chosen, digest[chosen], low


def _places(texts: Texts, words: Words, owner: np.ndarray, first: np.ndarray, last: np.ndarray) -> list[pa.Array]:
    """Where runs of words begin and end, in characters of their text; the white space after a run belongs to it."""
    chars = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
    origin = chars[texts.offsets[owner]]
    stop = np.minimum(np.append(words.start, len(texts.data))[last], texts.offsets[owner + 1])
    return [pa.array((chars[words.start[first]] - origin).astype(np.int32)), pa.array((chars[stop] - origin).astype(np.int32))]


def find_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Passages that occur earlier in the corpus, one row each.

    ``doc_id``, ``version`` (a hash of the text), ``start`` and ``end`` (in characters of the
    original text, end exclusive), ``n_words``, and ``kept_doc_id``, the document that keeps
    the first occurrence of the passage's longest part. Null and blank texts have no units,
    and rows without a ``doc_id`` are left alone. Equal rows count as one document. Within one
    text, a run must not overlap the one that it repeats. Only ``doc_id`` and ``text`` are read.
    """
    size = (min_words + 1) // 2

    def units_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts = text_bytes(part.column("text"))
                words = find_words(texts)
                if not len(words.start):
                    continue
                hashes = range_hashes(texts, words.start, words.end, lower=True)
                first, last, owner = _find_units(texts, words)
                at, digest, _ = _anchors(hashes, words, size)
                whole = np.arange(len(first) + len(at)) < len(first)
                # Anchors have digests of their own; their places in the text are not needed.
                places = [pa.concat_arrays([p, pa.array(np.zeros(len(at), np.int32))]) for p in _places(texts, words, owner, first, last)]
                digest = np.concatenate([sequence_hashes(hashes, first, last), ~digest])
                owner = np.concatenate([owner, np.searchsorted(words.first, at, side="right") - 1])
                first, last = np.concatenate([first, at]), np.concatenate([last, at + size])
                take = pa.array(owner)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(take), part.column("version").take(take), pa.array(whole), pa.array(digest.view(np.int64)),
                     pa.array((first - words.first[owner]).astype(np.int32)), pa.array((last - first).astype(np.int32)), *places],
                    names=["doc_id", "version", "whole", "digest", "word", "n_words", "start", "end"],
                )

    def runs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts = text_bytes(part.column("text"))
                words = find_words(texts)
                hashes = range_hashes(texts, words.start, words.end, lower=True)
                at, digest, low = _anchors(hashes, words, size)
                lists = part.column("shared")
                items = lists.flatten()
                whole, length, source, kept = (items.field(c).to_numpy(zero_copy_only=False) for c in ("whole", "n_words", "source", "kept_doc_id"))
                place = words.first[np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())] + items.field("word").to_numpy()
                known = np.unique(digest[np.searchsorted(at, place[~whole])])

                # For every word, where the unit or anchor around it was copied from; anchors go over units.
                copies = np.flatnonzero(source)
                copies = copies[np.lexsort((place[copies], ~whole[copies]))]
                size_of = length[copies].astype(np.int64)
                covered = np.arange(size_of.sum()) + np.repeat(place[copies] - np.cumsum(size_of) + size_of, size_of)
                origin, origin_doc = np.zeros(len(hashes), np.int64), np.zeros(len(hashes), np.int64)
                origin[covered], origin_doc[covered] = np.repeat(source[copies], size_of), np.repeat(kept[copies], size_of)
                text = np.repeat(np.arange(len(texts)), words.counts())
                edges = np.flatnonzero(np.append(True, (origin[1:] != origin[:-1]) | (text[1:] != text[:-1]))[: len(hashes)])
                ends = np.append(edges[1:], len(hashes))
                copied = (origin[edges] != 0) & (ends - edges >= min_words)
                stretch, stretch_end = edges[copied], ends[copied]

                # All other runs that begin with a shared anchor may stand elsewhere; those inside a stretch stand where it does.
                begin = np.arange(len(hashes))
                begin = begin[begin + min_words <= words.first[text + 1]]
                begin = begin[np.isin(low[begin], known)]
                around = np.searchsorted(stretch, begin, side="right")
                begin = begin[begin + min_words > np.append(0, stretch_end)[around]]

                first, last = np.concatenate([stretch, begin]), np.concatenate([stretch_end, begin + min_words])
                known_from = pa.array(np.concatenate([origin_doc[stretch], np.zeros(len(begin), np.int64)]), mask=np.arange(len(first)) >= len(stretch))
                owner = text[first]
                take = pa.array(owner)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(take), part.column("version").take(take), pa.array((first - words.first[owner]).astype(np.int32)), pa.array((last - first).astype(np.int32)),
                     pa.array(sequence_hashes(hashes, first, last).view(np.int64)), known_from, *_places(texts, words, owner, first, last)],
                    names=["doc_id", "version", "word", "n_words", "digest", "kept_doc_id", "start", "end"],
                )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("version"), F.col("text").cast("string").alias("text")).filter("doc_id IS NOT NULL")
    units = stage(texts.mapInArrow(units_of, "doc_id long, version long, whole boolean, digest long, word int, n_words int, start int, end int"), "units")
    place = F.struct("doc_id", "version", "word")
    same_text = (F.col("doc_id") == F.col("first.doc_id")) & (F.col("version") == F.col("first.version"))
    apart = ~same_text | (F.col("word") >= F.col("first.word") + min_words)
    first = units.groupBy("digest").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    # Written first, so that the join can split the rows of a frequent digest.
    first = stage(first, "first-units")
    # ``source`` is equal for all that was copied in a row from one text, and 0 for what was not copied.
    later = place > F.col("first")
    source = F.when(later & apart, F.xxhash64("first.doc_id", "first.version", F.col("first.word") - F.col("word"))).otherwise(F.lit(0)).alias("source")
    shared = likely_matches(units, "digest", first, "digest").join(first, "digest").select("doc_id", "version", "whole", "word", "n_words", "start", "end", F.col("first.doc_id").alias("kept_doc_id"), later.alias("later"), source)
    shared = stage(shared, "shared-units")
    columns = ["doc_id", "version", "word", "n_words", "start", "end", "kept_doc_id"]
    again = shared.filter("later AND whole").select(*columns).distinct()

    named = shared.filter("NOT whole OR source <> 0").groupBy(F.col("doc_id").alias("_doc"), F.col("version").alias("_version")).agg(F.collect_set(F.struct("whole", "word", "n_words", "source", "kept_doc_id")).alias("shared"))
    named = named.filter(F.exists("shared", lambda x: ~x["whole"]))
    copied = texts.join(named, (F.col("doc_id") == F.col("_doc")) & (F.col("version") == F.col("_version"))).select("doc_id", "version", "text", "shared")
    runs = stage(copied.mapInArrow(runs_of, "doc_id long, version long, word int, n_words int, digest long, kept_doc_id long, start int, end int"), "runs")
    stretches = runs.filter("kept_doc_id IS NOT NULL").select(*columns).distinct()
    runs = runs.filter("kept_doc_id IS NULL").drop("kept_doc_id")
    first = runs.groupBy("digest").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    first = stage(first, "first-runs")
    long_runs = likely_matches(runs, "digest", first, "digest").join(first, "digest").filter((place > F.col("first")) & apart).withColumn("kept_doc_id", F.col("first.doc_id")).select(*columns).distinct()

    in_text = Window.partitionBy("doc_id", "version").orderBy("word", "n_words", "kept_doc_id")
    reach = F.max(F.col("word") + F.col("n_words")).over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    parts = again.unionByName(stretches).unionByName(long_runs).withColumn("opens", (F.col("word") > F.coalesce(reach, F.lit(-1))).cast("int"))
    passages = parts.withColumn("passage", F.sum("opens").over(in_text.rowsBetween(Window.unboundedPreceding, 0))).groupBy("doc_id", "version", "passage")
    joined = passages.agg(
        F.min("start").alias("start"), F.max("end").alias("end"), (F.max(F.col("word") + F.col("n_words")) - F.min("word")).alias("n_words"), F.max_by("kept_doc_id", F.struct("n_words", -F.col("word"))).alias("kept_doc_id")
    )
    return joined.filter(F.col("n_words") >= min_words).drop("passage")


def remove_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``; every row stays, if need be with an empty text."""
    spans = find_repeats(docs, min_words).groupBy(F.col("doc_id").alias("_doc"), F.col("version").alias("_version")).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("_spans"))
    joined = docs.join(spans, (docs["doc_id"] == spans["_doc"]) & (F.xxhash64(docs["text"]) == spans["_version"]), "left")
    begins = F.concat(F.array(F.lit(0)), F.col("_spans.end"))
    ends = F.concat(F.col("_spans.start"), F.array(F.length(docs["text"])))
    rest = F.array_join(F.zip_with(begins, ends, lambda a, b: F.substring(docs["text"], a + 1, b - a)), "")
    text = F.when(F.col("_spans").isNull(), docs["text"]).otherwise(rest).alias("text")
    return joined.select(*[text if c == "text" else docs[c] for c in docs.columns])
