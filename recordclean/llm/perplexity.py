"""Perplexity under an interpolated modified Kneser-Ney model of trusted text.

The model predicts a word from the one before it. Counts of words and word pairs come from
all trusted documents and stand in tables that Spark shards by their key. What stands in one
trusted document only predicts no other text: such pairs fall back to the word alone, and
such words share the mean probability of their kind.

The log probability of a text is a sum over its words and pairs, so every entry of the model
carries what it adds to it, and an unknown one adds nothing. Texts meet the entries in a join.
The most frequent entries are at hand in every task, which only saves rows in that join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordclean.llm.prefilter import likely_matches
from recordclean.llm.text_arrays import BLANK, find_words, range_hashes, slices, text_bytes
from recordclean.sources.io import stage

QUANTILE = 0.99
#: Entries of the model that every task holds, 12 bytes each.
COMMON = 1 << 21
#: Bits that tell which other entries the model may have. A prime, so that all of a key counts.
BITS = 134_217_689
#: The key of a text's border; words have greater ones, below ``PAIR``. A pair's is ``PAIR * first + second``,
#: which may pass into the negative numbers.
BORDER = 1
PAIR = 1 << 32


def _word_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The key of every word of all texts, each text between two borders, and how many keys each has.

    Chinese and Japanese characters, which stand without blanks, are words of their own.
    """
    found = text_bytes(texts)
    words = find_words(found)
    # Characters from U+3000 to U+9FFF have three bytes, the first from E3 to E9.
    alone = np.flatnonzero((found.data >= 0xE3) & (found.data <= 0xE9))
    cut = np.zeros(len(found.data) + 1, bool)
    for places in (words.start, words.end, alone, alone + 3):
        cut[places] = True
    cuts = np.flatnonzero(cut)
    inside = ~BLANK[found.data[cuts[:-1]]]
    start, end = cuts[:-1][inside], cuts[1:][inside]
    first = np.searchsorted(start, found.offsets)
    hashes = (range_hashes(found, start, end) >> np.uint64(32)).astype(np.int64)
    sizes = np.diff(first) + 2
    keys = np.full(sizes.sum(), BORDER, np.int64)
    keys[np.arange(len(start)) + 2 * np.repeat(np.arange(len(sizes)), sizes - 2) + 1] = np.maximum(hashes, BORDER + 1)
    return keys, sizes


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the words and word pairs of each text, how often it has them, and the text's number.

    The border after a text is predicted like a word; the one before it is not.
    """
    keys, sizes = _word_keys(texts)
    text = np.repeat(np.arange(len(sizes)), sizes)
    later = np.flatnonzero(text[1:] == text[:-1]) + 1
    both = np.concatenate([keys[later], keys[later - 1] * PAIR + keys[later]])
    owner = np.tile(text[later], 2)
    order = np.lexsort((both.view(np.uint64), owner))
    both, owner = both[order], owner[order]
    fresh = np.flatnonzero(np.append(True, (both[1:] != both[:-1]) | (owner[1:] != owner[:-1]))[: len(both)])
    return both[fresh], np.diff(np.append(fresh, len(both))), owner[fresh]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            keys, times, _ = grams(part.column("text"))
            found, which, texts = np.unique(keys, return_inverse=True, return_counts=True)
            total = np.bincount(which, weights=times, minlength=len(found)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total), pa.array(texts)], names=["key", "n", "texts"])


def discounts(times: list[int]) -> np.ndarray:
    """What counts of 0, 1, 2 and 3 or more lose, from how many counts are 1, 2, 3 and 4."""
    times = [max(1, t) for t in times]
    y = times[0] / (times[0] + 2 * times[1])
    return np.clip([0, *(k - (k + 1) * y * times[k] / times[k - 1] for k in range(1, 4))], [0, 0.1, 0.1, 0.1], [0, 1, 2, 3])


def kneser_ney(counts: np.ndarray) -> np.ndarray:
    """Probability of each symbol (last axis) after those of the other axes; every row sums to 1.

    The plain form of the model, for counts of few symbols.
    """
    taken = discounts([int((counts == k).sum()) for k in range(1, 5)])[np.minimum(counts, 3)]
    total = counts.sum(axis=-1, keepdims=True)
    known = np.maximum(total, 1)
    left = np.where(total > 0, taken.sum(axis=-1, keepdims=True) / known, 1.0)
    return (counts - taken) / known + left * (kneser_ney((counts > 0).sum(axis=0)) if counts.ndim > 1 else 1 / len(counts))


def _taken(counts: DataFrame, column: str) -> Column:
    """The discount of every row's count."""
    times = counts.agg(*[F.count_if(F.col(column) == k) for k in range(1, 5)]).first()
    return F.element_at(F.array(*[F.lit(float(d)) for d in discounts(list(times))[1:]]), F.least(F.col(column), F.lit(3)).cast("int"))


def train(trusted: DataFrame) -> tuple[DataFrame, float]:
    """The model from all texts of ``trusted``, and the negative log probability of an unknown word.

    Entries have a ``key``, their count ``n``, and ``adds``: how much each occurrence adds to a
    text's negative log probability, beside that of as many unknown words.
    """
    counted = trusted.select("text").mapInArrow(_count, "key long, n long, texts long").groupBy("key").agg(F.sum("n").alias("n"), (F.sum("texts") > 1).alias("shared"))
    counted = stage(counted, "word-counts")
    is_word = F.col("key").between(BORDER, PAIR - 1)
    pairs = counted.filter(~is_word).withColumns({"first": F.shiftrightunsigned("key", 32), "second": F.col("key").bitwiseAND(F.lit(PAIR - 1))})
    words = counted.filter(is_word)
    before = stage(pairs.groupBy("second").agg(F.count(F.lit(1)).alias("before")).join(words, F.col("second") == F.col("key")).drop("second"), "words-before")
    size, total = before.agg(F.count(F.lit(1)), F.sum("before")).first()
    if not size:
        return counted.select("key", "n", F.lit(0.0).alias("adds")), 0.0
    taken = _taken(before, "before")
    spread = before.agg(F.sum(taken)).first()[0] / total / size
    alone = before.withColumn("alone", (F.col("before") - taken) / total + spread)
    rare = alone.agg(F.coalesce(F.avg(F.when(~F.col("shared"), F.col("alone"))), F.min("alone"))).first()[0]
    alone = alone.filter("shared").select("key", "n", "alone")

    kept = pairs.filter("shared").withColumn("own", F.col("n") - _taken(pairs, "n")).select(F.col("key").alias("pair"), F.col("n").alias("times"), "first", "second", "own")
    used = kept.groupBy("first").agg(F.sum("own").alias("used"))
    left = F.coalesce(1 - F.col("used") / F.col("n"), F.lit(1.0))
    known = stage(alone.join(used, F.col("key") == F.col("first"), "left").select("key", "n", "alone", left.alias("left")), "known-words")
    context = known.select(F.col("key").alias("first"), "n", "left")
    both = kept.join(context, "first").join(known.select(F.col("key").alias("second"), "alone"), "second")
    lower = F.col("left") * F.col("alone")
    entries = both.select(F.col("pair").alias("key"), F.col("times").alias("n"), (F.log(lower) - F.log(F.col("own") / F.col("n") + lower)).alias("adds"))
    return stage(entries.unionByName(known.select("key", "n", (F.log(F.lit(rare)) - F.log(lower)).alias("adds"))), "word-model"), -float(np.log(rare))


def _at_hand(model: DataFrame, common: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, DataFrame]:
    """Keys and values of about ``common`` frequent entries, and the other entries with a bitmap of their keys."""
    levels = model.groupBy(F.least("n", F.lit(10_000)).alias("n")).count().orderBy(F.desc("n")).collect()
    sizes = np.cumsum([row["count"] for row in levels])
    enough = [row["n"] for row, size in zip(levels, sizes) if size <= common]
    frequent = F.col("n") >= (enough[-1] if enough else (1 << 62))
    table = model.filter(frequent).select("key", F.col("adds").cast("float")).toArrow()
    keys, values = (table[c].to_numpy() for c in table.column_names)
    order = np.argsort(keys)
    rest = model.filter(~frequent)
    place = F.pmod("key", F.lit(BITS))
    marks = rest.groupBy(F.shiftright(place, 6).alias("at")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(F.lit(63)).cast("int"))).alias("bits")).toArrow()
    bitmap = np.zeros(BITS // 64 + 1, np.int64)
    bitmap[marks["at"].to_numpy()] = marks["bits"].to_numpy()
    return keys[order], values[order], bitmap, rest


def judge_perplexity(docs: DataFrame, trusted_ids: DataFrame, quantile: float = QUANTILE, common: int = COMMON) -> DataFrame:
    """``doc_id, lang, perplexity, threshold, kept`` for every document.

    ``trusted_ids`` names the documents to learn from. ``threshold`` is the given quantile of
    their perplexity in the document's language, or in all languages if none of them has it.
    Null and empty texts have no perplexity and are not kept. Only ``doc_id``, ``text`` and
    ``lang`` are read; rows with a null or repeated ``doc_id`` are judged one by one.
    ``common`` entries of the model are sent to all tasks; the result is the same with any number.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    ids = trusted_ids.select(F.col("doc_id").cast("long").alias("trusted_id")).filter("trusted_id IS NOT NULL").distinct()
    # A semi-join here would be moved below the bitmap's join, and shuffle all texts.
    trusted = likely_matches(texts, "doc_id", ids, "trusted_id").join(ids, F.col("doc_id") == F.col("trusted_id")).drop("trusted_id")
    model, unknown = train(trusted)
    *at_hand, rest = _at_hand(model, common)
    known = docs.sparkSession.sparkContext.broadcast(at_hand)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, adds, bitmap = known.value
        for batch in batches:
            for part in slices(batch):
                keys, times, owner = grams(part.column("text"))
                n = part.num_rows
                distinct, which = np.unique(keys, return_inverse=True)
                at = np.minimum(np.searchsorted(frequent, distinct), max(0, len(frequent) - 1))
                found = frequent[at] == distinct if len(frequent) else np.zeros(len(distinct), bool)
                value = np.where(found, adds[at], 0.0) if len(frequent) else np.zeros(len(distinct))
                place = distinct % BITS
                open_ = (~found & ((bitmap[place >> 6] >> (place & 63)) & 1 == 1))[which]
                predicted = np.bincount(owner, weights=times * ((keys > 0) & (keys < PAIR)), minlength=n)
                total = predicted * unknown + np.bincount(owner, weights=times * value[which], minlength=n)
                cuts = pa.array(np.concatenate([[0], np.cumsum(np.bincount(owner[open_], minlength=n))]).astype(np.int32))
                empty = np.diff(text_bytes(part.column("text")).offsets) == 0
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("lang"), pa.array(predicted, mask=empty), pa.array(total),
                     pa.ListArray.from_arrays(cuts, pa.array(keys[open_])), pa.ListArray.from_arrays(cuts, pa.array(times[open_].astype(np.int32)))],
                    names=["doc_id", "lang", "size", "total", "keys", "times"],
                )

    partly = texts.mapInArrow(score, "doc_id long, lang string, size double, total double, keys array<long>, times array<int>")
    partly = stage(partly.withColumn("row", F.monotonically_increasing_id()), "partly-scored")
    asked = partly.select("row", F.inline(F.arrays_zip(F.col("keys").alias("key"), F.col("times").alias("times"))))
    more = asked.join(rest.select("key", "adds"), "key").groupBy("row").agg(F.sum(F.col("times") * F.col("adds")).alias("more"))
    surprise = (F.col("total") + F.coalesce("more", F.lit(0.0))) / F.col("size")
    scored = stage(partly.drop("keys", "times").join(more, "row", "left").select("doc_id", "lang", F.exp(surprise).alias("perplexity")), "perplexity")
    judges = scored.join(ids, F.col("doc_id") == F.col("trusted_id"), "left_semi")
    cut = F.percentile_approx("perplexity", quantile, 10_000)
    by_language = judges.groupBy(F.col("lang").alias("of")).agg(cut.alias("own"))
    judged = scored.join(by_language, F.col("lang").eqNullSafe(F.col("of")), "left")
    threshold = F.coalesce(F.col("own"), F.lit(judges.agg(cut).first()[0]).cast("double"))
    return judged.select("doc_id", "lang", "perplexity", threshold.alias("threshold"), F.coalesce(F.col("perplexity") <= threshold, F.lit(False)).alias("kept"))
