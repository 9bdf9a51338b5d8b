"""Mixing sources to target weights by pivotal dependent rounding.

Every document of a source should appear the same fractional number of times. Whole copies
are certain; the fractional rest is rounded so that the source's total of words is met:
two documents at a time trade words at random, in a fair game, until one of them is all in
or all out. This runs over blocks of documents; what each block leaves open meets in the
blocks of the next level, until one document per source is left to chance.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordclean.sources.io import stage

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
#: Documents rounded by one task at a time.
BLOCK_ROWS = 20_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, percent: int = 150, most: int = 2) -> DataFrame:
    """``source, source_size, target`` per source, from rows of ``source`` and ``size``.

    Sources in code point order, null last, take ``weights`` in turn and share ``percent``
    of all sizes by weight. No target exceeds ``most`` times its source's size; what that
    cuts off goes to the others by weight. Works on one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighted = totals.withColumn("weight", F.get(F.array(*map(F.lit, weights)), place))
    # The level is words per weight. Sources fill up in order of ``full``, the level that caps them.
    full = weighted.withColumn("full", F.col("source_size") * F.lit(float(most)) / F.col("weight"))
    upto, everyone = Window.orderBy("full").rangeBetween(Window.unboundedPreceding, 0), Window.partitionBy()
    share = F.sum("source_size").over(everyone) * F.lit(percent / 100)
    capped = full.select(
        "*", share.alias("share"), (F.sum(F.col("source_size") * most).over(upto)).alias("filled"), (F.sum("weight").over(everyone) - F.sum("weight").over(upto)).alias("open")
    ).withColumn("capped", F.col("filled") + F.col("full") * F.col("open") <= F.col("share"))
    left = F.col("share") - F.coalesce(F.sum(F.when(F.col("capped"), F.col("source_size") * most)).over(everyone), F.lit(0))
    open_weight = F.sum(F.when(~F.col("capped"), F.col("weight"))).over(everyone)
    target = F.when(F.col("capped"), F.col("source_size") * F.lit(float(most))).otherwise(left * F.col("weight") / open_weight)
    return capped.select("source", "source_size", target.cast("double").alias("target"))


def trade(size: np.ndarray, part: np.ndarray, seed: int) -> np.ndarray:
    """Words of each document taken after pairwise trades; all but one are 0 or ``size``."""
    rng = np.random.default_rng(seed)
    luck = rng.random(len(size)).tolist()
    order = rng.permutation(len(size)).tolist()
    size, held = size.tolist(), part.tolist()
    open_at = None
    for at in order:
        if not 0 < held[at] < size[at]:
            continue
        if open_at is None:
            open_at = at
            continue
        a, b = open_at, at
        give, take = min(held[a], size[b] - held[b]), min(held[b], size[a] - held[a])
        # Fair: the expected change is zero for both.
        if luck[at] * (give + take) < take:
            full, empty = size[b] - held[b] <= held[a], size[b] - held[b] >= held[a]
            held[a], held[b] = (0.0 if empty else held[a] - give), (size[b] if full else held[b] + give)
        else:
            full, empty = size[a] - held[a] <= held[b], size[a] - held[a] >= held[b]
            held[a], held[b] = (size[a] if full else held[a] + take), (0.0 if empty else held[b] - take)
        still = [x for x in (a, b) if 0 < held[x] < size[x]]
        open_at = still[0] if still else None
    return np.array(held, np.float64)


def _round_block(last: bool):
    def rounded(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "size"], ignore_index=True)
        seed = zlib.crc32(f"{rows.source[0]}|{rows.block[0]}|{rows.level[0]}".encode())
        held = trade(rows["size"].to_numpy(np.float64), rows["part"].to_numpy(), seed)
        if last:
            loose = (held > 0) & (held < rows["size"])
            chance = np.random.default_rng(seed + 1).random(len(rows)) * rows["size"] < held
            held = np.where(loose, np.where(chance, rows["size"], 0), held)
        return rows.assign(part=held)

    return rounded


def mixture(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, percent: int = 150, seed_level: int = 0) -> DataFrame:
    """One row per document: ``doc_id, size, source_size, target, taken``.

    ``size`` counts the words of the text (null: none) and ``taken`` the words the mix takes,
    0, 1 or 2 times ``size``. The words taken from a source differ from its target by less
    than one document. Reruns agree. Only ``doc_id``, ``text`` and ``source`` are read; a null
    source is a source, and rows with a null or repeated ``doc_id`` are rounded one by one.
    """
    size = F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long")
    sizes = stage(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), size.alias("size")), "sizes")
    targets = stage(source_targets(sizes, weights, percent), "targets")
    blocks = stage(sizes.groupBy("source").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("long").alias("blocks")), "blocks")
    per_source = targets.join(blocks, targets["source"].eqNullSafe(blocks["source"])).select(targets["source"].alias("name"), "source_size", "target", "blocks")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = sizes.join(per_source, F.col("source").eqNullSafe(F.col("name"))).select(
        "doc_id", "source", "size", "source_size", "target",
        (F.floor(rate) * F.col("size")).cast("double").alias("sure"),
        ((rate - F.floor(rate)) * F.col("size")).alias("part"),
        F.pmod(F.xxhash64("doc_id", "size"), "blocks").alias("block"),
        F.lit(seed_level).alias("level"),
    )
    schema = rows.schema
    most = blocks.agg(F.max("blocks")).first()[0] or 1
    done = None
    while True:
        rounded = rows.groupBy("source", "block").applyInPandas(_round_block(most == 1), schema)
        if most == 1:
            done = rounded if done is None else done.unionByName(rounded)
            break
        rounded = stage(rounded, "rounded")
        loose = (F.col("part") > 0) & (F.col("part") < F.col("size"))
        settled = rounded.filter(~loose)
        done = settled if done is None else done.unionByName(settled)
        most = -(-most // BLOCK_ROWS)
        rows = rounded.filter(loose).withColumns({"block": F.col("block") % most, "level": F.col("level") + 1})
    return done.select("doc_id", "size", "source_size", "target", F.round(F.col("sure") + F.col("part")).cast("long").alias("taken"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it; texts without words go.

    Rows that repeat a ``doc_id`` are taken equally often, as the first of them was rounded.
    """
    copies = mixture(docs).filter("taken > 0").select(F.col("doc_id").alias("_doc"), (F.col("taken") / F.col("size")).cast("int").alias("_copies"))
    copies = copies.groupBy("_doc").agg(F.max("_copies").alias("_copies"))
    repeated = docs.join(copies, docs["doc_id"].eqNullSafe(copies["_doc"]))
    return repeated.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*[docs[c] for c in docs.columns])
