"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

Every search is a top-k query by inner product, answered by Fagin's threshold algorithm. A
block of rows keeps one sorted list per dimension. An anchor walks each list from the end
that its own sign favours, scores the rows it meets in full, and stops once no row further
down the lists can still enter a result. Blocks and slices of anchors have a fixed size, so
each task holds one block and one slice; the best rows of all blocks are merged by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordclean.llm.vectors import count_and_length, is_whole, to_matrix
from recordclean.sources.io import stage

#: Components in a block of rows, and in a slice of anchors: 4,096 rows of 64 dimensions.
BLOCK_VALUES = 1 << 18
#: Rows taken from every sorted list before the first look at the threshold; later steps double.
FIRST_DEPTH = 16
LONGEST = (1 << 63) - 1


def as_integers(matrix: np.ndarray, scale: int) -> np.ndarray:
    """``floor(scale * x)`` for each component, as doubles that hold whole numbers."""
    return np.floor(matrix * float(scale))


def exact_type(*matrices: np.ndarray) -> type:
    """Doubles where every inner product is exact in them, Python's integers otherwise."""
    bound = matrices[0].shape[1] + 1
    for matrix in matrices:
        bound *= float(np.abs(matrix).max(initial=1.0))
    return np.float64 if bound < 2**53 else object


class SortedLists:
    """One list of rows per dimension, in falling order of that component."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.order = np.argsort(-values, axis=0, kind="stable")
        self.sorted = np.take_along_axis(values, self.order, axis=0)

    def walk(self, anchor: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Yield newly met rows, their scores, and a bound for the scores of all unmet rows."""
        n = len(self.values)
        down = anchor >= 0
        downs, ups = np.flatnonzero(down), np.flatnonzero(~down)
        unmet = np.ones(n, dtype=bool)
        start, end = 0, min(FIRST_DEPTH, n)
        while unmet.any():
            before = unmet.copy()
            unmet[self.order[start:end].take(downs, axis=1)] = False
            unmet[self.order[n - end : n - start].take(ups, axis=1)] = False
            rows = np.flatnonzero(before & ~unmet)
            edge = np.where(down, self.sorted[end - 1], self.sorted[n - end])
            yield rows, self.values[rows] @ anchor, edge @ anchor
            start, end = end, min(3 * end, n)


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties by smaller id."""
    if scores.dtype == object:
        return np.array(sorted(range(len(scores)), key=lambda at: (-scores[at], ids[at]))[:k], dtype=np.int64)
    if len(scores) > 4 * k:
        near = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[-k])
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.lexsort((ids, -scores))[:k]


def top_in_windows(
    lists: SortedLists, ids: np.ndarray, eligible: np.ndarray, anchor: np.ndarray, windows: list[tuple[float, float]], k: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Ids and scores of the ``k`` best eligible rows within each window of scores.

    Unmet rows score at most the threshold. A window is settled once the threshold is strictly
    below its kth score, so that ties are met, or below the window itself.
    """
    found = [(np.zeros(0, ids.dtype), np.zeros(0, lists.values.dtype))] * len(windows)
    floor = min(low for low, _ in windows)
    for rows, scores, threshold in lists.walk(anchor):
        fits = eligible[rows] & (scores >= floor)
        rows, scores = ids[rows[fits]], scores[fits]
        settled = True
        for w, (low, high) in enumerate(windows):
            inside = (scores >= low) & (scores <= high)
            if inside.any():
                every_id, every_score = np.concatenate([found[w][0], rows[inside]]), np.concatenate([found[w][1], scores[inside]])
                first = best(every_score, every_id, k)
                found[w] = every_id[first], every_score[first]
            settled &= low > high or bool(threshold < (found[w][1][-1] if len(found[w][1]) == k else low))
        if settled:
            break
    return found


def _search(length: int, scale: int, k: int, same_label: bool, low: int, high: int):
    """A function for one block of rows and one slice of anchors: the best rows per anchor and window."""

    def search(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        out = {"anchor_id": [], "place": [], "id": [], "score": []}
        if rows.num_rows and anchors.num_rows:
            values, wanted = (as_integers(to_matrix(t["vector"], length), scale) for t in (rows, anchors))
            kind = exact_type(values, wanted)
            if kind is object:
                values, wanted = (np.array([[int(x) for x in row] for row in m], dtype=object) for m in (values, wanted))
            lists = SortedLists(values)
            ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
            for anchor, anchor_id, label, bars in zip(wanted, anchors["id"].to_pylist(), anchors["label"].to_pylist(), anchors["bars"].to_pylist()):
                if same_label:
                    eligible, windows = (labels == label) & (ids != anchor_id), [(-np.inf, np.inf)]
                else:
                    eligible, windows = labels != label, [(-(-low * bar // 100), high * bar // 100) for bar in bars]
                for place, (near, scores) in enumerate(top_in_windows(lists, ids, eligible, anchor, windows, k)):
                    out["anchor_id"] += [anchor_id] * len(near)
                    out["place"] += [place] * len(near)
                    out["id"] += near.tolist()
                    out["score"] += [max(-LONGEST, min(LONGEST, int(s))) for s in scores]
        return pa.table(out, pa.schema([("anchor_id", pa.int64()), ("place", pa.int32()), ("id", pa.int64()), ("score", pa.int64())]))

    return search


def _each(count: int, name: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias(name)


def _top(rows: DataFrame, anchors: DataFrame, blocks: int, slices: int, k: int, search) -> DataFrame:
    """``anchor_id, place, id, score, rank`` of the ``k`` best rows per anchor and place, over all blocks."""
    block, part = (F.pmod(F.xxhash64("id"), F.lit(n)).cast("int") for n in (blocks, slices))
    dealt_rows = rows.select("*", block.alias("block"), _each(slices, "slice"))
    dealt_anchors = anchors.select("*", part.alias("slice"), _each(blocks, "block"))
    found = (
        dealt_rows.groupBy("block", "slice")
        .cogroup(dealt_anchors.groupBy("block", "slice"))
        .applyInArrow(search, "anchor_id long, place int, id long, score long")
    )
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = 5,
    negatives: int = 3,
    low: int = 50,
    high: int = 95,
    scale: int = 256,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Components become ``floor(scale * x)`` and scores are inner products of these integers.
    An anchor's positives are the ``positives`` best other rows of its label. For each, the
    ``negatives`` best rows of other labels are returned whose score lies between ``low`` and
    ``high`` percent of the positive's. Ties go to the smaller id. ``is_anchor`` tells anchors,
    by the columns of ``rows``.

    Rows with a null id, label or vector, or with a null or non-finite component, take no part.
    Of rows that repeat an id, the least by label and vector does. Shorter vectors count as
    ending in zeros. Where scores are beyond a long, negatives may be missing. An empty table
    gives no rows.
    """
    usable = rows.filter(is_whole(vector) & F.col(label).isNotNull() & F.col(id).isNotNull())
    fields = F.struct(F.col(label).cast("long").alias("label"), F.col(vector).alias("vector"), is_anchor.alias("is_anchor"))
    usable = usable.select(F.col(id).cast("long").alias("id"), fields.alias("row")).groupBy("id").agg(F.min("row").alias("row"))
    usable = stage(usable.select("id", "row.*"), "negatives-rows")
    count, length = count_and_length(usable, "vector")
    length = max(length, 1)
    anchors = stage(usable.filter("is_anchor").select("id", "label", "vector"), "negatives-anchors")
    per_group = max(1, BLOCK_VALUES // length)
    blocks, slices = max(1, -(-count // per_group)), max(1, -(-anchors.count() // per_group))
    usable = usable.select("id", "label", "vector")

    near = _top(usable, anchors.withColumn("bars", F.lit(None).cast("array<long>")), blocks, slices, positives, _search(length, scale, positives, True, low, high))
    near = stage(near.select("anchor_id", F.col("rank").alias("nth"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    bars = near.groupBy("anchor_id").agg(F.transform(F.sort_array(F.collect_list(F.struct("nth", "positive_score"))), lambda p: p["positive_score"]).alias("bars"))
    with_bars = anchors.join(bars, F.col("id") == F.col("anchor_id")).select("id", "label", "vector", "bars")
    hard = _top(usable, with_bars, blocks, slices, negatives, _search(length, scale, negatives, False, low, high))
    hard = hard.withColumn("nth", F.col("place") + 1)
    return near.join(hard, ["anchor_id", "nth"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
