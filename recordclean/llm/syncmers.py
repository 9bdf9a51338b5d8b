"""Document fingerprints from closed syncmers, as SQL expressions only.

A fingerprint lists the runs of ``RUN_WORDS`` words whose least inner word, by hash, stands
first or last. Whether a run is chosen depends on nothing around it, so texts that share a
passage share its anchors wherever it stands, in the same order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordclean.llm.expressions import let
from recordclean.llm.prefilter import likely_matches
from recordclean.sources.io import stage

RUN_WORDS = 3
BLANKS = r"[\x20\x09-\x0D]+"
#: Documents in one block of neighbours, about.
BLOCK_ROWS = 2000
#: Intervals of ids with equal numbers of documents; blocks divide each evenly.
INTERVALS = 64


def anchors(text: Column) -> Column:
    """Distinct anchors of a text as 32-bit hashes, in order of first appearance.

    A text with fewer words than a run has one anchor, its whole word sequence; a text
    without words has none.
    """
    hashes = F.transform(F.filter(F.split(text, BLANKS), lambda w: w != ""), lambda w: F.hash(w))

    def choose(h: Column) -> Column:
        ends = lambda x, i: F.least(x, F.get(h, i + RUN_WORDS - 1))
        inner = lambda i: F.least(*[F.get(h, i + k) for k in range(1, RUN_WORDS - 1)], F.lit((1 << 31) - 1))
        run = lambda x, i: F.hash(x, *[F.get(h, i + k) for k in range(1, RUN_WORDS)])
        chosen = F.transform(F.slice(h, 1, F.greatest(F.size(h) - RUN_WORDS + 1, F.lit(0))), lambda x, i: F.when(ends(x, i) <= inner(i), run(x, i)))
        short = F.when(F.size(h) == 0, F.array().cast("array<int>")).otherwise(F.array(F.hash(h)))
        return F.when(F.size(h) < RUN_WORDS, short).otherwise(F.array_distinct(F.array_compact(chosen)))

    return let(hashes, choose)


def likeness(a: Column, b: Column) -> Column:
    """Share of two fingerprints' anchors that are common, 0 to 1; two empty ones are alike."""
    total = F.size(a) + F.size(b)
    return F.when(total == 0, F.lit(1.0)).otherwise(2.0 * F.size(F.array_intersect(a, b)) / total)


def fingerprint(found: Column) -> Column:
    """Anchors as text."""
    return F.array_join(found.cast("array<string>"), " ")


def with_next_text(docs: DataFrame) -> DataFrame:
    """``doc_id, text, block, place`` and ``next_text``, the text of the next greater ``doc_id``.

    After the last document comes the first. Documents are dealt into blocks of neighbours
    by ranges of ids, and each block also gets the first document of the one after it, so
    texts move once and no task sees them all. A null ``doc_id`` comes first; rows that
    repeat a ``doc_id`` follow each other in order of their texts; a null text reads as empty.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), key.alias("key"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    parts = [i / INTERVALS for i in range(INTERVALS)]
    found = rows.agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("key", parts, 10_000).alias("bounds"), F.max("key").alias("last")).first()
    bounds = sorted(set(found.bounds or [0]))
    per_interval = max(1, -(-found.n // (INTERVALS * BLOCK_ROWS)))
    edges = F.array(*[F.lit(b) for b in [*bounds, (found.last or 0) + 1 if (found.last or 0) < (1 << 63) - 1 else found.last]])
    interval = F.greatest(F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b <= F.col("key"))) - 1, F.lit(0))
    low, high = F.get(edges, F.col("interval")).cast("double"), F.get(edges, F.col("interval") + 1).cast("double")
    within = F.floor((F.col("key").cast("double") - low) * per_interval / F.greatest(high - low, F.lit(1.0)))
    block = F.col("interval") * per_interval + F.least(F.greatest(within, F.lit(0)), F.lit(per_interval - 1))
    dealt = rows.withColumn("interval", interval).select("doc_id", "key", "text", block.cast("long").alias("block"))
    # One row per block: its first id, and the block before it that has documents.
    first = stage(dealt.groupBy("block").agg(F.min("key").alias("first")), "blocks")
    order, everyone = Window.orderBy("block"), Window.partitionBy()
    before = first.select("first", F.coalesce(F.lag("block").over(order), F.max("block").over(everyone)).alias("into"), F.lag("block").over(order).isNull().alias("wraps"))
    guests = likely_matches(rows, "key", before, "first").join(before, F.col("key") == F.col("first")).select("doc_id", "key", "text", F.col("into").alias("block"), F.when(F.col("wraps"), 2).otherwise(1).alias("place"))
    placed = dealt.withColumn("place", F.lit(0)).unionByName(guests)
    neighbours = Window.partitionBy("block").orderBy("place", "key", "text")
    return placed.select("doc_id", "text", "block", "place", "key", F.lead("text").over(neighbours).alias("next_text"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edit of it, and compare both with each other and the next text.

    The edit replaces the last quarter of the characters with the first as many of the next
    document. Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``. Only ``doc_id`` and ``text`` are read.
    """
    rows = with_next_text(docs).withColumn("n_chars", F.length("text").cast("long"))
    quarter = F.floor(F.col("n_chars") / 4).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), F.col("n_chars").cast("int") - quarter), F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), quarter))
    neighbours = Window.partitionBy("block").orderBy("place", "key", "text")
    marked = rows.select("*", anchors(F.col("text")).alias("own"), F.when(F.col("place") == 0, edited).alias("edited"))
    marked = marked.withColumn("next_own", F.lead("own").over(neighbours)).filter("place = 0")
    compared = marked.select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"), "own", "next_own", anchors(F.col("edited")).alias("changed"))
    # An explode of one row keeps the optimiser from working out the anchors once per use.
    compared = compared.select("doc_id", "n_chars", "edited_sha256", "own", "next_own", F.explode(F.array("changed")).alias("changed"))
    return compared.select(
        "doc_id", "n_chars", "edited_sha256",
        fingerprint(F.col("own")).alias("fingerprint"),
        fingerprint(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("next_own")).alias("near_next"),
    )
